"""A class-balanced random forest for large datasets, following Spark ML's ``RandomForestClassifier`` algorithm.

Each tree is trained on a Poisson bootstrap of all rows. Each node samples sqrt(num_features) features and selects
the best split by Gini impurity. One job grows all trees by one level: tasks build per-tree histograms of their binned
rows, and a shuffle merges the histograms by tree before the splits are selected.
"""

import math
import sys
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from trialmill.ml.bins import Bins, fit_bins, with_scores
from trialmill.ml.passes import build_blocks
from trialmill.ml.preparation import Preparation
from trialmill.ml.training_set import TrainingSet
from trialmill.operators.labels import balanced_weights
from trialmill.rules import SEED
from trialmill.runtime import rebalance_partitions

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Per-node arrays in level order: ``depth``, class ``counts`` and ``left`` child index (the right is ``left + 1``).
# Rows go right if their code in ``column`` is in ``[low, low + span]``. A leaf is its own left child.
Tree = dict[str, np.ndarray]
# Labels, bin codes and per-row bootstrap seeds.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]

# The top levels have so few nodes that comparing whole columns is faster than looking up each row's split.
_TOP_LEVELS = 5
# Inverse-CDF lookup table mapping each of 65,536 equally likely values to a row's Poisson(1) bootstrap count.
_POISSON_CDF = np.cumsum([1 / math.e / math.factorial(k) for k in range(12)])
_BOOTSTRAP_COUNTS = np.searchsorted(
    _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)


def _build_block(bins: Bins, batch: pa.RecordBatch) -> Block:
    return (
        batch["label"].to_numpy(),
        bins.codes(batch["features"]),
        batch["lot"].to_numpy().view(np.uint64),
    )


def _create_leaves(
    bins: Bins, counts: np.ndarray, start_index: int, depth: int
) -> Tree:
    num_leaves = len(counts)
    return {
        "depth": np.full(num_leaves, depth, np.int8),
        "counts": counts,
        "left": np.arange(start_index, start_index + num_leaves, dtype=np.int32),
        "column": np.zeros(num_leaves, np.int32),
        "low": np.full(num_leaves, np.iinfo(bins.code_type).max, bins.code_type),
        "span": np.zeros(num_leaves, bins.code_type),
    }


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Take values at indices known to be valid. Wrap mode skips a bounds check that costs more than the lookup."""
    return values.take(indices, mode="wrap")


def _find_leaves(tree: Tree, codes: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Return the leaf index of each given row. Codes are unsigned, so those below a split range wrap to above it."""
    left = tree["left"].astype(np.intp)
    columns = tree["column"].astype(np.intp)
    low = tree["low"]
    span = tree["span"]
    nodes = np.zeros(codes.shape[1], np.uint8)
    for node in np.flatnonzero(
        (tree["depth"] < _TOP_LEVELS) & (left > np.arange(len(left)))
    ).tolist():
        goes_right = codes[columns[node]] - low[node] <= span[node]
        nodes += (nodes == node).view(np.uint8) * (
            goes_right.view(np.uint8) + int(left[node] - node)
        )
    nodes = _take_unchecked(nodes, row_indices).astype(np.intp)
    column_offsets = columns * codes.shape[1]
    for _ in range(_TOP_LEVELS, tree["depth"][-1]):
        nodes = _take_unchecked(left, nodes) + (
            _take_unchecked(codes, _take_unchecked(column_offsets, nodes) + row_indices)
            - _take_unchecked(low, nodes)
            <= _take_unchecked(span, nodes)
        )
    return nodes


class _TreeLevel:
    """The sampled features and histogram layout for a tree's deepest nodes, identical in every task.

    An indicator has one histogram cell and a numeric feature has one per bin. Cell 0 holds the root's total counts.
    """

    def __init__(self, bins: Bins, tree: Tree, number: int) -> None:
        self.bins = bins
        self.tree = tree
        self.depth = int(tree["depth"][-1])
        self.mixer = np.random.SeedSequence([SEED, number]).generate_state(
            1, np.uint64
        ) | np.uint64(1)
        nodes = np.flatnonzero(tree["depth"] == self.depth)
        num_features = sum(bins.indicators) + len(bins.edges)
        self.drawn = math.ceil(math.sqrt(num_features))
        rng = np.random.default_rng([SEED, number, self.depth + 1])
        feature_indices = np.full((self.drawn, len(nodes)), -1)
        # Floyd's algorithm for sampling without replacement.
        for position, max_index in enumerate(
            range(num_features - self.drawn, num_features)
        ):
            candidates = rng.integers(max_index + 1, size=len(nodes))
            feature_indices[position] = np.where(
                (feature_indices == candidates).any(axis=0), max_index, candidates
            )
        self.nodes = np.repeat(nodes, self.drawn)
        self.columns, codes = bins.locate(feature_indices.T.ravel())
        is_numeric = self.columns >= len(bins.indicators)
        self.codes, self.sizes = np.where(is_numeric, 0, codes), np.where(
            is_numeric, np.take(bins.widths, self.columns), 1
        )
        self.firsts = np.cumsum(self.sizes) - self.sizes + 1

    def copies(self, row_seeds: np.ndarray) -> np.ndarray:
        """Return the number of times each row appears in this tree's bootstrap sample."""
        return _take_unchecked(
            _BOOTSTRAP_COUNTS, (row_seeds * self.mixer >> np.uint64(48)).view(np.int64)
        )

    def count(self, blocks: list[Block]) -> np.ndarray:
        """Count the bootstrap sample's rows by histogram cell and class.

        Counting every category is cheaper than filtering rows to the sampled ones. Numeric features are counted by
        rank: each node's first sampled numeric feature, then the second for nodes that have one, and so on.
        """
        (num_nodes, num_classes), num_categorical, widths = (
            self.tree["counts"].shape,
            len(self.bins.indicators),
            self.bins.widths,
        )
        is_numeric = self.columns >= num_categorical
        numeric_ranks = is_numeric.reshape(-1, self.drawn).cumsum(axis=1).ravel() - 1
        numeric_columns = np.full((numeric_ranks.max() + 1, num_nodes), -1)
        numeric_columns[numeric_ranks[is_numeric], self.nodes[is_numeric]] = (
            self.columns[is_numeric]
        )
        offsets = np.cumsum(
            [
                0,
                *widths[:num_categorical],
                *[max(widths[num_categorical:], default=0)] * len(numeric_columns),
            ]
        )
        # Leaves from earlier levels share the first histogram, which is never read.
        histogram_indices = np.maximum(np.arange(num_nodes) - self.nodes[0] + 1, 0)
        stride = offsets[-1]
        histograms = np.zeros(
            (histogram_indices[-1] + 1) * num_classes * stride, np.int32
        )
        root_counts = np.zeros(num_classes)
        node_offsets = histogram_indices * num_classes * stride
        node_masks = numeric_columns >= 0
        for labels, codes, row_seeds in blocks:
            sample_counts = self.copies(row_seeds)
            row_indices = np.flatnonzero(sample_counts > 0)
            nodes, sample_counts = _find_leaves(
                self.tree, codes, row_indices
            ), _take_unchecked(sample_counts, row_indices).astype(np.int32)
            row_offsets = (
                _take_unchecked(node_offsets, nodes)
                + _take_unchecked(labels, row_indices).astype(np.intp) * stride
            )
            if not self.depth:
                root_counts += np.bincount(
                    _take_unchecked(labels, row_indices), sample_counts, num_classes
                )
            for offset, column_codes in zip(offsets, codes[:num_categorical]):
                np.add.at(
                    histograms[offset:],
                    row_offsets + _take_unchecked(column_codes, row_indices),
                    sample_counts,
                )
            for offset, columns, node_mask in zip(
                offsets[num_categorical:], numeric_columns, node_masks
            ):
                active_indices = np.flatnonzero(_take_unchecked(node_mask, nodes))
                row_indices, nodes, row_offsets, sample_counts = (
                    _take_unchecked(values, active_indices)
                    for values in (row_indices, nodes, row_offsets, sample_counts)
                )
                np.add.at(
                    histograms[offset:],
                    row_offsets
                    + _take_unchecked(
                        codes,
                        _take_unchecked(columns * len(labels), nodes) + row_indices,
                    ),
                    sample_counts,
                )
        cell_to_feature = np.repeat(np.arange(len(self.sizes)), self.sizes)
        feature_offsets = (
            node_offsets[self.nodes]
            + offsets[
                np.where(is_numeric, num_categorical + numeric_ranks, self.columns)
            ]
            + self.codes
        )
        cell_indices = (feature_offsets - self.firsts)[cell_to_feature] + np.arange(
            1, len(cell_to_feature) + 1
        )
        counts = np.vstack(
            [
                root_counts.astype(np.int32),
                _take_unchecked(
                    histograms, cell_indices + stride * np.arange(num_classes)[:, None]
                ).T,
            ]
        )
        return counts.astype(np.min_scalar_type(int(counts.max())))

    def split(self, counts: np.ndarray, weights: np.ndarray) -> Tree:
        """Return a copy of the tree with the best split applied to each deepest node, if it reduces impurity."""
        tree = {name: values.copy() for name, values in self.tree.items()}
        if not self.depth:
            tree["counts"][0] = counts[0]
        cell_to_feature = np.repeat(np.arange(len(self.sizes)), self.sizes)
        cumulative_counts = counts.cumsum(axis=0, dtype=np.int64)
        right_counts = (
            cumulative_counts[(self.firsts + self.sizes - 1)[cell_to_feature]]
            - cumulative_counts[:-1]
        )
        child_counts = np.stack(
            [tree["counts"][self.nodes[cell_to_feature]] - right_counts, right_counts],
            axis=1,
        )
        probabilities = _compute_class_probabilities(child_counts, weights)
        child_weights = (child_counts * weights).sum(axis=2)
        gains = child_weights.prod(axis=1) * (
            (probabilities[:, 0] - probabilities[:, 1]) ** 2
        ).sum(axis=1)
        best_cells = np.lexsort((-gains, self.nodes[cell_to_feature]))[
            self.firsts[:: self.drawn] - 1
        ]
        best_cells = best_cells[gains[best_cells] > 0]
        best_features = cell_to_feature[best_cells]
        num_nodes = len(tree["left"])
        parents = self.nodes[best_features]
        bin_offsets = best_cells + 1 - self.firsts[best_features]
        tree["column"][parents], tree["low"][parents] = (
            self.columns[best_features],
            self.codes[best_features] + bin_offsets,
        )
        tree["span"][parents], tree["left"][parents] = self.sizes[
            best_features
        ] - bin_offsets - 1, num_nodes + 2 * np.arange(len(best_cells))
        children = _create_leaves(
            self.bins,
            child_counts[best_cells].reshape(-1, len(weights)),
            num_nodes,
            self.depth + 1,
        )
        return {
            name: np.concatenate([values, children[name]])
            for name, values in tree.items()
        }


def _compute_class_probabilities(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Normalize weighted class counts to probabilities, returning zeros where there are no rows."""
    weighted_counts = counts * weights
    total_weight = weighted_counts.sum(axis=-1, keepdims=True)
    return weighted_counts / np.where(total_weight > 0, total_weight, 1)


def _build_histograms(
    bins: Bins, trees: Broadcast, blocks: Iterable[Block]
) -> Iterator[tuple[int, np.ndarray]]:
    blocks = list(blocks)
    return (
        (tree_index, _TreeLevel(bins, tree, tree_index).count(blocks))
        for tree_index, tree in trees.value.items()
    )


def _split_level(
    bins: Bins, trees: Broadcast, weights: np.ndarray, counted: tuple[int, np.ndarray]
) -> tuple[int, Tree]:
    tree_index, counts = counted
    return tree_index, _TreeLevel(bins, trees.value[tree_index], tree_index).split(
        counts, weights
    )


def _sum_votes(trees: Broadcast, weights: np.ndarray, codes: np.ndarray) -> np.ndarray:
    row_indices = np.arange(codes.shape[1])
    return sum(
        _compute_class_probabilities(tree["counts"], weights).take(
            _find_leaves(tree, codes, row_indices), axis=0
        )
        for tree in trees.value
    )


@dataclass(frozen=True)
class BinnedForest:
    """A random forest that predicts by soft voting over class-weighted leaf probabilities."""

    bins: Bins
    weights: np.ndarray
    trees: list[Tree]

    @classmethod
    def fit(cls, training: TrainingSet, trees: int, depth: int) -> Self:
        bins = fit_bins(training)
        weights_by_class = balanced_weights(training.counts)
        weights = np.array([weights_by_class[name] for name in training.classes])
        forest = dict.fromkeys(
            range(trees),
            _create_leaves(bins, np.zeros((1, len(weights)), np.int64), 0, 0),
        )
        blocks = build_blocks(
            training,
            partial(_build_block, bins),
            len(bins.widths) * bins.code_type.itemsize + 10,
        )
        try:
            for level in range(depth):
                active_trees = {
                    tree_index: tree
                    for tree_index, tree in forest.items()
                    if tree["depth"][-1] == level
                }
                broadcast_trees = blocks.context.broadcast(active_trees)
                histograms = blocks.mapPartitions(
                    partial(_build_histograms, bins, broadcast_trees)
                )
                histograms = histograms.reduceByKey(
                    partial(np.add, dtype=np.int64),
                    min(blocks.getNumPartitions(), trees),
                )
                forest.update(
                    histograms.map(
                        partial(_split_level, bins, broadcast_trees, weights)
                    ).collect()
                )
                broadcast_trees.destroy()
        finally:
            blocks.unpersist()
        return cls(bins, weights, list(forest.values()))

    def score(self, cases: DataFrame, preparation: Preparation) -> DataFrame:
        broadcast_trees = cases.sparkSession.sparkContext.broadcast(self.trees)
        return with_scores(
            rebalance_partitions(cases),
            preparation,
            self.bins,
            partial(_sum_votes, broadcast_trees, self.weights),
        )

    def save(self, folder: str) -> dict[str, Any]:
        columns = {
            name: [tree[name].ravel().astype(np.int64) for tree in self.trees]
            for name in self.trees[0]
        }
        table = pa.table({"number": range(len(self.trees)), **columns})
        SparkSession.active().createDataFrame(table).write.parquet(folder)
        return {"bins": asdict(self.bins), "weights": self.weights.tolist()}

    @classmethod
    def load(cls, spark: SparkSession, folder: str, state: dict[str, Any]) -> Self:
        bins = Bins(**state["bins"])
        weights = np.array(state["weights"])
        table = spark.read.parquet(folder).toArrow().sort_by("number")
        trees = [{} for _ in range(len(table))]
        for name, template in _create_leaves(
            bins, np.zeros((1, len(weights)), np.int64), 0, 0
        ).items():
            for tree, saved_array in zip(trees, table[name]):
                tree[name] = (
                    saved_array.values.to_numpy()
                    .astype(template.dtype)
                    .reshape(-1, *template.shape[1:])
                )
        return cls(bins, weights, trees)
