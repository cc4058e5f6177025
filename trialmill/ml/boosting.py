"""One-vs-rest gradient-boosted trees with the same loss and split rules as Spark ML's ``GBTClassifier``.

Each pass over the binned rows builds residual histograms and grows every class's current tree by one level.
A row costs one addition per feature bundle. Below the root, only the smaller child of each split is aggregated;
its sibling is derived by histogram subtraction from the parent. Residuals are summed as fixed-point integers, so the
subtraction is exact and the trees do not depend on how the rows are partitioned.
"""

import math
import sys
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from trialmill.errors import InputError
from trialmill.ml.bins import Bins, fit_bins, with_scores
from trialmill.ml.passes import persist_blocks, build_blocks, sum_arrays
from trialmill.ml.preparation import Preparation
from trialmill.ml.training_set import TrainingSet

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of rounds between persisting updated margins. In between, each pass applies the newer trees on the fly.
PERSIST_INTERVAL = 10
CHECKPOINT_INTERVAL = 10 * PERSIST_INTERVAL
# Maximum number of code combinations for columns bundled into one joint histogram.
MAX_BUNDLE_CODES = 2_400

# A column index and the inclusive range of codes that go right. A node without a split sends all rows left.
Split = tuple[int, int, int] | None
# The splits at each level, and the leaf values.
Tree = tuple[list[list[Split]], list[float]]
# Labels, bin codes, and one row of margins per class.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]


def _assign_nodes(codes: np.ndarray, levels: list[list[Split]]) -> np.ndarray:
    """Return the index of the node each row reaches after traversing the given levels."""
    nodes = np.zeros(codes.shape[1], np.min_scalar_type(2 ** len(levels)))
    for splits in levels:
        goes_right = np.zeros(len(nodes), bool)
        for node, split in enumerate(splits):
            if split:
                column, low, high = split
                goes_right |= (
                    (nodes == node) & (codes[column] >= low) & (codes[column] <= high)
                )
        nodes = nodes + nodes + goes_right
    return nodes


def _compute_margins(
    rounds: list[list[Tree]], classes: int, codes: np.ndarray
) -> np.ndarray:
    margins = np.zeros((classes, codes.shape[1]))
    for trees in rounds:
        for margin, (levels, leaf_values) in zip(margins, trees):
            margin += np.take(leaf_values, _assign_nodes(codes, levels), mode="wrap")
    return margins


def _init_block(bins: Bins, classes: int, batch: pa.RecordBatch) -> Block:
    return (
        batch["label"].to_numpy(),
        bins.codes(batch["features"]),
        np.zeros((classes, len(batch))),
    )


def _update_margins(rounds: list[list[Tree]], block: Block) -> Block:
    labels, codes, margins = block
    return labels, codes, margins + _compute_margins(rounds, len(margins), codes)


def _bundle_features(widths: list[int]) -> list[list[int]]:
    """Greedily pack columns into bundles, each a single column or at most ``MAX_BUNDLE_CODES`` code combinations."""
    bundles = []
    for column in sorted(range(len(widths)), key=lambda column: -widths[column]):
        eligible_bundles = (
            candidate
            for candidate in bundles
            if math.prod(widths[member] for member in (*candidate, column))
            <= MAX_BUNDLE_CODES
        )
        if (bundle := next(eligible_bundles, None)) is None:
            bundles.append(bundle := [])
        bundle.append(column)
    return bundles


def _compute_cell_indices(
    nodes: np.ndarray,
    num_nodes: int,
    codes: np.ndarray,
    bundle: list[int],
    widths: list[int],
) -> np.ndarray:
    """Combine each row's node and its codes for a bundle into a flat histogram cell index."""
    cell_indices = nodes.astype(
        np.min_scalar_type(num_nodes * max(MAX_BUNDLE_CODES, *widths))
    )
    for column in bundle:
        cell_indices *= widths[column]
        cell_indices += codes[column]
    return cell_indices.astype(np.intp)


def _sums(
    widths: list[int],
    bundles: list[list[int]],
    latest: list[list[Tree]],
    partial_trees: list[list[list[Split]]],
    target_nodes: list[list[int]],
    with_counts: bool,
    scale: float,
    blocks: Iterable[Block],
) -> Iterator[list[np.ndarray]]:
    """Yield per-column histograms of row counts and scaled residual sums by class, target node and code.

    ``target_nodes`` holds one node from each sibling pair. Row counts stay at 0 unless ``with_counts`` is set.
    """
    num_nodes = len(target_nodes[0])
    bundle_histograms = [
        np.zeros(
            (len(partial_trees), 2, num_nodes, *(widths[column] for column in bundle)),
            np.int64,
        )
        for bundle in bundles
    ]
    for block in blocks:
        cell_indices = None
        for class_index, (levels, class_nodes) in enumerate(
            zip(partial_trees, target_nodes)
        ):
            labels, codes, margin, nodes = (
                *block[:2],
                block[2][class_index],
                _assign_nodes(block[1], levels),
            )
            if levels:
                row_indices = np.flatnonzero(
                    np.logical_or.reduce([nodes == node for node in class_nodes])
                )
                filtered = (
                    values.take(row_indices, -1, mode="wrap")
                    for values in (labels, codes, margin, nodes)
                )
                labels, codes, margin, nodes = filtered
            if levels or cell_indices is None:
                cell_indices = [
                    _compute_cell_indices(nodes >> 1, num_nodes, codes, bundle, widths)
                    for bundle in bundles
                ]
            margin = (
                margin
                + _compute_margins(
                    [trees[class_index : class_index + 1] for trees in latest], 1, codes
                )[0]
            )
            signs = 2.0 * (labels == class_index) - 1
            residuals = np.rint(
                scale * signs / (1 + np.exp(2 * signs * margin))
            ).astype(np.int64)
            for histogram, bundle_cells in zip(bundle_histograms, cell_indices):
                counts, sums = histogram[class_index].reshape(2, -1)
                np.add.at(sums, bundle_cells, residuals)
                if with_counts:
                    np.add.at(counts, bundle_cells, 1)
    column_histograms = {
        column: np.moveaxis(histogram, axis, 3)
        .sum(axis=tuple(range(4, histogram.ndim)))
        .swapaxes(1, 2)
        for histogram, bundle in zip(bundle_histograms, bundles)
        for axis, column in enumerate(bundle, 3)
    }
    yield [column_histograms[column] for column in range(len(widths))]


def _find_smaller_children(
    histograms: list[np.ndarray], class_index: int, splits: list[Split]
) -> list[int]:
    """Return the child with fewer rows for each node in one level of a class's tree."""

    def is_right_smaller(node: int, split: Split) -> bool:
        column, low, high = split or (0, 1, 0)
        counts = histograms[column][class_index, node, 0]
        return bool(2 * counts[low : high + 1].sum() <= counts.sum())

    return [
        2 * node + is_right_smaller(node, split) for node, split in enumerate(splits)
    ]


def _derive_sibling_histograms(
    parents: np.ndarray, children: np.ndarray, target_nodes: list[list[int]]
) -> np.ndarray:
    """Complete a column's histograms for a level by subtracting those of ``target_nodes`` from their parents'."""
    left = np.where(
        np.array(target_nodes)[:, :, None, None] % 2, parents - children, children
    )
    return np.stack([left, parents - left], axis=2).reshape(
        len(parents), -1, *parents.shape[2:]
    )


def _find_best_split(
    bins: Bins, histograms: list[np.ndarray]
) -> tuple[Split, float, float]:
    """Return the first split that minimizes a node's squared error, with the left and right mean residuals."""
    totals = histograms[0].sum(axis=1, keepdims=True)
    num_categorical = len(bins.indicators)
    suffix_sums = [
        histogram[:, ::-1].cumsum(axis=1)[:, ::-1]
        for histogram in histograms[num_categorical:]
    ]
    right = np.hstack(
        [
            histogram[:, 1:]
            for histogram in (*histograms[:num_categorical], *suffix_sums)
        ]
    )
    left = totals - right
    left_mean, right_mean = (
        sums / np.maximum(counts, 1) for counts, sums in (left, right)
    )
    gains = (left_mean - right_mean) ** 2 * (left[0].astype(float) * right[0])
    if not gains.any():
        return None, float(totals[1, 0] / max(totals[0, 0], 1)), 0.0
    best_index = gains.argmax()
    offsets = np.cumsum([0, *(width - 1 for width in bins.widths)])
    column = int(np.searchsorted(offsets, best_index, "right")) - 1
    low = int(best_index - offsets[column]) + 1
    split = column, low, low if column < num_categorical else bins.widths[column] - 1
    return split, float(left_mean[best_index]), float(right_mean[best_index])


@dataclass(frozen=True)
class BoostedTrees:
    """A gradient-boosted ensemble with one tree per class in each boosting round."""

    bins: Bins
    rounds: list[list[Tree]]

    @classmethod
    def fit(
        cls, training: TrainingSet, steps: int, learning_rate: float, depth: int
    ) -> Self:
        if steps < 1:
            raise InputError(f"Boosting needs at least one step, not {steps}.")
        bins, num_classes, rounds, num_persisted = (
            fit_bins(training),
            len(training.classes),
            [],
            0,
        )
        # Cap the fixed-point scale so that sums over all rows cannot overflow int64.
        scale = 2.0 ** min(36, 62 - training.size.bit_length())
        histogram_fn = partial(_sums, bins.widths, _bundle_features(bins.widths))
        root_counts = []

        def compute_level_histograms(
            partial_trees: list[list[list[Split]]], parent_histograms: list[np.ndarray]
        ) -> list[np.ndarray]:
            target_nodes = [
                (
                    _find_smaller_children(parent_histograms, class_index, levels[-1])
                    if levels
                    else [0]
                )
                for class_index, levels in enumerate(partial_trees)
            ]
            partition_fn = partial(
                histogram_fn,
                rounds[num_persisted:],
                partial_trees,
                target_nodes,
                bool(parent_histograms) or not rounds,
                scale,
            )
            histograms = sum_arrays(blocks.mapPartitions(partition_fn))
            if parent_histograms:
                return [
                    _derive_sibling_histograms(parents, children, target_nodes)
                    for parents, children in zip(parent_histograms, histograms)
                ]
            # Every root has the same rows, so count them in the first round and reuse the counts.
            if not rounds:
                root_counts.extend(histogram[:, :, 0] for histogram in histograms)
            return [
                np.stack([counts, histogram[:, :, 1]], axis=2)
                for counts, histogram in zip(root_counts, histograms)
            ]

        def fit_next_round() -> list[Tree]:
            # The first tree fits the signed labels (2x the residuals); later trees fit the negative gradient (4x).
            leaf_scale, partial_trees, histograms = (
                (4 * learning_rate if rounds else 2) / scale,
                [[] for _ in range(num_classes)],
                [],
            )
            for level in range(depth):
                histograms = compute_level_histograms(partial_trees, histograms)
                best_splits = [
                    [
                        _find_best_split(
                            bins,
                            [histogram[class_index, node] for histogram in histograms],
                        )
                        for node in range(2**level)
                    ]
                    for class_index in range(num_classes)
                ]
                partial_trees = [
                    [*levels, [split for split, *_ in class_splits]]
                    for levels, class_splits in zip(partial_trees, best_splits)
                ]
            return list(
                zip(
                    partial_trees,
                    (
                        [
                            leaf_scale * mean
                            for _, *means in class_splits
                            for mean in means
                        ]
                        for class_splits in best_splits
                    ),
                )
            )

        row_bytes = len(bins.widths) * bins.code_type.itemsize + 8 * num_classes
        blocks = build_blocks(
            training, partial(_init_block, bins, num_classes), row_bytes
        )
        try:
            while len(rounds) < steps:
                if len(rounds) - num_persisted == PERSIST_INTERVAL:
                    previous_blocks, blocks, num_persisted = (
                        blocks,
                        persist_blocks(
                            blocks.map(partial(_update_margins, rounds[num_persisted:]))
                        ),
                        len(rounds),
                    )
                    if num_persisted % CHECKPOINT_INTERVAL == 0:
                        blocks.checkpoint()
                    blocks.count()
                    previous_blocks.unpersist()
                rounds.append(fit_next_round())
        finally:
            blocks.unpersist()
        return cls(bins, rounds)

    def score(self, cases: DataFrame, preparation: Preparation) -> DataFrame:
        rounds = self.rounds
        return with_scores(
            cases,
            preparation,
            self.bins,
            lambda codes: _compute_margins(rounds, len(rounds[0]), codes).T,
        )

    def save(self, folder: str) -> dict[str, Any]:
        return asdict(self)

    @classmethod
    def load(cls, spark: SparkSession, folder: str, state: dict[str, Any]) -> Self:
        return cls(Bins(**state["bins"]), state["rounds"])
