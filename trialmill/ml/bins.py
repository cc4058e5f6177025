"""Discretize feature vectors into one small integer bin code per column for decision trees."""

import sys
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, unwrap_udt

from trialmill.ml.arrays import get_nonzero_entries
from trialmill.ml.preparation import Preparation
from trialmill.ml.regions import to_matrix
from trialmill.ml.training_set import TrainingSet
from trialmill.rules import SEED

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# As in Spark ML's trees: the maximum bins per numeric column and the approximate sample size for computing bin edges.
MAX_BINS = 32
EDGE_SAMPLE_ROWS = 10_000


@dataclass(frozen=True)
class Bins:
    """The number of ``indicators`` per categorical column, followed by the bin ``edges`` per numeric column.

    A categorical value is encoded as its 1-based indicator index, or 0 if no indicator is set. A numeric value is
    encoded as its bin index.
    """

    indicators: list[int]
    edges: list[list[float]]

    @property
    def widths(self) -> list[int]:
        """The number of possible codes for each column."""
        return [size + 1 for size in (*self.indicators, *map(len, self.edges))]

    @property
    def code_type(self) -> np.dtype:
        """The smallest unsigned dtype whose maximum value exceeds every valid code."""
        return np.min_scalar_type(max(self.widths))

    def locate(self, feature_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each feature vector index to its column and, for indicators, its code."""
        offsets = np.cumsum([0, *self.indicators, *[1] * len(self.edges)])
        columns = np.searchsorted(offsets, feature_indices, "right") - 1
        return columns, feature_indices - offsets[columns] + 1

    def codes(self, vectors: pa.StructArray) -> np.ndarray:
        """Encode vectors as a matrix of bin codes with shape ``(num_columns, num_vectors)``."""
        row_indices, feature_indices, values = get_nonzero_entries(vectors)
        columns, indicator_codes = self.locate(feature_indices)
        codes = np.zeros((len(self.widths), len(vectors)))
        codes[columns, row_indices] = np.where(
            columns < len(self.indicators), indicator_codes, values
        )
        for column, edges in enumerate(self.edges, len(self.indicators)):
            codes[column] = np.searchsorted(edges, codes[column])
        return codes.astype(self.code_type)


def _compute_bin_edges(samples: np.ndarray) -> list[float]:
    """Return approximately equal-frequency bin edges, placed midway between adjacent distinct values."""
    values, counts = np.unique(samples, return_counts=True)
    midpoints = ((values[:-1] + values[1:]) / 2).tolist()
    cumulative_counts = np.cumsum(counts).tolist()
    if len(values) <= MAX_BINS:
        return midpoints
    edges = []
    for midpoint, count_below, next_count_below in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        target_count = (len(edges) + 1) * len(samples) / MAX_BINS
        if abs(count_below - target_count) < abs(next_count_below - target_count):
            edges.append(midpoint)
    return edges


def fit_bins(training: TrainingSet) -> Bins:
    """Assign a code to each indicator and compute bin edges for each numeric column from a sample."""
    preparation = training.preparation
    indicator_counts = [
        *map(len, preparation.vocabularies.values()),
        *preparation.hash_slots.values(),
    ]
    numeric_features = F.slice(
        vector_to_array("features"), sum(indicator_counts) + 1, len(preparation.medians)
    )
    sample_df = training.vectors.sample(
        fraction=min(EDGE_SAMPLE_ROWS / training.size, 1.0), seed=SEED
    ).select(numeric_features)
    return Bins(
        indicator_counts,
        [_compute_bin_edges(column) for column in to_matrix(sample_df.toArrow()[0]).T],
    )


def with_scores(
    cases: DataFrame,
    preparation: Preparation,
    bins: Bins,
    score_fn: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Add a ``scores`` column. ``score_fn`` takes a batch's bin codes and returns one row of scores per case."""

    @arrow_udf("array<double>")
    def score_batch(vectors: pa.Array) -> pa.Array:
        scores = score_fn(bins.codes(vectors))
        return pa.ListArray.from_arrays(
            np.arange(0, scores.size + 1, scores.shape[1], dtype=np.int32),
            scores.ravel(),
        )

    return preparation.transform(cases).select(
        *cases.columns, score_batch(unwrap_udt("features")).alias("scores")
    )
