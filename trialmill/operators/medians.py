"""Exact and approximate medians of multiple columns at once, without shuffling the raw values."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
)

from trialmill.functions.values import collection_literal, null_if_nan
from trialmill.operators.reshape import unpivot_columns

# Quantile sketches have a relative rank error of at most 1 / SKETCH_ACCURACY, a tenth of a grid step.
SKETCH_ACCURACY = 10_000
GRID_STEPS = 1_000
MAX_CANDIDATES = 100_000


@dataclass(frozen=True)
class _Bracket:
    """An interval containing a column's middle values, with an upper bound on the candidates strictly inside it."""

    low: float
    high: float
    candidates: float

    def sketch(self, value: Column) -> Column:
        candidate_value = when((value > self.low) & (value < self.high), value)
        quantile_grid = collection_literal(
            [step / GRID_STEPS for step in range(GRID_STEPS + 1)], "array<double>"
        )
        return struct(
            count(value).alias("total"),
            count_if(value <= self.low).alias("below"),
            count(candidate_value).alias("inside"),
            percentile_approx(candidate_value, quantile_grid, SKETCH_ACCURACY).alias(
                "grid"
            ),
        )

    def narrowed(self, sketch: Row) -> "_Bracket":
        if sketch.inside <= GRID_STEPS * 2:
            return _Bracket(self.low, self.high, sketch.inside)
        median_step = round(
            (sketch.total / 2 - sketch.below) / sketch.inside * GRID_STEPS
        )
        median_step = min(max(median_step, 0), GRID_STEPS)
        edges = [self.low] * 2 + sketch.grid + [self.high] * 2
        return _Bracket(
            edges[median_step], edges[median_step + 4], sketch.inside * 5 / GRID_STEPS
        )

    def clamp(self, value: Column) -> Column:
        return (
            when(value < self.low, self.low)
            .when(value > self.high, self.high)
            .otherwise(value)
        )


def exact_medians(
    rows: DataFrame, columns: Sequence[str], max_candidates: int = MAX_CANDIDATES
) -> dict[str, float]:
    """Compute the exact median of each column, omitting columns that contain only nulls and NaNs.

    Spark's ``median`` collects all distinct values in one task. Instead, each pass here uses a quantile sketch
    to narrow the candidate range 200-fold. Clamping values to that range preserves the median,
    so the final pass counts at most ``max_candidates`` distinct values per column.
    """
    if not columns:
        return {}
    values_df = rows.select(*(null_if_nan(col(name)).alias(name) for name in columns))
    # Use approximate distinct counts to skip narrowing for low-cardinality columns, such as rounded measurements.
    cardinalities = values_df.agg(
        *(approx_count_distinct(name, 0.1) for name in columns)
    ).collect()[0]
    brackets = {
        name: _Bracket(-math.inf, math.inf, 2 * cardinality)
        for name, cardinality in zip(columns, cardinalities)
    }
    candidate_limit = max(max_candidates, GRID_STEPS * 2)
    while pending_columns := [
        name for name in columns if brackets[name].candidates > candidate_limit
    ]:
        sketches = values_df.agg(
            *(brackets[name].sketch(col(name)) for name in pending_columns)
        ).collect()[0]
        brackets |= {
            name: brackets[name].narrowed(sketch)
            for name, sketch in zip(pending_columns, sketches)
        }

    clamped_df = values_df.select(
        unpivot_columns(
            columns, "name", value=lambda name: brackets[name].clamp(col(name))
        )
    )
    histogram = (
        clamped_df.dropna().groupBy("name", "value").count().toArrow().to_pandas()
    )
    medians = {}
    for name, counts in histogram.sort_values("value").groupby("name"):
        cumulative_counts = counts["count"].cumsum().to_numpy()
        middle_indices = np.searchsorted(
            cumulative_counts,
            [(cumulative_counts[-1] + 1) // 2, cumulative_counts[-1] // 2 + 1],
        )
        medians[name] = float(counts["value"].to_numpy()[middle_indices].mean())
    return {name: medians[name] for name in columns if name in medians}


def approximate_medians(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``value_count`` and ``approx_median`` per ``feature``, with a rank error of at most 0.01%."""

    def estimate_median(name: str) -> Column:
        value = null_if_nan(col(name))
        return struct(
            lit(name).alias("feature"),
            count(value).alias("value_count"),
            percentile_approx(value, 0.5, SKETCH_ACCURACY).alias("approx_median"),
        )

    return rows.agg(array(*map(estimate_median, columns)).alias("estimates")).select(
        inline("estimates")
    )
