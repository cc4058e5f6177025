"""Deterministic train/test splits based on row ids, independent of partitioning and row order."""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, coalesce, col, lit, struct, when

from trialmill.errors import InputError
from trialmill.functions.values import map_lookup, deterministic_random
from trialmill.operators.labels import class_counts, filter_labelled
from trialmill.rules import LABEL, SEED, TEST_FRACTION

TRAIN, TEST = "train", "test"


def _split_name(is_test: Column) -> Column:
    return when(is_test, TEST).otherwise(TRAIN)


def stable_split(
    cases: DataFrame,
    id_columns: Sequence[str],
    test_fraction: Fraction = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split`` to each labelled row using a deterministic random value.

    Each class gets approximately the test fraction. No shuffle is needed, and assignments are stable as data is added.
    """
    return filter_labelled(cases).withColumn(
        "split",
        _split_name(deterministic_random(id_columns, seed) < float(test_fraction)),
    )


def allocate_test_quotas(
    counts: Mapping[str, int], test_fraction: Fraction = TEST_FRACTION
) -> dict[str, int]:
    """Return test row counts per class, rounding the total up and allocating training rows by largest remainder."""
    total = sum(counts.values())
    train_size = total - math.ceil(test_fraction * total)
    train_counts = {
        label: count * train_size // total for label, count in counts.items()
    }
    by_remainder = sorted(
        counts, key=lambda label: (-(counts[label] * train_size % total), label)
    )
    for label in by_remainder[: train_size - sum(train_counts.values())]:
        train_counts[label] += 1
    return {label: count - train_counts[label] for label, count in counts.items()}


def require_splittable(counts: Mapping[str, int]) -> None:
    """Raise ``InputError`` if any class has too few rows to appear in both splits."""
    if undersized_classes := [label for label, count in counts.items() if count < 2]:
        raise InputError(
            f"Cannot stratify: classes {undersized_classes} have fewer than 2 rows."
        )


def _find_sort_keys_at_ranks(
    cases: DataFrame,
    sort_key: Column,
    counts: Mapping[str, int],
    ranks: Mapping[str, int],
    reach: float,
) -> dict[str, Row]:
    """Find the sort key at the given rank for each class.

    A key is found only if its random value is within ``reach / sqrt(rows)`` of the expected value. Keys below
    that range are only counted and keys above it are filtered out, so about ``sqrt(rows)`` keys are sorted.
    """
    label = col(LABEL)
    expected = map_lookup(
        label, {name: rank / counts[name] for name, rank in ranks.items()}, "double"
    )
    margin = map_lookup(
        label, {name: reach / math.sqrt(counts[name]) for name in ranks}, "double"
    )
    rank = map_lookup(label, ranks, "bigint")
    running_count = col("reached")
    matches = (
        cases.filter(sort_key["draw"] <= expected + margin)
        .groupBy(
            label, when(sort_key["draw"] >= expected - margin, sort_key).alias("ticket")
        )
        .count()
        .withColumn(
            "reached",
            F.sum("count").over(
                Window.partitionBy(label).orderBy(asc_nulls_first("ticket"))
            ),
        )
        .filter(
            (running_count >= rank)
            & (running_count - col("count") < rank)
            & col("ticket").isNotNull()
        )
    )
    return dict(matches.select(label, "ticket").collect())


def stratified_split(
    cases: DataFrame,
    id_columns: Sequence[str],
    counts: Mapping[str, int] | None = None,
    test_fraction: Fraction = TEST_FRACTION,
    seed: int = SEED,
    reach: float = 2.0,
) -> DataFrame:
    """Add ``split`` to the labelled rows so that every class has exactly its quota of test rows.

    ``id_columns`` must uniquely identify a row. Each row's sort key is a deterministic random value with its ids
    as tie-breakers, and the lowest keys in each class form the test set. Only the cutoff key is searched for,
    starting in a range set by ``reach`` around its expected value and widening as needed. The full table is never
    sorted or shuffled.
    """
    cases = filter_labelled(cases)
    counts = class_counts(cases) if counts is None else counts
    sort_key = struct(deterministic_random(id_columns, seed).alias("draw"), *id_columns)
    test_quotas = {
        label: quota
        for label, quota in allocate_test_quotas(counts, test_fraction).items()
        if quota
    }
    cutoffs: dict[str, Row] = {}
    while pending_quotas := {
        label: quota for label, quota in test_quotas.items() if label not in cutoffs
    }:
        new_cutoffs = _find_sort_keys_at_ranks(
            cases, sort_key, counts, pending_quotas, reach
        )
        if not new_cutoffs and reach**2 >= max(counts.values()):
            raise InputError("The class counts do not belong to these cases.")
        cutoffs |= new_cutoffs
        reach *= 4

    def is_within_cutoff(label: str, cutoff: Row) -> Column:
        upper_bound = struct(
            *(lit(value).alias(name) for name, value in cutoff.asDict().items())
        )
        return when(col(LABEL) == label, sort_key <= upper_bound)

    is_test = coalesce(
        *(is_within_cutoff(*entry) for entry in cutoffs.items()), lit(False)
    )
    return cases.withColumn("split", _split_name(is_test))
