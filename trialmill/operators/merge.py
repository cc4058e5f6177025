"""Insert-only merge logic for finding staged records that are missing from the persistent store."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, lower, when

from trialmill.operators.keyed import (
    SALT_COLUMN,
    all_not_null,
    first_per_key,
    lookup,
    prefilter_by_keys,
    salted,
    aggregate_salted_keys,
)
from trialmill.schema import ENROLLMENT_KEYS, TRIALS, get_arrival_columns


@dataclass(frozen=True)
class MergeRule:
    """Options for matching merge keys. The default is SQL's ``NOT EXISTS`` with exact equality.

    ``null_safe`` treats nulls as equal, making reruns idempotent. ``ignore_case`` compares keys
    case-insensitively. ``once_per_key`` deduplicates inserts, keeping the first staged row per new key.
    """

    null_safe: bool = False
    ignore_case: bool = False
    once_per_key: bool = False


EXACT = MergeRule()


def _union_staged_and_stored(
    salted_df: DataFrame, stored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Union the salted staged rows with the stored keys, which get a null salt.

    Aggregating this union instead of joining shuffles the much larger store only once, as per-key counts.
    """
    return salted_df.unionByName(stored_df.select(*keys), allowMissingColumns=True)


def _count_stored_rows() -> Column:
    return count_if(col(SALT_COLUMN).isNull())


def _matches(
    salted_df: DataFrame,
    stored_df: DataFrame,
    keys: Sequence[str],
    count_column: str = "stored_rows",
) -> DataFrame:
    """Return staged keys and salts with a null-safe match in the store, and the stored row count as ``count_column``."""
    return aggregate_salted_keys(
        _union_staged_and_stored(salted_df, stored_df, keys),
        keys,
        col(count_column) > 0,
        **{count_column: _count_stored_rows()},
    )


def _normalize_keys(keys: Sequence[str], ignore_case: bool) -> dict[str, Column]:
    return {f"_{key}": lower(key) if ignore_case else col(key) for key in keys}


def absent_rows(
    staged_df: DataFrame,
    stored_df: DataFrame,
    keys: Sequence[str],
    rule: MergeRule = EXACT,
) -> DataFrame:
    """Return staged rows whose key has no match in the store."""
    normalized_keys = _normalize_keys(keys, rule.ignore_case)
    join_keys = list(normalized_keys)
    salted_df = salted(staged_df).withColumns(normalized_keys)
    matched_keys_df = _matches(
        salted_df, stored_df.withColumns(normalized_keys), join_keys
    )
    if rule.once_per_key:
        can_match = lit(True) if rule.null_safe else all_not_null(keys)
        deduplicated_df = first_per_key(
            salted_df.filter(can_match), join_keys, get_arrival_columns(staged_df)
        )
        salted_df = deduplicated_df.unionByName(salted_df.filter(~can_match))
    return lookup(
        salted_df,
        matched_keys_df,
        [*join_keys, SALT_COLUMN],
        "left_anti",
        rule.null_safe,
    ).select(*staged_df.columns)


def find_candidate_matches(
    staged_df: DataFrame,
    stored_df: DataFrame,
    keys: Sequence[str],
    rule: MergeRule = EXACT,
) -> DataFrame:
    """Return stored rows that may match a staged key. For a small batch, the rest are filtered out during the scan."""
    return prefilter_by_keys(
        stored_df, staged_df, [lower(key) for key in keys] if rule.ignore_case else keys
    )


def find_inserts_by_load(
    staged_df: DataFrame, stored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows that would be inserted by merging the staged loads sequentially in ``created_at`` order.

    A new key is inserted by the earliest load that contains it, so one pass over the store covers all loads.
    """
    salted_df = salted(staged_df)
    new_keys_df = aggregate_salted_keys(
        _union_staged_and_stored(salted_df, stored_df, keys),
        keys,
        col("_held") == 0,
        _held=_count_stored_rows(),
        _first=F.min("created_at"),
    )
    joined_df = lookup(salted_df, new_keys_df, [*keys, SALT_COLUMN], "left")
    return joined_df.filter(
        ~all_not_null(keys) | (col("created_at") == col("_first"))
    ).select(*staged_df.columns)


def with_match_outcome(
    staged_df: DataFrame, stored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the ``outcome`` of a case-insensitive merge: an exact match, a match differing only in case, or an insert."""
    lowercase_keys = _normalize_keys(keys, ignore_case=True)
    salted_df = salted(staged_df).withColumns(lowercase_keys)
    exact_matches_df = _matches(salted_df, stored_df, keys, "_exact")
    lowercase_matches_df = _matches(
        salted_df, stored_df.withColumns(lowercase_keys), list(lowercase_keys), "_alike"
    )
    joined_df = lookup(
        lookup(salted_df, exact_matches_df, [*keys, SALT_COLUMN], "left"),
        lowercase_matches_df,
        [*lowercase_keys, SALT_COLUMN],
        "left",
    )
    outcome = when(col("_exact") > 0, "exact_match").when(
        col("_alike") > 0, "case_match"
    )
    return joined_df.select(
        *staged_df.columns, outcome.otherwise("inserted").alias("outcome")
    )


def find_skipped_updates(staged_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return new or changed staged trial rows that the merge skips because the patient is already stored.

    Adds ``reason`` (``new_drug`` or ``changed_values``) and ``stored_rows``, the patient's stored row count.
    """
    patient_keys = TRIALS.merge_keys
    trial_columns = TRIALS.columns
    salted_df = salted(staged_df)
    skipped_df = lookup(
        salted_df,
        _matches(salted_df, stored_df, patient_keys),
        [*patient_keys, SALT_COLUMN],
    )
    changed_df = lookup(
        skipped_df,
        _matches(salted_df, stored_df, trial_columns),
        [*trial_columns, SALT_COLUMN],
        "left_anti",
        null_safe=True,
    )
    drug_matches_df = _matches(salted_df, stored_df, ENROLLMENT_KEYS, "_same_drug")
    joined_df = lookup(
        changed_df,
        drug_matches_df,
        [*ENROLLMENT_KEYS, SALT_COLUMN],
        "left",
        null_safe=True,
    )
    reason = when(col("_same_drug") > 0, "changed_values").otherwise("new_drug")
    return joined_df.select(*staged_df.columns, reason.alias("reason"), "stored_rows")
