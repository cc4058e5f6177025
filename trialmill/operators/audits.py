"""Data quality reports on what cleaning and joins drop or mask, using the same checks as the dataset build."""

from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from trialmill.functions.risk import titled_severity
from trialmill.functions.values import to_day, to_number
from trialmill.operators import cleaning
from trialmill.operators.cleaning import (
    BASIC,
    FULL,
    PROFILES,
    CleaningProfile,
    clean_safety,
    clean_trials,
    first_failed_check,
)
from trialmill.operators.dataset import (
    is_labelled,
    has_required_measurements,
    join_enrollments,
)
from trialmill.operators.keyed import (
    SALT_COLUMN,
    all_not_null,
    lookup,
    salted,
    aggregate_salted_keys,
)
from trialmill.operators.reshape import unpivot_columns
from trialmill.schema import ENROLLMENT_KEYS, MEASUREMENTS, SAFETY, TRIALS


def _sum_or_zero(value: Column | str, condition: Column | None = None) -> Column:
    value = col(value) if isinstance(value, str) else value
    return coalesce(
        F.sum(value if condition is None else when(condition, value)), lit(0)
    )


def coercion_report(trials: DataFrame) -> DataFrame:
    """Count null, valid and invalid values per study and typed column, and report the most frequent invalid value."""

    def get_invalid_value(name: str) -> Column:
        parse = to_day if name == "enrolled_date" else to_number
        return when(parse(col(name)).isNull(), col(name))

    unpivot_expr = unpivot_columns(
        (*MEASUREMENTS, "enrolled_date"),
        "column_name",
        absent=isnull,
        invalid=get_invalid_value,
    )
    counts_df = (
        trials.filter(col("study_id").isNotNull())
        .select("study_id", unpivot_expr)
        .groupBy("study_id", "column_name", "absent", "invalid")
        .count()
    )
    is_null = col("absent")
    is_invalid = col("invalid").isNotNull()
    frequency_order = when(is_invalid, struct(-col("count"), "invalid"))
    return counts_df.groupBy("study_id", "column_name").agg(
        _sum_or_zero("count", is_null).alias("null_rows"),
        _sum_or_zero("count", ~is_null & ~is_invalid).alias("valid_rows"),
        _sum_or_zero("count", is_invalid).alias("invalid_rows"),
        min_by("invalid", frequency_order).alias("commonest_invalid"),
    )


def rejected_trials(trials: DataFrame, profile: CleaningProfile = FULL) -> DataFrame:
    """Return trial rows dropped by cleaning, with the ``reason`` and, for duplicates, the retained row's ID."""
    reason = first_failed_check(cleaning.trial_checks(profile)).alias("reason")
    checked_df = salted(trials.select("row_id", *ENROLLMENT_KEYS, reason))
    is_valid = col("reason").isNull()
    duplicate_keys_df = aggregate_salted_keys(
        checked_df.filter(is_valid),
        ENROLLMENT_KEYS,
        col("copies") > 1,
        first_id=F.min("row_id"),
        copies=count("*"),
    )
    return (
        lookup(checked_df, duplicate_keys_df, [*ENROLLMENT_KEYS, SALT_COLUMN], "left")
        .filter(~is_valid | (col("row_id") > col("first_id")))
        .select(
            "row_id",
            *ENROLLMENT_KEYS,
            coalesce("reason", lit("repeated_key")).alias("reason"),
            when(is_valid, col("first_id")).alias("kept_row_id"),
        )
    )


def rejected_events(trials: DataFrame, events: DataFrame) -> DataFrame:
    """Return safety rows excluded from the full dataset, with the rejection ``reason``."""
    post_cleaning_checks = {
        "no_enrollment": col("trial_row_id").isNotNull(),
        "bad_severity": is_labelled(),
        "no_age_or_dosage": has_required_measurements(),
    }
    deduplicated_df = join_enrollments(
        clean_safety(events, FULL), clean_trials(trials, FULL), "left"
    ).select("event_id", first_failed_check(post_cleaning_checks).alias("later_reason"))
    checked_df = events.select(
        "row_id",
        *ENROLLMENT_KEYS,
        first_failed_check(cleaning.event_checks()).alias("reason"),
    )
    reason = coalesce(
        "reason", when(col("event_id").isNull(), "repeated_row"), "later_reason"
    )
    # Join back on the unique row ID to avoid skew from large groups of duplicates.
    return (
        checked_df.join(deduplicated_df, col("row_id") == col("event_id"), "left")
        .select("row_id", *ENROLLMENT_KEYS, reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )


def enrollment_conflicts(trials: DataFrame) -> DataFrame:
    """Return enrollments with conflicting versions, listing the columns that differ."""
    value_columns = [name for name in TRIALS.columns if name not in ENROLLMENT_KEYS]
    versions_df = (
        cleaning.cast_measurements(trials.filter(all_not_null(ENROLLMENT_KEYS)))
        .groupBy(*TRIALS.columns)
        .agg(count("*").alias("copies"), F.min("row_id").alias("row_id"))
    )

    def get_name_if_conflicting(name: str) -> Column:
        is_partially_null = count(name).between(1, count("*") - 1)
        return when(is_partially_null | (F.min(name) != F.max(name)), name)

    return (
        versions_df.groupBy(*ENROLLMENT_KEYS)
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("version_count"),
            F.min("row_id").alias("first_row_id"),
            array_compact(array(*map(get_name_if_conflicting, value_columns))).alias(
                "differing_columns"
            ),
        )
        .filter(col("version_count") > 1)
    )


def _cogroup_by_enrollment(*dfs: DataFrame) -> GroupedData:
    """Union and group by enrollment, emulating a full outer join with partial aggregation before the shuffle."""
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    return union_df.groupBy(*ENROLLMENT_KEYS)


def join_coverage(trials: DataFrame, events: DataFrame) -> DataFrame:
    """Report matched and unmatched counts per study for enrollments and events cleaned with ``BASIC``."""
    enrollment_keys_df = trials.filter(all_not_null(ENROLLMENT_KEYS)).select(
        *ENROLLMENT_KEYS, lit(1).alias("trial")
    )
    event_keys_df = clean_safety(events, BASIC).select(
        *ENROLLMENT_KEYS, lit(1).alias("event")
    )
    is_enrolled = col("trials") > 0
    return (
        _cogroup_by_enrollment(enrollment_keys_df, event_keys_df)
        .agg(count("trial").alias("trials"), count("event").alias("events"))
        .groupBy("study_id")
        .agg(
            count_if(is_enrolled).alias("enrollments"),
            count_if(is_enrolled & (col("events") == 0)).alias(
                "enrollments_without_events"
            ),
            _sum_or_zero("events").alias("events"),
            _sum_or_zero("events", is_enrolled).alias("matched_events"),
            _sum_or_zero("events", ~is_enrolled).alias("unmatched_events"),
            F.max(when(is_enrolled, col("events")).otherwise(0)).alias("max_events"),
        )
    )


def _group_by_strict_event(basic_events: DataFrame) -> GroupedData:
    """Group events cleaned with ``BASIC`` by the deduplication key used in strict cleaning."""
    return basic_events.withColumn(
        "severity", titled_severity(col("severity"))
    ).groupBy(*SAFETY.columns)


def stage_counts(trials: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the exact ``row_count`` after each build ``stage`` per ``profile``, in one pass over the events."""
    # Number of cleaned events that each grouped row represents under each profile.
    weights = {FULL.name: lit(1), BASIC.name: col("spellings")}
    event_counts_df = _group_by_strict_event(clean_safety(events, BASIC)).agg(
        count("*").alias("spellings")
    )
    enrollment_dfs = (
        clean_trials(trials, profile).select(
            *ENROLLMENT_KEYS, has_required_measurements().alias(f"{name}_measured")
        )
        for name, profile in PROFILES.items()
    )

    def aggregate_enrollment(profile_name: str) -> Column:
        return struct(
            F.max(f"{profile_name}_measured").alias("measured"),
            _sum_or_zero(weights[profile_name], col("spellings").isNotNull()).alias(
                "events"
            ),
            _sum_or_zero(weights[profile_name], col("labelled")).alias("labelled"),
        ).alias(profile_name)

    def aggregate_totals(profile_name: str) -> Column:
        has_measurements = col(f"{profile_name}.measured")
        return struct(
            lit(profile_name).alias("profile"),
            count(has_measurements).alias("trials_cleaned"),
            _sum_or_zero(f"{profile_name}.events").alias("safety_cleaned"),
            _sum_or_zero(f"{profile_name}.events", has_measurements.isNotNull()).alias(
                "joined"
            ),
            _sum_or_zero(f"{profile_name}.labelled", has_measurements).alias("final"),
        )

    input_counts = {
        "trials_loaded": trials.agg(count("*")).scalar(),
        "safety_loaded": events.agg(count("*")).scalar(),
    }
    return (
        _cogroup_by_enrollment(
            event_counts_df.select(
                *ENROLLMENT_KEYS, "spellings", is_labelled().alias("labelled")
            ),
            *enrollment_dfs,
        )
        .agg(*map(aggregate_enrollment, PROFILES))
        .agg(array(*map(aggregate_totals, PROFILES)).alias("profiles"))
        .select(inline("profiles"))
        .withColumns(input_counts)
        .unpivot("profile", None, "stage", "row_count")
    )


def profile_differences(trials: DataFrame, events: DataFrame) -> DataFrame:
    """Return events that appear in only one profile's dataset or join to a different trial row in each."""
    trial_row_ids_df = _cogroup_by_enrollment(
        *(
            clean_trials(trials, profile)
            .filter(has_required_measurements())
            .select(*ENROLLMENT_KEYS, col("row_id").alias(name))
            for name, profile in PROFILES.items()
        )
    ).agg(*(F.max(name).alias(f"{name}_trial_row_id") for name in PROFILES))
    # Each list holds one ID per case variant of the severity, so at most 256. Strict cleaning keeps the first.
    event_ids_df = _group_by_strict_event(
        clean_safety(events, BASIC).filter(is_labelled())
    ).agg(collect_list("row_id").alias("event_ids"))
    full_row_id = col("full_trial_row_id")
    basic_row_id = col("basic_trial_row_id")
    difference = (
        when(basic_row_id.isNull(), "only_full")
        .when(full_row_id.isNull(), "only_basic")
        .otherwise("other_trial_row")
    )
    return (
        lookup(event_ids_df, trial_row_ids_df, ENROLLMENT_KEYS)
        .withColumn("event_id", explode("event_ids"))
        .withColumn(
            "full_trial_row_id",
            when(col("event_id") == array_min("event_ids"), full_row_id),
        )
        .filter(~full_row_id.eqNullSafe(basic_row_id))
        .select(
            "event_id",
            *ENROLLMENT_KEYS,
            "severity",
            difference.alias("difference"),
            full_row_id,
            basic_row_id,
        )
    )
