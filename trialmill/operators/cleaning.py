"""Type casting, validation and deduplication of enrollments and safety events."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, lit, when

from trialmill import rules
from trialmill.functions.risk import titled_severity
from trialmill.functions.values import to_day, to_number
from trialmill.operators.keyed import all_not_null, first_per_key
from trialmill.schema import (
    ENROLLMENT_KEYS,
    MEASUREMENTS,
    SAFETY,
    TRIALS,
    get_arrival_columns,
    conform_to_feed_schema,
)


@dataclass(frozen=True)
class CleaningProfile:
    """Configuration for a dataset's cleaning strictness and row-level features.

    Strict cleaning parses the enrollment date, validates BMI and biomarker, and compares severities
    case-insensitively.
    """

    name: str
    strict: bool
    features: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        """The columns of the model-ready dataset."""
        day_columns = ["enrollment_days"] if self.strict else []
        event_columns = [name for name in SAFETY.columns if name not in ENROLLMENT_KEYS]
        return [*TRIALS.columns, *day_columns, *event_columns, *self.features]


FULL = CleaningProfile(
    "full",
    True,
    ("age_group", "high_biomarker", "high_dosage", "critical_event", "bmi_category"),
)
BASIC = CleaningProfile("basic", False, ("high_biomarker", "high_dosage"))
PROFILES = {profile.name: profile for profile in (FULL, BASIC)}


def cast_measurements(trials: DataFrame) -> DataFrame:
    """Cast the measurement columns to numbers."""
    return trials.withColumns({name: to_number(col(name)) for name in MEASUREMENTS})


def first_enrollment_day(trials: DataFrame) -> Column:
    """Return the earliest valid date in the raw trial rows, as a scalar subquery that reads only that column."""
    return (
        conform_to_feed_schema(trials, TRIALS)
        .agg(F.min(to_day(col("enrolled_date"))))
        .scalar()
    )


def with_enrollment_days(trials: DataFrame, start_date: Column) -> DataFrame:
    """Parse the enrollment date and add the days since ``start_date``, or 0 if ``start_date`` is null."""
    enrolled_date = to_day(col("enrolled_date"))
    elapsed_days = when(start_date.isNull(), 0).otherwise(
        datediff("enrolled_date", start_date)
    )
    return trials.withColumn("enrolled_date", enrolled_date).withColumn(
        "enrollment_days", elapsed_days.cast("bigint")
    )


def trial_checks(profile: CleaningProfile) -> dict[str, Column]:
    """Return the ordered validation checks for raw trial rows, keyed by rejection reason."""
    key_checks = {"null_key": all_not_null(ENROLLMENT_KEYS)}
    if not profile.strict:
        return key_checks
    return {
        "bad_bmi": to_number(col("bmi")).between(*rules.PLAUSIBLE_BMI),
        "no_biomarker": to_number(col("biomarker_level")).isNotNull(),
        **key_checks,
    }


def event_checks() -> dict[str, Column]:
    """Return the ordered validation checks for raw safety rows, keyed by rejection reason."""
    duration = coalesce(to_number(col("event_duration_days")), lit(0.0))
    return {
        "too_long": duration <= rules.MAX_EVENT_DAYS,
        "null_key": all_not_null(ENROLLMENT_KEYS),
    }


def filter_valid_rows(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """Return the rows that pass every check."""
    for check in checks.values():
        df = df.filter(check)
    return df


def first_failed_check(checks: dict[str, Column]) -> Column:
    """Return the name of the first check a row fails, or null if it passes all checks."""
    return coalesce(
        *(when(check, None).otherwise(name) for name, check in checks.items())
    )


def clean_trials(
    trials: DataFrame, profile: CleaningProfile, start_date: Column | None = None
) -> DataFrame:
    """Deduplicate and cast trial rows, keeping the first row per enrollment that passes the profile's checks.

    Enrollment days are counted from ``start_date``, which defaults to the earliest date before filtering.
    """
    df = conform_to_feed_schema(trials, TRIALS)
    cleaned_df = cast_measurements(
        first_per_key(
            filter_valid_rows(df, trial_checks(profile)),
            ENROLLMENT_KEYS,
            get_arrival_columns(df),
        )
    )
    if not profile.strict:
        return cleaned_df
    return with_enrollment_days(
        cleaned_df, first_enrollment_day(trials) if start_date is None else start_date
    )


def clean_safety(events: DataFrame, profile: CleaningProfile) -> DataFrame:
    """Validate, cast and deduplicate events, keeping the arrival columns of each event's first occurrence."""
    df = conform_to_feed_schema(events, SAFETY)
    arrival_columns = get_arrival_columns(df)
    conversions = {"event_duration_days": to_number(col("event_duration_days"))}
    if profile.strict:
        conversions["severity"] = titled_severity(col("severity"))
    valid_df = filter_valid_rows(df, event_checks()).withColumns(conversions)
    if len(arrival_columns) == 1:
        deduplicated_df = valid_df.groupBy(*SAFETY.columns).agg(
            F.min(arrival_columns[0]).alias(arrival_columns[0])
        )
    else:
        deduplicated_df = first_per_key(valid_df, SAFETY.columns, arrival_columns)
    return deduplicated_df.select(*arrival_columns, *SAFETY.columns)
