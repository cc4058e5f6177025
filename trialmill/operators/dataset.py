"""The model-ready dataset: every distinct, labelled safety event with its enrollment and risk features."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number

from trialmill.functions.risk import normalize_severity, build_risk_features
from trialmill.operators.cleaning import CleaningProfile, clean_safety, clean_trials
from trialmill.operators.keyed import all_not_null, lookup
from trialmill.schema import ARRIVAL_COLUMNS, ENROLLMENT_KEYS, get_arrival_columns

REQUIRED_MEASUREMENTS = ("age", "bmi", "dosage_mg", "biomarker_level")


def is_labelled() -> Column:
    """Check whether an event has a recognized severity."""
    return normalize_severity(col("severity")).isNotNull()


def has_required_measurements() -> Column:
    """Check whether a cleaned enrollment has all measurements needed to derive features."""
    return all_not_null(REQUIRED_MEASUREMENTS)


def get_trial_order_columns(df: DataFrame) -> list[str]:
    """Return the prefixed arrival columns that identify the trial row in a joined DataFrame."""
    available_columns = set(df.columns)
    return [
        f"trial_{name}"
        for name in ARRIVAL_COLUMNS
        if f"trial_{name}" in available_columns
    ]


def join_enrollments(
    events: DataFrame, enrollments: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join cleaned events to cleaned enrollments on the enrollment keys.

    The event's ID is renamed to ``event_id``; the enrollment's arrival columns are prefixed with ``trial_``.
    """
    events = events.withColumnsRenamed(
        {"row_id": "event_id", "id": "event_id", "load_no": "event_load_no"}
    )
    enrollments = enrollments.withColumnsRenamed(
        {name: f"trial_{name}" for name in get_arrival_columns(enrollments)}
    )
    return lookup(events, enrollments, ENROLLMENT_KEYS, how)


def derive_features(joined_df: DataFrame, profile: CleaningProfile) -> DataFrame:
    """Filter to labelled rows with all required measurements and add the profile's features."""
    features = build_risk_features()
    derived_columns = {"severity": normalize_severity(col("severity"))} | {
        name: features[name] for name in profile.features
    }
    valid_df = joined_df.filter(is_labelled() & has_required_measurements())
    return valid_df.withColumns(derived_columns).select(
        *get_arrival_columns(joined_df),
        *profile.columns,
        *get_trial_order_columns(joined_df),
    )


def build_model_dataset(
    trials: DataFrame, events: DataFrame, profile: CleaningProfile
) -> DataFrame:
    """Build the dataset from raw trial and safety rows as a single lazy query plan."""
    joined_df = join_enrollments(
        clean_safety(events, profile), clean_trials(trials, profile)
    )
    return derive_features(joined_df, profile)


def preview(df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first rows ordered by enrollment arrival, then event arrival, with a 1-based ``position``."""
    order_columns = [*get_trial_order_columns(df), *get_arrival_columns(df)]
    head_df = df.orderBy(*order_columns).limit(num_rows)
    other_columns = [name for name in df.columns if name not in order_columns]
    return head_df.select(
        row_number().over(Window.orderBy(*order_columns)).alias("position"),
        *order_columns,
        *other_columns,
    )
