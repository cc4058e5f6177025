"""Cleaned tables and data quality reports on the rows that cleaning drops."""

from pyspark.sql import DataFrame, SparkSession

from trialmill.functions.risk import build_risk_features
from trialmill.operators import audits, cleaning
from trialmill.operators.cleaning import BASIC, FULL
from trialmill.queries import tables


def clean_trials_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast trial columns, keep the first valid row per enrollment and add the days since the earliest enrollment."""
    return cleaning.clean_trials(tables.read(spark, data_dir, "psa_trials"), FULL)


def clean_trials_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast numeric columns and keep the first row per enrollment, without range checks."""
    return cleaning.clean_trials(tables.read(spark, data_dir, "psa_trials"), BASIC)


def clean_safety_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, deduplicated events with the severity normalized to title case."""
    events = cleaning.clean_safety(tables.read(spark, data_dir, "psa_safety"), FULL)
    return events.withColumnRenamed("row_id", "event_id")


def clean_safety_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, deduplicated events with the severity left unchanged."""
    events = cleaning.clean_safety(tables.read(spark, data_dir, "psa_safety"), BASIC)
    return events.withColumnRenamed("row_id", "event_id")


def trial_risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive risk features for every trial row, including invalid rows."""
    trials = tables.read(spark, data_dir, "psa_trials")
    typed_trials = cleaning.with_enrollment_days(
        cleaning.cast_measurements(trials), cleaning.first_enrollment_day(trials)
    )
    features = build_risk_features()
    feature_names = ("age_group", "bmi_category", "high_biomarker", "high_dosage")
    return typed_trials.select(
        "row_id",
        *(features[name].alias(name) for name in feature_names),
        "enrollment_days"
    )


def trial_coercion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that casting coerces to null, per study and column."""
    return audits.coercion_report(tables.read(spark, data_dir, "psa_trials"))


def rejected_trial_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trial rows dropped by the full cleaning profile, with the rejection reason."""
    return audits.rejected_trials(tables.read(spark, data_dir, "psa_trials"))


def rejected_safety_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the safety rows excluded from the full dataset, with the rejection reason."""
    return audits.rejected_events(*tables.read_stores(spark, data_dir))


def conflicting_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrollments whose rows have conflicting values that deduplication would hide."""
    return audits.enrollment_conflicts(tables.read(spark, data_dir, "psa_trials"))


def join_coverage_by_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the join's matched and unmatched events and enrollments per study."""
    return audits.join_coverage(*tables.read_stores(spark, data_dir))


def build_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count after each stage of the full and basic dataset builds."""
    return audits.stage_counts(*tables.read_stores(spark, data_dir))


def compare_dataset_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that differ between the full and basic dataset builds."""
    return audits.profile_differences(*tables.read_stores(spark, data_dir))
