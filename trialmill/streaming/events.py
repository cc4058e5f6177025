"""Streaming queries that maintain tables derived from safety events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from trialmill.functions.risk import normalize_severity, build_risk_features
from trialmill.operators.cleaning import FULL, clean_safety, clean_trials
from trialmill.operators.dataset import (
    derive_features,
    is_labelled,
    has_required_measurements,
    join_enrollments,
)
from trialmill.operators.keyed import cluster_by_keys, prefilter_by_keys
from trialmill.operators.merge import MergeRule, absent_rows
from trialmill.runtime import cached, materialize
from trialmill.schema import ENROLLMENT_KEYS, SAFETY
from trialmill.sources.decoding import decode_safety_documents
from trialmill.sources.warehouse import Table
from trialmill.streaming.batches import Schedule, append_batch


def model_rows_stream(
    events: DataFrame, trials: DataFrame, target: Table, schedule: Schedule
) -> StreamingQuery:
    """Deduplicate incoming events and append their model-ready rows. ``trials`` is cleaned once, at startup."""
    enrollments_df = materialize(
        cluster_by_keys(
            clean_trials(trials, FULL).filter(has_required_measurements()),
            ENROLLMENT_KEYS,
        )
    )

    def build_model_rows(
        clean_events_df: DataFrame, clean_enrollments_df: DataFrame
    ) -> DataFrame:
        return derive_features(
            join_enrollments(clean_events_df, clean_enrollments_df), FULL
        ).select(*FULL.columns)

    def append_new_events(batch_df: DataFrame, load_id: str) -> None:
        with cached(clean_safety(batch_df, FULL)) as incoming_df:
            new_df = incoming_df
            if target.loads():
                existing_df = prefilter_by_keys(
                    target.read(), incoming_df, SAFETY.columns
                )
                new_df = absent_rows(
                    incoming_df, existing_df, SAFETY.columns, MergeRule(null_safe=True)
                )
            features_df = build_model_rows(
                new_df, prefilter_by_keys(enrollments_df, incoming_df, ENROLLMENT_KEYS)
            )
            append_batch(target, cluster_by_keys(features_df, ENROLLMENT_KEYS), load_id)

    target.create(
        build_model_rows(clean_safety(events, FULL), enrollments_df).schema,
        by_load=True,
    )
    return schedule.start(events, append_new_events)


def daily_severity_stream(
    raw_df: DataFrame, target: Table, schedule: Schedule
) -> StreamingQuery:
    """Maintain total and critical report counts by landing day and severity.

    State is only three rows per day, so each batch publishes it in full. Replaced files are kept for one more batch.
    """
    reports_df = decode_safety_documents(raw_df, col("created_at")).filter(
        is_labelled()
    )
    counts_df = reports_df.groupBy(
        col("created_at").cast("date").alias("landing_day"),
        normalize_severity(col("severity")).alias("severity"),
    ).agg(
        count("*").alias("report_count"),
        F.sum(build_risk_features()["critical_event"]).alias("critical_count"),
    )

    def publish_counts(batch_df: DataFrame, _: str) -> None:
        target.expire()
        target.replace(batch_df)

    target.create(counts_df.schema)
    return schedule.start(counts_df, publish_counts, mode="complete")
