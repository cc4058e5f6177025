"""Streaming jobs, each run until all available input is processed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from trialmill.queries import tables
from trialmill.queries.models import train_and_save_model
from trialmill.runtime import run_concurrently, scratch_folder
from trialmill.schema import SAFETY, TRIALS, Feed
from trialmill.sources.warehouse import LOAD_COLUMNS, Warehouse
from trialmill.streaming import events, loading, scoring
from trialmill.streaming.batches import LOAD_PREFIX, Schedule


def _make_available_now_schedule(spark: SparkSession) -> Schedule:
    return Schedule(scratch_folder(spark, "stream"))


def _run_landing_stream(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    target = Warehouse.scratch(spark).table(f"landed_{feed.name}")
    loading.land_stream(
        tables.stream(spark, data_dir, "source_files"),
        feed,
        target,
        _make_available_now_schedule(spark),
    ).awaitTermination()
    return target.read()


def stream_land_trial_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trial files into raw staging and return the staging table."""
    return _run_landing_stream(spark, data_dir, TRIALS).select(
        "file_id", "line_no", "raw_csv", "landed_at"
    )


def stream_land_safety_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream safety files of any JSON layout into raw staging and return the staging table."""
    return _run_landing_stream(spark, data_dir, SAFETY).select(
        "file_id", "doc_no", "layout", "raw_json", "landed_at"
    )


def _run_ingest_stream(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    warehouse = tables.create_sandbox(spark, data_dir, copy=(f"psa_{feed.name}",))
    raw_stream = tables.stream(spark, data_dir, f"raw_{feed.name}")
    loading.ingest_stream(
        warehouse, feed, raw_stream, _make_available_now_schedule(spark)
    ).awaitTermination()
    inserted_df = (
        warehouse.store(feed).read().filter(col("load_id").startswith(LOAD_PREFIX))
    )
    return inserted_df.select(col("row_id").alias("id"), *feed.columns)


def stream_ingest_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw trial lines into the store and return the inserted rows, deduplicated by study and patient."""
    return _run_ingest_stream(spark, data_dir, TRIALS)


def stream_ingest_safety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw safety documents into the store and return the inserted rows, deduplicated by merge key."""
    return _run_ingest_stream(spark, data_dir, SAFETY)


def stream_files_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both feeds from source files through raw staging into the stores and return the inserted rows."""
    warehouse = tables.create_sandbox(
        spark, data_dir, copy=("psa_trials", "psa_safety")
    )
    schedule = _make_available_now_schedule(spark)

    def ingest_feed(feed: Feed) -> DataFrame:
        for query in loading.start_file_ingestion(
            warehouse, feed, tables.stream(spark, data_dir, "source_files"), schedule
        ):
            query.awaitTermination()
        inserted_df = (
            warehouse.store(feed).read().filter(col("load_id").startswith(LOAD_PREFIX))
        )
        lineage_columns = col("row_id").alias("file_id"), col("record_no").alias(
            "position"
        )
        return inserted_df.select(
            lit(feed.name).alias("dataset"), *lineage_columns, *feed.columns
        )

    trials, safety = run_concurrently(
        spark, [partial(ingest_feed, TRIALS), partial(ingest_feed, SAFETY)]
    )
    return trials.unionByName(safety, allowMissingColumns=True)


def stream_model_ready_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the model-ready table from the safety event stream and return the table."""
    target = Warehouse.scratch(spark).table("model_ready_live")
    safety_stream = tables.stream(spark, data_dir, "psa_safety")
    trials = tables.read(spark, data_dir, "psa_trials")
    events.model_rows_stream(
        safety_stream, trials, target, _make_available_now_schedule(spark)
    ).awaitTermination()
    return target.read().drop(*LOAD_COLUMNS)


def stream_daily_severity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed safety reports by landing day and severity and return the final counts."""
    target = Warehouse.scratch(spark).table("daily_severity_counts")
    events.daily_severity_stream(
        tables.stream(spark, data_dir, "raw_safety"),
        target,
        _make_available_now_schedule(spark),
    ).awaitTermination()
    return target.read()


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streamed requests with a saved model and return the predictions table."""
    warehouse = Warehouse.scratch(spark)
    requests = tables.stream(spark, data_dir, "score_requests")
    scoring.score_stream(
        warehouse,
        requests,
        train_and_save_model(spark, data_dir),
        _make_available_now_schedule(spark),
    ).awaitTermination()
    return warehouse.table(scoring.PREDICTIONS_TABLE).read().drop(*LOAD_COLUMNS)
