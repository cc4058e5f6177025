"""Queries that build, publish, profile and split the model-ready datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from trialmill.functions.values import map_lookup
from trialmill.operators import labels, split
from trialmill.operators.cleaning import BASIC, FULL
from trialmill.operators.dataset import build_model_dataset, preview
from trialmill.plans import datasets
from trialmill.plans.inputs import STAGING, STORE, Source
from trialmill.plans.snapshots import append_snapshot
from trialmill.queries import tables
from trialmill.rules import LABEL
from trialmill.runtime import scratch_folder
from trialmill.schema import SAFETY, TRIALS
from trialmill.sources.warehouse import Warehouse


def _build(warehouse: Warehouse, trials: Source, safety: Source) -> DataFrame:
    return datasets.build_dataset(
        warehouse, trials, safety, warehouse.folder("split")
    ).rows.drop("split")


def build_full_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, publish and split the full dataset from the PSA tables, returning one row per event."""
    warehouse = tables.create_sandbox(
        spark, data_dir, link=("psa_trials", "psa_safety")
    )
    return _build(warehouse, Source(STORE, "csv"), Source(STORE, "json"))


def build_full_dataset_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full dataset directly from the source files."""
    trials, safety = (
        tables.build_file_source(spark, data_dir, feed) for feed in (TRIALS, SAFETY)
    )
    return _build(Warehouse.scratch(spark), trials, safety)


def build_full_dataset_from_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild both PSA tables from raw staging and build the full dataset."""
    warehouse = tables.create_sandbox(
        spark, data_dir, link=("raw_trials", "raw_safety")
    )
    return _build(warehouse, Source(STAGING, "csv"), Source(STAGING, "json"))


def build_full_dataset_mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full dataset with trials from files and safety events from raw staging."""
    warehouse = tables.create_sandbox(spark, data_dir, link=("raw_safety",))
    return _build(
        warehouse,
        tables.build_file_source(spark, data_dir, TRIALS),
        Source(STAGING, "json"),
    )


def build_training_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the data mart with basic cleaning, returning each event with its train/test assignment."""
    warehouse = tables.create_sandbox(
        spark, data_dir, link=("psa_trials", "psa_safety")
    )
    return datasets.build_training_dataset(warehouse, warehouse.folder("split")).rows


def refresh_dataset_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending loads, refresh the data mart and return the new rows."""
    warehouse = tables.create_sandbox(
        spark, data_dir, copy=("stg_trials", "stg_safety", "psa_trials", "psa_safety")
    )
    return datasets.refresh_training_dataset(warehouse, "waiting").select(
        tables.row_origin(), "event_id", *BASIC.columns
    )


def append_snapshot_latest_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the train cases, then the test cases, and return the latest view with the history row count."""
    history = Warehouse.scratch(spark).table("case_history")
    for table_name in ("train_cases", "test_cases"):
        append_snapshot(history, tables.read(spark, data_dir, table_name))
    history_row_count = history.read().agg(count("*")).scalar()
    return (
        history.read_view()
        .drop("load_time")
        .withColumn("history_rows", history_row_count)
    )


def severity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution of the full dataset, ranked by descending frequency."""
    return labels.class_distribution(
        build_model_dataset(*tables.read_stores(spark, data_dir), FULL)
    )


def severity_by_risk_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution of the full dataset, grouped by derived feature and value."""
    return labels.distribution_by_feature(
        build_model_dataset(*tables.read_stores(spark, data_dir), FULL), FULL.features
    )


def dataset_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the full dataset in arrival order."""
    return preview(build_model_dataset(*tables.read_stores(spark, data_dir), FULL))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an exact stratified split of the labelled cases and return each case's train/test assignment."""
    split_result = datasets.split_cases(
        tables.read(spark, data_dir, "train_cases"), scratch_folder(spark, "split")
    )
    test_quota = map_lookup(
        col(LABEL), split.allocate_test_quotas(split_result.class_counts), "bigint"
    )
    return split_result.rows.select(
        "case_id", LABEL, "split", test_quota.alias("class_test_rows")
    )


def approx_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each class approximately 70/30, keeping assignments stable as data is added."""
    split_df = split.stable_split(
        tables.read(spark, data_dir, "train_cases"), ["case_id"]
    )
    return split_df.select("case_id", LABEL, "split")
