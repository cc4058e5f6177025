"""Queries that validate, land, read and convert source files and scoring requests."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, lit

from trialmill.operators.split import TEST, TRAIN
from trialmill.plans import landing
from trialmill.queries import tables
from trialmill.runtime import run_concurrently, scratch_folder
from trialmill.schema import (
    CATEGORICAL_COLUMNS,
    MEASUREMENTS,
    SAFETY,
    TRIALS,
    Feed,
    with_column_names,
    with_source_names,
)
from trialmill.sources import decoding, deliveries, folders, requests
from trialmill.sources.warehouse import Warehouse


def validate_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each source file belongs to a known feed, uses that feed's format and is not empty."""
    classified_df = deliveries.classify_files(
        tables.read(spark, data_dir, "source_files")
    )
    return classified_df.select(
        "file_id", "dataset", "file_format", "line_count", "status"
    )


def trial_file_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, extra, renamed and reordered columns in each trial file."""
    return deliveries.detect_header_drift(tables.deliveries(spark, data_dir, TRIALS))


def land_trial_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the trial files in raw staging and return one row per landed line."""
    landed_df = landing.land_files(
        Warehouse.scratch(spark), TRIALS, tables.deliveries(spark, data_dir, TRIALS)
    )
    return landed_df.select("file_id", "line_no", "raw_csv")


def land_safety_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land safety files of any JSON layout in raw staging and return one row per landed document."""
    landed_df = landing.land_files(
        Warehouse.scratch(spark), SAFETY, tables.deliveries(spark, data_dir, SAFETY)
    )
    return landed_df.select("file_id", "doc_no", "layout", "raw_json")


def read_trial_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all trial files into the twelve-column trial schema, quarantining malformed records."""
    return landing.read_files(
        Warehouse.scratch(spark), TRIALS, tables.deliveries(spark, data_dir, TRIALS)
    )


def read_safety_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all safety files as JSON Lines into the seven-column safety schema, quarantining malformed lines."""
    return landing.read_files(
        Warehouse.scratch(spark), SAFETY, tables.deliveries(spark, data_dir, SAFETY)
    )


def quarantined_file_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined file records of both feeds, for sites to correct and resubmit."""
    warehouse = Warehouse.scratch(spark)

    def get_quarantined_records(feed: Feed) -> DataFrame:
        landing.read_files(warehouse, feed, tables.deliveries(spark, data_dir, feed))
        quarantined_df = (
            warehouse.quarantine(feed).read().withColumnRenamed("row_id", "file_id")
        )
        return quarantined_df.select(
            lit(feed.name).alias("dataset"),
            "file_id",
            "record_no",
            "problem",
            "raw_text",
        )

    trials_df, safety_df = run_concurrently(
        spark,
        [
            partial(get_quarantined_records, TRIALS),
            partial(get_quarantined_records, SAFETY),
        ],
    )
    return trials_df.union(safety_df)


def decode_trial_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each landed trial line as quoted CSV, adding its parse status and naive comma-split field count."""
    return decoding.classify_trial_lines(tables.read(spark, data_dir, "raw_trials"))


def convert_trial_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the trial files to JSON Lines and TSV, and read both back."""
    records_df = read_trial_files(spark, data_dir)
    output_dir = scratch_folder(spark, "converted")
    landing.export_records(records_df, output_dir)
    json_df = with_column_names(
        folders.read_json_lines(
            spark, f"{output_dir}/jsonl", with_source_names(records_df).schema
        )
    )
    tsv_df = folders.read_csv(
        spark,
        f"{output_dir}/tsv",
        {"file_id": "bigint", "record_no": "bigint"},
        separator="\t",
    )
    return json_df.select(lit("jsonl").alias("output_format"), "*").union(
        tsv_df.select(lit("tsv"), "*")
    )


def case_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the train and test cases to CSV and return the labelled cases as the downstream job reads them."""
    output_dir = scratch_folder(spark, "cases")

    def roundtrip_split(split_name: str) -> DataFrame:
        folders.write_csv(
            tables.read(spark, data_dir, f"{split_name}_cases"),
            f"{output_dir}/{split_name}",
        )
        return folders.read_cases(spark, f"{output_dir}/{split_name}").select(
            lit(split_name).alias("split"), "*"
        )

    train_df, test_df = run_concurrently(
        spark, [partial(roundtrip_split, TRAIN), partial(roundtrip_split, TEST)]
    )
    return train_df.union(test_df)


def validate_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each distinct request as a health check, unsupported, malformed or valid, and count its records."""
    parsed_df = requests.parse_requests(tables.read(spark, data_dir, "score_requests"))
    return parsed_df.select(
        "request_id",
        "status",
        coalesce(array_size("records"), lit(0)).alias("record_count"),
    )


def align_score_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the records of all valid requests to the declared feature schema."""
    parsed_df = requests.parse_requests(tables.read(spark, data_dir, "score_requests"))
    return requests.align_request_records(
        parsed_df, CATEGORICAL_COLUMNS, MEASUREMENTS
    ).drop("received_at")
