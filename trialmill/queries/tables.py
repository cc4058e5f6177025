"""Readers for the Parquet tables in a data directory, and scratch warehouses backed by those tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import get, lit

from trialmill import schema
from trialmill.plans.inputs import FILES, Source
from trialmill.schema import FEEDS, Feed
from trialmill.sources import filesystem
from trialmill.sources.deliveries import Deliveries
from trialmill.sources.warehouse import Warehouse
from trialmill.streaming.batches import read_stream

SCHEMAS = {
    "source_files": schema.DELIVERY_SCHEMA,
    **{f"raw_{name}": feed.raw_schema for name, feed in FEEDS.items()},
    **{
        f"{layer}_{name}": feed.record_schema
        for layer in ("stg", "psa")
        for name, feed in FEEDS.items()
    },
    "train_cases": schema.CASE_SCHEMA,
    "test_cases": schema.CASE_SCHEMA,
    "score_requests": schema.REQUEST_SCHEMA,
    "eval_predictions": schema.PREDICTION_SCHEMA,
}

# Origin labels for the rows of a sandbox store, indexed by batch number.
ORIGINS = ("psa", "stg", "batch")


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(_path(data_dir, name))


def stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a streaming DataFrame."""
    return read_stream(spark, _path(data_dir, name), SCHEMAS[name])


def read_stores(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the persistent trial and safety stores."""
    return read(spark, data_dir, "psa_trials"), read(spark, data_dir, "psa_safety")


def deliveries(spark: SparkSession, data_dir: str, feed: Feed) -> Deliveries:
    """Return a feed's source files."""
    return Deliveries.from_table(read(spark, data_dir, "source_files"), feed)


def build_file_source(spark: SparkSession, data_dir: str, feed: Feed) -> Source:
    """Build a job's input ``Source`` from a feed's files."""
    return Source(FILES, feed.file_format, deliveries(spark, data_dir, feed))


def create_sandbox(
    spark: SparkSession,
    data_dir: str,
    link: tuple[str, ...] = (),
    copy: tuple[str, ...] = (),
) -> Warehouse:
    """Create a scratch warehouse that exposes the ``link`` tables as is and allows appends to the ``copy`` tables.

    Both sets of tables are read in place, so setup copies no data.
    """
    warehouse = Warehouse.scratch(spark)

    def create_external_table(name: str, alias: str) -> str:
        location = filesystem.qualify_path(spark, _path(data_dir, name))
        return warehouse.table(alias).create(SCHEMAS[name], location=location).name

    for name in link:
        create_external_table(name, name)
    for name in copy:
        lineage_exprs = (
            f"{ORIGINS.index(name.split('_')[0])} AS batch_no, 0L AS record_no"
        )
        warehouse.table(name).start_from(
            f"SELECT *, {lineage_exprs} FROM {create_external_table(name, f'{name}_original')}"
        )
    return warehouse


def row_origin() -> Column:
    """Label each row of a sandbox store with its origin: the existing store, staging or a new batch."""
    return get(lit(list(ORIGINS)), "batch_no").alias("origin")
