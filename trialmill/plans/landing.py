"""Jobs that land delivered files in raw staging or convert them to other formats."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from trialmill.functions.text import strip
from trialmill.functions.values import current_timestamp_literal
from trialmill.plans.inputs import open_deliveries, quarantine_corrupt_records
from trialmill.runtime import run_concurrently, materialize
from trialmill.schema import TRIALS, Feed, with_source_names
from trialmill.sources import folders
from trialmill.sources.decoding import decode_files
from trialmill.sources.deliveries import Deliveries
from trialmill.sources.warehouse import Warehouse

# Reserve an id range of this size for each file so rows can be numbered without a shuffle.
IDS_PER_FILE = 10**12
_MAX_ID = 2**63 - 1


def get_position_column(feed: Feed) -> str:
    """Return the name of the column that holds a landed row's position in its source file."""
    return "line_no" if feed is TRIALS else "doc_no"


def extract_raw_rows(deliveries: Deliveries, feed: Feed) -> DataFrame:
    """Extract raw rows from the files: trimmed trial lines without headers, or one safety document per row."""
    if feed is TRIALS:
        lines = deliveries.lines().filter(col("line_no") > 1)
        return lines.withColumn(feed.raw_column, strip(col("line"))).drop("line")
    return deliveries.json_documents().withColumnRenamed("document", feed.raw_column)


def land_files(
    warehouse: Warehouse,
    feed: Feed,
    files: str | Deliveries,
    table_name: str | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Overwrite a raw staging table with the undecoded contents of the delivered files.

    Ids increase in file and row order. If there are no files, the table is unchanged. Returns the landed rows with
    their source file and position. Use ``file_glob`` to match files with a non-standard extension.
    """
    deliveries = open_deliveries(warehouse, feed, files, file_glob)
    table = warehouse.table(table_name) if table_name else warehouse.raw(feed)
    position_column = get_position_column(feed)
    raw_df = extract_raw_rows(deliveries, feed).withColumn(
        "created_at", current_timestamp_literal("UTC")
    )

    min_file_id, max_file_id = (
        deliveries.file_ids().agg(F.min("file_id"), F.max("file_id")).collect()[0]
    )
    if min_file_id is None:
        return raw_df.withColumn("id", lit(None).cast("bigint"))
    stride = min(IDS_PER_FILE, _MAX_ID // (max_file_id - min_file_id + 1))
    if stride >= deliveries.max_lines_per_file:
        raw_df = raw_df.withColumn(
            "id", (col("file_id") - min_file_id) * stride + col(position_column)
        )
    else:
        raw_df = raw_df.orderBy("file_id", position_column).withColumn(
            "id", monotonically_increasing_id() + 1
        )
    return table.create(feed.raw_schema).replace(raw_df)


def read_files(
    warehouse: Warehouse, feed: Feed, files: str | Deliveries, strict: bool = False
) -> DataFrame:
    """Read the valid records from delivered files as strings, sending corrupt ones to the feed's quarantine."""
    decoded = materialize(decode_files(open_deliveries(warehouse, feed, files), feed))
    return quarantine_corrupt_records(decoded, warehouse.quarantine(feed), strict)


def export_records(records: DataFrame, output_folder: str) -> None:
    """Overwrite the ``jsonl`` and ``tsv`` subfolders with the records, using their source column names."""
    records = with_source_names(records)
    run_concurrently(
        records.sparkSession,
        [
            lambda: folders.write_json_lines(records, f"{output_folder}/jsonl"),
            lambda: folders.write_csv(records, f"{output_folder}/tsv", separator="\t"),
        ],
    )
