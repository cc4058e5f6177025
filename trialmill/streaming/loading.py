"""Streaming file landing and ingestion."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    lit,
    localtimestamp,
    raise_error,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from trialmill.errors import InputError
from trialmill.operators.keyed import cluster_by_keys, lookup, prefilter_by_keys
from trialmill.operators.merge import MergeRule, absent_rows
from trialmill.plans.ingestion import with_batch_metadata, publish_store_view
from trialmill.plans.inputs import select_corrupt_records
from trialmill.plans.landing import get_position_column, extract_raw_rows
from trialmill.runtime import cached, materialize
from trialmill.schema import Feed, get_arrival_columns
from trialmill.sources import filesystem
from trialmill.sources.decoding import decode_raw, filter_valid_records
from trialmill.sources.deliveries import Deliveries
from trialmill.sources.warehouse import LOAD_COLUMNS, Table, Warehouse
from trialmill.streaming.batches import LOAD_PREFIX, Schedule, append_batch

# Sentinel for streamed rows, which bypass structured staging and so have no staging batch.
STREAMED_BATCH_NO = -1
# Exclusive upper bound on the number of lines in a source file.
_IDS_PER_FILE = 2**31
_ORIGIN_COLUMNS = ("row_id", "record_no")


def land_stream(
    source_files: DataFrame, feed: Feed, target: Table, schedule: Schedule
) -> StreamingQuery:
    """Append raw rows from incoming files to a raw staging table. This stream must be the table's only writer.

    Spark's file sink commits each batch exactly once, and readers see only committed batches. Each row includes its
    source file, position and the file's ``landed_at``. Row IDs depend only on file ID and position, so they are
    stable across restarts and arrival orders. For file IDs from 0 to 2^32, row IDs increase by file ID and then
    position; rows from other files get a negative hash.
    """
    raw_df = extract_raw_rows(
        Deliveries.from_table(source_files, feed, keep=("landed_at",)), feed
    )
    file_id = col("file_id")
    position = col(get_position_column(feed))
    ordered_id = when(
        file_id.between(0, 2**63 // _IDS_PER_FILE - 1),
        file_id * _IDS_PER_FILE + position,
    )
    raw_df = raw_df.select(
        ordered_id.otherwise(xxhash64(file_id, position).bitwiseOR(-(2**63))).alias(
            "id"
        ),
        feed.raw_column,
        convert_timezone(None, lit("UTC"), localtimestamp()).alias("created_at"),
        *[name for name in raw_df.columns if name != feed.raw_column],
    )
    output_path = target.create(raw_df.schema).location()
    if (
        not filesystem.exists(target.spark, f"{output_path}/_spark_metadata")
        and target.read().inputFiles()
    ):
        raise InputError(
            f"{target.name} holds rows that no stream has landed; name another table."
        )
    return schedule.write(
        raw_df.writeStream.format("parquet").option("path", output_path)
    )


def read_landed(
    landing_table: Table, feed: Feed, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream the committed rows of a ``land_stream`` table, identified by file ID and position within the file."""
    reader = landing_table.spark.readStream.schema(landing_table.read().schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    record_no = col(get_position_column(feed)).alias("record_no")
    return reader.parquet(landing_table.location()).select(
        "file_id", record_no, feed.raw_column, "created_at"
    )


def ingest_stream(
    warehouse: Warehouse, feed: Feed, raw_df: DataFrame, schedule: Schedule
) -> StreamingQuery:
    """Decode incoming raw rows and merge them into the store, keeping the row with the lowest ID per merge key.

    Rows written by batch jobs are never modified. Rows with a null in any key column never match and are all inserted.
    A row without an ID fails the query. Each micro-batch reads stored keys only for its own studies and shuffles only
    the matching rows.
    """
    store = warehouse.store(feed).create(feed.table_schema, by_load=True)
    merge_keys = feed.merge_keys
    publish_store_view(store)

    def merge_batch(batch_df: DataFrame, load_id: str) -> None:
        with cached(decode_raw(batch_df, feed)) as decoded_df:
            append_batch(
                warehouse.quarantine(feed), select_corrupt_records(decoded_df), load_id
            )
            valid_df = with_batch_metadata(
                filter_valid_records(decoded_df), STREAMED_BATCH_NO
            )
            existing_df = prefilter_by_keys(store.read(), valid_df, merge_keys).select(
                *merge_keys, *_ORIGIN_COLUMNS, *LOAD_COLUMNS
            )
            if any(
                committed_id.startswith(LOAD_PREFIX) for committed_id in store.loads()
            ):
                existing_df = materialize(existing_df)
                superseded_df = _find_superseded_rows(existing_df, valid_df, merge_keys)
                store.withdraw(superseded_df, _ORIGIN_COLUMNS)
                existing_df = existing_df.join(
                    superseded_df, ["load_no", *_ORIGIN_COLUMNS], "left_anti"
                )
            new_df = absent_rows(
                valid_df, existing_df, merge_keys, MergeRule(once_per_key=True)
            )
            append_batch(store, cluster_by_keys(new_df, merge_keys), load_id)

    missing_id_error = raise_error(
        f"A raw {feed.name} row has no id, so it has no place in the order of arrival."
    )
    return schedule.start(
        raw_df.withColumns(
            {
                name: coalesce(name, missing_id_error)
                for name in get_arrival_columns(raw_df)
            }
        ),
        merge_batch,
    )


def _find_superseded_rows(
    existing_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return previously streamed rows superseded by an incoming row with the same key and a lower ID."""
    streamed_df = existing_df.filter(col("load_id").startswith(LOAD_PREFIX))
    origin = struct(*_ORIGIN_COLUMNS)
    min_origin_df = incoming_df.groupBy(*keys).agg(F.min(origin).alias("rival"))
    return materialize(
        lookup(streamed_df, min_origin_df, keys)
        .filter(col("rival") < origin)
        .select(*_ORIGIN_COLUMNS, *LOAD_COLUMNS)
    )


def start_file_ingestion(
    warehouse: Warehouse, feed: Feed, source_files: DataFrame, schedule: Schedule
) -> list[StreamingQuery]:
    """Land incoming files in ``landed_<feed>`` and ingest that table, using two independently restartable queries.

    Without a trigger interval, ingestion starts after landing has processed all available input.
    """
    landing_table = warehouse.table(f"landed_{feed.name}")
    landing_query = land_stream(
        source_files, feed, landing_table, schedule.of_stage(f"land_{feed.name}")
    )
    if not schedule.interval:
        landing_query.awaitTermination()
    ingestion_query = ingest_stream(
        warehouse,
        feed,
        read_landed(landing_table, feed),
        schedule.of_stage(f"ingest_{feed.name}"),
    )
    return [landing_query, ingestion_query]
