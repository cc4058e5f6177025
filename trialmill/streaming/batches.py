"""Helpers for streaming Parquet tables and processing each micro-batch exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from trialmill.runtime import freeing_scratch
from trialmill.sources.warehouse import Table

LOAD_PREFIX = "stream_"
BATCHES_PER_COMPACTION = 32


def read_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Read existing and newly arriving Parquet files at ``path`` as a stream."""
    # Spark treats a plain path as a directory, whereas a glob pattern can also match a single file.
    parent, name = path.rstrip("/").rsplit("/", 1) if "/" in path else (".", path)
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{parent}/{{{name}}}")
    )


def append_batch(table: Table, df: DataFrame, load_id: str) -> None:
    """Append a micro-batch idempotently, periodically compacting small loads to limit the partition count.

    Only the latest batch can be replayed, so the table can drop this stream's earlier load IDs.
    Files replaced by a compaction are retained until the next one, so that in-flight reads can finish.
    """
    table.append(df, load_id)
    stream_prefix, batch_no = load_id.rsplit("_", 1)
    if (int(batch_no) + 1) % BATCHES_PER_COMPACTION == 0:
        table.expire()
        table.compact(
            forget=lambda committed_id: committed_id.startswith(stream_prefix)
            and committed_id != load_id
        )


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger interval. Without an interval, the stream processes available data and stops."""

    checkpoint: str
    interval: str | None = None

    def start(
        self,
        stream_df: DataFrame,
        batch_handler: Callable[[DataFrame, str], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``batch_handler`` with each micro-batch and a load ID that is stable across replays."""

        def handle_batch(batch_df: DataFrame, batch_no: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            with freeing_scratch(batch_df.sparkSession):
                batch_handler(batch_df, f"{LOAD_PREFIX}{query_id}_{batch_no}")

        return self.write(
            stream_df.writeStream.outputMode(mode).foreachBatch(handle_batch)
        )

    def write(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a streaming query with this trigger and checkpoint location."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return writer.trigger(**trigger).start(checkpointLocation=self.checkpoint)

    def of_stage(self, name: str) -> "Schedule":
        """Return a schedule with a separate checkpoint for one stage of a streaming pipeline."""
        return Schedule(f"{self.checkpoint}/{name}", self.interval)
