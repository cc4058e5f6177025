"""Streaming model scoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from trialmill.ml.model import SeverityModel
from trialmill.operators.merge import absent_rows
from trialmill.plans.scoring import predict_requests, select_rejected_requests
from trialmill.runtime import cached
from trialmill.schema import REQUEST_SCHEMA
from trialmill.sources.requests import parse_requests
from trialmill.sources.warehouse import Table, Warehouse
from trialmill.streaming.batches import Schedule, append_batch

PREDICTIONS_TABLE = "predictions"
REJECTED_REQUESTS_TABLE = "refused_requests"
_PREDICTIONS_SCHEMA = (
    "request_id bigint, record_no int, received_at timestamp_ntz, predicted string"
)


def score_stream(
    warehouse: Warehouse, requests: DataFrame, model_path: str, schedule: Schedule
) -> StreamingQuery:
    """Score or reject each incoming request exactly once, using the model loaded from ``model_path`` at startup."""
    model = SeverityModel.load(warehouse.spark, model_path)
    predictions_table = warehouse.table(PREDICTIONS_TABLE).create(
        _PREDICTIONS_SCHEMA, by_load=True
    )
    rejected_table = warehouse.table(REJECTED_REQUESTS_TABLE).create(
        f"{REQUEST_SCHEMA}, status string", by_load=True
    )

    def score_batch(batch_df: DataFrame, load_id: str) -> None:
        with cached(parse_requests(batch_df)) as parsed_df:
            append_batch(
                predictions_table,
                predict_requests(
                    model, _filter_new_requests(predictions_table, parsed_df)
                ),
                load_id,
            )
            append_batch(
                rejected_table,
                select_rejected_requests(
                    _filter_new_requests(rejected_table, parsed_df)
                ),
                load_id,
            )

    return schedule.start(requests, score_batch)


def _filter_new_requests(table: Table, requests: DataFrame) -> DataFrame:
    """Return requests not yet in the table. IDs are increasing, so a range filter lets the scan skip most data."""
    if not table.loads():
        return requests
    min_id, max_id = requests.agg(F.min("request_id"), F.max("request_id")).collect()[0]
    return absent_rows(
        requests,
        table.read().filter(col("request_id").between(min_id, max_id)),
        ["request_id"],
    )
