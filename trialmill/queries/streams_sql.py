"""DuckDB SQL for the output tables of ``streams`` after all input is processed."""

from trialmill.queries import common_sql as sql
from trialmill.queries.datasets_sql import FULL_DATASET, IS_CRITICAL
from trialmill.queries.loads_sql import (
    READABLE_TRIAL_LINES,
    REBUILT_SAFETY,
    exists_in_store,
)
from trialmill.queries.quality_sql import IS_LABELLED, NORMALIZED_SEVERITY
from trialmill.schema import SAFETY, TRIALS, Feed


def _build_new_records_sql(feed: Feed, records_sql: str) -> str:
    return f"""
    SELECT * FROM ({records_sql}) s WHERE NOT {exists_in_store(feed)}
    QUALIFY id = min(id) OVER (PARTITION BY {sql.join_fragments(feed.merge_keys)})
        OR {sql.join_fragments(feed.merge_keys, "{} IS NULL".format, " OR ")}"""


STREAMED_TRIALS = _build_new_records_sql(TRIALS, READABLE_TRIAL_LINES)
STREAMED_SAFETY = _build_new_records_sql(SAFETY, REBUILT_SAFETY)

STREAMED_MODEL_ROWS = f"SELECT * EXCLUDE (event_id) FROM ({FULL_DATASET})"

DAILY_SEVERITY_COUNTS = f"""
SELECT created_at::DATE AS landing_day, {NORMALIZED_SEVERITY} AS severity, count(*) AS report_count,
    count(*) FILTER ({IS_CRITICAL}) AS critical_count
FROM ({sql.parse_safety_json("raw_safety", "created_at")})
WHERE {IS_LABELLED} GROUP BY 1, 2"""
