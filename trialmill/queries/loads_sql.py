"""DuckDB SQL equivalents of the queries in ``loads``."""

from trialmill.queries import common_sql as sql
from trialmill.queries import files_sql
from trialmill.schema import SAFETY, TRIALS, Feed


def exists_in_store(
    feed: Feed, match_template: str = "p.{0} = s.{0}", columns: tuple[str, ...] = ()
) -> str:
    """Build an EXISTS predicate matching PSA row ``p`` to source row ``s`` on ``columns`` (default: merge keys)."""
    conditions = sql.join_fragments(
        columns or feed.merge_keys, match_template.format, " AND "
    )
    return f"EXISTS (SELECT 1 FROM psa_{feed.name} p WHERE {conditions})"


def _store_after_merge_sql(
    feed: Feed,
    batch_sql: str,
    source_id_column: str,
    position_column: str | None = None,
) -> str:
    columns = sql.join_fragments(feed.columns)
    default_position_sql, batch_position_sql = (
        (f"0::BIGINT AS {position_column},", f"{position_column},")
        if position_column
        else ("", "")
    )
    return f"""
    SELECT 'psa' AS origin, row_id AS source_id, {default_position_sql} {columns} FROM psa_{feed.name}
    UNION ALL
    SELECT * FROM (
        SELECT 'stg', row_id, {default_position_sql} {columns} FROM stg_{feed.name}
        UNION ALL
        SELECT 'batch', {source_id_column}, {batch_position_sql} {columns} FROM ({batch_sql})) s
    WHERE NOT {exists_in_store(feed)}"""


_NULL_SAFE_MATCH = "p.{0} IS NOT DISTINCT FROM s.{0}"

READABLE_TRIAL_LINES = f"""
SELECT id, {sql.TRIAL_COLUMNS} FROM ({files_sql.DECODED_TRIAL_LINES}) WHERE status IN ('ok', 'short')"""

REBUILT_SAFETY = sql.parse_safety_json("raw_safety", "id")

REBUILT_TRIALS = f"""
SELECT id, {sql.join_fragments(TRIALS.columns, lambda name: f"pieces[{TRIALS.columns.index(name) + 1}] AS {name}")}
FROM (SELECT id, string_split(raw_csv, ',') AS pieces FROM raw_trials)
WHERE len(pieces) <= 12"""

PASSED_THROUGH_TRIALS = f"SELECT row_id, {sql.TRIAL_COLUMNS} FROM stg_trials"

TRIALS_AFTER_LANDED_BATCH = _store_after_merge_sql(TRIALS, READABLE_TRIAL_LINES, "id")
SAFETY_AFTER_LANDED_BATCH = _store_after_merge_sql(SAFETY, REBUILT_SAFETY, "id")
TRIALS_AFTER_FILE_BATCH = _store_after_merge_sql(
    TRIALS, files_sql.TRIAL_FILE_RECORDS, "file_id", "record_no"
)
SAFETY_AFTER_FILE_BATCH = _store_after_merge_sql(
    SAFETY, files_sql.SAFETY_FILE_RECORDS, "file_id", "line_no"
)

TWICE_PROMOTED_TRIALS = f"""
SELECT 1 AS run_no, * FROM stg_trials s WHERE NOT {exists_in_store(TRIALS)}
UNION ALL
SELECT 2, * FROM stg_trials WHERE study_id IS NULL OR patient_id IS NULL"""

ONCE_PROMOTED_SAFETY = f"""
SELECT * FROM stg_safety s
WHERE NOT {exists_in_store(SAFETY, _NULL_SAFE_MATCH)}
QUALIFY row_id = min(row_id) OVER (PARTITION BY study_id, patient_id, event_type)"""

CASE_INSENSITIVE_OUTCOMES = f"""
SELECT row_id, study_id, patient_id,
    CASE
        WHEN {exists_in_store(TRIALS)} THEN 'exact_match'
        WHEN {exists_in_store(TRIALS, "lower(p.{0}) = lower(s.{0})")} THEN 'case_match'
        ELSE 'inserted'
    END AS outcome
FROM stg_trials s"""

LOAD_AUDIT = f"""
WITH judged AS (
    SELECT created_at, study_id IS NULL OR patient_id IS NULL OR event_type IS NULL AS null_key,
        created_at = min(created_at) OVER (PARTITION BY study_id, patient_id, event_type)
            AND NOT {exists_in_store(SAFETY)} AS brings_key
    FROM stg_safety s),
loads AS (
    SELECT created_at, count(*) AS offered_rows, count(*) FILTER (null_key OR brings_key) AS inserted_rows,
        count(*) FILTER (null_key) AS null_key_rows
    FROM judged GROUP BY created_at)
SELECT *, offered_rows - inserted_rows AS skipped_rows,
    ((SELECT count(*) FROM psa_safety) + sum(inserted_rows) OVER (ORDER BY created_at))::BIGINT AS stored_rows
FROM loads"""

SKIPPED_TRIAL_UPDATES = f"""
SELECT row_id, {sql.KEYS},
    if({exists_in_store(TRIALS, _NULL_SAFE_MATCH, (*TRIALS.merge_keys, "drug_name"))}, 'changed_values', 'new_drug')
        AS reason,
    (SELECT count(*) FROM psa_trials p WHERE p.study_id = s.study_id AND p.patient_id = s.patient_id)
        AS stored_rows
FROM stg_trials s
WHERE {exists_in_store(TRIALS)} AND NOT {exists_in_store(TRIALS, _NULL_SAFE_MATCH, tuple(TRIALS.columns))}"""

RELOADED_SAFETY_TABLE = "SELECT 'psa' AS origin, * FROM psa_safety UNION ALL SELECT 'stg', * FROM stg_safety"
