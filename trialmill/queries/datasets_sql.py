"""DuckDB SQL equivalents of the queries in ``datasets``."""

from trialmill.operators.cleaning import FULL
from trialmill.queries import common_sql as sql
from trialmill.queries import quality_sql as quality
from trialmill.queries.files_sql import SAFETY_FILE_RECORDS, TRIAL_FILE_RECORDS
from trialmill.queries.loads_sql import REBUILT_SAFETY, REBUILT_TRIALS, exists_in_store
from trialmill.schema import MEASUREMENTS, SAFETY, TRIALS, Feed

IS_CRITICAL = "event_type IN ('Cardiac Arrest', 'Respiratory Failure', 'Seizure')"

_BASIC_COLUMNS = f"""{sql.TRIAL_COLUMNS}, event_type, {quality.NORMALIZED_SEVERITY} AS severity,
    event_duration_days, hospitalized, {quality.HIGH_FLAGS}"""


def _full_dataset_sql(
    trials_sql: str, trial_order: str, events_sql: str, event_order: str
) -> str:
    return f"""
    WITH typed_trials AS (
        SELECT * REPLACE (
            {sql.join_fragments(MEASUREMENTS, lambda name: f"{sql.number(name)} AS {name}")},
            {sql.parse_date("enrolled_date")} AS enrolled_date)
        FROM ({trials_sql})),
    enrollments AS (
        SELECT {sql.TRIAL_COLUMNS}, (SELECT min(enrolled_date) FROM typed_trials) AS first_day
        FROM typed_trials WHERE bmi BETWEEN 15 AND 50 AND biomarker_level IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {sql.KEYS} ORDER BY {trial_order}) = 1),
    typed_events AS (
        SELECT * REPLACE (
            {sql.number("event_duration_days")} AS event_duration_days, {quality.NORMALIZED_SEVERITY} AS severity)
        FROM ({events_sql}) WHERE {quality.IS_LABELLED}),
    distinct_events AS (
        SELECT * FROM typed_events WHERE (event_duration_days > 365) IS NOT TRUE
        QUALIFY row_number() OVER (PARTITION BY {sql.SAFETY_COLUMNS} ORDER BY {event_order}) = 1)
    SELECT {event_order}, {sql.TRIAL_COLUMNS},
        if(first_day IS NULL, 0, enrolled_date - first_day) AS enrollment_days,
        event_type, severity, event_duration_days, hospitalized,
        {quality.AGE_GROUP}, {quality.HIGH_FLAGS}, if({IS_CRITICAL}, 1, 0) AS critical_event, {quality.BMI_CATEGORY}
    FROM distinct_events JOIN enrollments USING ({sql.KEYS})
    WHERE age IS NOT NULL AND dosage_mg IS NOT NULL"""


_STORED_EVENTS = "SELECT row_id AS event_id, * FROM psa_safety"
_LANDED_EVENTS = f"SELECT id AS event_id, * FROM ({REBUILT_SAFETY})"

FULL_DATASET = _full_dataset_sql(
    "SELECT * FROM psa_trials", "row_id", _STORED_EVENTS, "event_id"
)
FULL_DATASET_FROM_FILES = _full_dataset_sql(
    TRIAL_FILE_RECORDS, "file_id, record_no", SAFETY_FILE_RECORDS, "file_id, line_no"
)
FULL_DATASET_FROM_STAGING = _full_dataset_sql(
    REBUILT_TRIALS, "id", _LANDED_EVENTS, "event_id"
)
FULL_DATASET_MIXED_SOURCES = _full_dataset_sql(
    TRIAL_FILE_RECORDS, "file_id, record_no", _LANDED_EVENTS, "event_id"
)

UNSPLIT_TRAINING_DATASET = f"""
SELECT event_id, {_BASIC_COLUMNS} FROM {quality.LIGHTLY_JOINED} WHERE {quality.IS_USABLE}"""


def _merged_store_sql(feed: Feed) -> str:
    return f"""(
    SELECT * REPLACE ({{origin: 'psa', id: row_id}} AS row_id) FROM psa_{feed.name}
    UNION ALL
    SELECT * REPLACE ({{origin: 'stg', id: row_id}} AS row_id) FROM stg_{feed.name} s WHERE NOT {exists_in_store(feed)})"""


NEW_TRAINING_ROWS = f"""
SELECT event_id.origin AS origin, event_id.id AS event_id, {_BASIC_COLUMNS}
FROM ({quality.build_distinct_events_sql(_merged_store_sql(SAFETY))}) JOIN ({quality.build_basic_trials_sql(_merged_store_sql(TRIALS))}) USING ({sql.KEYS})
WHERE {quality.IS_USABLE}
EXCEPT SELECT 'psa', * FROM ({UNSPLIT_TRAINING_DATASET})"""

LATEST_SNAPSHOT = """
SELECT *, (SELECT count(*) FROM train_cases) + (SELECT count(*) FROM test_cases) AS history_rows
FROM (SELECT * FROM test_cases UNION ALL SELECT * FROM train_cases WHERE NOT EXISTS (SELECT 1 FROM test_cases))"""

SEVERITY_DISTRIBUTION = f"""
SELECT severity, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share,
    row_number() OVER (ORDER BY count(*) DESC, severity)::INT AS position
FROM ({FULL_DATASET}) GROUP BY severity"""

_FEATURE_VALUES = "SELECT '{0}' AS feature, coalesce({0}::VARCHAR, 'none') AS feature_value, severity FROM dataset"

SEVERITY_BY_RISK_GROUP = f"""
WITH dataset AS ({FULL_DATASET})
SELECT feature, feature_value, severity, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY feature, feature_value) AS share
FROM ({sql.union(FULL.features, _FEATURE_VALUES.format)})
GROUP BY feature, feature_value, severity"""

DATASET_PREVIEW = f"""
SELECT row_number() OVER (ORDER BY t.row_id, event_id)::INT AS position, t.row_id AS trial_row_id, d.*
FROM ({FULL_DATASET}) d JOIN ({quality.STRICTLY_CLEANED_TRIALS}) t USING ({sql.KEYS})
QUALIFY position <= 5"""
