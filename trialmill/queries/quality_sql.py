"""DuckDB SQL equivalents of the queries in ``quality``."""

from trialmill.queries import common_sql as sql
from trialmill.schema import ENROLLMENT_KEYS, MEASUREMENTS, TRIALS

_TYPED_MEASUREMENTS = sql.join_fragments(
    MEASUREMENTS, lambda name: f"{sql.number(name)} AS {name}"
)
_TYPED_DURATION = f"{sql.number('event_duration_days')} AS event_duration_days"
_TITLE_CASE_SEVERITY = r"""array_to_string(
    [upper(w[1]) || lower(w[2:]) FOR w IN regexp_extract_all(severity, '(?s)[\p{Lu}\p{Ll}\p{Lt}]+|.')], ''
) AS severity"""

_TRIALS_WITH_ENROLLMENT_DAYS = f"""(
SELECT *, if(min(enrolled_date) OVER () IS NULL, 0, enrolled_date - min(enrolled_date) OVER ()) AS enrollment_days
FROM (SELECT * EXCLUDE (created_at) REPLACE ({_TYPED_MEASUREMENTS}, {sql.parse_date("enrolled_date")} AS enrolled_date)
      FROM psa_trials))"""

AGE_GROUP = """CASE
    WHEN age > 0 AND age <= 45 THEN 'Young' WHEN age > 45 AND age <= 60 THEN 'Middle'
    WHEN age > 60 AND age <= 75 THEN 'Senior' WHEN age > 75 AND age <= 100 THEN 'Elderly' END AS age_group"""
BMI_CATEGORY = """CASE
    WHEN bmi > 0 AND bmi <= 18.5 THEN 'Underweight' WHEN bmi > 18.5 AND bmi <= 25 THEN 'Normal'
    WHEN bmi > 25 AND bmi <= 30 THEN 'Overweight' WHEN bmi > 30 AND bmi <= 100 THEN 'Obese' END AS bmi_category"""
HIGH_FLAGS = "if(biomarker_level > 220, 1, 0) AS high_biomarker, if(dosage_mg > 130, 1, 0) AS high_dosage"
IS_LABELLED = "lower(severity) IN ('mild', 'moderate', 'severe')"
NORMALIZED_SEVERITY = "upper(severity[1]) || lower(severity[2:])"
IS_USABLE = f"{IS_LABELLED} AND age + bmi + dosage_mg + biomarker_level IS NOT NULL"


def build_basic_trials_sql(table: str) -> str:
    """Build SQL that casts the measurements and keeps the first row per enrollment."""
    return f"""
    SELECT * EXCLUDE (created_at) REPLACE ({_TYPED_MEASUREMENTS}) FROM {table}
    WHERE {sql.HAS_KEYS} QUALIFY row_number() OVER (PARTITION BY {sql.KEYS} ORDER BY row_id) = 1"""


def build_distinct_events_sql(table: str, replace_exprs: str = _TYPED_DURATION) -> str:
    """Build SQL that selects the valid, deduplicated events from a table."""
    return f"""
    SELECT min(row_id) AS event_id, {sql.SAFETY_COLUMNS} FROM (SELECT * REPLACE ({replace_exprs}) FROM {table})
    WHERE {sql.HAS_KEYS} AND (event_duration_days > 365) IS NOT TRUE GROUP BY ALL"""


STRICTLY_CLEANED_TRIALS = f"""
SELECT * FROM {_TRIALS_WITH_ENROLLMENT_DAYS}
WHERE {sql.HAS_KEYS} AND bmi BETWEEN 15 AND 50 AND biomarker_level IS NOT NULL
QUALIFY row_id = min(row_id) OVER (PARTITION BY {sql.KEYS})"""
LIGHTLY_CLEANED_TRIALS = build_basic_trials_sql("psa_trials")
STRICTLY_CLEANED_EVENTS = build_distinct_events_sql(
    "psa_safety", f"{_TYPED_DURATION}, {_TITLE_CASE_SEVERITY}"
)
LIGHTLY_CLEANED_EVENTS = build_distinct_events_sql("psa_safety")

STRICTLY_JOINED = (
    f"({STRICTLY_CLEANED_EVENTS}) JOIN ({STRICTLY_CLEANED_TRIALS}) USING ({sql.KEYS})"
)
LIGHTLY_JOINED = (
    f"({LIGHTLY_CLEANED_EVENTS}) JOIN ({LIGHTLY_CLEANED_TRIALS}) USING ({sql.KEYS})"
)

TRIAL_RISK_FEATURES = f"""
SELECT row_id, {AGE_GROUP}, {BMI_CATEGORY}, {HIGH_FLAGS}, enrollment_days FROM {_TRIALS_WITH_ENROLLMENT_DAYS}"""


def _build_coercion_counts_sql(name: str) -> str:
    cast_expr = sql.parse_date(name) if name == "enrolled_date" else sql.number(name)
    return f"""
    SELECT study_id, '{name}' AS column_name, count(*) - count(text) AS null_rows, count(value) AS valid_rows,
        count(text) - count(value) AS invalid_rows,
        first(text ORDER BY copies DESC, text) FILTER (text IS NOT NULL AND value IS NULL) AS commonest_invalid
    FROM (
        SELECT study_id, {name} AS text, {cast_expr} AS value, count(*) OVER (PARTITION BY study_id, {name}) AS copies
        FROM psa_trials WHERE study_id IS NOT NULL)
    GROUP BY study_id"""


COERCION_REPORT = sql.union(
    (*MEASUREMENTS, "enrolled_date"), _build_coercion_counts_sql
)

REJECTED_TRIALS = f"""
WITH judged AS (
    SELECT *, CASE
        WHEN (bmi BETWEEN 15 AND 50) IS NOT TRUE THEN 'bad_bmi'
        WHEN biomarker_level IS NULL THEN 'no_biomarker'
        WHEN NOT ({sql.HAS_KEYS}) THEN 'null_key' END AS failure
    FROM {_TRIALS_WITH_ENROLLMENT_DAYS})
SELECT row_id, {sql.KEYS}, coalesce(failure, 'repeated_key') AS reason,
    CASE WHEN failure IS NULL THEN min(row_id) OVER (PARTITION BY {sql.KEYS}, failure) END AS kept_row_id
FROM judged
QUALIFY kept_row_id IS DISTINCT FROM row_id"""

REJECTED_EVENTS = f"""
WITH reports AS (
    SELECT *, row_id > min(row_id) OVER (PARTITION BY {sql.SAFETY_COLUMNS}) AS repeated
    FROM (SELECT * REPLACE ({_TYPED_DURATION}, {_TITLE_CASE_SEVERITY}) FROM psa_safety))
SELECT * FROM (
    SELECT reports.row_id, {sql.KEYS}, CASE
        WHEN event_duration_days > 365 THEN 'too_long'
        WHEN NOT ({sql.HAS_KEYS}) THEN 'null_key'
        WHEN repeated THEN 'repeated_row'
        WHEN trials.row_id IS NULL THEN 'no_enrollment'
        WHEN ({IS_LABELLED}) IS NOT TRUE THEN 'bad_severity'
        WHEN age IS NULL OR dosage_mg IS NULL THEN 'no_age_or_dosage' END AS reason
    FROM reports LEFT JOIN ({STRICTLY_CLEANED_TRIALS}) trials USING ({sql.KEYS}))
WHERE reason IS NOT NULL"""

_COMPARED_COLUMNS = [name for name in TRIALS.columns if name not in ENROLLMENT_KEYS]
_CONFLICTING_COLUMN_EXPRS = sql.join_fragments(
    _COMPARED_COLUMNS, "CASE WHEN count(DISTINCT [{0}]) > 1 THEN '{0}' END".format
)

ENROLLMENT_CONFLICTS = f"""
SELECT {sql.KEYS}, count(*) AS row_count, count(DISTINCT row({sql.join_fragments(_COMPARED_COLUMNS)})) AS version_count,
    min(row_id) AS first_row_id, list_filter([{_CONFLICTING_COLUMN_EXPRS}], lambda name: name IS NOT NULL) AS differing_columns
FROM (SELECT * REPLACE ({_TYPED_MEASUREMENTS}) FROM psa_trials WHERE {sql.HAS_KEYS})
GROUP BY {sql.KEYS} HAVING version_count > 1"""

JOIN_COVERAGE = f"""
WITH enrolled_keys AS (SELECT DISTINCT {sql.KEYS}, true AS enrolled FROM psa_trials WHERE {sql.HAS_KEYS}),
event_keys AS (SELECT {sql.KEYS}, count(*) AS n FROM ({LIGHTLY_CLEANED_EVENTS}) GROUP BY ALL)
SELECT study_id, count(enrolled) AS enrollments, count(*) - count(n) AS enrollments_without_events,
    coalesce(sum(n), 0)::BIGINT AS events, coalesce(sum(n) FILTER (enrolled), 0)::BIGINT AS matched_events,
    coalesce(sum(n) FILTER (enrolled IS NULL), 0)::BIGINT AS unmatched_events,
    coalesce(max(n) FILTER (enrolled), 0) AS max_events
FROM enrolled_keys FULL JOIN event_keys USING ({sql.KEYS})
GROUP BY study_id"""


def _build_stage_counts_sql(
    profile: str, trials_sql: str, events_sql: str, join_sql: str
) -> str:
    stage_sources = {
        "trials_loaded": "psa_trials",
        "safety_loaded": "psa_safety",
        "trials_cleaned": f"({trials_sql})",
        "safety_cleaned": f"({events_sql})",
        "joined": join_sql,
        "final": f"{join_sql} WHERE {IS_USABLE}",
    }
    count_template = (
        "SELECT '{}' AS profile, '{}' AS stage, count(*) AS row_count FROM {}"
    )
    return sql.union(
        stage_sources,
        lambda stage: count_template.format(profile, stage, stage_sources[stage]),
    )


STAGE_COUNTS = f"""
{_build_stage_counts_sql("full", STRICTLY_CLEANED_TRIALS, STRICTLY_CLEANED_EVENTS, STRICTLY_JOINED)}
UNION ALL {_build_stage_counts_sql("basic", LIGHTLY_CLEANED_TRIALS, LIGHTLY_CLEANED_EVENTS, LIGHTLY_JOINED)}"""

PROFILE_DIFFERENCES = f"""
SELECT event_id, {sql.KEYS}, severity,
    CASE
        WHEN b.row_id IS NULL THEN 'only_full' WHEN f.row_id IS NULL THEN 'only_basic' ELSE 'other_trial_row'
    END AS difference,
    f.row_id AS full_trial_row_id, b.row_id AS basic_trial_row_id
FROM (SELECT * FROM {STRICTLY_JOINED} WHERE {IS_USABLE}) f
FULL JOIN (SELECT * REPLACE ({NORMALIZED_SEVERITY} AS severity) FROM {LIGHTLY_JOINED} WHERE {IS_USABLE}) b
    USING (event_id, {sql.KEYS}, severity)
WHERE f.row_id IS DISTINCT FROM b.row_id"""
