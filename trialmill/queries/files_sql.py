"""DuckDB SQL equivalents of the queries in ``files``."""

from trialmill.queries import common_sql as sql
from trialmill.schema import (
    CASE_TYPES,
    CATEGORICAL_COLUMNS,
    FIELD_NAMES,
    MEASUREMENTS,
    SAFETY,
    TRIALS,
)

_TRIAL_FILES = "(SELECT * FROM source_files WHERE dataset = 'trials' AND lower(file_format) = 'csv')"
_SAFETY_FILES = "(SELECT * FROM source_files WHERE dataset = 'safety' AND lower(file_format) = 'json')"
_EXPECTED_HEADER = f"[{sql.join_fragments(TRIALS.fields.values(), repr)}]"


def _numbered_lines_sql(files_subquery: str) -> str:
    return f"""(
    SELECT file_id, landed_at, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM (SELECT *, {sql.lines("file_text")} AS lines FROM {files_subquery}))"""


FILE_VALIDATION_RESULTS = f"""
SELECT file_id, dataset, file_format, len({sql.non_blank_lines("file_text")}) AS line_count,
    CASE
        WHEN dataset NOT IN ('trials', 'safety') THEN 'unknown_dataset'
        WHEN lower(file_format) <> if(dataset = 'trials', 'csv', 'json') THEN 'wrong_format'
        WHEN dataset = 'trials' AND line_count < 2 THEN 'empty'
        WHEN dataset = 'safety' AND regexp_replace(file_text, '{sql.WHITESPACE_PATTERN}', '', 'g') IN ('', '[]') THEN 'empty'
        ELSE 'ok'
    END AS status
FROM source_files"""

HEADER_DRIFT = f"""
WITH first_lines AS (SELECT file_id, {sql.csv_lines("file_text")}[1] AS head FROM {_TRIAL_FILES}),
headers AS (
    SELECT file_id, {sql.csv_fields("head")} AS header,
        'EventDate' IN header AND 'EnrolledDate' NOT IN header AS uses_legacy_date
    FROM first_lines WHERE head IS NOT NULL),
renamed AS (
    SELECT *, [if(uses_legacy_date AND h = 'EventDate', 'EnrolledDate', h) FOR h IN header] AS names
    FROM headers),
placed AS (SELECT *, [list_position(names, e) FOR e IN {_EXPECTED_HEADER} IF e IN names] AS places FROM renamed)
SELECT file_id, uses_legacy_date,
    [e FOR e IN {_EXPECTED_HEADER} IF e NOT IN names] AS missing_columns,
    [n FOR n IN names IF n NOT IN {_EXPECTED_HEADER}] AS extra_columns,
    places <> list_sort(places) AS reordered
FROM placed"""

DATED_TRIAL_LINES = f"""
SELECT file_id, line_no, {sql.strip_whitespace("line")} AS raw_csv, landed_at
FROM {_numbered_lines_sql(_TRIAL_FILES)}
WHERE line_no > 1 AND raw_csv <> ''"""

LANDED_TRIAL_LINES = f"SELECT file_id, line_no, raw_csv FROM ({DATED_TRIAL_LINES})"


def _field_by_header_sql(column: str) -> str:
    position_sql = f"list_position(header, '{TRIALS.fields[column]}')"
    if column == "enrolled_date":
        position_sql = f"coalesce({position_sql}, list_position(header, 'EventDate'))"
    return f"{sql.null_if_missing(f'fields[{position_sql}]')} AS {column}"


_TRIAL_RECORDS = f"""(
WITH files AS (SELECT file_id, {sql.csv_lines("file_text")} AS lines FROM {_TRIAL_FILES}),
numbered AS (
    SELECT file_id, {sql.csv_fields("lines[1]")} AS header,
        generate_subscripts(lines, 1) - 1 AS record_no, unnest(lines) AS record
    FROM files)
SELECT *, {sql.csv_fields("record")} AS fields, {sql.csv_quotes_closed("record")} AS closed
FROM numbered WHERE record_no > 0)"""

TRIAL_FILE_RECORDS = f"""
SELECT file_id, record_no, {sql.join_fragments(TRIALS.columns, _field_by_header_sql)}
FROM {_TRIAL_RECORDS} WHERE closed AND len(fields) <= len(header)"""

CORRUPT_FILE_RECORDS = f"""
SELECT 'trials' AS dataset, file_id, record_no, if(closed, 'too_wide', 'open_quote') AS problem, record AS raw_text
FROM {_TRIAL_RECORDS} WHERE NOT closed OR len(fields) > len(header)
UNION ALL
SELECT 'safety', file_id, line_no, 'not_an_object', line FROM {_numbered_lines_sql(_SAFETY_FILES)}
WHERE {sql.strip_whitespace("line")} <> '' AND {sql.json_type("line")} IS DISTINCT FROM 'OBJECT'
"""

SAFETY_FILE_RECORDS = sql.parse_safety_json(
    f"(SELECT *, line AS raw_json FROM {_numbered_lines_sql(_SAFETY_FILES)})",
    "file_id, line_no",
)


def _field_by_position_sql(column: str) -> str:
    field_sql = sql.null_if_missing(f"fields[{TRIALS.columns.index(column) + 1}]")
    return f"CASE WHEN status IN ('ok', 'short') THEN {field_sql} END AS {column}"


DECODED_TRIAL_LINES = f"""
SELECT id, status, len(string_split(raw_csv, ','))::INT AS comma_pieces, {sql.join_fragments(TRIALS.columns, _field_by_position_sql)}
FROM (
    SELECT *, {sql.csv_fields("raw_csv")} AS fields,
        CASE
            WHEN NOT {sql.csv_quotes_closed("raw_csv")} THEN 'open_quote'
            WHEN len(fields) > 12 THEN 'too_wide'
            WHEN len(fields) < 12 THEN 'short'
            ELSE 'ok'
        END AS status
    FROM raw_trials WHERE {sql.strip_whitespace("raw_csv")} <> '')"""

CONVERTED_TRIAL_RECORDS = (
    f"SELECT unnest(['jsonl', 'tsv']) AS output_format, * FROM ({TRIAL_FILE_RECORDS})"
)


def _csv_roundtrip_sql(column: str) -> str:
    value_sql = (
        f"nullif({column}, 'NaN'::DOUBLE)"
        if column in CASE_TYPES
        else sql.null_if_missing(column)
    )
    return f"{value_sql} AS {column}"


CSV_ROUNDTRIP_CASES = f"""
SELECT * FROM (
    SELECT split, case_id, {sql.join_fragments({**TRIALS.fields, **SAFETY.fields}, _csv_roundtrip_sql)}
    FROM (SELECT 'train' AS split, * FROM train_cases UNION ALL SELECT 'test', * FROM test_cases))
WHERE severity IS NOT NULL"""

_PARSED_REQUESTS = f"""(
WITH bodies AS (
    SELECT request_id, content_type,
        CASE WHEN content_type = 'application/json' THEN
            CASE {sql.json_type("request_body")}
                WHEN 'OBJECT' THEN [request_body::JSON] WHEN 'ARRAY' THEN json_extract(request_body, '$[*]')
            END
        END AS objects,
        CASE WHEN content_type = 'text/csv' THEN {sql.csv_lines("request_body")} END AS lines
    FROM (SELECT DISTINCT * FROM score_requests)),
tabled AS (SELECT *, [{sql.csv_fields("l")} FOR l IN lines] AS cells FROM bodies)
SELECT *,
    CASE
        WHEN content_type IS NULL THEN 'ping'
        WHEN content_type NOT IN ('application/json', 'text/csv') THEN 'unsupported'
        WHEN len([o FOR o IN objects IF json_type(o) IS DISTINCT FROM 'OBJECT']) = 0 THEN 'ok'
        WHEN list_bool_and([{sql.csv_quotes_closed("l")} FOR l IN lines])
            AND list_max([len(c) FOR c IN cells]) = len(cells[1]) THEN 'ok'
        ELSE 'malformed'
    END AS status,
    if(status = 'ok', coalesce(len(objects), len(lines) - 1), 0)::INT AS record_count
FROM tabled)"""

REQUEST_VALIDATION_RESULTS = (
    f"SELECT request_id, status, record_count FROM {_PARSED_REQUESTS}"
)


def _request_feature_sql(feature: str) -> str:
    field_name = FIELD_NAMES[feature]
    csv_value_sql = f"cells[record_no + 1][list_position(cells[1], '{field_name}')]"
    return f"""CASE
        WHEN '{field_name}' IN members THEN objects[record_no] ->> '$.{field_name}'
        WHEN '{field_name}' IN cells[1] THEN {sql.null_if_missing(csv_value_sql)}
        ELSE '0' END AS {feature}"""


ALIGNED_REQUEST_RECORDS = f"""
WITH records AS (
    SELECT *, list_distinct(flatten([json_keys(o) FOR o IN objects])) AS members,
        unnest(range(1, record_count + 1)) AS record_no
    FROM {_PARSED_REQUESTS}),
texts AS (SELECT request_id, record_no, {sql.join_fragments((*CATEGORICAL_COLUMNS, *MEASUREMENTS), _request_feature_sql)} FROM records)
SELECT request_id, record_no::INT AS record_no, {sql.join_fragments(CATEGORICAL_COLUMNS)},
    {sql.join_fragments(MEASUREMENTS, lambda name: f"{sql.number(name)} AS {name}")}
FROM texts"""
