"""Shared DuckDB expressions and subqueries for the reference SQL."""

from collections.abc import Callable, Iterable

from trialmill.functions.text import WHITE_SPACE
from trialmill.rules import MISSING_MARKERS
from trialmill.schema import ENROLLMENT_KEYS, SAFETY, TRIALS


def join_fragments(
    names: Iterable[str], formatter: Callable[[str], str] = str, separator: str = ", "
) -> str:
    """Format each name as a SQL fragment and join the fragments with ``separator``."""
    return separator.join(map(formatter, names))


def union(names: Iterable[str], build_select: Callable[[str], str]) -> str:
    """Combine one SELECT per name with UNION ALL."""
    return join_fragments(names, lambda name: f"({build_select(name)})", " UNION ALL ")


KEYS = join_fragments(ENROLLMENT_KEYS)
HAS_KEYS = join_fragments(ENROLLMENT_KEYS, "{} IS NOT NULL".format, " AND ")
TRIAL_COLUMNS = join_fragments(TRIALS.columns)
SAFETY_COLUMNS = join_fragments(SAFETY.columns)
LABELLED_TRAIN_CASES = "(SELECT * FROM train_cases WHERE severity IS NOT NULL)"
WHITESPACE_PATTERN = (
    "[" + "".join(rf"\x{{{ord(space):x}}}" for space in WHITE_SPACE) + "]"
)

_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"(?:[^,"][^,]*)?|[^,"][^,]*|)'


def number(text: str) -> str:
    """Parse a finite ASCII decimal, returning null if invalid."""
    decimal_pattern = r"[\s\v]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[\s\v]*"
    value = f"TRY_CAST(regexp_extract({text}, '^{decimal_pattern}$', 1) AS DOUBLE)"
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def parse_date(text: str) -> str:
    """Parse a year-month-day date, returning null if invalid."""
    matches_format = (
        rf"regexp_full_match({text}, '\d{{4}}-\d\d?-\d\d?') AND {text} NOT LIKE '0000%'"
    )
    return f"CASE WHEN {matches_format} THEN TRY_CAST({text} AS DATE) END"


def strip_whitespace(text: str) -> str:
    """Strip leading and trailing whitespace."""
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def lines(text: str) -> str:
    """Split text into a list of lines."""
    return rf"regexp_split_to_array({text}, '\r\n|\r|\n')"


def non_blank_lines(text: str) -> str:
    """Split text into a list of non-blank lines."""
    return f"list_filter({lines(text)}, lambda line: {strip_whitespace('line')} <> '')"


def csv_lines(text: str) -> str:
    """Split CSV text into header and record lines, dropping any byte order mark and blank lines."""
    return non_blank_lines(rf"regexp_replace({text}, '^\x{{feff}}', '')")


def csv_quotes_closed(line: str) -> str:
    """Check whether every quoted field in a CSV record has a closing quote."""
    return (
        f"regexp_full_match({line}, '(?:{_CSV_FIELD_PATTERN},)*{_CSV_FIELD_PATTERN}')"
    )


def csv_fields(line: str) -> str:
    """Split a CSV record into a list of fields and unquote them."""
    quoted_pattern = """'(?s)^"((?:[^"]|"")*)"(.*)'"""
    unquoted = f"""replace(regexp_extract(field, {quoted_pattern}, 1), '""', '"') || regexp_extract(field, {quoted_pattern}, 2)"""
    return f"""list_transform(
        regexp_extract_all({line} || ',', '({_CSV_FIELD_PATTERN}),', 1),
        lambda field: CASE WHEN field LIKE '"%' THEN {unquoted} ELSE field END)"""


def null_if_missing(text: str) -> str:
    """Replace missing-value markers with null."""
    return f"CASE WHEN {text} NOT IN ({join_fragments(MISSING_MARKERS, repr)}) THEN {text} END"


def json_type(text: str) -> str:
    """Return the JSON type (OBJECT, ARRAY, etc.), or null for invalid JSON."""
    return f"CASE WHEN json_valid({text}) THEN json_type({text}) END"


def parse_safety_json(source: str, passthrough_columns: str) -> str:
    """Extract the seven safety fields from every ``raw_json`` value that is a JSON object."""
    field_exprs = join_fragments(
        SAFETY.columns, lambda name: f"document ->> '$.{SAFETY.fields[name]}' AS {name}"
    )
    return f"""
    SELECT {passthrough_columns}, {field_exprs}
    FROM (SELECT *, CASE WHEN {json_type("raw_json")} = 'OBJECT' THEN raw_json END AS document FROM {source})
    WHERE document IS NOT NULL"""
