"""Strict parsing of JSON stored in a string column.

``from_json`` does the parsing, but it stops after the first value and normalizes numbers (``1.50`` becomes
``1.5``). The input is therefore wrapped in an object whose trailing checksum confirms that it was fully
consumed, and numbers pass through the parser as tagged strings.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    json_object_keys,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    to_json,
    when,
    xxhash64,
    zip_with,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_NEXT_NUMBER = rf'\G((?:[^"\d-]++|{_STRING})*+)({_NUMBER})(?=\s*+[,\]}}])'
_MEMBER_AFTER_ARRAY = r'\]\s*+,\s*+"'

# A Unicode noncharacter, which is reserved for internal use by applications.
_TAG = chr(0xFDD0)
_TAGGED_NUMBER = rf'"{_TAG}({_NUMBER})"|^{_TAG}(?={_NUMBER}\z)'


def _tag_numbers(text: Column) -> Column:
    tagged = regexp_replace(text, _NEXT_NUMBER, f'$1"{_TAG}$2"')
    may_be_normalized = text.rlike(r"\d[.eE]") | text.contains("-0")
    return when(may_be_normalized, tagged).otherwise(text)


def as_written(value: Column) -> Column:
    """Restore the original number literals in a string value parsed by this module."""
    return when(
        value.contains(_TAG), regexp_replace(value, _TAGGED_NUMBER, "$1")
    ).otherwise(value)


def parse_wrapped(text: Column, value_type: str) -> Column:
    """Parse text as one value of ``value_type``. Read the result with ``is_single_value`` and ``unwrap_value``."""
    checksum = xxhash64(text).cast("string")
    wrapper = concat(
        lit('{"items":['), _tag_numbers(text), lit('],"checksum":'), checksum, lit("}")
    )
    # The input could close the wrapper's array and inject another key. The few inputs that might are parsed twice.
    is_intact = ~text.rlike(_MEMBER_AFTER_ARRAY) | (
        size(json_object_keys(wrapper)) == 2
    )
    wrapper = when(~text.contains("]") | is_intact, wrapper)
    return from_json(
        wrapper, f"items array<{value_type}>, checksum bigint", _STRICT_JSON_OPTIONS
    )


def is_single_value(wrapper: Column, text: Column) -> Column:
    """Return whether the text was exactly one JSON value, ignoring surrounding whitespace."""
    return coalesce(
        (wrapper["checksum"] == xxhash64(text)) & (size(wrapper["items"]) == 1),
        lit(False),
    )


def unwrap_value(wrapper: Column, text: Column) -> Column:
    """Return the parsed value, or null if the text was not exactly one value of the expected type."""
    return when(is_single_value(wrapper, text), get(wrapper["items"], 0))


def starts_with_array(text: Column) -> Column:
    """Return whether the first token is an opening square bracket."""
    return text.rlike(r"^[ \t\r\n]*+\[")


def array_elements(text: Column) -> Column:
    """Return the elements of a valid JSON array as single-line JSON strings."""

    def serialize_element(element: Column, masked: Column) -> Column:
        quoted = regexp_extract(to_json(array(element)), r"(?s)^\[(.*)\]\z", 1)
        return when(masked == "", quoted).otherwise(
            coalesce(as_written(element), lit("null"))
        )

    # The parser unquotes strings, so parse a copy with every string emptied to distinguish "true" from true.
    elements = from_json(_tag_numbers(text), "array<string>", _STRICT_JSON_OPTIONS)
    masked = from_json(
        regexp_replace(text, _STRING, '""'), "array<string>", _STRICT_JSON_OPTIONS
    )
    return zip_with(elements, masked, serialize_element)


def to_single_line(text: Column) -> Column:
    """Remove line breaks from valid JSON. This is safe because JSON strings cannot contain raw line breaks."""
    return regexp_replace(text, r"[\r\n]\s*+", "")
