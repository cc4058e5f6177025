"""Parse CSV records stored in a string column.

``from_csv`` requires one schema for all rows and cannot report a record's field count or an unclosed quote. The
feeds need per-row schemas and both checks, so records are split into arrays and fields are looked up by name.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    when,
)

# A field that starts with a quote runs to the closing quote; a doubled quote is an escaped quote. Text after
# the closing quote is appended to the field, and any other quote is a literal character.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!"))[^,]*+'
_NEXT_FIELD = rf'(?s)\G({_FIELD}|".*),'
_QUOTED_PARTS = rf'(?s)^"({_QUOTED_CONTENT})"?(.*)'
_COMPLETE_RECORD = rf"^(?:{_FIELD},)*+{_FIELD}\z"


def _unquote(field: Column) -> Column:
    content = replace(regexp_extract(field, _QUOTED_PARTS, 1), lit('""'), lit('"'))
    suffix = regexp_extract(field, _QUOTED_PARTS, 2)
    return when(field.startswith('"'), concat(content, suffix)).otherwise(field)


def split_record(line: Column) -> Column:
    """Split a record into unquoted, untrimmed fields. Lines without quotes use a plain comma split."""
    fields = transform(
        regexp_extract_all(concat(line, lit(",")), lit(_NEXT_FIELD)), _unquote
    )
    return when(line.contains('"'), fields).otherwise(split(line, ","))


def has_open_quote(line: Column) -> Column:
    """Return whether the record ends inside a quoted field."""
    return line.contains('"') & ~line.rlike(_COMPLETE_RECORD)


def get_record_error(line: Column, fields: Column, num_columns: Column | int) -> Column:
    """Return an error code for an unclosed quote or more fields than header columns, or null if valid."""
    return when(has_open_quote(line), "open_quote").when(
        size(fields) > num_columns, "too_wide"
    )


def get_field_by_name(
    field_names: Column, values: Column, name: Column | str
) -> Column:
    """Return the value at the first position of ``name`` in ``field_names``, or null if there is none."""
    return get(values, (array_position(field_names, name) - 1).cast("int"))
