"""Parse records from source files and raw staging.

Every decoder returns the record's arrival columns, the feed's columns as strings, and two error columns: ``problem``
and the malformed ``raw_text``, both null for a valid record. Malformed records are never dropped silently.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_contains,
    coalesce,
    col,
    floor,
    get,
    size,
    split,
    transform,
    when,
)

from trialmill.functions import json_text
from trialmill.functions.csv_text import (
    get_field_by_name,
    get_record_error,
    split_record,
)
from trialmill.functions.text import has_content
from trialmill.functions.values import collection_literal, null_if_marker
from trialmill.operators.reshape import with_column_computed_once
from trialmill.runtime import rebalance_partitions
from trialmill.schema import (
    LEGACY_DATE_FIELD,
    SAFETY,
    TRIALS,
    Feed,
    get_arrival_columns,
    build_string_ddl,
)
from trialmill.sources.deliveries import Deliveries

TRIAL_FIELD_COUNT = len(TRIALS.columns)
CHUNK_LINES = 1_000


def _select_decoded_columns(
    df: DataFrame,
    raw_text: Column,
    error: Column,
    values: Mapping[str, Column],
    *extra_columns: Column,
) -> DataFrame:
    return df.withColumn("problem", error).select(
        *get_arrival_columns(df),
        *(value.alias(name) for name, value in values.items()),
        "problem",
        when(col("problem").isNotNull(), raw_text).alias("raw_text"),
        *extra_columns,
    )


def repartition_by_chunk(lines: DataFrame, position_column: str) -> DataFrame:
    """Repartition by file and line chunk so that a disproportionately large file is parsed in parallel."""
    return rebalance_partitions(
        lines, "file_id", floor(col(position_column) / CHUNK_LINES)
    )


def _extract_trial_values(fields: Column) -> dict[str, Column]:
    return {
        name: null_if_marker(get(fields, index))
        for index, name in enumerate(TRIALS.columns)
    }


def filter_valid_records(decoded_df: DataFrame) -> DataFrame:
    """Keep the records that parsed successfully and drop the diagnostic columns."""
    return decoded_df.filter(col("problem").isNull()).drop(
        "problem", "raw_text", "width"
    )


def decode_trial_lines(raw_df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Parse raw lines as quoted CSV in the standard column order, adding the field count as ``width``."""
    line = col(TRIALS.raw_column)
    fields = col("fields")
    df = with_column_computed_once(
        raw_df.filter(has_content(line)), "fields", split_record(line)
    )
    error = get_record_error(line, fields, TRIAL_FIELD_COUNT)
    return _select_decoded_columns(
        df,
        line,
        error,
        _extract_trial_values(fields),
        size(fields).alias("width"),
        *extra_columns,
    )


def classify_trial_lines(raw_df: DataFrame) -> DataFrame:
    """Return each raw line's ``status``, its naive comma-split count (``comma_pieces``) and, if valid, its fields."""
    decoded_df = decode_trial_lines(
        raw_df, size(split(TRIALS.raw_column, ",")).alias("comma_pieces")
    )
    status = coalesce(
        "problem", when(col("width") < TRIAL_FIELD_COUNT, "short").otherwise("ok")
    )
    values = (
        when(col("problem").isNull(), col(name)).alias(name) for name in TRIALS.columns
    )
    return decoded_df.select(
        *get_arrival_columns(decoded_df),
        status.alias("status"),
        "comma_pieces",
        *values,
    )


def split_trial_lines(raw_df: DataFrame) -> DataFrame:
    """Split raw lines on every comma, adding the token count as ``width``. Quotes and null markers are kept as is."""
    line = col(TRIALS.raw_column)
    tokens = col("pieces")
    df = with_column_computed_once(
        raw_df.filter(line.isNotNull()), "pieces", split(line, ",")
    )
    values = {name: get(tokens, index) for index, name in enumerate(TRIALS.columns)}
    return _select_decoded_columns(
        df,
        line,
        when(size(tokens) > TRIAL_FIELD_COUNT, "too_wide"),
        values,
        size(tokens).alias("width"),
    )


def decode_trial_files(deliveries: Deliveries) -> DataFrame:
    """Parse CSV files of any layout, resolving columns from each file's header."""
    line = col("line")
    header = col("header")
    fields = col("fields")
    *other_fields, date_field = TRIALS.fields.values()
    date_name = when(array_contains(header, date_field), date_field).otherwise(
        LEGACY_DATE_FIELD
    )
    field_names = array_append(
        collection_literal(other_fields, "array<string>"), date_name
    )
    df = with_column_computed_once(
        repartition_by_chunk(deliveries.csv_records(), "record_no"),
        "fields",
        split_record(line),
    )
    df = with_column_computed_once(
        df,
        "picked",
        transform(field_names, lambda name: get_field_by_name(header, fields, name)),
    )
    values = _extract_trial_values(col("picked"))
    return _select_decoded_columns(
        df, line, get_record_error(line, fields, size(header)), values
    )


def decode_safety_documents(df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Parse each document as a single JSON object. Missing fields become null and unknown fields are ignored."""
    raw_json = col(SAFETY.raw_column)
    wrapper = json_text.parse_wrapped(
        raw_json, f"struct<{build_string_ddl(SAFETY.fields.values())}>"
    )
    # Parse failures are slow, so skip fragments of pretty-printed documents that have no closing brace.
    parsed_df = with_column_computed_once(
        df.filter(has_content(raw_json)), "frame", when(raw_json.contains("}"), wrapper)
    )
    parsed_df = with_column_computed_once(
        parsed_df, "event", json_text.unwrap_value(col("frame"), raw_json)
    )
    event = col("event")
    values = {
        name: json_text.as_written(event[field])
        for name, field in SAFETY.fields.items()
    }
    return _select_decoded_columns(
        parsed_df,
        raw_json,
        when(event.isNull(), "not_an_object"),
        values,
        *extra_columns,
    )


def decode_files(deliveries: Deliveries, feed: Feed) -> DataFrame:
    """Parse a feed's records directly from its files: trial CSV or safety JSON Lines."""
    if feed is TRIALS:
        return decode_trial_files(deliveries)
    lines = repartition_by_chunk(deliveries.lines(), "line_no")
    return decode_safety_documents(lines.withColumnRenamed("line", SAFETY.raw_column))


def decode_raw(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed's records from its raw staging table. Supports batch and streaming input."""
    return (
        decode_trial_lines(raw_df)
        if feed is TRIALS
        else decode_safety_documents(raw_df)
    )
