"""Parse and validate logged scoring requests, and align their records to a model's features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    col,
    concat,
    flatten,
    forall,
    get,
    lit,
    map_keys,
    map_values,
    posexplode,
    reverse,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from trialmill.functions import json_text
from trialmill.functions.csv_text import (
    has_open_quote,
    get_field_by_name,
    get_record_error,
    split_record,
)
from trialmill.functions.risk import RISK_INPUTS, build_risk_features
from trialmill.functions.text import split_non_blank_lines, strip_byte_order_mark
from trialmill.functions.values import collection_literal, null_if_marker, to_number
from trialmill.operators.keyed import first_per_key
from trialmill.operators.reshape import with_column_computed_once
from trialmill.schema import FIELD_NAMES, MEASUREMENTS

JSON, CSV = "application/json", "text/csv"


def json_record(item: Column) -> Column:
    """Convert a parsed JSON object to ``names`` and ``values``, reversed so lookups find the last duplicate key."""
    names = reverse(map_keys(item))
    values = reverse(map_values(item))
    return when(item.isNotNull(), struct(names.alias("names"), values.alias("values")))


def build_csv_record(header: Column, fields: Column) -> Column:
    """Build a struct of ``names`` and ``values`` from a CSV header and the fields of one line."""
    return struct(
        header.alias("names"), transform(fields, null_if_marker).alias("values")
    )


def _extract_json_records(wrapped_json: Column, text: Column, body: Column) -> Column:
    """Extract the records from a request body parsed as an array. Non-object elements become null records."""
    objects = json_text.unwrap_value(wrapped_json, text)
    return when(
        json_text.starts_with_array(body) | (size(objects) == 1),
        transform(objects, json_record),
    )


def _parse_csv_records(lines: Column, header: Column) -> Column:
    """Parse the lines after the header into records. Malformed lines become null records."""

    def build_record_if_valid(line: Column, fields: Column) -> Column:
        is_valid = get_record_error(line, fields, size(header)).isNull()
        return when(is_valid, build_csv_record(header, fields))

    data_lines = when(~has_open_quote(get(lines, 0)), F.slice(lines, 2, size(lines)))
    return zip_with(
        data_lines, transform(data_lines, split_record), build_record_if_valid
    )


def parse_requests(requests_df: DataFrame) -> DataFrame:
    """Deduplicate requests and add their ``status`` (ping, unsupported, malformed or ok) and parsed ``records``.

    Each record is a pair of arrays, ``names`` and ``values``, regardless of the input format.
    """
    content_type = col("content_type")
    body = col("request_body")
    body_as_array = when(json_text.starts_with_array(body), body).otherwise(
        concat(lit("["), body, lit("]"))
    )
    column_exprs = {
        "json": when(content_type == JSON, body_as_array),
        "frame": json_text.parse_wrapped(col("json"), "array<map<string, string>>"),
        "lines": when(
            content_type == CSV, split_non_blank_lines(strip_byte_order_mark(body))
        ),
        "header": split_record(get("lines", 0)),
        "records": coalesce(
            _extract_json_records(col("frame"), col("json"), body),
            _parse_csv_records(col("lines"), col("header")),
        ),
    }
    parsed_df = first_per_key(requests_df, ["request_id"], ["received_at"])
    for name, expr in column_exprs.items():
        parsed_df = with_column_computed_once(parsed_df, name, expr)
    status = (
        when(content_type.isNull(), "ping")
        .when(~content_type.isin(JSON, CSV), "unsupported")
        .when(forall("records", lambda record: record.isNotNull()), "ok")
        .otherwise("malformed")
    )
    records = when(col("status") == "ok", col("records")).alias("records")
    return parsed_df.withColumn("status", status).select(
        *requests_df.columns, "status", records
    )


def align_features(
    records_df: DataFrame,
    id_cols: Sequence[str],
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
    derive: bool,
) -> DataFrame:
    """Select the ID columns and exactly the given features of each ``record``. Features not in ``named`` default to 0.

    With ``derive``, a missing feature is computed as in training if its source field is in ``named``.
    """
    record = col("record")
    feature_cols = [*categorical_cols, *numeric_cols]
    source_by_feature = {
        name: RISK_INPUTS[name]
        for name in feature_cols
        if derive and name in RISK_INPUTS
    }
    required_cols = list(dict.fromkeys([*feature_cols, *source_by_feature.values()]))

    def get_raw_value(field: Column) -> Column:
        value = get_field_by_name(record["names"], record["values"], field)
        return when(array_contains("named", field), value).otherwise("0")

    def get_typed_value(name: str) -> Column:
        value = get("texts", required_cols.index(name))
        return (
            to_number(value)
            if name in numeric_cols
            or name in MEASUREMENTS
            and name not in categorical_cols
            else value
        )

    def derive_if_missing(name: str) -> Column:
        if name not in source_by_feature:
            return col(name)
        has_feature, has_source = (
            array_contains("named", FIELD_NAMES[column])
            for column in (name, source_by_feature[name])
        )
        return (
            when(has_source & ~has_feature, build_risk_features()[name])
            .otherwise(col(name))
            .alias(name)
        )

    field_names = collection_literal(
        [FIELD_NAMES.get(name, name) for name in required_cols], "array<string>"
    )
    records_df = with_column_computed_once(
        records_df,
        "texts",
        transform(transform(field_names, get_raw_value), json_text.as_written),
    )
    return records_df.withColumns(
        {name: get_typed_value(name) for name in required_cols}
    ).select(*id_cols, *map(derive_if_missing, feature_cols))


def align_request_records(
    parsed_df: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
    derive: bool = False,
) -> DataFrame:
    """Explode accepted requests into one row per record, with its ``record_no`` and exactly the given features.

    A feature missing from the entire request defaults to 0 or is derived. A feature missing from only some
    records is left null in those records for later imputation.
    """
    request_fields = array_distinct(flatten("records.names"))
    records_df = parsed_df.withColumn("named", request_fields).select(
        "*", posexplode("records").alias("place", "record")
    )
    records_df = records_df.withColumn("record_no", col("place") + 1)
    return align_features(
        records_df,
        ["request_id", "record_no", "received_at"],
        categorical_cols,
        numeric_cols,
        derive,
    )
