"""Read records for scoring from plain CSV and JSON files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, when

from trialmill.errors import InputError
from trialmill.functions import json_text
from trialmill.functions.csv_text import (
    get_field_by_name,
    get_record_error,
    split_record,
)
from trialmill.operators.reshape import with_column_computed_once
from trialmill.schema import SAFETY, TRIALS
from trialmill.sources.decoding import repartition_by_chunk
from trialmill.sources.deliveries import Deliveries
from trialmill.sources.requests import align_features, build_csv_record, json_record

# Each file format reuses the definition of the feed delivered in that format.
FORMATS = {"csv": TRIALS, "json": SAFETY, "jsonl": SAFETY}


def read_records(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    """Read a file or folder into ``file_id``, ``record_no`` and ``record`` columns.

    The ``problem`` and ``raw_text`` columns are populated only for malformed records. Each CSV file is parsed
    using its own header. A JSON file may contain JSON Lines, a single object or an array of objects.
    """
    if (feed := FORMATS.get(file_format.lower())) is None:
        raise InputError(
            f"The format must be one of {list(FORMATS)}, not {file_format!r}."
        )
    deliveries = Deliveries.from_folder(spark, path, feed)
    raw_text = col("raw_text")
    if deliveries.file_ids().isEmpty():
        raise InputError(f"There is no {file_format} file at {path}.")
    if feed is TRIALS:
        df = repartition_by_chunk(
            deliveries.csv_records().withColumnRenamed("line", "raw_text"), "record_no"
        )
        df = with_column_computed_once(df, "fields", split_record(raw_text))
        df = df.withColumn("record", build_csv_record(col("header"), col("fields")))
        parse_error = get_record_error(raw_text, col("fields"), size("header"))
    else:
        df = deliveries.json_documents().withColumnsRenamed(
            {"doc_no": "record_no", "document": "raw_text"}
        )
        df = with_column_computed_once(
            repartition_by_chunk(df, "record_no"),
            "frame",
            json_text.parse_wrapped(raw_text, "map<string, string>"),
        )
        df = with_column_computed_once(
            df, "record", json_record(json_text.unwrap_value(col("frame"), raw_text))
        )
        parse_error = when(col("record").isNull(), "not_an_object")
    df = df.withColumn("problem", parse_error).withColumn(
        "raw_text", when(col("problem").isNotNull(), raw_text)
    )
    return df.select("file_id", "record_no", "record", "problem", "raw_text")


def align_file_records(
    records_df: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
    id_field: str,
) -> DataFrame:
    """Return the valid records with their ``record_id`` and exactly the given features, derived where possible.

    Each record is aligned independently, so the result does not depend on how records are split across files.
    """
    names = col("record.names")
    values = col("record.values")
    record_id = json_text.as_written(get_field_by_name(names, values, id_field))
    valid_df = records_df.filter(col("problem").isNull()).withColumns(
        {"named": names, "record_id": record_id}
    )
    return align_features(
        valid_df,
        ["file_id", "record_no", "record_id"],
        categorical_cols,
        numeric_cols,
        derive=True,
    )
