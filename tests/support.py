"""Helpers for building test tables and comparing results."""

import math
from collections import Counter
from contextlib import contextmanager, suppress
from datetime import datetime
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trialmill.queries.tables import SCHEMAS
from trialmill.sources.warehouse import Table

NOON = datetime(2025, 1, 6, 12)
ENROLLMENT = {"study_id": "S1", "patient_id": "P1", "drug_name": "D1"}
TRIAL = ENROLLMENT | {
    "age": "50",
    "gender": "F",
    "weight_kg": "70",
    "height_cm": "170",
    "bmi": "24",
    "dosage_mg": "100",
    "biomarker_level": "200",
    "adverse_event_flag": "0",
    "enrolled_date": "2023-01-05",
}
EVENT = ENROLLMENT | {
    "event_type": "Rash",
    "severity": "Mild",
    "event_duration_days": "5",
    "hospitalized": "No",
}


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from a Spark DDL schema and rows given as tuples or dicts."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema: str, rows: list) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def make_records_df(spark, feed, overrides: list[dict]) -> DataFrame:
    """Build one record per entry in `overrides`, applied on top of valid defaults. Row IDs start at 1."""
    defaults = TRIAL if feed.name == "trials" else EVENT
    metadata = {"created_at": NOON, "batch_no": 0, "record_no": 0}
    rows = [
        {"row_id": row_id} | metadata | defaults | override
        for row_id, override in enumerate(overrides, 1)
    ]
    return make_df(spark, feed.table_schema, rows)


def make_raw_df(spark, feed, texts: list) -> DataFrame:
    return make_df(
        spark,
        feed.raw_schema,
        [(row_id, text, NOON) for row_id, text in enumerate(texts, 1)],
    )


def collect_sorted_column(df: DataFrame, column: str) -> list:
    """Collect a column's values in sorted order, nulls first."""
    return sorted(
        (row[0] for row in df.select(column).collect()),
        key=lambda value: (value is not None, value),
    )


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return connection.sql(statement).to_arrow_table()


def _to_comparable(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.11g}")
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_to_comparable, value)) if isinstance(value, list) else value


def _to_row_multiset(table: pa.Table) -> Counter:
    return Counter(map(_to_comparable, table.to_pylist()))


def _get_column_types(table: pa.Table) -> list:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert _get_column_types(actual_table) == _get_column_types(expected_table)
    extra = _to_row_multiset(actual_table) - _to_row_multiset(expected_table)
    missing = _to_row_multiset(expected_table) - _to_row_multiset(actual_table)
    if extra or missing:
        raise AssertionError(
            f"surplus {list(extra)[:3]!r:.2000}, missing {list(missing)[:3]!r:.2000}"
        )


@contextmanager
def settings(spark, overrides: dict):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stop_before_writing(table_name: str):
    """Inject a failure just before an append to the given table, and assert that the block raises it."""
    original_append = Table.append

    def failing_append(table, df, load_id):
        if table.name.endswith(f".{table_name}"):
            raise RuntimeError("stopped on purpose")
        return original_append(table, df, load_id)

    with patch.object(Table, "append", failing_append), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def crash_after_catalog_changes(spark, num_changes: int, job) -> bool:
    """Run a job and simulate a crash after `num_changes` DDL statements. Return False if it finishes with fewer."""
    original_sql, executed_ddl = spark.sql, []

    def failing_sql(statement):
        result = original_sql(statement)
        if statement.startswith(("ALTER", "CREATE", "DROP")):
            executed_ddl.append(statement)
            if len(executed_ddl) == num_changes:
                raise InterruptedError
        return result

    with patch.object(spark, "sql", failing_sql), suppress(InterruptedError):
        job()
    return len(executed_ddl) == num_changes


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan, including adaptive query execution changes."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()
