"""Generator expressions that reshape rows without a shuffle."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, inline, lit, struct


def unpivot_columns(
    columns: Iterable[str], name: str, **value_fns: Callable[[str], Column]
) -> Column:
    """Generate one row per column, with the column's name in ``name`` and one field for each of ``value_fns``."""
    structs = [
        struct(
            lit(column).alias(name),
            *(value_fn(column).alias(alias) for alias, value_fn in value_fns.items())
        )
        for column in columns
    ]
    return inline(array(*structs))


def with_column_computed_once(
    df: DataFrame, column_name: str, expr: Column
) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated only once per row.

    The optimizer inlines a regular column's expression into every filter that uses it. It cannot inline
    the output of a generator, even one that yields a single row.
    """
    return df.withColumn(column_name, explode(array(expr)))
