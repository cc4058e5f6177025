"""Global row numbering without shuffling the table into a single partition."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    get,
    monotonically_increasing_id,
    spark_partition_id,
)

from trialmill.functions.values import collection_literal
from trialmill.runtime import materialize
from trialmill.schema import get_arrival_columns

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 2**33


def with_position(df: DataFrame, order_by: list[str], column_name: str) -> DataFrame:
    """Add a zero-based global row number in the given order.

    The rows are sorted across partitions and materialized; only one count per partition is collected.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {
                "_part": spark_partition_id(),
                "_place": monotonically_increasing_id() % _IDS_PER_PARTITION,
            }
        )
    )
    row_counts = dict(sorted_df.groupBy("_part").count().collect())
    offsets = list(
        accumulate(
            (
                row_counts.get(partition, 0)
                for partition in range(max(row_counts, default=0))
            ),
            initial=0,
        )
    )
    position = col("_place") + get(
        collection_literal(offsets, "array<bigint>"), "_part"
    )
    return sorted_df.withColumn(column_name, position).drop("_part", "_place")


def with_ordered_row_id(df: DataFrame) -> DataFrame:
    """Replace multiple arrival columns with one ``row_id`` that preserves their order but is not consecutive."""
    arrival_columns = get_arrival_columns(df)
    if len(arrival_columns) == 1:
        return df
    return (
        df.orderBy(*arrival_columns)
        .drop(*arrival_columns)
        .withColumn("row_id", monotonically_increasing_id())
    )
