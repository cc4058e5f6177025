"""Joins and deduplication that handle skewed keys."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from trialmill.schema import get_arrival_columns

SALT_COLUMN = "_salt"
_NUM_SALTS = 64

# Caps the broadcast at 16 or 32 MB, given one or two longs per row.
MAX_BROADCAST_KEYS = 2_000_000
MAX_PUSHDOWN_VALUES = 256

# Each key sets three bits in one 64-bit Bloom filter word. At 32 keys per word, the false positive rate is about 50%.
_BLOOM_HASH_SHIFTS = (46, 52, 58)
_MAX_KEYS_PER_WORD = 32


def all_not_null(columns: Iterable[str]) -> Column:
    """Check whether all the given columns are non-null."""
    return reduce(operator.and_, (col(name).isNotNull() for name in columns))


def lookup(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join a potentially skewed fact table to a dimension with at most one row per key.

    Spark broadcasts the dimension if it is small at runtime, and otherwise splits skewed fact partitions.
    Splitting requires both sides to come directly from a shuffle, which is not the case for a dimension
    just grouped by the join keys. Adding a key hash to the join condition forces that shuffle and
    provides a sort prefix that distinguishes most keys.
    """
    join_keys = ["_key_hash", *keys]
    key_hash = xxhash64(*keys)
    dimension_aliases = {name: f"_dimension_{name}" for name in join_keys}
    key_pairs = [(col(name), col(alias)) for name, alias in dimension_aliases.items()]
    condition = [
        left.eqNullSafe(right) if null_safe else left == right
        for left, right in key_pairs
    ]
    return (
        fact_df.withColumn("_key_hash", key_hash)
        .join(
            dimension_df.withColumn("_key_hash", key_hash).withColumnsRenamed(
                dimension_aliases
            ),
            condition,
            how,
        )
        .drop("_key_hash", *dimension_aliases.values())
    )


def salted(df: DataFrame) -> DataFrame:
    """Add ``SALT_COLUMN``, distributing each key's rows across 64 buckets by a hash of their arrival columns."""
    return df.withColumn(
        SALT_COLUMN, pmod(F.hash(lit(0), *get_arrival_columns(df)), lit(_NUM_SALTS))
    )


def aggregate_salted_keys(
    df: DataFrame, keys: Sequence[str], keep: Column, **aggregates: Column
) -> DataFrame:
    """Aggregate by key and replicate the result for each salt the key uses, for joining back on key and salt.

    Standard salting replicates every key 64 times. This aggregation tracks the salts in use in a bitmask,
    so hot keys are distributed while single-row keys are not replicated. Keys that fail the ``keep``
    predicate or have no salted rows are dropped.
    """
    salt_bitmask = bit_or(expr(f"shiftleft(1L, {SALT_COLUMN})")).alias("_salts")
    aggregated_df = df.groupBy(*keys).agg(
        salt_bitmask, *(value.alias(name) for name, value in aggregates.items())
    )
    salts = F.filter(
        sequence(lit(0), lit(_NUM_SALTS - 1)), lambda salt: bit_get("_salts", salt) == 1
    )
    return aggregated_df.filter(col("_salts").isNotNull() & keep).select(
        *keys, explode(salts).alias(SALT_COLUMN), *aggregates
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int = 1
) -> DataFrame:
    """Return the first ``count`` rows per key, ranked by ``order``.

    Spark also applies the limit map-side, so a hot key shuffles at most ``count`` rows per task.
    The hash only speeds up the sort.
    """
    window = Window.partitionBy(F.hash(*keys), *keys).orderBy(*order)
    return (
        df.withColumn("_rank", row_number().over(window))
        .filter(col("_rank") <= count)
        .drop("_rank")
    )


def cluster_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort each partition by the leading key, without a shuffle, so ``prefilter_by_keys`` can skip Parquet pages."""
    return df.sortWithinPartitions(keys[0])


def _get_count_and_pushdown_filter(
    batch_df: DataFrame, leading_key: Column | str
) -> tuple[int, Column]:
    """Return the batch's row count and a Parquet pushdown predicate on the leading key that matches all its rows."""
    if isinstance(leading_key, str) and dict(batch_df.dtypes)[leading_key] == "string":
        key_counts = batch_df.groupBy(leading_key).count().take(MAX_PUSHDOWN_VALUES + 1)
        values = [value for value, _ in key_counts if value is not None]
        # Invalid UTF-8 reaches the driver with replacement characters and would no longer match the stored value.
        if len(key_counts) <= MAX_PUSHDOWN_VALUES and not any(
            "\ufffd" in value for value in values
        ):
            predicate = col(leading_key).isin(values)
            has_null = len(values) < len(key_counts)
            return sum(count for _, count in key_counts), (
                predicate | col(leading_key).isNull() if has_null else predicate
            )
    return batch_df.count(), lit(True)


def _apply_bloom_filter(
    table: DataFrame, batch_df: DataFrame, key_hash: Column
) -> DataFrame:
    """Filter ``table`` with a Bloom filter of the batch's keys, represented as a DataFrame of 64-bit words."""
    bit_positions = (
        shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in _BLOOM_HASH_SHIFTS
    )
    masks = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    word_index = pmod(key_hash, lit(MAX_BROADCAST_KEYS))
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
    bloom_df = batch_df.groupBy(word_index.alias("_word")).agg(
        bit_or(key_mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(key_mask) == key_mask
    )
    return table.join(broadcast(bloom_df), might_contain, "left_semi")


def prefilter_by_keys(
    table: DataFrame, batch_df: DataFrame, keys: Sequence[Column | str]
) -> DataFrame:
    """Return all rows of ``table`` for the keys in ``batch_df``, plus all rows of any false positive keys.

    Rows are filtered during the scan, before any shuffle, using key hashes for a small batch or a fixed-size Bloom
    filter for a larger one. The Bloom filter is skipped if the batch would saturate it. If the batch has few leading
    key values, such as a few studies, predicate pushdown also skips pages of tables written with ``cluster_by_keys``.
    """
    batch_size, pushdown_filter = _get_count_and_pushdown_filter(batch_df, keys[0])
    table = table.filter(pushdown_filter)
    key_hash = xxhash64(*keys)
    if batch_size <= MAX_BROADCAST_KEYS:
        batch_hashes_df = broadcast(batch_df.select(key_hash.alias("_wanted")))
        return table.join(batch_hashes_df, key_hash == col("_wanted"), "left_semi")
    return (
        _apply_bloom_filter(table, batch_df, key_hash)
        if batch_size <= MAX_BROADCAST_KEYS * _MAX_KEYS_PER_WORD
        else table
    )
