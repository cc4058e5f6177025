"""Shared DataFrame helpers for the corpus operators: document keys, scratch tables and bounded samples."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from trialmill.runtime import freeing_scratch, scratch_folder, unique_name
from trialmill.sources.filesystem import remove_if_owned

KEY_TYPE = "struct<doc_id: long, text_hash: long>"
MAX_BROADCAST_ROWS = 2_000_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_RANDOM_RANGE = 2**40


def document_id() -> Column:
    """Return ``doc_id`` cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def document_text() -> Column:
    """Return ``text`` as valid UTF-8, with nulls replaced by the empty string."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def document_key() -> Column:
    """Return the join key for per-document results.

    The text hash distinguishes texts that share an id, and the struct keeps the join null-safe when the id is null.
    """
    return struct(document_id(), xxhash64(document_text()).alias("text_hash")).alias(
        "doc_key"
    )


def join_on_doc_key(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents with results keyed by ``doc_key``, then drop the join key."""
    key_col = unique_name("key")
    return docs.join(
        results.withColumnRenamed("doc_key", key_col),
        document_key() == col(key_col),
        how,
    ).drop(key_col)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    original_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_setting)
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage, clean up its shuffle files, and read it back.

    This truncates the lineage, so losing an executor only requires recomputing the current step.
    """
    return _write_and_reload(df, scratch_folder(df.sparkSession, "corpus"))


def run_materialized_steps(
    df: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the steps in order, materializing the result of each.

    Once a result is written, that step's scratch tables and the previous result are deleted. Scratch storage
    therefore holds at most two results at a time, and only the final one at the end. Input files are not deleted.
    """
    spark, previous_path = df.sparkSession, None
    for step in steps:
        path = scratch_folder(spark, "corpus")
        with freeing_scratch(spark):
            df = _write_and_reload(step(df), path)
        if previous_path:
            remove_if_owned(spark, previous_path)
        previous_path = path
    return df


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is within the limit. Expects a materialized table of a few numbers per row."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def deterministic_random(*columns: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) derived only from the columns, so it is stable across task retries."""
    return pmod(xxhash64(*columns), lit(_RANDOM_RANGE)) / _RANDOM_RANGE


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows by hash. Prefiltering keeps the sort proportional to the sample size."""
    fraction = 2 * max_rows / max(df.count(), 1)
    sample_key = deterministic_random(*df.columns)
    return (
        df.filter(sample_key < fraction)
        .distinct()
        .orderBy(sample_key, *df.columns)
        .limit(max_rows)
    )


def get_valid_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one 0/1 ``label_col`` per ``doc_id``, dropping null ids, null labels and ids with conflicting labels."""
    label = col(label_col).cast("boolean").cast("int")
    labels_by_doc = labels.filter(col("doc_id").isNotNull()).groupBy(document_id())
    return labels_by_doc.agg(
        when(F.min(label) == F.max(label), F.min(label)).alias(label_col)
    ).dropna()


def labelled_sample(
    df: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` rows, one per ``doc_id``, with ``label_col``. Only sampled labels are broadcast."""
    sampled_labels = materialize(
        bounded_sample(get_valid_labels(labels, label_col), max_rows)
    )
    is_first = (
        row_number().over(Window.partitionBy("doc_id").orderBy(xxhash64(*df.columns)))
        == 1
    )
    return (
        df.join(broadcast(sampled_labels), "doc_id")
        .withColumn("first", is_first)
        .filter("first")
        .drop("first")
    )
