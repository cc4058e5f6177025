"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``sf_dir`` is the
data directory, which also contains the benchmark table. Every stage except the last preserves its input columns,
including extra ones, and all stages accept an empty DataFrame.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trialmill.llm import decontamination, language_id, queries, secret_scan, simhash
from trialmill.llm.corpus import run_materialized_steps


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language learned from the ``lang`` labels.

    Documents with a null or incorrect label are still classified by their text. If the corpus has no labels,
    only documents without letters are dropped.
    """
    return language_id.filter_identified_languages(
        docs, language_id.fit_language_filter(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash group: the document with the smallest ID, even if that row is duplicated."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts contain none."""
    return decontamination.drop_contaminated(
        docs, queries.read(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. No rows are dropped, and rows without credentials are unchanged."""
    return secret_scan.redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every piece of each document to a 4,096-token sequence. Null text is treated as empty."""
    return queries.build_packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    steps = [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    return run_materialized_steps(queries.read(spark, sf_dir, "documents"), steps)
