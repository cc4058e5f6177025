"""Run the corpus operators with production settings on a directory of Parquet tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from trialmill.llm import (
    decontamination,
    language_id,
    packing,
    quality,
    secret_scan,
    simhash,
    toxicity,
    vector_index,
)
from trialmill.llm.substring_dedup import remove_repeats
from trialmill.llm.token_counts import UnigramVocabulary, count_tokens

QUERY_STRIDE = 20
NUM_NEIGHBOURS = 20
HOLDOUT_STRIDE = 5
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
COUNTING_VOCABULARY = "piece_bpe_32k.model"


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def held_out() -> Column:
    """Return whether a document is in the 20% holdout split for language identification."""
    return coalesce(
        crc32(col("doc_id").cast("string")) % HOLDOUT_STRIDE == 0, lit(True)
    )


def _get_tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign each document piece to a packed sequence, replacing its token ids with their checksum."""
    pieces = packing.tokenize_into_pieces(
        docs, _get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), END_OF_DOCUMENT_ID
    )
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 embeddings by inner product for every row whose id is divisible by 20."""
    embeddings = read(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_STRIDE == 0)
    return vector_index.search(
        vector_index.build_index(embeddings), queries, NUM_NEIGHBOURS
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and holdout flag. Documents with a null id are always held out."""
    docs = read(spark, data_dir, "documents")
    predictions = language_id.identify_languages(
        docs, language_id.fit_language_filter(docs.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens, returning one row per piece."""
    return build_packing_plan(read(spark, data_dir, "documents"), tokenizer_dir)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that fall in duplicated 35-word passages, and hash the remaining text."""
    deduplicated = remove_repeats(read(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's credentials: counts and a digest of strong-rule matches, and a list of all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    return secret_scan.find_secrets(read(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.BASE_KINDS
        ],
        sha2(format_spans(filter_spans(*secret_scan.BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document contains benchmark items, how many, and the largest containment."""
    contamination = decontamination.find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "contaminated",
        size("matches").cast("long").alias("n_items"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("containment"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag and per-category probabilities."""
    docs = read(spark, data_dir, "documents")
    return toxicity.score_toxicity(
        docs, toxicity.fit_toxicity_chain(docs, read(spark, data_dir, "labels"))
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``keep`` flag with its combined and per-view quality scores."""
    features = quality.featurize_documents(read(spark, data_dir, "documents"))
    return quality.score_quality(
        features, quality.co_train(features, read(spark, data_dir, "labels"))
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the unigram tokens in each document."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        _get_tokenizer_path(COUNTING_VOCABULARY, tokenizer_dir)
    )
    return count_tokens(read(spark, data_dir, "documents"), vocabulary)
