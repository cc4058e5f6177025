"""Find benchmark items inside documents by size-partitioned MinHash containment search. SQL functions only.

The containment of an item in a document is the share of the item's word shingles that the document has. Resemblance
cannot stand in for it when a short item sits in a long text, so items and documents are partitioned by size, in
powers of two, and each partition gets its own sketch (after Zhu et al., "LSH Ensemble", 2016):

* An item's sketch is its k smallest shingle hashes. k exceeds the number of shingles that the largest item of the
  partition may lack, so a document that contains the item must hit the sketch a known number of times.
* A document's sketch is its smallest hashes, up to the largest one in any item partition that it is big enough for.

Pairs with enough common minima are verified on the shingles themselves. No pair at the threshold is missed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    lower,
    regexp_extract_all,
    row_number,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from trialmill.errors import InputError
from trialmill.llm.corpus import (
    join_on_doc_key,
    broadcast_if_small,
    document_key,
    document_text,
    materialize,
)

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8

_SIZE_CLASSES = 32
_EXTRA_MIN_HASHES = 2
_TEMPLATE_ITEM_THRESHOLD = 16


def _extract_words() -> Column:
    return regexp_extract_all(
        lower(document_text()), lit(r"[\p{L}\p{N}\p{M}]+"), 0
    ).alias("words")


def _shingle_count(shingle_words: int) -> Column:
    return greatest(F.size("words") - shingle_words + 1, least(F.size("words"), lit(1)))


def _shingles(shingle_words: int) -> Column:
    """Return one struct of words per shingle. A text shorter than a shingle produces one null-padded struct."""
    count = _shingle_count(shingle_words)
    return arrays_zip(
        *[
            F.slice("words", index + 1, count).alias(name)
            for index, name in _shingle_fields(shingle_words)
        ]
    )


def _shingle_fields(shingle_words: int) -> list[tuple[int, str]]:
    return [(index, f"word_{index}") for index in range(shingle_words)]


def _size_class(size: Column) -> Column:
    """Return the size class: the smallest n such that ``size <= 2**n``."""
    return ceil(log2(size)).cast("int")


def _explode_shingles(docs: DataFrame, shingle_words: int) -> DataFrame:
    word_cols = [name for _, name in _shingle_fields(shingle_words)]
    size_class = _size_class(_shingle_count(shingle_words)).alias("size_class")
    tokenized = docs.select(document_key(), _extract_words()).select(
        "doc_key", "words", size_class
    )
    return tokenized.select(
        "doc_key", "size_class", inline(_shingles(shingle_words))
    ).select(
        "doc_key",
        "size_class",
        xxhash64(*word_cols).alias("hash"),
        concat_ws(" ", *word_cols).alias("shingle"),
    )


def _build_item_sketches(item_shingles: DataFrame, threshold: float) -> DataFrame:
    """Return each item's min-hashes, with the minimum hit count and size class required of a candidate document.

    Shingles shared by many items, such as a question template, are ranked last. Otherwise every document containing
    the phrase would be paired with all of those items.
    """
    templates = (
        item_shingles.groupBy("hash")
        .count()
        .filter(col("count") > _TEMPLATE_ITEM_THRESHOLD)
    )
    item_window = Window.partitionBy("item_key")
    size = col("size")

    def get_min_overlap(num_shingles: Column) -> Column:
        return greatest(floor(num_shingles * threshold), lit(1))

    max_size = F.pow(2, _size_class(size)).cast("long")
    sketch_size = least(
        size, max_size - get_min_overlap(max_size) + 1 + _EXTRA_MIN_HASHES
    )
    return (
        item_shingles.join(templates, "hash", "left")
        .withColumn("size", F.count("*").over(item_window))
        .withColumn(
            "place",
            row_number().over(
                item_window.orderBy(col("count").asc_nulls_first(), "hash")
            ),
        )
        .filter(col("place") <= sketch_size)
        .select(
            "hash",
            "item_key",
            (sketch_size - (size - get_min_overlap(size))).alias("min_hits"),
            _size_class(get_min_overlap(size)).alias("min_class"),
        )
    )


def _find_candidates(
    docs: DataFrame, sketches: DataFrame, shingle_words: int
) -> DataFrame:
    max_hashes = sketches.groupBy("min_class").agg(F.max("hash")).collect()
    hash_cutoffs = [
        lit(
            max(
                (
                    max_hash
                    for min_class, max_hash in max_hashes
                    if min_class <= size_class
                ),
                default=None,
            )
        ).cast("long")
        for size_class in range(_SIZE_CLASSES)
    ]
    doc_sketches = _explode_shingles(docs, shingle_words).filter(
        col("hash") <= get(array(*hash_cutoffs), "size_class")
    )
    hits = doc_sketches.join(broadcast_if_small(sketches), "hash").filter(
        "size_class >= min_class"
    )
    return (
        hits.groupBy("doc_key", "item_key", "min_hits")
        .count()
        .filter("count >= min_hits")
        .drop("min_hits", "count")
    )


def _matches(
    docs: DataFrame, items: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return ``doc_key``, ``item_key`` and the exact ``containment`` of every pair that meets the threshold."""
    if not 0 < threshold <= 1:
        raise InputError("The containment threshold must be above 0 and at most 1.")
    item_shingles = _explode_shingles(
        items.select(col("item_id").alias("doc_id"), "text"), shingle_words
    )
    item_shingles = materialize(
        item_shingles.select(
            col("doc_key").alias("item_key"), "hash", "shingle"
        ).distinct()
    )
    candidates = materialize(
        _find_candidates(
            docs,
            materialize(_build_item_sketches(item_shingles, threshold)),
            shingle_words,
        )
    )
    candidate_shingles = candidates.join(item_shingles.drop("hash"), "item_key")

    # Shingle each candidate document once, regardless of how many items it may contain.
    candidate_docs = join_on_doc_key(
        docs, candidates.select("doc_key"), "left_semi"
    ).select(document_key(), document_text())
    target_shingles = candidate_shingles.groupBy("doc_key").agg(
        collect_set("shingle").alias("sought")
    )
    doc_shingles = transform(
        _shingles(shingle_words),
        lambda words: concat_ws(
            " ", *[words[name] for _, name in _shingle_fields(shingle_words)]
        ),
    )
    matched_shingles = (
        candidate_docs.join(target_shingles, "doc_key")
        .select("doc_key", "sought", _extract_words())
        .select(
            "doc_key",
            explode(array_intersect(doc_shingles, "sought")).alias("shingle"),
            lit(True).alias("present"),
        )
        .distinct()
    )
    pairs = candidate_shingles.join(
        matched_shingles, ["doc_key", "shingle"], "left"
    ).groupBy("doc_key", "item_key")
    containment = (F.count("present") / F.count("*")).alias("containment")
    return materialize(pairs.agg(containment).filter(col("containment") >= threshold))


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and ``matches`` (structs of ``item_id`` and ``containment``) for each row.

    ``items`` has ``item_id`` and ``text``. Words are lowercased runs of letters and digits, so matching ignores case,
    punctuation and line breaks. A text shorter than a shingle forms a single shingle and only matches a text with the
    same words. Documents and items with null text or no words produce no matches, nor does an empty table.
    Matches are sorted by id, and duplicate items count once. Rows with a null or duplicate id are evaluated on their
    own text.
    """
    match = struct(col("item_key.doc_id").alias("item_id"), "containment")
    matches_by_doc = _matches(docs, items, shingle_words, threshold).groupBy("doc_key")
    matches_by_doc = materialize(
        matches_by_doc.agg(sort_array(collect_list(match)).alias("matches"))
    )
    return (
        docs.select(document_key())
        .join(matches_by_doc, "doc_key", "left")
        .select(
            "doc_key.doc_id",
            col("matches").isNotNull().alias("contaminated"),
            coalesce("matches", array()).alias("matches"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags and return the rest unchanged."""
    return join_on_doc_key(
        docs,
        _matches(docs, items, shingle_words, threshold).select("doc_key"),
        "left_anti",
    )
