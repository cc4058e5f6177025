"""Language identification with a bit-sliced Bloom filter over character n-grams.

Each language has a Bloom filter of its typical n-grams. All filters use the same hash functions and are stored
transposed: slot ``s`` holds bit ``s`` of every language. The AND of an n-gram's slots is then the bitmask of
all languages that contain it. Hits are counted per language and corrected for the expected false positives, and
the prediction is the language that matches the largest fraction of a text's n-grams.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, broadcast, col, desc, get, lit

from trialmill.errors import InputError
from trialmill.llm.batches import slice_text_batches
from trialmill.llm.corpus import (
    document_id,
    document_key,
    document_text,
    deterministic_random,
    materialize,
)
from trialmill.llm.words import MULTIPLIER, SPACE, Words, to_code_points, mix_hashes

UNDETERMINED = "und"
MAX_LANGUAGES = 256
MAX_ORDER = 4
NUM_HASH_PROBES = 3
SLOTS_PER_NGRAM = 8

# A slice's n-grams use about 50 times as much memory as its text.
_SLICE_BYTES = 1 << 20


def _hash_ngrams(vocabulary: pa.StringArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram hashes and their word indices for each order. N-grams may include word boundaries."""
    code_points, word_indices = to_code_points(vocabulary)
    is_letter = code_points != SPACE
    hashes = np.zeros(len(code_points) + 1, np.uint64)
    within_word = np.ones(len(code_points) + 1, bool)
    for order in range(1, MAX_ORDER + 1):
        hashes = hashes[:-1] * MULTIPLIER + code_points[order - 1 :]
        within_word = (
            within_word[:-1] & is_letter[order - 2 : -1]
            if order > 2
            else within_word[:-1]
        )
        starts = np.flatnonzero(
            within_word
            if order > 2
            else is_letter[: len(hashes)] | is_letter[order - 1 :]
        )
        yield hashes[starts], word_indices[starts]


class LanguageFilter:
    """Bit-sliced Bloom filters, one per language. Ties go to the language listed first."""

    def __init__(
        self, ngrams: dict[str, np.ndarray], slots_per_ngram: int = SLOTS_PER_NGRAM
    ):
        self.languages = list(ngrams)
        num_slots = (
            1 << (slots_per_ngram * max([8, *map(len, ngrams.values())])).bit_length()
        )
        self.masks = np.zeros((num_slots, len(ngrams) // 8 + 1), np.uint8)
        self.false_positive_rates = np.zeros(len(ngrams))
        for lang_id, hashes in enumerate(ngrams.values()):
            occupied_slots = np.unique(np.concatenate(self._slots(hashes)))
            self.masks[occupied_slots, lang_id // 8] |= 1 << lang_id % 8
            self.false_positive_rates[lang_id] = (
                len(occupied_slots) / num_slots
            ) ** NUM_HASH_PROBES

    def _slots(self, hashes: np.ndarray) -> list[np.ndarray]:
        base, stride = mix_hashes(hashes).view(np.uint32).reshape(-1, 2).T
        return [
            (base + probe * (stride | 1)) & (len(self.masks) - 1)
            for probe in range(NUM_HASH_PROBES)
        ]

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return a bitmask of the languages that may contain each n-gram, packed eight per byte."""
        return np.bitwise_and.reduce(
            [self.masks.take(slots, axis=0) for slots in self._slots(hashes)]
        )

    def predict(self, texts: pa.StringArray) -> pa.RecordBatch:
        """Predict each text's language, scored by the fraction of its n-grams that match that language."""
        words = Words.of(texts)
        vocabulary, codes = words.distinct()
        hashes, word_indices = map(np.concatenate, zip(*_hash_ngrams(vocabulary)))
        masks = self.lookup(hashes)
        ngram_counts = words.totals(
            np.bincount(word_indices, minlength=len(vocabulary))[codes]
        )
        best_lang_ids = np.full(len(texts), len(self.languages))
        best_scores = np.full(len(texts), -np.inf)
        for lang_id, fp_rate in enumerate(self.false_positive_rates):
            hits = np.bincount(
                word_indices, masks[:, lang_id // 8] >> lang_id % 8 & 1, len(vocabulary)
            ).astype(np.int64)
            scores = (
                words.totals(hits[codes]) / np.maximum(ngram_counts, 1) - fp_rate
            ) / (1 - fp_rate)
            is_better = (ngram_counts > 0) & (scores > best_scores)
            best_lang_ids[is_better], best_scores[is_better] = (
                lang_id,
                scores[is_better],
            )
        labels = pa.array([*self.languages, UNDETERMINED])
        return pa.record_batch(
            {
                "lang_pred": labels.take(best_lang_ids),
                "score": np.clip(best_scores, 0, 1),
            }
        )


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        lang_ids = batch["language"].to_numpy()
        for lang_id in np.unique(lang_ids).tolist():
            vocabulary, codes = Words.of(
                batch["text"].filter(lang_ids == lang_id)
            ).distinct()
            word_counts = np.bincount(codes)
            for hashes, word_indices in _hash_ngrams(vocabulary):
                ngrams = pa.array(hashes.view(np.int64)).dictionary_encode()
                counts = np.bincount(
                    ngrams.indices.to_numpy(), word_counts[word_indices]
                ).astype(np.int64)
                language = np.full(len(counts), lang_id)
                yield pa.record_batch(
                    {"language": language, "ngram": ngrams.dictionary, "uses": counts}
                )


def fit_language_filter(
    docs: DataFrame,
    docs_per_language: int = 20_000,
    min_rate: float = 1e-5,
    max_rate_ratio: float = 8.0,
) -> LanguageFilter:
    """Fit the filters on the ``text`` of rows with a non-null ``lang``.

    Larger languages are downsampled to about ``docs_per_language`` documents. A language keeps an n-gram whose relative
    frequency is at least ``min_rate``, unless another language uses it over ``max_rate_ratio`` times as often, which
    excludes quoted foreign passages. A filter thus has at most ``1 / min_rate`` entries, regardless of corpus size.
    Languages are ordered by descending document count, then by name. With no labelled rows, the model has no languages.
    """
    doc_counts = (
        docs.filter(col("lang").isNotNull())
        .groupBy(col("lang").cast("string").alias("lang"))
        .count()
    )
    doc_counts = dict(doc_counts.orderBy(desc("count"), "lang").take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise InputError(
            f"lang has more than {MAX_LANGUAGES} values; it does not look like a language label."
        )
    if not doc_counts:
        return LanguageFilter({})
    lang_id = (
        array_position(lit(list(doc_counts)), col("lang").cast("string")) - 1
    ).cast("int")
    fraction = get(
        lit([docs_per_language / count for count in doc_counts.values()]), lang_id
    )
    sample = docs.filter(deterministic_random(document_key()) < fraction).select(
        lang_id.alias("language"), document_text()
    )
    ngram_counts = sample.mapInArrow(
        _count_ngrams, "language long, ngram long, uses long"
    )
    ngram_counts = materialize(
        ngram_counts.groupBy("language", "ngram").agg(F.sum("uses").alias("uses"))
    )
    totals = ngram_counts.groupBy("language").agg(F.sum("uses").alias("total"))
    typical_ngrams = (
        ngram_counts.join(broadcast(totals), "language")
        .withColumn("rate", col("uses") / col("total"))
        .filter(col("rate") >= min_rate)
        .withColumn("top_rate", F.max("rate").over(Window.partitionBy("ngram")))
        .filter(col("rate") * max_rate_ratio >= col("top_rate"))
        .select("language", "ngram")
        .toArrow()
    )
    lang_ids = typical_ngrams["language"].to_numpy()
    hashes = typical_ngrams["ngram"].to_numpy().view(np.uint64)
    return LanguageFilter(
        {lang: hashes[lang_ids == index] for index, lang in enumerate(doc_counts)}
    )


def identify_languages(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, based only on its full text.

    The score, from 0 to 1, is the fraction of matching n-grams, corrected for false positives. A text that is null
    or has no letters gets ``und`` with score 0, as does every text if the model has no languages. Ids are passed
    through, including nulls and duplicates.
    """

    def predict_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            yield model.predict(batch["text"]).add_column(0, "doc_id", batch["doc_id"])

    schema = "doc_id long, lang_pred string, score double"
    return docs.select(document_id(), document_text()).mapInArrow(
        predict_batches, schema
    )


def filter_identified_languages(
    docs: DataFrame, model: LanguageFilter, min_score: float = 0.2
) -> DataFrame:
    """Keep the rows for which ``identify_languages`` predicts a language with a score of at least ``min_score``.

    A model with no languages cannot score texts, so in that case only rows without letters are dropped.
    """
    if not model.languages:
        return docs.filter(document_text().rlike(r"\p{L}"))

    def filter_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            language, score = model.predict(batch["text"]).columns
            yield batch.filter(
                pc.and_(
                    pc.not_equal(language, UNDETERMINED),
                    pc.greater_equal(score, min_score),
                )
            )

    safe_names = [
        name if name == "text" else f"column_{index}"
        for index, name in enumerate(docs.columns)
    ]
    renamed_docs = docs.toDF(*safe_names).withColumn("text", document_text())
    return renamed_docs.mapInArrow(filter_batches, renamed_docs.schema).toDF(
        *docs.columns
    )
