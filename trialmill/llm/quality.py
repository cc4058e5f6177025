"""Document quality by co-training (Blum and Mitchell, "Combining Labeled and Unlabeled Data with Co-Training", 1998).

Two classifiers use separate feature views. The content view covers words, character classes and repetition. The page
view covers the source, language tag, declared size and layout, but not the content. In each round, both score all
unlabelled documents and each receives the other's high-confidence pseudo-labels. The final model combines their
calibrated log-odds. Calibration and combination are fitted on labelled rows held out from both views.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, floor, lit, log2, when, xxhash64

from trialmill.llm.batches import (
    make_list_array,
    lengths_to_parent_indices,
    slice_text_batches,
)
from trialmill.llm.corpus import (
    broadcast_if_small,
    document_id,
    document_text,
    deterministic_random,
    labelled_sample,
    materialize,
)
from trialmill.llm.linear import LinearModel, SparseMatrix, fit_logistic, sigmoid
from trialmill.llm.words import Words, mix_hashes

METADATA = ("source", "lang")
MAX_EXAMPLES = 15_000
CO_TRAINING_ROUNDS = 3
PSEUDO_LABELS = 1_000
MIN_CONFIDENCE = 0.95

_VIEWS = ("content", "page")
_WORD_BUCKETS, _PAGE_SLOTS = 64, 4096
_CALIBRATION_FRACTION = 0.25
_PSEUDO_LABEL_WEIGHT = 0.3
_L2_PENALTIES = {"content": 0.05, "page": 2.0}

# ASCII character classes: lowercase, uppercase, digits, spaces and tabs, line breaks, prose punctuation.
# Two more classes cover the remaining ASCII characters and all non-ASCII bytes.
_CHAR_CLASSES = (
    range(97, 123),
    range(65, 91),
    range(48, 58),
    b" \t",
    b"\r\n",
    b".,;:'\"()-?",
)
_CHAR_CLASS_COUNT = len(_CHAR_CLASSES) + 2
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (i for i, chars in enumerate(_CHAR_CLASSES) if byte in chars),
            len(_CHAR_CLASSES) + byte // 128,
        )
        for byte in range(256)
    ],
    np.uint8,
)
_CONTENT_WIDTH = _WORD_BUCKETS + _CHAR_CLASS_COUNT**2 + 3


def _sqrt_frequencies(
    rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    counts = np.bincount(
        rows * shape[1] + columns, minlength=shape[0] * shape[1]
    ).reshape(shape)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _content_view(texts: pa.StringArray, words: Words) -> np.ndarray:
    """Compute hashed-word and character-class bigram frequencies, plus local and overall word repetition rates."""
    hashes = words.hashes()
    rows = lengths_to_parent_indices(words.counts)
    word_counts = np.maximum(words.counts, 1)
    buckets = (hashes % np.uint64(_WORD_BUCKETS)).astype(np.int64)
    char_classes = _BYTE_TO_CHAR_CLASS[
        np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
    ]
    byte_rows = lengths_to_parent_indices(pc.binary_length(texts).to_numpy())
    same_row = byte_rows[1:] == byte_rows[:-1]
    bigrams = (char_classes[:-1] * _CHAR_CLASS_COUNT + char_classes[1:])[same_row]
    row_word_keys = rows.astype(np.uint64) << np.uint64(40) | hashes >> np.uint64(24)
    repetition_rates = [
        np.bincount(rows[lag:], keys[lag:] == keys[:-lag], len(texts)) / word_counts
        for keys, lag in (
            (row_word_keys, 1),
            (row_word_keys, 2),
            (np.sort(row_word_keys), 1),
        )
    ]
    word_freqs = _sqrt_frequencies(rows, buckets, (len(texts), _WORD_BUCKETS))
    bigram_freqs = _sqrt_frequencies(
        byte_rows[1:][same_row], bigrams, (len(texts), _CHAR_CLASS_COUNT**2)
    )
    return np.column_stack([word_freqs, bigram_freqs, *repetition_rates])


def _page_view(batch: pa.RecordBatch, words: Words) -> np.ndarray:
    """Return hashed feature indices for each page's tags and its log-binned size and layout metrics."""
    char_counts = pc.utf8_length(batch["text"]).to_numpy()
    line_counts = pc.count_substring(batch["text"], "\n").to_numpy() + 1
    metrics = (
        (line_counts, 1),
        (char_counts / line_counts, 2),
        (char_counts / np.maximum(words.counts, 1), 12),
    )
    bins = [
        np.log2(metric + 1) * bins_per_doubling + 1000 * i
        for i, (metric, bins_per_doubling) in enumerate(metrics)
    ]
    tags = batch["tags"].flatten().to_numpy().reshape(len(batch), -1)
    return (
        mix_hashes(np.column_stack([tags, *np.int64(bins)]).view(np.uint64))
        % _PAGE_SLOTS
    ).astype(np.int16)


def _featurize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, 2 << 20):
        words = Words.of(batch["text"])
        content = np.round(255 * _content_view(batch["text"], words)).astype(np.uint8)
        page = _page_view(batch, words)
        content = pa.array(map(bytes, content), pa.binary())
        page = make_list_array(page.ravel(), np.full(*page.shape))
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "content": content, "page": page}
        )


def featurize_documents(
    docs: DataFrame, metadata_cols: Sequence[str] = METADATA
) -> DataFrame:
    """Materialize both feature views as ``doc_id``, ``content`` and ``page``, about 150 bytes per row.

    ``metadata_cols`` lists categorical columns; ``n_chars`` is used if present. Null is a separate category, and
    null text is treated as empty.
    """
    size_bin = (
        floor(log2(col("n_chars").try_cast("double")))
        if "n_chars" in docs.columns
        else lit(None)
    )
    tags = [
        xxhash64(lit(i), tag.cast("string"))
        for i, tag in enumerate([size_bin, *map(col, metadata_cols)])
    ]
    tagged_docs = docs.select(
        document_id(), document_text(), array(*tags).alias("tags")
    )
    return materialize(
        tagged_docs.mapInArrow(
            _featurize_batches, "doc_id long, content binary, page array<short>"
        )
    )


def _get_view_features(
    rows: pa.RecordBatch | pa.Table, view: str
) -> np.ndarray | SparseMatrix:
    if view == "content":
        return (
            np.frombuffer(b"".join(rows["content"].to_pylist()), np.uint8).reshape(
                -1, _CONTENT_WIDTH
            )
            / 255
        )
    row_indices = lengths_to_parent_indices(
        pc.list_value_length(rows["page"]).to_numpy()
    )
    col_indices = pc.list_flatten(rows["page"]).to_numpy()
    return SparseMatrix(
        row_indices, col_indices, np.ones(len(row_indices)), (len(rows), _PAGE_SLOTS)
    )


def _log_odds(
    views: dict[str, LinearModel], rows: pa.RecordBatch | pa.Table
) -> np.ndarray:
    return np.column_stack(
        [views[view].margins(_get_view_features(rows, view)) for view in _VIEWS]
    )


def _fit_view(
    view: str, labelled: pa.Table, pseudo_labelled: pa.Table, held_out: pa.Table
) -> LinearModel:
    """Fit one view's classifier and calibrate its weights with Platt scaling on the held-out rows."""
    train_rows = pa.concat_tables([labelled, pseudo_labelled])
    sample_weights = np.repeat(
        [1, _PSEUDO_LABEL_WEIGHT], [len(labelled), len(pseudo_labelled)]
    )
    model = fit_logistic(
        _get_view_features(train_rows, view),
        train_rows["quality"].to_numpy(),
        sample_weights,
        _L2_PENALTIES[view],
    )
    calibrator = fit_logistic(
        model.margins(_get_view_features(held_out, view))[:, None],
        held_out["quality"].to_numpy(),
    )
    return LinearModel(
        model.weights * calibrator.weights,
        model.intercept * calibrator.weights[0] + calibrator.intercept,
    )


def _propose_pseudo_labels(
    batches: Iterable[pa.RecordBatch], views: dict[str, LinearModel], confidence: float
) -> Iterator[pa.RecordBatch]:
    """Yield each view's confident predictions as labels for the other (``student``) unless it confidently disagrees."""
    for batch in batches:
        probabilities = sigmoid(_log_odds(views, batch))
        predictions = (probabilities >= confidence).astype(np.int32) - (
            probabilities <= 1 - confidence
        )
        for student, (student_preds, teacher_preds) in zip(
            _VIEWS, (predictions.T, predictions.T[::-1])
        ):
            is_candidate = (teacher_preds != 0) & (student_preds != -teacher_preds)
            rows = batch.filter(is_candidate).append_column(
                "quality", pa.array((teacher_preds[is_candidate] + 1) // 2)
            )
            yield rows.append_column("student", pa.repeat(student, len(rows)))


def _sample_pseudo_labels(
    candidates: DataFrame, quotas: dict[int, float], round_index: int
) -> pa.Table:
    """Sample about ``quotas[label]`` candidates per label and student, uniformly across the corpus."""
    fraction = lit(0.0)
    random_value = deterministic_random("doc_id", "content", lit(round_index))
    for student, label, count in (
        candidates.groupBy("student", "quality").count().collect()
    ):
        in_stratum = (col("student") == student) & (col("quality") == label)
        fraction = when(in_stratum, quotas[label] / count).otherwise(fraction)
    max_rows = 2 * len(_VIEWS) * int(sum(quotas.values()) + 1)
    return (
        candidates.filter(random_value < fraction)
        .orderBy(random_value, "student")
        .limit(max_rows)
        .toArrow()
    )


@dataclass(frozen=True)
class QualityModel:
    """Calibrated per-view classifiers, the model that combines their log-odds, and per-view pseudo-label counts."""

    views: dict[str, LinearModel]
    combination: LinearModel
    pseudo_labels: dict[str, int]


def co_train(
    features: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    exchanges: int = CO_TRAINING_ROUNDS,
    pseudo_labels_per_round: int = PSEUDO_LABELS,
    confidence: float = MIN_CONFIDENCE,
) -> QualityModel:
    """Co-train both views on document ``features`` and ``labels`` (``doc_id``, 0/1 ``quality``).

    At most ``max_examples`` labelled rows are used. In each of the ``exchanges`` rounds, a view gains about
    ``pseudo_labels_per_round`` pseudo-labels, matching the labelled class distribution. Null and conflicting labels
    are ignored. If there are no usable labels, all scores are 0.5.
    """
    sample = labelled_sample(features, labels, "quality", max_examples)
    sample = (
        sample.withColumn(
            "held_out", deterministic_random("content") < _CALIBRATION_FRACTION
        )
        .toArrow()
        .sort_by("doc_id")
    )
    held_out, labelled = (
        sample.filter(pc.field("held_out") == is_held_out).drop("held_out")
        for is_held_out in (True, False)
    )
    labelled_ids = materialize(
        labels.filter(col("quality").isNotNull()).select(document_id())
    )
    unlabelled = materialize(
        features.join(broadcast_if_small(labelled_ids), "doc_id", "left_anti")
    )
    positive_rate = pc.mean(sample["quality"]).as_py() or 0.0
    quotas = {
        0: pseudo_labels_per_round * (1 - positive_rate),
        1: pseudo_labels_per_round * positive_rate,
    }
    pseudo_labelled = dict.fromkeys(_VIEWS, labelled[:0])
    views = {
        view: _fit_view(view, labelled, pseudo_labelled[view], held_out)
        for view in _VIEWS
    }
    for round_index in range(exchanges):
        candidates = unlabelled.mapInArrow(
            partial(_propose_pseudo_labels, views=views, confidence=confidence),
            f"{features.schema.toDDL()}, quality int, student string",
        )
        selected = _sample_pseudo_labels(candidates, quotas, round_index)
        for view in _VIEWS:
            is_new = (pc.field("student") == view) & ~pc.field("doc_id").isin(
                pseudo_labelled[view]["doc_id"]
            )
            pseudo_labelled[view] = pa.concat_tables(
                [
                    pseudo_labelled[view],
                    selected.filter(is_new).drop("student").cast(labelled.schema),
                ]
            )
        views = {
            view: _fit_view(view, labelled, pseudo_labelled[view], held_out)
            for view in _VIEWS
        }
    combination = fit_logistic(
        _log_odds(views, held_out), held_out["quality"].to_numpy()
    )
    return QualityModel(
        views, combination, {view: len(rows) for view, rows in pseudo_labelled.items()}
    )


def score_quality(features: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, ``keep``, ``score``, ``content_score`` and ``page_score`` for each row of ``features``.

    Scores are probabilities of good quality, and ``keep`` is true when ``score`` is at least 0.5. Null and duplicate
    ids pass through unchanged, and empty input returns no rows.
    """

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            log_odds = _log_odds(model.views, batch)
            combined = model.combination.probabilities(log_odds)
            view_scores = {
                f"{view}_score": values
                for view, values in zip(_VIEWS, sigmoid(log_odds).T)
            }
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "keep": combined >= 0.5,
                    "score": combined,
                    **view_scores,
                }
            )

    schema = "doc_id long, keep boolean, score double, content_score double, page_score double"
    return features.mapInArrow(score_batches, schema)
