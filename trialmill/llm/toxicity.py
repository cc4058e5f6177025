"""Score toxicity with a classifier chain (Read et al., "Classifier Chains for Multi-label Classification", 2009).

Categories are predicted sequentially. Each classifier is a logistic regression on the text's terms and the
probabilities of all earlier categories. Training uses out-of-fold predictions for those probabilities to avoid target
leakage, so each classifier weights its predecessors by how well they perform on unseen text.

Terms are word prefixes, so they also match inflected forms. Feature selection runs in Spark, the models are fitted
on a bounded sample, and scoring is a single pass over the corpus without a shuffle.
"""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    lit,
    try_divide,
    xxhash64,
)

from trialmill.llm.batches import (
    make_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    slice_text_batches,
)
from trialmill.llm.corpus import (
    document_id,
    document_text,
    labelled_sample,
    materialize,
)
from trialmill.llm.linear import LinearModel, SparseMatrix, fit_logistic
from trialmill.llm.words import MULTIPLIER, SPACE, Words, to_code_points

MAX_EXAMPLES = 30_000
TERMS_PER_CATEGORY = 2048
FOLDS = 5

# Keywords used to categorise toxic examples when annotators provided only a binary label.
SEED_WORDS = {
    "insult": ("idiot", "stupid", "moron", "loser", "fool", "clown", "pathetic"),
    "dehumanising": (
        "scum",
        "trash",
        "vermin",
        "filth",
        "worthless",
        "disgusting",
        "subhuman",
    ),
}

_SHORTEST_TERM, _LONGEST_TERM = 3, 8
_MIN_CHI_SQUARED = 24.0
_MIN_ODDS_RATIO = 6.0
_L2_PENALTY = 0.3


def assign_seed_categories(
    examples_df: DataFrame, seed_words: Mapping[str, Sequence[str]] = SEED_WORDS
) -> DataFrame:
    """Convert ``text`` and a 0/1 ``toxic`` label to ``text`` and one label column per category, in chain order.

    A toxic example is assigned to every category with a matching seed word, or to ``other`` if none match. ``toxic``
    comes last so that its classifier can use all other categories as features.
    """
    is_toxic = col("toxic").cast("boolean")
    patterns = {
        name: rf"(?iu)\b(?:{'|'.join(map(re.escape, words))})\b"
        for name, words in seed_words.items()
    }
    matches = {
        name: document_text().rlike(pattern) for name, pattern in patterns.items()
    }
    matches["other"] = ~array_contains(array(lit(False), *matches.values()), True)
    return examples_df.select(
        "text",
        *[(is_toxic & is_match).alias(name) for name, is_match in matches.items()],
        is_toxic.alias("toxic"),
    )


def _extract_terms(vocabulary: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the prefix hashes of all letter sequences and their word indices, sorted by word index.

    Short sequences also produce a prefix that includes the trailing word boundary.
    """
    code_points, word_indices = to_code_points(vocabulary)
    starts = np.flatnonzero((code_points[:-1] == SPACE) & (code_points[1:] != SPACE))
    hashes = np.zeros(len(starts), np.uint64)
    prefixes = []
    for length in range(1, _LONGEST_TERM + 1):
        hashes = hashes * MULTIPLIER + code_points[starts + length]
        if length >= _SHORTEST_TERM:
            prefixes.append((hashes, word_indices[starts]))
        can_extend = code_points[starts + length] != SPACE
        starts = starts[can_extend]
        hashes = hashes[can_extend]
    hashes, word_indices = map(np.concatenate, zip(*prefixes))
    order = np.argsort(word_indices, kind="stable")
    return hashes[order].view(np.int64), word_indices[order]


def _build_term_matrix(
    texts: pa.StringArray, terms: pa.Array | None = None
) -> tuple[SparseMatrix, pa.Array]:
    """Return a binary document-term matrix and its terms. ``terms`` defaults to all terms found in the texts."""
    words = Words.of(texts)
    vocabulary, codes = words.distinct()
    hashes, word_indices = _extract_terms(vocabulary)
    terms = pc.unique(hashes) if terms is None else terms
    columns = pc.index_in(hashes, terms).fill_null(-1).to_numpy()
    columns, terms_per_word = columns[columns >= 0], np.bincount(
        word_indices[columns >= 0], minlength=len(vocabulary)
    )
    rows = np.repeat(lengths_to_parent_indices(words.counts), terms_per_word[codes])
    entries = np.sort(
        rows << 32
        | columns[
            concat_ranges(
                lengths_to_offsets(terms_per_word)[codes], terms_per_word[codes]
            )
        ]
    )
    rows, columns = np.divmod(entries[np.diff(entries, prepend=-1) > 0], 1 << 32)
    return (
        SparseMatrix(rows, columns, np.ones(len(rows)), (len(texts), len(terms))),
        terms,
    )


def _build_label_matrix(labels: pa.ListArray, num_categories: int) -> np.ndarray:
    """Return a matrix with one row per example and one column per category, with NaN for missing labels."""
    return labels.flatten().to_numpy(zero_copy_only=False).reshape(-1, num_categories)


def _select_terms(
    examples_df: DataFrame, num_categories: int, terms_per_category: int
) -> pa.Array:
    """Select each category's top terms by chi-squared score, subject to significance and odds ratio thresholds.

    Terms that only indicate the language or topic can be significant too, but have much lower odds ratios.
    """

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, 2 << 20):
            matrix, terms = _build_term_matrix(batch["text"])
            labels = np.nan_to_num(
                _build_label_matrix(batch["labels"], num_categories)
            ).T
            hits = {
                f"hits_{index}": label @ matrix for index, label in enumerate(labels)
            }
            if len(terms):
                yield pa.record_batch(
                    {"term": terms, "texts": np.ones(len(batch)) @ matrix, **hits}
                )

    count_cols = ["texts", *[f"hits_{index}" for index in range(num_categories)]]
    counts_df = examples_df.mapInArrow(
        count_terms,
        ", ".join(["term long", *[f"{name} double" for name in count_cols]]),
    )
    counts_df = materialize(
        counts_df.groupBy("term")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
        .filter("texts > 1")
    )
    num_examples, *positive_counts = examples_df.agg(
        count("*"), *[F.sum(col("labels")[index]) for index in range(num_categories)]
    ).first()
    selected_terms, doc_freq = set(), col("texts")
    for name, num_positive in zip(count_cols[1:], positive_counts):
        if num_positive and num_positive < num_examples:
            base_rate = num_positive / num_examples
            residual = col(name) - doc_freq * base_rate
            chi_squared = try_divide(
                residual**2,
                doc_freq * base_rate * (1 - base_rate) * (1 - doc_freq / num_examples),
            )
            meets_odds_ratio = col(name) * (
                1 - base_rate
            ) >= _MIN_ODDS_RATIO * base_rate * (doc_freq - col(name))
            candidates_df = counts_df.filter(
                meets_odds_ratio & (chi_squared >= _MIN_CHI_SQUARED)
            )
            selected_terms.update(
                row.term
                for row in candidates_df.orderBy(chi_squared.desc(), "term").take(
                    terms_per_category
                )
            )
    return pa.array(sorted(selected_terms), pa.int64())


@dataclass(frozen=True)
class ClassifierChain:
    """The selected terms and one fitted model per category, in chain order."""

    terms: pa.Array
    links: dict[str, LinearModel]

    def predict(self, texts: pa.StringArray) -> dict[str, np.ndarray]:
        """Predict the probability of each category for each text."""
        features = _build_term_matrix(texts, self.terms)[0]
        probabilities = {}
        for category, classifier in self.links.items():
            probabilities[category] = classifier.probabilities(features)
            features = features.with_column(probabilities[category])
        return probabilities


def fit_chain_classifiers(
    features: SparseMatrix, labels: np.ndarray, fold_ids: np.ndarray
) -> list[LinearModel]:
    """Fit one model per label column, using the features and the out-of-fold probabilities of earlier models."""
    classifiers = []
    for label in labels.T:
        has_label = ~np.isnan(label)
        label = np.nan_to_num(label)
        classifiers.append(fit_logistic(features, label, has_label, _L2_PENALTY))
        if len(classifiers) < labels.shape[1]:
            oof_probabilities = np.zeros(len(label))
            for fold in np.unique(fold_ids):
                model = fit_logistic(
                    features, label, has_label & (fold_ids != fold), _L2_PENALTY
                )
                oof_probabilities[fold_ids == fold] = model.probabilities(features)[
                    fold_ids == fold
                ]
            features = features.with_column(oof_probabilities)
    return classifiers


def fit_chain(
    examples_df: DataFrame,
    terms_per_category: int = TERMS_PER_CATEGORY,
    num_folds: int = FOLDS,
) -> ClassifierChain:
    """Fit a chain on a bounded DataFrame with ``text`` and one 0/1 or boolean column per category, in chain order.

    A null label excludes the example from that category's fit only. Examples are deduplicated, and identical texts
    are assigned to the same fold.
    """
    categories = [name for name in examples_df.columns if name != "text"]
    labels = array(*[examples_df[name].cast("double") for name in categories]).alias(
        "labels"
    )
    examples_df = materialize(
        examples_df.select(
            document_text(), labels, xxhash64("text").alias("text_hash")
        ).distinct()
    )
    terms = _select_terms(examples_df, len(categories), terms_per_category)

    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            matrix, _ = _build_term_matrix(batch["text"], terms)
            columns = make_list_array(
                matrix.columns.astype(np.int32),
                np.bincount(matrix.rows, minlength=len(batch)),
            )
            yield batch.drop_columns("text").append_column("columns", columns)

    sample = examples_df.mapInArrow(
        extract_features, "labels array<double>, text_hash long, columns array<int>"
    ).toArrow()
    labels, hashes, columns = (
        column.combine_chunks() for column in sample.sort_by("text_hash").columns
    )
    rows = lengths_to_parent_indices(columns.value_lengths().to_numpy())
    features = SparseMatrix(
        rows,
        columns.flatten().to_numpy(),
        np.ones(len(rows)),
        (len(sample), len(terms)),
    )
    classifiers = fit_chain_classifiers(
        features,
        _build_label_matrix(labels, len(categories)),
        hashes.to_numpy() % num_folds,
    )
    return ClassifierChain(terms, dict(zip(categories, classifiers)))


def fit_toxicity_chain(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ClassifierChain:
    """Fit a chain on up to ``max_examples`` documents with a ``toxic`` label, using ``assign_seed_categories``."""
    return fit_chain(
        assign_seed_categories(
            labelled_sample(
                docs_df.select("doc_id", "text"), labels_df, "toxic", max_examples
            )
        )
    )


def score_toxicity(docs_df: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Score the full text of each row, returning ``doc_id``, ``toxic`` and ``p_<category>`` for every category.

    ``toxic`` is true when the last classifier's probability exceeds 0.5. Null or empty text scores the same as any
    text with no matching terms. A chain fitted on no examples predicts 0.5 and flags nothing. Null and duplicate ids
    are passed through.
    """

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            scores = {
                f"p_{category}": values
                for category, values in chain.predict(batch["text"]).items()
            }
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "toxic": [*scores.values()][-1] > 0.5,
                    **scores,
                }
            )

    schema = ", ".join(
        [
            "doc_id long",
            "toxic boolean",
            *[f"`p_{category}` double" for category in chain.links],
        ]
    )
    return docs_df.select(document_id(), document_text()).mapInArrow(
        score_partition, schema
    )
