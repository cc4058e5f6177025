"""Tests for the toxicity and quality classifiers. All abusive and low-quality text here is synthetic."""

import numpy as np
import pytest

from tests.llm.support import (
    sort_rows,
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    read_table_rows,
)
from trialmill.llm import quality, queries, toxicity
from trialmill.llm.corpus import labelled_sample
from trialmill.llm.linear import SparseMatrix, fit_logistic

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def to_sparse_matrix(matrix):
    return SparseMatrix(*np.nonzero(matrix), matrix[matrix != 0], matrix.shape)


def held_out_accuracy(scores, prediction_col, data_dir, label_col):
    labels = {
        doc_id: y
        for doc_id, y in read_table_rows(data_dir, "labels", "doc_id", label_col)
        if doc_id % 4 == 0
    }
    return np.mean(
        [
            row[prediction_col] == labels[row.doc_id]
            for row in scores
            if row.doc_id in labels
        ]
    )


def test_logistic_regression_converges():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(500, 6)) * (rng.random((500, 6)) < 0.5)
    labels = (features[:, 0] + rng.normal(size=500) > 1).astype(float)
    for matrix in (features, to_sparse_matrix(features)):
        model = fit_logistic(matrix, labels)
        assert (
            np.abs(
                (model.probabilities(features) - labels) @ features + model.weights
            ).max()
            < 0.2
        )


def test_classifier_chain_relies_on_earlier_predictions_only_if_they_generalize():
    rng = np.random.default_rng(0)
    label = rng.integers(2, size=400).astype(float)
    folds = np.arange(400) % 5
    labels = np.column_stack([label, label])
    overfit_chain = toxicity.fit_chain_classifiers(
        to_sparse_matrix(np.eye(400)), labels, folds
    )
    predictive_chain = toxicity.fit_chain_classifiers(
        to_sparse_matrix(np.eye(20)[rng.integers(20, size=400)] * label[:, None]),
        labels,
        folds,
    )
    assert overfit_chain[1].weights[-1] < 0.5 and predictive_chain[1].weights[-1] > 5


def test_toxicity_accuracy_on_held_out_documents(spark, medium_data):
    docs, labels = (
        queries.read(spark, medium_data, name) for name in ("documents", "labels")
    )
    scores = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity_chain(docs, labels.filter("doc_id % 4 > 0"))
    )
    assert scores.columns == [
        "doc_id",
        "toxic",
        "p_insult",
        "p_dehumanising",
        "p_other",
        "p_toxic",
    ]
    assert held_out_accuracy(scores.collect(), "toxic", medium_data, "toxic") >= 0.95


def test_toxicity_handles_categories_inflections_and_edge_cases(spark):
    suffixes = ["", "", "", "you idiot", "such vermin", "zzyrk"]
    rows = [
        (
            n,
            f"{make_random_text(n, 40)} {suffixes[n % 6]}{make_random_text(n, 1) * (n % 6 == 5)}",
        )
        for n in range(300)
    ]
    labels = [(n, None, int(n % 6 > 2)) for n in range(300)] + [
        (None, 1, 1),
        (9001, 1, 0),
        (9002, 1, None),
        (0, 1, 1),
    ]
    chain = toxicity.fit_toxicity_chain(
        make_documents_df(spark, rows + make_edge_case_rows()),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )
    test_rows = [
        (1, "IDIOT!"),
        (2, "such vermin"),
        (3, f"{make_random_text('far', 50_000)} zzyrkest"),
    ] + make_edge_case_rows()
    scores = toxicity.score_toxicity(
        make_documents_df(spark, test_rows), chain
    ).collect()
    assert sort_rows(row[:2] for row in scores) == sort_rows(
        (doc_id, doc_id in (1, 2, 3)) for doc_id, _ in test_rows
    )
    assert {row.doc_id: np.argmax(row[2:5]) + 1 for row in scores if row.toxic} == {
        1: 1,
        2: 2,
        3: 3,
    }


def test_quality_accuracy_on_held_out_documents(spark, medium_data):
    features = quality.featurize_documents(
        queries.read(spark, medium_data, "documents")
    )
    model = quality.co_train(
        features, queries.read(spark, medium_data, "labels").filter("doc_id % 4 > 0")
    )
    scores = quality.score_quality(features, model).collect()
    assert held_out_accuracy(scores, "keep", medium_data, "quality") >= 0.95
    assert min(model.pseudo_labels.values()) > 0
    positive_rate = np.mean(read_table_rows(medium_data, "labels", "quality"))
    assert np.mean([row.score for row in scores]) == pytest.approx(
        positive_rate, abs=0.05
    )


def test_content_view_learns_unlabelled_spam_from_page_view_pseudo_labels(spark):
    def make_text(doc_id):
        return make_random_text(
            doc_id,
            60,
            (
                "abcdefghijklmnop"
                if doc_id % 2
                else "#$%&*" if doc_id < 600 else "0123456789"
            ),
        )

    rows = [
        (doc_id, make_text(doc_id), "en", "good" if doc_id % 2 else "spam", 300)
        for doc_id in range(1000)
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long"
    )
    features = quality.featurize_documents(docs)
    labels = spark.createDataFrame(
        [(doc_id, doc_id % 2, None) for doc_id in range(600)], LABELS_SCHEMA
    )

    def get_content_score(exchanges):
        scores = quality.score_quality(
            features, quality.co_train(features, labels, exchanges=exchanges)
        )
        return scores.filter("doc_id = 998").first().content_score

    assert get_content_score(2) < 0.05 < get_content_score(0)


@pytest.mark.parametrize(
    "labels",
    [[], [(9001, 1, 1), (9008, 1, 1), (9008, 1, 1), (9009, None, None), (None, 0, 0)]],
)
def test_scores_edge_case_rows_with_empty_or_single_class_labels(spark, labels):
    docs = make_documents_df(spark, make_edge_case_rows())
    labels = spark.createDataFrame(labels, LABELS_SCHEMA)
    features = quality.featurize_documents(docs)
    quality_scores = quality.score_quality(
        features, quality.co_train(features, labels, exchanges=1)
    ).collect()
    toxicity_scores = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity_chain(docs, labels)
    ).collect()
    for scores in (quality_scores, toxicity_scores):
        assert sort_rows(row[:1] for row in scores) == sort_rows(
            row[:1] for row in make_edge_case_rows()
        )
        assert all(0 <= value <= 1 for row in scores for value in row[2:])


def test_labelled_sample_is_bounded_and_deterministic(spark):
    labels = spark.range(1000).selectExpr("id AS doc_id", "id % 2 AS toxic")
    docs = spark.range(3000).selectExpr("id % 1000 AS doc_id", "id AS version")
    first, second = (
        sort_rows(labelled_sample(docs.repartition(n), labels, "toxic", 50).collect())
        for n in (1, 5)
    )
    assert first == second and len({row[0] for row in first}) == len(first) == 50
