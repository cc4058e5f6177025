"""Test classifier holdout accuracy, logistic regression convergence, reproducibility and persistence."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Observation
from pyspark.sql.functions import count

from tests.support import assert_same_rows, run_sql
from trialmill.errors import InputError
from trialmill.ml import svm
from trialmill.ml.model import FitSettings, SeverityModel, fit_candidates
from trialmill.ml.training_set import (
    PARTITION_BYTES,
    TrainingSet,
    choose_partition_count,
)
from trialmill.operators.labels import class_counts
from trialmill.queries import features_sql, files, models, tables
from trialmill.rules import SEVERITIES

QUICK_SETTINGS = {
    "logistic_regression": {},
    "random_forest": {"trees": 35, "depth": 4},
    "gradient_boosting": {"steps": 3},
    "svm": {"landmark_count": 20},
    "knn": {},
}


@pytest.mark.parametrize(
    ("query", "margin"),
    [
        (models.fit_logistic_regression, 0.2),
        (models.fit_all_columns_model, 0.15),
        (models.fit_random_forest, 0.15),
        (models.fit_gradient_boosting, 0.15),
        (models.fit_rbf_svm, 0.1),
    ],
)
def test_holdout_accuracy_beats_majority_class_baseline(
    spark, medium_data, query, margin
):
    predictions = query(spark, medium_data).toArrow().to_pandas()
    assert (
        predictions.case_id.nunique()
        == len(predictions)
        == tables.read(spark, medium_data, "test_cases").count()
    )
    assert set(predictions.predicted) == set(SEVERITIES)
    labelled = predictions.dropna(subset="severity")
    assert (
        labelled.severity == labelled.predicted
    ).mean() >= labelled.severity.value_counts(normalize=True).max() + margin
    if "probabilities" in predictions:
        probabilities = np.stack(predictions.probabilities)
        assert probabilities.min() >= 0
        assert probabilities.sum(axis=1) == pytest.approx(1)
        assert (
            np.array(SEVERITIES)[probabilities.argmax(axis=1)] == predictions.predicted
        ).mean() > 0.8


def test_logistic_objective_and_predictions_match_newtons_method(spark, any_data):
    vectors = (
        run_sql(any_data, features_sql.FEATURE_VECTORS)
        .to_pandas()
        .query("split == 'train'")
        .dropna()
    )
    inputs = np.column_stack([np.stack(vectors.features), np.ones(len(vectors))])
    one_hot_labels = (
        vectors.severity.to_numpy()[:, None] == np.array(SEVERITIES)
    ).astype(float)
    weights = one_hot_labels @ (len(one_hot_labels) / (3 * one_hot_labels.sum(axis=0)))
    penalty_mask = np.append(np.ones(inputs.shape[1] - 1), 0)

    def predict_probabilities(coefficients):
        logits = inputs @ coefficients.T
        return np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))

    def compute_objective(coefficients):
        likelihoods = (predict_probabilities(coefficients) * one_hot_labels).sum(axis=1)
        return (
            -weights @ np.log(likelihoods) + (coefficients**2 * penalty_mask).sum() / 2
        )

    optimum = np.zeros((3, inputs.shape[1]))
    for _ in range(15):
        p = predict_probabilities(optimum)
        gradient = ((p - one_hot_labels).T * weights) @ inputs + optimum * penalty_mask
        hessian_blocks = [
            [
                (inputs.T * weights * p[:, i] * ((i == j) - p[:, j])) @ inputs
                for j in range(3)
            ]
            for i in range(3)
        ]
        hessian = np.block(hessian_blocks) + np.diag(np.tile(penalty_mask, 3) + 1e-6)
        optimum -= np.linalg.solve(hessian, gradient.ravel()).reshape(optimum.shape)

    coefficient_rows = models.logistic_regression_coefficients(
        spark, any_data
    ).collect()
    actual_objective = compute_objective(
        np.array([row.coefficient for row in coefficient_rows]).reshape(optimum.shape)
    )
    assert coefficient_rows[-1].term == "intercept"
    assert coefficient_rows[0].objective == pytest.approx(actual_objective, rel=1e-9)
    assert actual_objective == pytest.approx(compute_objective(optimum), rel=0.002)

    preparation = TrainingSet.prepare(
        tables.read(spark, any_data, "train_cases")
    ).preparation
    records_df = preparation.transform(files.align_score_records(spark, any_data))
    predictions = records_df.join(
        models.score_request_batch(spark, any_data), ["request_id", "record_no"]
    ).collect()
    expected_classes = (
        np.array([[*row.features.toArray(), 1] for row in predictions]) @ optimum.T
    ).argmax(axis=1)
    assert (
        np.mean(
            [
                SEVERITIES[index] == row.predicted
                for index, row in zip(expected_classes, predictions)
            ]
        )
        >= 0.9
    )


def test_approximate_kernel_is_close_to_exact_rbf_kernel(spark, medium_data):
    vectors_df = TrainingSet.prepare(
        tables.read(spark, medium_data, "train_cases")
    ).vectors
    points = np.array([row.features.toArray() for row in vectors_df.collect()])
    gamma = svm.scale_gamma(vectors_df)
    assert gamma == pytest.approx(1 / (points.shape[1] * points.var()))
    landmarks = points[-svm.NUM_LANDMARKS :]
    projection = svm.kernel_projection(
        landmarks, gamma, svm.compute_whitening_matrix(landmarks, gamma)
    )
    projected = np.array(
        [row[0] for row in vectors_df.select(projection).collect()[:200]]
    )
    exact_kernel = np.exp(
        -gamma * ((points[:200, None] - points[:200]) ** 2).sum(axis=2)
    )
    assert np.abs(projected @ projected.T - exact_kernel).max() < 1e-3


@pytest.mark.parametrize("name", QUICK_SETTINGS)
def test_save_and_load_preserves_predictions(spark, hostile_data, tmp_path, name):
    # With two classes and a session that has observed metrics, a training summary cannot be serialized to tasks.
    spark.range(1).observe(Observation(), count("id")).collect()
    training = TrainingSet.prepare(
        tables.read(spark, hostile_data, "train_cases").where("severity != 'Moderate'")
    )
    cases_df = tables.read(spark, hostile_data, "test_cases").drop("severity")
    model = SeverityModel.fit(name, training, **QUICK_SETTINGS[name])
    model.save(spark, str(tmp_path))
    predictions = model.predict(cases_df).toArrow()
    assert (
        len(predictions),
        set(predictions["predicted"].to_pylist()) <= {"Mild", "Severe"},
    ) == (cases_df.count(), True)
    assert_same_rows(
        SeverityModel.load(spark, str(tmp_path)).predict(cases_df), predictions
    )


def test_random_forest_is_independent_of_input_partitioning(spark, small_data):
    cases_df = tables.read(spark, small_data, "train_cases")
    scores = []
    for input_df in (cases_df, cases_df.repartition(5, "age")):
        model = SeverityModel.fit(
            "random_forest",
            TrainingSet.prepare(input_df),
            **QUICK_SETTINGS["random_forest"],
        )
        scores.append(model.classifier.score(cases_df, model.preparation))
    assert sum(subforest.getNumTrees for subforest in model.classifier.members) == 35
    assert_same_rows(*scores)


def test_large_input_fits_subforests_sequentially_with_same_scores(
    spark, small_data, monkeypatch
):
    cases_df = tables.read(spark, small_data, "train_cases")
    training = TrainingSet.prepare(cases_df)
    active_fits = set()
    concurrent_fit_counts = []
    assert (
        training.fits_at_once > 1
        and replace(training, partitions=10_000).fits_at_once == 1
    )

    def fit_spy(estimator, vectors_df, original_fit=RandomForestClassifier.fit):
        active_fits.add(estimator.uid)
        concurrent_fit_counts.append(len(active_fits))
        model = original_fit(estimator, vectors_df)
        active_fits.remove(estimator.uid)
        return model

    def fit_and_score():
        model = SeverityModel.fit(
            "random_forest", training, **QUICK_SETTINGS["random_forest"]
        )
        return model.classifier.score(cases_df, model.preparation)

    parallel_scores_df = fit_and_score()
    monkeypatch.setattr(TrainingSet, "fits_at_once", 1)
    monkeypatch.setattr(RandomForestClassifier, "fit", fit_spy)
    assert_same_rows(fit_and_score(), parallel_scores_df)
    assert concurrent_fit_counts == [1, 1]


def test_all_models_one_hot_encode_high_cardinality_drug_names(spark):
    columns = (
        "id AS case_id",
        "concat('drug ', id) AS drug_name",
        "if(id % 2 = 0, 'Mild', 'Severe') AS severity",
    )
    training = TrainingSet.prepare(
        spark.range(2000).selectExpr(*columns, "double(id % 7) AS age"), partitions=3
    )
    settings = FitSettings(
        forest_trees=2,
        forest_depth=2,
        boosting_steps=1,
        svm_landmarks=5,
        svm_iterations=2,
    )
    fitted = fit_candidates(training, settings=settings)
    assert all(model.preparation == training.preparation for model in fitted)
    assert training.vectors.rdd.getNumPartitions() == 3
    assert (
        fitted[1].classifier.members[0].getMaxDepth(),
        len(fitted[3].classifier.landmarks),
    ) == (2, 5)
    encoded_df = training.preparation.transform(
        spark.range(3000).selectExpr(*columns, "0d AS age")
    ).orderBy("case_id")
    indices = [row.features.indices.tolist() for row in encoded_df.collect()]
    assert (sorted(indices[:2000]), indices[2000:]) == (
        [[index] for index in range(2000)],
        [[]] * 1000,
    )


def test_training_partition_count_scales_with_data_size():
    assert (
        choose_partition_count(10**8) * PARTITION_BYTES >= 10**8 * 8 * svm.NUM_LANDMARKS
    )


def test_class_limit_applies_only_to_training(spark):
    cases_df = spark.range(2400).selectExpr(
        "id AS case_id", "string(id % 1200) AS severity", "1d AS age"
    )
    assert len(class_counts(cases_df)) == 1200
    with pytest.raises(InputError, match="different values"):
        TrainingSet.prepare(cases_df)


def test_fit_requires_at_least_two_classes(spark, small_data):
    training = TrainingSet.prepare(
        tables.read(spark, small_data, "train_cases").where("severity = 'Mild'")
    )
    with pytest.raises(InputError, match="two classes"):
        SeverityModel.fit("logistic_regression", training)
