"""Tests for the kernel SVM solver, compared with Spark ML's LinearSVC on the same mapped features."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.ml.classification import LinearSVC
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col

from tests.fitting import make_synthetic_cases, run_with_job_count
from tests.support import get_executed_plan
from trialmill.ml import svm
from trialmill.ml.model import SeverityModel
from trialmill.ml.training_set import TrainingSet


def test_one_vs_one_classifiers_converge_in_few_spark_jobs(spark):
    training_set = TrainingSet.prepare(make_synthetic_cases(spark, 2500), partitions=2)
    rows = training_set.vectors.collect()
    model, job_count = run_with_job_count(
        spark, lambda: svm.KernelSVM.fit(training_set, landmark_count=24)
    )
    assert 0 < job_count < 80

    points = np.array([row.features.toArray() for row in rows])
    labels = np.array([row.label for row in rows])
    whitening_matrix = svm.compute_whitening_matrix(model.landmarks, model.gamma)
    kernel_features = (
        np.exp(-model.gamma * ((points[:, None] - model.landmarks) ** 2).sum(axis=2))
        @ whitening_matrix
    )
    for pair, weights, intercept in zip(
        combinations(range(3), 2), model.weights.T, model.intercepts, strict=True
    ):
        pair_features, is_positive = (
            kernel_features[np.isin(labels, pair)],
            labels[np.isin(labels, pair)] == pair[0],
        )

        def objective(coefficients, intercept):
            margin_violations = 1 - np.where(is_positive, 1, -1) * (
                pair_features @ coefficients + intercept
            )
            return (
                np.maximum(margin_violations, 0).sum() + coefficients @ coefficients / 2
            )

        reference_rows = [
            (float(label), Vectors.dense(point))
            for label, point in zip(is_positive, pair_features)
        ]
        estimator = LinearSVC(
            regParam=1 / len(pair_features), standardization=False, tol=svm.TOLERANCE
        )
        reference_model = estimator.fit(
            spark.sparkContext.parallelize(reference_rows, 1).toDF(
                ["label", "features"]
            )
        )
        loss = objective(np.linalg.pinv(whitening_matrix) @ weights, intercept)
        assert loss <= objective(
            reference_model.coefficients.toArray(), reference_model.intercept
        ) * (1 + svm.TOLERANCE)


def test_classifies_six_separable_classes(spark):
    cases_df = spark.range(300).selectExpr(
        "id AS case_id", "string(id % 6) AS severity", "double(id % 6) AS age"
    )
    predictions_df = SeverityModel.fit(
        "svm", TrainingSet.prepare(cases_df), landmark_count=40
    ).predict(cases_df)
    assert predictions_df.filter(col("predicted") == col("severity")).count() == 300


def test_kernel_projection_sends_sparse_vectors_to_python(spark):
    vectors_df = TrainingSet.prepare(
        make_synthetic_cases(spark, 2500, drugs=300)
    ).vectors
    points = np.array([row.features.toArray() for row in vectors_df.collect()])
    landmarks = points[:4]
    weights = np.arange(8.0).reshape(4, 2)
    projected_df = vectors_df.select(svm.kernel_projection(landmarks, 1e-3, weights))
    assert "unwrap_udt" in get_executed_plan(projected_df)
    expected = (
        np.exp(-1e-3 * ((points[:, None] - landmarks) ** 2).sum(axis=2)) @ weights
    )
    assert np.array([row[0] for row in projected_df.collect()]) == pytest.approx(
        expected, rel=1e-9
    )
