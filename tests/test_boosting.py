"""Tests for gradient-boosted trees, using Spark ML as the reference."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier

from tests.fitting import make_synthetic_cases, collect_scores, run_with_job_count
from trialmill.ml import boosting, trees
from trialmill.ml.classifier import with_one_vs_rest_label
from trialmill.ml.model import SeverityModel
from trialmill.ml.training_set import TrainingSet

STEPS = 12


def test_multiclass_boosting_matches_spark_ml_with_one_pass_per_level(spark, tmp_path):
    cases_df = make_synthetic_cases(spark, 3000)
    training_set = TrainingSet.prepare(cases_df, partitions=2)
    estimator = GBTClassifier(
        maxIter=STEPS,
        stepSize=trees.BOOSTING_LEARNING_RATE,
        maxDepth=trees.BOOSTING_DEPTH,
    )
    binary_models = [
        estimator.fit(with_one_vs_rest_label(training_set.vectors, class_idx))
        for class_idx in range(3)
    ]
    model, num_jobs = run_with_job_count(
        spark, lambda: SeverityModel.fit("gradient_boosting", training_set, steps=STEPS)
    )
    assert 0 < num_jobs <= STEPS * trees.BOOSTING_DEPTH + 5

    spark_ml_model = SeverityModel(
        model.name, model.classes, model.preparation, trees.Boosting(binary_models)
    )
    reference_model = SeverityModel.load(
        spark, spark_ml_model.save(spark, str(tmp_path))
    )
    assert collect_scores(model, cases_df) == pytest.approx(
        collect_scores(reference_model, cases_df), abs=1e-8
    )


def test_boosted_trees_are_independent_of_partition_count(spark):
    cases_df = make_synthetic_cases(spark, 2000, drugs=300)
    serial_model, parallel_model = (
        SeverityModel.fit(
            "gradient_boosting",
            TrainingSet.prepare(cases_df, partitions=num_partitions),
            steps=2,
        )
        for num_partitions in (1, 11)
    )
    unseen_drugs_df = make_synthetic_cases(spark, 500, drugs=600, seed=1)
    assert np.array_equal(
        collect_scores(serial_model, unseen_drugs_df),
        collect_scores(parallel_model, unseen_drugs_df),
    )


def test_histogram_subtraction_with_feature_bundling_recovers_all_node_histograms():
    rng = np.random.default_rng(0)
    bin_counts = [40, 2, 5000, 1, 33, 3]
    scale = 2.0**36
    codes = np.array(
        [rng.integers(0, num_bins, 4000) for num_bins in bin_counts], np.uint16
    )
    labels = rng.integers(0, 2, 4000)
    margins = rng.normal(size=(2, 4000))
    bundles = boosting._bundle_features(bin_counts)
    blocks = [
        (labels[indices], codes[:, indices], margins[:, indices])
        for indices in np.split(np.arange(4000), 2)
    ]
    class_trees = [[[(4, 3, 32)], [None, (0, 7, 7)]], [[(2, 9, 9)], [(5, 1, 2), None]]]

    def build_histograms(depth, nodes):
        return next(
            boosting._sums(
                bin_counts,
                bundles,
                [],
                [tree[:depth] for tree in class_trees],
                nodes,
                True,
                scale,
                blocks,
            )
        )

    histograms = build_histograms(0, [[0], [0]])
    for depth in (1, 2):
        nodes = [
            boosting._find_smaller_children(histograms, class_idx, tree[depth - 1])
            for class_idx, tree in enumerate(class_trees)
        ]
        histograms = [
            boosting._derive_sibling_histograms(*pair, nodes)
            for pair in zip(histograms, build_histograms(depth, nodes))
        ]
    assert (len(bundles), nodes) == (3, [[1, 3], [0, 3]])
    for class_idx, node, feature in np.ndindex(2, 4, len(bin_counts)):
        node_mask, signs = (
            boosting._assign_nodes(codes, class_trees[class_idx]) == node,
            2.0 * (labels == class_idx) - 1,
        )
        residuals = np.rint(
            scale * signs / (1 + np.exp(2 * signs * margins[class_idx]))
        )[node_mask]
        expected = [
            np.bincount(codes[feature, node_mask], weights, bin_counts[feature])
            for weights in (None, residuals)
        ]
        assert np.array_equal(histograms[feature][class_idx, node], expected)
