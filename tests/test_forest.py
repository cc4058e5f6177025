"""Tests for the large-dataset random forest, using Spark ML and brute-force counts as references."""

import numpy as np
import pytest

from tests.fitting import make_synthetic_cases, collect_scores, run_with_job_count
from tests.support import settings
from trialmill.ml import forest, trees
from trialmill.ml.bins import Bins
from trialmill.ml.model import SeverityModel
from trialmill.ml.training_set import TrainingSet


def test_large_dataset_forest_approximates_spark_ml_with_one_job_per_level(
    spark, monkeypatch
):
    training_set = TrainingSet.prepare(make_synthetic_cases(spark, 4000))
    test_df = make_synthetic_cases(spark, 1000, drugs=9, seed=1)
    expected = collect_scores(
        SeverityModel.fit("random_forest", training_set, depth=5), test_df
    )
    monkeypatch.setattr(trees, "MAX_GROVE_ROWS", 3999)
    model, num_jobs = run_with_job_count(
        spark, lambda: SeverityModel.fit("random_forest", training_set, depth=5)
    )
    votes = collect_scores(model, test_df)
    assert 5 <= num_jobs <= 7
    assert votes.sum(axis=1) == pytest.approx(trees.FOREST_TREES)
    assert np.abs(votes - expected).mean() < 0.02 * trees.FOREST_TREES
    assert (votes.argmax(axis=1) == expected.argmax(axis=1)).mean() > 0.93


def test_forest_is_unchanged_by_batching_partitioning_and_save_load(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(trees, "MAX_GROVE_ROWS", 0)
    cases_df = make_synthetic_cases(spark, 1500, drugs=300)

    def fit_forest(df):
        return SeverityModel.fit(
            "random_forest", TrainingSet.prepare(df, partitions=11), trees=7, depth=3
        )

    expected = collect_scores(fit_forest(cases_df), cases_df)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
        loaded_model = SeverityModel.load(
            spark, fit_forest(cases_df.repartition(5, "age")).save(spark, str(tmp_path))
        )
        assert np.array_equal(collect_scores(loaded_model, cases_df), expected)


def test_each_node_selects_best_split_among_sampled_features():
    rng = np.random.default_rng(0)
    bins = Bins([5, 3], [[1, 2, 3], [], [0.5]])
    class_weights = np.array([0.5, 1, 3])
    codes = np.array(
        [rng.integers(0, num_bins, 3000) for num_bins in bins.widths], bins.code_type
    )
    labels = (codes[0] // 3 + codes[2] // 2 + (rng.random(3000) < 0.2)) % 3
    row_seeds = rng.integers(0, 2**64, 3000, np.uint64)
    row_indices = np.arange(3000)
    tree = forest._create_leaves(bins, np.zeros((1, 3), np.int64), 0, 0)
    bootstrap_counts = forest._TreeLevel(bins, tree, 0).copies(row_seeds)
    assert (bootstrap_counts.mean(), bootstrap_counts.var()) == pytest.approx(
        (1, 1), abs=0.1
    )

    def compute_weighted_gini(*masks):
        weighted_counts = [
            np.bincount(labels[mask], bootstrap_counts[mask], 3) * class_weights
            for mask in masks
        ]
        return sum(
            counts.sum() - counts @ counts / counts.sum()
            for counts in weighted_counts
            if counts.any()
        )

    for _ in range(5):
        level = forest._TreeLevel(bins, tree, 0)
        leaves_before = forest._find_leaves(tree, codes, row_indices)
        blocks = [
            (labels[indices], codes[:, indices].copy(), row_seeds[indices])
            for indices in np.split(row_indices, 2)
        ]
        tree = level.split(level.count(blocks), class_weights)
        leaves_after = forest._find_leaves(tree, codes, row_indices)
        for node in set(level.nodes):
            candidate_mask, node_mask = level.nodes == node, leaves_before == node
            sampled_features = set(
                zip(level.columns[candidate_mask], level.codes[candidate_mask])
            )
            right_masks = [
                codes[column] == code for column, code in sampled_features if column < 2
            ]
            right_masks += [
                codes[column] >= threshold
                for column, _ in sampled_features
                if column >= 2
                for threshold in range(4)
            ]
            min_impurity = min(
                compute_weighted_gini(node_mask & right, node_mask & ~right)
                for right in right_masks
            )
            assert len(sampled_features) == 4
            assert compute_weighted_gini(
                *(leaves_after == child for child in set(leaves_after[node_mask]))
            ) == pytest.approx(min_impurity)
    assert tree["depth"][-1] == 5
    for leaf in set(leaves_after):
        assert (
            tree["counts"][leaf].tolist()
            == np.bincount(
                labels[leaves_after == leaf], bootstrap_counts[leaves_after == leaf], 3
            ).tolist()
        )
