"""Tests for medians, cardinality estimates, row positions and feature preprocessing."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, exp, rand, randn, when

from tests.support import make_df, settings
from trialmill.ml.preparation import Features, Preparation
from trialmill.operators import categories
from trialmill.operators.medians import exact_medians
from trialmill.operators.ordering import with_position
from trialmill.queries import features, tables


def load_training_rows(spark, data_dir):
    return (
        tables.read(spark, data_dir, "train_cases")
        .where("severity IS NOT NULL")
        .toArrow()
        .to_pandas()
    )


@pytest.mark.parametrize("size", [600_000, 600_001])
def test_medians_are_exact_after_multiple_refinement_passes(spark, size):
    noise, row_id = rand(1), col("id")
    distributions = {
        "continuous": exp(randn(2) * 5),
        "sorted": row_id.cast("double"),
        "two_halves": when(row_id < size / 2, noise).otherwise(noise + 1e9),
        "hot_value": when(row_id % 3 == 0, 0.5).otherwise(noise),
        "hot_below_the_middle": when(row_id % 2 == 0, -1.0).otherwise(noise),
        "gaps": when(row_id % 5 == 0, math.nan)
        .when(row_id % 5 == 1, -math.inf)
        .when(row_id % 7 > 0, noise),
    }
    df = spark.range(0, size, 1, 6).select(
        *(expr.alias(name) for name, expr in distributions.items())
    )
    pdf = df.toArrow().to_pandas()
    assert exact_medians(df, list(distributions), max_candidates=1) == {
        name: np.nanmedian(pdf[name]) for name in distributions
    }


def test_preparation_imputes_missing_values_and_ignores_unseen_categories_and_empty_columns(
    spark,
):
    schema = "kind string, blank string, size double, void double"
    train_rows = [
        ("b", None, 1.0, None),
        ("", None, 2.0, math.nan),
        ("b", None, 3.0, None),
        ("", None, 10.0, None),
    ]
    preparation = Preparation.fit(
        make_df(spark, schema, train_rows),
        Features(["kind", "blank"], ["size", "void"]),
    )
    cases_df = make_df(
        spark,
        schema,
        [(None, "x", math.nan, 1.0), ("B", None, 7.0, None), ("b", None, None, None)],
    )
    assert preparation.terms == ["kind=", "kind=b", "size"]
    vectors = [
        row.features.toArray().tolist()
        for row in preparation.transform(cases_df).collect()
    ]
    assert vectors == [[1, 0, 2.5], [0, 0, 7], [0, 1, 2.5]]


def test_column_configured_for_feature_hashing_is_hashed_not_dropped(spark):
    cases_df = spark.range(100).select(
        col("id").cast("string").alias("patient"), (col("id") > 9).alias("adult")
    )
    assert categories.infer_column_roles(cases_df) == (["patient"], ["adult"])
    preparation = Preparation.fit(
        cases_df, Features(["patient"], ["adult"], hashed=["patient"], hash_slots=128)
    )
    vectors = np.array(
        [row.features.toArray() for row in preparation.transform(cases_df).collect()]
    )
    assert (preparation.vocabularies, vectors.shape[1]) == ({}, len(preparation.terms))
    assert (vectors[:, :-1].sum(axis=1) == 1).all()
    assert vectors[:, :-1].any(axis=0).sum() > 50


def test_positions_are_consecutive_across_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        indexed_df = with_position(
            spark.range(0, 3000, 3).repartition(5), ["id"], "position"
        )
    assert sorted(indexed_df.collect()) == [
        (3 * position, position) for position in range(1000)
    ]


def test_approx_medians_are_within_rank_error_bound(spark, any_data):
    train_pdf = load_training_rows(spark, any_data)
    estimates = features.approx_feature_medians(spark, any_data).collect()
    assert len(estimates) == 7
    for feature, count, estimate in estimates:
        values = train_pdf[feature].dropna()
        assert count == len(values)
        assert (
            max((values < estimate).sum(), (values > estimate).sum())
            <= 0.501 * count + 1
        )


def test_approx_cardinalities_are_within_five_percent(spark, any_data):
    train_pdf = load_training_rows(spark, any_data)
    estimates = features.approx_category_cardinality(spark, any_data).collect()
    assert len(estimates) == 6 * (1 + train_pdf.study_id.nunique())
    for scope, study_id, feature, count, estimate in estimates:
        values = (
            train_pdf if scope == "all" else train_pdf[train_pdf.study_id == study_id]
        )[feature].dropna()
        assert count == len(values)
        assert abs(estimate - values.nunique()) <= (
            max(2, 0.05 * values.nunique()) if count else 0
        )


def test_approx_distinct_counts_are_accurate_at_high_cardinality(spark):
    df = spark.range(500_000).select(
        (col("id") % 2).cast("string").alias("study_id"), col("id").alias("patient")
    )
    for row in categories.estimate_cardinalities(df, ["patient"]).collect():
        assert row.approx_distinct == pytest.approx(row.value_count, rel=0.03)
