"""Test that queries expressible in SQL match their reference SQL on the shared and adversarial datasets."""

import pytest

from tests.support import assert_same_rows, run_sql
from trialmill.queries import (
    datasets,
    datasets_sql,
    features,
    files,
    metrics,
    streams,
)


def test_training_dataset_matches_sql_excluding_split_column(spark, any_data):
    actual_df = datasets.build_training_dataset(spark, any_data).drop("split")
    assert_same_rows(
        actual_df, run_sql(any_data, datasets_sql.UNSPLIT_TRAINING_DATASET)
    )
