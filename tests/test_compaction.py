"""Tests that compaction bounds the size of each sort, regardless of how many rows fit in one file."""

import re
from itertools import groupby

from tests.support import assert_same_rows, get_executed_plan
from trialmill.plans.maintenance import maintain
from trialmill.schema import TRIALS
from trialmill.sources import warehouse as storage


def test_compaction_writes_one_file_from_multiple_sorted_partitions(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(storage, "SORT_ROWS", 1000)
    columns = (
        "id AS row_id",
        "'S' || nullif(id % 5, 0) AS study_id",
        "'same' AS patient_id",
    )
    df = spark.range(0, 9500, 1, 4).selectExpr(*columns)
    store = warehouse.store(TRIALS)
    plan = get_executed_plan(storage._repartition_for_compaction(df, 1))
    assert set(re.findall(r"rangepartitioning\(.*?, (\d+)\), REPARTITION", plan)) == {
        "10"
    }
    assert plan.index("Exchange") < plan.index("Sort")

    store.append(df, "history")
    assert maintain(store).files_after == 1
    assert_same_rows(store.read().select(df.columns), df)
    assert len(list(groupby(row.study_id for row in store.read().collect()))) < 5 + 10
