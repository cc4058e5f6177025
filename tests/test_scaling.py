"""Test physical plan properties that determine how jobs perform on large and skewed data."""

import re
from collections import Counter
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, lit, nullif, spark_partition_id, when

from tests.support import (
    EVENT,
    TRIAL,
    collect_sorted_column,
    get_executed_plan,
    make_records_df,
    settings,
)
from trialmill.operators import keyed
from trialmill.operators.audits import rejected_trials
from trialmill.operators.cleaning import FULL, clean_safety, clean_trials
from trialmill.operators.dataset import build_model_dataset
from trialmill.operators.merge import (
    absent_rows,
    find_candidate_matches,
    with_match_outcome,
)
from trialmill.plans import ingestion
from trialmill.queries import datasets, quality
from trialmill.runtime import rebalance_partitions
from trialmill.schema import TRIALS

# Lower the thresholds so that a few thousand rows behave like a large table.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.shuffle.partitions": "64",
}


def make_skewed_patient_rows(spark, defaults: dict):
    """Build a skewed DataFrame in which a third of the rows share one patient ID."""
    row_id = col("id")
    overrides = {
        "patient_id": when(row_id % 3 == 0, "hot").otherwise(row_id.cast("string")),
        "event_duration_days": (row_id / 1000).cast("string"),
    }
    columns = (
        overrides.get(name, lit(value)).alias(name) for name, value in defaults.items()
    )
    return spark.range(0, 30_000, 1, 6).select(row_id.alias("row_id"), *columns)


def test_dataset_join_splits_skewed_partition(spark):
    with settings(spark, LARGE_SCALE_CONF):
        df = build_model_dataset(
            make_skewed_patient_rows(spark, TRIAL),
            make_skewed_patient_rows(spark, EVENT),
            FULL,
        )
        assert "skew=true" in get_executed_plan(df)


def test_rebalance_never_reduces_scan_partition_count(spark, tmp_path):
    (tmp_path / "lines.txt").write_text("line\n" * 8000)
    for split_bytes in (100, 1_000, 100_000):
        with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
            df = spark.read.text(str(tmp_path))
            assert rebalance_partitions(df).rdd.getNumPartitions() >= max(
                40_000 // split_bytes, df.rdd.getNumPartitions()
            )


def test_small_batch_merge_avoids_shuffling_store_or_promoted_loads(spark, warehouse):
    staging = warehouse.staging(TRIALS)
    staging.append(
        make_records_df(
            spark, TRIALS, [{"patient_id": str(n) if n else None} for n in range(500)]
        ),
        "history",
    )
    ingestion.promote(warehouse, TRIALS, "history")
    staging.append(
        make_records_df(spark, TRIALS, [{"patient_id": "7"}, {"patient_id": "new"}]),
        "batch",
    )
    with patch.object(ingestion, "absent_rows", wraps=absent_rows) as merge_spy:
        assert collect_sorted_column(
            ingestion.promote(warehouse, TRIALS, "batch"), "patient_id"
        ) == [None, "new"]
    source_df, target_df = merge_spy.call_args.args[:2]
    assert collect_sorted_column(source_df, "patient_id") == [None, "7", "new"]
    assert collect_sorted_column(
        target_df.filter("load_id = 'history'"), "patient_id"
    ) == [None, "7"]
    warehouse.store(TRIALS).replace(staging.read().limit(0))
    assert ingestion.promote(warehouse, TRIALS, "after_emptying").count() == 502


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: absent_rows(df, df.filter("row_id = 1"), TRIALS.merge_keys),
        lambda df: with_match_outcome(df, df, TRIALS.merge_keys),
        rejected_trials,
    ],
)
def test_hot_key_is_salted_with_aqe_disabled(spark, operator):
    with settings(spark, LARGE_SCALE_CONF | {"spark.sql.adaptive.enabled": "false"}):
        partition_ids = collect_sorted_column(
            operator(make_skewed_patient_rows(spark, TRIAL)).withColumn(
                "task", spark_partition_id()
            ),
            "task",
        )
    assert len(partition_ids) >= 9_999
    assert max(Counter(partition_ids).values()) < len(partition_ids) / 10


def test_partial_deduplication_runs_before_shuffle(spark):
    trials_df = make_skewed_patient_rows(spark, TRIAL)
    events_df = make_skewed_patient_rows(spark, EVENT)
    assert re.search(
        r"(?s)Exchange hash.*WindowGroupLimit[^\n]*Partial",
        get_executed_plan(clean_trials(trials_df, FULL)),
    )
    assert re.search(
        r"(?s)Exchange hash.*partial_min",
        get_executed_plan(clean_safety(events_df, FULL)),
    )


def test_prefilter_broadcasts_only_small_batches(spark):
    table_df = spark.range(1000)
    batch_df = spark.range(200)
    assert keyed.prefilter_by_keys(table_df, batch_df, ["id"]).count() == 200
    with patch.object(keyed, "MAX_BROADCAST_KEYS", 4):
        unfiltered_df = keyed.prefilter_by_keys(table_df, batch_df, ["id"])
    assert unfiltered_df.count() == 1000 and "Broadcast" not in get_executed_plan(
        unfiltered_df
    )


def test_prefilter_uses_bloom_filter_for_larger_batches(spark):
    key = nullif(col("id"), lit(0)).cast("string").alias("key")
    table_df = spark.range(50_000).select(key)
    batch_df = spark.range(2_000).select(key)
    with patch.object(keyed, "MAX_BROADCAST_KEYS", 500):
        filtered_df = keyed.prefilter_by_keys(table_df, batch_df, ["key"])
    retained_keys = set(collect_sorted_column(filtered_df, "key"))
    assert (
        retained_keys >= set(collect_sorted_column(batch_df, "key"))
        and len(retained_keys) < 3_000
    )
    assert "bit_or" in get_executed_plan(filtered_df)


def count_scanned_rows(df) -> int:
    """Run the query and return the total number of rows output by its Parquet scans."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


@pytest.mark.parametrize("compacted", [False, True])
def test_batch_lookup_prunes_parquet_pages_by_study(spark, warehouse, compacted):
    keys = TRIALS.merge_keys
    store = warehouse.store(TRIALS)
    history_df = spark.range(0, 480_000, 1, 12 if compacted else 1).selectExpr(
        "id AS row_id",
        "'S' || nullif(id % 48, 0) AS study_id",
        "string(id) AS patient_id",
    )
    store.append(
        history_df if compacted else keyed.cluster_by_keys(history_df, keys), "history"
    )
    store.compact()
    candidates_df = find_candidate_matches(
        history_df.filter("row_id IN (7, 48, 55)"), store.read(), keys
    )
    assert 0 < count_scanned_rows(candidates_df) <= 80_000
    assert collect_sorted_column(candidates_df, "row_id") == collect_sorted_column(
        history_df.filter("row_id IN (7, 48, 55)"), "row_id"
    )


def test_prefilter_matches_study_id_with_invalid_utf8(spark):
    df = spark.range(2).selectExpr(
        "string(unhex(if(id = 0, '53FF', '53'))) AS study_id", "id"
    )
    assert collect_sorted_column(
        keyed.prefilter_by_keys(df, df.filter("id = 0"), ["study_id"]).select("id"),
        "id",
    ) == [0]
    assert keyed.prefilter_by_keys(df, df.limit(0), ["study_id"]).isEmpty()


def test_report_prunes_unused_columns(spark, small_data):
    plan = get_executed_plan(datasets.severity_distribution(spark, small_data))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert scans and not re.search(
        "gender|weight_kg|enrolled_date|created_at", " ".join(scans)
    )


@pytest.mark.parametrize(
    "query",
    [
        quality.trial_risk_features,
        quality.rejected_safety_rows,
        quality.build_stage_counts,
        datasets.dataset_preview,
    ],
)
def test_cleaning_avoids_python_udfs_and_uses_only_equi_joins(spark, small_data, query):
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_executed_plan(query(spark, small_data))
    )
