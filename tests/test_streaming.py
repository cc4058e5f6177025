"""Streaming jobs match their batch equivalents, given three shuffled micro-batches and a mid-run crash."""

from functools import partial
from itertools import count
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from tests.support import (
    assert_same_rows,
    collect_sorted_column,
    get_executed_plan,
    run_sql,
)
from trialmill.plans import landing
from trialmill.plans.ingestion import ingest
from trialmill.plans.inputs import STAGING, Source
from trialmill.plans.scoring import score_requests
from trialmill.queries import files, files_sql, streams_sql, tables
from trialmill.schema import SAFETY, TRIALS
from trialmill.sources.decoding import decode_raw, filter_valid_records
from trialmill.sources.warehouse import LOAD_COLUMNS, Table
from trialmill.streaming import batches, events, loading, scoring
from trialmill.streaming.batches import Schedule, read_stream


@pytest.fixture
def arriving(spark, hostile_data):
    def read_table_stream(name: str):
        return read_stream(
            spark,
            f"{hostile_data}/{name}.parquet",
            tables.SCHEMAS[name],
            files_per_batch=1,
        )

    return read_table_stream


@pytest.fixture
def run_with_crash(tmp_path):
    def run(
        start_query, table: Table, method: str = "append", after_writing: bool = True
    ):
        """Crash the stream just before or after its second write to the table, then restart it."""
        original_write = getattr(Table, method)
        write_counter = count(1)

        def failing_write(target, *args):
            should_fail = target == table and next(write_counter) == 2
            result = (
                original_write(target, *args)
                if after_writing or not should_fail
                else None
            )
            if should_fail:
                raise RuntimeError("stopped on purpose")
            return result

        schedule = Schedule(str(tmp_path / "progress"))
        with patch.object(Table, method, failing_write), pytest.raises(
            StreamingQueryException, match="on purpose"
        ):
            start_query(schedule).awaitTermination()
        restarted_query = start_query(schedule)
        restarted_query.awaitTermination()
        assert restarted_query.lastProgress.batchId == 2

    return run


def test_micro_batches_use_adaptive_execution_to_handle_skew(arriving, tmp_path):
    plans = []

    def capture_plan(batch_df, _):
        plans.append(get_executed_plan(batch_df.groupBy("study_id").count()))

    Schedule(str(tmp_path)).start(
        arriving("psa_safety"), capture_plan
    ).awaitTermination()
    assert len(plans) == 3 and all("AdaptiveSparkPlan" in plan for plan in plans)


def test_each_source_line_lands_exactly_once(
    hostile_data, warehouse, arriving, tmp_path
):
    target = warehouse.table("landed")
    loading.land_stream(
        arriving("source_files"), TRIALS, target, Schedule(str(tmp_path))
    ).awaitTermination()
    expected = run_sql(hostile_data, files_sql.DATED_TRIAL_LINES)
    assert_same_rows(target.read().select(*expected.column_names), expected)
    stored_df = ingest(
        warehouse, TRIALS, Source(STAGING, "csv", target.name), "batch"
    ).select("row_id")
    quarantined_df = warehouse.quarantine(TRIALS).read().select("row_id")
    assert collect_sorted_column(
        stored_df.union(quarantined_df), "row_id"
    ) == collect_sorted_column(target.read(), "id")


@pytest.mark.parametrize("feed", [TRIALS, SAFETY], ids=lambda feed: feed.name)
def test_landing_stream_feeds_ingestion_stream_across_restart(
    spark, hostile_data, tmp_path, feed
):
    warehouse = tables.create_sandbox(spark, hostile_data, copy=(f"psa_{feed.name}",))
    input_dir = str(tmp_path / "arrivals")
    source_files_df = tables.read(spark, hostile_data, "source_files")
    for parity in (1, 0):
        source_files_df.filter(f"file_id & 1 = {parity}").write.parquet(
            input_dir, "append"
        )
        stream_df = read_stream(spark, input_dir, tables.SCHEMAS["source_files"])
        for query in loading.start_file_ingestion(
            warehouse, feed, stream_df, Schedule(str(tmp_path))
        ):
            query.awaitTermination()
        # Delete the checkpoint commits to simulate both stages crashing just after writing their first batch.
        for commit_file in tmp_path.glob("*/commits/*0*"):
            commit_file.unlink()
    landed_df = warehouse.table(f"landed_{feed.name}").read()
    batch_df = landing.extract_raw_rows(
        tables.deliveries(spark, hostile_data, feed), feed
    )
    assert_same_rows(landed_df.select(batch_df.columns), batch_df)
    assert (
        landed_df.dropna(subset=["id", "created_at"]).select("id").distinct().count()
        == batch_df.count()
    )
    valid_df = filter_valid_records(
        decode_raw(
            batch_df.withColumnRenamed(landing.get_position_column(feed), "record_no"),
            feed,
        )
    )
    seen_keys = set(
        tables.read(spark, hostile_data, f"psa_{feed.name}")
        .select(*feed.merge_keys)
        .collect()
    )
    expected = []
    for row in valid_df.orderBy("file_id", "record_no").collect():
        key = tuple(row[name] for name in feed.merge_keys)
        expected += [row] * (None in key or key not in seen_keys)
        seen_keys.add(key)
    inserted_df = (
        warehouse.store(feed)
        .read()
        .filter("load_id != 'opening'")
        .orderBy("row_id", "record_no")
    )
    assert (
        inserted_df.select("row_id", "record_no", *feed.columns).collect() == expected
    )


def test_rejects_raw_row_with_null_id(warehouse, arriving, tmp_path):
    raw_df = arriving("raw_trials").withColumn("id", lit(None).cast("bigint"))
    with pytest.raises(StreamingQueryException, match="has no id"):
        loading.ingest_stream(
            warehouse, TRIALS, raw_df, Schedule(str(tmp_path))
        ).awaitTermination()


def test_micro_batch_compaction_limits_partition_count(spark, warehouse):
    table = warehouse.table("numbers")
    with patch.object(batches, "BATCHES_PER_COMPACTION", 4):
        for batch_id in sorted([*range(13), 3, 7]):
            batches.append_batch(
                table, spark.range(batch_id, batch_id + 1, 1, 1), f"stream_a_{batch_id}"
            )
            assert spark.sql(f"SHOW PARTITIONS {table.name}_loads").count() <= 4
    assert sorted(table.read().select("id", "load_no").collect()) == [
        (batch_id, batch_id + 1) for batch_id in range(13)
    ]
    assert table.stored_files() < 13


@pytest.mark.parametrize(
    ("feed", "statement", "after_writing"),
    [
        (TRIALS, streams_sql.STREAMED_TRIALS, True),
        (SAFETY, streams_sql.STREAMED_SAFETY, False),
    ],
    ids=["trials", "safety"],
)
def test_deduplication_keeps_lowest_id_even_if_it_arrives_last(
    spark, hostile_data, arriving, run_with_crash, feed, statement, after_writing
):
    warehouse = tables.create_sandbox(spark, hostile_data, copy=(f"psa_{feed.name}",))
    store = warehouse.store(feed)
    raw_table_name = f"raw_{feed.name}"
    run_with_crash(
        partial(loading.ingest_stream, warehouse, feed, arriving(raw_table_name)),
        store,
        after_writing=after_writing,
    )
    inserted_df = (
        store.read()
        .filter("load_id != 'opening'")
        .select(col("row_id").alias("id"), *feed.columns)
    )
    assert_same_rows(inserted_df, run_sql(hostile_data, statement))
    assert (
        store.read_load("opening").count()
        == tables.read(spark, hostile_data, f"psa_{feed.name}").count()
    )
    malformed_df = decode_raw(
        tables.read(spark, hostile_data, raw_table_name), feed
    ).filter("problem IS NOT NULL")
    assert collect_sorted_column(
        warehouse.quarantine(feed).read(), "row_id"
    ) == collect_sorted_column(malformed_df, "id")


def test_each_distinct_event_becomes_one_model_row(
    spark, hostile_data, warehouse, arriving, run_with_crash
):
    target = warehouse.table("live")
    trials_df = tables.read(spark, hostile_data, "psa_trials")
    run_with_crash(
        partial(events.model_rows_stream, arriving("psa_safety"), trials_df, target),
        target,
    )
    assert_same_rows(
        target.read().drop(*LOAD_COLUMNS),
        run_sql(hostile_data, streams_sql.STREAMED_MODEL_ROWS),
    )


def test_daily_counts_include_each_report_exactly_once(
    hostile_data, warehouse, arriving, run_with_crash
):
    target = warehouse.table("counts")
    run_with_crash(
        partial(events.daily_severity_stream, arriving("raw_safety"), target),
        target,
        "replace",
    )
    assert_same_rows(
        target.read(), run_sql(hostile_data, streams_sql.DAILY_SEVERITY_COUNTS)
    )


def test_each_request_is_scored_or_rejected_exactly_once(
    spark, hostile_data, warehouse, model_folder, arriving, run_with_crash, tmp_path
):
    predictions_table = warehouse.table(scoring.PREDICTIONS_TABLE)
    rejected_table = warehouse.table(scoring.REJECTED_REQUESTS_TABLE)
    requests_df = arriving("score_requests")
    run_with_crash(
        partial(scoring.score_stream, warehouse, requests_df, model_folder),
        predictions_table,
    )
    batch_df = score_requests(
        tables.read(spark, hostile_data, "score_requests"), model_folder, str(tmp_path)
    )
    assert_same_rows(predictions_table.read().drop(*LOAD_COLUMNS), batch_df)
    invalid_df = files.validate_score_requests(spark, hostile_data).filter(
        "status IN ('unsupported', 'malformed')"
    )
    assert collect_sorted_column(
        rejected_table.read(), "request_id"
    ) == collect_sorted_column(invalid_df, "request_id")
