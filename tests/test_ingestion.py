"""Test ingestion, promotion, replay and store rebuilds, including recovery from interruptions."""

from datetime import timedelta

import pytest

from tests.support import (
    NOON,
    assert_same_rows,
    collect_sorted_column,
    make_df,
    make_raw_df,
    make_records_df,
    stop_before_writing,
)
from trialmill.errors import EmptyBatchError, InputError, MalformedRecordError
from trialmill.operators.merge import MergeRule, absent_rows
from trialmill.plans import ingestion
from trialmill.plans.inputs import FILES, STAGING, STORE, Source
from trialmill.plans.replay import replay_loads
from trialmill.schema import SAFETY, TRIALS

TRIAL_CSV_LINE = "S1,P1,D1,50,F,70,170,24,100,200,0,2023-01-05"
STAGING_SOURCE = Source(STAGING, "CSV")


@pytest.mark.parametrize(
    ("rule", "inserted"),
    [
        (MergeRule(), [2, 3, 4, 5, 6, 7]),
        (MergeRule(null_safe=True), [2, 5, 6, 7]),
        (MergeRule(ignore_case=True), [3, 4, 5, 6, 7]),
        (MergeRule(once_per_key=True), [2, 3, 4, 5, 7]),
        (MergeRule(null_safe=True, ignore_case=True, once_per_key=True), [5]),
    ],
)
def test_merge_rules(spark, rule, inserted):
    stored_df = make_records_df(spark, TRIALS, [{}, {}, {"patient_id": None}])
    staged_df = make_records_df(
        spark,
        TRIALS,
        [{"patient_id": key} for key in ("P1", "p1", None, None, "P2", "P2", "p2")],
    )
    assert (
        collect_sorted_column(
            absent_rows(staged_df, stored_df, TRIALS.merge_keys, rule), "row_id"
        )
        == inserted
    )


@pytest.mark.parametrize(
    "source",
    [
        Source("ftp", "csv"),
        Source(STORE, "csv"),
        Source(STAGING, "json"),
        Source(FILES, "csv"),
    ],
)
def test_ingest_rejects_invalid_sources(warehouse, source):
    with pytest.raises(InputError):
        ingestion.ingest(warehouse, TRIALS, source, "batch")


@pytest.mark.parametrize(
    ("lines", "strict", "error"),
    [
        ([], False, EmptyBatchError),
        ([None, " ", '"open'], False, EmptyBatchError),
        ([TRIAL_CSV_LINE, '"open'], True, MalformedRecordError),
    ],
)
def test_rejected_batch_writes_nothing(spark, warehouse, lines, strict, error):
    warehouse.raw(TRIALS).replace(make_raw_df(spark, TRIALS, lines))
    with pytest.raises(error):
        ingestion.ingest(warehouse, TRIALS, STAGING_SOURCE, "batch", strict)
    assert [table.name for table in spark.catalog.listTables(warehouse.database)] == [
        "raw_trials"
    ]


@pytest.mark.parametrize("table", ["stg_trials", "psa_trials"])
def test_interrupted_ingestion_resumes_idempotently(spark, warehouse, table):
    warehouse.raw(TRIALS).replace(
        make_raw_df(
            spark, TRIALS, [TRIAL_CSV_LINE, TRIAL_CSV_LINE, ",no study", '"open']
        )
    )
    with stop_before_writing(table):
        ingestion.ingest(warehouse, TRIALS, STAGING_SOURCE, "batch")
    for _ in range(2):
        view_df = ingestion.ingest(warehouse, TRIALS, STAGING_SOURCE, "batch")
    staging_df = warehouse.staging(TRIALS).read()
    assert (
        collect_sorted_column(view_df, "row_id")
        == collect_sorted_column(staging_df, "row_id")
        == [1, 2, 3]
    )
    assert view_df.columns == [*staging_df.columns, "load_time"]
    assert len(set(collect_sorted_column(staging_df, "created_at"))) == 1
    assert collect_sorted_column(warehouse.quarantine(TRIALS).read(), "raw_text") == [
        '"open'
    ]


def test_rebuild_replaces_all_loads_only_if_a_line_has_twelve_fields(spark, warehouse):
    store = warehouse.store(TRIALS)
    for load_id in ("a", "b"):
        store.append(make_records_df(spark, TRIALS, [{"study_id": "old"}]), load_id)
    with pytest.raises(InputError, match="12 fields"):
        ingestion.rebuild_store(
            warehouse,
            TRIALS,
            make_raw_df(spark, TRIALS, ["a,b", f"{TRIAL_CSV_LINE},x"]),
        )
    with pytest.raises(MalformedRecordError):
        ingestion.rebuild_store(
            warehouse,
            TRIALS,
            make_raw_df(spark, TRIALS, [TRIAL_CSV_LINE, f"{TRIAL_CSV_LINE},x"]),
            strict=True,
        )
    assert collect_sorted_column(store.read(), "study_id") == ["old", "old"]
    ingestion.rebuild_store(
        warehouse,
        TRIALS,
        make_raw_df(
            spark, TRIALS, [TRIAL_CSV_LINE, f"{TRIAL_CSV_LINE},x", '"a,b"', ""]
        ),
    )
    assert collect_sorted_column(store.read(), "study_id") == ["", '"a', "S1"]
    assert collect_sorted_column(warehouse.quarantine(TRIALS).read(), "row_id") == [2]


def test_structured_staging_is_passed_through(spark, warehouse):
    structured_df = make_df(
        spark,
        "StudyID string, Age int, EventDate string, junk string",
        [("S1", 40, "2020-1-1", "x")],
    )
    trials_df = ingestion.rebuild_store(warehouse, TRIALS, structured_df).drop("row_id")
    assert [row.asDict() for row in trials_df.collect()] == [
        {"study_id": "S1", "age": "40", "enrolled_date": "2020-1-1"}
    ]
    events_df = ingestion.rebuild_store(warehouse, SAFETY, structured_df).drop("row_id")
    assert [tuple(row) for row in events_df.collect()] == [("S1", *[None] * 6)]


@pytest.mark.parametrize(
    "interruption", ["none", "after_each_load", "before_the_audit"]
)
def test_replay_matches_sequential_loads(spark, warehouse, interruption):
    loads = [["Rash", "Cough", "Cough", None], ["Cough"], ["Cough", "Fever", None]]
    load_times = [NOON + timedelta(microseconds=offset) for offset in range(3)]
    staged = [
        {"event_type": event, "created_at": time}
        for time, events in zip(load_times, loads)
        for event in events
    ]
    warehouse.staging(SAFETY).append(
        make_records_df(spark, SAFETY, staged[::-1]), "waiting"
    )
    warehouse.store(SAFETY).append(make_records_df(spark, SAFETY, [{}]), "opening")
    if interruption == "after_each_load":
        assert [
            replay_loads(warehouse, SAFETY, max_loads=1).count() for _ in loads
        ] == [1, 2, 3]
    elif interruption == "before_the_audit":
        with stop_before_writing("load_audit_safety"):
            replay_loads(warehouse, SAFETY, max_loads=2)
    audit_df = replay_loads(warehouse, SAFETY)
    expected = [
        (load_times[0], 4, 3, 1, 1, 4),
        (load_times[1], 1, 0, 0, 1, 4),
        (load_times[2], 3, 2, 1, 1, 6),
    ]
    assert_same_rows(audit_df, make_df(spark, audit_df.schema.toDDL(), expected))
    assert collect_sorted_column(warehouse.store(SAFETY).read(), "event_type") == [
        None,
        None,
        "Cough",
        "Cough",
        "Fever",
        "Rash",
    ]


def test_replay_merges_late_arriving_load_after_interruption(spark, warehouse):
    staging = warehouse.staging(SAFETY)
    staging.append(make_records_df(spark, SAFETY, [{}]), "on_time")
    with stop_before_writing("load_audit_safety"):
        replay_loads(warehouse, SAFETY)
    staging.append(
        make_records_df(
            spark,
            SAFETY,
            [{"event_type": "Cough", "created_at": NOON - timedelta(days=7)}],
        ),
        "late",
    )
    assert collect_sorted_column(replay_loads(warehouse, SAFETY), "inserted_rows") == [
        1,
        1,
    ]
    assert collect_sorted_column(warehouse.store(SAFETY).read(), "event_type") == [
        "Cough",
        "Rash",
    ]
