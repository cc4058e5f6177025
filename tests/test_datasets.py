"""Tests for cleaning rules, dataset builds, incremental refreshes and train/test splits."""

import math
from collections import Counter

import pytest

from tests.support import collect_sorted_column, make_df, make_records_df
from trialmill.operators import split
from trialmill.operators.cleaning import BASIC, FULL, clean_safety, clean_trials
from trialmill.plans.inputs import STORE, Source
from trialmill.queries import datasets as dataset_queries
from trialmill.queries import tables
from trialmill.schema import SAFETY, TRIALS

STORES = Source(STORE, "csv"), Source(STORE, "json")


def make_cases_df(spark, class_counts: dict[str, int]):
    labels = [label for label, count in class_counts.items() for _ in range(count)]
    return make_df(
        spark, "case_id bigint, severity string", list(enumerate([*labels, None]))
    )


def held_out(split_df) -> dict[int, str]:
    return {
        row.case_id: row.severity for row in split_df.collect() if row.split == "test"
    }


def test_full_cleaning_keeps_first_valid_row_and_uses_dropped_row_as_date_baseline(
    spark,
):
    trials_df = make_records_df(
        spark,
        TRIALS,
        [{"bmi": "14.9", "enrolled_date": "2023-1-1"}, {"bmi": "15"}, {"bmi": "50"}],
    )
    assert clean_trials(trials_df, FULL).select(
        "row_id", "enrollment_days"
    ).collect() == [(2, 4)]
    assert collect_sorted_column(clean_trials(trials_df, BASIC), "row_id") == [1]


def test_enrollment_days_default_to_zero_without_valid_dates(spark):
    trials_df = make_records_df(spark, TRIALS, [{"enrolled_date": "TBD"}])
    for undated_df in (trials_df, trials_df.drop("enrolled_date")):
        assert collect_sorted_column(
            clean_trials(undated_df, FULL), "enrollment_days"
        ) == [0]


def test_only_full_cleaning_deduplicates_severity_case_insensitively(spark):
    durations = [
        {"event_duration_days": days}
        for days in ("5.0", "365", "365.1", "-3", None, "ongoing")
    ]
    events_df = make_records_df(spark, SAFETY, [{"severity": "mild"}, {}, *durations])
    assert collect_sorted_column(clean_safety(events_df, FULL), "row_id") == [
        1,
        4,
        6,
        7,
    ]
    assert collect_sorted_column(clean_safety(events_df, BASIC), "row_id") == [
        1,
        2,
        4,
        6,
        7,
    ]


@pytest.mark.parametrize(
    ("counts", "quotas"),
    [
        ({"a": 5, "b": 3, "c": 2}, {"a": 1, "b": 1, "c": 1}),
        ({"b": 5, "a": 5}, {"a": 1, "b": 2}),
        ({"a": 2, "b": 2, "c": 2}, {"a": 0, "b": 1, "c": 1}),
        ({"": 4000, "b": 701, "B": 2}, {"": 1200, "b": 210, "B": 1}),
    ],
)
def test_stratified_split_meets_quotas_regardless_of_partitioning_or_search_range(
    spark, counts, quotas
):
    assert split.allocate_test_quotas(counts) == quotas
    cases_df = make_cases_df(spark, counts)
    test_set = held_out(split.stratified_split(cases_df, ["case_id"]))
    assert Counter(test_set.values()) == Counter(quotas)
    assert (
        held_out(
            split.stratified_split(cases_df.repartition(5), ["case_id"], reach=0.01)
        )
        == test_set
    )


def test_stratified_split_depends_on_seed_not_id_order(spark):
    cases_df = make_cases_df(spark, {"a": 3000})
    test_set = held_out(split.stratified_split(cases_df, ["case_id"]))
    assert all(
        240 < sum(start <= i < start + 1000 for i in test_set) < 360
        for start in (0, 1000, 2000)
    )
    assert held_out(split.stratified_split(cases_df, ["case_id"], seed=1)) != test_set


def test_split_queries_hold_out_thirty_percent_of_each_class(spark, any_data):
    exact_df = dataset_queries.stratified_split(spark, any_data)
    assert Counter(held_out(exact_df).values()) == dict(
        exact_df.select("severity", "class_test_rows").collect()
    )
    for split_df in (exact_df, dataset_queries.build_training_dataset(spark, any_data)):
        rows = split_df.select("severity", "split").collect()
        class_counts = Counter(row.severity for row in rows)
        test_counts = Counter(row.severity for row in rows if row.split == "test")
        assert test_counts.total() == -(-3 * len(rows) // 10)
        assert all(
            abs(test_counts[label] - test_counts.total() * count / len(rows)) <= 1
            for label, count in class_counts.items()
        )


def test_stable_split_approximates_test_fraction_and_is_independent_of_other_rows(
    spark, any_data
):
    split_df = dataset_queries.approx_stratified_split(spark, any_data)
    test_set = held_out(split_df)
    for label, count in Counter(collect_sorted_column(split_df, "severity")).items():
        assert abs(
            Counter(test_set.values())[label] - 0.3 * count
        ) <= 1 + 2 * math.sqrt(count)
    subset_df = split.stable_split(
        tables.read(spark, any_data, "train_cases").filter("case_id > 100"), ["case_id"]
    )
    assert held_out(subset_df) == {
        case_id: label for case_id, label in test_set.items() if case_id > 100
    }
