"""The neighbour search against a comparison of all pairs."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.fitting import make_synthetic_cases
from tests.support import collect_sorted_column, make_df
from trialmill.ml.neighbours import KNeighboursClassifier, _Layout
from trialmill.ml.preparation import Features
from trialmill.ml.training_set import TrainingSet
from trialmill.operators.split import stratified_split
from trialmill.queries import models, tables
from trialmill.schema import CATEGORICAL_COLUMNS, MEASUREMENTS

DECLARED_FEATURES = Features(CATEGORICAL_COLUMNS, MEASUREMENTS)


def compute_pairwise_distances(
    training, cases, features: Features
) -> dict[int, list[tuple[float, int, str]]]:
    """Per case, every labelled training row as (squared distance, id, severity), nearest first."""
    known = training.where("severity IS NOT NULL").toArrow().to_pandas()
    asking = cases.toArrow().to_pandas()
    total = np.zeros((len(asking), len(known)))
    for name in features.numeric:
        if known[name].notna().any():
            mine, theirs = (
                side[name].fillna(known[name].median()).to_numpy()
                for side in (asking, known)
            )
            total += (mine[:, None] - theirs) ** 2
    for name in features.categorical:
        mine, theirs = (
            side[name].fillna(min(known[name].mode())).to_numpy()
            for side in (asking, known)
        )
        total += (mine[:, None] != theirs) * np.array(
            [[1 + (value in theirs)] for value in mine]
        )
    return {
        case_id: sorted(zip(distances.tolist(), known.case_id, known.severity))
        for case_id, distances in zip(asking.case_id, total.round(6))
    }


def compute_table_distances(spark, data_dir):
    return compute_pairwise_distances(
        *(tables.read(spark, data_dir, name) for name in ("train_cases", "test_cases")),
        DECLARED_FEATURES,
    )


def test_the_vote_is_that_of_the_exact_five_nearest(spark, any_data):
    expected = {}
    for case_id, ranked in compute_table_distances(spark, any_data).items():
        votes = Counter(severity for _, _, severity in ranked[:5])
        expected[case_id] = [key for _, key, _ in ranked[:5]], min(
            votes, key=lambda name: (-votes[name], name)
        )
    answers = models.knn_vote(spark, any_data).collect()
    assert len(answers) == len(expected)
    assert {
        row.case_id: (row.neighbour_ids, row.predicted) for row in answers
    } == expected


def test_approximate_neighbours_have_true_distances_and_are_mostly_the_nearest(
    spark, any_data
):
    truth = compute_table_distances(spark, any_data)
    found = (
        models.approx_nearest_cases(spark, any_data)
        .orderBy("case_id", "position")
        .collect()
    )
    assert (
        len(found)
        == len({(row.case_id, row.neighbour_id) for row in found})
        == 5 * len(truth)
    )
    assert found == sorted(found, key=lambda row: (row.case_id, row.squared_distance))
    for row in found:
        distance, _, severity = next(
            entry for entry in truth[row.case_id] if entry[1] == row.neighbour_id
        )
        assert (row.squared_distance, row.neighbour_severity) == (
            pytest.approx(distance, abs=1e-6),
            severity,
        )
    assert (
        np.mean([row.squared_distance <= truth[row.case_id][4][0] for row in found])
        >= 0.95
    )


@pytest.mark.parametrize(
    ("rows", "max_block_rows"), [(3, 1000), (3000, 60), (3000, 100_000)]
)
def test_ties_copies_and_a_hot_point_do_not_disturb_the_search(
    spark, rows, max_block_rows
):
    chance = random.Random(rows)

    def cases(count: int, kinds: int):
        def case(case_id: int) -> tuple:
            x, y = (
                (5, 5)
                if chance.random() < 0.4
                else (chance.randint(0, 12), chance.randint(0, 12))
            )
            return (
                case_id,
                chance.choice("ab"),
                float(x),
                y * 0.1,
                None,
                str(int(chance.random() ** 3 * kinds)),
            )

        schema = "case_id bigint, severity string, x double, y double, void double, kind string"
        return make_df(
            spark,
            schema,
            [case(case_id) for case_id in chance.sample(range(-count, count), count)],
        )

    features = Features(["kind"], ["x", "y", "void"])
    training = cases(rows, kinds=300)
    asking = cases(400, kinds=400)
    prepared = TrainingSet.prepare(training, features)
    found = KNeighboursClassifier.fit(prepared).with_neighbours(
        asking, prepared.preparation, max_block_rows=max_block_rows
    )
    got = {
        row.case_id: [(entry.distance, entry.case_key) for entry in row.neighbours]
        for row in found.collect()
    }
    truth = compute_pairwise_distances(training, asking, features)
    assert got == {
        case_id: [entry[:2] for entry in ranked[:5]]
        for case_id, ranked in truth.items()
    }


def test_the_training_side_of_a_split_is_searched_in_bounded_blocks(spark):
    cases = stratified_split(make_synthetic_cases(spark, 10_000), ["case_id"]).where(
        "split = 'train'"
    )
    model = KNeighboursClassifier.fit(TrainingSet.prepare(cases))
    layout = _Layout.plan(model.known, model.k, max_block_rows=2_000)
    assert (
        max(
            Counter(
                collect_sorted_column(layout.with_home_block(model.known), "block")
            ).values()
        )
        <= 2_000
    )
