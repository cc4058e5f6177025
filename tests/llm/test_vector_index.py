import numpy as np
import pytest

from tests.llm.support import read_table_rows
from trialmill.llm import queries
from trialmill.llm.pruned_graph import robust_prune
from trialmill.llm.vector_index import (
    PART_BYTES,
    build_index,
    search,
    choose_shard_count,
)


def make_embeddings_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    return df.selectExpr("*", "'extra' AS shard", "'extra' AS score", "'extra' AS task")


def compute_recall(results, vectors):
    """Return recall@20 and assert that scores and ranks are correct. Vector IDs are row indices in `vectors`."""
    vectors = np.array(vectors, np.float32).astype(float)
    recalls = []
    for query_id in range(0, len(vectors), 20):
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        neighbours = sorted(
            (row.rank, row.vec_id, row.score)
            for row in results
            if row.query_id == query_id
        )
        ids = sorted(
            {vec_id for _, vec_id, _ in neighbours} - {query_id},
            key=lambda vec_id: (-scores[vec_id], vec_id),
        )
        assert neighbours == [
            (rank + 1, ids[rank], scores[ids[rank]]) for rank in range(20)
        ]
        scores[query_id] = -np.inf
        recalls.append(np.isin(np.argsort(-scores, kind="stable")[:20], ids).mean())
    return np.mean(recalls)


def test_nearest_neighbours_query_has_high_recall(spark, medium_data):
    vectors = [
        vector
        for _, vector in sorted(
            read_table_rows(medium_data, "embeddings", "vec_id", "embedding")
        )
    ]
    assert (
        compute_recall(
            queries.nearest_neighbours(spark, medium_data).collect(), vectors
        )
        >= 0.98
    )


@pytest.mark.parametrize("kind", ["uneven lengths", "clusters", "copies"])
def test_recall_stays_high_with_multiple_shards_and_query_blocks(spark, kind):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(4500, 32))
    if kind == "uneven lengths":
        vectors *= rng.lognormal(size=(4500, 1))
    elif kind == "clusters":
        vectors = vectors[rng.integers(25, size=4500)] + 0.02 * vectors
    else:
        vectors[::3] = vectors[0]
    df = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    index = build_index(df, shards=3)
    assert index.nodes.selectExpr(
        "sum(size(vec_ids))", "max(size(neighbours)) <= 48"
    ).first() == (4500, True)
    assert (
        compute_recall(
            search(index, df.filter("vec_id % 20 = 0"), 20, blocks=2).collect(), vectors
        )
        >= 0.95
    )


def test_search_widens_beam_when_recall_is_low(spark):
    vectors = np.random.default_rng(0).normal(size=(3000, 128))
    df = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    sparse_index = build_index(df, shards=1, degree=12, beam=16)
    queries_df = df.filter("vec_id % 20 = 0")
    assert (
        compute_recall(
            search(sparse_index, queries_df, 20, beam=40, min_recall=0).collect(),
            vectors,
        )
        < 0.8
    )
    assert (
        compute_recall(search(sparse_index, queries_df, 20, beam=40).collect(), vectors)
        >= 0.9
    )


def test_shard_count_scales_with_table_size_and_respects_memory_limit():
    assert [
        choose_shard_count(num_vectors, 96)
        for num_vectors in (0, 1000, 10_000, 1_000_000)
    ] == [1, 1, 4, 32]
    for num_vectors, dimensions in ((10**6, 4096), (10**9, 96), (10**10, 2)):
        assert (
            8 * dimensions * num_vectors / choose_shard_count(num_vectors, dimensions)
            <= PART_BYTES
        )


def test_robust_prune_prefers_diverse_neighbours_to_closer_occluded_ones():
    angles = np.array([0.0, 0.1, 0.2, -0.3])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    assert robust_prune(
        points, np.array([0]), np.array([[0, 1, 2, 3, 1]]), 3, 1.2
    ).tolist() == [[1, 3, 4]]
    assert robust_prune(
        points, np.array([0]), np.array([[0, 1, 2, 3, 1]]), 3, 2.5
    ).tolist() == [[1, 2, 3]]


def test_search_skips_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [(20 * i + 20, vector) for i, vector in enumerate(invalid_vectors)] + [
        (None, [9.0, 9.0])
    ]
    rows += [
        (0, [1.0, 1.0]),
        (0, [1.0, 1.0]),
        (3, [2.0]),
        (2, [0.0, 2.0]),
        (2, [0.0, 1.0]),
        (1, [-1.0, 0.0, 5.0]),
    ]
    df = make_embeddings_df(spark, rows)
    results_df = search(
        build_index(df, shards=4), df.filter("vec_id % 20 = 0"), 20
    ).orderBy("rank")
    assert results_df.collect() == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)]
    single_id_df = df.filter("vec_id = 0")
    assert search(build_index(single_id_df), single_id_df, 20).isEmpty()
