"""Approximate nearest neighbour search by inner product, using a sharded graph index with robust pruning.

Vectors are hash-partitioned by id into shards of bounded size, which also spreads out duplicates and dense clusters.
Each shard is indexed as a graph and stored as a regular table with one row per node. Each query block runs a beam
search against every shard, and the per-shard results are merged. Each search task first measures recall against brute
force on a sample of its queries and increases the beam width if needed.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from trialmill.llm.batches import (
    make_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from trialmill.llm.corpus import materialize
from trialmill.llm.pruned_graph import BLOCK, beam_search, build_graph, tune_beam_width
from trialmill.llm.words import mix_hashes

# Memory budget for the double-precision vectors of one shard or query block.
PART_BYTES = 64 << 20
MIN_RECALL = 0.95
PROBE_QUERIES = 64

_MAX_SINGLE_SHARD_VECTORS = 1024
# Approximate per-vector overhead for edges or search results, regardless of dimensionality.
_OVERHEAD_BYTES = 512
_NODE_SCHEMA = "shard int, node long, vec_ids array<long>, vector array<double>, neighbours array<int>, entry boolean"
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class GraphIndex:
    """A table of graph nodes and its shard count. Identical vectors in a shard share one node with multiple ids."""

    nodes: DataFrame
    shards: int


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for rows with a non-null id and a non-null, non-zero, finite vector."""
    is_finite = forall(
        "embedding", lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return df.filter(is_valid).select(
        col("vec_id").cast("long").alias("vec_id"), "embedding"
    )


def _to_padded_matrix(
    lists: pa.ChunkedArray, fill_value: float | int = 0.0, min_width: int = 0
) -> np.ndarray:
    lists = lists.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    matrix = np.full((len(lengths), lengths.max(initial=min_width)), fill_value)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix


def _get_vector_shape(df: DataFrame) -> tuple[int, int]:
    """Return the number of vectors and their maximum dimensionality."""
    num_vectors, dimensions = df.agg(
        count("embedding"), F.max(array_size("embedding"))
    ).first()
    return num_vectors, dimensions or 0


def _min_partition_count(num_vectors: int, dimensions: int) -> int:
    return num_vectors * (8 * dimensions + _OVERHEAD_BYTES) // PART_BYTES + 1


def choose_shard_count(num_vectors: int, dimensions: int) -> int:
    """Choose a shard count that grows with the square root of ``num_vectors`` until shards reach ``PART_BYTES``.

    Searching a large graph costs little more than searching a small one, so fewer shards make queries cheaper, while
    more shards increase build parallelism.
    """
    return max(
        math.ceil(math.sqrt(num_vectors / _MAX_SINGLE_SHARD_VECTORS)),
        _min_partition_count(num_vectors, dimensions),
    )


def build_index(
    df: DataFrame,
    shards: int | None = None,
    degree: int = 48,
    beam: int = 64,
    alpha: float = 1.2,
) -> GraphIndex:
    """Index the rows that pass ``filter_valid_vectors``, zero-padding shorter vectors and deduplicating rows.

    Each node keeps at most ``degree`` edges. ``beam`` is the beam width used to find candidate edges, and ``alpha``
    relaxes pruning: larger values keep more edges that a shorter edge makes nearly redundant.
    ``shards`` defaults to the result of ``choose_shard_count``.
    """
    shards = shards or choose_shard_count(*_get_vector_shape(df))

    def build_shard(shard: pa.Table) -> pa.Table:
        vectors, nodes = np.unique(
            _to_padded_matrix(shard["embedding"]), axis=0, return_inverse=True
        )
        nodes, vec_ids = np.unique(
            np.column_stack([nodes, shard["vec_id"].to_numpy()]), axis=0
        ).T
        edges, entry_points = build_graph(vectors, degree, beam, alpha)
        node_ids = np.arange(len(vectors))
        edge_mask = edges[:-1] < len(vectors)
        return pa.table(
            {
                "shard": shard["shard"][: len(vectors)],
                "node": node_ids,
                "vec_ids": make_list_array(vec_ids, np.bincount(nodes)),
                "vector": make_list_array(vectors.ravel(), np.full(*vectors.shape)),
                "neighbours": make_list_array(
                    edges[:-1][edge_mask], edge_mask.sum(axis=1)
                ),
                "entry": np.isin(node_ids, entry_points),
            }
        )

    sharded_df = filter_valid_vectors(df).withColumn(
        "shard", pmod(xxhash64("vec_id"), lit(shards)).cast("int")
    )
    nodes_df = (
        sharded_df.repartitionById(shards, "shard")
        .groupBy("shard")
        .applyInArrow(build_shard, _NODE_SCHEMA)
    )
    return GraphIndex(materialize(nodes_df), shards)


def _select_top_k(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.RecordBatch:
    """Return the ``k`` highest-scoring distinct ids for each query, excluding self-matches."""
    order = np.lexsort((-scores, vec_ids, query_ids))
    is_duplicate = np.append(
        False, (np.diff(query_ids[order]) == 0) & (np.diff(vec_ids[order]) == 0)
    )
    order = order[~is_duplicate & (vec_ids != query_ids)[order]]
    order = order[np.lexsort((-scores[order], query_ids[order]))]
    order = order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order]) < k
    ]
    return pa.record_batch(
        [query_ids[order], vec_ids[order], scores[order]], schema=_RESULT_SCHEMA
    )


def _search_shard(
    nodes: pa.Table, queries: pa.Table, k: int, beam: int, min_recall: float
) -> pa.Table:
    if not len(nodes) or not len(queries):
        return _RESULT_SCHEMA.empty_table()
    nodes = nodes.sort_by("node")
    # Sort by id hash so that the first queries form an unbiased sample that is deterministic across task retries.
    queries = queries.take(
        np.argsort(mix_hashes(queries["vec_id"].to_numpy().view(np.uint64)))
    )
    vectors = _to_padded_matrix(nodes["vector"])
    edges = _to_padded_matrix(nodes["neighbours"], len(nodes), min_width=1)
    edges = np.pad(edges, ((0, 1), (0, 0)), constant_values=len(nodes)).astype(np.int32)
    entry_points = np.flatnonzero(nodes["entry"].to_numpy())
    ids_per_node = nodes["vec_ids"].combine_chunks()
    flat_ids = ids_per_node.flatten().to_numpy()
    id_counts = ids_per_node.value_lengths().to_numpy()
    query_vectors = _to_padded_matrix(queries["embedding"], min_width=vectors.shape[1])[
        :, : vectors.shape[1]
    ]
    query_ids = queries["vec_id"].to_numpy()
    results = []
    beam = tune_beam_width(
        vectors,
        edges,
        entry_points,
        query_vectors[:PROBE_QUERIES],
        beam,
        k + 1,
        min_recall,
    )
    for offset in range(0, len(query_vectors), BLOCK):
        candidates = beam_search(
            vectors, edges, entry_points, query_vectors[offset : offset + BLOCK], beam
        )
        query_rows = offset + np.nonzero(candidates < len(nodes))[0]
        candidates = candidates[candidates < len(nodes)]
        # Sum left to right so that identical vectors get exactly the same score wherever they are stored.
        scores = np.cumsum(vectors[candidates] * query_vectors[query_rows], axis=1)[
            :, -1
        ]
        # A node's ids are sorted ascending, so only the first k can win a tie. Take one extra in case of a self-match.
        id_limits = np.minimum(id_counts[candidates], k + 1)
        vec_ids = flat_ids[
            concat_ranges(lengths_to_offsets(id_counts)[candidates], id_limits)
        ]
        candidate_indices = lengths_to_parent_indices(id_limits)
        results.append(
            _select_top_k(
                query_ids[query_rows[candidate_indices]],
                vec_ids,
                scores[candidate_indices],
                k,
            )
        )
    return pa.Table.from_batches(results)


def search(
    index: GraphIndex,
    queries_df: DataFrame,
    k: int,
    beam: int = 128,
    min_recall: float = MIN_RECALL,
    blocks: int | None = None,
) -> DataFrame:
    """Return the approximate top ``k`` neighbours per query: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Queries are filtered with ``filter_valid_vectors`` and deduplicated by id, keeping the lexicographically smallest
    vector. Self-matches are excluded. The score is the exact inner product in double precision, with ties broken by
    the smaller id. An id indexed with multiple vectors is returned with its best score. An empty index or query table
    produces an empty result.

    ``beam`` is the minimum beam width. It is doubled per shard until a sample of ``PROBE_QUERIES`` queries from the
    block reaches ``min_recall``. ``blocks`` defaults to the fewest query blocks that each fit in ``PART_BYTES``.
    """
    queries_df = materialize(
        filter_valid_vectors(queries_df)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    shards, blocks = index.shards, blocks or _min_partition_count(
        *_get_vector_shape(queries_df)
    )
    first_task_id = col("shard") * blocks
    block_id = pmod(xxhash64("vec_id"), lit(blocks)).cast("int")

    def replicate_to_tasks(df: DataFrame, task_ids: Column) -> GroupedData:
        return (
            df.withColumn("task", explode(task_ids))
            .repartitionById(shards * blocks, "task")
            .groupBy("task")
        )

    def search_block(nodes: pa.Table, block_queries: pa.Table) -> pa.Table:
        return _search_shard(nodes, block_queries, k, max(beam, 2 * k), min_recall)

    grouped_nodes = replicate_to_tasks(
        index.nodes, sequence(first_task_id, first_task_id + blocks - 1)
    )
    grouped_queries = replicate_to_tasks(
        queries_df, sequence(block_id, lit(shards * blocks - 1), lit(blocks))
    )
    results_df = grouped_nodes.cogroup(grouped_queries).applyInArrow(
        search_block, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return results_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
