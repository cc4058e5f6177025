"""Distributed connected components for graphs too large for a single machine."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from trialmill.llm.corpus import materialize

EDGE_SCHEMA = "node long, parent long"


def contract_to_stars(nodes: np.ndarray, parents: np.ndarray) -> pa.RecordBatch:
    """Contract each component to a star, with one edge from every other node to the component's smallest node."""
    node_ids, endpoints = np.unique(
        np.concatenate([nodes, parents]), return_inverse=True
    )
    left, right = np.split(endpoints, 2)
    roots = np.arange(len(node_ids))
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    is_leaf = node_ids != node_ids[roots]
    return pa.record_batch(
        {"node": node_ids[is_leaf], "parent": node_ids[roots[is_leaf]]}
    )


def _contract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract batches sorted by node. The last node's edge is carried over, as that node may span batches."""
    carryover = []
    for batch in filter(len, batches):
        endpoints = [
            np.concatenate([part[column] for part in (*carryover, batch)])
            for column in ("node", "parent")
        ]
        contracted = contract_to_stars(*endpoints)
        is_last_node = contracted["node"].to_numpy() == endpoints[0][-1]
        yield contracted.filter(~is_last_node)
        carryover = [contracted.filter(is_last_node)]
    yield from carryover


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` are undirected pairs of non-null longs, ``node`` and ``parent``. Two steps alternate until every
    component is a star, which takes a logarithmic number of iterations (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014): each batch of edges is contracted locally, then pointer jumping redirects each edge to
    its parent's smallest parent. The edge count never grows. A star's centre is a key only in a plain join of two
    materialized tables, where adaptive query execution handles the skew.
    """
    while True:
        edges = materialize(
            edges.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_contract_batches, EDGE_SCHEMA)
        )
        roots = materialize(
            edges.groupBy("node").agg(
                F.min("parent").alias("root"), F.max("parent").alias("highest")
            )
        )
        joined = edges.join(
            roots.select(col("node").alias("parent"), "root"), "parent", "left"
        )
        multi_parent_nodes = roots.filter("root < highest")
        chained_edges = joined.filter("root IS NOT NULL")
        if multi_parent_nodes.isEmpty() and chained_edges.isEmpty():
            return roots.select("node", "root")
        edges = joined.select("node", coalesce("root", "parent").alias("parent"))
