import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm.support import (
    sort_rows,
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    read_table_rows,
)
from trialmill.llm import queries, simhash
from trialmill.llm.components import connected_components


def reference_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> np.uint64(bit) & 1).sum()) > len(hashes)
    )


def reference_groups(fingerprints, max_distance):
    """Map each distinct fingerprint to its group using brute-force pairwise Hamming distances."""
    unvisited, groups = set(fingerprints), {}
    while unvisited:
        group = [unvisited.pop()]
        for member in group:
            neighbours = {
                other
                for other in unvisited
                if ((member ^ other) % 2**64).bit_count() <= max_distance
            }
            unvisited -= neighbours
            group += neighbours
        groups.update(dict.fromkeys(group, min(group)))
    return groups


def reference_result(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = reference_groups([value for _, value in fingerprints], 2)
    component_ids = {}
    for doc_id, value in sorted(row for row in fingerprints if row[0] is not None):
        component_ids.setdefault(groups[value], doc_id)
    return [
        (doc_id, value, component_ids.get(groups[value]))
        for doc_id, value in fingerprints
    ]


def make_near_duplicates():
    text = make_random_text(1, 900)
    return [
        (
            doc_id,
            f"{text.upper() if doc_id % 2 else text} {make_random_text(doc_id, doc_id % 7)}",
        )
        for doc_id in range(60)
    ]


def test_query_matches_brute_force(spark, medium_data):
    expected = reference_result(
        read_table_rows(medium_data, "documents", "doc_id", "text")
    )
    result = queries.simhash_groups(spark, medium_data).collect()
    assert sort_rows(result) == sort_rows(
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in expected
    )


def test_edge_cases_and_near_duplicates_match_brute_force(spark):
    rows = (
        make_edge_case_rows()
        + make_near_duplicates()
        + [(70, "one"), (71, "ONE"), (72, "one  two"), (73, "É"), (74, "é")]
    )
    result = simhash.near_duplicate_groups(make_documents_df(spark, rows)).collect()
    assert sort_rows(
        (doc_id, value % 2**64, component_id) for doc_id, value, component_id in result
    ) == sort_rows(reference_result(rows))


@pytest.mark.parametrize("distance, cell_size", [(2, 24), (0, 4), (3, 1000)])
def test_splitting_oversized_cells_preserves_connectivity(spark, distance, cell_size):
    rng = random.Random(distance)
    base = -0x2AAAAAAAAAAAAAAB
    # Swapping bits within a segment does not change the coordinates, so these share a cell in every grid.
    colliding = [
        base ^ sum(3 << 2 * axis for axis in range(6) if mask >> axis & 1)
        for mask in range(64)
    ]
    neighbours = [
        base ^ sum(1 << bit for bit in rng.sample(range(63), rng.randint(1, 4)))
        for _ in range(150)
    ]
    fingerprints = sorted(
        {*colliding, *neighbours, *(rng.getrandbits(64) - 2**63 for _ in range(100))}
    )
    df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    ).coalesce(2)
    roots = dict(
        connected_components(
            simhash.build_fingerprint_edges(df, distance, cell_size)
        ).collect()
    )
    assert {
        value: roots.get(value, value) for value in fingerprints
    } == reference_groups(fingerprints, distance)


def test_grid_cells_respect_size_limit(spark):
    cells = simhash.assign_grid_cells(
        spark.range(1500).select(col("id").alias("fingerprint")), 2, 100
    )
    assert cells.groupBy("cell").count().agg(F.max("count")).first()[0] <= 100


def test_connected_components_handles_path_and_star_graphs_across_batches(spark):
    path_nodes = random.Random(0).sample(range(400), 400)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((2000, leaf) for leaf in range(1000, 1200)),
        (5000, 5000),
    ]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
    try:
        roots = dict(
            connected_components(
                spark.createDataFrame(edges, "node long, parent long")
            ).collect()
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert roots == dict.fromkeys(range(1, 400), 0) | dict.fromkeys(
        [*range(1001, 1200), 2000], 1000
    )


def test_deduplication_keeps_one_row_per_group(spark):
    rows = make_edge_case_rows() + make_near_duplicates()
    docs = make_documents_df(spark, rows)
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = reference_result(rows)
    groups = reference_groups([value for _, value, _ in expected], 2)
    component_ids = {groups[value]: component_id for _, value, component_id in expected}
    assert sort_rows(deduplicated.select("doc_id").collect()) == sort_rows(
        zip(component_ids.values())
    )


def test_avoids_text_shuffle_when_only_dropped_rows_have_exact_duplicates(spark):
    rows = [
        (1, make_random_text(1, 80)),
        (2, make_random_text(2, 80)),
        (3, make_random_text(1, 80)),
        (3, make_random_text(1, 80)),
    ]
    deduplicated = simhash.drop_near_duplicates(make_documents_df(spark, rows))
    assert sorted(row.doc_id for row in deduplicated.collect()) == [1, 2]
    assert (
        "hashpartitioning"
        not in deduplicated._jdf.queryExecution().executedPlan().toString()
    )
