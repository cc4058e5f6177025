"""Near-duplicate detection with SimHash, using a similarity join on a segment-popcount embedding.

Each fingerprint is split into 32 two-bit segments, whose popcounts form the coordinates of a point. Flipping a bit
changes one coordinate by one, so the Manhattan distance between two points is a lower bound on the Hamming distance
between their fingerprints. Points within distance r differ on at most r axes. If the axes are partitioned into r + 1
bands, each with a unit grid, such points share a cell in at least one grid. Oversized cells are recursively split on
the unused axes, so no cell is truncated or too large for one task.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    row_number,
    shiftleft,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)

from trialmill.errors import InputError
from trialmill.llm.batches import (
    lengths_to_parent_indices,
    concat_ranges,
    slice_text_batches,
    rebatch_by_group,
)
from trialmill.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    contract_to_stars,
)
from trialmill.llm.corpus import (
    KEY_TYPE,
    broadcast_if_small,
    document_key,
    document_text,
    materialize,
)
from trialmill.llm.words import Words
from trialmill.runtime import unique_name

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
CELL_SIZE = 1024
HASH_SEED = 42

_LOW_BITS = 0x5555555555555555
_MIN_BAND_AXES = 4
_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def _hash_texts(texts: pa.StringArray, shingle_size: int) -> np.ndarray:
    words = Words.of(pc.ascii_lower(texts))
    shingle_counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    doc_indices = lengths_to_parent_indices(shingle_counts)
    shingles = words.joined(
        concat_ranges(words.offsets[:-1], shingle_counts),
        np.minimum(words.counts, shingle_size)[doc_indices],
    )
    shingle_bytes = shingles.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingle_bytes, repeat(HASH_SEED)),
        "<u8",
        len(shingle_bytes),
    )
    bit_counts = [
        np.bincount(doc_indices * 256 + byte, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ _BYTE_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None],
            axis=1,
            bitorder="little",
        )
        .view("<i8")
        .ravel()
    )


def compute_fingerprints(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_key`` and the 64-bit SimHash ``fingerprint`` for each row.

    ASCII letters are lowercased, and every shingle of ``shingle_size`` words is hashed with XXH64, including
    duplicates. A bit is set if it is set in more than half of the hashes. Text with fewer words forms a single
    shingle; null or blank text has fingerprint 0.
    """

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, 1 << 20):
            fingerprints = _hash_texts(batch["text"], shingle_size)
            yield pa.record_batch(
                {"doc_key": batch["doc_key"], "fingerprint": fingerprints}
            )

    return docs.select(document_key(), document_text()).mapInArrow(
        fingerprint_batches, f"doc_key {KEY_TYPE}, fingerprint long"
    )


def segment_counts(fingerprint: Column) -> Column:
    """Embed a fingerprint as a point by replacing each segment with its unary-encoded popcount (00, 01, 11).

    With unary encoding, the Manhattan distance between two points equals their Hamming distance.
    """
    low = fingerprint.bitwiseAND(_LOW_BITS)
    high = shiftrightunsigned(fingerprint, 1).bitwiseAND(_LOW_BITS)
    return low.bitwiseOR(high).bitwiseOR(shiftleft(low.bitwiseAND(high), 1))


def _refine_grid(width: int, axis_mask: int, num_bands: int) -> list[tuple[int, int]]:
    """Return the subgrids that split a grid's cells, each as a (segment width, axis bitmask) pair.

    When too few unused axes remain to separate points, fall back to one-bit segments, which eventually yield cells
    of at most 2^r points.
    """
    free_axes = [shift for shift in range(0, 64, width) if not axis_mask >> shift & 1]
    if width > 1 and len(free_axes) < _MIN_BAND_AXES * num_bands:
        return _refine_grid(1, 0, num_bands)
    masks = [
        axis_mask | sum((2**width - 1) << shift for shift in free_axes[band::num_bands])
        for band in range(num_bands)
    ]
    return [(width, (mask + 2**63) % 2**64 - 2**63) for mask in masks]


def _split_cells(
    points: DataFrame, grids: list[tuple[int, int]], num_bands: int
) -> DataFrame:
    """Replicate each point into its cell in every subgrid of its current grid."""
    refinements = [
        (*grid, *subgrid)
        for grid in grids
        for subgrid in _refine_grid(*grid, num_bands)
    ]
    refinements = points.sparkSession.createDataFrame(
        pa.table(list(zip(*refinements)), ["width", "axes", "to_width", "to_axes"])
    )
    coordinates = when(col("to_width") == 1, col("fingerprint")).otherwise(col("point"))
    return points.join(broadcast(refinements), ["width", "axes"]).select(
        "fingerprint",
        "point",
        col("to_width").alias("width"),
        col("to_axes").alias("axes"),
        xxhash64("cell", "to_axes", coordinates.bitwiseAND(col("to_axes"))).alias(
            "cell"
        ),
    )


def assign_grid_cells(
    distinct_fingerprints: DataFrame, max_distance: int, max_cell_size: int
) -> DataFrame:
    """Assign points to cells of at most ``max_cell_size`` rows, returning ``cell``, ``point`` and ``fingerprint``.

    Any two fingerprints within ``max_distance`` share at least one cell.
    """
    points = distinct_fingerprints.select(
        "fingerprint", segment_counts(col("fingerprint")).alias("point")
    )
    points = points.withColumns({"width": lit(2), "axes": lit(0), "cell": lit(0)})
    grids, assignments = [(2, 0)], []
    while grids:
        points = _split_cells(points, grids, max_distance + 1)
        oversized = materialize(
            points.groupBy("width", "axes", "cell")
            .count()
            .filter(col("count") > max_cell_size)
        )
        oversized_ids = broadcast_if_small(oversized.select("cell"))
        assignments.append(
            points.join(oversized_ids, "cell", "left_anti").select(
                "cell", "point", "fingerprint"
            )
        )
        if grids := oversized.select("width", "axes").distinct().collect():
            points = materialize(points.join(oversized_ids, "cell", "left_semi"))
    return reduce(DataFrame.union, assignments)


def _join_cells(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Sweep each cell in coordinate-sum order, filter pairs by Manhattan distance, then verify Hamming distance."""
    for batch in rebatch_by_group(batches, "cell"):
        cells, points, fingerprints = (
            batch[name].to_numpy().view(np.uint64)
            for name in ("cell", "point", "fingerprint")
        )
        coordinate_sums = np.bitwise_count(points)
        left = np.arange(len(cells) - 1)
        right, edges = left + 1, []
        while len(left):
            in_range = (cells[left] == cells[right]) & (
                coordinate_sums[right] <= coordinate_sums[left] + max_distance
            )
            left, right = left[in_range], right[in_range]
            is_candidate = (
                np.bitwise_count(points[left] ^ points[right]) <= max_distance
            )
            pairs = np.stack(
                [fingerprints[left[is_candidate]], fingerprints[right[is_candidate]]]
            )
            edges.append(
                pairs[:, np.bitwise_count(pairs[0] ^ pairs[1]) <= max_distance]
            )
            has_next = right + 1 < len(cells)
            left, right = left[has_next], right[has_next] + 1
        if edges:
            yield contract_to_stars(*np.hstack(edges).astype(np.int64))


def build_fingerprint_edges(
    distinct_fingerprints: DataFrame, max_distance: int, max_cell_size: int = CELL_SIZE
) -> DataFrame:
    """Build edges with the same connected components as linking all pairs within Hamming distance ``max_distance``."""
    if not 0 <= max_distance < 32 // _MIN_BAND_AXES or max_cell_size < 2**max_distance:
        raise InputError(
            "The bit distance must be from 0 to 7, and a cell must hold at least 2^distance points."
        )
    cells = assign_grid_cells(distinct_fingerprints, max_distance, max_cell_size)
    sorted_cells = cells.repartition("cell").sortWithinPartitions(
        "cell", bit_count("point")
    )
    return sorted_cells.mapInArrow(
        partial(_join_cells, max_distance=max_distance), EDGE_SCHEMA
    )


def _assign_canonical_docs(
    docs: DataFrame, shingle_size: int, max_distance: int
) -> DataFrame:
    """Return fingerprints with ``leader``, the key of the group's canonical document (smallest id, nulls last)."""
    fingerprints = materialize(compute_fingerprints(docs, shingle_size))
    sort_key = struct(col("doc_key.doc_id").isNull().alias("unnamed"), "doc_key")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("rows")
        )
    )
    roots = connected_components(
        build_fingerprint_edges(distinct_fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = materialize(
        distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
    )
    groups = with_roots.groupBy("root").agg(
        F.min("first")["doc_key"].alias("leader"), F.sum("rows").alias("members")
    )
    canonical_keys = materialize(
        with_roots.join(materialize(groups.filter("members > 1")), "root").select(
            "fingerprint", "leader"
        )
    )
    return fingerprints.join(canonical_keys, "fingerprint", "left").withColumn(
        "leader", coalesce("leader", "doc_key")
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the row's connected component.

    There is one output row per input row, so empty input returns no rows. Fingerprints are deduplicated before the
    join. Null and blank texts share fingerprint 0. Rows with a null id are grouped like any other, and
    ``component_id`` is null only if every id in the group is null.
    """
    return _assign_canonical_docs(docs, shingle_size, max_distance).select(
        "doc_key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def _deduplicate_by_key(docs: DataFrame, key_col: str) -> DataFrame:
    """Keep one row per id and text, breaking ties by a hash of the remaining columns."""
    rank_col = unique_name("place")
    other_cols_json = to_json(
        struct(*[f"`{name}`" for name in docs.columns if name not in ("text", key_col)])
    )
    key_window = Window.partitionBy(key_col).orderBy(xxhash64(other_cols_json))
    return (
        docs.withColumn(rank_col, row_number().over(key_window))
        .filter(col(rank_col) == 1)
        .drop(rank_col)
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, preserving all columns.

    The row with the smallest id is kept (nulls last), with ties broken by hash. Text is shuffled at most once, and
    only if a canonical row's key is duplicated or the set of keys to drop is too large to broadcast.
    """
    key_col = unique_name("key")
    members = _assign_canonical_docs(docs, shingle_size, max_distance)
    keys_to_drop = materialize(
        members.filter("doc_key != leader")
        .select(col("doc_key").alias(key_col))
        .distinct()
    )
    duplicate_canonical_keys = (
        members.filter("doc_key = leader")
        .groupBy("doc_key")
        .count()
        .filter("count > 1")
    )
    keyed_docs = docs.withColumn(key_col, document_key())
    keyed_docs = (
        keyed_docs
        if duplicate_canonical_keys.isEmpty()
        else _deduplicate_by_key(keyed_docs, key_col)
    )
    return keyed_docs.join(broadcast_if_small(keys_to_drop), key_col, "left_anti").drop(
        key_col
    )
