"""K-nearest-neighbour search and classification as a spatial join, avoiding a cross join.

1. Among training rows with identical features, keep the ``k`` with the lowest keys; no others can be neighbours.
2. Partition the numeric feature space into cells with similar row counts, estimated from a sample. Each cell is
   one block, or is salted across several if it is too large for one task.
3. Search each distinct query in a block of its own cell. The ``k``-th distance there is an upper bound.
4. Replicate the query to every other block within that bound, and merge the results.

A block with many queries is searched in several slices, so both inputs to a task stay bounded under skew.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    get,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from trialmill.functions.values import collection_literal, deterministic_random
from trialmill.ml import regions
from trialmill.ml.preparation import Preparation
from trialmill.ml.regions import Points, Region, to_matrix
from trialmill.ml.training_set import TrainingSet
from trialmill.operators.keyed import first_per_key, lookup
from trialmill.rules import SEED
from trialmill.runtime import materialize

# Pickle the module by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(regions)

NEIGHBOURS = 5

# A query only searches cells within this fraction of its squared distance bound; below 1 the search is approximate.
FULL_EFFORT = 1.0
APPROXIMATE_EFFORT = 0.25

MAX_BLOCK_ROWS = 250_000
MAX_CELLS = 32_768
SAMPLE_PER_CELL = 32

_FALLBACK_SEED = SEED + 2**20
_POINT_COLUMNS = ["numbers", "codes"]
_NEIGHBOURS_TYPE = "array<struct<distance: double, case_key: bigint, label: double>>"


def with_points(df: DataFrame, preparation: Preparation) -> DataFrame:
    """Add ``numbers`` (imputed numeric features) and ``codes`` (integer-encoded categorical features)."""

    def encode_category(name: str) -> Column:
        index = array_position(
            collection_literal(preparation.vocabularies[name], "array<string>"),
            preparation.filled(name),
        )
        return when(index > 0, index).otherwise(regions.UNSEEN)

    numeric_cols = [preparation.filled(name) for name in preparation.medians]
    code_cols = [encode_category(name) for name in preparation.vocabularies]
    code_cols += [xxhash64(preparation.filled(name)) for name in preparation.hash_slots]
    return df.withColumns(
        {
            "numbers": array(*numeric_cols).cast("array<double>"),
            "codes": array(*code_cols).cast("array<bigint>"),
        }
    )


@dataclass(frozen=True)
class _Layout:
    """Spatial partitioning for the search. Cell ``c`` contains blocks ``starts[c]`` to ``starts[c + 1] - 1``."""

    space: Region
    starts: np.ndarray
    block_rows: int

    @classmethod
    def plan(cls, train_df: DataFrame, k: int, max_block_rows: int) -> "_Layout":
        row_count = max(train_df.count(), 1)
        # Small inputs use small cells for parallelism; large inputs use larger cells to limit cross-cell searches.
        rows_per_cell = max(
            min(math.sqrt(500 * row_count), max_block_rows / 2), row_count / MAX_CELLS
        )
        fraction = min(SAMPLE_PER_CELL / rows_per_cell, 1)
        # The train/test split also uses SEED and leaves no training rows with low random values, hence the fallback.
        for seed in (SEED, _FALLBACK_SEED):
            sample_df = train_df.filter(
                deterministic_random(["case_key"], seed) <= fraction
            ).limit(2 * SAMPLE_PER_CELL * MAX_CELLS)
            sample = to_matrix(sample_df.select("numbers").toArrow()["numbers"])
            if len(sample) >= row_count * fraction / 2:
                break
        tree = Region.carve(sample, math.ceil(rows_per_cell * fraction), k)
        estimated_rows = (
            np.bincount(tree.cells_of(sample), minlength=tree.end) / fraction
        )
        block_counts = np.maximum(np.ceil(estimated_rows / max_block_rows), 1)
        return cls(
            tree,
            np.cumsum([0, *block_counts], dtype=np.int32),
            math.ceil(min(rows_per_cell, max_block_rows)),
        )

    def with_home_block(self, points_df: DataFrame) -> DataFrame:
        tree, block_offsets = self.space, self.starts

        @arrow_udf("int")
        def assign_home_block(coordinates: pa.Array, salts: pa.Array) -> pa.Array:
            cells = tree.cells_of(to_matrix(coordinates))
            return pa.array(
                block_offsets[cells] + salts.to_numpy() % np.diff(block_offsets)[cells]
            )

        return points_df.withColumn(
            "block", assign_home_block("numbers", F.hash(*_POINT_COLUMNS))
        )

    def to_other_blocks(self, queries_df: DataFrame, effort: float) -> DataFrame:
        tree, block_offsets = self.space, self.starts

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                home_blocks = batch["block"].to_numpy()
                for cell, indices in tree.cells_near(
                    to_matrix(batch["numbers"]), batch["reach"].to_numpy(), effort
                ):
                    for block in range(block_offsets[cell], block_offsets[cell + 1]):
                        queries = batch.take(indices[home_blocks[indices] != block])
                        yield queries.set_column(
                            0, "block", pa.array(np.full(len(queries), block, np.int32))
                        )

        queries_df = queries_df.select("block", *_POINT_COLUMNS, "reach")
        return queries_df.mapInArrow(route_queries, queries_df.schema)

    def search(
        self, queries_df: DataFrame, train_df: DataFrame, k: int, effort: float
    ) -> DataFrame:
        """Find each query's ``neighbours`` among its block's training rows, within squared distance ``reach``."""

        def search_slice(query_table: pa.Table, train_table: pa.Table) -> pa.Table:
            train_table = train_table.sort_by("case_key")
            distances, indices = regions.search_block(
                Points.of(query_table),
                query_table["reach"].to_numpy(),
                Points.of(train_table),
                k,
                effort,
            )
            is_match = indices < len(train_table)
            columns = {
                name: train_table[name].to_numpy()[indices[is_match]]
                for name in ("case_key", "label")
            }
            entries = pa.record_batch(
                {"distance": distances[is_match], **columns}
            ).to_struct_array()
            neighbours = pa.ListArray.from_arrays(
                np.cumsum([0, *is_match.sum(axis=1)], dtype=np.int32), entries
            )
            return query_table.select(["block", "numbers", "codes"]).append_column(
                "neighbours", neighbours
            )

        # Safe to broadcast: there is one row per block, and ``starts`` defines only a small number of blocks.
        slices_df = broadcast(
            queries_df.groupBy("block").agg(
                ceil(count("*") / self.block_rows).alias("slices")
            )
        )
        query_side = queries_df.join(slices_df, "block").withColumn(
            "slice", pmod(xxhash64(*_POINT_COLUMNS), "slices")
        )
        train_side = train_df.join(slices_df, "block").withColumn(
            "slice", explode(sequence(lit(0), col("slices") - 1))
        )
        num_partitions = max(
            2 * int(self.starts[-1]),
            queries_df.sparkSession.sparkContext.defaultParallelism,
        )
        query_side, train_side = (
            side.drop("slices")
            .repartition(num_partitions, "block", "slice")
            .groupBy("block", "slice")
            for side in (query_side, train_side)
        )
        schema = f"block int, numbers array<double>, codes array<bigint>, neighbours {_NEIGHBOURS_TYPE}"
        return query_side.cogroup(train_side).applyInArrow(search_slice, schema)


@dataclass(frozen=True)
class KNeighboursClassifier:
    """A k-NN classifier. ``known`` holds the candidate rows: ``numbers``, ``codes``, ``case_key`` and ``label``."""

    known: DataFrame
    classes: int
    k: int = NEIGHBOURS

    @classmethod
    def fit(cls, training_set: TrainingSet, k: int = NEIGHBOURS) -> Self:
        points_df = with_points(training_set.cases, training_set.preparation).select(
            *_POINT_COLUMNS, "case_key", "label"
        )
        return cls(
            materialize(first_per_key(points_df, _POINT_COLUMNS, ["case_key"], k)),
            len(training_set.classes),
            k,
        )

    def with_neighbours(
        self,
        df: DataFrame,
        preparation: Preparation,
        effort: float = FULL_EFFORT,
        max_block_rows: int = MAX_BLOCK_ROWS,
    ) -> DataFrame:
        """Add ``neighbours`` (squared ``distance``, ``case_key`` and ``label``), sorted by distance, then key.

        At ``FULL_EFFORT`` the search is exact. With a lower ``effort`` the neighbours are approximate, but each
        reported distance is accurate and at most ``1 / effort`` times that of the exact neighbour of the same rank.
        """
        layout = _Layout.plan(self.known, self.k, max_block_rows)
        train_df = layout.with_home_block(self.known)
        points_df = with_points(df, preparation)
        queries_df = materialize(
            layout.with_home_block(points_df.select(*_POINT_COLUMNS).distinct())
        )
        home_matches_df = materialize(
            layout.search(
                queries_df.withColumn("reach", lit(math.inf)), train_df, self.k, effort
            )
        )

        distance_bound = coalesce(
            get("neighbours", self.k - 1)["distance"], lit(math.inf)
        )
        routed_queries_df = layout.to_other_blocks(
            home_matches_df.withColumn("reach", distance_bound), effort
        )
        other_matches_df = layout.search(
            routed_queries_df, train_df, self.k, effort
        ).filter(size("neighbours") > 0)
        top_k = F.slice(sort_array(flatten(collect_list("neighbours"))), 1, self.k)
        merged_df = (
            home_matches_df.union(other_matches_df)
            .groupBy(*_POINT_COLUMNS)
            .agg(top_k.alias("neighbours"))
        )
        return lookup(points_df, merged_df, _POINT_COLUMNS).drop(*_POINT_COLUMNS)

    def score(self, df: DataFrame, preparation: Preparation) -> DataFrame:
        labels = col("neighbours.label")
        votes = (
            size(labels) - size(array_remove(labels, float(index)))
            for index in range(self.classes)
        )
        return self.with_neighbours(df, preparation).withColumn(
            "scores", array(*votes).cast("array<int>")
        )

    def save(self, folder: str) -> dict[str, Any]:
        self.known.write.parquet(folder)
        return {"classes": self.classes, "k": self.k}

    @classmethod
    def load(cls, spark: SparkSession, folder: str, state: dict[str, Any]) -> Self:
        return cls(spark.read.parquet(folder), **state)
