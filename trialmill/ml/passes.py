"""Training rows cached as array blocks on the executors, for iterative algorithms that make many full passes."""

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    unwrap_udt,
    xxhash64,
)

from trialmill.ml import arrays
from trialmill.ml.training_set import PARTITION_BYTES, TrainingSet
from trialmill.rules import SEED

# Pickle the module by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(arrays)

BLOCK_ROWS = 30_000
# Above this many partitions, use treeReduce to combine partial sums on the executors first.
MAX_DIRECT_SUMS = 32


def persist_blocks(blocks: RDD) -> RDD:
    """Persist blocks in executor memory, spilling to disk, until they are unpersisted."""
    return blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)


def build_blocks(
    training_set: TrainingSet, to_block: Callable[[pa.RecordBatch], Any], row_bytes: int
) -> RDD:
    """Convert all training rows into a persisted RDD of blocks.

    ``to_block`` receives batches with ``label``, unwrapped ``features`` and ``lot``, a pseudorandom hash per row.
    Passes are short, so use one partition per core, or several if one would exceed ``PARTITION_BYTES``.
    """

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = filter(len, batches)
        for first_batch in batches:
            buffer = [first_batch]
            while sum(map(len, buffer)) < BLOCK_ROWS and (batch := next(batches, None)):
                buffer.append(batch)
            (combined_batch,) = (
                pa.Table.from_batches(buffer).combine_chunks().to_batches()
            )
            yield pa.record_batch({"block": [pickle.dumps(to_block(combined_batch))]})

    df = training_set.vectors.select(
        col("label").cast("short"),
        unwrap_udt("features").alias("features"),
        xxhash64(lit(SEED), monotonically_increasing_id()).alias("lot"),
    )
    num_cores = training_set.spark.sparkContext.defaultParallelism
    num_partitions = num_cores * math.ceil(
        training_set.size * row_bytes / PARTITION_BYTES / num_cores
    )
    return persist_blocks(
        df.coalesce(num_partitions)
        .mapInArrow(serialize_blocks, "block binary")
        .rdd.map(lambda row: pickle.loads(row.block))
    )


def sum_arrays(partial_sums: RDD) -> Sequence[np.ndarray]:
    """Sum an RDD of array lists element-wise in a single job."""

    def add_elementwise(
        left: Sequence[np.ndarray], right: Sequence[np.ndarray]
    ) -> list[np.ndarray]:
        return [x + y for x, y in zip(left, right, strict=True)]

    return (
        partial_sums.reduce(add_elementwise)
        if partial_sums.getNumPartitions() <= MAX_DIRECT_SUMS
        else partial_sums.treeReduce(add_elementwise, 3)
    )


def total(
    blocks: RDD, compute_stats: Callable[[Any], Sequence[np.ndarray]]
) -> Sequence[np.ndarray]:
    """Apply ``compute_stats`` to each block and sum the resulting arrays across blocks in a single job."""
    return sum_arrays(blocks.map(compute_stats))
