"""Preprocessed training data, shared by all candidate classifiers."""

import math
import threading
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, xxhash64

from trialmill.errors import InputError
from trialmill.functions.values import map_lookup
from trialmill.ml.preparation import Features, Preparation
from trialmill.operators.labels import balanced_weights, class_counts, filter_labelled
from trialmill.rules import LABEL
from trialmill.runtime import checkpoint, run_concurrently
from trialmill.schema import get_arrival_columns

# A label with more distinct values is treated as free text, which no classifier can be trained on.
MAX_CLASSES = 1_000
PARTITION_BYTES = 128 * 2**20
# Largest per-row working set during training: the SVM's 256 landmark similarities.
ROW_BYTES = 2_048
# Enough queued tasks per core to keep all cores busy while one fit does driver-side work between passes.
BUSY_TASKS_PER_CORE = 4


def choose_partition_count(row_count: int, row_bytes: int = ROW_BYTES) -> int:
    """Return the partition count for iterative training: one per 128 MiB cached, and a few even for small data.

    The count is independent of cluster size, so seeded fits are reproducible across clusters.
    """
    return math.ceil(
        max(math.sqrt(row_count / 4_000), row_count * row_bytes / PARTITION_BYTES, 1)
    )


def nominal_label(index: Column, num_classes: int) -> Column:
    """Build a ``label`` column with the class count in its metadata, saving Spark ML a pass over the data."""
    return index.cast("double").alias(
        "label", metadata={"ml_attr": {"type": "nominal", "num_vals": num_classes}}
    )


def _case_key(df: DataFrame) -> Column:
    id_cols = get_arrival_columns(df)
    if not id_cols:
        return monotonically_increasing_id()
    return col(id_cols[0]).cast("bigint") if len(id_cols) == 1 else xxhash64(*id_cols)


@dataclass(frozen=True)
class TrainingSet:
    """Labelled ``cases`` with a unique ``case_key`` and a ``label`` column holding the class index.

    ``partitions`` sets the training parallelism and is derived from the data size by default.
    """

    preparation: Preparation
    counts: dict[str, int]
    cases: DataFrame
    partitions: int
    _lock: threading.Lock = field(default_factory=threading.Lock, repr=False)

    @classmethod
    def prepare(
        cls,
        df: DataFrame,
        features: Features | None = None,
        partitions: int | None = None,
    ) -> "TrainingSet":
        train_df = filter_labelled(df)
        features = features or Features.declared(train_df)
        counts, preparation = run_concurrently(
            train_df.sparkSession,
            [
                lambda: class_counts(train_df, MAX_CLASSES),
                lambda: Preparation.fit(train_df, features),
            ],
        )
        label = map_lookup(
            col(LABEL), {name: index for index, name in enumerate(counts)}, "double"
        )
        # Tree training uses four bytes per feature per row.
        partitions = partitions or choose_partition_count(
            sum(counts.values()), max(ROW_BYTES, 4 * len(preparation.terms))
        )
        return cls(
            preparation,
            counts,
            train_df.withColumns({"case_key": _case_key(train_df), "label": label}),
            partitions,
        )

    @property
    def vectors(self) -> DataFrame:
        """The Spark ML input DataFrame: ``case_key``, ``label``, ``features`` and the class-balanced ``weight``.

        Rows are partitioned and sorted by key, then checkpointed once, so training produces the same model
        regardless of input layout or executor loss.
        """
        with self._lock:
            return self._vectors

    @cached_property
    def _vectors(self) -> DataFrame:
        if len(self.counts) < 2:
            raise InputError(
                f"Training needs at least two classes, but found {self.classes}."
            )
        partitioned_df = self.cases.repartition(
            self.partitions, "case_key"
        ).sortWithinPartitions("case_key")
        weight = map_lookup(col(LABEL), balanced_weights(self.counts), "double").alias(
            "weight"
        )
        label = nominal_label(col("label"), len(self.counts))
        return checkpoint(
            self.preparation.transform(partitioned_df).select(
                "case_key", label, "features", weight
            )
        )

    @property
    def spark(self) -> SparkSession:
        return self.cases.sparkSession

    @property
    def fits_at_once(self) -> int:
        """The number of concurrent fits needed to saturate the cluster: several on small data, one on large data.

        Each tree fit caches a binned copy of all rows, so higher concurrency would only increase memory usage.
        """
        return max(
            BUSY_TASKS_PER_CORE
            * self.spark.sparkContext.defaultParallelism
            // self.partitions,
            1,
        )

    @property
    def size(self) -> int:
        return sum(self.counts.values())

    @property
    def classes(self) -> list[str]:
        return list(self.counts)
