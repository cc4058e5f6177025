"""Spark session setup, shared scratch space, and helpers for reusing intermediate results within a job."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from trialmill.sources import filesystem

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 16
SUFFICIENT_TASKS_PER_CORE = 16

_temporary_folders: ContextVar[list[str]] = ContextVar("temporary_folders")


def build_session(app_name: str = "trialmill") -> SparkSession:
    """Get or create a session with a persistent catalog. Master and resources are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .enableHiveSupport()
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def unique_name(prefix: str) -> str:
    """Generate a folder, load or database name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        root = tempfile.mkdtemp(prefix="trialmill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Allocate a new folder in the shared scratch space and return its path."""
    folder = filesystem.allocate_owned_folder(spark, checkpoint_root(spark), purpose)
    _temporary_folders.get([]).append(folder)
    return folder


@contextmanager
def freeing_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders created in the block. DataFrames materialized in it must not outlive it."""
    token = _temporary_folders.set(created_folders := [])
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for folder in created_folders:
            filesystem.remove_if_owned(spark, folder)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared scratch space as Parquet and read it back.

    The result survives executor loss, supports column pruning, and has size statistics that Spark uses
    to choose a join strategy.
    """
    folder = scratch_folder(df.sparkSession, "rows")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint to the shared scratch space to truncate lineage, preserving partitioning and row order."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def _estimate_scan_tasks(df: DataFrame) -> int:
    """Estimate an upper bound on the number of scan tasks from the count and size of the input files."""
    spark = df.sparkSession
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sql_conf = spark._jsparkSession.sessionState().conf()
    leaf_nodes = [leaves.apply(index) for index in range(leaves.size())]
    sizes = [
        node.relation().sizeInBytes()
        for node in leaf_nodes
        if node.nodeName() == "LogicalRelation"
    ]
    num_splits = (
        sum(size for size in sizes if size < sql_conf.defaultSizeInBytes())
        // sql_conf.filesMaxPartitionBytes()
    )
    return max(len(df.inputFiles()), 1) + max(
        num_splits, spark.sparkContext.defaultParallelism - 1
    )


def rebalance_partitions(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition to reduce skew before a step that costs far more than a shuffle, without lowering parallelism.

    The shuffle is skipped if the scan already has many tasks per core, since no single task can then stall the stage.
    """
    num_tasks = _estimate_scan_tasks(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if num_tasks >= SUFFICIENT_TASKS_PER_CORE * num_cores
        else df.repartition(num_tasks, *keys)
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across the actions in a block, and unpersist it on exit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(
    spark: SparkSession,
    jobs: Iterable[Callable[[], T]],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[T]:
    """Run independent Spark jobs concurrently, up to ``max_workers`` at a time, and return their results in order."""
    with ThreadPoolExecutor(min(max_workers, MAX_CONCURRENT_JOBS)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]
