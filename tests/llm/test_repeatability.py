"""Determinism tests: tasks retried after executor loss may see rows in a new order but must give the same results."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import settings
from trialmill.llm import __main__ as command_line

NUM_FILES = 7
ALTERNATE_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "13",
}


@pytest.fixture(scope="module")
def reordered_data(small_data, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("reordered")
    for name in ("documents", "embeddings", "benchmark", "labels"):
        table = pq.read_table(f"{small_data}/{name}.parquet")
        (data_dir / f"{name}.parquet").mkdir()
        for part, indices in enumerate(
            np.array_split(np.random.default_rng(0).permutation(len(table)), NUM_FILES)
        ):
            pq.write_table(
                table.take(indices), data_dir / f"{name}.parquet" / f"{part}.parquet"
            )
    return str(data_dir)


@pytest.mark.parametrize("query", command_line.QUERIES)
def test_results_are_independent_of_row_order_partitioning_and_batch_size(
    spark, small_data, reordered_data, query
):
    expected = sorted(map(tuple, query(spark, small_data).collect()))
    with settings(spark, ALTERNATE_PARTITION_CONF):
        actual = sorted(map(tuple, query(spark, reordered_data).collect()))
    assert expected and actual == [pytest.approx(row, abs=1e-9) for row in expected]
