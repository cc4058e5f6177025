"""Test that a large JSON array is split into documents without any task sorting an entire block."""

import json

from pyspark.sql.functions import count, spark_partition_id

from trialmill.schema import SAFETY
from trialmill.sources import large_files
from trialmill.sources.deliveries import Deliveries


def test_block_fragments_are_distributed_across_partitions(
    spark, tmp_path, monkeypatch
):
    # Synthetic data designed so that commas, quotes and brackets inside strings fall on run boundaries.
    documents = [
        {"n": i, "text": 'é, "],[", ' * (i % 3), "list": [1, {"a": 2}]}
        for i in range(300)
    ]
    (tmp_path / "export.json").write_text(json.dumps(documents))
    max_partition_fractions = []

    def prefix_sum_spy(*args, original=large_files._with_sum_before):
        fragments_df = original(*args)
        sizes = [
            row[1]
            for row in fragments_df.groupBy(spark_partition_id())
            .agg(count(args[-1]))
            .collect()
        ]
        max_partition_fractions.append(max(sizes) / sum(sizes))
        return fragments_df

    monkeypatch.setattr(large_files, "_with_sum_before", prefix_sum_spy)
    monkeypatch.setattr(large_files, "PIECES_PER_RUN", 7)
    monkeypatch.setattr(large_files, "PIECES_PER_TASK", 200)
    documents_df = Deliveries.from_folder(
        spark, str(tmp_path), SAFETY, max_whole_bytes=3
    ).json_documents()
    actual = [
        (row.doc_no, json.loads(row.document))
        for row in documents_df.orderBy("doc_no").collect()
    ]
    assert actual == list(enumerate(documents, 1))
    assert len(max_partition_fractions) == 3 and max(max_partition_fractions) < 0.2
