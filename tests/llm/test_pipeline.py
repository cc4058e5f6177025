import os
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from tests.llm.support import (
    sort_rows,
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
)
from trialmill.llm.corpus import materialize, run_materialized_steps

BENCHMARK_ITEM = make_random_text("benchmark item", 25)


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame(
        [(0, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_handles_dirty_documents_and_keeps_clean_ones(spark, folder):
    clean_rows = [(doc_id, make_random_text(doc_id, 300), "xx") for doc_id in range(30)]
    # This password is fake test data.
    text_with_secret = f"{make_random_text(102, 50)} passwd=made-up"
    dirty_rows = [
        (100, make_random_text(3, 300).upper()),
        (101, f"{make_random_text(101, 200)} {BENCHMARK_ITEM}"),
        (102, text_with_secret),
    ]
    docs = make_documents_df(spark, clean_rows + dirty_rows + make_edge_case_rows())
    expected_dtypes = docs.dtypes
    expected_ids = [*range(30), 100, 101, 102, None, 9005, 9006, 9008, 9008, 9009, 9009]
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, ([], [100, 9008], [101], [])
    ):
        docs = materialize(stage(spark, docs, folder))
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert docs.dtypes == expected_dtypes and sort_rows(
            docs.select("doc_id").collect()
        ) == sort_rows(zip(expected_ids))
    assert docs.filter("doc_id = 102").first().text.endswith("passwd=[REDACTED]")
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert sort_rows(
        packed.filter("piece = 0").select("doc_id").collect()
    ) == sort_rows(zip(expected_ids))


def test_pipeline_handles_empty_corpus(spark, folder):
    make_documents_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []


def test_steps_delete_intermediate_tables_but_keep_input_and_result(spark):
    files, snapshots = [], []

    def check_files_exist():
        return [os.path.exists(urlparse(file).path) for file in files]

    def step(df):
        intermediate = materialize(df.selectExpr("id + 1 AS id"))
        files.extend([df.inputFiles()[0], intermediate.inputFiles()[0]])
        snapshots.append(check_files_exist())
        return intermediate

    result = run_materialized_steps(materialize(spark.range(10)), [step] * 3)
    assert snapshots[-1] == [True, False, False, False, True, True]
    assert check_files_exist() == [True, False, False, False, False, False]
    assert sort_rows(result.collect()) == sort_rows(zip(range(3, 13)))
