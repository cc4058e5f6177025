import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import sort_rows
from trialmill.llm import __main__ as command_line
from trialmill.llm import queries, queries_sql

REFERENCE_SQL = {
    queries.substring_dedup: queries_sql.WORDS_OUTSIDE_REPEATS,
    queries.benchmark_contamination: queries_sql.CONTAINED_BENCHMARK_ITEMS,
}
EXPECTED_SCHEMAS = {
    queries.nearest_neighbours: "query_id:bigint,rank:int,vec_id:bigint,score:double",
    queries.languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.packed_sequences: (
        "doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint,offset:bigint"
    ),
    queries.substring_dedup: "doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string",
    queries.secrets: "doc_id:bigint,n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string",
    queries.benchmark_contamination: "doc_id:bigint,contaminated:boolean,n_items:bigint,containment:double",
    queries.toxicity_scores: (
        "doc_id:bigint,toxic:boolean,p_insult:double,p_dehumanising:double,p_other:double,p_toxic:double"
    ),
    queries.simhash_groups: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.quality_scores: "doc_id:bigint,keep:boolean,score:double,content_score:double,page_score:double",
    queries.token_counts: "doc_id:bigint,n_tokens:bigint",
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, medium_data, query):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{medium_data}/{name}.parquet").create_view(name)
    assert sort_rows(query(spark, medium_data).collect()) == sort_rows(
        connection.sql(REFERENCE_SQL[query]).fetchall()
    )


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_empty_input_returns_no_rows_with_expected_schema(
    spark, small_data, tmp_path, query
):
    for name in ("documents", "embeddings", "benchmark", "labels"):
        pq.write_table(
            pq.read_schema(f"{small_data}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    result = query(spark, str(tmp_path))
    assert result.schema.simpleString() == f"struct<{EXPECTED_SCHEMAS[query]}>"
    assert result.collect() == []


def test_null_input_returns_one_row_per_document(spark, small_data, tmp_path):
    for name in ("documents", "embeddings", "benchmark", "labels"):
        schema = pq.read_schema(f"{small_data}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist([{}, {schema.names[0]: 20}], schema),
            tmp_path / f"{name}.parquet",
        )
    for query in command_line.QUERIES:
        output_dir = tmp_path / query.__name__
        command_line.main(
            [
                query.__name__.replace("_", "-"),
                "--data",
                str(tmp_path),
                "--output",
                str(output_dir),
            ]
        )
        assert len(pq.read_table(output_dir)) == (
            0 if query is queries.nearest_neighbours else 2
        )
