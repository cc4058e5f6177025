"""Tests for landing and reading delivered files from a table or folder."""

import json
import re

import pytest

from tests.support import (
    NOON,
    assert_same_rows,
    collect_sorted_column,
    make_df,
    make_raw_df,
    settings,
)
from trialmill.errors import MalformedRecordError
from trialmill.plans import landing
from trialmill.queries import files, streams, tables
from trialmill.schema import REQUEST_SCHEMA, SAFETY, TRIALS
from trialmill.sources.decoding import decode_files, decode_raw
from trialmill.sources.deliveries import Deliveries, detect_header_drift
from trialmill.sources.requests import align_request_records, parse_requests

# Adversarial inputs for parsers and for readers that see only one split of a file.
UNBALANCED_JSON = [
    '{"StudyID":"S1"}], "more": [{"StudyID":"S2"}',
    '[{"StudyID":"S1"}]],"more":[[{"StudyID":"S2"}]',
    '[{"Age":1}]],"x":[',
    '{"StudyID":"S1"}],"items":[{"StudyID":"S2"}',
]
ELEMENTS = [
    {"StudyID": 'a,"],[{\\', "x": [1.5, {"y": [[], "é,😀"]}]},
    "\\",
    ',",',
    -1e30,
    None,
    [],
    True,
] * 90
EDGE_CASE_JSON = [
    *(
        json.dumps(value, indent=indent)
        for value in (ELEMENTS, {"all": ELEMENTS})
        for indent in (None, 1)
    ),
    json.dumps(ELEMENTS, ensure_ascii=False)[:-1],
    *(
        f"\N{BYTE ORDER MARK}{text}"
        for text in ('{"StudyID":"a"}\n{"StudyID":"b"}', ' \n{"StudyID":"a"}', "[1,2]")
    ),
    *(
        '[broken\n{"a":1}\n{"a":2}',
        '{"StudyID":"a",\n"Severity":\n"Mild"}',
        '{"a":1},\n{"a":2}',
        "[1,2]\n[3,4]",
    ),
    *(" [ \n] ", "[1,2],", "[1,,2]", "[1,2,]", "[1],[2]", "[1,2]3", "[1,2}"),
    *('"a,b"', "1.50\n", "[[1,2]]", "  \n\n", "[]"),
    *UNBALANCED_JSON,
]


def make_deliveries(spark, texts: dict[int, str]) -> Deliveries:
    return Deliveries(
        make_df(spark, "file_id bigint, file_text string", list(texts.items()))
    )


def documents_of(text: str) -> tuple[str, list]:
    try:
        parsed = json.loads(text)
    except ValueError:
        return "lines", [
            line.strip() for line in re.split("\r\n|\r|\n", text) if line.strip()
        ]
    return ("array", parsed) if isinstance(parsed, list) else ("single", [parsed])


def assert_landed_matches_python_parser(landed_df, texts: dict[int, str]) -> None:
    rows = landed_df.collect()
    actual = {
        (row.file_id, row.doc_no): (
            row.layout,
            row.raw_json if row.layout == "lines" else json.loads(row.raw_json),
        )
        for row in rows
    }
    expected = {
        (file_id, doc_no): (layout, document)
        for file_id, (layout, documents) in zip(
            texts, map(documents_of, texts.values())
        )
        for doc_no, document in enumerate(documents, 1)
    }
    assert len(rows) == len(actual)
    assert actual == expected
    assert not any("\n" in row.raw_json or "\r" in row.raw_json for row in rows)


@pytest.mark.parametrize(
    "query", [files.land_safety_files, streams.stream_land_safety_files]
)
def test_landed_safety_files_match_python_json_parser(spark, any_data, query):
    texts = dict(tables.deliveries(spark, any_data, SAFETY).files.collect())
    assert_landed_matches_python_parser(query(spark, any_data), texts)


def test_landing_preserves_array_elements_of_every_json_type(spark, warehouse):
    texts = {
        1: '[true, "true", null, "null", "", 1.50, "1.50", "a\\n\\"b\\\\", [], {"a": [0.1,\n "é"], "a": 2}, "{}"]',
        2: '\r\n {\r\n  "a": "two  spaces"\r\n }\r\n',
        3: "[1] [2]",
    }
    assert_landed_matches_python_parser(
        landing.land_files(warehouse, SAFETY, make_deliveries(spark, texts)), texts
    )


@pytest.mark.parametrize("file_ids", [(7, 3, 5), (2**63 - 1, -(2**63), 0)])
def test_ids_increase_in_file_and_line_order(spark, warehouse, file_ids):
    for _ in range(2):
        landing.land_files(
            warehouse,
            TRIALS,
            make_deliveries(spark, {i: f"head\n{i}a\n\n {i}b \n" for i in file_ids}),
        )
    raw_df = warehouse.raw(TRIALS).read()
    assert raw_df.columns == ["id", "raw_csv", "created_at"]
    assert [row.raw_csv for row in raw_df.orderBy("id").collect()] == [
        f"{i}{x}" for i in sorted(file_ids) for x in "ab"
    ]
    assert (
        len(set(collect_sorted_column(raw_df, "id"))),
        len(set(collect_sorted_column(raw_df, "created_at"))),
    ) == (6, 1)


def test_landing_without_files_leaves_table_unchanged(warehouse, tmp_path):
    (tmp_path / "full").mkdir()
    (tmp_path / "empty").mkdir()
    (tmp_path / "full" / "a b.CSV").write_text("head\nrow\n")
    for folder in ("full", "empty", "missing"):
        landing.land_files(warehouse, TRIALS, str(tmp_path / folder), "landed")
        assert collect_sorted_column(warehouse.table("landed").read(), "raw_csv") == [
            "row"
        ]


@pytest.mark.parametrize("feed", [TRIALS, SAFETY], ids=lambda feed: feed.name)
def test_split_file_reads_match_whole_file_reads(spark, hostile_data, tmp_path, feed):
    texts = [
        row.file_text
        for row in tables.deliveries(spark, hostile_data, feed).files.collect()
        if row.file_text
    ]
    texts += EDGE_CASE_JSON
    for file_id, text in enumerate(texts, 1):
        (tmp_path / f"{file_id:03} x.{feed.file_format}").write_bytes(text.encode())
    whole_files = make_deliveries(spark, dict(enumerate(texts, 1)))
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        split_files = Deliveries.from_folder(
            spark, str(tmp_path), feed, max_whole_bytes=3
        )
        assert split_files.large is not None
        assert_same_rows(
            landing.extract_raw_rows(split_files, feed),
            landing.extract_raw_rows(whole_files, feed),
        )
    assert_same_rows(decode_files(split_files, feed), decode_files(whole_files, feed))
    assert_same_rows(detect_header_drift(split_files), detect_header_drift(whole_files))


def test_json_with_unbalanced_brackets_is_not_parsed_as_single_value(spark):
    assert (
        collect_sorted_column(
            decode_raw(make_raw_df(spark, SAFETY, UNBALANCED_JSON), SAFETY), "problem"
        )
        == ["not_an_object"] * 4
    )
    assert (
        collect_sorted_column(
            make_deliveries(spark, dict(enumerate(UNBALANCED_JSON))).json_documents(),
            "layout",
        )
        == ["lines"] * 4
    )
    requests = [
        (request_id, "application/json", text, NOON)
        for request_id, text in enumerate(UNBALANCED_JSON)
    ]
    assert (
        collect_sorted_column(
            parse_requests(make_df(spark, REQUEST_SCHEMA, requests)), "status"
        )
        == ["malformed"] * 4
    )


def test_malformed_records_are_quarantined_with_original_record_numbers(
    spark, warehouse
):
    text = '\N{BYTE ORDER MARK}\n\nPatientID,EventDate,PatientID\n007,2020-1-1,x\n\na,b,c,d\n"open\n"NA"\n'
    deliveries = make_deliveries(spark, {9: text})
    valid_df = landing.read_files(warehouse, TRIALS, deliveries).select(
        "record_no", "patient_id", "enrolled_date", "age"
    )
    assert sorted(map(tuple, valid_df.collect())) == [
        (1, "007", "2020-1-1", None),
        (4, None, None, None),
    ]
    quarantine_df = (
        warehouse.quarantine(TRIALS)
        .read()
        .select("row_id", "record_no", "problem", "raw_text")
    )
    assert sorted(map(tuple, quarantine_df.collect())) == [
        (9, 2, "too_wide", "a,b,c,d"),
        (9, 3, "open_quote", '"open'),
    ]
    with pytest.raises(MalformedRecordError):
        landing.read_files(warehouse, TRIALS, deliveries, strict=True)


def test_feature_defaults_to_zero_only_when_missing_from_entire_request(spark):
    requests = [
        (
            1,
            "application/json",
            '[{"Age": 1, "Age": "2", "Gender": 1.50}, {"text": "x"}]',
            NOON,
        ),
        (2, "text/csv", "BMI,Gender\n24,NA\n25", NOON),
    ]
    parsed_df = parse_requests(make_df(spark, REQUEST_SCHEMA, requests * 2))
    aligned_df = align_request_records(parsed_df, ["gender"], ["age", "bmi"]).drop(
        "received_at"
    )
    assert sorted(map(tuple, aligned_df.collect())) == [
        (1, 1, "1.50", 2.0, 0.0),
        (1, 2, None, None, 0.0),
        (2, 1, None, 0.0, 24.0),
        (2, 2, None, 0.0, 25.0),
    ]
