"""Test column expressions against hand-computed values and Python's built-in parsers."""

import csv
import json
import random
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql.functions import col, size

from tests.support import make_df, make_raw_df
from trialmill import rules
from trialmill.functions import csv_text, risk, text, values
from trialmill.schema import SAFETY
from trialmill.sources.decoding import decode_safety_documents, filter_valid_records


def apply(spark, function, inputs, data_type="string"):
    df = make_df(spark, f"value {data_type}", [(value,) for value in inputs])
    return [row[0] for row in df.select(function(col("value"))).collect()]


def make_random_texts(tokens, count=3000, max_tokens=9):
    rng = random.Random(1)
    return [
        "".join(rng.choices(tokens, k=rng.randint(1, max_tokens))) for _ in range(count)
    ]


def test_to_number_accepts_only_finite_ascii_decimals(spark):
    valid = {
        "12": 12,
        " 12 ": 12,
        "\t7\n": 7,
        "+5": 5,
        ".5": 0.5,
        "5.": 5,
        "1e3": 1000,
        "-2.5E-1": -0.25,
    }
    invalid = [
        "",
        ".",
        "12d",
        "7f",
        "1,000",
        "1_000",
        "0x1A",
        "NaN",
        "inf",
        "True",
        "1e",
        "1e999",
        "٤٥",
        None,
    ]
    assert apply(spark, values.to_number, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_to_day_accepts_only_valid_year_month_day_dates(spark):
    valid = {
        "2023-01-05": date(2023, 1, 5),
        "2023-1-5": date(2023, 1, 5),
        "2024-02-29": date(2024, 2, 29),
    }
    invalid = [
        "2023-02-29",
        "2023",
        "20230105",
        "01/05/2023",
        "2023-01-05 10:30:00",
        "2023-01-05\n",
        "",
        None,
    ]
    assert apply(spark, values.to_day, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_null_if_marker_requires_exact_match(spark):
    non_markers = [" NA", "na", "none", "0"]
    expected = [*[None] * len(rules.MISSING_MARKERS), *non_markers]
    assert (
        apply(spark, values.null_if_marker, [*rules.MISSING_MARKERS, *non_markers])
        == expected
    )


@pytest.mark.parametrize(
    ("bands", "expected"),
    [
        (
            rules.AGE_GROUPS,
            {
                -1: None,
                0: None,
                45: "Young",
                45.1: "Middle",
                75: "Senior",
                100: "Elderly",
                101: None,
            },
        ),
        (
            rules.BMI_CATEGORIES,
            {
                18.5: "Underweight",
                25: "Normal",
                30: "Overweight",
                30.1: "Obese",
                None: None,
            },
        ),
    ],
)
def test_bucketize_includes_only_upper_bound(spark, bands, expected):
    assert apply(
        spark, lambda value: risk.bucketize(value, bands), expected, "double"
    ) == list(expected.values())


def test_risk_flags_use_exclusive_thresholds_and_exact_event_match(spark):
    rows = [(220.0, 130.0, "seizure"), (220.1, 131.0, "Seizure"), (None, None, None)]
    features = risk.build_risk_features()
    flags_df = make_df(
        spark, "biomarker_level double, dosage_mg double, event_type string", rows
    ).select(
        *(
            features[name]
            for name in ("high_biomarker", "high_dosage", "critical_event")
        )
    )
    assert [tuple(row) for row in flags_df.collect()] == [
        (0, 0, 0),
        (1, 1, 1),
        (0, 0, 0),
    ]


def test_title_case_matches_python(spark):
    texts = make_random_texts([*"aB é_3'-ÉǆßΩ観\t", "mild", "SEVERE"])
    assert apply(spark, risk.titled_severity, [*texts, None]) == [
        *map(str.title, texts),
        None,
    ]


def test_strip_matches_python(spark):
    texts = make_random_texts([*text.WHITE_SPACE, *"aé観\N{ZERO WIDTH SPACE}" * 3])
    assert apply(spark, text.strip, texts) == [value.strip() for value in texts]


def test_csv_splitting_and_open_quote_detection_match_python(spark):
    lines = make_random_texts('"""",,a é\\')
    # An unclosed quote makes the reader treat the next line as part of the same record.
    has_open_quote = [len(list(csv.reader([line, "next"]))) == 1 for line in lines]
    assert apply(spark, csv_text.has_open_quote, lines) == has_open_quote
    assert apply(spark, csv_text.split_record, lines) == [
        next(csv.reader([line])) for line in lines
    ]


def test_long_strings_do_not_overflow_regex_stack(spark):
    line = '"' + 'a""' * 200_000 + '",' + "b," * 200_000
    assert apply(spark, lambda value: size(csv_text.split_record(value)), [line]) == [
        200_002
    ]
    assert apply(spark, csv_text.has_open_quote, [line]) == [False]
    document = json.dumps(
        {"Notes": ['"\\' * 100_000, *[1.5] * 100_000], "Severity": "Mild"}
    )
    assert (
        filter_valid_records(
            decode_safety_documents(make_raw_df(spark, SAFETY, [document]))
        )
        .first()
        .severity
        == "Mild"
    )


def test_json_decoding_preserves_literal_text(spark):
    literals = [
        "1.50",
        "1e3",
        "-0",
        "0.00001",
        "12345678901234567890.10",
        "1E+999",
        "true",
        '[1.10,"2.0",{"a":-0.0}]',
    ]
    documents = [
        f'{{"StudyID": "first", "x": "1.0,", "StudyID" : {value} }}'
        for value in literals
    ]
    decoded_df = filter_valid_records(
        decode_safety_documents(make_raw_df(spark, SAFETY, documents))
    )
    assert [row.study_id for row in decoded_df.orderBy("id").collect()] == literals


def parse_study_id_strict(document):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(
            document, parse_float=str, parse_int=str, parse_constant=reject_constant
        )
    except ValueError:
        return "rejected"
    return parsed.get("StudyID") if isinstance(parsed, dict) else "rejected"


def test_json_validation_matches_python(spark):
    # Generate synthetic documents by mutating a valid one at a single position.
    valid_document = '{"StudyID": 10.50, "x": [1, {"y": "\\"2"}], "z": null}'
    insertions = [
        *"\"'{}[],:\\ \t\f0-+.e/",
        "",
        "NaN",
        "-Infinity",
        "/**/",
        '],"checksum":1}',
    ]
    documents = [
        valid_document[:position] + insertion + valid_document[position + num_removed :]
        for position in range(len(valid_document) + 1)
        for insertion in insertions
        for num_removed in (0, 1)
    ]
    decoded = (
        decode_safety_documents(make_raw_df(spark, SAFETY, documents))
        .orderBy("id")
        .collect()
    )
    actual = dict(
        zip(
            documents,
            ("rejected" if row.problem else row.study_id for row in decoded),
            strict=True,
        )
    )
    assert actual == {
        document: parse_study_id_strict(document) for document in documents
    }


def test_current_timestamp_literal_uses_given_time_zone(spark):
    timestamp = (
        spark.range(1)
        .select(values.current_timestamp_literal("Asia/Kolkata"))
        .first()[0]
    )
    assert abs(
        datetime.now(ZoneInfo("Asia/Kolkata")).replace(tzinfo=None) - timestamp
    ) < timedelta(minutes=1)
