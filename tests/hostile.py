"""Generate deliberately corrupted copies of the input tables. All values in this file are synthetic test data."""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from trialmill.queries.tables import SCHEMAS

EDGE_CASE_STRINGS = [
    None,
    None,
    None,
    "",
    " ",
    "n/a",
    "NULL",
    "0",
    "007",
    "-0",
    "5.",
    ".5",
    "+2e1",
    "1e999",
    " 20\t",
    "12d",
    "2023-02-30",
    "2021-1-5",
    "0000-01-01",
    "Mild",
    "mILD",
    "sévère",
    "a,b",
    'say "hi"',
    '"',
    "tab\there",
    "two\nlines",
    "cr\rlf\r\n",
    "back\\slash\\",
    "#hash",
    "\N{NO-BREAK SPACE}x",
    "Ω≈ç",
    "\N{PILL}",
    "x" * 5000,
]
EDGE_CASE_NUMBERS = [None, math.nan, 0.0, -1.0, 1e-7, 0.1 + 0.2]
TRIAL_LINES = [
    None,
    "",
    " \t",
    ",",
    ",,,,,,,,,,,",
    ",,,,,,,,,,,,",
    '"',
    '""',
    '"""',
    'a"b,"c"d"e,"f""g"',
    '"a,b","NA",n/a',
    ' "a,b",c',
    'a,"b',
    "\N{EM SPACE}",
    "S1,P1,D,1,F,2,3,20,4,5,0,2020-1-1",
]
SAFETY_DOCUMENTS = [
    None,
    "",
    " ",
    "{}",
    "[]",
    "null",
    '"{}"',
    '{"StudyID":"S"} x',
    '{"StudyID":"S"}{"StudyID":"T"}',
    '{"StudyID":"S"},{"StudyID":"T"}',
    '{"StudyID":"S"}]',
    "{'StudyID':'S'}",
    ' {"Severity" : "SEVERE"}\t',
    '{"StudyID":12,"PatientID":true,"DrugName":"\\u00e9\\n\\"","EventType":{"a":[1,2.5]},"Severity":null}',
]
HEADERS = [
    "",
    "\N{BYTE ORDER MARK}",
    "EventDate,StudyID,StudyID",
    '"StudyID",Age,"x,y",',
    " StudyID,EventDate,EventDate",
]
REQUESTS = [
    ("application/json", body)
    for body in (
        None,
        "",
        "{}",
        "[]",
        "[{}]",
        "[{}, null]",
        "[{}, 1]",
        "[[{}]]",
        '[{}, ""]',
        "{}, {}",
        "{} {}",
        "[{}]]",
        "null",
        '[{"Age": "12"}, {"Gender": true, "StudyID": 7}, {"Age": null, "BMI": "n/a", "DrugName": "n/a"}]',
    )
] + [
    ("text/csv", body)
    for body in (
        None,
        "",
        "\n \n",
        "Age",
        "Age\n1,2",
        'Age\n"1',
        '"Age\n1',
        '\n\nGender,Age\r"F,",\rNA\n\n,1e1\n',
    )
]

NON_NULLABLE_COLUMNS = {
    "dataset",
    "file_format",
    "file_name",
    "file_text",
    "run_id",
    "model_name",
    "predicted",
}


def _get_edge_case_rows(table_name: str) -> list[dict]:
    trial_lines = "\r".join(line for line in TRIAL_LINES if line is not None)
    documents = [text for text in SAFETY_DOCUMENTS if text is not None]
    return {
        "raw_trials": [{"raw_csv": line} for line in TRIAL_LINES],
        "raw_safety": [{"raw_json": text} for text in SAFETY_DOCUMENTS],
        "score_requests": [
            {"content_type": content_type, "request_body": body}
            for content_type, body in REQUESTS
        ],
        "source_files": [
            *(
                {
                    "dataset": "trials",
                    "file_format": "Csv",
                    "file_text": f"{header}\r\nx,y\n{trial_lines}",
                }
                for header in HEADERS
            ),
            *(
                {"dataset": "safety", "file_format": "json", "file_text": text}
                for text in documents
            ),
            {
                "dataset": "safety",
                "file_format": "JSON",
                "file_text": "\r\n".join(documents),
            },
            {
                "dataset": "safety",
                "file_format": "json",
                "file_text": " [\n\N{EM SPACE}] ",
            },
            {"dataset": "Trials", "file_format": "csv", "file_text": "a\nb"},
        ],
        "eval_predictions": [
            {
                "run_id": "",
                "model_name": "zeta",
                "severity": "Mild",
                "predicted": "Mild",
            },
            {"run_id": "", "model_name": "Alpha", "severity": "", "predicted": ""},
            {
                "run_id": "a/b=c",
                "model_name": "knn",
                "severity": "macro avg",
                "predicted": "accuracy",
            },
            {"run_id": "unlabelled", "model_name": "svm", "severity": None},
        ],
    }.get(table_name, [])


def _corrupt_row(row: dict, schema: pa.Schema, rng: random.Random) -> dict:
    corrupted = dict(row)
    for field in schema:
        if field.name in NON_NULLABLE_COLUMNS or rng.random() > 0.04:
            continue
        if field.name == "severity" and "row_id" not in row:
            corrupted[field.name] = None
        elif pa.types.is_floating(field.type):
            corrupted[field.name] = rng.choice(EDGE_CASE_NUMBERS)
        elif pa.types.is_string(field.type) or pa.types.is_large_string(field.type):
            corrupted[field.name] = rng.choice(EDGE_CASE_STRINGS)
    return corrupted


def write_tables(source_dir: str, target_dir: Path) -> None:
    """Write each table as three Parquet files with edge-case values, a heavily duplicated row and randomized IDs."""
    for table_name in SCHEMAS:
        rng = random.Random(table_name)
        table = pq.read_table(f"{source_dir}/{table_name}.parquet")
        clean = table.to_pylist()
        rows = [
            _corrupt_row(row, table.schema, rng)
            for row in clean + rng.sample(clean, len(clean) // 4)
        ]
        rows += [
            clean[0] | overrides for overrides in _get_edge_case_rows(table_name)
        ] + [clean[3]] * (len(clean) // 3)
        ids = rng.sample(range(-50, 3 * len(rows)), len(rows))
        rows = [row | {table.column_names[0]: row_id} for row, row_id in zip(rows, ids)]
        if table_name == "score_requests":
            rows += rng.sample(rows, 20)
        rng.shuffle(rows)
        table_dir = target_dir / f"{table_name}.parquet"
        table_dir.mkdir()
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(rows[part::3], table.schema),
                table_dir / f"part-{part}.parquet",
            )
