"""Tests for secret detection and redaction. All credentials and hosts here are fake."""

import hashlib
import random
import re

from tests.llm.support import (
    sort_rows,
    make_documents_df,
    make_edge_case_rows,
    read_table_rows,
)
from trialmill.llm import queries
from trialmill.llm.secret_scan import (
    BASE_KINDS,
    find_credential_parts,
    find_secrets,
    redact_secrets,
)

FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FAKE_OPAQUE_TOKEN = "MadeUp0For1The2Test3Only4xyz"
FAKE_HEX_TOKEN = "0123456789abcdef" * 2
REFERENCE_RULES = (
    (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("AKIA[A-Z0-9]+", 0, 20),
    ("[0-9a-f]+", 0, 24),
)


def reference_base_spans(text):
    matches = [
        (match.start(), rule_index, match.end())
        for rule_index, (pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [
        (BASE_KINDS[rule_index], start, end)
        for start, rule_index, end in sorted(matches)
    ]


def test_query_matches_reference_regexes(spark, medium_data):
    expected = []
    for doc_id, text in read_table_rows(medium_data, "documents", "doc_id", "text"):
        spans = reference_base_spans(text)
        digest = hashlib.sha256(
            ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *[sum(span[0] == kind for span in spans) for kind in BASE_KINDS],
                digest,
            )
        )
    assert sort_rows(
        queries.secrets(spark, medium_data).drop("spans").collect()
    ) == sort_rows(expected)


def test_base_spans_match_reference_on_random_and_edge_case_text(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "toKen",
        "=",
        ": ",
        '"',
        "'",
        " ",
        "\n",
        "😀é",
        "AKIA",
        "abc",
        FAKE_HEX_TOKEN,
        FAKE_ACCESS_KEY,
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=30))) for doc_id in range(400)
    ] + make_edge_case_rows()
    rows += [
        (None, FAKE_HEX_TOKEN),
        (500, FAKE_ACCESS_KEY),
        (500, FAKE_ACCESS_KEY),
        (500, f"x {FAKE_HEX_TOKEN}"),
        (501, "token=token: abcdefg"),
    ]
    rows += [
        (502, f"user=ann {FAKE_ACCESS_KEY} {FAKE_OPAQUE_TOKEN} " * 3000),
        (503, "f" * 200_000),
    ]
    findings = find_secrets(make_documents_df(spark, rows)).collect()
    result = [
        (row.doc_id, [tuple(span) for span in row.spans if span.kind in BASE_KINDS])
        for row in findings
    ]
    assert sort_rows(result) == sort_rows(
        (doc_id, reference_base_spans(text)) for doc_id, text in rows
    )


def test_assignment_span_starts_at_keyword_and_min_length_applies_to_value(spark):
    texts = ['😀 Token = "abcdef"', "password=abcde", f"api_key:{FAKE_HEX_TOKEN}"]
    findings = find_secrets(make_documents_df(spark, list(enumerate(texts)))).collect()
    assert {doc_id: [tuple(span) for span in spans] for doc_id, spans in findings} == {
        0: [("assign", 2, 17)],
        1: [],
        2: [("assign", 0, 40), ("hex", 8, 40)],
    }


def test_weak_matches_require_nearby_complementary_part_in_same_scope(spark):
    cases = {
        f"alone {FAKE_OPAQUE_TOKEN}": [],
        "user=ann at https://example.com:8443/x and 192.0.2.1": [],
        f"{FAKE_OPAQUE_TOKEN} {FAKE_OPAQUE_TOKEN}": [],
        f"{FAKE_ACCESS_KEY} {FAKE_OPAQUE_TOKEN}": [FAKE_ACCESS_KEY, FAKE_OPAQUE_TOKEN],
        f"{FAKE_ACCESS_KEY}{' ' * 200}{FAKE_OPAQUE_TOKEN}": [
            FAKE_ACCESS_KEY,
            FAKE_OPAQUE_TOKEN,
        ],
        f"{FAKE_OPAQUE_TOKEN * 40}{' ' * 200}{FAKE_ACCESS_KEY}": [
            FAKE_OPAQUE_TOKEN * 40,
            FAKE_ACCESS_KEY,
        ],
        f"{FAKE_ACCESS_KEY}{' ' * 201}{FAKE_OPAQUE_TOKEN}": [FAKE_ACCESS_KEY],
        f"{FAKE_ACCESS_KEY}\n\n{FAKE_OPAQUE_TOKEN}": [FAKE_ACCESS_KEY],
        "user=ann\n[other]\npwd=a$b!": [],
        "é host: db.example.com\nuser=ann\npwd=a$b!": ["db.example.com", "ann", "a$b!"],
        "postgres://ann:pw@db.example.com:5432/x": ["ann", "pw", "db.example.com:5432"],
        f"192.0.2.1 {FAKE_HEX_TOKEN}": ["192.0.2.1", FAKE_HEX_TOKEN],
        f"user={FAKE_OPAQUE_TOKEN}": [],
    }
    texts = list(cases)
    findings = find_secrets(make_documents_df(spark, list(enumerate(texts)))).collect()
    assert {
        texts[n]: [texts[n][span.start : span.end] for span in spans]
        for n, spans in findings
    } == cases


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    input_rows = [
        (1, f'😀 token = "{FAKE_HEX_TOKEN}" é {FAKE_ACCESS_KEY}'),
        (1, f"{FAKE_HEX_TOKEN} end"),
        (None, f"secret=x{FAKE_HEX_TOKEN}x{FAKE_HEX_TOKEN}."),
    ]
    expected = [
        (1, '😀 token = "[REDACTED]" é [REDACTED]'),
        (1, "[REDACTED] end"),
        (None, "secret=[REDACTED]"),
    ]
    redacted = redact_secrets(
        make_documents_df(spark, input_rows * 2 + make_edge_case_rows())
    )
    assert sort_rows(redacted.collect()) == sort_rows(
        make_documents_df(spark, expected * 2 + make_edge_case_rows()).collect()
    )
    assert find_secrets(redacted).where("size(spans) > 0").isEmpty()


def test_scan_plan_has_no_python_udfs(spark, small_data, capsys):
    find_credential_parts(queries.read(spark, small_data, "documents")).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
