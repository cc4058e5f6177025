import random
import re
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql.functions import count

from tests.llm.support import (
    sort_rows,
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
)
from trialmill.llm.substring_dedup import group_by_prefix, remove_repeats


def reference_result(rows, window):
    tokenized_docs = [
        tuple(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for _, text in rows
    ]
    ngram_counts = Counter(
        words[i : i + window]
        for words in tokenized_docs
        for i in range(len(words) - window + 1)
    )
    for (doc_id, _), words in zip(rows, tokenized_docs):
        duplicate_mask = [False] * len(words)
        for i in range(len(words) - window + 1):
            if ngram_counts[words[i : i + window]] > 1:
                duplicate_mask[i : i + window] = [True] * window
        spans = [
            list(span)
            for removed, span in groupby(range(len(words)), duplicate_mask.__getitem__)
            if removed
        ]
        deduplicated_text = " ".join(
            word for word, removed in zip(words, duplicate_mask) if not removed
        )
        yield doc_id, len(words), sum(duplicate_mask), [
            (span[0], span[-1] + 1) for span in spans
        ], deduplicated_text


def assert_matches_reference(spark, rows, window, **kwargs):
    result = remove_repeats(make_documents_df(spark, rows), window, **kwargs).collect()
    assert sort_rows(
        (*row[:3], [*map(tuple, row.repeats)], row.text) for row in result
    ) == sort_rows(reference_result(rows, window))


def test_edge_cases_and_passages_near_window_length_match_reference(spark):
    rows = make_edge_case_rows() + [
        (1, "a " * 35),
        (2, "b " * 36),
        (3, f"{make_random_text(3, 40)} x {make_random_text(3, 40)}"),
        (4, "c d " * 400),
    ]
    for length in (34, 35, 36, 200):
        passage = make_random_text(f"shared {length}", length)
        rows += [
            (length, f"{make_random_text(length, 20)} {passage}"),
            (-length, passage.replace(" ", "\n\t") + " end"),
        ]
    rows += [(5, make_random_text(5, 50)), (6, make_random_text(5, 50).upper())]
    assert_matches_reference(spark, rows, 35)


@pytest.mark.parametrize("window, group_suffixes", [(1, 1000), (9, 6), (14, 1000)])
def test_two_word_vocabulary_matches_brute_force(spark, window, group_suffixes):
    rng = random.Random(window)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randint(0, 40))))
        for doc_id in range(window**2)
    ]
    assert_matches_reference(spark, rows, window, group_suffixes=group_suffixes)


def test_dedup_stays_exact_when_skewed_boilerplate_is_salted(spark):
    boilerplate = make_random_text("line", 30)
    rows = [
        (
            n,
            f"{make_random_text(n, 15)} {make_random_text(-n // 2, n % 9)} {boilerplate} {make_random_text(n // 3 + 1000, 6)}",
        )
        for n in range(300)
    ]
    assert_matches_reference(
        spark,
        rows + [(1000 + i, make_random_text("copy", 80)) for i in range(150)],
        35,
        group_suffixes=20,
    )


def test_frequent_prefixes_are_extended(spark):
    suffix_expr = "CASE id % 3 WHEN 0 THEN 'a b c d' WHEN 1 THEN concat('a b c ', id) ELSE concat(id % 30, ' ', id) END"
    suffixes_df = spark.range(3000).selectExpr(
        "array(struct(id AS word)) AS places", f"{suffix_expr} AS suffix"
    )
    groups = (
        group_by_prefix(suffixes_df, 4, 100)
        .groupBy("group", "salted")
        .agg(count("*").alias("rows"))
        .collect()
    )
    assert Counter(group.rows for group in groups if not group.salted) == {
        1: 1000,
        100: 10,
    }
    assert max(group.rows for group in groups if group.salted) < 150
