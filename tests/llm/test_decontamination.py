import random

import regex

from tests.llm.support import (
    sort_rows,
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
)
from trialmill.llm.decontamination import drop_contaminated, find_contamination

ITEMS_SCHEMA = "item_id long, text string"


def get_shingles(text):
    words = regex.findall(r"[\p{L}\p{N}\p{M}]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def reference_matches(text, items):
    doc_shingles = get_shingles(text)
    containments = [
        (item_id, len(shingles & doc_shingles) / len(shingles))
        for item_id, item in set(items)
        if (shingles := get_shingles(item))
    ]
    return sorted(match for match in containments if match[1] >= 0.8)


def test_finds_exactly_the_pairs_meeting_containment_threshold(spark):
    rng = random.Random(0)
    template = make_random_text("template", 12)
    items = [
        (i, make_random_text(f"item {i}", num_words))
        for i, num_words in enumerate([3, 5, 6, 9, 14, 24, 59, 300])
    ]
    items += [
        (100 + i, f"{template} {make_random_text(f'ask {i}', i % 8)}")
        for i in range(40)
    ]
    rows = make_edge_case_rows() + [
        (1, items[0][1]),
        (2, f"{make_random_text(2, 30_000)} {items[4][1].upper().replace(' ', ', ')}!"),
    ]
    for doc_id in range(10, 400):
        words = rng.choice(items[:16])[1].split()
        excerpt = " ".join(words[: round(len(words) * rng.uniform(0.7, 1.05))])
        rows.append(
            (
                doc_id,
                f"{make_random_text(doc_id, rng.randint(0, 30))} {excerpt} {excerpt * (doc_id % 2)}",
            )
        )
    items += [(200, None), (201, "?!"), items[3]]
    actual = find_contamination(
        make_documents_df(spark, rows), spark.createDataFrame(items, ITEMS_SCHEMA)
    ).collect()
    expected = [
        (doc_id, bool(matches := reference_matches(text, items)), matches)
        for doc_id, text in rows
    ]
    assert sort_rows(
        (doc_id, flag, [*map(tuple, matches)]) for doc_id, flag, matches in actual
    ) == sort_rows(expected)
    assert 100 < sum(flag for _, flag, _ in expected) < 350


def test_only_contaminated_rows_are_dropped(spark):
    item = make_random_text("item", 20)
    docs = make_documents_df(
        spark,
        make_edge_case_rows() + [(None, item), (9009, item), (1, item), (1, item)],
    )
    decontaminated = drop_contaminated(
        docs, spark.createDataFrame([(None, item)], ITEMS_SCHEMA)
    )
    assert sort_rows(decontaminated.collect()) == sort_rows(
        make_documents_df(spark, make_edge_case_rows()).collect()
    )
    assert (
        drop_contaminated(docs, spark.createDataFrame([], ITEMS_SCHEMA)).count()
        == docs.count()
    )
