"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = "doc_key score spans words hash fingerprint count length lang_pred toxic quality group row `a.b`".split()


def make_random_text(seed, num_words, alphabet="abcdefghijklmnop"):
    """Generate seeded random words. Repeated passages are extremely unlikely."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def make_documents_df(spark, rows, num_partitions=3):
    """Build a documents DataFrame from (doc_id, text[, lang]) tuples, with extra columns to test name collisions."""
    records = [
        (
            row[0],
            row[1],
            row[2] if row[2:] else None,
            None,
            row[1] and len(row[1]) or None,
        )
        for row in rows
    ]
    extra_columns = [f"'extra' AS {name}" for name in CONFLICTING_COLUMNS]
    return (
        spark.createDataFrame(records, DOCUMENTS_SCHEMA)
        .selectExpr("*", *extra_columns)
        .coalesce(num_partitions)
    )


def make_edge_case_rows():
    """Return rows with null, blank, non-alphabetic and very long text, null IDs, and duplicate rows and IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "12345 !!! ???"),
        (9005, "İstanbul ΣΊΣΥΦΟΣ 漢字かな 😀 é \x00 a b c \x1c\x85"),
        (9006, make_random_text("long", 120_000)),
        (9007, "x" * 30_000),
        (None, make_random_text("no id", 50)),
        (None, None),
        (9008, make_random_text("twice", 60)),
        (9008, make_random_text("twice", 60)),
        (9009, make_random_text("one", 45)),
        (9009, make_random_text("other", 45)),
    ]


def read_table_rows(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def sort_rows(rows):
    """Return the rows as a sorted list of tuples for order-independent comparison."""
    return sorted((tuple(row) for row in rows), key=repr)
