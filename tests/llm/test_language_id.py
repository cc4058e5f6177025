import zlib

import numpy as np
import pyarrow as pa

from tests.llm.support import (
    sort_rows,
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    read_table_rows,
)
from trialmill.llm import queries
from trialmill.llm.language_id import (
    LanguageFilter,
    fit_language_filter,
    identify_languages,
    filter_identified_languages,
)

ALPHABETS = {
    f"l{i}": "".join(map(chr, range(0x4E00 + 3 * i, 0x4E06 + 3 * i))) for i in range(10)
}
ALPHABETS["latin"] = "abcdefghijklmnop"


def test_language_accuracy_on_held_out_documents(spark, medium_data):
    labels = dict(read_table_rows(medium_data, "documents", "doc_id", "lang"))
    result = queries.languages(spark, medium_data).collect()
    assert {row.doc_id: row.held_out for row in result} == {
        n: zlib.crc32(b"%d" % n) % 5 == 0 for n in labels
    }
    assert all(0 <= row.score <= 1 for row in result)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in result if row.held_out])
        >= 0.97
    )


def test_lookup_has_no_false_negatives_and_expected_false_positive_rate():
    hashes = np.random.default_rng(0).integers(2**63, size=60_000).astype(np.uint64)
    hashes_by_lang = {f"l{i}": hashes[: 1000 * (i + 1)] for i in range(10)}
    model = LanguageFilter(hashes_by_lang, slots_per_ngram=2)
    bits = np.unpackbits(model.lookup(hashes), axis=1, bitorder="little")[:, :10]
    assert all(
        bits[: len(lang_hashes), i].all()
        for i, lang_hashes in enumerate(hashes_by_lang.values())
    )
    np.testing.assert_allclose(
        bits[10_000:].mean(axis=0), model.false_positive_rates, atol=0.01
    )
    assert model.false_positive_rates[-1] > 0.2
    assert (
        model.predict(
            pa.array([make_random_text(0, 3000, "".join(ALPHABETS.values()))])
        )["score"][0].as_py()
        < 0.05
    )


def test_identifies_many_languages_and_handles_edge_cases(spark):
    train_rows = [
        (n, make_random_text(n, 200, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(12)
    ]
    model = fit_language_filter(
        make_documents_df(
            spark, train_rows + make_edge_case_rows() + [(1, None, "empty")]
        ),
        docs_per_language=8,
    )
    test_rows = [
        (n, make_random_text("new", 30, alphabet).upper(), "wrong")
        for n, alphabet in enumerate(ALPHABETS.values())
    ]
    docs = make_documents_df(
        spark, test_rows + make_edge_case_rows() + [(99, "никто этому не учил")]
    )
    result = identify_languages(docs, model).collect()
    predicted = {row.doc_id: row.lang_pred for row in result}
    assert [predicted[doc_id] for doc_id in range(len(ALPHABETS))] == list(ALPHABETS)
    undetermined = sort_rows(
        (row.doc_id, row.score) for row in result if row.lang_pred == "und"
    )
    assert undetermined == sort_rows(
        (doc_id, 0.0) for doc_id in (9001, 9002, 9003, 9004, None)
    )
    filtered = filter_identified_languages(docs, model)
    assert filtered.columns == docs.columns
    assert sort_rows(filtered.select("doc_id").collect()) == sort_rows(
        zip([*range(11), 9005, 9006, None, 9008, 9008, 9009, 9009])
    )


def test_language_is_undetermined_without_labels(spark):
    docs = make_documents_df(spark, [(1, "some words"), (2, "")])
    assert identify_languages(docs, fit_language_filter(docs)).collect() == [
        (1, "und", 0.0),
        (2, "und", 0.0),
    ]
    assert filter_identified_languages(docs, fit_language_filter(docs)).select(
        "doc_id"
    ).collect() == [(1,)]
