import os
import random
import struct
from functools import partial
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.support import (
    sort_rows,
    make_documents_df,
    make_edge_case_rows,
    read_table_rows,
)
from trialmill.llm import queries
from trialmill.llm.token_counts import PieceCounter, UnigramVocabulary, count_tokens


@pytest.fixture
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.COUNTING_VOCABULARY)


def build_reference_tokenizer(vocabulary):
    max_score = max(vocabulary.scores.values())
    byte_pieces = [
        (f"<0x{byte:02X}>", max_score) for byte in range(256 * vocabulary.byte_fallback)
    ]
    pieces = [("<unk>", max_score), *byte_pieces, *vocabulary.scores.items()]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, vocabulary.byte_fallback))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return tokenizer


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_ties_and_unknown_characters_match_reference_tokenizer(byte_fallback):
    rng = random.Random(0)
    for _ in range(60):
        pieces = sorted(
            {"".join(rng.choices("aab▁é", k=rng.randint(1, 4))) for _ in range(25)}
        )
        scores = {
            piece: -rng.choice([len(piece), len(piece), 1, 0.1 * len(piece)])
            for piece in pieces
        }
        vocabulary = UnigramVocabulary(scores, byte_fallback)
        texts = [
            "".join(rng.choices("aaaabb é😀▁\n", k=rng.randint(0, 30)))
            for _ in range(60)
        ]
        expected = [
            len(encoding)
            for encoding in build_reference_tokenizer(vocabulary).encode_batch(texts)
        ]
        assert PieceCounter(vocabulary).count(pa.array(texts)).tolist() == expected


def test_corpus_and_edge_case_counts_match_full_tokenization(
    spark, medium_data, model_file
):
    vocabulary = UnigramVocabulary.from_sentencepiece(model_file)
    rows = (
        read_table_rows(medium_data, "documents", "doc_id", "text")
        + make_edge_case_rows()
    )
    tokenizer = build_reference_tokenizer(vocabulary)
    counts_df = queries.token_counts(spark, medium_data).union(
        count_tokens(make_documents_df(spark, make_edge_case_rows()), vocabulary)
    )
    assert sort_rows(counts_df.collect()) == sort_rows(
        (doc_id, len(tokenizer.encode(text or ""))) for doc_id, text in rows
    )


def test_counts_match_sentencepiece_in_unigram_mode(small_data, model_file):
    # SentencePiece sums scores in float32, so this model's -1e9 score for runs of spaces causes all other scores
    # to be lost to rounding. Use -1e5 in both implementations. The appended bytes set the model type to unigram.
    pack_score = partial(struct.pack, "<Bf", 0x15)
    model_proto = (
        Path(model_file).read_bytes().replace(pack_score(-1e9), pack_score(-1e5))
        + b"\x12\x02\x18\x01"
    )
    processor = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
    scores = UnigramVocabulary.from_sentencepiece(model_file).scores
    counter = PieceCounter(
        UnigramVocabulary(
            {piece: max(score, -1e5) for piece, score in scores.items()}, True
        )
    )
    texts = [
        " ".join(text.split()[:100])
        for (text,) in read_table_rows(small_data, "documents", "text")
    ]
    assert counter.count(pa.array(texts)).tolist() == [
        len(ids) for ids in processor.encode(texts)
    ]
