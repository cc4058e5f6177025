import os
import random
import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    sort_rows,
    make_documents_df,
    make_edge_case_rows,
    read_table_rows,
)
from trialmill.llm import packing, queries
from trialmill.llm.bin_completion import best_fit_decreasing, lower_bound, pack_bins
from trialmill.llm.token_ids import TextEncoder


def get_tokenizer_path(name=queries.PACKING_TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def optimal_bin_count(sizes, capacity):
    @cache
    def solve(items):
        """Return the minimum (bin count, last bin load) over all permutations of ``items``."""
        subproblems = [
            (*solve(items[:i] + items[i + 1 :]), size) for i, size in enumerate(items)
        ]
        candidates = [
            (bins, load + size) if load + size <= capacity else (bins + 1, size)
            for bins, load, size in subproblems
        ]
        return min(candidates, default=(0, capacity))

    return solve(tuple(sorted(sizes)))[0]


def assert_contiguous_offsets(packed_rows, capacity):
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in map(sorted, sequences.values()):
        end_offsets = list(accumulate(length for _, length in pieces))
        assert [offset for offset, _ in pieces] == [
            0,
            *end_offsets[:-1],
        ] and end_offsets[-1] <= capacity
    return len(sequences)


def test_bin_completion_is_optimal_where_best_fit_is_not():
    rng, num_improved = random.Random(0), 0
    for _ in range(400):
        low, high = rng.choice([(1, 60), (10, 30), (12, 26)])
        sizes = [rng.randint(low, high) for _ in range(rng.randint(0, 11))]
        bins = pack_bins(sizes, 60, steps=10**6)
        assert sorted(chain(*bins)) == sorted(sizes) and all(
            sum(items) <= 60 for items in bins
        )
        assert lower_bound(sizes, 60) <= len(bins) == optimal_bin_count(sizes, 60)
        num_improved += len(bins) < len(best_fit_decreasing(sizes, 60))
    assert num_improved >= 5


@pytest.mark.parametrize("steps", [0, 500, 100_000])
def test_search_returns_best_solution_found_at_step_limit(steps):
    rng = random.Random(1)
    sizes = [rng.randint(800, 2000) for _ in range(5000)]
    bins = pack_bins(sizes, 4096, steps)
    best_fit_count = len(best_fit_decreasing(sizes, 4096))
    assert sorted(chain(*bins)) == sorted(sizes) and max(map(sum, bins)) <= 4096
    assert (
        len(bins) < 0.98 * best_fit_count
        if steps > 1000
        else len(bins) <= best_fit_count
    )


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    fragments = [*"  aJsé.,'!1\n\x0b\x1c\xa0̌İΣЙ漢😀<", "'ll", "the", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(3000)]
    encoder = TextEncoder(Path(get_tokenizer_path(name)).read_text())
    expected = [
        np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        for text in texts
    ]
    assert [
        *encoder.encode(pa.array(texts[:1000])),
        *encoder.encode(pa.array(texts[1000:])),
    ] == expected


def test_packing_preserves_all_tokens_and_is_near_optimal(spark, medium_data):
    rows = (
        read_table_rows(medium_data, "documents", "doc_id", "text")
        + make_edge_case_rows()
        + [(1, "a " * 4095), (2, "a " * 4096)]
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        pieces = np.split(token_ids, range(4096, len(token_ids), 4096))
        expected += [
            (doc_id, n, 4096 * n, len(piece), zlib.crc32(piece))
            for n, piece in enumerate(pieces)
        ]
    packed_rows = queries.build_packing_plan(make_documents_df(spark, rows)).collect()
    assert sort_rows(row[:5] for row in packed_rows) == sort_rows(expected)
    assert (
        assert_contiguous_offsets(packed_rows, 4096)
        <= lower_bound([row.length for row in packed_rows], 4096) + 1
    )


def test_distributes_duplicates_across_shards_and_assembles_sequences(spark):
    docs = make_documents_df(
        spark, [(1, "a b c")] * 300 + [(doc_id, "d " * doc_id) for doc_id in range(40)]
    )
    packed = packing.pack_pieces(
        packing.tokenize_into_pieces(docs, get_tokenizer_path(), 1, 16),
        16,
        shard_pieces=100,
    )
    packed_rows = packed.collect()
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed).collect()
    }
    assert assert_contiguous_offsets(packed_rows, 16) == len(sequences)
    assert len({row.sequence_id % 4 for row in packed_rows if row.doc_id == 1}) == 4
    for row in packed_rows:
        assert sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
        assert row.offset in sequences[row.sequence_id].offsets
