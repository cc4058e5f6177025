"""Remove duplicate passages from a corpus using a prefix-partitioned, word-level suffix tree.

1. The tree is sparse: it holds one sampled suffix per window, which is enough to find all window-length repeats.
   Suffixes whose anchor (leading words) is unique cannot repeat, so they are filtered out by counting anchor hashes
   before their text is shuffled. A hash collision only adds an extra candidate.
2. Suffixes are grouped by the shortest prefix that satisfies the group size limit. Frequent prefixes are extended
   so that every group fits in memory (Mansour et al., "ERA", 2011).
3. Each task builds the subtrees for its prefixes. Their deep internal nodes, extended to the left, are the repeats.
4. Prefixes that are still skewed at the maximum length, such as boilerplate, are salted. Each salt bucket reports its
   own repeats and emits one suffix per distinct window for the next pass, where prefixes may span a full window.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    inline,
    lit,
    pmod,
    size,
    struct,
    substring_index,
    when,
    xxhash64,
)

from trialmill.errors import InputError
from trialmill.llm.batches import (
    make_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    make_struct_array,
    slice_text_batches,
    rebatch_by_group,
)
from trialmill.llm.corpus import (
    KEY_TYPE,
    broadcast_if_small,
    document_key,
    document_text,
    materialize,
)
from trialmill.llm.suffix_tree import (
    get_anchor_length,
    find_repeated_windows,
    sample_suffixes,
)
from trialmill.llm.words import Words

WINDOW_WORDS = 35
MAX_GROUP_SUFFIXES = 20_000

_MIN_GROUP_SUFFIXES = 500
# Number of positions that use about as much memory as the text of one suffix.
_POSITIONS_PER_SUFFIX = 8
_ROWS_PER_BATCH = 10_000
_POSITIONS_SCHEMA = f"places array<struct<doc_key: {KEY_TYPE}, word: long>>"
# A sampled suffix: its start positions, left context and text. Both strings are limited to the extent of its windows.
_SUFFIXES_SCHEMA = f"{_POSITIONS_SCHEMA}, before string, suffix string"
# Subtree output: repeats from ``lead`` words before each position to ``reach`` after, or suffixes for the next pass.
_MATCHES_SCHEMA = f"{_POSITIONS_SCHEMA}, lead long, reach long, suffix string"
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, repeats array<struct<start: long, end: long>>, text string"


def _to_document_positions(
    batch: pa.RecordBatch, words: Words, starts: np.ndarray
) -> pa.StructArray:
    rows = np.searchsorted(words.offsets, starts, side="right") - 1
    return make_struct_array(
        doc_key=batch["doc_key"].take(rows), word=starts - words.offsets[rows]
    )


def _to_batch_positions(
    words: Words, lists: pa.ListArray, positions: pa.Array
) -> np.ndarray:
    """Convert document-relative word positions, flattened from ``lists``, to batch-relative positions."""
    return (
        positions.to_numpy()
        + words.offsets[
            lengths_to_parent_indices(lists.value_lengths().fill_null(0).to_numpy())
        ]
    )


def _extract_anchors(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words = Words.of(batch["text"])
        starts, anchor_hashes, _, _ = sample_suffixes(words, window)
        yield pa.RecordBatch.from_struct_array(
            _to_document_positions(batch, words, starts)
        ).append_column("anchor", pa.array(anchor_hashes))


def _find_unique_anchor_suffixes(texts_df: DataFrame, window: int) -> DataFrame:
    """Return, per document, the positions of sampled suffixes whose anchor hash is unique."""
    anchors_df = texts_df.mapInArrow(
        partial(_extract_anchors, window=window),
        f"doc_key {KEY_TYPE}, word long, anchor long",
    )
    agg_exprs = [first(name).alias(name) for name in ("doc_id", "text_hash", "word")]
    unique_df = (
        anchors_df.select("anchor", "doc_key.*", "word")
        .groupBy("anchor")
        .agg(count("*").alias("uses"), *agg_exprs)
    )
    unique_df = unique_df.filter("uses = 1").select(
        struct("doc_id", "text_hash").alias("doc_key"), "word"
    )
    return materialize(
        unique_df.repartition("doc_key")
        .groupBy("doc_key")
        .agg(collect_list("word").alias("shallow"))
    )


def _extract_candidate_suffixes(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield sampled suffixes that may repeat, merging duplicates in a batch into one row with multiple positions."""
    for batch in slice_text_batches(batches):
        words = Words.of(batch["text"])
        starts, _, context_starts, ends = sample_suffixes(words, window)
        candidates = np.flatnonzero(
            ~np.isin(
                starts,
                _to_batch_positions(
                    words, batch["shallow"], batch["shallow"].flatten()
                ),
            )
        )
        for offset in range(0, len(candidates), _ROWS_PER_BATCH):
            start, context_start, end = (
                positions[candidates[offset : offset + _ROWS_PER_BATCH]]
                for positions in (starts, context_starts, ends)
            )
            left_context = words.joined(context_start, start - context_start)
            suffix = words.joined(start, end - start)
            codes = (
                pc.binary_join_element_wise(left_context, suffix, "\n")
                .dictionary_encode()
                .indices.to_numpy()
            )
            order = np.argsort(codes)
            occurrence_counts = np.bincount(codes)
            unique_indices = order[lengths_to_offsets(occurrence_counts)[:-1]]
            positions = make_list_array(
                _to_document_positions(batch, words, start[order]), occurrence_counts
            )
            yield pa.record_batch(
                {
                    "places": positions,
                    "before": left_context.take(unique_indices),
                    "suffix": suffix.take(unique_indices),
                }
            )


def group_by_prefix(
    suffixes_df: DataFrame, max_prefix_length: int, group_size: int
) -> DataFrame:
    """Add ``group``, a hash of the shortest prefix shared by at most ``group_size`` suffixes, and a ``salted`` flag.

    The prefix length doubles up to ``max_prefix_length`` words. Groups that are still too large are salted.
    """

    def hash_prefix(length: int) -> Column:
        return xxhash64(substring_index("suffix", " ", length))

    lengths = sorted(
        {
            min(2**power, max_prefix_length)
            for power in range(max_prefix_length.bit_length() + 1)
        }
    )
    weight = ceil(size("places.word") / _POSITIONS_PER_SUFFIX).alias("weight")
    prefixes_df = suffixes_df.select(
        weight, explode(array(*map(hash_prefix, lengths))).alias("group")
    )
    counts_df = prefixes_df.groupBy("group").agg(F.sum("weight").alias("count"))
    frequent_df = broadcast_if_small(
        materialize(counts_df.filter(col("count") > group_size))
    )
    is_oversized = col("count").isNotNull()
    assigned_df = suffixes_df.withColumns({"group": lit(0), "count": lit(0)})
    for length in lengths:
        assigned_df = assigned_df.withColumn(
            "group", when(is_oversized, hash_prefix(length)).otherwise(col("group"))
        )
        assigned_df = assigned_df.drop("count").join(frequent_df, "group", "left")
    salt = pmod(xxhash64("places"), ceil(col("count") / group_size))
    group_key = when(is_oversized, xxhash64("group", salt)).otherwise(col("group"))
    return assigned_df.select(
        *suffixes_df.columns, group_key.alias("group"), is_oversized.alias("salted")
    )


def _make_matches_batch(
    positions: pa.ListArray, **columns: pa.Array | np.ndarray
) -> pa.RecordBatch:
    null_ints = pa.nulls(len(positions), pa.int64())
    null_strings = pa.nulls(len(positions), pa.string())
    return pa.record_batch(
        {
            "places": positions,
            "lead": null_ints,
            "reach": null_ints,
            "suffix": null_strings,
            **columns,
        }
    )


def _window_suffixes(
    batch: pa.RecordBatch, rows: np.ndarray, leads: np.ndarray, window: int
) -> pa.RecordBatch:
    """Build window-length suffixes starting ``leads`` words before the first position of each selected row."""
    words = Words.of(
        pc.binary_join_element_wise(
            batch["before"].take(rows), batch["suffix"].take(rows), " "
        )
    )
    window_starts = (
        words.offsets[:-1] + Words.of(batch["before"].take(rows)).counts - leads
    )
    positions = pc.list_element(batch["places"], 0).take(rows)
    shifted_positions = make_struct_array(
        doc_key=positions.field("doc_key"),
        word=positions.field("word").to_numpy() - leads,
    )
    return _make_matches_batch(
        make_list_array(shifted_positions, np.ones_like(rows)),
        suffix=words.joined(window_starts, np.full_like(rows, window)),
    )


def _search_subtrees(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "group"):
        occurrence_counts = batch["places"].value_lengths().to_numpy()
        repeated_mask, distinct_mask = find_repeated_windows(
            batch["before"], batch["suffix"], occurrence_counts, window
        )
        # All windows of a suffix contain its anchor, so the repeated ones form one contiguous span.
        rows = np.flatnonzero(repeated_mask.any(axis=1))
        min_lead = repeated_mask[rows].argmax(axis=1)
        max_lead = repeated_mask.shape[1] - 1 - repeated_mask[rows, ::-1].argmax(axis=1)
        yield _make_matches_batch(
            batch["places"].take(rows), lead=max_lead, reach=window - min_lead
        )
        rows, leads = np.nonzero(
            distinct_mask & batch["salted"].to_numpy(zero_copy_only=False)[:, None]
        )
        for offset in range(0, len(rows), _ROWS_PER_BATCH):
            yield _window_suffixes(
                batch,
                rows[offset : offset + _ROWS_PER_BATCH],
                leads[offset : offset + _ROWS_PER_BATCH],
                window,
            )


def _find_repeated_spans(
    texts_df: DataFrame, window: int, group_suffixes: int
) -> DataFrame:
    """Return, per document, the possibly overlapping word ``spans`` that cover its repeated windows."""
    annotated_df = texts_df.join(
        _find_unique_anchor_suffixes(texts_df, window), "doc_key", "left"
    )
    suffixes_df = materialize(
        annotated_df.mapInArrow(
            partial(_extract_candidate_suffixes, window=window), _SUFFIXES_SCHEMA
        )
    )
    num_partitions = int(texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_prefix_length = get_anchor_length(window)
    pass_results = []
    while (num_suffixes := suffixes_df.count()) or not pass_results:
        # A group must fit in memory and should not exceed the average partition size.
        group_size = min(
            group_suffixes, max(num_suffixes // num_partitions, _MIN_GROUP_SUFFIXES)
        )
        groups_df = (
            group_by_prefix(suffixes_df, max_prefix_length, group_size)
            .repartition("group")
            .sortWithinPartitions("group")
        )
        pass_results.append(
            materialize(
                groups_df.mapInArrow(
                    partial(_search_subtrees, window=window), _MATCHES_SCHEMA
                )
            )
        )
        suffixes_df = (
            pass_results[-1]
            .filter("suffix IS NOT NULL")
            .select("places", lit("").alias("before"), "suffix")
        )
        max_prefix_length = window
    repeats_df = (
        reduce(DataFrame.union, pass_results)
        .filter("lead IS NOT NULL")
        .select("lead", "reach", inline("places"))
    )
    span = struct(
        (col("word") - col("lead")).alias("start"),
        (col("word") + col("reach")).alias("end"),
    )
    return materialize(
        repeats_df.repartition("doc_key")
        .groupBy("doc_key")
        .agg(collect_set(span).alias("spans"))
    )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words, spans = Words.of(batch["text"]), batch["spans"]
        start_counts, end_counts = (
            np.bincount(
                _to_batch_positions(words, spans, positions),
                minlength=words.offsets[-1] + 1,
            )
            for positions in spans.flatten().flatten()
        )
        removed_mask = np.cumsum(start_counts - end_counts)[:-1] > 0
        n_removed = words.totals(removed_mask)
        # Pad each document by one position so that runs of removed words cannot cross document boundaries.
        padded_offsets = words.offsets + np.arange(len(words.offsets))
        padded_mask = np.zeros(padded_offsets[-1], bool)
        padded_mask[concat_ranges(padded_offsets[:-1], words.counts)] = removed_mask
        starts, ends = (
            np.flatnonzero(np.diff(padded_mask, prepend=False)).reshape(-1, 2).T
        )
        rows = np.searchsorted(padded_offsets, starts, side="right") - 1
        repeats = make_struct_array(
            start=starts - padded_offsets[rows], end=ends - padded_offsets[rows]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_key"].field("doc_id"),
                "n_words": words.counts,
                "n_removed": n_removed,
                "repeats": make_list_array(
                    repeats, np.bincount(rows, minlength=len(batch))
                ),
                "text": pc.binary_join(
                    make_list_array(
                        words.words.filter(~removed_mask), words.counts - n_removed
                    ),
                    " ",
                ),
            }
        )


def remove_repeats(
    docs_df: DataFrame,
    window: int = WINDOW_WORDS,
    group_suffixes: int = MAX_GROUP_SUFFIXES,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared exactly. Repeats are detected on the original input, and all
    occurrences are removed. Null text has no words, and text shorter than the window loses none. Duplicate rows count
    as repeats of each other; null ids are passed through. ``group_suffixes`` limits the subtree size and does not
    affect the result.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_removed``, ``repeats`` (the maximal removed spans,
    as end-exclusive word offsets) and ``text`` (the remaining words joined by single spaces).
    """
    if window < 1 or group_suffixes < 2:
        raise InputError(
            "A window needs at least one word, and a group room for two suffixes."
        )
    texts_df = docs_df.select(document_key(), document_text())
    with_spans_df = texts_df.join(
        _find_repeated_spans(texts_df, window, group_suffixes), "doc_key", "left"
    )
    return with_spans_df.mapInArrow(_remove_spans, _RESULT_SCHEMA)
