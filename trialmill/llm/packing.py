"""Best-fit packing of documents into fixed-length training sequences, splitting only documents that are too long.

Texts are read once and never shuffled. Their pieces, a few numbers each, are hash-partitioned into shards of bounded
size, so every shard reflects the corpus's length distribution. Each shard is then packed by bin completion.
"""

from collections.abc import Iterable, Iterator
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    lit,
    pmod,
    raise_error,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from trialmill.llm import bin_completion
from trialmill.llm.batches import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    slice_text_batches,
)
from trialmill.llm.corpus import (
    broadcast_if_small,
    document_id,
    document_text,
    materialize,
)
from trialmill.llm.token_ids import ID_TYPE, TextEncoder

SEQUENCE_TOKENS = 4096
SHARD_PIECES = 50_000
SEARCH_STEPS_PER_PIECE = 20

# Word encodings are reused within a text slice of this size.
_SHARING_BYTES = 36 << 20
_PIECES_PER_BATCH = 1000
_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, eos_id: int, max_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each row, append ``eos_id``, and split it into pieces of ``max_tokens``; the last may be shorter.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``, as
    little-endian unsigned 32-bit integers. A null or empty text yields one piece containing only ``eos_id``. Rows with
    a null or duplicate id are tokenized like any other. The tokenizer file is only needed on the driver.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    eos_bytes = np.array(eos_id, ID_TYPE).tobytes()
    bytes_per_token = ID_TYPE.itemsize

    def iter_pieces(batch: pa.RecordBatch, encoder: TextEncoder) -> Iterator[tuple]:
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"]), strict=True
        ):
            ids += eos_bytes
            for piece_index, start in enumerate(
                range(0, len(ids) // bytes_per_token, max_tokens)
            ):
                piece_bytes = ids[
                    start * bytes_per_token : (start + max_tokens) * bytes_per_token
                ]
                yield doc_id, piece_index, start, len(
                    piece_bytes
                ) // bytes_per_token, piece_bytes

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_text_batches(batches, _SHARING_BYTES):
            encoder = encoder or TextEncoder(tokenizer_broadcast.value)
            pieces = iter_pieces(batch, encoder)
            while rows := list(islice(pieces, _PIECES_PER_BATCH)):
                yield pa.record_batch(list(zip(*rows)), schema=_PIECES_SCHEMA)

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return docs.select(document_id(), document_text()).mapInArrow(
        tokenize_batches, schema
    )


def _pack_shard(
    pieces: pa.Table, num_shards: int, capacity: int, steps_per_piece: int
) -> pa.Table:
    shard_id = pieces["shard"][0].as_py()
    pieces = pieces.drop_columns("shard")
    pieces = pieces.sort_by([(name, "ascending") for name in ("length", "lot")])
    lengths = pieces["length"].to_pylist()
    bins = bin_completion.pack_bins(
        lengths, capacity, steps_per_piece * max(len(lengths), 1000)
    )
    sizes = np.fromiter(chain.from_iterable(bins), np.int64)
    counts = np.array([len(items) for items in bins])
    bin_indices = lengths_to_parent_indices(counts)
    flat_offsets = lengths_to_offsets(sizes)
    offsets = flat_offsets[:-1] - flat_offsets[lengths_to_offsets(counts)[bin_indices]]
    length_order = np.argsort(sizes, kind="stable")
    sequence_ids = bin_indices * num_shards + shard_id
    return pa.table(
        {
            "row": pieces["row"],
            "sequence_id": sequence_ids[length_order],
            "offset": offsets[length_order],
        }
    )


def _add_shard_hash(materialized: DataFrame) -> DataFrame:
    """Add ``lot``, a hash of ``row`` that determines its shard and breaks ties between equal lengths.

    To avoid shard skew, duplicate rows are salted with their row index in the materialized table. The index is stable
    across task retries.
    """
    row_hash = xxhash64("row")
    duplicate_hashes = materialize(
        materialized.groupBy(row_hash.alias("repeated"))
        .count()
        .filter("count > 1")
        .drop("count")
    )
    indexed = materialized.select("*", "_metadata.row_index")
    joined = indexed.join(
        broadcast_if_small(duplicate_hashes), row_hash == col("repeated"), "left"
    )
    shard_hash = when(col("repeated").isNull(), row_hash).otherwise(
        xxhash64(row_hash, "row_index")
    )
    return joined.select(*materialized.columns, shard_hash.alias("lot"))


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    shard_pieces: int = SHARD_PIECES,
    steps_per_piece: int = SEARCH_STEPS_PER_PIECE,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and a contiguous ``offset``. Its ``length`` must be from 1 to ``capacity``.

    Existing columns with these two names are replaced; all others are passed through. Duplicate rows are each packed,
    length ties are broken by hash, and empty input returns no rows. ``steps_per_piece`` only limits the search for a
    better packing: all pieces are always packed, in no more sequences per shard than best-fit decreasing needs.
    Assignments are deterministic for distinct rows, regardless of input order and partitioning.
    """
    length = col("length").cast("long")
    valid_length = when(length.between(1, capacity), length).otherwise(
        raise_error(f"A length is not in 1..{capacity}.")
    )
    df = materialize(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("row"), valid_length.alias("length")
        )
    )
    num_shards = df.count() // shard_pieces + 1
    sharded = _add_shard_hash(df).withColumn(
        "shard", pmod("lot", lit(num_shards)).cast("int")
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, num_shards, capacity, steps_per_piece)

    output_schema = (
        df.select("row").schema.add("sequence_id", "long").add("offset", "long")
    )
    packed = (
        sharded.repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, output_schema)
    )
    return packed.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces per ``sequence_id``, with the start of each piece in ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "ids")))
    ids = unhex(array_join(transform(pieces["ids"], F.hex), ""))
    return packed.groupBy("sequence_id").agg(
        ids.alias("ids"), pieces["offset"].alias("offsets")
    )
