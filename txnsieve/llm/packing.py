"""Pack documents into training sequences with bounded-space online best-fit bin packing (Csirik and Johnson 2001).

Documents are tokenized before the shuffle, and only those longer than a sequence are split. The pieces are
hash-partitioned into streams of bounded length. Each stream keeps a fixed number of sequences open and assigns every
piece as it arrives, so nothing is buffered. Stream assignment and arrival order depend on piece hashes rather than
input partitioning, so task retries are deterministic.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnsieve.llm.arrays import (
    binary_array,
    chunk_slices,
    lengths_to_offsets,
    null_to_empty,
    concat_ranges,
)
from txnsieve.llm.byte_bpe import CHUNK_BYTES, ByteBpe
from txnsieve.llm.frames import repartition_by_group

SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT = 2
OPEN_SEQUENCES = 64
DOCUMENTS_PER_STREAM = 8192
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
ID_TYPE = np.dtype("<u4")


class OpenBins:
    """Tracks up to ``limit`` partially filled bins. Bit ``f`` of the bitset is set if a bin has ``f`` free slots."""

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._bitset = 0
        self._by_free: dict[int, list[int]] = {}
        self.n_open = self.n_bins = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to the fullest open bin with enough space, or to a new one. Return its bin id and offset."""
        fit_mask = self._bitset >> length
        if fit_mask:
            free_slots = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_slots)
        else:
            if self.n_open == self._limit and length < self._capacity:
                self._take(_lowest_set_bit(self._bitset))
            bin_id, free_slots = self.n_bins, self._capacity
            self.n_bins += 1
        if free_slots > length:
            self._by_free.setdefault(free_slots - length, []).append(bin_id)
            self._bitset |= 1 << (free_slots - length)
            self.n_open += 1
        return bin_id, self._capacity - free_slots

    def _take(self, free_slots: int) -> int:
        bins = self._by_free[free_slots]
        if len(bins) == 1:
            self._bitset ^= 1 << free_slots
        self.n_open -= 1
        return bins.pop()


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = END_OF_DOCUMENT,
    open_sequences: int = OPEN_SEQUENCES,
) -> DataFrame:
    """Tokenize documents and pack all their tokens into sequences of at most ``sequence_length`` tokens.

    Each document is encoded as the token ids of its ``text`` followed by ``end_id``. Oversized documents are split into
    full-length pieces, with the remainder in the first piece. Returns one row per piece: ``doc_id``, ``piece``
    (zero-based), ``start`` (within the document), ``length``, ``ids`` (little-endian uint32), ``sequence_id`` and
    ``offset`` (within the sequence, with no gaps).

    Null or empty text encodes to just ``end_id``. Duplicate rows and null ids are packed like any other row, and empty
    input yields no pieces. Best-fit ties go to the most recently updated sequence. Other columns are ignored.
    """
    if sequence_length < 1 or open_sequences < 1:
        raise ValueError("sequence_length and open_sequences must be positive")
    texts = docs.select(
        F.col("doc_id").cast("bigint"), null_to_empty(F.col("text")).alias("text")
    )
    n_streams = max(math.ceil(texts.count() / DOCUMENTS_PER_STREAM), 1)
    split_docs = partial(
        _split_into_pieces,
        encoder=ByteBpe(tokenizer_path),
        capacity=sequence_length,
        end_id=end_id,
    )

    # A full-length piece fills its own sequence, so the pieces of a long document need not share a stream.
    piece_hash = F.xxhash64("doc_id", "piece", "ids")
    pieces = texts.mapInArrow(split_docs, PIECE_SCHEMA).withColumn(
        "arrival", piece_hash
    )
    streams = pieces.withColumn("stream", F.pmod("arrival", F.lit(n_streams)))
    ordered = (
        repartition_by_group(streams, "stream", n_streams)
        .sortWithinPartitions("stream", "arrival")
        .drop("arrival")
    )
    pack_pieces = partial(
        _bin_pack_pieces, capacity=sequence_length, limit=open_sequences
    )
    return ordered.mapInArrow(
        pack_pieces, f"{PIECE_SCHEMA}, sequence_id bigint, offset bigint"
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate :func:`pack_documents` output into sequences: ``sequence_id``, ``ids`` and piece ``lengths``."""
    ordered = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    ids = F.array_join(ordered["ids"].cast("array<string>"), "").cast("binary")
    return pieces.groupBy("sequence_id").agg(
        ids.alias("ids"), ordered["length"].alias("lengths")
    )


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], encoder: ByteBpe, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_slices(pc.binary_length(batch["text"]), CHUNK_BYTES):
            ids, offsets = encoder.encode(batch["text"][chunk])
            ids = np.insert(ids, offsets[1:], end_id).astype(ID_TYPE, copy=False)
            n_ids = np.diff(offsets) + 1
            n_pieces = -(-n_ids // capacity)
            row = np.repeat(np.arange(len(n_ids)), n_pieces)
            piece = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            end = n_ids[row] - (n_pieces[row] - 1 - piece) * capacity
            start = np.maximum(end - capacity, 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk].take(row),
                    "piece": piece.astype(np.int32),
                    "start": start,
                    "length": end - start,
                    "ids": binary_array(
                        ids, ID_TYPE.itemsize * lengths_to_offsets(end - start)
                    ).cast(pa.binary()),
                }
            )


def _bin_pack_pieces(
    batches: Iterator[pa.RecordBatch], capacity: int, limit: int
) -> Iterator[pa.RecordBatch]:
    current_stream = bins = None
    for batch in batches:
        positions = np.empty((2, len(batch)), np.int64)
        for row, (stream, length) in enumerate(
            zip(batch["stream"].to_pylist(), batch["length"].to_pylist())
        ):
            if stream != current_stream:
                current_stream = stream
                bins = OpenBins(capacity, limit)
            positions[:, row] = bins.place(length)
        sequence_id = batch["stream"].to_numpy() << 32 | positions[0]
        yield batch.drop_columns("stream").append_column(
            "sequence_id", sequence_id
        ).append_column("offset", positions[1])


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
