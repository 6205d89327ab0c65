"""Partition the suffixes of a corpus so that those with the same prefix go to the same shard.

A *window* is the first ``window`` bytes of a suffix. Its shard is determined by its *anchor* (minimizer): the substring
of ``anchor`` bytes with the lowest hash, the leftmost on a tie. Adjacent windows usually share an anchor and are
shuffled together as one *excerpt*, which costs a few bytes per suffix instead of a full window.

The excerpts that one task sends to one address (a range of shards) are compressed into one payload, a *parcel*. A task
writes to at most ``FAN_OUT`` addresses to keep parcels large; more shards require multiple shuffle stages.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from txnsieve.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    flatten_bytes,
    factorize,
    mix64,
    lengths_to_offsets,
    is_run_start,
)
from txnsieve.llm.suffix_sort import KEY_BYTES, sliding_view

TILE_WINDOWS = 2**16
EXCERPTS_PER_LOAD = 200_000
FAN_OUT = 512
MAX_COPIES = 8
COMPRESSION_LEVEL = 3
PARCEL_SCHEMA = "address int, parcel binary"

# ``text`` occurs at offsets ``start`` and ``more_starts`` in a document; ``anchor_at`` is the anchor's offset in ``text``.
# A row with nonzero ``n_settled`` has no text: it is a resolved range of that many bytes, already known to be a duplicate.
EXCERPT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "checksum": pa.int32(),
        "start": pa.int32(),
        "more_starts": pa.list_(pa.int32()),
        "text": pa.binary(),
        "anchor_at": pa.int16(),
        "n_settled": pa.int32(),
        "shard": pa.int32(),
    }
)


@dataclass(frozen=True)
class RoutingConfig:
    """Shard routing settings. Windows whose anchor is in the sorted ``hot_anchors`` are routed by full-window hash."""

    window: int
    anchor: int
    n_shards: int
    hot_anchors: np.ndarray

    def is_hot(self, anchor_hashes: np.ndarray) -> np.ndarray:
        """Return a mask of the anchors that are too frequent for a single shard."""
        left, right = (
            np.searchsorted(self.hot_anchors, anchor_hashes, side)
            for side in ("left", "right")
        )
        return left < right


def hash_spans(data: np.ndarray, starts: np.ndarray | slice, length: int) -> np.ndarray:
    """Hash the ``length`` bytes at each start offset. ``length`` must be at least ``KEY_BYTES``."""
    keys = sliding_view(data, "<u8")
    hashes = keys[length - KEY_BYTES :][starts] * GOLDEN_GAMMA
    for offset in range(0, length - KEY_BYTES, KEY_BYTES):
        hashes ^= hashes >> 32
        hashes += keys[offset:][starts]
        hashes *= GOLDEN_GAMMA
    return hashes.view(np.int64)


def cut(
    batches: Iterable[pa.RecordBatch], routing: RoutingConfig
) -> Iterator[pa.RecordBatch]:
    """Split documents into batches of excerpts. Each excerpt has one ``start`` and a shard key, ``route``."""
    return _coalesce_batches(
        tile for docs in batches for tile in _extract_tiled_excerpts(docs, routing)
    )


def get_shard_ids(batch: pa.RecordBatch, n_shards: int) -> np.ndarray:
    """Return the shard id of each excerpt in a batch."""
    return mix64(batch["route"].to_numpy()) % n_shards


def addressed(batch: pa.RecordBatch, n_shards: int) -> pa.RecordBatch:
    """Assign shards and convert to ``EXCERPT_SCHEMA``, deduplicating per document but keeping all start offsets."""
    doc_codes = _document_numbers(
        batch["doc_id"].to_numpy(), batch["checksum"].to_numpy()
    )
    dedup_key = doc_codes << 32 | factorize(batch["text"])
    order = np.argsort(dedup_key, kind="stable")
    is_first = is_run_start(dedup_key[order])
    deduped = batch.take(order[is_first])
    group_offsets = np.append(np.flatnonzero(is_first), len(order))
    more_starts = pa.ListArray.from_arrays(
        group_offsets - np.arange(len(group_offsets)),
        batch["start"].take(order[~is_first]),
    )
    shard = get_shard_ids(deduped, n_shards)
    location_cols = [
        deduped["doc_id"],
        deduped["checksum"],
        deduped["start"],
        more_starts,
    ]
    return _to_excerpt_batch(
        [
            *location_cols,
            deduped["text"],
            deduped["anchor_at"],
            np.zeros_like(shard),
            shard,
        ]
    )


def fold(excerpts: pa.RecordBatch, n_shards: int) -> pa.RecordBatch:
    """Pre-aggregate excerpts with more than ``MAX_COPIES`` copies to prevent shard skew from frequent text.

    The copy with the lowest ``doc_id`` is kept for sorting, and the others become resolved duplicate ranges.
    """
    doc_id = excerpts["doc_id"].to_numpy()
    text_codes = factorize(excerpts["text"])
    is_frequent = (np.bincount(text_codes)[text_codes] > MAX_COPIES) & (
        excerpts["n_settled"].to_numpy() == 0
    )
    is_duplicate = is_frequent & (doc_id > min_per_group(text_codes, doc_id))
    duplicates = excerpts.filter(is_duplicate)
    lengths = pc.binary_length(duplicates["text"]).to_numpy()
    resolved_ranges = document_ranges(duplicates, np.zeros_like(lengths), lengths)
    return pa.concat_batches(
        [
            excerpts.filter(~is_duplicate),
            _resolved_range_rows(resolved_ranges, n_shards),
        ]
    )


def min_per_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the group minimum for each row. Group ids must be less than the number of rows."""
    group_min = np.full(len(values), np.iinfo(values.dtype).max)
    np.minimum.at(group_min, group_ids, values)
    return group_min[group_ids]


def document_ranges(
    excerpts: pa.RecordBatch, first: np.ndarray, stop: np.ndarray
) -> pa.RecordBatch:
    """Convert each excerpt's byte range ``[first, stop)`` to document offsets, merging adjacent or overlapping ones."""
    row = np.concatenate(
        [np.arange(len(excerpts)), pc.list_parent_indices(excerpts["more_starts"])]
    )
    offsets = np.concatenate(
        [excerpts["start"], pc.list_flatten(excerpts["more_starts"])]
    )
    doc_id = excerpts["doc_id"].to_numpy()[row]
    checksum = excerpts["checksum"].to_numpy()[row]
    start = offsets + first[row]
    end = offsets + stop[row]

    doc_base = _document_numbers(doc_id, checksum) << 32
    order = np.argsort(doc_base + start)
    doc_base = doc_base[order]
    max_end = np.maximum.accumulate(doc_base + end[order])
    is_first = doc_base + start[order] > np.roll(max_end, 1)
    is_first[:1] = True
    rows = order[is_first]
    ends = (max_end - doc_base)[np.roll(is_first, -1)]
    columns = {
        "doc_id": doc_id[rows],
        "checksum": checksum[rows],
        "start": start[rows].astype(np.int32),
    }
    return pa.record_batch({**columns, "end": ends.astype(np.int32)})


def pack(excerpts: pa.RecordBatch, shards_per_address: int) -> pa.RecordBatch:
    """Serialize excerpts into one compressed Arrow IPC payload per destination address."""
    addresses = excerpts["shard"].to_numpy() // shards_per_address
    order = np.argsort(addresses, kind="stable")
    excerpts = excerpts.take(order)
    addresses = addresses[order]
    run_starts = np.flatnonzero(is_run_start(addresses))
    options = pa.ipc.IpcWriteOptions(
        compression=pa.Codec("zstd", COMPRESSION_LEVEL), use_threads=False
    )
    payloads = []
    for start, end in pairwise([*run_starts.tolist(), len(excerpts)]):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, EXCERPT_SCHEMA, options=options) as writer:
            writer.write_batch(excerpts[start:end])
        payloads.append(sink.getvalue().to_pybytes())
    return pa.record_batch(
        {"address": addresses[run_starts], "parcel": pa.array(payloads, pa.binary())}
    )


def deserialize_excerpts(
    payloads: pa.RecordBatch | pa.Table,
) -> Iterator[pa.RecordBatch]:
    """Deserialize each payload in the ``parcel`` column into a batch of excerpts."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for payload in payloads["parcel"]:
        yield pa.ipc.open_stream(payload.as_py(), options=options).read_next_batch()


def forward(
    batches: Iterable[pa.RecordBatch], n_shards: int, shards_per_address: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate and repack payloads for the finer-grained addresses of the next shuffle stage."""
    for batch in _coalesce_batches(
        excerpts for payloads in batches for excerpts in deserialize_excerpts(payloads)
    ):
        yield pack(fold(batch, n_shards), shards_per_address)


def _extract_tiled_excerpts(
    docs: pa.RecordBatch, routing: RoutingConfig
) -> Iterator[pa.RecordBatch]:
    """Yield excerpts for ``TILE_WINDOWS`` windows at a time, regardless of document length."""
    data, offsets = flatten_bytes(docs["text"])
    doc_id = docs["doc_id"].to_numpy()
    checksum = docs["checksum"].to_numpy().astype(np.int32)
    windows_end = np.maximum(offsets[1:] - routing.window + 1, offsets[:-1])
    boundaries = np.sort(np.concatenate([offsets, windows_end]))
    max_length = 2 * routing.window - routing.anchor
    for tile_start in range(0, len(data) - routing.window + 1, TILE_WINDOWS):
        tile = data[tile_start : tile_start + TILE_WINDOWS + routing.window - 1]
        anchors = _anchor_positions(tile, routing)
        is_first = is_run_start(anchors)
        is_first[
            boundaries[
                slice(
                    *np.searchsorted(
                        boundaries, [tile_start, tile_start + len(anchors)]
                    )
                )
            ]
            - tile_start
        ] = True
        run_starts, n_windows, route = _route_runs(tile, anchors, is_first, routing)

        row = np.searchsorted(offsets, tile_start + run_starts, "right") - 1
        is_within_doc = tile_start + run_starts < windows_end[row]
        run_starts = run_starts[is_within_doc]
        row = row[is_within_doc]
        lengths = n_windows[is_within_doc] + routing.window - 1
        spans = np.lib.stride_tricks.sliding_window_view(
            np.pad(tile, (0, max_length)), max_length
        )[run_starts]
        is_text = (
            np.arange(max_length, dtype=np.int16) < lengths.astype(np.int16)[:, None]
        )
        yield pa.record_batch(
            {
                "doc_id": doc_id[row],
                "checksum": checksum[row],
                "start": (tile_start + run_starts - offsets[row]).astype(np.int32),
                "text": binary_array(spans[is_text], lengths_to_offsets(lengths)),
                "anchor_at": anchors[run_starts] - run_starts,
                "route": route[is_within_doc],
            }
        )


def _anchor_positions(tile: np.ndarray, routing: RoutingConfig) -> np.ndarray:
    """Find each window's anchor offset by a sliding minimum over hashes with their position in the low 32 bits."""
    n_positions = len(tile) - routing.anchor + 1
    min_hashes = hash_spans(tile, slice(n_positions), routing.anchor) & -(
        2**32
    ) | np.arange(n_positions)
    covered = 1
    n_candidates = routing.window - routing.anchor + 1
    while covered < n_candidates:
        step = min(covered, n_candidates - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    return min_hashes & (2**32 - 1)


def _route_runs(
    tile: np.ndarray, anchors: np.ndarray, is_first: np.ndarray, routing: RoutingConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each run's start, window count and shard key. Runs with a hot anchor are split into single windows."""
    run_starts = np.flatnonzero(is_first)
    n_windows = np.diff(run_starts, append=len(anchors))
    route = hash_spans(tile, anchors[run_starts], routing.anchor)
    is_hot = routing.is_hot(route)
    hot_windows = np.flatnonzero(np.repeat(is_hot, n_windows))
    return (
        np.concatenate([run_starts[~is_hot], hot_windows]),
        np.concatenate([n_windows[~is_hot], np.ones_like(hot_windows)]),
        np.concatenate([route[~is_hot], hash_spans(tile, hot_windows, routing.window)]),
    )


def _document_numbers(doc_id: np.ndarray, checksum: np.ndarray) -> np.ndarray:
    return factorize(
        factorize(doc_id).astype(np.int64) << 32 | checksum.view(np.uint32)
    ).astype(np.int64)


def _resolved_range_rows(ranges: pa.RecordBatch, n_shards: int) -> pa.RecordBatch:
    """Encode resolved ranges as excerpt rows without text, all assigned to one arbitrary shard."""
    zeros = np.zeros(len(ranges), np.int64)
    empty_starts = pa.ListArray.from_arrays(np.append(zeros, 0), zeros[:0])
    empty_text = pa.repeat(b"", len(ranges))
    n_bytes = pc.subtract(ranges["end"], ranges["start"])
    shard = zeros + int(mix64(ranges["doc_id"].to_numpy()).sum()) % n_shards
    location_cols = [
        ranges["doc_id"],
        ranges["checksum"],
        ranges["start"],
        empty_starts,
    ]
    return _to_excerpt_batch([*location_cols, empty_text, zeros, n_bytes, shard])


def _to_excerpt_batch(columns: list) -> pa.RecordBatch:
    return pa.record_batch(columns, names=EXCERPT_SCHEMA.names).cast(EXCERPT_SCHEMA)


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Coalesce small batches to about ``EXCERPTS_PER_LOAD`` rows each, keeping no reference to emitted batches."""

    def build_batch(first: pa.RecordBatch) -> pa.RecordBatch:
        # Arrow's allocator would otherwise retain memory from several earlier batches.
        pa.default_memory_pool().release_unused()
        buffered, n_rows = [first], len(first)
        while n_rows < EXCERPTS_PER_LOAD and (batch := next(batches, None)) is not None:
            buffered.append(batch)
            n_rows += len(batch)
        return pa.concat_batches(buffered)

    return map(build_batch, batches)
