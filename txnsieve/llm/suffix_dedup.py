"""Exact substring deduplication across documents using suffix arrays.

The corpus's suffixes are partitioned into shards of bounded size (:mod:`txnsieve.llm.excerpts`). Each shard builds its
suffix array one bucket at a time, breaking ties on long prefixes with the ranks of a difference-cover sample
(:mod:`txnsieve.llm.suffix_sort`). Suffixes with a common prefix are then adjacent, and occurrences outside the earliest
document are marked as duplicates. Hashes only determine partitioning; every match is verified byte for byte.
"""

import math
from collections.abc import Iterator
from dataclasses import replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnsieve.llm import excerpts
from txnsieve.llm.arrays import (
    flatten_bytes,
    factorize,
    null_to_empty,
    concat_ranges,
    is_run_start,
)
from txnsieve.llm.excerpts import RoutingConfig, hash_spans, min_per_group
from txnsieve.llm.frames import repartition_by_keys, row_struct, written_and_released
from txnsieve.llm.suffix_sort import KEY_BYTES, sliding_view, iter_sorted_buckets

MIN_BYTES = 50
LONGEST_WINDOW = 1024
SHARD_BYTES = 3 * 2**20
SHARDS_PER_TASK = 8
RANGE_SCHEMA = "doc_id bigint, checksum int, start int, end int"

# An anchor is a hot key if it would account for about a third of a shard's excerpts. This is estimated from a sample
# of the documents; sampling error only affects load balancing across shards, never the result.
HOT_EXCERPTS = 50_000
HOT_SAMPLE_SHARE = 0.02
MAX_HOT_ANCHORS = 2**20

# Matches an incomplete UTF-8 character at the start or end of a byte segment.
PARTIAL_UTF8_PATTERN = r"\A[\x80-\xBF]+|(?:[\xC0-\xDF]|[\xE0-\xEF][\x80-\xBF]?|[\xF0-\xF7][\x80-\xBF]{0,2})\z"


def find_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Find the bytes of ``text`` covered by a ``min_bytes``-byte substring that also occurs under a smaller ``doc_id``.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``spans`` (the maximal duplicate ranges as ascending
    ``start`` and ``end`` UTF-8 byte offsets) and ``kept`` (the remaining bytes). Matching uses the original input,
    and repeats within a single document are retained.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other, and rows with a null
    id are excluded from matching. Other columns are ignored. A long text is split and partitioned like many short ones.
    """
    data = null_to_empty(F.col("row.text")).cast("binary")
    return _with_duplicate_spans(docs.select("doc_id", "text"), min_bytes).select(
        "row.doc_id",
        F.length(data).cast("bigint").alias("n_bytes"),
        "spans",
        _concat_segments(_retained_segments(data, F.col("spans")))
        .cast("binary")
        .alias("kept"),
    )


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from ``text``, preserving all rows and columns of ``docs``.

    Partially removed characters are dropped so the text stays valid UTF-8. Text may become empty; nulls stay null.
    """

    def strip_partial_utf8(segment: Column) -> Column:
        return F.encode(
            F.regexp_replace(F.decode(segment, "ISO-8859-1"), PARTIAL_UTF8_PATTERN, ""),
            "ISO-8859-1",
        )

    text = F.col("row.text").cast("string")
    retained = _concat_segments(
        F.transform(
            _retained_segments(text.cast("binary"), F.col("spans")), strip_partial_utf8
        )
    )
    row = F.col("row").withField(
        "text", F.when(F.size("spans") > 0, retained).otherwise(text)
    )
    return (
        _with_duplicate_spans(docs, min_bytes).select(row.alias("row")).select("row.*")
    )


def _retained_segments(data: Column, spans: Column) -> Column:
    """Return the byte segments before, between and after the spans."""

    def extract_segments(text_bytes: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(text_bytes))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(text_bytes, start + 1, end - start),
        )

    # Wrap the bytes in an array so they are copied out of the row once instead of once per segment.
    return F.transform(F.array(data), extract_segments)[0]


def _concat_segments(segments: Column) -> Column:
    return F.array_join(segments.cast("array<string>"), "")


def _with_duplicate_spans(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Return each document as a ``row`` struct with its duplicate ``spans``."""
    if not KEY_BYTES <= min_bytes <= LONGEST_WINDOW:
        raise ValueError(f"min_bytes must be from {KEY_BYTES} to {LONGEST_WINDOW}")
    # The checksum distinguishes different texts with the same id.
    data = null_to_empty(F.col("text")).cast("binary")
    key_cols = [
        F.col("doc_id").cast("bigint").alias("doc_id"),
        (F.crc32(data) - 2**31).cast("int").alias("checksum"),
    ]
    ranges = _find_duplicate_ranges(
        docs.select(*key_cols, data.alias("text")).filter(F.col("doc_id").isNotNull()),
        min_bytes,
    )

    # Merge overlapping ranges: with starts and ends sorted separately, a start beyond the previous end marks a gap.
    grouped = ranges.groupBy("doc_id", "checksum").agg(
        F.collect_set(F.struct("start", "end")).alias("ranges")
    )
    grouped = grouped.withColumns(
        {"starts": F.sort_array("ranges.start"), "ends": F.sort_array("ranges.end")}
    )
    span_starts = F.filter(
        "starts", lambda start, i: F.coalesce(start > F.get("ends", i - 1), F.lit(True))
    )
    span_ends = F.filter(
        "ends", lambda end, i: F.coalesce(end < F.get("starts", i + 1), F.lit(True))
    )
    merged = F.zip_with(
        span_starts,
        span_ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    spans = grouped.select("doc_id", "checksum", merged.alias("spans"))
    joined = docs.select(row_struct(), *key_cols).join(
        spans, ["doc_id", "checksum"], "left"
    )
    return joined.select("row", F.coalesce("spans", F.array()).alias("spans"))


def _find_duplicate_ranges(texts: DataFrame, window: int) -> DataFrame:
    """Return possibly overlapping byte ranges that cover all duplicate windows."""
    routing = _plan_routing(texts, window)
    stage_widths = [1]
    while stage_widths[0] * excerpts.FAN_OUT < routing.n_shards:
        stage_widths.insert(0, stage_widths[0] * excerpts.FAN_OUT)

    # Map-side combining depends on row order, so make the order deterministic: a task retried after executor loss
    # must produce the same shuffle payloads.
    texts = texts.sortWithinPartitions("doc_id", "checksum")
    # Each shuffle stage leaves a copy of its payloads on disk. Running as many passes as stages, each over a subset of
    # the shards, limits disk usage to one copy of the corpus's excerpts.
    pass_results = []
    for pass_no in range(len(stage_widths)):
        route = partial(
            _route_to_shards,
            routing=routing,
            shards_per_address=stage_widths[0],
            pass_no=pass_no,
            n_passes=len(stage_widths),
        )
        payloads = texts.mapInArrow(route, excerpts.PARCEL_SCHEMA)
        n_tasks = math.ceil(routing.n_shards / len(stage_widths) / SHARDS_PER_TASK)
        for width, next_width in zip(stage_widths, stage_widths[1:]):
            salt = F.pmod(
                F.xxhash64("parcel"), F.lit(math.ceil(width / SHARDS_PER_TASK))
            )
            payloads = repartition_by_keys(
                payloads, n_tasks, "address", salt
            ).sortWithinPartitions("address", "parcel")
            forward = partial(
                excerpts.forward,
                n_shards=routing.n_shards,
                shards_per_address=next_width,
            )
            payloads = payloads.mapInArrow(forward, excerpts.PARCEL_SCHEMA)
        shards = repartition_by_keys(payloads, n_tasks, "address").groupBy("address")
        pass_results.append(
            written_and_released(
                shards.applyInArrow(
                    lambda shard: _find_shard_duplicates(shard, routing), RANGE_SCHEMA
                )
            )
        )
    return reduce(DataFrame.unionByName, pass_results)


def _plan_routing(texts: DataFrame, window: int) -> RoutingConfig:
    n_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    n_shards = max(
        math.ceil(n_bytes / SHARD_BYTES),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    # Shorter anchors produce longer excerpts, but longer anchors are needed to spread prose over many shards.
    anchor_bytes = max(
        min(max(10, math.floor(1.25 * math.log2(n_shards))), 2 * window // 3), KEY_BYTES
    )
    routing = RoutingConfig(window, anchor_bytes, n_shards, np.empty(0, np.int64))

    def count_distinct_excerpts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in excerpts.cut(batches, routing):
            distinct_idx = np.unique(factorize(batch["text"]), return_index=True)[1]
            routes, counts = np.unique(
                batch["route"].to_numpy()[distinct_idx], return_counts=True
            )
            yield pa.record_batch({"route": routes, "n": counts})

    counts = texts.sample(HOT_SAMPLE_SHARE, seed=0).mapInArrow(
        count_distinct_excerpts, "route bigint, n bigint"
    )
    hot_keys = (
        counts.groupBy("route")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") >= HOT_EXCERPTS * HOT_SAMPLE_SHARE)
    )
    top_hot_keys = hot_keys.orderBy(F.desc("n")).limit(MAX_HOT_ANCHORS).toArrow()
    return replace(routing, hot_anchors=np.sort(top_hot_keys["route"].to_numpy()))


def _route_to_shards(
    batches: Iterator[pa.RecordBatch],
    routing: RoutingConfig,
    shards_per_address: int,
    pass_no: int,
    n_passes: int,
) -> Iterator[pa.RecordBatch]:
    """Split texts into excerpts, then route, combine and serialize those that belong to this pass.

    Each step frees its input before the next one runs, so a task holds few copies of a batch in memory.
    """
    excerpt_batches = excerpts.cut(batches, routing)
    if n_passes > 1:
        excerpt_batches = map(
            lambda batch: batch.filter(
                excerpts.get_shard_ids(batch, routing.n_shards) % n_passes == pass_no
            ),
            excerpt_batches,
        )
    for step in (excerpts.addressed, excerpts.fold):
        excerpt_batches = map(partial(step, n_shards=routing.n_shards), excerpt_batches)
    return map(
        partial(excerpts.pack, shards_per_address=shards_per_address), excerpt_batches
    )


def _find_shard_duplicates(payloads: pa.Table, routing: RoutingConfig) -> pa.Table:
    """Return the duplicate ranges among one shard's excerpts."""
    shard = pa.concat_batches(list(excerpts.deserialize_excerpts(payloads)))
    keep_mask = _candidate_mask(shard, routing) | (shard["n_settled"].to_numpy() > 0)
    shard = excerpts.fold(shard.filter(keep_mask), routing.n_shards)
    n_settled = shard["n_settled"].to_numpy()
    confirmed = np.flatnonzero(n_settled)
    candidates = np.flatnonzero(n_settled == 0)
    row, start, end = _find_duplicate_runs(shard.take(candidates), routing.window)
    duplicates = shard.drop_columns("text").take(
        np.concatenate([candidates[row], confirmed])
    )
    start = np.concatenate([start, np.zeros_like(confirmed)])
    end = np.concatenate([end, n_settled[confirmed]])
    return pa.Table.from_batches([excerpts.document_ranges(duplicates, start, end)])


def _candidate_mask(shard: pa.RecordBatch, routing: RoutingConfig) -> np.ndarray:
    """Return a mask of the excerpts that may match another document and so need sorting.

    At least half of a window's non-anchor bytes lie on one side of its anchor. A window can therefore only occur in
    another document if the anchor plus that much left or right context does too.
    """
    data, offsets = flatten_bytes(shard["text"])
    doc_id = shard["doc_id"].to_numpy()
    anchors = offsets[:-1] + shard["anchor_at"].to_numpy()
    context_bytes = math.ceil((routing.window - routing.anchor) / 2)
    length = routing.anchor + context_bytes
    is_candidate = np.zeros(len(shard), bool)
    for starts in (anchors - context_bytes, anchors):
        rows = np.flatnonzero(
            (starts >= offsets[:-1]) & (starts + length <= offsets[1:])
        )
        group_ids = factorize(hash_spans(data, starts[rows], length))
        is_shared = (
            np.bincount(
                group_ids, doc_id[rows] > min_per_group(group_ids, doc_id[rows])
            )
            > 0
        )
        is_candidate[rows[is_shared[group_ids]]] = True
    return is_candidate


def _find_duplicate_runs(
    shard: pa.RecordBatch, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scan the suffix array for windows that also occur under a smaller ``doc_id``.

    Returns the excerpt index, start offset and end offset of each run of duplicate windows.
    """
    data, offsets = flatten_bytes(shard["text"])
    lengths = np.diff(offsets)
    byte_to_row = np.repeat(np.arange(len(shard), dtype=np.int32), lengths)
    doc_id = shard["doc_id"].to_numpy()
    windows = sliding_view(data, f"S{window}")
    is_duplicate = np.zeros(len(data), bool)
    for suffixes in iter_sorted_buckets(
        data, concat_ranges(offsets[:-1], lengths - window + 1), depth=window
    ):
        suffix_doc_ids = doc_id[byte_to_row[suffixes]]
        is_duplicate[suffixes] = suffix_doc_ids > min_per_group(
            np.cumsum(is_run_start(windows[suffixes])) - 1, suffix_doc_ids
        )
    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    )
    row = byte_to_row[run_starts]
    return row, run_starts - offsets[row], run_ends - 1 + window - offsets[row]
