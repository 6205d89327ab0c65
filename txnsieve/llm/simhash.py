"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (Pagh 2016).

For a Hamming radius r, each fingerprint bit is assigned a non-zero vector of r + 1 bits. Every non-zero vector v
defines a mask: the bits whose vector has an odd dot product with v. Any r vectors are all orthogonal to some v, so two
fingerprints within the radius collide under at least one mask and there are no false negatives.

Fingerprints are deduplicated before the search. An oversized bucket is split recursively on its unmasked bits, halving
their number each time, until it is small enough or has too few unmasked bits to be large. Each bucket emits a spanning
forest instead of all matching pairs.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnsieve.functions.expressions import array_literal
from txnsieve.llm.arrays import map_texts, is_run_start
from txnsieve.llm.components import component_roots, merge_labels
from txnsieve.llm.frames import repartition_by_keys, row_struct
from txnsieve.operators.skew import join_group_summary_salted
from txnsieve.scratch import checkpoint_dataframe, materialize_to_parquet

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
LARGEST_DISTANCE = 7
SHINGLE_SEED = 42
SHINGLES_PER_VOTE = 2**15
MAX_BUCKET = 4096
ENTRIES_PER_TASK = 1_000_000


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of the full text as a signed 64-bit integer.

    ASCII letters are lowercased and the text is split on ASCII whitespace. A bit is set if it is set in the XXH64 hash
    of more than half of the shingles, counting duplicates. Text shorter than ``shingle_words`` words forms a single
    shingle. Null text or text with no words hashes to 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        hashes = [
            _fingerprint(data, shingle_words)
            for data in texts.cast(pa.large_binary()).to_pylist()
        ]
        return pa.array(hashes, pa.int64())

    return map_texts(text, compute_fingerprints, "bigint")


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return signed 64-bit masks extending ``base_mask``; for any ``radius`` other bits, one mask excludes them all."""
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [bit for bit in range(64) if not base_mask >> bit & 1]
    masks = set()
    for probe in vectors:
        mask_bits = (
            bit
            for i, bit in enumerate(free_bits)
            if (vectors[i % len(vectors)] & probe).bit_count() % 2
        )
        masks.add(
            base_mask | sum(-(2**63) if bit == 63 else 2**bit for bit in mask_bits)
        )
    return sorted(masks)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, the :func:`fingerprint` of ``text`` and ``component_id`` for each row of ``docs``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and ``component_id`` is the
    smallest id in the connected component. Null and empty texts have fingerprint 0 and are matched like any other.
    Duplicate rows are preserved. ``component_id`` is null only if every id in the group is null. Other columns are
    ignored.
    """
    grouped = _with_representatives(docs, shingle_words, max_distance)
    return grouped.select(
        "key.doc_id", "fingerprint", F.col("leader_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row with the smallest id from each of the :func:`near_duplicate_groups`, with all columns."""
    grouped = _with_representatives(docs, shingle_words, max_distance)
    is_representative = F.col("key.doc_id").eqNullSafe(F.col("leader_id")) & (
        F.col("key.text_hash") == F.col("leader_hash")
    )
    # Use a string join key: a struct key would be cast for the join, shuffling the texts a second time.
    join_key = F.concat_ws(":", "key.doc_id", "key.text_hash").alias("name")
    representatives = grouped.filter(is_representative).select(join_key).distinct()
    deduplicated = (
        docs.select(row_struct(), _row_key())
        .select("row", join_key)
        .dropDuplicates(["name"])
    )
    return deduplicated.join(representatives.hint("shuffle_merge"), "name").select(
        "row.*"
    )


def linked_fingerprints(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return edges (``node``, ``other``) between the distinct ``fingerprint`` values.

    The edges produce the same connected components as linking every pair within ``radius``.
    """
    if not 0 <= radius <= LARGEST_DISTANCE:
        raise ValueError(f"the distance must be from 0 to {LARGEST_DISTANCE}")
    find_edges = partial(_link_buckets, radius=radius)
    pending = fingerprints.withColumn("mask", F.lit(0).cast("bigint"))
    base_masks = [0]
    edges = None
    while base_masks:
        entries = _expand_by_masks(pending, base_masks, radius)
        bucket_sizes = entries.groupBy("mask", "bucket").agg(F.count("*").alias("size"))
        collisions = checkpoint_dataframe(bucket_sizes.filter(F.col("size") > 1))
        entries = join_group_summary_salted(
            entries, collisions, ["mask", "bucket"], "size"
        )
        # A bucket with at most `radius` unmasked bits is tiny and cannot be split further.
        is_oversized = (F.col("size") > MAX_BUCKET) & (
            64 - F.bit_count("mask") > radius
        )
        n_entries, base_masks = collisions.agg(
            F.sum("size"), F.collect_set(F.when(is_oversized, F.col("mask")))
        ).first()

        candidates = entries.filter(~is_oversized).select(
            "mask", "bucket", "fingerprint"
        )
        candidates = repartition_by_keys(
            candidates, math.ceil((n_entries or 0) / ENTRIES_PER_TASK), "mask", "bucket"
        )
        new_edges = candidates.sortWithinPartitions("bucket", "mask").mapInArrow(
            find_edges, "node bigint, other bigint"
        )
        edges = new_edges if edges is None else edges.unionByName(new_edges)
        if base_masks:
            pending = checkpoint_dataframe(
                entries.filter(is_oversized).select("mask", "fingerprint")
            )
    return edges


def _row_key() -> Column:
    """Build a key that sorts by id, nulls last, and distinguishes different texts with the same id."""
    doc_id = F.col("doc_id").cast("bigint")
    text_hash = F.xxhash64(F.col("text").cast("string"))
    return F.struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
        text_hash.alias("text_hash"),
    ).alias("key")


def _with_representatives(
    docs: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint`` with the id and text hash of its group's smallest key."""
    hashed = materialize_to_parquet(
        docs.select(
            _row_key(), fingerprint(F.col("text"), shingle_words).alias("fingerprint")
        )
    )
    distinct = materialize_to_parquet(
        hashed.groupBy("fingerprint").agg(
            F.min("key").alias("key"), F.count("*").alias("n_rows")
        )
    )
    roots = component_roots(linked_fingerprints(distinct.select("fingerprint"), radius))

    components = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    components = checkpoint_dataframe(
        components.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    min_key = F.min("key")
    representatives = components.groupBy("root").agg(
        min_key["doc_id"].alias("leader_id"),
        min_key["text_hash"].alias("leader_hash"),
        F.count("*").alias("n_members"),
    )
    lookup = join_group_summary_salted(
        components, checkpoint_dataframe(representatives), ["root"], "n_members"
    )
    lookup = checkpoint_dataframe(
        lookup.select("fingerprint", "n_rows", "leader_id", "leader_hash")
    )
    return join_group_summary_salted(hashed, lookup, ["fingerprint"], "n_rows")


def _expand_by_masks(
    entries: DataFrame, base_masks: Sequence[int], radius: int
) -> DataFrame:
    """Explode each entry into one row per covering mask that extends its current ``mask``, and add its ``bucket``."""
    families = array_literal(
        [covering_masks(radius, base_mask) for base_mask in base_masks], "array<bigint>"
    )
    family_idx = F.array_position(
        array_literal(base_masks, "bigint"), F.col("mask")
    ).cast("int")
    exploded = entries.select(
        "fingerprint", F.explode(F.element_at(families, family_idx)).alias("mask")
    )
    return exploded.withColumn("bucket", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _link_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges from entries sorted by bucket, buffering each batch's last bucket as it may continue in the next."""
    buffered = np.empty((2, 0), np.int64)
    for batch in batches:
        entries = np.hstack(
            [buffered, [batch["mask"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        bucket_ids = np.cumsum(
            is_run_start(entries[0]) | is_run_start(entries[0] & entries[1])
        )
        is_complete = bucket_ids < bucket_ids[-1]
        buffered = entries[:, ~is_complete]
        yield _spanning_forest(entries[1, is_complete], bucket_ids[is_complete], radius)
    yield _spanning_forest(buffered[1], np.zeros_like(buffered[1]), radius)


def _spanning_forest(
    fingerprints: np.ndarray, bucket_ids: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Compare all pairs within each bucket and link each fingerprint to the smallest in its connected component."""
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    bits = fingerprints.astype(np.uint64)
    bucket_end = np.searchsorted(bucket_ids, bucket_ids, "right")
    labels = np.arange(len(nodes))
    rows = np.arange(len(bits))
    for offset in count(1):
        rows = rows[rows + offset < bucket_end[rows]]
        if not len(rows):
            break
        matches = rows[np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= radius]
        labels = merge_labels(labels, node_ids[matches], node_ids[matches + offset])
    is_non_root = nodes != nodes[labels]
    return pa.record_batch(
        {"node": nodes[is_non_root], "other": nodes[labels[is_non_root]]}
    )


def _fingerprint(data: bytes, shingle_words: int) -> int:
    words = data.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_VOTE):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_VOTE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )
