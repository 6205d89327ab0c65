"""Incremental token counts that are updated after edits without re-encoding whole documents.

Each document is split at pre-token boundaries into segments of about ``SEGMENT_CHARS`` characters. These form the
leaves of a segment tree whose nodes store the character and token counts of their subtrees. An edit locates the
affected leaves using the character counts, re-encodes them with one unchanged character of context on either side, and
propagates the new counts to the root. The trees are plain array columns, so an index can be written to Parquet and
updated by later jobs.
"""

import re
from collections.abc import Callable, Iterator
from itertools import pairwise, zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnsieve.llm.arrays import (
    CHUNK_BYTES,
    chunk_slices,
    map_texts,
    lengths_to_offsets,
    null_to_empty,
)
from txnsieve.llm.byte_bpe import ByteBpe

SEGMENT_CHARS = 96
# A segment ends where a word is followed by ASCII whitespace, a boundary that depends only on those two characters.
SEGMENT = re.compile(rf".{{1,{SEGMENT_CHARS}}}.*?(?:(?<=\S)(?=[ \t-\r])|\Z)", re.DOTALL)
TREE_TYPE = "struct<chars: array<int>, tokens: array<int>>"
EDITS_TYPE = "array<struct<start: bigint, end: bigint, replacement: string>>"


class SegmentTree:
    """Character and token counts in heap order: node 1 is the root, and the second half holds the leaves."""

    def __init__(self, chars: np.ndarray, tokens: np.ndarray):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def over(cls, leaf_chars: np.ndarray, leaf_tokens: np.ndarray) -> "SegmentTree":
        """Build a tree from leaf counts, padding with empty leaves to a power of two."""
        width = 1 << max(len(leaf_chars) - 1, 0).bit_length()
        sums = np.zeros((2, 2 * width), np.int32)
        sums[:, width : width + len(leaf_chars)] = leaf_chars, leaf_tokens
        while width > 1:
            sums[:, width // 2 : width] = (
                sums[:, width : 2 * width : 2] + sums[:, width + 1 : 2 * width : 2]
            )
            width //= 2
        return cls(*sums)

    def edit(
        self,
        text: str,
        start: int,
        end: int,
        replacement: str,
        count_tokens: Callable[[str], int],
    ) -> int:
        """Update the counts for a replacement of ``text[start:end]`` and return the number of re-encoded characters."""
        first, region_start = self._leaf_at(start - 1)
        last, last_start = self._leaf_at(end)
        region = (
            text[region_start:start]
            + replacement
            + text[end : last_start + self.chars[last]]
        )
        leaves = [
            (len(segment), count_tokens(segment)) for segment in SEGMENT.findall(region)
        ]
        if (
            len(leaves) == last - first + 2
            and leaves[-2][0] + leaves[-1][0] <= 2 * SEGMENT_CHARS
        ):
            leaves[-2:] = [
                (leaves[-2][0] + leaves[-1][0], leaves[-2][1] + leaves[-1][1])
            ]
        if len(leaves) <= last - first + 1:
            for node, leaf in zip_longest(
                range(first, last + 1), leaves, fillvalue=(0, 0)
            ):
                self._set_leaf(node, *leaf)
        else:
            self._splice(first, last, leaves)
        return len(region)

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing ``position``, clamped to the text bounds."""
        position = max(min(position, int(self.chars[1]) - 1), 0)
        node, node_start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= (right_start := node_start + int(self.chars[node])):
                node, node_start = node + 1, right_start
        return node, node_start

    def _set_leaf(self, leaf: int, n_chars: int, n_tokens: int) -> None:
        path = leaf >> np.arange(leaf.bit_length())
        self.chars[path] += n_chars - self.chars[leaf]
        self.tokens[path] += n_tokens - self.tokens[leaf]

    def _splice(self, first: int, last: int, leaves: list[tuple[int, int]]) -> None:
        """Rebuild the tree to fit more leaves than the region had, recomputing the sums without re-encoding."""
        old_counts = np.column_stack([self.chars, self.tokens])
        spliced = np.concatenate(
            [old_counts[len(old_counts) // 2 : first], leaves, old_counts[last + 1 :]]
        )
        tree = SegmentTree.over(*spliced[spliced[:, 0] > 0].T)
        self.chars, self.tokens = tree.chars, tree.tokens


def index_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add the segment ``tree`` and ``n_tokens`` of each ``text``, preserving all rows and other columns of ``docs``.

    Existing columns with these two names are overwritten. Null or empty text has no tokens. Rows are processed
    independently with no shuffle, so ids, ties and duplicate rows have no effect.
    """
    encoder = ByteBpe(tokenizer_path)
    indexed = docs.withColumn(
        "tree",
        map_texts(F.col("text"), lambda texts: _build_trees(texts, encoder), TREE_TYPE),
    )
    return indexed.withColumn("n_tokens", F.col("tree.tokens")[1].cast("bigint"))


def attach_edits(index: DataFrame, edits: DataFrame) -> DataFrame:
    """Add an ``edits`` column to the index from rows of ``doc_id``, ``edit_no``, ``start``, ``end``, ``replacement``.

    Each document's edits are sorted by these columns, nulls first. Duplicate edits are each applied, and edits for
    unknown documents are ignored. Like its text, all of a document's edits are held in a single row.
    """
    sorted_edits = F.sort_array(
        F.collect_list(F.struct("edit_no", "start", "end", "replacement"))
    )
    edits_by_doc = edits.groupBy("doc_id").agg(
        F.transform(sorted_edits, lambda edit: edit.dropFields("edit_no")).alias(
            "edits"
        )
    )
    return index.drop("edits").join(edits_by_doc, "doc_id", "left")


def apply_edits(index: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Apply each row's ``edits`` to an index from :func:`index_tokens` or from an earlier call.

    Edits are applied in order, each replacing the code points in ``[start, end)`` of the text as edited so far. Offsets
    are clamped to the text bounds. An ``end`` that is null or less than ``start`` inserts, a null ``replacement``
    deletes, and an edit with a null ``start`` is a no-op. Null text is treated as empty.

    Returns the updated index (``doc_id``, ``text``, ``tree`` and ``n_tokens``) plus ``n_tokens_before`` and
    ``reencoded_chars``. Other columns are ignored.
    """
    encoder = ByteBpe(tokenizer_path)

    def apply_partition_edits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in chunk_slices(pc.binary_length(batch["text"]), CHUNK_BYTES):
                yield _apply_batch_edits(batch[row_slice], encoder)

    doc_id = F.col("doc_id").cast("bigint")
    text = null_to_empty(F.col("text")).alias("text")
    input_df = index.select(doc_id, text, "tree", F.col("edits").cast(EDITS_TYPE))
    count_fields = "n_tokens bigint, n_tokens_before bigint, reencoded_chars bigint"
    return input_df.mapInArrow(
        apply_partition_edits,
        f"doc_id bigint, text string, tree {TREE_TYPE}, {count_fields}",
    )


def _build_trees(texts: pa.Array, encoder: ByteBpe) -> pa.StructArray:
    segments = pa.array(
        [SEGMENT.findall(text) for text in texts.to_pylist()], pa.list_(pa.string())
    )
    chars = pc.utf8_length(segments.values).to_numpy()
    tokens = np.diff(encoder.encode(segments.values)[1])
    doc_slices = (
        slice(start, end) for start, end in pairwise(segments.offsets.to_pylist())
    )
    return _trees_to_struct_array(
        [
            SegmentTree.over(chars[doc_slice], tokens[doc_slice])
            for doc_slice in doc_slices
        ]
    )


def _apply_batch_edits(batch: pa.RecordBatch, encoder: ByteBpe) -> pa.RecordBatch:
    texts, trees, counts = [], [], []
    for text, tree_struct, edits in zip(
        batch["text"].to_pylist(), batch["tree"], batch["edits"].to_pylist()
    ):
        tree = SegmentTree(
            *(np.array(tree_struct[field].values) for field in ("chars", "tokens"))
        )
        n_tokens_before = int(tree.tokens[1])
        n_reencoded = 0
        for edit in edits or ():
            if edit and edit["start"] is not None:
                start = min(max(edit["start"], 0), len(text))
                end = min(max(edit["end"] or 0, start), len(text))
                replacement = edit["replacement"] or ""
                n_reencoded += tree.edit(text, start, end, replacement, encoder.count)
                text = text[:start] + replacement + text[end:]
        texts.append(text)
        trees.append(tree)
        counts.append((int(tree.tokens[1]), n_tokens_before, n_reencoded))
    columns = {
        "doc_id": batch["doc_id"],
        "text": texts,
        "tree": _trees_to_struct_array(trees),
    }
    return pa.record_batch(
        columns
        | dict(zip(("n_tokens", "n_tokens_before", "reencoded_chars"), zip(*counts)))
    )


def _trees_to_struct_array(trees: list[SegmentTree]) -> pa.StructArray:
    offsets = lengths_to_offsets(np.array([len(tree.chars) for tree in trees]))
    chars = pa.ListArray.from_arrays(
        offsets, np.concatenate([tree.chars for tree in trees])
    )
    tokens = pa.ListArray.from_arrays(
        offsets, np.concatenate([tree.tokens for tree in trees])
    )
    return pa.StructArray.from_arrays([chars, tokens], ["chars", "tokens"])
