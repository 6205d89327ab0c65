"""Executor-side NumPy and Arrow helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_BYTES = 2**20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values with the bijective SplitMix64 mixing function."""
    hashes = values.astype(np.uint64) + GOLDEN_GAMMA
    hashes = (hashes ^ (hashes >> 30)) * MULTIPLIERS[0]
    hashes = (hashes ^ (hashes >> 27)) * MULTIPLIERS[1]
    return hashes ^ (hashes >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as zero-based integer codes, in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy()


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and each text's offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = pc.fill_null(texts, b"")
    offsets = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
    )
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data`` and byte offsets, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def chunk_slices(sizes: pa.Array, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose total size, excluding each slice's last row, is less than ``limit``."""
    start_offsets = lengths_to_offsets(pc.fill_null(sizes, 0).to_numpy())[:-1]
    boundaries = [
        *np.flatnonzero(is_run_start(start_offsets // limit)).tolist(),
        len(sizes),
    ]
    return (slice(start, end) for start, end in pairwise(boundaries))


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to whole texts in chunks of about ``CHUNK_BYTES``. Nulls are passed as empty strings."""

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in chunk_slices(pc.binary_length(texts), CHUNK_BYTES):
                yield func(texts[row_slice])

    return F.arrow_udf(apply_in_chunks, return_type)(null_to_empty(text))


def null_to_empty(text: Column) -> Column:
    """Cast to string and replace nulls with an empty string."""
    return F.coalesce(text.cast("string"), F.lit(""))


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts, in order, each with its text index and vocabulary index."""

    text_no: np.ndarray
    word_no: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = pc.list_flatten(word_lists)
    is_nonempty = pc.greater(pc.binary_length(words), 0)
    encoded = pc.dictionary_encode(words.filter(is_nonempty))
    text_indices = pc.list_parent_indices(word_lists).filter(is_nonempty)
    return Words(
        text_indices.to_numpy(), encoded.indices.to_numpy(), encoded.dictionary
    )
