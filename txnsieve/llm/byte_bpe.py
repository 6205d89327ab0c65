"""Fast encoding for a byte-level BPE tokenizer saved in the ``tokenizers`` JSON format.

A pre-token never spans a word and the whitespace after it, so texts can be split at that boundary and each distinct
word in a batch encoded once. Merges are applied by ``tiktoken``, which produces the same ids several times faster. The
rare words on which it could differ or stall fall back to ``tokenizers``.
"""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from txnsieve.llm.arrays import (
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)

DEFAULT_FILE = "byte_bpe_50k.json"
# The regex that the ByteLevel pre-tokenizer uses to split text.
PRE_TOKEN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that map to their own code point in a byte-level vocabulary; the rest map to code points from 256 upward.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
ASCII_SPACES = b" \t\n\v\f\r"
LAST_UNICODE_SPACE = 0x3000

# This separator contains a split boundary, so it can never occur within a word.
SEPARATOR = "<| |>"
MAX_FAST_WORD_LENGTH = 512
CHUNK_BYTES = 2 * 2**20


def tokenizer_file(filename: str) -> str:
    """Return the path of a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


class ByteBpe:
    """Byte-level BPE encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    The tokenizer file is read at construction and serialized with the instance, so executors need no local copy.
    """

    def __init__(self, path: str | None = None):
        self._definition = Path(path or tokenizer_file(DEFAULT_FILE)).read_text(
            encoding="utf-8"
        )
        self._fast = _build_tiktoken_encoding(json.loads(self._definition))
        self._specials = self._fast.special_tokens_set - {SEPARATOR}
        self._tokenizer = None
        spaces = [
            chr(code_point)
            for code_point in range(LAST_UNICODE_SPACE + 1)
            if chr(code_point).isspace()
        ]
        self._may_end_space = np.isin(
            np.arange(256), [space.encode()[-1] for space in spaces]
        )
        self._is_space = np.isin(np.arange(256), list(ASCII_SPACES))

    def count(self, text: str) -> int:
        """Count the tokens in one text. For many or long texts, :meth:`encode` is faster."""
        if len(text) > MAX_FAST_WORD_LENGTH:
            return len(self._encode_plainly(text))
        return len(
            self._fast.encode(
                text, allowed_special=self._specials, disallowed_special=()
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets. Nulls produce no tokens."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._is_space[data[1:]] & ~self._may_end_space[data[:-1]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pc.dictionary_encode(binary_array(data, boundaries))
        ids, starts, lengths = self._encode_words(words.dictionary)
        word_indices = words.indices.to_numpy()
        starts = starts[word_indices]
        lengths = lengths[word_indices]
        return (
            ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, text_offsets)],
        )

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, with each word's start offset and length in it."""
        is_long = pc.binary_length(words).to_numpy() > MAX_FAST_WORD_LENGTH
        short_words = pc.if_else(is_long, pa.scalar(b"", words.type), words).to_numpy(
            zero_copy_only=False
        )
        joined = SEPARATOR.encode().join([*short_words, b""]).decode(errors="replace")
        ids = self._fast.encode_to_numpy(joined, allowed_special="all")
        ends = np.flatnonzero(ids == self._fast.max_token_value)
        lengths = np.diff(ends, prepend=-1) - 1
        starts = ends - lengths

        long_ids = [
            self._encode_plainly(word.decode(errors="replace"))
            for word in words.filter(is_long).to_pylist()
        ]
        lengths[is_long] = [len(word_ids) for word_ids in long_ids]
        starts[is_long] = len(ids) + lengths_to_offsets(lengths[is_long])[:-1]
        return np.concatenate([ids, *long_ids]), starts, lengths

    def _encode_plainly(self, text: str) -> np.ndarray:
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )


def _build_tiktoken_encoding(config: dict) -> tiktoken.Encoding:
    """Build a ``tiktoken`` encoding with the same vocabulary, adding ``SEPARATOR`` as the highest id."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_supported = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    if model["type"] != "BPE" or config["normalizer"] or not is_supported:
        raise ValueError(
            "expected a byte-level BPE tokenizer without a normalizer or a prefix space"
        )
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merge_ids != sorted(merge_ids):
        raise ValueError(
            "expected a tokenizer whose ids follow the order of its merges"
        )

    unprintable_bytes = sorted(set(range(256)) - set(PRINTABLE_BYTES))
    to_latin1 = {256 + i: byte for i, byte in enumerate(unprintable_bytes)}
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    regular_tokens = {
        token: rank
        for token, rank in model["vocab"].items()
        if token not in special_tokens
    }
    ranks = {
        token.translate(to_latin1).encode("latin-1"): rank
        for token, rank in regular_tokens.items()
    }
    special_tokens[SEPARATOR] = max([*ranks.values(), *special_tokens.values()]) + 1
    return tiktoken.Encoding(
        "byte_bpe",
        pat_str=PRE_TOKEN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
