"""Quality filters based on repetition within a document.

Word n-grams use a rolling hash that extends the hash of their first n - 1 words. An n-gram can only be duplicated if
its prefix is, so candidate positions are pruned as n grows. Texts are evaluated independently: there is no shuffle,
and a task holds about a megabyte of text at a time, or a single longer text.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnsieve.llm.arrays import (
    GOLDEN_GAMMA,
    Words,
    flatten_bytes,
    factorize,
    map_texts,
    mix64,
    lengths_to_offsets,
    split_words,
)

SYMBOLS = b"#*$%&|<>"
# Maximum fraction of a text covered by duplicate n-grams, keyed by n. These are twice the thresholds of Rae et al.
# (2021, table A1): first occurrences count here too, and a heading repeated as a footer should not reject a page.
NGRAM_LIMITS = {5: 0.30, 6: 0.28, 7: 0.26, 8: 0.24, 9: 0.22, 10: 0.20}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The first three fields define the base rules; shares are fractions of ``word_chars``."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_line_share: float = 0.20
    max_ngram_shares: Mapping[int, float] = field(default_factory=NGRAM_LIMITS.copy)

    def share_limits(self) -> dict[str, float]:
        """Return the threshold for each coverage column."""
        ngram_limits = {
            f"dup_{n}gram_share": limit
            for n, limit in sorted(self.max_ngram_shares.items())
        }
        return {"dup_line_share": self.max_line_share, **ngram_limits}

    def judge(self, text: Column) -> Column:
        """Return a struct column of the metrics and pass/fail flags described in :func:`measure_quality`."""
        fields = [f"{name} bigint" for name in COUNTS] + [
            "base_failed boolean",
            "kept boolean",
        ]
        fields += [f"{name} double" for name in self.share_limits()]
        return map_texts(
            text, lambda texts: _evaluate_rules(texts, self), ", ".join(fields)
        )


def measure_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return ``doc_id`` and quality metrics for the full ``text`` of each row in ``docs``.

    - ``n_words``, ``word_chars``: number of words (split on ASCII whitespace) and their total code points.
    - ``n_symbols``: number of characters that appear in ``SYMBOLS``.
    - ``n_dup_lines``, ``dup_line_share``: number and character share of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words in duplicate windows of ``repeat_window`` words, including first occurrences.
    - ``dup_<n>gram_share``: character share of duplicate n-grams, including first occurrences; overlaps count once.
    - ``base_failed``: the text has too few words or too many repeated words.
    - ``kept``: the base rules pass and every share is within its threshold.

    Null or empty text has no words and is rejected. Duplicate rows and null ids are evaluated like any other row.
    Other columns are ignored.
    """
    return docs.select("doc_id", rules.judge(F.col("text")).alias("found")).select(
        "doc_id", "found.*"
    )


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Filter to the rows that :func:`measure_quality` marks as ``kept``, leaving all columns unchanged."""
    return docs.filter(rules.judge(F.col("text"))["kept"])


def _evaluate_rules(texts: pa.Array, rules: QualityRules) -> pa.StructArray:
    def sum_by_text(
        text_idx: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_idx, weights, len(texts)).astype(np.int64)

    words = split_words(texts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.word_no]
    char_offsets = lengths_to_offsets(word_lengths)
    line_text_idx, line_chars = _duplicated_lines(texts)
    metrics = {
        "n_words": sum_by_text(words.text_no),
        "word_chars": sum_by_text(words.text_no, word_lengths),
        "n_symbols": sum_by_text(_symbol_text_indices(texts)),
        "n_dup_lines": sum_by_text(line_text_idx),
    }
    dup_chars = {"dup_line_share": sum_by_text(line_text_idx, line_chars)}
    for n, starts in _duplicated_ngrams(
        words, max([rules.repeat_window, *rules.max_ngram_shares])
    ):
        # Clip each n-gram at the start of the next one to avoid double-counting overlaps.
        ends = starts + n
        ends[:-1] = np.minimum(ends[:-1], starts[1:])
        dup_chars[f"dup_{n}gram_share"] = sum_by_text(
            words.text_no[starts], char_offsets[ends] - char_offsets[starts]
        )
        if n == rules.repeat_window:
            metrics["n_repeat_words"] = sum_by_text(
                words.text_no[starts], ends - starts
            )

    limits = rules.share_limits()
    shares = {
        name: dup_chars[name] / np.maximum(metrics["word_chars"], 1) for name in limits
    }
    is_repetitive = (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * metrics["n_words"]
    )
    metrics["base_failed"] = (metrics["n_words"] < rules.min_words) | is_repetitive
    metrics["kept"] = ~metrics["base_failed"] & np.all(
        [shares[name] <= limits[name] for name in limits], axis=0
    )
    metrics |= shares
    return pa.StructArray.from_arrays(list(metrics.values()), list(metrics))


def _duplicated_ngrams(words: Words, max_n: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n up to ``max_n`` with the sorted start indices of n-grams that are duplicated within their text."""
    word_hashes = mix64(words.word_no)
    text_end = np.cumsum(np.bincount(words.text_no))[words.text_no]
    starts = np.arange(len(word_hashes))
    hashes = mix64(~words.text_no)
    for n in range(1, max_n + 1):
        in_bounds = starts + n <= text_end[starts]
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * GOLDEN_GAMMA + word_hashes[starts + n - 1]
        ngram_ids = factorize(hashes)
        is_duplicated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_duplicated]
        hashes = hashes[is_duplicated]
        yield n, starts


def _duplicated_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and non-whitespace code point count of each non-blank line already seen in its text."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = pc.list_flatten(line_lists)
    text_idx = pc.list_parent_indices(line_lists).to_numpy()
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[
        np.unique(text_idx * len(lines) + factorize(lines), return_index=True)[1]
    ] = False
    n_chars = pc.utf8_length(
        pc.replace_substring_regex(lines.filter(is_duplicate), r"[\x20\x09-\x0D]+", "")
    ).to_numpy()
    return text_idx[is_duplicate][n_chars > 0], n_chars[n_chars > 0]


def _symbol_text_indices(texts: pa.Array) -> np.ndarray:
    """Return the text index of each symbol occurrence."""
    data, offsets = flatten_bytes(texts)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    return np.searchsorted(offsets, np.flatnonzero(is_symbol[data]), "right") - 1
