"""Document quality classifier using an SVM with naive Bayes features (NBSVM, Wang and Manning 2012).

Each text is represented by binary features: hashed n-grams of words and of word shapes. Features are scaled by the
log-count ratio of the two classes, computed over all labelled rows in one aggregation. A linear model with hinge loss
is then fitted to a bounded sample by dual coordinate descent (Hsieh et al. 2008). Scoring needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnsieve.llm.arrays import (
    CHUNK_BYTES,
    GOLDEN_GAMMA,
    Words,
    chunk_slices,
    flatten_bytes,
    map_texts,
    mix64,
    lengths_to_offsets,
    null_to_empty,
    split_words,
    is_run_start,
)
from txnsieve.operators.skew import broadcast_if_small
from txnsieve.scratch import checkpoint_dataframe

# Words and word shapes each have their own block of feature indices and their own maximum n-gram length.
BLOCK_BITS = 19
LONGEST_NGRAMS = (2, 3)
N_FEATURES = len(LONGEST_NGRAMS) << BLOCK_BITS

MAX_FIT_ROWS = 20_000
MAX_FIT_BYTES = 48 * 2**20
SMOOTHING = 1.0
MAX_EPOCHS = 50
TOLERANCE = 0.05
# The score is sigmoid(MARGIN_SLOPE * margin), so margins of -1 and +1 score 0.05 and 0.95.
MARGIN_SLOPE = 3.0
THRESHOLD = 0.3


class BinaryFeatures(NamedTuple):
    """Sparse binary features of a batch of texts: distinct (text index, feature index) pairs, sorted by text."""

    text_no: np.ndarray
    feature: np.ndarray

    def scaled(self, ratios: np.ndarray) -> np.ndarray:
        """Return each feature's log-count ratio, L2-normalised per text and block to remove text length bias."""
        values = ratios[self.feature]
        block = self.text_no * len(LONGEST_NGRAMS) + (self.feature >> BLOCK_BITS)
        norms = np.sqrt(np.bincount(block, values * values))
        return values / np.where(norms > 0, norms, 1)[block]


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Fitted model with ``N_FEATURES`` log-count ratios and weights, regardless of corpus size."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Score text from 0 to 1; higher means label 1 is more likely. Null or empty text uses only the bias."""

        def score_batch(texts: pa.Array) -> pa.Array:
            features = extract_features(texts)
            terms = features.scaled(self.ratios) * self.weights[features.feature]
            margins = np.bincount(features.text_no, terms, len(texts)) + self.bias
            return pa.array((1 + np.tanh(MARGIN_SLOPE * margins / 2)) / 2)

        return map_texts(text, score_batch, "double")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    cost: float = 1.0,
    max_rows: int = MAX_FIT_ROWS,
    max_bytes: int = MAX_FIT_BYTES,
) -> QualityModel:
    """Train a model to predict ``labels.quality`` (0 or 1) from ``docs.text``, joined on ``doc_id``.

    Log-count ratios use every labelled document. Weights are fitted to a hash-based sample of at most ``max_rows``
    untruncated texts and ``max_bytes`` bytes. Null, non-binary and conflicting labels are ignored, and duplicate
    labels count once. Without labels, every text scores 0.5.
    """
    valid_labels = labels.filter(F.col("quality").cast("int").isin(0, 1)).groupBy(
        "doc_id"
    )
    valid_labels = valid_labels.agg(
        F.min("quality").cast("int").alias("label"),
        F.max("quality").cast("int").alias("highest"),
    )
    valid_labels = checkpoint_dataframe(
        valid_labels.filter(F.col("label") == F.col("highest")).drop("highest")
    )
    examples = docs.select("doc_id", null_to_empty(F.col("text")).alias("text")).join(
        broadcast_if_small(valid_labels), "doc_id"
    )

    ratios = _log_count_ratios(examples.select("text", "label"))
    sample = _bounded_sample(examples, max_rows, max_bytes)
    train_table = (
        sample.select("draw", "label", _feature_lists(F.col("text")).alias("features"))
        .toArrow()
        .sort_by("draw")
    )
    features = [row.values.to_numpy() for row in train_table["features"]]
    values = [
        BinaryFeatures(np.zeros_like(indices), indices)
        .scaled(ratios)
        .astype(np.float32)
        for indices in features
    ]
    weights, bias = dual_coordinate_descent(
        features, values, 2 * train_table["label"].to_numpy() - 1, cost
    )
    return QualityModel(ratios, weights.astype(np.float32), bias)


def score_documents(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, the ``score`` of the full ``text``, and ``predicted`` (0 or 1) for each row of ``docs``.

    Scores at or above ``threshold`` predict 1. The score depends only on the text. Other columns are ignored.
    """
    scored = docs.select("doc_id", model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_model(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows for which :func:`score_documents` predicts 1, with all columns unchanged."""
    return docs.filter(model.score(F.col("text")) >= threshold)


def extract_features(texts: pa.Array) -> BinaryFeatures:
    """Extract the distinct hashed word and word-shape n-grams of each text."""
    words = split_words(texts)
    lowercase_vocab = (
        pc.ascii_lower(words.vocabulary)
        .cast(pa.large_binary())
        .to_numpy(zero_copy_only=False)
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, lowercase_vocab), np.uint64, len(lowercase_vocab)
    )
    packed_pairs = []
    for block, (tokens, max_ngram) in enumerate(
        zip((word_hashes[words.word_no], _hash_word_shapes(words)), LONGEST_NGRAMS)
    ):
        hashes = np.zeros(len(tokens) + 1, np.uint64)
        for offset in range(max_ngram):
            hashes = (hashes[:-1] + tokens[offset:]) * GOLDEN_GAMMA
            feature_idx = (hashes >> (64 - BLOCK_BITS)).view(np.int64) + (
                block << BLOCK_BITS
            )
            text_idx = words.text_no[offset:]
            packed_pairs.append(
                (text_idx << 32 | feature_idx)[text_idx == words.text_no[: len(hashes)]]
            )
    packed_pairs = np.sort(np.concatenate(packed_pairs))
    packed_pairs = packed_pairs[is_run_start(packed_pairs)]
    return BinaryFeatures(packed_pairs >> 32, packed_pairs & (2**32 - 1))


def dual_coordinate_descent(
    features: list[np.ndarray], values: list[np.ndarray], signs: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit weights and bias to sparse rows, minimising half their squared L2 norm plus ``cost`` times the hinge loss."""
    weights = np.zeros(N_FEATURES)
    bias = 0.0
    duals = np.zeros(len(signs))
    hessian_diag = [float(row @ row) + 1 for row in values]
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        max_violation = 0.0
        for row in rng.permutation(len(signs)).tolist():
            gradient = (
                signs[row] * (weights.take(features[row]) @ values[row] + bias) - 1
            )
            dual = min(max(duals[row] - gradient / hessian_diag[row], 0.0), cost)
            if dual != duals[row]:
                step = float((dual - duals[row]) * signs[row])
                weights[features[row]] += step * values[row]
                bias, duals[row], max_violation = (
                    bias + step,
                    dual,
                    max(max_violation, abs(gradient)),
                )
        if max_violation < TOLERANCE:
            break
    return weights, bias


def _hash_word_shapes(words: Words) -> np.ndarray:
    """Hash each word's shape: the character classes of its first two and last two bytes, plus a repeated-word flag."""
    char_classes = np.arange(256, dtype=np.uint64)
    for first, last in (b"az", b"AZ", b"09", b"\x80\xff"):
        char_classes[first : last + 1] = first
    data, offsets = flatten_bytes(words.vocabulary)
    first, last = offsets[:-1], offsets[1:] - 1
    shapes = np.zeros(len(first), np.uint64)
    for positions in (
        first,
        np.minimum(first + 1, last),
        np.maximum(last - 1, first),
        last,
    ):
        shapes = shapes << 8 | char_classes[data[positions]]
    repeats_previous = ~(is_run_start(words.word_no) | is_run_start(words.text_no))
    return mix64(shapes[words.word_no] << 1 | repeats_previous)


def _feature_lists(text: Column) -> Column:
    def featurize_batch(texts: pa.Array) -> pa.Array:
        features = extract_features(texts)
        offsets = lengths_to_offsets(
            np.bincount(features.text_no, minlength=len(texts))
        )
        return pa.ListArray.from_arrays(offsets, features.feature.astype(np.int32))

    return map_texts(text, featurize_batch, "array<int>")


def _log_count_ratios(examples: DataFrame) -> np.ndarray:
    """Compute the log ratio of each feature's smoothed frequency in class 1 to class 0, normalised per block."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(2 * N_FEATURES, np.int64)
        for batch in batches:
            for chunk in chunk_slices(pc.binary_length(batch["text"]), CHUNK_BYTES):
                features = extract_features(batch["text"][chunk])
                np.add.at(
                    totals,
                    batch["label"][chunk].to_numpy()[features.text_no] * N_FEATURES
                    + features.feature,
                    1,
                )
        slots = np.flatnonzero(totals)
        yield pa.record_batch({"slot": slots, "n": totals[slots]})

    slot_counts = (
        examples.mapInArrow(count_features, "slot bigint, n bigint")
        .groupBy("slot")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(2 * N_FEATURES)
    counts[slot_counts["slot"].to_numpy()] = slot_counts["n"].to_numpy()
    counts = counts.reshape(2, len(LONGEST_NGRAMS), -1)
    is_seen = counts.any(axis=0)
    smoothed = counts + SMOOTHING
    frequencies = smoothed / np.maximum(
        (smoothed * is_seen).sum(axis=2, keepdims=True), SMOOTHING
    )
    return (
        (np.log(frequencies[1] / frequencies[0]) * is_seen).ravel().astype(np.float32)
    )


def _bounded_sample(examples: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Sample the distinct examples with the lowest hashes, up to ``max_rows`` rows and ``max_bytes`` bytes."""
    hashed = examples.withColumns(
        {"draw": F.xxhash64("doc_id", "text"), "size": F.octet_length("text")}
    )
    hashed = hashed.filter(F.col("size") <= max_bytes)
    candidates = (
        hashed.select("draw", "size")
        .distinct()
        .orderBy("draw")
        .limit(max_rows)
        .toArrow()
    )
    sample_hashes = candidates["draw"].to_numpy()[
        np.cumsum(candidates["size"].to_numpy(), dtype=np.int64) <= max_bytes
    ]
    return hashed.filter(
        F.col("draw") <= int(sample_hashes[-1]) if len(sample_hashes) else F.lit(False)
    ).dropDuplicates(["draw"])
