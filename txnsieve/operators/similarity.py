"""Nearest-neighbour search over embeddings using cosine similarity.

Spark distributes the vectors across tasks. Each task computes similarities by matrix multiplication and keeps
the top k, so the full cross join is never materialised as rows.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnsieve.functions.amounts import is_finite
from txnsieve.session import pickle_module_by_value

pickle_module_by_value(__name__)

DIMENSIONS = 64
# Similarities are rounded to this many decimals for ranking; ties are broken by the lower id.
RANK_DECIMALS = 9
MAX_BROADCAST_CARDS = 50_000
VECTORS_PER_TASK = 20_000
SIMILARITY_BATCH_SIZE = 2**18


def is_valid_embedding(embedding: Column) -> Column:
    """Check that an embedding has ``DIMENSIONS`` finite entries that are not all zero."""
    min_value = F.array_min(embedding)
    max_value = F.array_max(embedding)
    is_complete = (F.size(embedding) == DIMENSIONS) & (
        F.size(F.array_compact(embedding)) == DIMENSIONS
    )
    return F.coalesce(
        is_complete
        & is_finite(min_value)
        & is_finite(max_value)
        & ((min_value != 0) | (max_value != 0)),
        F.lit(False),
    )


def unit_vectors(table: pa.Table) -> np.ndarray:
    """Return the table's embeddings as L2-normalised vectors. All embeddings must be valid."""
    vectors = (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(-1, DIMENSIONS)
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def find_top_k_matches(
    vectors: np.ndarray, candidates: np.ndarray, k: int, decimals: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and similarities of each vector's top k candidates, breaking ties by lowest index."""
    top_indices = np.empty((len(vectors), min(k, len(candidates))), dtype=np.int64)
    batch_size = max(SIMILARITY_BATCH_SIZE // max(len(candidates), 1), 1)
    for start in range(0, len(vectors), batch_size):
        scores = vectors[start : start + batch_size] @ candidates.T
        if decimals is not None:
            scores.round(decimals, out=scores)
        for rank in range(top_indices.shape[1]):
            top_indices[start : start + batch_size, rank] = best_indices = (
                scores.argmax(axis=1)
            )
            scores[np.arange(len(scores)), best_indices] = -np.inf
    return top_indices, np.einsum("id,ikd->ik", vectors, candidates[top_indices])


def keep_top_k(matches_df: DataFrame, match_id_col: str, k: int) -> DataFrame:
    """Keep the top k matches per question by ``similarity`` and add their ``rank_no``."""
    rank_window = Window.partitionBy("question_id").orderBy(
        F.round("similarity", RANK_DECIMALS).desc(), match_id_col
    )
    return matches_df.withColumn("rank_no", F.row_number().over(rank_window)).filter(
        F.col("rank_no") <= k
    )


def nearest_tables(questions: DataFrame, cards: DataFrame, k: int = 3) -> DataFrame:
    """Return the exact k nearest catalogue cards per question, ignoring invalid embeddings on both sides.

    A catalogue of up to ``MAX_BROADCAST_CARDS`` is broadcast to avoid a shuffle. A larger one is hash-partitioned
    into blocks of about that size, and each block is searched for every chunk of questions.
    """
    schema = "question_id bigint, rank_no int, table_id bigint, card_name string, similarity double"
    questions = questions.filter(is_valid_embedding(F.col("embedding"))).select(
        "question_id", "embedding"
    )
    cards = cards.filter(is_valid_embedding(F.col("embedding"))).select(
        "table_id", "card_name", "embedding"
    )

    def search(question_batch: pa.Table, catalogue: pa.Table) -> pa.Table:
        catalogue = catalogue.sort_by("table_id")
        card_indices, similarities = find_top_k_matches(
            unit_vectors(question_batch), unit_vectors(catalogue), k, RANK_DECIMALS
        )
        question_indices, ranks = np.indices(
            card_indices.shape, dtype=np.int32
        ).reshape(2, -1)
        return pa.table(
            {
                "question_id": question_batch["question_id"].take(question_indices),
                "rank_no": ranks + 1,
                "table_id": catalogue["table_id"].take(card_indices.ravel()),
                "card_name": catalogue["card_name"].take(card_indices.ravel()),
                "similarity": similarities.ravel(),
            }
        )

    n_blocks = math.ceil(cards.count() / MAX_BROADCAST_CARDS)
    if n_blocks <= 1:
        broadcast_cards = questions.sparkSession.sparkContext.broadcast(cards.toArrow())

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from search(pa.table(batch), broadcast_cards.value).to_batches()

        return questions.mapInArrow(search_batches, schema)

    n_chunks = questions.count() // VECTORS_PER_TASK + 1
    question_chunks_df = questions.withColumn(
        "chunk", _hash_partition_id("question_id", n_chunks)
    ).withColumn("block", _explode_partition_ids(n_blocks))
    card_blocks_df = cards.withColumn(
        "chunk", _explode_partition_ids(n_chunks)
    ).withColumn("block", _hash_partition_id("table_id", n_blocks))
    matches_df = (
        question_chunks_df.groupBy("chunk", "block")
        .cogroup(card_blocks_df.groupBy("chunk", "block"))
        .applyInArrow(search, schema)
    )
    return keep_top_k(matches_df, "table_id", k)


def _hash_partition_id(key: str, n_partitions: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))
