"""Approximate nearest neighbour search for question sets too large for an all-pairs comparison.

Each pass samples pivots from the questions, assigns every question to its nearest few cells and searches each cell
independently. Cell size stays constant as the table grows. Independent passes are repeated, each with more cells per
question, until a sample of questions reaches the target accuracy, measured against that sample's exact neighbours.
Clustered embeddings need one pass; less structured embeddings need more.
"""

import logging
import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnsieve.operators.similarity import (
    RANK_DECIMALS,
    find_top_k_matches,
    is_valid_embedding,
    keep_top_k,
    unit_vectors,
)
from txnsieve.operators.skew import join_group_summary
from txnsieve.scratch import checkpoint_dataframe, materialize_to_parquet
from txnsieve.session import pickle_module_by_value

pickle_module_by_value(__name__)
log = logging.getLogger(__name__)

MATCH_SCHEMA = "question_id bigint, neighbour_id bigint, similarity double"
MEAN_CELL_ROWS = 1024
MAX_CELL_ROWS = 4096
MIN_CELLS = 16
MAX_PIVOTS_PER_SET = 2048
CELLS_PER_QUESTION = (4, 8, 16)
N_PROBES = 512
QUESTION_BATCH_SIZE = 1024


def find_similar_questions(
    questions: DataFrame, k: int = 3, tolerance: float = 0.05, share: float = 0.95
) -> DataFrame:
    """Return k approximate nearest neighbours, with exact similarities, for each question with a valid embedding.

    For at least ``share`` of the sampled rows, the similarity is within ``tolerance`` of the exact neighbour's at the
    same rank. Every search includes fallback candidates, so even a question alone in its cells gets k neighbours.
    """
    points_df = questions.filter(is_valid_embedding(F.col("embedding"))).select(
        "question_id", "embedding"
    )
    n_points = points_df.count()
    sample = _sample_points(points_df, max(N_PROBES, k + 1), seed=-1)
    if n_points < 2:
        return _rank_matches(
            points_df.sparkSession.createDataFrame([], MATCH_SCHEMA), k
        )
    ground_truth = _collect_similarities(
        _rank_matches(_brute_force_search(sample, points_df, k), k)
    )
    is_sampled = F.col("question_id").isin(sample["question_id"].to_pylist())

    top_k_df = None
    for pass_no in count():
        cells_per_point = CELLS_PER_QUESTION[min(pass_no, len(CELLS_PER_QUESTION) - 1)]
        matches_df = _search_cells(
            assign_cells(points_df, n_points, cells_per_point, pass_no),
            sample[: k + 1],
            k,
        )
        top_k_df = materialize_to_parquet(
            _rank_matches(
                (
                    matches_df
                    if top_k_df is None
                    else matches_df.unionByName(top_k_df.drop("rank_no"))
                ),
                k,
            )
        )
        accuracy = np.mean(
            _collect_similarities(top_k_df.filter(is_sampled))
            >= ground_truth - tolerance - 10.0**-RANK_DECIMALS
        )
        log.info(
            "after %d passes, %.1f%% of the sampled neighbours are near enough",
            pass_no + 1,
            100 * accuracy,
        )
        if accuracy >= min(share, 1):
            return top_k_df


def assign_cells(
    points_df: DataFrame, n_points: int, cells_per_point: int, seed: int
) -> DataFrame:
    """Assign each point to its ``cells_per_point`` nearest cells.

    A ``cell`` larger than ``MAX_CELL_ROWS`` is split by the salt column ``part``. Each cell is a combination of one
    pivot from each of several sets, so a few pivots can define any number of cells.
    """
    n_cells = max(n_points * cells_per_point / MEAN_CELL_ROWS, MIN_CELLS)
    n_sets = math.ceil(math.log(n_cells, MAX_PIVOTS_PER_SET))
    sampled_vectors = unit_vectors(
        _sample_points(points_df, n_sets * math.ceil(n_cells ** (1 / n_sets)), seed)
    )
    pivot_sets = [
        np.unique(pivots, axis=0) for pivots in np.array_split(sampled_vectors, n_sets)
    ]

    @F.arrow_udf("array<bigint>")
    def find_nearest_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), QUESTION_BATCH_SIZE):
                vectors = unit_vectors(
                    pa.table({"embedding": batch[start : start + QUESTION_BATCH_SIZE]})
                )
                cell_ids = _nearest_cells(vectors, pivot_sets, cells_per_point)
                yield pa.ListArray.from_arrays(
                    np.arange(len(cell_ids) + 1) * cell_ids.shape[1], cell_ids.ravel()
                )

    assigned_df = materialize_to_parquet(
        points_df.withColumn("cell", find_nearest_cells("embedding"))
    ).withColumn("cell", F.explode("cell"))
    with_counts_df = join_group_summary(
        assigned_df,
        checkpoint_dataframe(assigned_df.groupBy("cell").count()),
        ["cell"],
        size="count",
    )
    salt = F.pmod(
        F.xxhash64(F.lit(seed), "cell", "question_id"),
        F.ceil(F.col("count") / MAX_CELL_ROWS),
    )
    return with_counts_df.select("question_id", "embedding", "cell", salt.alias("part"))


def _sample_points(points_df: DataFrame, n_rows: int, seed: int) -> pa.Table:
    return (
        points_df.orderBy(F.xxhash64(F.lit(seed), "question_id"))
        .limit(n_rows)
        .toArrow()
    )


def _nearest_cells(
    vectors: np.ndarray, pivot_sets: list[np.ndarray], cells_per_point: int
) -> np.ndarray:
    """Return, for each vector, the IDs of the cells (one pivot per set) with the highest total similarity."""

    def select_top_scores(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        indices = np.argpartition(
            -scores, min(cells_per_point, scores.shape[1]) - 1, axis=1
        )[:, :cells_per_point]
        return indices, np.take_along_axis(scores, indices, axis=1)

    cell_ids = np.zeros((len(vectors), 1), np.int64)
    totals = np.zeros((len(vectors), 1))
    for pivots in pivot_sets:
        pivot_indices, scores = select_top_scores(vectors @ pivots.T)
        candidate_cell_ids = (
            cell_ids[:, :, None] * len(pivots) + pivot_indices[:, None, :]
        ).reshape(len(vectors), -1)
        indices, totals = select_top_scores(
            (totals[:, :, None] + scores[:, None, :]).reshape(len(vectors), -1)
        )
        cell_ids = np.take_along_axis(candidate_cell_ids, indices, axis=1)
    return cell_ids


def _top_k_candidates(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return at least the top k candidates for each query, excluding self-matches."""
    candidates = candidates.take(
        np.unique(candidates["question_id"].to_numpy(), return_index=True)[1]
    )
    indices, similarities = find_top_k_matches(
        unit_vectors(queries), unit_vectors(candidates), k + 1
    )
    query_ids = queries["question_id"].to_numpy()
    neighbour_ids = candidates["question_id"].to_numpy()[indices]
    is_not_self = neighbour_ids != query_ids[:, None]
    columns = [
        np.repeat(query_ids, is_not_self.sum(axis=1)),
        neighbour_ids[is_not_self],
        similarities[is_not_self],
    ]
    return pa.table(columns, ["question_id", "neighbour_id", "similarity"])


def _brute_force_search(queries: pa.Table, points_df: DataFrame, k: int) -> DataFrame:
    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _top_k_candidates(queries, pa.table(batch), k).to_batches()

    return points_df.mapInArrow(search_batches, MATCH_SCHEMA)


def _search_cells(
    assigned_df: DataFrame, fallback_candidates: pa.Table, k: int
) -> DataFrame:
    def search_cell(cell: pa.Table) -> pa.Table:
        points = cell.select(fallback_candidates.column_names)
        return _top_k_candidates(
            points,
            pa.concat_tables([points, fallback_candidates.cast(points.schema)]),
            k,
        )

    return assigned_df.groupBy("cell", "part").applyInArrow(search_cell, MATCH_SCHEMA)


def _rank_matches(matches_df: DataFrame, k: int) -> DataFrame:
    pairs = matches_df.repartition("question_id").groupBy("question_id", "neighbour_id")
    top_k_df = keep_top_k(
        pairs.agg(F.max("similarity").alias("similarity")), "neighbour_id", k
    )
    return top_k_df.select("question_id", "rank_no", "neighbour_id", "similarity")


def _collect_similarities(ranked_df: DataFrame) -> np.ndarray:
    return (
        ranked_df.toArrow()
        .sort_by([("question_id", "ascending"), ("rank_no", "ascending")])["similarity"]
        .to_numpy()
    )
