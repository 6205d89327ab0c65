"""Test the Voronoi kNN join against brute-force search."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import sorted_rows
from txnsieve.llm import knn_join
from txnsieve.llm.knn_join import quantize_embeddings, top_k_join

SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, data, k):
    for query_id, query in dict(queries).items():
        scores = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in data
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


def run_top_k_join(spark, queries, data, k):
    input_dfs = (
        spark.createDataFrame(rows, SCHEMA).withColumn("cell", F.lit("x"))
        for rows in (queries, data)
    )
    return sorted_rows(top_k_join(*input_dfs, k).collect())


def make_clustered_vectors(n_rows):
    rng = np.random.default_rng(0)
    centroids = 1000 * np.vstack([np.eye(6), -np.eye(6)])
    vectors = centroids[rng.integers(12, size=n_rows)] + rng.normal(0, 15, (n_rows, 6))
    return list(enumerate(vectors.astype(int).tolist()))


def test_pruning_clustered_data_preserves_exact_results(spark, monkeypatch):
    row_counts = {}
    original_in_blocks = knn_join._in_blocks

    def spy_in_blocks(df, block_col, other_block_col):
        row_counts[block_col] = df.count()
        return original_in_blocks(df, block_col, other_block_col)

    monkeypatch.setattr(knn_join, "_in_blocks", spy_in_blocks)
    data = make_clustered_vectors(3000)
    assert run_top_k_join(spark, data[::30], data, 10) == sorted_rows(
        brute_force_top_k(data[::30], data, 10)
    )
    assert row_counts["data_block"] < 2 * len(data) < knn_join.MIN_GROUPS * len(data)


def test_handles_ties_varying_norms_and_skew_with_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(knn_join, "QUERIES_PER_BLOCK", 7)
    monkeypatch.setattr(knn_join, "DATA_PER_BLOCK", 60)
    rng = np.random.default_rng(1)
    vectors = (rng.integers(-2, 3, (300, 4)) * rng.integers(1, 9, (300, 1))).tolist()
    data = [
        (vec_id, [5, 5, 5, 5] if vec_id % 3 == 0 else vector)
        for vec_id, vector in enumerate(vectors)
    ]
    edge_cases = [
        (-1, [0, 0, 0, 0]),
        (-2, []),
        (-3, [40]),
        (-4, [9, 9, 9, 30]),
        (-4, [9, 9, 9, 30]),
    ]
    queries = [*data[::7], *edge_cases, (-5, [1, 2, 3, 4, 5, 6])]
    assert run_top_k_join(spark, queries, data + edge_cases, 5) == sorted_rows(
        brute_force_top_k(queries, data + edge_cases, 5)
    )


def test_handles_fewer_than_k_candidates_and_scores_exceeding_double_precision(spark):
    data = [(1, [2**30 + 1, 1]), (2, [2**30 + 3, 2]), (3, [2**30 + 3, 1])]
    with_nulls = [*data, (None, [1, 1]), (4, None), (5, [1, None])]
    assert run_top_k_join(spark, data, with_nulls, 10) == sorted_rows(
        brute_force_top_k(data, data, 10)
    )


@pytest.mark.parametrize(
    ("queries", "data"), [([], []), ([], [(1, [1])]), ([(1, [1])], [(1, [1])])]
)
def test_returns_no_rows_without_queries_or_candidates(spark, queries, data):
    assert run_top_k_join(spark, queries, data, 3) == []


def test_quantization_floors_values_and_drops_invalid_embeddings(spark):
    embeddings = [[0.5, -0.0001], None, [1.0, None], [math.nan, 0.0], [-math.inf, 0.0]]
    df = spark.createDataFrame(
        list(enumerate(embeddings)), "vec_id bigint, embedding array<float>"
    )
    assert sorted_rows(quantize_embeddings(df, 1024).collect()) == [(0, [512, -1])]
