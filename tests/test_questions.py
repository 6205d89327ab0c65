"""Tests for embedding search and question answering. All questions are synthetic."""

from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from txnsieve.jobs.answers import answer_questions, result_rows
from txnsieve.jobs.table_index import full_card_text, find_tables
from txnsieve.operators import neighbours, similarity
from txnsieve.operators.embedding import fill_embeddings, fit_word_vectors
from txnsieve.plans import analysis
from txnsieve.scratch import materialize_to_parquet
from txnsieve.sources.literal import create_dataframe
from txnsieve.sources.tables import TABLE_SCHEMAS, read_table


def make_embeddings_df(spark, vectors):
    flat_values = pa.array(vectors.astype(np.float32).ravel())
    embeddings = pa.ListArray.from_arrays(np.arange(len(vectors) + 1) * 64, flat_values)
    return spark.createDataFrame(
        pa.table({"question_id": np.arange(len(vectors)), "embedding": embeddings})
    )


def approximate_recall(questions_df, vectors, n_queries: int) -> float:
    matches = (
        neighbours.find_similar_questions(questions_df)
        .orderBy("question_id", "rank_no")
        .toArrow()
        .to_pandas()
    )
    assert len(matches) == 3 * len(vectors)
    matches = matches[: 3 * n_queries]
    vectors = vectors.astype(np.float32).astype(float)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors[:n_queries] @ unit_vectors.T
    np.fill_diagonal(cosines, -9)
    np.testing.assert_allclose(
        matches.similarity, cosines[matches.question_id, matches.neighbour_id]
    )
    return (
        matches.similarity >= -np.sort(np.partition(-cosines, 3)[:, :3]).ravel() - 0.05
    ).mean()


def test_cell_size_is_bounded_and_recall_is_high_with_duplicate_vectors(
    spark, monkeypatch
):
    for name, value in {
        "MAX_CELL_ROWS": 200,
        "MEAN_CELL_ROWS": 150,
        "MAX_PIVOTS_PER_SET": 20,
    }.items():
        monkeypatch.setattr(neighbours, name, value)
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(6, 64))[rng.integers(0, 6, 3000)] + 0.8 * rng.normal(
        size=(3000, 64)
    )
    vectors[:1000] = vectors[0]
    questions_df = make_embeddings_df(spark, vectors)
    cell_sizes_df = (
        neighbours.assign_cells(questions_df, 3000, 4, 0)
        .groupBy("cell", "part")
        .count()
    )
    assert cell_sizes_df.agg(F.max("count")).first()[0] <= 300
    assert approximate_recall(questions_df, vectors, 3000) >= 0.95


def test_recall_is_high_on_large_unclustered_dataset(spark):
    vectors = np.random.default_rng(1).normal(size=(30_000, 64))
    assert (
        approximate_recall(
            materialize_to_parquet(make_embeddings_df(spark, vectors)), vectors, 500
        )
        >= 0.9
    )


def test_small_input_is_partitioned_into_min_cells(spark):
    questions_df = make_embeddings_df(
        spark, np.random.default_rng(2).normal(size=(100, 64))
    )
    assert (
        neighbours.assign_cells(questions_df, 100, 4, 0)
        .select("cell")
        .distinct()
        .count()
        == neighbours.MIN_CELLS
    )


def test_returns_all_neighbours_when_fewer_than_three_exist(spark):
    questions_df = create_dataframe(
        spark, enumerate(np.eye(2, 64)), "question_id bigint, embedding array<float>"
    )
    assert sorted(neighbours.find_similar_questions(questions_df).collect()) == [
        (0, 1, 1, 0.0),
        (1, 1, 0, 0.0),
    ]
    assert neighbours.find_similar_questions(questions_df.limit(0)).collect() == []


def test_imputed_card_embeddings_are_close_to_held_out_embeddings(spark, small_tables):
    cards_df = read_table(spark, small_tables, "table_cards").where(
        similarity.is_valid_embedding(F.col("embedding"))
    )
    is_held_out = F.col("table_id") % 5 == 0
    masked_df = cards_df.withColumns(
        {
            "truth": F.col("embedding"),
            "embedding": F.when(~is_held_out, F.col("embedding")),
        }
    )
    imputed_df = fill_embeddings(
        masked_df,
        "table_id",
        full_card_text(),
        fit_word_vectors(masked_df, full_card_text()),
    )
    imputed, expected = np.array(
        imputed_df.where(is_held_out).select("embedding", "truth").collect()
    ).transpose(1, 0, 2)
    cosines = (
        (imputed * expected).sum(axis=1)
        / np.linalg.norm(imputed, axis=1)
        / np.linalg.norm(expected, axis=1)
    )
    assert cosines.mean() > 0.8


@pytest.fixture(scope="module")
def index(spark, small_tables):
    return analysis.job_build_table_index(spark, small_tables)


def test_index_has_description_and_embedding_for_every_table(
    spark, small_tables, index
):
    assert index.count() == read_table(spark, small_tables, "table_cards").count() + 1
    assert (
        index.where(
            F.col("card_text").isNull()
            | ~similarity.is_valid_embedding(F.col("embedding"))
        ).count()
        == 0
    )
    card_text = index.where("card_name = 'stored_txns'").first().card_text
    assert all(
        substring in card_text
        for substring in ("frauds", "amount decimal(18,2)", "Purchase", "TXN#")
    )


def test_txn_id_questions_rank_result_table_first(spark, small_tables, index):
    id_questions_df = read_table(spark, small_tables, "analyst_questions").where(
        F.col("question").rlike(r"(?i)txn\d")
    )
    matches = find_tables(id_questions_df, index).collect()
    assert len(matches) == id_questions_df.count() > 0
    assert all(row.tables[0] == "stored_txns" for row in matches)


# Synthetic merchant name that mimics a SQL injection attempt.
SQL_INJECTION_MERCHANT = "O'Neil\\' OR ${x} = '%s"
STORED_ROWS = [
    (
        "01-03-2024 10:00",
        "TXN1",
        "A",
        Decimal(-900),
        SQL_INJECTION_MERCHANT,
        "Refund",
        "Port",
    ),
    *[
        (
            "20-03-2024 10:00",
            "TXN2",
            "B",
            Decimal(1),
            SQL_INJECTION_MERCHANT,
            "Purchase",
            "Port",
        )
    ]
    * 12,
    ("14-03-2024 10:00", "TXN3", "C", Decimal(5), "Deli", "Purchase", "Port"),
    ("19-03-2024 10:00", "TXN4", "C", Decimal(7), "Deli", "Purchase", "Hill"),
    (None, "TXN5", None, Decimal(-2), SQL_INJECTION_MERCHANT, "Refund", None),
]
# Maps each question to its expected answer and the row count of its SQL query.
EXPECTED_ANSWERS = {
    "How many accounts did we see in Port last week?": (
        "2 accounts in the last 7 stored days, worth 17.00.",
        1,
    ),
    "Compare purchases between Hill and everywhere else": (
        "1 purchases there, worth 7.00; 13 elsewhere, worth 17.00.",
        2,
    ),
    "Compare accounts between Port and everywhere else": (
        "3 accounts there, worth -883.00; 1 elsewhere, worth 5.00.",
        2,
    ),
    "alerts by day, Port only": ("2024-03-01: 1, 2024-03-14: 1, 2024-03-20: 12", 3),
    f"List the largest accounts for {SQL_INJECTION_MERCHANT}": (
        "1. A (900.00), 2. B (12.00)",
        2,
    ),
    f"List the largest refunds for {SQL_INJECTION_MERCHANT}": (
        "1. TXN1 (-900.00), 2. TXN5 (-2.00)",
        2,
    ),
    f"List the largest purchases for {SQL_INJECTION_MERCHANT}": (
        "1. TXN2 (1.00), 2. TXN2 (1.00), 3. TXN2 (1.00)",
        3,
    ),
    f"Which refunds at {SQL_INJECTION_MERCHANT} look unusual?": (
        "1. TXN1 (-900.00)",
        1,
    ),
    f"Which locations at {SQL_INJECTION_MERCHANT} look unusual?": (
        "1. Port (900.00)",
        1,
    ),
    "show all frauds": ("16 frauds are stored, worth -878.00.", 16),
    "List all refunds.": ("2 refunds are stored, worth -902.00.", 2),
    "Which refunds at Nowhere look unusual?": ("Nothing like that is stored.", 0),
    "Are txn4 and TXN9 related?": (
        "TXN4 (Purchase of 7.00 at Deli on 19-03-2024 10:00; 1 stored)",
        1,
    ),
}


def make_questions_df(spark, texts):
    return create_dataframe(
        spark,
        [(*pair, None) for pair in enumerate(texts)],
        TABLE_SCHEMAS["analyst_questions"],
    )


def test_every_question_has_exactly_one_answer(spark, tables):
    answers = analysis.job_answer_questions(spark, tables).collect()
    questions = read_table(spark, tables, "analyst_questions").collect()
    assert sorted(row.question_id for row in answers if row.answer) == sorted(
        row.question_id for row in questions
    )
