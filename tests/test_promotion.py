"""Tests for detector ranking and promotion. All transactions and messages are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.samples import SENT_AT, make_history_df, make_messages_df, make_payload
from txnsieve.jobs.supervision import promote_detector
from txnsieve.models.autoencoder import AmountAutoencoder
from txnsieve.models.features import FeatureSpace, Scaler
from txnsieve.models.kmeans import ClusterModel
from txnsieve.plans.inputs import Workspace
from txnsieve.schemas import RESULT_SCHEMA
from txnsieve.sources.literal import create_dataframe
from txnsieve.sources.tables import TABLE_SCHEMAS
from txnsieve.sources.topics import FolderTopic

# Reconstructs every input as 0, so the anomaly score is the squared amount.
ZERO_AUTOENCODER = AmountAutoencoder(Scaler(), [0.0], [0.0], [0.0], 0.0, model_id=1)


def centred_on(amount: int) -> ClusterModel:
    return ClusterModel(FeatureSpace({}), [[float(amount)]], model_id=amount)


def rank_candidates(spark, candidates, history_df, labels) -> list[tuple]:
    workspace = Workspace(spark)
    make_messages_df(
        spark, [make_payload(amount=2), make_payload(amount=500)]
    ).write.parquet(workspace.path("topic"))
    outcome_rows = [
        (outcome_id, *label, SENT_AT) for outcome_id, label in enumerate(labels)
    ]
    outcomes_df = create_dataframe(spark, outcome_rows, TABLE_SCHEMAS["txn_outcomes"])
    outputs = (
        workspace.model_path,
        workspace.table("results", RESULT_SCHEMA),
        workspace.quarantine,
        workspace.checkpoint,
    )
    ranking_df = promote_detector(
        candidates,
        history_df,
        outcomes_df,
        FolderTopic(workspace.path("topic")),
        *outputs
    )
    return [tuple(row) for row in ranking_df.collect()]


@pytest.mark.parametrize("n_clusterings", [2, 9])
def test_history_is_scanned_once_regardless_of_candidate_count(spark, n_clusterings):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    history_df = make_history_df(
        spark, [{"amount": float(amount)} for amount in range(21)]
    )
    centroids = range(100, 100 + n_clusterings)
    candidates = [*map(centred_on, centroids), ZERO_AUTOENCODER]
    ranking = rank_candidates(
        spark,
        candidates,
        history_df.mapInArrow(count_rows, history_df.schema),
        [(1, False), (21, True)],
    )
    assert ranking[:-1] == [
        ("kmeans", centroid, 0.0, centroid - 1, False, None) for centroid in centroids
    ]
    assert ranking[-1] == ("autoencoder", 1, 1.0, 19**2, True, 1)
    assert rows_read.value == 21


def test_ranking_counts_duplicates_and_threshold_includes_unlabelled_rows(spark):
    amounts = [1.0, 2.0, 3.0, 4.0, 8.0, None, float("nan"), float("inf")]
    base_df = make_history_df(
        spark, [{"amount": amount, "merchant": None} for amount in amounts]
    )
    history_df = base_df.union(base_df.filter("row_no = 1")).withColumn(
        "row_no", F.nullif("row_no", F.lit(5))
    )
    labels = [
        (1, False),
        (2, False),
        (2, True),
        (3, False),
        (4, None),
        (None, True),
        (7, True),
        (99, True),
    ]
    assert rank_candidates(
        spark, [centred_on(0), ZERO_AUTOENCODER], history_df, labels
    ) == [
        ("kmeans", 0, 2 / 3, 7.0, True, 1),
        ("autoencoder", 1, 2 / 3, 52.0, False, None),
    ]


def test_empty_history_promotes_latest_kmeans_model_and_flags_nothing(spark):
    assert rank_candidates(
        spark,
        [centred_on(1), centred_on(2), ZERO_AUTOENCODER],
        make_history_df(spark, []),
        [],
    ) == [
        ("kmeans", 1, None, None, False, None),
        ("kmeans", 2, None, None, True, 0),
        ("autoencoder", 1, None, None, False, None),
    ]
