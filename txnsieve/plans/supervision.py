"""Queries that evaluate the transaction history and the models against confirmed fraud labels."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnsieve.jobs import supervision
from txnsieve.operators import outcomes as investigations
from txnsieve.plans.inputs import (
    load_autoencoders,
    load_current_autoencoder,
    load_current_kmeans,
    read_history,
    kmeans_models,
    read_outcomes,
)
from txnsieve.plans.streams import ReplayWorkspace
from txnsieve.schemas import OFFSET_SCHEMA, RESULT_SCHEMA

TEST_START_TIME = datetime(2024, 3, 1, tzinfo=timezone.utc)


def detector_precision_recall(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each detector's confusion matrix, precision and recall at four thresholds."""
    models = (
        load_current_kmeans(spark, sf_dir),
        load_current_autoencoder(spark, sf_dir),
    )
    return supervision.precision_and_recall(
        *models, read_history(spark, sf_dir), read_outcomes(spark, sf_dir)
    )


def merchants_before_fraud(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count, per merchant and week, the accounts with a confirmed fraud soon after transacting there."""
    return investigations.merchants_before_fraud(
        read_history(spark, sf_dir), read_outcomes(spark, sf_dir)
    )


def job_promote_detector(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all saved models against the fraud labels, promote the best and count the live transactions it stores."""
    workspace = ReplayWorkspace(spark, sf_dir)
    return supervision.promote_detector(
        [*kmeans_models(spark, sf_dir), *load_autoencoders(spark, sf_dir)],
        read_history(spark, sf_dir),
        read_outcomes(spark, sf_dir),
        workspace.topic,
        workspace.model_path,
        workspace.table("results", RESULT_SCHEMA),
        workspace.quarantine,
        workspace.checkpoint,
    )


def job_train_fraud_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a classifier on pre-March data, test it on the rest and return live fraud probabilities with its metrics."""
    workspace = ReplayWorkspace(spark, sf_dir)
    training_inputs = (read_history(spark, sf_dir), read_outcomes(spark, sf_dir))
    metrics_df = supervision.train_fraud_classifier(
        spark, *training_inputs, TEST_START_TIME, workspace.model_path
    )
    scores = workspace.table("scores", f"{OFFSET_SCHEMA}, fraud_probability double")
    workspace.detect(scores=scores)
    metric_cols = {
        name: F.lit(value).cast(dtype)
        for (name, dtype), value in zip(metrics_df.dtypes, metrics_df.first())
    }
    return scores.read(spark).withColumns(metric_cols)
