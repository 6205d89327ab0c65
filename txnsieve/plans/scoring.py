"""Queries that apply and evaluate the saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnsieve.jobs import anomalies
from txnsieve.models import diagnostics
from txnsieve.models.silhouette import estimate_silhouettes, univariate_silhouettes
from txnsieve.operators.messages import records_with_amount, scorable_records
from txnsieve.operators.outliers import OUTLIER_PCT, exceeds_threshold
from txnsieve.operators.percentiles import estimate_percentile
from txnsieve.plans.inputs import (
    Workspace,
    load_autoencoders,
    load_current_autoencoder,
    load_current_kmeans,
    read_history,
    kmeans_models,
    read_messages,
    load_oldest_kmeans,
    read_scorable_history,
)
from txnsieve.sinks.daily import DailyTable


def score_history_kmeans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each row's cluster and distance to its centroid under the current model."""
    scored_df, _ = anomalies.score_history(
        read_history(spark, sf_dir), load_current_kmeans(spark, sf_dir)
    )
    return scored_df.select("row_no", "cluster_no", "distance")


def autoencoder_reconstruct(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each amount's reconstruction and squared error under the current autoencoder."""
    scored_df, _ = anomalies.score_history(
        read_history(spark, sf_dir), load_current_autoencoder(spark, sf_dir)
    )
    return scored_df.select("row_no", "z", "reconstruction", "squared_error")


def reconstruction_kmeans_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster the reconstructions with k-means (k=2) and return the 5% of rows farthest from their centroid."""
    outliers_df = anomalies.reconstruction_outliers(
        read_history(spark, sf_dir), load_current_autoencoder(spark, sf_dir)
    )
    return outliers_df.select(
        "row_no",
        "txn_id",
        "amount",
        "reconstruction",
        "cluster_no",
        "distance",
        "threshold",
    )


def approx_distance_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each row's centroid distance, flagging roughly the top 5% using a single-pass threshold estimate."""
    scored_df = load_current_kmeans(spark, sf_dir).score(
        read_scorable_history(spark, sf_dir)
    )
    threshold = estimate_percentile(scored_df, "distance", OUTLIER_PCT)
    return scored_df.select(
        "row_no",
        "distance",
        F.lit(threshold).cast("double").alias("threshold"),
        exceeds_threshold(F.col("distance"), threshold).alias("is_anomaly"),
    )


def rescore_recent_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a score table with the oldest model, then rescore its last 30 days with the current model."""
    history_df = read_history(spark, sf_dir)
    table = DailyTable(Workspace(spark).path("scores"), anomalies.SCORE_TABLE_SCHEMA)
    anomalies.write_scores(history_df, load_oldest_kmeans(spark, sf_dir), table)
    anomalies.rescore_recent_days(history_df, load_current_kmeans(spark, sf_dir), table)
    return table.read(spark)


def silhouette_squared(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the saved clustering models by silhouette score using squared Euclidean distance."""
    return diagnostics.compare_cluster_models(
        kmeans_models(spark, sf_dir), read_scorable_history(spark, sf_dir)
    )


def silhouette_euclidean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact silhouette scores for the current model using Euclidean distance between amounts."""
    model = load_current_kmeans(spark, sf_dir)
    return univariate_silhouettes(
        model.score(read_scorable_history(spark, sf_dir)), "amount", len(model.centres)
    )


def approx_silhouette_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each cluster's silhouette score using Euclidean distance between full feature vectors."""
    return estimate_silhouettes(
        load_current_kmeans(spark, sf_dir), read_scorable_history(spark, sf_dir)
    )


def autoencoder_validation_mse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the saved autoencoders by their loss on the topic's transactions."""
    return diagnostics.compare_autoencoders(
        load_autoencoders(spark, sf_dir),
        records_with_amount(read_messages(spark, sf_dir)),
    )


def threshold_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report what the clustering detector would flag at several thresholds, for threshold tuning."""
    live_df = scorable_records(read_messages(spark, sf_dir))
    return diagnostics.sweep_thresholds(
        load_current_kmeans(spark, sf_dir),
        read_scorable_history(spark, sf_dir),
        live_df,
    )


def cluster_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each cluster's size, amounts, spread and most common categories."""
    return diagnostics.profile_clusters(
        load_current_kmeans(spark, sf_dir), read_scorable_history(spark, sf_dir)
    )


def detector_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the anomaly flags of the clustering detector and the autoencoder."""
    cluster_model = load_current_kmeans(spark, sf_dir)
    autoencoder = load_current_autoencoder(spark, sf_dir)
    return diagnostics.compare_detectors(
        cluster_model, autoencoder, read_scorable_history(spark, sf_dir)
    )


def category_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare category frequencies in the history and the topic, and report labels unseen by the current model."""
    live_df = records_with_amount(read_messages(spark, sf_dir))
    return diagnostics.compare_categories(
        load_current_kmeans(spark, sf_dir),
        read_scorable_history(spark, sf_dir),
        live_df,
    )


def amount_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure drift in the amount distribution between the history and the topic, by decile."""
    return diagnostics.compare_amounts(
        read_scorable_history(spark, sf_dir),
        records_with_amount(read_messages(spark, sf_dir)),
    )


def model_change_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare live transactions' clusters and anomaly flags under the oldest and current clustering models."""
    old_model = load_oldest_kmeans(spark, sf_dir)
    new_model = load_current_kmeans(spark, sf_dir)
    live_df = scorable_records(read_messages(spark, sf_dir))
    return diagnostics.compare_versions(
        old_model, new_model, read_scorable_history(spark, sf_dir), live_df
    )
