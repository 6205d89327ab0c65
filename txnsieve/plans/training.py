"""Queries that prepare features and fit models on the history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnsieve.jobs import anomalies, training
from txnsieve.models.diagnostics import errors_by_group
from txnsieve.models.features import FeatureSpace, Scaler, is_held_out, index_labels
from txnsieve.models.linear import fit_categories
from txnsieve.models.store import load_model, save_model
from txnsieve.operators.messages import records_with_amount
from txnsieve.plans.inputs import (
    Workspace,
    load_current_kmeans,
    read_history,
    read_messages,
    empty_if_no_training_data,
    read_scorable_history,
)
from txnsieve.schemas import OFFSET_FIELDS, TRANSACTION_FIELDS


def index_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Index merchants, transaction types and locations by descending frequency."""
    return index_labels(read_scorable_history(spark, sf_dir))


def encode_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each live transaction's amount and one-hot feature indices, using categories fitted on the history."""
    feature_space = FeatureSpace.fit(read_scorable_history(spark, sf_dir))
    return feature_space.encode(
        records_with_amount(read_messages(spark, sf_dir))
    ).select(
        *OFFSET_FIELDS,
        F.lit(feature_space.size).alias("vector_size"),
        F.col("x").alias("amount"),
        feature_space.slot("merchant").alias("merchant_slot"),
        feature_space.slot("txn_type").alias("type_slot"),
        feature_space.slot("txn_location").alias("location_slot"),
    )


def standardize_amounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each finite amount with its z-score."""
    history_df = read_scorable_history(spark, sf_dir)
    return history_df.select("row_no", "amount", Scaler.fit(history_df).z().alias("z"))


def split_train_test(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign rows to a deterministic train/test split of about 80/20."""
    split_col = F.when(is_held_out(), "test").otherwise("train")
    return read_scorable_history(spark, sf_dir).select(
        "row_no", "amount", split_col.alias("side")
    )


@empty_if_no_training_data(
    "row_no bigint, amount double, prediction double, residual double, rmse double"
)
def linear_fit_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Regress amount on merchant, type and location, and return each row's prediction and residual."""
    return training.train_category_model(
        read_history(spark, sf_dir), Workspace(spark).model_path
    )


def linear_holdout_rmse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the RMSE of predicting the topic's amounts from each transaction type's historical mean."""
    model = fit_categories(read_scorable_history(spark, sf_dir), ["txn_type"])
    return errors_by_group(
        model, records_with_amount(read_messages(spark, sf_dir)), "txn_type"
    )


def model_save_reload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the topic with a newly fitted k-means model before and after a save/load round trip."""
    fitted_model = training.fit_clusters(read_scorable_history(spark, sf_dir))
    path = Workspace(spark).model_path
    save_model(spark, fitted_model, path)
    loaded_model = load_model(spark, path)
    scored_df = fitted_model.score(
        records_with_amount(read_messages(spark, sf_dir))
    ).withColumnsRenamed(
        {"cluster_no": "cluster_before", "distance": "distance_before"}
    )
    return loaded_model.assign(loaded_model.space.encode(scored_df)).select(
        *OFFSET_FIELDS,
        sum(
            loaded_model.space.slot(field).isNotNull().cast("int")
            for field in loaded_model.space.labels
        ).alias("n_known"),
        "cluster_before",
        F.col("cluster_no").alias("cluster_after"),
        "distance_before",
        F.col("distance").alias("distance_after"),
    )


def kmeans_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Retrain k-means on the history, warm-starting from the current model, and return the old and new centroids."""
    current_model = load_current_kmeans(spark, sf_dir)
    return training.refresh_kmeans(
        spark, read_history(spark, sf_dir), current_model, Workspace(spark).model_path
    )


def kmeans_choose_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate k-means for k from 2 to 6 and mark the model with the best silhouette score."""
    return training.choose_k(
        spark, read_history(spark, sf_dir), Workspace(spark).model_path
    )


@empty_if_no_training_data(
    "row_no bigint, z double, cluster_no int, distance double, is_anomaly boolean"
)
def kmeans_scaled_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster on standardised amount and categories and return each row's centroid distance, flagging the top 5%."""
    return anomalies.scaled_kmeans_anomalies(
        read_history(spark, sf_dir), Workspace(spark).model_path
    )


def amount_kmeans_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster standardised amounts with k=2 and return the 5% of transactions farthest from their centroid."""
    outliers_df = anomalies.amount_outliers(read_history(spark, sf_dir))
    return outliers_df.select(
        "row_no", *TRANSACTION_FIELDS, "cluster_no", "distance", "threshold"
    )


def autoencoder_training_losses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the amount autoencoder's training and validation loss after each of 50 epochs."""
    return training.train_autoencoder(
        read_history(spark, sf_dir), Workspace(spark).model_path
    )


@empty_if_no_training_data(
    "row_no bigint, z double, baseline_error double, model_error double, is_anomaly boolean"
)
def autoencoder_wide_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit an autoencoder on amount and categories and return each row's reconstruction error, flagging the top 5%."""
    return anomalies.wide_autoencoder_anomalies(
        read_history(spark, sf_dir), Workspace(spark).model_path
    )
