"""Jobs that train, evaluate and save models.

A training job's ``source`` is a path to CSV exports, a ``CsvExports`` with a table for its rejected files, or a
DataFrame whose first seven columns are the transaction fields.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnsieve.functions.amounts import is_finite
from txnsieve.functions.times import event_time
from txnsieve.models.autoencoder import fit_autoencoder
from txnsieve.models.features import FeatureSpace, Scaler
from txnsieve.models.kmeans import ClusterModel, ClusterStats, fit_kmeans, refit_kmeans
from txnsieve.models.linear import fit_categories, fit_numeric, rmse
from txnsieve.models.network import Schedule
from txnsieve.models.silhouette import squared_silhouette
from txnsieve.models.store import require_new_path, save_model
from txnsieve.operators.cleaning import rename_by_position, filter_finite_amounts
from txnsieve.schemas import CATEGORY_FIELDS, TRANSACTION_FIELDS
from txnsieve.scratch import cached, materialize_to_parquet
from txnsieve.session import run_concurrently
from txnsieve.sources.csv_files import CsvExports
from txnsieve.sources.literal import create_dataframe

log = logging.getLogger(__name__)

Source = str | CsvExports | DataFrame


@dataclass(frozen=True)
class ClusterFit:
    """A fitted k-means model with its cluster statistics and silhouette score on the training data."""

    k: int
    model: ClusterModel
    stats: ClusterStats
    silhouette: float | None


def training_records(spark: SparkSession, source: Source) -> DataFrame:
    """Load transactions and add ``event_time``. Columns are resolved by name if all are present, else by position."""
    source = CsvExports(spark, source) if isinstance(source, str) else source
    raw_df = source if isinstance(source, DataFrame) else source.records()
    named_df = (
        raw_df
        if set(TRANSACTION_FIELDS) <= set(raw_df.columns)
        else rename_by_position(raw_df)
    )
    typed_cols = {
        "amount": F.col("amount").try_cast("double"),
        "event_time": event_time(),
    }
    return named_df.select(*TRANSACTION_FIELDS).withColumns(typed_cols)


def training_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return the amount and categories of rows with a finite amount. CSV input is materialized to avoid reparsing."""
    features_df = filter_finite_amounts(training_records(spark, source)).select(
        "amount", *CATEGORY_FIELDS
    )
    return (
        features_df
        if isinstance(source, DataFrame)
        else materialize_to_parquet(features_df)
    )


def train_linear(spark: SparkSession, source: Source, model_path: str) -> DataFrame:
    """Regress the amount on itself and save the model to a new path.

    The residuals are zero by construction, so this is a smoke test of the pipeline from files to detector. Returns one
    row with record counts, slope, intercept and RMSE; the last three are null if the amounts have no variance.
    """
    require_new_path(spark, model_path)
    is_valid = is_finite(F.col("amount"))
    with cached(training_records(spark, source).select("amount", "event_time")) as df:
        is_valid_with_time = is_valid & F.col("event_time").isNotNull()
        n_records, n_train, n_timed = df.agg(
            F.count("*"), F.count_if(is_valid), F.count_if(is_valid_with_time)
        ).first()
        fit_summary = (None, None, None)
        if n_train:
            train_df = df.filter(is_valid)
            model = fit_numeric(train_df)
            save_model(spark, model, model_path)
            if model.slopes:
                fit_summary = (
                    model.slopes["amount"],
                    model.intercept,
                    model.score(train_df).agg(rmse()).first()[0],
                )
    schema = "n_records bigint, n_train bigint, n_timed bigint, slope double, intercept double, rmse double"
    return create_dataframe(
        spark, [(n_records, n_train, n_timed, *fit_summary)], schema
    )


def train_category_model(
    history_df: DataFrame, model_path: str, fields: Sequence[str] = CATEGORY_FIELDS
) -> DataFrame:
    """Regress the amount on categories and save the model to a new path. Returns the scored rows with ``rmse``."""
    spark = history_df.sparkSession
    train_df = filter_finite_amounts(history_df)
    require_new_path(spark, model_path)
    model = fit_categories(train_df, fields)
    save_model(spark, model, model_path)
    scored_df = model.score(train_df)
    return scored_df.withColumn("rmse", F.lit(scored_df.agg(rmse()).first()[0]))


def fit_clusters(
    rows: DataFrame, k: int = 3, seed: int = 123, scaler: Scaler = Scaler()
) -> ClusterModel:
    """Fit the feature space and a k-means model on rows with a finite amount."""
    feature_space = FeatureSpace.fit(rows, scaler=scaler)
    with cached(feature_space.folded_points(rows)) as points_df:
        [(model, _)] = fit_kmeans(feature_space, points_df, [k], seed)
    return model


def _train_and_rank(
    spark: SparkSession,
    source: Source,
    model_path: str,
    k_values: Sequence[int],
    seed: int,
) -> list[ClusterFit]:
    """Fit a model for each k and save the best with its threshold. Returns the fits by descending silhouette score."""
    features_df = training_features(spark, source)
    feature_space = FeatureSpace.fit(features_df)
    with cached(feature_space.folded_points(features_df)) as points_df:
        models = fit_kmeans(feature_space, points_df, k_values, seed)
        silhouettes = run_concurrently(
            spark, lambda fitted: squared_silhouette(points_df, *fitted), models
        )
        fits = [
            ClusterFit(k, *fitted, silhouette)
            for k, fitted, silhouette in zip(k_values, models, silhouettes)
        ]
        fits.sort(key=lambda fit: (-(fit.silhouette or 0), fit.k))
        best = fits[0]
        calibrated = fits[0].model.calibrated_on_points(points_df)
    log.info(
        "saving k-means with %d centres, silhouette %s and threshold %s",
        best.k,
        best.silhouette,
        calibrated.threshold,
    )
    save_model(spark, calibrated, model_path, overwrite=True)
    return fits


def train_kmeans(
    spark: SparkSession, source: Source, model_path: str, k: int = 3, seed: int = 123
) -> DataFrame:
    """Train k-means on amount and categories and save it with its threshold, overwriting any existing model.

    Returns one row per cluster and feature slot, with the centroid coordinate, cluster size and model silhouette score.
    """
    [fit] = _train_and_rank(spark, source, model_path, [k], seed)
    report_rows = (
        (
            cluster_no,
            slot_no,
            field,
            label,
            centre[slot_no],
            fit.stats.sizes[cluster_no],
            fit.silhouette,
        )
        for cluster_no, centre in enumerate(fit.model.centres)
        for slot_no, (field, label) in enumerate(fit.model.space.slot_names())
    )
    schema = (
        "cluster_no int, slot_no int, slot_field string, slot_label string, coordinate double, "
        "cluster_rows bigint, silhouette double"
    )
    return create_dataframe(spark, report_rows, schema)


def choose_k(
    spark: SparkSession,
    source: Source,
    model_path: str,
    k_values: Sequence[int] = range(2, 7),
    seed: int = 123,
) -> DataFrame:
    """Train k-means for each k and save the model with the best silhouette score. Returns one row per k and cluster."""
    fits = _train_and_rank(spark, source, model_path, k_values, seed)
    report_rows = (
        (
            fit.k,
            cluster_no,
            fit.stats.sizes.sum(),
            centre[0],
            size,
            fit.stats.costs.sum(),
            fit.silhouette,
            fit is fits[0],
        )
        for fit in fits
        for cluster_no, (centre, size) in enumerate(
            zip(fit.model.centres, fit.stats.sizes)
        )
    )
    schema = (
        "k int, cluster_no int, n_rows bigint, centre_amount double, cluster_rows bigint, cost double, "
        "silhouette double, is_best boolean"
    )
    return create_dataframe(spark, report_rows, schema)


def refresh_kmeans(
    spark: SparkSession, source: Source, model: ClusterModel, model_path: str
) -> DataFrame:
    """Retrain a model from its existing centres and labels, recalibrate its threshold, and overwrite any saved model.

    Returns one row per cluster and feature slot, with the old and new coordinates.
    """
    train_df = filter_finite_amounts(training_records(spark, source))
    new_model, stats = refit_kmeans(model, train_df)
    save_model(spark, new_model.calibrated(train_df), model_path, overwrite=True)
    report_rows = (
        (cluster_no, slot_no, old_coord, new_coord, int(size))
        for cluster_no, (old_centre, new_centre, size) in enumerate(
            zip(model.centres, new_model.centres, stats.sizes)
        )
        for slot_no, (old_coord, new_coord) in enumerate(zip(old_centre, new_centre))
    )
    schema = "cluster_no int, slot_no int, old_coordinate double, new_coordinate double, cluster_rows bigint"
    return create_dataframe(spark, report_rows, schema)


def train_autoencoder(
    history_df: DataFrame, model_path: str, schedule: Schedule = Schedule()
) -> DataFrame:
    """Train the amount autoencoder on rows with a ``row_no`` and save it. Returns the losses after each epoch."""
    spark = history_df.sparkSession
    df = filter_finite_amounts(history_df)
    fit = fit_autoencoder(df, schedule=schedule)
    save_model(spark, fit.model.calibrated(df), model_path, overwrite=True)
    report_rows = (
        (epoch_no, fit.n_rows, fit.n_valid, fit.floor_mse, *losses)
        for epoch_no, losses in enumerate(zip(fit.train_mse, fit.valid_mse), start=1)
    )
    schema = "epoch_no int, n_rows bigint, n_valid bigint, floor_mse double, train_mse double, valid_mse double"
    return create_dataframe(spark, report_rows, schema)
