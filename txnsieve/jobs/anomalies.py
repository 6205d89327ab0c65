"""Batch jobs that score transactions and detect anomalies."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnsieve.functions.times import utc_day
from txnsieve.jobs.training import Source, fit_clusters, training_records
from txnsieve.models.autoencoder import AmountAutoencoder, fit_autoencoder
from txnsieve.models.features import Scaler
from txnsieve.models.kmeans import ClusterModel
from txnsieve.models.network import Schedule
from txnsieve.models.silhouette import univariate_silhouettes
from txnsieve.models.store import Model, save_model
from txnsieve.models.two_means import (
    MAX_ITERATIONS,
    assign_nearest_centre,
    init_from_best_split,
    fit_two_means,
    init_from_percentiles,
)
from txnsieve.models.wide_autoencoder import WIDE_SCHEDULE, fit_wide_autoencoder
from txnsieve.operators.cleaning import (
    with_event_time,
    filter_finite_amounts,
    filter_invalid_amounts,
)
from txnsieve.operators.histogram import Histogram, score_histogram
from txnsieve.operators.outliers import (
    OUTLIER_PCT,
    filter_above_percentile,
    exceeds_threshold,
)
from txnsieve.operators.percentiles import exact_percentile
from txnsieve.schemas import TRANSACTION_FIELDS
from txnsieve.scratch import cached, materialize_to_parquet
from txnsieve.session import run_concurrently
from txnsieve.sinks.daily import DailyTable

SCORE_TABLE_SCHEMA = (
    "row_no bigint, event_day date, model_id bigint, cluster_no int, distance double"
)


def score_history(history_df: DataFrame, model: Model) -> tuple[DataFrame, DataFrame]:
    """Return the scored rows, and the rows with invalid amounts along with their rejection ``reason``."""
    return model.score(filter_finite_amounts(history_df)), filter_invalid_amounts(
        history_df
    )


def amount_outliers(history_df: DataFrame, iterations: int = 5) -> DataFrame:
    """Return the top 5% of rows by 2-means distance on standardised amounts, initialised at the quartiles."""
    valid_df = filter_finite_amounts(history_df)
    return _flag_two_cluster_outliers(
        valid_df.withColumn("z", Scaler.fit(valid_df).z()), "z", (25, 75), iterations
    )


def reconstruction_outliers(
    history_df: DataFrame, model: AmountAutoencoder
) -> DataFrame:
    """Return the top 5% of rows by 2-means distance on reconstructions, initialised at the minimum and maximum."""
    return _flag_two_cluster_outliers(
        model.score(filter_finite_amounts(history_df)), "reconstruction", (0, 100)
    )


def _flag_two_cluster_outliers(
    df: DataFrame,
    column: str,
    init_percentiles: tuple[float, float],
    iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return the 2-means outliers, caching the column so that the centres and threshold share one scan."""
    with cached(df.select(column)) as values_df:
        histogram = Histogram(values_df, column)
        centres = fit_two_means(
            histogram, init_from_percentiles(histogram, *init_percentiles), iterations
        )
        distance_histogram = Histogram(
            assign_nearest_centre(values_df, column, centres), "distance"
        )
        return filter_above_percentile(
            assign_nearest_centre(df, column, centres),
            "distance",
            histogram=distance_histogram,
        )


def autoencoder_anomalies(
    spark: SparkSession, source: Source, schedule: Schedule = Schedule()
) -> DataFrame:
    """Train the amount autoencoder, run 2-means on its reconstructions, and flag the 5% farthest from their centre.

    Returns every record with a finite amount, along with its scores, ``is_anomaly`` and the overall silhouette score.
    """
    valid_df = filter_finite_amounts(training_records(spark, source))
    # Materialise the row numbers so that they stay stable across passes and task retries.
    numbered_df = materialize_to_parquet(
        valid_df.select(
            *TRANSACTION_FIELDS, F.monotonically_increasing_id().alias("row_no")
        )
    )
    model = fit_autoencoder(numbered_df, schedule=schedule).model
    # Run inference once; the centres, silhouette and threshold then read only the reconstruction column.
    scored_df = materialize_to_parquet(
        model.score(numbered_df).select(*TRANSACTION_FIELDS, "z", "reconstruction")
    )
    with score_histogram(scored_df, "reconstruction") as histogram:
        centres = fit_two_means(histogram, init_from_best_split(histogram))
    clustered_df = assign_nearest_centre(scored_df, "reconstruction", centres)
    metric_fns = [
        lambda: univariate_silhouettes(clustered_df, "reconstruction", 2)
        .first()
        .overall_silhouette,
        lambda: exact_percentile(clustered_df, "distance", OUTLIER_PCT),
    ]
    silhouette, threshold = run_concurrently(
        spark, lambda metric_fn: metric_fn(), metric_fns
    )
    return clustered_df.select(
        *TRANSACTION_FIELDS,
        "z",
        "reconstruction",
        "centre",
        "distance",
        exceeds_threshold(F.col("distance"), threshold).alias("is_anomaly"),
        F.lit(silhouette).cast("double").alias("silhouette"),
    )


def scaled_kmeans_anomalies(
    history_df: DataFrame, model_path: str, k: int = 3, seed: int = 123
) -> DataFrame:
    """Fit and save a k-means model, standardising the amount so it does not dominate the categorical features.

    Returns every row with a finite amount, along with ``z``, its cluster and distance, and ``is_anomaly``.
    """
    valid_df = filter_finite_amounts(history_df)
    model = fit_clusters(valid_df, k, seed, Scaler.fit(valid_df)).calibrated(valid_df)
    save_model(history_df.sparkSession, model, model_path, overwrite=True)
    return model.score(valid_df).withColumns(
        {
            "z": model.space.scaler.z(),
            "is_anomaly": exceeds_threshold(F.col("distance"), model.threshold),
        }
    )


def wide_autoencoder_anomalies(
    history_df: DataFrame, model_path: str, schedule: Schedule = WIDE_SCHEDULE
) -> DataFrame:
    """Train and save an autoencoder on amount and categories, and flag the top 5% of rows by reconstruction error."""
    valid_df = filter_finite_amounts(history_df)
    model = fit_wide_autoencoder(valid_df, schedule=schedule)
    errors_df = materialize_to_parquet(
        model.score(valid_df).select("row_no", "z", "baseline_error", "model_error")
    )
    model = replace(
        model, threshold=exact_percentile(errors_df, "model_error", OUTLIER_PCT)
    )
    save_model(history_df.sparkSession, model, model_path, overwrite=True)
    return errors_df.withColumn(
        "is_anomaly", exceeds_threshold(F.col("model_error"), model.threshold)
    )


def write_scores(history_df: DataFrame, model: ClusterModel, table: DailyTable) -> None:
    """Score the full history and overwrite the matching daily partitions of the score table."""
    table.replace_days(_daily_scores(_with_event_day(history_df), model))


def rescore_recent_days(
    history_df: DataFrame, model: ClusterModel, table: DailyTable, n_days: int = 30
) -> None:
    """Rescore the table's last ``n_days`` calendar days with the given model, leaving older partitions unchanged."""
    last_day = table.last_day(history_df.sparkSession)
    if last_day:
        recent_df = _with_event_day(history_df).filter(
            F.col("event_day").between(last_day - timedelta(n_days - 1), last_day)
        )
        table.replace_days(_daily_scores(recent_df, model))


def _with_event_day(history_df: DataFrame) -> DataFrame:
    return with_event_time(filter_finite_amounts(history_df)).withColumn(
        "event_day", utc_day(F.col("event_time"))
    )


def _daily_scores(df: DataFrame, model: ClusterModel) -> DataFrame:
    model_id = F.lit(model.model_id).cast("bigint").alias("model_id")
    return model.score(df).select(
        "row_no", "event_day", model_id, "cluster_no", "distance"
    )
