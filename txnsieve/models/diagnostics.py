"""Model diagnostics for before and after deployment. All input DataFrames must have finite amounts."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnsieve.functions.expressions import array_literal
from txnsieve.models.autoencoder import AmountAutoencoder, error_floor
from txnsieve.models.features import explode_field_labels
from txnsieve.models.kmeans import ClusterModel
from txnsieve.models.linear import LinearModel, rmse
from txnsieve.models.silhouette import squared_silhouette
from txnsieve.operators.histogram import Histogram, score_histogram
from txnsieve.operators.outliers import OUTLIER_PCT, SCORE_DECIMALS, exceeds_threshold
from txnsieve.schemas import CATEGORY_FIELDS
from txnsieve.scratch import checkpoint_dataframe, computed
from txnsieve.session import run_concurrently
from txnsieve.sources.literal import create_dataframe


def sweep_thresholds(
    model: ClusterModel,
    history_df: DataFrame,
    live_df: DataFrame,
    pcts: Sequence[int] = (90, 95, 98, 99),
) -> DataFrame:
    """Summarise the historical and live rows flagged at each given percentile of the historical distances."""
    with score_histogram(model.score(history_df), "distance") as histogram:
        candidates = [
            (pct, value, histogram.count_above(value))
            for pct, value in zip(pcts, histogram.percentiles(pcts))
        ]
    exceeded_pcts = F.array(
        *(
            F.when(exceeds_threshold(F.col("distance"), threshold), pct)
            for pct, threshold, _ in candidates
        )
    )
    flagged_df = (
        model.score(live_df)
        .select("account_id", "amount", F.explode(exceeded_pcts).alias("pct"))
        .dropna(subset="pct")
    )
    live_totals_df = flagged_df.groupBy("pct").agg(
        F.count("*").alias("topic_flagged"),
        F.count_distinct("account_id").alias("topic_accounts"),
        F.sum("amount").alias("topic_amount"),
    )
    return (
        create_dataframe(
            history_df.sparkSession,
            candidates,
            "pct int, threshold double, history_flagged bigint",
        )
        .join(live_totals_df, "pct", "left")
        .fillna(0, live_totals_df.columns)
    )


def profile_clusters(model: ClusterModel, df: DataFrame) -> DataFrame:
    """Return each non-empty cluster's size, account count, amount statistics, mean distance and most frequent labels."""
    scored_df = model.score(df)
    cluster_stats_df = scored_df.groupBy("cluster_no").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("account_id").alias("n_accounts"),
        F.min("amount").alias("min_amount"),
        F.avg("amount").alias("mean_amount"),
        F.max("amount").alias("max_amount"),
        F.avg("distance").alias("mean_distance"),
    )
    sort_key = F.struct(-F.col("count"), "label")
    top_labels_df = (
        scored_df.select("cluster_no", explode_field_labels())
        .filter(F.col("label").isNotNull())
        .groupBy("cluster_no", "field_name", "label")
        .count()
        .groupBy("cluster_no")
        .agg(
            *(
                F.min(F.when(F.col("field_name") == field, sort_key))["label"].alias(
                    name
                )
                for field, name in zip(
                    CATEGORY_FIELDS, ("top_merchant", "top_type", "top_location")
                )
            )
        )
    )
    return cluster_stats_df.join(top_labels_df, "cluster_no", "left")


def compare_detectors(
    cluster_model: ClusterModel,
    autoencoder: AmountAutoencoder,
    df: DataFrame,
    pct: float = OUTLIER_PCT,
) -> DataFrame:
    """Calibrate both detectors on ``df`` and summarise its rows by which detectors flag them."""
    cluster_model, autoencoder = run_concurrently(
        df.sparkSession,
        lambda model: model.calibrated(df, pct),
        [cluster_model, autoencoder],
    )
    return (
        autoencoder.score(cluster_model.score(df))
        .groupBy(
            exceeds_threshold(
                F.col("distance"), cluster_model.threshold, SCORE_DECIMALS
            ).alias("by_kmeans"),
            exceeds_threshold(
                F.col("squared_error"), autoencoder.threshold, SCORE_DECIMALS
            ).alias("by_autoencoder"),
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("account_id").alias("n_accounts"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
        )
    )


def _value_shares_by_source(combined_df: DataFrame, value_col: str) -> DataFrame:
    """Compute each value's row count and share of its ``field_name``, separately for historical and live rows."""
    counts_df = combined_df.groupBy("field_name", value_col).agg(
        F.count_if(~F.col("is_live")).alias("history_rows"),
        F.count_if("is_live").alias("topic_rows"),
    )
    share_cols = {
        f"{source}_share": F.try_divide(
            f"{source}_rows",
            F.sum(f"{source}_rows").over(Window.partitionBy("field_name")),
        )
        for source in ("history", "topic")
    }
    return counts_df.withColumns(share_cols)


def compare_categories(
    model: ClusterModel, history_df: DataFrame, live_df: DataFrame
) -> DataFrame:
    """Return each label's historical and live row count and share, and whether it is in the model's vocabulary."""
    labels = explode_field_labels()
    combined_df = history_df.select(labels, F.lit(False).alias("is_live")).union(
        live_df.select(labels, F.lit(True))
    )
    vocabulary_df = create_dataframe(
        history_df.sparkSession,
        model.space.slot_names()[1:],
        "field_name string, label string",
    )
    return (
        _value_shares_by_source(combined_df, "label")
        .filter(F.col("label").isNotNull())
        .join(
            vocabulary_df.withColumn("is_known", F.lit(True)),
            ["field_name", "label"],
            "left",
        )
        .fillna({"is_known": False})
    )


def compare_cluster_models(models: Sequence[ClusterModel], df: DataFrame) -> DataFrame:
    """Return each model's number of non-empty clusters and silhouette score (squared Euclidean distance)."""

    def evaluate(model: ClusterModel) -> tuple:
        points_df = model.space.points(df)
        stats = model.stats(points_df)
        n_rows = int(stats.sizes.sum())
        n_clusters = int(np.count_nonzero(stats.sizes))
        return (
            model.model_id,
            n_rows,
            n_clusters,
            squared_silhouette(points_df, model, stats),
        )

    results = run_concurrently(df.sparkSession, evaluate, models)
    return create_dataframe(
        df.sparkSession,
        results,
        "model_id bigint, n_rows bigint, n_clusters int, silhouette double",
    )


def compare_autoencoders(
    models: Sequence[AmountAutoencoder], df: DataFrame
) -> DataFrame:
    """Return each model's MSE, the lower bound on that MSE, and the number of rows reconstructed as 0.

    The input is scanned once and aggregated by amount. Each model has its own query plan, so plan size stays constant.
    """
    amount_counts_df = df.groupBy("amount").agg(F.count("*").alias("weight"))
    weight = F.col("weight")
    metric_cols = [
        F.coalesce(F.sum(weight), F.lit(0)).alias("n_rows"),
        (F.sum(weight * F.col("squared_error")) / F.sum(weight)).alias("mse"),
        (F.sum(weight * error_floor()) / F.sum(weight)).alias("floor_mse"),
        F.coalesce(F.sum(F.when(F.col("reconstruction") == 0, weight)), F.lit(0)).alias(
            "n_zero"
        ),
    ]

    def evaluate(model: AmountAutoencoder) -> tuple:
        return model.model_id, *model.score(amount_counts_df).agg(*metric_cols).first()

    with computed(amount_counts_df):
        results = run_concurrently(df.sparkSession, evaluate, models)
    schema = (
        "model_id bigint, n_rows bigint, mse double, floor_mse double, n_zero bigint"
    )
    return create_dataframe(df.sparkSession, results, schema)


def errors_by_group(model: LinearModel, df: DataFrame, group_col: str) -> DataFrame:
    """Return the mean prediction and RMSE for each value of ``group_col``, along with the overall RMSE."""
    group_metrics_df = checkpoint_dataframe(
        model.score(df)
        .groupBy(group_col)
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("prediction").alias("prediction"),
            rmse().alias("rmse"),
        )
    )
    overall_rmse_df = group_metrics_df.selectExpr(
        "sqrt(sum(n_rows * rmse * rmse) / sum(n_rows))"
    )
    return group_metrics_df.withColumn("overall_rmse", overall_rmse_df.scalar())


def compare_amounts(history_df: DataFrame, live_df: DataFrame) -> DataFrame:
    """Measure drift in live amounts against the historical deciles, to detect when a model needs retraining.

    Returns one row per non-empty bin ``(low, high]``. The ``shift`` values sum to the population stability index
    (PSI). Bin counts in both sources are smoothed by adding 0.5, so a bin that has become empty raises the PSI
    sharply instead of being excluded. ``shift`` is null if either source is empty.
    """
    bin_edges = sorted(
        set(Histogram(history_df, "amount").percentiles(range(10, 100, 10))) - {None}
    )
    bin_index = sum(
        ((F.col("amount") > edge).cast("int") for edge in bin_edges), F.lit(0)
    ).alias("band_no")
    combined_df = history_df.select(bin_index, F.lit(False).alias("is_live")).union(
        live_df.select(bin_index, F.lit(True))
    )
    bounds = array_literal([None, *bin_edges, None], "double")
    window_sql = "(PARTITION BY field_name)"
    history_share, live_share = (
        F.expr(
            f"IF({source}_share IS NULL, NULL, ({source}_rows + 0.5D) / sum({source}_rows + 0.5D) OVER {window_sql})"
        )
        for source in ("history", "topic")
    )
    return _value_shares_by_source(
        combined_df.withColumn("field_name", F.lit("amount")), "band_no"
    ).select(
        "band_no",
        bounds[F.col("band_no")].alias("low"),
        bounds[F.col("band_no") + 1].alias("high"),
        "history_rows",
        "topic_rows",
        ((live_share - history_share) * F.log(live_share / history_share)).alias(
            "shift"
        ),
    )


def compare_versions(
    old_model: ClusterModel,
    new_model: ClusterModel,
    history_df: DataFrame,
    live_df: DataFrame,
) -> DataFrame:
    """Return the live row count and total amount by cluster and outlier flag under the old and new models.

    Both models are calibrated on the historical data.
    """
    models = run_concurrently(
        history_df.sparkSession,
        lambda model: model.calibrated(history_df),
        [old_model, new_model],
    )
    for version, model in zip(("old", "new"), models):
        scored_df = model.score(live_df).withColumn(
            f"{version}_flagged", exceeds_threshold(F.col("distance"), model.threshold)
        )
        live_df = scored_df.withColumnRenamed("cluster_no", f"{version}_cluster").drop(
            "distance"
        )
    return live_df.groupBy(
        "old_cluster", "new_cluster", "old_flagged", "new_flagged"
    ).agg(F.count("*").alias("n_rows"), F.sum("amount").alias("total_amount"))
