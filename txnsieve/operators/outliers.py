"""Outlier detection rules for amounts and scores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnsieve.operators.histogram import Histogram
from txnsieve.operators.percentiles import exact_group_percentile, exact_percentile
from txnsieve.operators.skew import join_group_summary
from txnsieve.scratch import checkpoint_dataframe

OUTLIER_PCT = 95
# Score differences beyond this many decimal places are floating-point noise.
SCORE_DECIMALS = 9


def exceeds_threshold(
    score: Column, threshold: float | None, decimals: int | None = None
) -> Column:
    """Check whether the score is strictly above the threshold, after rounding both if ``decimals`` is given.

    Always false if the threshold is ``None``. Rounding is slow, so only scores above the threshold are rounded.
    """
    if threshold is None:
        return F.lit(False)
    if decimals is None:
        return score > threshold
    return (score > threshold) & (
        F.round(score, decimals) > F.round(F.lit(threshold), decimals)
    )


def filter_above_percentile(
    df: DataFrame,
    score_column: str,
    pct: float = OUTLIER_PCT,
    histogram: Histogram | None = None,
) -> DataFrame:
    """Return the rows whose score exceeds the exact percentile, which is added as ``threshold``.

    Pass a precomputed ``histogram`` of the same scores to save a scan.
    """
    threshold = (
        histogram.percentiles([pct])[0]
        if histogram
        else exact_percentile(df, score_column, pct)
    )
    outliers_df = df.filter(
        exceeds_threshold(F.col(score_column), threshold, SCORE_DECIMALS)
    )
    return outliers_df.withColumn("threshold", F.lit(threshold).cast("double"))


def filter_above_group_percentile(
    df: DataFrame, keys: Sequence[str], pct: float = OUTLIER_PCT
) -> DataFrame:
    """Return rows whose finite amount exceeds their group's exact percentile, with ``group_rows`` and ``threshold``."""
    thresholds_df = checkpoint_dataframe(
        exact_group_percentile(df, keys, "amount", pct)
    )
    return join_group_summary(df, thresholds_df, keys, size="group_rows").filter(
        F.col("amount") > F.col("threshold")
    )


def find_amount_extremes(
    df: DataFrame, low_pct: float = 1, high_pct: float = 99
) -> DataFrame:
    """Return rows whose amount lies outside two exact percentiles, with the ``side`` and the ``cutoff`` crossed."""
    low, high = (
        F.lit(cutoff).cast("double")
        for cutoff in Histogram(df, "amount").percentiles([low_pct, high_pct])
    )
    is_low = F.col("amount") < low
    return df.filter(is_low | (F.col("amount") > high)).withColumns(
        {
            "side": F.when(is_low, "low").otherwise("high"),
            "cutoff": F.when(is_low, low).otherwise(high),
        }
    )


def find_account_outliers(df: DataFrame, max_z: float = 3.0) -> DataFrame:
    """Return rows whose finite amount is more than ``max_z`` population standard deviations from the account mean.

    Adds ``account_rows``, ``account_mean`` and ``z``. Accounts whose minimum and maximum are within bounds have no
    outliers, so they are filtered out before the join.
    """
    account_txns_df = df.filter(F.col("account_id").isNotNull())
    mean = F.col("account_mean")
    stddev = F.col("deviation")
    max_abs_deviation = F.greatest(F.col("highest") - mean, mean - F.col("lowest"))
    stats_df = (
        account_txns_df.groupBy("account_id")
        .agg(
            F.count("*").alias("account_rows"),
            F.avg("amount").alias("account_mean"),
            F.stddev_pop("amount").alias("deviation"),
            F.min("amount").alias("lowest"),
            F.max("amount").alias("highest"),
        )
        .filter(
            (F.col("lowest") < F.col("highest")) & (max_abs_deviation > max_z * stddev)
        )
        .drop("lowest", "highest")
    )
    return (
        join_group_summary(
            account_txns_df,
            checkpoint_dataframe(stats_df),
            ["account_id"],
            size="account_rows",
        )
        .withColumn("z", F.try_divide(F.col("amount") - mean, stddev))
        .filter(exceeds_threshold(F.abs("z"), max_z, SCORE_DECIMALS))
        .drop("deviation")
    )
