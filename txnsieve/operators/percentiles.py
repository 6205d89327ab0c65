"""Exact and approximate percentiles, over a whole table or per group."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnsieve.functions.expressions import array_literal
from txnsieve.operators.histogram import Histogram, magnitude_cell, score_histogram
from txnsieve.operators.skew import join_group_summary
from txnsieve.scratch import checkpoint_dataframe
from txnsieve.sources.literal import create_dataframe

# The relative rank error of an estimate is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 4000
# Maximum number of sub-buckets that one pass splits a group's bucket into.
PARTS_PER_GROUP = 2**16


def exact_percentile(df: DataFrame, column: str, pct: float) -> float | None:
    """Return the interpolated percentile of a column, or ``None`` if it has no values."""
    with score_histogram(df, column) as histogram:
        return histogram.percentiles([pct])[0]


def percentile_table(df: DataFrame, column: str, pcts: Sequence[int]) -> DataFrame:
    """Return one row per ``pct`` with the value count and the exact percentile."""
    histogram = Histogram(df, column)
    rows = [
        (pct, histogram.n_rows, value)
        for pct, value in zip(pcts, histogram.percentiles(pcts))
    ]
    return create_dataframe(
        df.sparkSession, rows, f"pct int, n_rows bigint, {column} double"
    )


def estimate_percentile(df: DataFrame, column: str, pct: float) -> float | None:
    """Return an approximate percentile from a single-pass sketch, or ``None`` if the column has no values."""
    return next(iter(df.approxQuantile(column, [pct / 100], 1 / SKETCH_ACCURACY)), None)


def estimate_group_percentiles(
    df: DataFrame, keys: Sequence[str], column: str, pcts: Sequence[int]
) -> DataFrame:
    """Return one row per group and ``pct``, with the group size and an estimate taken from the group's values."""
    estimates_df = df.groupBy(*keys).agg(
        F.count(column).alias("n_rows"),
        F.percentile_approx(column, [pct / 100 for pct in pcts], SKETCH_ACCURACY).alias(
            "estimates"
        ),
    )
    pairs = F.inline(F.arrays_zip(array_literal(pcts, "int"), "estimates")).alias(
        "pct", column
    )
    return estimates_df.select(*keys, "n_rows", pairs).select(
        *keys, "pct", "n_rows", column
    )


def exact_group_percentile(
    df: DataFrame, keys: Sequence[str], column: str, pct: float
) -> DataFrame:
    """Return each group's keys, ``group_rows`` and ``threshold``, the exact percentile of a column of finite values.

    Applies the :class:`Histogram` algorithm to all groups at once. Window functions run only over a group's
    buckets, whose number is bounded, and never over its rows.
    """
    quantile = Fraction(str(pct)) / 100
    scaled_position = f"(group_rows - 1) * {quantile.numerator}"
    rank = F.expr(f"{scaled_position} DIV {quantile.denominator}")
    fraction = F.expr(
        f"{scaled_position} % {quantile.denominator} / {quantile.denominator}"
    )
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    is_oversized = (F.col("count") > PARTS_PER_GROUP) & (low < high)
    sub_bucket = F.when(
        is_oversized, F.rint((value - low) / (high - low) * PARTS_PER_GROUP)
    ).otherwise(value)

    values_df = df.select(*keys, F.col(column).cast("double").alias("value"))
    buckets_df = _count_cells(values_df, keys, magnitude_cell(value)).withColumns(
        {
            "group_rows": F.sum("count").over(Window.partitionBy(*keys)),
            "n_below": F.lit(0),
            "next_value": F.lit(None).cast("double"),
        }
    )
    # Each pass keeps one bucket per group and splits it; the final pass splits it into distinct values.
    is_exact = False
    while not is_exact:
        targets_df = checkpoint_dataframe(_find_cell_at_rank(buckets_df, keys, rank))
        is_exact = targets_df.filter(is_oversized).isEmpty()
        in_range_df = join_group_summary(
            values_df, targets_df, keys, size="group_rows"
        ).filter(value.between(low, high))
        buckets_df = _count_cells(
            in_range_df, [*keys, "group_rows", "n_below", "next_value"], sub_bucket
        )

    # The upper interpolation bound differs from the value at the rank only at that value's last occurrence.
    upper = F.when(
        rank + 1 == F.col("n_below") + F.col("count"), F.coalesce("next_value", low)
    ).otherwise(low)
    return _find_cell_at_rank(buckets_df, keys, rank).select(
        *keys, "group_rows", (low + (upper - low) * fraction).alias("threshold")
    )


def _count_cells(values_df: DataFrame, keys: Sequence[str], cell: Column) -> DataFrame:
    return values_df.groupBy(*keys, cell.alias("cell")).agg(
        F.count("*").alias("count"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def _find_cell_at_rank(
    buckets_df: DataFrame, keys: Sequence[str], rank: Column
) -> DataFrame:
    """Return each group's bucket containing ``rank``, with the row count below it and the smallest value above it."""
    window = Window.partitionBy(*keys).orderBy("low")
    cumulative_df = buckets_df.withColumns(
        {
            "n_below": F.col("n_below") + F.sum("count").over(window) - F.col("count"),
            "next_value": F.coalesce(F.lead("low").over(window), "next_value"),
        }
    )
    return cumulative_df.filter(
        (F.col("n_below") <= rank) & (rank < F.col("n_below") + F.col("count"))
    ).drop("cell")
