"""Silhouette scores computed without a full pairwise comparison.

A row's score is (b - a) / max(a, b), where a is its mean distance to the other rows of its cluster and b its
minimum mean distance to the rows of another cluster. The score is 0 in a singleton cluster, and null if there
is no other cluster.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnsieve.functions.expressions import (
    array_literal,
    doubles_sql,
    expand_struct_once,
)
from txnsieve.models.kmeans import ClusterModel, ClusterStats
from txnsieve.operators.skew import join_group_summary
from txnsieve.scratch import checkpoint_dataframe
from txnsieve.session import pickle_module_by_value

pickle_module_by_value(__name__)

STRATA_PER_CLUSTER = 1024
# Amounts are binned by offset from their centre. Bins are 1/16 wide near the centre and about 6% wide far from it.
BANDS_PER_UNIT = 16


def _mean_silhouette_scores(
    points_df: DataFrame, sums: list[Column], sizes: list[Column], *keys: str
) -> DataFrame:
    """Compute weighted mean scores from the cluster sizes and each row's sum of distances to each cluster."""
    cluster_nos = range(len(sums))
    intra_sql = " ".join(
        f"WHEN {i} THEN try_divide(sums[{i}], sizes[{i}] - 1)" for i in cluster_nos
    )
    inter_sql = ", ".join(
        f"IF(cluster_no = {i}, NULL, try_divide(sums[{i}], sizes[{i}]))"
        for i in cluster_nos
    )
    score_sql = "IF(b IS NULL, NULL, coalesce(try_divide(b - a, greatest(a, b)), 0))"
    return (
        points_df.select(
            "cluster_no",
            "weight",
            F.array(*sums).alias("sums"),
            F.array(*sizes).alias("sizes"),
        )
        .selectExpr(
            "cluster_no",
            "weight",
            f"CASE cluster_no {intra_sql} END AS a",
            f"least(NULL, {inter_sql}) AS b",
        )
        .groupBy(*keys)
        .agg(
            F.expr("sum(weight) AS n_rows"),
            F.expr(f"sum(weight * {score_sql}) / sum(weight) AS silhouette"),
        )
    )


def squared_silhouette(
    points_df: DataFrame, model: ClusterModel, stats: ClusterStats
) -> float | None:
    """Return the exact mean squared-Euclidean silhouette, given encoded rows with a ``weight`` and their ``stats``.

    The mean squared distance to a cluster's rows is the squared distance to their mean plus their variance.
    """
    if np.count_nonzero(stats.sizes) < 2:
        return None
    sizes = [F.lit(float(size)) for size in stats.sizes]
    sums = [
        model.space.squared_distance(mean) * size + float(scatter)
        for mean, size, scatter in zip(stats.means, sizes, stats.scatters)
    ]
    # Passing every column through a generator starts a new codegen method, keeping each small enough to compile.
    assigned_df = (
        model.assign(points_df)
        .drop("distance")
        .select(expand_struct_once(F.struct("*")))
    )
    return _mean_silhouette_scores(assigned_df, sums, sizes).first().silhouette


def univariate_silhouettes(df: DataFrame, column: str, n_clusters: int) -> DataFrame:
    """Compute exact Euclidean silhouettes on one column per ``cluster_no``, with the overall score on every row.

    The sum of distances from x to a cluster of n rows with sum s is x (2m - n) + s - 2t, where m and t are
    the count and sum of its rows up to x. These running totals are computed within range partitions of the distinct
    values, then offset by the totals of the preceding partitions, so each task processes only its own range.
    """
    points_df = checkpoint_dataframe(
        df.groupBy(F.col(column).cast("double").alias("value"), "cluster_no")
        .agg(F.count("*").alias("weight"))
        .repartitionByRange("value")
        .withColumn("range_no", F.spark_partition_id())
    )
    ranges = (
        points_df.groupBy("cluster_no", "range_no")
        .agg(F.sum("weight"), F.expr("sum(weight * value)"))
        .collect()
    )
    totals = np.zeros(
        (2, n_clusters, max((row.range_no for row in ranges), default=0) + 1)
    )
    for cluster_no, range_no, *count_and_sum in ranges:
        totals[:, cluster_no, range_no] = count_and_sum
    offsets = 2 * (totals.cumsum(axis=2) - totals) - totals.sum(axis=2, keepdims=True)

    def sum_distances(cluster_no: int) -> Column:
        window_sql = (
            "OVER (PARTITION BY range_no ORDER BY value ROWS UNBOUNDED PRECEDING)"
        )
        signed_count, signed_sum = (
            f"({doubles_sql(offset)}[range_no] + 2 * sum(IF(cluster_no = {cluster_no}, {term}, 0)) {window_sql})"
            for term, offset in zip(
                ("weight", "weight * value"), offsets[:, cluster_no]
            )
        )
        return F.expr(f"greatest(value * {signed_count} - {signed_sum}, 0)")

    sizes = [F.lit(float(size)) for size in totals[0].sum(axis=1)]
    scores_df = _mean_silhouette_scores(
        points_df, [sum_distances(i) for i in range(n_clusters)], sizes, "cluster_no"
    )
    overall_score = F.expr(
        "sum(silhouette * n_rows) / sum(n_rows) AS overall_silhouette"
    )
    return scores_df.agg(
        F.collect_list(F.struct("*")).alias("clusters"), overall_score
    ).select(F.inline("clusters"), "overall_silhouette")


def estimate_silhouettes(
    model: ClusterModel, df: DataFrame, key: str = "row_no"
) -> DataFrame:
    """Estimate each cluster's mean silhouette using Euclidean distance between full feature vectors.

    No closed form exists, so rows are grouped into a bounded number of strata, each represented by one sample
    weighted by the stratum size. Samples are selected by a hash of the unique ``key``, so the estimate is
    deterministic.
    """
    strata_df = checkpoint_dataframe(_sample_strata(model, df, key))
    samples = strata_df.toArrow().sort_by(
        [(name, "ascending") for name in strata_df.columns]
    )
    n_clusters = len(model.centres)
    missing_slot = model.space.size
    cluster_nos, weights, amounts, *slots = (
        column.to_numpy() for column in samples.columns
    )
    membership = np.eye(n_clusters)[cluster_nos] * weights[:, None]

    def sum_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = []
            for _, _, amount, *row_slots in zip(
                *(column.to_numpy() for column in batch.columns)
            ):
                sq_distances = (amounts - amount) ** 2
                for slot_col, slot in zip(slots, row_slots):
                    sq_distances += (slot_col != slot) * (
                        (slot_col != missing_slot) + float(slot != missing_slot)
                    )
                sums.append(np.sqrt(sq_distances) @ membership)
            yield batch.select(["cluster_no", "weight"]).append_column(
                "sums", pa.array(sums)
            )

    distances_df = strata_df.repartition(
        df.sparkSession.sparkContext.defaultParallelism
    ).mapInArrow(sum_distances, "cluster_no int, weight bigint, sums array<double>")
    sums = [F.col("sums")[i] for i in range(n_clusters)]
    scores_df = _mean_silhouette_scores(
        distances_df,
        sums,
        [F.lit(float(size)) for size in membership.sum(axis=0)],
        "cluster_no",
    )
    return scores_df.withColumn("silhouette", F.round("silhouette", 9))


def _sample_strata(model: ClusterModel, df: DataFrame, key: str) -> DataFrame:
    """Return one sample per stratum, with its ``cluster_no``, ``weight``, amount and slots.

    Binning by amount covers the heavy tail, and each bin is hashed into a number of strata proportional to its
    size. A cluster has at most ``STRATA_PER_CLUSTER`` strata plus one per bin; the range of a double allows about
    23,000 bins. In a cluster no larger than ``STRATA_PER_CLUSTER``, each row is its own stratum.
    """
    centre = array_literal([centre[0] for centre in model.centres], "double")[
        F.col("cluster_no")
    ]
    feature_cols = ["x", *(f"{field}_slot" for field in model.space.labels)]
    binned_df = model.assign(model.space.encode(df)).select(
        "cluster_no",
        F.rint(
            F.signum(F.col("x") - centre)
            * F.log1p(F.abs(F.col("x") - centre))
            * BANDS_PER_UNIT
        ).alias("band"),
        F.xxhash64(key).alias("draw"),
        "x",
        *model.space.slots(),
    )
    bin_counts_df = (
        binned_df.groupBy("cluster_no", "band")
        .agg(F.count("*").alias("band_rows"))
        .withColumn(
            "cluster_rows", F.sum("band_rows").over(Window.partitionBy("cluster_no"))
        )
    )
    n_strata = F.ceil(F.col("band_rows") / F.col("cluster_rows") * STRATA_PER_CLUSTER)
    stratum = F.when(
        F.col("cluster_rows") > STRATA_PER_CLUSTER, F.pmod("draw", n_strata)
    ).otherwise(F.col("draw"))
    return (
        join_group_summary(
            binned_df,
            checkpoint_dataframe(bin_counts_df),
            ["cluster_no", "band"],
            size="band_rows",
        )
        .groupBy("cluster_no", "band", stratum.alias("stratum"))
        .agg(
            F.count("*").alias("weight"),
            *(F.min_by(name, "draw").alias(name) for name in feature_cols),
        )
        .select("cluster_no", "weight", *feature_cols)
    )
