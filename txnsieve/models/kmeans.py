"""K-means over transaction features. A transaction far from every cluster centre is an outlier.

Each iteration is one aggregation over the cached features, with the centres as literals. MLlib's estimator is not
used: it cannot warm-start from saved centres, and its result depends on how the rows are partitioned.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnsieve.functions.expressions import with_columns_once
from txnsieve.models.features import FeatureSpace, NoTrainingData
from txnsieve.models.seeding import Summary
from txnsieve.operators.histogram import Histogram
from txnsieve.operators.outliers import OUTLIER_PCT
from txnsieve.operators.percentiles import exact_percentile
from txnsieve.scratch import cached
from txnsieve.session import run_concurrently

MAX_ITERATIONS = 20
# Fitting stops when another centre update would reduce the total squared distance by less than this fraction.
TOLERANCE = 1e-4


@dataclass(frozen=True)
class ClusterStats:
    """Per-cluster row count, mean vector, and sum of squared distances to the centre (cost) and mean (scatter)."""

    sizes: np.ndarray
    means: np.ndarray
    costs: np.ndarray
    scatters: np.ndarray


@dataclass(frozen=True)
class ClusterModel:
    """A k-means model: its feature space, cluster centres and, once calibrated, outlier distance threshold."""

    space: FeatureSpace
    centres: list[list[float]]
    threshold: float | None = None
    model_id: int | None = None

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``cluster_no`` and ``distance`` to a batch or streaming DataFrame with finite amounts."""
        scored_df = self.assign(self.space.encode(df)).drop(*self.space.columns)
        return with_columns_once(
            scored_df, {name: F.col(name) for name in ("cluster_no", "distance")}
        )

    def assign(self, encoded_df: DataFrame) -> DataFrame:
        """Add the index of the nearest centre and the Euclidean distance to it. Ties go to the lowest index."""
        squared_distances_df = encoded_df.withColumn(
            "gaps", F.array(*map(self.space.squared_distance, self.centres))
        )
        return squared_distances_df.selectExpr(
            "* EXCEPT (gaps)",
            "int(array_position(gaps, array_min(gaps))) - 1 AS cluster_no",
            "sqrt(array_min(gaps)) AS distance",
        )

    def calibrated(
        self, df: DataFrame, pct: float = OUTLIER_PCT, *, scored_as: str | None = None
    ) -> "ClusterModel":
        """Return a copy with its threshold set to the exact ``pct`` percentile of the rows' distances.

        If ``df`` is already scored, pass the name of its distance column as ``scored_as``.
        """
        scored_df = df if scored_as else self.score(df)
        return replace(
            self, threshold=exact_percentile(scored_df, scored_as or "distance", pct)
        )

    def calibrated_on_points(
        self, points_df: DataFrame, pct: float = OUTLIER_PCT
    ) -> "ClusterModel":
        """Like :meth:`calibrated`, but use cached :meth:`FeatureSpace.folded_points` to avoid rescanning the input."""
        return replace(
            self,
            threshold=Histogram(
                self.assign(points_df), "distance", "weight"
            ).percentiles([pct])[0],
        )

    def stats(self, points_df: DataFrame) -> ClusterStats:
        """Compute cluster statistics from weighted points in one pass. An empty cluster's mean is its centre."""
        slots_sql = ", ".join(["0", *map(self.space.slot_sql, self.space.labels)])
        sums_df = (
            self.assign(points_df)
            .selectExpr("*", f"explode(array({slots_sql})) AS slot")
            .groupBy("cluster_no", "slot")
            .agg(
                *map(
                    F.expr,
                    (
                        "sum(weight)",
                        "sum(weight * x)",
                        "sum(weight * distance * distance)",
                    ),
                )
            )
        )
        centres = np.array(self.centres, dtype=float)
        sizes = np.zeros(len(centres), dtype=int)
        costs = np.zeros(len(centres))
        feature_sums = np.zeros_like(centres)
        for cluster_no, slot, weight, amount_sum, cost in sums_df.collect():
            if slot == 0:
                sizes[cluster_no], feature_sums[cluster_no, 0], costs[cluster_no] = (
                    weight,
                    amount_sum,
                    cost,
                )
            elif slot is not None:
                feature_sums[cluster_no, slot] = weight
        means = np.divide(
            feature_sums, sizes[:, None], out=centres.copy(), where=sizes[:, None] > 0
        )
        return ClusterStats(
            sizes,
            means,
            costs,
            (costs - sizes * ((means - centres) ** 2).sum(axis=1)).clip(min=0),
        )


def fit_kmeans(
    space: FeatureSpace,
    points_df: DataFrame,
    k_values: Sequence[int],
    seed: int = 123,
    max_iterations: int = MAX_ITERATIONS,
) -> list[tuple[ClusterModel, ClusterStats]]:
    """Fit one model per k concurrently on cached :meth:`FeatureSpace.folded_points`.

    Clusters are numbered by ascending amount. There are fewer than k only if there are fewer than k distinct points.
    """
    summary = Summary.of(space, points_df, seed)
    if not len(summary.weights):
        raise NoTrainingData("k-means needs at least one row with a finite amount")

    def fit(k: int) -> tuple[ClusterModel, ClusterStats]:
        model = ClusterModel(space, sorted(initial_centres[k].tolist()))
        stats = model.stats(points_df)
        for _ in range(max_iterations):
            model = _fill_missing_centres(
                ClusterModel(space, sorted(stats.means[stats.sizes > 0].tolist())),
                points_df,
                k,
            )
            stats = model.stats(points_df)
            if (
                stats.sizes.all()
                and stats.scatters.sum() >= (1 - TOLERANCE) * stats.costs.sum()
            ):
                break
        return model, stats

    initial_centres = {k: summary.centres(k, seed) for k in k_values}
    return run_concurrently(points_df.sparkSession, fit, k_values)


def _fill_missing_centres(
    model: ClusterModel, points_df: DataFrame, k: int
) -> ClusterModel:
    """Repeatedly add the point farthest from its nearest centre as a new centre, up to a total of ``k``."""
    space = model.space
    while len(model.centres) < k:
        sorted_df = model.assign(points_df).orderBy(F.desc("distance"), *space.columns)
        distance, amount, *slots = sorted_df.select(
            "distance", "x", *space.slots()
        ).first()
        if distance <= 1e-12 * abs(amount):
            break
        farthest_point = [
            amount,
            *(float(slot in slots) for slot in range(1, space.size)),
        ]
        model = ClusterModel(space, sorted([*model.centres, farthest_point]))
    return model


def refit_kmeans(
    model: ClusterModel, df: DataFrame, max_iterations: int = MAX_ITERATIONS
) -> tuple[ClusterModel, ClusterStats]:
    """Run Lloyd's algorithm on new data, warm-starting from the model's centres to keep cluster numbers stable.

    Points are deduplicated first to speed up repeated passes. Returns the uncalibrated model and the last statistics.
    """
    if max_iterations < 1:
        raise ValueError("refitting takes at least one iteration")
    space = model.space
    with cached(space.folded_points(df)) as points_df:
        for _ in range(max_iterations):
            stats = model.stats(points_df)
            has_converged = np.allclose(stats.means, model.centres, rtol=1e-13, atol=0)
            model = ClusterModel(space, stats.means.tolist())
            if has_converged:
                break
    return model, stats
