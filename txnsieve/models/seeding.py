"""K-means centre initialisation in a single pass over the data.

The pass builds a stratified sample of bounded size: amounts are binned, each bin is hashed into a few buckets, and
each bucket contributes one weighted sample. Binning covers the heavy tail, which a uniform sample would miss. Centres
fitted on the sample are close to convergence, so few iterations over the full dataset are needed.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnsieve.models.features import FeatureSpace
from txnsieve.operators.histogram import magnitude_cell

BANDS_PER_DOUBLING = 4
PARTS_PER_BAND = 48
N_INITS = 4
ITERATIONS_PER_INIT = 30


@dataclass(frozen=True)
class Summary:
    """A weighted sample of feature vectors of length ``size``, stored as amounts and one-hot slot indices."""

    size: int
    weights: np.ndarray
    amounts: np.ndarray
    slots: list[np.ndarray]

    @classmethod
    def of(cls, space: FeatureSpace, points_df: DataFrame, seed: int) -> "Summary":
        """Sample encoded rows that have a ``weight`` column, independently of row order and partitioning."""
        feature_cols = ["x", *(f"{field}_slot" for field in space.labels)]
        samples = (
            points_df.select(
                "weight",
                "x",
                *space.slots(),
                F.xxhash64(F.lit(seed), *space.columns).alias("draw"),
            )
            .groupBy(
                magnitude_cell(F.col("x"), BANDS_PER_DOUBLING),
                F.pmod("draw", F.lit(PARTS_PER_BAND)),
            )
            .agg(
                F.sum("weight").alias("weight"),
                *(F.min_by(name, "draw").alias(name) for name in feature_cols),
            )
            .select("weight", *feature_cols)
            .toArrow()
            .sort_by([(name, "ascending") for name in feature_cols])
        )
        weights, amounts, *slots = (column.to_numpy() for column in samples.columns)
        return cls(space.size, weights, amounts, slots)

    def centres(self, k: int, seed: int) -> np.ndarray:
        """Return the best centres from several k-means++ runs; fewer than k if there are too few samples."""
        rng = np.random.default_rng(seed)
        candidates = (self._improved(self._spread_out(k, rng)) for _ in range(N_INITS))
        return min(
            candidates,
            key=lambda centres: self._squared_gaps(centres).min(axis=0) @ self.weights,
        )

    def _spread_out(self, k: int, rng: np.random.Generator) -> np.ndarray:
        """Seed with k-means++: sample in proportion to weighted squared distance from the nearest chosen centre."""
        selected = []
        sampling_weights = self.weights.astype(float)
        while len(selected) < k and sampling_weights.any():
            selected.append(
                rng.choice(
                    len(sampling_weights), p=sampling_weights / sampling_weights.sum()
                )
            )
            centres = self._means(np.array(selected), np.arange(len(selected)))
            sampling_weights = self.weights * self._squared_gaps(centres).min(axis=0)
        return centres

    def _improved(self, centres: np.ndarray) -> np.ndarray:
        for _ in range(ITERATIONS_PER_INIT):
            previous_centres = centres
            centres = self._means(
                slice(None), self._squared_gaps(centres).argmin(axis=0)
            )
            if np.array_equal(previous_centres, centres):
                break
        return centres

    def _squared_gaps(self, centres: np.ndarray) -> np.ndarray:
        """Return squared distances of shape (n_centres, n_samples). The padding slot (missing label) adds zero."""
        slot_terms = np.pad(1 - 2 * centres, ((0, 0), (0, 1)))
        label_terms = (centres[:, 1:] ** 2).sum(axis=1, keepdims=True) + sum(
            slot_terms[:, slot] for slot in self.slots
        )
        return (self.amounts - centres[:, :1]) ** 2 + label_terms

    def _means(
        self, indices: np.ndarray | slice, cluster_nos: np.ndarray
    ) -> np.ndarray:
        """Return the weighted mean vector of each non-empty cluster of the selected samples."""
        weights = self.weights[indices]
        sizes = np.bincount(cluster_nos, weights)
        entries = [
            (0, weights * self.amounts[indices]),
            *((slot[indices], weights) for slot in self.slots),
        ]
        width = self.size + 1
        totals = sum(
            np.bincount(cluster_nos * width + slot, values, len(sizes) * width)
            for slot, values in entries
        )
        return totals.reshape(-1, width)[sizes > 0, :-1] / sizes[sizes > 0, None]
