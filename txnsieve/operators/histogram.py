"""Exact order statistics without sorting the data.

Spark's ``percentile`` collects every distinct value in one task. A histogram is a regular aggregation whose
size does not depend on the row count. It identifies the bucket that contains a target value, and further passes
subdivide only those buckets until each holds a single value. Two passes are enough for millions of rows and
three for trillions; duplicate values only speed up convergence.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnsieve.functions.expressions import double_sql
from txnsieve.scratch import cached

# First-pass buckets are about 1% wide, so fewer than 300,000 of them cover the entire double range.
CELLS_PER_DOUBLING = 64
# Maximum number of buckets produced by one refinement pass.
CELLS_PER_PASS = 2**17

CELL = np.dtype([("low", "f8"), ("high", "f8"), ("count", "i8"), ("total", "f8")])


def magnitude_cell(
    value: Column, buckets_per_doubling: int = CELLS_PER_DOUBLING
) -> Column:
    """Return a monotonic log-scale bucket ID. The offset keeps the logarithm of the smallest double positive."""
    return F.signum(value) * F.rint(
        F.coalesce(F.log2(F.abs(value)) + 1100, F.lit(0.0)) * buckets_per_doubling
    )


class Histogram:
    """Histogram of a NaN-free column, stored in ``cells`` as sorted buckets that can be refined on demand.

    Nulls are ignored. If ``weight`` is given, that column holds each row's frequency. The input is scanned once
    per pass and must be deterministic.
    """

    def __init__(self, df: DataFrame, column: str, weight: str | None = None):
        row_weight = F.col(weight) if weight else F.lit(1)
        self._values = df.select(
            F.col(column).cast("double").alias("value"), row_weight.alias("copies")
        )
        self.cells = self._count(
            self._values.withColumn("cell", magnitude_cell(F.col("value"))), "cell"
        )
        self.n_rows = int(self.cells["count"].sum())

    def percentiles(self, pcts: Sequence[float]) -> list[float | None]:
        """Return the value at position (n - 1) * pct / 100 for each ``pct``, using linear interpolation."""
        if not all(0 <= pct <= 100 for pct in pcts):
            raise ValueError("percentiles lie between 0 and 100")
        if not self.n_rows:
            return [None] * len(pcts)
        positions = [(self.n_rows - 1) * Fraction(str(pct)) / 100 for pct in pcts]
        bounds = self._values_at(
            [rank for pos in positions for rank in (math.floor(pos), math.ceil(pos))]
        )
        return [
            float(low + (high - low) * float(pos % 1))
            for pos, (low, high) in zip(positions, bounds.reshape(-1, 2))
        ]

    def count_above(self, threshold: float | None) -> int:
        """Count the values strictly above ``threshold``. A just-computed percentile needs no extra pass."""
        if threshold is None:
            return 0
        while (
            spans_threshold := (self.cells["low"] <= threshold)
            & (threshold < self.cells["high"])
        ).any():
            self.refine(np.flatnonzero(spans_threshold))
        return int(self.cells["count"][self.cells["low"] > threshold].sum())

    def refine(self, bucket_indices: Iterable[int]) -> None:
        """Split the given buckets in one pass: by value if they have few rows, otherwise into equal-width ranges."""
        indices = sorted(set(bucket_indices))
        n_splits = max(CELLS_PER_PASS // len(indices), 2)
        bucket_cases, split_cases = [], []
        for idx in indices:
            low = double_sql(self.cells["low"][idx])
            high = double_sql(self.cells["high"][idx])
            bucket_cases.append(f"WHEN value >= {low} AND value <= {high} THEN {idx}")
            by_width = f"rint((value - {low}) / ({high} - {low}) * {n_splits})"
            split_cases.append(
                f"WHEN {idx} THEN {'value' if self.cells['count'][idx] <= n_splits else by_width}"
            )
        split_df = self._values.withColumn(
            "cell", F.expr(f"CASE {' '.join(bucket_cases)} END")
        ).withColumn("part", F.expr(f"CASE cell {' '.join(split_cases)} END"))
        buckets = np.concatenate(
            [np.delete(self.cells, indices), self._count(split_df, "cell", "part")]
        )
        self.cells = buckets[np.argsort(buckets["low"])]

    def _values_at(self, ranks: Sequence[int]) -> np.ndarray:
        """Return the values at the given zero-based ranks of the sorted column."""
        while True:
            cumulative_counts = self.cells["count"].cumsum()
            indices = np.searchsorted(cumulative_counts, ranks, side="right")
            buckets = self.cells[indices]
            rank_from_end = cumulative_counts[indices] - ranks
            is_known = (
                ~(buckets["low"] < buckets["high"])
                | (rank_from_end == 1)
                | (rank_from_end == buckets["count"])
            )
            if is_known.all():
                return np.where(rank_from_end == 1, buckets["high"], buckets["low"])
            self.refine(indices[~is_known])

    @staticmethod
    def _count(df: DataFrame, *keys: str) -> np.ndarray:
        """Aggregate by bucket. Excluded rows go to a null bucket, because a filter would evaluate the column twice."""
        aggregates = (
            "min(value) AS low",
            "max(value) AS high",
            "sum(IF(cell IS NULL, 0, copies)) AS count",
            "sum(value * copies) AS total",
        )
        buckets_df = df.groupBy(*keys).agg(*map(F.expr, aggregates))
        table = buckets_df.filter("count > 0").drop(*keys).toArrow().sort_by("low")
        return np.rec.fromarrays(
            [table[name].to_numpy() for name in CELL.names], dtype=CELL
        ).view(np.ndarray)


@contextmanager
def score_histogram(df: DataFrame, column: str) -> Iterator[Histogram]:
    """Yield the histogram of an expensive column, caching the column for the duration of the ``with`` block.

    If the caller has already cached ``df``, that cache is reused.
    """
    with nullcontext(df) if df.is_cached else cached(df.select(column)) as cached_df:
        yield Histogram(cached_df, column)
