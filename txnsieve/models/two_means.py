"""K-means with two centres on a single column.

In one dimension, a single boundary separates the two clusters, so an iteration needs only the count and sum
on each side. A histogram gives both exactly unless the boundary falls inside a cell. The iterations therefore
run on the histogram, all cells split by a boundary are refined in one pass, and this repeats until no cell is
split. This takes a few passes over the data instead of one per iteration.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnsieve.operators.histogram import Histogram

Centres = tuple[float, float]

MAX_ITERATIONS = 300
REFINE_BATCH_SIZE = 48


def fit_two_means(
    histogram: Histogram, initial_centres: Centres, max_iterations: int = MAX_ITERATIONS
) -> Centres:
    """Run exact Lloyd's algorithm from ``initial_centres``. Ties go to centre 0; an empty cluster keeps its centre."""
    while True:
        centres, boundary_cells = _run_lloyd_iterations(
            histogram.cells, initial_centres, max_iterations
        )
        if not boundary_cells:
            return centres
        histogram.refine(boundary_cells[:REFINE_BATCH_SIZE])


def _run_lloyd_iterations(
    cells: np.ndarray, centres: Centres, max_iterations: int
) -> tuple[Centres, list[int]]:
    """Iterate, assigning each cell by its minimum. Return the centres and the indices of cells split by a boundary."""
    boundary_cells = {}
    for _ in range(max_iterations):
        low_label, high_label = (
            abs(cells[end] - centres[1]) < abs(cells[end] - centres[0])
            for end in ("low", "high")
        )
        boundary_cells.update(
            dict.fromkeys(np.flatnonzero(low_label != high_label).tolist())
        )
        new_centres = (
            _mean(cells[~low_label], centres[0]),
            _mean(cells[low_label], centres[1]),
        )
        if new_centres == centres:
            break
        centres = new_centres
    return centres, list(boundary_cells)


def _mean(cells: np.ndarray, default: float) -> float:
    if not len(cells):
        return default
    return float(
        np.clip(
            cells["total"].sum() / cells["count"].sum(),
            cells["low"][0],
            cells["high"][-1],
        )
    )


def init_from_percentiles(
    histogram: Histogram, low_pct: float, high_pct: float
) -> Centres:
    """Initialise the centres at two exact percentiles."""
    low, high = histogram.percentiles([low_pct, high_pct])
    return (low, high) if histogram.n_rows else (0.0, 0.0)


def init_from_best_split(histogram: Histogram) -> Centres:
    """Initialise from the cell boundary that maximises between-cluster variance, avoiding random restarts."""
    cells = histogram.cells
    if len(cells) < 2:
        return init_from_percentiles(histogram, 0, 100)
    n_left = cells["count"].cumsum()[:-1].astype(float)
    total_left = cells["total"].cumsum()[:-1]
    n_right = histogram.n_rows - n_left
    total_right = cells["total"].sum() - total_left
    mean_left = total_left / n_left
    mean_right = total_right / n_right
    best_split = np.argmax(n_left * n_right * (mean_right - mean_left) ** 2)
    return float(mean_left[best_split]), float(mean_right[best_split])


def assign_nearest_centre(df: DataFrame, column: str, centres: Centres) -> DataFrame:
    """Add ``cluster_no``, the nearest ``centre`` and the ``distance`` to it."""
    distance_0, distance_1 = (F.abs(F.col(column) - centre) for centre in centres)
    return df.withColumns(
        {
            "cluster_no": (distance_1 < distance_0).cast("int"),
            "centre": F.when(distance_1 < distance_0, centres[1]).otherwise(centres[0]),
            "distance": F.least(distance_0, distance_1),
        }
    )
