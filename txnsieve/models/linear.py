"""Least-squares regression models for the amount. A transaction with a large residual is an outlier.

Spark aggregates the rows into the normal equations in one pass, and only those are collected. MLlib is not used
because it falls back to an inexact iterative solver when one-hot columns are collinear with the intercept.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import accumulate, product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnsieve.functions.expressions import double_sql, doubles_sql, identifier_sql
from txnsieve.models.features import FeatureSpace, NoTrainingData
from txnsieve.schemas import CATEGORY_FIELDS
from txnsieve.scratch import cached

# Maximum number of co-occurring label pairs; each is one entry of the normal equations collected to the driver.
MAX_LABEL_PAIRS = 20_000_000


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept, a slope per numeric column, and an effect per categorical label.

    Each field's last effect applies to null and unseen labels.
    """

    intercept: float
    slopes: dict[str, float] = field(default_factory=dict)
    labels: dict[str, list[str]] = field(default_factory=dict)
    effects: dict[str, list[float]] = field(default_factory=dict)

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``residual`` (amount minus prediction) to a batch or streaming DataFrame."""
        space = FeatureSpace(self.labels)
        terms = [
            double_sql(self.intercept),
            *(
                f"{double_sql(slope)} * {identifier_sql(column)}"
                for column, slope in self.slopes.items()
            ),
            *(
                f"{doubles_sql(effects)}[{name}_index]"
                for name, effects in self.effects.items()
            ),
        ]
        predictions_df = (
            space.encode(rows)
            .withColumn("prediction", F.expr(" + ".join(terms)))
            .drop(*space.columns)
        )
        return predictions_df.withColumn(
            "residual", F.col("amount") - F.col("prediction")
        )


def rmse() -> Column:
    """Return an aggregate expression for the root mean squared ``residual``."""
    return F.sqrt(F.avg(F.col("residual") * F.col("residual")))


def fit_numeric(rows: DataFrame, features: Sequence[str] = ("amount",)) -> LinearModel:
    """Regress the amount on finite numeric columns, by default on itself. Constant columns are excluded."""
    columns = [*features, "amount"]
    moments = rows.agg(
        F.array(*(F.avg(column).cast("double") for column in columns)).alias("means"),
        F.array(
            *(
                F.covar_pop(feature, column)
                for feature, column in product(features, columns)
            )
        ).alias("covariances"),
        F.array(*(F.min(column) < F.max(column) for column in features)).alias(
            "varies"
        ),
    ).first()
    if moments.means[-1] is None:
        raise NoTrainingData("a linear fit needs at least one row with a finite amount")
    varying_indices = np.flatnonzero(moments.varies)
    covariances = np.reshape(moments.covariances, (len(features), -1))[varying_indices]
    slopes = np.linalg.lstsq(covariances[:, varying_indices], covariances[:, -1])[0]
    intercept = moments.means[-1] - slopes @ np.take(moments.means, varying_indices)
    return LinearModel(
        float(intercept),
        {
            features[index]: float(slope)
            for index, slope in zip(varying_indices, slopes)
        },
    )


def fit_categories(
    rows: DataFrame, fields: Sequence[str] = CATEGORY_FIELDS
) -> LinearModel:
    """Regress finite amounts on the one-hot encoded ``fields``.

    The intercept is the overall mean. Unseen labels are treated as nulls, and have no effect if the
    training data had no nulls. With a single field the prediction is each label's mean amount.
    """
    with cached(
        rows.groupBy(*fields).agg(
            F.count("*").alias("weight"), F.avg("amount").alias("amount")
        )
    ) as grouped_df:
        space = FeatureSpace.fit(grouped_df, fields, weight="weight")
        offsets = [0, *accumulate(len(labels) + 1 for labels in space.labels.values())]
        coefficient_indices = F.array(
            *(F.col(f"{name}_index") + offset for name, offset in zip(fields, offsets))
        )
        row_idx, col_idx, counts, amount_sums = collect_entries(
            space.encode(grouped_df)
            .withColumn("row", F.explode(coefficient_indices))
            .withColumn("column", F.explode(coefficient_indices))
            .groupBy("row", "column")
            .agg(F.sum("weight"), F.sum(F.col("weight") * F.col("x")))
        )
    if not len(row_idx):
        raise NoTrainingData("a linear fit needs at least one row with a finite amount")
    mean = amount_sums.sum() / counts.sum()
    rhs = np.bincount(
        row_idx, (amount_sums - counts * mean) * (row_idx == col_idx), offsets[-1]
    )
    effects = np.split(solve_sparse(row_idx, col_idx, counts, rhs), offsets[1:-1])
    return LinearModel(
        float(mean),
        {},
        space.labels,
        {name: values.tolist() for name, values in zip(fields, effects)},
    )


def collect_entries(entries_df: DataFrame) -> list[np.ndarray]:
    """Collect sparse matrix entries, one per co-occurring label pair, as one NumPy array per column."""
    table = entries_df.limit(MAX_LABEL_PAIRS + 1).toArrow()
    if len(table) > MAX_LABEL_PAIRS:
        raise ValueError(f"more than {MAX_LABEL_PAIRS} pairs of labels occur together")
    return [values.to_numpy() for values in table.columns]


def solve_sparse(
    row_idx: np.ndarray, col_idx: np.ndarray, values: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve singular normal equations in sparse COO format by conjugate gradients with a Jacobi preconditioner.

    The ridge term is far too small to affect predictions; it keeps rounding errors from growing in the
    null space of the matrix.
    """
    diagonal = np.bincount(row_idx, values * (row_idx == col_idx), len(rhs)).clip(min=1)
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = residual / diagonal
    error = initial_error = residual @ direction
    for _ in range(10 * len(rhs)):
        if error <= 1e-26 * initial_error:
            break
        matvec = (
            np.bincount(row_idx, values * direction[col_idx], len(rhs))
            + 1e-14 * diagonal * direction
        )
        step_size = error / (direction @ matvec)
        solution += step_size * direction
        residual -= step_size * matvec
        error, previous_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / previous_error * direction
    return solution
