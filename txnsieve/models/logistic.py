"""Logistic regression for fraud probability, trained on confirmed outcomes.

The features are the log-transformed absolute amount, its square and the one-hot encoded categorical fields. Each Newton
step computes the gradient and the sparse Hessian in one aggregation. This converges in a few passes, whereas MLlib's
solver needs hundreds on rare labels with an unscaled penalty.
"""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnsieve.functions.expressions import doubles_sql, with_columns_once
from txnsieve.models.features import FeatureSpace
from txnsieve.models.linear import collect_entries, solve_sparse
from txnsieve.scratch import cached

# The intercept, log amount and squared log amount precede the one-hot features in the weight vector.
NUMERIC_TERMS = ("1D", "ln(1 + abs(x))", "pow(ln(1 + abs(x)), 2)")
MAX_STEPS = 100
# Fitting stops when a step's predicted decrease in the objective is less than this.
TOLERANCE = 1e-6


@dataclass(frozen=True)
class FraudClassifier:
    """A logistic regression model and its test loss. ``weights`` is empty unless the training data had both classes."""

    space: FeatureSpace
    weights: list[float]
    n_train: int
    test_loss: float | None = None
    threshold: float | None = 0.5

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``fraud_probability`` to a batch or streaming DataFrame with finite amounts."""
        scored_df = self.with_logit(self.space.encode(df)).withColumn(
            "fraud_probability", _probability()
        )
        return scored_df.drop("logit", *self.space.columns)

    def tested(self, test_df: DataFrame) -> "FraudClassifier":
        """Return a copy with ``test_loss`` set to the mean log loss on ``test_df``, which must have ``is_fraud``."""
        return replace(
            self,
            test_loss=self.with_logit(self.space.encode(test_df))
            .agg(F.avg(_log_loss()))
            .first()[0],
        )

    def with_logit(self, encoded_df: DataFrame) -> DataFrame:
        """Add the log odds of fraud to encoded rows."""
        weights_sql = doubles_sql(self.weights)
        products = (
            f"coalesce({weights_sql}[{slot}], 0) * {value}"
            for slot, value in _feature_terms_sql(self.space)
        )
        return with_columns_once(
            encoded_df,
            {"logit": F.expr(" + ".join(products) if self.weights else "double(NULL)")},
        )


def fit_fraud_classifier(train_df: DataFrame) -> FraudClassifier:
    """Minimise the summed log loss of ``is_fraud`` plus half the squared L2 norm of the non-intercept weights."""
    space = FeatureSpace.fit(train_df)
    with cached(space.encode(train_df).select(*space.columns, "is_fraud")) as points_df:
        n_train, n_frauds = points_df.agg(F.count("*"), F.count_if("is_fraud")).first()
        if n_frauds in (0, n_train):
            return FraudClassifier(space, [], n_train)
        weights = np.zeros(space.size - 1 + len(NUMERIC_TERMS))
        weights[0] = np.log(n_frauds / (n_train - n_frauds))
        step, best_objective = np.zeros_like(weights), np.inf
        for _ in range(MAX_STEPS):
            candidate = FraudClassifier(space, (weights + step).tolist(), n_train)
            objective, next_step, predicted_decrease = _newton_step(
                candidate, points_df
            )
            if objective > best_objective * (1 + 1e-12):
                step /= 2
                continue
            weights, step, best_objective = weights + step, next_step, objective
            if predicted_decrease < TOLERANCE:
                return FraudClassifier(space, (weights + step).tolist(), n_train)
    raise RuntimeError(f"the classifier did not converge in {MAX_STEPS} steps")


def _feature_terms_sql(space: FeatureSpace) -> list[tuple[str, str]]:
    """Return ``(slot, value)`` SQL expressions for each feature of an encoded row. Unseen labels have a null slot."""
    indicators = [
        (f"{space.slot_sql(field)} + {len(NUMERIC_TERMS) - 1}", "1D")
        for field in space.labels
    ]
    return [
        *((str(slot), value) for slot, value in enumerate(NUMERIC_TERMS)),
        *indicators,
    ]


def _probability() -> Column:
    return 1 / (1 + F.exp(-F.col("logit")))


def _log_loss() -> Column:
    return F.expr("greatest(IF(is_fraud, -logit, logit), 0) + log1p(exp(-abs(logit)))")


def _newton_step(
    model: FraudClassifier, points_df: DataFrame
) -> tuple[float, np.ndarray, float]:
    """Return the objective at the model's weights, the Newton step, and the predicted decrease in the objective."""
    terms_sql = ", ".join(
        f"named_struct('slot', {slot}, 'value', {value})"
        for slot, value in _feature_terms_sql(model.space)
    )
    scored_df = with_columns_once(
        model.with_logit(points_df), {"p": _probability(), "loss": _log_loss()}
    )
    pairs_df = scored_df.selectExpr(
        "*", f"inline(array({terms_sql})) AS (row, left)"
    ).selectExpr("*", f"inline(array({terms_sql})) AS (column, right)")
    agg_exprs = map(
        F.expr,
        (
            "sum(p * (1 - p) * left * right)",
            "sum((p - int(is_fraud)) * left)",
            "sum(loss)",
        ),
    )
    row_idx, col_idx, hessian, gradient_terms, loss = collect_entries(
        pairs_df.groupBy("row", "column").agg(*agg_exprs).dropna()
    )

    penalised_weights = np.array([0, *model.weights[1:]])
    is_diagonal = row_idx == col_idx
    gradient = (
        np.bincount(row_idx, gradient_terms * is_diagonal, len(penalised_weights))
        + penalised_weights
    )
    step = solve_sparse(
        row_idx, col_idx, hessian + (is_diagonal & (row_idx > 0)), -gradient
    )
    return (
        loss[is_diagonal & (row_idx == 0)].sum()
        + penalised_weights @ penalised_weights / 2,
        step,
        -gradient @ step / 2,
    )
