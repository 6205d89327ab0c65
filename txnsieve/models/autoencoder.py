"""A 1-32-1 autoencoder for standardised amounts. A high reconstruction error indicates an anomaly.

The output layer uses ReLU, so it cannot reconstruct negative z-scores: the mean of ``min(z, 0) ** 2`` is a
lower bound on the loss.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnsieve.functions.expressions import double_sql, expand_struct_once
from txnsieve.models.features import NoTrainingData, Scaler, is_held_out
from txnsieve.models.network import Network, Schedule, partition_into_shards, train
from txnsieve.operators.outliers import OUTLIER_PCT
from txnsieve.operators.percentiles import exact_percentile
from txnsieve.scratch import cached
from txnsieve.session import pickle_module_by_value

pickle_module_by_value(__name__)
log = logging.getLogger(__name__)

NETWORK = Network(width=1)
N_INIT_CANDIDATES = 1024
MAX_TRAINING_ATTEMPTS = 4


@dataclass(frozen=True)
class AmountAutoencoder:
    """The scaler, weights and, once calibrated, the squared-error threshold above which an amount is flagged."""

    scaler: Scaler
    in_weights: list[float]
    in_biases: list[float]
    out_weights: list[float]
    out_bias: float
    threshold: float | None = None
    model_id: int | None = None

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``z``, ``reconstruction`` and ``squared_error`` to a batch or streaming DataFrame without Python UDFs."""
        weighted_sum_sql = " + ".join(
            f"{double_sql(out_weight)} * greatest({double_sql(weight)} * z + {double_sql(bias)}, 0D)"
            for weight, bias, out_weight in zip(
                self.in_weights, self.in_biases, self.out_weights, strict=True
            )
        )
        output = F.expr(
            f"greatest({double_sql(self.out_bias)} + ({weighted_sum_sql}), 0D) AS reconstruction"
        )
        residual = F.col("z") - F.col("reconstruction")
        reconstructed = rows.withColumn("z", self.scaler.z()).select(
            "*", expand_struct_once(F.struct(output))
        )
        return reconstructed.withColumn("squared_error", residual * residual)

    def calibrated(
        self, rows: DataFrame, pct: float = OUTLIER_PCT, *, scored_as: str | None = None
    ) -> "AmountAutoencoder":
        """Return a copy of this model with its threshold set to the exact ``pct`` percentile of the squared errors.

        If ``rows`` is already scored, pass the name of the error column as ``scored_as``.
        """
        scored = rows if scored_as else self.score(rows)
        return replace(
            self, threshold=exact_percentile(scored, scored_as or "squared_error", pct)
        )


@dataclass(frozen=True)
class AutoencoderFit:
    """A trained model with its training and validation MSE per epoch; the MSE of an empty split is ``None``."""

    model: AmountAutoencoder
    n_rows: int
    n_valid: int
    floor_mse: float
    train_mse: list[float | None]
    valid_mse: list[float | None]


def error_floor() -> Column:
    """Return the lower bound that the ReLU output imposes on a row's squared error."""
    return F.expr("IF(z < 0, z * z, 0D)")


def fit_autoencoder(
    rows: DataFrame, key: str = "row_no", schedule: Schedule = Schedule()
) -> AutoencoderFit:
    """Train with a random 80/20 train/validation split. Rows must have a finite amount and a unique ``key``."""
    scaler = Scaler.fit(rows)
    scaled = rows.select(
        key,
        scaler.z().alias("z"),
        is_held_out(key, seed=schedule.seed).alias("held_out"),
    )
    n_rows, n_valid, floor_mse, *z_range = scaled.agg(
        F.count("*"),
        F.count_if("held_out"),
        F.avg(error_floor()),
        F.min("z"),
        F.max("z"),
    ).first()
    n_train = n_rows - n_valid
    if not n_rows:
        raise NoTrainingData(
            "the autoencoder needs at least one row with a finite amount"
        )
    if not n_train:
        raise ValueError(
            f"all {n_rows} rows were held out; use more rows or another seed"
        )
    with cached(
        partition_into_shards(
            scaled.filter(~F.col("held_out")), key, [F.col("z")], n_train
        )
    ) as shards:
        history = _train_with_restarts(shards, n_train, schedule, np.unique(z_range))
    train_mse, valid_mse = _compute_epoch_losses(scaled, history)
    for epoch, losses in enumerate(zip(train_mse, valid_mse), start=1):
        log.info("epoch %d: training loss %s, held-out loss %s", epoch, *losses)
    encoder, decoder = NETWORK.layers(history[-1])
    model = AmountAutoencoder(
        scaler, *encoder.tolist(), decoder[:-1, 0].tolist(), float(decoder[-1, 0])
    )
    return AutoencoderFit(model, n_rows, n_valid, floor_mse, train_mse, valid_mse)


def ranked_starts(seed: int) -> list[np.ndarray]:
    """Return the random weight initialisations with the lowest reconstruction error at z = -1 and 1, best first.

    About half of all initialisations output 0 for every positive z and cannot learn (dead ReLU). Initialisation also
    matters when a few huge amounts account for nearly all the variance, as training then rarely sees an informative z.
    """
    rng = np.random.default_rng(seed)
    probe = NETWORK.inputs(np.array([-1.0, 1.0]))
    candidates = [NETWORK.random_weights(rng) for _ in range(N_INIT_CANDIDATES)]
    candidates.sort(
        key=lambda weights: (
            (NETWORK.reconstruct(weights, probe) - probe[:, :1]) ** 2
        ).sum()
    )
    return candidates[:MAX_TRAINING_ATTEMPTS]


def _train_with_restarts(
    shards: DataFrame, n_rows: int, schedule: Schedule, z_range: np.ndarray
) -> np.ndarray:
    """Train from successive initialisations until the minimum and maximum z produce different outputs."""
    for initial_weights in ranked_starts(schedule.seed):
        history = train(
            shards, n_rows, NETWORK, initial_weights, schedule, every_epoch=True
        )
        if len(
            np.unique(NETWORK.reconstruct(history[-1], NETWORK.inputs(z_range)))
        ) == len(z_range):
            return history
        log.warning(
            "the trained autoencoder's output is constant; trying another start"
        )
    raise RuntimeError("every start left the autoencoder's output constant")


def _reconstruct_all(weights: np.ndarray, z: np.ndarray) -> np.ndarray:
    """Reconstruct an array of z-scores by interpolation.

    Before the final ReLU, the output is piecewise linear with a breakpoint wherever a hidden unit activates.
    """
    slopes, biases = NETWORK.layers(weights)[0]
    breakpoints = -biases[slopes != 0] / slopes[slopes != 0]
    knots = np.unique([z.min(), *breakpoints.clip(z.min(), z.max()), z.max()])
    pre_activation = replace(NETWORK, rectified_output=False).reconstruct(
        weights, NETWORK.inputs(knots)
    )
    return np.interp(z, knots, pre_activation[:, 0]).clip(min=0)


def _compute_epoch_losses(
    scaled: DataFrame, history: np.ndarray
) -> list[list[float | None]]:
    """Compute the training and validation loss for every epoch's weights in a single pass over the data."""

    def sum_squared_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        errors = np.zeros((2, len(history)))
        counts = np.zeros((2, len(history)))
        for batch in batches:
            z, splits = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            for split in np.unique(splits).astype(int):
                values = np.sort(z[splits == split])
                errors[split] += [
                    ((_reconstruct_all(weights, values) - values) ** 2).sum()
                    for weights in history
                ]
                counts[split] += len(values)
        yield pa.record_batch(
            {
                "place": np.arange(errors.size),
                "error": errors.ravel(),
                "size": counts.ravel(),
            }
        )

    mse_df = (
        scaled.select("z", "held_out")
        .mapInArrow(sum_squared_errors, "place long, error double, size double")
        .groupBy("place")
        .agg(F.try_divide(F.sum("error"), F.sum("size")))
    )
    losses = [loss for _, loss in sorted(mse_df.collect())]
    return [losses[: len(history)], losses[len(history) :]]
