"""An autoencoder over full feature vectors, with a linear output. It also detects rare category combinations."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnsieve.models.features import FeatureSpace, NoTrainingData, Scaler
from txnsieve.models.kmeans import ClusterModel
from txnsieve.models.network import Schedule, partition_into_shards, train
from txnsieve.models.wide_network import WideNetwork
from txnsieve.scratch import cached
from txnsieve.session import pickle_module_by_value

pickle_module_by_value(__name__)

WIDE_SCHEDULE = Schedule(learning_rate=0.003)


@dataclass(frozen=True)
class WideAutoencoder:
    """A fitted model: feature space, mean training vector, weights and, once calibrated, the anomaly threshold."""

    space: FeatureSpace
    mean_vector: list[float]
    weights: list[float]
    threshold: float | None = None

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``z`` and the squared errors ``baseline_error`` (vs. the mean) and ``model_error`` (reconstruction)."""
        return (
            self.space.encode(rows)
            .withColumns(
                {
                    "z": F.col("x"),
                    "baseline_error": self.space.squared_distance(self.mean_vector),
                    "model_error": self._error_function()("x", *self.space.slots()),
                }
            )
            .drop(*self.space.columns)
        )

    def _error_function(self):
        """Build an Arrow UDF that computes the squared reconstruction error.

        Using |output - input|^2 = |output|^2 - 2 output.input + |input|^2 makes the per-row cost independent of width.
        Unlike a matrix product, ``einsum`` gives the same result regardless of a row's position in its batch, so
        identical transactions get identical errors.
        """
        width = self.space.size
        encoder, decoder = WideNetwork(width).layers(np.array(self.weights))
        gram = decoder @ decoder.T
        decoder_t = decoder.T.copy()

        @F.arrow_udf("double")
        def squared_error(amount: pa.Array, *slot_columns: pa.Array) -> pa.Array:
            x = amount.to_numpy()
            slots = [column.to_numpy() for column in slot_columns]
            entries = [
                (np.zeros(len(x), dtype=int), x),
                *((slot % width, 1.0 * (slot < width)) for slot in slots),
            ]
            hidden = np.ones((len(x), len(decoder)))
            hidden[:, :-1] = np.maximum(
                sum(encoder[slot] * value[:, None] for slot, value in entries)
                + encoder[-1],
                0,
            )
            projected_input = sum(
                decoder_t[slot] * value[:, None] for slot, value in entries
            )
            error = np.einsum(
                "ij,ij->i",
                np.einsum("ij,jk->ik", hidden, gram) - 2 * projected_input,
                hidden,
            )
            return pa.array(
                np.maximum(error + sum(value * value for _, value in entries), 0)
            )

        return squared_error


def fit_wide_autoencoder(
    rows: DataFrame, key: str = "row_no", schedule: Schedule = WIDE_SCHEDULE
) -> WideAutoencoder:
    """Train on all rows for the scheduled epochs. Each row must have a finite amount and a unique ``key``."""
    space = FeatureSpace.fit(rows, scaler=Scaler.fit(rows))
    global_stats = ClusterModel(space, [[0.0] * space.size]).stats(space.points(rows))
    n_rows = int(global_stats.sizes[0])
    mean_vector = global_stats.means[0]
    if not n_rows:
        raise NoTrainingData(
            "the autoencoder needs at least one row with a finite amount"
        )

    network = WideNetwork(space.size)
    initial_weights = network.random_weights(np.random.default_rng(schedule.seed))
    network.layers(initial_weights)[1][-1] = mean_vector
    with cached(
        partition_into_shards(
            space.encode(rows), key, [F.col("x"), *space.slots()], n_rows
        )
    ) as shards:
        weights = train(
            shards, n_rows, network, initial_weights, schedule, every_epoch=False
        )[-1]
    return WideAutoencoder(space, mean_vector.tolist(), weights.tolist())
