"""Data-parallel training of an autoencoder with one hidden layer.

Rows are hash-partitioned into shards of bounded size. Each task runs mini-batch Adam on one shard for a few epochs,
Spark averages the shards' weights, and the next round starts from that average (federated averaging; McMahan et al.,
2017, "Communication-Efficient Learning of Deep Networks from Decentralized Data"). Adam's moments are averaged and
carried over in the same way, and nothing else is collected to the driver.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnsieve.session import pickle_module_by_value

pickle_module_by_value(__name__)

MIN_SHARD_ROWS = 2048
MAX_SHARD_ROWS = 2**20
SHARD_MULTIPLE = 8
# Weights and moments are summed as fixed-point integers at this scale, so task completion order cannot affect results.
WEIGHT_SCALE = 2.0**48
# Moments are clipped to this value to avoid fixed-point overflow. Only an extreme outlier's gradient gets near it.
LARGEST_MOMENT = 2.0**62 / WEIGHT_SCALE


@dataclass(frozen=True)
class Schedule:
    """Training hyperparameters, independent of the number of rows.

    The shards' weights and Adam's moments are averaged every ``epochs_per_average`` epochs.
    """

    epochs: int = 50
    batch_size: int = 128
    learning_rate: float = 0.001
    epochs_per_average: int = 10
    seed: int = 42


@dataclass(frozen=True)
class Network:
    """A ``width`` - ``hidden`` - ``width`` autoencoder architecture. Weights are passed in as one flat array."""

    width: int
    hidden: int = 32
    rectified_output: bool = True

    def layers(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return views of the encoder and decoder weight matrices. The last row of each is its bias."""
        encoder_size = (self.width + 1) * self.hidden
        return weights[:encoder_size].reshape(-1, self.hidden), weights[
            encoder_size:
        ].reshape(-1, self.width)

    def random_weights(self, rng: np.random.Generator) -> np.ndarray:
        """Return Glorot-uniform initial weights with zero biases."""
        limit = math.sqrt(6 / (self.width + self.hidden))
        weights = rng.uniform(
            -limit, limit, 2 * self.width * self.hidden + self.width + self.hidden
        )
        for layer in self.layers(weights):
            layer[-1] = 0
        return weights

    def inputs(self, amounts: np.ndarray, *slots: np.ndarray) -> np.ndarray:
        """Build dense feature vectors with a trailing 1 for the bias. Null and unseen labels map to the bias slot."""
        vectors = np.zeros((len(amounts), self.width + 1), amounts.dtype)
        vectors[:, 0], vectors[:, -1] = amounts, 1
        for slot in slots:
            vectors[np.arange(len(amounts)), slot] = 1
        return vectors

    def reconstruct(self, weights: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        """Run a forward pass and return the reconstruction of each input."""
        encoder, decoder = self.layers(weights)
        hidden = inputs @ encoder
        output = np.maximum(hidden, 0, out=hidden) @ decoder[:-1] + decoder[-1]
        return np.maximum(output, 0) if self.rectified_output else output

    def gradient(self, weights: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        """Compute the gradient of the mean squared error on a batch of inputs."""
        encoder, decoder = self.layers(weights)
        hidden = inputs @ encoder
        relu_mask = hidden > 0
        hidden *= relu_mask
        output = hidden @ decoder[:-1] + decoder[-1]
        output_grad = (output - inputs[:, :-1]) * (2 / output.size)
        if self.rectified_output:
            output_grad *= output > 0
        hidden_grad = np.dot(output_grad, decoder[:-1].T)
        hidden_grad *= relu_mask
        return np.concatenate(
            [
                (inputs.T @ hidden_grad).ravel(),
                (hidden.T @ output_grad).ravel(),
                output_grad.sum(axis=0),
            ]
        )

    def gradients(
        self,
        weights: np.ndarray,
        features: list[np.ndarray],
        row_order: np.ndarray,
        batch_size: int,
    ) -> Iterator[np.ndarray]:
        """Yield each batch's :meth:`gradient` in ``row_order``. ``weights`` may be updated in place between batches."""
        return (
            self.gradient(weights, inputs)
            for inputs in _iter_batches(self, features, row_order, batch_size)
        )


def shard_count(n_rows: int) -> int:
    """Return the number of shards. It depends only on the row count, so training is reproducible on any cluster."""
    target_shards = SHARD_MULTIPLE * math.ceil(
        n_rows / (SHARD_MULTIPLE * MAX_SHARD_ROWS)
    )
    return max(min(target_shards, n_rows // MIN_SHARD_ROWS), 1)


def partition_into_shards(
    df: DataFrame, key: str, feature_cols: list[Column], n_rows: int
) -> DataFrame:
    """Hash-partition rows by their unique ``key``, one partition per shard. ``feature_cols`` are the amount and slots."""
    n_shards = shard_count(n_rows)
    hashed_df = df.select(F.xxhash64(key).alias("draw"), *feature_cols)
    return hashed_df.repartitionById(
        n_shards, F.pmod("draw", F.lit(n_shards)).cast("int")
    )


def init_adam_state(weights: np.ndarray) -> np.ndarray:
    """Return the initial Adam state: the weights, and zeros for the running mean and RMS of their gradients."""
    return np.vstack([weights, np.zeros((2, len(weights)))])


def train(
    shards_df: DataFrame,
    n_rows: int,
    network: Network,
    start: np.ndarray,
    schedule: Schedule,
    *,
    every_epoch: bool
) -> np.ndarray:
    """Train on cached shards. Return the averaged weights per epoch if ``every_epoch``, else per averaging round."""
    weight_history, state = [], init_adam_state(start)
    for first_epoch in range(0, schedule.epochs, schedule.epochs_per_average):
        epochs = range(
            first_epoch, min(first_epoch + schedule.epochs_per_average, schedule.epochs)
        )
        reported_epochs = epochs if every_epoch else epochs[-1:]
        sums = (
            shards_df.mapInArrow(
                _make_shard_trainer(
                    network, schedule, state, epochs, reported_epochs, n_rows
                ),
                "place long, share long",
            )
            .groupBy("place")
            .agg(F.sum("share").alias("weight"))
            .toArrow()
            .sort_by("place")
        )
        averages = sums["weight"].to_numpy().reshape(-1, len(start)) / WEIGHT_SCALE
        weight_history.extend(averages[: len(reported_epochs)])
        state = averages[-len(state) :]
    return np.array(weight_history)


def _make_shard_trainer(
    network: Network,
    schedule: Schedule,
    start: np.ndarray,
    epochs: range,
    reported_epochs: range,
    n_rows: int,
):
    """Build a ``mapInArrow`` function that trains on one shard.

    It yields each reported epoch's weights and the final moments in fixed point, weighted by the shard's share of rows.
    """

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        _, amounts, *slots = (
            column.to_numpy()
            for column in pa.Table.from_batches(batches).sort_by("draw").columns
        )
        epoch_states = _run_adam_epochs(
            network, schedule, start, epochs, [amounts.astype(np.float32), *slots]
        )
        *earlier_states, final_state = (
            state
            for epoch, state in zip(epochs, epoch_states)
            if epoch in reported_epochs
        )
        values = np.concatenate([*(state[0] for state in earlier_states), *final_state])
        weighted_values = np.rint(
            values * (WEIGHT_SCALE * len(amounts) / n_rows)
        ).astype(np.int64)
        yield pa.record_batch(
            {"place": np.arange(len(weighted_values)), "share": weighted_values}
        )

    return train_shard


def _run_adam_epochs(
    network: Network,
    schedule: Schedule,
    start: np.ndarray,
    epochs: range,
    features: list[np.ndarray],
) -> Iterator[np.ndarray]:
    """Run Adam (Kingma and Ba, 2015) on one shard, yielding the state after each epoch; see :func:`init_adam_state`."""
    weights, mean, rms = start.astype(np.float32)
    variance = rms * rms
    n_steps = epochs.start * math.ceil(len(features[0]) / schedule.batch_size)
    for epoch in epochs:
        row_order = np.random.default_rng([schedule.seed, epoch]).permutation(
            len(features[0])
        )
        for gradient in network.gradients(
            weights, features, row_order, schedule.batch_size
        ):
            # The tiny offset keeps the moments of dead units from decaying into slow subnormal numbers.
            gradient += 1e-15
            n_steps += 1
            step_size = (
                schedule.learning_rate
                * math.sqrt(1 - 0.999**n_steps)
                / (1 - 0.9**n_steps)
            )
            _adam_step(weights, mean, variance, gradient, step_size)
        moments = np.array([mean, np.sqrt(variance)], float)
        yield np.vstack(
            [
                weights,
                moments / np.maximum(np.abs(moments).max(axis=0) / LARGEST_MOMENT, 1),
            ]
        )


def _adam_step(
    weights: np.ndarray,
    mean: np.ndarray,
    variance: np.ndarray,
    gradient: np.ndarray,
    step_size: float,
) -> None:
    """Update weights and moments in place. ``gradient`` is overwritten as a buffer to reduce CPU cache pressure."""
    delta = gradient - mean
    delta *= 0.1
    mean += delta
    gradient *= gradient
    gradient -= variance
    gradient *= 0.001
    variance += gradient
    rms = np.sqrt(variance, out=gradient)
    rms += 1e-7
    np.multiply(mean, step_size, out=delta)
    delta /= rms
    weights -= delta


def _iter_batches(
    network: Network, features: list[np.ndarray], row_order: np.ndarray, batch_size: int
) -> Iterator[np.ndarray]:
    """Yield mini-batches of input vectors in the given row order."""
    chunk_size = batch_size * max(256 // network.width, 1)
    for chunk_start in range(0, len(row_order), chunk_size):
        inputs = network.inputs(
            *(
                column[row_order[chunk_start : chunk_start + chunk_size]]
                for column in features
            )
        )
        for batch_start in range(0, len(inputs), batch_size):
            yield inputs[batch_start : batch_start + batch_size]
