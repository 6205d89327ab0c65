"""A network over full feature vectors, trained without materialising dense inputs.

Inputs are sparse (an amount and a few one-hot entries), so the encoder looks up weights and accumulates gradients by
slot. Terms are summed in the same order as :meth:`Network.gradient`, since training amplifies rounding differences.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from txnsieve.models.network import Network
from txnsieve.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Batches are prepared in chunks of about this many slots plus rows, so each chunk fits in the CPU cache.
CHUNK_SIZE = 16_384


class _Batch(NamedTuple):
    """A sparse mini-batch for one training step.

    ``values`` has a row of amounts, then a row of ones per category and for the bias. For each value, ``slots`` holds
    its encoder row and ``places`` its index in the flattened feature vectors (past the end if it has none).
    The encoder gradient uses ``n_sums`` weighted sums over samples: for the amount, the bias and each slot shared by
    multiple samples. ``members`` holds each value's index in the flattened weights of those sums, after a padding row.
    ``sources`` maps each slot to the 1-based index of its sum, the negative index of its only sample, or 0 if unused.
    """

    values: np.ndarray
    slots: np.ndarray
    places: np.ndarray
    members: np.ndarray
    sources: np.ndarray
    n_sums: int


@dataclass(frozen=True)
class WideNetwork(Network):
    """A network with a linear output, whose inputs are an amount and one slot per category."""

    rectified_output: bool = field(default=False, init=False)

    def gradients(
        self,
        weights: np.ndarray,
        features: list[np.ndarray],
        order: np.ndarray,
        batch_size: int,
    ) -> Iterator[np.ndarray]:
        """Yield gradients like :meth:`Network.gradients`, but reuse a buffer, so each overwrites the previous one."""
        batches_per_chunk = max(CHUNK_SIZE // (self.width + batch_size), 1)
        for row_indices in filter(
            len, np.split(order, [len(order) - len(order) % batch_size])
        ):
            batches = row_indices.reshape(-1, min(batch_size, len(row_indices)))
            # Random access thrashes the CPU cache, so gather the rows for all batches at once.
            columns = [column.take(batches) for column in features]
            gradient_fn = _make_gradient_function(
                self, weights, batches.shape[1], len(features) + 1
            )
            for start in range(0, len(batches), batches_per_chunk):
                chunk = (
                    column[start : start + batches_per_chunk] for column in columns
                )
                yield from map(gradient_fn, _prepare_batches(self.width, *chunk))


def _prepare_batches(
    width: int, amounts: np.ndarray, *slot_columns: np.ndarray
) -> Iterator[_Batch]:
    """Build one batch per row of the feature arrays. A slot equal to ``width`` marks a missing label."""
    n_batches, n_rows = amounts.shape
    batch_idx = np.arange(n_batches)[:, None, None]
    row_idx = np.arange(n_rows)
    values = np.ones((n_batches, len(slot_columns) + 2, n_rows), amounts.dtype)
    slots = np.empty(values.shape, np.intp)
    values[:, 0], slots[:, 0], slots[:, -1] = amounts, 0, width
    for feature_idx, column in enumerate(slot_columns, start=1):
        slots[:, feature_idx] = column + (column == width)

    flat_slots = batch_idx * (width + 2) + slots
    is_summed = (
        np.bincount(flat_slots.ravel(), minlength=n_batches * (width + 2)).reshape(
            n_batches, -1
        )
        > 1
    )
    is_summed[:, 0], is_summed[:, width], is_summed[:, -1] = True, True, False
    sources = is_summed.cumsum(axis=1) * is_summed
    sum_idx = sources.take(flat_slots)
    sources.ravel()[flat_slots] = np.where(sum_idx, sum_idx, row_idx - n_rows)
    flat_idx = np.where(slots < width, row_idx * width + slots, n_rows * width)
    return map(
        _Batch,
        values,
        slots,
        flat_idx,
        sum_idx * n_rows + row_idx,
        sources[:, :-1],
        sources[:, width].tolist(),
    )


def _make_gradient_function(
    network: Network, weights: np.ndarray, n_rows: int, n_values: int
) -> Callable[[_Batch], np.ndarray]:
    """Build a :meth:`Network.gradient` equivalent for fixed-size batches, reusing buffers to fit in the CPU cache."""
    encoder, decoder = network.layers(weights)
    gradient = np.empty_like(weights)
    encoder_gradient, decoder_gradient = network.layers(gradient)
    max_sum_rows = min(len(encoder), n_values * n_rows) + 1
    source_gradients = np.zeros((max_sum_rows + n_rows, network.hidden), weights.dtype)
    pre_activations = hidden_error = source_gradients[-n_rows:]
    hidden = np.ones((n_rows, len(decoder)), weights.dtype)
    is_active = np.empty_like(pre_activations)

    # The encoder terms, output error and sum weights are used sequentially, so they share one buffer.
    n_terms = (n_values - 1) * n_rows
    shapes = (
        (len(encoder) + 1 + n_terms, network.hidden),
        (n_rows, network.width),
        (max_sum_rows, n_rows),
    )
    buffer = np.zeros(max(rows * cols for rows, cols in shapes) + 1, weights.dtype)
    lookup, error, sum_weights = (
        buffer[: rows * cols].reshape(rows, cols) for rows, cols in shapes
    )
    slot_weights = lookup[:-n_terms]
    terms = lookup[-n_terms:].reshape(-1, *pre_activations.shape)
    zero, scale = (np.array(value, weights.dtype) for value in (0, 2 / error.size))

    def compute_gradient(batch: _Batch) -> np.ndarray:
        slot_weights[:-1], slot_weights[-1] = encoder, zero
        np.dot(batch.values[0, :, None], encoder[:1], out=pre_activations)
        for term in slot_weights.take(batch.slots[1:], axis=0, out=terms, mode="wrap"):
            np.add(pre_activations, term, out=pre_activations)
        is_active[:] = pre_activations > zero
        hidden[:, :-1] = np.multiply(pre_activations, is_active, out=pre_activations)

        np.matmul(hidden, decoder, out=error)
        buffer[batch.places] -= batch.values
        np.multiply(error, scale, out=error)
        np.matmul(error, decoder[:-1].T, out=hidden_error)
        np.multiply(hidden_error, is_active, out=hidden_error)
        np.matmul(hidden.T, error, out=decoder_gradient)

        sum_rows = slice(1, batch.n_sums + 1)
        sum_weights[sum_rows] = zero
        buffer[batch.members] = batch.values
        np.matmul(sum_weights[sum_rows], hidden_error, out=source_gradients[sum_rows])
        source_gradients.take(batch.sources, axis=0, out=encoder_gradient, mode="wrap")
        return gradient

    return compute_gradient
