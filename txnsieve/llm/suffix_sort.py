"""Blockwise suffix sorting with a difference cover (Kärkkäinen 2007).

For any two positions, some shift below ``COVER_PERIOD`` moves both into the difference-cover sample. Once the sampled
suffixes are ranked, two suffixes that share their first ``COVER_PERIOD`` bytes can be ordered by comparing two ranks,
regardless of the length of their common prefix. Each bucket can therefore be sorted independently, without holding the
full suffix array in memory.
"""

from collections.abc import Iterator

import numpy as np

from txnsieve.llm.arrays import is_run_start

# Every residue modulo COVER_PERIOD is the difference of two members of DIFFERENCE_COVER.
COVER_PERIOD = 16
DIFFERENCE_COVER = (0, 1, 2, 5, 8)
KEY_BYTES = 8
BUCKET_SUFFIXES = 2**15
SAMPLES_PER_BUCKET = 32


def sliding_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view of ``data`` with one ``dtype`` value starting at every byte offset."""
    return np.ndarray(
        max(len(data) - np.dtype(dtype).itemsize + 1, 0), dtype, data, strides=1
    )


def iter_sorted_buckets(
    data: np.ndarray, starts: np.ndarray, depth: int | None = None
) -> Iterator[np.ndarray]:
    """Yield the suffix array for the suffixes of ``data`` at ``starts``, one bucket at a time.

    Suffixes that share their first ``KEY_BYTES`` bytes are in the same bucket. If ``depth`` is set, suffixes that share
    their first ``depth`` bytes are adjacent, in unspecified order.
    """
    if not len(starts):
        return
    keys = sliding_view(
        np.concatenate([data, np.zeros(3 * COVER_PERIOD, np.uint8)]), ">u8"
    )
    sample = _CoverSample(keys, len(data), depth)
    prefix_keys = keys[starts].astype(np.uint64)
    candidates = np.sort(prefix_keys[:: max(BUCKET_SUFFIXES // SAMPLES_PER_BUCKET, 1)])
    splitters = np.unique(candidates[SAMPLES_PER_BUCKET::SAMPLES_PER_BUCKET])
    bucket_ids = np.searchsorted(splitters, prefix_keys).astype(
        np.min_scalar_type(len(splitters))
    )
    del prefix_keys
    for bucket_id in np.flatnonzero(np.bincount(bucket_ids)).tolist():
        bucket = starts[bucket_ids == bucket_id]
        prefixes = _prefix_codes(keys, bucket)
        order = np.argsort(prefixes)
        yield _resolve_ties(bucket[order], prefixes[order], sample)


class _CoverSample:
    """Ranks of the suffixes in the difference-cover sample, computed by prefix doubling."""

    def __init__(self, keys: np.ndarray, n_bytes: int, depth: int | None):
        positions = np.add.outer(
            np.arange(0, n_bytes + COVER_PERIOD, COVER_PERIOD), DIFFERENCE_COVER
        ).ravel()
        # The remaining length distinguishes zero padding at the end of the data from actual zero bytes.
        n_remaining = np.minimum(n_bytes - positions, COVER_PERIOD) + 2 * COVER_PERIOD
        ranks = _dense_ranks(_encode_pairs(_prefix_codes(keys, positions), n_remaining))
        n_periods = 1
        while ranks.max() + 1 < len(ranks) and (
            depth is None or n_periods * COVER_PERIOD < depth
        ):
            # Suffixes that end within the step sort first, from shortest to longest.
            step = min(n_periods * len(DIFFERENCE_COVER), len(ranks))
            next_ranks = np.concatenate(
                [ranks[step:] + step, np.arange(step, dtype=np.int32)[::-1]]
            )
            ranks = _dense_ranks(_encode_pairs(ranks, next_ranks))
            n_periods = 2 * n_periods
        self._ranks = ranks

        # Lookup table keyed by the residues of two positions: the sample index that the first position shifts to,
        # relative to the first sample in its period.
        is_sampled = np.isin(
            np.arange(2 * COVER_PERIOD) % COVER_PERIOD, DIFFERENCE_COVER
        )
        valid_shifts = np.lib.stride_tricks.sliding_window_view(
            is_sampled, COVER_PERIOD
        )[:COVER_PERIOD]
        shifts = np.argmax(valid_shifts[:, None] & valid_shifts[None, :], axis=2)
        self._places = (np.cumsum(is_sampled) - 1)[
            np.arange(COVER_PERIOD)[:, None] + shifts
        ].ravel()

    def compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare pairs of suffixes that share their first ``COVER_PERIOD`` bytes, returning -1, 0 or 1 for each."""
        left_period = left // COVER_PERIOD
        right_period = right // COVER_PERIOD
        left_residue = left - left_period * COVER_PERIOD
        right_residue = right - right_period * COVER_PERIOD
        left_sample = (
            left_period * len(DIFFERENCE_COVER)
            + self._places[left_residue * COVER_PERIOD + right_residue]
        )
        right_sample = (
            right_period * len(DIFFERENCE_COVER)
            + self._places[right_residue * COVER_PERIOD + left_residue]
        )
        return np.sign(self._ranks[left_sample] - self._ranks[right_sample])


def _resolve_ties(
    suffixes: np.ndarray, prefixes: np.ndarray, sample: _CoverSample
) -> np.ndarray:
    """Break ties among prefix-sorted suffixes with a quicksort vectorised over all tied runs."""
    indices = np.arange(len(suffixes))
    run_ids = prefixes
    while True:
        is_first = is_run_start(run_ids)
        is_tied = ~(is_first & np.roll(is_first, -1))
        indices = indices[is_tied]
        run_starts = np.flatnonzero(is_first[is_tied])
        if not len(indices):
            return suffixes
        tied = suffixes[indices]
        run_lengths = np.diff(run_starts, append=len(indices))
        comparisons = sample.compare(
            tied, np.repeat(tied[run_starts + run_lengths // 2], run_lengths)
        )
        run_ids = np.repeat(3 * run_starts, run_lengths) + comparisons
        order = np.argsort(run_ids, kind="stable")
        suffixes[indices] = tied[order]
        is_unresolved = comparisons[order] != 0
        indices = indices[is_unresolved]
        run_ids = run_ids[order[is_unresolved]]


def _prefix_codes(keys: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Encode the ``COVER_PERIOD`` bytes at each position as an order-preserving integer."""
    half_ranks = (
        _dense_ranks(keys[positions + shift].astype(np.uint64))
        for shift in (0, KEY_BYTES)
    )
    return _encode_pairs(*half_ranks)


def _encode_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return first * np.int64(second.max() + 1) + second


def _dense_ranks(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    ranks = np.empty(len(values), np.int32)
    ranks[order] = np.cumsum(is_run_start(values[order]), dtype=np.int32) - 1
    return ranks
