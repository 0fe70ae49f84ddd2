"""Vectorised NumPy helpers for hashing and segmenting long sequences."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

# The first 64 fractional bits of the golden ratio. The multiplier must be odd to have an inverse modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values, spreading input differences across all bits."""
    mixed = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(HASH_BASE)
    return mixed ^ (mixed >> np.uint64(29))


class SpanHasher:
    """Polynomial rolling hash over spans of a sequence. Equal spans have equal hashes, even across sequences."""

    def __init__(self, values: np.ndarray) -> None:
        powers, self._inverse_powers = _compute_base_powers(
            1 << len(values).bit_length()
        )
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[: len(values)], out=self._sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each ``values[start:end]``."""
        return mix_hashes(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )

    def windows(self, window_size: int) -> np.ndarray:
        """Return the hash of each sliding window of ``window_size`` values."""
        window_sums = self._sums[window_size:] - self._sums[:-window_size]
        return mix_hashes(window_sums * self._inverse_powers[: len(window_sums)])


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


@lru_cache(maxsize=8)
def _compute_base_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    return (
        np.full(count, HASH_BASE, np.uint64).cumprod(),
        np.full(count, pow(HASH_BASE, -1, 2**64), np.uint64).cumprod(),
    )
