"""Utilities for hashing and for variable-length runs (ragged arrays) in flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.typing import DTypeLike

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit ``values``."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Combine each hash with a non-negative integer to produce a new hash."""
    return mix64(hashes + np.atleast_1d(values).astype(np.uint64) * GOLDEN_GAMMA)


def gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values`` at flat ``indices``, which must be in bounds; validation is skipped for speed."""
    return values.take(indices, mode="clip")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each run."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: DTypeLike = np.int64
) -> np.ndarray:
    """Sum each run of ``values``, returning zero for empty runs."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    is_nonempty = offsets[1:] > offsets[:-1]
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask flagging the first element and each one that differs from its predecessor."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def run_totals(
    is_start: np.ndarray, counts: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and total of each run in a :func:`run_starts` mask.

    The total is the run's sum of ``counts``, or its length if ``counts`` is ``None``.
    """
    boundaries = np.flatnonzero(np.append(is_start, True))
    prefix_sums = (
        boundaries if counts is None else gather(lengths_to_offsets(counts), boundaries)
    )
    return boundaries[:-1], prefix_sums[1:] - prefix_sums[:-1]


def sort_and_flag_duplicates(
    hashes: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sort indices that group each run's equal hashes, and a duplicate mask in that order."""
    keys = combine_hashes(hashes, lengths_to_run_ids(lengths))
    order = np.argsort(keys)
    return order, ~run_starts(keys[order])


def distance_since_flag(flags: np.ndarray) -> np.ndarray:
    """Return each position's distance from the most recent true flag; zero where the flag is set."""
    positions = np.arange(len(flags))
    return positions - np.maximum.accumulate(positions * flags)


def run_lengths(flags: np.ndarray, max_length: int) -> np.ndarray:
    """Count consecutive true flags ending at each position, capped at a small ``max_length``."""
    lengths, all_true = flags.astype(np.uint8), flags
    for lag in range(1, max_length):
        all_true = all_true[1:] & flags[:-lag]
        lengths[lag:] += all_true.view(np.uint8)
    return lengths


def iter_chunk_ranges(
    offsets: np.ndarray, chunk_size: int
) -> Iterator[tuple[int, int]]:
    """Yield ranges of whole runs with at most ``chunk_size`` elements, or a single longer run."""
    start = 0
    while start < len(offsets) - 1:
        candidate_end = (
            int(np.searchsorted(offsets, offsets[start] + chunk_size, "right")) - 1
        )
        end = max(candidate_end, start + 1)
        yield start, end
        start = end


def log_sum_exp(scores: np.ndarray, axis: int) -> np.ndarray:
    """Compute ``log(sum(exp(scores)))`` along ``axis`` without overflow. Scores must be finite."""
    max_scores = scores.max(axis, keepdims=True)
    return np.log(np.exp(scores - max_scores).sum(axis)) + max_scores.squeeze(axis)
