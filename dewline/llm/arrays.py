"""Helpers for ragged arrays, stored as one flat NumPy array plus the segment lengths in ``counts``."""

from itertools import pairwise

import numpy as np


def start_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment."""
    return np.cumsum(counts) - counts


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + counts[i])``."""
    return np.repeat(starts - start_offsets(counts), counts) + np.arange(counts.sum())


def segment_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the sum of each segment. Empty segments sum to zero."""
    nonempty_sums = np.add.reduceat(values, start_offsets(counts)[counts > 0])
    sums = np.zeros(len(counts), nonempty_sums.dtype)
    sums[counts > 0] = nonempty_sums
    return sums


def cut(weights: np.ndarray, limit: int) -> list[slice]:
    """Split ``weights`` into contiguous slices, each summing to less than ``limit`` excluding its last element."""
    boundaries = np.flatnonzero(
        np.diff(start_offsets(weights) // limit, prepend=-1)
    ).tolist()
    return [slice(start, stop) for start, stop in pairwise([*boundaries, len(weights)])]
