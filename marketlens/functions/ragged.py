"""Helpers for ragged arrays, stored as concatenated segments whose lengths are given by ``sizes``."""

import numpy as np


def start_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ranges of length ``sizes[i]`` from ``starts[i]``. A start of 0 gives indices within each segment."""
    return np.repeat(starts - start_offsets(sizes), sizes) + np.arange(sizes.sum())


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask
