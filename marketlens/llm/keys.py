"""Hash, group and look up 64-bit keys within a task."""

from collections.abc import Iterator

import numpy as np

from marketlens.functions.ragged import is_run_start, start_offsets

# Constants of the SplitMix64 generator.
GOLDEN, FIRST_MIX, SECOND_MIX = map(
    np.uint64, [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)


def distinct(values: np.ndarray) -> np.ndarray:
    """Deduplicate by sorting, which for integers is several times faster than the hash-based ``np.unique``."""
    values = np.sort(values)
    return values[is_run_start(values)]


def sum_by_key(keys: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    """Return the sorted distinct keys and the per-key sum of each integer column."""
    order = np.argsort(keys)
    keys = keys[order]
    run_starts = np.flatnonzero(is_run_start(keys))
    return [
        keys[run_starts],
        *(
            np.add.reduceat(column[order], run_starts, dtype=np.int64)
            for column in columns
        ),
    ]


def sort_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort by key, then by value. Both must be non-negative.

    If each pair fits in one int64, the packed pairs are sorted directly, several times faster than ``np.argsort``.
    """
    value_bits = int(values.max(initial=0)).bit_length()
    if int(keys.max(initial=0)).bit_length() + value_bits > 63:
        order = np.lexsort([values, keys])
        return keys[order], values[order]
    packed = keys << value_bits | values
    packed.sort()
    return packed >> value_bits, packed & (1 << value_bits) - 1


def sum_by_sorted_key(keys: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    """Return the key of each run of equal keys and the per-run sum of each integer column."""
    run_starts = np.flatnonzero(is_run_start(keys))
    return [
        keys[run_starts],
        *(np.add.reduceat(column, run_starts, dtype=np.int64) for column in columns),
    ]


def find_in_sorted(sorted_values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query's first occurrence in ``sorted_values``, or -1 if it is missing."""
    if not len(sorted_values):
        return np.full(len(queries), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, queries), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == queries, indices, -1)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixer. Every output bit depends on every input bit."""
    values = values.astype(np.uint64) + GOLDEN
    values = (values ^ (values >> 30)) * FIRST_MIX
    values = (values ^ (values >> 27)) * SECOND_MIX
    return values ^ (values >> 31)


def ngram_hashes(
    hashes: np.ndarray, sizes: np.ndarray, max_order: int
) -> Iterator[np.ndarray]:
    """For n from 1 to ``max_order``, yield the hash of the n-gram ending at each element.

    N-grams are truncated at the start of each sequence.
    """
    starts = start_offsets(sizes)[sizes > 0]
    current = hashes
    yield current
    for _ in range(1, max_order):
        prefix_hashes = np.roll(current, 1)
        prefix_hashes[starts] = 0
        current = (prefix_hashes ^ (prefix_hashes >> 29)) * GOLDEN + hashes
        yield current
