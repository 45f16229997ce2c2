"""Gibbs sampling of Chinese restaurant process seating arrangements, vectorized across dishes.

A resampled customer joins a table serving its dish with probability proportional to the table's size minus
the discount, or opens a new table in proportion to a weight determined by the restaurant and its parent.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from marketlens.functions.ragged import segment_ids, concat_ranges, start_offsets

STEPS_PER_SWEEP = 8
MAX_MOVED = (
    1 << 16
)  # Customers moved per dish per step. Bounds a step's memory regardless of dish frequency.
WEIGHT_UNIT = (
    1 << 12
)  # Fixed-point scale. Integer weights keep a draw from rounding into the next dish's range.

NewTableWeights = Callable[
    [np.ndarray], np.ndarray
]  # Maps per-dish table counts to per-dish new-table weights.


class Seating(NamedTuple):
    """A seating arrangement with at least one table per dish. ``sizes`` holds the table sizes, ordered by dish."""

    n_tables: np.ndarray
    sizes: np.ndarray

    @classmethod
    def one_table_each(cls, customer_counts: np.ndarray) -> "Seating":
        return cls(np.ones(len(customer_counts), np.int64), customer_counts)

    def customers(self) -> np.ndarray:
        return np.diff(_prefix_sums(self.sizes)[_prefix_sums(self.n_tables)])


class SeatingSampler(NamedTuple):
    discount: float
    opening_weights: NewTableWeights
    random: np.random.Generator

    def sweep(self, seating: Seating) -> Seating:
        """Run a Gibbs sweep of eight steps, each resampling an eighth of every dish's customers (at least one).

        If that exceeds ``MAX_MOVED`` customers, extra steps are run until every dish has resampled its
        full share. Dishes with a single customer are skipped, as they have only one possible seating.
        """
        customer_counts = seating.customers()
        remaining = np.maximum(customer_counts // STEPS_PER_SWEEP, customer_counts > 1)
        while (move_counts := np.minimum(remaining, MAX_MOVED)).any():
            movers = _Movers(customer_counts, move_counts)
            remaining = remaining - move_counts
            for _ in range(STEPS_PER_SWEEP):
                seating = self._seat(self._lift(seating, movers), movers.dishes)
        return seating

    def resize(self, seating: Seating, target_counts: np.ndarray) -> Seating:
        """Remove random customers or add new ones until every dish reaches its target count."""
        counts = seating.customers()
        while (delta := np.clip(target_counts - counts, -MAX_MOVED, MAX_MOVED)).any():
            seating = self._lift(seating, _Movers(counts, np.maximum(-delta, 0)))
            seating = self._seat(seating, segment_ids(np.maximum(delta, 0)))
            counts = counts + delta
        return seating

    def _lift(self, seating: Seating, movers: "_Movers") -> Seating:
        """Remove the sampled customers from their tables. Empty tables are kept until ``_seat`` drops them."""
        sizes = seating.sizes.copy()
        first_tables = _prefix_sums(seating.n_tables)[movers.dishes]
        np.subtract.at(
            sizes,
            _find_tables(movers.seats(self.random), np.cumsum(sizes), first_tables),
            1,
        )
        return seating._replace(sizes=sizes)

    def _seat(self, seating: Seating, dishes: np.ndarray) -> Seating:
        """Seat one customer for each entry of ``dishes`` and drop empty tables."""
        sizes = seating.sizes.copy()
        offsets = _prefix_sums(seating.n_tables)
        n_occupied = _prefix_sums(seating.sizes > 0)
        cum_weights = _prefix_sums(sizes) * WEIGHT_UNIT - n_occupied * int(
            self.discount * WEIGHT_UNIT
        )
        n_tables = np.diff(n_occupied[offsets])
        weight_bounds = cum_weights[offsets]
        existing_weights = np.diff(weight_bounds)
        draws = (
            self.random.random(len(dishes))
            * (existing_weights + self.opening_weights(n_tables) * WEIGHT_UNIT)[dishes]
        )
        positions = weight_bounds[dishes] + draws.astype(np.int64)
        joins_existing = positions < weight_bounds[1:][dishes]

        join_indices = np.flatnonzero(joins_existing)
        np.add.at(
            sizes,
            _find_tables(
                positions[join_indices], cum_weights[1:], offsets[dishes[join_indices]]
            ),
            1,
        )
        new_table_dishes = np.compress(~joins_existing, dishes)
        sizes = np.insert(
            np.compress(sizes > 0, sizes), n_occupied[offsets[1:][new_table_dishes]], 1
        )
        return Seating(
            n_tables + np.bincount(new_table_dishes, minlength=len(n_tables)), sizes
        )


class _Movers:
    """Systematic sampler that selects evenly spaced customers of each dish, starting at a random offset."""

    def __init__(self, customer_counts: np.ndarray, sample_sizes: np.ndarray):
        self.dishes = segment_ids(sample_sizes)
        self._groups = segment_ids(sample_sizes[sample_sizes > 0])
        self._firsts, self._customers = (
            start_offsets(customer_counts)[self.dishes],
            customer_counts[self.dishes],
        )
        self._offsets = concat_ranges(0, sample_sizes) * (
            self._customers // sample_sizes[self.dishes]
        )

    def seats(self, rng: np.random.Generator) -> np.ndarray:
        """Draw a sample and return its global customer indices, with customers numbered in table order."""
        draws = rng.random(self._groups.max(initial=0) + 1)[self._groups]
        positions = (draws * self._customers).astype(np.int64) + self._offsets
        return (
            self._firsts + positions - self._customers * (positions >= self._customers)
        )


def _find_tables(
    positions: np.ndarray, table_ends: np.ndarray, first_tables: np.ndarray
) -> np.ndarray:
    """Find the first table ending after each position. The common case, a dish's first two, skips binary search."""
    tables = first_tables + (positions >= table_ends[first_tables])
    unresolved = np.flatnonzero(positions >= table_ends[tables])
    tables[unresolved] = np.searchsorted(table_ends, positions[unresolved], "right")
    return tables


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums, followed by the total."""
    return np.cumulative_sum(values, dtype=np.int64, include_initial=True)
