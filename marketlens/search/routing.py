"""Select the cells that each query visits. A cell is pruned if its distance lower bound exceeds the search radius."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketlens.functions.arrays import (
    group_blocks,
    to_list_array,
    to_numpy,
    nonzero_indices,
)
from marketlens.functions.ragged import is_run_start
from marketlens.search.directory import Directory

VISITS_TYPE = "array<struct<shelf int, cells array<int>>>"
BOUND_TOLERANCE = 1e-6
HOME_CANDIDATE_FACTOR = 3  # Home cells hold this multiple of top_n targets, so the first pass gives a tight radius.


@dataclass(frozen=True)
class QueryBlock:
    """A batch of queries with the same number of vectors each. ``points`` holds those vectors."""

    directory: Directory
    queries: pa.RecordBatch
    points: np.ndarray

    def column(self, name: str) -> np.ndarray:
        return to_numpy(self.queries[name])

    def least(
        self, distance_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Apply a directory method to every vector and return the minimum per query and centroid."""
        group_size = len(self.points) // len(self.queries)
        distances = distance_fn(
            self.points, np.repeat(self.column("scope"), group_size)
        )
        return distances.reshape(len(self.queries), group_size, -1).min(axis=1)


CellSelector = Callable[
    [QueryBlock], np.ndarray
]  # Returns a (query, centroid) mask of the cells to visit.


def choose_home(block: QueryBlock) -> np.ndarray:
    """Select the nearest cells that together hold a small multiple of ``top_n`` targets, plus one per exclusion."""
    order = block.least(block.directory.centre_distances).argsort(kind="stable")
    sizes = np.take_along_axis(
        block.directory.sizes[block.column("scope")], order, axis=1
    )
    n_excluded = to_numpy(pc.list_value_length(block.queries["excluded"]))
    n_required = (
        HOME_CANDIDATE_FACTOR * block.column("top_n").astype(float) + n_excluded
    )
    selected = np.zeros(order.shape, bool)
    np.put_along_axis(
        selected,
        order,
        (sizes > 0) & (sizes.cumsum(axis=1) - sizes < n_required[:, None]),
        axis=1,
    )
    return selected


def choose_within_reach(depth: float | None, block: QueryBlock) -> np.ndarray:
    """Select the cells that may hold a target within ``reach`` of any vector, skipping those already in ``visits``."""
    bounds = block.least(partial(block.directory.lower_bounds, depth=depth))
    selected = bounds < block.column("reach")[:, None] + BOUND_TOLERANCE
    if "visits" in block.queries.schema.names:
        visits = block.queries["visits"]
        cells = pc.list_flatten(visits).field("cells")
        query_idx = pc.list_parent_indices(visits).take(pc.list_parent_indices(cells))
        selected[
            to_numpy(query_idx),
            to_numpy(pc.list_flatten(cells)) % len(block.directory.centres),
        ] = False
    return selected


def route_batches(
    directory: Directory, choose: CellSelector, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Set each query's ``visits`` column to its selected cells, grouped by shelf."""
    n_centroids = len(directory.centres)
    cells_per_shelf = directory.cells_per_shelf
    for batch in batches:
        passthrough_columns = [name for name in batch.schema.names if name != "visits"]
        for rows, vectors in group_blocks(batch["vectors"], n_centroids):
            block = QueryBlock(
                directory, batch.take(rows), directory.metric.points(vectors)
            )
            query_idx, centroid_idx = nonzero_indices(choose(block))
            cells = (
                block.column("scope")[query_idx] * n_centroids + centroid_idx
            ).astype(np.int32)
            starts = np.flatnonzero(
                is_run_start(query_idx) | is_run_start(cells // cells_per_shelf)
            )
            fields = [
                cells[starts] // cells_per_shelf,
                to_list_array(np.diff(starts, append=len(cells)), cells),
            ]
            visits = pa.StructArray.from_arrays(fields, ["shelf", "cells"])
            n_visits = np.bincount(query_idx[starts], minlength=len(rows))
            yield block.queries.select(passthrough_columns).append_column(
                "visits", to_list_array(n_visits, visits)
            )
