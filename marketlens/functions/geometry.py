"""Vectorized Euclidean operations on a batch of points, one per matrix row."""

import numpy as np

from marketlens.functions.arrays import row_blocks, nonzero_indices

TIE_TOLERANCE = 1e-10  # Absorbs floating-point error in squared distances caused by summation order.


def squared_norms(points: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", points, points)


def unit_vectors(points: np.ndarray) -> np.ndarray:
    """L2-normalize each point, leaving zero vectors unchanged."""
    norms = np.sqrt(squared_norms(points))
    return points / np.where(norms > 0, norms, 1.0)[:, None]


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances with one matrix product.

    Nearly equal points lose precision to cancellation, so those pairs are recomputed directly.
    """
    sq_norm_sums = squared_norms(left)[:, None] + squared_norms(right)
    sq_distances = sq_norm_sums - 2 * (left @ right.T)
    rows, columns = nonzero_indices(sq_distances < 1e-6 * sq_norm_sums)
    sq_distances[rows, columns] = squared_norms(left[rows] - right[columns])
    return sq_distances


def argmin_with_tolerance(sq_distances: np.ndarray) -> np.ndarray:
    """Return the first column index in each row that is within ``TIE_TOLERANCE`` of the row's minimum."""
    return (
        (sq_distances <= sq_distances.min(axis=1, keepdims=True) + TIE_TOLERANCE)
        .argmax(axis=1)
        .astype(np.int32)
    )


def nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    labels = np.empty(len(points), np.int32)
    for block in row_blocks(len(points), len(centroids)):
        labels[block] = argmin_with_tolerance(
            squared_distances(points[block], centroids)
        )
    return labels


def sum_by_group(
    values: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    """Sum the rows of ``values`` by group ID."""
    width = values.shape[1]
    flat_indices = group_ids[:, None] * width + np.arange(width)
    return np.bincount(flat_indices.ravel(), values.ravel(), n_groups * width).reshape(
        n_groups, width
    )
