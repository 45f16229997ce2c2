"""Convert batches of vectors between Arrow columns and NumPy matrices on executors."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_ELEMENTS = 1 << 17  # Intermediate matrices of this size fit in the CPU cache.


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column to NumPy. Equal-length lists become matrix rows; numeric nulls become NaN."""
    if pa.types.is_list(column.type):
        return to_numpy(pc.list_flatten(column)).reshape(
            len(column), -1 if len(column) else 0
        )
    return column.to_numpy(zero_copy_only=False)


def to_arrow(values: np.ndarray) -> pa.Array:
    """Convert a NumPy array to Arrow; the inverse of ``to_numpy``."""
    flat = pa.array(values.ravel(), from_pandas=True)
    return (
        flat
        if values.ndim == 1
        else to_list_array(np.full(len(values), values.shape[1]), flat)
    )


def to_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def numpy_udf(
    func: Callable[..., np.ndarray], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that passes each batch to ``func`` as NumPy arrays."""

    def process_batch(*columns: pa.Array) -> pa.Array:
        return to_arrow(func(*map(to_numpy, columns)))

    return F.arrow_udf(process_batch, return_type)


def nonzero_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``np.nonzero`` for a matrix using ``np.flatnonzero``, which is many times faster."""
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def row_blocks(n_rows: int, row_width: int) -> Iterator[slice]:
    """Split ``n_rows`` rows into slices of about ``BLOCK_ELEMENTS`` elements each."""
    step = max(1, BLOCK_ELEMENTS // max(1, row_width))
    return (slice(start, min(start + step, n_rows)) for start in range(0, n_rows, step))


def group_blocks(
    groups: pa.Array | pa.ChunkedArray, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Iterate over a column of vector lists in blocks of equal-sized groups.

    Yields each block's row indices and its vectors, ordered by group. A result with ``width``
    columns per vector can then be reshaped and reduced per group.
    """
    sizes = to_numpy(pc.list_value_length(groups))
    offsets = np.cumsum(sizes) - sizes
    vectors = to_numpy(pc.list_flatten(groups))
    for size in np.unique(sizes[sizes > 0]):
        same_size_indices = np.flatnonzero(sizes == size)
        for block in row_blocks(len(same_size_indices), int(size) * width):
            row_indices = same_size_indices[block]
            yield row_indices, vectors[
                (offsets[row_indices, None] + np.arange(size)).ravel()
            ]
