"""Fixed-size aggregations over vector columns, so that model fitting collects only bounded results."""

from collections.abc import Callable, Iterator
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.arrays import to_numpy


def sum_over_batches(
    df: DataFrame, aggregate_batch: Callable[..., np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Sum ``aggregate_batch(*columns)``, an array of the given ``shape``, over all batches of ``df``.

    Each task emits one partial sum. These are combined in a shuffle, so the driver collects only the total.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(
            (aggregate_batch(*map(to_numpy, batch.columns)) for batch in batches),
            np.zeros(shape),
        )
        indices = np.flatnonzero(partial_sum)
        yield pa.record_batch({"slot": indices, "value": partial_sum.ravel()[indices]})

    partial_sums = df.mapInArrow(sum_partition, "slot bigint, value double")
    indices, values = map(
        to_numpy, partial_sums.groupBy("slot").sum("value").toArrow().columns
    )
    return np.bincount(indices, values, prod(shape)).astype(float).reshape(shape)


def vector_sum(name: str) -> Column:
    """Sum a column of equal-length arrays element-wise, with partial aggregation before the shuffle."""
    return vector_to_array(Summarizer.sum(array_to_vector(F.col(name))))
