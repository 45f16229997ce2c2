"""Connected components of a graph of any size and diameter."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.dataflow.scratch import materialize
from marketlens.dataflow.skew import lookup_join
from marketlens.functions.arrays import to_numpy

MAX_TASK_EDGES = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one (node, component) row per node of a (left, right) edge list.

    Each component is labelled with the id of an arbitrary member.

    Each iteration contracts every node into its minimum neighbour under a new pseudo-random ordering.
    This removes a constant fraction of the nodes, even on a path graph (Bögeholz, Brand and Todor,
    "In-database connected component analysis"). Once at most ``MAX_TASK_EDGES`` edges remain, the
    graph is solved in a single task.
    """
    edges = materialize(edges)
    contractions = []
    for seed in count():
        if edges.count() <= MAX_TASK_EDGES:
            break
        contractions.append(materialize(_find_min_neighbours(edges, seed)))
        contracted = _relabel(
            _relabel(edges, "left", contractions[-1]), "right", contractions[-1]
        )
        endpoints = [
            F.least("left", "right").alias("left"),
            F.greatest("left", "right").alias("right"),
        ]
        edges = materialize(
            contracted.filter(F.col("left") != F.col("right"))
            .select(*endpoints)
            .distinct()
        )

    id_type = edges.schema["left"].dataType.simpleString()
    components = edges.coalesce(1).mapInArrow(
        _solve, f"node {id_type}, component {id_type}"
    )
    for contraction in reversed(contractions):
        components = _relabel(contraction, "component", materialize(components))
    return components.select("node", "component")


def merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Run vectorised union-find over the (left, right) edges. ``roots`` maps each node index to its root."""
    while True:
        roots_differ = roots[left] != roots[right]
        if not roots_differ.any():
            return roots
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    min_endpoint = F.least(
        *[
            F.struct(F.xxhash64(side, F.lit(seed)), F.col(side).alias("end"))
            for side in ["left", "right"]
        ]
    )
    endpoints = edges.select(
        F.explode(F.array("left", "right")).alias("node"),
        min_endpoint.alias("lower_end"),
    )
    return endpoints.groupBy("node").agg(F.min("lower_end")["end"].alias("component"))


def _relabel(rows: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    labels = components.select(
        F.col("node").alias(node_col), F.col("component").alias("label")
    )
    return (
        lookup_join(rows, labels, [node_col], "left")
        .withColumn(node_col, F.coalesce("label", node_col))
        .drop("label")
    )


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if not batches:
        return
    endpoints = pa.chunked_array(
        [batch[side] for side in ["left", "right"] for batch in batches]
    )
    nodes = pc.unique(endpoints)
    left, right = np.split(to_numpy(pc.index_in(endpoints, nodes)), 2)
    roots = merge_components(np.arange(len(nodes)), left, right)
    yield pa.record_batch({"node": nodes, "component": nodes.take(roots)})
