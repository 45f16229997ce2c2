"""Alternating least squares for implicit feedback (Hu, Koren and Volinsky, 2008).

MLlib's ALS gathers all of an item's users in one task. This implementation does so only for non-skewed
users and items: factors are much smaller than normal equations, so the factors are shuffled and the
equations stay local to the task. For skewed keys, each task computes partial sums of the equations,
which are then combined in a shuffle. Even an item held by a third of all users is therefore solved
once, exactly, and at the same cost as any other.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.dataflow import skew
from marketlens.dataflow.reductions import sum_over_batches, vector_sum
from marketlens.dataflow.scratch import materialize
from marketlens.functions.arrays import numpy_udf, to_arrow, to_numpy
from marketlens.functions.geometry import sum_by_group


@dataclass(frozen=True)
class ImplicitFactorisation:
    """Implicit-feedback ALS estimator.

    Each interaction has weight 1 + ``confidence`` * count. The L2 penalty ``ridge`` is scaled by each
    user's or item's number of interactions.
    """

    rank: int
    confidence: float
    ridge: float
    n_sweeps: int
    seed: int

    def fit(
        self, interactions: DataFrame, user_col: str, item_col: str
    ) -> tuple[DataFrame, DataFrame]:
        """Fit on materialized (``user_col``, ``item_col``, count) rows.

        Returns the user factors and the item factors, each with a ``vector`` column.
        """
        initial_factors = [
            F.xxhash64(item_col, F.lit(self.seed), F.lit(dim)) / 2.0**63
            for dim in range(self.rank)
        ]
        item_factors = materialize(
            interactions.select(item_col)
            .distinct()
            .withColumn("vector", F.array(*initial_factors))
        )
        by_user, by_item = (
            skew.split_skewed_groups_with_counts(
                interactions, [key], skew.HEAVY_GROUP_ROWS
            )
            for key in [user_col, item_col]
        )
        user_factors = self._solve(by_user, user_col, item_factors, item_col)
        for _ in range(self.n_sweeps):
            item_factors = self._solve(by_item, item_col, user_factors, user_col)
            user_factors = self._solve(by_user, user_col, item_factors, item_col)
        return user_factors, item_factors

    def _solve(
        self,
        interactions: skew.SkewSplit,
        id_col: str,
        fixed_factors: DataFrame,
        join_key: str,
    ) -> DataFrame:
        rank = self.rank
        gram = sum_over_batches(
            fixed_factors.select("vector"),
            lambda factors: factors.T @ factors,
            (rank, rank),
        )

        def solve_normal_equations(sums: np.ndarray) -> np.ndarray:
            n_rows, rhs, outer_products = np.split(sums, [1, 1 + rank], axis=1)
            lhs = (
                gram
                + outer_products.reshape(-1, rank, rank)
                + self.ridge * n_rows[:, :, None] * np.eye(rank)
            )
            return np.linalg.solve(lhs, rhs[:, :, None])[:, :, 0]

        def join_factors(df: DataFrame) -> DataFrame:
            return skew.lookup_join(df, fixed_factors, [join_key]).select(
                id_col, "vector", "count"
            )

        non_skewed_df = join_factors(interactions.light)
        schema = non_skewed_df.drop("count").schema
        sorted_df = skew.repartition_by_keys(
            non_skewed_df, [id_col], interactions.n_light
        ).sortWithinPartitions(id_col)
        updated_factors = sorted_df.mapInArrow(
            partial(self._solve_runs, solve_normal_equations), schema
        )
        if interactions.heavy is not None:
            sums = (
                join_factors(interactions.heavy)
                .mapInArrow(self._partial_sums, schema)
                .groupBy(id_col)
            )
            sums = sums.agg(vector_sum("vector").alias("vector"))
            updated_factors = updated_factors.unionByName(
                sums.withColumn(
                    "vector",
                    numpy_udf(solve_normal_equations, "array<double>")("vector"),
                )
            )
        return materialize(updated_factors)

    def _solve_runs(
        self,
        solve: Callable[[np.ndarray], np.ndarray],
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Solve for each id's factors, given batches sorted by id.

        The last id in a batch may continue in the next one, so its partial sums are carried over.
        """
        carryover = []
        for batch in self._partial_sums(batches):
            combined = pa.Table.from_batches([*carryover, batch])
            ids, sums = _sum_by_id(
                combined[0].combine_chunks(), to_numpy(combined["vector"])
            )
            carryover = [
                pa.record_batch([ids[-1:], to_arrow(sums[-1:])], batch.column_names)
            ]
            yield pa.record_batch(
                [ids[:-1], to_arrow(solve(sums[:-1]))], batch.column_names
            )
        for last in carryover:
            yield pa.record_batch(
                [last[0], to_arrow(solve(to_numpy(last["vector"])))], last.column_names
            )

    def _partial_sums(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            factors = to_numpy(batch["vector"])
            scaled_counts = self.confidence * to_numpy(batch["count"])[:, None]
            outer_products = np.einsum(
                "ij,ik->ijk", scaled_counts * factors, factors
            ).reshape(len(batch), -1)
            ids, sums = _sum_by_id(
                batch[0],
                np.column_stack(
                    [np.ones(len(batch)), (1 + scaled_counts) * factors, outer_products]
                ),
            )
            yield pa.record_batch([ids, to_arrow(sums)], batch.column_names[:2])


def _sum_by_id(ids: pa.Array, values: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct ids in order of first appearance and the sum of ``values`` for each id."""
    encoded = pc.dictionary_encode(ids)
    return encoded.dictionary, sum_by_group(
        values, to_numpy(encoded.indices), len(encoded.dictionary)
    )
