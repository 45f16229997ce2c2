"""Gradient-boosted trees for binary classification, trained and scored using only DataFrame functions.

Features are small integer bin indices. One aggregation per tree level sums the gradients by node, feature
and bin, and only that histogram is collected (Chen and Guestrin, 2016).
"""

from collections import defaultdict
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from marketlens.dataflow.scratch import stage

N_BINS = 64
CELLS_PER_TASK = 200_000
FIXED_POINT_SCALE = (
    1 << 20
)  # Gradients are summed as integers, so the model does not depend on the partitioning.


def binned(value: Column) -> Column:
    """Convert ``value`` to a bin index by flooring and clamping it to [0, ``N_BINS`` - 1]. Null becomes 0."""
    return F.least(F.greatest(F.floor(value), F.lit(0)), F.lit(N_BINS - 1)).cast("int")


@dataclass
class Tree:
    """A full binary tree rooted at node 1. Node n routes to 2n + 1 if its feature exceeds its threshold, else to 2n."""

    features: list[int]
    thresholds: list[int]
    values: list[float]

    @classmethod
    def unsplit(cls, depth: int) -> "Tree":
        return cls([0] * (1 << depth), [N_BINS] * (1 << depth), [0.0] * (2 << depth))

    def sql(self) -> str:
        fields = {
            "features": self.features,
            "thresholds": self.thresholds,
            "values": [f"{v!r}D" for v in self.values],
        }
        arrays = [
            f"array({', '.join(map(str, values))}) AS `{name}`"
            for name, values in fields.items()
        ]
        return f"struct({', '.join(arrays)})"


@dataclass(frozen=True)
class BoostedTrees:
    trees: list[Tree]
    depth: int

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        n_trees: int = 12,
        depth: int = 3,
        learning_rate: float = 0.5,
        l2_reg: float = 1.0,
    ) -> "BoostedTrees":
        """Fit the model by minimizing logistic loss on ``features`` (an array of bins) and ``label`` (a boolean).

        Ties between splits are broken by lowest feature index, then lowest threshold. A model trained on
        empty input always predicts 0.5.
        """
        count_aggs = [F.count("*").alias("n_rows"), F.count_if("label").alias("n_true")]
        counts_df = stage(train_df.groupBy("features").agg(*count_aggs), "tree-cells")
        n_cores = counts_df.sparkSession.sparkContext.defaultParallelism
        counts_df = counts_df.coalesce(
            max(n_cores, ceil(counts_df.count() / CELLS_PER_TASK))
        )

        model = cls([], depth)
        for _ in range(n_trees):
            model.trees.append(tree := Tree.unsplit(depth))
            for level in range(depth):
                for node, histograms in model._histograms(counts_df, level).items():
                    tree.features[node], tree.thresholds[node], *child_stats = (
                        _find_best_split(histograms, l2_reg * FIXED_POINT_SCALE)
                    )
                    for child, (gradient, hessian) in enumerate(child_stats, 2 * node):
                        tree.values[child] = (
                            -learning_rate
                            * gradient
                            / (hessian + l2_reg * FIXED_POINT_SCALE)
                        )
        return model

    def probability(self, features: Column) -> Column:
        """Predict the positive-class probability.

        The trees are passed as one array literal, so the generated code is the same for every model.
        """
        trees = F.expr(f"array({', '.join(tree.sql() for tree in self.trees)})")

        def compute_margin(bins: Column) -> Column:
            return F.aggregate(
                trees,
                F.lit(0.0),
                lambda acc, tree: acc
                + tree["values"][_traverse_tree(tree, bins, self.depth)],
            )

        # Wrap the features in a one-element array so they are evaluated once, not at every node.
        return 1 / (1 + F.exp(-F.transform(F.array(features), compute_margin)[0]))

    def _histograms(
        self, counts_df: DataFrame, level: int
    ) -> dict[int, dict[int, list[Row]]]:
        """Sum gradients and Hessians by node, feature and bin at ``level`` of the last tree (its leaves are still 0)."""
        features, p = F.col("features"), F.col("p")
        scored_df = counts_df.withColumns(
            {
                "p": self.probability(features),
                "node": _traverse_tree(F.expr(self.trees[-1].sql()), features, level),
            }
        )
        derivatives = {
            "gradient": p * F.col("n_rows") - F.col("n_true"),
            "curvature": p * (1 - p) * F.col("n_rows"),
        }
        scored_df = scored_df.withColumns(
            {
                name: F.rint(expr * FIXED_POINT_SCALE).cast("long")
                for name, expr in derivatives.items()
            }
        )
        exploded_df = scored_df.select(
            "node", *derivatives, F.posexplode(features).alias("feature", "bin")
        )
        sums_df = exploded_df.groupBy("node", "feature", "bin").agg(
            *(F.sum(name).alias(name) for name in derivatives)
        )
        histograms = defaultdict(lambda: defaultdict(list))
        for row in sorted(sums_df.coalesce(1).collect()):
            histograms[row.node][row.feature].append(row)
        return histograms


def _traverse_tree(tree: Column, features: Column, depth: int) -> Column:
    def descend(node: Column, _: Column) -> Column:
        return 2 * node + (
            features[tree["features"][node]] > tree["thresholds"][node]
        ).cast("int")

    return F.aggregate(F.array_repeat(F.lit(0), depth), F.lit(1), descend)


def _find_best_split(
    histograms: dict[int, list[Row]], l2_reg: float
) -> tuple[int, int, tuple[int, int], tuple[int, int]]:
    """Return the best split's feature, threshold and (gradient, Hessian) sums for each child.

    If no split has positive gain, all rows go to the left child.
    """
    first_histogram = next(iter(histograms.values()))
    gradient = sum(row.gradient for row in first_histogram)
    hessian = sum(row.curvature for row in first_histogram)
    splits = [(0, N_BINS, (gradient, hessian), (0, 0))]
    for feature, rows in histograms.items():
        left = (0, 0)
        for row, next_row in zip(rows, rows[1:]):
            left = (left[0] + row.gradient, left[1] + row.curvature)
            splits.append(
                (
                    feature,
                    (row.bin + next_row.bin) // 2,
                    left,
                    (gradient - left[0], hessian - left[1]),
                )
            )
    return max(
        splits, key=lambda split: sum(g * g / (h + l2_reg) for g, h in split[2:])
    )
