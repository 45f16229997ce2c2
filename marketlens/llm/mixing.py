"""Mix sources to target weights by pivotal sampling (Deville and Tillé, 1998).

For a source sampled at 1.3 epochs, every document gets one copy, plus a second with probability 0.3.
Pairs of undecided documents randomly exchange mass (expected word count) until one of them is
decided, which preserves the source total and each inclusion probability. Sampling runs as a tree
reduction: each node passes at most one undecided document to its parent, so no task has to load
an entire source.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.dataflow.scratch import stage
from marketlens.dataflow.skew import lookup_join, with_row_index
from marketlens.functions.columns import array_literal, total, unique_column_name
from marketlens.llm.rows import join_decisions
from marketlens.llm.words import NOT_SPACE
from marketlens.sources.tables import constant_table

FAN_IN = 256
UNITS_PER_WORD = (
    1 << 20
)  # Fixed-point scale for expected word counts, so mass transfers are exact.

WeightingStrategy = Callable[
    [DataFrame], DataFrame
]  # Adds ``weight`` to (source, source_size, n_documents) rows.


def named_weights(weights: Mapping[str | None, float]) -> WeightingStrategy:
    """Return a strategy that looks up weights by source name. Unlisted sources are excluded from the mix."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weights_df = constant_table(
            sources.sparkSession, weights.items(), "name string, weight double"
        )
        joined = sources.join(
            weights_df, F.col("source").eqNullSafe(F.col("name")), "left"
        )
        return joined.drop("name").fillna({"weight": 0.0})

    return add_weights


def cyclic_weights(cycle: Sequence[float]) -> WeightingStrategy:
    """Return a strategy that assigns ``cycle`` round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        indexed = with_row_index(sources, [F.asc_nulls_last("source")], "place")
        weight = F.get(
            array_literal(cycle, "double"), (F.col("place") % len(cycle)).cast("int")
        )
        return indexed.withColumn("weight", weight).drop("place")

    return add_weights


def plan_mix(
    docs: DataFrame,
    weigh: WeightingStrategy,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each (doc_id, source, text) row to sample so word counts match source weights.

    The total target is ``budget`` times the corpus word count. Each source's target is capped at
    ``max_epochs`` times its size, and the excess is redistributed. Returns ``doc_id``, ``source``, ``size``,
    ``source_size``, ``target``, ``copies`` and ``taken``. Documents are never split, and a source deviates
    from its target by at most half of one document. The result depends on ``seed`` but not on the
    partitioning, even when there are ties.

    Null is a valid source or ID. Null and empty texts have size 0 and are never sampled. Rows with the
    same ID and source count as one document, with their sizes summed. Other columns are ignored.
    """
    n_words = F.regexp_count("text", F.lit(f"{NOT_SPACE}+"))
    sizes = stage(
        docs.groupBy("doc_id", "source").agg(total(n_words).alias("size")),
        "document-sizes",
    )
    sources = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_documents")
    )
    sources = stage(weigh(sources), "sources")
    targets = (
        _with_targets(sources, budget, max_epochs)
        .withColumn("group", F.struct("source"))
        .drop("source")
    )
    rows = lookup_join(
        sizes.withColumn("group", F.struct("source")), targets, ["group"]
    )

    epochs = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    rows = rows.select(
        *["doc_id", "source", "size", "source_size", "target"],
        F.when(F.col("size") > 0, F.floor(epochs)).otherwise(0).alias("copies"),
        F.round((epochs - F.floor(epochs)) * F.col("size") * UNITS_PER_WORD)
        .cast("long")
        .alias("mass"),
        F.pmod(
            F.xxhash64("doc_id", F.lit(seed)), F.ceil(F.col("n_documents") / FAN_IN)
        ).alias("node"),
    )
    rounded = _round_hierarchically(
        rows, sources.agg(F.max("n_documents")).first()[0] or 0, seed
    )
    # At most one document per source is still undecided at the root. Round it to the nearest whole copy.
    copies = F.col("copies") + (
        2 * F.col("mass") > F.col("size") * UNITS_PER_WORD
    ).cast("long")
    return rounded.withColumns(
        {"copies": copies, "taken": copies * F.col("size")}
    ).drop("mass", "node")


def mix_sources(
    docs: DataFrame,
    weigh: WeightingStrategy,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Replicate rows according to ``plan_mix``, adding or replacing ``epoch`` with the 1-based copy number."""
    key = F.struct("doc_id", "source")
    copies_col = unique_column_name("copies", docs)
    sampled = plan_mix(docs, weigh, budget, max_epochs, seed).filter(
        F.col("copies") > 0
    )
    rows = join_decisions(
        docs,
        key,
        sampled.select(key.alias("key"), F.col("copies").alias(copies_col)),
        "inner",
    )
    return rows.withColumn(
        "epoch", F.explode(F.sequence(F.lit(1), F.col(copies_col).cast("int")))
    ).drop(copies_col)


def pivotal_sample(
    masses: list[int], capacities: list[int], draws: list[float]
) -> list[int]:
    """Transfer mass between pairs until at most one item is fractional, preserving each item's expected mass."""
    masses, pivot = list(masses), None
    for item, draw in enumerate(draws):
        if not 0 < masses[item] < capacities[item]:
            continue
        if pivot is not None:
            gain = min(capacities[pivot] - masses[pivot], masses[item])
            loss = min(masses[pivot], capacities[item] - masses[item])
            delta = gain if draw * (gain + loss) < loss else -loss
            masses[pivot] += delta
            masses[item] -= delta
        pivot = next(
            (
                i
                for i in [pivot, item]
                if i is not None and 0 < masses[i] < capacities[i]
            ),
            None,
        )
    return masses


def _with_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target`` by water-filling until no more sources reach their cap. Each pass collects four aggregates."""
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight >= cap
        n_words, n_capped, capped_words, uncapped_weight = sources.agg(
            total("source_size"),
            F.count_if(is_capped),
            total(F.when(is_capped, cap)),
            total(F.when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, weight * words_per_weight))
        words_per_weight = (budget * n_words - capped_words) / uncapped_weight
        prev_n_capped = n_capped


def _round_hierarchically(
    rows: DataFrame, max_docs_per_source: int, seed: int
) -> DataFrame:
    is_undecided = (F.col("mass") > 0) & (
        F.col("mass") < F.col("size") * UNITS_PER_WORD
    )
    schema, decided = rows.schema.toNullable(), []
    for level in count(1):
        draw = F.pmod(
            F.xxhash64("doc_id", "source", F.lit(seed), F.lit(level)), 1 << 53
        ) / (1 << 53)
        nodes = rows.withColumn("draw", draw).groupBy("source", "node")
        rows = stage(nodes.applyInArrow(_pivotal_sample_node, schema), "mix-level")
        if FAN_IN**level >= max_docs_per_source:
            return reduce(DataFrame.union, decided, rows)
        decided.append(rows.filter(~is_undecided))
        rows = rows.filter(is_undecided).withColumn(
            "node", F.expr(f"node div {FAN_IN}")
        )


def _pivotal_sample_node(node: pa.Table) -> pa.Table:
    """Run pivotal sampling on one tree node, longest documents first.

    This order gives long documents the most transfers and tends to leave a shorter one undecided.
    """
    node = node.sort_by([("size", "descending"), ("doc_id", "ascending")])
    capacities = [size * UNITS_PER_WORD for size in node["size"].to_pylist()]
    masses = pivotal_sample(
        node["mass"].to_pylist(), capacities, node["draw"].to_pylist()
    )
    return node.set_column(
        node.column_names.index("mass"), "mass", pa.array(masses, pa.int64())
    ).drop_columns("draw")
