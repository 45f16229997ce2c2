"""Cluster near-duplicate documents with MinHash LSH, verifying candidates by exact Jaccard similarity.

Identical shingle sets are first merged into one node. Nodes that share an LSH bucket are candidates,
and the clusters are exactly those that verifying every candidate pair would produce. Buckets are
never truncated or expanded into all their pairs. Instead:

1. Each node is compared with one hub, the most central member of its buckets. This connects a cluster
   of near duplicates of any size with one comparison per member.
2. Only buckets that still span multiple components are retained. Their nodes are pruned if too few of
   their shingles occur in any other component, as with documents that only share a passage.
3. The remaining nodes are partitioned into blocks of bounded size. A pair of blocks (a tile) is compared
   only if it contains candidates, and the task emits only edges that connect two components.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.dataflow.components import connected_components
from marketlens.dataflow.scratch import stage
from marketlens.dataflow.skew import salted_join, with_group_aggregates
from marketlens.functions.arrays import to_numpy
from marketlens.functions.ragged import concat_ranges, start_offsets
from marketlens.llm.circulant_minhash import CirculantMinHash
from marketlens.llm.rows import document_key, join_decisions

MIN_PERCENT = 75
BLOCK_VALUES = 250_000  # Average number of shingles and band keys per block.


def find_near_duplicates(
    docs: DataFrame,
    min_percent: int = MIN_PERCENT,
    minhash: CirculantMinHash = CirculantMinHash(),
) -> DataFrame:
    """Cluster (doc_id, text) rows whose full shingle sets have a Jaccard similarity of at least ``min_percent`` %.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ID in the
    connected component), ``kept`` (whether ``doc_id`` equals ``component_id``) and ``key``, which
    distinguishes different texts with the same ID.

    Rows with a null ID or a null or empty text are never matched and are always kept. Duplicate rows
    get the same result. Other columns are ignored, and empty input produces empty output.
    """
    docs = docs.select("doc_id", "text")
    fingerprint = minhash.fingerprint_udf(docs.sparkSession)("text")
    columns = [
        document_key().alias("key"),
        *(fingerprint[name].alias(name) for name in ["size", "digest", "bands"]),
    ]
    fingerprints = stage(
        docs.select(*columns).withColumn("row", F.monotonically_increasing_id()),
        "fingerprints",
    )
    is_linkable = (F.col("size") > 0) & F.col("key.doc_id").isNotNull()
    rows = stage(
        with_group_aggregates(
            fingerprints.filter(is_linkable), ["digest"], node=F.min("row")
        ),
        "rows",
    )
    nodes = rows.filter(F.col("row") == F.col("node")).select(
        "node", "key", "size", "bands"
    )

    members = _bucket_members(nodes)
    sets = _build_shingle_sets(
        docs, nodes.join(members.select("node").distinct(), "node"), minhash
    )
    edges = stage(_link_to_hubs(members, sets, min_percent), "hub-links")
    linkable_members = _find_linkable_members(
        members, sets, connected_components(edges), min_percent
    )
    edges = edges.union(_links_between_blocks(linkable_members, sets, min_percent))

    clustered = salted_join(
        rows.select("key", "size", "node"),
        connected_components(edges),
        ["node"],
        "left",
    )
    clustered = stage(
        clustered.withColumn("component", F.coalesce("component", "node")), "groups"
    )
    labelled = with_group_aggregates(
        clustered, ["component"], component_id=F.min("key.doc_id")
    )
    singletons = fingerprints.filter(~is_linkable).select(
        "key", "size", F.col("key.doc_id").alias("component_id")
    )
    is_kept = F.col("key.doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    result = labelled.select(singletons.columns).union(singletons)
    return result.select(
        "key.doc_id", F.col("size").alias("n_shingles"), "component_id", is_kept, "key"
    )


def drop_near_duplicates(
    docs: DataFrame,
    min_percent: int = MIN_PERCENT,
    minhash: CirculantMinHash = CirculantMinHash(),
) -> DataFrame:
    """Deduplicate ``docs``, keeping one unchanged row with the smallest ID per ``find_near_duplicates`` cluster."""
    decisions = (
        find_near_duplicates(docs, min_percent, minhash).groupBy("key", "kept").count()
    )
    duplicates = stage(
        decisions.filter(~F.col("kept") | (F.col("count") > 1)), "duplicates"
    )
    unique_docs = join_decisions(
        docs, document_key(), duplicates.select("key"), "left_anti"
    )
    repeated_keys = duplicates.filter("kept").select("key")
    if repeated_keys.isEmpty():
        return unique_docs
    repeated_docs = join_decisions(docs, document_key(), repeated_keys, "left_semi")
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id", "text"]))


def _meets_jaccard_threshold(n_shared, size, other_size, min_percent: int):
    """Check the Jaccard threshold using integer arithmetic. Accepts Spark columns or NumPy arrays."""
    return 100 * n_shared >= min_percent * (size + other_size - n_shared)


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return (bucket, node, size, centrality) rows for buckets with at least two nodes.

    A node's centrality is the total size of those buckets it belongs to.
    """
    members = nodes.select(F.explode("bands").alias("bucket"), "node", "size")
    members = with_group_aggregates(members, ["bucket"], having=F.col("group_size") > 1)
    centrality = F.sum("group_size").over(Window.partitionBy("node"))
    return stage(
        members.select("bucket", "node", "size", centrality.alias("centrality")),
        "bucket-members",
    )


def _build_shingle_sets(
    docs: DataFrame, nodes: DataFrame, minhash: CirculantMinHash
) -> DataFrame:
    """Return (node, shingles) rows for ``nodes``.

    Shingle sets are larger than their texts, so they are recomputed for candidates rather than stored for all rows.
    """
    texts = join_decisions(docs, document_key(), nodes.select("key", "node"), "inner")
    texts = texts.select("node", "text").distinct()
    return stage(
        texts.select("node", minhash.shingles("text").alias("shingles")), "shingle-sets"
    )


def _link_to_hubs(members: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Compare each node with the most frequent hub among its buckets and return the verified edges."""
    with_hubs = with_group_aggregates(
        members, ["bucket"], hub=F.max(F.struct("centrality", "node", "size"))
    )
    size, hub_size = F.col("size"), F.col("hub.size")
    is_candidate = (F.col("node") != F.col("hub.node")) & _meets_jaccard_threshold(
        F.least(size, hub_size), size, hub_size, min_percent
    )
    hub_counts = with_hubs.filter(is_candidate).groupBy("node", "hub").count()
    pairs = stage(
        hub_counts.groupBy("node").agg(
            F.max(F.struct("count", "hub"))["hub"]["node"].alias("hub")
        ),
        "hubs",
    )

    group_sizes = pairs.groupBy("hub").agg(F.count("*").alias("group_size"))
    hub_sets = sets.toDF("hub", "hub_shingles")
    candidates = salted_join(
        pairs.join(sets, "node"), hub_sets, ["hub"], sizes=group_sizes
    )
    n_shared = F.size(F.array_intersect("shingles", "hub_shingles")).cast("long")
    verified = candidates.filter(
        _meets_jaccard_threshold(
            n_shared, F.size("shingles"), F.size("hub_shingles"), min_percent
        )
    )
    return verified.select(F.col("node").alias("left"), F.col("hub").alias("right"))


def _filter_cross_component_groups(
    rows: DataFrame, key: str, **values: Column
) -> DataFrame:
    """Return the rows whose ``key`` occurs in more than one component."""
    spans = F.min("component") != F.max("component")
    return with_group_aggregates(
        rows, [key], having=F.col("spans"), spans=spans, **values
    ).drop("spans", "group_size")


def _find_linkable_members(
    members: DataFrame, sets: DataFrame, components: DataFrame, min_percent: int
) -> DataFrame:
    """Return members that could still link to another component, with ``reach``, the largest matchable set size."""
    labelled = members.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    members = stage(
        _filter_cross_component_groups(stage(labelled, "labelled-members"), "bucket"),
        "open-members",
    )

    member_sets = members.select("node", "component").distinct().join(sets, "node")
    shingles = member_sets.select(
        "node", "component", F.explode("shingles").alias("shingle")
    )
    shared_counts = (
        _filter_cross_component_groups(shingles, "shingle")
        .groupBy("node")
        .agg(F.count("*").alias("n_shared"))
    )
    candidates = members.join(shared_counts, "node").filter(
        100 * F.col("n_shared") >= min_percent * F.col("size")
    )
    max_match_size = F.expr(
        f"n_shared * {100 + min_percent} div {min_percent}"
    ) - F.col("size")
    return stage(
        candidates.withColumn("reach", max_match_size).drop("n_shared"),
        "unsettled-members",
    )


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Add ``block`` and ``in_core``. A bucket's core is the component of its most central node.

    Nodes with the same core are co-located, so most candidate pairs fall within a block. Nodes in the
    core itself are assigned to separate blocks.
    """
    members = _filter_cross_component_groups(
        members, "bucket", core=F.max(F.struct("centrality", "component"))
    )
    members = stage(members, "cored-members")
    nodes = members.groupBy("node", "component").agg(
        F.max("core")["component"].alias("pool"),
        (F.max("size") + F.count("*")).alias("weight"),
    )
    nodes = nodes.withColumn("is_core", F.col("component") == F.col("pool"))
    nodes = with_group_aggregates(
        nodes, ["pool", "is_core"], n_blocks=F.ceil(F.sum("weight") / BLOCK_VALUES)
    )
    block = F.xxhash64("pool", "is_core", F.pmod(F.xxhash64("node"), "n_blocks"))
    assigned = members.join(nodes.select("node", block.alias("block")), "node")
    return stage(
        assigned.withColumn("in_core", F.col("component") == F.col("core.component")),
        "dealt-members",
    )


def _links_between_blocks(
    members: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Compare each node against the blocks that contain its candidates and return the verified edges.

    Members of a bucket's core are already connected, so they only probe its non-core members.
    """
    members = _assign_blocks(members)
    block_stats = members.groupBy(
        "bucket", F.col("in_core").alias("side"), F.col("block").alias("other_block")
    ).agg(
        F.when(F.min("component") == F.max("component"), F.min("component")).alias(
            "only_component"
        ),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    probes = members.withColumn(
        "side", F.explode(F.array_distinct(F.array(F.lit(False), ~F.col("in_core"))))
    )
    candidates = salted_join(probes, block_stats, ["bucket", "side"]).filter(
        ~F.col("only_component").eqNullSafe(F.col("component"))
        & (F.col("least_size") <= F.col("reach"))
        & (F.col("size") <= F.col("most_reach"))
    )
    tile = F.array_sort(F.array("block", "other_block")).alias("tile")
    tile_nodes = candidates.groupBy(tile, "block", "node", "component", "reach").agg(
        F.collect_set("bucket").alias("buckets")
    )
    n_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = (
        tile_nodes.join(sets, "node").repartition(n_partitions, "tile").groupBy("tile")
    )
    return tiles.applyInArrow(
        lambda nodes: _link_tile(nodes, min_percent), "left long, right long"
    )


class _ShingleSets:
    """A dictionary-encoded column of sets for computing one-to-many intersection sizes."""

    def __init__(self, column: pa.ChunkedArray):
        encoded = pc.dictionary_encode(pc.list_flatten(column).combine_chunks())
        self.ids = to_numpy(encoded.indices)
        self.marks = np.zeros(len(encoded.dictionary), bool)
        self.sizes = to_numpy(pc.list_value_length(column)).astype(np.int64)
        self.starts = start_offsets(self.sizes)

    def overlaps(self, index: int, other_indices: np.ndarray) -> np.ndarray:
        query_ids = self.ids[
            self.starts[index] : self.starts[index] + self.sizes[index]
        ]
        self.marks[query_ids] = True
        is_shared = self.marks[
            self.ids[
                concat_ranges(self.starts[other_indices], self.sizes[other_indices])
            ]
        ]
        self.marks[query_ids] = False
        return np.add.reduceat(
            is_shared, start_offsets(self.sizes[other_indices]), dtype=np.int64
        )


def _link_tile(tile: pa.Table, min_percent: int) -> pa.Table:
    """Return a spanning forest of the verified candidate pairs between two blocks, or within one block."""
    nodes, blocks, max_match_sizes = (
        to_numpy(tile[name]) for name in ["node", "block", "reach"]
    )
    buckets = _ShingleSets(tile["buckets"])
    shingles = _ShingleSets(tile["shingles"])
    components = to_numpy(tile["component"]).copy()
    sizes = shingles.sizes
    first_block, second_block = tile["tile"][0].as_py()
    is_unvisited, edges = blocks == second_block, []
    for i in np.flatnonzero(blocks == first_block):
        is_unvisited[i] = False
        is_size_compatible = (sizes <= max_match_sizes[i]) & (
            sizes[i] <= max_match_sizes
        )
        candidates = np.flatnonzero(
            is_unvisited & is_size_compatible & (components != components[i])
        )
        candidates = candidates[buckets.overlaps(i, candidates) > 0]
        candidates = candidates[
            _meets_jaccard_threshold(
                shingles.overlaps(i, candidates),
                sizes[i],
                sizes[candidates],
                min_percent,
            )
        ]
        matched_components, first_indices = np.unique(
            components[candidates], return_index=True
        )
        edges += [(nodes[i], other) for other in nodes[candidates[first_indices]]]
        components[np.isin(components, matched_components)] = components[i]
    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"left": left, "right": right})
