"""Top-N target search for groups of vectors. Nearest-neighbour search is the case of one vector per group.

A member *matches* a target whose distance is strictly below the group's threshold, and a target's score
aggregates the distances of its matching members. Such a score is never below the minimum distance.
So once a group has N results from its home cells, the Nth score becomes its search radius (``reach``),
and any cell that is further than that from all members can be pruned.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import inf
from typing import Literal

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.dataflow.scratch import materialize
from marketlens.dataflow.skew import (
    sort_into_chunks,
    salted_join,
    split_skewed_groups,
    top_n_by_limit_column,
)
from marketlens.functions.arrays import numpy_udf, to_numpy, nonzero_indices
from marketlens.functions.ragged import concat_ranges
from marketlens.search.cells import CellIndex, with_defaults
from marketlens.search.metrics import MAX_DISTANCE, Metric
from marketlens.search.tiles import Tile, join_tiles, query_field

MAX_PACKED_MEMBERS = 1024
PENDING_CANDIDATES = (
    1 << 16
)  # A tile prunes to the top N per query after buffering this many new candidates.
HALF_TOLERANCE = 1e-8  # In units of the last decimal place: exact halves round up despite floating-point error.

GROUP_COLUMNS = ["query", "top_n", "threshold", "scope"]
CANDIDATE_FIELDS = "top_n int, name string, tag string, score double, n_matched bigint"


@dataclass(frozen=True)
class Scoring:
    """How match distances are aggregated into a score. Lower is better; ties are broken by name in code point order.

    With ``most_matches_first``, each match subtracts 1 from the score. Distances of at most 1 then only
    break ties between targets with the same match count.
    """

    statistic: Literal["mean", "min", "max"] = "mean"
    places: int | None = None
    most_matches_first: bool = False

    def summarise(
        self, pair_ids: np.ndarray, distances: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Aggregate distances by (group, target) pair id. Return the distinct ids, their scores and match counts."""
        counts = np.bincount(pair_ids)
        matched_ids = np.flatnonzero(counts)
        if self.statistic == "mean":
            statistics = (
                np.bincount(pair_ids, distances)[matched_ids] / counts[matched_ids]
            )
        else:
            extremes = np.full(len(counts), inf if self.statistic == "min" else -inf)
            (np.minimum if self.statistic == "min" else np.maximum).at(
                extremes, pair_ids, distances
            )
            statistics = extremes[matched_ids]
        return (
            matched_ids,
            self.finish(statistics, counts[matched_ids]),
            counts[matched_ids],
        )

    def finish(self, statistic: np.ndarray, n_matched: np.ndarray) -> np.ndarray:
        if self.places is not None:
            statistic = (
                np.floor(statistic * 10**self.places + (0.5 + HALF_TOLERANCE))
                / 10**self.places
            )
        return statistic - n_matched if self.most_matches_first else statistic

    @property
    def last_place(self) -> float:
        return 0.0 if self.places is None else 10.0**-self.places


def top_targets(members: DataFrame, index: CellIndex, scoring: Scoring) -> DataFrame:
    """Return the ``top_n`` matching targets of each group, as (query, name, tag, rank, score, n_matched).

    ``members`` is read more than once. Each row has the group's id in ``query``, the group's
    ``top_n`` and a ``vector``. Optional columns are the group's ``threshold`` and ``scope``, and
    ``excluded``, a tag to filter out of the group's results. A row with a null vector only adds an exclusion.
    """
    members = with_defaults(
        members,
        threshold=F.lit(inf),
        scope=F.lit(0),
        excluded=F.lit(None).cast("string"),
    )
    small, large = split_skewed_groups(members, ["query"], MAX_PACKED_MEMBERS)
    ranked = _search_distinct_groups(
        _pack_members(small, GROUP_COLUMNS), index, scoring
    )
    if large is not None:
        chunks = _pack_members(
            sort_into_chunks(large, ["query"], MAX_PACKED_MEMBERS),
            [*GROUP_COLUMNS, "piece"],
        )
        ranked = ranked.unionByName(_search_split_groups(chunks, index, scoring))
    return ranked.select("query", "name", "tag", "rank", "score", "n_matched")


def nearest_targets(
    queries: DataFrame, index: CellIndex, k: int, places: int | None = None
) -> DataFrame:
    """Like ``top_targets``, but with one (query, vector, excluded) row per query and no threshold."""
    groups = with_defaults(queries, scope=F.lit(0)).select(
        "query",
        "scope",
        F.array("vector").alias("vectors"),
        F.array("excluded").alias("excluded"),
        F.lit(k).alias("top_n"),
        F.lit(inf).alias("threshold"),
        F.lit(inf).alias("reach"),
    )
    return _search_whole_groups(groups, index, Scoring("min", places)).select(
        "query", "name", "rank", "score"
    )


def _pack_members(members: DataFrame, keys: list[str]) -> DataFrame:
    """Collect each group into one row. Group sizes must already be bounded; sorting makes equal groups equal rows."""
    aggregations = {
        "vectors": F.collect_list("vector"),
        "excluded": F.collect_set("excluded"),
    }
    groups = members.groupBy(*keys).agg(
        *(F.sort_array(values).alias(name) for name, values in aggregations.items())
    )
    return groups.withColumn("reach", F.col("threshold"))


def _search_distinct_groups(
    groups: DataFrame, index: CellIndex, scoring: Scoring
) -> DataFrame:
    """Deduplicate groups by content hash, search each once, and join the results back to the original query ids."""
    digest = F.unhex(F.sha2(F.to_json(F.struct(*groups.drop("query").columns)), 256))
    groups = materialize(groups.withColumns({"asker": F.col("query"), "query": digest}))
    ranked = _search_whole_groups(groups.drop("asker").distinct(), index, scoring)
    joined = salted_join(groups.select("asker", "query"), ranked, ["query"])
    return joined.drop("query").withColumnRenamed("asker", "query")


def _search_whole_groups(
    groups: DataFrame, index: CellIndex, scoring: Scoring
) -> DataFrame:
    if scoring.most_matches_first:
        return _keep_top_n(
            _score_tiles(index.route_within_reach(groups), index, scoring), index
        )

    home_routed = index.route_home(groups)
    home_results = materialize(
        _keep_top_n(_score_tiles(home_routed, index, scoring), index)
    )
    cutoff_scores = home_results.filter(F.col("rank") == F.col("top_n")).select(
        "query", "score"
    )
    radius = F.least("threshold", F.col("score") + scoring.last_place)
    bounded_groups = (
        home_routed.join(cutoff_scores, "query", "left")
        .withColumn("reach", radius)
        .drop("score")
    )
    extra_candidates = _score_tiles(
        index.route_within_reach(bounded_groups), index, scoring
    )
    return _keep_top_n(home_results.drop("rank").unionByName(extra_candidates), index)


def _search_split_groups(
    chunks: DataFrame, index: CellIndex, scoring: Scoring
) -> DataFrame:
    """Score all matches per chunk and merge the partial scores, since no single chunk can determine the top N."""
    routed = index.route_within_reach(chunks)
    partial_scores = _score_tiles(
        routed, index, Scoring(scoring.statistic), keep_all=True
    )

    merge_exprs = {
        "mean": F.sum(F.col("score") * F.col("n_matched")) / F.sum("n_matched"),
        "min": F.min("score"),
        "max": F.max("score"),
    }
    exclusions = chunks.select("query", F.explode("excluded").alias("tag"))
    candidates = (
        partial_scores.groupBy("query", "top_n", "name", "tag")
        .agg(
            merge_exprs[scoring.statistic].alias("score"),
            F.sum("n_matched").alias("n_matched"),
        )
        .join(exclusions, ["query", "tag"], "left_anti")
        .withColumn("score", numpy_udf(scoring.finish, "double")("score", "n_matched"))
    )
    return _keep_top_n(candidates, index)


def _keep_top_n(candidates: DataFrame, index: CellIndex) -> DataFrame:
    return top_n_by_limit_column(
        candidates, ["query"], ["score", "name"], "top_n", index.n_targets
    )


def _score_tiles(
    routed: DataFrame, index: CellIndex, scoring: Scoring, keep_all: bool = False
) -> DataFrame:
    compare = partial(_top_n_in_tile, index.metric, scoring, keep_all)
    return join_tiles(
        routed, index.targets, compare, f"{query_field(routed)}, {CANDIDATE_FIELDS}"
    )


def _top_n_in_tile(
    metric: Metric, scoring: Scoring, keep_all: bool, tile: Tile
) -> Iterator[dict]:
    thresholds, radii, top_ns = (
        to_numpy(tile.queries[name]) for name in ["threshold", "reach", "top_n"]
    )
    thresholds = np.minimum(thresholds, MAX_DISTANCE)
    exclusions = _Exclusions(tile)
    buffer = _TopNBuffer(
        np.full(len(top_ns), len(tile.targets)) if keep_all else top_ns,
        radii + scoring.last_place,
    )
    for block in tile.blocks(metric):
        member_idx, target_idx = nonzero_indices(
            block.distances < thresholds[block.rows[block.owners], None]
        )
        pair_ids = block.owners[member_idx] * len(block.columns) + target_idx
        pair_ids, scores, n_matched = scoring.summarise(
            pair_ids, block.distances[member_idx, target_idx]
        )
        query_idx, target_idx = np.divmod(pair_ids, len(block.columns))
        rows, columns = block.rows[query_idx], block.columns[target_idx]
        within_radius = np.flatnonzero(scores <= buffer.reaches[rows])
        eligible = within_radius[
            ~exclusions.of(rows[within_radius], columns[within_radius])
        ]
        buffer.add(*(values[eligible] for values in [rows, columns, scores, n_matched]))
    rows, columns, scores, n_matched = buffer.best()
    yield {
        **{name: tile.queries[name].take(rows) for name in ["query", "top_n"]},
        **{name: tile.targets[name].take(columns) for name in ["name", "tag"]},
        "score": scores,
        "n_matched": n_matched,
    }


class _Exclusions:
    """Lookup of the (query, target) pairs in a tile that are excluded by tag."""

    def __init__(self, tile: Tile):
        excluded = tile.queries["excluded"]
        tags = pc.unique(tile.targets["tag"])
        self._target_tags = to_numpy(pc.index_in(tile.targets["tag"], tags))
        self._n_tags = len(tags) + 1
        excluded_tags = pc.index_in(pc.list_flatten(excluded), tags).fill_null(
            len(tags)
        )
        pairs = to_numpy(pc.list_parent_indices(excluded)) * self._n_tags + to_numpy(
            excluded_tags
        )
        self._pairs = np.append(
            np.sort(pairs), len(excluded) * self._n_tags
        )  # Sentinel above every lookup key.

    def of(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        lookup_keys = rows * self._n_tags + self._target_tags[columns]
        return self._pairs[np.searchsorted(self._pairs, lookup_keys)] == lookup_keys


class _TopNBuffer:
    """Buffer of the top N (row, column, score, n_matched) entries per query row. Ties go to the lower column index."""

    def __init__(self, limits: np.ndarray, radii: np.ndarray):
        self.lengths, self.reaches = limits, radii
        self._entries = [[np.empty(0, dtype) for dtype in [int, int, float, int]]]
        self._n_pending = 0

    def add(self, *entries: np.ndarray) -> None:
        self._entries.append(entries)
        self._n_pending += len(entries[0])
        if self._n_pending > max(PENDING_CANDIDATES, len(self._entries[0][0])):
            self._entries, self._n_pending = [self.best()], 0

    def best(self) -> list[np.ndarray]:
        """Return the top N entries per query. Also shrinks the radius of each query with N entries to its Nth score."""
        rows, columns, scores, _ = entries = [
            np.concatenate(parts) for parts in zip(*self._entries)
        ]
        order = np.lexsort((columns, scores, rows))
        remaining = self.lengths[rows[order]] - concat_ranges(0, np.bincount(rows))
        self.reaches[rows[order[remaining == 1]]] = scores[order[remaining == 1]]
        return [values[order[remaining > 0]] for values in entries]
