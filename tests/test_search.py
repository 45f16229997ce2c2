"""Tests for similarity search over 5,000 ETFs: results, comparison counts, and index persistence."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark import Accumulator
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.dataflow import skew
from marketlens.dataflow.scratch import get_scratch_folder
from marketlens.operators import neighbours
from marketlens.operators.holdings import portfolio_holdings
from marketlens.operators.minhash import HASH_TABLES
from marketlens.operators.neighbours import find_holding_neighbours
from marketlens.operators.recommend import recommend
from marketlens.operators.similarity import APPROXIMATE_DEPTH, Search, SimilarityIndex
from marketlens.plans.saved_models import load_index, save_index
from marketlens.queries.inputs import build_similarity_index, build_universe
from marketlens.search import directory
from marketlens.search.cells import build_index
from marketlens.search.metrics import Jaccard, MinHashJaccard
from marketlens.search.pairs import single_vector_queries
from marketlens.search.tiles import join_tiles
from marketlens.sources.tables import constant_table, read_table
from tests.support import assert_matches_sql, assert_same_rows, rows_of, get_query_sql

N_STOCKS, N_ETFS = 200, 5000
N_PAIRS = N_STOCKS * N_ETFS


@pytest.fixture(scope="module")
def bits():
    rng = np.random.default_rng(2)
    cluster_centers = rng.random((60, 108)) < 0.4
    return cluster_centers[rng.integers(60, size=N_STOCKS + N_ETFS)] ^ (
        rng.random((N_STOCKS + N_ETFS, 108)) < 0.08
    )


@pytest.fixture(scope="module")
def distances(bits):
    stocks, etfs = bits[:N_STOCKS], bits[N_STOCKS:]
    intersection = stocks.astype(float) @ etfs.T
    union = stocks.sum(axis=1)[:, None] + etfs.sum(axis=1) - intersection
    return (union - intersection) / union


@pytest.fixture(scope="module")
def index(spark, bits):
    keys = [(f"S{n}", "STOCK") for n in range(N_STOCKS)] + [
        (f"{n:04d}", "ETF") for n in range(N_ETFS)
    ]
    rows = [
        (*key, "".join(map(str, flags.astype(int)))) for key, flags in zip(keys, bits)
    ]
    return SimilarityIndex.build(
        constant_table(spark, rows, "ticker string, source string, bit_string string")
    )


def make_counting_metric(spark) -> tuple[Jaccard, Accumulator]:
    n_compared = spark.sparkContext.accumulator(0)

    class CountingJaccard(Jaccard):
        def distances(self, left, right):
            n_compared.add(len(left) * len(right))
            return super().distances(left, right)

    return CountingJaccard(), n_compared


def run_counted_search(
    spark, index: SimilarityIndex, search_fn, depth: float | None = None
) -> tuple[list[tuple], int]:
    """Return the rows from ``search_fn(index)`` and the number of distances computed."""
    metric, n_compared = make_counting_metric(spark)
    etfs = replace(
        index.etfs, directory=replace(index.etfs.directory, metric=metric), depth=depth
    )
    return rows_of(search_fn(replace(index, etfs=etfs))), n_compared.value


def make_stock_pair_holdings(spark, n_copies: int = 1):
    rows = [
        (copy * N_STOCKS + n // 2, f"S{n}")
        for copy in range(n_copies)
        for n in range(N_STOCKS)
    ]
    return constant_table(spark, rows, schemas.HOLDINGS_SCHEMA)


def test_exact_recommendations_prune_candidates_and_deduplicate_portfolios(
    spark, index, distances
):
    def run_recommendations(n_copies: int):
        holdings = portfolio_holdings(
            make_stock_pair_holdings(spark, n_copies), index.instruments
        )
        return run_counted_search(
            spark, index, lambda counting_index: recommend(holdings, counting_index)
        )

    expected = []
    for portfolio_id, dists in enumerate(distances.reshape(-1, 2, N_ETFS)):
        n_matched = (dists < 0.6).sum(axis=0)
        scores = (
            np.floor(
                (dists * (dists < 0.6)).sum(axis=0) / np.maximum(n_matched, 1) * 1e4
                + 0.5
                + 1e-8
            )
            / 1e4
        )
        top_etfs = sorted((scores[etf], etf) for etf in np.flatnonzero(n_matched))[:10]
        for rank, (score, etf) in enumerate(top_etfs, 1):
            expected.append(
                (portfolio_id, f"{etf:04d}", rank, float(score), int(n_matched[etf]))
            )

    (baseline_rows, n_compared), (duplicated_rows, n_compared_with_duplicates) = (
        run_recommendations(1),
        run_recommendations(20),
    )
    assert_same_rows(baseline_rows, expected)
    assert_same_rows(
        [(portfolio_id % N_STOCKS, *rest) for portfolio_id, *rest in duplicated_rows],
        20 * expected,
    )
    assert n_compared_with_duplicates == n_compared < 0.25 * N_PAIRS


def test_distributed_ranking_of_all_etfs_matches_single_window(
    spark, index, monkeypatch
):
    holdings = portfolio_holdings(make_stock_pair_holdings(spark), index.instruments)
    top_n = F.when(F.col("portfolio_id") == 7, 10**9).otherwise(3)
    single_window_rows = rows_of(recommend(holdings, index, top_n, threshold=2.0))
    monkeypatch.setattr(skew, "HEAVY_GROUP_ROWS", 200)
    assert len(single_window_rows) == N_ETFS + 3 * (N_STOCKS // 2 - 1)
    assert_same_rows(
        recommend(holdings, index, top_n, threshold=2.0), single_window_rows
    )


@pytest.mark.parametrize(
    ("threshold", "depth", "recall"), [(0.25, None, 1), (0.6, APPROXIMATE_DEPTH, 0.98)]
)
def test_threshold_joins_prune_candidates(
    spark, index, distances, threshold, depth, recall
):
    holdings = make_stock_pair_holdings(spark)
    rows, n_compared = run_counted_search(
        spark,
        index,
        lambda counting_index: find_holding_neighbours(
            holdings, counting_index, threshold
        ),
        depth,
    )
    assert all(
        distances[int(stock[1:]), int(etf)] == distance < threshold
        for stock, _, etf, *_, distance in rows
    )
    assert len(set(rows)) == len(rows) >= recall * (distances < threshold).sum() > 0
    assert n_compared < 0.35 * N_PAIRS


def test_neighbour_pairs_are_emitted_incrementally(spark, index):
    class MemoryCheckingJaccard(Jaccard):
        at_first = None

        def distances(self, left, right):
            self.at_first = self.at_first or pa.total_allocated_bytes()
            assert (
                pa.total_allocated_bytes() - self.at_first < 4 << 20
            ), "The pairs pile up in the task."
            return super().distances(left, right)

    etfs = replace(
        index.etfs,
        directory=replace(index.etfs.directory, metric=MemoryCheckingJaccard()),
    )
    assert (
        find_holding_neighbours(
            make_stock_pair_holdings(spark), replace(index, etfs=etfs), 2.0
        ).count()
        == N_PAIRS
    )


def test_many_index_shards_bound_query_replication_and_preserve_results(
    spark, index, monkeypatch
):
    holdings = make_stock_pair_holdings(spark)
    holdings = holdings.union(
        holdings.selectExpr("portfolio_id", "lpad(portfolio_id, 4, '0')")
    )
    resolved_holdings = portfolio_holdings(holdings, index.instruments)
    expected_recommendations = rows_of(recommend(resolved_holdings, index))
    expected_pairs = rows_of(find_holding_neighbours(holdings, index, 0.3))

    class SmallShardDirectory(directory.Directory):
        cells_per_shelf = 2

    monkeypatch.setattr(directory, "Directory", SmallShardDirectory)
    etfs = build_index(index.etfs.targets["name", "vector"], Jaccard())
    monkeypatch.undo()
    assert etfs.targets.select("shelf").distinct().count() > 50
    assert_same_rows(
        recommend(resolved_holdings, replace(index, etfs=etfs)),
        expected_recommendations,
    )
    assert_same_rows(
        find_holding_neighbours(holdings, replace(index, etfs=etfs), 0.3),
        expected_pairs,
    )

    query_df = index.instruments.filter("ticker = 'S0'").selectExpr(
        "ticker AS query", "vector"
    )
    routed_queries = etfs.route_within_reach(single_vector_queries(query_df, 2.0))
    tile_sizes = rows_of(
        join_tiles(
            routed_queries,
            etfs.targets,
            lambda tile: [{"n": [len(tile.targets)]}],
            "n long",
        )
    )
    assert len(tile_sizes) <= 8 and sum(n for (n,) in tile_sizes) == N_ETFS


def test_minhash_pairs_are_emitted_incrementally(spark, index):
    class MemoryCheckingMinHash(MinHashJaccard):
        at_first = None

        def distances(self, left, right):
            self.at_first = self.at_first or pa.total_allocated_bytes()
            assert (
                pa.total_allocated_bytes() - self.at_first < 4 << 20
            ), "The pairs pile up in the task."
            return super().distances(left, right)

    minhash_index = SimilarityIndex.build(index.instruments, Search.MINHASH)
    signatures = {
        ticker: vector[-HASH_TABLES:]
        for ticker, vector in rows_of(minhash_index.instruments["ticker", "vector"])
    }
    etf_signatures = np.array([signatures[f"{n:04d}"] for n in range(N_ETFS)])
    n_candidate_pairs = sum(
        (etf_signatures == signatures[f"S{n}"]).any(axis=1).sum()
        for n in range(N_STOCKS)
    )
    etfs = replace(
        minhash_index.etfs,
        directory=replace(
            minhash_index.etfs.directory, metric=MemoryCheckingMinHash(HASH_TABLES)
        ),
    )
    pairs = find_holding_neighbours(
        make_stock_pair_holdings(spark), replace(minhash_index, etfs=etfs), 2.0
    )
    assert pairs.count() == n_candidate_pairs > N_PAIRS / 2


class TestApproximateSearchOnTheLargerSampleTables:
    @pytest.fixture(scope="class")
    @classmethod
    def tables_dir(cls, sample_tables_dir):
        return str(Path(sample_tables_dir).with_name("sf0.1"))

    @pytest.fixture(scope="class")
    @classmethod
    def market(cls, spark, tables_dir):
        return build_similarity_index(spark, tables_dir)

    @pytest.mark.parametrize(("result", "recall"), [("pairs", 0.97), ("lists", 0.95)])
    def test_keeps_high_recall_with_fewer_comparisons(
        self, spark, tables_dir, market, result, recall
    ):
        holdings = read_table(spark, tables_dir, "holdings")

        def search(index: SimilarityIndex):
            if result == "pairs":
                return find_holding_neighbours(holdings, index, 0.6)
            return recommend(
                portfolio_holdings(holdings, index.instruments), index
            ).drop("etf_rank")

        (exact_rows, n_compared_exact), (approx_rows, n_compared_approx) = (
            run_counted_search(spark, market, search, d)
            for d in [None, APPROXIMATE_DEPTH]
        )
        assert len(set(approx_rows) & set(exact_rows)) >= recall * len(exact_rows)
        assert n_compared_approx < 0.8 * n_compared_exact

    def test_nearest_neighbour_search_compares_a_fraction_of_all_pairs(
        self, spark, market, monkeypatch
    ):
        exact_rows = rows_of(neighbours.find_nearest_instruments(market.instruments))
        kth_distances = {row[:2]: row[-1] for row in exact_rows if row[-2] == 10}
        metric, n_compared = make_counting_metric(spark)
        monkeypatch.setattr(neighbours, "Jaccard", lambda: metric)
        approx_rows = rows_of(
            neighbours.find_nearest_instruments(
                market.instruments, depth=APPROXIMATE_DEPTH
            )
        )
        assert (
            len(approx_rows) == len(exact_rows)
            and np.mean([row[-1] <= kth_distances[row[:2]] for row in approx_rows])
            >= 0.9
        )
        assert n_compared.value < 0.3 * len(kth_distances) ** 2


def test_saved_index_loads_without_refitting_or_writing_files(
    spark, odd_tables_dir, tmp_path, monkeypatch
):
    with pytest.raises(FileNotFoundError, match="missing or half-written"):
        load_index(spark, str(tmp_path))
    save_index(build_universe(spark, odd_tables_dir), str(tmp_path))

    def list_paths() -> set[Path]:
        return {
            *tmp_path.rglob("*"),
            *Path(get_scratch_folder(spark).removeprefix("file:")).iterdir(),
        }

    monkeypatch.delattr(directory, "fit_kmeans")
    paths_before = list_paths()
    loaded_indexes = {
        search: load_index(spark, str(tmp_path), search) for search in Search
    }
    assert list_paths() <= paths_before
    for search, query_name in {
        Search.EXACT: "recommend_portfolios",
        Search.MINHASH: "recommend_portfolios_minhash",
    }.items():
        holdings = portfolio_holdings(
            read_table(spark, odd_tables_dir, "holdings"),
            loaded_indexes[search].instruments,
        )
        assert_matches_sql(
            recommend(holdings, loaded_indexes[search]).toArrow(),
            odd_tables_dir,
            get_query_sql(query_name),
        )
