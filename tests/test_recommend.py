"""Test ranking rules on handcrafted bitsets, and search on a universe large enough to be partitioned into cells."""

from collections import Counter
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.dataflow import factorisation, skew
from marketlens.dataflow.factorisation import ImplicitFactorisation
from marketlens.operators import neighbours
from marketlens.operators.co_holdings import recommend_from_co_holdings
from marketlens.operators.holdings import portfolio_holdings
from marketlens.operators.recommend import (
    create_holdings_table,
    recommend,
    recommend_for_symbols,
)
from marketlens.operators.similarity import APPROXIMATE_DEPTH, Search, SimilarityIndex
from marketlens.search import ranking
from marketlens.sources.tables import constant_table
from tests import brute_force
from tests.support import rows_of, run_concurrently

BIT_STRING_SCHEMA = "ticker string, source string, bit_string string"


class TestRankingRules:
    INSTRUMENTS = [
        ("H1", "STOCK", "1111100000"),
        ("H2", "STOCK", "0000011111"),
        ("NONE", "STOCK", "0000000000"),
        ("E1", "ETF", "1110000000"),
        ("E2", "ETF", "0000011100"),
        ("E3", "ETF", "1111111111"),
        ("E4", "ETF", "1100000000"),
    ]
    CASES = {
        "unmatched_holdings_do_not_count": (
            ["H1", "H2"],
            [("E1", 1, 0.4, 1), ("E2", 2, 0.4, 1), ("E3", 3, 0.5, 2)],
        ),
        "the_threshold_is_strict": (["H1"], [("E1", 1, 0.4, 1), ("E3", 2, 0.5, 1)]),
        "case_and_repeats_do_not_matter": (
            ["h1", "H1", "OTHER", None],
            [("E1", 1, 0.4, 1), ("E3", 2, 0.5, 1)],
        ),
        "a_held_etf_is_not_offered": (
            ["H1", "E1"],
            [("E4", 1, 0.3333, 1), ("E3", 2, 0.5, 1)],
        ),
        "an_empty_bit_set_matches_nothing": (["NONE"], []),
    }

    @pytest.fixture(scope="class")
    @classmethod
    def index(cls, spark):
        return SimilarityIndex.build(
            constant_table(spark, cls.INSTRUMENTS, BIT_STRING_SCHEMA)
        )

    @pytest.fixture(scope="class")
    @classmethod
    def lists(cls, spark, index):
        holdings = create_holdings_table(
            spark, {name: symbols for name, (symbols, _) in cls.CASES.items()}
        )
        return rows_of(
            recommend(portfolio_holdings(holdings, index.instruments), index)
        )

    @pytest.mark.parametrize("case", CASES)
    def test_returns_expected_recommendations(self, lists, case):
        assert {row[1:] for row in lists if row[0] == case} == set(self.CASES[case][1])

    def test_unknown_symbols_return_empty_result_with_expected_columns(self, index):
        matched_symbols, recommendations = recommend_for_symbols(["OTHER"], index)
        assert matched_symbols == [] and recommendations.isEmpty()
        assert recommendations.columns == [
            "etf_ticker",
            "etf_rank",
            "avg_distance",
            "n_matched",
        ]


class TestApproximateSearch:
    """Test approximate search on 2,400 ETFs and 300 stocks drawn from twelve bitset clusters."""

    N_STOCKS = 300

    @pytest.fixture(scope="class")
    @classmethod
    def bits(cls):
        rng = np.random.default_rng(11)
        centroids = rng.random((12, 96)) < 0.4
        return centroids[rng.integers(12, size=2700)] ^ (rng.random((2700, 96)) < 0.15)

    @pytest.fixture(scope="class")
    @classmethod
    def index(cls, spark, bits):
        rows = [
            (
                f"{i:04d}",
                "STOCK" if i < cls.N_STOCKS else "ETF",
                "".join(map(str, bit_vector.astype(int))),
            )
            for i, bit_vector in enumerate(bits)
        ]
        return SimilarityIndex.build(
            constant_table(spark, rows, BIT_STRING_SCHEMA), Search.APPROXIMATE
        )

    @pytest.fixture(scope="class")
    @classmethod
    def holdings(cls, spark):
        rows = [(i // 3, f"{i:04d}") for i in range(cls.N_STOCKS)]
        return constant_table(spark, rows, schemas.HOLDINGS_SCHEMA)

    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, holdings, index):
        searches = {
            "pairs": lambda: neighbours.find_holding_neighbours(holdings, index, 0.6),
            "nearest": lambda: neighbours.find_nearest_instruments(
                index.instruments, depth=APPROXIMATE_DEPTH
            ),
            "lists": lambda: recommend(
                portfolio_holdings(holdings, index.instruments), index
            ),
        }
        return run_concurrently(lambda name: rows_of(searches[name]()), searches)

    @pytest.fixture(scope="class")
    @classmethod
    def distances(cls, bits):
        intersection_sizes = bits.astype(float) @ bits.T
        union_sizes = bits.sum(axis=1)[:, None] + bits.sum(axis=1) - intersection_sizes
        return (union_sizes - intersection_sizes) / union_sizes

    def test_pair_search_has_high_recall_and_exact_distances(self, results, distances):
        actual = {
            (int(stock), int(etf)): distance
            for stock, _, etf, _, _, distance in results["pairs"].result()
        }
        assert all(
            distances[pair] == distance < 0.6 for pair, distance in actual.items()
        )
        assert (
            len(actual)
            >= 0.98 * (distances[: self.N_STOCKS, self.N_STOCKS :] < 0.6).sum()
        )

    def test_nearest_neighbour_search_has_high_precision(self, results, distances):
        rows = results["nearest"].result()
        kth_distances = np.sort(distances, axis=1)[:, 10]
        assert len(rows) == 10 * len(distances)
        assert (
            np.mean(
                [
                    distance <= kth_distances[int(ticker)]
                    for ticker, *_, distance in rows
                ]
            )
            >= 0.95
        )

    def test_recommendations_have_high_recall(self, results, bits):
        bitsets = [
            frozenset(np.flatnonzero(bit_vector).tolist()) for bit_vector in bits
        ]
        etfs = {f"{i:04d}": bitsets[i] for i in range(self.N_STOCKS, len(bitsets))}
        exact = {
            (portfolio, etf, score)
            for portfolio in range(self.N_STOCKS // 3)
            for etf, _, score, _ in brute_force.recommend(
                bitsets[3 * portfolio : 3 * portfolio + 3], etfs
            )
        }
        approximate = {
            (portfolio, etf, score)
            for portfolio, etf, _, score, _ in results["lists"].result()
        }
        assert len(approximate & exact) >= 0.97 * len(exact)

    def test_search_probes_few_cells_per_holding(self, holdings, index, monkeypatch):
        monkeypatch.setattr(ranking, "join_tiles", Mock(wraps=ranking.join_tiles))
        recommend(
            portfolio_holdings(
                holdings.withColumn("portfolio_id", F.col("symbol")), index.instruments
            ),
            index,
        )
        first_pass_df, second_pass_df = (
            call.args[0] for call in ranking.join_tiles.call_args_list
        )
        avg_cell_count = F.avg(F.size(F.flatten("visits.cells")))
        avg_probes = sum(
            df.agg(avg_cell_count).first()[0] for df in [first_pass_df, second_pass_df]
        )
        assert avg_probes < len(index.etfs.directory.centres) / 4


def test_collaborative_filtering_beats_popularity_baseline_on_held_out_etfs(spark):
    """Each portfolio draws from one of eight preference groups, and its last ETF is held out from training."""
    rng = np.random.default_rng(5)
    listings = [
        (f"{source}{i}", source, None, None)
        for source in ["STOCK", "ETF"]
        for i in range(80)
    ]
    holdings, held_out = [], set()
    for portfolio_id in range(800):
        *train_ids, held_out_id = (
            portfolio_id % 8 * 10 + rng.choice(10, 5, replace=False)
        ).tolist()
        holdings += [
            (portfolio_id, f"{prefix}{i}")
            for prefix, i in zip(["stock"] * 2 + ["etf"] * 2, train_ids)
        ]
        held_out.add((portfolio_id, f"ETF{held_out_id}"))
    recommendations = recommend_from_co_holdings(
        constant_table(spark, holdings, schemas.HOLDINGS_SCHEMA),
        constant_table(spark, listings, schemas.LISTINGS_SCHEMA),
    )
    n_hits = len(held_out & {row[:2] for row in rows_of(recommendations)})
    n_baseline_hits = sum(
        count for _, count in Counter(ticker for _, ticker in held_out).most_common(10)
    )
    assert n_hits >= 0.9 * len(held_out) > 4 * n_baseline_hits


def test_splitting_hot_key_preserves_factors(spark, monkeypatch):
    rows = [
        (user, item, 1)
        for user in range(90)
        for item in ["hot", f"a{user % 7}", f"b{user % 5}"]
    ]
    interactions = constant_table(spark, rows, "user int, item string, count int")
    model = ImplicitFactorisation(
        rank=3, confidence=10.0, ridge=0.5, n_sweeps=1, seed=1
    )

    def fit_factors(n_partitions: int) -> list[np.ndarray]:
        factor_dfs = model.fit(interactions.repartition(n_partitions), "user", "item")
        return [
            np.array([vector for _, vector in sorted(rows_of(df))]) for df in factor_dfs
        ]

    user_factors, item_factors = fit_factors(1)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(skew, "HEAVY_GROUP_ROWS", 20)
    np.testing.assert_allclose(
        np.vstack(fit_factors(6)), np.vstack([user_factors, item_factors]), rtol=1e-8
    )

    held = item_factors[[0, 7, 12]]  # Factors of the items held by the first user.
    normal_matrix = (
        item_factors.T @ item_factors + 10 * held.T @ held + 0.5 * len(held) * np.eye(3)
    )
    np.testing.assert_allclose(normal_matrix @ user_factors[0], 11 * held.sum(axis=0))


def test_normal_equations_are_shuffled_only_for_hot_keys(spark, monkeypatch):
    rows = [
        (user, item, 1 + user % 2)
        for user in range(40)
        for item in ["hot", f"a{user % 7}", f"b{user % 5}"]
    ]
    model = ImplicitFactorisation(
        rank=3, confidence=10.0, ridge=0.5, n_sweeps=1, seed=1
    )
    shuffled_columns = []
    vector_sum = factorisation.vector_sum
    monkeypatch.setattr(
        factorisation,
        "vector_sum",
        lambda name: shuffled_columns.append(name) or vector_sum(name),
    )

    def fit_factors(batch_size: int) -> np.ndarray:
        session = spark.newSession()
        session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_size)
        factor_dfs = model.fit(
            constant_table(session, rows, "user int, item string, count int"),
            "user",
            "item",
        )
        return np.array(
            [vector for df in factor_dfs for _, vector in sorted(rows_of(df))]
        )

    expected_factors = fit_factors(10_000)
    assert not shuffled_columns
    monkeypatch.setattr(skew, "HEAVY_GROUP_ROWS", 20)
    np.testing.assert_allclose(fit_factors(4), expected_factors, rtol=1e-8)
    assert len(shuffled_columns) == 1
