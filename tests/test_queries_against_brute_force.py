"""Tests for ML, iterative and approximate queries that have no single reference SQL statement.

Each query is validated against a brute-force implementation or the invariants of a correct result.
"""

from collections import defaultdict
from functools import cached_property

import numpy as np
import pyarrow as pa
import pytest

from marketlens.queries.inputs_sql import (
    DISTANCE_CTES,
    FEATURE_CTES,
    FILE_CTES,
    MERGE_CTES,
    RECOMMENDATION_CTES,
    RETURNS_CTE,
    SIGNATURE_CTES,
    feature_ctes,
    holdings_sql,
    monthly_statistics_sql,
    recommendation_ctes,
    returns_sql,
)
from marketlens.queries.jobs import EXAMPLE_PORTFOLIOS
from tests import brute_force
from tests.support import (
    QUERIES,
    assert_matches_sql,
    assert_same_rows,
    rows_of,
    run_queries,
    run_sql,
    get_query_sql,
)

UNSTATED_QUERIES = [name for name in QUERIES if not get_query_sql(name)]


class QueryHarness:
    """Runs Spark queries and reference SQL against the same table directory for comparison."""

    def __init__(self, spark, tables_dir: str, names: list[str]):
        self.tables_dir = tables_dir
        self._results = run_queries(spark, tables_dir, names)

    def result(self, name: str) -> pa.Table:
        return self._results[name].result()

    def sql(self, statement: str, **extra_tables: pa.Table) -> list[tuple]:
        return rows_of(run_sql(self.tables_dir, statement, **extra_tables))

    def assert_given_the_clusters(self, name: str, statement: str) -> None:
        assert self.result(name).num_rows
        assert_matches_sql(
            self.result(name),
            self.tables_dir,
            statement,
            clusters=self.result("ticker_clusters"),
        )

    def per_instrument(self, name: str):
        """Return a query result as a pandas DataFrame, sorted by ticker and source to align with ``vectors``."""
        return (
            self.result(name)
            .sort_by([("ticker", "ascending"), ("source", "ascending")])
            .to_pandas()
        )

    @cached_property
    def instruments(self) -> list[tuple]:
        return self.sql(
            f"""
            WITH {FEATURE_CTES}
            SELECT ticker, source, coalesce(sector, ''), list(z_score ORDER BY feature_index)
            FROM scaled LEFT JOIN listings USING (ticker, source) GROUP BY ALL ORDER BY ticker, source"""
        )

    @property
    def sectors(self) -> np.ndarray:
        return np.array([sector for _, _, sector, _ in self.instruments])

    @property
    def vectors(self) -> np.ndarray:
        return np.array([vector for *_, vector in self.instruments])


@pytest.fixture(scope="module", params=["odd_tables_dir", "sample_tables_dir"])
def market(request, spark):
    selected = {
        item.originalname.removeprefix("test_") for item in request.session.items
    } | {"ticker_clusters"}
    names = [name for name in UNSTATED_QUERIES if name in selected]
    return QueryHarness(spark, request.getfixturevalue(request.param), names)


def test_every_query_without_sql_has_a_test():
    assert [name for name in UNSTATED_QUERIES if f"test_{name}" not in globals()] == []


def test_approx_ticker_coverage(market):
    exact = market.sql("""
        SELECT source, period_name, count(*), count(DISTINCT ticker)
        FROM price_bars, unnest([strftime(trade_date, '%Y-%m'), strftime(trade_date, '%Y'), 'all']) t(period_name)
        WHERE trade_date IS NOT NULL GROUP BY ALL ORDER BY ALL""")
    estimated = sorted(rows_of(market.result("approx_ticker_coverage")))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], rel=0.03
    )


def test_approx_return_quantiles(market):
    yearly_rows = market.sql(f"""
        WITH {RETURNS_CTE}
        SELECT source, year(trade_date), list(log_return ORDER BY log_return)
        FROM returns WHERE isfinite(log_return) GROUP BY ALL""")
    values = {(source, year): returns for source, year, returns in yearly_rows}
    quantiles = rows_of(market.result("approx_return_quantiles"))
    assert len(quantiles) == 7 * len(values)
    for source, year, level, n_returns, estimate in quantiles:
        target_rank, tolerance = level / 100 * n_returns, 0.001 * n_returns + 1
        assert n_returns == len(values[source, year])
        assert estimate in [
            value
            for rank, value in enumerate(values[source, year], 1)
            if abs(rank - target_rank) <= tolerance
        ]


def test_wide_feature_matrix(market):
    wide_table = market.result("wide_feature_matrix")
    unpivoted_rows = [
        (ticker, source, index, name, value)
        for ticker, source, *values in rows_of(wide_table)
        for index, (name, value) in enumerate(zip(wide_table.column_names[2:], values))
    ]
    assert_same_rows(unpivoted_rows, market.sql(get_query_sql("feature_matrix")))


def test_feature_principal_components(market):
    _, singular_values, principal_axes = np.linalg.svd(
        market.vectors, full_matrices=False
    )
    components = market.per_instrument("feature_principal_components").groupby(
        "component"
    )
    assert list(components.groups) == list(range(1, 11))
    for (_, rows), singular_value, axis in zip(
        components, singular_values, principal_axes
    ):
        oriented_axis = axis * np.sign(axis[np.abs(axis).argmax()])
        assert rows.score.to_numpy() == pytest.approx(
            market.vectors @ oriented_axis, abs=1e-8
        )
        assert rows.explained_share.to_numpy() == pytest.approx(
            singular_value**2 / (singular_values**2).sum()
        )


def test_kmeans_sweep(market):
    sweep = market.per_instrument("kmeans_sweep")
    assert set(sweep.k) == {
        k for k in [5, 10, 15, 20, 25] if k < len(np.unique(market.vectors, axis=0))
    }
    for k, rows in sweep.groupby("k"):
        clusters = rows.cluster.to_numpy()
        assert set(clusters) <= set(range(k)) and len(set(clusters)) > k / 2
        assert list(
            brute_force.nearest_group(market.vectors, market.vectors, clusters)
        ) == list(clusters)
        assert rows.silhouette.to_numpy() == pytest.approx(
            brute_force.silhouette(market.vectors, clusters)
        )
    best_k = sweep.k[sweep.silhouette == sweep.silhouette.max()].min()
    assert list(sweep.is_best) == list(sweep.k == best_k)
    saved = market.per_instrument("ticker_clusters")
    assert sweep[sweep.is_best][saved.columns].values.tolist() == saved.values.tolist()


def test_ticker_clusters(market):
    rows = market.per_instrument("ticker_clusters")
    assert list(zip(rows.ticker, rows.source)) == [
        instrument[:2] for instrument in market.instruments
    ]
    clusters, (k,) = rows.cluster.to_numpy(), set(rows.k)
    assert set(clusters) <= set(range(k)) and len(set(clusters)) > k / 2
    assert list(
        brute_force.nearest_group(market.vectors, market.vectors, clusters)
    ) == list(clusters)


def test_cluster_composition(market):
    statement = (
        "SELECT cluster, source, count(*) AS n_instruments FROM clusters GROUP BY ALL"
    )
    market.assert_given_the_clusters("cluster_composition", statement)
    rows = rows_of(market.result("cluster_composition"))
    assert rows == sorted(rows)


def test_cluster_monthly_profiles(market):
    statement = f"""
        WITH {FEATURE_CTES}
        SELECT cluster, right(feature_name, 7) AS year_month, count(*) // 2 AS n_members,
               count(*) FILTER (NOT is_filled) // 2 AS n_present,
               avg(raw_value) FILTER (statistic = 'mean') AS avg_mean_ret,
               avg(raw_value) FILTER (statistic = 'std') AS avg_std_ret
        FROM features JOIN clusters USING (ticker, source) GROUP BY ALL"""
    market.assert_given_the_clusters("cluster_monthly_profiles", statement)


def test_cluster_sector_labels(market):
    statement = """
        SELECT cluster, sum(n)::BIGINT AS n_members, sum(n_sector)::BIGINT AS n_labelled,
               first(sector ORDER BY n_sector DESC, sector) AS top_sector,
               max(n_sector) / nullif(sum(n_sector), 0) AS purity
        FROM (
            SELECT cluster, sector, count(*) AS n, count(sector) AS n_sector
            FROM clusters LEFT JOIN listings USING (ticker, source) GROUP BY ALL
        ) GROUP BY ALL"""
    market.assert_given_the_clusters("cluster_sector_labels", statement)


def test_cluster_mates(market):
    statement = f"""
        WITH {FEATURE_CTES},
        members AS (
            SELECT ticker, source, cluster, list(z_score ORDER BY feature_index) AS vector
            FROM scaled JOIN clusters USING (ticker, source) GROUP BY ALL
        ),
        mates AS (
            SELECT a.ticker, a.source, b.ticker AS mate_ticker, b.source AS mate_source, cluster,
                   round(list_distance(a.vector, b.vector), 6) AS distance
            FROM members a JOIN members b USING (cluster)
            WHERE (a.ticker, a.source) <> (b.ticker, b.source) AND a.ticker IN (SELECT upper(symbol) FROM holdings)
        )
        SELECT * EXCLUDE (distance),
               row_number() OVER (
                   PARTITION BY ticker, source ORDER BY distance, mate_ticker, mate_source)::INT AS mate_rank,
               distance
        FROM mates QUALIFY mate_rank <= 10"""
    market.assert_given_the_clusters("cluster_mates", statement)


def test_place_new_instruments(market):
    statement = f"""
        WITH {FEATURE_CTES}, {MERGE_CTES},
        new_monthly AS ({monthly_statistics_sql(f"({returns_sql('merged')})")}),
        newcomers AS (SELECT ticker, source FROM new_monthly EXCEPT SELECT ticker, source FROM monthly),
        model AS (
            SELECT cluster, statistic, right(feature_name, 7) AS year_month, feature_index, avg(z_score) AS centre,
                   any_value(feature_mean) AS mean, any_value(feature_std) AS deviation
            FROM scaled JOIN clusters USING (ticker, source) GROUP BY ALL
        ),
        compared AS (
            SELECT *, coalesce(if(statistic = 'mean', monthly_mean_ret, monthly_std_ret), 0) AS raw_value,
                   if(deviation > 0, (raw_value - mean) / deviation, 0) AS z_score
            FROM newcomers JOIN model ON true LEFT JOIN new_monthly USING (ticker, source, year_month)
        )
        SELECT ticker, source, string_agg((z_score > 0)::INT, '' ORDER BY feature_index) AS bit_string, cluster
        FROM compared GROUP BY ticker, source, cluster
        QUALIFY row_number() OVER (PARTITION BY ticker, source ORDER BY sum((z_score - centre) ** 2), cluster) = 1"""
    market.assert_given_the_clusters("place_new_instruments", statement)


def test_recommend_outside_clusters(market):
    statement = f"""
        WITH {RECOMMENDATION_CTES},
        own AS (SELECT portfolio_id, cluster AS etf_cluster FROM held JOIN clusters USING (ticker, source)),
        labels AS (SELECT ticker AS etf_ticker, cluster AS etf_cluster FROM clusters WHERE source = 'ETF'),
        scores AS (
            SELECT portfolio_id, etf_ticker, round(avg(distance) + 1e-12, 4) AS avg_distance,
                   count(*) AS n_matched, etf_cluster
            FROM compared JOIN labels USING (etf_ticker) ANTI JOIN own USING (portfolio_id, etf_cluster)
            WHERE distance < threshold GROUP BY ALL
        )
        SELECT portfolio_id, etf_ticker,
               row_number() OVER (PARTITION BY portfolio_id ORDER BY avg_distance, etf_ticker)::INT AS etf_rank,
               avg_distance, n_matched, etf_cluster
        FROM scores QUALIFY etf_rank <= 10"""
    market.assert_given_the_clusters("recommend_outside_clusters", statement)


def test_sector_seeded_kmeans(market):
    sector_names = sorted(set(market.sectors) - {""})
    seed_centroids = np.array(
        [market.vectors[market.sectors == name].mean(axis=0) for name in sector_names]
    )
    squared_distances = brute_force.squared_distances(
        market.vectors, brute_force.lloyd(market.vectors, seed_centroids)
    )
    rows = market.per_instrument("sector_seeded_kmeans")
    assert list(rows.listed_sector.fillna("")) == list(market.sectors)
    assert list(rows.behaviour_sector) == [
        sector_names[nearest] for nearest in squared_distances.argmin(axis=1)
    ]
    assert rows.distance.to_numpy() == pytest.approx(
        np.sqrt(squared_distances.min(axis=1)), abs=1e-6
    )


def test_predict_missing_sectors(market):
    """Predictions match a leave-one-out model and are about as accurate as a nearest-centroid baseline."""
    sectors = market.sectors
    returns = np.hsplit(market.vectors, 2)[0]
    unit_vectors = returns / np.linalg.norm(returns, axis=1, keepdims=True)
    predicted = market.per_instrument(
        "predict_missing_sectors"
    ).predicted_sector.to_numpy()
    baseline = np.empty_like(sectors)
    for i, prediction in enumerate(predicted):
        is_train = (sectors != "") & (np.arange(len(sectors)) != i)
        assert (
            prediction
            == brute_force.nearest_group(
                unit_vectors[[i]], unit_vectors[is_train], sectors[is_train]
            )[0]
        )
        (baseline[i],) = brute_force.nearest_group(
            market.vectors[[i]], market.vectors[is_train], sectors[is_train]
        )
    accuracy, baseline_accuracy = (
        (labels == sectors)[sectors != ""].mean() for labels in [predicted, baseline]
    )
    assert accuracy > 0.7 and accuracy >= baseline_accuracy - 0.1


def test_holding_etf_neighbours_approx(market):
    exact = {
        (*row[:3], row[-1])
        for row in market.sql(get_query_sql("holding_etf_neighbours"))
    }
    approximate = rows_of(market.result("holding_etf_neighbours_approx"))
    assert set(approximate) <= exact
    assert len(set(approximate)) == len(approximate) >= 0.97 * len(exact)


def test_nearest_instruments_approx(market):
    ranked = market.sql(f"""
        WITH {DISTANCE_CTES}
        SELECT ticker, source, other_ticker, other_source, distance,
               rank() OVER (PARTITION BY ticker, source ORDER BY distance)
        FROM distances WHERE (ticker, source) <> (other_ticker, other_source)""")
    ground_truth = {row[:4]: row[4:] for row in ranked}
    approximate = rows_of(market.result("nearest_instruments_approx"))
    assert (
        len({row[:4] for row in approximate})
        == len(approximate)
        == 10 * len({row[:2] for row in ranked})
    )
    assert all(row[-1] == ground_truth[row[:4]][0] for row in approximate)
    assert np.mean([ground_truth[row[:4]][1] <= 10 for row in approximate]) >= 0.9


def test_recommend_portfolios_approx(market):
    exact = set(market.sql(get_query_sql("recommend_portfolios")))
    assert len(
        exact & set(rows_of(market.result("recommend_portfolios_approx")))
    ) >= 0.95 * len(exact)


def test_recommend_etfs_job(market):
    rows = [
        (name, symbol)
        for name, symbols in EXAMPLE_PORTFOLIOS.items()
        for symbol in symbols
    ]
    example_holdings = pa.table(list(zip(*rows)), names=["portfolio_id", "symbol"])
    exact = market.sql(get_query_sql("recommend_portfolios"), holdings=example_holdings)
    saved = market.result("recommend_etfs_job")
    assert exact and saved["etf_cluster"].null_count == 0
    assert_same_rows(
        saved.drop_columns("etf_cluster"),
        [(name, etf, score) for name, etf, _, score, _ in exact],
    )
    clusters = {
        (ticker, cluster)
        for ticker, source, cluster, _ in rows_of(market.result("ticker_clusters"))
    }
    assert set(rows_of(saved.select(["etf_ticker", "etf_cluster"]))) <= clusters


def test_files_to_recommendations_job(market):
    statement = f"WITH {FILE_CTES}, {feature_ctes('file_bars')}, {recommendation_ctes(holdings_sql())} FROM recommendations"
    saved = market.result("files_to_recommendations_job")
    assert saved.num_rows and saved["etf_cluster"].null_count == 0
    assert_matches_sql(saved.drop_columns("etf_cluster"), market.tables_dir, statement)


def test_build_index_job(market):
    statement = f"""
        WITH {FEATURE_CTES}, {SIGNATURE_CTES},
        hashes AS (
            SELECT ticker, source, string_agg(hash_value, ',' ORDER BY hash_table) AS hash_values
            FROM signatures GROUP BY ALL
        )
        SELECT ticker, source, cluster, bit_string, hash_values,
               (SELECT min(year_month) FROM monthly) AS first_month, (SELECT max(year_month) FROM monthly) AS last_month
        FROM bit_sets JOIN clusters USING (ticker, source) LEFT JOIN hashes USING (ticker, source)"""
    market.assert_given_the_clusters("build_index_job", statement)


def test_etf_cover_per_portfolio(market):
    bitsets = {
        (ticker, source): brute_force.positions(bit_string)
        for ticker, source, bit_string, _, is_indexed in market.sql(
            get_query_sql("behaviour_bits")
        )
        if is_indexed
    }
    expected = []
    for portfolio_id, symbols in market.sql(
        "SELECT portfolio_id, list(upper(symbol)) FROM holdings GROUP BY ALL"
    ):
        holdings = [bits for (ticker, _), bits in bitsets.items() if ticker in symbols]
        etfs = {
            ticker: bits
            for (ticker, source), bits in bitsets.items()
            if source == "ETF" and ticker not in symbols
        }
        expected += [
            (portfolio_id, *selection)
            for selection in brute_force.greedy_cover(holdings, etfs)
        ]
    assert_same_rows(market.result("etf_cover_per_portfolio"), expected)


def test_recommend_from_co_holdings(market):
    """Every portfolio gets a ranked list of listed ETFs that it doesn't hold."""
    etfs = {
        ticker
        for (ticker,) in market.sql("SELECT ticker FROM listings WHERE source = 'ETF'")
    }
    recommendations = defaultdict(list)
    for portfolio_id, ticker, rank, affinity, _ in rows_of(
        market.result("recommend_from_co_holdings")
    ):
        recommendations[portfolio_id].append((-affinity, ticker, rank))
    for portfolio_id, symbols in market.sql(
        "SELECT portfolio_id, list(upper(symbol)) FROM holdings GROUP BY ALL"
    ):
        _, tickers, ranks = zip(*sorted(recommendations[portfolio_id]))
        assert len(set(tickers)) == len(tickers) and set(tickers) <= etfs - set(symbols)
        assert list(ranks) == list(range(1, min(10, len(etfs - set(symbols))) + 1))


class TestPathsForLargeInputs:
    CHECKS = [
        test_etf_cover_per_portfolio,
        test_recommend_from_co_holdings,
        test_recommend_outside_clusters,
        test_recommend_portfolios_approx,
        test_cluster_mates,
        test_nearest_instruments_approx,
        test_ticker_clusters,
    ]

    @pytest.fixture(scope="class")
    @classmethod
    def tight_market(cls, spark, odd_tables_dir, tight_limits):
        return QueryHarness(
            spark,
            odd_tables_dir,
            [check.__name__.removeprefix("test_") for check in cls.CHECKS],
        )

    @pytest.mark.parametrize("check", CHECKS)
    def test_large_input_path_passes_same_check(self, tight_market, check):
        check(tight_market)
