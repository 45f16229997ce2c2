"""Verify that every query with a reference SQL statement returns the same rows as that statement."""

import pytest

from tests.small_market import write_tables
from tests.support import QUERIES, assert_matches_sql, run_queries, get_query_sql

QUERIES_WITH_SQL = [name for name in QUERIES if get_query_sql(name)]

# Together, these queries cover every operator that has a separate code path for large inputs.
SIZE_SENSITIVE_QUERIES = [
    "recommendation_backtest",
    "etf_substitute_groups",
    "recommend_requests",
    "recommend_by_all_holdings",
    "threshold_coverage",
    "explain_recommendations",
    "refresh_cleaned_returns",
    "stream_bar_upserts",
    "nearest_etfs_per_stock",
    "nearest_etfs_by_cosine",
    "holding_etf_neighbours",
    "holding_etf_neighbours_minhash",
    "minhash_recall_report",
    "ingest_price_files",
    "clean_log_returns",
    "return_outliers",
]


class SqlComparisonBase:
    """Base class for SQL comparison tests. Subclasses provide the query ``names`` and a ``tables_dir`` fixture."""

    names = QUERIES_WITH_SQL

    def pytest_generate_tests(self, metafunc):
        metafunc.parametrize("name", self.names)

    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, tables_dir):
        selected = [
            item.callspec.params["name"]
            for item in request.session.items
            if item.cls is request.cls
        ]
        return run_queries(spark, tables_dir, selected)

    def test_matches_reference_sql(self, results, tables_dir, name):
        assert_matches_sql(results[name].result(), tables_dir, get_query_sql(name))


class TestOddRows(SqlComparisonBase):
    @pytest.fixture(scope="class")
    @classmethod
    def tables_dir(cls, odd_tables_dir):
        return odd_tables_dir


class TestSampleTables(SqlComparisonBase):
    @pytest.fixture(scope="class")
    @classmethod
    def tables_dir(cls, sample_tables_dir):
        return sample_tables_dir


class TestPathsForLargeInputs(SqlComparisonBase):
    names = SIZE_SENSITIVE_QUERIES

    @pytest.fixture(scope="class")
    @classmethod
    def tables_dir(cls, odd_tables_dir, tight_limits):
        return odd_tables_dir


class TestEmptyTables(SqlComparisonBase):
    names = [
        *SIZE_SENSITIVE_QUERIES,
        "raw_overview",
        "cleaning_report",
        "price_file_audit",
        "sector_silhouette",
    ]

    @pytest.fixture(scope="class")
    @classmethod
    def tables_dir(cls, spark, tmp_path_factory):
        return write_tables(tmp_path_factory.mktemp("empty-tables"), {})
