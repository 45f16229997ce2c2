"""Verify that queries over bars compute returns in small partitions without changing their results."""

import pytest

from marketlens.dataflow import skew
from marketlens.operators import returns
from tests.support import (
    QUERIES,
    assert_same_rows,
    coalescing_session,
    run_queries,
    run_concurrently,
)
from tests.test_skew import max_partition_rows

TASK_ROWS = 2000
QUERY_NAMES = [
    "clean_log_returns",
    "cleaning_report",
    "cluster_composition",
    "cluster_mates",
    "cluster_sector_labels",
    "feature_principal_components",
    "kmeans_sweep",
    "minhash_signatures",
    "nearest_etfs_by_cosine",
    "nearest_etfs_per_stock",
    "recommend_by_return_sign",
    "resolve_holdings",
]


@pytest.fixture(scope="module")
def in_one_task(spark, odd_tables_dir):
    return run_queries(spark, odd_tables_dir, QUERY_NAMES)


@pytest.fixture(scope="module")
def in_small_tasks(spark, odd_tables_dir):
    """Return each query's result and the maximum rows per task in the window stage that computes returns."""
    windowed_by_session = {}

    def with_previous_spy(df, *args, **kwargs):
        windowed_by_session[df.sparkSession] = skew.with_previous(df, *args, **kwargs)
        return windowed_by_session[df.sparkSession]

    def run_query(name: str):
        session = coalescing_session(spark)
        return QUERIES[name](session, odd_tables_dir).toArrow(), max_partition_rows(
            windowed_by_session[session]
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "TASK_ROWS", TASK_ROWS)
        patch.setattr(returns, "with_previous", with_previous_spy)
        return run_concurrently(run_query, QUERY_NAMES)


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_return_partitions_are_bounded_and_results_unchanged(
    in_one_task, in_small_tasks, name
):
    result, max_rows_per_task = in_small_tasks[name].result()
    assert result.num_rows > 0
    assert_same_rows(result, in_one_task[name].result())
    assert max_rows_per_task <= 2.5 * TASK_ROWS
