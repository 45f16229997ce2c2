"""Test helpers for running queries and reference SQL on the input tables and comparing results."""

import importlib
import math
from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from marketlens.queries.catalog import all_queries
from marketlens.sources.tables import TABLE_SCHEMAS

QUERIES = all_queries()

Rows = DataFrame | pa.Table | list[tuple]


def run_concurrently(
    func: Callable, cases: Iterable[Hashable]
) -> dict[Hashable, Future]:
    """Run cases in a thread pool, since small Spark jobs mostly wait. Errors surface through each case's future."""
    with ThreadPoolExecutor(8) as pool:
        return {case: pool.submit(func, case) for case in cases}


def run_queries(
    spark: SparkSession, tables_dir: str, names: Iterable[str]
) -> dict[str, Future]:
    return run_concurrently(
        lambda name: QUERIES[name](spark, tables_dir).toArrow(), names
    )


def coalescing_session(spark: SparkSession) -> SparkSession:
    """Create a session with Spark's default 200 shuffle partitions, coalesced by size regardless of core count."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "200")
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    return session


def with_read_counter(df: DataFrame, n_read: Accumulator) -> DataFrame:
    """Wrap ``df`` so that every evaluation adds the number of rows read to ``n_read``."""

    def count_rows(batches):
        for batch in batches:
            n_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def get_query_sql(name: str) -> str | None:
    """Return the reference SQL for a query, or None if it has none."""
    return getattr(
        importlib.import_module(f"{QUERIES[name].__module__}_sql"), name.upper(), None
    )


def run_sql(tables_dir: str, sql: str, **extra_tables: pa.Table) -> pa.Table:
    tables = {
        name: pq.read_table(Path(tables_dir, f"{name}.parquet"))
        for name in TABLE_SCHEMAS
        if name in sql
    }
    with duckdb.connect() as connection:
        for name, table in (tables | extra_tables).items():
            connection.from_arrow(table).create(name)
        return pa.table(connection.sql(sql))


def rows_of(result: Rows) -> list[tuple]:
    if isinstance(result, list):
        return result
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that rows match as multisets. Floats are compared with a tolerance, and NaN equals NaN."""
    actual_rows, expected_rows = (
        sorted(rows_of(rows), key=_sort_key) for rows in [actual, expected]
    )
    diffs = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if len(a) != len(b) or not all(map(_values_equal, a, b))
    ]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(
    actual: pa.Table, tables_dir: str, sql: str, **extra_tables: pa.Table
) -> None:
    expected = run_sql(tables_dir, sql, **extra_tables)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _sort_key(row: tuple) -> list[str]:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys + [
        f"{round(value, 9) + 0.0:.7e}" for value in row if isinstance(value, float)
    ]
