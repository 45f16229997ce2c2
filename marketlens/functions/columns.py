"""Scalar and array expressions used across the library."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.schemas import ETF, STOCK


def is_finite(name: str) -> Column:
    """Return false for NaN and infinities, and null for null. Relies on Spark ordering NaN above infinity."""
    return F.abs(name) < float("inf")


def finite_or_null(name: str) -> Column:
    return F.when(is_finite(name), F.col(name))


def is_etf() -> Column:
    return F.col("source") == ETF


def is_stock() -> Column:
    return F.col("source") == STOCK


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def sum_of(terms: Iterable[Column]) -> Column:
    return reduce(add, terms, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(value), F.lit(0))


def month_start(date: Column | str) -> Column:
    """Truncate to the first day of the month, a much cheaper grouping key than a formatted string."""
    return F.trunc(date, "month")


def year_month(date: Column | str) -> Column:
    return F.date_format(date, "yyyy-MM")


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal of numbers or comma-free strings, sending all values to the JVM in one call."""
    text = ",".join(str(value) for value in values)
    elements = F.split(F.lit(text), ",") if text else F.array()
    return elements.cast(f"array<{element_type}>")


def value_at(values: Mapping[int, int], index: Column) -> Column:
    """Look up an integer by a small zero-based ``index`` without a join. Missing entries default to 0."""
    lookup_array = array_literal(
        (values.get(key, 0) for key in range(max(values, default=0) + 1)), "bigint"
    )
    return F.coalesce(F.get(lookup_array, index), F.lit(0))


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``dfs``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
