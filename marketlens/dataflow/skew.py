"""Skew-resistant windows, joins and rankings."""

from collections import Counter
from itertools import accumulate
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    StructType,
)

from marketlens.dataflow.scratch import materialize, stage
from marketlens.functions.columns import sum_of, total, unique_column_name, value_at

HEAVY_GROUP_ROWS = 100_000
TASK_ROWS = 2_000_000  # Sorting this many narrow rows takes a few hundred megabytes.
BROADCAST_BYTES = 48 << 20
KEY_BUCKETS = 1 << 16
FILTER_WORDS = 1 << 19
MAX_SALTED_KEYS = 1 << 10
MAX_EARLY_LIMIT = (
    1000  # The largest rank limit that Spark pushes down before the shuffle.
)

ROW_BYTES = 32  # Per-row overhead of a broadcast hash table.
FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType)


class SkewSplit(NamedTuple):
    """The non-skewed (light) and skewed (heavy) outputs of ``split_skewed_groups``, with their measured row counts."""

    light: DataFrame
    heavy: DataFrame | None
    n_light: int
    n_heavy: int


def estimate_num_partitions(rows: DataFrame, n_rows: int = 0) -> int:
    """Return the session's shuffle partition count, increased if ``n_rows`` requires it. Spark only ever lowers it."""
    return max(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        ceil(n_rows / TASK_ROWS),
    )


def repartition_by_keys(rows: DataFrame, keys: list[str], n_rows: int) -> DataFrame:
    """Hash-partition by ``keys``, using enough partitions for about ``n_rows`` rows."""
    n_partitions = estimate_num_partitions(rows, n_rows)
    return (
        rows.repartition(n_partitions, *keys)
        if n_partitions > estimate_num_partitions(rows)
        else rows.repartition(*keys)
    )


def _repartition_for_join(rows: DataFrame, keys: list[str], n_rows: int) -> DataFrame:
    """Repartition ahead of a join on ``keys`` if the session has too few shuffle partitions."""
    n_partitions = estimate_num_partitions(rows, n_rows)
    return (
        rows.repartition(n_partitions, *keys)
        if n_partitions > estimate_num_partitions(rows)
        else rows
    )


def _estimate_sort_partitions(rows: DataFrame, n_rows: int) -> int | None:
    """Return the partition count for sorting ``n_rows`` rows, or None to let Spark decide if they fit in one task.

    The session's shuffle partition count does not bound task size: Spark coalesces partitions by compressed
    size, and narrow rows take over ten times that in a sort. Only an explicit partition count is preserved.
    """
    if n_rows <= TASK_ROWS:
        return None
    return max(
        rows.sparkSession.sparkContext.defaultParallelism, ceil(n_rows / TASK_ROWS)
    )


def _repartition_for_window(rows: DataFrame, keys: list[str], n_rows: int) -> DataFrame:
    """Repartition ahead of a window on ``keys`` if the rows are too many to sort in one task."""
    n_partitions = _estimate_sort_partitions(rows, n_rows)
    return rows.repartition(n_partitions, *keys) if n_partitions else rows


def split_skewed_groups(
    rows: DataFrame, keys: list[str], max_rows: int, measured: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into groups of at most ``max_rows`` rows and skewed groups (None if there are none).

    Group sizes are computed from ``measured``, which defaults to ``rows``. Skewed groups are tracked
    by hash bucket, so at most ``KEY_BUCKETS`` bucket IDs are collected regardless of the group count.
    A small group that shares a bucket with a skewed one may be treated as skewed, but is never split.
    """
    return split_skewed_groups_with_counts(rows, keys, max_rows, measured)[:2]


def split_skewed_groups_with_counts(
    rows: DataFrame,
    keys: list[str],
    max_rows: int,
    measured: DataFrame | None = None,
    sizes: DataFrame | None = None,
) -> SkewSplit:
    """Like ``split_skewed_groups``, but also return the row counts computed in the same pass.

    Pass ``sizes``, with one ``group_size`` per group, to avoid counting the rows.
    """
    if sizes is None:
        sizes = _group_sizes(rows if measured is None else measured, keys)
    size = F.col("group_size")
    bucket = F.pmod(F.xxhash64(*keys), KEY_BUCKETS)
    first_key = F.col(keys[0]).cast("string")
    skewed_bucket, skewed_key, skewed_size = (
        F.when(size > max_rows, value) for value in [bucket, first_key, size]
    )
    buckets, min_key, max_key, n_skewed, n_rows = sizes.agg(
        F.collect_set(skewed_bucket),
        F.min(skewed_key),
        F.max(skewed_key),
        total(skewed_size),
        total(size),
    ).first()
    if not buckets:
        return SkewSplit(rows, None, n_rows, 0)
    # Unlike the hash predicate, the range predicate is pushed down to Parquet, which can then skip most of the table.
    is_skewed = first_key.between(min_key, max_key) & bucket.isin(buckets)
    return SkewSplit(
        rows.filter(~F.coalesce(is_skewed, F.lit(False))),
        rows.filter(is_skewed),
        n_rows - n_skewed,
        n_skewed,
    )


def _group_sizes(rows: DataFrame, keys: list[str], *extra_aggs: Column) -> DataFrame:
    return rows.groupBy(*keys).agg(F.count("*").alias("group_size"), *extra_aggs)


def sort_into_chunks(
    rows: DataFrame,
    order: list[str],
    piece_rows: int,
    n_rows: int = 0,
    save_first: bool = False,
) -> DataFrame:
    """Sort ``rows`` globally and assign them to chunks of at most ``piece_rows`` consecutive rows.

    Adds ``position`` and the chunk ID ``piece``, both increasing in sort order. Ties are broken by
    source partition, so exact duplicates also spread across tasks. Range boundaries are sampled, so
    the result is staged to give every later read the same chunks. If known, ``n_rows`` determines the
    partition count. Sampling requires an extra scan; ``save_first`` stages the input so that both
    scans read the staged copy and ``rows`` is computed only once.
    """
    rows = rows.withColumn("origin", F.spark_partition_id())
    order = [*order, "origin"]
    if save_first:
        rows = stage(rows, "unsorted")
    if n_partitions := _estimate_sort_partitions(rows, n_rows):
        sorted_df = rows.repartitionByRange(n_partitions, *order).sortWithinPartitions(
            *order
        )
    else:
        sorted_df = rows.orderBy(*order)
    indexed_df = sorted_df.drop("origin").withColumn(
        "position", F.monotonically_increasing_id()
    )
    return stage(indexed_df, "pieces").withColumn(
        "piece", F.expr(f"position div {piece_rows}")
    )


def with_row_index(rows: DataFrame, order: list[Column | str], name: str) -> DataFrame:
    """Add a contiguous zero-based index without a single-partition sort. Collects one count per partition."""
    index_columns = {
        "part": F.spark_partition_id(),
        name: F.monotonically_increasing_id(),
    }
    indexed_df = materialize(rows.orderBy(*order).withColumns(index_columns))
    offsets, n_preceding = {}, 0
    for partition_id, size, min_id in sorted(
        indexed_df.groupBy("part").agg(F.count("*"), F.min(name)).collect()
    ):
        offsets[partition_id] = n_preceding - min_id
        n_preceding += size
    return indexed_df.withColumn(
        name, F.col(name) + value_at(offsets, F.col("part"))
    ).drop("part")


def with_previous(
    rows: DataFrame,
    keys: list[str],
    order: list[str],
    value: str,
    measured: DataFrame | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Add ``previous``, the lag of the non-null ``value`` column within each group, and ``group_size``.

    Non-skewed groups use a single window. Groups above ``HEAVY_GROUP_ROWS`` rows are split into chunks
    that are processed separately, with the last value of each chunk carried over to the next.
    ``measured`` may be a superset of ``rows`` whose groups are cheaper to count, and ``sizes`` may
    supply those counts, as in ``split_skewed_groups_with_counts``. The counts also size the shuffles,
    so a task sorts at most about ``TASK_ROWS`` rows regardless of table size.
    """
    regular_df, skewed_df, n_regular, n_skewed = split_skewed_groups_with_counts(
        rows, keys, HEAVY_GROUP_ROWS, measured, sizes
    )
    group_window = Window.partitionBy(*keys).orderBy(*order)
    result = _repartition_for_window(regular_df, keys, n_regular).withColumns(
        {
            "previous": F.lag(value).over(group_window),
            "group_size": F.count("*").over(unbounded_window(group_window)),
        }
    )
    if skewed_df is None:
        return result

    # Staging the skewed rows costs one write and two reads, but saves one scan of the full input.
    should_stage = 3 * n_skewed < n_regular + n_skewed
    chunks_df = sort_into_chunks(
        skewed_df, [*keys, *order], HEAVY_GROUP_ROWS, n_skewed, save_first=should_stage
    )
    chunk_stats_df = chunks_df.groupBy(*keys, "piece").agg(
        F.max_by(value, "position").alias("last_value"),
        F.count("*").alias("piece_size"),
    )
    cross_chunk_window = Window.partitionBy(*keys).orderBy("piece")
    carryover_df = chunk_stats_df.select(
        *keys,
        "piece",
        F.lag("last_value").over(cross_chunk_window).alias("handover"),
        F.sum("piece_size")
        .over(unbounded_window(cross_chunk_window))
        .alias("group_size"),
    )
    chunk_window = Window.partitionBy(*keys, "piece").orderBy("position")
    chunks_df = _repartition_for_window(chunks_df, [*keys, "piece"], n_skewed)
    lagged_df = chunks_df.join(carryover_df, [*keys, "piece"]).withColumn(
        "previous", F.coalesce(F.lag(value).over(chunk_window), "handover")
    )
    return result.unionByName(lagged_df.select(result.columns))


def unbounded_window(window: WindowSpec) -> WindowSpec:
    """Extend the frame to the whole partition, keeping the ordering so that both windows share one sort."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a ``lookup`` with few rows per key.

    The lookup is scanned to estimate its size, so it should be cheap to read twice. It is broadcast if
    it fits in ``BROADCAST_BYTES``. Otherwise both sides are shuffled, with the most skewed keys salted.
    ``how`` can be any join type that drops unmatched lookup rows. ``sizes`` is passed to ``salted_join``.
    """
    if lookup.agg(_estimate_broadcast_bytes(lookup)).first()[0] <= BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), keys, how)
    return salted_join(rows, lookup, keys, how, sizes)


def bloom_filter_by_keys(
    rows: DataFrame, lookup: DataFrame, keys: list[str]
) -> DataFrame:
    """Filter ``rows`` to the keys in ``lookup``, plus a few false-positive keys, without shuffling ``rows``.

    The Bloom filter is broadcast as a table of at most ``FILTER_WORDS`` words regardless of the
    lookup's size. The keys must have the same types on both sides.
    """
    key_hash = F.xxhash64(*keys)
    word_col, bits_col = (unique_column_name(name, rows) for name in ["word", "bits"])
    bit_a, bit_b = (
        F.call_function(
            "shiftleft", F.lit(1).cast("long"), _extract_six_bits(key_hash, offset)
        )
        for offset in [32, 40]
    )
    word_index = F.pmod(key_hash, FILTER_WORDS)
    key_mask = bit_a.bitwiseOR(bit_b)
    bloom_df = lookup.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(key_mask).alias(bits_col)
    )
    might_contain = (F.col(word_col) == word_index) & (
        F.col(bits_col).bitwiseAND(key_mask) == key_mask
    )
    return rows.join(F.broadcast(bloom_df), might_contain, "left_semi")


def _extract_six_bits(number: Column, offset: int) -> Column:
    return F.shiftright(number, offset).bitwiseAND(63).cast("int")


def lookup_join_by_period(
    rows: DataFrame, lookup: DataFrame, keys: list[str], period: str, how: str
) -> DataFrame:
    """Like ``lookup_join``, but join on ``keys`` and a non-null, low-cardinality ``period``, such as a month.

    A feed covers nearly every key in recent periods but only a few in older ones. As many small periods
    as fit are broadcast together, so the large ones never force a shuffle of the full history.
    """
    sizes = (
        lookup.groupBy(period)
        .agg(_estimate_broadcast_bytes(lookup).alias("size"))
        .collect()
    )
    sizes.sort(key=lambda row: row.size)
    running_totals = accumulate(row.size for row in sizes)
    large_periods = [
        row[period]
        for row, total_bytes in zip(sizes, running_totals)
        if total_bytes > BROADCAST_BYTES
    ]
    if how in ("inner", "left_semi"):
        rows = rows.filter(F.col(period).isin([row[period] for row in sizes]))
    keys = [*keys, period]
    is_large = F.col(period).isin(large_periods)
    joined_df = rows.filter(~is_large).join(
        F.broadcast(lookup.filter(~is_large)), keys, how
    )
    return (
        joined_df.unionByName(
            salted_join(rows.filter(is_large), lookup.filter(is_large), keys, how)
        )
        if large_periods
        else joined_df
    )


def _estimate_broadcast_bytes(lookup: DataFrame) -> Column:
    return total(
        ROW_BYTES
        + sum_of(
            _estimate_value_bytes(F.col(field.name), field.dataType)
            for field in lookup.schema
        )
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the in-memory size of a value. Raise TypeError for unsupported types rather than guess."""
    match data_type:
        case StringType():
            return 16 + F.coalesce(F.octet_length(value), F.lit(0))
        case ArrayType() if isinstance(data_type.elementType, FIXED_WIDTH_TYPES):
            return 24 + 8 * F.coalesce(F.array_size(value), F.lit(0))
        case StructType():
            return 16 + sum_of(
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            )
        case _ if isinstance(data_type, FIXED_WIDTH_TYPES):
            return F.lit(8)
    raise TypeError(
        f"Cannot measure a lookup column of type {data_type.simpleString()}."
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Sort-merge join with the most skewed keys salted. Replaces ``lookup_join`` if the lookup grows with ``rows``.

    Rows are counted per key hash bucket, so memory use is independent of key cardinality, and the total
    determines the partition count. An unsalted key either is not skewed or holds less than
    1 / ``MAX_SALTED_KEYS`` of the rows. Pass ``sizes``, with each key's ``group_size`` in ``rows``, to
    avoid an extra scan.
    """
    bucket = F.pmod(F.xxhash64(*keys), KEY_BUCKETS)
    bucket_counts = (
        rows.groupBy(bucket).count()
        if sizes is None
        else sizes.groupBy(bucket).sum("group_size")
    )
    bucket_counts = Counter(
        dict(zip(*(column.to_pylist() for column in bucket_counts.toArrow().columns)))
    )
    n_rows = bucket_counts.total()
    skew_threshold = max(HEAVY_GROUP_ROWS, 2 * n_rows // KEY_BUCKETS)
    is_salted = bucket.isin(
        [
            bucket_id
            for bucket_id, count in bucket_counts.most_common(MAX_SALTED_KEYS)
            if count > skew_threshold
        ]
    )
    n_salts = F.when(is_salted, estimate_num_partitions(rows, n_rows)).otherwise(1)
    salt = unique_column_name("salt", rows, lookup)
    salted_rows = rows.withColumn(salt, F.spark_partition_id() % n_salts)
    salted_lookup = lookup.withColumn(
        salt, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    left, right = (
        _repartition_for_join(df, [*keys, salt], n_rows)
        for df in [salted_rows, salted_lookup]
    )
    return left.join(right.hint("merge"), [*keys, salt], how).drop(salt)


def with_group_aggregates(
    rows: DataFrame, keys: list[str], having: Column | None = None, **values: Column
) -> DataFrame:
    """Add ``group_size`` and the named group aggregates to each row, without a window's single task per group.

    Only groups that satisfy ``having`` are kept. ``rows`` is read twice, and its keys must not be null.
    """
    aggregates_df = _group_sizes(
        rows, keys, *(value.alias(name) for name, value in values.items())
    )
    aggregates_df = stage(
        aggregates_df if having is None else aggregates_df.filter(having), "groups"
    )
    return salted_join(
        rows.drop("group_size", *values), aggregates_df, keys, sizes=aggregates_df
    )


def top_n_per_group(
    rows: DataFrame, keys: list[str], order: list[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a one-based ``rank`` column.

    For limits up to ``MAX_EARLY_LIMIT``, Spark also filters before the shuffle, so no task gets an entire large group.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= limit)


def top_n_by_limit_column(
    rows: DataFrame,
    keys: list[str],
    order: list[str],
    limit_col: str,
    max_group_rows: int,
) -> DataFrame:
    """Like ``top_n_per_group``, but read each group's limit from ``limit_col``.

    ``max_group_rows`` is an upper bound on group size. If groups may be skewed, those whose limit is too
    large to push down are ranked with a global sort instead. Keys must not be null.
    """
    if max_group_rows <= HEAVY_GROUP_ROWS:
        ranked_df = top_n_per_group(rows, keys, order, HEAVY_GROUP_ROWS)
    else:
        rows = stage(rows, "contenders")
        has_small_limit = F.col(limit_col) <= MAX_EARLY_LIMIT
        small_limit_df = top_n_per_group(
            rows.filter(has_small_limit), keys, order, MAX_EARLY_LIMIT
        )
        ranked_df = small_limit_df.unionByName(
            _rank_across_partitions(rows.filter(~has_small_limit), keys, order)
        )
    return ranked_df.filter(F.col("rank") <= F.col(limit_col))


def _rank_across_partitions(
    rows: DataFrame, keys: list[str], order: list[str]
) -> DataFrame:
    indexed_df = with_group_aggregates(
        with_row_index(rows, [*keys, *order], "place"), keys, first_place=F.min("place")
    )
    rank = F.col("place") - F.col("first_place") + 1
    return indexed_df.select(*rows.columns, rank.cast("int").alias("rank"))
