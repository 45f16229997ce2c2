"""Tests that skew-aware operators match plain Spark results and spread hot keys across tasks."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.dataflow import components, skew
from tests.support import assert_same_rows, coalescing_session, rows_of


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where key 0 has two thirds of the rows, half of them exact duplicates."""
    id_col = F.col("id")
    return spark.range(3000, numPartitions=6).select(
        F.when(id_col % 3 == 2, id_col % 50 + 1).otherwise(0).alias("key"),
        F.when(id_col % 3 == 0, 777).otherwise(id_col * 7919 % 1500).alias("value"),
    )


@pytest.mark.usefixtures("tight_limits")
class TestHotKeys:
    def test_with_previous_matches_lag_across_chunk_boundaries(self, rows):
        window = Window.partitionBy("key")
        expected_df = rows.select(
            "*", F.lag("value").over(window.orderBy("value")), F.count("*").over(window)
        )
        assert_same_rows(
            skew.with_previous(rows, ["key"], ["value"], "value"), expected_df
        )

    def test_chunk_size_is_bounded_with_duplicate_rows(self, rows):
        chunked_df = skew.sort_into_chunks(rows, ["key", "value"], 200)
        sizes = [size for _, size in rows_of(chunked_df.groupBy("piece").count())]
        assert max(sizes) <= 200 and sum(sizes) == 3000

    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_lookup_too_large_to_broadcast_is_salted(self, spark, rows, how):
        lookup_df = spark.range(0, 40, 2).select(
            F.col("id").alias("key"), F.explode(F.lit(["a", "b"])).alias("label")
        )
        assert_same_rows(
            skew.lookup_join(rows, lookup_df, ["key"], how),
            rows.join(lookup_df, "key", how),
        )

    @pytest.mark.parametrize("hot_limit", [0, 5, 1500, 2**31 - 1])
    def test_top_n_applies_per_group_limit(self, rows, hot_limit):
        rows = rows.withColumn(
            "limit", F.when(F.col("key") == 0, hot_limit).otherwise(F.col("key") % 4)
        )
        ranked_df = rows.withColumn(
            "rank", F.row_number().over(Window.partitionBy("key").orderBy("value"))
        )
        assert_same_rows(
            skew.top_n_by_limit_column(rows, ["key"], ["value"], "limit", 3000),
            ranked_df.filter("rank <= limit"),
        )

    def test_large_group_is_ranked_across_tasks(self, spark):
        session = spark.newSession()
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        df = session.range(3000, numPartitions=6).selectExpr(
            "0 AS key", "-id AS value", "5000 AS limit"
        )
        ranked_df = skew.top_n_by_limit_column(df, ["key"], ["value"], "limit", 3000)
        sizes = [
            size
            for _, size in rows_of(ranked_df.groupBy(F.spark_partition_id()).count())
        ]
        assert max(sizes) <= 1500 and sum(sizes) == 3000


def max_partition_rows(df) -> int:
    return max(
        Counter(
            rows_of(
                df.withColumn("task", F.spark_partition_id()).toArrow().select(["task"])
            )
        ).values()
    )


@pytest.mark.parametrize("n_keys", [1, 1000])
def test_window_partition_size_is_bounded_for_large_input(spark, monkeypatch, n_keys):
    monkeypatch.setattr(skew, "HEAVY_GROUP_ROWS", 20)
    monkeypatch.setattr(skew, "TASK_ROWS", 200)
    df = spark.range(6000, numPartitions=3).selectExpr(
        f"id % {n_keys} AS key", "id * 7919 % 5000 AS value"
    )
    window = Window.partitionBy("key")
    lagged_df = skew.with_previous(df, ["key"], ["value"], "value")
    assert_same_rows(
        lagged_df,
        df.select(
            "*", F.lag("value").over(window.orderBy("value")), F.count("*").over(window)
        ),
    )
    assert max_partition_rows(lagged_df) <= 500


@pytest.mark.parametrize("n_keys", [1, 1000])
def test_window_partitions_are_not_coalesced_with_many_shuffle_partitions(
    spark, monkeypatch, n_keys
):
    monkeypatch.setattr(skew, "HEAVY_GROUP_ROWS", 20)
    monkeypatch.setattr(skew, "TASK_ROWS", 200)
    ids_df = coalescing_session(spark).range(6000, numPartitions=3)
    df = ids_df.selectExpr(f"id % {n_keys} AS key", "id * 7919 % 5000 AS value")
    window = Window.partitionBy("key")
    lagged_df = skew.with_previous(df, ["key"], ["value"], "value")
    assert_same_rows(
        lagged_df,
        df.select(
            "*", F.lag("value").over(window.orderBy("value")), F.count("*").over(window)
        ),
    )
    assert max_partition_rows(lagged_df) <= 500


def test_hot_key_sort_tasks_stay_small_with_many_shuffle_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", 200)
    df = (
        coalescing_session(spark)
        .range(6000, numPartitions=3)
        .selectExpr("0 AS key", "id * 7919 % 5000 AS value")
    )
    one_chunk_per_task_df = skew.sort_into_chunks(
        df, ["key", "value"], piece_rows=1 << 20, n_rows=6000
    )
    sizes = [
        size for _, size in rows_of(one_chunk_per_task_df.groupBy("piece").count())
    ]
    assert max(sizes) <= 500 and sum(sizes) == 6000


def test_join_partition_size_is_bounded_for_large_input(spark, monkeypatch):
    monkeypatch.setattr(skew, "HEAVY_GROUP_ROWS", 20)
    monkeypatch.setattr(skew, "TASK_ROWS", 200)
    df = spark.range(6000, numPartitions=12).selectExpr(
        "IF(id % 8 = 0, 1, id) AS key", "id AS value"
    )
    lookup_df = spark.range(0, 6000, 7).toDF("key")
    joined_df = skew.salted_join(df, lookup_df, ["key"], "left_anti")
    assert_same_rows(joined_df, df.join(lookup_df, "key", "left_anti"))
    assert max_partition_rows(joined_df) <= 500


def test_row_index_is_contiguous_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ids_df = session.range(0, 5000, 10, numPartitions=3).select(
        (2**40 - F.col("id")).alias("id")
    )
    assert [
        row_index
        for _, row_index in sorted(
            rows_of(skew.with_row_index(ids_df, ["id"], "number"))
        )
    ] == list(range(500))


def test_long_chain_and_star_each_form_one_connected_component(spark, monkeypatch):
    monkeypatch.setattr(components, "MAX_TASK_EDGES", 150)
    chain_edges = spark.range(300).selectExpr(
        "'c' || id AS left", "'c' || (id + 1) AS right"
    )
    star_edges = spark.range(300).selectExpr("'s' AS left", "'s' || id AS right")
    nodes, labels = zip(
        *rows_of(
            components.connected_components(chain_edges.union(star_edges).coalesce(4))
        )
    )
    assert len(nodes) == len(set(nodes)) == 602
    assert all(node[0] == label[0] for node, label in zip(nodes, labels))
    assert len(set(labels)) == 2
