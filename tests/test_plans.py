"""Tests for physical plan properties that affect performance on a cluster."""

import re

import pytest

from tests.support import QUERIES


@pytest.fixture
def plan_of(spark, odd_tables_dir, capsys):
    def explain(query_name: str) -> str:
        QUERIES[query_name](spark, odd_tables_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan: str, node_type: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_type}\b", plan, re.MULTILINE))


def test_monthly_statistics_uses_one_pruned_scan_and_one_shuffle(plan_of):
    plan = plan_of("monthly_statistics")
    assert [
        count_plan_nodes(plan, node_type)
        for node_type in ["Scan", "Exchange", "Sort", "Window"]
    ] == [1, 1, 1, 1]
    assert (
        "GreaterThanOrEqual(trade_date,2010-01-01)" in plan
        and "GreaterThan(volume,0.0)" in plan
    )
    assert not re.search("open_price|adj_close|Python|Arrow", plan)


def test_report_prunes_unused_columns(plan_of):
    assert "ReadSchema: struct<ticker:string,source:string>" in plan_of(
        "history_distribution"
    )


def test_all_portfolios_are_scored_in_one_equi_join(plan_of):
    plan = plan_of("recommend_by_all_holdings")
    assert count_plan_nodes(plan, "FlatMapCoGroupsInArrow") == 1
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
