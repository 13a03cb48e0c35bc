"""Tests for the physical plan properties that the queries need in order to scale."""

import re

import pytest
from pyspark.sql import functions as F

from shopwatch.operators.ordering import previous, scan
from shopwatch.operators.patterns import strict_sequence
from shopwatch.plans.catalog import QUERIES
from shopwatch.plans.items.views import rank_items
from shopwatch.sources.feeds import read_table
from tests.support import get_physical_plan


@pytest.fixture(scope="module")
def cluster_like(spark):
    """Return a session with automatic broadcast joins disabled, so Spark plans as it would for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def get_plan_operators(df):
    """Return the operator names in the physical plan, from the scans to the root."""
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def test_item_ranking_prunes_columns_and_pushes_down_filter(cluster_like, data_dirs):
    plan = get_physical_plan(
        rank_items(read_table(cluster_like, data_dirs["odd"], "behavior_events"))
    )
    assert (
        "ReadSchema: struct<item_id:bigint,behavior:string,event_time:bigint>" in plan
    )
    assert re.search(r"PushedFilters: .*EqualTo\(behavior,pv\)", plan)


def test_item_ranking_aggregates_and_limits_before_shuffling(cluster_like, data_dirs):
    operators = get_plan_operators(
        rank_items(read_table(cluster_like, data_dirs["odd"], "behavior_events"))
    )
    shuffle_inputs = [
        prev_op for prev_op, op in zip(operators, operators[1:]) if op == "Exchange"
    ]
    assert (shuffle_inputs[0], shuffle_inputs[-1]) == (
        "HashAggregate",
        "WindowGroupLimit",
    )
    assert len(shuffle_inputs) == 3


def test_pattern_without_hot_keys_uses_one_shuffle_and_one_sort(cluster_like):
    events = cluster_like.range(9000).selectExpr(
        "id % 3000 AS key", "id AS time", "id % 7 > 1 AS failed"
    )
    steps = dict.fromkeys(("first", "second", "third"), events.failed)
    operators = get_plan_operators(
        strict_sequence(events, ["key"], ["time"], steps, within=5000)
    )
    assert (operators.count("Exchange"), operators.count("Sort")) == (1, 1)


def test_multi_pass_scan_over_hot_keys_reads_input_once(cluster_like):
    events = cluster_like.range(9000).selectExpr("id % 2 AS key", "id AS value0")
    passes = [
        {f"value{index + 1}": previous(F.col(f"value{index}"))} for index in range(3)
    ]
    operators = get_plan_operators(scan(events, ["key"], ["value0"], *passes))
    # Each pass joins its summaries to all rows; every pass but the last also joins them to the hot-key rows.
    assert (operators.count("Range"), operators.count("BroadcastHashJoin")) == (
        1,
        3 + 2,
    )


@pytest.mark.parametrize(
    "name",
    [
        "alert_dashboard",
        "category_window_stats",
        "hot_item_conversion",
        "hot_pages_html",
        "line_validation_report",
        "order_settlement",
        "payment_unmatched_as_of",
        "view_cart_buy_funnel",
        "warning_ip_traffic",
    ],
)
def test_plans_avoid_cartesian_joins_and_python_udfs(
    cluster_like, data_dirs, side_by_side, name
):
    operators = get_plan_operators(
        side_by_side(lambda name: QUERIES[name](cluster_like, data_dirs["odd"]))
    )
    assert "Scan" in operators
    assert not [
        op
        for op in operators
        if re.search("Cartesian|NestedLoop|Python|Pandas|Arrow", op)
    ]
