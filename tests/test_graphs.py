"""Tests for the graph operators on edge-case topologies."""

import random

import pytest

from shopwatch.operators.graphs import linked_groups, page_rank, reach_probability
from tests.support import assert_same_rows, exact_page_rank, collect_rows

EDGE_SCHEMA = "source INT, target INT, weight DOUBLE"


def test_long_chain_hub_and_isolated_node_form_three_components(spark):
    chain = random.Random(3).sample(range(100), 100)
    links = [
        (member, f"step{index + offset}")
        for index, member in enumerate(chain)
        for offset in (0, 1)
    ]
    links += [(member, "hub") for member in range(1000, 1500)] * 2 + [(5000, None)]
    components = linked_groups(
        spark.createDataFrame(links, "member INT, link STRING"), "member", "link"
    )
    assert collect_rows(
        components.groupBy("group_id", "group_members", "group_links").count()
    ) == [
        (0, 100, 101, 100),
        (1000, 500, 1, 500),
        (5000, 1, 0, 1),
    ]


def test_page_rank_handles_hubs_cycles_self_loops_and_dangling_nodes(spark):
    edges = [(0, target, 1 / 2500) for target in range(1, 2501)]
    edges += [(1, 2, 1.0), (2, 1, 1.0), (3, 3, 0.9), (3, 0, 0.1), (4, 4, 1.0)]
    ranks = dict(
        collect_rows(page_rank(spark.createDataFrame(edges, EDGE_SCHEMA), damping=0.6))
    )
    assert ranks == pytest.approx(exact_page_rank(edges, 0.6), rel=0.001)
    assert sum(ranks.values()) == pytest.approx(1)


def test_reach_probability_counts_only_first_hit_within_step_limit(spark):
    edges = spark.createDataFrame(
        [(1, 2, 0.5), (2, 3, 0.5), (3, 4, 0.5), (3, 3, 0.25), (4, 3, 1.0)], EDGE_SCHEMA
    )
    assert_same_rows(
        collect_rows(reach_probability(edges, 4, moves=2)),
        [(1, 0.0), (2, 0.25), (3, 0.625), (4, 1.0)],
    )
