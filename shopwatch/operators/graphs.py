"""Iterative graph algorithms implemented as joins and aggregations, checkpointed after every iteration."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from shopwatch.operators.skew import with_group_totals
from shopwatch.operators.windows import Measure
from shopwatch.session import materialize

# Nodes with more outgoing edges than this are salted to spread their edges across tasks.
_EDGES_PER_SALT = 1000


def linked_groups(links: DataFrame, member_col: str, link_col: str) -> DataFrame:
    """Find the connected components of members that share a ``link_col`` value.

    Returns each member with its ``group_id`` (the smallest member) and the component's distinct member
    and link counts as ``group_members`` and ``group_links``. Null links do not connect members.
    """
    links = materialize(
        links.select(
            F.col(member_col).alias("node"), F.col(link_col).alias("link")
        ).distinct()
    )
    # Represent each link by its smallest member, so it needs one edge per member rather than per pair.
    with_leader = materialize(
        with_group_totals(links, ["link"], "node", leader=Measure(F.min("node"), F.min))
    )
    roots = _contract_to_stars(
        with_leader.filter(F.col("node") != F.col("leader")).select(
            "node", F.col("leader").alias("peer")
        )
    )
    node_records = (
        links.select("node")
        .unionByName(
            with_leader.filter(F.col("node") == F.col("leader")).select("node", "link"),
            allowMissingColumns=True,
        )
        .unionByName(roots, allowMissingColumns=True)
    )
    members = node_records.groupBy("node").agg(
        F.coalesce(F.min("peer"), F.col("node")).alias("group_id"),
        F.count("link").alias("links_led"),
    )
    size_measures = {
        "group_members": Measure(F.count("*"), F.sum),
        "group_links": Measure(F.sum("links_led"), F.sum),
    }
    return with_group_totals(
        materialize(members), ["group_id"], "node", **size_measures
    ).select(F.col("node").alias(member_col), "group_id", *size_measures)


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute the PageRank of each ``node`` as ``value``, normalized to sum to 1.

    ``edges`` has ``source``, ``target`` and a ``weight`` that sums to 1 per source. The random walk follows
    an edge with probability ``damping``; otherwise, and at dangling nodes, it teleports to a random node.
    ``tolerance`` bounds the relative error of every value, including the smallest.
    """
    if not (0 < damping < 1 and 0 < tolerance < 1):
        raise ValueError("damping and tolerance must lie between 0 and 1")
    value = F.col("value")
    has_out_edges = F.col("salts") > 0
    with _flow_graph(edges) as (nodes, salted_edges):
        num_nodes, num_sources = nodes.agg(
            F.count("*"), F.count_if(has_out_edges)
        ).first()
        if not num_nodes:
            return nodes.select("node", F.lit(0.0).alias("value"))
        state, total_mass, source_mass = (
            nodes.withColumn("value", F.lit(1.0)),
            num_nodes,
            num_sources,
        )
        # Upper bound on the mean length of the walks ending at a node, for any graph.
        walk_length_bound = math.log((1 - damping) ** 2 / num_nodes, damping) + 2
        # The total error shrinks by `damping` per iteration, which bounds the iteration count on any graph.
        for _ in range(
            math.ceil(
                math.log(tolerance * (1 - damping) ** 2 / (2 * num_nodes), damping)
            )
        ):
            teleport = (total_mass - damping * source_mass) / num_nodes
            residual = teleport + damping * F.col("inflow") - value
            # Solving self-loops in closed form halves the number of iterations.
            next_value, observation = (
                value + residual / (1 - damping * F.col("loop")),
                Observation(),
            )
            observed = _with_inflow(state, salted_edges).observe(
                observation,
                F.sum(next_value).alias("total"),
                F.sum(F.when(has_out_edges, next_value)).alias("sent"),
                F.max(F.abs(residual) / (teleport + value / walk_length_bound)).alias(
                    "residual"
                ),
            )
            state, total_mass, source_mass = (
                _next_state(observed, next_value),
                observation.get["total"],
                observation.get["sent"],
            )
            # Every relative error is at most twice this scaled residual, and normalizing may double it.
            if observation.get["residual"] <= tolerance / 4:
                break
        return state.select("node", (value / total_mass).alias("value"))


def reach_probability(edges: DataFrame, target_node: object, moves: int) -> DataFrame:
    """Compute the probability of reaching ``target_node`` from each ``node`` within ``moves`` steps, as ``value``.

    ``weight`` is the transition probability from ``source`` to ``target``. If a source's weights sum to
    less than 1, the remainder is the probability that the walk terminates there.
    """
    is_target = F.col("node") == target_node
    reversed_edges = edges.select(
        F.col("target").alias("source"), F.col("source").alias("target"), "weight"
    )
    with _flow_graph(reversed_edges) as (nodes, salted_edges):
        state = nodes.withColumn("value", is_target.cast("double"))
        for _ in range(moves):
            state = _next_state(
                _with_inflow(state, salted_edges),
                F.when(is_target, 1.0).otherwise(F.least("inflow", F.lit(1.0))),
            )
        return state.select("node", "value")


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    """Rewire edges from a ``node`` to a smaller ``peer`` until each points to its component's smallest node.

    This is the alternating star contraction of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014), which converges in few iterations even on long chains.
    """
    node = F.col("node")
    peer = F.col("peer")
    min_peer = F.col("lowest")

    def with_min_peer(df: DataFrame) -> DataFrame:
        return with_group_totals(
            df, ["node"], "peer", lowest=Measure(F.min(peer), F.min)
        )

    while True:
        edges = materialize(edges.distinct())
        symmetric_edges = edges.union(edges.select(peer, node))
        # In a star, a node with a smaller peer has no other peer.
        violates_star = (F.min(peer) < node) & (F.count("*") > 1)
        if (
            symmetric_edges.groupBy(node)
            .agg(violates_star.alias("unsettled"))
            .filter("unsettled")
            .isEmpty()
        ):
            return edges
        large_star = (
            with_min_peer(symmetric_edges)
            .filter(peer > node)
            .select(peer.alias("node"), F.least(min_peer, node).alias("peer"))
        )
        small_star = with_min_peer(materialize(large_star.distinct()))
        edges = small_star.select(
            F.when(peer == min_peer, node).otherwise(peer).alias("node"),
            min_peer.alias("peer"),
        )


@contextmanager
def _flow_graph(edges: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield nodes with their ``salts`` count and ``loop`` weight, and cached edges partitioned by source and salt."""
    with_degree = with_group_totals(
        edges, ["source"], "target", degree=Measure(F.count("*"), F.sum)
    )
    edges = materialize(
        with_degree.withColumn("salts", F.ceil(F.col("degree") / _EDGES_PER_SALT)).drop(
            "degree"
        )
    )
    self_loop_weight = F.when(
        F.col("source") == F.col("target"), F.col("weight")
    ).otherwise(0.0)
    endpoints = edges.select(
        F.col("source").alias("node"), "salts", self_loop_weight.alias("loop")
    )
    endpoints = endpoints.union(edges.select("target", F.lit(0), F.lit(0.0)))
    nodes = materialize(
        endpoints.groupBy("node").agg(
            F.max("salts").alias("salts"), F.max("loop").alias("loop")
        )
    )
    salt = F.pmod(F.xxhash64("target"), F.col("salts"))
    salted_edges = (
        edges.select("source", salt.alias("salt"), "target", "weight")
        .repartition("source", "salt")
        .persist()
    )
    try:
        yield nodes, salted_edges
    finally:
        salted_edges.unpersist()


def _with_inflow(state: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``inflow``: the weighted sum of source values over each node's incoming edges."""
    source_values = state.filter((F.col("salts") > 0) & (F.col("value") > 0)).select(
        F.col("node").alias("source"),
        F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt"),
        "value",
    )
    contributions = edges.join(source_values, ["source", "salt"]).select(
        F.col("target").alias("node"),
        (F.col("value") * F.col("weight")).alias("inflow"),
    )
    return (
        state.withColumn("inflow", F.lit(0.0))
        .unionByName(contributions, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            *[F.max(name).alias(name) for name in ("salts", "loop", "value")],
            F.sum("inflow").alias("inflow")
        )
    )


def _next_state(state: DataFrame, value: Column) -> DataFrame:
    return materialize(state.select("node", "salts", "loop", value.alias("value")))
