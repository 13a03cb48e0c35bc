"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm converges
in few iterations even on long chains, and no step collects all of a node's neighbours in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwatch.llm.steps import Store, salted_join


def connected_components(pairs: DataFrame, store: Store) -> DataFrame:
    """Given (``node``, ``peer``) edges, return each ``node`` with the smallest node in its component as ``root``.

    Root nodes are omitted from the output.
    """
    node = F.col("node")
    peer = F.col("peer")
    min_peer = F.col("lowest")

    def aggregate_peers(edges: DataFrame) -> DataFrame:
        return store(
            edges.groupBy(node).agg(
                F.min(peer).alias("lowest"), F.count("*").alias("count")
            )
        )

    # Edges always point from the larger node to the smaller.
    edges = pairs.filter(node != peer).select(
        F.greatest(node, peer).alias("node"), F.least(node, peer).alias("peer")
    )
    while True:
        edges = store(edges.distinct())
        reversed_edges = edges.select(peer.alias("node"), node.alias("peer"))
        peer_stats = aggregate_peers(edges.union(reversed_edges))
        # Converged once every component is a star: any node with a smaller neighbour has degree 1.
        if peer_stats.filter((min_peer < node) & (F.col("count") > 1)).isEmpty():
            return edges.withColumnRenamed("peer", "root")
        large_star = salted_join(reversed_edges, peer_stats, "node", "peer")
        edges = store(
            large_star.select(
                peer.alias("node"), F.least(min_peer, node).alias("peer")
            ).distinct()
        )
        small_star = salted_join(edges, aggregate_peers(edges), "node", "peer")
        edges = small_star.select(
            F.when(peer == min_peer, node).otherwise(peer).alias("node"),
            min_peer.alias("peer"),
        )
