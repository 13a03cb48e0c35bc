"""Cluster client IPs by traffic pattern."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwatch.functions.time import MINUTE_MS, floor_to
from shopwatch.operators.models import fit_kmeans
from shopwatch.plans.traffic.requests import read_requests
from shopwatch.session import materialize


def client_traffic_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 5
) -> DataFrame:
    """Cluster client IPs by traffic pattern to separate bots from shoppers.

    Clusters are numbered from least to most active. Since most IPs share a feature vector with many
    others, k-means runs on the distinct vectors, weighted by their number of IPs.
    """
    feature_aggs = {
        "hit_count": F.count("*"),
        "url_count": F.count_distinct("url"),
        "post_count": F.count_if(F.col("http_method") == "POST"),
        "active_slots": F.count_distinct(
            floor_to(F.col("event_time_ms"), 5 * MINUTE_MS)
        ),
    }
    client_features = materialize(
        read_requests(spark, data_dir, key="ip")
        .groupBy("ip")
        .agg(*[expr.alias(name) for name, expr in feature_aggs.items()])
    )
    distinct_features = client_features.groupBy(*feature_aggs).agg(
        F.count("*").alias("addresses")
    )
    return client_features.withColumn(
        "cluster_no",
        fit_kmeans(
            distinct_features,
            [F.log1p(name) for name in feature_aggs],
            F.col("addresses"),
            clusters,
        ),
    )
