"""Page-to-page navigation path analysis.

A transition is a pair of consecutive page requests from the same IP, at most 30 minutes apart.
Asset requests between the two are ignored.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwatch.functions.time import to_millis
from shopwatch.operators.graphs import page_rank, reach_probability
from shopwatch.operators.ordering import following, scan
from shopwatch.operators.skew import with_group_totals
from shopwatch.operators.windows import Measure
from shopwatch.plans.traffic.requests import (
    EVENT_ORDER_MS,
    SESSION_GAP,
    is_page,
    read_requests,
)
from shopwatch.session import materialize
from shopwatch.sources.feeds import drop_nulls


def count_transitions(requests: DataFrame) -> DataFrame:
    """Count page requests by current page (``source``) and next page (``target``).

    ``target`` is null for the last page of a session. The result is materialized.
    """
    page_views = scan(
        requests.filter(is_page()),
        ["ip"],
        EVENT_ORDER_MS,
        {"next": following(F.struct("event_time_ms", "url"))},
    )
    target = F.when(
        F.col("next.event_time_ms") - F.col("event_time_ms") <= to_millis(SESSION_GAP),
        F.col("next.url"),
    )
    return materialize(
        page_views.groupBy(F.col("url").alias("source"), target.alias("target")).agg(
            F.count("*").alias("moves")
        )
    )


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page pair's transition count and its share of the source page's outgoing transitions."""
    transitions = _add_transition_weights(
        drop_nulls(
            count_transitions(read_requests(spark, data_dir, key="ip")), "target"
        )
    )
    return transitions.toDF("from_url", "to_url", "step_count", "step_share")


def page_importance(
    spark: SparkSession, data_dir: str, damping: float = 0.85
) -> DataFrame:
    """Score pages by PageRank over the observed transitions rather than by raw request count."""
    transitions = _add_transition_weights(
        drop_nulls(
            count_transitions(read_requests(spark, data_dir, key="ip")), "target"
        )
    )
    return page_rank(transitions, damping).toDF("url", "importance")


def checkout_reach_probability(
    spark: SparkSession, data_dir: str, target: str = "/checkout.html", moves: int = 10
) -> DataFrame:
    """Compute the probability of reaching ``target`` from each page within ``moves`` transitions."""
    transition_counts = count_transitions(read_requests(spark, data_dir, key="ip"))
    probabilities = reach_probability(
        drop_nulls(_add_transition_weights(transition_counts), "target"), target, moves
    )
    all_pages = transition_counts.select(
        F.col("source").alias("node"),
        (F.col("source") == target).cast("double").alias("value"),
    )
    return (
        all_pages.union(probabilities)
        .groupBy(F.col("node").alias("url"))
        .agg(F.max("value").alias("reach_probability"))
    )


def _add_transition_weights(transition_counts: DataFrame) -> DataFrame:
    totals = with_group_totals(
        transition_counts, ["source"], "target", total=Measure(F.sum("moves"), F.sum)
    )
    return totals.select(
        "source", "target", "moves", (F.col("moves") / F.col("total")).alias("weight")
    )
