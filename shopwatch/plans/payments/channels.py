"""Receipt match rates and outage detection per payment channel."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwatch.functions.time import seconds_to_millis
from shopwatch.operators.matching import RIGHT, with_nearest_match_distance
from shopwatch.operators.windows import Measure, merge_windows, sliding_aggregate
from shopwatch.plans.common import SLIDING_HOUR
from shopwatch.plans.payments.reconciliation import (
    flag_matches,
    read_payments_and_receipts,
)


def channel_match_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of unmatched receipts, an outage indicator, per channel and one-hour sliding window."""
    receipts = flag_matches(read_payments_and_receipts(spark, data_dir)).filter(
        F.col("side") == RIGHT
    )
    measures = {
        "receipt_count": Measure(F.count("*"), F.sum),
        "unmatched_count": Measure(F.count_if(~F.col("matched")), F.sum),
    }
    receipt_counts = sliding_aggregate(
        receipts,
        ["pay_channel"],
        seconds_to_millis("event_time"),
        SLIDING_HOUR,
        measures,
    )
    return receipt_counts.withColumn(
        "unmatched_share", F.col("unmatched_count") / F.col("receipt_count")
    )


def channel_outages(
    spark: SparkSession, data_dir: str, min_unmatched: int = 5, min_share: float = 0.5
) -> DataFrame:
    """Merge a channel's consecutive windows with an unmatched share of at least ``min_share`` into one incident.

    ``min_unmatched`` prevents a few unmatched receipts in a low-volume window from counting as an outage.
    """
    is_outage = (F.col("unmatched_count") >= min_unmatched) & (
        F.col("unmatched_share") >= min_share
    )
    return merge_windows(
        channel_match_health(spark, data_dir).filter(is_outage),
        ["pay_channel"],
        SLIDING_HOUR,
        peak_unmatched=F.max("unmatched_count"),
        peak_share=F.max("unmatched_share"),
    )


def match_bound_sweep(
    spark: SparkSession, data_dir: str, bounds: Sequence[int] = (0, 1, 3, 10, 60, 3600)
) -> DataFrame:
    """Compute each channel's receipt match rate for each of ``bounds``, to help tune the match tolerance."""
    events = with_nearest_match_distance(
        read_payments_and_receipts(spark, data_dir), "tx_id", "event_time", tie=["seq"]
    )
    counts_per_bound = [
        F.struct(
            F.lit(bound).alias("bound_seconds"),
            F.count("*").alias("receipt_count"),
            F.count_if(F.col("distance") <= bound).alias("matched_count"),
        )
        for bound in bounds
    ]
    return (
        events.filter(F.col("side") == RIGHT)
        .groupBy("pay_channel")
        .agg(F.array(*counts_per_bound).alias("per_bound"))
        .select("pay_channel", F.inline("per_bound"))
        .withColumn("matched_share", F.col("matched_count") / F.col("receipt_count"))
    )
