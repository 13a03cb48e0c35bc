"""Batch reconciliation of payments and receipts.

A payment is any order event with a transaction ID. It matches a receipt with exactly the same ID
whose event time is at most 3 seconds earlier or later.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwatch.functions.time import time_between, to_seconds
from shopwatch.operators.graphs import linked_groups
from shopwatch.operators.matching import (
    LEFT,
    MATCH,
    UNMATCHED_LEFT,
    match_all_pairs,
    match_one_to_one,
    union_sides,
    with_match_flag,
    with_nearest_right,
)
from shopwatch.operators.ordering import max_before, scan
from shopwatch.plans.common import DISORDER
from shopwatch.plans.orders.lifecycle import (
    match_creates_to_payments,
    read_order_events,
)
from shopwatch.session import materialize, new_run_dir
from shopwatch.sources.feeds import drop_nulls, read_table
from shopwatch.sources.tables import JobFolder

MATCH_TOLERANCE = "3 seconds"
MATCH_TOLERANCE_SECONDS = to_seconds(MATCH_TOLERANCE)
# The matching job uses the same watermark delay for both feeds.
MATCH_WATERMARK_DELAY = DISORDER["receipt_events"]
FEEDS = ("order_events", "receipt_events")
OUTCOMES = ("match", "unmatched_pay", "unmatched_receipt")


def has_transaction() -> Column:
    """Return a predicate that matches rows with a ``tx_id``; a missing ID is null or an empty string."""
    return F.col("tx_id") != ""


def union_payments_and_receipts(
    order_events: DataFrame, receipt_events: DataFrame
) -> DataFrame:
    """Union payments (left side) and receipts (right side), dropping rows with a null ``event_time``."""
    payments = order_events.filter(has_transaction()).drop("event_type")
    return drop_nulls(union_sides(payments, receipt_events), "event_time")


def read_payments_and_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read payments and receipts into one DataFrame, tagged by ``side``."""
    return union_payments_and_receipts(
        read_table(spark, data_dir, "order_events"),
        read_table(spark, data_dir, "receipt_events"),
    )


def flag_matches(events: DataFrame) -> DataFrame:
    """Add a boolean ``matched`` column to payments and receipts."""
    return with_match_flag(
        events, "tx_id", "event_time", MATCH_TOLERANCE_SECONDS, tie=["seq"]
    )


def to_payment_matches(outcomes: DataFrame) -> DataFrame:
    """Map a matching operator's output to payment-specific column names and outcome labels."""
    match, unmatched_payment, unmatched_receipt = OUTCOMES
    outcome = F.col("outcome")
    outcome_label = (
        F.when(outcome == MATCH, match)
        .when(outcome == UNMATCHED_LEFT, unmatched_payment)
        .otherwise(unmatched_receipt)
    )
    return outcomes.select(
        outcome_label.alias("outcome"),
        "tx_id",
        F.col("left.seq").alias("pay_seq"),
        "left.order_id",
        F.col("left.event_time").alias("pay_time"),
        F.col("right.seq").alias("receipt_seq"),
        "right.pay_channel",
        F.col("right.event_time").alias("receipt_time"),
    )


def reconcile_all_pairs(
    order_events: DataFrame,
    receipt_events: DataFrame,
    folder: str,
    *,
    bound: str = MATCH_TOLERANCE
) -> JobFolder:
    """Write all matching pairs, unmatched payments and unmatched receipts to three outputs.

    Matching is many-to-many: two payments within the tolerance of two receipts produce four matches.
    """
    events = union_payments_and_receipts(order_events, receipt_events)
    outcomes = match_all_pairs(
        events, "tx_id", "event_time", to_seconds(bound, at_least=0), tie=["seq"]
    )
    job_folder = JobFolder(order_events.sparkSession, folder, OUTCOMES)
    job_folder.replace_outputs(
        to_payment_matches(outcomes),
        {name: F.col("outcome") == name for name in OUTCOMES},
    )
    return job_folder


def payment_match_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all payment-receipt pairs with the same ``tx_id`` within 3 seconds, plus unmatched rows."""
    orders = read_table(spark, data_dir, "order_events")
    receipts = read_table(spark, data_dir, "receipt_events")
    return reconcile_all_pairs(
        orders, receipts, new_run_dir(spark, "payment_pairs")
    ).read()


def payment_unmatched_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched rows, marked ``final`` if both feeds have passed the row's deadline, else ``waiting``."""
    orders = read_table(spark, data_dir, "order_events")
    receipts = read_table(spark, data_dir, "receipt_events")
    deadline = (
        F.col("event_time")
        + MATCH_TOLERANCE_SECONDS
        + to_seconds(MATCH_WATERMARK_DELAY)
    )
    orders_past_deadline, receipts_past_deadline = (
        deadline <= feed.agg(F.max("event_time")).scalar()
        for feed in (orders, receipts)
    )
    return (
        flag_matches(union_payments_and_receipts(orders, receipts))
        .filter(~F.col("matched"))
        .select(
            F.when(F.col("side") == LEFT, "pay").otherwise("receipt").alias("side"),
            "seq",
            "tx_id",
            "event_time",
            F.when(orders_past_deadline & receipts_past_deadline, "final")
            .otherwise("waiting")
            .alias("status"),
        )
    )


def payment_match_late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-to-one matches that the streaming job misses or wrongly emits by dropping late data.

    A ``missed`` pair exists only when late rows are included. A ``spurious`` pair exists only when they
    are excluded, because a late row would replace its payment or receipt. As in the streaming job, the
    watermark follows the slower feed; ``seq`` defines the arrival order across both feeds.
    """
    event_time = F.col("event_time")
    is_order_event = F.col("side") == LEFT
    feeds = [
        drop_nulls(read_table(spark, data_dir, feed), "event_time").select(
            "tx_id", event_time, "seq"
        )
        for feed in FEEDS
    ]
    max_event_times = {
        "orders_clock": max_before(F.when(is_order_event, event_time)),
        "receipts_clock": max_before(F.when(~is_order_event, event_time)),
    }
    late_for_orders, late_for_receipts = (
        time_between(event_time, F.col(name)) > to_seconds(MATCH_WATERMARK_DELAY)
        for name in max_event_times
    )
    arrivals = scan(union_sides(*feeds), [], ["seq", "side"], max_event_times).filter(
        has_transaction()
    )
    events = materialize(
        arrivals.withColumn(
            "on_time", F.coalesce(~(late_for_orders & late_for_receipts), F.lit(True))
        ).drop(*max_event_times)
    )

    def get_weighted_matches(df: DataFrame, weight: int) -> DataFrame:
        outcomes = match_one_to_one(
            df, "tx_id", "event_time", MATCH_TOLERANCE_SECONDS, tie=["seq"]
        )
        matches = outcomes.filter(F.col("outcome") == MATCH).select(
            "tx_id", "left.seq", "right.seq", F.lit(weight)
        )
        return matches.toDF("tx_id", "pay_seq", "receipt_seq", "weight")

    grouped_matches = (
        get_weighted_matches(events, 1)
        .union(get_weighted_matches(events.filter("on_time"), -1))
        .groupBy("tx_id", "pay_seq", "receipt_seq")
    )
    correction = F.when(F.sum("weight") > 0, "missed").when(
        F.sum("weight") < 0, "spurious"
    )
    return drop_nulls(grouped_matches.agg(correction.alias("correction")), "correction")


def unmatched_second_pass(
    spark: SparkSession, data_dir: str, bound: str = "1 day"
) -> DataFrame:
    """Match each unmatched payment to the nearest unmatched receipt on ``tx_id``, within a wider ``bound``."""
    unmatched = materialize(
        flag_matches(read_payments_and_receipts(spark, data_dir))
        .filter(~F.col("matched"))
        .select("tx_id", "event_time", "side", "seq", "order_id")
    )
    pay_time = F.col("event_time")
    prev_receipt = F.col("before")
    next_receipt = F.col("after")
    next_is_nearer = (
        next_receipt["event_time"] - pay_time < pay_time - prev_receipt["event_time"]
    )
    nearest = F.when(next_is_nearer, next_receipt).otherwise(
        F.coalesce(prev_receipt, next_receipt)
    )
    receipt = F.when(
        F.abs(nearest["event_time"] - pay_time) <= to_seconds(bound), nearest
    )
    return with_nearest_right(unmatched, "tx_id", "event_time", "seq").select(
        F.col("seq").alias("pay_seq"),
        "order_id",
        "tx_id",
        pay_time.alias("pay_time"),
        F.when(receipt.isNull(), "missing").otherwise("recovered").alias("outcome"),
        receipt["seq"].alias("receipt_seq"),
        (receipt["event_time"] - pay_time).alias("delay_seconds"),
    )


def order_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each create event to its payment and provider receipt, and derive its settlement status."""
    creates = materialize(match_creates_to_payments(read_order_events(spark, data_dir)))
    receipts = drop_nulls(
        read_table(spark, data_dir, "receipt_events"), "event_time"
    ).filter(has_transaction())
    # Shift each payment to the start of its tolerance window so a forward as-of lookup finds the earliest receipt.
    shifted_payments = creates.filter(has_transaction()).withColumns(
        {
            "event_time": F.col("pay_time") - MATCH_TOLERANCE_SECONDS,
            "seq": F.col("create_seq"),
        }
    )
    candidates = with_nearest_right(
        union_sides(shifted_payments, receipts), "tx_id", "event_time", "seq"
    )
    receipt = F.when(
        F.col("after.event_time") <= F.col("pay_time") + MATCH_TOLERANCE_SECONDS,
        F.col("after"),
    )
    enriched_creates = candidates.select(
        *creates.columns,
        receipt["event_time"].alias("receipt_time"),
        receipt["pay_channel"].alias("pay_channel")
    )
    status = (
        F.when(F.col("pay_time").isNull(), "timeout")
        .when(F.col("receipt_time").isNull(), "no_receipt")
        .otherwise("settled")
    )
    without_transaction = creates.filter(~F.coalesce(has_transaction(), F.lit(False)))
    return enriched_creates.unionByName(
        without_transaction, allowMissingColumns=True
    ).select(
        "order_id",
        "create_seq",
        status.alias("status"),
        "pay_time",
        "tx_id",
        "receipt_time",
        "pay_channel",
    )


def payment_tangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of orders that share transactions and so cannot be reconciled individually."""
    edges = drop_nulls(read_table(spark, data_dir, "order_events"), "order_id").filter(
        has_transaction()
    )
    components = linked_groups(edges, "order_id", "tx_id").toDF(
        "order_id", "tangle_id", "tangle_orders", "tangle_transactions"
    )
    return components.filter(F.col("tangle_orders") > 1)
