"""Combined timeline of login, order and payment alerts."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwatch.functions.time import floor_to, seconds_to_millis, to_millis
from shopwatch.operators.matching import LEFT
from shopwatch.plans.logins.failures import find_warnings, read_attempts
from shopwatch.plans.orders.lifecycle import (
    PAYMENT_TIMEOUT_SECONDS,
    match_creates_to_payments,
    read_order_events,
)
from shopwatch.plans.payments.reconciliation import (
    MATCH_TOLERANCE_SECONDS,
    flag_matches,
    read_payments_and_receipts,
)

ALERT_KINDS = (
    "login_warnings",
    "order_timeouts",
    "unmatched_pays",
    "unmatched_receipts",
)


def alert_dashboard(
    spark: SparkSession, data_dir: str, interval: str = "5 minutes"
) -> DataFrame:
    """Count alerts by kind per tumbling window, using the earliest time each alert can be raised."""
    login_warning, order_timeout, unmatched_payment, unmatched_receipt = map(
        F.lit, ALERT_KINDS
    )
    warnings = find_warnings(read_attempts(spark, data_dir))
    timeouts = match_creates_to_payments(read_order_events(spark, data_dir)).filter(
        F.col("pay_time").isNull()
    )
    unmatched = flag_matches(read_payments_and_receipts(spark, data_dir)).filter(
        ~F.col("matched")
    )
    alerts = [
        warnings.select(login_warning, "last_fail_time"),
        timeouts.select(order_timeout, F.col("create_time") + PAYMENT_TIMEOUT_SECONDS),
        unmatched.select(
            F.when(F.col("side") == LEFT, unmatched_payment).otherwise(
                unmatched_receipt
            ),
            F.col("event_time") + MATCH_TOLERANCE_SECONDS,
        ),
    ]
    interval_ms = to_millis(interval)
    return (
        reduce(DataFrame.union, alerts)
        .toDF("kind", "raised_at")
        .groupBy(
            (floor_to(seconds_to_millis("raised_at"), interval_ms) + interval_ms).alias(
                "window_end"
            )
        )
        .agg(*[F.count_if(F.col("kind") == kind).alias(kind) for kind in ALERT_KINDS])
    )
