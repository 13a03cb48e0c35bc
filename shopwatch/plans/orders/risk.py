"""Timeout risk prediction for orders that are still unpaid shortly after creation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwatch.functions.time import (
    seconds_to_millis,
    cyclical_time_features,
    to_seconds,
)
from shopwatch.operators.matching import with_lookback_totals
from shopwatch.operators.models import fit_logistic_regression
from shopwatch.plans.orders.lifecycle import (
    PAYMENT_TIMEOUT_SECONDS,
    match_creates_to_payments,
    read_order_events,
)
from shopwatch.session import materialize

# Event types that can occur around order creation and help predict payment.
_FEATURE_EVENT_TYPES = ("create", "pay", "modify", "coupon", "pay_failed", "cancel")


def order_timeout_risk(
    spark: SparkSession,
    data_dir: str,
    after: str = "1 minute",
    test_period: str = "1 day",
) -> DataFrame:
    """Predict the timeout probability of each create event in the last ``test_period`` still unpaid at ``after``.

    Features are the time of day and the order's events up to prediction time. The model is trained on create
    events whose outcome was known before the test period began. ``timed_out`` is the ground-truth label.
    """
    delay_seconds = to_seconds(after)
    test_seconds = to_seconds(test_period)
    events = read_order_events(spark, data_dir)
    max_event_time = events.agg(F.max("event_time")).first()[0] or 0
    create_time = F.col("create_time")
    pay_time = F.col("pay_time")
    unpaid = materialize(
        match_creates_to_payments(events)
        .filter(
            (create_time <= max_event_time - PAYMENT_TIMEOUT_SECONDS)
            & (pay_time.isNull() | (pay_time - create_time >= delay_seconds))
        )
        .select(
            "order_id",
            "create_seq",
            "create_time",
            pay_time.isNull().alias("timed_out"),
            (create_time + delay_seconds - 1).alias("event_time"),
        )
    )
    event_counts = {
        event_type: F.count_if(F.col("event_type") == event_type)
        for event_type in _FEATURE_EVENT_TYPES
    }
    samples = materialize(
        with_lookback_totals(
            unpaid,
            events,
            "order_id",
            "event_time",
            delay_seconds + PAYMENT_TIMEOUT_SECONDS,
            "create_seq",
            event_counts,
        )
    )

    features = [
        *[
            F.col(event_type) > 0
            for event_type in _FEATURE_EVENT_TYPES
            if event_type != "create"
        ],
        *[F.log1p(event_type) for event_type in _FEATURE_EVENT_TYPES],
        *cyclical_time_features(seconds_to_millis("create_time")),
    ]
    risk = fit_logistic_regression(
        samples.filter(
            create_time <= max_event_time - test_seconds - PAYMENT_TIMEOUT_SECONDS
        ),
        features,
        F.col("timed_out"),
    )
    return samples.filter(create_time > max_event_time - test_seconds).select(
        "order_id", "create_seq", "timed_out", risk.alias("risk")
    )
