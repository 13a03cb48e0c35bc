"""Batch queries on order payment timeouts.

A create event counts as paid if the next payment for the same order occurs less than 15 minutes later.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwatch.functions.time import floor_to, seconds_to_millis, to_seconds, utc_date
from shopwatch.operators.ordering import following, previous, scan
from shopwatch.operators.patterns import followed_by
from shopwatch.plans.common import with_on_time
from shopwatch.session import materialize
from shopwatch.sources.feeds import EVENT_ORDER, drop_nulls, read_table

PAYMENT_TIMEOUT = "15 minutes"
PAYMENT_TIMEOUT_SECONDS = to_seconds(PAYMENT_TIMEOUT)


def is_create() -> Column:
    """Return a predicate that matches order creation events."""
    return F.col("event_type") == "create"


def is_payment() -> Column:
    """Return a predicate that matches payment events."""
    return F.col("event_type") == "pay"


def read_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read order events, dropping rows with a null ``order_id`` or ``event_time``."""
    return drop_nulls(
        read_table(spark, data_dir, "order_events"), "order_id", "event_time"
    )


def match_creates_to_payments(
    events: DataFrame, within: int | None = PAYMENT_TIMEOUT_SECONDS
) -> DataFrame:
    """Match each create event to its next payment; ``pay_time`` is null if none occurs ``within`` the limit."""
    return followed_by(
        events,
        ["order_id"],
        EVENT_ORDER,
        is_create(),
        is_payment(),
        within,
        keep=["tx_id"],
    ).select(
        "order_id",
        F.col("seq").alias("create_seq"),
        F.col("event_time").alias("create_time"),
        F.col("follower.event_time").alias("pay_time"),
        "follower.tx_id",
    )


def order_timeout_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each create event as ``paid``, ``timeout`` or ``pending`` as of the latest event time."""
    events = read_order_events(spark, data_dir)
    max_event_time = events.agg(F.max("event_time")).scalar()
    status = (
        F.when(F.col("pay_time").isNotNull(), "paid")
        .when(
            F.col("create_time") + PAYMENT_TIMEOUT_SECONDS <= max_event_time, "timeout"
        )
        .otherwise("pending")
    )
    return match_creates_to_payments(events).select(
        "order_id", "create_seq", "create_time", "pay_time", status.alias("status")
    )


def order_timeout_late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corrections for create events that the streaming job gets wrong by dropping late data.

    ``false_timeout`` means the order was paid in time but the payment event arrived late. ``unreported``
    means the create event itself arrived late; its ``pay_time`` is null if it timed out. As in the
    streaming job, rows with a null ``order_id`` do not advance the watermark.
    """
    flagged_events = with_on_time("order_events", read_order_events(spark, data_dir))
    events = materialize(
        flagged_events.filter(is_create() | is_payment()).select(
            "order_id", *EVENT_ORDER, "event_type", "on_time"
        )
    )
    event_time = F.col("event_time")
    on_time = F.col("on_time")
    next_payments = {
        "any_pay": following(F.when(is_payment(), event_time)),
        "live_pay": following(F.when(is_payment() & on_time, event_time)),
    }
    pay_time, streaming_pay_time = (
        F.when(F.col(name) - event_time < PAYMENT_TIMEOUT_SECONDS, F.col(name))
        for name in next_payments
    )
    correction = F.when(~on_time, "unreported").when(
        pay_time.isNotNull() & streaming_pay_time.isNull(), "false_timeout"
    )
    return (
        scan(events, ["order_id"], EVENT_ORDER, next_payments)
        .filter(is_create() & correction.isNotNull())
        .select(
            "order_id",
            F.col("seq").alias("create_seq"),
            event_time.alias("create_time"),
            pay_time.alias("pay_time"),
            correction.alias("correction"),
        )
    )


def order_sequence_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequence violations the timeout job ignores: repeated creates and repeated, orphaned or overdue payments."""
    event_time = F.col("event_time")
    last_create_time = F.col("last_create")
    last_pay_time = F.col("last_pay")
    previous_times = {
        "last_create": previous(F.when(is_create(), event_time)),
        "last_pay": previous(F.when(is_payment(), event_time)),
    }
    violation_conditions = {
        "repeated_create": is_create() & last_create_time.isNotNull(),
        "repeated_pay": is_payment() & last_pay_time.isNotNull(),
        "pay_without_create": is_payment() & last_create_time.isNull(),
        "pay_after_timeout": is_payment()
        & (event_time - last_create_time >= PAYMENT_TIMEOUT_SECONDS),
    }
    violation = F.explode(
        F.array(
            *[
                F.when(condition, name)
                for name, condition in violation_conditions.items()
            ]
        )
    )
    events = read_order_events(spark, data_dir).filter(is_create() | is_payment())
    return drop_nulls(
        scan(events, ["order_id"], EVENT_ORDER, previous_times).select(
            "seq", violation.alias("fault"), "order_id", "event_time"
        ),
        "fault",
    )


def open_orders_timeline(
    spark: SparkSession, data_dir: str, every: str = "5 minutes"
) -> DataFrame:
    """Count the create events and distinct orders awaiting payment at each interval boundary."""
    interval_seconds = to_seconds(every)
    closed_at = F.coalesce("pay_time", F.col("create_time") + PAYMENT_TIMEOUT_SECONDS)
    first_boundary = floor_to(
        F.col("create_time") + interval_seconds - 1, interval_seconds
    )
    boundaries = F.when(
        first_boundary < closed_at,
        F.sequence(
            first_boundary, closed_at - 1, F.lit(interval_seconds).cast("bigint")
        ),
    )
    return (
        match_creates_to_payments(read_order_events(spark, data_dir))
        .select("order_id", F.explode(boundaries).alias("mark"))
        .filter(seconds_to_millis("mark").isNotNull())
        .groupBy(seconds_to_millis("mark").alias("mark_ms"))
        .agg(
            F.count("*").alias("open_creates"),
            F.count_distinct("order_id").alias("open_orders"),
        )
    )


def approx_pay_delay_quantiles(
    spark: SparkSession, data_dir: str, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate payment delay percentiles per UTC creation date, to help tune the payment timeout.

    No timeout is applied. The percentiles come from a mergeable sketch with a rank error of 0.01%.
    """
    delay = (F.col("pay_time") - F.col("create_time")).cast("double")
    quantiles = F.percentile_approx(delay, [pct / 100 for pct in percentiles], 10_000)
    percentile_structs = [
        F.struct(
            F.lit(pct).alias("pct"), F.col("quantiles")[index].alias("delay_seconds")
        )
        for index, pct in enumerate(percentiles)
    ]
    return (
        drop_nulls(
            match_creates_to_payments(read_order_events(spark, data_dir), within=None),
            "pay_time",
        )
        .groupBy(utc_date(seconds_to_millis("create_time")).alias("event_date"))
        .agg(F.count("*").alias("delay_count"), quantiles.alias("quantiles"))
        .select("event_date", "delay_count", F.inline(F.array(*percentile_structs)))
        .select("event_date", "pct", "delay_count", "delay_seconds")
    )
