"""Streaming jobs for order events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopwatch.functions.time import SECOND_MS, to_seconds
from shopwatch.operators.windows import (
    Measure,
    SlidingWindow,
    aggregate_panes,
    merge_panes,
)
from shopwatch.plans.common import DISORDER, run_to_end, typed_input
from shopwatch.plans.orders.lifecycle import PAYMENT_TIMEOUT, is_create, is_payment
from shopwatch.session import new_run_dir
from shopwatch.sources.feeds import EVENT_ORDER, drop_nulls, read_stream
from shopwatch.sources.tables import Table
from shopwatch.streaming.buffers import RowBuffer
from shopwatch.streaming.inputs import JobInput
from shopwatch.streaming.jobs import EventTimeJob
from shopwatch.streaming.steps import (
    TIME_COLUMN,
    Step,
    get_closing_panes,
    resolve_starts,
)
from shopwatch.streaming.upserts import start_upserts

# Values of the `result_msg` column.
PAID_MESSAGE = "pay successfully"
TIMEOUT_MESSAGE = "timeout"


def order_timeouts(
    order_events: DataFrame,
    *,
    bound: str = PAYMENT_TIMEOUT,
    disorder: str = DISORDER["order_events"],
    on_error: str = "quarantine",
) -> EventTimeJob:
    """Build a job that classifies orders as paid less than ``bound`` after creation or timed out.

    A timeout is emitted once the watermark passes its deadline. Events of any order ID or type advance the watermark.
    """
    bound_seconds = to_seconds(bound)

    def classify_orders(events: DataFrame, step: Step) -> DataFrame:
        return _resolve_creates(events, bound_seconds, step).select(
            "order_id",
            F.col("seq").alias("create_seq"),
            F.col("event_time").alias("create_time"),
            F.col("follower.event_time").alias("pay_time"),
            F.when(F.col("follower").isNull(), TIMEOUT_MESSAGE)
            .otherwise(PAID_MESSAGE)
            .alias("result_msg"),
        )

    return EventTimeJob(
        name="order_timeouts",
        inputs=[_build_order_input(order_events, disorder)],
        buffer=RowBuffer(),
        rules=classify_orders,
        outputs={
            "paid": F.col("result_msg") == PAID_MESSAGE,
            "timeout": F.col("result_msg") == TIMEOUT_MESSAGE,
        },
        settings={"bound_seconds": bound_seconds},
        on_error=on_error,
    )


def timeout_rates(
    order_events: DataFrame,
    *,
    bound: str = PAYMENT_TIMEOUT,
    window: str = "1 hour",
    slide: str = "5 minutes",
) -> EventTimeJob:
    """Build a job that computes the order timeout rate over sliding windows of creation time.

    Each window is emitted ``bound`` after it ends, once all its orders are paid or timed out.
    """
    bound_ms = to_seconds(bound) * SECOND_MS
    windows = SlidingWindow.of(window, slide)
    measures = {
        "create_count": Measure(F.count("*"), F.sum),
        "timeout_count": Measure(F.count_if(F.col("follower").isNull()), F.sum),
    }

    def compute_rates(events: DataFrame, step: Step) -> DataFrame:
        aggregates = {name: measure.aggregate for name, measure in measures.items()}
        panes = step.reuse(
            aggregate_panes(
                _resolve_creates(events, bound_ms, step),
                [],
                F.col(TIME_COLUMN),
                windows,
                **aggregates,
            )
        )
        totals = merge_panes(
            get_closing_panes(panes, windows, step, wait_ms=bound_ms),
            [],
            windows,
            measures,
        )
        return totals.withColumn(
            "timeout_share", F.col("timeout_count") / F.col("create_count")
        )

    return EventTimeJob(
        name="timeout_rates",
        inputs=[_build_order_input(order_events, DISORDER["order_events"], windows)],
        buffer=RowBuffer(),
        rules=compute_rates,
        outputs={"rates": F.lit(True)},
        settings={
            "bound_ms": bound_ms,
            "window_ms": windows.size_ms,
            "slide_ms": windows.slide_ms,
        },
    )


def order_status_table(spark: SparkSession, folder: str) -> Table:
    """Return the current order status table, keyed by ``order_id``."""
    return Table(spark, folder, key=["order_id"])


def start_order_status(
    order_events: DataFrame, folder: str, *, every: str | None = None
) -> StreamingQuery:
    """Start upserting order status into ``folder``. Out-of-order events never overwrite a newer last event."""
    event_time = F.col("event_time")
    order_status = (
        drop_nulls(order_events, "order_id", "event_time")
        .groupBy("order_id")
        .agg(
            F.min(F.when(is_create(), event_time)).alias("create_time"),
            F.min(F.when(is_payment(), event_time)).alias("pay_time"),
            F.max(F.struct(*EVENT_ORDER, "event_type"))["event_type"].alias(
                "last_event_type"
            ),
            F.max(event_time).alias("last_event_time"),
            F.count("*").alias("event_count"),
        )
    )
    return start_upserts(
        order_status, order_status_table(order_events.sparkSession, folder), every=every
    )


def order_timeout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming job that classifies each create event as paid within 15 minutes or timed out."""
    return run_to_end(order_timeouts(read_stream(spark, data_dir, "order_events")))


def order_timeout_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming job that computes the order timeout rate per one-hour sliding window."""
    return run_to_end(timeout_rates(read_stream(spark, data_dir, "order_events")))


def order_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming upsert and return the current status of every order."""
    folder = new_run_dir(spark, "order_status")
    start_order_status(
        read_stream(spark, data_dir, "order_events"), folder
    ).awaitTermination()
    return order_status_table(spark, folder).read()


def _build_order_input(
    order_events: DataFrame, disorder: str, window: SlidingWindow | None = None
) -> JobInput:
    columns = ("order_id", "seq", "event_type", "event_time")
    event_filter = is_create() | is_payment()
    return typed_input(
        "order_events",
        order_events,
        *columns,
        wanted=event_filter,
        required=("order_id",),
        disorder=disorder,
        window=window,
    )


def _resolve_creates(events: DataFrame, bound: int, step: Step) -> DataFrame:
    return resolve_starts(
        events,
        ["order_id"],
        is_create(),
        is_payment(),
        bound,
        step,
        keep=["event_time"],
    )
