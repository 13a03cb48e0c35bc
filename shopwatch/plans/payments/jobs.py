"""Streaming jobs for payments and receipts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopwatch.functions.time import to_seconds
from shopwatch.operators.matching import LEFT, RIGHT
from shopwatch.plans.common import run_to_end, typed_input
from shopwatch.plans.payments.reconciliation import (
    MATCH_TOLERANCE,
    MATCH_TOLERANCE_SECONDS,
    MATCH_WATERMARK_DELAY,
    OUTCOMES,
    to_payment_matches,
    has_transaction,
    union_payments_and_receipts,
)
from shopwatch.session import new_run_dir
from shopwatch.sources.feeds import read_stream
from shopwatch.sources.tables import Table
from shopwatch.streaming.buffers import RowBuffer
from shopwatch.streaming.jobs import EventTimeJob
from shopwatch.streaming.steps import resolve_matches
from shopwatch.streaming.upserts import start_upserts


def payment_matches(
    order_events: DataFrame,
    receipt_events: DataFrame,
    *,
    bound: str = MATCH_TOLERANCE,
    disorder: str = MATCH_WATERMARK_DELAY,
    on_error: str = "quarantine",
) -> EventTimeJob:
    """Build a job that matches payments to receipts one-to-one on ``tx_id`` and reports unmatched rows.

    Every payment and receipt appears exactly once. The watermark follows the slower feed, so a
    lagging feed delays results but causes no false alerts.
    """
    tolerance_seconds = to_seconds(bound, at_least=0)
    common_cols = ("tx_id", "seq", "event_time")
    payments = typed_input(
        "order_events",
        order_events,
        *common_cols,
        "order_id",
        wanted=has_transaction(),
        disorder=disorder,
        side=F.lit(LEFT),
    )
    receipts = typed_input(
        "receipt_events",
        receipt_events,
        *common_cols,
        "pay_channel",
        wanted=F.lit(True),
        disorder=disorder,
        side=F.lit(RIGHT),
    )
    return EventTimeJob(
        name="payment_matches",
        inputs=[payments, receipts],
        buffer=RowBuffer(),
        rules=lambda events, step: to_payment_matches(
            resolve_matches(events, "tx_id", tolerance_seconds, step)
        ),
        outputs={outcome: F.col("outcome") == outcome for outcome in OUTCOMES},
        settings={"bound_seconds": tolerance_seconds},
        on_error=on_error,
    )


def ledger_table(spark: SparkSession, folder: str) -> Table:
    """Return the ledger table, which holds the current row for each ``tx_id``."""
    return Table(spark, folder, key=["tx_id"])


def start_payment_ledger(
    order_events: DataFrame,
    receipt_events: DataFrame,
    folder: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Start upserting a ledger in ``folder`` that tracks missing, delayed and duplicate payments and receipts.

    A transaction's status is updated whenever its payment or receipt arrives, with no lateness limit.
    """
    is_payment = F.col("side") == LEFT
    event_time = F.col("event_time")
    status = (
        F.when(F.col("receipt_count") == 0, "pay_only")
        .when(F.col("pay_count") == 0, "receipt_only")
        .when(
            F.abs(F.col("first_pay_time") - F.col("first_receipt_time"))
            <= MATCH_TOLERANCE_SECONDS,
            "matched",
        )
        .otherwise("apart")
    )
    ledger = (
        union_payments_and_receipts(order_events, receipt_events)
        .filter(has_transaction())
        .groupBy("tx_id")
        .agg(
            F.count_if(is_payment).alias("pay_count"),
            F.count_if(~is_payment).alias("receipt_count"),
            F.min(F.when(is_payment, event_time)).alias("first_pay_time"),
            F.min(F.when(~is_payment, event_time)).alias("first_receipt_time"),
        )
        .withColumn("status", status)
    )
    return start_upserts(
        ledger, ledger_table(order_events.sparkSession, folder), every=every
    )


def payment_match_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming one-to-one match with a 3-second tolerance and return matched and unmatched rows."""
    return run_to_end(
        payment_matches(
            read_stream(spark, data_dir, "order_events"),
            read_stream(spark, data_dir, "receipt_events"),
        )
    )


def payment_ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert both streams into the transaction ledger and return its final contents."""
    folder = new_run_dir(spark, "payment_ledger")
    orders = read_stream(spark, data_dir, "order_events")
    receipts = read_stream(spark, data_dir, "receipt_events")
    start_payment_ledger(orders, receipts, folder).awaitTermination()
    return ledger_table(spark, folder).read()
