"""Batch backfills and incremental merges for the item ranking and view count tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwatch.functions.parsing import (
    filter_accepted,
    parse_behavior_lines,
    rejected,
    time_overflow_reason,
)
from shopwatch.functions.time import SECOND_MS, seconds_to_millis, to_epoch_seconds
from shopwatch.operators.windows import count_spans, explode_windows
from shopwatch.plans.common import SLIDING_HOUR
from shopwatch.plans.items.views import is_view, rank_items
from shopwatch.session import broadcast_if_small, materialize, new_run_dir
from shopwatch.sources.feeds import read_table
from shopwatch.sources.tables import Table


def backfill_ranking(
    behavior_events: DataFrame,
    folder: str,
    *,
    since: str | None = None,
    until: str | None = None,
) -> Table:
    """Compute and store the item ranking, overwriting windows that have views and preserving the rest.

    ``since`` and ``until`` are inclusive ISO timestamp bounds on the window end. Only events in those
    windows are read, and every window in the range is overwritten, including any that no longer have
    views. The backfill is idempotent: a rerun writes nothing. Views whose window bounds overflow
    64 bits are written to ``quarantine``.
    """
    event_time = F.col("event_time")
    window_end = F.col("window_end")
    in_range = F.lit(True)
    if since:
        behavior_events = behavior_events.filter(
            event_time >= to_epoch_seconds(since) - SLIDING_HOUR.size_ms // SECOND_MS
        )
        in_range &= window_end >= to_epoch_seconds(since) * SECOND_MS
    if until:
        behavior_events = behavior_events.filter(event_time < to_epoch_seconds(until))
        in_range &= window_end <= to_epoch_seconds(until) * SECOND_MS
    ranking_table = Table(behavior_events.sparkSession, folder, key=["window_end"])
    ranked = rank_items(behavior_events).filter(in_range)
    if (since or until) and ranking_table.commits():
        # A full rewrite is cheap: with a few rows per window, the table grows with time, not traffic.
        ranking_table.replace(ranking_table.read().filter(~in_range).union(ranked))
    else:
        ranking_table.upsert(ranked)
    _quarantine_out_of_range(behavior_events, folder)
    return ranking_table


def store_item_counts(behavior_events: DataFrame, folder: str) -> Table:
    """Initialize the table of view counts per item and one-hour sliding window for incremental merges."""
    counts_table = _counts_table(behavior_events.sparkSession, folder)
    # Sort the files by time so that a merge can skip data outside the incoming batch's time range.
    view_counts = explode_windows(
        _view_spans(behavior_events, "view_count").sortWithinPartitions("first_end"),
        SLIDING_HOUR,
    )
    counts_table.replace(
        view_counts.select(
            "item_id", "window_end", "view_count", F.lit("kept").alias("merge_action")
        )
    )
    _quarantine_out_of_range(behavior_events, folder)
    return counts_table


def merge_item_counts(behavior_lines: DataFrame, folder: str, delivery: str) -> Table:
    """Merge the views from a batch of raw lines into the stored counts.

    ``delivery`` is the batch's idempotency key: a batch that was already merged is skipped. Only the
    affected windows are rewritten, and they are committed atomically. Changed rows are marked
    ``inserted`` or ``updated``. Rejected lines are written to ``quarantine``.
    """
    spark = behavior_lines.sparkSession
    counts_table = _counts_table(spark, folder)
    if counts_table.has(delivery):
        return counts_table
    stored = counts_table.read()
    parsed = parse_behavior_lines(behavior_lines).withColumn(
        "reason", _out_of_range_reason(F.col("reason"))
    )
    Table(spark, f"{folder}/quarantine").upsert(
        rejected(parsed, *behavior_lines.columns), delivery
    )

    spans = materialize(_view_spans(filter_accepted(parsed), "new_views"))
    incoming = explode_windows(spans, SLIDING_HOUR)
    stored_in_range = stored.filter(
        F.col("window_end").between(
            *spans.agg(F.min("first_end"), F.max("last_end")).first()
        )
    )
    affected = stored_in_range.join(
        broadcast_if_small(incoming.select("window_end").distinct()),
        "window_end",
        "left_semi",
    )
    old_views = F.col("view_count")
    new_views = F.col("new_views")
    action = (
        F.when(new_views.isNull(), F.col("merge_action"))
        .when(old_views.isNull(), "inserted")
        .otherwise("updated")
    )
    merged = affected.join(
        incoming.hint("merge"), ["window_end", "item_id"], "full"
    ).select(
        "item_id",
        "window_end",
        F.coalesce(old_views + new_views, old_views, new_views).alias("view_count"),
        action.alias("merge_action"),
    )
    counts_table.upsert(merged, delivery)
    return counts_table


def hot_items_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the hot item ranking table from historical events in one batch run and return its rows."""
    events = read_table(spark, data_dir, "behavior_events")
    return backfill_ranking(events, new_run_dir(spark, "hot_items_backfill")).read()


def item_counts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the sliding window view counts, merge in the raw behavior lines and return the result."""
    folder = new_run_dir(spark, "item_counts")
    store_item_counts(read_table(spark, data_dir, "behavior_events"), folder)
    return merge_item_counts(
        read_table(spark, data_dir, "behavior_lines"), folder, "behavior_lines"
    ).read()


def _counts_table(spark: SparkSession, folder: str) -> Table:
    return Table(spark, f"{folder}/counts", key=["window_end"])


def _out_of_range_reason(reason: Column) -> Column:
    return time_overflow_reason(
        reason, SLIDING_HOUR.fits(seconds_to_millis("event_time"))
    )


def _quarantine_out_of_range(events: DataFrame, folder: str) -> None:
    # A simple range predicate can be pushed down, so Parquet statistics skip files without extreme timestamps.
    candidates = events.filter(
        is_view() & ~F.col("event_time").between(-(2**52), 2**52)
    )
    rejected_views = rejected(
        candidates.withColumn("reason", _out_of_range_reason(F.lit(None))),
        *events.columns,
    )
    if rejected_views.count():
        Table(events.sparkSession, f"{folder}/quarantine/behavior_events").upsert(
            rejected_views
        )


def _view_spans(events: DataFrame, count_column: str) -> DataFrame:
    return count_spans(
        events.filter(is_view()),
        ["item_id"],
        seconds_to_millis("event_time"),
        SLIDING_HOUR,
        count_column,
    )
