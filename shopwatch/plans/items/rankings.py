"""Batch variants of the hot item ranking and the analyses derived from it."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopwatch.functions.reports import ITEM_REPORT, format_reports
from shopwatch.functions.time import MAX_TIME, seconds_to_millis, to_millis
from shopwatch.operators.lateness import ranking_corrections, with_lag
from shopwatch.operators.ranking import sliding_top_n, top_n_per_window
from shopwatch.operators.windows import (
    Share,
    aggregate_panes,
    count_members,
    count_panes,
    explode_windows,
    merge_windows,
    sum_spans,
)
from shopwatch.plans.common import DISORDER, SLIDING_HOUR, publish_reports
from shopwatch.plans.items.views import (
    BUY,
    TOP_ITEMS,
    VIEW,
    is_view,
    rank_items,
    read_views,
)
from shopwatch.session import broadcast_if_small, materialize, repartition_by_size
from shopwatch.sources.feeds import drop_nulls, read_table


def hot_items_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one ranking report per window and also write the reports as UTF-8 text."""
    reports = format_reports(
        rank_items(read_views(spark, data_dir)), "item_id", "view_count", ITEM_REPORT
    )
    return publish_reports(reports, "hot_items_report")


def hot_items_per_category(
    spark: SparkSession, data_dir: str, top: int = TOP_ITEMS
) -> DataFrame:
    """Rank the most viewed items per category and one-hour sliding window, using each event's category."""
    views = drop_nulls(read_views(spark, data_dir), "category_id")
    return sliding_top_n(
        views,
        "item_id",
        seconds_to_millis("event_time"),
        SLIDING_HOUR,
        top,
        "view_count",
        ["category_id"],
    )


def hot_items_by_viewers(
    spark: SparkSession, data_dir: str, top: int = TOP_ITEMS
) -> DataFrame:
    """Rank items by exact distinct viewer count, so that a single user cannot inflate an item's rank."""
    views = drop_nulls(read_views(spark, data_dir), "user_id")
    viewer_panes = count_panes(
        views,
        ["item_id", "user_id"],
        seconds_to_millis("event_time"),
        SLIDING_HOUR,
        "views",
    )
    panes = count_members(
        viewer_panes, ["item_id"], "user_id", SLIDING_HOUR, views=F.sum("views")
    )
    spans = sum_spans(
        panes,
        ["item_id"],
        SLIDING_HOUR,
        viewer_count=Share.of("members", "new_from"),
        view_count=Share.of("views"),
    )
    return top_n_per_window(spans, "item_id", "viewer_count", top, SLIDING_HOUR)


def trending_items(
    spark: SparkSession, data_dir: str, top: int = TOP_ITEMS
) -> DataFrame:
    """Rank items by hour-over-hour increase in views, every 5 minutes."""
    views = read_views(spark, data_dir)
    panes = count_panes(
        views, ["item_id"], seconds_to_millis("event_time"), SLIDING_HOUR, "views"
    )
    previous_views = Share.of("views", shift_ms=SLIDING_HOUR.size_ms)
    spans = sum_spans(
        panes,
        ["item_id"],
        SLIDING_HOUR,
        view_count=Share.of("views"),
        previous_count=previous_views,
    )
    trending = spans.withColumn(
        "gain", F.col("view_count") - F.col("previous_count")
    ).filter(F.col("gain") > 0)
    return top_n_per_window(trending, "item_id", "gain", top, SLIDING_HOUR)


def hot_items_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change feed of items that enter, leave or move in the ranking between consecutive windows."""
    null_rank = F.lit(None).cast("int")
    rank = F.col("place")
    window_end = F.col("window_end")
    new_entry = F.struct(
        window_end.alias("window_end"),
        null_rank.alias("old_place"),
        rank.alias("new_place"),
    )
    old_entry = F.struct(
        (window_end + SLIDING_HOUR.slide_ms).alias("window_end"),
        rank.alias("old_place"),
        null_rank.alias("new_place"),
    )
    change_kind = (
        F.when(F.col("old_place").isNull(), "enter")
        .when(F.col("new_place").isNull(), "leave")
        .otherwise("move")
    )
    return (
        rank_items(read_views(spark, data_dir))
        .select("item_id", F.inline(F.array(new_entry, old_entry)))
        .groupBy("window_end", "item_id")
        .agg(
            F.max("old_place").alias("old_place"), F.max("new_place").alias("new_place")
        )
        .filter(~F.col("old_place").eqNullSafe(F.col("new_place")))
        .select(
            "window_end",
            "item_id",
            change_kind.alias("change_kind"),
            "old_place",
            "new_place",
        )
    )


def hot_item_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each item's streaks of consecutive windows in the top 3, with their best rank and peak view count."""
    return merge_windows(
        rank_items(read_views(spark, data_dir)),
        ["item_id"],
        SLIDING_HOUR,
        window_count=F.count("*"),
        best_place=F.min("place"),
        peak_views=F.max("view_count"),
    )


def hot_item_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each hot item and window, count its viewers and those who then bought it in the same window."""
    events = read_table(spark, data_dir, "behavior_events")
    ranking = materialize(rank_items(events))
    behavior = F.col("behavior")
    event_time = F.col("event_time")
    ranked_items = broadcast_if_small(ranking.select("item_id").distinct())
    item_events = (
        drop_nulls(events, "user_id")
        .filter(behavior.isin(VIEW, BUY))
        .join(ranked_items, "item_id", "left_semi")
    )
    panes = aggregate_panes(
        item_events,
        ["item_id", "user_id"],
        seconds_to_millis("event_time"),
        SLIDING_HOUR,
        first_view=F.min(F.when(behavior == VIEW, event_time)),
        last_buy=F.max(F.when(behavior == BUY, event_time)),
    )
    shopper_counts = explode_windows(
        _shopper_spans(
            repartition_by_size(panes, item_events.count(), "item_id", "user_id")
        ),
        SLIDING_HOUR,
    )
    return (
        ranking.join(shopper_counts, ["window_end", "item_id"], "left")
        .fillna(0, ["viewer_count", "buyer_count"])
        .select(*ranking.columns, "viewer_count", "buyer_count")
    )


def hot_items_late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranks where the streaming ranking, which drops late views, differs from the complete ranking."""
    time_ms = seconds_to_millis("event_time")
    events = with_lag(
        read_table(spark, data_dir, "behavior_events").filter(
            SLIDING_HOUR.fits(time_ms)
        ),
        time_ms,
    )
    watermark = F.col("clock") - to_millis(DISORDER["behavior_events"])
    view_count = read_views(spark, data_dir).count()
    return ranking_corrections(
        events.filter(is_view()),
        "item_id",
        time_ms,
        watermark,
        SLIDING_HOUR,
        TOP_ITEMS,
        view_count,
    )


def _shopper_spans(panes: DataFrame) -> DataFrame:
    """Compute each item's ``viewer_count`` and ``buyer_count`` spans from panes keyed by item and user.

    A purchase counts through the last window containing the latest view at or before it. A user is counted
    only in windows that their earlier panes do not cover, which avoids exploding to one row per user and window.
    """
    preceding_window = (
        Window.partitionBy("item_id", "user_id")
        .orderBy("last_end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_view = F.col("first_view")
    last_buy = F.col("last_buy")
    last_end = F.col("last_end")
    slide_ms = SLIDING_HOUR.slide_ms

    def get_first_uncovered_end(until_column: str) -> Column:
        covered_until = F.max(until_column).over(preceding_window)
        return F.greatest(
            "first_end",
            F.when(
                covered_until.isNotNull(),
                F.least(covered_until, F.lit(MAX_TIME - slide_ms)) + slide_ms,
            ),
        )

    bought_until = F.when(last_buy >= first_view, last_end).when(
        last_buy.isNotNull(), F.max("viewed_until").over(preceding_window)
    )
    users_per_span = materialize(
        panes.withColumn("viewed_until", F.when(first_view.isNotNull(), last_end))
        .withColumns(
            {
                "viewed_from": get_first_uncovered_end("viewed_until"),
                "bought_until": bought_until,
            }
        )
        .withColumn("bought_from", get_first_uncovered_end("bought_until"))
        .groupBy(
            "item_id", "viewed_from", "viewed_until", "bought_from", "bought_until"
        )
        .agg(F.count("*").alias("users"))
    )
    return sum_spans(
        users_per_span,
        ["item_id"],
        SLIDING_HOUR,
        viewer_count=Share(F.col("users"), F.col("viewed_from"), F.col("viewed_until")),
        buyer_count=Share(F.col("users"), F.col("bought_from"), F.col("bought_until")),
    )
