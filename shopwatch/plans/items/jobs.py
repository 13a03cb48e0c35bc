"""Streaming jobs over shopper behavior events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopwatch.functions.parsing import (
    BEHAVIOR_FIELDS,
    parse_behavior_lines,
    time_overflow_reason,
)
from shopwatch.functions.reports import ITEM_REPORT
from shopwatch.functions.time import seconds_to_millis, to_millis, to_seconds, utc_date
from shopwatch.operators.ranking import check_top_n, top_n
from shopwatch.operators.windows import (
    Measure,
    SlidingWindow,
    explode_windows,
    merge_panes,
)
from shopwatch.plans.common import DISORDER, ranking_job, run_to_end, typed_input
from shopwatch.plans.items.views import BUY, CART, FAVOURITE, TOP_ITEMS, VIEW, is_view
from shopwatch.session import new_run_dir
from shopwatch.sources.console import format_record_line
from shopwatch.sources.feeds import drop_nulls, read_stream
from shopwatch.sources.tables import Table
from shopwatch.streaming.buffers import PaneBuffer, RowBuffer
from shopwatch.streaming.inputs import JobInput
from shopwatch.streaming.jobs import EventTimeJob
from shopwatch.streaming.steps import (
    Step,
    count_closed_windows,
    get_closing_panes,
    resolve_starts,
)
from shopwatch.streaming.upserts import start_upserts

# 2^14 HyperLogLog registers: at most 8 kB per sketch, with a standard error under 1%.
SKETCH_BITS = 14
# Label and record name for view events in trace output.
_TRACED_VIEW = "keyByKS", "UserBehavior"


def hot_items(
    behavior_lines: DataFrame,
    *,
    window: str = "1 hour",
    slide: str = "5 minutes",
    top: int = TOP_ITEMS,
    disorder: str = DISORDER["behavior_events"],
    report: bool = False,
    on_error: str = "fail",
) -> EventTimeJob:
    """Rank the most viewed items per sliding window, from raw behavior lines.

    All behavior types advance the watermark, so windows close even when there are no views.
    """
    windows = SlidingWindow.of(window, slide)
    time_ms = windows.time_of("event_time")
    is_view_event = F.col("behavior") == VIEW
    reason = time_overflow_reason(F.col("reason"), windows.fits(time_ms))
    source = JobInput(
        name="behavior_lines",
        rows=parse_behavior_lines(behavior_lines),
        source_columns=behavior_lines.columns,
        reason=reason,
        time=time_ms,
        disorder=to_millis(disorder),
        wanted=is_view_event,
        columns={"item_id": F.col("item_id")},
        printed=F.when(
            reason.isNull() & is_view_event,
            format_record_line(*_TRACED_VIEW, *BEHAVIOR_FIELDS),
        ),
    )
    report_style = ITEM_REPORT if report else None
    return ranking_job(
        "hot_items",
        source,
        "view_count",
        windows,
        top,
        report=report_style,
        on_error=on_error,
        settings={},
    )


def item_counts(
    behavior_events: DataFrame, *, window: str = "1 hour", slide: str = "5 minutes"
) -> EventTimeJob:
    """Publish view counts for every item per sliding window, for consumers that need more than the top N."""
    windows = SlidingWindow.of(window, slide)

    def count_views(panes: DataFrame, step: Step) -> DataFrame:
        spans = count_closed_windows(panes, "item_id", "view_count", windows, step)
        return explode_windows(spans, windows).select(
            "item_id", "window_end", "view_count"
        )

    return EventTimeJob(
        name="item_counts",
        inputs=[
            typed_input(
                "behavior_events",
                behavior_events,
                "item_id",
                wanted=is_view(),
                window=windows,
            )
        ],
        buffer=PaneBuffer(windows, ["item_id"], {"view_count": F.count("*")}),
        rules=count_views,
        outputs={"counts": F.lit(True)},
        settings={"window_ms": windows.size_ms, "slide_ms": windows.slide_ms},
    )


def window_viewers(
    behavior_events: DataFrame, *, window: str = "1 hour", slide: str = "5 minutes"
) -> EventTimeJob:
    """Estimate distinct viewers per sliding window, using one fixed-size HyperLogLog sketch per pane."""
    windows = SlidingWindow.of(window, slide)
    measures = {
        "view_count": Measure(F.count("*"), F.sum),
        "viewers": Measure(F.hll_sketch_agg("user_id", SKETCH_BITS), F.hll_union_agg),
    }

    def estimate_viewers(panes: DataFrame, step: Step) -> DataFrame:
        merged = merge_panes(
            get_closing_panes(panes, windows, step), [], windows, measures
        )
        return merged.select(
            "window_end",
            "view_count",
            F.hll_sketch_estimate("viewers").alias("viewer_estimate"),
        )

    is_user_view = is_view() & F.col("user_id").isNotNull()
    return EventTimeJob(
        name="window_viewers",
        inputs=[
            typed_input(
                "behavior_events",
                behavior_events,
                "user_id",
                wanted=is_user_view,
                window=windows,
            )
        ],
        buffer=PaneBuffer(
            windows, [], {name: measure.aggregate for name, measure in measures.items()}
        ),
        rules=estimate_viewers,
        outputs={"viewers": F.lit(True)},
        settings={"window_ms": windows.size_ms, "slide_ms": windows.slide_ms},
    )


def cart_timeouts(
    behavior_events: DataFrame, *, bound: str = "15 minutes"
) -> EventTimeJob:
    """Classify each add-to-cart event as bought within ``bound`` or abandoned."""
    bound_seconds = to_seconds(bound)
    keys = ["user_id", "item_id"]
    behavior = F.col("behavior")

    def classify_carts(events: DataFrame, step: Step) -> DataFrame:
        carts = resolve_starts(
            events,
            keys,
            behavior == CART,
            behavior == BUY,
            bound_seconds,
            step,
            keep=["event_time"],
        )
        return carts.select(
            *keys,
            F.col("seq").alias("cart_seq"),
            F.col("event_time").alias("cart_time"),
            F.col("follower.event_time").alias("buy_time"),
            F.when(F.col("follower").isNull(), "abandoned")
            .otherwise("bought")
            .alias("outcome"),
        )

    columns = (*keys, "seq", "behavior", "event_time")
    source = typed_input(
        "behavior_events",
        behavior_events,
        *columns,
        wanted=behavior.isin(CART, BUY),
        required=tuple(keys),
    )
    return EventTimeJob(
        name="cart_timeouts",
        inputs=[source],
        buffer=RowBuffer(),
        rules=classify_carts,
        outputs={
            outcome: F.col("outcome") == outcome for outcome in ("bought", "abandoned")
        },
        settings={"bound_seconds": bound_seconds},
    )


def leaderboard_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of daily top items per behavior."""
    return Table(spark, folder, key=["event_date", "behavior", "place"])


def start_daily_leaderboard(
    behavior_events: DataFrame,
    folder: str,
    *,
    top: int = TOP_ITEMS,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts each UTC day's most viewed, carted, liked and bought items into ``folder``.

    Counts only increase, so the new top N can contain only stored top items and items whose count
    just changed. Each micro-batch ranks only those candidates and writes the ranks that changed.
    Events outside the supported date range are ranked together under a null date.
    """
    check_top_n(top)
    leaderboard = leaderboard_table(behavior_events.sparkSession, folder)
    group_keys = ["event_date", "behavior"]
    counts = (
        drop_nulls(behavior_events, "item_id", "event_time")
        .filter(F.col("behavior").isin(VIEW, CART, FAVOURITE, BUY))
        .groupBy(
            utc_date(seconds_to_millis("event_time")).alias("event_date"),
            "behavior",
            "item_id",
        )
        .agg(F.count("*").alias("event_count"))
    )

    def get_top_items(items: DataFrame) -> DataFrame:
        return top_n(items, group_keys, "item_id", "event_count", top).select(
            *group_keys, "place", "item_id", "event_count"
        )

    def get_changed_ranks(updated_counts: DataFrame) -> DataFrame:
        if not leaderboard.commits():
            return get_top_items(updated_counts)
        stored = leaderboard.read()
        candidates = (
            get_top_items(updated_counts)
            .union(stored)
            .groupBy(*group_keys, "item_id")
            .agg(F.max("event_count").alias("event_count"))
        )
        return get_top_items(candidates).exceptAll(stored)

    return start_upserts(counts, leaderboard, revise=get_changed_ranks, every=every)


def hot_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 3 most viewed items of the last hour, every 5 minutes, from the stream of raw lines."""
    return run_to_end(
        hot_items(read_stream(spark, data_dir, "behavior_lines"), on_error="quarantine")
    )


def item_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per item and one-hour sliding window from the event stream."""
    return run_to_end(item_counts(read_stream(spark, data_dir, "behavior_events")))


def approx_window_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views and estimate distinct viewers per one-hour sliding window from the event stream."""
    return run_to_end(window_viewers(read_stream(spark, data_dir, "behavior_events")))


def cart_timeout_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each add-to-cart event in the stream as bought within 15 minutes or abandoned."""
    return run_to_end(cart_timeouts(read_stream(spark, data_dir, "behavior_events")))


def daily_leaderboard_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily top 3 items per behavior, updated incrementally from the event stream."""
    folder = new_run_dir(spark, "daily_leaderboard")
    start_daily_leaderboard(
        read_stream(spark, data_dir, "behavior_events"), folder
    ).awaitTermination()
    return leaderboard_table(spark, folder).read()
