"""Streaming jobs for web requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwatch.functions.parsing import parse_access_lines
from shopwatch.functions.reports import URL_REPORT
from shopwatch.functions.time import to_millis
from shopwatch.operators.windows import SlidingWindow, explode_windows
from shopwatch.plans.common import DISORDER, ranking_job, run_to_end, typed_input
from shopwatch.plans.traffic.requests import TOP_URLS, SESSION_GAP, is_page
from shopwatch.sources.feeds import read_stream
from shopwatch.streaming.buffers import PaneBuffer, SessionBuffer
from shopwatch.streaming.inputs import JobInput
from shopwatch.streaming.jobs import EventTimeJob
from shopwatch.streaming.steps import Step, count_closed_windows, get_closed_sessions


def hot_urls(
    access_lines: DataFrame,
    *,
    window: str = "10 minutes",
    slide: str = "5 seconds",
    top: int = TOP_URLS,
    time_zone: str = "UTC",
    lenient_times: bool = False,
    url_pattern: str = "",
    disorder: str = DISORDER["access_events"],
    report: bool = False,
    on_error: str = "fail",
) -> EventTimeJob:
    """Build a job that ranks the most requested URLs per sliding window from raw access log lines.

    Timestamps are parsed in ``time_zone``. With ``lenient_times``, out-of-range timestamp fields roll
    over instead of causing the line to be rejected. If ``url_pattern`` is set, only URLs containing a
    match for that regular expression are ranked.
    """
    source = JobInput(
        name="access_lines",
        rows=parse_access_lines(access_lines, time_zone, lenient_times),
        source_columns=access_lines.columns,
        reason=F.col("reason"),
        time=F.col("event_time_ms"),
        disorder=to_millis(disorder),
        wanted=F.col("url").rlike(url_pattern) if url_pattern else F.lit(True),
        columns={"url": F.col("url")},
    )
    return ranking_job(
        "hot_urls",
        source,
        "hit_count",
        SlidingWindow.of(window, slide),
        top,
        report=URL_REPORT if report else None,
        on_error=on_error,
        settings={"time_zone": time_zone, "url_pattern": url_pattern},
    )


def rate_alerts(
    access_events: DataFrame,
    *,
    limit: int = 50,
    window: str = "10 minutes",
    slide: str = "5 seconds",
) -> EventTimeJob:
    """Build a job that flags client IPs sending at least ``limit`` requests within a sliding window."""
    if limit < 1:
        raise ValueError(f"limit must be positive, got {limit}")
    sliding_window = SlidingWindow.of(window, slide)

    def compute_alerts(panes: DataFrame, step: Step) -> DataFrame:
        over_limit = count_closed_windows(
            panes, "ip", "hit_count", sliding_window, step
        ).filter(F.col("hit_count") >= limit)
        return explode_windows(over_limit, sliding_window).select(
            "ip", "window_end", "hit_count"
        )

    return EventTimeJob(
        name="rate_alerts",
        inputs=[
            typed_input(
                "access_events",
                access_events,
                "ip",
                wanted=F.lit(True),
                required=("ip",),
                window=sliding_window,
            )
        ],
        buffer=PaneBuffer(sliding_window, ["ip"], {"hit_count": F.count("*")}),
        rules=compute_alerts,
        outputs={"alerts": F.lit(True)},
        settings={
            "window_ms": sliding_window.size_ms,
            "slide_ms": sliding_window.slide_ms,
        },
    )


def visitor_sessions(
    access_events: DataFrame, *, gap: str = SESSION_GAP
) -> EventTimeJob:
    """Build a job that sessionizes requests by IP, closing a session after more than ``gap`` of inactivity."""
    gap_ms = to_millis(gap)
    aggregations = {"hit_count": F.count("*"), "page_count": F.count_if("is_page")}

    def finalize_sessions(partial_sessions: DataFrame, step: Step) -> DataFrame:
        return get_closed_sessions(
            partial_sessions, ["ip"], gap_ms, list(aggregations), step
        ).toDF("ip", "start_ms", "end_ms", *aggregations)

    return EventTimeJob(
        name="visitor_sessions",
        inputs=[
            typed_input(
                "access_events",
                access_events,
                "ip",
                wanted=F.lit(True),
                required=("ip",),
                is_page=is_page(),
            )
        ],
        buffer=SessionBuffer(gap_ms, ["ip"], aggregations),
        rules=finalize_sessions,
        outputs={"sessions": F.lit(True)},
        settings={"gap_ms": gap_ms},
    )


def hot_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top 5 URLs from the access log stream over a 10-minute window sliding every 5 seconds."""
    return run_to_end(
        hot_urls(read_stream(spark, data_dir, "access_lines"), on_error="quarantine")
    )


def ip_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag IPs in the request stream with at least 50 requests in a 10-minute sliding window."""
    return run_to_end(rate_alerts(read_stream(spark, data_dir, "access_events")))


def visitor_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the request stream by IP with a 30-minute inactivity gap."""
    return run_to_end(visitor_sessions(read_stream(spark, data_dir, "access_events")))
