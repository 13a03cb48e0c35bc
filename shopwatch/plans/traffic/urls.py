"""Batch URL counts and rankings over historical requests."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwatch.functions.reports import URL_REPORT, format_reports
from shopwatch.functions.time import to_millis, utc_date
from shopwatch.operators.lateness import first_open_end, ranking_corrections, with_lag
from shopwatch.operators.ranking import sliding_top_n
from shopwatch.operators.windows import (
    Share,
    aggregate_panes,
    count_panes,
    explode_windows,
    merge_spans,
    sliding_count,
    sum_spans,
)
from shopwatch.plans.common import DISORDER, SLIDING_TEN_MINUTES, publish_reports
from shopwatch.plans.traffic.requests import TOP_URLS, is_page, read_requests


def rank_urls(requests: DataFrame, top: int = TOP_URLS) -> DataFrame:
    """Rank the most requested URLs over a 10-minute window sliding every 5 seconds."""
    return sliding_top_n(
        requests, "url", F.col("event_time_ms"), SLIDING_TEN_MINUTES, top, "hit_count"
    )


def url_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per URL over a 10-minute window sliding every 5 seconds."""
    return sliding_count(
        read_requests(spark, data_dir),
        ["url"],
        F.col("event_time_ms"),
        SLIDING_TEN_MINUTES,
        "hit_count",
    )


def hot_pages_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank page URLs only, excluding assets."""
    return rank_urls(read_requests(spark, data_dir).filter(is_page()))


def hot_urls_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URL ranking as one text report per window, and write the reports as UTF-8 text."""
    reports = format_reports(
        rank_urls(read_requests(spark, data_dir)), "url", "hit_count", URL_REPORT
    )
    return publish_reports(reports, "hot_urls_report")


def url_traffic_spikes(
    spark: SparkSession, data_dir: str, min_hits: int = 10, factor: int = 5
) -> DataFrame:
    """Find periods where a URL's hits reach both ``min_hits`` and ``factor`` times the previous 10 minutes' hits."""
    window = SLIDING_TEN_MINUTES
    panes = count_panes(
        read_requests(spark, data_dir), ["url"], F.col("event_time_ms"), window, "hits"
    )
    spans = sum_spans(
        panes,
        ["url"],
        window,
        hits=Share.of("hits"),
        hits_before=Share.of("hits", shift_ms=window.size_ms),
    )
    spike_spans = spans.filter(
        (F.col("hits") >= min_hits) & (F.col("hits") >= factor * F.col("hits_before"))
    )
    return merge_spans(spike_spans, ["url"], window, peak_hits=F.max("hits"))


def url_window_late_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per window, the requests included in the streaming ranking and those dropped as late."""
    window = SLIDING_TEN_MINUTES
    event_time = F.col("event_time_ms")
    first_open = first_open_end(event_time, _watermark_on_arrival(), window)
    requests = with_lag(read_requests(spark, data_dir), event_time).withColumn(
        "first_open", first_open
    )
    panes = aggregate_panes(
        requests, ["first_open"], event_time, window, hits=F.count("*")
    )
    late_hits = Share(
        F.col("hits"), F.col("first_end"), F.col("first_open") - window.slide_ms
    )
    spans = sum_spans(
        panes,
        [],
        window,
        kept_count=Share.of("hits", "first_open"),
        dropped_count=late_hits,
    )
    return explode_windows(spans, window).select(
        "window_end", "kept_count", "dropped_count"
    )


def hot_urls_late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranks where the streaming URL ranking, which drops late requests, differs from the batch ranking."""
    event_time = F.col("event_time_ms")
    requests = with_lag(read_requests(spark, data_dir), event_time)
    return ranking_corrections(
        requests,
        "url",
        event_time,
        _watermark_on_arrival(),
        SLIDING_TEN_MINUTES,
        TOP_URLS,
    )


def approx_hot_urls(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find the URLs with at least ``share`` of each UTC day's requests (heavy hitters) in bounded memory.

    A frequent-items sketch tracks ``40 / share`` URLs per day, which bounds the estimation error at
    ``share / 10``. A cutoff of ``0.75 * share`` therefore includes every heavy hitter and excludes
    every URL below ``share / 2``.
    """
    if not 0.0001 <= share <= 1:
        raise ValueError(f"share must lie between 0.0001 and 1, got {share}")
    top_urls = F.call_function(
        "approx_top_k",
        F.col("url"),
        F.lit(math.ceil(2 / share)),
        F.lit(math.ceil(40 / share)),
    )
    return (
        read_requests(spark, data_dir)
        .groupBy(utc_date(F.col("event_time_ms")).alias("event_date"))
        .agg(top_urls.alias("leaders"), F.count("*").alias("day_hits"))
        .select(
            "event_date", F.inline("leaders").alias("url", "hit_estimate"), "day_hits"
        )
        .filter(F.col("hit_estimate") >= 0.75 * share * F.col("day_hits"))
    )


def _watermark_on_arrival() -> Column:
    # Add 1 ms because a window closes as soon as the watermark reaches its last millisecond.
    return F.col("clock") - to_millis(DISORDER["access_events"]) + 1
