"""Data quality checks for the feeds: invalid lines, missing values, duplicates, hot keys and late rows."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwatch.functions.parsing import (
    parse_access_time_variants,
    parse_access_lines,
    parse_behavior_lines,
)
from shopwatch.functions.time import SECOND_MS
from shopwatch.operators.lateness import with_lag
from shopwatch.plans.common import time_column, time_unit_ms, with_on_time
from shopwatch.session import new_run_dir, run_concurrently
from shopwatch.sources.feeds import read_table
from shopwatch.sources.tables import JobFolder

# The grouping key of each typed feed's main job.
FEED_KEYS = {
    "behavior_events": "item_id",
    "access_events": "url",
    "login_events": "user_id",
    "order_events": "order_id",
    "receipt_events": "tx_id",
}


def line_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the line count and first ``seq`` per text feed and parse status, to show what would fail a strict run."""
    parsers = {
        "behavior_lines": parse_behavior_lines,
        "access_lines": parse_access_lines,
    }
    statuses = [
        parse(read_table(spark, data_dir, feed)).select(
            F.lit(feed).alias("feed"),
            F.coalesce("reason", F.lit("ok")).alias("status"),
            "seq",
        )
        for feed, parse in parsers.items()
    ]
    return (
        reduce(DataFrame.union, statuses)
        .groupBy("feed", "status")
        .agg(F.count("*").alias("line_count"), F.min("seq").alias("first_seq"))
    )


def access_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each log timestamp strictly, leniently and with its UTC offset, to find requests with the wrong time."""
    return parse_access_time_variants(read_table(spark, data_dir, "access_lines")).drop(
        "line"
    )


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null keys, null event times, duplicates and rows of the hottest key in each typed feed.

    Raises :class:`~shopwatch.sources.feeds.SchemaError` if a feed's column is missing or has the
    wrong type.
    """

    def profile_feed(feed: str) -> DataFrame:
        df = read_table(spark, data_dir, feed)
        key = F.col(FEED_KEYS[feed])
        copies = F.col("copies")
        record_counts = df.groupBy(*df.drop("seq").columns).agg(
            F.count("*").alias("copies")
        )
        key_stats = record_counts.groupBy(key).agg(
            F.sum(copies).alias("rows"),
            F.sum(F.when(F.col(time_column(feed)).isNull(), copies)).alias(
                "without_time"
            ),
            F.sum(copies - 1).alias("repeats"),
        )
        metrics = {
            "row_count": F.sum("rows"),
            "null_key_count": F.sum(F.when(key.isNull(), F.col("rows"))),
            "null_time_count": F.sum("without_time"),
            "repeat_count": F.sum("repeats"),
            "top_key_rows": F.max(F.when(key.isNotNull(), F.col("rows"))),
        }
        return key_stats.agg(
            F.lit(feed).alias("feed"),
            *[F.coalesce(expr, F.lit(0)).alias(name) for name, expr in metrics.items()]
        )

    return reduce(DataFrame.union, map(profile_feed, FEED_KEYS))


def lateness_bound_sweep(
    spark: SparkSession, data_dir: str, bounds: Sequence[int] = (0, 1, 5, 60, 600, 3600)
) -> DataFrame:
    """Count the rows per feed that would be late under each watermark delay in ``bounds``, given in seconds."""
    event_times = [
        read_table(spark, data_dir, feed).select(
            F.lit(feed),
            F.lit(SECOND_MS // time_unit_ms(feed)),
            "seq",
            time_column(feed),
        )
        for feed in FEED_KEYS
    ]
    lags = with_lag(
        reduce(DataFrame.union, event_times).toDF("feed", "per_second", "seq", "time"),
        F.col("time"),
        feed=["feed"],
    )
    # Add a placeholder row with a null lag per feed, so that empty feeds still appear in the report.
    all_feeds = spark.range(1).select(F.explode(F.lit(list(FEED_KEYS))).alias("feed"))
    late_counts = [
        F.struct(
            F.lit(bound).alias("bound_seconds"),
            F.count_if(F.col("lag") > bound * F.col("per_second")).alias("late_count"),
        )
        for bound in bounds
    ]
    return (
        lags.unionByName(all_feeds, allowMissingColumns=True)
        .groupBy("feed")
        .agg(F.count("lag").alias("row_count"), F.array(*late_counts).alias("late"))
        .select("feed", "row_count", F.inline("late"))
        .select(
            "feed",
            "bound_seconds",
            "row_count",
            "late_count",
            F.try_divide("late_count", "row_count").alias("late_share"),
        )
    )


def store_late_rows(feeds: Mapping[str, DataFrame], folder: str) -> JobFolder:
    """Write the rows whose lag exceeds their feed's watermark delay, with all columns plus ``lag_ms``.

    Each feed is written to a separate table, from which its rows can be replayed.
    """
    output = JobFolder(next(iter(feeds.values())).sparkSession, folder, list(feeds))

    def write_feed(feed: str) -> None:
        output.table(feed).replace(
            with_on_time(feed, feeds[feed]).filter(~F.col("on_time")).drop("on_time")
        )

    run_concurrently(output.spark, write_feed, feeds)
    return output


def late_rows_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the late rows of all typed feeds to side output tables and read them back."""
    output = store_late_rows(
        {feed: read_table(spark, data_dir, feed) for feed in FEED_KEYS},
        new_run_dir(spark, "late_rows"),
    )
    return reduce(
        DataFrame.union,
        [
            output.table(feed).read().select(F.lit(feed).alias("feed"), "seq", "lag_ms")
            for feed in FEED_KEYS
        ],
    )
