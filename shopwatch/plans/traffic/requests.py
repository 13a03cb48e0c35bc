"""Shared definitions of requests, pages and sessions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwatch.sources.feeds import drop_nulls, read_table

TOP_URLS = 5
SESSION_GAP = "30 minutes"
LOGIN_URL = "/login"

# Sort key for requests from the same IP.
EVENT_ORDER_MS = ("event_time_ms", "seq")


def is_page() -> Column:
    """Return a predicate that matches page requests, excluding assets and searches."""
    return F.col("url").endswith(".html") | F.col("url").endswith(".xhtml")


def read_requests(spark: SparkSession, data_dir: str, key: str = "url") -> DataFrame:
    """Read stored requests, dropping rows with a null event time or ``key``."""
    return drop_nulls(
        read_table(spark, data_dir, "access_events"), key, "event_time_ms"
    )
