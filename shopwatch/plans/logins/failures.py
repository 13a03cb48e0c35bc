"""The consecutive login failure rule and batch analyses of its warnings.

A warning is raised when two consecutive attempts by the same user both fail less than 10 seconds apart.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwatch.functions.time import SECOND_MS, floor_div, to_millis, to_seconds
from shopwatch.operators.graphs import linked_groups
from shopwatch.operators.matching import with_lookback_totals
from shopwatch.operators.ordering import previous, scan
from shopwatch.operators.patterns import strict_sequence, find_consecutive_runs
from shopwatch.plans.common import with_on_time
from shopwatch.plans.items.views import BUY
from shopwatch.plans.traffic.requests import EVENT_ORDER_MS, LOGIN_URL, read_requests
from shopwatch.session import materialize
from shopwatch.sources.feeds import EVENT_ORDER, drop_nulls, read_table

MAX_FAILURE_GAP = "10 seconds"


def failed() -> Column:
    """Return a predicate matching failed login attempts."""
    return F.col("event_type") == "fail"


def is_success() -> Column:
    """Return a predicate matching successful login attempts."""
    return F.col("event_type") == "success"


def read_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read login attempts with a non-null user ID and event time."""
    return drop_nulls(
        read_table(spark, data_dir, "login_events"), "user_id", "event_time"
    )


def find_warnings(attempts: DataFrame, max_gap: str = MAX_FAILURE_GAP) -> DataFrame:
    """Return one row per warning with the ``seq``, event time and IP of both failures."""
    failure_pairs = strict_sequence(
        attempts,
        ["user_id"],
        EVENT_ORDER,
        {"first": failed(), "last": failed()},
        to_seconds(max_gap),
        keep=["ip"],
    )
    column_suffixes = {"seq": "seq", "event_time": "fail_time", "ip": "ip"}
    return failure_pairs.select(
        "user_id",
        *[
            F.col(f"{step}.{field}").alias(f"{step}_{suffix}")
            for field, suffix in column_suffixes.items()
            for step in ("first", "last")
        ],
    )


def login_fail_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill warnings from the full login history, including their IP addresses."""
    return find_warnings(read_attempts(spark, data_dir))


def login_fail_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one incident per burst of consecutive failures instead of one warning per pair."""
    failures = find_consecutive_runs(
        read_attempts(spark, data_dir),
        ["user_id"],
        EVENT_ORDER,
        failed(),
        to_seconds(MAX_FAILURE_GAP),
    )
    return (
        failures.groupBy("user_id", F.col("run_start.seq").alias("first_seq"))
        .agg(
            F.min("event_time").alias("first_fail_time"),
            F.max("event_time").alias("last_fail_time"),
            F.count("*").alias("fail_count"),
            F.count_distinct("ip").alias("ip_count"),
        )
        .filter(F.col("fail_count") > 1)
    )


def login_fail_then_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible account takeovers (two rapid failures, then a success) and flag those from a new IP."""
    attempts = read_attempts(spark, data_dir)
    steps = {"first": failed(), "second": failed(), "success": is_success()}
    takeovers = strict_sequence(
        attempts,
        ["user_id"],
        EVENT_ORDER,
        steps,
        to_seconds(MAX_FAILURE_GAP),
        keep=["ip"],
    ).select(
        "user_id",
        F.col("success.seq").alias("success_seq"),
        F.col("first.event_time").alias("first_fail_time"),
        F.col("success.event_time").alias("success_time"),
        "success.ip",
    )
    # An IP is new if and only if this is the user's first successful login from it.
    first_successes = (
        attempts.filter(is_success())
        .groupBy("user_id", "ip")
        .agg(F.min(F.struct(*EVENT_ORDER))["seq"].alias("success_seq"))
        .select("success_seq", F.lit(True).alias("is_first"))
    )
    is_new_ip = F.when(F.col("ip").isNotNull(), F.col("is_first").isNotNull())
    return takeovers.join(first_successes, "success_seq", "left").select(
        *takeovers.columns, is_new_ip.alias("new_ip")
    )


def login_post_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the warning rule to the access log: two rapid, consecutive login POSTs from the same IP."""
    is_login_post = (F.col("http_method") == "POST") & (F.col("url") == LOGIN_URL)
    steps = {"first": is_login_post, "second": is_login_post}
    requests = read_requests(spark, data_dir, key="ip")
    return strict_sequence(
        requests, ["ip"], EVENT_ORDER_MS, steps, to_millis(MAX_FAILURE_GAP)
    ).select(
        "ip",
        F.col("first.seq").alias("first_seq"),
        F.col("second.seq").alias("second_seq"),
        F.col("first.event_time_ms").alias("first_ms"),
        F.col("second.event_time_ms").alias("second_ms"),
    )


def login_warning_late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find warnings that the streaming job misses or raises incorrectly because it drops late attempts."""
    arrivals = drop_nulls(
        with_on_time("login_events", read_table(spark, data_dir, "login_events")),
        "user_id",
    )
    attempts = materialize(
        arrivals.select("user_id", *EVENT_ORDER, failed().alias("failed"), "on_time")
    )
    attempt = F.struct(*EVENT_ORDER, "failed")
    previous_attempts = {
        "in_full": previous(attempt),
        "in_live": previous(F.when(F.col("on_time"), attempt)),
    }

    def get_first_failure_seq(previous_column: str) -> Column:
        prev = F.col(previous_column)
        return F.when(
            prev["failed"]
            & (F.col("event_time") - prev["event_time"] < to_seconds(MAX_FAILURE_GAP)),
            prev["seq"],
        )

    batch_seq = get_first_failure_seq("in_full")
    stream_seq = F.when(F.col("on_time"), get_first_failure_seq("in_live"))
    corrections = [
        F.struct(seq.alias("first_seq"), F.lit(correction_type).alias("correction"))
        for correction_type, seq in (("missed", batch_seq), ("spurious", stream_seq))
    ]
    return (
        scan(attempts, ["user_id"], EVENT_ORDER, previous_attempts)
        .filter(F.col("failed") & ~batch_seq.eqNullSafe(stream_seq))
        .select(
            "user_id", F.col("seq").alias("last_seq"), F.inline(F.array(*corrections))
        )
        .filter(F.col("first_seq").isNotNull())
        .select("user_id", "first_seq", "last_seq", "correction")
    )


def buys_after_login_warning(
    spark: SparkSession, data_dir: str, within: str = "1 hour"
) -> DataFrame:
    """Return purchases to hold for review because the user had a warning in the ``within`` lookback period."""
    warnings = find_warnings(read_attempts(spark, data_dir)).select(
        "user_id", F.col("last_fail_time").alias("event_time")
    )
    purchases = (
        drop_nulls(
            read_table(spark, data_dir, "behavior_events"), "user_id", "event_time"
        )
        .filter(F.col("behavior") == BUY)
        .select("seq", "user_id", "item_id", "event_time")
    )
    with_warning_counts = with_lookback_totals(
        purchases,
        warnings,
        "user_id",
        "event_time",
        to_seconds(within),
        "seq",
        {"warning_count": F.count("*")},
    )
    return with_warning_counts.filter(F.col("warning_count") > 0).select(
        F.col("seq").alias("buy_seq"),
        "user_id",
        "item_id",
        F.col("event_time").alias("buy_time"),
        F.col("last_event_time").alias("last_warning_time"),
        "warning_count",
    )


def warning_ip_traffic(
    spark: SparkSession, data_dir: str, before: str = "10 minutes"
) -> DataFrame:
    """Enrich each warning with its IP's web request counts over the ``before`` lookback period."""
    warnings = find_warnings(read_attempts(spark, data_dir)).select(
        "user_id",
        "last_seq",
        F.col("last_ip").alias("ip"),
        F.col("last_fail_time").alias("warning_time"),
    )
    # Count requests up to and including the last full second before the warning.
    probes = materialize(warnings.withColumn("second", F.col("warning_time") - 1))
    requests = read_requests(spark, data_dir, key="ip").withColumn(
        "second", floor_div(F.col("event_time_ms"), SECOND_MS)
    )
    aggregates = {
        "hit_count": F.count("*"),
        "login_hit_count": F.count_if(F.col("url") == LOGIN_URL),
    }
    with_hit_counts = with_lookback_totals(
        probes, requests, "ip", "second", to_seconds(before), "last_seq", aggregates
    )
    return with_hit_counts.select(*warnings.columns, *aggregates)


def login_attack_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users with warnings into attack rings: connected components linked by shared IPs."""
    edges = find_warnings(read_attempts(spark, data_dir)).select(
        "user_id", F.explode(F.array("first_ip", "last_ip")).alias("ip")
    )
    components = linked_groups(
        edges.withColumn("ip", F.nullif("ip", F.lit(""))), "user_id", "ip"
    )
    return components.toDF("user_id", "ring_id", "ring_users", "ring_ips")
