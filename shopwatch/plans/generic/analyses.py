"""Window aggregations, pattern detection and matching on application ``events`` and wholesale ``orders``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwatch.functions.time import to_millis
from shopwatch.operators.matching import match_one_to_one, union_sides
from shopwatch.operators.windows import Measure, SlidingWindow, sliding_aggregate
from shopwatch.plans.common import SLIDING_HOUR, run_to_end
from shopwatch.session import run_concurrently
from shopwatch.sources.feeds import drop_nulls, read_stream, read_table
from shopwatch.streaming import operators
from shopwatch.streaming.inputs import union_by_name
from shopwatch.streaming.jobs import EventTimeJob

_MICROS_PER_MILLI = 1000
_TIEBREAK_COLUMNS = ("event_id", "type_rank", "copy")


def events_top_users(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Return the top users by view count per one-hour sliding window."""
    return _build_top_users_job(read_table(spark, data_dir, "events"), top).results()


def events_value_windows(
    spark: SparkSession,
    data_dir: str,
    window: str = "50 minutes",
    slide: str = "15 minutes",
) -> DataFrame:
    """Compute the event count and the sum, mean, min and max of finite values per event type and sliding window."""
    finite_value = F.when(F.abs("value") < float("inf"), F.col("value"))
    measures = {
        "event_count": Measure(F.count("*"), F.sum),
        "value_count": Measure(F.count(finite_value), F.sum),
        "value_sum": Measure(F.sum(finite_value), F.sum),
        "value_min": Measure(F.min(finite_value), F.min),
        "value_max": Measure(F.max(finite_value), F.max),
    }
    totals = sliding_aggregate(
        read_table(spark, data_dir, "events"),
        ["event_type"],
        F.unix_millis("ts"),
        SlidingWindow.of(window, slide),
        measures,
    )
    mean = F.try_divide("value_sum", "value_count")
    return totals.select(
        "event_type",
        "window_end",
        "event_count",
        "value_sum",
        mean.alias("value_mean"),
        "value_min",
        "value_max",
    )


def events_error_pairs(
    spark: SparkSession, data_dir: str, within: str = "12 hours"
) -> DataFrame:
    """Find pairs of consecutive error events for each user within the time limit."""
    pairs = _build_error_pairs_job(
        read_table(spark, data_dir, "events"), within
    ).results()
    return pairs.select(
        "user_id",
        F.col("first.event_id").alias("first_event_id"),
        F.col("second.event_id").alias("second_event_id"),
        F.unix_micros("first.ts").alias("first_us"),
        F.unix_micros("second.ts").alias("second_us"),
    )


def events_signup_purchase(
    spark: SparkSession, data_dir: str, within: str = "24 hours"
) -> DataFrame:
    """Label each signup ``match`` if a purchase follows within the time limit, otherwise ``timeout``."""
    signups = _build_signups_job(
        read_table(spark, data_dir, "events"), within
    ).results()
    return signups.select(
        "user_id",
        F.col("event_id").alias("signup_event_id"),
        F.unix_micros("ts").alias("signup_us"),
        F.unix_micros("follower.ts").alias("purchase_us"),
        F.when(F.col("follower").isNull(), "timeout")
        .otherwise("match")
        .alias("outcome"),
    )


def orders_returns_match(
    spark: SparkSession, data_dir: str, bound: str = "365 days"
) -> DataFrame:
    """Match unfinished orders to their first returned shipment, keeping unmatched rows from both sides."""
    orders = (
        read_table(spark, data_dir, "orders")
        .filter(F.col("o_orderstatus") != "F")
        .select(
            F.col("o_orderkey").alias("order_key"), F.col("o_orderdate").alias("ts")
        )
    )
    returns = (
        read_table(spark, data_dir, "lineitem")
        .filter(F.col("l_returnflag") == "R")
        .groupBy(F.col("l_orderkey").alias("order_key"))
        .agg(F.min("l_shipdate").alias("ts"))
    )
    combined = drop_nulls(union_sides(orders, returns), "ts").withColumn(
        "time_us", F.unix_micros("ts")
    )
    # Each side has one row per order, so there is no key skew.
    outcomes = match_one_to_one(
        combined, "order_key", "time_us", _to_micros(bound), split_hot_keys=False
    )
    return outcomes.select(
        "order_key",
        "outcome",
        F.unix_millis("left.ts").alias("order_ms"),
        F.unix_millis("right.ts").alias("return_ms"),
    )


def operators_on_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream top users, error pairs, signups and click-purchase matches using the same operators as in batch."""

    def read_events() -> DataFrame:
        return read_stream(spark, data_dir, "events")

    def select_output(
        name: str,
        df: DataFrame,
        first: Column | str,
        second: Column | str,
        *extra_columns: str
    ) -> DataFrame:
        time_columns = F.unix_micros(first).alias("first_us"), F.unix_micros(
            second
        ).alias("second_us")
        return df.select(
            F.lit(name).alias("operator_name"), "user_id", *time_columns, *extra_columns
        )

    event_type = F.col("event_type")
    window_end = F.col("window_end")
    user_events = _prepare_user_events(read_events(), "click", "purchase")
    match_job = operators.match_one_to_one(
        user_events,
        "user_id",
        "ts",
        event_type == "click",
        event_type == "purchase",
        "12 hours",
        tie=_TIEBREAK_COLUMNS,
    )
    jobs = (
        _build_top_users_job(read_events(), 3),
        _build_error_pairs_job(read_events(), "12 hours"),
        _build_signups_job(read_events(), "24 hours"),
        match_job,
    )
    ranking, pairs, signups, matches = run_concurrently(spark, run_to_end, jobs)
    window_bounds = F.timestamp_millis(
        window_end - SLIDING_HOUR.size_ms
    ), F.timestamp_millis(window_end)
    return union_by_name(
        [
            select_output("top_n", ranking, *window_bounds, "place", "view_count"),
            select_output("strict_sequence", pairs, "first.ts", "second.ts"),
            select_output("followed_by", signups, "ts", "follower.ts"),
            select_output("one_to_one", matches, "left.ts", "right.ts"),
        ]
    )


def _build_top_users_job(events: DataFrame, top: int) -> EventTimeJob:
    user_events = drop_nulls(events, "user_id")
    is_view = F.col("event_type") == "view"
    return operators.sliding_top_n(
        user_events,
        "user_id",
        "ts",
        SLIDING_HOUR,
        top,
        where=is_view,
        name="view_count",
    )


def _build_error_pairs_job(events: DataFrame, within: str) -> EventTimeJob:
    steps = dict.fromkeys(("first", "second"), F.col("event_type") == "error")
    return operators.strict_sequence(
        _prepare_user_events(events, "error"),
        ["user_id"],
        "ts",
        steps,
        within,
        tie=_TIEBREAK_COLUMNS,
    )


def _build_signups_job(events: DataFrame, within: str) -> EventTimeJob:
    user_events = _prepare_user_events(events, "signup", "purchase")
    event_type = F.col("event_type")
    return operators.followed_by(
        user_events,
        ["user_id"],
        "ts",
        event_type == "signup",
        event_type == "purchase",
        within,
        tie=_TIEBREAK_COLUMNS,
    )


def _prepare_user_events(events: DataFrame, *event_types: str) -> DataFrame:
    """Add integer tiebreak columns for a pattern over ``event_types`` and drop events without a user.

    Event IDs are not unique, so ``type_rank`` breaks ties: it preserves each type's sort order relative to
    ``event_types``, with nulls last. ``copy`` distinguishes duplicate rows so that large runs of them can be split.
    """
    event_type = F.col("event_type")
    tiebreak_columns = {
        "type_rank": sum(
            F.when(event_type < name, 0).when(event_type == name, 1).otherwise(2)
            for name in event_types
        ),
        "copy": F.col("_metadata.row_index"),
    }
    return drop_nulls(events.withColumns(tiebreak_columns), "user_id").drop("value")


def _to_micros(duration: str) -> int:
    return to_millis(duration) * _MICROS_PER_MILLI
