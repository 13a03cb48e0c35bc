"""Category activity, category reach and purchase funnel analyses."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopwatch.functions.time import seconds_to_millis, to_seconds, utc_date
from shopwatch.operators.patterns import funnel_progress
from shopwatch.operators.windows import Measure, sliding_aggregate
from shopwatch.plans.common import SLIDING_HOUR
from shopwatch.plans.items.jobs import SKETCH_BITS
from shopwatch.plans.items.views import BUY, CART, VIEW
from shopwatch.session import new_run_dir
from shopwatch.sources.feeds import EVENT_ORDER, drop_nulls, read_table
from shopwatch.sources.tables import Table


def category_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, views, purchases and distinct users per category and one-hour sliding window."""
    measures = {
        "event_count": Measure(F.count("*"), F.sum),
        "view_count": Measure(F.count_if(F.col("behavior") == VIEW), F.sum),
        "buy_count": Measure(F.count_if(F.col("behavior") == BUY), F.sum),
        "first_time": Measure(F.min("event_time"), F.min),
        "last_time": Measure(F.max("event_time"), F.max),
    }
    events = read_table(spark, data_dir, "behavior_events")
    stats = sliding_aggregate(
        events,
        ["category_id"],
        seconds_to_millis("event_time"),
        SLIDING_HOUR,
        measures,
        ("user_count", "user_id"),
    )
    return stats.select(
        "category_id",
        "window_end",
        "event_count",
        "view_count",
        "buy_count",
        "user_count",
        "first_time",
        "last_time",
    )


def view_cart_buy_funnel(
    spark: SparkSession, data_dir: str, within: str = "1 hour"
) -> DataFrame:
    """Count the users per item who reach each step of the view-cart-buy funnel within the time limit."""
    keys = ["user_id", "item_id"]
    behavior = F.col("behavior")
    steps = (VIEW, CART, BUY)
    events = drop_nulls(
        read_table(spark, data_dir, "behavior_events"), *keys, "event_time"
    ).filter(behavior.isin(*steps))
    progress = funnel_progress(
        events,
        keys,
        EVENT_ORDER,
        [behavior == step for step in steps],
        to_seconds(within),
    )
    step_counts = [
        F.count_if(F.col("step") >= step_number).alias(name)
        for step_number, name in enumerate(
            ("view_users", "cart_users", "buy_users"), start=1
        )
    ]
    return (
        progress.filter(F.col("step") > 0)
        .groupBy(*keys)
        .agg(F.max("step").alias("step"))
        .groupBy("item_id")
        .agg(*step_counts)
    )


def store_reach_summaries(behavior_events: DataFrame, folder: str) -> Table:
    """Upsert one HyperLogLog sketch of viewers per category and UTC date."""
    views = drop_nulls(behavior_events, "user_id", "category_id", "event_time").filter(
        F.col("behavior") == VIEW
    )
    daily_groups = views.groupBy(
        "category_id", utc_date(seconds_to_millis("event_time")).alias("event_date")
    )
    summaries = Table(
        behavior_events.sparkSession, folder, key=["category_id", "event_date"]
    )
    summaries.upsert(
        daily_groups.agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("viewers"))
    )
    return summaries


def estimate_reach(summaries: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct viewers per category using only the sketches."""
    cumulative_window = Window.partitionBy("category_id").orderBy("event_date")
    return summaries.select(
        "category_id",
        "event_date",
        F.hll_sketch_estimate("viewers").alias("day_users"),
        F.hll_sketch_estimate(F.hll_union_agg("viewers").over(cumulative_window)).alias(
            "total_users"
        ),
    )


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative reach per category from stored HyperLogLog sketches."""
    events = read_table(spark, data_dir, "behavior_events")
    return estimate_reach(
        store_reach_summaries(events, new_run_dir(spark, "category_reach")).read()
    )
