"""The page view filter and base ranking shared by the item analyses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwatch.functions.time import seconds_to_millis
from shopwatch.operators.ranking import sliding_top_n
from shopwatch.operators.windows import SlidingWindow
from shopwatch.plans.common import SLIDING_HOUR
from shopwatch.sources.feeds import read_table

# Values of the `behavior` column.
VIEW = "pv"
CART = "cart"
FAVOURITE = "fav"
BUY = "buy"

TOP_ITEMS = 3


def is_view() -> Column:
    """Return a predicate matching page views with a non-null item ID and event time."""
    return (
        (F.col("behavior") == VIEW)
        & F.col("item_id").isNotNull()
        & F.col("event_time").isNotNull()
    )


def read_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all valid page views from ``behavior_events``."""
    return read_table(spark, data_dir, "behavior_events").filter(is_view())


def rank_items(
    events: DataFrame, window: SlidingWindow = SLIDING_HOUR, top_n: int = TOP_ITEMS
) -> DataFrame:
    """Return the most viewed items per window: ``window_end``, ``place``, ``item_id`` and ``view_count``."""
    return sliding_top_n(
        events.filter(is_view()),
        "item_id",
        seconds_to_millis("event_time"),
        window,
        top_n,
        "view_count",
    )
