"""Sessionization by key. A session ends after inactivity longer than ``gap``, in the unit of the integer event time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopwatch.functions.time import floor_div, time_between


def session_parts(
    events: DataFrame, keys: Sequence[str], time: str, gap: int, **aggregates: Column
) -> DataFrame:
    """Pre-aggregate counts or sums into partial sessions, one per key and time bucket.

    Each has a ``first_time`` and ``last_time``. Events in the same bucket always belong to the same session.
    """
    buckets = events.groupBy(*keys, floor_div(F.col(time), gap + 1).alias("_slot"))
    agg_exprs = [value.alias(name) for name, value in aggregates.items()]
    return buckets.agg(
        F.min(time).alias("first_time"), F.max(time).alias("last_time"), *agg_exprs
    ).drop("_slot")


def merge_sessions(
    partial_sessions: DataFrame, keys: Sequence[str], gap: int, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge partial sessions into complete sessions with the same schema.

    The number of partial sessions per key grows with its time range, not its event volume.
    """
    first_time = F.col("first_time")
    last_time = F.col("last_time")
    key_window = Window.partitionBy(*keys).orderBy(first_time)
    continues_session = (
        time_between(
            F.max(last_time).over(
                key_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            first_time,
        )
        <= gap
    )
    return (
        partial_sessions.withColumn(
            "_opens", F.when(continues_session, None).otherwise(first_time)
        )
        .withColumn("first_time", F.max("_opens").over(key_window))
        .groupBy(*keys, first_time)
        .agg(
            F.max(last_time).alias("last_time"),
            *[F.sum(name).alias(name) for name in sum_cols]
        )
    )
