"""Operators that match events from two feeds by key and time.

The operators take both feeds combined into one DataFrame by :func:`union_sides`. ``time_col`` is an
integer column and ``tolerance`` is an inclusive bound in the same unit: events exactly ``tolerance``
apart still match. Null keys never match.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwatch.functions.time import floor_div, time_between
from shopwatch.operators.ordering import following, previous, scan, sum_before
from shopwatch.operators.skew import salted_lookup_join
from shopwatch.session import materialize, get_shuffle_partitions

LEFT, RIGHT = 0, 1
MATCH = "match"
UNMATCHED_LEFT = "unmatched_left"
UNMATCHED_RIGHT = "unmatched_right"


def union_sides(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union both feeds, tagging each row with its ``side`` and filling missing columns with nulls."""
    left = left.withColumn("side", F.lit(LEFT))
    right = right.withColumn("side", F.lit(RIGHT))
    return left.unionByName(right, allowMissingColumns=True)


def match_one_to_one(
    events: DataFrame,
    key: str,
    time_col: str,
    tolerance: int,
    tie: Sequence[str] = (),
    split_hot_keys: bool = True,
) -> DataFrame:
    """Pair each event with at most one event from the other side.

    Each key's events are ordered by time, left before right, then ``tie``. An event pairs with its
    immediate predecessor if that is from the other side, still unmatched and within ``tolerance``. Every
    event appears once in the result, which has the key, an ``outcome``, and the structs ``left`` and ``right``.
    ``has_successor`` is false for an unmatched event that could still pair with a future event.
    """
    event = F.struct(*events.columns)
    side = F.col("side")
    prev_event = F.col("_before")
    next_event = F.col("_after")

    def can_match(other: Column) -> Column:
        within_tolerance = time_between(other[time_col], F.col(time_col)).between(
            -tolerance, tolerance
        )
        return F.coalesce(
            F.col(key).isNotNull() & (other["side"] != side) & within_tolerance,
            F.lit(False),
        )

    scanned = scan(
        events,
        [key],
        [time_col, "side", *tie],
        {"_before": previous(event), "_after": following(F.struct(time_col, "side"))},
        {"_opening_side": previous(F.when(~can_match(prev_event), side))},
        split_hot_keys=split_hot_keys,
    )
    # Sides alternate in a run of matchable events, so each pair ends on the side that did not start the run.
    completes_pair = can_match(prev_event) & (side != F.col("_opening_side"))
    matched_event = F.when(completes_pair, prev_event)
    return scanned.filter(completes_pair | ~can_match(next_event)).select(
        key,
        F.when(completes_pair, MATCH).otherwise(_unmatched_outcome()).alias("outcome"),
        F.when(side == LEFT, event).otherwise(matched_event).alias("left"),
        F.when(side == RIGHT, event).otherwise(matched_event).alias("right"),
        next_event.isNotNull().alias("has_successor"),
    )


def with_nearest_match_distance(
    events: DataFrame, key: str, time_col: str, tie: Sequence[str] = ()
) -> DataFrame:
    """Add ``distance``: the time to the key's nearest event on the other side, or null if there is none.

    Only the nearest event in each direction is checked, which avoids a pairwise join.
    """
    neighbour_scans = {}
    for side_name, side in (("left", LEFT), ("right", RIGHT)):
        time_on_side = F.when(F.col("side") == side, F.col(time_col))
        neighbour_scans[f"_{side_name}_before"] = previous(time_on_side)
        neighbour_scans[f"_{side_name}_after"] = following(time_on_side)

    def distance_to(side_name: str) -> Column:
        return F.least(
            F.col(time_col) - F.col(f"_{side_name}_before"),
            F.col(f"_{side_name}_after") - F.col(time_col),
        )

    distance = F.when(F.col("side") == LEFT, distance_to("right")).otherwise(
        distance_to("left")
    )
    scanned = scan(events, [key], [time_col, "side", *tie], neighbour_scans)
    return scanned.select(
        *events.columns, F.when(F.col(key).isNotNull(), distance).alias("distance")
    )


def with_match_flag(
    events: DataFrame, key: str, time_col: str, tolerance: int, tie: Sequence[str] = ()
) -> DataFrame:
    """Add ``matched``: whether the other side has an event with the same key within ``tolerance``."""
    is_matched = F.coalesce(F.col("distance") <= tolerance, F.lit(False))
    return with_nearest_match_distance(events, key, time_col, tie).select(
        *events.columns, is_matched.alias("matched")
    )


def match_all_pairs(
    events: DataFrame, key: str, time_col: str, tolerance: int, tie: Sequence[str] = ()
) -> DataFrame:
    """Compute a full outer interval join of left and right events with the same key within ``tolerance``.

    The result has the key, an ``outcome`` and the structs ``left`` and ``right``. A single scan flags
    events with at least one match. Matched left events are salted, and each matched right event is
    replicated to the left timestamps and salts within its range. This spreads skew on either side
    across tasks and generates only pairs that match.
    """
    event = F.struct(*events.columns)
    side = F.col("side")
    bucket_width = 2 * tolerance + 1
    flagged = materialize(with_match_flag(events, key, time_col, tolerance, tie))
    salt = F.pmod(F.xxhash64(event), F.lit(get_shuffle_partitions(events.sparkSession)))
    left = flagged.filter(F.col("matched") & (side == LEFT)).select(
        key, time_col, salt.alias("salt"), event.alias("left")
    )
    bucket = floor_div(F.col(time_col), bucket_width).alias("slot")
    right = flagged.filter(F.col("matched") & (side == RIGHT)).select(
        key, bucket, event.alias("right")
    )
    bucket_range = F.sequence(
        floor_div(F.col(time_col) - tolerance, bucket_width),
        floor_div(F.col(time_col) + tolerance, bucket_width),
    )
    left_join_keys = (
        left.drop("left").distinct().withColumn("slot", F.explode(bucket_range))
    )
    pairs = (
        salted_lookup_join(right, left_join_keys, [key, "slot"], "right")
        .filter(F.abs(F.col("right")[time_col] - F.col(time_col)) <= tolerance)
        .join(left, [key, time_col, "salt"])
        .select(key, F.lit(MATCH).alias("outcome"), "left", "right")
    )
    unmatched = flagged.filter(~F.col("matched")).select(
        key,
        _unmatched_outcome().alias("outcome"),
        F.when(side == LEFT, event).alias("left"),
        F.when(side == RIGHT, event).alias("right"),
    )
    return pairs.unionByName(unmatched)


def with_nearest_right(
    events: DataFrame, key: str, time_col: str, tie: str
) -> DataFrame:
    """As-of join each left event to the key's nearest right event in each direction.

    ``before`` is the nearest strictly earlier event and ``after`` the nearest at or after its time,
    both as structs of all columns. Among right events with the same time, the smallest ``tie`` is used.
    """
    is_right = F.col("side") == RIGHT
    right_event = F.when(is_right & F.col(key).isNotNull(), F.struct(*events.columns))
    is_duplicate_time = F.col("_right_time").eqNullSafe(F.col(time_col))
    scanned = scan(
        events,
        [key],
        [time_col, "side", tie],
        {
            "after": following(right_event),
            "_right_time": previous(F.when(is_right, F.col(time_col))),
        },
        {"before": previous(F.when(~is_duplicate_time, right_event))},
    )
    return scanned.filter(~is_right).drop("_right_time")


def with_lookback_totals(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    lookback: int,
    tie: str,
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add to each probe at time ``t`` the ``totals`` of its key's events in ``(t - lookback, t]``.

    ``totals`` are counts or sums, and ``last_event_time`` is the time of the latest event at or
    before the probe. Each event is added to a running sum at its time and subtracted ``lookback``
    later, which avoids a range join between probes and events. ``probes`` is read twice.
    """
    bucket = floor_div(F.col(time_col), lookback)
    probe_buckets = probes.select(
        key, F.explode(F.array(bucket - 1, bucket)).alias("slot")
    ).distinct()
    deltas = (
        events.groupBy(key, time_col)
        .agg(*[value.alias(name) for name, value in totals.items()])
        .withColumn("slot", bucket)
        .join(probe_buckets, [key, "slot"], "left_semi")
        .withColumn("_sign", F.explode(F.array(F.lit(1), F.lit(-1))))
        .select(
            key,
            F.when(F.col("_sign") > 0, F.col(time_col))
            .otherwise(F.col(time_col) + lookback)
            .alias(time_col),
            F.col("_sign").cast("bigint").alias(tie),
            *[(F.col(name) * F.col("_sign")).alias(f"_step_{name}") for name in totals],
        )
    )
    is_addition = (F.col("side") == LEFT) & (F.col(tie) > 0)
    scans = {name: sum_before(F.col(f"_step_{name}")) for name in totals}
    scans["last_event_time"] = previous(F.when(is_addition, F.col(time_col)))
    scanned = scan(
        materialize(union_sides(deltas, probes)), [key], [time_col, "side", tie], scans
    )
    return scanned.filter(F.col("side") == RIGHT).select(*probes.columns, *scans)


def _unmatched_outcome() -> Column:
    return F.when(F.col("side") == LEFT, UNMATCHED_LEFT).otherwise(UNMATCHED_RIGHT)
