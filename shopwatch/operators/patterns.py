"""Time-bounded event pattern matching.

``order_by`` sorts each key's events and starts with the integer event time. ``within`` is an exclusive
bound in the same unit: events exactly ``within`` apart do not match. Conditions are boolean
columns, combined with ``&``; a null condition is treated as false.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwatch.functions.time import time_between
from shopwatch.operators.ordering import following, previous, scan
from shopwatch.session import materialize


def strict_sequence(
    events: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    steps: Mapping[str, Column],
    within: int,
    keep: Sequence[str] = (),
    split_hot_keys: bool = True,
) -> DataFrame:
    """Find strictly contiguous events that match ``steps`` in order, with gaps shorter than ``within``.

    Any other event of the key between two steps breaks the match, and matches may overlap. The result has
    the key and one struct per step, named after the step, with the ``order_by`` and ``keep`` columns.
    """
    time_col = order_by[0]
    event = F.struct(*order_by, *keep)
    (prev_step, condition), *remaining_steps = steps.items()
    partial_match = F.when(condition, F.struct(event.alias(prev_step)))
    passes = []
    for step, condition in remaining_steps:
        # The wrapper struct is never null, so the scan reads the adjacent row instead of skipping to a match.
        passes.append(
            {f"_before_{step}": previous(F.struct(partial_match.alias("progress")))}
        )
        prev_match = F.col(f"_before_{step}.progress")
        within_limit = (
            time_between(prev_match[prev_step][time_col], F.col(time_col)) < within
        )
        partial_match = F.when(
            condition & within_limit, prev_match.withField(step, event)
        )
        prev_step = step
    matches = scan(
        events, key, order_by, *passes, split_hot_keys=split_hot_keys
    ).select(*key, partial_match.alias("_match"))
    return matches.filter(F.col("_match").isNotNull()).select(*key, "_match.*")


def followed_by(
    events: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    is_start: Column,
    is_follower: Column,
    within: int | None,
    keep: Sequence[str] = (),
    split_hot_keys: bool = True,
) -> DataFrame:
    """Match each ``is_start`` event to the next ``is_follower`` event, ignoring events in between.

    ``follower`` is a struct of that event's time and ``keep`` columns, or null if the match timed
    out. Several start events may share one follower. With ``within=None`` there is no time limit.
    """
    time_col = order_by[0]
    follower_scan = following(F.when(is_follower, F.struct(time_col, *keep)))
    scanned = scan(
        events.filter(is_start | is_follower),
        key,
        order_by,
        {"follower": follower_scan},
        split_hot_keys=split_hot_keys,
    )
    start_events = scanned.filter(is_start)
    if within is None:
        return start_events
    within_limit = time_between(F.col(time_col), F.col("follower")[time_col]) < within
    return start_events.withColumn("follower", F.when(within_limit, F.col("follower")))


def find_consecutive_runs(
    events: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    condition: Column,
    within: int,
) -> DataFrame:
    """Return the events that satisfy ``condition``, each with the ``run_start`` of its run.

    A run is a maximal sequence of contiguous matching events with gaps shorter than ``within``.
    ``run_start`` is a struct of the ``order_by`` columns of its first event.
    """
    event_time = F.col(order_by[0])
    position = F.struct(*order_by)
    continues_run = condition & (
        time_between(F.col("_before.time"), event_time) < within
    )
    scanned = scan(
        events,
        key,
        order_by,
        {"_before": previous(F.struct(F.when(condition, event_time).alias("time")))},
        {"run_start": previous(F.when(continues_run, None).otherwise(position))},
    )
    run_start = F.when(continues_run, F.col("run_start")).otherwise(position)
    return scanned.filter(condition).withColumn("run_start", run_start).drop("_before")


def funnel_progress(
    events: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    steps: Sequence[Column],
    within: int,
) -> DataFrame:
    """Add ``step``: the highest funnel step (1-based) that each event completes, or 0 for none.

    An event completes a step if the preceding steps occurred in order, not necessarily contiguously,
    and the first of them occurred less than ``within`` before this event.
    """
    event_time = F.col(order_by[0])
    start_time = F.when(steps[0], event_time)
    completed_steps = [F.when(steps[0], 1)]
    passes = []
    for step_number, condition in enumerate(steps[1:], start=2):
        # The latest match of the previous step also has the latest start time, so it expires last.
        passes.append({f"_began{step_number}": previous(start_time)})
        prev_start_time = F.col(f"_began{step_number}")
        start_time = F.when(
            condition & (time_between(prev_start_time, event_time) < within),
            prev_start_time,
        )
        completed_steps.append(F.when(start_time.isNotNull(), step_number))
    return scan(events, key, order_by, *passes).select(
        *events.columns, F.greatest(F.lit(0), *completed_steps).alias("step")
    )


def fixed_periods(
    events: DataFrame, key: str, time_col: str, weight_col: str, duration: int
) -> DataFrame:
    """Sum ``weight_col`` over periods of a fixed ``duration``, each opened by the first event outside a period.

    The result has the key, the period start as ``time_col``, and the sum. A period's start depends on
    all earlier events since the last gap of at least ``duration``. Each key is therefore split into runs
    at those gaps, and each run is folded independently, with at most one entry per timestamp.
    """
    totals_by_time = materialize(
        events.groupBy(key, time_col).agg(F.sum(weight_col).alias(weight_col))
    )
    runs = find_consecutive_runs(
        totals_by_time, [key], [time_col], F.lit(True), duration
    ).groupBy(key, "run_start")
    entries = runs.agg(
        F.sort_array(F.collect_list(F.struct(time_col, weight_col))).alias("entries")
    )

    def make_state(completed: Column, current: Column) -> Column:
        return F.struct(completed.alias("ended"), current.alias("running"))

    def merge_entry(acc: Column, entry: Column) -> Column:
        completed, current = acc["ended"], acc["running"]
        merged_state = make_state(
            completed,
            current.withField(weight_col, current[weight_col] + entry[weight_col]),
        )
        in_period = time_between(current[time_col], entry[time_col]) < duration
        return F.when(in_period, merged_state).otherwise(
            make_state(F.array_append(completed, current), entry)
        )

    initial_state = make_state(
        F.array().cast(entries.schema["entries"].dataType.simpleString()),
        F.get("entries", 0),
    )
    remaining = F.slice("entries", 2, F.size("entries"))
    return entries.select(
        key,
        F.inline(
            F.aggregate(
                remaining,
                initial_state,
                merge_entry,
                lambda acc: F.array_append(acc["ended"], acc["running"]),
            )
        ),
    )
