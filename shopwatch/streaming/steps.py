"""Event-time steps and the stateful operators that run incrementally across them.

A job's rules are written once, as a function of the newly finalized rows and a :class:`Step`. A batch
run is a single step over all time. A stream runs one step per micro-batch and carries pending state,
such as unpaid orders, to the next. Both use the same batch operators.

All times and bounds in this module are integers in the job's time unit.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwatch.functions.time import MAX_TIME, MIN_TIME
from shopwatch.operators.matching import MATCH, match_one_to_one
from shopwatch.operators.patterns import followed_by, strict_sequence
from shopwatch.operators.ranking import top_n_per_window
from shopwatch.operators.sessions import merge_sessions
from shopwatch.operators.windows import (
    FEW_WINDOWS_THRESHOLD,
    Share,
    SlidingWindow,
    Volume,
    sum_spans,
)

# Name of the event-time column.
TIME_COLUMN = "_time"


class Step:
    """A watermark advance from ``since`` to ``until``: every row before ``until`` has been seen.

    This base class is the step of a batch run, which carries no state. A step known to be small can
    disable ``split_hot_keys``. ``events`` holds the step's new events, if they are cached.
    """

    since: float = -math.inf
    until: float = math.inf
    split_hot_keys: bool = True
    events: DataFrame | None = None

    def __init__(self) -> None:
        self._cached = []

    def __enter__(self) -> "Step":
        return self

    def __exit__(self, *exc_info: object) -> None:
        for df in reversed(self._cached):
            df.unpersist()

    def cache(self, df: DataFrame) -> DataFrame:
        """Cache ``df`` until the step's ``with`` block exits."""
        self._cached.append(df.persist())
        return df

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` on disk until the ``with`` block exits, for a plan that reads it twice.

        Spark does not reuse shuffles downstream of cached ``events``. This is a no-op if the step is small
        or has no cached events.
        """
        if self.events is not None and self.split_hot_keys:
            self._cached.append(df.persist(StorageLevel.DISK_ONLY))
            df.count()
        return df

    def volume(self, window: SlidingWindow) -> Volume | None:
        """Return a bound on the step's pane volume without aggregating, or None if the panes must be counted."""
        return (
            None
            if self.events is None
            else Volume.of_events(self.events, [], F.col(TIME_COLUMN), window)
        )

    def advance(
        self,
        new_row_count: int,
        max_event_times: Mapping[str, int | None],
        watermark_delays: Mapping[str, int],
    ) -> None:
        """Record the number of new rows and the latest event time of each feed."""

    def resume(self, state_name: str, df: DataFrame) -> DataFrame:
        """Return the union of ``df`` and the rows last saved under ``state_name``."""
        return df

    def carry(self, state_name: str, df: DataFrame) -> None:
        """Save ``df`` as state for the next step."""

    def reuse(self, df: DataFrame) -> DataFrame:
        """Mark ``df`` as used by both the result and the saved state, so that it is computed once."""
        return df


def is_before(event_time: Column, cutoff: float) -> Column:
    """Check whether ``event_time`` is before ``cutoff``, which may be infinite or outside the 64-bit range."""
    return event_time < cutoff if MIN_TIME <= cutoff <= MAX_TIME else F.lit(cutoff > 0)


def get_closing_panes(
    panes: DataFrame, window: SlidingWindow, step: Step, wait_ms: int = 0
) -> DataFrame:
    """Clip saved and new panes to the windows that close in this step, ``wait_ms`` after their end."""
    since = step.since - wait_ms
    until = step.until - wait_ms
    first_end = F.col("first_end")
    last_end = F.col("last_end")
    panes = step.resume("panes", panes)
    step.carry("panes", panes.filter(~is_before(last_end, until + 1)))
    if since >= MIN_TIME:
        panes = panes.withColumn(
            "first_end", F.greatest(first_end, window.first_end(F.lit(since)))
        )
    if window.min_end <= until < MAX_TIME:
        panes = panes.withColumn(
            "last_end",
            F.least(last_end, window.first_end(F.lit(until)) - window.slide_ms),
        )
    return panes.filter((first_end <= last_end) & is_before(first_end, until + 1))


def count_closed_windows(
    panes: DataFrame, key: str, count_col: str, window: SlidingWindow, step: Step
) -> DataFrame:
    """Sum ``count_col`` per key into spans of the windows closing in this step. Small steps skip volume estimation."""
    volume = step.volume(window) if step.split_hot_keys else Volume()
    return sum_spans(
        get_closing_panes(panes, window, step),
        [key],
        window,
        volume,
        **{count_col: Share.of(count_col)}
    )


def rank_closed_windows(
    panes: DataFrame,
    key: str,
    count_col: str,
    n: int,
    window: SlidingWindow,
    step: Step,
) -> DataFrame:
    """Return the top ``n`` keys by ``count_col`` in each window that closes in this step."""
    spans = count_closed_windows(panes, key, count_col, window, step)
    if window.per_event > FEW_WINDOWS_THRESHOLD:
        # With many windows per event, ranking reads the spans twice: to compute thresholds, then to filter by them.
        spans = step.store(spans)
    return top_n_per_window(spans, key, count_col, n, window)


def get_closed_sessions(
    partial_sessions: DataFrame,
    keys: Sequence[str],
    gap: int,
    sum_cols: Sequence[str],
    step: Step,
) -> DataFrame:
    """Merge saved and new partial sessions, and return those that can no longer be extended."""
    sessions = step.reuse(
        merge_sessions(step.resume("sessions", partial_sessions), keys, gap, sum_cols)
    )
    is_closed = is_before(F.col("last_time"), step.until - gap)
    step.carry("sessions", sessions.filter(~is_closed))
    return sessions.filter(is_closed)


def find_new_sequences(
    events: DataFrame,
    keys: Sequence[str],
    pattern: Mapping[str, Column],
    within: int,
    step: Step,
    keep: Sequence[str] = (),
    tie_breakers: Sequence[str] = ("seq",),
) -> DataFrame:
    """Return the strict sequences completed in this step, with one struct per event."""
    events = step.resume("recent", events)
    step.carry(
        "recent",
        events.filter(
            ~is_before(
                F.col(TIME_COLUMN), step.until - (within - 1) * (len(pattern) - 1)
            )
        ),
    )
    sequences = strict_sequence(
        events,
        keys,
        [TIME_COLUMN, *tie_breakers],
        pattern,
        within,
        keep,
        step.split_hot_keys,
    )
    return sequences.filter(
        ~is_before(F.col(list(pattern)[-1])[TIME_COLUMN], step.since)
    )


def resolve_starts(
    events: DataFrame,
    keys: Sequence[str],
    start: Column,
    follow: Column,
    within: int,
    step: Step,
    keep: Sequence[str] = (),
    tie_breakers: Sequence[str] = ("seq",),
) -> DataFrame:
    """Return the start events that matched a ``follower`` or timed out in this step."""
    events = step.resume("open", events)
    starts = step.reuse(
        followed_by(
            events,
            keys,
            [TIME_COLUMN, *tie_breakers],
            start,
            follow,
            within,
            keep,
            step.split_hot_keys,
        )
    )
    is_resolved = F.col("follower").isNotNull() | is_before(
        F.col(TIME_COLUMN), step.until - within + 1
    )
    step.carry("open", starts.filter(~is_resolved).select(*events.columns))
    return starts.filter(is_resolved)


def resolve_matches(
    events: DataFrame,
    key: str,
    tolerance: int,
    step: Step,
    tie_breakers: Sequence[str] = ("seq",),
) -> DataFrame:
    """Return the one-to-one matches made in this step and the events that expired unmatched.

    An event counts as unmatched only once both feeds have passed its deadline.
    """
    events = step.resume("waiting", events)
    outcomes = step.reuse(
        match_one_to_one(
            events, key, TIME_COLUMN, tolerance, tie_breakers, step.split_hot_keys
        )
    )
    event = F.coalesce("left", "right")
    should_emit = (F.col("outcome") == MATCH) | is_before(
        event[TIME_COLUMN], step.until - tolerance
    )
    can_still_match = ~should_emit & ~F.col("has_successor")
    step.carry(
        "waiting",
        outcomes.filter(can_still_match).select(event.alias("event")).select("event.*"),
    )
    # An event superseded by a newer one can no longer match, but is not emitted before its deadline.
    final_outcomes = step.resume(
        "displaced", outcomes.filter(~can_still_match).drop("has_successor")
    )
    step.carry("displaced", final_outcomes.filter(~should_emit))
    return final_outcomes.filter(should_emit)
