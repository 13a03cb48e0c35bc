"""Event-time operators for user-supplied events, with one API for batch and streaming DataFrames.

Each operator returns a job. ``run(folder)`` writes the results for either kind of input and resumes a
stream from its checkpoint, ``start(folder, every=...)`` runs a stream continuously, and ``results()``
returns batch results without writing them.

``time_col`` names a timestamp column; rows with a null timestamp are quarantined. Durations are strings
such as ``"10 seconds"``. ``watermark_delay`` is how far a streaming row may lag behind the latest event
time before it is set aside as late. ``tie`` names the tie-breaker columns for equal timestamps.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwatch.functions.parsing import missing_field_reason
from shopwatch.functions.time import to_millis
from shopwatch.operators.matching import LEFT, RIGHT
from shopwatch.operators.ranking import check_top_n
from shopwatch.operators.windows import SlidingWindow
from shopwatch.streaming.buffers import PaneBuffer, RowBuffer
from shopwatch.streaming.inputs import JobInput
from shopwatch.streaming.jobs import EventTimeJob
from shopwatch.streaming.steps import (
    TIME_COLUMN,
    Step,
    rank_closed_windows,
    resolve_matches,
    resolve_starts,
    find_new_sequences,
)

_NO_WATERMARK_DELAY = "0 seconds"


def sliding_top_n(
    events: DataFrame,
    key: str,
    time_col: str,
    window: SlidingWindow,
    n: int,
    *,
    where: Column | None = None,
    name: str = "count",
    watermark_delay: str = _NO_WATERMARK_DELAY,
) -> EventTimeJob:
    """Rank the top ``n`` keys per window by the number of events matching ``where``. Outputs ``ranking``."""
    check_top_n(n)
    source = JobInput(
        name="events",
        rows=events,
        source_columns=events.columns,
        reason=missing_field_reason(time_col),
        time=F.unix_millis(time_col),
        disorder=to_millis(watermark_delay),
        wanted=F.lit(True) if where is None else where,
        columns={key: F.col(key)},
    )
    return EventTimeJob(
        name="sliding_top_n",
        inputs=[source],
        buffer=PaneBuffer(window, [key], {name: F.count("*")}),
        rules=lambda panes, step: rank_closed_windows(
            panes, key, name, n, window, step
        ),
        outputs={"ranking": F.lit(True)},
        settings={
            "key": key,
            "window_ms": window.size_ms,
            "slide_ms": window.slide_ms,
            "top": n,
        },
    )


def strict_sequence(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    pattern: Mapping[str, Column],
    within: str,
    *,
    tie: Sequence[str] = (),
    watermark_delay: str = _NO_WATERMARK_DELAY,
) -> EventTimeJob:
    """Find consecutive events that match ``pattern`` in order, each less than ``within`` after the previous one.

    Outputs ``sequences``: the keys plus one struct per pattern entry, named after that entry and
    holding the other columns of the matched event.
    """
    payload_cols = [name for name in events.columns if name not in (*keys, *tie)]

    def apply_rules(df: DataFrame, step: Step) -> DataFrame:
        sequences = find_new_sequences(
            df, keys, pattern, _to_micros(within), step, payload_cols, tie
        )
        return sequences.withColumns(
            {name: F.col(name).dropFields(TIME_COLUMN) for name in pattern}
        )

    return _build_row_job(
        "sequences",
        events,
        time_col,
        watermark_delay,
        F.lit(True),
        apply_rules,
        {"key": list(keys), "within": _to_micros(within)},
    )


def followed_by(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    start: Column,
    follow: Column,
    within: str,
    *,
    tie: Sequence[str] = (),
    watermark_delay: str = _NO_WATERMARK_DELAY,
) -> EventTimeJob:
    """Pair each ``start`` event with the first subsequent ``follow`` event.

    Outputs ``starts``, where ``follower`` holds that event, or null if the ``within`` timeout expires first.
    """

    def apply_rules(df: DataFrame, step: Step) -> DataFrame:
        starts = resolve_starts(
            df,
            keys,
            start,
            follow,
            _to_micros(within),
            step,
            events.drop(*keys).columns,
            tie,
        )
        return starts.withColumn(
            "follower", F.col("follower").dropFields(TIME_COLUMN)
        ).drop(TIME_COLUMN)

    return _build_row_job(
        "starts",
        events,
        time_col,
        watermark_delay,
        start | follow,
        apply_rules,
        {"key": list(keys), "within": _to_micros(within)},
    )


def match_one_to_one(
    events: DataFrame,
    key: str,
    time_col: str,
    left: Column,
    right: Column,
    tolerance: str,
    *,
    tie: Sequence[str] = (),
    watermark_delay: str = _NO_WATERMARK_DELAY,
) -> EventTimeJob:
    """Pair events that satisfy ``left`` with events that satisfy ``right``, at most ``tolerance`` apart.

    Outputs ``matches``. Each qualifying event appears once, in the ``left`` or ``right`` struct,
    alongside the key and an ``outcome``.
    """

    def apply_rules(df: DataFrame, step: Step) -> DataFrame:
        outcomes = resolve_matches(
            df.withColumn("side", F.when(left, LEFT).otherwise(RIGHT)),
            key,
            _to_micros(tolerance),
            step,
            tie,
        )
        return outcomes.withColumns(
            {
                name: F.col(name).dropFields(TIME_COLUMN, "side")
                for name in ("left", "right")
            }
        )

    return _build_row_job(
        "matches",
        events,
        time_col,
        watermark_delay,
        left | right,
        apply_rules,
        {"key": key, "bound": _to_micros(tolerance)},
    )


def _build_row_job(
    output_name: str,
    events: DataFrame,
    time_col: str,
    watermark_delay: str,
    predicate: Column,
    rules: Callable,
    settings: dict,
) -> EventTimeJob:
    columns = {name: F.col(name) for name in events.columns}
    source = JobInput(
        "events",
        events,
        events.columns,
        missing_field_reason(time_col),
        F.unix_micros(time_col),
        _to_micros(watermark_delay),
        predicate,
        columns,
    )
    return EventTimeJob(
        output_name, [source], RowBuffer(), rules, {output_name: F.lit(True)}, settings
    )


def _to_micros(duration: str) -> int:
    return to_millis(duration) * 1000
