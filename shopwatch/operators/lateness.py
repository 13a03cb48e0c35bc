"""Event lateness of stored rows, derived from their arrival order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwatch.functions.time import time_between
from shopwatch.operators.ordering import max_before, scan
from shopwatch.operators.ranking import top_n_per_window
from shopwatch.operators.windows import Share, SlidingWindow, count_panes, sum_spans
from shopwatch.session import materialize


def with_lag(
    df: DataFrame,
    event_time: Column,
    arrival_col: str = "seq",
    feed: Sequence[str] = (),
) -> DataFrame:
    """Add ``clock`` and ``lag`` in the unit of ``event_time``, dropping rows with a null event time.

    ``clock`` is the maximum event time among earlier arrivals, null for the first row. ``lag`` is
    the clock minus the row's event time, 0 for the first row. ``feed`` lists the columns that
    identify a feed; each feed has its own clock.
    """
    with_clock = scan(
        df.filter(event_time.isNotNull()),
        feed,
        [arrival_col],
        {"clock": max_before(event_time)},
    )
    return with_clock.withColumn(
        "lag", F.coalesce(time_between(event_time, F.col("clock")), F.lit(0))
    )


def first_open_end(
    time_ms: Column, watermark_ms: Column, window: SlidingWindow
) -> Column:
    """Return the end of a row's first window that was still open when the row arrived.

    Windows that end at or before the watermark are closed; a null watermark closes none. If all of
    the row's windows were closed, the result is one slide after the last window end.
    """
    first_open = F.greatest(window.first_end(time_ms), window.first_end(watermark_ms))
    return F.least(first_open, window.last_end(time_ms) + window.slide_ms)


def ranking_corrections(
    events: DataFrame,
    key: str,
    time_ms: Column,
    watermark_ms: Column,
    window: SlidingWindow,
    n: int,
    max_rows: int | None = None,
) -> DataFrame:
    """Return the ranks at which the live top ``n`` differs from the full ranking that includes late rows.

    The live ranking counts a row only in the windows that were open at its ``watermark_ms``. The result
    has the ``live_`` and ``full_`` key and count per window and rank; the live columns may be null.
    Pass ``max_rows``, an upper bound on the number of ``events``, to avoid counting them.
    """
    events = events.withColumn(
        "first_open", first_open_end(time_ms, watermark_ms, window)
    )
    panes = materialize(
        count_panes(events, [key, "first_open"], time_ms, window, "rows", max_rows)
    )

    def build_ranking(prefix: str, first_end_col: str) -> DataFrame:
        spans = sum_spans(panes, [key], window, count=Share.of("rows", first_end_col))
        ranked = top_n_per_window(spans, key, "count", n, window)
        return ranked.toDF("window_end", "place", f"{prefix}_{key}", f"{prefix}_count")

    joined = build_ranking("live", "first_open").join(
        build_ranking("full", "first_end"), ["window_end", "place"], "right"
    )
    same_key, same_count = (
        F.col(f"live_{name}").eqNullSafe(F.col(f"full_{name}"))
        for name in (key, "count")
    )
    return joined.filter(~(same_key & same_count))
