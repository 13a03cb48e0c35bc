"""Event buffers that store either individual rows or partial aggregates, which reduce hot keys early.

``hold`` converts events to the buffered representation, and ``is_ready`` selects the buffered rows
that the rules can process at a given watermark. ``grain`` is the buffer's time granularity.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwatch.operators.sessions import session_parts
from shopwatch.operators.windows import SlidingWindow, aggregate_panes
from shopwatch.streaming.steps import TIME_COLUMN, is_before


class RowBuffer:
    """Buffers individual rows until the watermark passes them. Used for pattern detection and matching."""

    takes_late_rows, grain = False, 1

    def hold(self, events: DataFrame) -> DataFrame:
        return events

    def is_ready(self, watermark: float) -> Column:
        return is_before(F.col(TIME_COLUMN), watermark)


@dataclass(frozen=True)
class PaneBuffer:
    """Buffers one aggregate per key and pane, instead of one per key and sliding window.

    A late row whose pane has closed misses its first window but still counts toward open windows.
    """

    window: SlidingWindow
    keys: Sequence[str]
    aggregates: Mapping[str, Column]
    takes_late_rows = True

    @property
    def grain(self) -> int:
        return self.window.pane_ms

    def hold(self, events: DataFrame) -> DataFrame:
        return aggregate_panes(
            events, self.keys, F.col(TIME_COLUMN), self.window, **self.aggregates
        )

    def is_ready(self, watermark: float) -> Column:
        return is_before(F.col("first_end"), watermark + 1)


@dataclass(frozen=True)
class SessionBuffer:
    """Buffers counts or sums per key and partial session. Inactivity longer than ``gap`` ends a session."""

    gap: int
    keys: Sequence[str]
    sums: Mapping[str, Column]
    takes_late_rows, grain = False, 1

    def hold(self, events: DataFrame) -> DataFrame:
        return session_parts(events, self.keys, TIME_COLUMN, self.gap, **self.sums)

    def is_ready(self, watermark: float) -> Column:
        return is_before(F.col("first_time"), watermark)


Buffer = RowBuffer | PaneBuffer | SessionBuffer
