"""Input definitions for event-time jobs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwatch.sources.console import format_record_line
from shopwatch.streaming.steps import TIME_COLUMN


@dataclass(frozen=True)
class JobInput:
    """An input feed with its validation, filter and projection.

    ``rows`` contains the raw ``source_columns`` and any parsed columns. ``reason`` is non-null for
    invalid rows. All valid rows contribute to the watermark, which lags the maximum event ``time`` by
    ``disorder``. Only those matching ``wanted`` are projected to ``columns`` and passed to the rules.
    ``printed`` is a row's trace line, or null to omit it; by default every row is traced unchanged.
    """

    name: str
    rows: DataFrame
    source_columns: Sequence[str]
    reason: Column
    time: Column
    disorder: int
    wanted: Column
    columns: Mapping[str, Column]
    printed: Column | None = None

    def events(self) -> DataFrame:
        """Return the valid rows that match the filter, projected to the event columns."""
        return self.rows.filter(self.reason.isNull() & self.wanted).select(
            *self._event_columns()
        )

    def rejected(self) -> DataFrame:
        """Return the invalid rows with their source columns and rejection ``reason``."""
        return self.rows.filter(self.reason.isNotNull()).select(
            *self.source_columns, self.reason.alias("reason")
        )

    def arrivals(self, traced: bool) -> DataFrame:
        """Return all rows with event columns, micro-batch metadata and the raw record in a ``_<feed>`` struct."""
        line = (
            format_record_line("input", self.name, *self.source_columns)
            if self.printed is None
            else self.printed
        )
        return self.rows.select(
            F.lit(self.name).alias("_feed"),
            self.reason.alias("_reason"),
            self.wanted.alias("_wanted"),
            *([line.alias("_line")] if traced else []),
            F.struct(*self.source_columns).alias(f"_{self.name}"),
            *self._event_columns(),
        )

    def _event_columns(self) -> list[Column]:
        return [
            self.time.alias(TIME_COLUMN),
            *[expr.alias(name) for name, expr in self.columns.items()],
        ]


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
