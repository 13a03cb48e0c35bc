"""Sliding windows over epoch milliseconds.

An event belongs to ``size / slide`` windows, and duplicating it into each is what makes sliding windows
expensive. These operators avoid that in two steps. Events are first pre-aggregated per *pane*, the
longest interval that no window boundary splits; this also reduces hot keys across many tasks. Sums are
then stored as *spans*: consecutive windows, from ``first_end`` to ``last_end``, in which a key's total
is constant. Spans can be filtered and ranked before they are exploded into individual windows.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopwatch.functions.time import (
    MAX_TIME,
    MIN_TIME,
    SECOND_MS,
    seconds_to_millis,
    to_millis,
)
from shopwatch.session import (
    repartition_by_size,
    get_max_task_rows,
    estimate_task_count,
)

# Up to this many windows per event, exploding all spans is cheaper than pruning those that cannot reach the top N.
FEW_WINDOWS_THRESHOLD = 16
# Approximate minimum number of key buckets per task, to balance task sizes.
_BUCKETS_PER_TASK = 4


@dataclass(frozen=True)
class SlidingWindow:
    """Epoch-aligned windows that start at every multiple of the slide. The end is exclusive."""

    size_ms: int
    slide_ms: int

    def __post_init__(self) -> None:
        if not 0 < self.slide_ms <= self.size_ms:
            raise ValueError("the slide must be positive and no longer than the window")

    @classmethod
    def of(cls, size: str, slide: str) -> "SlidingWindow":
        """Create a sliding window from two durations, such as ``"1 hour"`` and ``"5 minutes"``."""
        return cls(to_millis(size), to_millis(slide))

    @property
    def pane_ms(self) -> int:
        """The length of a pane."""
        return math.gcd(self.size_ms, self.slide_ms)

    @property
    def per_event(self) -> int:
        """The maximum number of windows that an event belongs to."""
        return -(-self.size_ms // self.slide_ms)

    @property
    def block_ms(self) -> int:
        """The length of a block: a range of window ends whose spans are computed together."""
        return self.per_event * self.slide_ms

    @property
    def min_end(self) -> int:
        """The earliest window end that fits in a bigint."""
        return MIN_TIME + (self.size_ms - MIN_TIME) % self.slide_ms

    @property
    def max_end(self) -> int:
        """The latest window end that fits in a bigint."""
        return MAX_TIME - (MAX_TIME - self.size_ms) % self.slide_ms

    def fits(self, time_ms: Column) -> Column:
        """Check that all window ends of a timestamp fit in a bigint. If not, it is assigned to no window."""
        return time_ms < self.max_end - self.size_ms + self.slide_ms

    def time_of(self, seconds_col: str) -> Column:
        """Convert epoch seconds to milliseconds, clamping an underflow to ``MIN_TIME`` if it is in the same pane."""
        in_first_pane = F.col(seconds_col).between(
            -((MIN_TIME % self.pane_ms - MIN_TIME) // SECOND_MS), 0
        )
        return F.coalesce(
            seconds_to_millis(seconds_col), F.when(in_first_pane, MIN_TIME)
        )

    def pane_of(self, time_ms: Column) -> Column:
        """Return the last millisecond of the pane that contains ``time_ms``."""
        return time_ms + (self.pane_ms - 1 - F.pmod(time_ms, F.lit(self.pane_ms)))

    def first_end(self, time_ms: Column) -> Column:
        """Return the end of the first window that contains ``time_ms``, which is the next window end after it."""
        return time_ms + (
            self.slide_ms - _offset_in_step(time_ms, self.min_end, self.slide_ms)
        )

    def last_end(self, time_ms: Column) -> Column:
        """Return the end of the last window that contains ``time_ms``."""
        return time_ms + (self.size_ms - F.pmod(time_ms, F.lit(self.slide_ms)))

    def block_of(self, window_end: Column) -> Column:
        """Return the first window end of the block that contains ``window_end``."""
        return window_end - _offset_in_step(window_end, self.min_end, self.block_ms)

    def blocks_of(self, first_end: Column, last_end: Column) -> Column:
        """Return an array of the blocks that cover the windows from ``first_end`` to ``last_end``."""
        return F.sequence(
            self.block_of(first_end),
            self.block_of(last_end),
            F.lit(self.block_ms).cast("bigint"),
        )


def _offset_in_step(time_ms: Column, origin: int, step: int) -> Column:
    """Compute ``(time_ms - origin) mod step`` without bigint overflow."""
    return F.pmod(time_ms.cast("bigint") % step - origin % step, F.lit(step))


@dataclass(frozen=True)
class Share:
    """A row's contribution to a total: ``amount`` is added to each window from ``first_end`` to ``last_end``."""

    amount: Column
    first_end: Column
    last_end: Column

    @classmethod
    def of(
        cls, column: str, first_end: str = "first_end", shift_ms: int = 0
    ) -> "Share":
        """Create a share that adds a pane's ``column`` to its windows, optionally shifted ``shift_ms`` later."""
        return cls(
            F.col(column), F.col(first_end) + shift_ms, F.col("last_end") + shift_ms
        )

    def blocks(self, window: SlidingWindow) -> Column:
        """Return an array of the blocks that the share overlaps, which is empty if it has no windows."""
        has_windows = self.first_end <= self.last_end
        return F.when(
            has_windows, window.blocks_of(self.first_end, self.last_end)
        ).otherwise(F.array())


@dataclass(frozen=True)
class Measure:
    """An aggregate expression and an optional aggregate function that merges its partial results."""

    aggregate: Column
    merge: Callable[[str], Column] | None = None


@dataclass(frozen=True)
class Volume:
    """Size estimate for partitioning: an upper bound on the ``total`` pane count, and bucket counts per block.

    ``lots`` maps the id of a group's block to its number of hash buckets. It only lists blocks that need more than
    one, so it has a few entries per task regardless of history length. It is ``None`` without per-block counts.
    """

    total: int = 0
    lots: Mapping[int, int] | None = None

    @classmethod
    def of_panes(
        cls,
        panes: DataFrame,
        group_keys: Sequence[str],
        blocks: Column,
        window: SlidingWindow,
    ) -> "Volume":
        """Count panes per group and block. With no ``group_keys`` and many windows per event, count only the total."""
        if not group_keys and window.per_event > FEW_WINDOWS_THRESHOLD:
            return cls(panes.count())
        panes_per_bucket = get_max_task_rows(panes.sparkSession) / (
            _BUCKETS_PER_TASK * min(window.per_event, FEW_WINDOWS_THRESHOLD)
        )
        in_first_block = F.coalesce("_nth", F.lit(0)) == 0
        block_sizes = (
            panes.select(*group_keys, F.posexplode_outer(blocks).alias("_nth", "block"))
            .groupBy(_block_id(group_keys).alias("_block_id"))
            .agg(
                F.count_if(in_first_block).alias("_panes"),
                F.ceil(F.count("*") / panes_per_bucket).alias("_lots"),
            )
        )
        large_block = F.when(F.col("_lots") > 1, F.struct("_block_id", "_lots"))
        total, bucket_counts = block_sizes.agg(
            F.sum("_panes"), F.collect_list(large_block)
        ).first()
        return cls(total or 0, dict(bucket_counts))

    @classmethod
    def of_events(
        cls,
        events: DataFrame,
        group_keys: Sequence[str],
        time_ms: Column,
        window: SlidingWindow,
    ) -> "Volume":
        """Estimate the volume by counting each event as a pane, which avoids aggregating the events twice."""
        valid_events = events.filter(window.fits(time_ms)).withColumn(
            "pane_time", time_ms
        )
        blocks = window.blocks_of(F.col("first_end"), F.col("last_end"))
        return cls.of_panes(
            with_window_range(valid_events, window), group_keys, blocks, window
        )

    def with_lot(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add ``_lot``, the hash bucket of the last of ``keys`` within each row's group and ``block``."""
        num_buckets = F.lit(1)
        if self.lots:
            large_blocks = pa.table(
                {"_block_id": list(self.lots), "_lots": list(self.lots.values())}
            )
            same_block = _block_id(keys[:-1]) == F.col("_block_id")
            df = df.join(
                F.broadcast(df.sparkSession.createDataFrame(large_blocks)),
                same_block,
                "left",
            )
            num_buckets = F.coalesce("_lots", num_buckets)
        return df.withColumn("_lot", F.pmod(F.xxhash64(keys[-1]), num_buckets)).drop(
            "_block_id", "_lots"
        )


def _block_id(group_keys: Sequence[str]) -> Column:
    """Hash the group keys and ``block`` to an id. A collision only gives blocks more buckets than they need."""
    return F.xxhash64(*group_keys, "block")


def aggregate_panes(
    events: DataFrame,
    keys: Sequence[str],
    time_ms: Column,
    window: SlidingWindow,
    **aggregates: Column,
) -> DataFrame:
    """Aggregate events per key and pane; ``first_end`` and ``last_end`` give the pane's window range."""
    panes = (
        events.filter(window.fits(time_ms))
        .groupBy(*keys, window.pane_of(time_ms).alias("pane_time"))
        .agg(*[expr.alias(name) for name, expr in aggregates.items()])
    )
    return with_window_range(panes, window)


def count_panes(
    events: DataFrame,
    keys: Sequence[str],
    time_ms: Column,
    window: SlidingWindow,
    count_col: str,
    num_events: int | None = None,
) -> DataFrame:
    """Count events per key and pane, with tasks sized for ``num_events``. If omitted, it is counted eagerly.

    A plain aggregation holds every pane of an input partition in memory, and then every pane of a
    shuffle partition. So events that need more than one task are first projected to keys and panes and
    repartitioned. A pane then has one row per input partition that contains it, which spreads a hot
    key across tasks; :func:`sum_spans` sums these partial counts.
    """
    # A task holds each pane twice, as a partial and as a final count.
    num_tasks = estimate_task_count(
        events.sparkSession, 2 * (events.count() if num_events is None else num_events)
    )
    if num_tasks == 1:
        return aggregate_panes(
            events, keys, time_ms, window, **{count_col: F.count("*")}
        )
    salted = events.filter(window.fits(time_ms)).select(
        *keys,
        window.pane_of(time_ms).alias("pane_time"),
        F.spark_partition_id().alias("_origin"),
    )
    panes = (
        salted.repartition(num_tasks, *salted.columns)
        .groupBy(*salted.columns)
        .agg(F.count("*").alias(count_col))
    )
    return with_window_range(panes.drop("_origin"), window)


def with_window_range(panes: DataFrame, window: SlidingWindow) -> DataFrame:
    """Replace ``pane_time``, any timestamp in a pane, with the ends of the pane's first and last windows."""
    time_ms = F.col("pane_time")
    bounds = {
        "first_end": window.first_end(time_ms),
        "last_end": window.last_end(time_ms),
    }
    return panes.withColumns(bounds).drop("pane_time")


def count_members(
    panes: DataFrame,
    keys: Sequence[str],
    distinct_col: str,
    window: SlidingWindow,
    **merges: Column,
) -> DataFrame:
    """Prepare an exact distinct count from panes that are aggregated per key and ``distinct_col``.

    A value's pane counts only toward windows that none of its earlier panes covers. The result
    has ``members`` to add to the windows from ``new_from`` to ``last_end``, so that a distinct count
    becomes a sum. ``merges`` aggregate the panes' other columns. Null values are not counted.
    """
    window_spec = Window.partitionBy(*keys, distinct_col).orderBy(
        "last_end", "first_end"
    )
    prev_last_end = F.lag(F.least("last_end", F.lit(MAX_TIME - window.slide_ms))).over(
        window_spec
    )
    new_from = F.greatest("first_end", prev_last_end + window.slide_ms)
    return (
        panes.withColumn("new_from", new_from)
        .groupBy(*keys, "first_end", "last_end", "new_from")
        .agg(
            F.count(distinct_col).alias("members"),
            *[expr.alias(name) for name, expr in merges.items()],
        )
    )


def sum_spans(
    rows: DataFrame,
    keys: Sequence[str],
    window: SlidingWindow,
    volume: Volume | None = None,
    /,
    **totals: Share,
) -> DataFrame:
    """Sum shares per key and window, and return the spans with at least one non-zero total.

    A share becomes a positive delta at its first window and a negative delta after its last, so the
    totals are running sums of deltas. They reset in every ``block``, which no span crosses: a task sees
    one key's deltas for one window length, regardless of key skew or history length.
    ``rows`` should be pre-aggregated per pane.

    The task count is derived from the ``volume`` of ``rows``, which is computed eagerly if omitted,
    and leaves each task headroom to explode and rank its spans. All keys but the last define a group. A
    group's block is co-located in as few tasks as its size allows, so a ranking can prune most keys locally.
    """
    group_keys = keys[:-1]
    covered_blocks = reduce(
        F.array_union, [share.blocks(window) for share in totals.values()]
    )
    volume = volume or Volume.of_panes(rows, group_keys, covered_blocks, window)
    estimated_rows = (
        volume.total * len(totals) * min(window.per_event, FEW_WINDOWS_THRESHOLD)
    )
    shares = [
        F.struct(
            share.first_end.alias("first_end"),
            share.last_end.alias("last_end"),
            *[
                (share.amount if column == name else F.lit(0))
                .cast("bigint")
                .alias(column)
                for column in totals
            ],
        )
        for name, share in totals.items()
    ]
    first = F.col("first_end")
    last = F.col("last_end")
    block = F.col("block")
    blocks = window.blocks_of(first, last)
    increment = F.struct(F.greatest(first, block).alias("at"), F.lit(1).alias("sign"))
    decrement = F.struct(
        F.try_add(last, F.lit(window.slide_ms)).alias("at"), F.lit(-1).alias("sign")
    )
    exploded = (
        rows.select(*keys, F.inline(F.array(*shares)))
        .filter(first <= last)
        .withColumn("block", F.explode(blocks))
    )
    shuffle_keys, window_keys = keys, keys
    if (
        keys
        and volume.lots is not None
        and estimate_task_count(rows.sparkSession, estimated_rows) > 1
    ):
        exploded = volume.with_lot(exploded, keys)
        shuffle_keys = [*group_keys, "_lot"]
        window_keys = [*keys, "_lot"]
    deltas = (
        repartition_by_size(exploded, estimated_rows, *shuffle_keys, "block")
        .select("*", F.inline(F.array(increment, decrement)))
        .filter(F.col("at") - block < window.block_ms)
        .select(
            *window_keys,
            "block",
            "at",
            *[(F.col(name) * F.col("sign")).alias(name) for name in totals],
        )
    )
    window_spec = Window.partitionBy(*window_keys, "block").orderBy("at")
    cumulative_spec = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    max_offset = window.block_ms - window.slide_ms
    span_end = F.coalesce(
        F.lead("at").over(window_spec) - window.slide_ms,
        F.least(block, F.lit(window.max_end - max_offset)) + max_offset,
    )
    any_nonzero = F.lit(False)
    for name in totals:
        any_nonzero |= F.col(name) != 0
    return deltas.select(
        *keys,
        "block",
        F.col("at").alias("first_end"),
        span_end.alias("last_end"),
        *[F.sum(name).over(cumulative_spec).alias(name) for name in totals],
    ).filter((first <= last) & any_nonzero)


def explode_windows(spans: DataFrame, window: SlidingWindow) -> DataFrame:
    """Explode spans or panes into one row per ``window_end``."""
    window_ends = F.sequence(
        "first_end", "last_end", F.lit(window.slide_ms).cast("bigint")
    )
    return spans.withColumn("window_end", F.explode(window_ends)).drop(
        "first_end", "last_end", "block"
    )


def count_spans(
    events: DataFrame,
    keys: Sequence[str],
    time_ms: Column,
    window: SlidingWindow,
    count_col: str = "count",
) -> DataFrame:
    """Count events per key and return the counts as spans."""
    volume = Volume.of_events(events, keys[:-1], time_ms, window)
    panes = count_panes(events, keys, time_ms, window, count_col, volume.total)
    return sum_spans(panes, keys, window, volume, **{count_col: Share.of(count_col)})


def count_blocks(
    events: DataFrame, keys: Sequence[str], time_ms: Column, window: SlidingWindow
) -> DataFrame:
    """Return one row per key and ``block``, with the event count for each of its windows in the array ``_counts``.

    Intended for few windows per event. Tasks are sized as in :func:`sum_spans`, and rows with the same
    group, ``block`` and hash bucket (``_lot``) are co-located in one partition.
    """
    group_keys = keys[:-1]
    first = F.col("first_end")
    last = F.col("last_end")
    block = F.col("block")
    volume = Volume.of_events(events, group_keys, time_ms, window)
    estimated_rows = volume.total * window.per_event
    panes = count_panes(events, keys, time_ms, window, "_events", volume.total)
    exploded = volume.with_lot(
        panes.withColumn("block", F.explode(window.blocks_of(first, last))), keys
    )
    counts = [
        F.sum(
            F.when(
                F.lit(offset).between(first - block, last - block), F.col("_events")
            ).otherwise(0)
        )
        for offset in range(0, window.block_ms, window.slide_ms)
    ]
    repartitioned = repartition_by_size(
        exploded, estimated_rows, *group_keys, "_lot", "block"
    )
    return repartitioned.groupBy(*keys, "_lot", "block").agg(
        F.array(*counts).alias("_counts")
    )


def sliding_count(
    events: DataFrame,
    keys: Sequence[str],
    time_ms: Column,
    window: SlidingWindow,
    count_col: str = "count",
) -> DataFrame:
    """Count events per key and ``window_end``. Empty windows are omitted."""
    return explode_windows(
        count_spans(events, keys, time_ms, window, count_col), window
    ).select(*keys, "window_end", count_col)


def sliding_aggregate(
    events: DataFrame,
    keys: Sequence[str],
    time_ms: Column,
    window: SlidingWindow,
    measures: Mapping[str, Measure],
    distinct: tuple[str, str] | None = None,
) -> DataFrame:
    """Compute arbitrary aggregates per key and ``window_end``.

    ``distinct`` is an (output name, input column) pair that adds an exact distinct count.
    If every measure is mergeable, only panes are exploded into their windows; otherwise raw events are.
    """
    aggregates = {name: measure.aggregate for name, measure in measures.items()}
    if any(measure.merge is None for measure in measures.values()):
        if distinct:
            aggregates[distinct[0]] = F.count_distinct(distinct[1])
        valid_events = events.filter(window.fits(time_ms)).withColumn(
            "pane_time", time_ms
        )
        exploded = explode_windows(with_window_range(valid_events, window), window)
        return exploded.groupBy(*keys, "window_end").agg(
            *[expr.alias(name) for name, expr in aggregates.items()]
        )
    pane_keys = [*keys, distinct[1]] if distinct else keys
    panes = aggregate_panes(events, pane_keys, time_ms, window, **aggregates)
    return merge_panes(panes, keys, window, measures, distinct)


def merge_panes(
    panes: DataFrame,
    keys: Sequence[str],
    window: SlidingWindow,
    measures: Mapping[str, Measure],
    distinct: tuple[str, str] | None = None,
) -> DataFrame:
    """Merge pre-aggregated panes into per-window results. This is the second phase of :func:`sliding_aggregate`."""
    merges = {name: measure.merge(name) for name, measure in measures.items()}
    if distinct:
        name, distinct_col = distinct
        panes = count_members(panes, keys, distinct_col, window, **merges)
        merges[name] = F.sum(
            F.when(
                F.col("window_end") >= F.col("new_from"), F.col("members")
            ).otherwise(0)
        )
    grouped = explode_windows(panes, window).groupBy(*keys, "window_end")
    return grouped.agg(*[expr.alias(name) for name, expr in merges.items()])


def merge_spans(
    spans: DataFrame, keys: Sequence[str], window: SlidingWindow, **aggregates: Column
) -> DataFrame:
    """Merge each key's adjacent spans into contiguous ranges (gaps and islands).

    A key has at most one span per window end, so its partition grows with time but not with event volume.
    """
    window_spec = Window.partitionBy(*keys).orderBy("first_end")
    is_adjacent = F.lag("last_end").over(window_spec) + window.slide_ms == F.col(
        "first_end"
    )
    return (
        spans.withColumn(
            "run_start", F.when(is_adjacent, None).otherwise(F.col("first_end"))
        )
        .withColumn("first_window_end", F.max("run_start").over(window_spec))
        .groupBy(*keys, "first_window_end")
        .agg(
            F.max("last_end").alias("last_window_end"),
            *[expr.alias(name) for name, expr in aggregates.items()],
        )
    )


def merge_windows(
    rows: DataFrame, keys: Sequence[str], window: SlidingWindow, **aggregates: Column
) -> DataFrame:
    """Like :func:`merge_spans`, for rows that each represent a single ``window_end``."""
    end = F.col("window_end")
    return merge_spans(
        rows.withColumns({"first_end": end, "last_end": end}),
        keys,
        window,
        **aggregates,
    )
