"""Skew-tolerant lag, lead and running aggregates over each key's ordered events.

``Window.partitionBy(key)`` sends all rows of a key to one task. :func:`scan` first detects hot keys in
a small sample and range-partitions their events into slices of similar size. Each slice is sorted
independently, and a one-row summary per slice carries values across slice boundaries. The boundaries
only affect load balancing: the result is always exact.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from shopwatch.session import (
    materialize,
    repartition_by_size,
    get_shuffle_partitions,
    estimate_task_count,
)

_SLICES_PER_PARTITION = 4
_MAX_SLICES = 8192
_SAMPLES_PER_SLICE = 16

# Session config key and default for the minimum row count that justifies a separate slice.
MIN_SLICE_ROWS_CONF = "spark.shopwatch.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = "20000"


@dataclass(frozen=True)
class Scan:
    """A window computation over a key's rows that excludes the current row."""

    value: Column
    summarize: Callable[[Column, Column], Column]
    over: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def previous(value: Column) -> Scan:
    """Build a scan for the last non-null ``value`` before the current row."""
    return Scan(
        value,
        summarize=lambda column, position: F.max_by(
            column, F.when(column.isNotNull(), position)
        ),
        over=lambda name, window: F.expr(f"lag({name}) IGNORE NULLS").over(window),
        combine=F.coalesce,
    )


def following(value: Column) -> Scan:
    """Build a scan for the first non-null ``value`` after the current row."""
    return Scan(
        value,
        summarize=lambda column, position: F.min_by(
            column, F.when(column.isNotNull(), position)
        ),
        over=lambda name, window: F.expr(f"lead({name}) IGNORE NULLS").over(window),
        combine=F.coalesce,
    )


def max_before(value: Column) -> Scan:
    """Build a scan for the maximum ``value`` over preceding rows, or null if there is none."""
    return Scan(
        value,
        summarize=lambda column, position: F.max(column),
        over=lambda name, window: F.max(name).over(_preceding_frame(window)),
        combine=F.greatest,
    )


def sum_before(value: Column) -> Scan:
    """Build a scan for the sum of ``value`` over preceding rows, or 0 if there is none."""
    return Scan(
        value,
        summarize=lambda column, position: F.sum(column),
        over=lambda name, window: F.coalesce(
            F.sum(name).over(_preceding_frame(window)), F.lit(0)
        ),
        combine=lambda local_sum, carry: local_sum + F.coalesce(carry, F.lit(0)),
    )


def min_slice_rows(spark: SparkSession) -> int:
    """Return the minimum row count that justifies a separate slice."""
    return int(spark.conf.get(MIN_SLICE_ROWS_CONF, _DEFAULT_MIN_SLICE_ROWS))


def scan(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    *passes: Mapping[str, Scan],
    split_hot_keys: bool = True,
) -> DataFrame:
    """Add one column per :class:`Scan`, with each key's rows sorted by ``order_by``.

    Later passes may use the columns of earlier ones; all passes share one shuffle. ``order_by`` must
    start with non-null integer columns, and tied rows must be interchangeable. An empty ``key``
    orders the whole table.

    Sampling runs eagerly, and hot keys are read once more for the summaries of all passes, so
    materialize ``df`` first if it is expensive to compute. Inputs that need more tasks than the session
    has shuffle partitions get more partitions and a second, larger sample. Pass ``split_hot_keys=False``
    when every key is known to have few rows.
    """
    position = _position(df, key, order_by)
    num_partitions = get_shuffle_partitions(df.sparkSession)
    boundaries, row_count = (
        _find_slice_boundaries(df, position, num_partitions)
        if split_hot_keys
        else ([], 0)
    )
    if (num_tasks := estimate_task_count(df.sparkSession, row_count)) > num_partitions:
        boundaries, row_count = _find_slice_boundaries(df, position, num_tasks)
    is_hot_key = _key_hash(key).isin(sorted({boundary[0] for boundary in boundaries}))
    sliced = _with_slice(df, position, boundaries)
    partition_cols = [*key, "_slice"] if boundaries or not key else key
    slice_window = Window.partitionBy(*partition_cols).orderBy(*order_by)
    # Sorting first keeps the scan inputs, which mostly duplicate existing columns, out of the shuffle.
    ordered = repartition_by_size(
        sliced, row_count, *partition_cols
    ).sortWithinPartitions(*partition_cols, *order_by)
    hot_rows = sliced.filter(is_hot_key)
    if boundaries and len(passes) > 1:
        hot_rows = materialize(hot_rows)
    for scans in passes:
        ordered = _scan_within_slices(ordered, slice_window, scans)
        if boundaries:
            carries = _compute_slice_carries(hot_rows, key, order_by, scans)
            if scans is not passes[-1]:
                carries = materialize(carries)
                hot_rows = _apply_slice_carries(
                    _scan_within_slices(hot_rows, slice_window, scans),
                    carries,
                    key,
                    scans,
                )
            ordered = _apply_slice_carries(ordered, carries, key, scans)
    return ordered.drop("_slice")


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _key_hash(key: Sequence[str]) -> Column:
    return F.xxhash64(*key) if key else F.lit(0).cast("bigint")


def _position(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> list[Column]:
    """Return a row's sort position: its key hash, followed by the leading integer ``order_by`` columns."""
    position = [_key_hash(key)]
    for name in order_by:
        if not isinstance(df.schema[name].dataType, IntegralType):
            break
        position.append(F.col(name).cast("bigint"))
    return position


def _find_slice_boundaries(
    df: DataFrame, position: Sequence[Column], num_partitions: int
) -> tuple[list[tuple[int, ...]], int]:
    """Return up to ``_MAX_SLICES`` sorted boundaries that split the hot keys, and the total row count."""
    num_slices = min(num_partitions * _SLICES_PER_PARTITION, _MAX_SLICES)
    # Hashing rows into a fixed number of buckets and keeping one row per bucket gives a uniform sample
    # of bounded size in a single pass, without knowing the row count.
    position_hash = F.xxhash64(*position)
    buckets = (
        df.groupBy(F.pmod(position_hash, F.lit(num_slices * _SAMPLES_PER_SLICE)))
        .agg(F.count("*"), *[F.min_by(part, position_hash) for part in position])
        .collect()
    )
    sample = sorted(tuple(point) for _, _, *point in buckets if None not in point)
    if not sample:
        return [], 0
    row_count = sum(size for _, size, *_ in buckets)
    min_rows = int(
        df.sparkSession.conf.get(MIN_SLICE_ROWS_CONF, _DEFAULT_MIN_SLICE_ROWS)
    )
    stride = max(_SAMPLES_PER_SLICE, min_rows * len(sample) // row_count)
    samples_per_key = Counter(point[0] for point in sample)
    hot_key_samples = [point for point in sample if samples_per_key[point[0]] > stride]
    return hot_key_samples[stride::stride], row_count


def _with_slice(
    df: DataFrame, position: Sequence[Column], boundaries: Sequence[tuple[int, ...]]
) -> DataFrame:
    """Add ``_slice``, the number of boundaries at or before the row, using binary search."""
    df = df.withColumn("_slice", F.lit(0))
    if not boundaries:
        return df
    boundaries_sql = ", ".join(
        "array({})".format(", ".join(f"{part}L" for part in boundary))
        for boundary in boundaries
    )
    df = df.withColumns(
        {"_cuts": F.expr(f"array({boundaries_sql})"), "_position": F.array(*position)}
    )
    for bit in reversed(range(len(boundaries).bit_length())):
        reached_boundary = F.try_element_at(
            "_cuts", F.col("_slice") + (1 << bit)
        ) <= F.col("_position")
        df = df.withColumn(
            "_slice", F.col("_slice") + F.when(reached_boundary, 1 << bit).otherwise(0)
        )
    return df.drop("_cuts", "_position")


def _scan_within_slices(
    df: DataFrame, slice_window: WindowSpec, scans: Mapping[str, Scan]
) -> DataFrame:
    inputs = {f"_in_{name}": spec.value for name, spec in scans.items()}
    outputs = {
        name: spec.over(f"_in_{name}", slice_window) for name, spec in scans.items()
    }
    return df.withColumns(inputs).withColumns(outputs).drop(*inputs)


def _compute_slice_carries(
    hot_rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    scans: Mapping[str, Scan],
) -> DataFrame:
    """Compute the values carried into each slice of a hot key from the key's other slices."""
    summaries = hot_rows.groupBy(*key, "_slice").agg(
        *[
            spec.summarize(spec.value, F.struct(*order_by)).alias(f"_in_{name}")
            for name, spec in scans.items()
        ]
    )
    summary_window = Window.partitionBy(_key_hash(key), *key).orderBy("_slice")
    return summaries.select(
        F.struct(*key, "_slice").alias("_group"),
        *[
            spec.over(f"_in_{name}", summary_window).alias(f"_far_{name}")
            for name, spec in scans.items()
        ],
    )


def _apply_slice_carries(
    scanned: DataFrame,
    carries: DataFrame,
    key: Sequence[str],
    scans: Mapping[str, Scan],
) -> DataFrame:
    """Combine each slice's local results with the values carried from the key's other slices."""
    # Safe to broadcast: one row per hot key slice, at most twice _MAX_SLICES regardless of input size.
    joined = scanned.join(
        F.broadcast(carries), F.struct(*key, "_slice") == F.col("_group"), "left"
    )
    combined = {
        name: spec.combine(F.col(name), F.col(f"_far_{name}"))
        for name, spec in scans.items()
    }
    return joined.withColumns(combined).drop(*carries.columns)
