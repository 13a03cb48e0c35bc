"""Top-N rankings. Ties are broken by ascending key, so a ranking never depends on arrival order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopwatch.operators.windows import (
    FEW_WINDOWS_THRESHOLD,
    SlidingWindow,
    count_blocks,
    count_spans,
    explode_windows,
)
from shopwatch.session import get_shuffle_partitions

# Spark prunes each task's rows to the top N before the shuffle only for N up to this limit.
_MAX_PRUNED_RANK = 1000
# Maximum number of salts used to join a block's spans with its rank threshold.
_MAX_THRESHOLD_COPIES = 64


def check_top_n(n: int) -> None:
    """Raise ``ValueError`` unless ``n`` is a positive integer."""
    if not isinstance(n, int) or n < 1:
        raise ValueError(f"a ranking has at least 1 place, got {n!r}")


def top_n(
    df: DataFrame, group_cols: Sequence[str], key: str, score_col: str, n: int
) -> DataFrame:
    """Return the top ``n`` rows per group by descending ``score_col``, with their 1-based rank as ``place``."""
    check_top_n(n)
    if n > _MAX_PRUNED_RANK:
        salt = F.pmod(F.hash(key), F.lit(get_shuffle_partitions(df.sparkSession)))
        local_rank = F.row_number().over(
            Window.partitionBy(*group_cols, salt).orderBy(F.desc(score_col), key)
        )
        df = df.withColumn("place", local_rank).filter(F.col("place") <= n)
    rank_window = Window.partitionBy(*group_cols).orderBy(F.desc(score_col), key)
    return df.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= n
    )


def top_n_per_window(
    spans: DataFrame,
    key: str,
    score_col: str,
    n: int,
    window: SlidingWindow,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute the top ``n`` keys per window and group from their spans."""
    if window.per_event > FEW_WINDOWS_THRESHOLD:
        spans = _prune_spans(spans, [*group_cols, "block"], key, score_col, n, window)
    ranked = top_n(
        explode_windows(spans, window), ["window_end", *group_cols], key, score_col, n
    )
    leading_cols = ["window_end", *group_cols, "place", key]
    return ranked.select(
        *leading_cols, *[name for name in ranked.columns if name not in leading_cols]
    )


def sliding_top_n(
    events: DataFrame,
    key: str,
    time_ms: Column,
    window: SlidingWindow,
    n: int,
    name: str = "count",
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``n`` keys by event count per window and group."""
    check_top_n(n)
    keys = [*group_cols, key]
    if window.per_event > FEW_WINDOWS_THRESHOLD or n > _MAX_PRUNED_RANK:
        return top_n_per_window(
            count_spans(events, keys, time_ms, window, name),
            key,
            name,
            n,
            window,
            group_cols,
        )
    counts = _prune_counts(
        count_blocks(events, keys, time_ms, window), keys, name, n, window
    )
    return top_n(counts, ["window_end", *group_cols], key, name, n).select(
        "window_end", *group_cols, "place", key, name
    )


def _prune_counts(
    blocks: DataFrame, keys: Sequence[str], name: str, n: int, window: SlidingWindow
) -> DataFrame:
    """Return the counts per key and ``window_end`` that could rank in the top ``n``, without a shuffle.

    If ``n`` keys in a ``_lot`` bucket reach some count in every window of a block, lower counts cannot rank there.
    """
    by_min_count = Window.partitionBy(*keys[:-1], "_lot", "block").orderBy(
        F.desc("_lowest")
    )
    running_frame = by_min_count.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    window_end = F.col("block") + F.col("_slides").cast("bigint") * window.slide_ms
    return (
        blocks.withColumn("_lowest", F.array_min("_counts"))
        .withColumn(
            "_bar", F.greatest(F.nth_value("_lowest", n).over(running_frame), F.lit(1))
        )
        .select(*keys, "block", "_bar", F.posexplode("_counts").alias("_slides", name))
        .filter(F.col(name) >= F.col("_bar"))
        .select(*keys, window_end.alias("window_end"), name)
    )


def _prune_spans(
    spans: DataFrame,
    block_cols: Sequence[str],
    key: str,
    score_col: str,
    n: int,
    window: SlidingWindow,
) -> DataFrame:
    """Return the spans that could rank in the top ``n``.

    If ``n`` keys reach a score threshold in every window of a block, a span that ranks below that
    threshold cannot be in the top ``n`` of any of those windows.
    """
    num_salts = min(get_shuffle_partitions(spans.sparkSession), _MAX_THRESHOLD_COPIES)
    salts = F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    thresholds = _compute_rank_thresholds(
        spans, block_cols, key, score_col, n, window
    ).withColumn("salt", salts)
    threshold = F.col("bar")
    below_threshold = (F.col(score_col) < threshold) | (
        (F.col(score_col) == threshold) & (F.col(key) > F.col("bar_key"))
    )
    return (
        spans.withColumn("salt", F.pmod(F.hash(key), F.lit(num_salts)))
        .join(thresholds, [*block_cols, "salt"], "left")
        .filter(~F.coalesce(below_threshold, F.lit(False)))
        .select(*spans.columns)
    )


def _compute_rank_thresholds(
    spans: DataFrame,
    block_cols: Sequence[str],
    key: str,
    score_col: str,
    n: int,
    window: SlidingWindow,
) -> DataFrame:
    """Return each block's ``n``-th best key by minimum score as ``bar_key``, and that score as ``bar``."""
    span_length = F.col("last_end") - F.col("first_end") + window.slide_ms
    full_coverage_keys = (
        spans.groupBy(*block_cols, F.col(key).alias("bar_key"))
        .agg(F.min(score_col).alias("bar"), F.sum(span_length).alias("covered"))
        .filter(F.col("covered") == window.block_ms)
    )
    return (
        top_n(full_coverage_keys, block_cols, "bar_key", "bar", n)
        .filter(F.col("place") == n)
        .drop("covered", "place")
    )
