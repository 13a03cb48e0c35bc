"""Compare sliding-window aggregates and rankings with a brute-force reference for several sizes and slides."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shopwatch.operators.ranking import sliding_top_n, top_n
from shopwatch.operators.windows import (
    Measure,
    SlidingWindow,
    sliding_aggregate,
    sliding_count,
)
from tests.support import assert_same_rows, collect_rows

WINDOW_SPECS = [
    SlidingWindow(size, slide)
    for size, slide in [(60, 5), (50, 15), (20, 20), (7, 3), (60, 2), (70, 3)]
]
parametrize_windows = pytest.mark.parametrize("window", WINDOW_SPECS, ids=str)


@pytest.fixture(scope="module")
def records():
    """Rows of (key, time, value): a dense range around the epoch, a sparse range and one null timestamp."""
    rng = random.Random(1)
    dense = [
        (int(rng.paretovariate(0.6)) % 40, rng.randrange(-150, 150), rng.randrange(6))
        for _ in range(900)
    ]
    sparse = [
        (rng.randrange(9), rng.randrange(500, 3000), rng.randrange(6))
        for _ in range(60)
    ]
    return [*dense, *sparse, (1, None, 1)]


@pytest.fixture(scope="module")
def events(spark, records):
    return spark.createDataFrame(records, "key INT, time BIGINT, value INT").cache()


def values_per_window(records, window):
    grouped_values = defaultdict(list)
    for key, time, value in records:
        if time is not None:
            for start in range(time - window.size_ms + 1, time + 1):
                if start % window.slide_ms == 0:
                    grouped_values[key, start + window.size_ms].append(value)
    return grouped_values


@parametrize_windows
def test_sliding_count_matches_brute_force(records, events, window):
    expected = [
        (*group, len(values))
        for group, values in values_per_window(records, window).items()
    ]
    assert_same_rows(
        collect_rows(sliding_count(events, ["key"], F.col("time"), window)), expected
    )


@parametrize_windows
@pytest.mark.parametrize(
    ("aggregate", "merge", "brute_force"),
    [(F.max, F.max, max), (F.median, None, statistics.median)],
)
def test_mergeable_and_non_mergeable_aggregates(
    records, events, window, aggregate, merge, brute_force
):
    measures = {"result": Measure(aggregate("value"), merge)}
    result_df = sliding_aggregate(
        events,
        ["key"],
        F.col("time"),
        window,
        measures,
        distinct=("different", "value"),
    )
    expected = [
        (*group, brute_force(values), len(set(values)))
        for group, values in values_per_window(records, window).items()
    ]
    assert sorted(collect_rows(result_df)) == sorted(expected)


@parametrize_windows
@pytest.mark.parametrize("places", [1, 4, 1001])
def test_rankings_break_ties_by_key(records, events, window, places):
    entries_by_window = defaultdict(list)
    for (key, end), values in values_per_window(records, window).items():
        entries_by_window[end].append((-len(values), key))
    expected = [
        (end, rank, key, -negated_count)
        for end, entries in entries_by_window.items()
        for rank, (negated_count, key) in enumerate(sorted(entries)[:places], start=1)
    ]
    assert_same_rows(
        collect_rows(sliding_top_n(events, "key", F.col("time"), window, places)),
        expected,
    )


def test_rejects_invalid_window_and_top_n_arguments(events):
    for size, slide in [("1 minute", "2 minutes"), ("1 minute", "0 seconds")]:
        with pytest.raises(ValueError):
            SlidingWindow.of(size, slide)
    with pytest.raises(ValueError):
        top_n(events, ["time"], "key", "value", 0)
