"""Test ordered scans, patterns and matching against plain Python references, on events with a hot key and many ties."""

import itertools
import random
from collections import namedtuple

import pytest
from pyspark.sql import functions as F

from shopwatch.operators.matching import (
    match_all_pairs,
    match_one_to_one,
    with_lookback_totals,
)
from shopwatch.operators.ordering import (
    MIN_SLICE_ROWS_CONF,
    following,
    max_before,
    previous,
    scan,
    sum_before,
)
from shopwatch.operators.patterns import fixed_periods, followed_by, strict_sequence
from tests.support import assert_same_rows, get_physical_plan, collect_rows

Event = namedtuple("Event", "key time seq side")
ORDER = ["time", "seq"]


@pytest.fixture(scope="module")
def records():
    rng = random.Random(2)
    random_events = [
        Event(rng.choice([0] * 6 + [None, *range(9)]), rng.randrange(-50, 400), 0, 0)
        for _ in range(900)
    ]
    events = random_events + [Event(0, 77, 0, 0)] * 300
    rng.shuffle(events)
    return [
        event._replace(seq=seq, side=rng.randrange(2))
        for seq, event in enumerate(events)
    ]


@pytest.fixture(scope="module")
def events(spark, records):
    return spark.createDataFrame(
        list(map(tuple, records)), "key INT, time BIGINT, seq BIGINT, side INT"
    ).cache()


def group_by_key(records, order=lambda event: (event.time, event.seq)):
    return [
        sorted((event for event in records if event.key == key), key=order)
        for key in {e.key for e in records}
    ]


def collect_match_pairs(matches):
    return collect_rows(
        matches.select(
            F.col("left.seq").alias("left"), F.col("right.seq").alias("right")
        )
    )


def with_unmatched(pairs, records):
    matched_seqs = set(itertools.chain(*pairs))
    return pairs + [
        (None, e.seq) if e.side else (e.seq, None)
        for e in records
        if e.seq not in matched_seqs
    ]


@pytest.mark.parametrize("split", [True, False])
def test_scans_propagate_values_across_slices(records, events, split):
    # The column is sparse enough that the nearest non-null value is often several slices away.
    sparse = F.when(F.col("seq") % 151 == 0, F.col("seq"))
    scans = {
        "a": previous(sparse),
        "b": following(sparse),
        "c": max_before(sparse),
        "d": sum_before(sparse),
    }
    expected = []
    for group in group_by_key(records):
        for index, event in enumerate(group):
            before = [other.seq for other in group[:index] if other.seq % 151 == 0]
            after = (other.seq for other in group[index + 1 :] if other.seq % 151 == 0)
            nearest = next(reversed(before), None), next(after, None)
            expected.append(
                (event.seq, *nearest, max(before, default=None), sum(before))
            )
    assert_same_rows(
        collect_rows(
            scan(events, ["key"], ORDER, scans, split_hot_keys=split), "seq", *scans
        ),
        expected,
    )


def test_hot_key_is_split_across_partitions_even_with_equal_timestamps(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 24)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = session.range(60_000).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "5L AS time", "id AS seq"
    )
    scanned = scan(df, ["key"], ORDER, {"ahead": sum_before(F.lit(1))})
    partition_stats = scanned.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), F.max("ahead").alias("ahead")
    )
    max_partition_rows, max_preceding_rows = partition_stats.agg(
        F.max("rows"), F.max("ahead")
    ).first()
    assert max_preceding_rows == 29_999
    assert max_partition_rows < 60_000 / 8


def test_keys_with_few_rows_are_not_sliced(spark):
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS_CONF, 5000)
    df = session.range(1000).selectExpr("0 AS key", "id AS time", "id AS seq")
    assert "Join" not in get_physical_plan(
        scan(df, ["key"], ORDER, {"last": previous(F.col("seq"))})
    )


def test_strict_sequence_of_three_steps(records, events):
    is_left = F.col("side") == 0
    matches = strict_sequence(
        events, ["key"], ORDER, {"a": is_left, "b": is_left, "c": ~is_left}, within=4
    )
    expected = [
        (a.seq, c.seq)
        for group in group_by_key(records)
        for a, b, c in zip(group, group[1:], group[2:])
        if (a.side, b.side, c.side) == (0, 0, 1)
        and b.time - a.time < 4
        and c.time - b.time < 4
    ]
    assert_same_rows(
        collect_rows(matches.select(F.col("a.seq").alias("a"), "c.seq")), expected
    )


def test_followed_by_returns_first_match_within_exclusive_bound(records, events):
    matches = followed_by(
        events,
        ["key"],
        ORDER,
        F.col("side") == 0,
        F.col("side") == 1,
        within=5,
        keep=["seq"],
    )
    expected = [
        (
            start.seq,
            next(
                (
                    e.seq
                    for e in group[index:]
                    if e.side == 1 and e.time - start.time < 5
                ),
                None,
            ),
        )
        for group in group_by_key(records)
        for index, start in enumerate(group)
        if start.side == 0
    ]
    assert_same_rows(
        collect_rows(matches.select("seq", F.col("follower.seq").alias("follower"))),
        expected,
    )


def test_one_to_one_matching_uses_every_event_once(records, events):
    pairs = []
    for group in group_by_key(
        records, order=lambda event: (event.time, event.side, event.seq)
    ):
        pending = None
        for event in group:
            if (
                pending
                and event.key is not None
                and pending.side != event.side
                and event.time - pending.time <= 3
            ):
                pairs.append(
                    (pending.seq, event.seq) if event.side else (event.seq, pending.seq)
                )
                pending = None
            else:
                pending = event
    matches = match_one_to_one(events, "key", "time", 3, tie=["seq"])
    assert_same_rows(collect_match_pairs(matches), with_unmatched(pairs, records))


@pytest.mark.parametrize("bound", [0, 3])
def test_all_pairs_within_an_inclusive_bound(records, events, bound):
    pairs = [
        (left.seq, right.seq)
        for group in group_by_key(records)
        for left, right in itertools.product(group, group)
        if (left.side, right.side) == (0, 1)
        and left.key is not None
        and abs(left.time - right.time) <= bound
    ]
    matches = match_all_pairs(events, "key", "time", bound, tie=["seq"])
    assert_same_rows(collect_match_pairs(matches), with_unmatched(pairs, records))


def test_all_pairs_avoids_quadratic_join_for_bursts_just_outside_bound(spark):
    df = spark.range(400_000).selectExpr(
        "0 AS key", "int(id % 2) AS side", "id % 2 * 4 AS time", "id AS seq"
    )
    outcomes = (
        match_all_pairs(df, "key", "time", 3, tie=["seq"]).groupBy("outcome").count()
    )
    assert collect_rows(outcomes) == [
        ("unmatched_left", 200_000),
        ("unmatched_right", 200_000),
    ]


def test_lookback_totals(records, events):
    probes = events.filter("side = 0").drop("side")
    history = events.filter("side = 1")
    totals = with_lookback_totals(
        probes, history, "key", "time", 10, "seq", {"recent": F.count("*")}
    )
    expected = [
        (
            probe.seq,
            sum(
                e.side == 1 and e.key is not None and 0 <= probe.time - e.time < 10
                for e in group
            ),
        )
        for group in group_by_key(records)
        for probe in group
        if probe.side == 0
    ]
    assert_same_rows(collect_rows(totals, "seq", "recent"), expected)


def test_events_inside_a_period_do_not_extend_it(spark):
    rows = [(1, time, 1) for time in (0, 0, 9, 10, 19, 25)] + [(2, 5, 1)]
    periods = fixed_periods(
        spark.createDataFrame(rows, "key INT, time BIGINT, n BIGINT"),
        "key",
        "time",
        "n",
        10,
    )
    assert collect_rows(periods) == [(1, 0, 3), (1, 10, 2), (1, 25, 1), (2, 5, 1)]
