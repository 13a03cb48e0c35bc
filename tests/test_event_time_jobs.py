"""Streaming tests for the event-time jobs: restarts, watermarks, late rows and rejected rows."""

import math
import shutil
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shopwatch.functions.parsing import RejectedRowError
from shopwatch.plans.items.jobs import hot_items
from shopwatch.plans.logins.jobs import login_failures
from shopwatch.plans.orders.jobs import order_timeouts, start_order_status
from shopwatch.plans.orders.lifecycle import order_timeout_late_corrections
from shopwatch.plans.overview.launcher import JOBS, MAIN_JOBS, get_job_feeds
from shopwatch.plans.payments.jobs import payment_matches
from shopwatch.plans.payments.reconciliation import payment_match_late_corrections
from shopwatch.plans.traffic.jobs import visitor_sessions
from shopwatch.sources.feeds import SCHEMAS, from_records, read_table
from shopwatch.streaming import operators
from shopwatch.streaming.jobs import list_stale_step_dirs
from shopwatch.streaming.microbatches import StreamStep
from tests.odd_data import START
from tests.support import (
    LandingFolder,
    assert_same_rows,
    uncommit_last_batch,
    collect_rows,
    collect_table_rows,
)


def collect_input_rows(feed):
    """Collect each input row's ``time``, rejection ``reason`` and original ``source`` columns, in arrival order."""
    columns = (
        feed.time.alias("time"),
        feed.reason.alias("reason"),
        F.struct(*feed.source_columns).alias("source"),
    )
    return sorted(feed.rows.select(*columns).collect(), key=lambda row: row.source.seq)


def split_inputs_by_time(job, num_splits):
    """Split a batch job's input rows into consecutive event-time ranges so that no row arrives late."""
    feed_rows = {
        feed.name: [
            (row.time or 0, tuple(row.source)) for row in collect_input_rows(feed)
        ]
        for feed in job.inputs
    }
    times = sorted(time for rows in feed_rows.values() for time, _ in rows)
    boundaries = [
        -(2**63),
        *[times[len(times) * index // num_splits] for index in range(1, num_splits)],
        2**63,
    ]
    return [
        {
            feed: [row for time, row in rows if low <= time < high]
            for feed, rows in feed_rows.items()
        }
        for low, high in zip(boundaries, boundaries[1:])
    ]


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_after_restart_and_crash(
    spark, data_dirs, tmp_path, side_by_side, name
):
    def assert_stream_matches_batch(name):
        settings = {"on_error": "quarantine"} if name in MAIN_JOBS else {}
        batch = JOBS[name](
            *[
                read_table(spark, data_dirs["odd"], feed)
                for feed in get_job_feeds(name)
            ],
            **settings,
        )
        landings = [
            LandingFolder(tmp_path / name, feed) for feed in get_job_feeds(name)
        ]
        output_dir = f"{tmp_path}/{name}/output"
        for index, chunk in enumerate(split_inputs_by_time(batch, 3)):
            for landing in landings:
                landing.deliver(chunk[landing.feed])
            stream = JOBS[name](
                *[landing.stream(spark) for landing in landings], **settings
            )
            output = stream.run(output_dir, finish=index == 2)
            if index == 1:
                assert (
                    not output.read().isEmpty()
                ), "results should not wait for the end of input"
                uncommit_last_batch(f"{output_dir}/_checkpoint/query")
        assert_same_rows(collect_rows(output.read()), collect_rows(batch.results()))

    side_by_side(assert_stream_matches_batch)


@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_stream_matches_batch_without_late_rows(
    spark, data_dirs, tmp_path, side_by_side, name
):
    def assert_stream_matches_batch(name):
        def build_job(feeds):
            return JOBS[name](
                *feeds, **({"on_error": "quarantine"} if name in MAIN_JOBS else {})
            )

        def compute_batch_result():
            return build_job(
                spark.createDataFrame(accepted[feed], SCHEMAS[feed]).coalesce(1)
                for feed in feed_rows
            ).results()

        batch = build_job(
            read_table(spark, data_dirs["odd"], feed) for feed in get_job_feeds(name)
        )
        feed_rows = {
            feed.name: [row for row in collect_input_rows(feed) if row.reason is None]
            for feed in batch.inputs
        }
        landings = {feed: LandingFolder(tmp_path / name, feed) for feed in feed_rows}
        stream = build_job(landing.stream(spark) for landing in landings.values())
        has_windows = batch.buffer.takes_late_rows
        accepted = defaultdict(list)
        late = defaultdict(list)
        max_event_times = defaultdict(int)
        expected = []
        watermark = -math.inf
        for index in range(3):
            for feed, rows in feed_rows.items():
                # The feed is already out of order; also replay some early rows in each later chunk.
                chunk = (
                    rows[len(rows) * index // 3 : len(rows) * (index + 1) // 3]
                    + rows[:index]
                )
                landings[feed].deliver([row.source for row in chunk])
                for row in chunk:
                    if row.time < watermark:
                        late[feed].append(row.source)
                    if row.time >= watermark or has_windows:
                        accepted[feed].append(row.source)
                    max_event_times[feed] = max(max_event_times[feed], row.time)
            output = stream.run(f"{tmp_path}/{name}/output", finish=index == 2)
            prev_watermark = watermark
            grain = batch.buffer.grain
            watermark = (
                math.inf
                if index == 2
                else (min(max_event_times.values()) - batch.inputs[0].disorder)
                // grain
                * grain
            )
            if has_windows:
                # A window includes only the rows that had arrived by the time it closed.
                expected += collect_rows(
                    compute_batch_result().filter(
                        F.col("window_end").between(prev_watermark + 1, watermark)
                    )
                )
        for feed in feed_rows:
            assert late[feed]
            assert_same_rows(
                collect_table_rows(output.table(f"late/{feed}")), late[feed]
            )
        assert_same_rows(
            collect_rows(output.read()),
            expected if has_windows else collect_rows(compute_batch_result()),
        )

    side_by_side(assert_stream_matches_batch)


def test_backlog_is_read_once_and_only_pending_rows_are_buffered(spark, tmp_path):
    landing = LandingFolder(tmp_path, "login_events")
    landing.add(
        *[(1, "", "fail", START + second) for second in range(5000)],
        (None, "", "fail", None),
    )
    job = login_failures(landing.stream(spark))
    query = job.start(f"{tmp_path}/out")
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 5001
    assert job.written(f"{tmp_path}/out").counts() == {
        "warning": 4997,
        "quarantine/login_events": 1,
    }
    buffered_df = spark.read.parquet(
        *map(str, (tmp_path / "out" / "_checkpoint").rglob("*.parquet"))
    )
    assert buffered_df.count() == 11 and not query.lastProgress.stateOperators


def test_payment_corrections_report_matches_missed_by_stream(spark, tmp_path):
    orders = LandingFolder(tmp_path, "order_events")
    receipts = LandingFolder(tmp_path, "receipt_events")
    # Payment "a" is far behind its own feed's watermark, but not the slower feed's. Payment "b" is behind both.
    arrivals = [
        (orders, (9, "create", "", START + 500)),
        (receipts, ("a", "card", START)),
        (orders, (1, "pay", "a", START)),
        (receipts, ("b", "card", START + 13)),
        (orders, (2, "pay", "b", START + 11)),
    ]
    job = payment_matches(orders.stream(spark), receipts.stream(spark))
    query = job.start(f"{tmp_path}/out", every="50 milliseconds")
    for seq, (landing, record) in enumerate(arrivals):
        landing.deliver([(seq, *record)])
        query.processAllAvailable()
    query.stop()
    assert len(list((tmp_path / "out" / "_checkpoint" / "steps").iterdir())) <= 2
    assert collect_table_rows(
        job.run(f"{tmp_path}/out", finish=True).table("match"), "tx_id"
    ) == [("a",)]
    assert collect_rows(payment_match_late_corrections(spark, str(tmp_path))) == [
        ("b", 4, 3, "missed")
    ]


def test_order_corrections_report_orders_missed_by_stream(spark, tmp_path):
    landing = LandingFolder(tmp_path, "order_events")
    job = order_timeouts(landing.stream(spark))
    for order_id, seconds in ((None, 5000), (1, 10), (2, 9)):
        landing.add((order_id, "create", "", START + seconds))
        output = job.run(f"{tmp_path}/out", finish=order_id == 2)
    assert collect_rows(output.read(), "order_id") == [(1,)]
    corrections = order_timeout_late_corrections(spark, str(tmp_path))
    assert collect_rows(corrections, "order_id", "correction") == [(2, "unreported")]


def test_step_retry_is_idempotent_and_stale_steps_can_be_deleted(
    spark, tmp_path, monkeypatch
):
    landing = LandingFolder(tmp_path, "order_events")
    output_dir = f"{tmp_path}/out"
    job = order_timeouts(landing.stream(spark))
    for order_id in range(3):
        landing.add((order_id, "create", "", START + 600 * order_id))
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(StreamStep, "save", None)
            job.run(output_dir)
        assert not list_stale_step_dirs(job.written(output_dir))
        for stale_dir in list_stale_step_dirs(job.run(output_dir)):
            shutil.rmtree(stale_dir)
    assert len(list((tmp_path / "out" / "_checkpoint" / "steps").iterdir())) == 1
    assert collect_rows(job.run(output_dir, finish=True).read(), "order_id") == [
        (0,),
        (1,),
        (2,),
    ]


def test_custom_three_step_sequence_matches_across_restarts(spark, tmp_path):
    landing = LandingFolder(tmp_path, "events")
    event_type = F.col("event_type")
    steps = {name: event_type == name for name in ("view", "click", "purchase")}
    job = operators.strict_sequence(
        landing.stream(spark), ["user_id"], "ts", steps, "10 seconds", tie=["event_id"]
    )
    for chunk in (
        [(0, 1, "view"), (9, 1, "click"), (17, 2, "view")],
        [(18, 1, "purchase"), (19, 2, "view")],
    ):
        landing.deliver(
            [
                (offset, datetime(2025, 3, 4) + timedelta(seconds=offset), *event, 0.0)
                for offset, *event in chunk
            ]
        )
        output = job.run(f"{tmp_path}/out")
    assert output.read().select([f"{name}.event_id" for name in steps]).collect() == [
        (0, 9, 18)
    ]


def test_any_behavior_advances_watermark_and_late_views_count_only_in_open_windows(
    spark, tmp_path
):
    landing = LandingFolder(tmp_path, "behavior_lines")
    job = hot_items(landing.stream(spark), window="10 minutes", slide="5 minutes")
    first_end = (START + 300) * 1000
    second_end = (START + 600) * 1000

    landing.add((f"1,7,1,pv,{START}",), (f"1,8,1,buy,{START + 301}",))
    assert collect_rows(job.run(f"{tmp_path}/out").read()) == [(first_end, 1, 7, 1)]

    landing.add((f"2,7,1,pv,{START + 299}",), (f"2,9,1,pv,{START - 1000}",))
    output = job.run(f"{tmp_path}/out", finish=True)
    assert collect_rows(output.read()) == [(first_end, 1, 7, 1), (second_end, 1, 7, 2)]
    assert output.counts() == {"ranking": 2, "late/behavior_lines": 2}


def test_no_commit_while_watermark_stays_within_one_slide(spark, tmp_path):
    landing = LandingFolder(tmp_path, "behavior_lines")
    job = hot_items(landing.stream(spark))
    commit_counts = []
    for seconds in (10, 300, 301):
        landing.add((f"1,7,1,pv,{START + seconds}",))
        ranking = job.run(f"{tmp_path}/out").table("ranking")
        commit_counts.append(len(ranking.commits()))
    assert commit_counts == [1, 1, 2]
    assert collect_table_rows(ranking) == [((START + 300) * 1000, 1, 7, 1)]


def test_login_pairs_span_restarts_and_allow_bounded_out_of_order_events(
    spark, tmp_path
):
    landing = LandingFolder(tmp_path, "login_events")
    job = login_failures(landing.stream(spark), message="twice")

    landing.add(
        (1, "", "fail", START + 91),
        (2, "", "fail", START + 100),
        (3, "", "fail", START + 100),
    )
    landing.add(
        (None, "", "fail", START), (4, "", "fail", None), (5, "", "fail", START + 90)
    )
    job.run(f"{tmp_path}/out")

    landing.add(
        (1, "", "fail", START + 100),
        (2, "", "fail", START + 99),
        (3, "", "fail", START + 98),
    )
    landing.add((5, "", "fail", START + 100))
    output = job.run(f"{tmp_path}/out", finish=True)
    assert collect_rows(output.read().drop("first_seq")) == [
        (1, START + 91, START + 100, "twice"),
        (2, START + 99, START + 100, "twice"),
    ]
    assert collect_table_rows(output.table("late/login_events"), "user_id") == [(3,)]
    assert collect_table_rows(output.table("quarantine/login_events"), "reason") == [
        ("no_event_time",),
        ("no_user_id",),
    ]


def test_order_times_out_when_other_orders_advance_watermark_to_deadline(
    spark, tmp_path
):
    landing = LandingFolder(tmp_path, "order_events")
    job = order_timeouts(landing.stream(spark))

    landing.add(
        (1, "create", "", START),
        (2, "create", "", START),
        (3, "coupon", "", START + 899),
    )
    assert job.run(f"{tmp_path}/out").counts() == {"paid": 0, "timeout": 0}

    landing.add(
        (2, "pay", "a", START + 899),
        (1, "pay", "b", START + 898),
        (3, "modify", "", START + 900),
    )
    output = job.run(f"{tmp_path}/out")
    assert collect_table_rows(output.table("paid"), "order_id", "result_msg") == [
        (2, "pay successfully")
    ]
    assert collect_table_rows(output.table("timeout"), "order_id", "result_msg") == [
        (1, "timeout")
    ]
    assert collect_table_rows(output.table("late/order_events"), "tx_id") == [("b",)]


def test_payment_is_unmatched_only_after_slower_feed_passes_deadline(spark, tmp_path):
    orders = LandingFolder(tmp_path, "order_events")
    receipts = LandingFolder(tmp_path, "receipt_events")
    job = payment_matches(orders.stream(spark), receipts.stream(spark))

    orders.add(
        (1, "pay", "a", START), (2, "pay", "b", START), (3, "create", "", START + 500)
    )
    receipts.add(("c", "card", START + 4))
    assert sum(job.run(f"{tmp_path}/out").counts().values()) == 0

    receipts.add(("a", "card", START + 3), ("d", "card", START + 9))
    assert collect_rows(job.run(f"{tmp_path}/out").read(), "tx_id", "outcome") == [
        ("a", "match"),
        ("b", "unmatched_pay"),
        ("c", "unmatched_receipt"),
    ]


def test_session_includes_request_exactly_at_gap_boundary(spark, tmp_path):
    landing = LandingFolder(tmp_path, "access_events")
    job = visitor_sessions(landing.stream(spark))
    start_ms = START * 1000
    gap_ms = 1_800_000

    landing.add(
        ("a", "-", start_ms, "GET", "/"),
        ("b", "-", start_ms + gap_ms + 60_000, "GET", "/"),
    )
    job.run(f"{tmp_path}/out")

    landing.add(
        ("a", "-", start_ms + gap_ms, "GET", "/"),
        ("a", "-", start_ms + 2 * gap_ms + 1, "GET", "/"),
    )
    sessions = job.run(f"{tmp_path}/out", finish=True).read().filter("ip = 'a'")
    assert collect_rows(sessions, "start_ms", "hit_count") == [
        (start_ms, 2),
        (start_ms + 2 * gap_ms + 1, 1),
    ]


def test_request_arriving_after_session_closes_is_late(spark, tmp_path):
    landing = LandingFolder(tmp_path, "access_events")
    job = visitor_sessions(landing.stream(spark))
    start_ms = START * 1000
    landing.add(
        ("a", "-", start_ms, "GET", "/"), ("b", "-", start_ms + 32 * 60_000, "GET", "/")
    )
    job.run(f"{tmp_path}/out")
    landing.add(("a", "-", start_ms + 10 * 60_000, "GET", "/"))
    assert job.run(f"{tmp_path}/out", finish=True).counts() == {
        "sessions": 2,
        "late/access_events": 1,
    }


def test_strict_job_fails_on_rejected_line(spark, tmp_path):
    # The second line is deliberately corrupted.
    lines = [(f"1,7,1,pv,{START}",), ("1,seven,1,pv,0",)]
    with pytest.raises(RejectedRowError, match="seven"):
        hot_items(from_records(spark, "behavior_lines", lines)).run(f"{tmp_path}/batch")
    assert not (tmp_path / "batch").exists()

    landing = LandingFolder(tmp_path, "behavior_lines")
    landing.add(*lines)
    with pytest.raises(StreamingQueryException, match="seven"):
        hot_items(landing.stream(spark)).run(f"{tmp_path}/stream", finish=True)
    assert not (tmp_path / "stream" / "ranking").exists()


def test_timestamp_is_quarantined_only_if_window_bounds_overflow(spark, tmp_path):
    landing = LandingFolder(tmp_path, "behavior_lines")
    min_time = -(2**63) // 300_000 * 300
    max_time = 2**63 // 300_000 * 300 - 3301
    landing.add(
        *[
            (f"1,7,1,pv,{time}",)
            for time in (
                min_time - 1,
                min_time,
                START,
                START * 10**6,
                max_time,
                max_time + 1,
                2**63 - 1,
            )
        ]
    )
    job = hot_items(landing.stream(spark), on_error="quarantine")
    assert job.run(f"{tmp_path}/out").counts() == {
        "ranking": 36,
        "quarantine/behavior_lines": 3,
    }
    assert collect_rows(
        job.run(f"{tmp_path}/out", finish=True).read(), "window_end"
    ) == [
        ((time // 300 + slides) * 300_000,)
        for time in (min_time, START, START * 10**6, max_time)
        for slides in range(1, 13)
    ]


@pytest.mark.parametrize(
    "name", ["login_fail_job", "order_timeout_job", "payment_match_job"]
)
def test_non_windowed_job_accepts_extreme_timestamps(
    spark, tmp_path, side_by_side, name
):
    records = {
        "login_events": [(1, "", "fail"), (1, "", "fail")],
        "order_events": [(1, "create", ""), (1, "pay", "a")],
        "receipt_events": [("a", "card")],
    }

    def assert_stream_matches_batch(name):
        landings = [
            LandingFolder(tmp_path / name, feed) for feed in get_job_feeds(name)
        ]
        for landing in landings:
            landing.add(
                *[
                    (*record, time)
                    for time in (-(2**63), START * 10**6, 2**63 - 1)
                    for record in records[landing.feed]
                ]
            )
        stream = JOBS[name](*[landing.stream(spark) for landing in landings])
        stream.run(f"{tmp_path}/{name}/out")
        output = stream.run(f"{tmp_path}/{name}/out", finish=True)
        batch = JOBS[name](
            *[
                read_table(spark, f"{tmp_path}/{name}", landing.feed)
                for landing in landings
            ]
        )
        assert (
            len(rows := collect_rows(batch.results())) == 3
            and collect_table_rows(output.table(output.outputs[0])) == rows
        )

    side_by_side(assert_stream_matches_batch)


def test_stream_rejects_restart_with_changed_settings(spark, tmp_path):
    logins = LandingFolder(tmp_path, "login_events").stream(spark)
    login_failures(logins).run(f"{tmp_path}/out")
    with pytest.raises(ValueError, match="use a new folder"):
        login_failures(logins, bound="2 seconds").run(f"{tmp_path}/out")


def test_local_stream_uses_one_state_store_per_core_and_preserves_session_conf(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    original_conf = session.conf.getAll
    landing = LandingFolder(tmp_path, "order_events")
    landing.add((1, "create", "", START))
    query = start_order_status(landing.stream(session), f"{tmp_path}/out")
    query.awaitTermination()
    assert (
        query.lastProgress.stateOperators[0].numShufflePartitions
        == spark.sparkContext.defaultParallelism
    )
    assert session.conf.getAll == original_conf
