"""Test that a run avoids recomputing intermediate results without changing its output."""

from dataclasses import replace

import pytest
from pyspark import StorageLevel
from pyspark.sql import functions as F

from shopwatch.plans.items.jobs import hot_items
from shopwatch.plans.logins.jobs import login_failures
from shopwatch.plans.traffic.jobs import hot_urls
from shopwatch.sources.feeds import read_stream, read_table
from shopwatch.sources.tables import Table
from shopwatch.streaming.steps import Step
from tests.support import LandingFolder, collect_rows, collect_table_rows

RANKINGS = {
    "behavior_lines": (hot_items, "view_count"),
    "access_lines": (hot_urls, "hit_count"),
}

parametrize_modes = pytest.mark.parametrize(
    "read", [read_table, read_stream], ids=["batch", "stream"]
)


def make_feed_lines(feed):
    """Generate synthetic lines for 96 panes (8 keys x 12 five-minute intervals), with k lines per pane for key k."""
    visits = [
        (key, minute)
        for minute in range(0, 60, 5)
        for key in range(1, 9)
        for _ in range(key)
    ]
    if feed == "behavior_lines":
        return [f"1,{key},1,pv,{minute * 60}" for key, minute in visits]
    return [
        f"192.0.2.1 - - 04/03/2025:10:{minute:02d}:00 +0000 GET /{key}"
        for key, minute in visits
    ]


@parametrize_modes
@pytest.mark.parametrize("feed", RANKINGS)
def test_ranking_job_aggregates_each_pane_once(spark, tmp_path, feed, read):
    LandingFolder(tmp_path, feed).deliver(list(enumerate(make_feed_lines(feed))))
    build_job, count_col = RANKINGS[feed]
    job = build_job(read(spark, str(tmp_path), feed))
    pane_counter = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def count_pane(_):
        pane_counter.add(1)
        return True

    instrumented_job = replace(
        job,
        rules=lambda panes_df, step: job.rules(
            panes_df.filter(count_pane(count_col)), step
        ),
    )
    assert instrumented_job.run(f"{tmp_path}/out", finish=True).table("ranking").count()
    assert pane_counter.value == 96


@parametrize_modes
@pytest.mark.parametrize("feed", RANKINGS)
@pytest.mark.parametrize("content", ["twice", "unusable", "empty"])
def test_ranking_run_matches_batch_query_on_edge_cases(
    spark, tmp_path_factory, side_by_side, feed, read, content
):
    def compare(feed, read, content):
        # Synthetic, deliberately malformed lines.
        invalid_lines = [] if content == "empty" else [None, "", "1,two"]
        lines = invalid_lines + (make_feed_lines(feed) if content == "twice" else [])
        data_dir, (build_job, _) = str(tmp_path_factory.mktemp(content)), RANKINGS[feed]
        LandingFolder(data_dir, feed).deliver(list(enumerate(lines)) * 2)
        output = build_job(read(spark, data_dir, feed), on_error="quarantine").run(
            f"{data_dir}/out", finish=True
        )
        expected = collect_rows(
            build_job(
                read_table(spark, data_dir, feed), on_error="quarantine"
            ).results()
        )
        assert bool(expected) == (content == "twice")
        assert collect_table_rows(output.table("ranking")) == expected
        assert output.table(f"quarantine/{feed}").count() == 2 * len(invalid_lines)

    side_by_side(compare)


def test_step_persists_to_disk_only_while_active(spark):
    df = spark.range(17)
    assert Step().store(df).storageLevel == StorageLevel.NONE
    with Step() as step:
        step.events = df
        assert step.store(df).storageLevel == StorageLevel.DISK_ONLY
    assert df.storageLevel == StorageLevel.NONE


@parametrize_modes
def test_warnings_are_printed_after_output_is_committed(
    spark, tmp_path, monkeypatch, read
):
    # Synthetic login attempts: one duplicated, one with a null user and one with a null timestamp.
    attempts = [(1, 7, "a", "fail", 100)] * 2 + [
        (2, None, "", "fail", 101),
        (3, 7, None, None, None),
    ]
    LandingFolder(tmp_path, "login_events").deliver(attempts)
    original_stage = Table._stage
    warnings_committed = {}

    def spy_stage(table, df):
        warnings_committed[table.path] = bool(
            Table(spark, f"{tmp_path}/out/warning").commits()
        )
        return original_stage(table, df)

    monkeypatch.setattr(Table, "_stage", spy_stage)
    job = login_failures(read(spark, str(tmp_path), "login_events"), message="twice")
    output = job.run(f"{tmp_path}/out", finish=True, trace="folder")
    assert warnings_committed[f"{tmp_path}/out/printed/results"]
    assert collect_rows(output.read(output.names("printed")), "line") == [
        ("input> LoginEvent(7,a,fail,100)",),
        ("input> LoginEvent(7,a,fail,100)",),
        ("input> LoginEvent(7,null,null,null)",),
        ("input> LoginEvent(null,,fail,101)",),
        ("warning> Warning(7,100,100,twice)",),
    ]
    assert output.counts() == {"warning": 1, "quarantine/login_events": 2}


@pytest.mark.parametrize(
    ("job", "feed", "is_printed"),
    [(hot_items, "behavior_lines", False), (login_failures, "login_events", True)],
)
def test_trace_caches_only_printed_results(
    spark, data_dirs, tmp_path, monkeypatch, job, feed, is_printed
):
    original_cache, cached_columns = Step.cache, []

    def spy_cache(step, df):
        cached_columns.append(df.columns)
        return original_cache(step, df)

    monkeypatch.setattr(Step, "cache", spy_cache)
    output = job(read_table(spark, data_dirs["empty"], feed)).run(
        f"{tmp_path}/out", trace="folder"
    )
    assert (output.read().columns in cached_columns) == is_printed
    assert output.read(output.names("printed")).isEmpty()
