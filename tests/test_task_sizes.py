"""Test that larger inputs increase task count rather than task size, without changing the results."""

import random
import re
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shopwatch.operators.lateness import with_lag
from shopwatch.operators.windows import SlidingWindow, count_panes, sliding_count
from shopwatch.plans.catalog import QUERIES
from shopwatch.plans.items import history, rankings, sql
from shopwatch.plans.items.recommendations import recommend_items
from shopwatch.session import TASK_ROWS_KEY
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    write_feed,
)

ROWS_PER_TASK, VIEWS = 1000, 2400


@pytest.fixture(scope="module")
def small_tasks(spark):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_KEY, ROWS_PER_TASK)
    return session


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Four hours of synthetic views and purchases with many repeated user-item pairs."""
    rng = random.Random(1)
    data_dir = tmp_path_factory.mktemp("shop")
    rows = [
        (
            seq,
            rng.randrange(25),
            rng.randrange(20),
            rng.randrange(3),
            behavior,
            rng.randrange(-120, 120) * 60,
        )
        for seq, behavior in enumerate(["pv"] * VIEWS + ["buy"] * 1000)
    ]
    write_feed(data_dir / "behavior_events.parquet", "behavior_events", rows)
    return str(data_dir)


@pytest.fixture(scope="module")
def long_tail(tmp_path_factory):
    """Ten minutes of synthetic views in one file: a third share an item and timestamp, the rest span 4000 items."""
    data_dir = tmp_path_factory.mktemp("long_tail")
    rows = [
        (
            (seq, 1, seq // 3, 1, "pv", seq % 2 * 300)
            if seq % 3
            else (seq, 1, 7, 1, "pv", 0)
        )
        for seq in range(12_000)
    ]
    write_feed(data_dir / "behavior_events.parquet", "behavior_events", rows)
    return str(data_dir)


@pytest.fixture(scope="module")
def long_history(tmp_path_factory):
    """100 hours of synthetic views, two every five minutes, each for a distinct item."""
    data_dir = tmp_path_factory.mktemp("long_history")
    rows = [(seq, 1, seq, 1, "pv", seq * 150) for seq in range(VIEWS)]
    write_feed(data_dir / "behavior_events.parquet", "behavior_events", rows)
    return str(data_dir)


@pytest.fixture(scope="module")
def flash_sale(tmp_path_factory):
    """The synthetic ``long_history`` views plus a one-hour spike of as many views across 700 items."""
    data_dir = tmp_path_factory.mktemp("flash_sale")
    baseline_rows = [(seq, 1, seq, 1, "pv", seq * 150) for seq in range(VIEWS)]
    spike_rows = [
        (VIEWS + seq, 1, seq % 700, 1, "pv", 50 * 3600 + seq * 3 // 2)
        for seq in range(VIEWS)
    ]
    write_feed(
        data_dir / "behavior_events.parquet",
        "behavior_events",
        baseline_rows + spike_rows,
    )
    return str(data_dir)


def max_partition_rows(df):
    return max(
        Counter(
            row[-1] for row in collect_rows(df, "*", F.spark_partition_id())
        ).values()
    )


def assert_ranks_in_small_tasks(session, query, reference_sql, data_dir):
    """Assert that the query matches its reference SQL and uses enough tasks for 12 windows per view."""
    sc = session.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        assert assert_matches_sql(query(session, data_dir), reference_sql, data_dir)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert (
        max(stage.numTasks for stage in stages if stage) >= 12 * VIEWS / ROWS_PER_TASK
    )


def assert_counts_in_small_tasks(session, query, reference_sql, data_dir):
    """Assert that the query matches its reference SQL and mean shuffle output per aggregation task is bounded."""
    sc = session.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        assert assert_matches_sql(query(session, data_dir), reference_sql, data_dir)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = [
        store.lastStageAttempt(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    shuffle_rows_per_task = [
        stage.shuffleWriteRecords() / stage.numTasks()
        for stage in stages
        if stage.peakExecutionMemory()
    ]
    # Each pane is shuffled to at most two blocks.
    assert max(shuffle_rows_per_task) <= 2 * ROWS_PER_TASK


def assert_final_sort_input_bounded(session, query, reference_sql, data_dir):
    """Assert that the query matches its reference SQL and ranking shuffles at most four top-3 sets per window overall."""
    sc = session.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        assert assert_matches_sql(query(session, data_dir), reference_sql, data_dir)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = [
        store.lastStageAttempt(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    ranking_stage = max(
        stages, key=lambda stage: (stage.numCompleteTasks(), stage.stageId())
    )
    window_count = VIEWS // 2 + 11
    assert window_count <= ranking_stage.shuffleWriteRecords() <= 4 * 3 * window_count


def test_skewed_group_is_split_and_small_groups_use_few_tasks(small_tasks):
    events_df = small_tasks.range(4000).selectExpr(
        "IF(id < 400, 0, id % 12 + 1) AS shelf", "id AS key", "0L AS time"
    )
    counts_df = sliding_count(
        events_df, ["shelf", "key"], F.col("time"), SlidingWindow(60, 5)
    )
    assert max_partition_rows(counts_df) <= 3 * ROWS_PER_TASK
    group_tasks_df = (
        counts_df.filter(F.col("window_end") == 30)
        .select("shelf", F.spark_partition_id().alias("task"))
        .distinct()
    )
    assert (
        max(
            task_count
            for _, task_count in group_tasks_df.groupBy("shelf").count().collect()
        )
        <= counts_df.rdd.getNumPartitions() / 2
    )


def test_spike_windows_are_split_and_sparse_windows_use_one_task(small_tasks):
    events_df = small_tasks.range(4500).selectExpr(
        "id AS key", "IF(id < 4000, id % 60, id * 12) AS time"
    )
    counts_df = sliding_count(events_df, ["key"], F.col("time"), SlidingWindow(60, 5))
    assert max_partition_rows(counts_df) <= 3 * ROWS_PER_TASK
    window_partitions = set(
        collect_rows(counts_df, "window_end", F.spark_partition_id())
    )
    assert max(Counter(end for end, _ in window_partitions if end > 120).values()) == 1


def test_categories_are_ranked_in_small_tasks(small_tasks, shop):
    assert_ranks_in_small_tasks(
        small_tasks, rankings.hot_items_per_category, sql.RANKING_PER_CATEGORY, shop
    )


def test_conversion_is_counted_in_small_tasks(small_tasks, shop):
    assert_ranks_in_small_tasks(
        small_tasks, rankings.hot_item_conversion, sql.CONVERSION, shop
    )


def test_conversion_does_not_group_by_window_and_user(spark, shop):
    assert not re.search(
        r"Keys .*window_end.*user_id",
        get_physical_plan(rankings.hot_item_conversion(spark, shop)),
    )


def test_streaks_are_ranked_in_small_tasks(small_tasks, shop):
    assert_ranks_in_small_tasks(
        small_tasks, rankings.hot_item_streaks, sql.STREAKS, shop
    )


def test_streaks_are_counted_in_small_tasks(small_tasks, long_tail):
    assert_counts_in_small_tasks(
        small_tasks, rankings.hot_item_streaks, sql.STREAKS, long_tail
    )


def test_hot_pane_is_counted_across_tasks(small_tasks):
    events_df = small_tasks.range(0, 24_000, 1, 48).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id % 5 AS time"
    )
    panes_df = count_panes(
        events_df, ["key"], F.col("time"), SlidingWindow(60, 5), "events"
    )
    events_per_task = Counter()
    events_per_key = Counter()
    for key, count, partition_id in collect_rows(
        panes_df, "key", "events", F.spark_partition_id()
    ):
        events_per_task[partition_id] += count
        events_per_key[key] += count
    assert max(events_per_task.values()) <= 2 * ROWS_PER_TASK
    assert events_per_key == Counter(
        row_id if row_id % 3 else 0 for row_id in range(24_000)
    )


def test_count_tasks_are_sized_for_partial_and_final_aggregation(small_tasks):
    events_df = small_tasks.range(24_000).selectExpr("id AS key", "id % 5 AS time")
    panes_df = count_panes(
        events_df, ["key"], F.col("time"), SlidingWindow(60, 5), "events"
    )
    assert 2 * max_partition_rows(panes_df) <= 1.25 * ROWS_PER_TASK


@pytest.mark.parametrize(
    "name",
    [
        "hot_items_by_viewers",
        "hot_items_late_corrections",
        "trending_items",
        "url_traffic_spikes",
    ],
)
def test_partial_pane_counts_do_not_change_results(
    spark, data_dirs, side_by_side, tmp_path_factory, name
):
    def run_with_both_task_sizes(name):
        small_task_session = spark.newSession()
        data_dir = tmp_path_factory.mktemp(name)
        small_task_session.conf.set(TASK_ROWS_KEY, ROWS_PER_TASK)
        feed = "access_events" if name.startswith("url") else "behavior_events"
        events_df = spark.read.parquet(f"{data_dirs['odd']}/{feed}.parquet")
        replica_ids_df = spark.range(2 * ROWS_PER_TASK // events_df.count() + 1)
        events_df.crossJoin(replica_ids_df).drop("id").repartition(4).write.parquet(
            f"{data_dir}/{feed}.parquet"
        )
        return [
            collect_rows(QUERIES[name](session, str(data_dir)))
            for session in (small_task_session, spark)
        ]

    actual, expected = side_by_side(run_with_both_task_sizes)
    assert expected
    assert_same_rows(actual, expected)


def test_backfill_is_ranked_in_small_tasks(small_tasks, shop):
    assert_ranks_in_small_tasks(
        small_tasks, history.hot_items_backfill, sql.RANKING, shop
    )


def test_backfill_is_counted_in_small_tasks(small_tasks, long_tail):
    assert_counts_in_small_tasks(
        small_tasks, history.hot_items_backfill, sql.RANKING, long_tail
    )


def test_backfill_sort_input_is_bounded_for_long_history(small_tasks, long_history):
    assert_final_sort_input_bounded(
        small_tasks, history.hot_items_backfill, sql.RANKING, long_history
    )


def test_trending_items_sort_input_is_bounded_for_long_history(
    small_tasks, long_history
):
    assert_final_sort_input_bounded(
        small_tasks, rankings.trending_items, sql.TRENDING, long_history
    )


def test_rank_changes_are_ranked_in_small_tasks(small_tasks, shop):
    assert_ranks_in_small_tasks(
        small_tasks, rankings.hot_items_rank_changes, sql.RANK_CHANGES, shop
    )


def test_rank_changes_are_counted_in_small_tasks(small_tasks, long_tail):
    assert_counts_in_small_tasks(
        small_tasks, rankings.hot_items_rank_changes, sql.RANK_CHANGES, long_tail
    )


def test_rank_changes_sort_input_is_bounded_for_long_history(small_tasks, long_history):
    assert_final_sort_input_bounded(
        small_tasks, rankings.hot_items_rank_changes, sql.RANK_CHANGES, long_history
    )


def test_rank_changes_sort_input_is_bounded_for_flash_sale(small_tasks, flash_sale):
    assert_final_sort_input_bounded(
        small_tasks, rankings.hot_items_rank_changes, sql.RANK_CHANGES, flash_sale
    )


def test_reports_are_ranked_in_small_tasks(small_tasks, shop):
    assert_ranks_in_small_tasks(
        small_tasks, rankings.hot_items_report, sql.RANKING_REPORTS, shop
    )


def test_reports_are_counted_in_small_tasks(small_tasks, long_tail):
    assert_counts_in_small_tasks(
        small_tasks, rankings.hot_items_report, sql.RANKING_REPORTS, long_tail
    )


def test_report_sort_input_is_bounded_for_long_history(small_tasks, long_history):
    assert_final_sort_input_bounded(
        small_tasks, rankings.hot_items_report, sql.RANKING_REPORTS, long_history
    )


def test_report_sort_input_is_bounded_for_flash_sale(small_tasks, flash_sale):
    assert_final_sort_input_bounded(
        small_tasks, rankings.hot_items_report, sql.RANKING_REPORTS, flash_sale
    )


def test_corrections_are_ranked_in_small_tasks(small_tasks, tmp_path):
    # The corrections query uses an exact pane count, so put each synthetic view in a separate pane.
    rows = [(seq, 1, seq // 48, 1, "pv", seq * 7 % 48 * 300) for seq in range(VIEWS)]
    write_feed(tmp_path / "behavior_events.parquet", "behavior_events", rows)
    query = rankings.hot_items_late_corrections
    assert_ranks_in_small_tasks(
        small_tasks, query, sql.RANKING_CORRECTIONS, str(tmp_path)
    )


def test_running_max_event_time_is_computed_in_small_tasks(small_tasks):
    lag_df = with_lag(
        small_tasks.range(24_000).selectExpr("id AS seq", "id % 9000 AS time"),
        F.col("time"),
    )
    assert max_partition_rows(lag_df) <= 4 * ROWS_PER_TASK
    assert collect_rows(lag_df, "seq", "clock") == [
        (0, None),
        *[(seq, min(seq - 1, 8999)) for seq in range(1, 24_000)],
    ]


def test_recommendations_are_ranked_in_small_tasks(small_tasks):
    views_df = small_tasks.range(1200).selectExpr(
        "id AS user_id", "id % 20 AS item_id", "1 AS category_id", "0L AS event_time"
    )
    recommendations_df = recommend_items(views_df)
    assert max_partition_rows(recommendations_df) <= ROWS_PER_TASK
    # All items are equally popular, so each user gets the ten lowest item IDs they have not viewed.
    assert collect_rows(recommendations_df, "user_id", "place", "item_id") == [
        (user, rank + 1, rank + (rank >= user % 20))
        for user in range(1200)
        for rank in range(10)
    ]
