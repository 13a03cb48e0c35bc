"""Test reruns of jobs that maintain a table: ingestion, upserts, merges and backfills."""

import pytest
from pyspark.errors import StreamingQueryException

from shopwatch.functions.parsing import parse_access_lines, parse_behavior_lines
from shopwatch.functions.reports import ITEM_REPORT, format_reports
from shopwatch.plans.common import write_reports
from shopwatch.plans.feeds import sql as feeds_sql
from shopwatch.plans.feeds.ingest import (
    QUARANTINE,
    get_ingest_output,
    start_behavior_dedup,
    start_line_ingest,
)
from shopwatch.plans.items import sql as items_sql
from shopwatch.plans.items.history import (
    backfill_ranking,
    merge_item_counts,
    store_item_counts,
)
from shopwatch.plans.items.jobs import leaderboard_table, start_daily_leaderboard
from shopwatch.plans.items.views import rank_items
from shopwatch.plans.orders import sql as orders_sql
from shopwatch.plans.orders.jobs import order_status_table, start_order_status
from shopwatch.plans.payments import sql as payments_sql
from shopwatch.plans.payments.jobs import ledger_table, start_payment_ledger
from shopwatch.plans.traffic.jobs import hot_urls
from shopwatch.plans.traffic.replay import replay_quarantine
from shopwatch.sources.feeds import from_records
from shopwatch.sources.tables import Table
from shopwatch.streaming.queries import await_all
from tests.odd_data import START, make_edge_case_feeds
from tests.support import (
    LandingFolder,
    assert_matches_sql,
    uncommit_last_batch,
    sort_rows,
    collect_rows,
    collect_table_rows,
)

FEEDS = make_edge_case_feeds()
UPSERTS = {
    "leaderboard": (
        start_daily_leaderboard,
        ["behavior_events"],
        leaderboard_table,
        items_sql.DAILY_LEADERS,
    ),
    "status": (
        start_order_status,
        ["order_events"],
        order_status_table,
        orders_sql.ORDER_STATUS,
    ),
    "ledger": (
        start_payment_ledger,
        ["order_events", "receipt_events"],
        ledger_table,
        payments_sql.LEDGER,
    ),
}


def make_views_df(spark, *items_and_times):
    return from_records(
        spark,
        "behavior_events",
        [(1, item, 1, "pv", time) for item, time in items_and_times],
    )


@pytest.mark.parametrize("name", UPSERTS)
def test_upsert_result_is_independent_of_batching_and_crashes(
    spark, data_dirs, tmp_path, side_by_side, name
):
    def compare(name):
        start_query, feeds, get_table, reference_sql = UPSERTS[name]
        sources = [LandingFolder(tmp_path / name, feed) for feed in feeds]
        table_dir = f"{tmp_path}/{name}/table"
        for batch_index in range(3):
            for source in sources:
                source.deliver(FEEDS[source.feed][batch_index::3])
            start_query(
                *[source.stream(spark) for source in sources], table_dir
            ).awaitTermination()
            if batch_index == 1:
                uncommit_last_batch(f"{table_dir}/_checkpoint")
        assert_matches_sql(
            get_table(spark, table_dir).read(), reference_sql, data_dirs["odd"]
        )

    side_by_side(compare)


def test_each_line_is_loaded_or_quarantined_exactly_once_after_crash(spark, tmp_path):
    source = LandingFolder(tmp_path, "access_lines")
    output_dir = f"{tmp_path}/out"
    lines = FEEDS["access_lines"]
    for batch_index in range(2):
        source.deliver(lines[batch_index::2])
        start_line_ingest(
            source.stream(spark), parse_access_lines, output_dir
        ).awaitTermination()
        uncommit_last_batch(f"{output_dir}/_checkpoint")
    loaded_seqs = [
        seq
        for (seq,) in collect_rows(get_ingest_output(spark, output_dir).read(), "seq")
    ]
    quarantined_rows = collect_table_rows(
        get_ingest_output(spark, output_dir).table(QUARANTINE), "seq", "line"
    )
    assert quarantined_rows == sort_rows(
        row for row in lines if row[0] not in loaded_seqs
    )
    assert len(loaded_seqs) + len(quarantined_rows) == len(lines)


def test_strict_ingest_writes_no_rows_from_invalid_batch(spark, tmp_path):
    source = LandingFolder(tmp_path, "behavior_lines")
    source.deliver(FEEDS["behavior_lines"])
    with pytest.raises(StreamingQueryException, match="rejected input row"):
        await_all(
            start_line_ingest(
                source.stream(spark),
                parse_behavior_lines,
                f"{tmp_path}/out",
                on_error="fail",
            )
        )
    assert get_ingest_output(spark, f"{tmp_path}/out").counts() == {"records": 0}


def test_deduplicates_across_restarts(spark, data_dirs, tmp_path):
    source = LandingFolder(tmp_path, "behavior_events")
    output_dir = f"{tmp_path}/out"
    events = FEEDS["behavior_events"]
    batches = [events[::2], events, events[::3]]
    for batch_index, batch in enumerate(batches):
        source.deliver(batch)
        await_all(*start_behavior_dedup(source.stream(spark), output_dir))
        if batch_index == 1:
            uncommit_last_batch(f"{output_dir}/records/_checkpoint")
    assert_matches_sql(
        get_ingest_output(spark, output_dir).read(),
        feeds_sql.DISTINCT_BEHAVIOR,
        data_dirs["odd"],
    )
    null_time_count = sum(row[-1] is None for batch in batches for row in batch)
    assert (
        get_ingest_output(spark, output_dir).table(QUARANTINE).count()
        == null_time_count
    )


def test_most_duplicates_are_dropped_before_shuffle(spark, tmp_path):
    source = LandingFolder(tmp_path, "behavior_events")
    output_dir = f"{tmp_path}/out"
    records = [(1, 2, 3, "pv", START), (None, 2, None, None, START)]
    source.add(*records * 15_000)
    queries = start_behavior_dedup(source.stream(spark), output_dir)
    await_all(*queries)
    assert set(
        map(tuple, get_ingest_output(spark, output_dir).read().collect())
    ) == set(records)
    assert get_ingest_output(spark, output_dir).counts()["records"] == 2
    assert (
        queries[0]
        .recentProgress[0]
        .stateOperators[0]
        .customMetrics["numDroppedDuplicateRows"]
        < 20
    )


def test_merge_is_idempotent_per_batch(spark, tmp_path):
    store_item_counts(
        make_views_df(spark, (1, START), (2, START), (1, START + 86_400)), str(tmp_path)
    )
    # The last line is deliberately malformed.
    lines_df = from_records(
        spark,
        "behavior_lines",
        [(f"1,2,1,pv,{START}",), (f"1,3,1,pv,{START}",), ("1,2",)],
    )
    for _ in range(2):
        counts_df = merge_item_counts(lines_df, str(tmp_path), "monday").read()
        assert collect_rows(
            counts_df.groupBy("item_id", "view_count", "merge_action").count()
        ) == [
            (1, 1, "kept", 24),
            (2, 2, "updated", 12),
            (3, 1, "inserted", 12),
        ]
    assert collect_table_rows(Table(spark, f"{tmp_path}/quarantine")) == [
        (3, "1,2", "too_short")
    ]


def test_backfill_overwrites_only_affected_windows(spark, tmp_path):
    backfill_ranking(
        make_views_df(spark, (1, START), (2, START), (3, START + 86_400)), str(tmp_path)
    )
    for _ in range(2):
        ranking_table = backfill_ranking(
            make_views_df(spark, (4, START)), str(tmp_path)
        )
    assert collect_rows(ranking_table.read().groupBy("item_id", "place").count()) == [
        (3, 1, 12),
        (4, 1, 12),
    ]
    assert len(ranking_table.commits()) == 2


def test_range_backfill_counts_full_windows_only_within_range(spark, tmp_path):
    events_df = make_views_df(
        spark, (1, START - 3301), (1, START - 3300), (1, START + 599), (1, START + 600)
    )
    ranking_table = backfill_ranking(
        events_df,
        str(tmp_path),
        since="2025-03-04T00:05",
        until="2025-03-04T01:10+01:00",
    )
    assert collect_rows(ranking_table.read()) == [
        ((START + 300) * 1000, 1, 1, 1),
        ((START + 600) * 1000, 1, 1, 1),
    ]


def test_range_backfill_clears_windows_with_no_remaining_views(spark, tmp_path):
    backfill_ranking(
        make_views_df(spark, (1, START), (3, START + 86_400)), str(tmp_path)
    )
    for _ in range(2):
        ranking_table = backfill_ranking(
            make_views_df(spark),
            str(tmp_path),
            since="2025-03-04",
            until="2025-03-04T12:00",
        )
    assert collect_rows(ranking_table.read().groupBy("item_id").count()) == [(3, 12)]
    assert len(ranking_table.commits()) == 2


def test_backfill_quarantines_nanosecond_timestamp(spark, tmp_path):
    assert (
        backfill_ranking(
            make_views_df(spark, (1, START), (2, START * 10**9)), str(tmp_path)
        ).count()
        == 12
    )
    quarantine_table = Table(spark, f"{tmp_path}/quarantine/behavior_events")
    assert collect_table_rows(quarantine_table, "item_id", "reason") == [
        (2, "time_out_of_range")
    ]


def test_batch_is_merged_again_after_counts_are_rebuilt(spark, tmp_path):
    for _ in range(2):
        store_item_counts(make_views_df(spark, (1, START)), str(tmp_path))
        counts_table = merge_item_counts(
            from_records(spark, "behavior_lines", [(f"1,1,1,pv,{START}",)]),
            str(tmp_path),
            "a",
        )
        assert collect_table_rows(counts_table, "view_count") == [(2,)] * 12


def test_quarantine_replay_matches_lenient_ranking_and_is_idempotent(spark, tmp_path):
    source = LandingFolder(tmp_path, "access_lines")
    # All timestamps except the first are deliberately malformed.
    timestamps = [
        "01/02/2025:00:00:01",
        "32/01/2025:00:00:02",
        "01/02/2025:24:00:60",
        "01/Feb/2025:00:00:00",
    ]
    source.add(
        *[(f"192.0.2.1 - - {timestamp} +0000 GET /a",) for timestamp in timestamps]
    )
    strict_job = hot_urls(source.stream(spark), on_error="quarantine")
    lines_df = spark.read.parquet(str(source.path))
    strict_job.run(f"{tmp_path}/out")
    with pytest.raises(ValueError, match="open windows"):
        replay_quarantine(lines_df, f"{tmp_path}/out")
    strict_job.run(f"{tmp_path}/out", finish=True)
    commit_count = len(
        replay_quarantine(lines_df, f"{tmp_path}/out").table("ranking").commits()
    )
    output = replay_quarantine(lines_df, f"{tmp_path}/out")
    lenient_df = hot_urls(lines_df, lenient_times=True, on_error="quarantine").results()
    assert collect_rows(output.read().drop("recovered_count")) == collect_rows(
        lenient_df
    )
    assert collect_table_rows(output.table("quarantine/access_lines"), "seq") == [(4,)]
    assert len(output.table("ranking").commits()) == commit_count


def test_reports_are_written_as_text_in_window_order(spark, tmp_path):
    reports_df = format_reports(
        rank_items(make_views_df(spark, (7, START))),
        "item_id",
        "view_count",
        ITEM_REPORT,
    )
    write_reports(reports_df, str(tmp_path))
    text = "".join(
        path.read_text("utf-8") for path in sorted(tmp_path.glob("*/part-*"))
    )
    assert text == "".join(f"{report}\n" for _, report in collect_rows(reports_df))
