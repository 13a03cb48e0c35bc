"""Compare each deterministic query with its reference SQL."""

import re
from datetime import datetime

import pytest

from shopwatch.plans.catalog import QUERIES
from shopwatch.plans.feeds import sql as feeds
from shopwatch.plans.generic import sql as generic
from shopwatch.plans.items import sql as items
from shopwatch.plans.logins import sql as logins
from shopwatch.plans.orders import sql as orders
from shopwatch.plans.overview import sql as overview
from shopwatch.plans.payments import sql as payments
from shopwatch.plans.traffic import sql as traffic
from shopwatch.sources.feeds import SCHEMAS
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    collect_rows,
    write_feed,
)

STATEMENTS = {
    "hot_items_job": items.RANKING_FROM_LINES,
    "hot_items_topic_job": items.RANKING_FROM_TOPIC,
    "hot_urls_job": traffic.RANKING_FROM_LINES,
    "login_fail_job": logins.WARNINGS,
    "order_timeout_job": orders.TIMEOUTS,
    "payment_match_job": payments.ONE_TO_ONE,
    "topic_load_job": items.PUBLISHED_MESSAGES,
    "all_jobs_run": overview.OUTPUT_COUNTS,
    "behavior_ingest": feeds.TYPED_BEHAVIOR,
    "access_log_ingest": feeds.TYPED_ACCESS,
    "line_validation_report": feeds.LINE_STATUSES,
    "feed_quality_report": feeds.FEED_QUALITY,
    "access_time_audit": feeds.ACCESS_TIME_VARIANTS,
    "behavior_dedup_stream": feeds.DISTINCT_BEHAVIOR,
    "item_counts_merge": items.MERGED_COUNTS,
    "order_status_upsert": orders.ORDER_STATUS,
    "payment_ledger_upsert": payments.LEDGER,
    "hot_items_backfill": items.RANKING,
    "login_fail_backfill": logins.WARNINGS_WITH_ADDRESSES,
    "order_timeout_as_of": orders.TIMEOUTS_SO_FAR,
    "payment_match_all_pairs": payments.ALL_PAIRS,
    "payment_unmatched_as_of": payments.UNMATCHED_SO_FAR,
    "late_rows_side_output": feeds.LATE_ROWS,
    "lateness_bound_sweep": feeds.LATE_SHARES,
    "url_window_late_drops": traffic.LATE_DROPS,
    "hot_items_late_corrections": items.RANKING_CORRECTIONS,
    "login_warning_late_corrections": logins.WARNING_CORRECTIONS,
    "item_window_counts": items.ITEM_COUNTS,
    "url_window_counts": traffic.URL_COUNTS,
    "hot_pages_html": traffic.PAGE_RANKING,
    "hot_items_report": items.RANKING_REPORTS,
    "hot_urls_report": traffic.RANKING_REPORTS,
    "category_window_stats": items.CATEGORY_STATS,
    "hot_items_per_category": items.RANKING_PER_CATEGORY,
    "hot_items_by_viewers": items.RANKING_BY_VIEWERS,
    "daily_leaderboard_stream": items.DAILY_LEADERS,
    "hot_items_rank_changes": items.RANK_CHANGES,
    "hot_item_streaks": items.STREAKS,
    "trending_items": items.TRENDING,
    "hot_item_conversion": items.CONVERSION,
    "url_traffic_spikes": traffic.SPIKES,
    "ip_rate_alerts": traffic.RATE_ALERTS,
    "visitor_sessions_stream": traffic.SESSIONS,
    "page_transitions": traffic.TRANSITIONS,
    "login_post_retries": logins.POST_RETRIES,
    "login_fail_bursts": logins.FAILURE_BURSTS,
    "login_fail_then_success": logins.ACCOUNT_TAKEOVERS,
    "password_spray_stream": logins.PASSWORD_SPRAYING,
    "login_lockout_stream": logins.ACCOUNT_LOCKOUTS,
    "cart_timeout_stream": items.CART_OUTCOMES,
    "view_cart_buy_funnel": items.FUNNEL,
    "order_sequence_faults": orders.SEQUENCE_VIOLATIONS,
    "buys_after_login_warning": logins.HELD_PURCHASES,
    "warning_ip_traffic": logins.WARNING_TRAFFIC,
    "order_timeout_rate_stream": orders.TIMEOUT_RATES,
    "open_orders_timeline": orders.OPEN_ORDERS,
    "order_settlement": payments.SETTLEMENT,
    "channel_match_health": payments.CHANNEL_HEALTH,
    "unmatched_second_pass": payments.SECOND_PASS,
    "alert_dashboard": overview.ALERT_TIMELINE,
    "events_top_users": generic.TOP_USERS,
    "events_value_windows": generic.VALUE_WINDOWS,
    "events_error_pairs": generic.ERROR_PAIRS,
    "events_signup_purchase": generic.SIGNUP_OUTCOMES,
    "orders_returns_match": generic.RETURN_MATCHES,
    "login_attack_rings": logins.ATTACK_RINGS,
    "payment_tangles": payments.LINKED_ORDER_GROUPS,
    "checkout_reach_probability": traffic.CHECKOUT_REACH,
    "hot_urls_late_corrections": traffic.RANKING_CORRECTIONS,
    "order_timeout_late_corrections": orders.TIMEOUT_CORRECTIONS,
    "payment_match_late_corrections": payments.MATCH_CORRECTIONS,
    "login_bound_sweep": logins.WARNINGS_PER_BOUND,
    "match_bound_sweep": payments.MATCHES_PER_BOUND,
    "channel_outages": payments.CHANNEL_OUTAGES,
    "log_quarantine_replay_job": traffic.REPAIRED_RANKING,
    "operators_on_streams": generic.ALL_OPERATORS,
    "job_input_trace": overview.PRINTED_LINES,
}


def build_checked_query(spark, name, data_dir):
    """Build a query and assert that its plan has no Cartesian products, nested loop joins or Python UDFs."""
    result_df = QUERIES[name](spark, data_dir)
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython|InPandas|InArrow", get_physical_plan(result_df)
    )
    return result_df


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("data", ["odd", "sf0.001"])
def test_query_matches_reference_sql(spark, data_dirs, side_by_side, data, name):
    def compare(data, name):
        return assert_matches_sql(
            build_checked_query(spark, name, data_dirs[data]),
            STATEMENTS[name],
            data_dirs[data],
        )

    row_count = side_by_side(compare)
    assert (
        row_count or data != "odd"
    ), "the odd feeds should give every query something to find"


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_feeds(spark, data_dirs, side_by_side, name):
    def check(name):
        result_df = build_checked_query(spark, name, data_dirs["empty"])
        if name in STATEMENTS:
            assert_matches_sql(result_df, STATEMENTS[name], data_dirs["empty"])
        else:
            assert result_df.isEmpty()

    side_by_side(check)


@pytest.mark.parametrize("name", ["events_error_pairs", "events_signup_purchase"])
def test_tied_events_on_hot_key_are_sliced_and_ordered_by_type(spark, tmp_path, name):
    event_types = [None, "view", "signup", "rating", "purchase", "error", "click"]
    write_feed(
        tmp_path / "events.parquet",
        "events",
        [(1, datetime(2025, 3, 4), 1, kind, 0.0) for kind in event_types] * 300,
    )
    result_df = QUERIES[name](spark, str(tmp_path))
    assert "BroadcastHashJoin" in get_physical_plan(
        result_df
    ), "only slices need summaries joined to them"
    assert assert_matches_sql(result_df, STATEMENTS[name], tmp_path) >= 299


@pytest.mark.parametrize(
    "name",
    ["lateness_bound_sweep", "category_window_stats", "daily_leaderboard_stream"],
)
def test_query_tolerates_nanosecond_timestamp(spark, tmp_path, name):
    for feed in SCHEMAS:
        write_feed(tmp_path / f"{feed}.parquet", feed, [])
    views = [
        (seq, 1, 1, 1, "pv", time)
        for seq, time in enumerate([1_741_046_400 * 10**9, 1_741_046_400])
    ]
    write_feed(tmp_path / "behavior_events.parquet", "behavior_events", views)
    rows = collect_rows(QUERIES[name](spark, str(tmp_path)))
    assert rows and (
        name != "lateness_bound_sweep" or ("behavior_events", 3600, 2, 1, 0.5) in rows
    )
