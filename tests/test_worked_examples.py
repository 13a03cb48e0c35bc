"""Test the five main jobs on small synthetic datasets whose results can be verified by hand."""

from shopwatch.plans.items.jobs import hot_items
from shopwatch.plans.logins.jobs import login_failures
from shopwatch.plans.orders.jobs import order_timeouts
from shopwatch.plans.payments.jobs import payment_matches
from shopwatch.plans.traffic.jobs import hot_urls
from shopwatch.sources.feeds import from_records
from tests.odd_data import START
from tests.support import collect_rows


def test_hot_items_counts_only_page_views_and_breaks_ties_by_lowest_item_id(spark):
    events = [
        (40, "pv"),
        (40, "pv"),
        (30, "pv"),
        (30, "buy"),
        (30, "buy"),
        (20, "pv"),
        (10, "pv"),
    ]
    lines = from_records(
        spark,
        "behavior_lines",
        [(f"1,{item_id},1,{behavior},{START}",) for item_id, behavior in events],
    )
    window_ends = [(START + 300 * slide) * 1000 for slide in range(1, 13)]
    assert collect_rows(hot_items(lines).results()) == [
        (end, *ranked_item)
        for end in window_ends
        for ranked_item in [(1, 40, 2), (2, 10, 1), (3, 20, 1)]
    ]


def test_hot_urls_counts_each_request_in_120_windows_and_filters_by_url_pattern(spark):
    urls = ["/logo.png", "/logo.png", "/index.html"]
    lines = from_records(
        spark,
        "access_lines",
        [(f"- - - 04/03/2025:00:00:04 +0000 GET {url}",) for url in urls],
    )
    window_ends = [(START + 5 * slide) * 1000 for slide in range(1, 121)]
    assert collect_rows(hot_urls(lines, top=1).results()) == [
        (end, 1, "/logo.png", 2) for end in window_ends
    ]
    assert collect_rows(hot_urls(lines, url_pattern=r"\.x?html$").results()) == [
        (end, 1, "/index.html", 1) for end in window_ends
    ]


def test_login_failures_emits_overlapping_warnings_by_event_time_for_gaps_below_threshold(
    spark,
):
    attempts_by_user = {
        1: [("fail", 2), ("success", 6), ("fail", 3), ("fail", 4)],
        2: [("fail", 0), ("success", 1), ("fail", 2)],
        3: [("fail", 0), ("fail", 9), ("fail", 19), ("fail", 30)],
    }
    logins = from_records(
        spark,
        "login_events",
        [
            (user_id, "", *row)
            for user_id, rows in attempts_by_user.items()
            for row in rows
        ],
    )
    warnings = login_failures(logins).results()
    assert collect_rows(warnings, "user_id", "first_fail_time", "last_fail_time") == [
        (1, 2, 3),
        (1, 3, 4),
        (3, 0, 9),
    ]


def test_order_timeouts_marks_each_create_event_as_paid_or_timed_out(spark):
    events_by_order = {
        1: [("create", 0), ("modify", 5), ("pay", 899), ("pay", 899)],
        2: [("create", 0), ("pay", 900)],
        3: [("pay", 0), ("create", 1)],
        4: [("create", 0), ("create", 1), ("pay", 2)],
        5: [("pay", 0)],
    }
    events = [
        (order_id, event_type, "", time)
        for order_id, rows in events_by_order.items()
        for event_type, time in rows
    ]
    results = order_timeouts(from_records(spark, "order_events", events)).results()
    assert collect_rows(results, "order_id", "pay_time", "result_msg") == [
        (1, 899, "pay successfully"),
        (2, None, "timeout"),
        (3, None, "timeout"),
        (4, 2, "pay successfully"),
        (4, 2, "pay successfully"),
    ]


def test_payment_matches_pairs_each_receipt_with_at_most_one_payment_within_three_seconds(
    spark,
):
    payments = [
        ("", 0),
        ("after", 0),
        ("before", 3),
        ("slow", 0),
        ("twice", 0),
        ("twice", 1),
    ]
    receipts = [("", 0), ("after", 3), ("before", 0), ("slow", 4), ("twice", 2)]
    job = payment_matches(
        from_records(
            spark, "order_events", [(1, "pay", tx_id, time) for tx_id, time in payments]
        ),
        from_records(
            spark, "receipt_events", [(tx_id, "card", time) for tx_id, time in receipts]
        ),
    )
    assert collect_rows(
        job.results(), "tx_id", "outcome", "pay_time", "receipt_time"
    ) == [
        ("", "unmatched_receipt", None, 0),
        ("after", "match", 0, 3),
        ("before", "match", 3, 0),
        ("slow", "unmatched_pay", 0, None),
        ("slow", "unmatched_receipt", None, 4),
        ("twice", "match", 1, 2),
        ("twice", "unmatched_pay", 0, None),
    ]
