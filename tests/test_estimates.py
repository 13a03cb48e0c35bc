"""Check that approximate queries match the exact results within their error bounds."""

from collections import defaultdict

import pytest

from shopwatch.plans.items import sql as items
from shopwatch.plans.items.jobs import approx_window_viewers
from shopwatch.plans.items.shoppers import approx_category_reach
from shopwatch.plans.orders import sql as orders
from shopwatch.plans.orders.lifecycle import approx_pay_delay_quantiles
from shopwatch.plans.traffic import sql as traffic
from shopwatch.plans.traffic.paths import page_importance
from shopwatch.plans.traffic.urls import approx_hot_urls
from tests.support import exact_page_rank, sort_rows, collect_rows, run_sql


@pytest.fixture(params=["odd", "sf0.1"])
def data_dir(request, data_dirs):
    return data_dirs[request.param]


def get_expected_rows(statement, data_dir):
    return sort_rows(run_sql(statement, data_dir)[1])


def assert_close_counts(estimates, expected, column_index):
    errors = [
        (abs(row[column_index] - exact[column_index]), exact[column_index])
        for row, exact in zip(estimates, expected, strict=True)
    ]
    assert sum(error <= max(0.05 * exact, 2) for error, exact in errors) >= 0.95 * len(
        errors
    )
    assert all(error <= max(0.15 * exact, 4) for error, exact in errors)


def test_viewers_per_window(spark, data_dir):
    estimates = collect_rows(approx_window_viewers(spark, data_dir))
    expected = get_expected_rows(items.EXACT_WINDOW_VIEWERS, data_dir)
    assert [row[:2] for row in estimates] == [row[:2] for row in expected]
    assert_close_counts(estimates, expected, 2)


def test_daily_and_cumulative_reach(spark, data_dir):
    estimates = collect_rows(approx_category_reach(spark, data_dir))
    expected = get_expected_rows(items.EXACT_CATEGORY_REACH, data_dir)
    assert [row[:2] for row in estimates] == [row[:2] for row in expected]
    assert_close_counts(estimates, expected, 2)
    assert_close_counts(estimates, expected, 3)


def test_hot_urls_include_all_heavy_hitters_and_exclude_rare_urls(spark, data_dir):
    actual = {
        (date, url): counts
        for date, url, *counts in collect_rows(approx_hot_urls(spark, data_dir))
    }
    expected = {
        (date, url): counts
        for date, url, *counts in get_expected_rows(traffic.EXACT_DAILY_HITS, data_dir)
    }
    assert {
        key for key, (hits, day_hits) in expected.items() if hits >= 0.01 * day_hits
    } <= set(actual)
    for key, (estimate, reported_day_hits) in actual.items():
        hits, day_hits = expected[key]
        assert reported_day_hits == day_hits
        assert abs(estimate - hits) <= 0.005 * day_hits <= hits


def test_pay_delay_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    delays = defaultdict(list)
    for date, delay in get_expected_rows(orders.PAYMENT_DELAYS, data_dir):
        delays[date].append(delay)
    estimates = collect_rows(approx_pay_delay_quantiles(spark, data_dir))
    assert [row[:3] for row in estimates] == [
        (date, pct, len(delays[date])) for date in delays for pct in (50, 90, 99)
    ]
    for date, pct, count, estimate in estimates:
        assert (
            sum(delay <= estimate for delay in delays[date])
            >= (pct - 0.5) / 100 * count
        )
        assert (
            sum(delay < estimate for delay in delays[date]) <= (pct + 0.5) / 100 * count
        )


@pytest.mark.parametrize("data", ["odd", "sf0.01"])
def test_page_importance_matches_exact_page_rank(spark, data_dirs, side_by_side, data):
    def check(data):
        transitions = get_expected_rows(traffic.TRANSITIONS, data_dirs[data])
        expected = exact_page_rank(
            [
                (source, target, probability)
                for source, target, _, probability in transitions
            ],
            damping=0.85,
        )
        assert dict(
            collect_rows(page_importance(spark, data_dirs[data]))
        ) == pytest.approx(expected, rel=0.001)

    side_by_side(check)
