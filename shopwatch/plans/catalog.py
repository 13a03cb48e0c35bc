"""Registry of all queries that run on a data directory, keyed by name for the CLI."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shopwatch.plans.feeds import ingest, quality
from shopwatch.plans.generic import analyses
from shopwatch.plans.items import (
    forecast,
    history,
    rankings,
    recommendations,
    shoppers,
    topic,
)
from shopwatch.plans.items import jobs as item_jobs
from shopwatch.plans.logins import failures, scoring
from shopwatch.plans.logins import jobs as login_jobs
from shopwatch.plans.orders import jobs as order_jobs
from shopwatch.plans.orders import lifecycle, risk
from shopwatch.plans.overview import alerts, launcher
from shopwatch.plans.payments import channels, reconciliation
from shopwatch.plans.payments import jobs as payment_jobs
from shopwatch.plans.traffic import anomalies, clients, paths, replay, urls
from shopwatch.plans.traffic import jobs as traffic_jobs

Query = Callable[[SparkSession, str], DataFrame]

SUBJECTS: dict[str, list[Query]] = {
    "items": [
        item_jobs.hot_items_job,
        topic.hot_items_topic_job,
        topic.topic_load_job,
        item_jobs.item_window_counts,
        item_jobs.approx_window_viewers,
        item_jobs.daily_leaderboard_stream,
        item_jobs.cart_timeout_stream,
        history.hot_items_backfill,
        history.item_counts_merge,
        rankings.hot_items_report,
        rankings.hot_items_per_category,
        rankings.hot_items_by_viewers,
        rankings.trending_items,
        rankings.hot_items_rank_changes,
        rankings.hot_item_streaks,
        rankings.hot_item_conversion,
        rankings.hot_items_late_corrections,
        shoppers.category_window_stats,
        shoppers.view_cart_buy_funnel,
        shoppers.approx_category_reach,
        forecast.item_view_forecast,
        recommendations.item_recommendations,
    ],
    "traffic": [
        traffic_jobs.hot_urls_job,
        replay.log_quarantine_replay_job,
        traffic_jobs.ip_rate_alerts,
        traffic_jobs.visitor_sessions_stream,
        urls.url_window_counts,
        urls.hot_pages_html,
        urls.hot_urls_report,
        urls.url_traffic_spikes,
        urls.url_window_late_drops,
        urls.hot_urls_late_corrections,
        urls.approx_hot_urls,
        paths.page_transitions,
        paths.page_importance,
        paths.checkout_reach_probability,
        clients.client_traffic_clusters,
        anomalies.url_traffic_anomalies,
        anomalies.app_traffic_anomalies,
    ],
    "logins": [
        login_jobs.login_fail_job,
        login_jobs.login_lockout_stream,
        login_jobs.password_spray_stream,
        failures.login_fail_backfill,
        failures.login_fail_bursts,
        failures.login_fail_then_success,
        failures.login_post_retries,
        failures.login_warning_late_corrections,
        failures.buys_after_login_warning,
        failures.warning_ip_traffic,
        failures.login_attack_rings,
        scoring.login_attack_score,
        scoring.login_bound_sweep,
    ],
    "orders": [
        order_jobs.order_timeout_job,
        order_jobs.order_timeout_rate_stream,
        order_jobs.order_status_upsert,
        lifecycle.order_timeout_as_of,
        lifecycle.order_timeout_late_corrections,
        lifecycle.order_sequence_faults,
        lifecycle.open_orders_timeline,
        lifecycle.approx_pay_delay_quantiles,
        risk.order_timeout_risk,
    ],
    "payments": [
        payment_jobs.payment_match_job,
        payment_jobs.payment_ledger_upsert,
        reconciliation.payment_match_all_pairs,
        reconciliation.payment_unmatched_as_of,
        reconciliation.unmatched_second_pass,
        reconciliation.payment_match_late_corrections,
        reconciliation.order_settlement,
        reconciliation.payment_tangles,
        channels.channel_match_health,
        channels.channel_outages,
        channels.match_bound_sweep,
    ],
    "feeds": [
        ingest.behavior_ingest,
        ingest.access_log_ingest,
        ingest.behavior_dedup_stream,
        quality.line_validation_report,
        quality.access_time_audit,
        quality.feed_quality_report,
        quality.lateness_bound_sweep,
        quality.late_rows_side_output,
    ],
    "overview": [
        launcher.all_jobs_run,
        launcher.job_input_trace,
        alerts.alert_dashboard,
    ],
    "generic": [
        analyses.events_top_users,
        analyses.events_value_windows,
        analyses.events_error_pairs,
        analyses.events_signup_purchase,
        analyses.orders_returns_match,
        analyses.operators_on_streams,
    ],
}

QUERIES: dict[str, Query] = {
    query.__name__: query for queries in SUBJECTS.values() for query in queries
}
