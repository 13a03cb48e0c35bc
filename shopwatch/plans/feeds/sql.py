"""DuckDB reference queries for feed ingestion and data quality checks."""

from shopwatch.plans.sql import (
    LOG_TIME_PATTERN,
    PARSED_ACCESS,
    STRICT_LOG_TIME,
    with_clock_sql,
    split_fields_sql,
    parse_behavior_sql,
)

# Each typed feed's key column, event time in milliseconds, and watermark delay in milliseconds.
_FEEDS = {
    "behavior_events": ("item_id", "event_time * 1000", 1000),
    "access_events": ("url", "event_time_ms", 60000),
    "login_events": ("user_id", "event_time * 1000", 1000),
    "order_events": ("order_id", "event_time * 1000", 0),
    "receipt_events": ("tx_id", "event_time * 1000", 1000),
}

TYPED_BEHAVIOR = f"""
    SELECT seq, user_id, item_id, category_id, behavior, event_time
    FROM {parse_behavior_sql("behavior_lines")} WHERE status = 'ok'
"""

TYPED_ACCESS = f"SELECT * EXCLUDE (status) FROM {PARSED_ACCESS} WHERE status = 'ok'"

DISTINCT_BEHAVIOR = """
    SELECT DISTINCT user_id, item_id, category_id, behavior, event_time
    FROM behavior_events WHERE event_time IS NOT NULL
"""

LINE_STATUSES = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, status, count(*) AS line_count, min(seq) AS first_seq FROM {parsed} GROUP BY status"
    for feed, parsed in (
        ("behavior_lines", parse_behavior_sql("behavior_lines")),
        ("access_lines", PARSED_ACCESS),
    )
)

ACCESS_TIME_VARIANTS = f"""
    SELECT seq, {STRICT_LOG_TIME} AS strict_ms,
           epoch_ms(make_date(f[4][7:10]::INT, 1, 1) + to_months(f[4][4:5]::INT - 1) + to_days(f[4][1:2]::INT - 1))
           + (f[4][12:13]::BIGINT * 3600 + f[4][15:16]::INT * 60 + f[4][18:19]::INT) * 1000 AS lenient_ms,
           CASE WHEN regexp_full_match(f[5], '[+-][0-9]{{4}}')
                THEN lenient_ms - (f[5][1] || '60000')::BIGINT * (f[5][2:3]::INT * 60 + f[5][4:5]::INT) END AS zoned_ms
    FROM {split_fields_sql("access_lines", " ")} WHERE regexp_full_match(f[4], '{LOG_TIME_PATTERN}')
"""

FEED_QUALITY = " UNION ALL ".join(f"""
    SELECT '{feed}' AS feed, count(*) AS row_count, count(*) - count({key}) AS null_key_count,
           count(*) - count({time_ms}) AS null_time_count,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (seq) FROM {feed})) AS repeat_count,
           (SELECT coalesce(max(n), 0) FROM (SELECT count({key}) AS n FROM {feed} GROUP BY {key})) AS top_key_rows
    FROM {feed}
    """ for feed, (key, time_ms, _) in _FEEDS.items())

LATE_ROWS = " UNION ALL ".join(f"""
    SELECT '{feed}' AS feed, seq, clock_ms - time_ms AS lag_ms FROM {with_clock_sql(feed, time_ms)} WHERE lag_ms > {bound_ms}
    """ for feed, (_, time_ms, bound_ms) in _FEEDS.items())

LATE_SHARES = " UNION ALL ".join(
    f"""
    SELECT '{feed}' AS feed, {bound} AS bound_seconds, count(*) AS row_count,
           count(*) FILTER (clock_ms - time_ms > {bound} * 1000) AS late_count,
           late_count / nullif(row_count, 0) AS late_share
    FROM {with_clock_sql(feed, time_ms)}
    """
    for feed, (_, time_ms, _) in _FEEDS.items()
    for bound in (0, 1, 5, 60, 600, 3600)
)
