"""DuckDB reference SQL for the traffic queries."""

from shopwatch.plans.feeds.sql import ACCESS_TIME_VARIANTS
from shopwatch.plans.sql import (
    PARSED_ACCESS,
    TEN_MINUTE_WINDOW,
    with_clock_sql,
    explode_windows,
    top_n_sql,
    report_sql,
    utc_date,
)

_IS_PAGE = "(ends_with(url, '.html') OR ends_with(url, '.xhtml'))"
_REQUESTS = (
    "(SELECT * FROM access_events WHERE url IS NOT NULL AND event_time_ms IS NOT NULL)"
)
_CLIENT_REQUESTS = (
    "(SELECT * FROM access_events WHERE ip IS NOT NULL AND event_time_ms IS NOT NULL)"
)


def _counts_sql(rows: str, key: str = "url") -> str:
    windowed_rows = explode_windows(
        f"(SELECT {key}, event_time_ms FROM {rows})",
        "event_time_ms",
        **TEN_MINUTE_WINDOW,
    )
    return f"(SELECT {key}, window_end, count(*) AS hit_count FROM {windowed_rows} GROUP BY ALL)"


def _ranking_sql(rows: str) -> str:
    return f"SELECT window_end, place, url, hit_count FROM {top_n_sql(_counts_sql(rows), 'url', 'hit_count', 5)}"


URL_COUNTS = f"SELECT * FROM {_counts_sql(_REQUESTS)}"
RANKING_FROM_LINES = _ranking_sql(
    f"(SELECT * FROM {PARSED_ACCESS} WHERE status = 'ok')"
)
PAGE_RANKING = _ranking_sql(f"(SELECT * FROM {_REQUESTS} WHERE {_IS_PAGE})")
RANKING_REPORTS = report_sql(
    f"({_ranking_sql(_REQUESTS)})",
    23,
    "'No' || place || ':  URL=' || url || '  流量=' || hit_count",
    36,
)
RATE_ALERTS = (
    f"SELECT * FROM {_counts_sql(_CLIENT_REQUESTS, 'ip')} WHERE hit_count >= 50"
)

_LENIENT_REQUESTS = f"""(
    SELECT url, strict_ms, lenient_ms FROM {PARSED_ACCESS} JOIN ({ACCESS_TIME_VARIANTS}) USING (seq) WHERE url <> ''
)"""
REPAIRED_RANKING = f"""
    WITH counts AS (
        SELECT url, window_end, count(*) AS hit_count, count(*) - count(strict_ms) AS recovered_count
        FROM {explode_windows(_LENIENT_REQUESTS, "lenient_ms", **TEN_MINUTE_WINDOW)} GROUP BY ALL
    )
    SELECT window_end, place, url, hit_count, recovered_count FROM {top_n_sql("counts", "url", "hit_count", 5)}
"""

SPIKES = f"""
    WITH counts AS ({URL_COUNTS}),
    spiking AS (
        SELECT now.*,
               now.window_end - 5000 * row_number() OVER (PARTITION BY now.url ORDER BY now.window_end) AS episode
        FROM counts now
        LEFT JOIN counts earlier ON earlier.url = now.url AND earlier.window_end = now.window_end - 600000
        WHERE now.hit_count >= 10 AND now.hit_count >= 5 * coalesce(earlier.hit_count, 0)
    )
    SELECT url, min(window_end) AS first_window_end, max(window_end) AS last_window_end, max(hit_count) AS peak_hits
    FROM spiking GROUP BY url, episode
"""

_ARRIVALS = (
    f"(SELECT seq, time_ms, clock_ms FROM {with_clock_sql(_REQUESTS, 'event_time_ms')})"
)
LATE_DROPS = f"""
    SELECT window_end, count(*) FILTER (clock_ms IS NULL OR window_end - 1 > clock_ms - 60000) AS kept_count,
           count(*) - kept_count AS dropped_count
    FROM {explode_windows(_ARRIVALS, "time_ms", **TEN_MINUTE_WINDOW)}
    GROUP BY window_end
"""

RANKING_CORRECTIONS = f"""
    WITH live_counts AS (
        SELECT window_end, url, count(*) AS hit_count
        FROM {explode_windows(_ARRIVALS, "time_ms", **TEN_MINUTE_WINDOW)} LEFT JOIN access_events USING (seq)
        WHERE clock_ms IS NULL OR window_end - 1 > clock_ms - 60000 GROUP BY ALL
    ),
    live AS MATERIALIZED {top_n_sql("live_counts", "url", "hit_count", 5)},
    whole AS MATERIALIZED ({_ranking_sql(_REQUESTS)})
    SELECT window_end, place, live.url AS live_url, live.hit_count AS live_count,
           whole.url AS full_url, whole.hit_count AS full_count
    FROM whole LEFT JOIN live USING (window_end, place)
    WHERE live_url IS DISTINCT FROM full_url OR live_count IS DISTINCT FROM full_count
"""

SESSIONS = f"""
    WITH pauses AS (
        SELECT *, event_time_ms - lag(event_time_ms) OVER (PARTITION BY ip ORDER BY event_time_ms, seq) AS pause
        FROM {_CLIENT_REQUESTS}
    ),
    numbered AS (
        SELECT *, count(*) FILTER (pause > 1800000) OVER (PARTITION BY ip ORDER BY event_time_ms, seq) AS visit
        FROM pauses
    )
    SELECT ip, min(event_time_ms) AS start_ms, max(event_time_ms) AS end_ms, count(*) AS hit_count,
           count(*) FILTER ({_IS_PAGE}) AS page_count
    FROM numbered GROUP BY ip, visit
"""

# Page request counts by current and next page. The next page is null at the end of a session.
PAGE_TRANSITION_COUNTS = f"""
    SELECT url AS from_url, CASE WHEN next_ms - event_time_ms <= 1800000 THEN next_url END AS to_url, count(*) AS moves
    FROM (
        SELECT *, lead(url) OVER visit AS next_url, lead(event_time_ms) OVER visit AS next_ms
        FROM {_CLIENT_REQUESTS} WHERE {_IS_PAGE} WINDOW visit AS (PARTITION BY ip ORDER BY event_time_ms, seq)
    ) GROUP BY ALL
"""

TRANSITIONS = f"""
    SELECT from_url, to_url, moves AS step_count, moves / sum(moves) OVER (PARTITION BY from_url) AS step_share
    FROM ({PAGE_TRANSITION_COUNTS}) WHERE to_url IS NOT NULL
"""

CHECKOUT_REACH = f"""
    WITH RECURSIVE
    moves AS MATERIALIZED (SELECT *, moves / sum(moves) OVER (PARTITION BY from_url) AS chance FROM ({PAGE_TRANSITION_COUNTS})),
    first_arrivals(url, length, chance) AS (
        SELECT '/checkout.html', 0, 1::DOUBLE
        UNION ALL
        SELECT from_url, length + 1, sum(moves.chance * first_arrivals.chance)
        FROM first_arrivals JOIN moves ON to_url = url
        WHERE length < 10 AND from_url <> '/checkout.html' GROUP BY 1, 2
    )
    SELECT url, coalesce(sum(chance), 0) AS reach_probability
    FROM (SELECT DISTINCT from_url AS url FROM moves) LEFT JOIN first_arrivals USING (url) GROUP BY url
"""

# Ground truth for queries with approximate or non-deterministic output.
EXACT_DAILY_HITS = f"""
    SELECT {utc_date("event_time_ms")} AS event_date, url, count(*) AS hits,
           sum(hits) OVER (PARTITION BY event_date)::BIGINT AS day_hits
    FROM {_REQUESTS} GROUP BY 1, 2
"""
CLIENT_PROFILES = f"""
    SELECT ip, count(*) AS hit_count, count(DISTINCT url) AS url_count,
           count(*) FILTER (http_method = 'POST') AS post_count,
           count(DISTINCT floor(event_time_ms / 300000)) AS active_slots
    FROM {_CLIENT_REQUESTS} GROUP BY ip
"""
