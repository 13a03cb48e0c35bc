"""DuckDB SQL equivalents of the item queries."""

from shopwatch.plans.sql import (
    HOUR_WINDOW,
    with_clock_sql,
    explode_windows,
    parse_behavior_sql,
    top_n_sql,
    report_sql,
    utc_date,
)

_IS_VIEW = "behavior = 'pv' AND item_id IS NOT NULL AND event_time IS NOT NULL"


def _in_hour_windows(relation: str) -> str:
    return explode_windows(relation, "event_time * 1000", **HOUR_WINDOW)


def _view_counts_sql(relation: str) -> str:
    return f"(SELECT item_id, window_end, count(*) AS view_count FROM {_in_hour_windows(relation)} WHERE {_IS_VIEW} GROUP BY ALL)"


def _ranking_sql(relation: str) -> str:
    return f"SELECT window_end, place, item_id, view_count FROM {top_n_sql(_view_counts_sql(relation), 'item_id', 'view_count', 3)}"


def _accepted_rows_sql(lines: str) -> str:
    return f"(SELECT * FROM {parse_behavior_sql(lines)} WHERE status = 'ok')"


_VIEWS_IN_HOUR_WINDOWS = _in_hour_windows(
    f"(SELECT * FROM behavior_events WHERE {_IS_VIEW})"
)
_SHOPPER_EVENTS = """(
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY event_time, seq) AS position
    FROM behavior_events WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND event_time IS NOT NULL
)"""

ITEM_COUNTS = f"SELECT * FROM {_view_counts_sql('behavior_events')}"
RANKING = _ranking_sql("behavior_events")
RANKING_FROM_LINES = _ranking_sql(_accepted_rows_sql("behavior_lines"))
RANKING_FROM_TOPIC = _ranking_sql(
    _accepted_rows_sql(
        "(SELECT DISTINCT partition_no, msg_offset, line FROM behavior_topic)"
    )
)
RANKING_REPORTS = report_sql(
    f"({RANKING})",
    20,
    "'No.' || place || ': 商品ID=' || item_id || '浏览量=' || view_count",
    30,
)

PUBLISHED_MESSAGES = """
    SELECT 'hotItems' AS topic, NULL::VARCHAR AS msg_key, line AS msg_value FROM behavior_lines WHERE line IS NOT NULL
"""

MERGED_COUNTS = f"""
    SELECT item_id, window_end, coalesce(stored.view_count, 0) + coalesce(added.view_count, 0) AS view_count,
           CASE WHEN added.view_count IS NULL THEN 'kept' WHEN stored.view_count IS NULL THEN 'inserted'
                ELSE 'updated' END AS merge_action
    FROM {_view_counts_sql("behavior_events")} stored
    FULL JOIN {_view_counts_sql(_accepted_rows_sql("behavior_lines"))} added USING (item_id, window_end)
"""

RANKING_PER_CATEGORY = f"""
    WITH counts AS (
        SELECT window_end, category_id, item_id, count(*) AS view_count
        FROM {_VIEWS_IN_HOUR_WINDOWS} WHERE category_id IS NOT NULL GROUP BY ALL
    )
    SELECT window_end, category_id, place, item_id, view_count
    FROM {top_n_sql("counts", "item_id", "view_count", 3, "window_end, category_id")}
"""

RANKING_BY_VIEWERS = f"""
    WITH counts AS (
        SELECT window_end, item_id, count(DISTINCT user_id) AS viewer_count, count(*) AS view_count
        FROM {_VIEWS_IN_HOUR_WINDOWS} WHERE user_id IS NOT NULL GROUP BY ALL
    )
    SELECT window_end, place, item_id, viewer_count, view_count FROM {top_n_sql("counts", "item_id", "viewer_count", 3)}
"""

TRENDING = f"""
    WITH counts AS ({ITEM_COUNTS}),
    gains AS (
        SELECT now.*, coalesce(earlier.view_count, 0) AS previous_count, now.view_count - previous_count AS gain
        FROM counts now
        LEFT JOIN counts earlier ON earlier.item_id = now.item_id AND earlier.window_end = now.window_end - 3600000
        WHERE gain > 0
    )
    SELECT window_end, place, item_id, view_count, previous_count, gain FROM {top_n_sql("gains", "item_id", "gain", 3)}
"""

RANK_CHANGES = f"""
    WITH ranking AS ({RANKING})
    SELECT window_end, item_id,
           CASE WHEN old_place IS NULL THEN 'enter' WHEN new_place IS NULL THEN 'leave' ELSE 'move' END AS change_kind,
           old_place, new_place
    FROM (SELECT window_end + 300000 AS window_end, item_id, place AS old_place FROM ranking)
    FULL JOIN (SELECT window_end, item_id, place AS new_place FROM ranking) USING (window_end, item_id)
    WHERE old_place IS DISTINCT FROM new_place
"""

STREAKS = f"""
    SELECT item_id, min(window_end) AS first_window_end, max(window_end) AS last_window_end, count(*) AS window_count,
           min(place) AS best_place, max(view_count) AS peak_views
    FROM (
        SELECT *, window_end - 300000 * row_number() OVER (PARTITION BY item_id ORDER BY window_end) AS streak
        FROM ({RANKING})
    ) GROUP BY item_id, streak
"""

CONVERSION = f"""
    WITH shoppers AS (
        SELECT window_end, item_id, user_id, min(event_time) FILTER (behavior = 'pv') AS first_view,
               max(event_time) FILTER (behavior = 'buy') AS last_buy
        FROM {_in_hour_windows("behavior_events")} WHERE user_id IS NOT NULL GROUP BY ALL
    )
    SELECT window_end, place, item_id, view_count, count(first_view) AS viewer_count,
           count(*) FILTER (last_buy >= first_view) AS buyer_count
    FROM ({RANKING}) LEFT JOIN shoppers USING (window_end, item_id) GROUP BY ALL
"""

RANKING_CORRECTIONS = f"""
    WITH live_counts AS (
        SELECT window_end, item_id, count(*) AS view_count
        FROM {_in_hour_windows(with_clock_sql("behavior_events", "event_time * 1000"))}
        WHERE {_IS_VIEW} AND (clock_ms IS NULL OR window_end > clock_ms - 1000) GROUP BY ALL
    )
    SELECT window_end, place, live.item_id AS live_item_id, live.view_count AS live_count,
           whole.item_id AS full_item_id, whole.view_count AS full_count
    FROM ({RANKING}) whole LEFT JOIN {top_n_sql("live_counts", "item_id", "view_count", 3)} live USING (window_end, place)
    WHERE live_item_id IS DISTINCT FROM full_item_id OR live_count IS DISTINCT FROM full_count
"""

CATEGORY_STATS = f"""
    SELECT category_id, window_end, count(*) AS event_count, count(*) FILTER (behavior = 'pv') AS view_count,
           count(*) FILTER (behavior = 'buy') AS buy_count, count(DISTINCT user_id) AS user_count,
           min(event_time) AS first_time, max(event_time) AS last_time
    FROM {_in_hour_windows("behavior_events")} GROUP BY ALL
"""

DAILY_LEADERS = f"""
    WITH counts AS (
        SELECT {utc_date("event_time * 1000")} AS event_date, behavior, item_id, count(*) AS event_count
        FROM behavior_events
        WHERE behavior IN ('pv', 'cart', 'fav', 'buy') AND item_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
    )
    SELECT event_date, behavior, place, item_id, event_count
    FROM {top_n_sql("counts", "item_id", "event_count", 3, "event_date, behavior")}
"""

CART_OUTCOMES = f"""
    WITH events AS {_SHOPPER_EVENTS}
    SELECT cart.user_id, cart.item_id, cart.seq AS cart_seq, cart.event_time AS cart_time,
           min(buy.event_time) AS buy_time, CASE WHEN buy_time IS NULL THEN 'abandoned' ELSE 'bought' END AS outcome
    FROM events cart
    LEFT JOIN (SELECT * FROM events WHERE behavior = 'buy') buy
        ON buy.user_id = cart.user_id AND buy.item_id = cart.item_id AND buy.position > cart.position
        AND buy.event_time - cart.event_time < 900
    WHERE cart.behavior = 'cart' GROUP BY 1, 2, 3, 4
"""

FUNNEL = f"""
    WITH events AS {_SHOPPER_EVENTS}
    SELECT seen.item_id, count(DISTINCT seen.user_id) AS view_users, count(DISTINCT cart.user_id) AS cart_users,
           count(DISTINCT buy.user_id) AS buy_users
    FROM events seen
    LEFT JOIN (SELECT * FROM events WHERE behavior = 'cart') cart
        ON cart.user_id = seen.user_id AND cart.item_id = seen.item_id AND cart.position > seen.position
        AND cart.event_time - seen.event_time < 3600
    LEFT JOIN (SELECT * FROM events WHERE behavior = 'buy') buy
        ON buy.user_id = cart.user_id AND buy.item_id = cart.item_id AND buy.position > cart.position
        AND buy.event_time - seen.event_time < 3600
    WHERE seen.behavior = 'pv' GROUP BY seen.item_id
"""

# Exact counterparts of the two sketch-based approximate queries.
EXACT_WINDOW_VIEWERS = f"""
    SELECT window_end, count(*) AS view_count, count(DISTINCT user_id) AS viewers
    FROM {_VIEWS_IN_HOUR_WINDOWS} WHERE user_id IS NOT NULL GROUP BY ALL
"""
EXACT_CATEGORY_REACH = f"""
    WITH visits AS (
        SELECT DISTINCT category_id, {utc_date("event_time * 1000")} AS event_date, user_id FROM behavior_events
        WHERE behavior = 'pv' AND user_id IS NOT NULL AND category_id IS NOT NULL AND event_time IS NOT NULL
    )
    SELECT day.category_id, day.event_date, count(*) FILTER (visits.event_date = day.event_date) AS day_users,
           count(DISTINCT user_id) AS total_users
    FROM (SELECT DISTINCT category_id, event_date FROM visits) day
    JOIN visits ON visits.category_id = day.category_id AND visits.event_date <= day.event_date GROUP BY ALL
"""
