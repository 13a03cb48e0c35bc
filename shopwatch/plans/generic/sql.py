"""DuckDB SQL equivalents of the generic event and order queries."""

from shopwatch.plans.sql import HOUR_WINDOW, floor_to, explode_windows, top_n_sql


def _millis(timestamp: str) -> str:
    return f"({floor_to(f'epoch_us({timestamp})', 1000)} // 1000)"


_USER_EVENTS = """(
    SELECT *, epoch_us(ts) AS time_us,
           row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id, event_type NULLS LAST) AS position
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
)"""

TOP_USERS = f"""
    WITH counts AS (
        SELECT window_end, user_id, count(*) AS view_count FROM {explode_windows("events", _millis("ts"), **HOUR_WINDOW)}
        WHERE event_type = 'view' AND user_id IS NOT NULL GROUP BY ALL
    )
    SELECT window_end, place, user_id, view_count FROM {top_n_sql("counts", "user_id", "view_count", 3)}
"""

VALUE_WINDOWS = f"""
    SELECT event_type, window_end, count(*) AS event_count, sum(finite) AS value_sum, avg(finite) AS value_mean,
           min(finite) AS value_min, max(finite) AS value_max
    FROM (
        SELECT *, CASE WHEN isfinite(value) THEN value END AS finite
        FROM {explode_windows("events", _millis("ts"), 3_000_000, 900_000)}
    ) GROUP BY ALL
"""

ERROR_PAIRS = f"""
    WITH ordered AS MATERIALIZED {_USER_EVENTS}
    SELECT a.user_id, a.event_id AS first_event_id, b.event_id AS second_event_id, a.time_us AS first_us,
           b.time_us AS second_us
    FROM ordered a JOIN ordered b ON b.user_id = a.user_id AND b.position = a.position + 1
    WHERE a.event_type = 'error' AND b.event_type = 'error' AND b.time_us - a.time_us < 43200000000
"""

SIGNUP_OUTCOMES = f"""
    WITH ordered AS MATERIALIZED {_USER_EVENTS}
    SELECT signup.user_id, signup.event_id AS signup_event_id, signup.time_us AS signup_us,
           CASE WHEN purchase.time_us - signup.time_us < 86400000000 THEN purchase.time_us END AS purchase_us,
           CASE WHEN purchase_us IS NULL THEN 'timeout' ELSE 'match' END AS outcome
    FROM (FROM ordered WHERE event_type = 'signup') signup
    ASOF LEFT JOIN (FROM ordered WHERE event_type = 'purchase') purchase
        ON purchase.user_id = signup.user_id AND signup.position < purchase.position
"""

_CLICK_MATCHES = """
    WITH RECURSIVE ordered AS MATERIALIZED (
        SELECT user_id, event_type, epoch_us(ts) AS time_us,
               row_number() OVER (PARTITION BY user_id ORDER BY ts, event_type) AS position
        FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IN ('click', 'purchase')
    ),
    walked AS (
        SELECT *, NULL::BIGINT AS partner_us FROM ordered WHERE position = 1
        UNION ALL
        SELECT b.*, CASE WHEN a.partner_us IS NULL AND a.event_type <> b.event_type
                          AND b.time_us - a.time_us <= 43200000000 THEN a.time_us END
        FROM walked a JOIN ordered b ON b.user_id = a.user_id AND b.position = a.position + 1
    )
    SELECT user_id, if(event_type = 'click', time_us, partner_us), if(event_type = 'click', partner_us, time_us)
    FROM walked QUALIFY lead(partner_us) OVER (PARTITION BY user_id ORDER BY position) IS NULL
"""

ALL_OPERATORS = f"""
    SELECT 'top_n' AS operator_name, user_id, (window_end - 3600000) * 1000 AS first_us, window_end * 1000 AS second_us,
           place, view_count FROM ({TOP_USERS})
    UNION ALL SELECT 'strict_sequence', user_id, first_us, second_us, NULL, NULL FROM ({ERROR_PAIRS})
    UNION ALL SELECT 'followed_by', user_id, signup_us, purchase_us, NULL, NULL FROM ({SIGNUP_OUTCOMES})
    UNION ALL SELECT 'one_to_one', *, NULL, NULL FROM ({_CLICK_MATCHES})
"""

RETURN_MATCHES = f"""
    SELECT coalesce(o_orderkey, l_orderkey) AS order_key,
           CASE WHEN l_orderkey IS NULL THEN 'unmatched_left' WHEN o_orderkey IS NULL THEN 'unmatched_right'
                ELSE 'match' END AS outcome,
           {_millis("o_orderdate")} AS order_ms, {_millis("returned_at")} AS return_ms
    FROM (SELECT * FROM orders WHERE o_orderdate IS NOT NULL AND o_orderstatus <> 'F')
    FULL JOIN (
        SELECT l_orderkey, min(l_shipdate) AS returned_at FROM lineitem
        WHERE l_returnflag = 'R' AND l_shipdate IS NOT NULL GROUP BY l_orderkey
    ) ON l_orderkey = o_orderkey AND abs(epoch_us(returned_at) - epoch_us(o_orderdate)) <= 365 * 86400000000
"""
