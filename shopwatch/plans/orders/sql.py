"""DuckDB SQL equivalents of the order queries."""

from shopwatch.plans.sql import (
    HOUR_WINDOW,
    floor_to,
    explode_windows,
    on_time_sql,
    utc_date,
)


def _events_sql(relation: str) -> str:
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_time, seq) AS position
        FROM {relation} WHERE order_id IS NOT NULL AND event_time IS NOT NULL
    )"""


def _creates_sql(relation: str) -> str:
    """Build SQL joining each create event to its next payment; only ``first_pay_time`` ignores the timeout."""
    return f"""(
        SELECT created.order_id, created.seq AS create_seq, created.event_time AS create_time,
               pay.event_time AS first_pay_time,
               CASE WHEN pay.event_time - created.event_time < 900 THEN pay.event_time END AS pay_time,
               CASE WHEN pay.event_time - created.event_time < 900 THEN pay.tx_id END AS tx_id
        FROM (SELECT * FROM {_events_sql(relation)} WHERE event_type = 'create') created
        ASOF LEFT JOIN (SELECT * FROM {_events_sql(relation)} WHERE event_type = 'pay') pay
            ON pay.order_id = created.order_id AND created.position < pay.position
    )"""


_EVENTS = _events_sql("order_events")
_MAX_EVENT_TIME = f"(SELECT max(event_time) FROM {_EVENTS})"
CREATES = _creates_sql("order_events")

TIMEOUTS = f"""
    SELECT order_id, create_seq, create_time, pay_time,
           CASE WHEN pay_time IS NULL THEN 'timeout' ELSE 'pay successfully' END AS result_msg
    FROM {CREATES}
"""

TIMEOUTS_SO_FAR = f"""
    SELECT order_id, create_seq, create_time, pay_time,
           CASE WHEN pay_time IS NOT NULL THEN 'paid' WHEN create_time + 900 <= {_MAX_EVENT_TIME} THEN 'timeout'
                ELSE 'pending' END AS status
    FROM {CREATES}
"""

TIMEOUT_RATES = f"""
    SELECT window_end, count(*) AS create_count, count(*) - count(pay_time) AS timeout_count,
           timeout_count / create_count AS timeout_share
    FROM {explode_windows(CREATES, "create_time * 1000", **HOUR_WINDOW)} GROUP BY window_end
"""

OPEN_ORDERS = f"""
    SELECT mark * 1000 AS mark_ms, count(*) AS open_creates, count(DISTINCT order_id) AS open_orders
    FROM (SELECT *, {floor_to("create_time", 300)} + 300 * unnest(range(5)) AS mark FROM {CREATES})
    WHERE mark >= create_time AND mark < coalesce(pay_time, create_time + 900) GROUP BY mark
"""

_STREAMING_CREATES = _creates_sql(
    on_time_sql("(FROM order_events WHERE order_id IS NOT NULL)", 0)
)
TIMEOUT_CORRECTIONS = f"""
    SELECT whole.order_id, whole.create_seq, whole.create_time, whole.pay_time,
           CASE WHEN live.create_seq IS NULL THEN 'unreported' ELSE 'false_timeout' END AS correction
    FROM {CREATES} whole LEFT JOIN {_STREAMING_CREATES} live ON live.create_seq = whole.create_seq
    WHERE live.create_seq IS NULL OR (live.pay_time IS NULL) <> (whole.pay_time IS NULL)
"""

SEQUENCE_VIOLATIONS = f"""
    WITH history AS (
        SELECT *, max(event_time) FILTER (event_type = 'create') OVER earlier AS last_create,
               count(*) FILTER (event_type = 'pay') OVER earlier AS pays
        FROM {_EVENTS}
        WINDOW earlier AS (PARTITION BY order_id ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    )
    SELECT seq, 'repeated_create' AS fault, order_id, event_time FROM history
    WHERE event_type = 'create' AND last_create IS NOT NULL
    UNION ALL SELECT seq, 'repeated_pay', order_id, event_time FROM history WHERE event_type = 'pay' AND pays > 0
    UNION ALL SELECT seq, 'pay_without_create', order_id, event_time FROM history
    WHERE event_type = 'pay' AND last_create IS NULL
    UNION ALL SELECT seq, 'pay_after_timeout', order_id, event_time FROM history
    WHERE event_type = 'pay' AND event_time - last_create >= 900
"""

ORDER_STATUS = f"""
    SELECT order_id, min(event_time) FILTER (event_type = 'create') AS create_time,
           min(event_time) FILTER (event_type = 'pay') AS pay_time,
           last(event_type ORDER BY position) AS last_event_type, max(event_time) AS last_event_time,
           count(*) AS event_count
    FROM {_EVENTS} GROUP BY order_id
"""

# Ground truth for the approximate and model-based queries.
PAYMENT_DELAYS = f"""
    SELECT {utc_date("create_time * 1000")} AS event_date, first_pay_time - create_time AS delay
    FROM {CREATES} WHERE first_pay_time IS NOT NULL
"""
RISK_CASES = f"""
    SELECT order_id, create_seq, pay_time IS NULL AS timed_out FROM {CREATES}
    WHERE {_MAX_EVENT_TIME} - create_time BETWEEN 900 AND 86399 AND coalesce(pay_time - create_time >= 60, true)
"""
