"""DuckDB SQL equivalents of the payment queries."""

from shopwatch.plans.orders.sql import CREATES
from shopwatch.plans.sql import HOUR_WINDOW, explode_windows, connected_components_sql

_PAYMENTS = "(SELECT * FROM order_events WHERE event_time IS NOT NULL AND tx_id <> '')"
_RECEIPTS = "(SELECT * FROM receipt_events WHERE event_time IS NOT NULL)"
_OUTCOME = """
    CASE WHEN receipt.seq IS NULL THEN 'unmatched_pay' WHEN pay.seq IS NULL THEN 'unmatched_receipt'
         ELSE 'match' END AS outcome,
    coalesce(pay.tx_id, receipt.tx_id) AS tx_id, pay.seq AS pay_seq, pay.order_id, pay.event_time AS pay_time,
    receipt.seq AS receipt_seq, receipt.pay_channel, receipt.event_time AS receipt_time
"""

ALL_PAIRS = f"""
    SELECT {_OUTCOME} FROM {_PAYMENTS} pay
    FULL JOIN {_RECEIPTS} receipt ON receipt.tx_id = pay.tx_id AND abs(receipt.event_time - pay.event_time) <= 3
"""


def _one_to_one_sql(payments: str, receipts: str) -> str:
    """Build one-to-one matching SQL that keeps every other pair in each run of adjacent candidate pairs."""
    return f"""
        WITH events AS (
            SELECT tx_id, event_time, 0 AS side, seq FROM {payments}
            UNION ALL SELECT tx_id, event_time, 1, seq FROM {receipts} WHERE tx_id IS NOT NULL
        ),
        linked AS (
            SELECT *, row_number() OVER in_order AS position, lag(seq) OVER in_order AS seq_before,
                   coalesce(lag(side) OVER in_order <> side
                            AND event_time - lag(event_time) OVER in_order <= 3, false) AS link
            FROM events WINDOW in_order AS (PARTITION BY tx_id ORDER BY event_time, side, seq)
        ),
        pairs AS (
            SELECT CASE WHEN side = 0 THEN seq ELSE seq_before END AS pay_seq,
                   CASE WHEN side = 1 THEN seq ELSE seq_before END AS receipt_seq
            FROM linked
            QUALIFY (position - max(position) FILTER (NOT link) OVER (PARTITION BY tx_id ORDER BY position)) % 2 = 1
        )
        SELECT {_OUTCOME} FROM {payments} pay
        LEFT JOIN pairs ON pairs.pay_seq = pay.seq
        FULL JOIN {receipts} receipt ON receipt.seq = pairs.receipt_seq
    """


ONE_TO_ONE = _one_to_one_sql(_PAYMENTS, _RECEIPTS)

_ON_TIME = """(
    SELECT side, seq FROM (
        SELECT 0 AS side, seq, event_time FROM order_events UNION ALL SELECT 1, seq, event_time FROM receipt_events
    ) WINDOW earlier AS (ORDER BY seq, side ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY (event_time + 1 < max(CASE WHEN side = 0 THEN event_time END) OVER earlier
         AND event_time + 1 < max(CASE WHEN side = 1 THEN event_time END) OVER earlier) IS NOT TRUE
)"""
_STREAMING_MATCHES = _one_to_one_sql(
    f"(FROM {_PAYMENTS} WHERE seq IN (SELECT seq FROM {_ON_TIME} WHERE side = 0))",
    f"(FROM {_RECEIPTS} WHERE seq IN (SELECT seq FROM {_ON_TIME} WHERE side = 1))",
)
MATCH_CORRECTIONS = f"""
    WITH whole AS (SELECT tx_id, pay_seq, receipt_seq FROM ({ONE_TO_ONE}) WHERE outcome = 'match'),
    live AS (SELECT tx_id, pay_seq, receipt_seq FROM ({_STREAMING_MATCHES}) WHERE outcome = 'match')
    SELECT *, 'missed' AS correction FROM (FROM whole EXCEPT FROM live)
    UNION ALL
    SELECT *, 'spurious' FROM (FROM live EXCEPT FROM whole)
"""

UNMATCHED_SO_FAR = f"""
    SELECT CASE WHEN outcome = 'unmatched_pay' THEN 'pay' ELSE 'receipt' END AS side,
           coalesce(pay_seq, receipt_seq) AS seq, tx_id, coalesce(pay_time, receipt_time) AS event_time,
           CASE WHEN coalesce(pay_time, receipt_time) + 3 <= (SELECT max(event_time) - 1 FROM order_events)
                 AND coalesce(pay_time, receipt_time) + 3 <= (SELECT max(event_time) - 1 FROM receipt_events)
                THEN 'final' ELSE 'waiting' END AS status
    FROM ({ALL_PAIRS}) WHERE outcome <> 'match'
"""

_RECEIPT_OUTCOMES = f"""(
    SELECT DISTINCT receipt_seq, pay_channel, receipt_time, outcome FROM ({ALL_PAIRS}) WHERE receipt_seq IS NOT NULL
)"""
CHANNEL_HEALTH = f"""
    SELECT pay_channel, window_end, count(*) AS receipt_count, count(*) FILTER (outcome <> 'match') AS unmatched_count,
           unmatched_count / receipt_count AS unmatched_share
    FROM {explode_windows(_RECEIPT_OUTCOMES, "receipt_time * 1000", **HOUR_WINDOW)} GROUP BY pay_channel, window_end
"""

CHANNEL_OUTAGES = f"""
    WITH failing AS (
        SELECT *, window_end - 300000 * row_number() OVER (PARTITION BY pay_channel ORDER BY window_end) AS outage
        FROM ({CHANNEL_HEALTH}) WHERE unmatched_count >= 5 AND unmatched_share >= 0.5
    )
    SELECT pay_channel, min(window_end) AS first_window_end, max(window_end) AS last_window_end,
           max(unmatched_count) AS peak_unmatched, max(unmatched_share) AS peak_share
    FROM failing GROUP BY pay_channel, outage
"""

MATCHES_PER_BOUND = f"""
    WITH distances AS (
        SELECT receipt.seq, pay_channel, min(abs(receipt.event_time - pay.event_time)) AS distance
        FROM {_RECEIPTS} receipt LEFT JOIN {_PAYMENTS} pay USING (tx_id) GROUP BY ALL
    )
    SELECT pay_channel, bound_seconds, count(*) AS receipt_count,
           count(*) FILTER (distance <= bound_seconds) AS matched_count, matched_count / receipt_count AS matched_share
    FROM (SELECT *, unnest([0, 1, 3, 10, 60, 3600]) AS bound_seconds FROM distances) GROUP BY pay_channel, bound_seconds
"""

SECOND_PASS = f"""
    WITH outcomes AS ({ALL_PAIRS})
    SELECT pay.pay_seq, pay.order_id, pay.tx_id, pay.pay_time,
           CASE WHEN receipt.receipt_seq IS NULL THEN 'missing' ELSE 'recovered' END AS outcome,
           receipt.receipt_seq, receipt.receipt_time - pay.pay_time AS delay_seconds
    FROM (FROM outcomes WHERE outcome = 'unmatched_pay') pay
    LEFT JOIN (FROM outcomes WHERE outcome = 'unmatched_receipt') receipt
        ON receipt.tx_id = pay.tx_id AND abs(receipt.receipt_time - pay.pay_time) <= 86400
    QUALIFY row_number() OVER (
        PARTITION BY pay.pay_seq ORDER BY abs(delay_seconds), receipt.receipt_time, receipt.receipt_seq
    ) = 1
"""

SETTLEMENT = f"""
    SELECT order_id, create_seq,
           CASE WHEN pay_time IS NULL THEN 'timeout' WHEN receipt.seq IS NULL THEN 'no_receipt'
                ELSE 'settled' END AS status,
           pay_time, created.tx_id, receipt.event_time AS receipt_time, pay_channel
    FROM {CREATES} created
    LEFT JOIN (FROM {_RECEIPTS} WHERE tx_id <> '') receipt
        ON receipt.tx_id = created.tx_id AND abs(receipt.event_time - pay_time) <= 3
    QUALIFY row_number() OVER (PARTITION BY create_seq ORDER BY receipt.event_time, receipt.seq) = 1
"""

LEDGER = f"""
    SELECT tx_id, coalesce(pays, 0) AS pay_count, coalesce(receipts, 0) AS receipt_count, first_pay_time,
           first_receipt_time,
           CASE WHEN receipts IS NULL THEN 'pay_only' WHEN pays IS NULL THEN 'receipt_only'
                WHEN abs(first_pay_time - first_receipt_time) <= 3 THEN 'matched' ELSE 'apart' END AS status
    FROM (SELECT tx_id, count(*) AS pays, min(event_time) AS first_pay_time FROM {_PAYMENTS} GROUP BY tx_id)
    FULL JOIN (
        SELECT tx_id, count(*) AS receipts, min(event_time) AS first_receipt_time
        FROM {_RECEIPTS} WHERE tx_id <> '' GROUP BY tx_id
    ) USING (tx_id)
"""

_ORDER_LINKS = "(SELECT order_id AS member, tx_id AS link FROM order_events WHERE order_id IS NOT NULL AND tx_id <> '')"
LINKED_ORDER_GROUPS = f"""
    SELECT member AS order_id, group_id AS tangle_id, members AS tangle_orders, links AS tangle_transactions
    FROM {connected_components_sql(_ORDER_LINKS)} WHERE members > 1
"""
