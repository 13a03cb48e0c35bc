"""DuckDB SQL equivalents of the overview queries."""

from shopwatch.plans.items import sql as items
from shopwatch.plans.logins import sql as logins
from shopwatch.plans.orders import sql as orders
from shopwatch.plans.payments import sql as payments
from shopwatch.plans.sql import floor_to, parse_behavior_sql
from shopwatch.plans.traffic import sql as traffic

OUTPUT_COUNTS = " UNION ALL ".join(
    f"SELECT '{job}' AS job, '{output}' AS output_name, count(*) AS row_count FROM ({query}) WHERE {predicate}"
    for job, output, query, predicate in (
        ("hot_items_job", "ranking", items.RANKING_FROM_LINES, "true"),
        ("hot_urls_job", "ranking", traffic.RANKING_FROM_LINES, "true"),
        ("login_fail_job", "warning", logins.WARNINGS, "true"),
        ("order_timeout_job", "paid", orders.TIMEOUTS, "pay_time IS NOT NULL"),
        ("order_timeout_job", "timeout", orders.TIMEOUTS, "pay_time IS NULL"),
        ("payment_match_job", "match", payments.ONE_TO_ONE, "outcome = 'match'"),
        (
            "payment_match_job",
            "unmatched_pay",
            payments.ONE_TO_ONE,
            "outcome = 'unmatched_pay'",
        ),
        (
            "payment_match_job",
            "unmatched_receipt",
            payments.ONE_TO_ONE,
            "outcome = 'unmatched_receipt'",
        ),
    )
)

ALERT_TIMELINE = f"""
    WITH alerts AS (
        SELECT 'warning' AS kind, last_fail_time AS raised_at FROM ({logins.WARNINGS})
        UNION ALL SELECT 'timeout', create_time + 900 FROM ({orders.TIMEOUTS}) WHERE pay_time IS NULL
        UNION ALL SELECT outcome, coalesce(pay_time, receipt_time) + 3 FROM ({payments.ALL_PAIRS})
        WHERE outcome <> 'match'
    )
    SELECT ({floor_to("raised_at", 300)} + 300) * 1000 AS window_end,
           count(*) FILTER (kind = 'warning') AS login_warnings, count(*) FILTER (kind = 'timeout') AS order_timeouts,
           count(*) FILTER (kind = 'unmatched_pay') AS unmatched_pays,
           count(*) FILTER (kind = 'unmatched_receipt') AS unmatched_receipts
    FROM alerts GROUP BY 1
"""


def _printed_line_sql(label: str, record_type: str, fields: str) -> str:
    values = ", ".join(f"coalesce({name}::VARCHAR, 'null')" for name in fields.split())
    return f"SELECT '{label}' AS label, '{label}> {record_type}(' || concat_ws(',', {values}) || ')' AS line"


PRINTED_LINES = f"""
    {_printed_line_sql("keyByKS", "UserBehavior", "user_id item_id category_id behavior event_time")}
    FROM {parse_behavior_sql("behavior_lines")} WHERE status = 'ok' AND behavior = 'pv'
    UNION ALL {_printed_line_sql("input", "LoginEvent", "user_id ip event_type event_time")} FROM login_events
    UNION ALL {_printed_line_sql("warning", "Warning", "user_id first_fail_time last_fail_time warning_msg")}
    FROM ({logins.WARNINGS})
"""
