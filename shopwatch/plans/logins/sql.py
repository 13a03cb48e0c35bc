"""DuckDB SQL equivalents of the login queries."""

from shopwatch.plans.sql import (
    HOUR_WINDOW,
    explode_windows,
    connected_components_sql,
    on_time_sql,
)


def _attempts_sql(relation: str) -> str:
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_time, seq) AS position
        FROM {relation} WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    )"""


def _warnings_sql(relation: str, bound_seconds: int = 10) -> str:
    return f"""
        SELECT a.user_id, a.seq AS first_seq, b.seq AS last_seq, a.event_time AS first_fail_time,
               b.event_time AS last_fail_time, a.ip AS first_ip, b.ip AS last_ip
        FROM {_attempts_sql(relation)} a JOIN {_attempts_sql(relation)} b ON b.user_id = a.user_id AND b.position = a.position + 1
        WHERE a.event_type = 'fail' AND b.event_type = 'fail' AND b.event_time - a.event_time < {bound_seconds}
    """


WARNINGS_WITH_ADDRESSES = _warnings_sql("login_events")

WARNINGS = f"""
    SELECT user_id, first_seq, first_fail_time, last_fail_time, '2s内连续登录2次失败' AS warning_msg
    FROM ({WARNINGS_WITH_ADDRESSES})
"""

FAILURE_BURSTS = f"""
    WITH numbered AS (
        SELECT *, count(*) FILTER (seq NOT IN (SELECT last_seq FROM ({WARNINGS_WITH_ADDRESSES})))
                  OVER (PARTITION BY user_id ORDER BY position) AS burst
        FROM {_attempts_sql("login_events")}
    )
    SELECT user_id, arg_min(seq, position) AS first_seq, min(event_time) AS first_fail_time,
           max(event_time) AS last_fail_time, count(*) AS fail_count, count(DISTINCT ip) AS ip_count
    FROM numbered GROUP BY user_id, burst HAVING fail_count > 1
"""

ACCOUNT_TAKEOVERS = f"""
    WITH attempts AS {_attempts_sql("login_events")}
    SELECT c.user_id, c.seq AS success_seq, a.event_time AS first_fail_time, c.event_time AS success_time, c.ip,
           CASE WHEN c.ip IS NOT NULL THEN NOT EXISTS (
               SELECT 1 FROM attempts known
               WHERE known.user_id = c.user_id AND known.ip = c.ip AND known.event_type = 'success'
                 AND known.position < c.position
           ) END AS new_ip
    FROM attempts a
    JOIN attempts b ON b.user_id = a.user_id AND b.position = a.position + 1
    JOIN attempts c ON c.user_id = b.user_id AND c.position = b.position + 1
    WHERE a.event_type = 'fail' AND b.event_type = 'fail' AND c.event_type = 'success'
      AND b.event_time - a.event_time < 10 AND c.event_time - b.event_time < 10
"""

ACCOUNT_LOCKOUTS = f"""
    WITH RECURSIVE
    warnings AS MATERIALIZED ({WARNINGS_WITH_ADDRESSES}),
    locks(user_id, locked_at) AS (
        SELECT user_id, min(last_fail_time) FROM warnings GROUP BY user_id
        UNION ALL
        SELECT user_id, min(last_fail_time) FROM locks JOIN warnings USING (user_id)
        WHERE last_fail_time >= locked_at + 900 GROUP BY user_id
    )
    SELECT user_id, locked_at, locked_at + 900 AS locked_until, count(*) AS warning_count
    FROM locks JOIN warnings USING (user_id)
    WHERE last_fail_time >= locked_at AND last_fail_time < locked_at + 900 GROUP BY user_id, locked_at
"""

PASSWORD_SPRAYING = f"""
    SELECT ip, window_end, count(DISTINCT user_id) AS user_count, count(*) AS fail_count
    FROM {explode_windows("login_events", "event_time * 1000", **HOUR_WINDOW)}
    WHERE event_type = 'fail' AND user_id IS NOT NULL AND ip <> '' GROUP BY ALL HAVING user_count >= 10
"""

POST_RETRIES = """
    SELECT ip, first_seq, seq AS second_seq, first_ms, event_time_ms AS second_ms
    FROM (
        SELECT *, http_method = 'POST' AND url = '/login' AS is_post, lag(is_post) OVER client AS was_post,
               lag(seq) OVER client AS first_seq, lag(event_time_ms) OVER client AS first_ms
        FROM access_events WHERE ip IS NOT NULL AND event_time_ms IS NOT NULL
        WINDOW client AS (PARTITION BY ip ORDER BY event_time_ms, seq)
    ) WHERE is_post AND was_post AND event_time_ms - first_ms < 10000
"""

WARNING_CORRECTIONS = f"""
    WITH whole AS (SELECT user_id, first_seq, last_seq FROM ({WARNINGS_WITH_ADDRESSES})),
    live AS (SELECT user_id, first_seq, last_seq FROM ({_warnings_sql(on_time_sql("login_events", 1))}))
    SELECT *, 'missed' AS correction FROM (FROM whole EXCEPT FROM live)
    UNION ALL
    SELECT *, 'spurious' FROM (FROM live EXCEPT FROM whole)
"""

_LATEST_VERDICTS = """(
    SELECT * FROM account_reviews WHERE verdict IN ('attacked', 'benign')
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY review_time DESC, seq DESC) = 1
)"""
WARNINGS_PER_BOUND = " UNION ALL ".join(f"""
    SELECT {bound} AS bound_seconds, count(*) AS warning_count, count(DISTINCT user_id) AS warned_users,
           count(DISTINCT user_id) FILTER (verdict = 'attacked') AS attacked_users,
           count(DISTINCT user_id) FILTER (verdict = 'benign') AS benign_users,
           attacked_users / nullif(attacked_users + benign_users, 0) AS attacked_share
    FROM ({_warnings_sql("login_events", bound)}) LEFT JOIN {_LATEST_VERDICTS} USING (user_id)
    """ for bound in (1, 2, 5, 10, 30, 60))

HELD_PURCHASES = f"""
    SELECT seq AS buy_seq, user_id, item_id, event_time AS buy_time, max(last_fail_time) AS last_warning_time,
           count(*) AS warning_count
    FROM behavior_events JOIN ({WARNINGS_WITH_ADDRESSES}) USING (user_id)
    WHERE behavior = 'buy' AND event_time - last_fail_time BETWEEN 0 AND 3599 GROUP BY 1, 2, 3, 4
"""

WARNING_TRAFFIC = f"""
    SELECT user_id, last_seq, last_ip AS ip, last_fail_time AS warning_time, count(request.seq) AS hit_count,
           count(*) FILTER (url = '/login') AS login_hit_count
    FROM ({WARNINGS_WITH_ADDRESSES})
    LEFT JOIN access_events request
        ON request.ip = last_ip AND event_time_ms >= last_fail_time * 1000 - 600000
        AND event_time_ms < last_fail_time * 1000
    GROUP BY 1, 2, 3, 4
"""

_WARNING_LINKS = f"""(
    SELECT member, nullif(ip, '') AS link
    FROM (SELECT user_id AS member, unnest([first_ip, last_ip]) AS ip FROM ({WARNINGS_WITH_ADDRESSES}))
)"""
ATTACK_RINGS = f"""
    SELECT member AS user_id, group_id AS ring_id, members AS ring_users, links AS ring_ips
    FROM {connected_components_sql(_WARNING_LINKS)}
"""

# The model-independent columns of the attack score output.
ACCOUNT_ROLES = f"""
    SELECT user_id, verdict,
           CASE WHEN verdict IS NULL THEN 'unlabelled'
                WHEN (SELECT max(review_time) FROM account_reviews) - review_time < 86400 THEN 'test'
                ELSE 'train' END AS data_role
    FROM (SELECT DISTINCT user_id FROM login_events WHERE user_id IS NOT NULL)
    LEFT JOIN {_LATEST_VERDICTS} USING (user_id)
"""
