"""Building blocks of the DuckDB statements that the tests compare the queries with.

The statements are written to be obviously right rather than fast: they copy every event into each of
its windows and look at whole keys at once. They expect each feed as a view under its own name.
"""

HOUR_WINDOW = {"size": 3_600_000, "slide": 300_000}
TEN_MINUTE_WINDOW = {"size": 600_000, "slide": 5_000}

_PADDING = r"[\x00-\x20]+"


def floor_to(value: str, step: int) -> str:
    """The greatest multiple of ``step`` at or below ``value``."""
    return f"(({value}) - ((({value}) % {step}) + {step}) % {step})"


def utc_date(time_ms: str) -> str:
    """The UTC date of a time in epoch milliseconds."""
    return f"(DATE '1970-01-01' + ({floor_to(time_ms, 86_400_000)} // 86400000)::INT)"


def explode_windows(rows: str, time_ms: str, size: int, slide: int) -> str:
    """A subquery with every row once per sliding window that holds it."""
    return f"""(
        SELECT * FROM (
            SELECT *, {floor_to(time_ms, slide)} + {size} - {slide} * unnest(range({-(-size // slide)})) AS window_end
            FROM {rows}
        ) WHERE window_end > {time_ms}
    )"""


def top_n_sql(
    rows: str, key: str, score: str, places: int, groups: str = "window_end"
) -> str:
    """A subquery with the first rows of each group and their ``place``."""
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY {groups} ORDER BY {score} DESC, {key})::INT AS place
        FROM {rows} QUALIFY place <= {places}
    )"""


def report_sql(ranking: str, top_rule: int, entry: str, bottom_rule: int) -> str:
    """One text report per window of a ranking."""
    return f"""
        SELECT window_end,
               repeat('=', {top_rule}) || chr(10)
               || '时间: ' || strftime(epoch_ms(window_end), '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
               || string_agg({entry} || chr(10), '' ORDER BY place)
               || repeat('=', {bottom_rule}) || chr(10) AS report
        FROM {ranking} GROUP BY window_end
    """


def with_clock_sql(rows: str, time_ms: str) -> str:
    """A subquery with the rows that have a time, and the greatest earlier time as ``clock_ms``."""
    return f"""(
        SELECT *, {time_ms} AS time_ms,
               max({time_ms}) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock_ms
        FROM {rows} WHERE {time_ms} IS NOT NULL
    )"""


def on_time_sql(feed: str, disorder_seconds: int) -> str:
    """A subquery with the rows of a feed that arrived at most ``disorder_seconds`` behind its clock."""
    return f"""(
        SELECT * EXCLUDE (time_ms, clock_ms) FROM {with_clock_sql(feed, "event_time * 1000")}
        WHERE clock_ms IS NULL OR clock_ms - time_ms <= {disorder_seconds * 1000}
    )"""


def connected_components_sql(links: str) -> str:
    """A subquery with each ``member`` of ``links``, its ``group_id``, and the group's sizes."""
    return f"""(
        WITH RECURSIVE
        links AS MATERIALIZED (SELECT DISTINCT member, link FROM {links}),
        labels(member, group_id) USING KEY (member) AS (
            SELECT DISTINCT member, member FROM links
            UNION ALL
            SELECT other.member, min(lowest.group_id)
            FROM (SELECT link, min(group_id) AS group_id FROM labels JOIN links USING (member) GROUP BY link) lowest
            JOIN links other USING (link)
            JOIN recurring.labels known ON known.member = other.member
            WHERE lowest.group_id < known.group_id
            GROUP BY other.member
        ),
        sizes AS (
            SELECT group_id, count(DISTINCT member) AS members, count(DISTINCT link) AS links
            FROM labels JOIN links USING (member) GROUP BY group_id
        )
        SELECT * FROM labels JOIN sizes USING (group_id)
    )"""


def trim_sql(text: str) -> str:
    """Text without the characters up to U+0020 at its ends."""
    return f"regexp_replace({text}, '^{_PADDING}|{_PADDING}$', '', 'g')"


def split_fields_sql(lines: str, separator: str) -> str:
    """A subquery with each line's trimmed fields as the list ``f``."""
    return f"(SELECT *, [{trim_sql('part')} FOR part IN string_split(line, '{separator}')] AS f FROM {lines})"


def parse_behavior_sql(lines: str) -> str:
    """A subquery with each behavior line's typed fields and its ``status``."""

    def integer(position: int, sql_type: str) -> str:
        return f"CASE WHEN regexp_full_match(f[{position}], '[+-]?[0-9]+') THEN try_cast(f[{position}] AS {sql_type}) END"

    return f"""(
        SELECT *, {integer(1, "BIGINT")} AS user_id, {integer(2, "BIGINT")} AS item_id,
               {integer(3, "INT")} AS category_id, f[4] AS behavior, {integer(5, "BIGINT")} AS event_time,
               CASE WHEN coalesce({trim_sql("line")}, '') = '' THEN 'blank'
                    WHEN len(f) < 5 THEN 'too_short'
                    WHEN user_id IS NULL OR item_id IS NULL OR category_id IS NULL OR event_time IS NULL
                    THEN 'bad_number'
                    ELSE 'ok' END AS status
        FROM {split_fields_sql(lines, ",")}
    )"""


LOG_TIME_PATTERN = "[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}"
STRICT_LOG_TIME = f"""
    CASE WHEN regexp_full_match(f[4], '{LOG_TIME_PATTERN}') AND f[4][12:13] < '24' AND f[4][15:16] < '60'
              AND f[4][18:19] < '60'
         THEN epoch_ms(try_strptime(f[4], '%d/%m/%Y:%H:%M:%S')) END
"""

PARSED_ACCESS = f"""(
    SELECT seq, f[1] AS ip, f[2] AS user_name, {STRICT_LOG_TIME} AS event_time_ms, f[6] AS http_method, f[7] AS url,
           CASE WHEN coalesce({trim_sql("line")}, '') = '' THEN 'blank'
                WHEN coalesce(url, '') = '' THEN 'too_short'
                WHEN event_time_ms IS NULL THEN 'bad_time'
                ELSE 'ok' END AS status
    FROM {split_fields_sql("access_lines", " ")}
)"""
