"""Duration parsing and epoch arithmetic, independent of the session time zone."""

import math
import re
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
HOURS_PER_DAY = 24
DAY_MS = HOURS_PER_DAY * HOUR_MS

# Timestamps are signed 64-bit integers.
MIN_TIME, MAX_TIME = -(2**63), 2**63 - 1

_MS_PER_UNIT = {
    "millisecond": 1,
    "second": SECOND_MS,
    "minute": MINUTE_MS,
    "hour": HOUR_MS,
    "day": DAY_MS,
}
_DURATION_PATTERN = re.compile(rf"([0-9]+) *({'|'.join(_MS_PER_UNIT)})s?")


def to_millis(duration: str) -> int:
    """Convert a duration such as ``"5 minutes"`` to milliseconds."""
    match = _DURATION_PATTERN.fullmatch(str(duration).strip())
    if not match:
        raise ValueError(f"expected a duration such as '5 minutes', got {duration!r}")
    return int(match[1]) * _MS_PER_UNIT[match[2]]


def to_seconds(duration: str, *, at_least: int = 1) -> int:
    """Convert a duration to whole seconds, for feeds with second-precision timestamps."""
    seconds, remainder_ms = divmod(to_millis(duration), SECOND_MS)
    if remainder_ms or seconds < at_least:
        raise ValueError(
            f"expected whole seconds, at least {at_least}, got {duration!r}"
        )
    return seconds


def to_epoch_seconds(iso_timestamp: str) -> int:
    """An ISO date or time such as ``"2025-03-04T12:00"`` in epoch seconds; without an offset it is UTC."""
    parsed = datetime.fromisoformat(iso_timestamp)
    return math.floor(parsed.replace(tzinfo=parsed.tzinfo or UTC).timestamp())


def floor_to(value: Column, step: int) -> Column:
    """Round ``value`` towards negative infinity to a multiple of ``step``."""
    return value - F.pmod(value, F.lit(step))


def floor_div(value: Column, step: int) -> Column:
    """Floor-divide ``value`` by ``step``. The result is exact over the full 64-bit range."""
    return F.call_function("div", value, F.lit(step)) - (value % step < 0).cast("int")


def time_between(start: Column, end: Column) -> Column:
    """Return ``end - start``, clamped to ``MAX_TIME`` or ``-MAX_TIME`` on 64-bit overflow."""
    return F.coalesce(
        F.try_subtract(end, start),
        F.when(end > start, MAX_TIME).when(end < start, -MAX_TIME),
    )


def seconds_to_millis(column: str) -> Column:
    """Convert a column of epoch seconds to epoch milliseconds, or null on 64-bit overflow."""
    return F.try_multiply(F.col(column), F.lit(SECOND_MS))


def utc_date(time_ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC date, or null if outside the range of the date type."""
    return F.date_from_unix_date(floor_div(time_ms, DAY_MS).try_cast("int"))


def format_utc_timestamp(time_ms: Column) -> Column:
    """Format epoch milliseconds as ``yyyy-MM-dd HH:mm:ss.f`` in UTC, with one to three fractional digits."""
    ms_of_day = F.pmod(time_ms, F.lit(DAY_MS))
    text = F.format_string(
        "%s %02d:%02d:%02d.%03d",
        utc_date(time_ms).cast("string"),
        floor_div(ms_of_day, HOUR_MS),
        floor_div(ms_of_day % HOUR_MS, MINUTE_MS),
        floor_div(ms_of_day % MINUTE_MS, SECOND_MS),
        ms_of_day % SECOND_MS,
    )
    return F.regexp_replace(text, "0{1,2}$", "")


def cyclical_time_features(time_ms: Column) -> list[Column]:
    """Encode the UTC time of day as sine and cosine features so a linear model can learn daily seasonality."""
    angle = F.pmod(time_ms, F.lit(DAY_MS)) * (2 * math.pi / DAY_MS)
    return [
        trig_fn(angle * harmonic) for harmonic in (1, 2) for trig_fn in (F.sin, F.cos)
    ]
