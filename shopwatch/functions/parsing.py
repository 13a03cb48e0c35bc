"""Parsers for the two text feeds, written as column expressions.

Each parser keeps every line and adds the typed fields and a rejection ``reason``: null for a valid line,
otherwise ``blank``, ``too_short``, ``bad_number`` or ``bad_time``. The caller decides whether to skip
rejected lines, quarantine them or fail the job.
"""

import re
import zoneinfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwatch.functions.time import DAY_MS, HOUR_MS, MINUTE_MS, SECOND_MS, floor_div

BEHAVIOR_FIELDS = ("user_id", "item_id", "category_id", "behavior", "event_time")
ACCESS_FIELDS = ("ip", "user_name", "event_time_ms", "http_method", "url")

_TRIM_CHARS = "".join(map(chr, range(ord(" ") + 1)))

# Log timestamps use the format dd/MM/yyyy:HH:mm:ss, with UTC offsets as +HHmm.
_TIME_PATTERN = r"\A\d\d/\d\d/\d{4}:\d\d:\d\d:\d\d\z"
_STRICT_TIME_PATTERN = r"\A\d\d/\d\d/\d{4}:([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
_OFFSET_PATTERN = r"\A[+-]\d{4}\z"


class RejectedRowError(ValueError):
    """Raised when a strict run encounters an invalid row."""


def parse_behavior_lines(lines: DataFrame) -> DataFrame:
    """Parse ``user,item,category,behavior,epoch seconds`` from column ``line``.

    Fields are trimmed, extra fields are ignored, and quotes are treated as literal characters.
    """
    numeric_fields = {
        "user_id": _parse_integer_field(0, "bigint"),
        "item_id": _parse_integer_field(1, "bigint"),
        "category_id": _parse_integer_field(2, "int"),
        "event_time": _parse_integer_field(4, "bigint"),
    }
    has_bad_number = F.lit(False)
    for name in numeric_fields:
        has_bad_number |= F.col(name).isNull()
    reason = F.when(F.get("_fields", 4).isNull(), _blank_or_short_reason()).when(
        has_bad_number, "bad_number"
    )
    parsed_df = _with_columns_evaluated_once(
        _split_fields(lines, ",", 5), **numeric_fields, behavior=_get_field(3)
    )
    return parsed_df.select(*lines.columns, *BEHAVIOR_FIELDS, reason.alias("reason"))


def parse_access_lines(
    lines: DataFrame, time_zone: str = "UTC", lenient: bool = False
) -> DataFrame:
    """Parse ``ip user - dd/MM/yyyy:HH:mm:ss offset method url`` from column ``line``.

    The timestamp is interpreted in ``time_zone``, ignoring the line's offset. It must be a valid date and time
    unless ``lenient`` is set, in which case out-of-range components roll over (32 January becomes 1 February).
    """
    _check_time_zone(time_zone)
    reason = F.when(F.coalesce("url", F.lit("")) == "", _blank_or_short_reason()).when(
        F.col("event_time_ms").isNull(), "bad_time"
    )
    fields_df = _with_columns_evaluated_once(
        _split_fields(lines, " ", 7), _time=_get_field(3), url=_get_field(6)
    )
    parse_time = _lenient_time_ms if lenient else _strict_time_ms
    return (
        _with_columns_evaluated_once(
            fields_df, event_time_ms=parse_time(F.col("_time"), time_zone)
        )
        .withColumns(
            {
                "ip": _get_field(0),
                "user_name": _get_field(1),
                "http_method": _get_field(5),
            }
        )
        .select(*lines.columns, *ACCESS_FIELDS, reason.alias("reason"))
    )


def parse_access_time_variants(lines: DataFrame) -> DataFrame:
    """Parse each log timestamp in three ways, dropping lines whose timestamp does not match the format.

    ``strict_ms`` is null for an invalid date or time. ``lenient_ms`` rolls out-of-range components over
    (32 January becomes 1 February). ``zoned_ms`` also applies the line's offset, and is null without one.
    """
    time, offset = F.col("_time"), _get_field(4)
    lenient_ms = _lenient_time_ms(time, "UTC")
    offset_ms = F.when(
        offset.rlike(_OFFSET_PATTERN),
        F.when(offset.startswith("-"), -1).otherwise(1)
        * (
            _parse_digits(offset, 2, 2) * HOUR_MS
            + _parse_digits(offset, 4, 2) * MINUTE_MS
        ),
    )
    return (
        _with_columns_evaluated_once(_split_fields(lines, " ", 5), _time=_get_field(3))
        .filter(time.rlike(_TIME_PATTERN))
        .select(
            *lines.columns,
            _strict_time_ms(time, "UTC").alias("strict_ms"),
            lenient_ms.alias("lenient_ms"),
            (lenient_ms - offset_ms).alias("zoned_ms"),
        )
    )


def missing_field_reason(*required_cols: str) -> Column:
    """Return a rejection reason naming the first null column in ``required_cols``, or null if there is none."""
    return F.coalesce(
        *[F.when(F.col(name).isNull(), f"no_{name}") for name in required_cols]
    )


def with_missing_field_reason(rows: DataFrame, *required_cols: str) -> DataFrame:
    """Add a ``reason`` column to typed rows using :func:`missing_field_reason`."""
    return rows.withColumn("reason", missing_field_reason(*required_cols))


def time_overflow_reason(reason: Column, is_in_range: Column) -> Column:
    """Return ``reason`` if set, otherwise ``time_out_of_range`` for rows whose time arithmetic overflows 64 bits."""
    return F.coalesce(reason, F.when(is_in_range, None).otherwise("time_out_of_range"))


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows with no rejection ``reason``, dropping that column."""
    return validated_df.filter(F.col("reason").isNull()).drop("reason")


def rejected(validated_df: DataFrame, *columns: str) -> DataFrame:
    """Return the rejected rows with the given columns and their ``reason``."""
    return validated_df.filter(F.col("reason").isNotNull()).select(*columns, "reason")


def check_error_policy(on_error: str) -> None:
    """Raise ``ValueError`` unless ``on_error`` is ``fail`` or ``quarantine``."""
    if on_error not in ("fail", "quarantine"):
        raise ValueError(f"on_error must be 'fail' or 'quarantine', got {on_error!r}")


def raise_if_rejected(rows: DataFrame) -> None:
    """Raise :class:`RejectedRowError` with a sample row if ``rows`` is not empty."""
    sample_row = rows.first()
    if sample_row is not None:
        raise RejectedRowError(f"rejected input row: {sample_row.asDict()}")


def _with_columns_evaluated_once(rows: DataFrame, **exprs: Column) -> DataFrame:
    # Catalyst copies a projected expression into every downstream filter that uses it, but does not do so
    # for generators. Inlining a one-element array therefore evaluates `exprs` only once per row.
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*[expr.alias(name) for name, expr in exprs.items()]))
        ),
    )


def _split_fields(lines: DataFrame, separator: str, num_fields: int) -> DataFrame:
    return _with_columns_evaluated_once(
        lines, _fields=F.split("line", separator, num_fields + 1)
    )


def _trim(text: Column) -> Column:
    return F.btrim(text, F.lit(_TRIM_CHARS))


def _get_field(index: int) -> Column:
    return _trim(F.get("_fields", index))


def _parse_integer_field(index: int, sql_type: str) -> Column:
    # The cast accepts signed ASCII digits and trims padding, but it also trims DEL, so reject that explicitly.
    text = F.get("_fields", index)
    return F.when(~text.contains("\x7f"), text.try_cast(sql_type))


def _blank_or_short_reason() -> Column:
    return F.when(_trim(F.col("line")) != "", "too_short").otherwise("blank")


def _parse_digits(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).try_cast("int")


def _time_parts(time: Column) -> list[Column]:
    """Extract the year, month, day, hour, minute and second from a log timestamp."""
    spans = [(7, 4), (4, 2), (1, 2), (12, 2), (15, 2), (18, 2)]
    return [_parse_digits(time, start, length) for start, length in spans]


def _strict_time_ms(time: Column, time_zone: str) -> Column:
    timestamp = F.try_make_timestamp_ltz(*_time_parts(time), F.lit(time_zone))
    return F.when(time.rlike(_STRICT_TIME_PATTERN), F.unix_millis(timestamp))


def _lenient_time_ms(time: Column, time_zone: str) -> Column:
    year, month, day, hour, minute, second = _time_parts(time)
    months = year * 12 + month - 1
    month_start = F.make_date(
        floor_div(months, 12).cast("int"), F.pmod(months, F.lit(12)) + 1, F.lit(1)
    )
    epoch_days = F.unix_date(month_start).cast("bigint") + day - 1
    local_ms = (
        epoch_days * DAY_MS + hour * HOUR_MS + minute * MINUTE_MS + second * SECOND_MS
    )
    return F.when(
        time.rlike(_TIME_PATTERN),
        F.unix_millis(F.to_utc_timestamp(F.timestamp_millis(local_ms), time_zone)),
    )


def _check_time_zone(time_zone: str) -> None:
    if time_zone == "UTC" or re.fullmatch(r"[+-](0\d|1[0-7]):[0-5]\d", time_zone):
        return
    if time_zone not in zoneinfo.available_timezones():
        raise ValueError(f"unknown time zone {time_zone!r}")
