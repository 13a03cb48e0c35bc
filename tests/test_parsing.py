"""Tests for line parsers, durations and report formatting."""

import pytest
from pyspark.sql import functions as F

from shopwatch.functions.parsing import (
    ACCESS_FIELDS,
    BEHAVIOR_FIELDS,
    parse_access_time_variants,
    parse_access_lines,
    parse_behavior_lines,
)
from shopwatch.functions.reports import ITEM_REPORT, URL_REPORT, format_reports
from shopwatch.functions.time import (
    HOUR_MS,
    floor_div,
    to_millis,
    to_seconds,
    format_utc_timestamp,
)
from shopwatch.sources.feeds import from_records
from tests.odd_data import ACCESS_EDGE_CASES, BEHAVIOR_EDGE_CASES, START
from tests.support import collect_rows


def make_lines_df(spark, *lines):
    return from_records(spark, "access_lines", [(line,) for line in lines])


@pytest.mark.parametrize(
    ("parse", "reasons"),
    [
        (parse_behavior_lines, BEHAVIOR_EDGE_CASES),
        (parse_access_lines, ACCESS_EDGE_CASES),
    ],
)
def test_edge_case_lines_get_expected_rejection_reasons(spark, parse, reasons):
    assert (
        dict(collect_rows(parse(make_lines_df(spark, *reasons)), "line", "reason"))
        == reasons
    )


def test_behavior_fields_are_trimmed_and_typed(spark):
    parsed = parse_behavior_lines(make_lines_df(spark, " +1 ,\t007,-3, Pv ,12,ignored"))
    assert collect_rows(parsed, *BEHAVIOR_FIELDS) == [(1, 7, -3, "Pv", 12)]


@pytest.mark.parametrize(
    ("zone", "hours_ahead"), [("UTC", 0), ("Asia/Shanghai", 8), ("-05:00", -5)]
)
def test_log_timestamps_use_given_time_zone_and_ignore_offset(spark, zone, hours_ahead):
    parsed = parse_access_lines(
        make_lines_df(spark, "192.0.2.1 - - 04/03/2025:00:00:00 +0300 GET /a.ico"), zone
    )
    time_ms = START * 1000 - hours_ahead * HOUR_MS
    assert collect_rows(parsed, *ACCESS_FIELDS) == [
        ("192.0.2.1", "-", time_ms, "GET", "/a.ico")
    ]


def test_rejects_unknown_time_zone(spark):
    with pytest.raises(ValueError, match="unknown time zone"):
        parse_access_lines(make_lines_df(spark), "Moon/Crater")


def test_invalid_timestamp_rolls_over_only_with_lenient_parsing(spark):
    parsed = parse_access_time_variants(
        make_lines_df(spark, "- - - 31/02/2025:24:00:00 -0100")
    )
    assert collect_rows(parsed, "strict_ms", "lenient_ms", "zoned_ms") == [
        (None, START * 1000, START * 1000 + HOUR_MS)
    ]


def test_duration_parsing():
    assert [to_millis(text) for text in ("1 hour", "5 minutes", "0 seconds")] == [
        3_600_000,
        300_000,
        0,
    ]
    for text in ("soon", "-1 second", "1.5 hours", "1500 milliseconds", "0 seconds"):
        with pytest.raises(ValueError):
            to_seconds(text)


def test_time_arithmetic_is_exact_before_the_epoch_and_beyond_53_bits(spark):
    values = [
        floor_div(F.lit(-1), 1000),
        floor_div(F.lit(2**62 + 3), 1),
        format_utc_timestamp(F.lit(-750)),
    ]
    assert tuple(spark.range(1).select(*values).first()) == (
        -1,
        2**62 + 3,
        "1969-12-31 23:59:59.25",
    )


@pytest.mark.parametrize(
    ("style", "rules", "entries"),
    [
        (ITEM_REPORT, (20, 30), "No.1: 商品ID=7浏览量=5\nNo.2: 商品ID=3浏览量=1"),
        (URL_REPORT, (23, 36), "No1:  URL=7  流量=5\nNo2:  URL=3  流量=1"),
    ],
)
def test_report_layouts(spark, style, rules, entries):
    ranking = spark.createDataFrame(
        [(START * 1000, 2, 3, 1), (START * 1000, 1, 7, 5)],
        "window_end BIGINT, place INT, key INT, hits INT",
    )
    expected = (
        f"{'=' * rules[0]}\n时间: 2025-03-04 00:00:00.0\n{entries}\n{'=' * rules[1]}\n"
    )
    assert collect_rows(format_reports(ranking, "key", "hits", style), "report") == [
        (expected,)
    ]
