"""Text reports for rankings: one block of lines per window."""

from dataclasses import dataclass
from string import Formatter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwatch.functions.time import format_utc_timestamp


@dataclass(frozen=True)
class ReportStyle:
    """The layout of a report. ``entry`` has the placeholders ``{place}``, ``{key}`` and ``{count}``."""

    top_rule: str
    heading: str
    entry: str
    bottom_rule: str


# The two published layouts. The labels translate to "time", "item id", "views" and "traffic".
ITEM_REPORT = ReportStyle(
    "=" * 20, "时间: ", "No.{place}: 商品ID={key}浏览量={count}", "=" * 30
)
URL_REPORT = ReportStyle(
    "=" * 23, "时间: ", "No{place}:  URL={key}  流量={count}", "=" * 36
)


def format_reports(
    ranking_df: DataFrame, key_col: str, count_col: str, style: ReportStyle
) -> DataFrame:
    """Format a top-N ranking as one ``report`` per ``window_end``. Every line ends with a newline."""
    columns = {"place": "place", "key": key_col, "count": count_col}
    entry_parts = []
    for text, placeholder, _, _ in Formatter().parse(style.entry):
        entry_parts += (
            [F.lit(text), F.col(columns[placeholder]).cast("string")]
            if placeholder
            else [F.lit(text)]
        )
    entry = F.struct("place", F.concat(*entry_parts).alias("text"))
    report = F.concat_ws(
        "\n",
        F.lit(style.top_rule),
        F.concat(F.lit(style.heading), format_utc_timestamp(F.col("window_end"))),
        F.col("entries.text"),
        F.lit(style.bottom_rule + "\n"),
    )
    return (
        ranking_df.groupBy("window_end")
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .select("window_end", report.alias("report"))
    )
