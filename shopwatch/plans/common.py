"""Settings and job builders shared across subject areas."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwatch.functions.parsing import missing_field_reason, time_overflow_reason
from shopwatch.functions.reports import ReportStyle, format_reports
from shopwatch.functions.time import SECOND_MS, seconds_to_millis, to_millis
from shopwatch.operators.lateness import with_lag
from shopwatch.operators.ranking import check_top_n
from shopwatch.operators.windows import SlidingWindow
from shopwatch.session import materialize, new_run_dir
from shopwatch.sources.tables import Table
from shopwatch.streaming.buffers import PaneBuffer
from shopwatch.streaming.inputs import JobInput
from shopwatch.streaming.jobs import EventTimeJob
from shopwatch.streaming.steps import Step, rank_closed_windows

SLIDING_HOUR = SlidingWindow.of("1 hour", "5 minutes")
SLIDING_TEN_MINUTES = SlidingWindow.of("10 minutes", "5 seconds")

# Watermark delay: how far a row may lag its feed's latest event time before streaming jobs treat it as late.
DISORDER = {
    "behavior_events": "1 second",
    "access_events": "60 seconds",
    "login_events": "1 second",
    "order_events": "0 seconds",
    "receipt_events": "1 second",
}


def time_column(feed: str) -> str:
    """Return the name of a typed feed's event time column."""
    return "event_time_ms" if feed == "access_events" else "event_time"


def time_unit_ms(feed: str) -> int:
    """Return the number of milliseconds per unit of a typed feed's event time."""
    return 1 if feed == "access_events" else SECOND_MS


def with_on_time(feed: str, df: DataFrame) -> DataFrame:
    """Add an ``on_time`` flag to a typed feed, dropping rows with a null event time.

    Also adds each row's event time lag as ``lag_ms``, which is null on bigint overflow.
    """
    lag, unit_ms = F.col("lag"), time_unit_ms(feed)
    lateness_cols = {
        "lag_ms": F.try_multiply(lag, F.lit(unit_ms)),
        "on_time": lag <= to_millis(DISORDER[feed]) // unit_ms,
    }
    return (
        with_lag(df, F.col(time_column(feed)))
        .withColumns(lateness_cols)
        .drop("clock", "lag")
    )


def typed_input(
    feed: str,
    df: DataFrame,
    *columns: str,
    wanted: Column,
    required: tuple[str, ...] = (),
    disorder: str | None = None,
    window: SlidingWindow | None = None,
    **derived: Column,
) -> JobInput:
    """Build a job input from a typed feed. Rows missing the event time or a ``required`` value are rejected.

    Event time keeps the feed's own unit. For a job with a ``window`` it is converted to milliseconds, and
    rows whose window ends would overflow a bigint are also rejected.
    """
    time = F.col(time_column(feed))
    unit_ms = time_unit_ms(feed)
    reason = missing_field_reason(*required, time_column(feed))
    if window:
        time = time if unit_ms == 1 else seconds_to_millis(time_column(feed))
        unit_ms = 1
        reason = time_overflow_reason(reason, window.fits(time))
    watermark_delay = to_millis(disorder or DISORDER[feed]) // unit_ms
    return JobInput(
        feed,
        df,
        df.columns,
        reason,
        time,
        watermark_delay,
        wanted,
        {name: F.col(name) for name in columns} | derived,
    )


def ranking_job(
    name: str,
    source: JobInput,
    count_col: str,
    window: SlidingWindow,
    top_n: int,
    *,
    report: ReportStyle | None,
    on_error: str,
    settings: Mapping[str, object],
) -> EventTimeJob:
    """Build a job that ranks the values of its input's only column by row count per window.

    It outputs ``ranking``, with one row per rank, or one text report per window if a ``report`` style is given.
    """
    check_top_n(top_n)
    (key,) = source.columns

    def rank_panes(panes: DataFrame, step: Step) -> DataFrame:
        ranking = rank_closed_windows(panes, key, count_col, top_n, window, step)
        return format_reports(ranking, key, count_col, report) if report else ranking

    return EventTimeJob(
        name=name,
        inputs=[source],
        buffer=PaneBuffer(window, [key], {count_col: F.count("*")}),
        rules=rank_panes,
        outputs={"report" if report else "ranking": F.lit(True)},
        settings={
            "window_ms": window.size_ms,
            "slide_ms": window.slide_ms,
            "top": top_n,
            **settings,
        },
        on_error=on_error,
    )


def run_to_end(job: EventTimeJob) -> DataFrame:
    """Run a job over all of its input in a new run directory and return its output."""
    return job.run(new_run_dir(job.spark, job.name), finish=True).read()


def write_reports(reports: DataFrame, folder: str) -> None:
    """Write reports as UTF-8 text, ordered by window end and with a blank line after each."""
    Table(reports.sparkSession, folder, file_format="text").replace(
        reports.orderBy("window_end").select("report")
    )


def publish_reports(reports: DataFrame, label: str) -> DataFrame:
    """Write reports as text to a new run directory and return them, materialized to avoid recomputation."""
    reports = materialize(reports)
    write_reports(reports, new_run_dir(reports.sparkSession, label))
    return reports
