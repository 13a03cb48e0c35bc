"""Streaming jobs for login attempts."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwatch.functions.time import to_seconds
from shopwatch.operators.patterns import fixed_periods
from shopwatch.operators.windows import Measure, SlidingWindow, merge_panes
from shopwatch.plans.common import DISORDER, run_to_end, typed_input
from shopwatch.plans.logins.failures import MAX_FAILURE_GAP, failed
from shopwatch.sources.console import format_record_line
from shopwatch.sources.feeds import read_stream
from shopwatch.streaming.buffers import PaneBuffer, RowBuffer
from shopwatch.streaming.inputs import JobInput
from shopwatch.streaming.jobs import EventTimeJob
from shopwatch.streaming.steps import (
    Step,
    is_before,
    get_closing_panes,
    find_new_sequences,
)

# Downstream consumers expect this exact text, meaning "2 failed logins in a row within 2 s".
# It is only a label; the actual time bound is configured separately.
WARNING_MESSAGE = "2s内连续登录2次失败"
# (label, record name) pairs for attempts and warnings in trace output.
_TRACED_ATTEMPT = ("input", "LoginEvent")
_TRACED_WARNING = ("warning", "Warning")


def login_failures(
    login_events: DataFrame,
    *,
    bound: str = MAX_FAILURE_GAP,
    message: str = WARNING_MESSAGE,
    disorder: str = DISORDER["login_events"],
    on_error: str = "quarantine",
) -> EventTimeJob:
    """Build a job that warns when a user has two consecutive failed logins less than ``bound`` apart.

    Matches can overlap: three rapid failures produce two warnings.
    """
    bound_seconds = to_seconds(bound)

    def detect_failures(attempts: DataFrame, step: Step) -> DataFrame:
        return _find_new_warnings(attempts, bound_seconds, step).select(
            "user_id",
            F.col("first.seq").alias("first_seq"),
            F.col("first.event_time").alias("first_fail_time"),
            F.col("second.event_time").alias("last_fail_time"),
            F.lit(message).alias("warning_msg"),
        )

    return EventTimeJob(
        name="login_failures",
        inputs=[_build_login_input(login_events, disorder)],
        buffer=RowBuffer(),
        rules=detect_failures,
        outputs={"warning": F.lit(True)},
        settings={"bound_seconds": bound_seconds},
        on_error=on_error,
        printed=format_record_line(
            *_TRACED_WARNING,
            "user_id",
            "first_fail_time",
            "last_fail_time",
            "warning_msg",
        ),
    )


def login_lockouts(
    login_events: DataFrame, *, bound: str = MAX_FAILURE_GAP, lock: str = "15 minutes"
) -> EventTimeJob:
    """Build a job that locks accounts on a warning. Warnings during a lockout are counted but do not extend it.

    Each lockout is emitted once, after it expires and its warning count is final.
    """
    bound_seconds = to_seconds(bound)
    lock_seconds = to_seconds(lock)

    def compute_lockouts(attempts: DataFrame, step: Step) -> DataFrame:
        warnings = _find_new_warnings(attempts, bound_seconds, step).select(
            "user_id",
            F.col("second.event_time").alias("locked_at"),
            F.lit(1).cast("bigint").alias("warning_count"),
        )
        # An active lockout is restored from state as a single warning at its start time, with its running count.
        lockouts = fixed_periods(
            step.resume("locks", warnings),
            "user_id",
            "locked_at",
            "warning_count",
            lock_seconds,
        )
        lockouts = step.reuse(lockouts).withColumn(
            "locked_until", F.try_add("locked_at", F.lit(lock_seconds))
        )
        is_expired = is_before(F.col("locked_at"), step.until - lock_seconds + 1)
        step.carry("locks", lockouts.filter(~is_expired).select(*warnings.columns))
        return lockouts.filter(is_expired).select(
            "user_id", "locked_at", "locked_until", "warning_count"
        )

    return EventTimeJob(
        name="login_lockouts",
        inputs=[_build_login_input(login_events, DISORDER["login_events"])],
        buffer=RowBuffer(),
        rules=compute_lockouts,
        outputs={"locks": F.lit(True)},
        settings={"bound_seconds": bound_seconds, "lock_seconds": lock_seconds},
    )


def password_spraying(
    login_events: DataFrame,
    *,
    limit: int = 10,
    window: str = "1 hour",
    slide: str = "5 minutes",
) -> EventTimeJob:
    """Build a job that flags IPs with failed logins on at least ``limit`` distinct accounts in a sliding window.

    Password spraying tries each account only once or twice, so the per-user rule does not detect it.
    """
    if limit < 1:
        raise ValueError(f"limit must be positive, got {limit}")
    windows = SlidingWindow.of(window, slide)
    fail_count = Measure(F.count("*"), F.sum)

    def detect_spraying(panes: DataFrame, step: Step) -> DataFrame:
        totals = merge_panes(
            get_closing_panes(panes, windows, step),
            ["ip"],
            windows,
            {"fail_count": fail_count},
            ("user_count", "user_id"),
        )
        return totals.filter(F.col("user_count") >= limit).select(
            "ip", "window_end", "user_count", "fail_count"
        )

    event_filter = failed() & (F.col("ip") != "")
    job_input = typed_input(
        "login_events",
        login_events,
        "ip",
        "user_id",
        wanted=event_filter,
        required=("user_id",),
        window=windows,
    )
    return EventTimeJob(
        name="password_spraying",
        inputs=[job_input],
        buffer=PaneBuffer(
            windows, ["ip", "user_id"], {"fail_count": fail_count.aggregate}
        ),
        rules=detect_spraying,
        outputs={"alerts": F.lit(True)},
        settings={"window_ms": windows.size_ms, "slide_ms": windows.slide_ms},
    )


def login_fail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming job that warns on two consecutive failed logins within 10 seconds."""
    return run_to_end(login_failures(read_stream(spark, data_dir, "login_events")))


def login_lockout_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming job that derives 15-minute account lockouts from warnings."""
    return run_to_end(login_lockouts(read_stream(spark, data_dir, "login_events")))


def password_spray_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming job that flags IPs with failures on at least 10 accounts in a one-hour sliding window."""
    return run_to_end(password_spraying(read_stream(spark, data_dir, "login_events")))


def _build_login_input(login_events: DataFrame, disorder: str) -> JobInput:
    job_input = typed_input(
        "login_events",
        login_events,
        "user_id",
        "seq",
        "event_time",
        wanted=F.lit(True),
        required=("user_id",),
        disorder=disorder,
        failed=failed(),
    )
    return replace(
        job_input,
        printed=format_record_line(
            *_TRACED_ATTEMPT, "user_id", "ip", "event_type", "event_time"
        ),
    )


def _find_new_warnings(
    attempts: DataFrame, bound_seconds: int, step: Step
) -> DataFrame:
    pattern = {"first": F.col("failed"), "second": F.col("failed")}
    return find_new_sequences(
        attempts, ["user_id"], pattern, bound_seconds, step, keep=["event_time"]
    )
