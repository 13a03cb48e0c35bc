"""Registry and launcher for the event-time jobs."""

import inspect
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwatch.plans.items.jobs import (
    cart_timeouts,
    hot_items,
    item_counts,
    window_viewers,
)
from shopwatch.plans.logins.jobs import (
    login_failures,
    login_lockouts,
    password_spraying,
)
from shopwatch.plans.orders.jobs import order_timeouts, timeout_rates
from shopwatch.plans.payments.jobs import payment_matches
from shopwatch.plans.traffic.jobs import hot_urls, rate_alerts, visitor_sessions
from shopwatch.session import new_run_dir, run_concurrently
from shopwatch.sources.feeds import feed_path, read_feed, read_stream
from shopwatch.sources.tables import JobFolder
from shopwatch.streaming.jobs import EventTimeJob

# A job's positional parameters are named after its input feeds; keyword-only parameters are its settings.
MAIN_JOBS: dict[str, Callable[..., EventTimeJob]] = {
    "hot_items_job": hot_items,
    "hot_urls_job": hot_urls,
    "login_fail_job": login_failures,
    "order_timeout_job": order_timeouts,
    "payment_match_job": payment_matches,
}
JOBS: dict[str, Callable[..., EventTimeJob]] = MAIN_JOBS | {
    "item_counts_job": item_counts,
    "window_viewers_job": window_viewers,
    "cart_timeout_job": cart_timeouts,
    "ip_rate_job": rate_alerts,
    "visitor_sessions_job": visitor_sessions,
    "login_lockout_job": login_lockouts,
    "password_spray_job": password_spraying,
    "timeout_rate_job": timeout_rates,
}
MODES = ("batch", "stream")


def get_job_feeds(name: str) -> list[str]:
    """Return the names of a job's input feeds."""
    return [
        parameter.name
        for parameter in _get_job_parameters(name)
        if parameter.kind != parameter.KEYWORD_ONLY
    ]


def get_job_settings(name: str) -> dict[str, object]:
    """Return a job's settings and their default values."""
    return {
        parameter.name: parameter.default
        for parameter in _get_job_parameters(name)
        if parameter.kind == parameter.KEYWORD_ONLY
    }


def build_job(
    spark: SparkSession,
    name: str,
    inputs: Mapping[str, str],
    *,
    mode: str = "batch",
    file_format: str = "parquet",
    **settings: object,
) -> EventTimeJob:
    """Build the named job from ``inputs``, which maps each feed to its path.

    An unknown job, an invalid setting or an input schema mismatch raises an error here, before
    anything is written.
    """
    feeds = get_job_feeds(name)
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")
    if sorted(inputs) != sorted(feeds):
        raise ValueError(f"{name} reads {feeds}, got inputs for {list(inputs)}")
    if unknown := sorted(set(settings) - set(get_job_settings(name))):
        raise ValueError(
            f"{name} has no settings {unknown}; it takes {list(get_job_settings(name))}"
        )
    input_dfs = [
        read_feed(
            spark,
            feed,
            inputs[feed],
            streaming=mode == "stream",
            file_format=file_format,
        )
        for feed in feeds
    ]
    return JOBS[name](*input_dfs, **settings)


def run_main_jobs(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    *,
    mode: str = "batch",
    echo: bool = False,
) -> dict[str, JobFolder]:
    """Run the five main jobs to completion on ``data_dir``, each writing to its own subfolder of ``folder``."""
    jobs = {
        name: build_job(
            spark,
            name,
            {feed: feed_path(data_dir, feed) for feed in get_job_feeds(name)},
            mode=mode,
            on_error="quarantine",
        )
        for name in MAIN_JOBS
    }
    job_folders = run_concurrently(
        spark,
        lambda name: jobs[name].run(f"{folder}/{name}", finish=True, echo=echo),
        jobs,
    )
    return dict(zip(jobs, job_folders))


def count_output_rows(job_folders: Mapping[str, JobFolder]) -> DataFrame:
    """Count the rows in each output table of each job."""
    counts = [
        folder.table(output).read().agg(F.lit(job), F.lit(output), F.count("*"))
        for job, folder in job_folders.items()
        for output in folder.outputs
    ]
    return reduce(DataFrame.union, counts).toDF("job", "output_name", "row_count")


def all_jobs_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five main jobs in batch mode and return the row count of each output."""
    return count_output_rows(
        run_main_jobs(spark, data_dir, new_run_dir(spark, "all_jobs"))
    )


def job_input_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled trace lines of two streaming jobs: input views, login attempts and login warnings."""
    jobs = [
        hot_items(
            read_stream(spark, data_dir, "behavior_lines"), on_error="quarantine"
        ),
        login_failures(read_stream(spark, data_dir, "login_events")),
    ]

    def run_with_trace(job: EventTimeJob) -> DataFrame:
        job_folder = job.run(new_run_dir(spark, job.name), finish=True, trace="folder")
        return job_folder.read(job_folder.names("printed"))

    return reduce(DataFrame.union, run_concurrently(spark, run_with_trace, jobs))


def _get_job_parameters(name: str) -> list[inspect.Parameter]:
    if name not in JOBS:
        raise ValueError(f"unknown job {name!r}; choose from {', '.join(JOBS)}")
    return list(inspect.signature(JOBS[name]).parameters.values())
