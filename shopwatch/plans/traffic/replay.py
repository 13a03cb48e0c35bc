"""Backfill the stored URL ranking by replaying log lines quarantined under strict parsing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwatch.functions.parsing import filter_accepted, parse_access_lines, rejected
from shopwatch.operators.ranking import top_n_per_window
from shopwatch.operators.windows import (
    Share,
    SlidingWindow,
    aggregate_panes,
    explode_windows,
    sum_spans,
)
from shopwatch.plans.traffic.jobs import hot_urls
from shopwatch.plans.traffic.requests import TOP_URLS
from shopwatch.session import broadcast_if_small, materialize, new_run_dir
from shopwatch.sources.feeds import read_table
from shopwatch.sources.tables import JobFolder
from shopwatch.streaming.jobs import is_finished


def replay_quarantine(
    access_lines: DataFrame,
    folder: str,
    *,
    window: str = "10 minutes",
    slide: str = "5 seconds",
    top: int = TOP_URLS,
    time_zone: str = "UTC",
    url_pattern: str = "",
) -> JobFolder:
    """Reprocess quarantined lines with lenient timestamp parsing and recompute the affected URL rankings.

    ``folder`` must contain a finished ``hot_urls`` run over ``access_lines`` with the same settings. Only
    windows containing a recovered line are recomputed; ``recovered_count`` is the number of a URL's hits
    that come from such lines. Recovered lines are removed from the quarantine last, so a failed replay
    is safe to retry. Nothing is written if no lines can be recovered.
    """
    job_folder = JobFolder(access_lines.sparkSession, folder, ["ranking"])
    sliding_window = SlidingWindow.of(window, slide)
    if not is_finished(job_folder):
        raise ValueError(
            f"the stream in {folder} still has open windows; finish it first"
        )
    ranking_table = job_folder.table("ranking")
    quarantine_table = job_folder.table("quarantine/access_lines")
    stored_ranking = ranking_table.read()
    if not quarantine_table.commits():
        return job_folder
    quarantined_lines = quarantine_table.read().drop("reason")
    reparsed_lines = parse_access_lines(quarantined_lines, time_zone, lenient=True)
    if filter_accepted(reparsed_lines).isEmpty():
        return job_folder

    def build_panes(parsed_lines: DataFrame, **aggregations) -> DataFrame:
        requests = filter_accepted(parsed_lines).filter(F.col("url").rlike(url_pattern))
        return aggregate_panes(
            requests,
            ["url"],
            F.col("event_time_ms"),
            sliding_window,
            hits=F.count("*"),
            **aggregations,
        )

    affected_windows = materialize(
        explode_windows(
            build_panes(reparsed_lines).select("first_end", "last_end").distinct(),
            sliding_window,
        ).distinct()
    )
    # A pane's windows fall in the block of its first window or the next one, so include the preceding block too.
    block = sliding_window.block_of(F.col("window_end"))
    candidate_blocks = affected_windows.select(
        F.explode(F.array(block, block - sliding_window.block_ms)).alias("block")
    ).distinct()
    strict_results = parse_access_lines(access_lines.select("line"), time_zone).select(
        "line", F.col("reason").alias("strict_reason")
    )
    panes = build_panes(
        parse_access_lines(strict_results, time_zone, lenient=True),
        recovered=F.count("strict_reason"),
    )
    panes = panes.join(
        broadcast_if_small(candidate_blocks),
        sliding_window.block_of(F.col("first_end")) == F.col("block"),
        "left_semi",
    )
    spans = sum_spans(
        panes,
        ["url"],
        sliding_window,
        hit_count=Share.of("hits"),
        recovered_count=Share.of("recovered"),
    )
    recomputed_ranking = top_n_per_window(
        spans, "url", "hit_count", top, sliding_window
    ).join(affected_windows, "window_end", "left_semi")

    unchanged_ranking = stored_ranking.join(affected_windows, "window_end", "left_anti")
    ranking_table.replace(
        unchanged_ranking.unionByName(
            recomputed_ranking, allowMissingColumns=True
        ).fillna(0, ["recovered_count"])
    )
    quarantine_table.replace(rejected(reparsed_lines, *quarantined_lines.columns))
    return job_folder


def log_quarantine_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank URLs with strict parsing, then backfill the quarantined lines that lenient parsing recovers."""
    lines = read_table(spark, data_dir, "access_lines")
    run_dir = new_run_dir(spark, "log_replay")
    hot_urls(lines, on_error="quarantine").run(run_dir)
    ranking = replay_quarantine(lines, run_dir).read()
    if "recovered_count" in ranking.columns:
        return ranking
    return ranking.withColumn("recovered_count", F.lit(0).cast("bigint"))
