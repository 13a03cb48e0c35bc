"""Ingestion of raw feeds into clean tables, with invalid rows quarantined."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopwatch.functions.parsing import (
    BEHAVIOR_FIELDS,
    filter_accepted,
    check_error_policy,
    parse_access_lines,
    parse_behavior_lines,
    raise_if_rejected,
    rejected,
    with_missing_field_reason,
)
from shopwatch.session import new_run_dir
from shopwatch.sources.feeds import read_stream
from shopwatch.sources.tables import JobFolder
from shopwatch.streaming.queries import await_all, start_query
from shopwatch.streaming.upserts import start_distinct

RECORDS = "records"
QUARANTINE = "quarantine/input"


def get_ingest_output(spark: SparkSession, folder: str) -> JobFolder:
    """The tables ``records`` and ``quarantine/input`` that a load has written to ``folder``."""
    return JobFolder(spark, folder, [RECORDS])


def start_line_ingest(
    lines: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
    folder: str,
    *,
    on_error: str = "quarantine",
    every: str | None = None,
) -> StreamingQuery:
    """Append the lines that ``parse`` accepts to a typed table, and quarantine the rest unchanged.

    Every input line goes to exactly one of the two tables. With ``on_error="fail"`` a rejected line fails
    the query before any of its micro-batch is written. Previously ingested files are skipped.
    """
    check_error_policy(on_error)
    target = get_ingest_output(lines.sparkSession, folder)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = (
            parse(batch)
            .withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
            .persist()
        )
        outputs = {
            QUARANTINE: rejected(parsed, *lines.columns),
            RECORDS: filter_accepted(parsed).drop("line"),
        }
        try:
            if on_error == "fail":
                raise_if_rejected(outputs[QUARANTINE])
            for name, df in outputs.items():
                target.table(name).append(df, batch_id)
        finally:
            parsed.unpersist()

    return start_query(lines, write_batch, f"{folder}/_checkpoint", every=every)


def start_behavior_dedup(
    behavior_events: DataFrame, folder: str, *, every: str | None = None
) -> Sequence[StreamingQuery]:
    """Append deduplicated behavior records, so that retries do not inflate counts.

    A duplicate differs only in ``seq``, and is detected no matter how late it arrives. Rows
    with a null event time are quarantined by a separate query.
    """
    target = get_ingest_output(behavior_events.sparkSession, folder)
    validated = with_missing_field_reason(behavior_events, "event_time")
    quarantine = target.table(QUARANTINE)
    return [
        start_distinct(
            filter_accepted(validated).select(*BEHAVIOR_FIELDS),
            target.table(RECORDS),
            every=every,
        ),
        start_query(
            rejected(validated, *behavior_events.columns),
            quarantine.append,
            f"{quarantine.path}/_checkpoint",
            every=every,
        ),
    ]


def behavior_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw behavior lines and return the typed table."""
    folder = new_run_dir(spark, "behavior_ingest")
    start_line_ingest(
        read_stream(spark, data_dir, "behavior_lines"), parse_behavior_lines, folder
    ).awaitTermination()
    return get_ingest_output(spark, folder).read()


def access_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stream of raw access log lines and return the typed table."""
    folder = new_run_dir(spark, "access_log_ingest")
    start_line_ingest(
        read_stream(spark, data_dir, "access_lines"), parse_access_lines, folder
    ).awaitTermination()
    return get_ingest_output(spark, folder).read()


def behavior_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the behavior stream and return the resulting records."""
    folder = new_run_dir(spark, "behavior_dedup")
    await_all(
        *start_behavior_dedup(read_stream(spark, data_dir, "behavior_events"), folder)
    )
    return get_ingest_output(spark, folder).read()
