"""Event-time jobs that apply the same rules in batch and streaming mode.

Each run reads and parses its input once. In streaming mode, rows the watermark has passed go straight
to the job's rules, so a backlog of any size is processed like a batch run; only the rest is buffered.
Results are committed by step number, so a restart neither loses nor duplicates output.
A job's output directory contains::

    <output name>/       one table per output
    quarantine/<feed>/   raw invalid rows with their rejection reason
    late/<feed>/         raw rows that arrived behind the watermark
    printed/<name>/      optional trace of the input and results as labelled lines
    _checkpoint/         Spark's offsets, watermark state and buffered rows
"""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import compress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopwatch.functions.parsing import check_error_policy, raise_if_rejected
from shopwatch.session import run_concurrently
from shopwatch.sources.console import print_labelled, print_lines
from shopwatch.sources.files import FileSystem
from shopwatch.sources.tables import JobFolder, Table
from shopwatch.streaming.buffers import Buffer
from shopwatch.streaming.inputs import JobInput, union_by_name
from shopwatch.streaming.microbatches import StreamStep
from shopwatch.streaming.queries import (
    validate_trigger_interval,
    register_folder_settings,
    empty_like,
    start_query,
)
from shopwatch.streaming.steps import TIME_COLUMN, Step, is_before

TRACE_TARGETS = (None, "console", "folder")
_PRINTED_RESULTS = "printed/results"


@dataclass(frozen=True)
class EventTimeJob:
    """A job defined by its inputs, an event-time buffer, transformation ``rules`` and outputs.

    ``outputs`` maps each output name to a filter on the results. ``settings`` are the parameters that
    checkpointed state depends on. ``on_error`` controls whether invalid rows ``fail`` the job or go
    to ``quarantine``. ``printed`` formats a result as a trace line. The job runs in streaming mode if
    its inputs are streams.
    """

    name: str
    inputs: Sequence[JobInput]
    buffer: Buffer
    rules: Callable[[DataFrame, Step], DataFrame]
    outputs: Mapping[str, Column]
    settings: Mapping[str, object] = field(default_factory=dict)
    on_error: str = "quarantine"
    printed: Column | None = None

    def __post_init__(self) -> None:
        check_error_policy(self.on_error)
        if len({feed.rows.isStreaming for feed in self.inputs}) != 1:
            raise ValueError("a job's inputs must be all tables or all streams")

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the job's inputs."""
        return self.inputs[0].rows.sparkSession

    @property
    def is_streaming(self) -> bool:
        """Whether the inputs are streams."""
        return self.inputs[0].rows.isStreaming

    def results(self) -> DataFrame:
        """Return the results for batch inputs without writing them."""
        if self.is_streaming:
            raise ValueError("a stream's results are written by run() or start()")
        if self.on_error == "fail":
            for feed in self.inputs:
                raise_if_rejected(feed.rejected())
        return self.rules(
            self.buffer.hold(union_by_name([feed.events() for feed in self.inputs])),
            Step(),
        )

    def run(
        self,
        folder: str,
        *,
        finish: bool = False,
        echo: bool = False,
        trace: str | None = None,
    ) -> JobFolder:
        """Process all available input and write the results to ``folder``.

        A batch run overwrites the outputs. A streaming run resumes from its checkpoint, appends results
        finalized by the watermark and buffers the rest for the next run. ``finish`` signals end of input,
        permanently finalizing all pending results. ``echo`` also prints the written output. ``trace``
        sends the input records as labelled lines to the ``console`` or the ``folder``.
        """
        run = _JobRun(self, self.written(folder), echo, trace)
        if self.is_streaming:
            run.start(finish=finish).awaitTermination()
            if finish:
                run.finish()
        else:
            run.replace_tables()
        return run.target

    def start(
        self,
        folder: str,
        *,
        every: str | None = None,
        echo: bool = False,
        trace: str | None = None,
    ) -> StreamingQuery:
        """Start the streaming query without blocking. With a trigger interval (``every``), it runs until stopped."""
        if not self.is_streaming:
            raise ValueError("only a job on streams can be started; use run()")
        return _JobRun(self, self.written(folder), echo, trace).start(every)

    def written(self, folder: str) -> JobFolder:
        """Return a handle to the job's tables in ``folder``."""
        return JobFolder(self.spark, folder, list(self.outputs))


def is_finished(job_dir: JobFolder) -> bool:
    """Return whether a job's output is final, meaning it comes from a batch run or a finished stream."""
    step = _get_next_step(job_dir)
    return (
        step.is_done
        or step.since == math.inf
        or not FileSystem(job_dir.spark).exists(f"{job_dir.path}/_checkpoint")
    )


def list_stale_step_dirs(job_dir: JobFolder) -> list[str]:
    """List the step directories left by earlier streaming runs that a retention job may delete."""
    return _get_next_step(job_dir).spent()


def _get_next_step(job_dir: JobFolder) -> StreamStep:
    return StreamStep.after_last(job_dir.spark, f"{job_dir.path}/_checkpoint/steps")


class _JobRun:
    """A single execution of a job against its output directory."""

    def __init__(
        self, job: EventTimeJob, target: JobFolder, echo: bool, trace: str | None
    ) -> None:
        if trace not in TRACE_TARGETS:
            raise ValueError(
                f"a trace goes to the 'console' or the 'folder', got {trace!r}"
            )
        self.job = job
        self.target = target
        self._echo = echo
        self._trace = trace
        self._files = FileSystem(job.spark)
        self._checkpoint = f"{target.path}/_checkpoint"
        self._steps = f"{self._checkpoint}/steps"
        self._own_steps = set()

    def replace_tables(self) -> None:
        job, target = self.job, self.target
        with Step() as step:
            input_df, events, side_outputs = self._sort_out(self._arrivals(), step)
            register_folder_settings(
                self._files, target.path, {"job": job.name, "mode": "batch"}
            )
            empty_dfs = {
                f"quarantine/{feed.name}": feed.rejected().limit(0)
                for feed in job.inputs
            }
            tables = (
                empty_dfs
                | side_outputs
                | self._outputs(
                    input_df, job.rules(job.buffer.hold(events), step), step
                )
            )
            self._write(tables, Table.replace)
            self._print(tables, tables)

    def start(self, every: str | None = None, finish: bool = False) -> StreamingQuery:
        validate_trigger_interval(every)
        register_folder_settings(
            self._files,
            self.target.path,
            {"job": self.job.name, "mode": "stream", **self.job.settings},
        )
        # Complete an interrupted end-of-input step before processing any new rows.
        if _get_next_step(self.target).is_begun:
            self.finish()
        query_checkpoint = f"{self._checkpoint}/query"
        single_run_marker = f"{self._checkpoint}/single_run"
        # A stream that finishes in its first run uses a single step. Write a marker first so retries do the same.
        if finish and not self._files.exists(query_checkpoint):
            self._files.make_folder(single_run_marker)
        is_single_run = self._files.exists(single_run_marker)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._make(
                StreamStep(self.job.spark, self._steps, 2 * batch_id + 1),
                batch_df,
                is_single_run,
            )

        return start_query(
            self._arrivals(),
            write_batch,
            query_checkpoint,
            every=every,
            at_once=is_single_run,
        )

    def finish(self) -> None:
        step = _get_next_step(self.target)
        if step.since < math.inf:
            self._make(step, empty_like(self.job.spark, self._arrivals()), is_last=True)

    def _arrivals(self) -> DataFrame:
        return union_by_name(
            [feed.arrivals(traced=bool(self._trace)) for feed in self.job.inputs]
        )

    def _make(self, step: StreamStep, batch_df: DataFrame, is_last: bool) -> None:
        """Process and commit one step idempotently. A retry writes only what is still missing."""
        if step.is_done:
            return
        step.begin(self._own_steps)
        with step:
            input_df, events, side_outputs = self._sort_out(batch_df, step)
            if is_last:
                step.until = math.inf
            tables = side_outputs | self._outputs(
                input_df, self._decide(events, step), step
            )
            changed_names = self._write(
                tables, lambda table, df: table.append(df, step.number)
            )
            self._print(tables, changed_names)
            step.save(self._own_steps)

    def _sort_out(
        self, batch_df: DataFrame, step: StreamStep
    ) -> tuple[DataFrame, DataFrame, dict[str, DataFrame]]:
        """Cache a batch and advance the watermark. Return the cached input, events to process and side outputs."""
        feeds = self.job.inputs
        buffer = self.job.buffer
        is_valid = F.col("_reason").isNull()
        is_late = is_valid & is_before(
            F.col(TIME_COLUMN), _floor_time(step.since, buffer.grain)
        )
        # Cache the raw record only for late or invalid rows.
        raw_cols = {
            f"_{feed.name}": F.when(is_late | ~is_valid, F.col(f"_{feed.name}"))
            for feed in feeds
        }
        input_df = step.cache(batch_df.withColumns(raw_cols))
        agg_exprs = F.count("*").alias("size"), F.max(
            F.when(is_valid, F.col(TIME_COLUMN))
        ).alias("latest")
        stats = (
            input_df.groupBy("_feed")
            .agg(*agg_exprs, F.bool_or(~is_valid), F.bool_or(is_late))
            .collect()
        )
        max_times = {row["_feed"]: row.latest for row in stats}
        delays = {feed.name: feed.disorder for feed in feeds}
        step.advance(sum(row.size for row in stats), max_times, delays)

        side_outputs = {}
        for feed, _, _, any_rejected, any_late in stats:
            feed_df = input_df.filter(F.col("_feed") == feed)
            if any_rejected:
                side_outputs[f"quarantine/{feed}"] = feed_df.filter(~is_valid).select(
                    f"_{feed}.*", F.col("_reason").alias("reason")
                )
                if self.job.on_error == "fail":
                    raise_if_rejected(side_outputs[f"quarantine/{feed}"])
            if any_late:
                side_outputs[f"late/{feed}"] = feed_df.filter(is_late).select(
                    f"_{feed}.*"
                )
        should_process = (
            is_valid & F.col("_wanted") & (F.lit(buffer.takes_late_rows) | ~is_late)
        )
        columns = dict.fromkeys(name for feed in feeds for name in feed.columns)
        step.events = input_df.filter(should_process).select(TIME_COLUMN, *columns)
        return input_df, step.events, side_outputs

    def _decide(self, events: DataFrame, step: StreamStep) -> DataFrame | None:
        """Buffer events and return the step's results, or None if the watermark has not advanced far enough."""
        if step.since == math.inf:
            return None
        buffer = self.job.buffer
        buffered_df = step.resume("held", step.reuse(buffer.hold(events)))
        if _floor_time(step.until, buffer.grain) == _floor_time(
            step.since, buffer.grain
        ):
            step.carry("held", buffered_df)
            return None
        step.carry("held", buffered_df.filter(~buffer.is_ready(step.until)))
        return self.job.rules(buffered_df.filter(buffer.is_ready(step.until)), step)

    def _outputs(
        self, input_df: DataFrame, results: DataFrame | None, step: Step
    ) -> dict[str, DataFrame]:
        """Return a step's result and trace DataFrames, keyed by table name."""
        tables = {}
        if results is not None:
            if (
                len(self.job.outputs) > 1
                or self._echo
                or (self._trace and self.job.printed is not None)
            ):
                step.cache(results)
            tables = {
                name: results.filter(condition)
                for name, condition in self.job.outputs.items()
            }
        return tables | (self._traces(input_df, results) if self._trace else {})

    def _write(
        self, tables: Mapping[str, DataFrame], write: Callable[[Table, DataFrame], bool]
    ) -> list[str]:
        """Write tables concurrently and return the names of those that changed.

        The first result table is written before the others to populate the cache. Otherwise, each
        concurrent write would recompute the results.
        """
        deferred_names = [
            name for name in tables if name in (*self.job.outputs, _PRINTED_RESULTS)
        ][1:]
        changed_names = []
        for names in (
            [name for name in tables if name not in deferred_names],
            deferred_names,
        ):
            written = run_concurrently(
                self.job.spark,
                lambda name: write(self.target.table(name), tables[name]),
                names,
            )
            changed_names += compress(names, written)
        return changed_names

    def _print(self, tables: Mapping[str, DataFrame], names: Iterable[str]) -> None:
        for name in names:
            if self._echo and name in self.job.outputs:
                print_labelled(tables[name], name)

    def _traces(
        self, input_df: DataFrame, results: DataFrame | None
    ) -> dict[str, DataFrame]:
        """Return the trace tables to write. For console tracing, print them and return an empty dict."""
        traces = {
            "printed/input": input_df.filter(F.col("_line").isNotNull()).select(
                "_line.*"
            )
        }
        if results is not None and self.job.printed is not None:
            traces[_PRINTED_RESULTS] = results.select(
                self.job.printed.alias("_line")
            ).select("_line.*")
        if self._trace == "folder":
            return traces
        for df in traces.values():
            print_lines(df)
        return {}


def _floor_time(timestamp: float, granularity: int) -> float:
    return timestamp if math.isinf(timestamp) else timestamp - timestamp % granularity
