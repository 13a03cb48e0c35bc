"""Per-step checkpointing of a stream's watermark and buffered rows.

Each step has a directory with a ``clock`` metadata file and one Parquet table per named state.
Its contents depend only on the micro-batch and the previous step, so replays are deterministic.
"""

import json
import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shopwatch.operators.ordering import min_slice_rows
from shopwatch.operators.windows import SlidingWindow, Volume
from shopwatch.sources.files import FileSystem
from shopwatch.sources.tables import Table
from shopwatch.streaming.steps import Step


class StreamStep(Step):
    """A checkpointed streaming step. Micro-batches use odd numbers; even numbers are reserved for end of input."""

    def __init__(self, spark: SparkSession, folder: str, number: int) -> None:
        super().__init__()
        self.number = number
        self._spark = spark
        self._files = FileSystem(spark)
        self._folder = folder
        state = (
            self._clock(number - 1)
            or self._clock(number - 2)
            or {"until": -math.inf, "latest": {}, "carried": {}}
        )
        self.since = self.until = state["until"]
        self._latest = state["latest"]
        self._resumed = state["carried"]
        self._carried = dict(state["carried"])

    @classmethod
    def after_last(cls, spark: SparkSession, folder: str) -> "StreamStep":
        """Return the end-of-input step that follows the last micro-batch. It has no input rows."""
        return cls(
            spark,
            folder,
            (max(_list_step_numbers(FileSystem(spark), folder), default=0) + 1)
            // 2
            * 2,
        )

    @property
    def is_begun(self) -> bool:
        """Whether any run has started this step."""
        return self._files.exists(f"{self._folder}/{self.number}")

    @property
    def is_done(self) -> bool:
        """Whether this step has been fully committed."""
        return self._files.exists(self._path(self.number, "clock"))

    def advance(
        self,
        row_count: int,
        max_times: Mapping[str, int | None],
        delays: Mapping[str, int],
    ) -> None:
        """Update each feed's maximum event time and advance to the minimum watermark across feeds."""
        for feed, event_time in max_times.items():
            if event_time is not None:
                self._latest[feed] = max(event_time, self._latest.get(feed, event_time))
        self.until = max(
            self.until,
            min(
                self._latest.get(feed, -math.inf) - delay
                for feed, delay in delays.items()
            ),
        )
        # A state row takes at least about one byte, so the size is a rough upper bound on the row count.
        state_bytes = sum(
            self._files.size(self._path(number, name))
            for name, number in self._resumed.items()
        )
        self.split_hot_keys = row_count + state_bytes > min_slice_rows(self._spark)

    def volume(self, window: SlidingWindow) -> Volume | None:
        # The new events exclude panes restored from state, and non-final steps already cache their panes.
        return (
            None if self._resumed or self.until < math.inf else super().volume(window)
        )

    def resume(self, name: str, df: DataFrame) -> DataFrame:
        if name not in self._resumed:
            return df
        state_df = self._spark.read.schema(df.schema).parquet(
            self._path(self._resumed[name], name)
        )
        return df.union(state_df.select(*df.columns))

    def carry(self, name: str, df: DataFrame) -> None:
        if self.until < math.inf:
            Table(self._spark, self._path(self.number, name)).append(df, self.number)
            self._carried[name] = self.number

    def reuse(self, df: DataFrame) -> DataFrame:
        return self.cache(df) if self.until < math.inf else df

    def save(self, owned_steps: set[int]) -> None:
        """Commit this step, then delete any stale steps started by this run (``owned_steps``)."""
        state = {"until": self.until, "latest": self._latest, "carried": self._carried}
        self._files.write_text(self._path(self.number, "clock"), json.dumps(state))
        for stale_step in owned_steps - {self.number, *self._carried.values()}:
            self._files.discard(f"{self._folder}/{stale_step}")
            owned_steps.remove(stale_step)

    def spent(self) -> list[str]:
        """List stale step directories, which predate all state referenced by the last committed step."""
        step_numbers = _list_step_numbers(self._files, self._folder)
        for number in reversed(step_numbers):
            if state := self._clock(number):
                oldest_required = min(state["carried"].values(), default=number)
                return [
                    f"{self._folder}/{candidate}"
                    for candidate in step_numbers
                    if candidate < oldest_required
                ]
        return []

    def begin(self, owned_steps: set[int]) -> None:
        """Create the step directory and add the step to ``owned_steps``, unless an earlier run started it."""
        if not self.is_begun:
            self._files.make_folder(f"{self._folder}/{self.number}")
            owned_steps.add(self.number)

    def _clock(self, number: int) -> dict | None:
        path = self._path(number, "clock")
        return (
            json.loads(self._files.read_text(path))
            if self._files.exists(path)
            else None
        )

    def _path(self, number: int, name: str) -> str:
        return f"{self._folder}/{number}/{name}"


def _list_step_numbers(fs: FileSystem, folder: str) -> list[int]:
    return sorted(int(name) for name in fs.list_names(folder) if name.isdigit())
