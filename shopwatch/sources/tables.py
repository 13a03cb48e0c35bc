"""Parquet tables with atomic, idempotent writes that are safe to retry after a failure.

Each write is staged in a hidden directory and committed by a single rename to ``commit=<version>``, so
readers never see a partial write. Versions are contiguous, and a metadata file in the latest commit
records which are live, so the table directory is never listed. Commits are never modified or deleted;
:meth:`Table.superseded` lists those that a retention job may empty. Concurrent writers are not
supported.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwatch.session import broadcast_if_small, run_concurrently
from shopwatch.sources.files import FileSystem

# Compact a keyed table every `_COMPACT_AFTER` commits, but only if the deltas have reached
# `_COMPACTION_RATIO` of the base commit's size. This avoids rewriting a large table for a few rows.
_COMPACT_AFTER = 32
_COMPACTION_RATIO = 0.1


@dataclass(frozen=True)
class _CommitMetadata:
    """Table state as of a commit: the ``first`` live version, last ``batch`` ID and applied upsert ``labels``."""

    version: int = -1
    first: int = 0
    batch: int = -1
    labels: Sequence[str] = ()

    @property
    def live(self) -> range:
        return range(self.first, self.version + 1)


class Table:
    """A table stored as a directory of commits. With a ``key``, a commit replaces earlier rows with matching keys."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> None:
        self.path = path.rstrip("/")
        self._spark = spark
        self._key = list(key)
        self._format = file_format
        self._files = FileSystem(spark)
        self._known = 0

    def commits(self) -> range:
        """Return the committed versions, using exponential search from the last one this instance has seen."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._location(version))

        stride = 1
        while not is_missing(self._known + stride - 1):
            self._known, stride = self._known + stride, 2 * stride
        self._known += bisect_left(
            range(self._known, self._known + stride - 1), True, key=is_missing
        )
        return range(self._known)

    def superseded(self) -> list[str]:
        """List superseded commit directories. Their files may be deleted, but the directories must remain."""
        return [self._location(version) for version in range(self._note().first)]

    def read(self) -> DataFrame:
        """Read the current snapshot. If few keys have changed, the bulk of a keyed table is not shuffled."""
        live_versions = self._note().live
        if not live_versions:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        df = self._load(live_versions)
        if self._key and len(live_versions) > 1:
            key_cols = [F.col(name).alias(f"_{name}") for name in self._key]
            latest_commit = F.col("_newest")
            changed_keys_df = (
                self._load(live_versions[1:])
                .groupBy(*key_cols)
                .agg(F.max("commit").alias("_newest"))
            )
            join_condition = [
                F.col(name).eqNullSafe(F.col(f"_{name}")) for name in self._key
            ]
            joined_df = df.join(
                broadcast_if_small(changed_keys_df), join_condition, "left"
            )
            df = joined_df.filter(
                latest_commit.isNull() | (F.col("commit") == latest_commit)
            ).select(*df.columns)
        return df.drop("commit")

    def count(self) -> int:
        """Return the current row count, or 0 before the first write."""
        return self.read().count() if self.commits() else 0

    def has(self, label: str) -> bool:
        """Return whether the current snapshot includes an upsert with this label."""
        return label in self._note().labels

    def has_batch(self, batch: int) -> bool:
        """Return whether this micro-batch or a later one has been committed."""
        return batch <= self._note().batch

    def append(self, rows: DataFrame, batch: int) -> bool:
        """Append a micro-batch unless it is already committed, and return whether it was written.

        An empty batch is written only to a new table, to establish its schema.
        """
        if self.has_batch(batch):
            return False
        self._compact_if_due()
        staging_dir = self._stage(rows)
        if (
            self.commits()
            and self._spark.read.format(self._format)
            .schema(rows.schema)
            .load(staging_dir)
            .isEmpty()
        ):
            self._files.discard(staging_dir)
            return False
        return self._commit(staging_dir, batch=batch)

    def replace(self, rows: DataFrame) -> bool:
        """Overwrite the table with ``rows`` and clear its labels, unless this would repeat the last write."""
        staging_dir = self._stage(rows)
        metadata = self._note()
        if (
            len(metadata.live) == 1
            and not metadata.labels
            and self._repeats(staging_dir, metadata.version)
        ):
            return False
        return self._commit(staging_dir, first=metadata.version + 1, labels=())

    def upsert(self, rows: DataFrame, label: str | None = None) -> bool:
        """Upsert ``rows``, replacing all stored rows with matching keys.

        This is a no-op if ``label`` was already applied or, without a label, if the last commit has
        identical rows. Only the delta is written; reads select the latest commit for each key.
        """
        if label is not None and self.has(label):
            return False
        self._compact_if_due()
        staging_dir = self._stage(rows)
        metadata = self._note()
        if label is not None:
            return self._commit(staging_dir, labels=[*metadata.labels, label])
        return not (
            metadata.live and self._repeats(staging_dir, metadata.version)
        ) and self._commit(staging_dir)

    def _location(self, version: int) -> str:
        return f"{self.path}/commit={version:012d}"

    def _note(self) -> _CommitMetadata:
        if not (commits := self.commits()):
            return _CommitMetadata()
        return _CommitMetadata(
            **json.loads(self._files.read_text(f"{self._location(commits[-1])}/_note"))
        )

    def _compact_if_due(self) -> None:
        live_versions = self._note().live if self._key else ()
        if live_versions and not len(live_versions) % _COMPACT_AFTER:
            base_size, *delta_sizes = [
                self._files.size(self._location(version)) for version in live_versions
            ]
            if sum(delta_sizes) >= _COMPACTION_RATIO * base_size:
                self._commit(self._stage(self.read()), first=live_versions.stop)

    def _load(self, versions: range) -> DataFrame:
        commit_dirs = [self._location(version) for version in versions]
        return (
            self._spark.read.format(self._format)
            .option("basePath", self.path)
            .load(commit_dirs)
        )

    def _stage(self, rows: DataFrame) -> str:
        staging_dir = f"{self.path}/_staging-{uuid.uuid4().hex}"
        rows.write.format(self._format).save(staging_dir)
        return staging_dir

    def _repeats(self, staging_dir: str, version: int) -> bool:
        """Return whether the staged data duplicates the given commit, deleting the staged data if so."""
        new, old = (
            self._spark.read.format(self._format).load(path)
            for path in (staging_dir, self._location(version))
        )
        is_duplicate = (
            new.schema == old.schema
            and new.count() == old.count()
            and new.exceptAll(old).isEmpty()
        )
        if is_duplicate:
            self._files.discard(staging_dir)
        return is_duplicate

    def _commit(self, staging_dir: str, **metadata_updates: object) -> bool:
        metadata = replace(
            self._note(), version=len(self.commits()), **metadata_updates
        )
        self._files.write_text(f"{staging_dir}/_note", json.dumps(asdict(metadata)))
        self._files.rename(staging_dir, self._location(metadata.version))
        return True


class JobFolder:
    """A job's output directory, containing its ``outputs`` and side output tables."""

    def __init__(self, spark: SparkSession, path: str, outputs: Sequence[str]) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.outputs = outputs
        self._tables = {}

    def table(self, name: str) -> Table:
        """Return the table for an output name, ``quarantine/<feed>``, ``late/<feed>`` or ``printed/<name>``."""
        if name not in self._tables:
            self._tables[name] = Table(self.spark, f"{self.path}/{name}")
        return self._tables[name]

    def names(self, prefix: str) -> list[str]:
        """List the table names under ``quarantine``, ``late`` or ``printed``."""
        return [
            f"{prefix}/{name}"
            for name in FileSystem(self.spark).list_names(f"{self.path}/{prefix}")
        ]

    def read(self, names: Sequence[str] | None = None) -> DataFrame:
        """Read and union the named tables, defaulting to all outputs."""
        return reduce(
            DataFrame.unionByName,
            [self.table(name).read() for name in names or self.outputs],
        )

    def replace_outputs(self, df: DataFrame, filters: Mapping[str, Column]) -> None:
        """Overwrite each output with the rows that match its filter, computing ``df`` only once."""
        if len(filters) > 1:
            df.persist()
        try:
            run_concurrently(
                self.spark,
                lambda name: self.table(name).replace(df.filter(filters[name])),
                filters,
            )
        finally:
            df.unpersist()

    def counts(self) -> dict[str, int]:
        """Return the row count of each output, quarantine and late-data table."""
        return {
            name: self.table(name).count()
            for name in (*self.outputs, *self.names("quarantine"), *self.names("late"))
        }
