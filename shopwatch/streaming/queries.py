"""Helpers for starting streaming queries with the settings that the jobs rely on."""

import json
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopwatch.functions.time import to_millis
from shopwatch.session import is_local
from shopwatch.sources.files import FileSystem

# Applied unless already set on the session: keep state in RocksDB rather than on the heap, and skip the
# lookup before each state write.
_STREAMING_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On a mounted file system, the default checkpoint file manager spawns several processes per file rename.
_MOUNTED_FS_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
_QUERY_START_LOCK = threading.Lock()


def start_query(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    *,
    mode: str = "append",
    every: str | None = None,
    at_once: bool = False,
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its batch ID to ``write_batch``.

    If ``every`` is set, the query triggers at that interval until stopped. Otherwise it processes the
    available input and terminates; ``at_once`` does so in a single micro-batch, ignoring source rate
    limits. After a failure the last micro-batch is replayed with the same ID, so ``write_batch``
    must be idempotent.
    """
    spark = stream_df.sparkSession

    def write_in_original_session(batch_df: DataFrame, batch_id: int) -> None:
        # A micro-batch belongs to a cloned session with adaptive query execution disabled.
        # A union uses the session of its left side, and the empty side is optimized away.
        write_batch(empty_like(spark, batch_df).union(batch_df), batch_id)

    one_time_trigger = {"once": True} if at_once else {"availableNow": True}
    trigger = (
        {"processingTime": f"{to_millis(every)} milliseconds"}
        if every
        else one_time_trigger
    )
    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(write_in_original_session)
        .trigger(**trigger)
    )
    with _QUERY_START_LOCK, _override_session_settings(
        spark, _get_streaming_defaults(spark, checkpoint_dir)
    ):
        return writer.option("checkpointLocation", checkpoint_dir).start()


def validate_trigger_interval(every: str | None) -> None:
    """Raise if the trigger interval is not a valid duration, so a job can fail before creating its folder."""
    if every is not None:
        to_millis(every)


def await_all(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def empty_like(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Return an empty batch DataFrame with the same columns as ``df``."""
    return (
        spark.range(0)
        .select(
            *[F.lit(None).cast(field.dataType).alias(field.name) for field in df.schema]
        )
        .limit(0)
    )


def register_folder_settings(
    fs: FileSystem, folder: str, settings: Mapping[str, object]
) -> None:
    """Save a job's settings in its folder, or raise if the folder already holds different settings.

    Saved state is only compatible with the windows and bounds it was built with.
    """
    path = f"{folder}/_settings.json"
    requested_json = json.dumps(settings, sort_keys=True, ensure_ascii=False)
    if not fs.exists(path):
        fs.write_text(path, requested_json)
    elif (saved_json := fs.read_text(path)) != requested_json:
        raise ValueError(
            f"{folder} holds a run with the settings {saved_json}; use a new folder for {requested_json}"
        )


def _get_streaming_defaults(spark: SparkSession, checkpoint_dir: str) -> dict[str, str]:
    defaults = _STREAMING_DEFAULTS | (
        _MOUNTED_FS_DEFAULTS if FileSystem(spark).is_mounted(checkpoint_dir) else {}
    )
    if is_local(spark):
        # Each partition has its own state store, and Spark's default of 200 is meant for a cluster.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return defaults


@contextmanager
def _override_session_settings(
    spark: SparkSession, preferred: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any settings the session lacks while a query starts; the query keeps its own copy."""
    unset_keys = [key for key in preferred if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, preferred[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
