"""SparkSession setup and helpers for checkpointing, partitioning, join hints and concurrent jobs."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Delete checkpoints of intermediate results once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming jobs build a plan per micro-batch, and capturing each column's Python call site slows that down.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Config key and default for the approximate maximum number of rows a task should sort or aggregate.
TASK_ROWS_KEY = "spark.shopwatch.taskRows"
_DEFAULT_TASK_ROWS = "2000000"

MAX_BROADCAST_BYTES = 32 * 2**20
# Hash table overhead per value, in addition to its size as a string.
_BYTES_PER_VALUE = 32


def build_session(app_name: str = "shopwatch") -> SparkSession:
    """Get or create a SparkSession. Master, memory and partition settings are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode (a single JVM)."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="shopwatch-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_run_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for a run under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage with a reliable checkpoint that survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, which limits how many tasks a hot key can be spread across."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the approximate maximum number of rows a task should sort or aggregate."""
    return int(spark.conf.get(TASK_ROWS_KEY, _DEFAULT_TASK_ROWS))


def estimate_task_count(spark: SparkSession, num_rows: int) -> int:
    """Estimate the number of tasks for ``num_rows`` rows. Counts above 1 are rounded up to keep all cores busy."""
    num_tasks = math.ceil(num_rows / get_max_task_rows(spark))
    num_cores = spark.sparkContext.defaultParallelism
    return math.ceil(num_tasks / num_cores) * num_cores if num_tasks > 1 else 1


def repartition_by_size(df: DataFrame, num_rows: int, *columns: str) -> DataFrame:
    """Repartition ``df`` by ``columns``, scaling the partition count with ``num_rows`` to limit task size.

    Spark sizes tasks by compressed input bytes, regardless of how much the data expands, and never
    creates more tasks than the configured number of shuffle partitions.
    """
    num_tasks = estimate_task_count(df.sparkSession, num_rows)
    return (
        df.repartition(num_tasks, *columns)
        if num_tasks > 1
        else df.repartition(*columns)
    )


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Measure ``df`` and hint a broadcast join if it fits in ``max_bytes``, or a sort-merge join otherwise.

    Spark's own estimate uses the on-disk size, which is far too low for highly compressed files.
    """
    row_text = F.concat_ws("", *[F.col(name).cast("string") for name in df.columns])
    size_bytes = df.agg(
        F.sum(F.octet_length(row_text) + _BYTES_PER_VALUE * len(df.columns))
    ).first()[0]
    return df.hint("broadcast" if (size_bytes or 0) <= max_bytes else "merge")


def run_concurrently[Item, Result](
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to a few items in a thread pool, so that independent Spark jobs keep the cluster busy."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
