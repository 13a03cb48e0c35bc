"""Shared helpers for multi-step operators: materialized intermediate tables and salted joins on hot keys."""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwatch.session import new_run_dir, get_shuffle_partitions
from shopwatch.sources.files import FileSystem

Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Any key outside the N most frequent accounts for less than 1/N of the rows.
_MAX_HOT_KEYS = 10_000
_ROWS_PER_SALT = 256


@contextmanager
def working_tables(spark: SparkSession, label: str) -> Iterator[Store]:
    """Yield a function that checkpoints a DataFrame by writing it to shared storage and reading it back.

    Losing an executor then recomputes only part of the current step. A step's shuffle files are cleaned up
    once it is written. The tables are valid only inside the ``with`` block and are deleted on exit.
    """
    run_dir = new_run_dir(spark, label)
    table_ids = itertools.count()

    def store(df: DataFrame) -> DataFrame:
        path = f"{run_dir}/{next(table_ids)}"
        previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            df.write.parquet(path, compression="zstd")
        finally:
            if previous_setting != "true":
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield store
    finally:
        FileSystem(spark).discard(run_dir)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: str,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Inner join ``df`` with a ``lookup`` table of any size that has one row per ``key``, salting hot keys.

    The ``count`` column of ``counts`` (or of ``lookup``, by default) gives the number of rows per key.
    Rows with a hot key are distributed across several tasks by hashing ``salt_by``. Only the list of
    hot keys, whose size is capped, is broadcast.
    """
    count = F.col("count")
    n_salts = F.coalesce(F.col("salts"), F.lit(1))
    salts_needed = F.least(
        F.ceil(count / _ROWS_PER_SALT), F.lit(get_shuffle_partitions(df.sparkSession))
    ).cast("int")
    frequent_keys = (
        (lookup if counts is None else counts)
        .filter(count > _ROWS_PER_SALT)
        .orderBy(count.desc(), key)
    )
    hot_keys = F.broadcast(
        frequent_keys.limit(_MAX_HOT_KEYS).select(key, salts_needed.alias("salts"))
    )
    salted = df.join(hot_keys, key, "left").withColumn(
        "salt", F.pmod(F.hash(salt_by), n_salts)
    )
    replicated = lookup.join(hot_keys, key, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted.drop("salts")
        .join(replicated.drop("salts", "count"), [key, "salt"])
        .drop("salt")
    )
