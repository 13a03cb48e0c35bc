"""Salted joins that stay balanced under key skew.

Each key's rows are spread over a fixed number of salts. The other side is replicated only to the salts
that the key actually uses, so non-skewed keys add little overhead. ``rows`` is read twice.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopwatch.operators.windows import Measure
from shopwatch.session import get_shuffle_partitions, estimate_task_count


def with_group_totals(
    rows: DataFrame, key: Sequence[str], salt_by: str, **totals: Measure
) -> DataFrame:
    """Add per-key aggregates to each row. ``salt_by`` is hashed to derive the salt and should vary within a key.

    Rows with a null key are dropped.
    """
    salted = _with_salt(rows, salt_by)
    partial_totals = salted.groupBy(*key, "_salt").agg(
        *[measure.aggregate.alias(name) for name, measure in totals.items()]
    )
    group_totals = partial_totals.withColumns(
        {
            name: measure.merge(name).over(Window.partitionBy(*key))
            for name, measure in totals.items()
        }
    )
    return salted.join(group_totals, [*key, "_salt"]).drop("_salt")


def salted_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    salt_by: str,
    max_rows: int = 0,
) -> DataFrame:
    """Inner join ``rows`` with a ``lookup`` table of any size that has few rows per key.

    Pass ``max_rows``, an upper bound on the number of ``rows``, to scale the task and salt counts to the input.
    """
    num_tasks = estimate_task_count(rows.sparkSession, max_rows)
    salted = _with_salt(rows, salt_by, num_tasks)
    salted_lookup = salted.select(*key, "_salt").distinct().join(lookup, list(key))
    if num_tasks > 1:
        salted, salted_lookup = (
            side.repartition(num_tasks, *key, "_salt")
            for side in (salted, salted_lookup)
        )
    return salted.join(salted_lookup, [*key, "_salt"]).drop("_salt")


def _with_salt(rows: DataFrame, salt_by: str, min_salts: int = 1) -> DataFrame:
    num_salts = max(get_shuffle_partitions(rows.sparkSession), min_salts)
    return rows.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(num_salts)))
