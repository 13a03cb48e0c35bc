"""Partition the pairwise comparisons within arbitrarily large groups into tiles of bounded size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwatch.llm.steps import Store, salted_join


def assign_tiles(
    members: DataFrame,
    group_key: str,
    subgroup_key: str,
    store: Store,
    slice_rows: int,
    min_members: int = 2,
) -> DataFrame:
    """Replicate each member, identified by ``doc``, to the tiles that compare it with the rest of its group.

    A large group is split into slices of about ``slice_rows`` rows. A ``tile`` holds the slices ``low`` and
    ``high`` and covers the pairs across them, or within the slice if they are the same; each row carries
    its own ``slice``. Members with the same ``subgroup_key`` need no comparison. A group's largest (hot)
    subgroup gets dedicated slices that are never paired with each other, so a large set of duplicates
    costs only linear work.
    """
    count = F.col("count")
    size = F.col("size")
    largest = F.col("largest")
    group_stats = store(
        members.groupBy(group_key, subgroup_key)
        .count()
        .groupBy(group_key)
        .agg(
            F.sum(count).alias("size"),
            F.max(F.struct(count, subgroup_key)).alias("largest"),
        )
        .filter((size > largest["count"]) & (size >= min_members))
        .withColumn("count", size)
    )
    n_mixed = F.ceil((size - largest["count"]) / slice_rows)
    n_hot = F.when(size > slice_rows, F.ceil(largest["count"] / slice_rows)).otherwise(
        0
    )
    is_hot = (n_hot > 0) & (F.col(subgroup_key) == largest[subgroup_key])
    doc_hash = F.xxhash64("doc")
    slice_pair = F.least("slice", "other").alias("low"), F.greatest(
        "slice", "other"
    ).alias("high")
    return (
        salted_join(members, group_stats, group_key, "doc")
        .withColumn(
            "slice",
            F.when(is_hot, n_mixed + F.pmod(doc_hash, n_hot)).otherwise(
                F.pmod(doc_hash, n_mixed)
            ),
        )
        .withColumn(
            "other",
            F.explode(
                F.sequence(F.lit(0), n_mixed + F.when(is_hot, 0).otherwise(n_hot) - 1)
            ),
        )
        .select(
            F.struct(group_key, *slice_pair).alias("tile"),
            "slice",
            *members.drop(group_key).columns
        )
    )
