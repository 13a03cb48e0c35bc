"""Seeded two-pass shuffle of a whole corpus into shards with equal row counts, without Python UDFs.

The first pass distributes the rows uniformly into buckets that fit in memory. The second applies a
Fisher-Yates shuffle to each bucket. Concatenating the buckets gives a uniform permutation of the
corpus (Rao 1961, Sandelius 1962), which is then split into shards.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopwatch.llm.documents import unused_column_name, text_bytes
from shopwatch.session import broadcast_if_small, materialize

# Bucket offsets use a two-level prefix sum: within each of this many ranges, then across the ranges.
_NUM_RANGES = 1024
# Give even a small corpus enough buckets to balance the load across tasks.
_MIN_BUCKETS = 1024


def shuffle_into_shards(
    docs: DataFrame,
    shards: int = 16,
    seed: int = 0,
    bucket_bytes: int = 16 * 2**20,
    bucket_rows: int = 2**14,
) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous, zero-based ``slot`` in it. Shard sizes differ by at most one row.

    On average, a bucket holds at most ``bucket_bytes`` of text and ``bucket_rows`` rows. Every row gets
    its own slot, including rows with a null id or a null, empty or very long text. Rows with the same
    id and text share a bucket; if they would overflow it, they are salted by their position in the input.
    Apart from those rows, the order depends only on the data and the parameters, not on partitioning.
    Empty input gives empty output. Other columns are preserved unless their names match an output column.
    """
    if min(shards, bucket_bytes, bucket_rows) < 1:
        raise ValueError("shards, bucket_bytes and bucket_rows must be positive")
    bucket, rank, layout, position = (
        unused_column_name(docs, name) for name in ("bucket", "rank", "layout", "place")
    )
    hashed = docs.withColumn(rank, F.xxhash64(F.lit(seed), "doc_id", "text"))
    key_stats = materialize(_count_rows_and_bytes(hashed, rank))
    is_hot = (F.col("count") > bucket_rows) | (
        (F.col("count") > 1) & (F.col("size") > bucket_bytes)
    )
    n_rows, size, n_hot = key_stats.agg(
        F.ifnull(F.sum("count"), F.lit(0)), F.sum("size"), F.count_if(is_hot)
    ).first()
    n_buckets = max(
        _MIN_BUCKETS,
        math.ceil(n_rows / bucket_rows),
        math.ceil((size or 0) / bucket_bytes),
    )
    if n_hot:
        hot_keys = broadcast_if_small(key_stats.filter(is_hot).select(rank))
        # Materialize, because a retried task might assign different row ids.
        salted = materialize(
            hashed.join(hot_keys, rank, "semi").withColumn(
                rank, F.xxhash64(rank, F.monotonically_increasing_id())
            )
        )
        hashed = hashed.join(hot_keys, rank, "anti").union(salted)
        key_stats = key_stats.filter(~is_hot).union(_count_rows_and_bytes(salted, rank))

    counts = key_stats.groupBy(F.pmod(rank, F.lit(n_buckets)).alias("bucket")).agg(
        F.sum("count").alias("count")
    )
    permutation = fisher_yates(F.col("count"), F.xxhash64(F.lit(seed), "bucket")).alias(
        "places"
    )
    # Co-partition with the rows, so that each permutation is computed by the task that holds its bucket.
    bucket_offsets = _with_offsets(counts, n_buckets).repartition("bucket")
    layouts = bucket_offsets.select("bucket", F.struct("offset", permutation)).toDF(
        bucket, layout
    )
    return (
        hashed.withColumn(bucket, F.pmod(rank, F.lit(n_buckets)))
        .withColumn(
            rank,
            F.row_number().over(Window.partitionBy(bucket).orderBy(rank, "doc_id")),
        )
        # Force a sort-merge join: Spark cannot estimate the size of the permutations and might broadcast them.
        .join(layouts.hint("merge"), bucket)
        .withColumn(
            position,
            F.col(layout)["offset"]
            + F.element_at(F.col(layout)["places"], F.col(rank)),
        )
        .withColumn("shard", F.expr(f"int({position} * {shards} DIV {max(n_rows, 1)})"))
        .withColumn(
            "slot",
            F.expr(f"{position} - (shard * {n_rows}L + {shards - 1}) DIV {shards}"),
        )
        .drop(bucket, rank, layout, position)
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitioned by shard to a new ``path``, with each file sorted by slot, and read it back."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)


def fisher_yates(length: Column, seed: Column) -> Column:
    """Return the final position of each of ``length`` items after an inside-out Fisher-Yates shuffle.

    SQL arrays are immutable, so the swaps are traced by pointer jumping instead, in O(n log n) time. Swap k
    consists of two moves: move 2k takes item k to a random position, and move 2k + 1 takes the displaced item
    to position k. An item stays put until a later swap picks its position, then follows that swap's second move.
    """
    n_moves = 2 * length.cast("bigint")

    def get_target(move: Column) -> Column:
        swap = F.shiftright(move, 1)
        return (
            F.when(move % 2 == 0, F.pmod(F.xxhash64(seed, swap), swap + 1))
            .otherwise(swap)
            .cast("int")
        )

    def with_target(move: Column) -> Column:
        return F.struct(get_target(move).alias("place"), move.alias("move"))

    def with_successor(current: Column, lead: Column) -> Column:
        successor = F.when(
            lead["place"] == current["place"], lead["move"].bitwiseOR(1)
        ).otherwise(current["move"])
        return F.struct(current["move"].alias("move"), successor.alias("onward"))

    def jump_pointers(successors: Column, _: Column) -> Column:
        return F.transform(successors, lambda move: F.get(successors, move.cast("int")))

    moves = F.sort_array(F.transform(F.sequence(F.lit(0), n_moves - 1), with_target))
    successors = F.sort_array(
        F.zip_with(moves, F.slice(moves, 2, n_moves.cast("int")), with_successor)
    )["onward"]
    final_moves = F.aggregate(
        F.sequence(F.lit(1), F.ceil(F.log2(n_moves))), successors, jump_pointers
    )
    return F.transform(F.filter(final_moves, lambda _, move: move % 2 == 0), get_target)


def _count_rows_and_bytes(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(
        F.count("*").alias("count"), F.sum(F.octet_length(text_bytes())).alias("size")
    )


def _with_offsets(counts: DataFrame, n_buckets: int) -> DataFrame:
    count = F.col("count")
    counts = counts.withColumn(
        "range", F.expr(f"bucket * {_NUM_RANGES} DIV {n_buckets}")
    )
    ranges = counts.groupBy("range").agg(F.sum(count).alias("count"))
    range_starts = ranges.select(
        "range", (F.sum(count).over(Window.orderBy("range")) - count).alias("start")
    )
    offset_in_range = (
        F.sum(count).over(Window.partitionBy("range").orderBy("bucket")) - count
    )
    return counts.join(F.broadcast(range_starts), "range").withColumn(
        "offset", F.col("start") + offset_in_range
    )
