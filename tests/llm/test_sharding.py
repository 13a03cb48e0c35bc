import zlib
from collections import Counter

import numpy
import pytest
from pyspark.sql import functions as F

from shopwatch.llm.queries import read_documents, shuffled_shards
from shopwatch.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.llm.corpora import collect_by_id, make_documents
from tests.support import get_physical_plan


def test_all_permutations_are_equally_likely(spark):
    samples = spark.range(12_000).select(fisher_yates(F.lit(4), F.col("id"))).collect()
    counts = Counter(tuple(row[0]) for row in samples)
    assert len(counts) == 24 and all(
        sorted(permutation) == [0, 1, 2, 3] for permutation in counts
    )
    # The 99.9th percentile of the chi-squared distribution with 23 degrees of freedom.
    assert sum((count - 500) ** 2 / 500 for count in counts.values()) < 49.7


@pytest.mark.parametrize("length", [1, 2, 3, 64, 50_000])
def test_fisher_yates_matches_in_place_shuffle(spark, length):
    swap_indices = (
        spark.range(length)
        .select(F.pmod(F.xxhash64(F.lit(5), "id"), F.col("id") + 1))
        .collect()
    )
    items = []
    for i, (j,) in enumerate(swap_indices):
        items.append(i)
        items[i], items[j] = items[j], items[i]
    assert (
        spark.range(1).select(fisher_yates(F.lit(length), F.lit(5))).first()[0]
        == numpy.argsort(items).tolist()
    )


@pytest.mark.parametrize(
    "text, limit", [(None, {"bucket_rows": 100}), ("same", {"bucket_bytes": 1000})]
)
def test_duplicate_rows_are_distributed_evenly_across_shards(spark, text, limit):
    docs = spark.range(6000).withColumns(
        {
            "doc_id": F.when(F.col("id") >= 2000, F.col("id")),
            "text": F.lit(text).cast("string"),
        }
    )
    assignments = collect_by_id(
        shuffle_into_shards(docs, 4, **limit), "shard", "slot", key="id"
    )
    assert sorted(assignments) == [
        (shard, slot) for shard in range(4) for slot in range(1500)
    ]
    duplicate_counts = Counter(shard for shard, _ in assignments[:2000])
    assert all(420 < duplicate_counts[shard] < 580 for shard in range(4))


def test_shuffle_is_balanced_and_depends_only_on_seed(spark):
    docs = spark.range(5003).select(
        F.col("id").alias("doc_id"), F.lit("same").alias("text")
    )

    def get_assignments(df, seed):
        return collect_by_id(
            shuffle_into_shards(df, 7, seed, bucket_rows=3), "shard", "slot"
        )

    baseline = get_assignments(docs, 1)
    sizes = Counter(shard for shard, _ in baseline)
    assert sorted(baseline) == [
        (shard, slot) for shard in range(7) for slot in range(sizes[shard])
    ]
    assert max(sizes.values()) - min(sizes.values()) == 1
    assert (
        abs(numpy.corrcoef(numpy.array(baseline).T, numpy.arange(5003))[2, :2]).max()
        < 0.05
    )
    assert (
        baseline == get_assignments(docs.repartition(5), 1) != get_assignments(docs, 2)
    )


def test_written_shards_contain_all_documents(spark, sample_dir):
    texts = [
        text.encode()
        for text in collect_by_id(read_documents(spark, sample_dir), "text")
    ]
    index = collect_by_id(
        shuffled_shards(spark, sample_dir), "size", "text_crc32", "shard"
    )
    assert [row[:2] for row in index] == [
        (len(text) + 1, zlib.crc32(text)) for text in texts
    ]
    assert {row[2] for row in index} == set(range(16))


def test_handles_fewer_rows_than_shards_without_python_udfs(spark, tmp_path):
    sharded_df = shuffle_into_shards(make_documents(spark, ["a", None, ""]))
    assert len(set(collect_by_id(sharded_df, "shard"))) == 3 and collect_by_id(
        sharded_df, "slot"
    ) == [0, 0, 0]
    assert "Python" not in get_physical_plan(sharded_df).replace(
        "applySchemaToPythonRDD", ""
    )
    assert write_shards(sharded_df.limit(0), str(tmp_path / "none")).count() == 0
