"""Tests for feed reads, table writes and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shopwatch.session import (
    broadcast_if_small,
    materialize,
    new_run_dir,
    get_shared_dir,
)
from shopwatch.sources import tables
from shopwatch.sources.feeds import SchemaError, from_records, read_feed
from shopwatch.sources.files import FileSystem
from shopwatch.sources.tables import Table
from tests.support import get_physical_plan, collect_rows


def make_key_value_df(spark, *rows):
    return spark.createDataFrame(list(rows), "key INT, value STRING")


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_feed_round_trips_in_each_format(spark, tmp_path, file_format):
    receipts_df = from_records(
        spark, "receipt_events", [("a,b", "card", 5), ("页", None, None)]
    )
    receipts_df.write.format(file_format).save(f"{tmp_path}/feed")
    result_df = read_feed(
        spark, "receipt_events", f"{tmp_path}/feed", file_format=file_format
    )
    assert collect_rows(result_df) == [(1, "a,b", "card", 5), (2, "页", None, None)]


def test_schema_error_lists_missing_and_mistyped_columns(spark, tmp_path):
    spark.createDataFrame([], "seq BIGINT, tx_id INT, event_time BIGINT").write.parquet(
        f"{tmp_path}/feed"
    )
    with pytest.raises(
        SchemaError, match="tx_id is int, expected string; pay_channel is missing"
    ):
        read_feed(spark, "receipt_events", f"{tmp_path}/feed")


def test_append_is_idempotent_per_version(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    assert [
        table.append(make_key_value_df(spark, (version, "a")), version)
        for version in (0, 0, 1)
    ] == [True, False, True]
    assert collect_rows(table.read()) == [(0, "a"), (1, "a")]


def test_append_uses_constant_file_lookups_and_skips_empty_commits(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, str(tmp_path), key=["id"])
    lookups = []
    original_exists = FileSystem.exists
    monkeypatch.setattr(FileSystem, "list_names", None)
    monkeypatch.setattr(
        FileSystem,
        "exists",
        lambda fs, path: lookups[-1].append(path) or original_exists(fs, path),
    )
    for batch_id, row_count in enumerate([1] * 8 + [0]):
        lookups.append([])
        table.append(spark.range(0, row_count, 1, 1), batch_id)
    assert len(lookups[7]) == len(lookups[1])
    assert (
        len(Table(spark, str(tmp_path)).commits()) == len(list(tmp_path.iterdir())) == 8
    )


def test_replace_with_identical_rows_is_noop(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    assert table.replace(make_key_value_df(spark, (1, "a"), (1, "a"), (2, None)))
    assert not table.replace(make_key_value_df(spark, (2, None), (1, "a"), (1, "a")))
    assert len(list(tmp_path.iterdir())) == 1
    assert table.replace(make_key_value_df(spark, (3, "a"), (3, "a"), (2, None)))
    assert collect_rows(table.read()) == [(2, None), (3, "a"), (3, "a")]


def test_upsert_replaces_all_rows_for_matching_keys_and_triggers_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "_COMPACT_AFTER", 2)
    table = Table(spark, str(tmp_path), key=["key"])
    table.upsert(
        make_key_value_df(spark, (1, "a"), (1, "b"), (2, "a"), (None, "a")), "first"
    )
    table.upsert(make_key_value_df(spark, (1, "c"), (None, "c")), "second")
    table.upsert(make_key_value_df(spark, (3, "d")), "third")
    assert not table.upsert(make_key_value_df(spark, (1, "stale")), "first")
    assert collect_rows(table.read()) == [(None, "c"), (1, "c"), (2, "a"), (3, "d")]
    assert len(table.superseded()) == 2


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "_COMPACT_AFTER", 2)
    table = Table(spark, str(tmp_path), key=["id"])
    for label, row_count in {"load": 100_000, "first": 1, "second": 2}.items():
        table.upsert(spark.range(row_count).withColumn("label", F.lit(label)), label)
    assert collect_rows(table.read().groupBy("label").count()) == [
        ("load", 99_998),
        ("second", 2),
    ]
    assert not table.superseded()


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path), key=["id"])
    table.upsert(spark.range(2), "good")
    with pytest.raises(PySparkException):
        table.upsert(
            spark.range(0, 100, 1, 4).filter(F.assert_true(F.col("id") < 99).isNull()),
            "broken",
        )
    assert collect_rows(table.read()) == [(0,), (1,)]
    assert not table.has("broken")


@pytest.mark.parametrize(
    ("max_bytes", "join"), [(10**6, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_broadcast_respects_size_threshold(spark, max_bytes, join):
    assert join in get_physical_plan(
        spark.range(1000).join(broadcast_if_small(spark.range(50), max_bytes), "id")
    )


def test_intermediate_data_is_written_to_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    assert materialize(spark.range(3)).count() == 3
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert new_run_dir(spark, "job").startswith(f"{checkpoint_dir}/job-")


def test_cluster_requires_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=sc))
