"""Tests for publishing to topics and ranking their messages, using a directory as a fake broker."""

from datetime import datetime

import pytest

from shopwatch.plans.feeds.archive import start_topic_archive
from shopwatch.plans.items.topic import run_topic_ranking, start_streaming_ranking
from shopwatch.sources.feeds import from_records
from shopwatch.sources.tables import Table
from shopwatch.sources.topics import (
    Topic,
    from_kafka_records,
    publish_lines,
    to_kafka_records,
)
from tests.odd_data import START
from tests.support import LandingFolder, collect_rows, collect_table_rows

TUMBLING = {"window": "5 minutes", "slide": "5 minutes"}


def make_message(offset, item_id, seconds):
    return 0, offset, datetime(2025, 3, 4), f"1,{item_id},1,pv,{START + seconds}"


def test_broker_settings_map_to_connector_options():
    options = {"kafka.security.protocol": "SSL", "maxOffsetsPerTrigger": "500"}
    topic = Topic(
        "views",
        servers="broker.invalid:9092",
        group="rankers",
        start="earliest",
        options=options,
    )
    assert topic.consumer_options() == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "views",
        "kafka.group.id": "rankers",
        "startingOffsets": "earliest",
        **options,
    }
    assert topic.producer_options().items() >= {"topic": "views", **options}.items()


@pytest.mark.parametrize(
    "settings",
    [{}, {"servers": "a:1", "folder": "b"}, {"folder": "b", "start": "middle"}],
)
def test_rejects_invalid_topic_config(settings):
    with pytest.raises(ValueError):
        Topic(**settings)


def test_lines_round_trip_through_kafka_records(spark):
    sent_df = to_kafka_records(
        from_records(spark, "behavior_lines", [(" 页 ",), ("",), (None,)])
    )
    received_df = sent_df.selectExpr(
        "0 AS partition", "0L AS offset", "now() AS timestamp", "binary(value) AS value"
    )
    assert collect_rows(from_kafka_records(received_df), "line") == [("",), (" 页 ",)]


def test_republishing_appends_new_messages(spark, tmp_path):
    for _ in range(2):
        publish_lines(
            from_records(spark, "behavior_lines", [("a",), ("a",)]),
            Topic(folder=str(tmp_path)),
        )
    assert (
        len(
            set(
                collect_table_rows(
                    Table(spark, str(tmp_path)), "partition_no", "msg_offset"
                )
            )
        )
        == 4
    )


def test_message_redelivered_after_restart_is_counted_once(spark, tmp_path):
    source = LandingFolder(tmp_path, "behavior_topic")
    topic = Topic(folder=str(source.path), start="earliest")
    source.deliver(
        [make_message(0, 7, 0), make_message(0, 7, 0), make_message(1, 7, 0)]
    )
    run_topic_ranking(spark, topic, f"{tmp_path}/out", **TUMBLING)
    source.deliver([make_message(1, 7, 0), make_message(2, 7, 0)])
    output = run_topic_ranking(spark, topic, f"{tmp_path}/out", finish=True, **TUMBLING)
    assert collect_rows(output.read(), "item_id", "view_count") == [(7, 3)]


def test_streaming_ranking_starts_at_latest_offset_and_routes_late_views_to_side_output(
    spark, tmp_path
):
    source = LandingFolder(tmp_path, "behavior_topic")
    source.deliver([make_message(0, 1, 0)])
    topic = Topic(folder=str(source.path))
    streaming_job = start_streaming_ranking(
        spark, topic, f"{tmp_path}/out", every="100 milliseconds", **TUMBLING
    )
    try:
        for messages in (
            [make_message(1, 2, 0), make_message(2, 3, 301)],
            [make_message(3, 4, 10), make_message(4, 5, 601)],
        ):
            source.deliver(messages)
            streaming_job.catch_up()
        assert streaming_job.ranking.isActive
    finally:
        streaming_job.stop()
    assert collect_rows(streaming_job.written.read(), "item_id") == [(2,), (3,)]
    assert collect_table_rows(
        streaming_job.written.table("late/behavior_lines"), "msg_offset"
    ) == [(3,)]


def test_archive_stores_each_subscribed_message_once_regardless_of_age(spark, tmp_path):
    source = LandingFolder(tmp_path, "behavior_topic")
    old_message = (1, 0, datetime(2025, 2, 1), None)
    publish_lines(
        from_records(spark, "access_lines", [("other",)]).coalesce(1),
        Topic("log", folder=str(source.path)),
    )
    topic = Topic(
        folder=str(source.path), start="earliest", options={"maxFilesPerTrigger": "1"}
    )
    for batches in ([[make_message(0, 7, 0)]], [[old_message], [old_message]]):
        for messages in batches:
            source.deliver(messages)
        query = start_topic_archive(spark, topic, f"{tmp_path}/archive")
        query.awaitTermination()
    assert query.lastProgress.batchId == 3
    assert collect_table_rows(
        Table(spark, f"{tmp_path}/archive"),
        "topic",
        "partition_no",
        "msg_offset",
        "line",
    ) == [
        ("hotItems", 0, 0, make_message(0, 7, 0)[-1]),
        ("hotItems", 1, 0, None),
    ]
