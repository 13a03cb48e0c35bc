"""Archiving a message topic."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopwatch.sources.tables import Table
from shopwatch.sources.topics import Topic, read_topic
from shopwatch.streaming.queries import validate_trigger_interval
from shopwatch.streaming.upserts import start_dedup_by_id


def start_topic_archive(
    spark: SparkSession, topic: Topic, folder: str, *, every: str | None = None
) -> StreamingQuery:
    """Append every message of a topic to a table exactly once, unchanged and tagged with the topic name.

    Messages are deduplicated by partition and offset, regardless of their age or how often they are redelivered.
    Restarting with the same ``folder`` resumes the archive.
    """
    validate_trigger_interval(every)
    messages = read_topic(spark, topic, f"{folder}/_start").select(
        F.lit(topic.name).alias("topic"), "*"
    )
    return start_dedup_by_id(
        messages, ["partition_no", "msg_offset"], Table(spark, folder), every=every
    )
