"""Message topics backed by Kafka, or by a Parquet directory when no broker is available.

Both backends expose ``partition_no``, ``msg_offset``, ``appended_at`` and ``line``. Kafka requires the
``spark-sql-kafka-0-10`` package on the classpath.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwatch.session import broadcast_if_small
from shopwatch.sources.feeds import read_topic_files
from shopwatch.sources.tables import Table

# Default topic and consumer group for behavior lines.
DEFAULT_TOPIC = "hotItems"
DEFAULT_GROUP = "consumer-group"


@dataclass(frozen=True)
class Topic:
    """Configuration for a topic backed by Kafka brokers (``servers``) or a directory (``folder``).

    ``start`` sets the starting offsets for a new consumer; a restarted one resumes from its checkpoint.
    ``options``, such as ``kafka.sasl.mechanism`` or ``maxOffsetsPerTrigger``, are passed unchanged to
    Spark's Kafka connector, or to the file source for a file-backed topic.
    A directory may hold multiple topics. Messages stored without a ``topic`` belong to all of them.
    """

    name: str = DEFAULT_TOPIC
    servers: str | None = None
    folder: str | None = None
    group: str = DEFAULT_GROUP
    start: str = "latest"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if bool(self.servers) == bool(self.folder):
            raise ValueError("give a topic either servers or a folder")
        if not self.name:
            raise ValueError("a topic needs a name")
        if self.start not in ("earliest", "latest"):
            raise ValueError(
                f"start must be 'earliest' or 'latest', got {self.start!r}"
            )

    def consumer_options(self) -> dict[str, str]:
        """Return options for Spark's Kafka source."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "kafka.group.id": self.group,
            "startingOffsets": self.start,
            **self.options,
        }

    def producer_options(self) -> dict[str, str]:
        """Return options for Spark's Kafka sink. Writes wait for acknowledgment from all in-sync replicas."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            **self.options,
        }


def read_topic(spark: SparkSession, topic: Topic, checkpoint_dir: str) -> DataFrame:
    """Read a topic as a stream. File-backed topics save their ``latest`` starting offsets in ``checkpoint_dir``."""
    if topic.servers:
        return from_kafka_records(
            spark.readStream.format("kafka").options(**topic.consumer_options()).load()
        )
    in_topic = F.coalesce(F.col("topic") == topic.name, F.lit(True))
    messages = (
        read_topic_files(spark, topic.folder, topic.options, streaming=True)
        .filter(in_topic)
        .drop("topic")
    )
    if topic.start == "earliest":
        return messages
    start_offsets = Table(spark, f"{checkpoint_dir}/start_offsets")
    existing_df = read_topic_files(spark, topic.folder, {}).filter(in_topic)
    start_offsets.append(
        existing_df.groupBy("partition_no").agg(
            F.max("msg_offset").alias("last_skipped")
        ),
        batch=0,
    )
    is_after_start = F.coalesce(
        F.col("msg_offset") > F.col("last_skipped"), F.lit(True)
    )
    joined_df = messages.join(
        broadcast_if_small(start_offsets.read()), "partition_no", "left"
    )
    return joined_df.filter(is_after_start).drop("last_skipped")


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the message schema, decoding values as UTF-8."""
    return records.select(
        F.col("partition").cast("bigint").alias("partition_no"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("appended_at"),
        F.col("value").cast("string").alias("line"),
    )


def to_kafka_records(lines: DataFrame) -> DataFrame:
    """Convert each non-null line to a keyless record for Spark's Kafka sink."""
    return lines.filter(F.col("line").isNotNull()).select(
        F.lit(None).cast("string").alias("key"), F.col("line").alias("value")
    )


def publish_lines(lines: DataFrame, topic: Topic) -> None:
    """Publish each non-null line unchanged as a keyless message, blocking until all are written.

    This is not idempotent on either backend: republishing the same lines creates duplicate messages.
    """
    records = to_kafka_records(lines)
    if topic.servers:
        records.write.format("kafka").options(**topic.producer_options()).save()
        return
    table = Table(lines.sparkSession, topic.folder)
    version = len(table.commits())
    topic_offset = F.when(F.col("topic") == topic.name, F.col("msg_offset"))
    next_offset = (
        table.read().agg(F.coalesce(F.max(topic_offset) + 1, F.lit(0))).first()[0]
        if version
        else 0
    )
    messages = records.select(
        F.lit(topic.name).alias("topic"),
        F.spark_partition_id().cast("bigint").alias("partition_no"),
        (F.monotonically_increasing_id() + next_offset).alias("msg_offset"),
        F.current_timestamp().alias("appended_at"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("line"),
    )
    table.append(messages, version)
