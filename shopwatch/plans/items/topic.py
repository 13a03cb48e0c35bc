"""Hot item ranking over a message topic, and the loader that publishes to the topic.

Messages can be redelivered at any time, so the job has two stages: the first deduplicates
messages into ``<folder>/messages``, and the second runs the standard ranking job on that table.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopwatch.plans.feeds.archive import start_topic_archive
from shopwatch.plans.items.jobs import hot_items
from shopwatch.session import new_run_dir
from shopwatch.sources.feeds import feed_path, from_records, read_feed, read_table
from shopwatch.sources.files import FileSystem
from shopwatch.sources.tables import JobFolder, Table
from shopwatch.sources.topics import Topic, publish_lines
from shopwatch.streaming.jobs import EventTimeJob
from shopwatch.streaming.queries import await_all, validate_trigger_interval


@dataclass(frozen=True)
class StreamingRanking:
    """Handle to the running ingestion and ranking queries and their output folder."""

    intake: StreamingQuery
    ranking: StreamingQuery
    written: JobFolder

    def catch_up(self) -> None:
        """Block until all messages currently in the topic have been processed."""
        self.intake.processAllAvailable()
        self.ranking.processAllAvailable()

    def wait(self) -> None:
        """Block until the job is stopped. If a stage fails, stop the other and raise its error."""
        await_all(self.intake, self.ranking)

    def stop(self) -> None:
        """Stop both stages. Restarting with the same folder resumes them."""
        self.intake.stop()
        self.ranking.stop()


def run_topic_ranking(
    spark: SparkSession,
    topic: Topic,
    folder: str,
    *,
    finish: bool = False,
    echo: bool = False,
    **settings: object,
) -> JobFolder:
    """Run the ranking on the currently available messages. ``settings`` are passed to :func:`hot_items`."""
    job = _build_ranking_job(spark, folder, settings)
    start_topic_archive(spark, topic, f"{folder}/messages").awaitTermination()
    return job.run(folder, finish=finish, echo=echo)


def start_streaming_ranking(
    spark: SparkSession,
    topic: Topic,
    folder: str,
    *,
    every: str = "5 seconds",
    echo: bool = False,
    **settings: object,
) -> StreamingRanking:
    """Start a long-running ranking job on a topic. Late views are written to ``late/`` as they arrive."""
    validate_trigger_interval(every)
    job = _build_ranking_job(spark, folder, settings)
    ranking_query = job.start(folder, every=every, echo=echo)
    try:
        ingest_query = start_topic_archive(
            spark, topic, f"{folder}/messages", every=every
        )
        return StreamingRanking(ingest_query, ranking_query, job.written(folder))
    except Exception:
        ranking_query.stop()
        raise


def hot_items_topic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hot items from a stored topic, deduplicating redelivered messages."""
    topic = Topic(folder=feed_path(data_dir, "behavior_topic"), start="earliest")
    return run_topic_ranking(
        spark,
        topic,
        new_run_dir(spark, "hot_items_topic"),
        finish=True,
        on_error="quarantine",
    ).read()


def topic_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the behavior lines to a file-backed topic and read the messages back."""
    topic = Topic(folder=new_run_dir(spark, "topic"))
    publish_lines(read_table(spark, data_dir, "behavior_lines"), topic)
    return (
        Table(spark, topic.folder)
        .read()
        .select("topic", "msg_key", F.col("line").alias("msg_value"))
    )


def _build_ranking_job(
    spark: SparkSession, folder: str, settings: dict[str, object]
) -> EventTimeJob:
    # Build the job on an empty DataFrame to validate the settings before creating the folder.
    hot_items(from_records(spark, "behavior_topic", []), **settings)
    FileSystem(spark).make_folder(f"{folder}/messages")
    return hot_items(
        read_feed(spark, "behavior_topic", f"{folder}/messages", streaming=True),
        **settings,
    )
