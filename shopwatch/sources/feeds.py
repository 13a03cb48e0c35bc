"""Schemas and batch and streaming readers for the shop's data feeds."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType, TimestampNTZType, TimestampType

from shopwatch.sources.files import FileSystem

# `seq` is assigned at ingestion: it is unique within a feed and breaks ties between equal timestamps.
# `event_time` and `review_time` are epoch seconds.
SCHEMAS = {
    "behavior_events": (
        "seq BIGINT, user_id BIGINT, item_id BIGINT, category_id INT, behavior STRING, event_time BIGINT"
    ),
    "behavior_lines": "seq BIGINT, line STRING",
    "behavior_topic": "partition_no BIGINT, msg_offset BIGINT, appended_at TIMESTAMP, line STRING",
    "access_events": "seq BIGINT, ip STRING, user_name STRING, event_time_ms BIGINT, http_method STRING, url STRING",
    "access_lines": "seq BIGINT, line STRING",
    "app_requests": "seq BIGINT, event_time_ms BIGINT, url STRING",
    "login_events": "seq BIGINT, user_id BIGINT, ip STRING, event_type STRING, event_time BIGINT",
    "account_reviews": "seq BIGINT, user_id BIGINT, verdict STRING, review_time BIGINT",
    "order_events": "seq BIGINT, order_id BIGINT, event_type STRING, tx_id STRING, event_time BIGINT",
    "receipt_events": "seq BIGINT, tx_id STRING, pay_channel STRING, event_time BIGINT",
    "events": "event_id BIGINT, ts TIMESTAMP, user_id BIGINT, event_type STRING, value DOUBLE",
    "orders": "o_orderkey BIGINT, o_orderstatus STRING, o_orderdate TIMESTAMP",
    "lineitem": "l_orderkey BIGINT, l_returnflag STRING, l_shipdate TIMESTAMP",
}
TEXT_FEEDS = ("behavior_lines", "access_lines")
FORMATS = ("parquet", "orc", "json", "csv", "text")

# Sort order of events within a key, for feeds with timestamps in seconds.
EVENT_ORDER = ("event_time", "seq")


class SchemaError(ValueError):
    """Raised when a required feed column is missing from stored data or has the wrong type."""


def get_schema(feed: str) -> StructType:
    """Return the schema that jobs require of a feed. Stored data may have extra columns."""
    if feed not in SCHEMAS:
        raise ValueError(f"unknown feed {feed!r}; choose from {', '.join(SCHEMAS)}")
    return StructType.fromDDL(SCHEMAS[feed])


def validate_schema(actual_schema: StructType, feed: str) -> None:
    """Raise :class:`SchemaError` unless ``actual_schema`` has the feed's columns with the expected types."""
    actual_types = {
        field.name: _normalize_type(field.dataType) for field in actual_schema
    }
    mismatches = [
        f"{field.name} is {actual_types[field.name].simpleString() if field.name in actual_types else 'missing'}"
        f", expected {field.dataType.simpleString()}"
        for field in get_schema(feed)
        if actual_types.get(field.name) != field.dataType
    ]
    if mismatches:
        raise SchemaError(f"{feed}: {'; '.join(mismatches)}")


def read_feed(
    spark: SparkSession,
    feed: str,
    path: str,
    *,
    streaming: bool = False,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a file or directory with the feed's schema. A streaming read also picks up new files.

    Parquet and ORC data is validated against the schema first, since a missing column would otherwise
    be read as null. Timestamps stored without a time zone are read as UTC.
    """
    if file_format not in FORMATS or (file_format == "text" and feed not in TEXT_FEEDS):
        raise ValueError(f"cannot read {feed} from {file_format!r} files")
    if file_format == "text":
        return read_lines(spark, path, streaming=streaming)
    if file_format in ("parquet", "orc"):
        _validate_stored_schema(spark, feed, path, file_format, may_be_empty=streaming)
    schema = get_schema(feed)
    return _load(spark, path, file_format, schema, streaming).select(*schema.names)


def read_lines(spark: SparkSession, path: str, *, streaming: bool = False) -> DataFrame:
    """Read plain text as one row per line. ``seq`` is null, and ``source_file`` records each line's origin."""
    return _load(
        spark, path, "text", StructType.fromDDL("value STRING"), streaming
    ).select(
        F.lit(None).cast("bigint").alias("seq"),
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("source_file"),
    )


def read_topic_files(
    spark: SparkSession,
    path: str,
    options: Mapping[str, str],
    *,
    streaming: bool = False,
) -> DataFrame:
    """Read messages from Parquet, including a ``topic`` column that is null for files without one."""
    _validate_stored_schema(spark, "behavior_topic", path, "parquet", may_be_empty=True)
    return _load(
        spark,
        path,
        "parquet",
        get_schema("behavior_topic").add("topic", "string"),
        streaming,
        **options,
    )


def feed_path(data_dir: str, feed: str) -> str:
    """Return the path of a feed's Parquet file or directory under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{feed}.parquet"


def read_table(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read a feed from ``data_dir`` as a batch DataFrame."""
    return read_feed(spark, feed, feed_path(data_dir, feed))


def read_stream(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read a feed from ``data_dir`` as a stream. Existing data arrives in a single micro-batch."""
    return read_feed(spark, feed, feed_path(data_dir, feed), streaming=True)


def from_records(
    spark: SparkSession, feed: str, records: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from in-memory records, adding ``seq`` in input order if the feed has that column."""
    schema = get_schema(feed)
    if schema.names[0] != "seq":
        return spark.createDataFrame([tuple(record) for record in records], schema)
    return spark.createDataFrame(
        [(seq, *record) for seq, record in enumerate(records, start=1)], schema
    )


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``."""
    for name in columns:
        df = df.filter(F.col(name).isNotNull())
    return df


def _normalize_type(data_type: DataType) -> DataType:
    return TimestampType() if isinstance(data_type, TimestampNTZType) else data_type


def _validate_stored_schema(
    spark: SparkSession, feed: str, path: str, file_format: str, may_be_empty: bool
) -> None:
    try:
        actual_schema = spark.read.format(file_format).load(path).schema
    except AnalysisException as error:
        if may_be_empty and error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return
        raise
    validate_schema(actual_schema, feed)


def _load(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType,
    streaming: bool,
    /,
    **options: str,
) -> DataFrame:
    reader = (
        (spark.readStream if streaming else spark.read)
        .format(file_format)
        .schema(schema)
        .options(**options)
    )
    if file_format in ("csv", "json"):
        reader = reader.option("mode", "FAILFAST")
    if not streaming:
        return reader.load(path)
    if FileSystem(spark).is_file(path):
        # The streaming file source requires a directory or glob, so express a single file as a glob.
        parent_dir, separator, filename = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{filename}}}"
    return reader.option("recursiveFileLookup", "true").load(path)
