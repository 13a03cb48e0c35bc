"""Streaming upserts and deduplication without a watermark.

Spark's state store keeps one entry per key. For upserts and full-row deduplication, each task
pre-aggregates its rows before the shuffle, so a hot key does not overload a single task.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shopwatch.sources.tables import Table
from shopwatch.streaming.queries import start_query


def start_upserts(
    aggregated_df: DataFrame,
    table: Table,
    *,
    revise: Callable[[DataFrame], DataFrame] = lambda df: df,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the groups updated by each micro-batch into a keyed table.

    The aggregation has no watermark, so no row is ever late and Spark's state keeps one entry per
    group. ``revise`` transforms the updated groups into the rows to write.
    """
    return _start_append_query(aggregated_df, revise, table, every)


def start_distinct(
    records: DataFrame, table: Table, *, every: str | None = None
) -> StreamingQuery:
    """Append each distinct record to ``table`` once, in the micro-batch where it first appears."""

    def deduplicate_batches(
        batches: Iterator[pyarrow.RecordBatch],
    ) -> Iterator[pyarrow.RecordBatch]:
        for batch in batches:
            groups = pyarrow.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    # On a stream, dropDuplicates alone would shuffle every copy of a record to the same task.
    return start_dedup_by_id(
        records.mapInArrow(deduplicate_batches, records.schema),
        records.columns,
        table,
        every=every,
    )


def start_dedup_by_id(
    records: DataFrame,
    id_cols: Sequence[str],
    table: Table,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Append the first record per ``id_cols`` value to ``table``. State holds only the IDs and never expires."""
    return _start_append_query(
        records.dropDuplicates(list(id_cols)), lambda df: df, table, every
    )


def _start_append_query(
    stream_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    table: Table,
    every: str | None,
) -> StreamingQuery:
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # The output is already written, but Spark only commits its state if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.append(transform(batch_df), batch_id)

    return start_query(
        stream_df, write_batch, f"{table.path}/_checkpoint", mode="update", every=every
    )
