"""Helpers for applying a small Python or numpy function to the rows of each Spark partition via Arrow.

The function takes an iterator of tuples and yields tuples. Input and output rows are converted in chunks
of about a megabyte, so a task's memory use does not grow with its partition size.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence, Sized
from itertools import groupby
from operator import itemgetter

import pyarrow
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

PartitionFunction = Callable[[Iterator[tuple]], Iterable[tuple]]

_CHUNK_BYTES = 2**20
_ROW_OVERHEAD = 256


def map_rows(df: DataFrame, func: PartitionFunction, schema: str) -> DataFrame:
    """Apply ``func`` to each partition of ``df`` and return the rows it yields."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches):
        return _to_batches(
            func(_to_tuples(batch.columns for batch in batches)), arrow_schema
        )

    return df.mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    func: PartitionFunction,
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each ``key`` group, streaming the group's rows to it sorted by ``order_by``."""
    get_key = itemgetter(df.columns.index(key))

    def process_groups(rows):
        for _, group in groupby(rows, get_key):
            yield from func(group)

    return map_rows(
        df.repartition(key).sortWithinPartitions(key, *order_by), process_groups, schema
    )


def map_to_struct(func: PartitionFunction, schema: str, *columns: Column) -> Column:
    """Apply ``func`` to ``columns`` and return a struct column. ``func`` must yield exactly one tuple per input row."""
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def process_batches(batches: Iterator[pyarrow.Array]) -> Iterator[pyarrow.Array]:
        for batch in _to_batches(
            func(_to_tuples(struct_array.flatten() for struct_array in batches)),
            arrow_schema,
        ):
            yield batch.to_struct_array()

    input_struct = F.struct(
        *[column.alias(f"argument_{index}") for index, column in enumerate(columns)]
    )
    # The UDF is deterministic. Marking it otherwise only stops Spark from evaluating it again inside filters.
    return F.arrow_udf(process_batches, result_type).asNondeterministic()(input_struct)


def iter_chunks(
    rows: Iterable[tuple], chunk_size: int = _CHUNK_BYTES
) -> Iterator[list[tuple]]:
    """Yield lists of consecutive rows whose texts and arrays total about ``chunk_size`` elements."""
    chunk, size = [], 0
    for row in rows:
        chunk.append(row)
        size += _ROW_OVERHEAD + sum(
            len(value) for value in row if isinstance(value, Sized)
        )
        if size >= chunk_size:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _to_tuples(batches: Iterable[Sequence[pyarrow.Array]]) -> Iterator[tuple]:
    for columns in batches:
        n_rows = len(columns[0])
        chunk_rows = max(
            1, n_rows * _CHUNK_BYTES // (1 + sum(column.nbytes for column in columns))
        )
        for start in range(0, n_rows, chunk_rows):
            yield from zip(
                *[column.slice(start, chunk_rows).to_pylist() for column in columns]
            )


def _to_batches(
    rows: Iterable[tuple], schema: pyarrow.Schema
) -> Iterator[pyarrow.RecordBatch]:
    for chunk in iter_chunks(rows):
        columns = [
            pyarrow.array(values, field.type)
            for values, field in zip(zip(*chunk), schema, strict=True)
        ]
        yield pyarrow.RecordBatch.from_arrays(columns, schema=schema)
