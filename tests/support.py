"""Helpers for writing test feeds and comparing results."""

import itertools
import math
from pathlib import Path

import duckdb
import numpy
import pyarrow
import pyarrow.parquet

from shopwatch.sources.feeds import SCHEMAS, read_feed

_ARROW_TYPES = {
    "BIGINT": pyarrow.int64(),
    "INT": pyarrow.int32(),
    "DOUBLE": pyarrow.float64(),
    "STRING": pyarrow.string(),
    "TIMESTAMP": pyarrow.timestamp("us"),
}


def write_feed(path, feed, rows):
    """Atomically write tuples to a single Parquet file using the feed's schema."""
    fields = [column.split() for column in SCHEMAS[feed].split(", ")]
    columns = {
        name: pyarrow.array([row[i] for row in rows], _ARROW_TYPES[dtype])
        for i, (name, dtype) in enumerate(fields)
    }
    temp_path = Path(path).with_name(f"_{Path(path).name}")
    pyarrow.parquet.write_table(pyarrow.table(columns), temp_path)
    temp_path.rename(path)


class LandingFolder:
    """A landing directory that receives a feed one file at a time."""

    def __init__(self, parent, feed):
        self.feed = feed
        self.path = Path(parent) / f"{feed}.parquet"
        self.path.mkdir(parents=True)
        self._files = itertools.count()
        self._seq = itertools.count(1)

    def deliver(self, rows):
        write_feed(self.path / f"part-{next(self._files)}.parquet", self.feed, rows)

    def add(self, *records):
        """Prepend an auto-incrementing ``seq`` to each record and write them to a new file."""
        self.deliver([(next(self._seq), *record) for record in records])

    def stream(self, spark):
        return read_feed(spark, self.feed, str(self.path), streaming=True)


def run_sql(statement, data_dir):
    """Run a DuckDB statement over the feeds in ``data_dir`` and return its column names and rows."""
    with duckdb.connect(config={"threads": 2}) as conn:
        for feed in (*SCHEMAS, "documents", "embeddings"):
            path = Path(data_dir) / f"{feed}.parquet"
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(feed)
        result = conn.sql(statement)
        return result.columns, result.fetchall()


def read_rows(data_dir, feed):
    """Read a stored feed's rows as dictionaries."""
    return pyarrow.parquet.read_table(Path(data_dir) / f"{feed}.parquet").to_pylist()


def collect_rows(df, *columns):
    """Collect a DataFrame's rows as a sorted list of tuples."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def collect_table_rows(table, *columns):
    """Collect a table's rows, or return an empty list if it has no commits yet."""
    return collect_rows(table.read(), *columns) if table.commits() else []


def get_physical_plan(df):
    """Return the physical plan as text. ``explain`` prints to stdout, which cannot be captured per thread."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def sort_rows(rows):
    def sort_key(row):
        return [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected):
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected):
        assert all(map(_same_value, got, wanted)), f"{got} != {wanted}"


def assert_matches_sql(df, statement, data_dir):
    columns, expected = run_sql(statement, data_dir)
    assert df.columns == columns
    assert_same_rows(collect_rows(df), expected)
    return len(expected)


def exact_page_rank(edges, damping):
    """Compute exact PageRank by solving the linear system for the stationary distribution."""
    nodes = {
        node: index
        for index, node in enumerate({node for edge in edges for node in edge[:2]})
    }
    coefficients = numpy.eye(len(nodes))
    for source, target, weight in edges:
        coefficients[nodes[target], nodes[source]] -= damping * weight
    scores = numpy.linalg.solve(coefficients, numpy.ones(len(nodes)))
    return dict(zip(nodes, scores / scores.sum()))


def uncommit_last_batch(checkpoint):
    """Delete the latest checkpoint commit to simulate a crash just before the last micro-batch commits."""
    commits_dir = Path(checkpoint) / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def _same_value(got, wanted):
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
