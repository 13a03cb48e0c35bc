import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shopwatch.operators.ordering import MIN_SLICE_ROWS_CONF
from shopwatch.session import SESSION_SETTINGS, materialize
from shopwatch.sources.feeds import SCHEMAS
from tests.odd_data import make_edge_case_feeds
from tests.support import write_feed


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*,2]")
        .config(map=SESSION_SETTINGS)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.checkpoint.dir", str(base_dir / "checkpoints"))
        # Force hot keys to be split into slices even though the test data is small.
        .config(MIN_SLICE_ROWS_CONF, "1")
        # Use a zone far from UTC to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


class DataFolders(dict):
    """Maps dataset names to directories, resolving sample dataset paths lazily."""

    def __missing__(self, scale):
        return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Return data directories by name: the sample datasets, edge-case feeds and empty feeds."""
    dirs = {}
    for name, feeds in {
        "odd": make_edge_case_feeds(),
        "empty": dict.fromkeys(SCHEMAS, []),
    }.items():
        dirs[name] = tmp_path_factory.mktemp(name)
        for feed, rows in feeds.items():
            write_feed(dirs[name] / f"{feed}.parquet", feed, rows)
    return DataFolders({name: str(path) for name, path in dirs.items()})


@pytest.fixture(scope="session")
def started_cases():
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield pool, {}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(request, started_cases):
    """Run a function concurrently for all parametrized cases of this test and return the current case's result.

    On small data, planning dominates Spark query time, so running the cases concurrently is much faster.
    """
    pool, futures = started_cases

    def run_cases(func):
        for case in request.session.items:
            if (
                getattr(case, "function", None) is request.function
                and case.nodeid not in futures
            ):
                futures[case.nodeid] = pool.submit(func, **case.callspec.params)
        return futures[request.node.nodeid].result()

    return run_cases


@pytest.fixture(scope="session")
def start_queries(spark, data_dirs, started_cases):
    """Run each query on each dataset concurrently, and return a function that waits for a result."""
    pool, _ = started_cases

    def run_query(query, dataset):
        return materialize(query(spark, data_dirs[dataset]))

    def submit_queries(queries, datasets):
        futures = {
            (query, dataset): pool.submit(run_query, query, dataset)
            for query in queries
            for dataset in datasets
        }
        return lambda query, dataset: futures[query, dataset].result()

    return submit_queries
