"""Test the CLI in-process, using the test Spark session."""

import json

import pytest

from shopwatch.cli import main
from shopwatch.plans.catalog import QUERIES
from shopwatch.plans.overview.sql import OUTPUT_COUNTS
from shopwatch.sources.tables import Table
from tests.odd_data import START
from tests.support import LandingFolder, collect_rows, run_sql

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def run(capsys):
    """Provide a helper that runs a command, asserts that it succeeds and returns its stdout lines."""

    def invoke(*args):
        assert main(list(map(str, args))) == 0
        return capsys.readouterr().out.splitlines()

    return invoke


@pytest.fixture
def orders(tmp_path):
    landing_folder = LandingFolder(tmp_path, "order_events")
    landing_folder.add(
        (1, "create", "", START), (2, "create", "", START), (1, "pay", "a", START + 60)
    )
    return landing_folder.path


@pytest.fixture
def lines(tmp_path):
    path = tmp_path / "behavior.txt"
    path.write_text(f"1,7,1,pv,{START}\n2,7,1,pv,{START}\n2,8,1,pv,{START}\n")
    return ["--behavior-lines", path, "--format", "text"]


@pytest.mark.parametrize(
    "mode",
    [["--mode", "batch"], ["--mode", "stream", "--finish"]],
    ids=["batch", "stream"],
)
def test_job_prints_labelled_output_and_is_idempotent(run, orders, tmp_path, mode):
    command = [
        "order_timeout_job",
        "--order-events",
        orders,
        "--output",
        tmp_path / "out",
        *mode,
    ]
    paid, timeout, counts = run(*command, "--print")
    assert paid.startswith("paid> order_id=1,") and timeout.startswith(
        "timeout> order_id=2,"
    )
    assert json.loads(counts).items() >= {"paid": 1, "timeout": 1}.items()
    assert run(*command) == [counts]


def test_all_five_jobs_run_together_as_streams(run, data_dirs, tmp_path):
    (summary,) = run(
        "all_jobs", "--mode", "stream", "--data", data_dirs["odd"], "--output", tmp_path
    )
    counts = json.loads(summary)
    for job, output, expected_count in run_sql(OUTPUT_COUNTS, data_dirs["odd"])[1]:
        assert counts[job][output] == expected_count


@pytest.mark.parametrize("mode", ["batch", "stream"])
def test_job_prints_input_records(run, lines, tmp_path, mode):
    *stdout_lines, _ = run(
        "hot_items_job",
        *lines,
        "--mode",
        mode,
        "--output",
        tmp_path / "out",
        "--print-input",
        "console",
    )
    assert stdout_lines == [
        f"keyByKS> UserBehavior({ids},1,pv,{START})" for ids in ("1,7", "2,7", "2,8")
    ]


def test_cli_options_are_passed_to_job(spark, run, lines, tmp_path):
    options = ["--window", "1 minute", "--slide", "1 minute", "--top", 1]
    run("hot_items_job", *lines, "--output", tmp_path / "out", *options)
    assert collect_rows(Table(spark, f"{tmp_path}/out/ranking").read()) == [
        ((START + 60) * 1000, 1, 7, 2)
    ]


@pytest.mark.parametrize(
    "job, feed, more, complaint",
    [
        ("order_timeout_job", "--order-events", ["--bound", "soon"], "duration"),
        ("order_timeout_job", "--order-events", ["--on-error", "ignore"], "on_error"),
        (
            "order_timeout_job",
            "--order-events",
            ["--every", "5 seconds"],
            "--mode stream",
        ),
        (
            "order_timeout_job",
            "--order-events",
            ["--mode", "stream", "--every", "often"],
            "duration",
        ),
        ("login_fail_job", "--login-events", [], "user_id is missing"),
    ],
)
def test_rejects_invalid_options_and_schemas_before_writing(
    orders, tmp_path, capsys, job, feed, more, complaint
):
    assert main([job, feed, str(orders), "--output", f"{tmp_path}/out", *more]) == 2
    assert complaint in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_rejects_unknown_job():
    with pytest.raises(SystemExit, match="2"):
        main(["cold_items_job"])


def test_publishes_text_file_then_ranks_and_archives_topic(spark, run, lines, tmp_path):
    topic_args = ["--topic-folder", tmp_path / "topic"]
    run("topic_load_job", *lines, *topic_args)
    (counts,) = run(
        "hot_items_topic_job",
        *topic_args,
        "--start",
        "earliest",
        "--output",
        tmp_path / "out",
        "--finish",
    )
    assert json.loads(counts)["ranking"] == 24
    run(
        "topic_archive_job",
        *topic_args,
        "--client",
        "maxFilesPerTrigger=1",
        "--output",
        tmp_path / "archive",
    )
    assert Table(spark, f"{tmp_path}/archive").count() == 3


def test_ingests_lines_and_updates_order_status(spark, run, lines, orders, tmp_path):
    (counts,) = run(
        "ingest",
        "behavior_lines",
        "--input",
        *lines[1:],
        "--output",
        tmp_path / "typed",
    )
    assert json.loads(counts) == {"records": 3, "quarantine/input": 0}
    run("order_status", "--order-events", orders, "--output", tmp_path / "status")
    assert collect_rows(
        Table(spark, f"{tmp_path}/status").read(), "order_id", "event_count"
    ) == [(1, 2), (2, 1)]


def test_batch_table_jobs_apply_cli_options(spark, run, orders, tmp_path):
    receipts = LandingFolder(tmp_path, "receipt_events")
    receipts.add(("a", "card", START + 70), ("b", "card", START))
    feed_args = ["--order-events", orders, "--receipt-events", receipts.path]
    run(
        "reconcile_payments",
        *feed_args,
        "--bound",
        "10 seconds",
        "--output",
        tmp_path / "pairs",
    )
    assert collect_rows(Table(spark, f"{tmp_path}/pairs/match").read(), "tx_id") == [
        ("a",)
    ]
    (counts,) = run(
        "late_rows",
        "receipt_events",
        "--input",
        receipts.path,
        "--output",
        tmp_path / "late",
    )
    assert json.loads(counts) == {"receipt_events": 1}


def test_queries_are_listed_and_run_by_name(run, orders):
    assert set(QUERIES) <= {line.split()[0] for line in run("list")}
    assert sorted(
        line.split("=")[-1]
        for line in run("query", "order_timeout_as_of", "--data", orders.parent)
    ) == [
        "paid",
        "pending",
    ]
