"""Command-line interface: one subcommand per job, plus ``query`` for analytical queries."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from shopwatch.functions.parsing import parse_access_lines, parse_behavior_lines
from shopwatch.plans.catalog import QUERIES, SUBJECTS
from shopwatch.plans.common import DISORDER
from shopwatch.plans.feeds.archive import start_topic_archive
from shopwatch.plans.feeds.ingest import (
    get_ingest_output,
    start_behavior_dedup,
    start_line_ingest,
)
from shopwatch.plans.feeds.quality import store_late_rows
from shopwatch.plans.items.history import (
    backfill_ranking,
    merge_item_counts,
    store_item_counts,
)
from shopwatch.plans.items.jobs import start_daily_leaderboard
from shopwatch.plans.items.shoppers import store_reach_summaries
from shopwatch.plans.items.topic import run_topic_ranking, start_streaming_ranking
from shopwatch.plans.orders.jobs import start_order_status
from shopwatch.plans.overview.launcher import (
    JOBS,
    MODES,
    build_job,
    get_job_feeds,
    get_job_settings,
    run_main_jobs,
)
from shopwatch.plans.payments.jobs import start_payment_ledger
from shopwatch.plans.payments.reconciliation import reconcile_all_pairs
from shopwatch.plans.traffic.replay import replay_quarantine
from shopwatch.session import build_session
from shopwatch.sources.console import print_labelled
from shopwatch.sources.feeds import FORMATS, read_feed
from shopwatch.sources.tables import JobFolder, Table
from shopwatch.sources.topics import DEFAULT_GROUP, DEFAULT_TOPIC, Topic, publish_lines
from shopwatch.streaming.queries import await_all

Arguments = argparse.Namespace

# Jobs that keep tables up to date. Each takes its input feeds, then `folder`, then its settings.
# Jobs that accept `every` read their feeds as streams.
_TABLE_JOBS: dict[str, Callable] = {
    "behavior_dedup": start_behavior_dedup,
    "daily_leaderboard": start_daily_leaderboard,
    "order_status": start_order_status,
    "payment_ledger": start_payment_ledger,
    "backfill_hot_items": backfill_ranking,
    "store_item_counts": store_item_counts,
    "merge_item_counts": merge_item_counts,
    "store_reach_summaries": store_reach_summaries,
    "reconcile_payments": reconcile_all_pairs,
    "replay_log_quarantine": replay_quarantine,
}
_LINE_PARSERS = {
    "behavior_lines": parse_behavior_lines,
    "access_lines": parse_access_lines,
}
_SETTING_HELP = {
    "window": "length of a window",
    "slide": "time from one window to the next",
    "top": "places in a ranking",
    "report": "write one text report per window instead of one row per place",
    "url_pattern": "rank only the URLs in which this regular expression is found",
    "time_zone": "zone in which the log's times are written",
    "lenient_times": "carry over parts of a log time that are out of range, instead of rejecting the line",
    "bound": "time limit between the two events",
    "limit": "count from which an alert is raised",
    "gap": "pause that ends a visit",
    "lock": "how long an account stays locked",
    "message": "text of a warning",
    "disorder": "how far a row may be behind the latest one before it is late",
    "on_error": "what an unusable row does: 'fail' or 'quarantine'",
    "every": "keep running, and look for new input at this interval",
    "finish": "the stream has ended: close all that is still open",
    "print": "also print the results as labelled lines",
    "print_input": "print the input records as labelled lines, to the 'console' or the output 'folder'",
    "since": "first window end to recompute, as an ISO time",
    "until": "last window end to recompute, as an ISO time",
    "delivery": "name of the delivery; a known name is skipped",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 2 if its arguments or inputs are invalid."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        _print_queries()
        return 0
    try:
        arguments.action(build_session(f"shopwatch {arguments.command}"), arguments)
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        print(f"shopwatch: {error}", file=sys.stderr)
        return 2
    return 0


def _run_job(spark: SparkSession, arguments: Arguments) -> None:
    name = arguments.command
    if arguments.every and (arguments.mode != "stream" or arguments.finish):
        raise ValueError("--every needs --mode stream and excludes --finish")
    inputs = _select_arguments(arguments, get_job_feeds(name))
    settings = _select_arguments(arguments, get_job_settings(name))
    job = build_job(
        spark,
        name,
        inputs,
        mode=arguments.mode,
        file_format=arguments.format,
        **settings,
    )
    print_options = {"echo": arguments.print, "trace": arguments.print_input}
    if arguments.every:
        job.start(
            arguments.output, every=arguments.every, **print_options
        ).awaitTermination()
    else:
        _print_counts(
            job.run(arguments.output, finish=arguments.finish, **print_options)
        )


def _run_all_jobs(spark: SparkSession, arguments: Arguments) -> None:
    outputs = run_main_jobs(
        spark,
        arguments.data,
        arguments.output,
        mode=arguments.mode,
        echo=arguments.print,
    )
    print(json.dumps({job: folder.counts() for job, folder in outputs.items()}))


def _run_topic_job(spark: SparkSession, arguments: Arguments) -> None:
    if arguments.every and arguments.finish:
        raise ValueError("--every excludes --finish")
    topic = _build_topic(arguments, group=arguments.group, start=arguments.start)
    options = {
        "echo": arguments.print,
        **_select_arguments(arguments, get_job_settings("hot_items_job")),
    }
    if arguments.every:
        start_streaming_ranking(
            spark, topic, arguments.output, every=arguments.every, **options
        ).wait()
    else:
        _print_counts(
            run_topic_ranking(
                spark, topic, arguments.output, finish=arguments.finish, **options
            )
        )


def _load_topic(spark: SparkSession, arguments: Arguments) -> None:
    topic = _build_topic(arguments)
    publish_lines(
        read_feed(
            spark,
            "behavior_lines",
            arguments.behavior_lines,
            file_format=arguments.format,
        ),
        topic,
    )


def _archive_topic(spark: SparkSession, arguments: Arguments) -> None:
    topic = _build_topic(arguments, group=arguments.group, start=arguments.start)
    await_all(
        start_topic_archive(spark, topic, arguments.output, every=arguments.every)
    )


def _build_topic(arguments: Arguments, **consumer_options: str) -> Topic:
    if not all("=" in setting for setting in arguments.client):
        raise ValueError("--client takes NAME=VALUE")
    options = dict(setting.split("=", 1) for setting in arguments.client)
    return Topic(
        arguments.topic,
        arguments.servers,
        arguments.topic_folder,
        options=options,
        **consumer_options,
    )


def _ingest(spark: SparkSession, arguments: Arguments) -> None:
    lines = read_feed(
        spark,
        arguments.feed,
        arguments.input,
        streaming=True,
        file_format=arguments.format,
    )
    parse = _LINE_PARSERS[arguments.feed]
    await_all(
        start_line_ingest(
            lines,
            parse,
            arguments.output,
            on_error=arguments.on_error,
            every=arguments.every,
        )
    )
    _print_counts(get_ingest_output(spark, arguments.output))


def _run_table_job(spark: SparkSession, arguments: Arguments) -> None:
    job = _TABLE_JOBS[arguments.command]
    feeds, settings = _get_feeds_and_settings(job)
    streaming = "every" in settings
    inputs = [
        read_feed(spark, feed, path, streaming=streaming, file_format=arguments.format)
        for feed, path in _select_arguments(arguments, feeds).items()
    ]
    result = job(*inputs, arguments.output, **_select_arguments(arguments, settings))
    if streaming:
        await_all(*(result if isinstance(result, Sequence) else [result]))


def _store_late_rows(spark: SparkSession, arguments: Arguments) -> None:
    feed_df = read_feed(
        spark, arguments.feed, arguments.input, file_format=arguments.format
    )
    _print_counts(store_late_rows({arguments.feed: feed_df}, arguments.output))


def _run_query(spark: SparkSession, arguments: Arguments) -> None:
    result_df = QUERIES[arguments.name](spark, arguments.data)
    if arguments.output:
        Table(spark, arguments.output).replace(result_df)
    else:
        print_labelled(result_df.limit(arguments.preview), arguments.name)


def _print_counts(job_folder: JobFolder) -> None:
    print(json.dumps(job_folder.counts()))


def _print_queries() -> None:
    for subject, queries in SUBJECTS.items():
        print(subject)
        for query in queries:
            print(f"  {query.__name__:32}{_get_docstring_summary(query)}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shopwatch", description="Event-time analytics for a web shop's feeds."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, summary: str, action: Callable | None, feeds: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        for feed in feeds:
            subparser.add_argument(
                _to_flag(feed),
                required=True,
                metavar="PATH",
                help=f"file or folder of {feed}",
            )
        if feeds:
            subparser.add_argument(
                "--format",
                choices=FORMATS,
                default="parquet",
                help="format of the input files",
            )
        return subparser

    for name, job_builder in JOBS.items():
        job_parser = add_command(
            name, _get_docstring_summary(job_builder), _run_job, get_job_feeds(name)
        )
        job_parser.add_argument("--mode", choices=MODES, default="batch")
        _add_job_options(job_parser, {**get_job_settings(name), "print_input": None})

    all_jobs_parser = add_command(
        "all_jobs", _get_docstring_summary(run_main_jobs), _run_all_jobs
    )
    all_jobs_parser.add_argument("--mode", choices=MODES, default="batch")
    _add_data_option(all_jobs_parser)
    _add_settings(all_jobs_parser, {"print": False})

    topic_job_parser = add_command(
        "hot_items_topic_job",
        "Rank the most viewed items from a message topic.",
        _run_topic_job,
    )
    archive_parser = add_command(
        "topic_archive_job", _get_docstring_summary(start_topic_archive), _archive_topic
    )
    for consumer_parser, start in (
        (topic_job_parser, "latest"),
        (archive_parser, "earliest"),
    ):
        _add_topic_options(consumer_parser)
        consumer_parser.add_argument(
            "--group", default=DEFAULT_GROUP, help="consumer group"
        )
        consumer_parser.add_argument(
            "--start",
            choices=("earliest", "latest"),
            default=start,
            help="where a new job begins",
        )
    _add_settings(archive_parser, {"every": None})
    _add_job_options(topic_job_parser, get_job_settings("hot_items_job"))
    _add_topic_options(
        add_command(
            "topic_load_job",
            _get_docstring_summary(publish_lines),
            _load_topic,
            ["behavior_lines"],
        )
    )

    ingest_parser = add_command(
        "ingest",
        "Load raw lines into a typed table and set the bad lines aside.",
        _ingest,
        ["input"],
    )
    ingest_parser.add_argument("feed", choices=_LINE_PARSERS)
    ingest_parser.add_argument(
        "--on-error", choices=("fail", "quarantine"), default="quarantine"
    )
    _add_settings(ingest_parser, {"every": None})
    late_rows_parser = add_command(
        "late_rows",
        "Keep the rows of a feed that arrived too late.",
        _store_late_rows,
        ["input"],
    )
    late_rows_parser.add_argument("feed", choices=DISORDER)
    _add_settings(late_rows_parser, {})
    for name, table_job in _TABLE_JOBS.items():
        feeds, settings = _get_feeds_and_settings(table_job)
        _add_settings(
            add_command(name, _get_docstring_summary(table_job), _run_table_job, feeds),
            settings,
        )

    query_parser = add_command("query", "Run an analysis on a data folder.", _run_query)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the command 'list'"
    )
    _add_data_option(query_parser)
    query_parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="table to write; without it a preview is printed",
    )
    query_parser.add_argument(
        "--preview",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows in the preview (default: 20)",
    )
    add_command("list", "List the analyses.", None)
    return parser


def _add_settings(
    parser: argparse.ArgumentParser, defaults: Mapping[str, object]
) -> None:
    """Add ``--output`` and one option per setting, inferring each option's type from its default."""
    parser.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="where results and state are kept",
    )
    for name, default in defaults.items():
        flag = _to_flag(name)
        help_text = _SETTING_HELP[name]
        if default is None or default is inspect.Parameter.empty:
            parser.add_argument(flag, required=default is not None, help=help_text)
        elif isinstance(default, bool):
            parser.add_argument(flag, action="store_true", help=help_text)
        else:
            parser.add_argument(
                flag,
                type=type(default),
                default=default,
                help=f"{help_text} (default: %(default)r)",
            )


def _add_job_options(
    parser: argparse.ArgumentParser, settings: Mapping[str, object]
) -> None:
    _add_settings(parser, {**settings, "every": None, "finish": False, "print": False})


def _add_data_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--data",
        required=True,
        metavar="FOLDER",
        help="folder with one <feed>.parquet per feed",
    )


def _add_topic_options(parser: argparse.ArgumentParser) -> None:
    broker_group = parser.add_mutually_exclusive_group(required=True)
    broker_group.add_argument(
        "--servers", metavar="HOST:PORT", help="Kafka bootstrap servers"
    )
    broker_group.add_argument(
        "--topic-folder", metavar="FOLDER", help="folder that stands in for a broker"
    )
    parser.add_argument("--topic", default=DEFAULT_TOPIC)
    parser.add_argument(
        "--client",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a further client setting",
    )


def _get_feeds_and_settings(table_job: Callable) -> tuple[list[str], dict[str, object]]:
    parameters = inspect.signature(table_job).parameters
    names = list(parameters)
    folder_index = names.index("folder")
    return names[:folder_index], {
        name: parameters[name].default for name in names[folder_index + 1 :]
    }


def _select_arguments(
    arguments: Arguments, names: Sequence[str] | Mapping[str, object]
) -> dict[str, object]:
    return {name: getattr(arguments, name) for name in names}


def _to_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "'")
