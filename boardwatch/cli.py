"""The command line: poll jobs, streams, reports and SQL."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.jobs.database_sync import sync_database
from boardwatch.jobs.free_agent_poll import FreeAgentPollJob
from boardwatch.jobs.ingest import Quarantine
from boardwatch.jobs.page_job import PageJob
from boardwatch.jobs.retention import Retention
from boardwatch.jobs.trend_poll import TrendPollJob
from boardwatch.operators.leaderboards import DEFAULT_TOP_N
from boardwatch.plans import catalogue
from boardwatch.rules import BuzzRule, FreeAgentRule, LayoutOverrides
from boardwatch.session import build_session
from boardwatch.sources import captures, inputs
from boardwatch.sources.database import DatabaseTable
from boardwatch.sources.ledger_csv import (
    LEDGER_SCHEMA,
    CsvLedgerStore,
    ledger_from_files,
)
from boardwatch.sources.tables import OverwriteTable, list_superseded_folders
from boardwatch.streaming.runner import stream_folder
from boardwatch.streaming.wiring import STREAMS, StreamConfig

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    arguments.run(build_session(arguments.master), arguments)


def _run_trend_poll(spark: SparkSession, arguments: Arguments) -> None:
    """Store the boards that changed and alert the day's new fast risers."""
    history_path = arguments.earlier_history
    ledger_path = arguments.earlier_ledger
    job = TrendPollJob(
        spark,
        arguments.tables,
        inputs.FEEDS.read_path(spark, arguments.feeds),
        _build_buzz_rule(arguments),
        earlier_history=history_path and inputs.HISTORY.read_path(spark, history_path),
        earlier_ledger=ledger_path and inputs.BUZZ_LEDGER.read_path(spark, ledger_path),
    )
    _run_poll_job(spark, job, arguments)


def _run_free_agent_poll(spark: SparkSession, arguments: Arguments) -> None:
    """Alert each league's highly rostered free agents, with a cooldown."""
    seed_ledger = None
    if arguments.earlier_ledgers:
        seed_ledger = ledger_from_files(
            captures.read_ledger_files(spark, arguments.earlier_ledgers)
        )
    elif arguments.backfilled_ledger:
        backfill_table = OverwriteTable(
            spark, arguments.backfilled_ledger, LEDGER_SCHEMA
        )
        if not backfill_table.batches():
            raise SystemExit(f"there is no ledger table at {backfill_table.path}")
        seed_ledger = backfill_table.read()
    job = FreeAgentPollJob(
        spark,
        arguments.tables,
        inputs.FEEDS.read_path(spark, arguments.feeds),
        _build_free_agent_rule(arguments),
        earlier_ledger=seed_ledger,
    )
    _run_poll_job(spark, job, arguments)


def _run_poll_job(spark: SparkSession, job: PageJob, arguments: Arguments) -> None:
    if arguments.list_superseded:
        _list_superseded(job)
    elif arguments.page_stream:
        folder = arguments.page_stream
        checkpoint = f"{arguments.tables}/checkpoints/pages"
        stream = stream_folder(
            spark,
            folder,
            inputs.PAGE_SCHEMA,
            job.apply,
            checkpoint,
            arguments.max_files,
        )
        stream.start(arguments.every).awaitTermination()
    elif arguments.page_files:
        job.run(captures.read_page_files(spark, arguments.page_files))
    else:
        job.run(spark.read.schema(inputs.PAGE_SCHEMA).parquet(arguments.pages))


def _run_streams(spark: SparkSession, arguments: Arguments) -> None:
    """Run streaming jobs, continuously or, in the order given, until their backlog is done."""
    config = StreamConfig(
        spark,
        arguments.tables,
        pages=arguments.pages,
        history=arguments.history,
        listings=arguments.listings,
        feeds=arguments.feeds,
        buzz_rule=_build_buzz_rule(arguments),
        free_agent_rule=_build_free_agent_rule(arguments),
        max_files=arguments.max_files,
    )
    if arguments.list_superseded:
        _list_superseded(*map(config.job, arguments.names))
        return
    streams = [config.stream(name) for name in arguments.names]
    if arguments.every:
        for stream in streams:
            stream.start(arguments.every)
        spark.streams.awaitAnyTermination()
    else:
        for stream in streams:
            stream.catch_up()


def _run_report(spark: SparkSession, arguments: Arguments) -> None:
    """Run a ready-made query on a data folder."""
    query = catalogue.all_queries()[arguments.name]
    parameters = inspect.signature(query).parameters
    cli_options = {
        "as_of": arguments.as_of,
        "cutoff": arguments.cutoff or arguments.as_of.date() - timedelta(days=7),
        "places": arguments.places,
        "tables": arguments.tables,
    }
    if arguments.tables and "tables" not in parameters:
        raise SystemExit(
            f"{arguments.name} keeps no tables; use --output to save its result"
        )
    query_kwargs = {
        name: value for name, value in cli_options.items() if name in parameters
    }
    rules = {
        BuzzRule: _build_buzz_rule(arguments),
        FreeAgentRule: _build_free_agent_rule(arguments),
    }
    for name, parameter in parameters.items():
        if parameter.annotation in rules:
            query_kwargs[name] = rules[parameter.annotation]
    _output_result(query(spark, arguments.data, **query_kwargs), arguments)


def _run_sql(spark: SparkSession, arguments: Arguments) -> None:
    """Run Spark SQL over the views history, ledger, counter_rates and buzz_today."""
    catalogue.register_views(
        spark, arguments.data, arguments.as_of, _build_buzz_rule(arguments)
    )
    _output_result(spark.sql(arguments.statement), arguments)


def _sync_database(spark: SparkSession, arguments: Arguments) -> None:
    """Append new snapshots, and the alerts that they raise, to a relational database."""
    jdbc_options = (
        json.loads(Path(arguments.options).read_text()) if arguments.options else {}
    )
    sync_database(
        inputs.HISTORY.read_path(spark, arguments.snapshots),
        DatabaseTable(arguments.url, arguments.history_table, jdbc_options),
        DatabaseTable(arguments.url, arguments.ledger_table, jdbc_options),
        _build_buzz_rule(arguments),
        arguments.only_feed,
    )


def _print_ledger_path(spark: SparkSession, arguments: Arguments) -> None:
    """Print where a league's current ledger file is. The next poll follows any edit to it."""
    path = CsvLedgerStore(spark, f"{arguments.tables}/ledgers").file_of(
        arguments.league
    )
    if path is None:
        raise SystemExit(f"{arguments.league} has no ledger file")
    print(path)


def _reset_cooldown(spark: SparkSession, arguments: Arguments) -> None:
    """Make a league's next poll alert as if it were its first."""
    league = spark.range(1).select(F.lit(arguments.league).alias("feed"))
    CsvLedgerStore(spark, f"{arguments.tables}/ledgers").reset(league)


def _replay_rejected(spark: SparkSession, arguments: Arguments) -> None:
    """Read the quarantined pages again under repair rules, and release those that now pass."""
    header_mapping = {old.lower(): new for old, new in arguments.renamed}
    quarantine = Quarantine(spark, arguments.tables)
    quarantine.replay(
        LayoutOverrides(header_mapping, arguments.any_table),
        _build_free_agent_rule(arguments),
    )


def _archive_history(spark: SparkSession, arguments: Arguments) -> None:
    """Archive the old rows that no later poll needs, and print where the live history is."""
    retention = Retention(spark, arguments.tables)
    retention.run(inputs.HISTORY.read_path(spark, arguments.history), arguments.cutoff)
    print(f"{retention.live.path}/batch={retention.live.batches()[-1]}")


def _list_superseded(*jobs: object) -> None:
    for job in jobs:
        for folder in list_superseded_folders(job):
            print(folder)


def _output_result(result: DataFrame, arguments: Arguments) -> None:
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.show, truncate=False)


def _build_buzz_rule(arguments: Arguments) -> BuzzRule:
    return BuzzRule(arguments.max_rank, arguments.min_rate, arguments.collated)


def _build_free_agent_rule(arguments: Arguments) -> FreeAgentRule:
    return FreeAgentRule(arguments.min_share, timedelta(days=arguments.cooldown_days))


def _build_parent_parsers() -> dict[str, argparse.ArgumentParser]:
    names = ("buzz", "free_agent", "job", "pages", "query")
    buzz, free_agent, job, pages, query = (
        argparse.ArgumentParser(add_help=False) for _ in names
    )

    buzz.add_argument(
        "--max-rank", type=int, default=BuzzRule.max_rank, help="lowest place"
    )
    buzz.add_argument(
        "--min-rate", type=float, default=BuzzRule.min_rate, help="adds per minute"
    )
    buzz.add_argument(
        "--collated", action="store_true", help="ignore case and accents in names"
    )

    defaults = FreeAgentRule()
    free_agent.add_argument(
        "--min-share", type=float, default=defaults.min_share, help="percent"
    )
    free_agent.add_argument(
        "--cooldown-days", type=float, default=defaults.cooldown.days
    )

    job.add_argument("--tables", required=True, help="folder for the job's tables")
    job.add_argument(
        "--every", help="keep a stream running at an interval such as '5 minutes'"
    )
    job.add_argument(
        "--max-files", type=int, help="input files a batch; table batches stay whole"
    )
    job.add_argument(
        "--list-superseded",
        action="store_true",
        help="do not run the job, but print the folders of old state that it no longer needs",
    )

    source = pages.add_mutually_exclusive_group(required=True)
    source.add_argument("--pages", help="Parquet table of captured pages")
    source.add_argument("--page-files", help="folder of pages saved as HTML files")
    source.add_argument(
        "--page-stream", help="folder in which Parquet files of pages arrive"
    )
    pages.add_argument("--feeds", required=True, help="Parquet table of feeds")

    query.add_argument("--data", required=True, help="folder of the input tables")
    query.add_argument("--as-of", type=datetime.fromisoformat, default=datetime.now())
    query.add_argument(
        "--cutoff", type=date.fromisoformat, help="first day a forecast scores"
    )
    query.add_argument(
        "--places", type=int, default=DEFAULT_TOP_N, help="length of a leaderboard"
    )
    query.add_argument("--output", help="write the result to this new Parquet folder")
    query.add_argument(
        "--show", type=int, default=50, help="rows to print without --output"
    )
    return dict(zip(names, (buzz, free_agent, job, pages, query)))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="boardwatch", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    parent_parsers = _build_parent_parsers()

    def add_command(
        name: str, handler: Callable, *option_groups: str
    ) -> argparse.ArgumentParser:
        parents = [parent_parsers[group] for group in option_groups]
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        subparser.set_defaults(run=handler)
        return subparser

    command = add_command("trend-poll", _run_trend_poll, "pages", "job", "buzz")
    command.add_argument("--earlier-history", help="Parquet history to carry on from")
    command.add_argument(
        "--earlier-ledger", help="Parquet table of the alerts sent so far"
    )

    command = add_command(
        "free-agent-poll", _run_free_agent_poll, "pages", "job", "free_agent"
    )
    seed_group = command.add_mutually_exclusive_group()
    seed_group.add_argument(
        "--earlier-ledgers", help="folder of <feed>.csv files to carry on from"
    )
    seed_group.add_argument(
        "--backfilled-ledger", help="ledger table left by report cooldown_alerts"
    )

    command = add_command("stream", _run_streams, "job", "buzz", "free_agent")
    command.add_argument(
        "names", nargs="+", choices=STREAMS, metavar="name", help="%(choices)s"
    )
    command.add_argument("--pages", help="folder in which trend pages arrive")
    command.add_argument("--history", help="folder in which history rows arrive")
    command.add_argument("--listings", help="folder in which listing rows arrive")
    command.add_argument("--feeds", help="Parquet table of feeds")

    command = add_command("report", _run_report, "query", "buzz", "free_agent")
    reports = sorted(catalogue.all_queries())
    command.add_argument("name", choices=reports, metavar="name", help="%(choices)s")
    command.add_argument(
        "--tables", help="folder where a backfill keeps its tables between runs"
    )

    add_command("sql", _run_sql, "query", "buzz").add_argument("statement")

    for name, handler in (
        ("ledger-file", _print_ledger_path),
        ("reset-cooldown", _reset_cooldown),
    ):
        command = add_command(name, handler)
        command.add_argument("league")
        command.add_argument(
            "--tables", required=True, help="folder of the free-agent job"
        )

    command = add_command("replay-rejected", _replay_rejected, "free_agent")
    command.add_argument(
        "--tables", required=True, help="folder of a quarantine or a poll job"
    )
    command.add_argument(
        "--renamed", nargs=2, action="append", default=[], metavar=("OLD", "NEW")
    )
    command.add_argument(
        "--any-table", action="store_true", help="accept a board of any class"
    )

    command = add_command("archive-history", _archive_history)
    command.add_argument(
        "--history", required=True, help="Parquet history rows to take in"
    )
    command.add_argument(
        "--tables", required=True, help="folder for the live and archived rows"
    )
    command.add_argument("--cutoff", required=True, type=datetime.fromisoformat)

    command = add_command("sync-database", _sync_database, "buzz")
    command.add_argument(
        "--snapshots", required=True, help="Parquet history rows to offer"
    )
    command.add_argument("--url", required=True, help="JDBC address")
    command.add_argument(
        "--options", help="JSON file of JDBC options, such as user and password"
    )
    command.add_argument("--history-table", default="history")
    command.add_argument("--ledger-table", default="ledger")
    command.add_argument(
        "--only-feed", help="the board, if the tables have no feed column"
    )
    return parser
