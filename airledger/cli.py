"""Run jobs and queries on the archive of air-quality readings."""

import argparse
import datetime as dt
import inspect
import json
import logging
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from airledger import schemas, settings
from airledger.formats import FORMATS
from airledger.jobs import events
from airledger.jobs.workspace import Workspace
from airledger.plans import access, export_log, exports, older_feeds, readings, storage
from airledger.session import build_session
from airledger.sinks.reports import write_table
from airledger.sources.catalog import CURRENT_ARCHIVE, OLDER_TABLES, Catalog
from airledger.sources.tables import Tables
from airledger.store import Store
from airledger.streaming import batches, publishing


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions in ``airledger.plans``, keyed by name."""
    return {
        name: function
        for module in (readings, exports, export_log, storage, access, older_feeds)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("airledger").setLevel(logging.INFO)
    arguments.run(spark or build_session(), arguments)


def _run_event(spark: SparkSession, arguments: argparse.Namespace) -> None:
    workspace = _build_workspace(spark, arguments, arguments.now)
    processed_df = events.handle_event(
        workspace, arguments.event, arguments.limit, arguments.backup_bucket
    )
    print(json.dumps({"rows_taken": processed_df.count()}))


def _run_stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    source_path = Tables(spark, arguments.tables).path("measurements")
    stream_df = batches.follow(spark, source_path, schemas.MEASUREMENTS)
    export_stream = publishing.export_continuously(
        stream_df, _build_workspace(spark, arguments), arguments.every
    )
    export_stream.query.awaitTermination()


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    query = discover_queries()[arguments.name]
    query_kwargs = {}
    if "now" in inspect.signature(query).parameters:
        query_kwargs["now"] = arguments.now or dt.datetime.now(dt.UTC)
    elif arguments.now:
        raise ValueError(f"{arguments.name} does not depend on the time")
    result_df = query(spark, arguments.tables, **query_kwargs)
    if arguments.output:
        write_table(result_df, arguments.output)
    else:
        result_df.show(truncate=False)


def _run_sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    catalog = Catalog(spark, arguments.database)
    # Registering a table lists its directories, so only register tables the query may reference.
    tokens = set(re.findall(r"\w+", arguments.query.lower()))
    table_names = tokens & {*OLDER_TABLES, CURRENT_ARCHIVE} or {
        *OLDER_TABLES,
        CURRENT_ARCHIVE,
    }
    if arguments.feeds:
        catalog.register_older_tables(arguments.feeds, table_names)
    if arguments.destination and CURRENT_ARCHIVE in table_names:
        catalog.register_current_archive(_build_archive(arguments))
    print(catalog.sql_to_csv(arguments.query, arguments.results))


def _build_archive(arguments: argparse.Namespace) -> settings.Archive:
    store = Store(arguments.destination)
    return settings.Archive(
        store, arguments.bucket, arguments.format, not arguments.private
    )


def _build_workspace(
    spark: SparkSession, arguments: argparse.Namespace, now: dt.datetime | None = None
) -> Workspace:
    tables = Tables(spark, arguments.tables)
    now = now or dt.datetime.now(dt.UTC)
    return Workspace(spark, tables, _build_archive(arguments), arguments.state, now)


def _format_query_list() -> str:
    summaries = {
        name: query.__doc__.splitlines()[0]
        for name, query in discover_queries().items()
    }
    return "queries:\n" + "\n".join(
        f"  {name}\n      {summary}" for name, summary in summaries.items()
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="airledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, summary: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(name, help=summary, description=summary)
        command_parser.set_defaults(run=handler)
        return command_parser

    event_parser = add_command(
        "event", _run_event, "run the job that a JSON event names; export by default"
    )
    event_parser.add_argument("event", nargs="?", type=json.loads, default={})
    event_parser.add_argument(
        "--limit", type=int, default=settings.DEFAULT_BATCH_LIMIT, help="-1 for all"
    )
    event_parser.add_argument("--backup-bucket", default=settings.DEFAULT_BACKUP_BUCKET)

    stream_parser = add_command(
        "stream", _run_stream, "export continuously as files of readings arrive"
    )
    stream_parser.add_argument(
        "--every", help="such as '10 minutes'; by default catch up and end"
    )

    query_parser = add_command(
        "query", _run_query, "run a ready-made query in a sandbox"
    )
    query_parser.formatter_class, query_parser.epilog = (
        argparse.RawDescriptionHelpFormatter,
        _format_query_list(),
    )
    query_parser.add_argument(
        "name", choices=sorted(discover_queries()), metavar="NAME"
    )
    query_parser.add_argument(
        "--output", help="a new folder for the result; by default show some rows"
    )

    sql_parser = add_command(
        "sql", _run_sql, "run SQL on the feeds and archives and store the result as CSV"
    )
    sql_parser.add_argument("query")
    sql_parser.add_argument("--feeds", help="the folder that holds the older feeds")
    sql_parser.add_argument(
        "--results", required=True, help="the folder to add the result to"
    )
    sql_parser.add_argument("--database", default="airledger")

    for subparser in (event_parser, stream_parser, query_parser):
        subparser.add_argument(
            "--tables", required=True, help="the folder of input tables"
        )
    for subparser in (event_parser, query_parser):
        subparser.add_argument(
            "--now", type=dt.datetime.fromisoformat, help="act as of this time"
        )
    for subparser in (event_parser, stream_parser):
        subparser.add_argument(
            "--state", required=True, help="the folder of the export log"
        )
    for subparser in (event_parser, stream_parser, sql_parser):
        subparser.add_argument(
            "--destination",
            required=subparser is not sql_parser,
            help="s3://, or a folder of buckets",
        )
        subparser.add_argument("--bucket", default=settings.DEFAULT_BUCKET)
        subparser.add_argument(
            "--format", choices=FORMATS, default=settings.DEFAULT_FORMAT
        )
        subparser.add_argument(
            "--private", action="store_true", help="do not make files public"
        )
    return parser
