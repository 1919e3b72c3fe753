"""Command-line interface: `python -m platewatch COMMAND ...`."""

import argparse
import inspect
import logging
import os
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from platewatch.operators.lookups import find_reports
from platewatch.plans import ingest, maintenance, transfers
from platewatch.plans.analysis_suite import publish_analyses
from platewatch.queries.catalogue import get_all_queries
from platewatch.schemas import FEED_PAGES_SCHEMA, FIRST_PAGE, LAST_PAGE, REPORT_COLUMNS
from platewatch.session import build_session
from platewatch.sources.database import Database, read_database_reports
from platewatch.sources.report_store import LoadSummary, ReportStore
from platewatch.sources.tables import read_pages, read_reports
from platewatch.streaming.batches import StreamSettings, read_landing_folder
from platewatch.streaming.loads import start_page_load

# Read the password from the environment, as command-line arguments are visible to all local users.
PASSWORD_ENV_VAR = "PLATEWATCH_DB_PASSWORD"

_LOOKUP_OPTIONS = ("plate", "region", "since", "until")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("platewatch").setLevel(logging.INFO)
    options.run(SparkSession.getActiveSession() or build_session(), options)


def _run_load(spark: SparkSession, options: argparse.Namespace) -> None:
    summary = ingest.ingest_pages(
        spark,
        options.source,
        options.target,
        options.start_page,
        options.end_page,
        options.as_of,
        resume=options.resume,
        source_format=options.format,
        commits=options.commits,
    )
    _print_summary(summary)


def _run_load_database(spark: SparkSession, options: argparse.Namespace) -> None:
    summary = transfers.pages_to_database(
        spark,
        options.source,
        _build_database(options.url, options),
        options.refusals,
        options.start_page,
        options.end_page,
        options.format,
    )
    _print_summary(summary)


def _run_import(spark: SparkSession, options: argparse.Namespace) -> None:
    summary = transfers.import_reports(
        spark, _build_database(options.url, options), options.target
    )
    print(f"{summary.saved} new reports")


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    pages = read_pages(
        spark, options.source, options.start_page, options.end_page, options.format
    )
    inserted_df = ingest.merge_pages(
        pages, ReportStore(spark, options.target), options.as_of
    )
    print(f"{inserted_df.count()} new reports")


def _run_follow(spark: SparkSession, options: argparse.Namespace) -> None:
    pages = read_landing_folder(
        spark, options.source, FEED_PAGES_SCHEMA, options.max_batch_bytes
    )
    settings = StreamSettings(options.checkpoint, options.interval)
    store = ReportStore(spark, options.target)
    start_page_load(pages, store, settings, options.as_of).awaitTermination()


def _run_erase(spark: SparkSession, options: argparse.Namespace) -> None:
    store = ReportStore(spark, options.store)
    summary = maintenance.erase_reports(store, options.vehicle, options.author)
    print(
        f"{summary.reports} reports and {summary.quarantined} quarantined rows erased"
    )
    if summary.obsolete_folders:
        print(
            "Delete these earlier versions to finish:",
            *summary.obsolete_folders,
            sep="\n",
        )


def _run_analyse(spark: SparkSession, options: argparse.Namespace) -> None:
    publish_analyses(_load_reports(spark, options), options.output, options.as_of).show(
        truncate=False
    )


def _run_find(spark: SparkSession, options: argparse.Namespace) -> None:
    matched_df = find_reports(
        _load_reports(spark, options), **_get_lookup_filters(options)
    )
    _write_or_show(matched_df.select(*REPORT_COLUMNS), options)


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> None:
    _load_reports(spark, options).createOrReplaceTempView("reports")
    _write_or_show(spark.sql(options.statement), options)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = get_all_queries()[options.name]
    query_kwargs = _get_lookup_filters(options)
    parameters = inspect.signature(query).parameters
    if unsupported_options := sorted(query_kwargs.keys() - parameters.keys()):
        raise SystemExit(f"{options.name} takes no --{unsupported_options[0]}")
    if "as_of" in parameters:
        query_kwargs["as_of"] = options.as_of or datetime.now()
    _write_or_show(query(spark, options.data_dir, **query_kwargs), options)


def _get_lookup_filters(options: argparse.Namespace) -> dict:
    values = vars(options)
    return {name: values[name] for name in _LOOKUP_OPTIONS if values[name] is not None}


def _build_database(url: str, options: argparse.Namespace) -> Database:
    credentials = {
        "user": options.db_user,
        "password": os.environ.get(PASSWORD_ENV_VAR),
    }
    properties = {
        name: value for name, value in credentials.items() if value is not None
    }
    return Database(url, options.db_table, properties, options.db_connections)


def _load_reports(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.reports.startswith("jdbc:"):
        return read_database_reports(spark, _build_database(options.reports, options))
    store = ReportStore(spark, options.reports)
    return (
        store.reports()
        if any(store.history())
        else read_reports(spark, options.reports)
    )


def _print_summary(summary: LoadSummary) -> None:
    print(
        f"{summary.processed_pages} pages, {summary.saved} reports, {summary.errors} errors"
    )


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    def make_parent_parser(
        *parents: argparse.ArgumentParser,
    ) -> argparse.ArgumentParser:
        return argparse.ArgumentParser(add_help=False, parents=parents)

    as_of_args = make_parent_parser()
    as_of_args.add_argument(
        "--as-of", type=datetime.fromisoformat, help="the time to take as now"
    )
    source_args = make_parent_parser()
    source_args.add_argument("source", help="where the downloaded pages are")
    range_args = make_parent_parser(source_args)
    range_args.add_argument("--start-page", type=int, default=FIRST_PAGE)
    range_args.add_argument("--end-page", type=int, default=LAST_PAGE)
    range_args.add_argument("--format", choices=("parquet", "html"), default="parquet")
    target_args = make_parent_parser()
    target_args.add_argument(
        "target", help="the report store; it is created if it is missing"
    )
    db_args = make_parent_parser()
    db_args.add_argument(
        "--db-user", help=f"the password is taken from ${PASSWORD_ENV_VAR}"
    )
    db_args.add_argument("--db-table", default=Database.table)
    db_args.add_argument("--db-connections", type=int, default=Database.max_connections)
    jdbc_args = make_parent_parser(db_args)
    jdbc_args.add_argument(
        "url", help="a JDBC address such as jdbc:postgresql://host/name"
    )
    report_args = make_parent_parser(db_args)
    report_args.add_argument(
        "reports", help="a report store, a Parquet table or a JDBC address"
    )
    output_args = make_parent_parser()
    output_args.add_argument(
        "--output", help="write the result to this new Parquet folder"
    )
    output_args.add_argument(
        "--rows", type=int, default=20, help="how many rows to print otherwise"
    )
    filter_args = make_parent_parser(output_args)
    filter_args.add_argument("--plate")
    filter_args.add_argument("--region")
    filter_args.add_argument("--since", type=datetime.fromisoformat, help="inclusive")
    filter_args.add_argument("--until", type=datetime.fromisoformat, help="exclusive")

    parser = argparse.ArgumentParser(prog="platewatch")
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler, help_text: str, *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=help_text)
        subparser.set_defaults(run=handler)
        return subparser

    load = add_command(
        "load",
        _run_load,
        "append a range of pages",
        range_args,
        target_args,
        as_of_args,
    )
    load.add_argument(
        "--resume", action="store_true", help="skip fetches that are already loaded"
    )
    load.add_argument(
        "--commits", type=int, default=1, help="save progress this many times"
    )

    add_command(
        "merge",
        _merge,
        "insert only unknown reports",
        range_args,
        target_args,
        as_of_args,
    )

    follow = add_command(
        "follow",
        _run_follow,
        "load pages as they land",
        source_args,
        target_args,
        as_of_args,
    )
    follow.add_argument(
        "checkpoint", help="the folder that keeps the stream's progress"
    )
    follow.add_argument(
        "--interval", help="keep running and look this often, e.g. '1 minute'"
    )
    follow.add_argument("--max-batch-bytes", type=int)

    load_db = add_command(
        "load-db",
        _run_load_database,
        "append pages to a database",
        range_args,
        jdbc_args,
    )
    load_db.add_argument(
        "refusals", help="the store that keeps refused records and their reasons"
    )

    add_command(
        "import",
        _run_import,
        "copy a database's new reports to a store",
        jdbc_args,
        target_args,
    )

    erase = add_command(
        "erase", _run_erase, "remove the reports on some vehicles or by some authors"
    )
    erase.add_argument("store", help="the report store")
    erase.add_argument(
        "--vehicle", action="append", default=[], help="capitals and digits only"
    )
    erase.add_argument("--author", action="append", default=[], help="the exact name")

    analyse = add_command(
        "analyse",
        _run_analyse,
        "publish the standard analyses",
        report_args,
        as_of_args,
    )
    analyse.add_argument("output", help="the store for the results")

    add_command(
        "find",
        _run_find,
        "look up reports by plate, region and time",
        report_args,
        filter_args,
    )

    sql = add_command(
        "sql", _run_sql, "run Spark SQL on the view `reports`", report_args, output_args
    )
    sql.add_argument("statement")

    query = add_command(
        "query", _run_query, "run a named query on a dataset", filter_args, as_of_args
    )
    query.add_argument(
        "name", choices=sorted(get_all_queries()), metavar="name", help="%(choices)s"
    )
    query.add_argument("data_dir")
    return parser
