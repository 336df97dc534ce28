"""Command-line interface for the daily job (the default command) and its supporting jobs."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

from shelfline.analytics.quality import feed_readiness
from shelfline.functions.text import NULL_TOKEN
from shelfline.jobs.catalog import store_sources
from shelfline.jobs.daily import COUNTRIES, run_country_reports
from shelfline.jobs.exports import export_reports
from shelfline.jobs.loads import load_extracts_with_quarantine
from shelfline.jobs.regional import SUMMARY_STAGE, run_regional_summary
from shelfline.jobs.run_folder import STAGES
from shelfline.jobs.stored_panel import PanelPeriod, StoredPanel
from shelfline.queries.directory import discover_queries
from shelfline.run_calendar import RunCalendar
from shelfline.session import build_session
from shelfline.sources.folders import Folder
from shelfline.sources.tables import SourceTables, build_regional_route

log = logging.getLogger(__name__)

# A command runs a job and returns the exit status. Its docstring is used as the CLI help text.
Command = Callable[[SparkSession, argparse.Namespace], int]


def publish_reports(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Publish each country's reports and the regional summaries. Exits with 1 if a country was left out."""
    tables = source_tables(spark, arguments)
    output = Folder(spark, arguments.output)
    run_date = arguments.date
    countries = arguments.countries
    options = {"resume": arguments.resume, "buckets": arguments.buckets}
    if arguments.stop_after:
        options |= {
            "skip": set(arguments.skip) - {SUMMARY_STAGE},
            "stop_after": arguments.stop_after,
        }
        run = run_country_reports(tables, output, run_date, countries, **options)
    else:
        run = run_regional_summary(
            tables, output, run_date, countries, skip=arguments.skip, **options
        )

    if arguments.csv and (published := run.countries_with("reports", countries)):
        export_reports(run, run.folder / "csv", published)
    return (
        0
        if run.countries_with(arguments.stop_after or "reports", countries)
        == list(countries)
        else 1
    )


def check_feeds(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Check that the stock and warehouse feeds cover the report dates. Exits with 1 if a country's do not."""
    tables = source_tables(spark, arguments).of_countries(arguments.countries)
    latest = tables.latest_dates("daily_stock")
    dates = RunCalendar(arguments.date).report_dates
    readiness = feed_readiness(
        tables["daily_stock"],
        tables["warehouse_daily"],
        latest,
        dates,
        arguments.countries,
    )
    gaps = sorted(
        readiness.filter("is_empty")
        .select("country", "as_of", "latest_stock_date")
        .collect()
    )
    for gap in gaps:
        log.warning("%s has no data for %s; its latest stock date is %s", *gap)
    return 1 if gaps else 0


def fill_catalog(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Store the sources as catalog tables partitioned by country, so that a country's run reads only its own rows."""
    store_sources(source_tables(spark, arguments), arguments.into)
    return 0


def load_files(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Load CSV files into a typed table and a quarantine table. Exits with 1 if too many records were invalid."""
    landing = Folder(spark, arguments.landing)
    output = Folder(spark, arguments.output)
    _, quarantine = load_extracts_with_quarantine(
        landing, arguments.schema, output, arguments.null_token
    )
    invalid_df = quarantine.read(country=landing.partition_values("country"))
    problem_counts = sorted(invalid_df.groupBy("country", "problem").count().collect())
    for row in problem_counts:
        log.warning("%s, %s: %d records quarantined", *row)
    return 1 if sum(row["count"] for row in problem_counts) > arguments.tolerate else 0


def update_panel(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Incrementally update the stored reorder panel to the run date, recomputing only what new files can affect."""
    first_run_date = arguments.history_of or arguments.date
    period = PanelPeriod.of(RunCalendar(first_run_date)).moved(
        (arguments.date - first_run_date).days
    )
    tables = source_tables(spark, arguments).of_countries(arguments.countries)
    StoredPanel(Folder(spark, arguments.output)).update(tables, period)
    return 0


def save_query(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Write the result of a predefined query as Parquet. The output folder must not already exist."""
    query = discover_queries()[arguments.name]
    query_kwargs = (
        {"run_date": arguments.date}
        if "run_date" in inspect.signature(query).parameters
        else {}
    )
    query(spark, arguments.tables, **query_kwargs).write.parquet(arguments.output)
    return 0


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    raw_args = list(sys.argv[1:] if argv is None else argv)
    parser = _build_parser()
    if raw_args and raw_args[0].startswith("--") and raw_args[0] != "--help":
        raw_args.insert(0, "reports")
    arguments = parser.parse_args(raw_args)
    if arguments.command is publish_reports and not (
        arguments.tables or arguments.database
    ):
        if not (arguments.resume or set(arguments.skip) & set(STAGES)):
            parser.error("a run from the start needs --tables or --database")
    if arguments.command is save_query and arguments.name not in (
        query_names := sorted(discover_queries())
    ):
        parser.error(
            f"no query is called {arguments.name}; there are {', '.join(query_names)}"
        )
    return arguments


def session_settings(arguments: argparse.Namespace) -> dict[str, str]:
    """Return Spark config that enables the Hive metastore if a database is used; the default catalog starts empty."""
    uses_catalog = arguments.database or arguments.command is fill_catalog
    return {"spark.sql.catalogImplementation": "hive"} if uses_catalog else {}


def source_tables(
    spark: SparkSession, arguments: argparse.Namespace
) -> SourceTables | None:
    routes = {
        name: (
            build_regional_route(table, arguments.countries)
            if "{country}" in table
            else table
        )
        for name, table in arguments.route
    }
    if arguments.database:
        return SourceTables.from_catalog(spark, arguments.database, routes)
    return (
        SourceTables.from_folder(spark, arguments.tables, routes)
        if arguments.tables
        else None
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command given in ``argv`` and return its exit status."""
    arguments = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfline").setLevel(logging.INFO)
    return arguments.command(
        build_session(arguments.local_cores, session_settings(arguments)), arguments
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfline", description="Stock availability and replenishment analytics."
    )
    subparsers = parser.add_subparsers(
        required=True, metavar="COMMAND", help="default: reports"
    )

    def add(
        name: str, command: Command, *shared: Callable[[argparse.ArgumentParser], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command, database=None)
        subparser.add_argument(
            "--local-cores",
            type=int,
            metavar="N",
            help="run on N cores of this machine",
        )
        for add_options in shared:
            add_options(subparser)
        return subparser

    reports = add(
        "reports",
        publish_reports,
        _add_source_options,
        _add_date_option,
        _add_output_option,
    )
    reports.add_argument(
        "--resume",
        action="store_true",
        help="keep the stages that an earlier attempt finished",
    )
    reports.add_argument(
        "--skip",
        nargs="+",
        default=(),
        choices=[*STAGES, SUMMARY_STAGE],
        help="stages not to build in this attempt",
    )
    reports.add_argument(
        "--stop-after", choices=STAGES, help="end the attempt after this stage"
    )
    reports.add_argument(
        "--buckets",
        type=int,
        metavar="N",
        help="buckets of the saved feeds; 0 saves plain files",
    )
    reports.add_argument(
        "--csv",
        action="store_true",
        help="also write the reports as CSV for spreadsheets",
    )

    add("ready", check_feeds, _add_source_options, _add_date_option)

    catalog = add("catalog", fill_catalog, _add_source_options)
    catalog.add_argument(
        "--into",
        metavar="DATABASE",
        required=True,
        help="database for the twelve tables",
    )

    load = add("load", load_files, _add_output_option)
    load.add_argument(
        "--landing",
        metavar="FOLDER",
        required=True,
        help="folder that holds country=<code>/*.csv",
    )
    load.add_argument(
        "--schema",
        metavar="DDL",
        required=True,
        help="columns to load, as in 'sku_id string, day date'",
    )
    load.add_argument(
        "--null-token", default=NULL_TOKEN, metavar="TEXT", help="default: %(default)s"
    )
    load.add_argument(
        "--tolerate",
        type=int,
        default=0,
        metavar="N",
        help="broken records that still give status 0",
    )

    panel = add(
        "panel", update_panel, _add_source_options, _add_date_option, _add_output_option
    )
    panel.add_argument(
        "--history-of",
        type=date.fromisoformat,
        metavar="DATE",
        help="let the history start where it did on this earlier run date, which leaves most rows as they are",
    )

    query = add("query", save_query, _add_date_option, _add_output_option)
    query.add_argument(
        "name", help="a function of shelfline.queries, such as reorder_advice"
    )
    query.add_argument(
        "--tables",
        metavar="FOLDER",
        required=True,
        help="folder that holds the source tables",
    )
    return parser


def _add_source_options(options: argparse.ArgumentParser) -> None:
    """Add the source options. A source is optional only for ``reports``, which can resume from saved stages."""
    source = options.add_mutually_exclusive_group(
        required=options.get_default("command") is not publish_reports
    )
    source.add_argument(
        "--tables",
        metavar="FOLDER",
        help="folder that holds the source tables as <name>.parquet",
    )
    source.add_argument(
        "--database", help="catalog database that holds the source tables"
    )
    options.add_argument(
        "--route",
        nargs=2,
        action="append",
        default=[],
        metavar=("SOURCE", "TABLE"),
        help="the name under which a source is stored; {country} in it stands for one table per country",
    )
    options.add_argument(
        "--countries",
        nargs="+",
        default=COUNTRIES,
        metavar="CODE",
        help="default: %(default)s",
    )


def _add_date_option(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--date",
        type=date.fromisoformat,
        default=datetime.now(timezone.utc).date(),
        help="run date as YYYY-MM-DD (default: today in UTC)",
    )


def _add_output_option(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--output",
        metavar="FOLDER",
        required=True,
        help="folder for what the job saves",
    )
