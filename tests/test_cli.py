"""Tests for the CLI commands scheduled around the daily job, including their exit codes."""

import uuid
from datetime import timedelta

import pytest
from pyspark.errors import AnalysisException

from shelfline import cli
from shelfline.jobs.stored_panel import StoredPanel
from shelfline.queries.arguments import RUN_DATE
from shelfline.sources.tables import SourceTables
from tests.support import (
    CALENDAR,
    YESTERDAY,
    days_before_yesterday,
    line,
    request,
    collect_sorted_rows,
    sourcing,
    stock,
    warehouse,
)


@pytest.fixture
def run(spark):
    """Return a function that runs a CLI command in the test Spark session and returns its exit code."""

    def run_command(*argv):
        arguments = cli.parse_arguments([str(arg) for arg in argv])
        return arguments.command(spark, arguments)

    return run_command


def test_ready_logs_and_fails_on_missing_data_for_requested_country(
    run, tables, caplog
):
    days = CALENDAR.report_dates
    folder = tables(
        daily_stock=[
            *map(stock, days),
            *(stock(day, grass_region="TH") for day in days[:2]),
        ],
        warehouse_daily=[
            warehouse(day, grass_region=country)
            for day in days
            for country in ("ID", "TH")
        ],
    )
    assert (
        run("ready", "--tables", folder, "--date", RUN_DATE, "--countries", "ID") == 0
    )
    assert (
        run("ready", "--tables", folder, "--date", RUN_DATE, "--countries", "ID", "TH")
        == 1
    )
    assert caplog.messages == [
        f"TH has no data for {YESTERDAY}; its latest stock date is {days[1]}"
    ]


def test_catalog_stores_source_tables_by_country(spark, run, tables, output):
    folder = tables(
        purchase_requests=[request(1, days_before_yesterday(2), country="TH")],
        request_lines=[line(1), line(2)],
    )
    database = f"test_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{output.path}'")
    assert run("catalog", "--tables", folder, "--into", database) == 0
    catalog_tables = SourceTables.from_catalog(spark, database)
    assert collect_sorted_rows(catalog_tables["request_lines"], "pr_id") == [(1,), (2,)]
    assert collect_sorted_rows(
        catalog_tables.of_countries(["TH"])["request_lines"], "pr_id"
    ) == [(1,)]


def test_load_writes_valid_rows_and_fails_when_malformed_rows_exceed_tolerance(
    spark, run, tmp_path, output
):
    landing_dir = tmp_path / "landing"
    (landing_dir / "country=ID").mkdir(parents=True)
    # Synthetic records; the last one is deliberately malformed.
    (landing_dir / "country=ID/extract.csv").write_text(
        "sku_id,units\na,1\nb,n.a.\nc,3 pcs\n"
    )
    load_args = (
        "load",
        "--landing",
        landing_dir,
        "--schema",
        "sku_id string, units int",
        "--output",
        output.path,
    )
    assert (run(*load_args), run(*load_args, "--tolerate", 1)) == (1, 0)
    assert collect_sorted_rows(spark.read.parquet((output / "accepted").path)) == [
        ("a", 1, "ID"),
        ("b", None, "ID"),
    ]


def test_incremental_panel_update_recomputes_only_new_day(run, tables, output):
    days = [days_before_yesterday(days_back) for days_back in range(4)]
    folder = tables(
        daily_stock=[*map(stock, days)], sourcing_daily=[*map(sourcing, days)]
    )
    panel_args = ("panel", "--tables", folder, "--output", output.path)
    first_run_date = RUN_DATE - timedelta(1)
    assert (
        run(*panel_args, "--date", first_run_date)
        == run(*panel_args, "--date", RUN_DATE, "--history-of", first_run_date)
        == 0
    )
    panel_df = StoredPanel(output).read()
    assert collect_sorted_rows(panel_df, "reorder_date", "recomputed") == [
        (day, day == YESTERDAY) for day in reversed(days)
    ]


def test_query_writes_result_for_given_date_and_refuses_to_overwrite(
    spark, run, tables, output
):
    query_args = (
        "query",
        "feed_readiness_check",
        "--tables",
        tables(),
        "--date",
        "2024-01-02",
        "--output",
        output.path,
    )
    assert run(*query_args) == 0
    assert (
        str(max(collect_sorted_rows(spark.read.parquet(output.path), "as_of"))[0])
        == "2024-01-01"
    )
    with pytest.raises(AnalysisException, match="already exists"):
        run(*query_args)


@pytest.mark.parametrize(
    "words",
    ["", "ready", "panel --output here", "query unknown --tables here --output there"],
)
def test_missing_or_invalid_arguments_are_rejected(words):
    with pytest.raises(SystemExit, match="2"):
        cli.parse_arguments(words.split())
