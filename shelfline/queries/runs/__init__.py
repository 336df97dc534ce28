"""End-to-end job runs, each returning its published output as read back from storage."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfline.functions.stock import loaded_before
from shelfline.jobs.catalog import (
    catalog_manifest,
    run_from_catalog,
    store_sources,
    stored_countries,
)
from shelfline.jobs.daily import (
    COUNTRIES,
    REPORTS,
    TRACKER_TABLES,
    report_manifest,
    run_country_reports,
)
from shelfline.jobs.exports import (
    column_profile,
    count_by_country,
    export_extracts,
    snapshot_files,
)
from shelfline.jobs.refresh import backfill_cause_counts, publish_recommendations
from shelfline.jobs.regional import run_regional_summary, summary_table
from shelfline.jobs.run_folder import STAGES
from shelfline.operators.relational import union_all
from shelfline.operators.summaries import unpivot_summary
from shelfline.plans.extracts import EXTRACTS
from shelfline.plans.snapshot import snapshot
from shelfline.queries.arguments import RUN_DATE, resolve_output_folder, load_run_inputs
from shelfline.run_calendar import RunCalendar, date_range
from shelfline.sources.catalog import to_sql_literal
from shelfline.sources.folders import create_scratch_folder
from shelfline.sources.splits import scale_shuffles_to_input
from shelfline.sources.stored import create_empty_df
from shelfline.sources.tables import SourceTables

_SUMMARY_CELL_SCHEMA = """
    summary_name string, block string, metric string, country string, metric_value double, report_date date"""


def country_reports_run(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    countries: Sequence[str] = COUNTRIES,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the daily job and return a manifest of each country's ten reports with row and supplier counts."""
    tables = SourceTables.from_folder(spark, data_dir)
    run = run_country_reports(
        tables, resolve_output_folder(spark, output_dir), run_date, countries
    )
    return report_manifest(run, countries)


def regional_summary_run(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    countries: Sequence[str] = COUNTRIES,
    skip: Collection[str] = (),
    output_dir: str | None = None,
) -> DataFrame:
    """Run the daily job, build both regional summaries from its reports, and return them in long format.

    If 'summaries' is skipped, return the summaries already published for the day, which may be empty.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    run_regional_summary(
        SourceTables.from_folder(spark, data_dir),
        output_folder,
        run_date,
        countries,
        skip=skip,
    )
    report_dates = [RunCalendar(run_date).yesterday]
    tables = {
        name: summary_table(output_folder, name)
        for name in ("availability", "replenishment")
    }
    empty_df = create_empty_df(spark, StructType.fromDDL(_SUMMARY_CELL_SCHEMA))
    if not all(table.holds(report_date=report_dates) for table in tables.values()):
        return empty_df
    summary_dfs = [
        table.read(report_date=report_dates).withColumn("summary_name", F.lit(name))
        for name, table in tables.items()
    ]
    return unpivot_summary(union_all(summary_dfs), countries).select(*empty_df.columns)


def reports_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    countries: Sequence[str] = COUNTRIES,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the daily job one stage per attempt and return each stage's attempt number and saved row count.

    Only the first attempt receives the source tables; later attempts resume from the saved files.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    tables = SourceTables.from_folder(spark, data_dir)
    run = run_country_reports(
        tables, output_folder, run_date, countries, resume=True, stop_after=STAGES[0]
    )
    for stage in STAGES[1:]:
        run = run_country_reports(
            None, output_folder, run_date, countries, resume=True, stop_after=stage
        )

    tables_by_stage = {
        "extracts": EXTRACTS,
        "snapshots": ["snapshot"],
        "tracker": TRACKER_TABLES,
        "reports": REPORTS,
    }
    stage_outputs = [
        (stage, run.table(stage, name).read(country=countries))
        for stage in STAGES
        for name in tables_by_stage[stage]
    ]
    attempts = [
        F.struct(
            F.lit(country).alias("country"),
            F.lit(stage).alias("stage"),
            F.lit(attempt).alias("built_in_attempt"),
        )
        for country, stages in run.finished_stages().items()
        for stage, attempt in stages.items()
    ]
    return spark.tvf.inline(F.array(*attempts)).join(
        count_by_country(stage_outputs, "stage", countries), ["country", "stage"]
    )


def source_extracts_export(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    countries: Sequence[str] = COUNTRIES,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the ten extracts as CSV per country and return the record counts of the written files."""
    tables = SourceTables.from_folder(spark, data_dir)
    exported_tables = export_extracts(
        tables,
        resolve_output_folder(spark, output_dir),
        RunCalendar(run_date),
        countries,
    )
    extracts = [
        (name, table.read(country=countries)) for name, table in exported_tables.items()
    ]
    return count_by_country(extracts, "extract_name", countries)


def snapshot_files_reload(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Save the snapshot as CSV with ``n.a.`` for null, reload it with its schema, and profile every column."""
    csv_table = snapshot_files(resolve_output_folder(spark, output_dir))
    inputs = load_run_inputs(spark, data_dir, run_date)
    with scale_shuffles_to_input(inputs.stock):
        csv_table.replace(snapshot(inputs))
    return column_profile(csv_table.read(), csv_table.partition_by)


def country_rerun_replace(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    first_run_on: date = date(2024, 5, 8),
    rerun_countries: Sequence[str] = ("ID", "TH"),
    output_dir: str | None = None,
) -> DataFrame:
    """Publish recommendations from stock rows loaded before ``first_run_on``, then rerun some countries on all rows."""
    tables = SourceTables.from_folder(spark, data_dir)
    calendar = RunCalendar(run_date)
    output_folder = resolve_output_folder(spark, output_dir)
    publish_recommendations(
        tables.restricted("daily_stock", loaded_before(first_run_on)),
        output_folder,
        calendar,
        run_number=1,
    )
    return publish_recommendations(
        tables, output_folder, calendar, run_number=2, countries=rerun_countries
    ).read()


def stockout_cause_backfill(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill daily stockout cause counts for the last six weeks in a single run and save them by date."""
    inputs = load_run_inputs(spark, data_dir, run_date)
    dates = date_range(inputs.calendar.sourcing_start, inputs.calendar.yesterday)
    return backfill_cause_counts(
        inputs, resolve_output_folder(spark, output_dir), dates
    ).read(as_of=dates)


def catalog_tables_run(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    first_countries: Sequence[str] = ("TH",),
    database: str | None = None,
) -> DataFrame:
    """Load the sources into the catalog, build the purchase chain and snapshots from them, and count rows per country.

    ``first_countries`` are processed in one run and all remaining countries in a second. If
    ``database`` is not given, a new one is created in a scratch folder.
    """
    if database is None:
        database = f"shelfline_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE DATABASE {database} LOCATION {to_sql_literal(create_scratch_folder(spark, 'database').path)}"
        )
    store_sources(SourceTables.from_folder(spark, data_dir), database)
    run_from_catalog(spark, database, run_date, first_countries)
    run_from_catalog(
        spark,
        database,
        run_date,
        sorted(stored_countries(spark, database) - set(first_countries)),
    )
    return catalog_manifest(spark, database)
