"""Regional job that builds the country reports, registers the latest ones and summarises them."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfline.functions.stock import STOCKOUT_CAUSES
from shelfline.jobs.daily import COUNTRIES, report_manifest, run_country_reports
from shelfline.jobs.run_folder import RunFolder
from shelfline.operators import summaries
from shelfline.operators.relational import union_all
from shelfline.run_calendar import RunCalendar
from shelfline.session import map_concurrently
from shelfline.sources.folders import Folder
from shelfline.sources.stored import PartitionedTable, create_empty_df
from shelfline.sources.tables import SourceTables

log = logging.getLogger(__name__)

SUMMARY_STAGE = "summaries"

REGISTRY_SCHEMA = """
    country string, report string, report_date date, row_count bigint, supplier_count bigint, run_date date"""

# The input reports of the summaries, with the columns read from each.
_DETAIL_COLUMNS = f"""
    country string, cat_cluster string, purchasable_today string, sourcing_status int, stock_on_hand double,
    l30d_demand double, {", ".join(f"{cause} int" for cause in STOCKOUT_CAUSES)}"""
SUMMARISED_REPORTS = {
    "detail_two_weeks_ago": _DETAIL_COLUMNS,
    "detail_yesterday": _DETAIL_COLUMNS,
    "tracker": """
        country string, cat_cluster string, reorder_recommendation string, purchasable string, rop_to_oos int,
        lead_time_rop_to_pr int, lead_time_pr_to_po int, lead_time_po_to_inbound int, fulfilment double""",
}


def run_regional_summary(
    tables: SourceTables | None,
    output: Folder,
    run_date: date,
    countries: Sequence[str] = COUNTRIES,
    *,
    resume: bool = False,
    skip: Collection[str] = (),
    buckets: int | None = None,
) -> RunFolder:
    """Publish and register the reports of ``countries``, then summarise the latest reports of the region.

    The options are the same as for :func:`run_country_reports`; ``skip`` also accepts 'summaries'.
    """
    skipped_stages = set(skip) - {SUMMARY_STAGE}
    run = run_country_reports(
        tables,
        output,
        run_date,
        countries,
        resume=resume,
        skip=skipped_stages,
        buckets=buckets,
    )
    register_reports(output, run, countries)
    if SUMMARY_STAGE not in skip:
        publish_summaries(
            output,
            run.calendar,
            list(dict.fromkeys([*summaries.REGION_COUNTRIES, *countries])),
        )
    return run


def register(output: Folder) -> PartitionedTable:
    """Return the registry table that lists each country's latest published reports."""
    return PartitionedTable(output / "latest_reports", schema=REGISTRY_SCHEMA)


def registry_history(output: Folder) -> PartitionedTable:
    """Return the table of registry entries for all run dates, used to rebuild past summaries."""
    return PartitionedTable(
        output / "report_history", ["country", "run_date"], schema=REGISTRY_SCHEMA
    )


def summary_table(output: Folder, name: str) -> PartitionedTable:
    return PartitionedTable(output / SUMMARY_STAGE / name, ["report_date"])


def register_reports(output: Folder, run: RunFolder, countries: Sequence[str]) -> None:
    """Register the finished reports of ``run`` and mark them as each country's latest, unless it has newer ones."""
    if not (
        published_countries := run.countries_with("reports", dict.fromkeys(countries))
    ):
        return
    run_date = run.calendar.run_date
    history = registry_history(output)
    registry = register(output)
    entries = report_manifest(run, published_countries).withColumn(
        "run_date", F.lit(run_date)
    )
    history.replace(entries, country=published_countries, run_date=[run_date])
    superseded = {
        entry.country
        for entry in registry.read(country=published_countries)
        .filter(F.col("run_date") > run_date)
        .collect()
    }
    if countries_to_update := [
        country for country in published_countries if country not in superseded
    ]:
        registry.replace(
            history.read(country=countries_to_update, run_date=[run_date]),
            country=countries_to_update,
        )


def publish_summary(
    output: Folder, name: str, summary: DataFrame, calendar: RunCalendar
) -> DataFrame:
    """Overwrite only the report date's partition with ``summary``, and return the saved rows."""
    table = summary_table(output, name)
    report_dates = [calendar.yesterday]
    table.replace(
        summary.withColumn("report_date", F.lit(calendar.yesterday)),
        report_date=report_dates,
    )
    return table.read(report_date=report_dates)


def publish_summaries(
    output: Folder,
    calendar: RunCalendar,
    countries: Sequence[str] = summaries.REGION_COUNTRIES,
) -> None:
    """Build the two regional summaries and the country sheets using only registered reports.

    Reports from later run dates are ignored, so rebuilding a summary gives the same result.
    """
    runs = _registered_runs(output, calendar, countries)

    def read_report(report: str) -> DataFrame:
        empty_df = create_empty_df(
            output.spark, StructType.fromDDL(SUMMARISED_REPORTS[report])
        )
        dfs = (
            run.table("reports", report)
            .read(country=codes)
            .selectExpr(*empty_df.columns)
            for run, codes in runs
        )
        return union_all([empty_df, *dfs])

    detail_df = union_all(
        [
            read_report(f"detail_{period}").withColumn("period", F.lit(period))
            for period in ("two_weeks_ago", "yesterday")
        ]
    )
    tracker_df = read_report("tracker")
    builders = {
        "availability": lambda: summaries.summarise_regional_availability(
            detail_df, countries
        ),
        "replenishment": lambda: summaries.summarise_regional_replenishment(
            tracker_df, countries
        ),
        "country_sheets": lambda: summaries.country_sheets(detail_df, tracker_df),
    }
    map_concurrently(
        output.spark,
        lambda name: publish_summary(output, name, builders[name](), calendar),
        builders,
    )


def _registered_runs(
    output: Folder, calendar: RunCalendar, countries: Sequence[str]
) -> list[tuple[RunFolder, list[str]]]:
    """Group countries by their latest complete run up to the run date. Those with none are logged and excluded."""
    registry_df = (
        registry_history(output)
        .read(country=countries)
        .unionByName(register(output).read(country=countries))
    )
    entries_by_date = defaultdict(list)
    is_eligible = F.col("report").isin(*SUMMARISED_REPORTS) & (
        F.col("run_date") <= calendar.run_date
    )
    for entry in registry_df.filter(is_eligible).collect():
        entries_by_date[entry.run_date].append(entry)

    runs, unresolved = [], set(countries)
    for run_date in sorted(entries_by_date, reverse=True):
        run = RunFolder(output, RunCalendar(run_date))
        candidates = [
            entry for entry in entries_by_date[run_date] if entry.country in unresolved
        ]
        incomplete = {
            entry.country
            for entry in candidates
            if entry.row_count
            and not run.table("reports", entry.report).holds(country=[entry.country])
        }
        if candidates and (
            complete := run.countries_with(
                "reports", sorted({entry.country for entry in candidates} - incomplete)
            )
        ):
            runs.append((run, complete))
            unresolved -= set(complete)
            if run_date != calendar.run_date:
                log.warning(
                    "the latest reports of %s are from the run of %s",
                    ", ".join(complete),
                    run_date,
                )

    for country in sorted(unresolved):
        log.warning(
            "%s has no complete reports and is left out of the summaries", country
        )
    return runs
