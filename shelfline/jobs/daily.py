"""Daily job that builds and publishes each country's ten reports from the source tables.

The job runs in four checkpointed stages, each reading only the output of earlier stages. A stage
processes all countries together and writes its tables concurrently. The stock and sourcing extracts
are bucketed by SKU once, so later stages can read them without another shuffle.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.stock import STOCKOUT_CAUSES
from shelfline.jobs.run_folder import STAGES, RunFolder
from shelfline.keys import SKU_AS_OF
from shelfline.operators.availability import select_as_of_rows
from shelfline.operators.lead_times import request_lead_times
from shelfline.operators.relational import build_label_grid, union_all
from shelfline.operators.reports import (
    build_action_list,
    build_detail_report,
    fill_last_purchasable_date,
    printable,
)
from shelfline.operators.tracker import filter_actively_sourced
from shelfline.plans import tracking
from shelfline.plans.extracts import EXTRACTS
from shelfline.plans.inputs import RunInputs
from shelfline.plans.snapshot import build_position_measures, snapshot
from shelfline.run_calendar import RunCalendar
from shelfline.session import map_concurrently, run_concurrently
from shelfline.sources.bucketed import estimate_bucket_count
from shelfline.sources.folders import Folder, materialise
from shelfline.sources.splits import (
    override_shuffle_partitions,
    scale_shuffles_to_input,
)
from shelfline.sources.tables import SourceTables

log = logging.getLogger(__name__)

COUNTRIES = ("ID", "MY", "TH", "VN", "TW", "PH")
TRACKER_TABLES = ("tracker", "requests", "receipts")
BUCKETED_EXTRACTS = ("stock", "sourcing")
REPORTS = (
    "detail_two_weeks_ago",
    "detail_yesterday",
    *STOCKOUT_CAUSES,
    *TRACKER_TABLES,
)


def run_country_reports(
    tables: SourceTables | None,
    output: Folder,
    run_date: date,
    countries: Sequence[str] = COUNTRIES,
    *,
    resume: bool = False,
    skip: Collection[str] = (),
    stop_after: str = STAGES[-1],
    buckets: int | None = None,
) -> RunFolder:
    """Build and publish the reports of ``countries`` for ``run_date`` under ``output``.

    * ``resume`` reuses every stage that an earlier attempt finished.
    * ``skip`` lists stages to treat as already saved; skipping one also skips all earlier stages.
      A country whose saved stage is missing or incomplete is logged and excluded.
    * ``stop_after`` is the last stage to run.
    * ``buckets`` is the bucket count for the stock and sourcing extracts, and defaults to the number of
      shuffle partitions. Bucketing requires permission to create tables in the current database; 0 disables it.

    Only the first stage reads ``tables``; an attempt that starts at a later stage may pass ``None``.
    """
    if unknown_stages := {*skip, stop_after} - set(STAGES):
        raise ValueError(
            f"unknown stages {sorted(unknown_stages)}; the stages are {', '.join(STAGES)}"
        )
    run = RunFolder(output, RunCalendar(run_date))
    attempt = run.next_attempt()
    builders = (
        partial(_save_extracts, tables),
        _save_snapshots,
        _save_tracker,
        _publish_reports,
    )
    start_index = max((STAGES.index(stage) + 1 for stage in skip), default=0)
    for index in range(start_index, STAGES.index(stop_after) + 1):
        if pending := _pending_countries(run, index, countries, resume):
            log.info(
                "attempt %d: building %s for %s",
                attempt,
                STAGES[index],
                ", ".join(pending),
            )
            builders[index](
                _StageAttempt(run, STAGES[index], pending, attempt, buckets)
            )
            run.record(STAGES[index], pending, attempt, finished=True)
    return run


@contextmanager
def saved_inputs(run: RunFolder, countries: Sequence[str]) -> Iterator[RunInputs]:
    """Yield the saved extracts of ``countries``. Plans that use them must execute inside the ``with`` block."""
    with ExitStack() as stack:
        feeds = {
            name: stack.enter_context(run.feed(name).opened(countries))
            for name in BUCKETED_EXTRACTS
        }

        def read_extract(name: str) -> DataFrame:
            table_names = ["cost", "colour"] if name == "warehouse" else [name]
            return union_all(
                [
                    run.table("extracts", table).read(country=countries)
                    for table in table_names
                ]
            )

        yield RunInputs(
            run.calendar,
            lambda name: feeds[name] if name in feeds else read_extract(name),
        )


def report_date(report: str, calendar: RunCalendar) -> date:
    return (
        calendar.two_weeks_ago
        if report == "detail_two_weeks_ago"
        else calendar.yesterday
    )


def format_report(df: DataFrame, report: str, calendar: RunCalendar) -> DataFrame:
    """Format a report for publishing and add its ``report_date`` column."""
    return printable(df).withColumn("report_date", F.lit(report_date(report, calendar)))


def report_manifest(run: RunFolder, countries: Sequence[str]) -> DataFrame:
    """Return the row count and distinct supplier count of the published files, per country and report."""

    def read_report(name: str) -> DataFrame:
        df = run.table("reports", name).read(country=countries)
        return df.select(
            "country",
            "supplier_id",
            F.lit(name).alias("report"),
            F.lit(True).alias("published"),
        )

    date_map = F.create_map(
        *(
            F.lit(item)
            for name in REPORTS
            for item in (name, report_date(name, run.calendar))
        )
    )
    return (
        union_all(
            [
                *map(read_report, REPORTS),
                build_label_grid(run.spark, country=countries, report=REPORTS),
            ]
        )
        .groupBy("country", "report")
        .agg(
            F.count("published").alias("row_count"),
            F.count_distinct("supplier_id").alias("supplier_count"),
        )
        .select(
            "country",
            "report",
            date_map[F.col("report")].alias("report_date"),
            "row_count",
            "supplier_count",
        )
    )


def _pending_countries(
    run: RunFolder, index: int, countries: Sequence[str], resume: bool
) -> list[str]:
    finished_by_country = run.finished_stages()
    pending = []
    for country in dict.fromkeys(countries):
        finished_stages = finished_by_country.get(country, {})
        if index > 0 and STAGES[index - 1] not in finished_stages:
            log.warning(
                "%s has no finished %s stage; skipping its %s",
                country,
                STAGES[index - 1],
                STAGES[index],
            )
        elif not (resume and STAGES[index] in finished_stages):
            pending.append(country)
    return pending


@dataclass(frozen=True)
class _StageAttempt:
    """A single attempt to run one stage for its pending countries."""

    run: RunFolder
    name: str
    countries: list[str]
    attempt: int
    buckets: int | None

    def saved(self, stage: str, table: str, **partitions: Collection) -> DataFrame:
        return self.run.table(stage, table).read(country=self.countries, **partitions)

    def shuffles_like_buckets(self) -> AbstractContextManager:
        """Return a context manager that scales shuffle partitions to the saved stock feed's bucket count."""
        return override_shuffle_partitions(
            self.run.spark, self.run.feed("stock").buckets
        )

    def save(self, **tables: DataFrame) -> None:
        """Write tables concurrently. Earlier results are only invalidated here, so they survive a bad source path."""

        def write_table(name: str) -> None:
            if name in BUCKETED_EXTRACTS:
                self.run.feed(name).save(tables[name], self.countries, self.buckets)
            else:
                # Don't shuffle the other extracts: that would lose their date ordering.
                compact = self.name != "extracts"
                self.run.table(self.name, name).replace(
                    tables[name], compact=compact, country=self.countries
                )

        self.run.record(self.name, self.countries, self.attempt, finished=False)
        map_concurrently(self.run.spark, write_table, tables)


def _save_extracts(tables: SourceTables | None, stage: _StageAttempt) -> None:
    if tables is None:
        raise ValueError(
            f"the source tables are needed to save the extracts of {', '.join(stage.countries)}"
        )
    inputs = RunInputs.from_tables(tables, stage.run.calendar, stage.countries)
    extracts = dict(
        zip(EXTRACTS, map_concurrently(tables.spark, inputs.extract, EXTRACTS))
    )
    # Later stages read only a few days of these extracts, so sorting by date lets scans skip the other pages.
    sorted_dfs = {
        name: extracts[name].sortWithinPartitions("country", "grass_date")
        for name in ("cost", "colour")
    }
    with scale_shuffles_to_input(extracts["stock"]):
        buckets = (
            estimate_bucket_count(extracts["stock"])
            if stage.buckets is None
            else stage.buckets
        )
        replace(stage, buckets=buckets).save(**extracts | sorted_dfs)


def _save_snapshots(stage: _StageAttempt) -> None:
    with saved_inputs(
        stage.run, stage.countries
    ) as inputs, stage.shuffles_like_buckets():
        positions = materialise(build_position_measures(inputs), "positions")
        unit_cost = select_as_of_rows(
            inputs.extract("cost"), inputs.calendar.report_dates
        ).dropDuplicates(SKU_AS_OF)
        stage.save(snapshot=snapshot(inputs, positions), unit_cost=unit_cost)


def _save_tracker(stage: _StageAttempt) -> None:
    with saved_inputs(
        stage.run, stage.countries
    ) as inputs, stage.shuffles_like_buckets():
        decisions = stage.saved(
            "snapshots", "snapshot", as_of=[inputs.calendar.four_weeks_ago]
        )
        signals, _ = run_concurrently(
            stage.run.spark,
            lambda: tracking.build_labelled_signals(
                inputs,
                filter_actively_sourced(decisions, inputs.sourcing, inputs.calendar),
            ),
            lambda: stage.save(tracker=tracking.build_sku_tracker(inputs, decisions)),
        )
        stage.save(
            requests=request_lead_times(signals),
            receipts=tracking.build_receipt_table(inputs, signals),
        )


def _publish_reports(stage: _StageAttempt) -> None:
    calendar = stage.run.calendar
    two_weeks_ago_df, yesterday_df = (
        fill_last_purchasable_date(stage.saved("snapshots", "snapshot", as_of=[as_of]))
        for as_of in (calendar.two_weeks_ago, calendar.yesterday)
    )
    reports = {
        "detail_two_weeks_ago": build_detail_report(two_weeks_ago_df),
        "detail_yesterday": build_detail_report(yesterday_df),
        **{cause: build_action_list(yesterday_df, cause) for cause in STOCKOUT_CAUSES},
        **{name: stage.saved("tracker", name) for name in TRACKER_TABLES},
    }
    stage.save(
        **{name: format_report(df, name, calendar) for name, df in reports.items()}
    )
