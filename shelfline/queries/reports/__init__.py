"""Individual reports and summaries, built directly from the source tables and returned in their saved form."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.stock import STOCKOUT_CAUSES
from shelfline.jobs.daily import format_report
from shelfline.jobs.regional import publish_summary
from shelfline.operators import summaries
from shelfline.operators.lead_times import request_lead_times
from shelfline.operators.relational import union_all
from shelfline.operators.reports import (
    ACTION_LIST_SOURCE_COLUMNS,
    build_action_list,
    as_reported,
    build_detail_report,
    fill_last_purchasable_date,
    printable,
)
from shelfline.operators.tracker import with_follow_up
from shelfline.plans import tracking
from shelfline.plans.inputs import RunInputs
from shelfline.plans.snapshot import build_stockout_causes, snapshot, with_description
from shelfline.queries.arguments import RUN_DATE, resolve_output_folder, load_run_inputs
from shelfline.session import map_concurrently
from shelfline.sources.folders import Folder, materialise
from shelfline.sources.stored import PartitionedTable


def availability_detail_report(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the snapshot for two weeks ago and yesterday as published, with dates filled and text sanitised."""
    inputs = load_run_inputs(spark, data_dir, run_date)
    recent_df = snapshot(inputs).filter(F.col("as_of") >= inputs.calendar.two_weeks_ago)
    return printable(
        build_detail_report(
            fill_last_purchasable_date(materialise(recent_df, "snapshot"))
        )
    )


def stockout_action_lists(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish yesterday's five action lists of unavailable SKUs, one per stockout cause, and return their union."""
    inputs = load_run_inputs(spark, data_dir, run_date)
    output_folder = resolve_output_folder(spark, output_dir)
    yesterday_df = snapshot(inputs).filter(F.col("as_of") == inputs.calendar.yesterday)
    source_df = fill_last_purchasable_date(
        materialise(yesterday_df.selectExpr(*ACTION_LIST_SOURCE_COLUMNS), "snapshot")
    )

    def publish_action_list(cause: str) -> DataFrame:
        report_df = format_report(
            build_action_list(source_df, cause), cause, inputs.calendar
        )
        return _save_and_reload(report_df, output_folder / cause).withColumn(
            "report", F.lit(cause)
        )

    action_lists_df = union_all(
        map_concurrently(spark, publish_action_list, STOCKOUT_CAUSES)
    )
    return action_lists_df.selectExpr(
        *dict.fromkeys(
            ["country", "sku_id", "report", "report_date", *action_lists_df.columns]
        )
    )


def replenishment_tracker(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Save the tracker covering each actively sourced SKU from its reorder decision four weeks ago to yesterday."""
    inputs = load_run_inputs(spark, data_dir, run_date).with_shared_chain()
    decisions_df = as_reported(tracking.build_past_decisions(inputs, described=True))
    saved_df = _save_and_reload(
        tracking.build_sku_tracker(inputs, decisions_df),
        resolve_output_folder(spark, output_dir) / "tracker",
    )
    return saved_df.drop("decision_date", "report_date")


def request_lead_time_report(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Save buyers' response time to reorder signals and the remaining stock cover, per request and supplier."""
    signals_df = _build_labelled_signals(load_run_inputs(spark, data_dir, run_date))
    return _save_and_reload(
        request_lead_times(signals_df),
        resolve_output_folder(spark, output_dir) / "requests",
    )


def receipt_lead_time_report(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Save the days from reorder signal to first delivery and the supplier's planned lead time, per request and order."""
    inputs = load_run_inputs(spark, data_dir, run_date)
    receipts_df = tracking.build_receipt_table(inputs, _build_labelled_signals(inputs))
    return _save_and_reload(
        receipts_df, resolve_output_folder(spark, output_dir) / "receipts"
    )


def regional_availability_summary(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Save the regional summary of availability and stockout causes, with one column per country."""
    inputs = load_run_inputs(spark, data_dir, run_date)
    summary_df = summaries.summarise_regional_availability(
        _build_summary_periods(inputs)
    )
    saved_df = publish_summary(
        resolve_output_folder(spark, output_dir),
        "availability",
        summary_df,
        inputs.calendar,
    )
    return saved_df.drop("report_date")


def regional_replenishment_summary(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Save the regional summary of follow-up on SKUs that hit their reorder point, with one column per country."""
    inputs = load_run_inputs(spark, data_dir, run_date).with_shared_chain()
    summary_df = summaries.summarise_regional_replenishment(_build_follow_up(inputs))
    saved_df = publish_summary(
        resolve_output_folder(spark, output_dir),
        "replenishment",
        summary_df,
        inputs.calendar,
    )
    return saved_df.drop("block", "report_date")


def country_summary_sheets(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Save each country's availability and replenishment sheets, overall and by category cluster.

    These hold the metrics underlying the regional summaries, with 'others' broken down by reason.
    """
    inputs = load_run_inputs(spark, data_dir, run_date).with_shared_chain()
    periods_df, tracker_df = (
        as_reported(with_description(df, inputs))
        for df in (_build_summary_periods(inputs), _build_follow_up(inputs))
    )
    sheets_df = summaries.country_sheets(periods_df, tracker_df)
    return publish_summary(
        resolve_output_folder(spark, output_dir),
        "country_sheets",
        sheets_df,
        inputs.calendar,
    )


def _save_and_reload(df: DataFrame, folder: Folder) -> DataFrame:
    table = PartitionedTable(folder)
    table.replace(df)
    return table.read()


def _build_labelled_signals(inputs: RunInputs) -> DataFrame:
    return tracking.build_labelled_signals(
        inputs.with_shared_chain(), tracking.select_tracked_skus(inputs, labelled=True)
    )


def _build_summary_periods(inputs: RunInputs) -> DataFrame:
    calendar = inputs.calendar
    causes_df = build_stockout_causes(
        inputs, [calendar.two_weeks_ago, calendar.yesterday]
    )
    return summaries.select_summary_periods(as_reported(causes_df), calendar)


def _build_follow_up(inputs: RunInputs) -> DataFrame:
    status_df = tracking.build_stock_status(
        inputs, tracking.build_past_decisions(inputs)
    )
    return with_follow_up(status_df, inputs.chain, inputs.calendar)
