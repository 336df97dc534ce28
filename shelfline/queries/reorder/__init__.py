"""Queries on the reorder panel, which recomputes the reorder decision for each of the last 56 days."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.analytics.availability import backtest_recommendations
from shelfline.analytics.policy import replay_policy
from shelfline.functions.dates import midnight_epoch
from shelfline.functions.stock import loaded_before
from shelfline.jobs.stored_panel import PanelPeriod, StoredPanel
from shelfline.operators import purchasing, reorder
from shelfline.plans.tracking import panel
from shelfline.queries.arguments import RUN_DATE, resolve_output_folder, load_run_inputs
from shelfline.run_calendar import RunCalendar
from shelfline.sources.tables import SourceTables


def open_purchase_days(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the days in the last eight weeks on which each SKU had an open purchase."""
    inputs = load_run_inputs(spark, data_dir, run_date)
    return purchasing.compute_open_purchase_days(
        inputs.chain, inputs.calendar.panel_start, inputs.calendar.yesterday
    )


def reorder_panel(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the point-in-time demand, reorder point and reorder decision for every SKU and day."""
    panel_df = panel(load_run_inputs(spark, data_dir, run_date))
    return panel_df.select("country", "sku_id", "reorder_date", *reorder.PANEL_MEASURES)


def reorder_panel_refresh(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    late_sourcing_day: date = date(2024, 5, 15),
    output_dir: str | None = None,
) -> DataFrame:
    """Build and store the previous day's panel, then refresh it incrementally with newly arrived rows.

    The initial build excludes stock rows loaded on the run date, sourcing rows for yesterday and
    ``late_sourcing_day``, and purchase documents from two days before the run date onward.
    """
    tables = SourceTables.from_folder(spark, data_dir)
    calendar = RunCalendar(run_date)
    document_cutoff = midnight_epoch(calendar.days_ago(2))
    late_conditions = {
        "daily_stock": ~loaded_before(run_date),
        "sourcing_daily": (F.col("grass_date") == late_sourcing_day)
        | (F.col("grass_date") >= calendar.yesterday),
        "purchase_requests": F.col("ctime") >= document_cutoff,
        "purchase_orders": F.col("ctime") >= document_cutoff,
        "receipt_lines": F.isnotnull("inbound_time")
        & (F.col("inbound_time") >= document_cutoff),
    }
    initial_tables = late_tables = tables
    for name, condition in late_conditions.items():
        initial_tables = initial_tables.restricted(name, ~condition)
        late_tables = late_tables.restricted(name, condition)
    stored_panel = StoredPanel(
        resolve_output_folder(spark, output_dir) / "reorder_panel"
    )
    period = PanelPeriod.of(calendar)
    stored_panel.build(initial_tables, period.moved(-1))
    stored_panel.refresh(tables, late_tables, period)
    return stored_panel.read(period.last)


def reorder_signals(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return one signal per completed streak of days with a reorder recommendation, dated by its last day."""
    return reorder.reorder_signals(
        panel(load_run_inputs(spark, data_dir, run_date), decisions_only=True)
    )


def latest_reorder_block(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the start date of each SKU's latest streak of reorder recommendations and that day's reorder point."""
    return reorder.find_latest_reorder_block(
        panel(load_run_inputs(spark, data_dir, run_date))
    )


def advice_backtest(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Backtest whether reorder recommendations preceded actual stockouts."""
    inputs = load_run_inputs(spark, data_dir, run_date)
    return backtest_recommendations(
        panel(inputs, decisions_only=True), inputs.calendar.yesterday
    )


def reorder_policy_replay(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Simulate six weeks of always ordering at the reorder point and compare the outcome with actuals."""
    inputs = load_run_inputs(spark, data_dir, run_date)
    start_date = inputs.calendar.sourcing_start
    end_date = inputs.calendar.yesterday
    histories_df = reorder.panel_histories(
        inputs.stock_history, start_date, end_date, carry=["sales", "flash_sales"]
    )
    return replay_policy(reorder.decide_days(histories_df, inputs.sourcing, spans=None))
