"""Queries on purchase orders and suppliers."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from shelfline.analytics import orders, policy, suppliers
from shelfline.operators.reorder import panel_histories, collect_purchase_spans
from shelfline.plans.inputs import RunInputs
from shelfline.plans.orders import order_lines, build_order_lines_with_suppliers
from shelfline.plans.snapshot import build_reorder_advice, with_warehouse
from shelfline.queries.arguments import RUN_DATE, load_run_inputs
from shelfline.run_calendar import RunCalendar
from shelfline.sources.tables import SourceTables


def order_line_outcomes(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return one row per order and SKU, with its supplier, confirmed and received units, and days to first delivery."""
    return build_order_lines_with_suppliers(
        SourceTables.from_folder(spark, data_dir), RunCalendar(run_date)
    ).select(
        *("order_id", "sku_id", "country", "supplier_id", "po_date"),
        *("confirmed_units", "received_units", "first_receipt_date", "lead_days"),
    )


def supplier_scorecard(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Score suppliers on fill rate, actual lead time, and on-time delivery against the lead time planned when ordering."""
    return suppliers.scorecard(
        build_order_lines_with_suppliers(
            SourceTables.from_folder(spark, data_dir), RunCalendar(run_date)
        )
    )


def open_order_aging(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Aggregate undelivered order units and their cost by supplier and age."""
    tables = SourceTables.from_folder(spark, data_dir)
    calendar = RunCalendar(run_date)
    lines = build_order_lines_with_suppliers(tables, calendar)
    return orders.open_order_aging(lines, tables["warehouse_daily"], calendar.yesterday)


def suggested_order_quantities(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the suggested order quantity, supplier and cost for each SKU recommended for reorder yesterday."""
    tables = SourceTables.from_folder(spark, data_dir)
    calendar = RunCalendar(run_date)
    inputs = RunInputs.from_tables(tables, calendar)
    yesterday = calendar.yesterday
    advice_with_stock = with_warehouse(
        build_reorder_advice(inputs, [yesterday]), inputs, [yesterday]
    )
    return orders.suggested_quantities(
        advice_with_stock, order_lines(tables, calendar), yesterday
    )


def receipt_survival_curve(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Estimate the probability that an order line is still undelivered after N days, treating open lines as censored."""
    calendar = RunCalendar(run_date)
    return orders.survival_curve(
        order_lines(SourceTables.from_folder(spark, data_dir), calendar),
        calendar.yesterday,
    )


def purchase_funnel_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a weekly funnel of purchase requests through rejection, ordering and receipt."""
    return orders.weekly_funnel(load_run_inputs(spark, data_dir, RUN_DATE).chain)


def sourcing_change_history(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Collapse daily sourcing rows into periods with an unchanged supplier, status and buyer (SCD Type 2)."""
    return suppliers.sourcing_periods(
        load_run_inputs(spark, data_dir, run_date).sourcing
    )


def supplier_sourcing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group substitutable suppliers into connected components, linked directly or transitively by shared SKUs."""
    tables = SourceTables.from_folder(spark, data_dir)
    return suppliers.sourcing_groups(tables["supplier_master"], tables["supplier_skus"])


def request_need_audit(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Check whether each SKU in the last six weeks' active requests was recommended, already on order or well stocked."""
    tables = SourceTables.from_folder(spark, data_dir)
    calendar = RunCalendar(run_date)
    inputs = RunInputs.from_tables(tables, calendar)
    panel_range = (calendar.panel_start, calendar.yesterday)
    start_date = calendar.sourcing_start + timedelta(1)
    requested_units = policy.requested_units(
        tables["purchase_requests"], tables["request_lines"], start_date, run_date
    )
    histories = panel_histories(inputs.stock_history, *panel_range, carry=())
    spans = collect_purchase_spans(inputs.chain, *panel_range)
    return policy.audit_requests(requested_units, histories, inputs.sourcing, spans)
