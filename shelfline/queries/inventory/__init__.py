"""Queries on inventory value, aging and reconciliation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfline.analytics import inventory, supply
from shelfline.operators.availability import with_stock_on_hand
from shelfline.operators.catalog import get_upcoming_bookings
from shelfline.operators.demand import with_trimmed_demand
from shelfline.operators.positions import build_stock_positions
from shelfline.plans.orders import order_lines
from shelfline.plans.snapshot import sourced, with_warehouse
from shelfline.queries.arguments import RUN_DATE, load_run_inputs, source
from shelfline.queries.extracts import sku_catalog
from shelfline.run_calendar import RunCalendar
from shelfline.sources.folders import materialise
from shelfline.sources.tables import SourceTables


def stock_sync_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile storefront stock against warehouse stock for each country and day."""
    tables = SourceTables.from_folder(spark, data_dir)
    return inventory.reconcile_stock(tables["daily_stock"], tables["warehouse_daily"])


def inventory_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly inventory value, cost of sales, days of inventory and slow-moving stock share by category."""
    tables = SourceTables.from_folder(spark, data_dir)
    return inventory.monthly_turnover(tables["daily_stock"], tables["warehouse_daily"])


def sku_abc_classes(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Classify each country's SKUs as A, B or C by their share of 90-day revenue."""
    stock = source(spark, data_dir, "daily_stock")
    calendar = RunCalendar(run_date)
    return inventory.classify_abc(
        stock, sku_catalog(spark, data_dir), calendar.sales_start, calendar.yesterday
    )


def stock_age_layers(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Split yesterday's warehouse stock into age layers by allocating it to receipts on a FIFO basis."""
    tables = SourceTables.from_folder(spark, data_dir)
    receipts = inventory.daily_receipts(
        tables["receipt_lines"].filter("quantity > 0"),
        tables["purchase_orders"],
        tables["purchase_requests"],
    )
    return inventory.fifo_age_layers(
        tables["warehouse_daily"], receipts, RunCalendar(run_date).yesterday
    )


def campaign_shortfall(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find SKUs whose warehouse stock will not cover their booked flash sales, with the first shortfall date."""
    tables = SourceTables.from_folder(spark, data_dir)
    bookings = get_upcoming_bookings(tables["flash_sale_stock"], run_date)
    return inventory.campaign_shortfall(
        bookings, tables["warehouse_daily"], RunCalendar(run_date).yesterday
    )


def stock_movement_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which the change in warehouse stock does not reconcile with receipts and sales."""
    tables = SourceTables.from_folder(spark, data_dir)
    receipts = inventory.daily_receipts(
        tables["receipt_lines"], tables["purchase_orders"], tables["purchase_requests"]
    )
    return inventory.stock_movements(
        tables["daily_stock"], tables["warehouse_daily"], receipts
    )


def stock_runout_projection(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Project each sourced SKU's stock-out date within the next four weeks from demand, flash sales and open orders."""
    tables = SourceTables.from_folder(spark, data_dir)
    inputs = load_run_inputs(spark, data_dir, run_date)
    yesterday = inputs.calendar.yesterday
    positions = (
        with_trimmed_demand(build_stock_positions(inputs.stock, [yesterday]))
        .transform(sourced, inputs, [yesterday], ["sourcing_status", "avg_lead_time"])
        .transform(with_stock_on_hand, inputs.extract("colour"), [yesterday])
    )
    open_lines = supply.open_lines(order_lines(tables, inputs.calendar))
    return supply.project_runout(
        positions,
        open_lines,
        get_upcoming_bookings(tables["flash_sale_stock"], yesterday),
        run_date,
    )


def surplus_supply_review(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find warehouse stock and open order units in excess of thirteen weeks of demand, for buyers to clear or cancel."""
    tables = SourceTables.from_folder(spark, data_dir)
    inputs = load_run_inputs(spark, data_dir, run_date)
    dates = [inputs.calendar.yesterday]
    positions = with_warehouse(
        with_trimmed_demand(build_stock_positions(inputs.stock, dates)), inputs, dates
    )
    open_lines = materialise(
        supply.open_lines(order_lines(tables, inputs.calendar)), "open-lines"
    )
    return supply.surplus_supply(positions, open_lines)
