"""Order lines as of the end of yesterday."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfline.analytics import orders
from shelfline.plans.inputs import RunInputs
from shelfline.run_calendar import RunCalendar
from shelfline.sources.tables import SourceTables


def order_lines(tables: SourceTables, calendar: RunCalendar) -> DataFrame:
    return orders.order_lines(
        tables["purchase_orders"],
        tables["purchase_requests"],
        tables["receipt_lines"],
        calendar.yesterday,
    )


def build_order_lines_with_suppliers(
    tables: SourceTables, calendar: RunCalendar
) -> DataFrame:
    """Return :func:`order_lines` with each SKU's supplier and planned lead time as of the order date."""
    return orders.with_supplier(
        order_lines(tables, calendar), RunInputs.from_tables(tables, calendar).sourcing
    )
