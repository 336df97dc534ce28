"""The ten extracts that a daily run reads from the source tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.stock import is_own_stock
from shelfline.operators import catalog
from shelfline.operators.chain import prefilter_documents, purchase_chain
from shelfline.run_calendar import RunCalendar
from shelfline.sources.tables import SourceTables

# Above this many countries, a run uses so many of the purchase documents that prefiltering is not worth the cost.
FEW_COUNTRIES_THRESHOLD = 3

_DOCUMENT_TABLES = ("request_lines", "purchase_orders", "receipt_lines")


def _extract_stock(tables: SourceTables, calendar: RunCalendar) -> DataFrame:
    return tables["daily_stock"].filter(
        is_own_stock() & (F.col("grass_date") >= calendar.stock_start)
    )


def _extract_sourcing(tables: SourceTables, calendar: RunCalendar) -> DataFrame:
    return tables["sourcing_daily"].filter(
        F.col("grass_date") >= calendar.sourcing_start
    )


def warehouse_history(tables: SourceTables, calendar: RunCalendar) -> DataFrame:
    """Return the warehouse rows that the cost and colour extracts both select from."""
    return tables["warehouse_daily"].filter(F.col("grass_date") >= calendar.stock_start)


def _extract_cost(tables: SourceTables, calendar: RunCalendar) -> DataFrame:
    return warehouse_history(tables, calendar).select(
        "country", "sku_id", "grass_date", "cogs"
    )


def _extract_colour(tables: SourceTables, calendar: RunCalendar) -> DataFrame:
    return warehouse_history(tables, calendar).select(
        "country", "sku_id", "color", "stock_on_hand", "grass_date"
    )


def _extract_category(tables: SourceTables, calendar: RunCalendar) -> DataFrame:
    return tables["category_map"]


def _extract_profile(tables: SourceTables, calendar: RunCalendar) -> DataFrame:
    return catalog.filter_own_listings(tables["item_profile"])


def _extract_brand(tables: SourceTables, calendar: RunCalendar) -> DataFrame:
    return catalog.get_sku_brands(
        tables["daily_stock"], tables["item_profile"], calendar.report_dates
    )


def whole_chain(tables: SourceTables, calendar: RunCalendar | None = None) -> DataFrame:
    """Build the full purchase chain, which does not depend on the run date.

    When only a few countries are selected, documents stored without a country are prefiltered by their requests.
    """
    requests = tables["purchase_requests"]
    documents = [tables[name] for name in _DOCUMENT_TABLES]
    if (
        tables.countries
        and len(tables.countries) <= FEW_COUNTRIES_THRESHOLD
        and not all(map(tables.has_countries, _DOCUMENT_TABLES))
    ):
        documents = prefilter_documents(requests, *documents)
    return purchase_chain(requests, *documents)


def _extract_campaign(tables: SourceTables, calendar: RunCalendar) -> DataFrame:
    return catalog.compute_campaign_reserve(
        tables["flash_sale_stock"], calendar.run_date
    )


def _extract_purchase_type(tables: SourceTables, calendar: RunCalendar) -> DataFrame:
    return catalog.get_linked_purchase_types(
        tables["supplier_skus"], tables["supplier_master"], calendar.run_date
    )


# Every extract has a ``country`` column. The first six are simple filters and do not deduplicate rows.
EXTRACTS: dict[str, Callable[[SourceTables, RunCalendar], DataFrame]] = {
    "stock": _extract_stock,
    "sourcing": _extract_sourcing,
    "cost": _extract_cost,
    "colour": _extract_colour,
    "category": _extract_category,
    "profile": _extract_profile,
    "brand": _extract_brand,
    "chain": whole_chain,
    "campaign": _extract_campaign,
    "purchase_type": _extract_purchase_type,
}
