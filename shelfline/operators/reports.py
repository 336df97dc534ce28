"""The snapshot schema and the reports derived from the snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.stock import STOCKOUT_CAUSES
from shelfline.functions.text import null_if_missing, strip_control_characters
from shelfline.operators.availability import with_earliest_purchasable_date
from shelfline.operators.demand import WEEKLY_COLUMNS

DESCRIPTION_COLUMNS = (
    *("cat_cluster", "category", "shopid", "shop_name", "supplier_id", "supplier_name"),
    *("merchandiser", "brand", "item_name", "model_name", "purchase_type"),
)

SNAPSHOT_COLUMNS = (
    *(
        "country",
        "sku_id",
        "as_of",
        *DESCRIPTION_COLUMNS,
        "sourcing_status",
        "item_price",
        "cogs",
    ),
    *("purchasable_today", "last_purchasable_date", "days_since_purchasable"),
    *(
        "be_stock",
        "stock_on_hand",
        "reserved_stock",
        "sellable_stock",
        "incoming_stock",
    ),
    *(
        "pr_creation_date",
        "last_pr_id",
        "po_creation_date",
        "last_order_id",
        "last_rejected_date",
        "last_inbound_date",
    ),
    *("days_pr_to_oos", "days_pr_to_po", "days_since_pr", "days_since_po"),
    *(
        "pr_generated",
        "po_generated",
        "pr_in_progress",
        "po_in_progress",
        "cancelled_pr_po",
    ),
    *(
        "avg_lead_time",
        "stddev_lead_time",
        "internal_lead_time",
        "volatility",
        "safety_stock",
        "reorder_point",
    ),
    *("l30d_demand", "coverage", "reorder_recommendation", "previous_recommendation"),
    *(
        "demand_8w",
        *WEEKLY_COLUMNS,
        "organic_sales",
        *STOCKOUT_CAUSES,
        "slow_colour_last_week",
    ),
)

# Decimal places in the snapshot: 0 for durations in days, 2 for monetary amounts and units per day.
DECIMALS = {
    **dict.fromkeys(("avg_lead_time", "stddev_lead_time", "volatility"), 0),
    **dict.fromkeys(("safety_stock", "reorder_point", "coverage"), 0),
    **dict.fromkeys(
        ("item_price", "cogs", "l30d_demand", "demand_8w", *WEEKLY_COLUMNS), 2
    ),
}

# Columns shared by all action lists, followed by the extra columns needed to act on each stockout cause.
ACTION_LIST_COLUMNS = (
    "country",
    "sku_id",
    *DESCRIPTION_COLUMNS,
    "stock_on_hand",
    "organic_sales",
    "be_stock",
)
_NO_REQUEST_COLUMNS = (
    "last_purchasable_date",
    "cancelled_pr_po",
    "slow_colour_last_week",
)
ACTION_LIST_EXTRA_COLUMNS = {
    "stock_sync_issue": (),
    "oos_recent_no_pr": _NO_REQUEST_COLUMNS,
    "pr_but_no_po": ("pr_creation_date", "last_pr_id"),
    "po_but_no_stock": ("po_creation_date", "last_order_id"),
    "oos_long_no_pr": _NO_REQUEST_COLUMNS,
}
ACTION_LIST_SOURCE_COLUMNS = (
    "as_of",
    *ACTION_LIST_COLUMNS,
    *sorted(set().union(*ACTION_LIST_EXTRA_COLUMNS.values())),
    *STOCKOUT_CAUSES,
)


def as_reported(rows: DataFrame) -> DataFrame:
    """Round measures half to even and replace missing-value placeholders in description columns with null.

    Apply this last: all decisions are made on the unrounded values.
    """
    dtypes = dict(rows.dtypes)
    scales = {name: 10**places for name, places in DECIMALS.items() if name in dtypes}
    rounded_measures = {
        name: F.expr(f"rint({name} * {scale}) / {scale}")
        for name, scale in scales.items()
    }
    cleaned_descriptions = {
        name: null_if_missing(F.col(name))
        for name in DESCRIPTION_COLUMNS
        if dtypes.get(name) == "string"
    }
    return rows.withColumns(rounded_measures | cleaned_descriptions)


def printable(rows: DataFrame) -> DataFrame:
    """Strip control characters from string columns other than ``country``, so reports open in any spreadsheet."""
    string_cols = [
        name
        for name, data_type in rows.dtypes
        if data_type == "string" and name != "country"
    ]
    return rows.withColumns(
        {name: strip_control_characters(name) for name in string_cols}
    )


def fill_last_purchasable_date(snapshot: DataFrame) -> DataFrame:
    """Fill ``last_purchasable_date`` for never-purchasable SKUs with the earliest value in their country's snapshot."""
    return (
        with_earliest_purchasable_date(snapshot)
        .withColumn(
            "last_purchasable_date",
            F.coalesce("last_purchasable_date", "earliest_date"),
        )
        .selectExpr(*snapshot.columns)
    )


def build_detail_report(snapshot: DataFrame) -> DataFrame:
    """Return the snapshot without the request and order IDs, which only the action lists need."""
    return snapshot.drop("last_pr_id", "last_order_id")


def build_action_list(snapshot: DataFrame, cause: str) -> DataFrame:
    """Return the SKUs that are out of stock due to ``cause``, with the columns needed to resolve it."""
    return snapshot.filter(F.col(cause) == 1).selectExpr(
        *ACTION_LIST_COLUMNS, *ACTION_LIST_EXTRA_COLUMNS[cause]
    )
