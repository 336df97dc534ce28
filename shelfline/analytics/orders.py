"""Purchasing analytics: order fulfilment, open order aging, the request funnel and suggested order quantities."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.analytics.inventory import latest_non_null
from shelfline.functions.dates import midnight_epoch, utc_date, week_start
from shelfline.functions.purchasing import (
    ACTIVE_ORDER_STATUSES,
    is_active_order,
    is_rejected_request,
)
from shelfline.functions.series import TOLERANCE, collect_daily_series
from shelfline.functions.stock import ACTIVELY_SOURCED
from shelfline.keys import ORDER_LINE, REQUEST, SKU
from shelfline.operators.relational import lookup
from shelfline.operators.reorder import is_reorder_recommended
from shelfline.operators.sourcing import deduplicate_sourcing

# Inclusive maximum age in days of each open order band; older orders fall into LAST_AGE_BAND.
AGE_BANDS = {"0-7": 7, "8-14": 14, "15-28": 28}
LAST_AGE_BAND = "29+"

# Days of demand that a new order should cover beyond the reorder point.
ORDER_CYCLE_DAYS = 14
# Undelivered units of orders older than this are no longer expected to arrive.
EXPECTED_WITHIN_DAYS = 28


def order_lines(
    orders: DataFrame, requests: DataFrame, receipts: DataFrame, as_of: date
) -> DataFrame:
    """Return confirmed units, received units and first receipt date per active order and SKU, through ``as_of``.

    Receipts without a positive quantity or dated before their order are ignored.
    """
    cutoff_epoch = midnight_epoch(as_of + timedelta(1))
    lines = (
        orders.filter(
            F.col("status").isin(*ACTIVE_ORDER_STATUSES)
            & (F.col("ctime") < cutoff_epoch)
        )
        .select(
            "order_id",
            "request_id",
            utc_date("ctime").alias("po_date"),
            F.inline("sku_lines"),
        )
        .filter("sku_id IS NOT NULL")
        .distinct()
        .join(requests.select("request_id", "country"), "request_id")
        .groupBy(*ORDER_LINE)
        .agg(
            F.min("country").alias("country"),
            F.min("po_date").alias("po_date"),
            F.sum("confirmed_quantity").alias("confirmed_units"),
        )
    )
    receipt_histories = (
        receipts.filter(
            (F.col("quantity") > 0) & (F.col("inbound_time") < cutoff_epoch)
        )
        .distinct()
        .groupBy(*ORDER_LINE, utc_date("inbound_time").alias("grass_date"))
        .agg(F.sum("quantity").alias("units"))
        .groupBy(*ORDER_LINE)
        .agg(collect_daily_series("units").alias("days"))
    )
    return (
        lines.join(receipt_histories, ORDER_LINE, "left")
        .withColumn("days", F.expr("filter(days, day -> day.grass_date >= po_date)"))
        .selectExpr(
            *lines.columns,
            "zeroifnull(aggregate(days, 0L, (units, day) -> units + day.units)) AS received_units",
            "get(days, 0).grass_date AS first_receipt_date",
        )
        .withColumn("lead_days", F.datediff("first_receipt_date", "po_date"))
    )


def with_supplier(lines: DataFrame, sourcing: DataFrame) -> DataFrame:
    """Add the SKU's current ``supplier_id`` and its planned lead time (``planned_days``) as of the order date."""
    suppliers = (
        deduplicate_sourcing(sourcing, "supplier_id", "avg_lead_time")
        .groupBy(*SKU)
        .agg(
            F.max_by("supplier_id", "grass_date").alias("supplier_id"),
            collect_daily_series(
                "avg_lead_time", where=F.isnotnull("avg_lead_time")
            ).alias("plans"),
        )
    )
    planned_days = F.expr(
        "try_element_at(filter(plans, plan -> plan.grass_date <= po_date), -1).avg_lead_time"
    )
    return (
        lookup(lines, suppliers, SKU)
        .withColumn("planned_days", planned_days)
        .drop("plans")
    )


def open_order_aging(lines: DataFrame, warehouse: DataFrame, as_of: date) -> DataFrame:
    """Aggregate undelivered units and their cost by supplier and age band."""
    age = F.datediff(F.lit(as_of), "po_date")
    band = F.coalesce(
        *(F.when(age <= max_age, name) for name, max_age in AGE_BANDS.items()),
        F.lit(LAST_AGE_BAND),
    )
    return (
        lines.withColumn(
            "open_units", F.col("confirmed_units") - F.col("received_units")
        )
        .filter("open_units > 0")
        .transform(lookup, latest_non_null(warehouse, "cogs", as_of), SKU)
        .groupBy("country", "supplier_id", band.alias("age_band"))
        .agg(
            F.count("*").alias("open_lines"),
            F.sum("open_units").alias("open_units"),
            F.min("po_date").alias("oldest_po_date"),
            F.sum(F.col("open_units") * F.col("cogs")).alias("open_cost"),
            F.count_if(F.isnull("cogs")).alias("uncosted_lines"),
        )
    )


def suggested_quantities(advice: DataFrame, lines: DataFrame, as_of: date) -> DataFrame:
    """Compute order quantities for actively sourced SKUs that have demand and are due for reorder on ``as_of``.

    ``advice`` must include the warehouse position. The target is demand over the reorder point plus one
    order cycle, plus campaign reserves. Current stock and undelivered units of recent orders are subtracted
    from it. Current stock is the larger of shop and warehouse stock, so a sync failure triggers no order.
    """
    on_order = (
        lines.filter(F.col("po_date") >= as_of - timedelta(EXPECTED_WITHIN_DAYS))
        .groupBy(*SKU)
        .agg(
            F.expr(
                "sum(greatest(confirmed_units - received_units, 0)) AS expected_units"
            )
        )
    )
    target_units = F.col("l30d_demand") * (
        F.col("reorder_point") + ORDER_CYCLE_DAYS
    ) + F.zeroifnull("reserved_stock")
    shortfall = F.col("target_units") - F.col("stock_units") - F.col("expected_units")
    return (
        advice.filter(
            is_reorder_recommended()
            & (F.col("sourcing_status") == ACTIVELY_SOURCED)
            & (F.col("l30d_demand") > 0)
        )
        .join(on_order, SKU, "left")
        .withColumns(
            {
                "target_units": target_units,
                "stock_units": F.greatest("be_stock", "stock_on_hand", F.lit(0.0)),
                "expected_units": F.zeroifnull("expected_units"),
            }
        )
        .withColumn("order_units", F.ceil(shortfall - TOLERANCE))
        .filter("order_units > 0")
        .selectExpr(
            *(
                "country",
                "sku_id",
                "supplier_id",
                "target_units",
                "stock_units",
                "expected_units",
                "order_units",
            ),
            "order_units * cogs AS order_cost",
        )
    )


def survival_curve(lines: DataFrame, as_of: date) -> DataFrame:
    """Estimate the Kaplan-Meier probability that an order line is still undelivered after each number of days.

    Open lines are right-censored at ``as_of``. The window functions run over one row per duration
    rather than one row per line.
    """
    duration = F.coalesce("lead_days", F.datediff(F.lit(as_of), "po_date"))
    conditional_survival = 1 - F.col("delivered") / F.col("at_risk")
    cumulative_window = Window.partitionBy("country").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        lines.groupBy("country", duration.alias("duration_days"))
        .agg(F.count("*").alias("lines"), F.count("lead_days").alias("delivered"))
        .withColumn(
            "at_risk",
            F.sum("lines").over(cumulative_window.orderBy(F.desc("duration_days"))),
        )
        .filter("delivered > 0")
        .select("country", "duration_days", "at_risk", "delivered")
        .withColumn(
            "still_waiting",
            F.product(conditional_survival).over(
                cumulative_window.orderBy("duration_days")
            ),
        )
    )


def weekly_funnel(purchase_chain: DataFrame) -> DataFrame:
    """Count each week's rejected, ordered and received requests, with mean days to order and to receipt."""
    is_ordered = ~is_rejected_request() & is_active_order()
    is_received = is_ordered & (F.col("inbound_quantity") > 0)
    return (
        purchase_chain.groupBy(*REQUEST, "pr_date")
        .agg(
            F.bool_or(is_rejected_request()).alias("is_rejected"),
            F.min(F.when(is_ordered, F.datediff("po_date", "pr_date"))).alias(
                "days_to_order"
            ),
            F.min(F.when(is_received, F.datediff("inbound_date", "pr_date"))).alias(
                "days_to_receipt"
            ),
        )
        .groupBy("country", week_start("pr_date").alias("week_start"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if("is_rejected").alias("rejected"),
            F.count("days_to_order").alias("ordered"),
            F.count("days_to_receipt").alias("received"),
            F.avg("days_to_order").alias("mean_days_to_order"),
            F.avg("days_to_receipt").alias("mean_days_to_receipt"),
        )
    )
