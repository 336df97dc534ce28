"""Inventory analytics: reconciliation, turnover, ABC classification, aging and campaign shortfalls."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.dates import utc_date
from shelfline.functions.series import TOLERANCE
from shelfline.functions.stock import is_slow_stock, units_sold
from shelfline.keys import SKU, SKU_DAY
from shelfline.operators.ranking import with_running_totals
from shelfline.operators.relational import outer_join_feeds, sku_window, union_all
from shelfline.sources.folders import in_small_tasks

# A SKU qualifies for a class if higher-ranked SKUs account for less than this percentage of revenue.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def latest_non_null(warehouse: DataFrame, column: str, as_of: date) -> DataFrame:
    """Return each SKU's latest non-null value of a warehouse ``column`` on or before ``as_of``."""
    non_null_rows = warehouse.filter(
        F.isnotnull(column) & (F.col("grass_date") <= as_of)
    )
    return non_null_rows.groupBy(*SKU).agg(F.max_by(column, "grass_date").alias(column))


def daily_receipts(
    receipts: DataFrame, orders: DataFrame, requests: DataFrame
) -> DataFrame:
    """Sum ``received_units`` per SKU and UTC day. A receipt's country comes from its order's purchase request."""
    order_countries = (
        orders.select("order_id", "request_id")
        .distinct()
        .join(requests.select("request_id", "country"), "request_id")
    )
    return (
        receipts.dropna(subset=["inbound_time", "quantity"])
        .distinct()
        .join(order_countries, "order_id")
        .groupBy(*SKU, utc_date("inbound_time").alias("grass_date"))
        .agg(F.sum("quantity").alias("received_units"))
    )


def reconcile_stock(stock: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Reconcile storefront stock against warehouse stock, per country and day."""
    joined = outer_join_feeds(
        SKU_DAY,
        stock.selectExpr(*SKU_DAY, "be_stock", "true AS in_shop"),
        warehouse.selectExpr(*SKU_DAY, "stock_on_hand", "true AS in_warehouse"),
    )
    status_conditions = {
        "only_in_shop": "in_warehouse IS NULL",
        "only_in_warehouse": "in_shop IS NULL",
        "unknown_stock": "in_shop AND in_warehouse AND (be_stock IS NULL OR stock_on_hand IS NULL)",
        "in_step": "be_stock = stock_on_hand",
        "shop_higher": "be_stock > stock_on_hand",
        "warehouse_higher": "be_stock < stock_on_hand",
    }
    daily_summary = joined.groupBy("country", "grass_date").agg(
        *(
            F.count_if(F.expr(condition)).alias(name)
            for name, condition in status_conditions.items()
        ),
        F.expr("zeroifnull(sum(abs(be_stock - stock_on_hand))) AS gap_units"),
    )
    return in_small_tasks(daily_summary, stock, warehouse)


def monthly_turnover(stock: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Compute stock value, cost of sales, days of inventory and slow-moving stock share, by category and month."""
    joined = outer_join_feeds(
        SKU_DAY,
        stock.selectExpr(
            *SKU_DAY,
            "category",
            "greatest(sales, 0) + greatest(flash_sales, 0) AS sold",
        ),
        warehouse.dropna(subset=["cogs", "stock_on_hand"]).select(
            *SKU_DAY,
            "cogs",
            F.expr("cogs * greatest(stock_on_hand, 0) AS value"),
            is_slow_stock().alias("is_slow"),
        ),
    )
    total_value = F.sum("value")
    total_cost = F.sum("cost")
    return (
        joined.filter("sold IS NOT NULL AND cogs IS NOT NULL")
        .groupBy("country", "category", "grass_date")
        .agg(
            total_value.alias("value"),
            F.expr("sum(cogs * sold) AS cost"),
            F.expr("sum(IF(is_slow, value, 0)) AS slow"),
        )
        .groupBy(
            "country", "category", F.trunc("grass_date", "month").alias("month_start")
        )
        .agg(
            F.avg("value").alias("mean_stock_value"),
            total_cost.alias("cost_of_sales"),
            F.try_divide(total_value, total_cost).alias("days_of_inventory"),
            F.try_divide(F.sum("slow"), total_value).alias("slow_share"),
        )
        .transform(in_small_tasks, stock, warehouse)
    )


def classify_abc(
    stock: DataFrame, catalog: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Rank each country's SKUs by revenue over ``[start_date, end_date]`` and classify them as A, B or C.

    Revenue is summed as a decimal so that SKUs on a class boundary are classified deterministically.
    """
    sku_revenue = (
        stock.filter(
            F.col("grass_date").between(start_date, end_date) & (units_sold() != 0)
        )
        .select(*SKU_DAY, units_sold().alias("units"))
        .distinct()
        .groupBy(*SKU)
        .agg(F.sum("units").alias("units"))
        .join(catalog.select(*SKU, "item_price"), SKU)
        .selectExpr(
            *SKU,
            "units",
            "CAST(bround(units * item_price, 2) AS decimal(24, 2)) AS revenue",
        )
        .filter("revenue > 0")
    )
    ranked = with_running_totals(
        sku_revenue, ["country"], [F.desc("revenue"), F.asc("sku_id")], "revenue"
    )
    preceding_revenue_x100 = 100 * (F.col("running_total") - F.col("revenue"))
    total_revenue = F.col("group_total")
    return ranked.select(
        "country",
        "sku_id",
        "units",
        F.col("revenue").cast("double"),
        F.col("rank").alias("revenue_rank"),
        (F.col("running_total").cast("double") / total_revenue.cast("double")).alias(
            "cumulative_share"
        ),
        F.when(preceding_revenue_x100 < CLASS_A_PERCENT * total_revenue, "A")
        .when(preceding_revenue_x100 < CLASS_B_PERCENT * total_revenue, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def fifo_age_layers(
    warehouse: DataFrame, receipts: DataFrame, as_of: date
) -> DataFrame:
    """Allocate stock on hand on ``as_of`` to the most recent :func:`daily_receipts`, assuming FIFO depletion.

    Stock that cannot be matched to a receipt forms a final layer with a null date.
    """
    on_hand = (
        warehouse.filter((F.col("grass_date") == as_of) & (F.col("stock_on_hand") > 0))
        .select(*SKU, "stock_on_hand")
        .distinct()
    )
    newest_first = sku_window(F.desc_nulls_last("grass_date"))
    on_hand_units = F.max("stock_on_hand").over(Window.partitionBy(*SKU))
    newer_units = F.zeroifnull(
        F.sum("received_units").over(
            newest_first.rowsBetween(Window.unboundedPreceding, -1)
        )
    )
    return (
        union_all([receipts.filter(F.col("grass_date") <= as_of), on_hand])
        .withColumn("unexplained", on_hand_units - newer_units)
        .filter("unexplained > 0")
        .select(
            "country",
            "sku_id",
            F.col("grass_date").alias("receipt_date"),
            F.least("received_units", "unexplained").alias("units"),
            F.datediff(F.lit(as_of), "grass_date").alias("age_days"),
        )
    )


def campaign_shortfall(
    bookings: DataFrame, warehouse: DataFrame, as_of: date
) -> DataFrame:
    """Return the SKUs whose upcoming bookings exceed their stock on ``as_of``, with the first shortfall date."""
    cumulative_window = sku_window("start_date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        bookings.filter("stock > 0")
        .groupBy(*SKU, "start_date")
        .agg(F.sum("stock").alias("stock"))
        .withColumn("booked", F.sum("stock").over(cumulative_window))
        .join(latest_non_null(warehouse, "stock_on_hand", as_of), SKU, "left")
        .withColumn("available_units", F.greatest("stock_on_hand", F.lit(0.0)))
        .filter("booked > available_units")
        .groupBy("country", "sku_id", "available_units")
        .agg(
            F.max("booked").alias("booked_units"),
            F.expr("max(booked - available_units) AS short_units"),
            F.min("start_date").alias("first_short_date"),
        )
    )


def stock_movements(
    stock: DataFrame, warehouse: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Return the SKU-days where the change in warehouse stock differs from :func:`daily_receipts` minus sales."""
    stock_levels = warehouse.filter("stock_on_hand IS NOT NULL")
    opening = stock_levels.selectExpr(
        *SKU, "date_add(grass_date, 1) AS grass_date", "stock_on_hand AS opening_units"
    )
    closing = stock_levels.selectExpr(*SKU_DAY, "stock_on_hand AS closing_units")
    sales = stock.selectExpr(*SKU_DAY, "sales + zeroifnull(flash_sales) AS sold_units")
    ledger = outer_join_feeds(SKU_DAY, opening, closing, receipts, sales)
    return (
        ledger.withColumn("received_units", F.zeroifnull("received_units"))
        .selectExpr(
            *(
                "country",
                "sku_id",
                "grass_date",
                "opening_units",
                "closing_units",
                "received_units",
                "sold_units",
            ),
            "closing_units - opening_units - received_units + sold_units AS unexplained_units",
        )
        .filter(F.abs("unexplained_units") > TOLERANCE)
        .transform(in_small_tasks, opening, closing, sales)
    )
