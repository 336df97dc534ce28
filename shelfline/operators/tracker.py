"""Track the outcome of each SKU's reorder decision from four weeks ago."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.purchasing import is_active_purchase
from shelfline.functions.series import let, entry_on_date, total
from shelfline.functions.stock import ACTIVELY_SOURCED, STOCKOUT_MARKER, coverage
from shelfline.functions.text import y_or_n
from shelfline.keys import SKU
from shelfline.operators.availability import find_onsets
from shelfline.operators.chain import fulfilment
from shelfline.operators.purchasing import compute_recent_progress
from shelfline.operators.relational import first_row_per_key
from shelfline.operators.reorder import is_reorder_recommended
from shelfline.operators.sourcing import deduplicate_sourcing
from shelfline.run_calendar import RunCalendar

# Sort order used to select each SKU's first purchase from the purchase chain.
PURCHASE_ORDERING = ("pr_date", "po_date", "inbound_date", "pr_id", "order_id")


def filter_actively_sourced(
    decisions: DataFrame, sourcing: DataFrame, calendar: RunCalendar
) -> DataFrame:
    """Keep the decisions for SKUs that were actively sourced yesterday, using yesterday's ``avg_lead_time``."""
    yesterday_sourcing = sourcing.filter(F.col("grass_date") == calendar.yesterday)
    active_skus = deduplicate_sourcing(
        yesterday_sourcing, "sourcing_status", "avg_lead_time"
    ).filter(F.col("sourcing_status") == ACTIVELY_SOURCED)
    return decisions.drop("avg_lead_time").join(
        active_skus.select(*SKU, "avg_lead_time"), SKU
    )


def with_stock_status(decisions: DataFrame, calendar: RunCalendar) -> DataFrame:
    """Add yesterday's availability and forecast, the days from decision to stockout, and 90-day sales.

    As in :func:`with_follow_up`, ``decisions`` must include each SKU's history in ``stock_days``.
    """
    stock_days = F.col("stock_days")
    decision_date = calendar.four_weeks_ago

    def is_out_of_stock(day: Column) -> Column:
        return F.when(day.isNotNull(), day["real_sales"].eqNullSafe(STOCKOUT_MARKER))

    latest_day = F.col("latest_day")
    last_day_before_decision = F.try_element_at(
        F.filter(stock_days, lambda day: day["grass_date"] < decision_date), F.lit(-1)
    )
    first_stockout_date = F.get(find_onsets(stock_days, decision_date), 0)["oos_date"]
    sales_days = F.filter(
        stock_days,
        lambda day: day["grass_date"].between(calendar.sales_start, calendar.yesterday),
    )
    daily_units_sold = F.transform(
        sales_days,
        lambda day: F.zeroifnull(day["sales"]) + F.zeroifnull(day["flash_sales"]),
    )
    return (
        decisions.withColumn(
            "latest_day", entry_on_date(stock_days, calendar.yesterday)
        )
        .withColumns(
            {
                "purchasable": F.when(
                    latest_day.isNotNull(), y_or_n(~is_out_of_stock(latest_day))
                ),
                "forecast_yesterday": latest_day["l30d_forecast"],
                "rop_to_oos": F.when(
                    is_out_of_stock(latest_day) & is_reorder_recommended(),
                    F.datediff(first_stockout_date, F.lit(decision_date)),
                ),
                "previous_date_oos": let(
                    last_day_before_decision, is_out_of_stock
                ).cast("int"),
                "total_90d_sales": total(daily_units_sold),
            }
        )
        .drop("latest_day")
    )


def with_current_terms(
    tracked_skus: DataFrame,
    costs: DataFrame,
    catalog: DataFrame,
    chain: DataFrame,
    calendar: RunCalendar,
) -> DataFrame:
    """Add yesterday's ``cogs``, ``cancelled_pr_po`` and, for SKUs listed yesterday, ``item_price``."""
    yesterday = calendar.yesterday
    yesterday_costs = (
        costs.filter(F.col("grass_date") == yesterday)
        .groupBy(*SKU)
        .agg(F.max("cogs").alias("cogs"))
    )
    return (
        tracked_skus.join(yesterday_costs, SKU, "left")
        .join(catalog.select(*SKU, "item_price"), SKU, "left")
        .join(
            compute_recent_progress(chain, [yesterday]).selectExpr(
                *SKU, "cancelled_pr_po AS cancelled"
            ),
            SKU,
            "left",
        )
        .withColumns(
            {
                "item_price": F.when(F.isnotnull("purchasable"), F.col("item_price")),
                "cancelled_pr_po": F.coalesce("cancelled", F.lit("no")),
            }
        )
        .drop("cancelled")
    )


def with_lead_times(purchases: DataFrame, reorder_date: Column) -> DataFrame:
    """Add lead times in days: reorder point to request, request to order, order to receipt, and end to end."""
    return purchases.withColumns(
        {
            "lead_time_rop_to_pr": F.datediff("pr_date", reorder_date),
            "lead_time_pr_to_po": F.datediff("po_date", "pr_date"),
            "lead_time_po_to_inbound": F.datediff("inbound_date", "po_date"),
            "lead_time_rop_to_inbound": F.datediff("inbound_date", reorder_date),
        }
    )


def with_follow_up(
    decisions: DataFrame, chain: DataFrame, calendar: RunCalendar
) -> DataFrame:
    """Add the first purchase after each 'yes' decision, with its lead times, fulfilment and forecast coverage.

    Coverage on the request date includes the requested quantity. All added columns are null for 'no' decisions.
    """
    decision_date = calendar.four_weeks_ago

    def is_in_period(date_col: str) -> Column:
        return (F.col(date_col) >= decision_date) & (
            F.col(date_col) < calendar.yesterday
        )

    def compute_forecast_coverage(as_of: Column, incoming_stock: Column) -> Column:
        return let(
            entry_on_date("stock_days", as_of),
            lambda row: coverage(
                row["be_stock"] + incoming_stock, row["l30d_forecast"]
            ),
        )

    candidates = chain.filter(
        is_active_purchase()
        & is_in_period("pr_date")
        & (F.isnull("order_id") | is_in_period("po_date"))
    )
    join_keys = [*SKU, "pr_id", "order_id"]
    first_purchase = (
        first_row_per_key(
            candidates.select(*SKU, *PURCHASE_ORDERING, "pr_quantity"),
            SKU,
            PURCHASE_ORDERING,
        )
        .join(
            fulfilment(chain.filter(is_in_period("pr_date"))).select(
                *join_keys, "fulfilment"
            ),
            join_keys,
            "left",
        )
        .withColumn("reorder_recommendation", F.lit("yes"))
    )
    return (
        decisions.join(first_purchase, [*SKU, "reorder_recommendation"], "left")
        .transform(with_lead_times, F.lit(decision_date))
        .withColumns(
            {
                "coverage_at_rop": F.when(
                    is_reorder_recommended(),
                    compute_forecast_coverage(F.lit(decision_date), F.lit(0)),
                ),
                "coverage_at_pr": compute_forecast_coverage(
                    F.col("pr_date"), F.col("pr_quantity")
                ),
            }
        )
    )
