"""Compare stock and open orders with forecast demand to project stockouts and surplus supply."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.series import let
from shelfline.functions.stock import (
    UNIT_TOLERANCE,
    clip_to_zero,
    zero_if_negligible,
    ceil_days,
)
from shelfline.keys import SKU
from shelfline.operators.relational import sku_window, union_all

PROJECTED_DAYS = 28
# Supply beyond this many days of demand is surplus.
DEMAND_HORIZON_DAYS = 91


def open_lines(order_lines: DataFrame) -> DataFrame:
    """Return the order lines that are not fully delivered, with the outstanding quantity as ``units``."""
    open_units = F.col("confirmed_units") - F.col("received_units")
    return order_lines.select(
        *SKU, "order_id", "po_date", open_units.alias("units")
    ).filter("units > 0")


def project_runout(
    positions: DataFrame,
    lines: DataFrame,
    bookings: DataFrame,
    start: date,
    days: int = PROJECTED_DAYS,
) -> DataFrame:
    """Project each position's warehouse stock for ``days`` from ``start`` and find the first shortage date.

    Lines from :func:`open_lines` arrive on their order date plus the SKU's lead time. Lines that are overdue or
    have no lead time count as ``unscheduled_units`` and never arrive. Daily demand is the SKU's demand plus
    its flash-sale ``bookings``; unmet demand is lost, not backordered. The projection is null if demand is null.
    """
    ordered = _daily_units_map(
        lines, F.datediff("po_date", F.lit(start)), "units", "ordered"
    )
    sales = bookings.filter(
        (F.col("stock") > 0)
        & F.col("start_date").between(start, start + timedelta(days - 1))
    )
    booked = _daily_units_map(
        sales, F.datediff("start_date", F.lit(start)), "stock", "booked"
    )
    lead_days = F.col("lead_days")

    def sum_units_due(arrival_filter: Callable[[Column], Column]) -> Column:
        quantities = F.map_values(
            F.map_filter("ordered", lambda day, _: arrival_filter(day + lead_days))
        )
        return F.zeroifnull(
            F.aggregate(
                quantities, F.lit(0).cast("bigint"), lambda acc, units: acc + units
            )
        )

    def simulate_day(state: Column, day: Column) -> Column:
        def update_state(balance: Column) -> Column:
            shortage = zero_if_negligible(-balance)
            runout_date = F.coalesce(
                state.runout_date, F.when(shortage > 0, F.date_add(F.lit(start), day))
            )
            return _outcome(
                state.short_units + shortage, runout_date, zero_if_negligible(balance)
            )

        inbound_units = F.zeroifnull(F.try_element_at("ordered", day - lead_days))
        demand = clip_to_zero("l30d_demand") + F.zeroifnull(
            F.try_element_at("booked", day)
        )
        return let(state.closing_units + inbound_units - demand, update_state)

    initial_state = _outcome(
        F.lit(0.0), F.lit(None).cast("date"), F.col("opening_units")
    )
    final_state = F.aggregate(F.lit(list(range(days))), initial_state, simulate_day)
    return (
        positions.join(ordered, SKU, "left")
        .join(booked, SKU, "left")
        .withColumn("opening_units", clip_to_zero("stock_on_hand"))
        .withColumn(
            "lead_days",
            F.when(
                F.isnotnull("avg_lead_time"), ceil_days(clip_to_zero("avg_lead_time"))
            ),
        )
        .select(
            *("country", "sku_id", "opening_units"),
            sum_units_due(lambda day: day.between(0, days - 1)).alias("incoming_units"),
            sum_units_due(lambda day: day.isNull() | (day < 0)).alias(
                "unscheduled_units"
            ),
            F.inline(F.array(F.when(F.isnotnull("l30d_demand"), final_state))),
        )
    )


def surplus_supply(
    positions: DataFrame, lines: DataFrame, days: int = DEMAND_HORIZON_DAYS
) -> DataFrame:
    """Compute the units of each SKU's stock, and of each of its :func:`open_lines`, beyond ``days`` of demand.

    Campaign reservations count as demand. Stock is allocated first, then orders from oldest to newest,
    so the newest orders are the ones to cancel. The running total is computed across a SKU's order dates and
    then within each date, so a skewed SKU with many orders is never sorted in a single task.
    """
    demand = F.ceil(
        days * clip_to_zero("l30d_demand")
        + clip_to_zero("reserved_stock")
        - UNIT_TOLERANCE
    )
    stock = positions.filter("l30d_demand IS NOT NULL").select(
        *SKU,
        F.struct(demand.alias("needed_units"), "cogs").alias("terms"),
        clip_to_zero("stock_on_hand").alias("total"),
    )
    daily_orders = lines.groupBy(*SKU, "po_date").agg(
        F.sum("units").cast("double").alias("total")
    )
    # The stock row has a null po_date, so it sorts first.
    date_window = sku_window("po_date")
    prior_supply = F.zeroifnull(
        F.sum("total").over(date_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    days_with_surplus = (
        union_all([stock, daily_orders])
        .withColumns(
            {"terms": F.first("terms").over(date_window), "before": prior_supply}
        )
        .filter("before + total > terms.needed_units")
    )
    intraday_total = F.sum("units").over(
        Window.partitionBy(*SKU, "po_date").orderBy("order_id")
    )
    supply = F.coalesce(F.col("units").cast("double"), "total")
    surplus = F.least(
        supply,
        F.col("before")
        + F.coalesce(intraday_total, "total")
        - F.col("terms.needed_units"),
    )
    return (
        days_with_surplus.join(lines, [*SKU, "po_date"], "left")
        .withColumns({"supply_units": supply, "surplus_units": surplus})
        .filter("surplus_units > 0")
        .selectExpr(
            *(
                "country",
                "sku_id",
                "order_id",
                "po_date",
                "terms.needed_units",
                "supply_units",
                "surplus_units",
            ),
            "surplus_units * terms.cogs AS surplus_cost",
        )
    )


def _daily_units_map(
    df: DataFrame, day_offset: Column, units_col: str, map_col: str
) -> DataFrame:
    """Return one row per SKU, with ``map_col`` mapping each ``day_offset`` to the sum of ``units_col``."""
    daily = df.groupBy(*SKU, day_offset.alias("day")).agg(
        F.sum(units_col).alias("units")
    )
    return daily.groupBy(*SKU).agg(
        F.map_from_entries(F.collect_list(F.struct("day", "units"))).alias(map_col)
    )


def _outcome(shortage: Column, runout_date: Column, stock: Column) -> Column:
    return F.struct(
        shortage.alias("short_units"),
        runout_date.alias("runout_date"),
        stock.alias("closing_units"),
    )
