"""Plans for the availability snapshot, and smaller plans that compute only part of it.

All as-of dates and countries are processed in a single plan, which shuffles the stock history once.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.stock import INTERNAL_LEAD_DAYS
from shelfline.keys import SKU, SKU_AS_OF
from shelfline.operators import availability, demand, purchasing, reorder
from shelfline.operators.positions import (
    build_sku_histories,
    build_stock_positions,
    to_positions,
)
from shelfline.operators.reports import SNAPSHOT_COLUMNS, as_reported
from shelfline.operators.sourcing import SOURCING_COLUMNS, deduplicate_sourcing
from shelfline.plans.inputs import RunInputs


def build_weekly_positions(
    inputs: RunInputs, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Build stock positions for the report dates, with their weekly demand profile."""
    dates = inputs.calendar.report_dates
    return (
        build_sku_histories(inputs.stock, dates, passthrough_columns)
        .transform(demand.with_weekly_readings, inputs.stock_history)
        .transform(to_positions)
        .transform(demand.with_weekly_profile, dates)
    )


def with_warehouse(
    positions: DataFrame, inputs: RunInputs, dates: Sequence[date]
) -> DataFrame:
    """Add the warehouse position on ``dates``."""
    warehouse = inputs.extract("warehouse")
    reserves = inputs.extract("campaign")
    return availability.with_warehouse_position(positions, warehouse, reserves, dates)


def build_reorder_advice(
    inputs: RunInputs, dates: Sequence[date], include_description: bool = False
) -> DataFrame:
    """Compute the unrounded reorder decision for each sourced SKU on ``dates``, optionally with description columns."""
    passthrough_columns = (
        ["be_stock", "category", "shopid"] if include_description else ["be_stock"]
    )
    sourcing_columns = (
        SOURCING_COLUMNS
        if include_description
        else ["sourcing_status", "supplier_id", *reorder.LEAD_TIME_COLUMNS]
    )
    decisions = (
        build_stock_positions(inputs.stock, dates, passthrough_columns)
        .transform(demand.with_trimmed_demand)
        .transform(demand.with_volatility)
        .transform(sourced, inputs, dates, sourcing_columns)
        .transform(purchasing.with_purchase_progress, inputs.chain, dates)
        .transform(reorder.with_reorder_decision, F.col("pr_in_progress") == "y")
    )
    return with_description(decisions, inputs) if include_description else decisions


def build_stockout_causes(
    inputs: RunInputs, dates: Sequence[date], sourcing_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute availability, demand and stock-out cause flags for each sourced SKU on ``dates``."""
    return (
        build_stock_positions(inputs.stock, dates)
        .transform(availability.with_purchasable_status)
        .transform(demand.with_trimmed_demand)
        .transform(sourced, inputs, dates, ["sourcing_status", *sourcing_columns])
        .transform(availability.with_stock_on_hand, inputs.extract("colour"), dates)
        .transform(purchasing.with_purchase_progress, inputs.chain, dates)
        .transform(availability.with_cause_flags)
    )


def build_position_measures(inputs: RunInputs) -> DataFrame:
    """Compute all snapshot measures derived from the stock history, with one row per SKU and report date."""
    return (
        build_weekly_positions(inputs, ["sales", "be_stock", "category", "shopid"])
        .transform(availability.with_last_purchasable_date)
        .transform(demand.with_trimmed_demand)
        .transform(demand.with_volatility)
        .transform(demand.with_organic_sales)
        .drop("sales_series", "purchasable_dates")
    )


def snapshot(inputs: RunInputs, positions: DataFrame | None = None) -> DataFrame:
    """Build the full snapshot of each sourced SKU on the three report dates, rounded for reporting.

    The result of :func:`build_position_measures` is read twice, so a job may precompute it and pass it as ``positions``.
    """
    dates = inputs.calendar.report_dates
    return (
        (build_position_measures(inputs) if positions is None else positions)
        .transform(availability.with_days_since_purchasable)
        .transform(with_warehouse, inputs, dates)
        .transform(sourced, inputs, dates, SOURCING_COLUMNS)
        .transform(purchasing.with_purchase_state, inputs.chain, dates)
        .transform(reorder.with_reorder_decision, F.col("pr_in_progress") == "y")
        .transform(availability.with_cause_flags)
        .transform(reorder.with_previous_recommendation, dates)
        .transform(with_description, inputs)
        .withColumn("internal_lead_time", F.lit(INTERNAL_LEAD_DAYS))
        .selectExpr(*SNAPSHOT_COLUMNS)
        .transform(as_reported)
    )


def sourced(
    positions: DataFrame,
    inputs: RunInputs,
    dates: Sequence[date],
    columns: Sequence[str],
) -> DataFrame:
    """Keep positions that have a sourcing status on their as-of date, and add that date's sourcing ``columns``."""
    sourcing = availability.select_as_of_rows(
        deduplicate_sourcing(inputs.sourcing, *columns), dates
    )
    # A broadcast join would add a pruning filter to one use of the stock scan, causing that scan to run twice.
    return positions.join(
        sourcing.filter("sourcing_status IS NOT NULL").hint("merge"), SKU_AS_OF
    )


def with_description(positions: DataFrame, inputs: RunInputs) -> DataFrame:
    """Add the SKU's listing, purchase type and brand."""
    return (
        positions.join(inputs.catalog, SKU, "left")
        .join(inputs.purchase_types.drop("type_count"), SKU, "left")
        .join(inputs.extract("brand").drop("itemid"), SKU, "left")
    )
