"""Snapshot queries for own-stock SKUs on the three report dates: four weeks ago, two weeks ago and yesterday."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfline.functions.stock import STOCKOUT_CAUSES
from shelfline.operators import availability, demand, purchasing
from shelfline.operators.positions import build_stock_positions
from shelfline.operators.reorder import with_previous_recommendation
from shelfline.plans import snapshot as plans
from shelfline.plans.inputs import RunInputs
from shelfline.queries.arguments import RUN_DATE, load_run_inputs

SNAPSHOT_KEY = ("country", "sku_id", "as_of")


def _build_positions(inputs: RunInputs, extra_columns: Sequence[str] = ()) -> DataFrame:
    return build_stock_positions(
        inputs.stock, inputs.calendar.report_dates, extra_columns
    )


def trimmed_demand(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return daily demand over 30 days, excluding unavailable days and campaign spikes."""
    demand_df = demand.with_trimming_details(
        _build_positions(load_run_inputs(spark, data_dir, run_date))
    )
    return demand_df.select(
        *SNAPSHOT_KEY, "observed_days", "spike_limit", "spike_days", "l30d_demand"
    )


def demand_volatility(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return demand volatility over twelve weeks, expressed in days of sales."""
    volatility_df = demand.with_volatility_details(
        _build_positions(load_run_inputs(spark, data_dir, run_date))
    )
    return volatility_df.select(
        *SNAPSHOT_KEY, "purchasable_days", "mean_sales", "stddev_sales", "volatility"
    )


def weekly_demand_profile(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return twelve weekly values of trimmed demand and the mean of the eight leading up to the report date."""
    positions_df = plans.build_weekly_positions(
        load_run_inputs(spark, data_dir, run_date)
    )
    return positions_df.filter("as_of <= newest_date").select(
        *SNAPSHOT_KEY, "demand_8w", *demand.WEEKLY_COLUMNS
    )


def organic_day_sales(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return sales on the report date, counting a campaign spike as zero."""
    positions_df = _build_positions(
        load_run_inputs(spark, data_dir, run_date), ["sales"]
    )
    return demand.with_organic_sales(positions_df).select(
        *SNAPSHOT_KEY, "sales", "spike_limit", "organic_sales"
    )


def purchasable_status(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return whether each SKU was purchasable on the report date and the days since it was last purchasable."""
    status_df = availability.with_purchasable_status(
        _build_positions(load_run_inputs(spark, data_dir, run_date))
    )
    return status_df.select(
        *SNAPSHOT_KEY,
        "purchasable_today",
        "last_purchasable_date",
        "days_since_purchasable",
    )


def warehouse_position(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return unit cost, stock on hand, stock net of campaign reservations, and recent slow-moving stock colour codes."""
    inputs = load_run_inputs(spark, data_dir, run_date)
    dates = inputs.calendar.report_dates
    keys_df = (
        availability.select_as_of_rows(inputs.stock, dates)
        .select(*SNAPSHOT_KEY)
        .distinct()
    )
    return plans.with_warehouse(keys_df, inputs, dates).select(
        *SNAPSHOT_KEY,
        "cogs",
        "color",
        "stock_on_hand",
        "reserved_stock",
        "sellable_stock",
        "slow_colour_last_week",
    )


def latest_purchase_documents(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the latest active request, order, rejection and receipt for every SKU with a purchase request."""
    inputs = load_run_inputs(spark, data_dir, run_date)
    return purchasing.aggregate_purchase_state(
        inputs.chain,
        inputs.calendar.report_dates,
        purchasing.latest_document_aggregates(),
    )


def purchase_progress_flags(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Flag whether a request or order was raised, still open or closed in the two weeks up to the report date."""
    inputs = load_run_inputs(spark, data_dir, run_date)
    return purchasing.aggregate_purchase_state(
        inputs.chain,
        inputs.calendar.report_dates,
        purchasing.progress_flag_aggregates(),
    )


def purchase_day_gaps(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the days between the last request, the last order, the last purchasable day and the report date."""
    inputs = load_run_inputs(spark, data_dir, run_date)
    return (
        availability.with_purchasable_status(_build_positions(inputs))
        .transform(
            purchasing.with_purchase_state, inputs.chain, inputs.calendar.report_dates
        )
        .select(
            *SNAPSHOT_KEY,
            "days_pr_to_oos",
            "days_pr_to_po",
            "days_since_pr",
            "days_since_po",
        )
    )


def reorder_advice(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Recommend reordering SKUs whose days of cover have fallen to the reorder point and that have nothing on order."""
    inputs = load_run_inputs(spark, data_dir, run_date)
    dates = inputs.calendar.report_dates
    return with_previous_recommendation(
        plans.build_reorder_advice(inputs, dates), dates
    ).select(
        *(
            *SNAPSHOT_KEY,
            "be_stock",
            "l30d_demand",
            "volatility",
            "avg_lead_time",
            "stddev_lead_time",
        ),
        *(
            "coverage",
            "safety_stock",
            "reorder_point",
            "reorder_recommendation",
            "previous_recommendation",
        ),
    )


def stockout_causes(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the stockout cause of each actively sourced SKU as five mutually exclusive flags."""
    inputs = load_run_inputs(spark, data_dir, run_date)
    return plans.build_stockout_causes(inputs, inputs.calendar.report_dates).select(
        *SNAPSHOT_KEY, *STOCKOUT_CAUSES
    )


def availability_snapshot(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return one wide row per sourced SKU and report date, with all snapshot metrics (rounded) and the SKU description."""
    return plans.snapshot(load_run_inputs(spark, data_dir, run_date))
