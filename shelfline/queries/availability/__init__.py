"""Queries on availability trends and the cost of stock-outs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfline.analytics import availability
from shelfline.keys import SKU
from shelfline.operators.reports import as_reported
from shelfline.plans.snapshot import build_stockout_causes
from shelfline.queries.arguments import RUN_DATE, load_run_inputs, source
from shelfline.queries.extracts import sku_catalog


def availability_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up weekly availability by category, cluster, country and overall."""
    return availability.weekly_availability_rollup(
        source(spark, data_dir, "daily_stock"), sku_catalog(spark, data_dir)
    )


def shop_daily_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shop's daily and seven-day availability, with its share and rank in the country's stock-outs."""
    return availability.daily_shop_availability(source(spark, data_dir, "daily_stock"))


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contiguous out-of-stock period, with its duration and whether the SKU was restocked."""
    return availability.stockout_spells(source(spark, data_dir, "daily_stock"))


def lost_sales_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the units and revenue that each SKU lost while it was not purchasable."""
    return availability.estimate_lost_sales(
        source(spark, data_dir, "daily_stock"), sku_catalog(spark, data_dir)
    )


def merchandiser_top_stockouts(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return yesterday's top ten stock-outs for each merchandiser, ranked by lost revenue per day."""
    inputs = load_run_inputs(spark, data_dir, run_date)
    causes_with_prices = build_stockout_causes(
        inputs, [inputs.calendar.yesterday], ["merchandiser"]
    ).join(inputs.catalog, SKU)
    return availability.costliest_stockouts(as_reported(causes_with_prices))


def cause_transitions(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Summarise SKU transitions between availability states across consecutive report dates."""
    inputs = load_run_inputs(spark, data_dir, run_date)
    dates = inputs.calendar.report_dates
    return availability.state_transitions(build_stockout_causes(inputs, dates), dates)
