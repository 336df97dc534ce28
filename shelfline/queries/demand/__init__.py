"""Demand queries over the full stock feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfline.analytics import campaigns, demand
from shelfline.queries.arguments import RUN_DATE, source
from shelfline.run_calendar import RunCalendar


def converged_spike_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each SKU's baseline demand by iteratively trimming sales spikes until convergence."""
    return demand.converged_baseline(source(spark, data_dir, "daily_stock"))


def demand_day_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's demand uplift (e.g. from a campaign), controlling for changes in the available SKU mix."""
    return demand.day_factors(source(spark, data_dir, "daily_stock"))


def intermittent_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily demand with Croston's method (smoothed sale sizes and intervals), suited to slow-moving SKUs."""
    return demand.croston_forecast(source(spark, data_dir, "daily_stock"))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error and bias of the upstream daily forecast against the following week's sales."""
    return demand.forecast_accuracy(source(spark, data_dir, "daily_stock"))


def flash_sale_outcomes(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report sell-through, uplift over baseline sales and subsequent stock-outs for past flash sales."""
    flash_sales = campaigns.past_flash_sales(
        source(spark, data_dir, "flash_sale_stock"), RunCalendar(run_date).yesterday
    )
    return campaigns.sale_outcomes(flash_sales, source(spark, data_dir, "daily_stock"))
