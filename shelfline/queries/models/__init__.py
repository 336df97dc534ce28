"""Machine learning queries. Each predictor holds out the most recent days and returns predictions alongside actuals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfline.models.anomalies import detect_anomalies
from shelfline.models.demand_forecast import forecast_demand, with_actual_units
from shelfline.models.lead_time import predict_lead_times
from shelfline.models.stockout_risk import predict_stockout_risk, with_stockout_outcome
from shelfline.models.weekday_clusters import cluster_profiles, weekday_profiles
from shelfline.plans.orders import build_order_lines_with_suppliers
from shelfline.queries.arguments import RUN_DATE, source
from shelfline.run_calendar import RunCalendar
from shelfline.sources.tables import SourceTables

# Number of most recent complete days held out from training.
HOLDOUT_STOCK_DAYS = 7
HOLDOUT_ORDER_DAYS = 49


def demand_forecast_model(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Forecast each SKU's daily sales for the last week from earlier weeks, alongside a 30-day mean baseline."""
    stock = source(spark, data_dir, "daily_stock")
    cutoff = RunCalendar(run_date).days_ago(HOLDOUT_STOCK_DAYS + 1)
    return with_actual_units(forecast_demand(stock, cutoff), stock, cutoff)


def stockout_risk_model(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Predict the probability, as of a week ago, that each purchasable SKU goes out of stock within that week."""
    stock = source(spark, data_dir, "daily_stock")
    cutoff = RunCalendar(run_date).days_ago(HOLDOUT_STOCK_DAYS + 1)
    return with_stockout_outcome(predict_stockout_risk(stock, cutoff), stock, cutoff)


def lead_time_model(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Predict days to delivery for the last seven weeks' order lines, training on earlier deliveries."""
    calendar = RunCalendar(run_date)
    lines = build_order_lines_with_suppliers(
        SourceTables.from_folder(spark, data_dir), calendar
    )
    return predict_lead_times(lines, calendar.days_ago(HOLDOUT_ORDER_DAYS))


def demand_pattern_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster SKUs into at most four groups by their day-of-week sales profile."""
    return cluster_profiles(weekday_profiles(source(spark, data_dir, "daily_stock")))


def unusual_stock_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect SKU-days whose sales or stock are anomalous for that SKU, and include the expected values."""
    tables = SourceTables.from_folder(spark, data_dir)
    return detect_anomalies(tables["daily_stock"], tables["warehouse_daily"])
