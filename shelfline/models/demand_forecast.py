"""Forecast next week's daily sales per SKU with a weighted ensemble of simple forecasts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions import series
from shelfline.functions.dates import within_days
from shelfline.functions.stock import DEMAND_DAYS, is_demand_observed
from shelfline.keys import SKU
from shelfline.models.origins import HORIZON_DAYS, build_weekly_origins
from shelfline.models.regression import fit_lad_regression, weighted_sum
from shelfline.sources.folders import materialise

WEEKDAY_WEEKS = 8

# The ensemble's component forecasts and their weights before training.
PRIOR_WEIGHTS = {
    "month_mean": 1.0,
    "month_trimmed": 0.0,
    "month_median": 0.0,
    "week_median": 0.0,
    "weekday_median": 0.0,
}


def forecast_demand(stock: DataFrame, cutoff: date) -> DataFrame:
    """Predict the seven days after ``cutoff`` for every SKU with observed demand in the 30 days up to it.

    The weights are fitted by forecasting each historical week from the days before it. The fit
    minimises absolute error, so it predicts a median day: past campaigns do not inflate the forecast,
    but summing it over many days underestimates total sales.
    """
    examples = materialise(_build_examples(stock, cutoff), "demand-examples")
    weights = fit_lad_regression(
        examples.filter("units IS NOT NULL"), "units", PRIOR_WEIGHTS
    )
    return examples.filter(F.col("origin") == cutoff).select(
        "country",
        "sku_id",
        "forecast_date",
        F.greatest(weighted_sum(weights), F.lit(0.0)).alias("predicted_units"),
        F.col("month_mean").alias("baseline_units"),
    )


def with_actual_units(forecast: DataFrame, stock: DataFrame, cutoff: date) -> DataFrame:
    """Add ``actual_units``, the actual sales on forecast dates where demand was observed."""
    in_horizon = F.col("grass_date").between(
        cutoff + timedelta(1), cutoff + timedelta(HORIZON_DAYS)
    )
    actuals = stock.filter(in_horizon & is_demand_observed()).selectExpr(
        *SKU, "grass_date AS forecast_date", "sales AS actual_units"
    )
    return forecast.join(actuals.distinct(), [*SKU, "forecast_date"], "left").select(
        *forecast.columns, "actual_units"
    )


def _build_examples(stock: DataFrame, cutoff: date) -> DataFrame:
    """Build one row per SKU, forecast origin and horizon day; ``units`` is the label, if known by ``cutoff``."""
    month_sales = F.col("month")

    def recent_sales(days: int) -> Column:
        return F.filter(
            "before", lambda day: within_days(day["grass_date"], F.col("origin"), days)
        )["sales"]

    same_weekday_sales = F.filter(
        "before", lambda day: F.datediff("forecast_date", day["grass_date"]) % 7 == 0
    )["sales"]
    return (
        build_weekly_origins(
            stock.filter(is_demand_observed()), ["sales"], cutoff, WEEKDAY_WEEKS
        )
        .withColumn("month", recent_sales(DEMAND_DAYS))
        .filter(F.size(month_sales) > 0)
        .withColumns(
            {
                "month_mean": series.mean(month_sales),
                "month_trimmed": series.trimmed_mean(month_sales),
                "month_median": series.median(month_sales),
                "week_median": series.median(recent_sales(7)),
            }
        )
        .withColumn("days_ahead", F.explode(F.sequence(F.lit(1), F.lit(HORIZON_DAYS))))
        .withColumn("forecast_date", F.date_add("origin", "days_ahead"))
        .withColumns(
            {
                "week_median": F.coalesce("week_median", "month_median"),
                "weekday_median": F.coalesce(
                    series.median(same_weekday_sales), "month_median"
                ),
                "units": series.entry_on_date("after", F.col("forecast_date"))["sales"],
            }
        )
        .select(*SKU, "origin", "forecast_date", *PRIOR_WEIGHTS, "units")
    )
