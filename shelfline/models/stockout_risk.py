"""Model of the probability that a currently purchasable SKU goes out of stock within a week."""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions import series
from shelfline.functions.dates import within_days
from shelfline.functions.stock import (
    DEMAND_DAYS,
    is_out,
    is_demand_observed,
    units_sold,
)
from shelfline.keys import SKU
from shelfline.models.origins import HORIZON_DAYS, build_weekly_origins
from shelfline.models.regression import weighted_sum
from shelfline.sources.folders import materialise

RIDGE_PENALTY = 1e-3

# Feature name -> SQL expression over current stock, recent daily demand and the last 30 days of records.
FEATURES = {
    "log_cover": "ln((stock + 0.5) / (demand + 0.05))",
    "cover_shortage": "exp(-stock / (demand + 0.05) / 7)",
    "log_stock": "log1p(stock)",
    "stock_unknown": "double(be_stock IS NULL)",
    "stock_to_peak": "stock / greatest(array_max(month.be_stock), stock, 1)",
    "out_share": "size(array_remove(month.is_out, false)) / size(month)",
    "was_out": "double(array_contains(month.is_out, true))",
}


def predict_stockout_risk(stock: DataFrame, cutoff: date) -> DataFrame:
    """Predict the stock-out ``risk`` of every SKU purchasable on ``cutoff`` using logistic regression.

    The model is trained on every week up to ``cutoff``, with features as of the day before that week starts.
    """
    examples = materialise(_build_examples(stock, cutoff), "risk-examples")
    log_odds = _fit_logistic_regression(examples.filter(F.col("origin") < cutoff))
    risk = 1 / (1 + F.exp(-log_odds))
    return examples.filter(F.col("origin") == cutoff).select(
        "country", "sku_id", risk.alias("risk")
    )


def with_stockout_outcome(
    risks: DataFrame, stock: DataFrame, cutoff: date
) -> DataFrame:
    """Add ``ran_out``: whether the SKU was out of stock on any day in the week after ``cutoff``."""
    in_horizon = F.col("grass_date").between(
        cutoff + timedelta(1), cutoff + timedelta(HORIZON_DAYS)
    )
    stockouts = (
        stock.filter(in_horizon & is_out())
        .select(*SKU)
        .distinct()
        .withColumn("ran_out", F.lit(True))
    )
    return (
        risks.join(stockouts, SKU, "left")
        .fillna(False, "ran_out")
        .select(*risks.columns, "ran_out")
    )


def _build_examples(stock: DataFrame, cutoff: date) -> DataFrame:
    origin = F.col("origin")
    demand = F.when(is_demand_observed(), F.greatest(units_sold(), F.lit(0.0)))
    fields = [is_out().alias("is_out"), "be_stock", demand.alias("demand")]
    latest_day = F.try_element_at("before", F.lit(-1))
    return (
        build_weekly_origins(stock, fields, cutoff, math.ceil(DEMAND_DAYS / 7))
        .filter((latest_day["grass_date"] == origin) & ~latest_day["is_out"])
        .withColumn("be_stock", latest_day["be_stock"])
        .withColumn(
            "month",
            F.filter(
                "before",
                lambda day: within_days(day["grass_date"], origin, DEMAND_DAYS),
            ),
        )
        .withColumns(
            {
                "demand": F.zeroifnull(
                    series.let(F.array_compact("month.demand"), series.trimmed_mean)
                ),
                "stock": F.greatest("be_stock", F.lit(0.0)),
                "label": F.array_contains("after.is_out", True).cast("double"),
            }
        )
        .selectExpr(
            *SKU,
            "origin",
            "label",
            *(f"{formula} AS {name}" for name, formula in FEATURES.items()),
        )
    )


def _fit_logistic_regression(examples: DataFrame) -> Column:
    """Fit the model and return the stock-out log-odds. Falls back to the smoothed base rate if a class is missing."""
    positives, negatives = examples.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    if not (positives and negatives):
        return F.log(F.lit((positives + 1) / (negatives + 1)))
    training_data = examples.select(
        "label", array_to_vector(F.array(*FEATURES)).alias("features")
    ).persist()
    try:
        model = GeneralizedLinearRegression(
            family="binomial", regParam=RIDGE_PENALTY
        ).fit(training_data)
    finally:
        training_data.unpersist()
    return (
        weighted_sum(dict(zip(FEATURES, model.coefficients.tolist()))) + model.intercept
    )
