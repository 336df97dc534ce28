"""Lead time prediction for new purchase order lines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.keys import ORDER_LINE, SKU, SUPPLIER
from shelfline.operators.relational import lookup
from shelfline.sources.folders import materialise

# (grouping keys, prior weight), from coarse to fine. The weight is the parent level's pseudo-count in deliveries.
SHRINKAGE_LEVELS = ((["country"], 50), (SUPPLIER, 2), (SKU, 30))


def predict_lead_times(lines: DataFrame, split_date: date) -> DataFrame:
    """Predict lead times for lines ordered on or after ``split_date``, training on those delivered before it.

    The model applies hierarchical shrinkage to mean log lead time: country, then supplier, then SKU.
    A group with few deliveries stays close to its parent's estimate, and a null or unseen key falls
    back to it. The log transform keeps rare, very late deliveries from skewing a supplier's estimate.
    """
    projected = lines.select(
        *ORDER_LINE, *SUPPLIER, "po_date", "first_receipt_date", "lead_days"
    )
    lines = materialise(projected, "order-lines")
    delivered = lines.filter(F.col("first_receipt_date") < split_date).withColumn(
        "log_days", F.log1p("lead_days")
    )
    mean_log_days, mean_days = delivered.agg(
        F.avg("log_days"), F.avg("lead_days")
    ).first()

    predicted = lines.filter(F.col("po_date") >= split_date).withColumn(
        "estimate", F.lit(mean_log_days).cast("double")
    )
    for keys, prior_weight in SHRINKAGE_LEVELS:
        level_stats = delivered.groupBy(*keys).agg(
            F.sum("log_days").alias("total"), F.count("*").alias("deliveries")
        )
        total_weight = F.zeroifnull("deliveries") + prior_weight
        smoothed = (
            F.zeroifnull("total") + prior_weight * F.col("estimate")
        ) / total_weight
        predicted = (
            lookup(predicted, level_stats, keys)
            .withColumn("estimate", smoothed)
            .drop("total", "deliveries")
        )
    return predicted.select(
        *ORDER_LINE,
        F.expm1("estimate").alias("predicted_days"),
        F.lit(mean_days).cast("double").alias("baseline_days"),
        F.col("lead_days").alias("actual_days"),
    )
