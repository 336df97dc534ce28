"""Approximate aggregations using mergeable sketches, whose size is independent of the row count."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.dates import week_start
from shelfline.functions.stock import is_out
from shelfline.keys import SKU_DAY
from shelfline.sources.folders import in_small_tasks

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1_000
# 2 ** 14 registers: at most 16 KiB per sketch, for a standard error of 0.8 %.
DISTINCT_SKETCH_BITS = 14
# The error in a shop's count is at most 3.5 / MAX_TRACKED_SHOPS of its country's total.
MAX_TRACKED_SHOPS = 4_096

TRAILING_DAYS = 28
ALL_COUNTRIES = "ALL"

# Maps each purchasing stage to its start and end date columns.
STAGES = {
    "pr_to_po": ("pr_date", "po_date"),
    "po_to_inbound": ("po_date", "inbound_date"),
    "pr_to_inbound": ("pr_date", "inbound_date"),
}


def _percentiles(value: str | Column, quantiles: Mapping[str, float]) -> list[Column]:
    """Return named approximate percentile columns. They share one sketch, so the estimates are monotonic."""
    estimates = F.percentile_approx(
        value, list(quantiles.values()), PERCENTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def stage_percentiles(purchase_chain: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 duration in days of each purchasing stage, per country and overall."""
    stage_durations = [
        F.struct(F.lit(stage).alias("stage"), F.datediff(end, start).alias("days"))
        for stage, (start, end) in STAGES.items()
    ]
    return (
        purchase_chain.select("country", F.inline(F.array(*stage_durations)))
        .filter("days >= 0")
        .withColumn("country", F.explode(F.array("country", F.lit(ALL_COUNTRIES))))
        .groupBy("country", "stage")
        .agg(
            F.count("*").alias("observations"),
            *_percentiles("days", {"p50": 0.5, "p90": 0.9, "p99": 0.99}),
        )
    )


def cover_percentiles(stock: DataFrame) -> DataFrame:
    """Estimate weekly days-of-cover percentiles per country and category, based on the upstream forecast."""
    return (
        stock.filter("be_stock >= 0 AND l30d_forecast > 0")
        .selectExpr(*SKU_DAY, "category", "be_stock / l30d_forecast AS cover")
        .distinct()
        .groupBy("country", "category", week_start("grass_date").alias("week_start"))
        .agg(
            F.count("*").alias("sku_days"),
            *_percentiles("cover", {"p10": 0.1, "p50": 0.5, "p90": 0.9}),
        )
        .transform(in_small_tasks, stock)
    )


def daily_sku_sketches(stock: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of listed and out-of-stock SKUs per country and day, with an exact stockout count.

    Sketches ignore duplicates, so only the out-of-stock rows are shuffled, for the exact count.
    """
    group_keys = ["country", "grass_date"]
    sku_hash = F.xxhash64("sku_id")
    sketches = stock.groupBy(*group_keys).agg(
        F.hll_sketch_agg(sku_hash, DISTINCT_SKETCH_BITS).alias("listed_sketch"),
        F.hll_sketch_agg(F.when(is_out(), sku_hash), DISTINCT_SKETCH_BITS).alias(
            "out_sketch"
        ),
    )
    counts = (
        stock.filter(is_out())
        .select(*SKU_DAY)
        .distinct()
        .groupBy(*group_keys)
        .agg(F.count("*").alias("out_skus"))
    )
    return sketches.join(counts, group_keys, "left").fillna(0, "out_skus")


def trailing_distinct_skus(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct SKU counts by merging :func:`daily_sku_sketches` over a trailing four-week window."""
    window = (
        Window.partitionBy("country")
        .orderBy(F.unix_date("grass_date"))
        .rangeBetween(1 - TRAILING_DAYS, 0)
    )
    return daily_sketches.select(
        "country",
        "grass_date",
        F.sum("out_skus").over(window).alias("out_days"),
        F.hll_sketch_estimate(F.hll_union_agg("listed_sketch").over(window)).alias(
            "listed_skus"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("out_sketch").over(window)).alias(
            "out_skus"
        ),
    )


def heavy_stockout_shops(stock: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find shops with at least ``min_share`` of their country's stockout days, using a frequent-items sketch.

    The threshold is lowered by the sketch's maximum error, so there are no false negatives.
    """
    threshold = min_share - 3.5 / MAX_TRACKED_SHOPS
    if threshold <= 0:
        raise ValueError(
            f"a share of {min_share} is below what {MAX_TRACKED_SHOPS} tracked shops can resolve"
        )
    return (
        stock.filter(is_out() & F.isnotnull("shopid"))
        .select(*SKU_DAY, "shopid")
        .distinct()
        .groupBy("country")
        .agg(
            F.count("*").alias("country_out_days"),
            F.expr(
                f"approx_top_k(shopid, {MAX_TRACKED_SHOPS}, {MAX_TRACKED_SHOPS}) AS shops"
            ),
        )
        .select(
            "country", F.inline("shops").alias("shopid", "out_days"), "country_out_days"
        )
        .filter(F.col("out_days") >= threshold * F.col("country_out_days"))
    )
