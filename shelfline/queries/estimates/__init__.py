"""Approximate queries with known error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.analytics import sketches
from shelfline.jobs.refresh import refresh_sku_sketches
from shelfline.queries.arguments import (
    RUN_DATE,
    resolve_output_folder,
    load_run_inputs,
    source,
)


def approx_lead_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate duration percentiles for each purchasing stage, per country and overall."""
    return sketches.stage_percentiles(load_run_inputs(spark, data_dir, RUN_DATE).chain)


def approx_coverage_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly percentiles of days of stock cover, per country and category."""
    return sketches.cover_percentiles(source(spark, data_dir, "daily_stock"))


def approx_distinct_stockout_skus(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct listed and out-of-stock SKU counts over a trailing 28-day window, from stored daily sketches."""
    sketch_table = refresh_sku_sketches(
        source(spark, data_dir, "daily_stock"), resolve_output_folder(spark, output_dir)
    )
    return sketches.trailing_distinct_skus(sketch_table.read())


def approx_heavy_stockout_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: shops that account for at least one percent of their country's out-of-stock days."""
    return sketches.heavy_stockout_shops(source(spark, data_dir, "daily_stock"))
