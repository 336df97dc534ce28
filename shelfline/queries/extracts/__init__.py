"""Queries that return the cleaned inputs used to build the reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfline.keys import SKU, SKU_DAY
from shelfline.operators.chain import with_trace_keys
from shelfline.operators.relational import sku_days
from shelfline.operators.sourcing import (
    get_latest_supplier_lead_times,
    deduplicate_sourcing,
)
from shelfline.queries.arguments import RUN_DATE, load_run_inputs


def stock_history(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return thirteen weeks of deduplicated own-stock rows with their brand, up to the sourcing feed's cutoff."""
    inputs = load_run_inputs(spark, data_dir, run_date)
    value_columns = inputs.stock.drop(*SKU_DAY, "loaded_at").columns
    stock_with_brand = sku_days(inputs.stock_history, *value_columns).join(
        inputs.extract("brand"), SKU, "left"
    )
    return stock_with_brand.select(
        "country", "sku_id", "grass_date", *value_columns, "brand"
    )


def sourcing_history(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return six weeks of the sourcing feed, deduplicated to one supplier and lead time per SKU and day."""
    return deduplicate_sourcing(load_run_inputs(spark, data_dir, run_date).sourcing)


def supplier_latest_lead_time(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each supplier's most recent planned lead time."""
    return get_latest_supplier_lead_times(
        load_run_inputs(spark, data_dir, run_date).sourcing
    )


def purchase_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every purchase request joined to its lines, orders and receipts."""
    return load_run_inputs(spark, data_dir, RUN_DATE).extract("chain")


def prepared_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase chain without re-inbound bookings, with keys that trace each row to its source documents."""
    return with_trace_keys(load_run_inputs(spark, data_dir, RUN_DATE).chain)


def sku_brands(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the brand of each SKU listed on a report date, looked up by the item ID embedded in its key."""
    return load_run_inputs(spark, data_dir, run_date).extract("brand")


def sku_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return own-stock SKUs with their shop name, price and category cluster."""
    return load_run_inputs(spark, data_dir, RUN_DATE).catalog


def sku_purchase_types(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return one purchase type per SKU, based on the suppliers linked to it as of the run date."""
    return load_run_inputs(spark, data_dir, run_date).purchase_types


def campaign_reserve(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each SKU's stock reserved for flash sales that start after the run date."""
    return load_run_inputs(spark, data_dir, run_date).extract("campaign")
