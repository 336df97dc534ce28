"""SKU attributes that are not keyed by date: listing, brand, purchase type and campaign reserve."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.dates import midnight_epoch, on_dates, utc_date
from shelfline.functions.text import decode_utf8, item_id, sku_key


def filter_own_listings(item_profile: DataFrame) -> DataFrame:
    """Filter item profiles to first-party (B2C) listings and decode the shop name as UTF-8."""
    return item_profile.filter("is_b2c = 1").select(
        "country",
        "itemid",
        "modelid",
        decode_utf8(F.col("shop_name")).alias("shop_name"),
        "item_price",
        "main_cat",
    )


def build_sku_catalog(listings: DataFrame, category_map: DataFrame) -> DataFrame:
    """Return one row per listed SKU, with its country-specific category cluster."""
    clusters = category_map.withColumnRenamed("catid", "main_cat")
    skus = listings.select(
        "country", sku_key().alias("sku_id"), "shop_name", "item_price", "main_cat"
    )
    return (
        skus.dropDuplicates(["sku_id", "country"])
        .join(clusters, ["country", "main_cat"], "left")
        .select(*skus.columns, "cat_cluster")
    )


def get_sku_brands(
    stock: DataFrame, item_profile: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Return the brand of every SKU listed anywhere on one of ``dates``, for each country with a profile of its item.

    An item's models may spell the brand differently; the lexicographically smallest spelling is used.
    """
    skus = stock.filter(on_dates("grass_date", dates)).select("sku_id").distinct()
    brands = item_profile.groupBy("itemid", "country").agg(
        F.min("brand").alias("brand")
    )
    return (
        skus.withColumn("itemid", item_id("sku_id"))
        .join(brands, "itemid")
        .select("country", "sku_id", "itemid", "brand")
    )


def get_linked_purchase_types(
    supplier_skus: DataFrame, supplier_master: DataFrame, run_date: date
) -> DataFrame:
    """Return the distinct purchase types of the suppliers linked to each SKU by the end of ``run_date``."""
    return (
        supplier_skus.filter(F.col("ctime") < midnight_epoch(run_date + timedelta(1)))
        .join(supplier_master, "supplier_id")
        .select("country", "sku_id", "purchase_type")
        .distinct()
    )


def resolve_purchase_type(linked_types: DataFrame) -> DataFrame:
    """Return each SKU's minimum purchase type and the number of candidate types."""
    return (
        linked_types.groupBy("sku_id", "country")
        .agg(
            F.min("purchase_type").alias("purchase_type"),
            F.count("purchase_type").alias("type_count"),
        )
        .select("country", "sku_id", "purchase_type", "type_count")
    )


def get_upcoming_bookings(flash_sale_stock: DataFrame, run_date: date) -> DataFrame:
    """Return bookings for flash sales that start after ``run_date``. Identical rows count as separate bookings."""
    is_upcoming = F.col("start_time") >= midnight_epoch(run_date + timedelta(1))
    return flash_sale_stock.filter(is_upcoming & F.isnotnull("modelid")).select(
        "country",
        sku_key().alias("sku_id"),
        utc_date("start_time").alias("start_date"),
        "stock",
    )


def compute_campaign_reserve(flash_sale_stock: DataFrame, run_date: date) -> DataFrame:
    """Sum the stock reserved per SKU for flash sales that start after ``run_date``."""
    return (
        get_upcoming_bookings(flash_sale_stock, run_date)
        .groupBy("sku_id", "country")
        .agg(F.count("*").alias("bookings"), F.sum("stock").alias("reserved_stock"))
        .select("country", "sku_id", "bookings", "reserved_stock")
    )
