"""Flash sale performance: sell-through, uplift over baseline and post-sale stock-outs."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.dates import midnight_epoch, utc_date
from shelfline.functions.series import collect_daily_series, let, mean, entry_on_date
from shelfline.functions.stock import is_out
from shelfline.functions.text import sku_key
from shelfline.keys import SKU
from shelfline.operators.bloom import BloomFilter

BASELINE_DAYS = 30
POST_SALE_DAYS = 7


def past_flash_sales(flash_sale_stock: DataFrame, end_date: date) -> DataFrame:
    """Sum ``booked_units`` per SKU and ``sale_date`` through ``end_date``. A start time of 0 is treated as missing."""
    has_started = F.col("start_time").between(
        1, midnight_epoch(end_date + timedelta(1)) - 1
    )
    return (
        flash_sale_stock.filter(
            has_started & (F.col("stock") > 0) & F.isnotnull("modelid")
        )
        .groupBy(
            sku_key().alias("sku_id"),
            "country",
            utc_date("start_time").alias("sale_date"),
        )
        .agg(F.sum("stock").alias("booked_units"))
    )


def sale_outcomes(flash_sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Compute sell-through, uplift and post-sale stock-out days for each row of :func:`past_flash_sales`.

    The baseline is mean sales over the previous 30 days, excluding out-of-stock days and other flash
    sale days. Missing days count as neither zero sales nor stock-outs. A Bloom filter limits the
    shuffle to the history of SKUs that had a flash sale.
    """

    def days_since_sale(day: Column) -> Column:
        return F.datediff(day.grass_date, "sale_date")

    def is_baseline_day(day: Column) -> Column:
        is_sale_day = F.array_contains("sale_dates", day.grass_date)
        return (
            days_since_sale(day).between(-BASELINE_DAYS, -1)
            & ~day.is_out
            & day.sales.isNotNull()
            & ~is_sale_day
        )

    daily_series = collect_daily_series(
        "sales", "flash_sales", is_out().alias("is_out")
    )
    histories = (
        BloomFilter(flash_sales, SKU)
        .keep(stock)
        .groupBy(*SKU)
        .agg(daily_series.alias("days"))
    )
    post_sale_stockouts = F.filter(
        "days", lambda day: day.is_out & days_since_sale(day).between(1, POST_SALE_DAYS)
    )
    return (
        flash_sales.groupBy(*SKU)
        .agg(F.collect_list(F.struct("sale_date", "booked_units")).alias("bookings"))
        .join(histories, SKU, "left")
        .select(
            *SKU,
            "days",
            F.col("bookings.sale_date").alias("sale_dates"),
            F.inline("bookings"),
        )
        .withColumns(
            {
                "sale_day": entry_on_date("days", F.col("sale_date")),
                "usual": let(F.filter("days", is_baseline_day)["sales"], mean),
            }
        )
        .select(
            *("country", "sku_id", "sale_date", "booked_units"),
            F.expr("sale_day.flash_sales AS sold_units"),
            F.expr("sale_day.flash_sales / booked_units AS sell_through"),
            F.expr("usual AS baseline_units"),
            F.expr("sale_day.sales + sale_day.flash_sales - usual AS extra_units"),
            F.zeroifnull(F.array_size(post_sale_stockouts))
            .cast("bigint")
            .alias("out_days_after"),
        )
    )
