"""Streaming jobs that ingest the stock feed and maintain weekly availability per shop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.analytics.availability import availability_share
from shelfline.functions.dates import week_start
from shelfline.functions.stock import is_out, load_date, units_sold
from shelfline.keys import SKU_DAY
from shelfline.operators.relational import union_all
from shelfline.session import run_concurrently
from shelfline.sources.folders import Folder
from shelfline.sources.schemas import SOURCE_SCHEMAS
from shelfline.sources.stored import PartitionedTable
from shelfline.streaming.job import StreamJob, append_new_records

LATE_AFTER_DAYS = 7

STORED_STOCK_SCHEMA = (
    SOURCE_SCHEMAS["daily_stock"].replace("grass_region", "country")
    + ", load_date date"
)
SHOP_DAY_SCHEMA = """
    sku_id string, country string, grass_date date, shopid bigint, is_out boolean, units double, load_date date,
    week_start date"""
SHOP_WEEK_SCHEMA = """
    country string, shopid bigint, week_start date, sku_days bigint, out_days bigint, availability double,
    units double"""


class StockIngest(StreamJob):
    """Deduplicates stock rows into ``main``, partitioned by country and date, or ``late`` if over a week late."""

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder)
        self.main = PartitionedTable(
            folder / "main", ["country", "grass_date"], schema=STORED_STOCK_SCHEMA
        )
        self.late = PartitionedTable(
            folder / "late", ["load_date"], schema=STORED_STOCK_SCHEMA
        )

    def prepare(self, stock_df: DataFrame) -> DataFrame:
        return stock_df.withColumn("load_date", load_date())

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        is_late = F.datediff("load_date", "grass_date") > LATE_AFTER_DAYS
        run_concurrently(
            batch_df.sparkSession,
            lambda: append_new_records(
                self.main, batch_df.filter(~is_late), SKU_DAY, ["load_date"]
            ),
            lambda: append_new_records(self.late, batch_df.filter(is_late), SKU_DAY),
        )

    def result(self) -> DataFrame:
        """Return the row count of each table and the total sales in ``main``, per country and day."""
        main_df = self.main.read().selectExpr(
            "country", "grass_date", "sales", "true AS in_main"
        )
        late_df = self.late.read().selectExpr(
            "country", "grass_date", "true AS in_late"
        )
        return (
            union_all([main_df, late_df])
            .groupBy("country", "grass_date")
            .agg(
                F.count("in_main").alias("main_rows"),
                F.count("in_late").alias("late_rows"),
                F.zeroifnull(F.sum("sales")).alias("main_sales"),
            )
        )


class ShopAvailability(StreamJob):
    """Maintains weekly availability and sales per shop, recomputing the weeks affected by each micro-batch."""

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder)
        self.days = PartitionedTable(
            folder / "days", ["week_start"], schema=SHOP_DAY_SCHEMA
        )
        self.weeks = PartitionedTable(
            folder / "weeks", ["week_start"], schema=SHOP_WEEK_SCHEMA
        )

    def prepare(self, stock_df: DataFrame) -> DataFrame:
        return stock_df.select(
            *SKU_DAY,
            "shopid",
            is_out().alias("is_out"),
            units_sold().alias("units"),
            load_date().alias("load_date"),
            week_start("grass_date").alias("week_start"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_weeks = append_new_records(
            self.days, batch_df, SKU_DAY, ["load_date"]
        )["week_start"]
        sku_days = F.count("*")
        out_days = F.count_if("is_out")
        weekly_df = (
            self.days.read(week_start=affected_weeks)
            .groupBy("country", "shopid", "week_start")
            .agg(
                sku_days.alias("sku_days"),
                out_days.alias("out_days"),
                availability_share(sku_days, out_days).alias("availability"),
                F.sum("units").alias("units"),
            )
        )
        self.weeks.replace(weekly_df, week_start=affected_weeks)

    def result(self) -> DataFrame:
        return self.weeks.read()
