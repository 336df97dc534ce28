"""Jobs that validate the stock feed and maintain the table of current stock per SKU."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.analytics.quality import stock_validation_error
from shelfline.functions.stock import is_out, load_date, loaded_before
from shelfline.keys import SKU, SKU_DAY
from shelfline.operators.bloom import BloomFilter
from shelfline.operators.relational import sku_days, union_all
from shelfline.session import run_concurrently
from shelfline.sources.folders import Folder, ScratchWorkspace
from shelfline.sources.splits import scale_shuffles_to_input
from shelfline.sources.stored import ChangelogTable, PartitionedTable
from shelfline.sources.tables import SourceTables

LATEST_COLUMNS = ("grass_date", "real_sales", "be_stock", "l30d_forecast")
CURRENT_STOCK_SCHEMA = """
    country string, sku_id string, grass_date date, real_sales string, be_stock double, l30d_forecast double,
    first_date date, last_purchasable_date date"""


def validate_stock_feed(
    tables: SourceTables, output: Folder
) -> tuple[PartitionedTable, PartitionedTable]:
    """Deduplicate the feed, split it into accepted and quarantine tables, and return both.

    Quarantined rows keep all their columns, plus the validation error (``problem``) and duplicate count
    (``copies``). A feed with missing or mistyped columns is rejected before anything is written.
    """
    tables.check_schema("daily_stock")
    stock = tables["daily_stock"]
    checked_df = stock.withColumn("problem", stock_validation_error())
    accepted = PartitionedTable(output / "accepted")
    quarantine = PartitionedTable(output / "quarantine")
    # A SKU's daily rows are similar, so grouping them compresses much better in both the shuffle and the files.
    valid_df = sku_days(
        checked_df.filter("problem IS NULL"), *stock.drop(*SKU_DAY).columns
    ).select(*stock.columns)
    invalid_df = (
        checked_df.filter("problem IS NOT NULL")
        .groupBy(*checked_df.columns)
        .agg(F.count("*").alias("copies"))
    )
    with scale_shuffles_to_input(stock):
        run_concurrently(
            tables.spark,
            lambda: accepted.replace(valid_df, compact=False),
            lambda: quarantine.replace(invalid_df),
        )
    return accepted, quarantine


def current_stock(output: Folder) -> ChangelogTable:
    return ChangelogTable(output / "current_stock", CURRENT_STOCK_SCHEMA, SKU)


def monthly_loads(stock: DataFrame) -> list[DataFrame]:
    """Split the feed by UTC load month, oldest first, using range filters that allow predicate pushdown."""
    months = sorted(
        month
        for (month,) in stock.select(F.trunc(load_date(), "month")).distinct().collect()
    )
    return [
        stock.filter(
            ~loaded_before(month) & loaded_before(F.add_months(F.lit(month), 1))
        )
        for month in months
    ]


def merge_stock_load(table: ChangelogTable, batch_df: DataFrame) -> None:
    """Upsert a batch of stock rows into :func:`current_stock`.

    Every column is a minimum or maximum by business date, so late, duplicate and replayed rows
    never overwrite newer ones, and batches can be merged in any order. Only changed SKUs are
    written.

    Selecting the whole latest row requires a sort, so each SKU's dates are aggregated first and a
    Bloom filter drops the rows that cannot be its latest at scan time.
    """
    business_date = F.col("grass_date")
    sku_dates_df = batch_df.groupBy(*SKU).agg(
        F.max(business_date).alias("grass_date"),
        F.min(business_date).alias("first_date"),
        F.max(F.when(~is_out(), business_date)).alias("last_purchasable_date"),
    )
    with ScratchWorkspace(
        batch_df.sparkSession, "stock-load"
    ) as workspace, scale_shuffles_to_input(batch_df):
        dates_df = workspace.store(sku_dates_df, "dates", small_splits=True)
        candidates_df = (
            BloomFilter(dates_df, SKU_DAY).keep(batch_df).select(*SKU, *LATEST_COLUMNS)
        )
        changed_df = _changed_skus(
            union_all([candidates_df, dates_df.drop("grass_date")]),
            table.read(BloomFilter(dates_df, SKU).keep),
        )
        table.append(changed_df, max(table.batch_ids(), default=-1) + 1)


def _changed_skus(arrivals: DataFrame, existing_df: DataFrame) -> DataFrame:
    row_struct = F.struct(*LATEST_COLUMNS, "first_date", "last_purchasable_date")
    merged_df = (
        union_all([arrivals, existing_df.withColumn("stored_row", row_struct)])
        .groupBy(*SKU)
        .agg(
            F.max_by(F.struct(*LATEST_COLUMNS), "grass_date").alias("latest"),
            F.min("first_date").alias("first_date"),
            F.max("last_purchasable_date").alias("last_purchasable_date"),
            F.max("stored_row").alias("stored_row"),
        )
        .select(*SKU, "latest.*", "first_date", "last_purchasable_date", "stored_row")
    )
    return merged_df.filter(~row_struct.eqNullSafe(F.col("stored_row"))).drop(
        "stored_row"
    )
