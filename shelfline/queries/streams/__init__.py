"""Queries that replay the stored tables through the streaming jobs in batches, restarting between batches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfline.functions.dates import midnight_epoch
from shelfline.queries.arguments import RUN_DATE
from shelfline.sources.folders import create_scratch_folder
from shelfline.sources.tables import SourceTables
from shelfline.streaming.ingest import ShopAvailability, StockIngest
from shelfline.streaming.job import StreamJob
from shelfline.streaming.matching import OverdueOrders, StockSyncAlerts
from shelfline.streaming.replay import replay
from shelfline.streaming.sku_state import StockCover, StockoutAlerts


def stream_stock_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stock feed, deduplicating by SKU and day and quarantining very late rows, and count the stored rows."""
    return _run_replay(
        StockIngest(create_scratch_folder(spark, "stock-ingest")), data_dir
    )


def stream_shop_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update weekly availability and sales per shop as stock rows arrive."""
    return _run_replay(
        ShopAvailability(create_scratch_folder(spark, "shop-availability")), data_dir
    )


def stream_stockout_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a SKU goes out of stock or is back in stock."""
    return _run_replay(
        StockoutAlerts(create_scratch_folder(spark, "stockout-alerts")), data_dir
    )


def stream_stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each own-stock SKU's trimmed demand and days of cover as stock rows arrive."""
    return _run_replay(
        StockCover(create_scratch_folder(spark, "stock-cover")), data_dir
    )


def stream_stock_sync_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the storefront and warehouse streams to detect SKUs listed as out of stock despite warehouse stock."""
    return _run_replay(
        StockSyncAlerts(create_scratch_folder(spark, "stock-sync-alerts")), data_dir
    )


def stream_overdue_orders(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Monitor the order and receipt streams to detect orders with no delivery within 14 days."""
    return _run_replay(
        OverdueOrders(
            create_scratch_folder(spark, "overdue-orders"),
            lambda: midnight_epoch(run_date),
        ),
        data_dir,
    )


def _run_replay(job: StreamJob, data_dir: str) -> DataFrame:
    return replay(job, SourceTables.from_folder(job.folder.spark, data_dir)).result()
