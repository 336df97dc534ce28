"""Data quality checks and maintenance for the incoming feeds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfline.analytics.quality import audit_purchase_records, feed_readiness
from shelfline.jobs.daily import COUNTRIES
from shelfline.jobs.stock_feed import (
    current_stock,
    merge_stock_load,
    monthly_loads,
    validate_stock_feed,
)
from shelfline.queries.arguments import RUN_DATE, resolve_output_folder, source
from shelfline.run_calendar import RunCalendar
from shelfline.sources.tables import SourceTables


def feed_readiness_check(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Check whether each country's stock and warehouse feeds have data for the report dates."""
    tables = SourceTables.from_folder(spark, data_dir)
    latest_dates = tables.latest_dates("daily_stock")
    report_dates = RunCalendar(run_date).report_dates
    return feed_readiness(
        tables["daily_stock"],
        tables["warehouse_daily"],
        latest_dates,
        report_dates,
        COUNTRIES,
    )


def stock_feed_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the stock feed's valid rows, quarantine invalid ones, and return the quarantined rows with the reason."""
    _, quarantine = validate_stock_feed(
        SourceTables.from_folder(spark, data_dir),
        resolve_output_folder(spark, output_dir),
    )
    return quarantine.read().select(
        "country", "sku_id", "grass_date", "problem", "copies"
    )


def purchase_records_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchase documents that are orphaned, have no lines, or are dated out of order."""
    tables = SourceTables.from_folder(spark, data_dir)
    return audit_purchase_records(
        tables["purchase_requests"],
        tables["request_lines"],
        tables["purchase_orders"],
        tables["receipt_lines"],
    )


def current_stock_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the current-stock table in monthly batches, then replay the oldest batch.

    The replay simulates a duplicate delivery and has no effect, because the upsert is idempotent.
    """
    batches = monthly_loads(source(spark, data_dir, "daily_stock"))
    table = current_stock(resolve_output_folder(spark, output_dir))
    for batch in [*batches, *batches[:1]]:
        merge_stock_load(table, batch)
    return table.read()
