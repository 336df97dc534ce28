"""Jobs that recompute selected partitions of a published table to pick up late-arriving data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.analytics.availability import daily_cause_counts
from shelfline.analytics.sketches import daily_sku_sketches
from shelfline.functions.dates import on_dates
from shelfline.plans import snapshot
from shelfline.plans.inputs import RunInputs
from shelfline.run_calendar import RunCalendar
from shelfline.sources.folders import Folder
from shelfline.sources.stored import PartitionedTable
from shelfline.sources.tables import SourceTables

RECOMMENDATION_COLUMNS = (
    "country",
    "sku_id",
    "as_of",
    "coverage",
    "reorder_point",
    "reorder_recommendation",
)


def publish_recommendations(
    tables: SourceTables,
    output: Folder,
    calendar: RunCalendar,
    run_number: int,
    countries: Sequence[str] | None = None,
) -> PartitionedTable:
    """Publish reorder recommendations for ``countries`` (default: all), leaving other partitions untouched."""
    recommendations = snapshot.build_reorder_advice(
        RunInputs.from_tables(tables, calendar, countries), calendar.report_dates
    )
    table = PartitionedTable(output / "reorder_advice")
    partitions = {} if countries is None else {"country": countries}
    table.replace(
        recommendations.select(
            *RECOMMENDATION_COLUMNS, F.lit(run_number).alias("run_number")
        ),
        **partitions,
    )
    return table


def backfill_cause_counts(
    inputs: RunInputs, output: Folder, dates: Sequence[date]
) -> PartitionedTable:
    """Count the stock-out causes for all ``dates`` in one pass and overwrite only those partitions."""
    table = PartitionedTable(output / "cause_counts", ["as_of"])
    table.replace(
        daily_cause_counts(snapshot.build_stockout_causes(inputs, dates)), as_of=dates
    )
    return table


def refresh_sku_sketches(
    stock: DataFrame, output: Folder, months: Sequence[date] | None = None
) -> PartitionedTable:
    """Write one sketch row per country and day for ``months``, given as month start dates (default: all)."""
    month = F.trunc("grass_date", "month")
    filtered_df = (
        stock
        if months is None
        else stock.withColumn("month", month).filter(on_dates("month", months))
    )
    table = PartitionedTable(output / "sku_sketches", ["month"])
    table.replace(
        daily_sku_sketches(filtered_df).withColumn("month", month),
        **({} if months is None else {"month": months}),
    )
    return table
