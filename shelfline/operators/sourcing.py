"""Supplier and lead time data for each SKU."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.series import collect_daily_series
from shelfline.keys import SKU, SKU_DAY, SUPPLIER
from shelfline.operators.relational import first_row_per_key

# Sort order for deduplication: when a SKU has several rows for a day, the first in ascending order is kept.
SOURCING_COLUMNS = (
    "sourcing_status",
    "supplier_id",
    "supplier_name",
    "avg_lead_time",
    "stddev_lead_time",
    "merchandiser",
    "item_name",
    "model_name",
)


def deduplicate_sourcing(sourcing: DataFrame, *columns: str) -> DataFrame:
    """Keep the most actively sourced row per SKU and day, selecting ``columns`` (all by default).

    Sort columns after the last requested one cannot affect the result and are pruned,
    which keeps the long product names out of most query plans.
    """
    output_cols = columns or SOURCING_COLUMNS
    ranking_cols = _get_ranking_columns(output_cols)
    deduplicated = first_row_per_key(
        sourcing.selectExpr(*SKU_DAY, *ranking_cols), SKU_DAY, ranking_cols
    )
    return deduplicated.selectExpr("country", "sku_id", "grass_date", *output_cols)


def collect_sourcing_by_day(
    sourcing: DataFrame, map_col: str, *columns: str
) -> DataFrame:
    """Return one row per SKU, with ``map_col`` mapping each date to ``columns``, in a single shuffle.

    Rows are deduplicated as in :func:`deduplicate_sourcing`.
    """
    sort_fields = (
        field
        for column in _get_ranking_columns(columns)
        for field in (F.isnull(column).alias(f"no_{column}"), column)
    )

    def is_first_row_of_day(row: Column, index: Column) -> Column:
        return ~row["grass_date"].eqNullSafe(F.get("rows", index - 1)["grass_date"])

    def to_map_entry(row: Column) -> Column:
        return F.struct(
            row["grass_date"],
            F.struct(*(row[column].alias(column) for column in columns)),
        )

    values_by_day = F.map_from_entries(
        F.transform(F.filter("rows", is_first_row_of_day), to_map_entry)
    )
    return (
        sourcing.groupBy(*SKU)
        .agg(collect_daily_series(*sort_fields).alias("rows"))
        .select(*SKU, values_by_day.alias(map_col))
    )


def _get_ranking_columns(output_cols: Sequence[str]) -> Sequence[str]:
    return SOURCING_COLUMNS[: 1 + max(map(SOURCING_COLUMNS.index, output_cols))]


def filter_to_sourcing_cutoff(stock: DataFrame, sourcing: DataFrame) -> DataFrame:
    """Keep stock rows dated on or before the latest date in their country's sourcing feed."""
    return (
        stock.join(_get_sourcing_cutoffs(sourcing), "country")
        .filter("grass_date <= cutoff")
        .drop("cutoff")
    )


def filter_days_to_sourcing_cutoff(
    skus: DataFrame, days_col: str, sourcing: DataFrame
) -> DataFrame:
    """Like :func:`filter_to_sourcing_cutoff`, but for stock rows nested in the array column ``days_col``."""
    filtered_days = F.filter(days_col, lambda day: day["grass_date"] <= F.col("cutoff"))
    return (
        skus.join(_get_sourcing_cutoffs(sourcing), "country", "left")
        .withColumn(days_col, filtered_days)
        .drop("cutoff")
    )


def _get_sourcing_cutoffs(sourcing: DataFrame) -> DataFrame:
    cutoffs = sourcing.groupBy("country").agg(F.max("grass_date").alias("cutoff"))
    return F.broadcast(cutoffs)


def get_latest_supplier_lead_times(sourcing: DataFrame) -> DataFrame:
    """Return the planned lead time from each supplier's latest row, breaking ties by highest SKU ID."""
    return (
        deduplicate_sourcing(sourcing, "supplier_id", "avg_lead_time")
        .filter("supplier_id IS NOT NULL")
        .groupBy(*SUPPLIER)
        .agg(F.max(F.struct("grass_date", "sku_id", "avg_lead_time")).alias("newest"))
        .select("country", "supplier_id", "newest.*")
    )
