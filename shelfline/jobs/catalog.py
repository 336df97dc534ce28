"""Store the sources as catalog tables and run individual countries from them.

Every table is partitioned by country, including those whose source has no country column. Partition
pruning then limits a country's run to its own data, so the cost is proportional to that country's size.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators.relational import lookup, union_all
from shelfline.plans.inputs import RunInputs
from shelfline.plans.snapshot import build_position_measures, snapshot
from shelfline.run_calendar import RunCalendar
from shelfline.session import map_concurrently, run_concurrently
from shelfline.sources.catalog import CatalogTable
from shelfline.sources.folders import materialise
from shelfline.sources.schemas import SOURCE_SCHEMAS
from shelfline.sources.splits import scale_shuffles_to_input
from shelfline.sources.tables import SourceTables, find_country_column

CHAIN_TABLE = "purchase_chain"
SNAPSHOT_TABLE = "availability_snapshot"

# Maps each table without a country column to (foreign key, parent table, parent key).
PARENT_TABLES = {
    "supplier_skus": ("supplier_id", "supplier_master", "supplier_id"),
    "request_lines": ("pr_id", "purchase_requests", "id"),
    "purchase_orders": ("request_id", "purchase_requests", "request_id"),
    "receipt_lines": ("order_id", "purchase_orders", "order_id"),
}


def store_sources(tables: SourceTables, database: str) -> None:
    """Overwrite the twelve source tables in ``database``, keeping all rows, including duplicates.

    Orphan rows (those without a parent) are written to the null country partition.
    """

    def write_source(name: str) -> None:
        df = _with_country(tables, name)
        # Don't shuffle the daily feeds: that would lose the date ordering that lets scans skip pages.
        compact = "grass_date" not in df.columns
        CatalogTable(
            tables.spark, f"{database}.{name}", find_country_column(df.columns)
        ).replace(df, compact=compact)

    tables.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    map_concurrently(tables.spark, write_source, SOURCE_SCHEMAS)


def run_from_catalog(
    spark: SparkSession, database: str, run_date: date, countries: Collection[str]
) -> None:
    """Write the purchase chain and snapshot to ``database``, overwriting only the partitions of ``countries``."""
    if not countries:
        return
    tables = SourceTables.from_catalog(spark, database).of_countries(countries)
    inputs = RunInputs.from_tables(tables, RunCalendar(run_date))
    chain_table = CatalogTable(spark, f"{database}.{CHAIN_TABLE}")
    with scale_shuffles_to_input(inputs.stock):
        _, positions = run_concurrently(
            spark,
            lambda: chain_table.replace(inputs.extract("chain"), countries),
            lambda: materialise(build_position_measures(inputs), "positions"),
        )
        snapshot_inputs = inputs.with_extract(
            "chain", chain_table.read().filter(F.col("country").isin(*countries))
        )
        CatalogTable(spark, f"{database}.{SNAPSHOT_TABLE}").replace(
            snapshot(snapshot_inputs, positions), countries
        )


def stored_countries(spark: SparkSession, database: str) -> set[str]:
    """Return the countries that have stock, purchase requests, or results of an earlier run in ``database``."""
    tables = [
        CatalogTable(spark, f"{database}.{name}")
        for name in ("purchase_requests", CHAIN_TABLE, SNAPSHOT_TABLE)
    ]
    tables.append(CatalogTable(spark, f"{database}.daily_stock", "grass_region"))
    return {
        country
        for table in tables
        if table.exists()
        for country in table.countries()
        if country
    }


def catalog_manifest(spark: SparkSession, database: str) -> DataFrame:
    """Return the row count per table and country, plus the distinct SKU count and latest date where applicable."""

    def select_manifest_columns(name: str) -> DataFrame:
        df = spark.table(f"{database}.{name}")
        date_col = next(
            (column for column in ("grass_date", "as_of") if column in df.columns),
            "NULL",
        )
        return df.selectExpr(
            f"'{name}' AS table_name",
            f"{find_country_column(df.columns)} AS country",
            f"{'sku_id' in df.columns} AS has_skus",
            f"string({'sku_id' if 'sku_id' in df.columns else 'NULL'}) AS sku_id",
            f"date({date_col}) AS day",
        )

    return (
        union_all(
            [
                select_manifest_columns(name)
                for name in (*SOURCE_SCHEMAS, CHAIN_TABLE, SNAPSHOT_TABLE)
            ]
        )
        .groupBy("table_name", "country")
        .agg(
            F.count("*").alias("row_count"),
            F.when(F.bool_or("has_skus"), F.count_distinct("sku_id")).alias(
                "sku_count"
            ),
            F.max("day").alias("latest_date"),
        )
    )


def _with_country(tables: SourceTables, name: str) -> DataFrame:
    df = tables.raw(name)
    if name not in PARENT_TABLES:
        return df
    foreign_key, parent, parent_key = PARENT_TABLES[name]
    country_df = (
        _with_country(tables, parent)
        .groupBy(parent_key)
        .agg(F.min("country"))
        .toDF(foreign_key, "country")
    )
    return lookup(df, country_df, [foreign_key]).select(*df.columns, "country")
