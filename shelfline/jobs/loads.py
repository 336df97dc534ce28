"""Jobs that ingest data from external systems with their own layouts and formats."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from shelfline.functions.text import NULL_TOKEN
from shelfline.session import run_concurrently
from shelfline.sources.folders import Folder, ScratchWorkspace
from shelfline.sources.formats import stage_csv_records
from shelfline.sources.stored import PartitionedTable
from shelfline.sources.tables import (
    SourceTables,
    normalise_source,
    build_regional_route,
)


def load_regional_bookings(
    folder: Folder,
    countries: Collection[str],
    pattern: str = "flash_sale_stock_{country}",
) -> DataFrame:
    """Load the flash-sale bookings of ``countries`` from per-country tables at ``<folder>/<pattern>.parquet``.

    The tables may differ in column order, case and type, and may have extra columns. Other
    countries' tables are not read. Identical rows are separate bookings, so they are not deduplicated.
    """
    routes = {"flash_sale_stock": build_regional_route(pattern, countries)}
    bookings = SourceTables.from_folder(folder.spark, folder.path, routes).raw(
        "flash_sale_stock"
    )
    return bookings.selectExpr(
        "grass_region AS country", *bookings.drop("grass_region").columns
    )


def load_extracts_with_quarantine(
    landing: Folder, schema: str, output: Folder, null_token: str = NULL_TOKEN
) -> tuple[PartitionedTable, PartitionedTable]:
    """Load ``<landing>/country=<code>/*.csv`` into accepted and quarantine tables, and return both.

    Valid rows are stored with the types in the DDL ``schema``, including duplicates. Malformed rows are
    stored as described in :func:`shelfline.sources.formats.stage_csv_records`. A load overwrites only the
    country partitions it contains, so one country's corrected file can be resubmitted on its own.
    """
    countries = landing.partition_values("country")
    accepted = PartitionedTable(output / "accepted")
    quarantine = PartitionedTable(output / "quarantine")
    with ScratchWorkspace(landing.spark, "load") as workspace:
        records = normalise_source(
            stage_csv_records(
                workspace, landing, schema, null_token, partition_by=["country"]
            )
        )
        valid_df = records.filter("problem IS NULL").drop("file", "record", "problem")
        run_concurrently(
            landing.spark,
            lambda: accepted.replace(valid_df, compact=False, country=countries),
            lambda: quarantine.replace(
                records.filter("problem IS NOT NULL"), country=countries
            ),
        )
    return accepted, quarantine
