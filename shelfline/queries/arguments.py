"""Defaults and helpers for arguments shared by the queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfline.plans.inputs import RunInputs
from shelfline.run_calendar import RunCalendar
from shelfline.sources.folders import Folder, create_scratch_folder
from shelfline.sources.tables import SourceTables

# Default run date for queries.
RUN_DATE = date(2024, 5, 20)


def source(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return SourceTables.from_folder(spark, data_dir)[table_name]


def load_run_inputs(spark: SparkSession, data_dir: str, run_date: date) -> RunInputs:
    return RunInputs.from_tables(
        SourceTables.from_folder(spark, data_dir), RunCalendar(run_date)
    )


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> Folder:
    """Return the ``output_dir`` folder if given, otherwise a new scratch folder that lasts until the application exits."""
    return (
        Folder(spark, output_dir)
        if output_dir
        else create_scratch_folder(spark, "output")
    )
