"""CSV exports for consumers outside Spark, with row counts and column profiles to verify them."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.text import NULL_TOKEN
from shelfline.jobs.daily import REPORTS
from shelfline.jobs.run_folder import RunFolder
from shelfline.operators.relational import build_label_grid, union_all
from shelfline.plans.extracts import EXTRACTS
from shelfline.plans.inputs import RunInputs
from shelfline.run_calendar import RunCalendar
from shelfline.session import map_concurrently
from shelfline.sources.folders import Folder
from shelfline.sources.formats import FileFormat, csv_format
from shelfline.sources.stored import PartitionedTable
from shelfline.sources.tables import SourceTables

SPREADSHEET_CSV = csv_format(NULL_TOKEN, byte_order_mark=True)
# The feeds are highly repetitive, so the fastest compression level already gives most of the size reduction.
GZIP_CSV = FileFormat(
    "csv",
    {
        **csv_format().options,
        "compression": "gzip",
        "zlib.compress.level": "BEST_SPEED",
    },
)

# SQL templates for the types that convert to double losslessly.
_AS_DOUBLE = {"double": "{}", "int": "double({})", "date": "double(unix_date({}))"}


def export_extracts(
    tables: SourceTables,
    output: Folder,
    calendar: RunCalendar,
    countries: Sequence[str],
    gzip: bool = True,
) -> dict[str, PartitionedTable]:
    """Write every extract to ``<output>/<extract>/country=<code>/*.csv.gz``, overwriting the previous export.

    With ``gzip=False`` the files are plain ``*.csv`` and many times larger than the source tables.
    """
    inputs = RunInputs.from_tables(tables, calendar, countries)
    file_format = GZIP_CSV if gzip else csv_format()
    export_tables = {
        name: PartitionedTable(output / name, file_format=file_format)
        for name in EXTRACTS
    }

    def export_extract(name: str) -> None:
        export_tables[name].replace(
            inputs.extract(name), compact=False, country=countries
        )

    map_concurrently(tables.spark, export_extract, export_tables)
    return export_tables


def export_reports(
    run: RunFolder, output: Folder, countries: Sequence[str]
) -> dict[str, PartitionedTable]:
    """Export a run's published reports as spreadsheet-compatible ``<output>/<report>/country=<code>/*.csv``."""
    export_tables = {
        name: PartitionedTable(output / name, file_format=SPREADSHEET_CSV)
        for name in REPORTS
    }

    def export_report(name: str) -> None:
        export_tables[name].replace(
            run.table("reports", name).read(country=countries), country=countries
        )

    map_concurrently(run.spark, export_report, export_tables)
    return export_tables


def snapshot_files(output: Folder) -> PartitionedTable:
    """Return the CSV snapshot table, partitioned by country and as-of date, with nulls written as ``n.a.``."""
    return PartitionedTable(output / "snapshot", ["country", "as_of"], SPREADSHEET_CSV)


def count_by_country(
    named_dfs: Iterable[tuple[str, DataFrame]], label_col: str, countries: Sequence[str]
) -> DataFrame:
    """Return the ``row_count`` per country and DataFrame name, with zero where there are no rows.

    Deduplicated DataFrames are weighted by their ``delivered`` column, which holds the original row count.
    """

    def select_row_weights(name: str, df: DataFrame) -> DataFrame:
        weight_expr = "delivered" if "delivered" in df.columns else "1L"
        return df.selectExpr(
            "country", f"'{name}' AS {label_col}", f"{weight_expr} AS weight"
        )

    named_dfs = list(named_dfs)
    weighted_dfs = [select_row_weights(*named_df) for named_df in named_dfs]
    names = list(dict.fromkeys(name for name, _ in named_dfs))
    grid_df = build_label_grid(
        weighted_dfs[0].sparkSession, country=countries, **{label_col: names}
    )
    return (
        union_all([*weighted_dfs, grid_df])
        .groupBy("country", label_col)
        .agg(F.zeroifnull(F.sum("weight")).alias("row_count"))
    )


def column_profile(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the row, null and distinct counts per group and column.

    Values are pre-aggregated, so a constant column shuffles only one row. Numbers and dates are
    compared without casting to string, and negative zero is treated as zero.
    """
    dtypes = {
        name: data_type for name, data_type in df.dtypes if name not in group_cols
    }
    numeric_exprs = {
        name: _AS_DOUBLE[data_type].format(name)
        for name, data_type in dtypes.items()
        if data_type in _AS_DOUBLE
    }
    string_exprs = {
        name: f"string({name})" for name in dtypes if name not in numeric_exprs
    }
    return (
        df.selectExpr(
            *group_cols,
            f"CAST(array({', '.join(numeric_exprs.values())}) AS array<double>) AS numbers",
            f"CAST(array({', '.join(string_exprs.values())}) AS array<string>) AS texts",
        )
        .selectExpr("*", f"explode(sequence(0, {len(dtypes) - 1})) AS place")
        .selectExpr(
            *group_cols,
            "place",
            "get(numbers, place) AS number",
            f"get(texts, place - {len(numeric_exprs)}) AS text",
        )
        .groupBy(*group_cols, "place", "number", "text")
        .agg(F.count("*").alias("cells"))
        .groupBy(
            *group_cols,
            F.get(F.lit([*numeric_exprs, *string_exprs]), "place").alias("column_name"),
        )
        .agg(
            F.sum("cells").alias("row_count"),
            F.expr("sum(IF(number IS NULL AND text IS NULL, cells, 0)) AS null_count"),
            F.expr(
                "count_if(number IS NOT NULL OR text IS NOT NULL) AS distinct_count"
            ),
        )
    )
