"""Helpers for building small source tables and comparing results."""

from __future__ import annotations

import math
import os
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, time, timedelta, timezone
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfline.functions.dates import midnight_epoch
from shelfline.queries.arguments import RUN_DATE
from shelfline.run_calendar import RunCalendar
from shelfline.sources.folders import Folder
from shelfline.sources.schemas import SOURCE_SCHEMAS

CALENDAR = RunCalendar(RUN_DATE)
FOUR_WEEKS_AGO, TWO_WEEKS_AGO, YESTERDAY = CALENDAR.report_dates


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def days_before_yesterday(days: int) -> date:
    """Return the date ``days`` days before ``YESTERDAY``."""
    return YESTERDAY - timedelta(days)


def noon_epoch(day: date) -> int:
    return midnight_epoch(day) + 12 * 3600


def morning_timestamp(day: date) -> datetime:
    return datetime.combine(day, time(2), timezone.utc)


def stock(day: date, sales: float | None = 1.0, **fields) -> dict:
    real_sales = None if sales is None or math.isnan(sales) else str(int(sales))
    row = dict(
        sku_id="1_0",
        grass_date=day,
        grass_region="ID",
        contract_type="B2C",
        category="Toys",
        shopid=1,
    )
    row |= dict(
        sales=sales,
        real_sales=real_sales,
        flash_sales=0.0,
        be_stock=10.0,
        l30d_forecast=2.0,
    )
    return row | dict(loaded_at=morning_timestamp(day + timedelta(1))) | fields


def out(day: date, **fields) -> dict:
    return stock(day, **dict(sales=0.0, real_sales="x", be_stock=0.0) | fields)


def warehouse(day: date, stock_on_hand: float | None = 0.0, **fields) -> dict:
    row = dict(
        sku_id="1_0",
        grass_date=day,
        grass_region="ID",
        cogs=3.0,
        color="Green",
        stock_on_hand=stock_on_hand,
    )
    return row | fields


def sourcing(day: date, **fields) -> dict:
    row = dict(
        sku_id="1_0",
        grass_date=day,
        grass_region="ID",
        sourcing_status=0,
        supplier_id=7,
        supplier_name="Seven",
    )
    return (
        row
        | dict(
            avg_lead_time=5.0,
            stddev_lead_time=0.0,
            merchandiser="buyer",
            item_name="Kite",
        )
        | fields
    )


def make_listing(itemid: int = 1, **fields) -> dict:
    row = dict(
        itemid=itemid,
        modelid=0,
        grass_region="ID",
        is_b2c=1,
        shop_name=b"Shop",
        item_price=4.0,
        main_cat=1,
    )
    return row | fields


def request(number: int, day: date, **fields) -> dict:
    return (
        dict(
            id=number,
            request_id=f"PR{number}",
            country="ID",
            status=4,
            status_text="ok",
            ctime=noon_epoch(day),
        )
        | fields
    )


def line(number: int, **fields) -> dict:
    return (
        dict(
            pr_id=number, sku_id="1_0", reason="Planned", quantity=10, sourcing_status=0
        )
        | fields
    )


def make_order(
    number: int, day: date, skus: Sequence[str] = ("1_0",), **fields
) -> dict:
    sku_lines = [dict(sku_id=sku, confirmed_quantity=10) for sku in skus]
    return (
        dict(
            order_id=f"PO{number}",
            request_id=f"PR{number}",
            status=2,
            ctime=noon_epoch(day),
            sku_lines=sku_lines,
        )
        | fields
    )


def make_receipt(number: int, day: date, **fields) -> dict:
    row = dict(
        inbound_id=f"IN{number}",
        order_id=f"PO{number}",
        sku_id="1_0",
        inbound_time=noon_epoch(day),
        quantity=10,
    )
    return row | fields


def write_table(path: Path, name: str, rows: Sequence[Mapping]) -> None:
    """Write ``rows`` to Parquet with the schema of source table ``name``. Missing fields are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            list(rows), to_arrow_schema(StructType.fromDDL(SOURCE_SCHEMAS[name]))
        ),
        path,
    )


def write_tables(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write every source table to ``folder`` and return its path. Tables not given in ``tables`` are empty."""
    assert tables.keys() <= SOURCE_SCHEMAS.keys()
    for name in SOURCE_SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def run_reference_sql(
    folder: str, sql: str, **filters: str
) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over the tables in ``folder``, with optional per-table filters, and return the columns and rows."""
    with duckdb.connect() as connection:
        for name in SOURCE_SCHEMAS:
            predicate = filters.get(name, "true")
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet' WHERE {predicate}"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(map(tuple, df.select(*columns or ["*"]).collect()), key=_sort_key)


def get_single_row(df: DataFrame, condition: str = "true") -> dict:
    (row,) = df.where(condition).collect()
    return row.asDict()


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance of 1e-9."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        mismatches = [
            (index, a, b)
            for index, (a, b) in enumerate(zip(actual_row, expected_row, strict=True))
            if not _values_match(a, b)
        ]
        assert not mismatches, f"{mismatches} in {actual_row}"


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    columns, expected = run_reference_sql(folder, sql)
    assert df.columns == columns
    assert_same_rows(collect_sorted_rows(df), expected)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def files_below(folder: Folder) -> dict[Path, int]:
    """Recursively map each file in a local folder to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder.path).rglob("*")
        if path.is_file()
    }


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


class ShuffleStats(NamedTuple):
    keys: list[str]
    # Physical operators between this shuffle and the upstream scans or shuffles, one per line.
    steps: str
    records: int
    partition_bytes: list[int]


def collect_shuffle_stats(df: DataFrame) -> list[ShuffleStats]:
    """Execute ``df`` and return statistics for each shuffle in its final adaptive plan."""

    def iter_stage_nodes(node) -> Iterator:
        yield node
        for index in range(node.children().size()):
            yield from iter_stage_nodes(node.children().apply(index))

    def iter_shuffle_stats(root) -> Iterator[ShuffleStats]:
        for stage in (
            node
            for node in iter_stage_nodes(root)
            if node.nodeName().endswith("QueryStage")
        ):
            if (exchange := stage.plan()).nodeName() == "Exchange":
                map_stats = stage.mapStats()
                yield ShuffleStats(
                    re.findall(r"(\w+)#", exchange.outputPartitioning().toString()),
                    "\n".join(
                        node.simpleString(200) for node in iter_stage_nodes(exchange)
                    ),
                    exchange.metrics().apply("shuffleRecordsWritten").value(),
                    (
                        list(map_stats.get().bytesByPartitionId())
                        if map_stats.isDefined()
                        else []
                    ),
                )
            yield from iter_shuffle_stats(exchange)

    assert df.collect()
    return list(
        iter_shuffle_stats(df._jdf.queryExecution().executedPlan().executedPlan())
    )


@contextmanager
def jobs_started(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs started in the ``with`` block."""
    job_ids, job_group = [], uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += spark.sparkContext.statusTracker().getJobIdsForGroup(job_group)


def get_max_stage_tasks(spark: SparkSession, job_ids: Sequence[int]) -> int:
    """Return the maximum task count across all stages of the given jobs."""
    tracker = spark.sparkContext.statusTracker()
    stages = (
        tracker.getStageInfo(stage_id)
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    return max(stage.numTasks for stage in stages if stage)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so floating-point error cannot reorder rows with distinct keys."""
    exact_key = [
        (0, 0) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    return exact_key, [
        f"{value:+020.6f}" if isinstance(value, float) else "" for value in row
    ]
