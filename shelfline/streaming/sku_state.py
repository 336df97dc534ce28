"""Stateful streaming jobs that keep a small per-SKU state in Spark's state store.

A micro-batch reads and writes state only for the SKUs it contains, and appends only their rows to the
job's table. Per-SKU state has a fixed size, so no watermark is needed and no late row is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfline.functions.dates import within_days
from shelfline.functions.series import let, trimmed_mean
from shelfline.functions.stock import (
    DEMAND_DAYS,
    coverage,
    is_out,
    is_own_stock,
    is_demand_observed,
)
from shelfline.keys import SKU
from shelfline.sources.folders import Folder
from shelfline.sources.stored import ChangelogTable, PartitionedTable
from shelfline.streaming.job import StreamJob

ALERT_SCHEMA = """
    country string, sku_id string, grass_date date, alert string, loaded_at timestamp, days_in_previous_state int,
    batch_id bigint"""
COVER_SCHEMA = "country string, sku_id string, grass_date date, be_stock double, l30d_demand double, coverage double"
_CHANGE_SCHEMA = (
    "sku_id string, country string, loaded bigint, day int, out int, days_before int"
)


class StockoutAlerts(StreamJob):
    """Appends an alert whenever a SKU goes out of stock or comes back in stock.

    Rows are applied in arrival order, which no aggregation can express. This job therefore
    requires pandas and PyArrow on the executors.
    """

    is_stateful = True

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder)
        self.alerts = PartitionedTable(
            folder / "alerts", ["batch_id"], schema=ALERT_SCHEMA
        )

    def prepare(self, stock_df: DataFrame) -> DataFrame:
        import numpy as np
        import pandas as pd
        import pyarrow as pa

        change_schema = StructType.fromDDL(_CHANGE_SCHEMA)
        change_columns = pd.Index(change_schema.names)

        # Both functions are nested so that they are pickled by value and the executors do not need this package.
        def preaggregate_by_sku(batches):
            """Deduplicate each Arrow batch and group it into per-SKU lists, so that duplicates cannot skew a task."""
            for batch in batches:
                distinct_rows = (
                    pa.table(batch)
                    .group_by(batch.column_names, use_threads=False)
                    .aggregate([])
                )
                aggregations = [(name, "list") for name in ("loaded", "day", "out")]
                yield from distinct_rows.group_by(SKU, use_threads=False).aggregate(
                    aggregations
                ).to_batches()

        def detect_stock_transitions(sku, pdf_iter, state):
            """Update the SKU's state and emit an alert for each change in its stockout status.

            Rows not dated after all previous rows are ignored. The first row only initialises the state.
            """
            column_lists = (
                packed.reshape(3, -1).tolist()
                for pdf in pdf_iter
                for packed in pdf["lists"].to_numpy()
            )
            events = sorted(
                {event for columns in column_lists for event in zip(*columns)}
            )
            alerts = []
            _, first_day, initially_out = events[0]
            latest_day, was_out, last_change_day = state.getOption or (
                first_day,
                initially_out,
                first_day,
            )
            for loaded_at, day, is_now_out in events:
                if day > latest_day and is_now_out != was_out:
                    alerts.append(
                        (*sku, loaded_at, day, is_now_out, day - last_change_day)
                    )
                    was_out, last_change_day = is_now_out, day
                latest_day = max(latest_day, day)
            state.update((latest_day, bool(was_out), last_change_day))
            if alerts:
                yield pd.DataFrame(
                    np.array(alerts, object), columns=change_columns, dtype=object
                )

        preaggregated_schema = "sku_id string, country string, loaded_list array<bigint>, day_list array<int>, out_list array<int>"
        state_schema = "latest int, is_out boolean, since int"
        return (
            stock_df.select(
                *SKU,
                F.unix_micros("loaded_at"),
                F.unix_date("grass_date"),
                is_out().cast("int"),
            )
            .toDF(*SKU, "loaded", "day", "out")
            .mapInArrow(preaggregate_by_sku, preaggregated_schema)
            # Pack the lists into one column: converting each column to pandas per SKU costs more than processing the rows.
            .selectExpr(*SKU, "concat(loaded_list, day_list, out_list) AS lists")
            .groupBy(*SKU)
            .applyInPandasWithState(
                detect_stock_transitions,
                change_schema,
                state_schema,
                "update",
                "NoTimeout",
            )
            .selectExpr(
                *(
                    "country",
                    "sku_id",
                    "date_from_unix_date(day) AS grass_date",
                    "IF(out = 1, 'out', 'back') AS alert",
                ),
                *(
                    "timestamp_micros(loaded) AS loaded_at",
                    "days_before AS days_in_previous_state",
                ),
            )
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.alerts.replace(
            batch_df.selectExpr("*", f"{batch_id}L AS batch_id"),
            compact=False,
            batch_id=[batch_id],
        )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("batch_id")


class StockCover(StreamJob):
    """Maintains each own-stock SKU's trimmed mean demand and days of cover.

    The state is a 30-slot ring buffer indexed by day modulo 30, with each slot holding its latest row.
    It always includes the last 30 days, and since each slot is a max, duplicates and row order do not affect it.
    """

    is_stateful = True

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder)
        self.cover = ChangelogTable(folder / "cover", COVER_SCHEMA, SKU)

    def prepare(self, stock_df: DataFrame) -> DataFrame:
        def has_recent_demand(record: Column) -> Column:
            return record.demand.isNotNull() & within_days(
                record.grass_date, F.col("latest.grass_date"), DEMAND_DAYS
            )

        daily_record = F.struct(
            "grass_date",
            "be_stock",
            F.when(is_demand_observed(), F.col("sales")).alias("demand"),
        )
        slot_exprs = ", ".join(
            f"max(IF(slot = {slot}, day, NULL))" for slot in range(DEMAND_DAYS)
        )
        return (
            stock_df.where(is_own_stock())
            .select(
                *SKU,
                daily_record.alias("day"),
                F.pmod(F.unix_date("grass_date"), F.lit(DEMAND_DAYS)).alias("slot"),
            )
            .groupBy(*SKU)
            .agg(F.expr(f"array({slot_exprs}) AS days"))
            .withColumn("latest", F.array_max("days"))
            .withColumn(
                "l30d_demand",
                let(
                    F.sort_array(F.filter("days", has_recent_demand))["demand"],
                    trimmed_mean,
                ),
            )
            .select(
                "country",
                "sku_id",
                "latest.grass_date",
                "latest.be_stock",
                "l30d_demand",
            )
            .withColumn("coverage", coverage(F.col("be_stock"), F.col("l30d_demand")))
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.cover.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.cover.read()
