"""Jobs that match two feeds, either of which may be ahead of the other by any time."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.dates import SECONDS_PER_DAY, on_dates, week_start
from shelfline.functions.purchasing import ACTIVE_ORDER_STATUSES
from shelfline.functions.stock import is_out, is_own_stock
from shelfline.keys import SKU_DAY
from shelfline.operators.bloom import BloomFilter
from shelfline.operators.relational import union_all
from shelfline.session import run_concurrently
from shelfline.sources.folders import Folder
from shelfline.sources.stored import PartitionedTable
from shelfline.streaming.job import (
    StreamJob,
    append_new_records,
    collect_distinct_values,
)

DELIVERY_WINDOW_SECONDS = 14 * SECONDS_PER_DAY
RECEIPT_COLUMNS = ("order_id", "inbound_id", "sku_id", "inbound_time", "quantity")


class StockSyncAlerts(StreamJob):
    """Appends an alert for each day on which an own-stock SKU was out although the warehouse had stock.

    Most warehouse rows never find a partner. They are therefore stored as they come, copies included,
    and only those that may match an out day are ever shuffled.
    """

    feeds = ("daily_stock", "warehouse_daily")

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder)

        def weekly(name: str, columns: str) -> PartitionedTable:
            schema = f"country string, sku_id string, grass_date date, {columns}, week_start date"
            return PartitionedTable(folder / name, ["week_start"], schema=schema)

        self.out_in_shop = weekly("out_in_shop", "shopid bigint, be_stock double")
        self.in_warehouse = weekly("in_warehouse", "stock_on_hand double")
        self.alerts = weekly(
            "alerts", "shopid bigint, be_stock double, stock_on_hand double"
        )

    def prepare(self, stock: DataFrame, warehouse: DataFrame) -> DataFrame:
        out = stock.filter(is_own_stock() & is_out()).select(
            *SKU_DAY, "shopid", "be_stock"
        )
        stocked = warehouse.filter("stock_on_hand > 0").select(
            *SKU_DAY, "stock_on_hand"
        )
        return union_all([out, stocked]).withColumn(
            "week_start", week_start("grass_date")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        out = batch.filter("stock_on_hand IS NULL").drop("stock_on_hand")
        stocked = batch.filter("stock_on_hand IS NOT NULL").drop("shopid", "be_stock")
        shop, warehouse, _ = run_concurrently(
            batch.sparkSession,
            lambda: append_new_records(self.out_in_shop, out, SKU_DAY, ["grass_date"]),
            lambda: collect_distinct_values(stocked, ["week_start", "grass_date"]),
            lambda: self.in_warehouse.append(stocked, compact=False),
        )
        if days := sorted({*shop["grass_date"], *warehouse["grass_date"]}):
            weeks = {*shop["week_start"], *warehouse["week_start"]}
            out_days, stocked_days = (
                side.read(week_start=weeks).filter(on_dates("grass_date", days))
                for side in (self.out_in_shop, self.in_warehouse)
            )
            partners = (
                BloomFilter(out_days, SKU_DAY)
                .keep(stocked_days)
                .drop("week_start")
                .dropDuplicates(SKU_DAY)
            )
            append_new_records(
                self.alerts,
                out_days.join(partners, SKU_DAY),
                SKU_DAY,
                touched={"week_start": sorted(weeks)},
            )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("week_start")


class OverdueOrders(StreamJob):
    """Keeps each live order's outcome: 'delivered' within 14 days, 'overdue', or still 'waiting'.

    All tables are partitioned into periods of 14 days. A receipt can only be timely for an order of
    its own period or the one before, so a batch revisits just those, and any in which a waiting
    order's deadline has passed. ``clock`` gives the present in seconds since 1970.
    """

    feeds = ("purchase_orders", "receipt_lines")

    def __init__(self, folder: Folder, clock: Callable[[], float] = time.time) -> None:
        super().__init__(folder)

        def periodic(name: str, columns: str) -> PartitionedTable:
            return PartitionedTable(
                folder / name,
                ["period"],
                schema=f"order_id string, {columns}, period bigint",
            )

        self.clock = clock
        self.orders = periodic("orders", "ctime bigint")
        self.receipts = periodic(
            "receipts",
            "inbound_id string, sku_id string, inbound_time bigint, quantity int",
        )
        self.outcomes = periodic(
            "outcomes",
            "outcome string, timely_units bigint, first_receipt_time bigint, ctime bigint",
        )

    def prepare(self, orders: DataFrame, receipts: DataFrame) -> DataFrame:
        live = orders.filter(F.col("status").isin(*ACTIVE_ORDER_STATUSES)).select(
            "order_id", "ctime"
        )
        deliveries = receipts.filter(
            "quantity > 0 AND inbound_time IS NOT NULL"
        ).select(*RECEIPT_COLUMNS)
        period = F.floor(F.coalesce("ctime", "inbound_time") / DELIVERY_WINDOW_SECONDS)
        return union_all([live, deliveries]).withColumn("period", period)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new_orders = batch.filter("ctime IS NOT NULL").select(
            "order_id", "ctime", "period"
        )
        new_receipts = batch.filter("ctime IS NULL").drop("ctime")
        ordered, received = run_concurrently(
            batch.sparkSession,
            lambda: append_new_records(self.orders, new_orders, ["order_id"])["period"],
            lambda: append_new_records(self.receipts, new_receipts, RECEIPT_COLUMNS)[
                "period"
            ],
        )
        periods = {
            *ordered,
            *received,
            *(period - 1 for period in received),
            *self._stale_periods(),
        }
        orders = self.orders.read(period=periods)
        timely = (
            self.receipts.read(period=periods | {period + 1 for period in periods})
            .drop("period")
            .join(orders, "order_id")
            .filter(
                (F.col("inbound_time") - F.col("ctime")).between(
                    0, DELIVERY_WINDOW_SECONDS
                )
            )
        )
        # An inner join and a union, unlike a left join, can split an order with very many receipts.
        outcomes = (
            union_all([orders, timely])
            .groupBy("order_id", "ctime", "period")
            .agg(
                F.zeroifnull(F.sum("quantity")).alias("timely_units"),
                F.min("inbound_time").alias("first_receipt_time"),
            )
        )
        self.outcomes.replace(
            outcomes.withColumn("outcome", self._outcome()), period=periods
        )

    def result(self) -> DataFrame:
        """The stored outcomes, with deadlines that have passed since their last update taken into account."""
        return (
            self.outcomes.read()
            .withColumn("outcome", self._outcome())
            .drop("ctime", "period")
        )

    def _stale_periods(self) -> set[int]:
        """The periods with an order that waits past its deadline, or whose outcomes a failure has left unwritten."""
        lapsed = self.outcomes.read().filter(
            (F.col("outcome") == "waiting") & self._is_past_deadline()
        )
        unwritten = set(self.orders.folder.names("period=*")) - set(
            self.outcomes.folder.names("period=*")
        )
        found = {period for (period,) in lapsed.select("period").distinct().collect()}
        return found | {int(name.partition("=")[2]) for name in unwritten}

    def _is_past_deadline(self) -> Column:
        return F.col("ctime") < int(self.clock()) - DELIVERY_WINDOW_SECONDS

    def _outcome(self) -> Column:
        return (
            F.when(F.isnotnull("first_receipt_time"), "delivered")
            .when(self._is_past_deadline(), "overdue")
            .otherwise("waiting")
        )
