"""Tests for file-based change detection on source feeds and incremental updates of the stored panel."""

import os
from pathlib import Path

import pytest

from shelfline.jobs.stored_panel import PanelPeriod, StoredPanel
from shelfline.operators.reorder import PANEL_MEASURES
from shelfline.sources.arrivals import read_new_arrivals, build_file_manifest
from shelfline.sources.folders import materialise
from shelfline.sources.schemas import SOURCE_SCHEMAS
from shelfline.sources.tables import SourceTables
from tests.support import (
    CALENDAR,
    days_before_yesterday,
    assert_same_rows,
    collect_sorted_rows,
    sourcing,
    stock,
    write_table,
)

PERIOD = PanelPeriod.of(CALENDAR)
HISTORY_STARTS = PERIOD.history_starts
PANEL_COLUMNS = ("country", "sku_id", "reorder_date", *PANEL_MEASURES)


class SourceFolders:
    """Directory-backed source tables that tests can add Parquet files to."""

    def __init__(self, spark, folder: Path):
        self.spark, self.folder = spark, folder
        for name in SOURCE_SCHEMAS:
            self.deliver(name, "empty", [], written=0)

    def deliver(self, name, file_stem, rows, written, target_table=None):
        path = self.folder / f"{target_table or name}.parquet" / f"{file_stem}.parquet"
        write_table(path, name, rows)
        os.utime(path, (1e9 + written, 1e9 + written))

    def tables(self, routes=None):
        return SourceTables.from_folder(self.spark, str(self.folder), routes)

    def register(self, routes=None):
        return materialise(
            build_file_manifest(self.tables(routes), HISTORY_STARTS), "register"
        )


@pytest.fixture
def feeds(spark, tmp_path):
    return SourceFolders(spark, tmp_path / "feeds")


def count_files_scanned(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numFiles")
        .value()
    )


@pytest.mark.parametrize("route", [None, "stock_feed", {"ID": "stock_feed"}])
def test_detects_late_arriving_file_without_scanning_older_files(feeds, route):
    routes, target_table = (
        ({"daily_stock": route}, "stock_feed") if route else (None, None)
    )
    for written in (1, 2, 4):
        feeds.deliver(
            "daily_stock",
            f"seen-{written}",
            [stock(days_before_yesterday(written))],
            written,
            target_table,
        )
    feeds.deliver(
        "sourcing_daily", "seen", [sourcing(days_before_yesterday(1))], written=9
    )
    previous_manifest = feeds.register(routes)
    feeds.deliver(
        "daily_stock", "slow", [stock(days_before_yesterday(3))], 3, target_table
    )
    arrivals = read_new_arrivals(
        feeds.tables(routes), previous_manifest, feeds.register(routes), HISTORY_STARTS
    )
    assert collect_sorted_rows(arrivals["daily_stock"], "grass_date") == [
        (days_before_yesterday(4),),
        (days_before_yesterday(3),),
    ]
    assert count_files_scanned(arrivals["daily_stock"]) == 2
    assert arrivals["sourcing_daily"].isEmpty()


@pytest.mark.parametrize("age, can_be_named", [(5, False), (200, True)])
def test_modified_file_prevents_incremental_read_only_if_it_overlapped_history_window(
    feeds, age, can_be_named
):
    feeds.deliver("daily_stock", "day", [stock(days_before_yesterday(age))], written=1)
    previous_manifest = feeds.register()
    feeds.deliver("daily_stock", "day", [], written=2)
    assert (
        read_new_arrivals(
            feeds.tables(), previous_manifest, feeds.register(), HISTORY_STARTS
        )
        is not None
    ) == can_be_named


def test_update_processes_late_rows_and_rebuilds_after_possible_deletes(feeds, output):
    def make_rows(row_factory, days, sku):
        return [row_factory(days_before_yesterday(day), sku_id=sku) for day in days]

    def assert_matches_full_rebuild(name):
        rebuilt = StoredPanel(output / name)
        rebuilt.build(feeds.tables(), PERIOD)
        assert_same_rows(
            collect_sorted_rows(panel.read(), *PANEL_COLUMNS),
            collect_sorted_rows(rebuilt.read(), *PANEL_COLUMNS),
        )

    panel = StoredPanel(output / "panel")
    days = range(1, 8)
    for sku, stock_days in (("1_0", days), ("2_0", [day for day in days if day != 2])):
        feeds.deliver("daily_stock", sku, make_rows(stock, stock_days, sku), written=1)
        feeds.deliver("sourcing_daily", sku, make_rows(sourcing, days, sku), written=1)
    panel.update(feeds.tables(), PERIOD.moved(-1))

    feeds.deliver(
        "daily_stock",
        "new",
        [
            stock(days_before_yesterday(0)),
            stock(days_before_yesterday(2), 3.0, sku_id="2_0"),
        ],
        written=2,
    )
    feeds.deliver(
        "sourcing_daily",
        "new",
        [
            sourcing(days_before_yesterday(0)),
            sourcing(days_before_yesterday(5), supplier_id=1),
        ],
        written=2,
    )
    panel.update(feeds.tables(), PERIOD)
    recomputed = collect_sorted_rows(
        panel.read().filter("recomputed"), "sku_id", "reorder_date"
    )
    assert recomputed == [
        ("1_0", days_before_yesterday(5)),
        ("1_0", days_before_yesterday(0)),
        ("2_0", days_before_yesterday(2)),
        ("2_0", days_before_yesterday(1)),
    ]
    assert_matches_full_rebuild("after-arrivals")

    feeds.deliver("daily_stock", "1_0", make_rows(stock, days[:3], "1_0"), written=3)
    panel.update(feeds.tables(), PERIOD)
    assert panel.read().filter("NOT recomputed").isEmpty()
    assert_matches_full_rebuild("after-removal")
