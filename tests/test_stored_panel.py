"""Tests that an incremental refresh of the stored panel matches a full rebuild and recomputes only affected rows."""

import random
from datetime import timedelta

import pytest

from shelfline.jobs import stored_panel
from shelfline.jobs.stored_panel import PanelPeriod, StoredPanel
from shelfline.operators.reorder import PANEL_MEASURES
from shelfline.queries.arguments import RUN_DATE
from shelfline.queries.crosscheck import crosscheck_sql
from shelfline.queries.reorder import reorder_panel_refresh
from shelfline.run_calendar import RunCalendar
from shelfline.sources.tables import SourceTables
from tests.awkward import generate_edge_case_tables
from tests.support import (
    CALENDAR,
    days_before_yesterday,
    assert_matches_sql,
    assert_same_rows,
    data_dir,
    files_below,
    line,
    make_order,
    out,
    make_receipt,
    request,
    collect_sorted_rows,
    sourcing,
    run_reference_sql,
    stock,
)

PERIOD = PanelPeriod.of(CALENDAR)
KEY_COLUMNS = ("country", "sku_id", "reorder_date")
PANEL_SQL = crosscheck_sql("reorder_panel")

PREVIOUS_DAY_FILTERS = dict(
    daily_stock="epoch(loaded_at) < epoch(DATE '2024-05-20')",
    sourcing_daily="grass_date <= DATE '2024-05-18' AND grass_date != DATE '2024-05-15'",
    purchase_requests="ctime < epoch(DATE '2024-05-18')",
    purchase_orders="ctime < epoch(DATE '2024-05-18')",
    receipt_lines="coalesce(inbound_time, 0) < epoch(DATE '2024-05-18')",
)


def assert_matches_panel_sql(panel_df, input_dir):
    assert_matches_sql(
        panel_df.select(*KEY_COLUMNS, *PANEL_MEASURES), input_dir, PANEL_SQL
    )


@pytest.fixture
def sources(spark, tables):
    return lambda **rows_by_table: SourceTables.from_folder(
        spark, tables(**rows_by_table)
    )


@pytest.mark.parametrize("source", ["sample", "awkward"])
def test_refresh_query_returns_current_and_previous_day_values(
    spark, awkward_dir, source
):
    input_dir = awkward_dir if source == "awkward" else data_dir("sf0.001")
    refreshed_df = reorder_panel_refresh(spark, input_dir)
    assert_matches_panel_sql(refreshed_df, input_dir)
    previous_day_sql = f"SELECT {', '.join(KEY_COLUMNS)}, reorder_point, reorder_recommendation FROM ({PANEL_SQL})"
    previous_day_df = refreshed_df.filter("earlier_recommendation IS NOT NULL")
    assert_same_rows(
        collect_sorted_rows(
            previous_day_df,
            *KEY_COLUMNS,
            "earlier_reorder_point",
            "earlier_recommendation",
        ),
        run_reference_sql(input_dir, previous_day_sql, **PREVIOUS_DAY_FILTERS)[1],
    )
    assert refreshed_df.filter(
        "earlier_recommendation IS NULL AND NOT recomputed"
    ).isEmpty()
    assert (
        source == "awkward"
        or refreshed_df.filter("recomputed").count() < refreshed_df.count() / 10
    )


def test_late_arriving_rows_recompute_only_affected_dates(
    spark, tables, sources, output
):
    skus = [
        "calm",
        "sold",
        "out",
        "foreign",
        "sourced",
        "received",
        "withdrawn",
        "rebooked",
    ]
    stock_history = [
        stock(days_before_yesterday(offset), sku_id=sku)
        for sku in skus
        for offset in (1, 2, 3, 5, 6)
    ]
    late_stock = [stock(days_before_yesterday(0), sku_id=sku) for sku in skus] + [
        stock(days_before_yesterday(4), 9.0, sku_id="sold"),
        out(days_before_yesterday(4), sku_id="out"),
        stock(days_before_yesterday(4), sku_id="foreign", contract_type="C2C"),
    ]
    late_sourcing = [
        sourcing(days_before_yesterday(0)),
        sourcing(days_before_yesterday(3), sku_id="sourced"),
    ]
    request_lines = [
        line(1, sku_id="received"),
        line(2, sku_id="withdrawn"),
        line(3, sku_id="rebooked", reason="Re-Inbound"),
    ]
    unchanged_tables = dict(
        request_lines=request_lines,
        purchase_orders=[make_order(1, days_before_yesterday(5), ["received"])],
    )
    initial_sources = sources(
        daily_stock=stock_history,
        sourcing_daily=[sourcing(days_before_yesterday(1))],
        purchase_requests=[
            request(1, days_before_yesterday(5)),
            request(2, days_before_yesterday(3)),
        ],
        **unchanged_tables,
    )
    input_dir = tables(
        daily_stock=stock_history + late_stock,
        sourcing_daily=[sourcing(days_before_yesterday(1)), *late_sourcing],
        purchase_requests=[
            request(1, days_before_yesterday(5)),
            request(2, days_before_yesterday(3), status=6),
            request(3, days_before_yesterday(6)),
        ],
        receipt_lines=[make_receipt(1, days_before_yesterday(2), sku_id="received")],
        **unchanged_tables,
    )
    panel = StoredPanel(output)
    panel.build(initial_sources, PERIOD.moved(-1))
    incremental_sources = sources(daily_stock=late_stock, sourcing_daily=late_sourcing)
    panel.refresh(
        SourceTables.from_folder(spark, input_dir), incremental_sources, PERIOD
    )
    assert_matches_panel_sql(panel.read(), input_dir)
    affected_day_offsets = dict(
        sold=[1, 2, 3, 4], out=[4], sourced=[3], received=[1, 2], withdrawn=[1, 2, 3]
    )
    expected = [
        (sku, days_before_yesterday(offset))
        for sku in skus
        for offset in [0, *affected_day_offsets.get(sku, [])]
    ]
    assert collect_sorted_rows(
        panel.read().filter("recomputed"), "sku_id", "reorder_date"
    ) == sorted(expected)


def test_refresh_matches_full_rebuild_with_late_rows_new_country_and_shifted_period(
    spark, awkward_dir, sources, output
):
    rng = random.Random(7)
    initial_rows = {}
    late_rows = {}
    for table_name, rows in generate_edge_case_tables(seed=1).items():
        for row in rows:
            is_late = rng.random() < 0.02 or (table_name, row.get("grass_region")) == (
                "sourcing_daily",
                "TH",
            )
            (late_rows if is_late else initial_rows).setdefault(table_name, []).append(
                row
            )
    panel = StoredPanel(output)
    panel.refresh(
        sources(**initial_rows),
        sources(),
        PanelPeriod.of(RunCalendar(RUN_DATE - timedelta(3))),
    )
    panel.refresh(
        SourceTables.from_folder(spark, awkward_dir), sources(**late_rows), PERIOD
    )
    assert_matches_panel_sql(panel.read(), awkward_dir)


def test_refresh_is_idempotent_and_recovers_from_failure(sources, output, monkeypatch):
    def fail(*_):
        raise RuntimeError("lost")

    stock_history = [stock(days_before_yesterday(offset)) for offset in range(3, 60)]
    late_stock = [stock(days_before_yesterday(0)), stock(days_before_yesterday(2), 5.0)]
    full_sources = sources(
        daily_stock=stock_history + late_stock,
        sourcing_daily=[sourcing(days_before_yesterday(0))],
    )
    panel = StoredPanel(output)
    incremental_sources = sources(daily_stock=late_stock)
    panel.build(
        sources(
            daily_stock=stock_history,
            sourcing_daily=[sourcing(days_before_yesterday(1))],
        ),
        PERIOD.moved(-1),
    )
    initial_files = files_below(output)
    panel.refresh(full_sources, incremental_sources, PERIOD)
    refreshed_rows = collect_sorted_rows(panel.read())
    assert refreshed_rows[0][2] == PERIOD.first

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="lost"):
        patch.setattr(stored_panel, "decide_days", fail)
        panel.refresh(full_sources, incremental_sources, PERIOD)
    assert panel.editions() == [days_before_yesterday(1)]
    panel.refresh(full_sources, incremental_sources, PERIOD)
    assert collect_sorted_rows(panel.read()) == refreshed_rows
    assert initial_files.items() <= files_below(output).items()


def test_empty_tables_produce_empty_panel(spark, tables):
    assert reorder_panel_refresh(spark, tables()).isEmpty()
