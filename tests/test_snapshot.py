"""Test the snapshot on a small set of SKUs, each designed to exercise one business rule."""

import math
from datetime import date, timedelta

import pytest

from shelfline.functions.stock import STOCKOUT_CAUSES
from shelfline.plans.snapshot import build_weekly_positions
from shelfline.queries import snapshot
from shelfline.queries.arguments import RUN_DATE, load_run_inputs
from tests.support import (
    FOUR_WEEKS_AGO,
    TWO_WEEKS_AGO,
    YESTERDAY,
    days_before_yesterday,
    line,
    get_single_row,
    make_order,
    out,
    make_receipt,
    request,
    collect_sorted_rows,
    sourcing,
    stock,
    warehouse,
    write_tables,
)

STOCK_HISTORIES = {
    "one_day": [stock(YESTERDAY, 4.0)],
    "no_demand": [stock(days_before_yesterday(1), 0.0), stock(YESTERDAY, 0.0)],
    "nan_stock": [stock(YESTERDAY, be_stock=math.nan)],
    "unknown_marker": [stock(YESTERDAY, real_sales=None)],
    "half_day": [stock(YESTERDAY, 2.0, be_stock=1.0)],
    "day_and_half": [stock(YESTERDAY, 2.0, be_stock=3.0)],
    "never_on_offer": [out(days_before_yesterday(1)), out(YESTERDAY)],
    "out_14_days": [stock(days_before_yesterday(14)), out(YESTERDAY)],
    "out_15_days": [stock(days_before_yesterday(15)), out(YESTERDAY)],
    "unsourced": [stock(days_before_yesterday(40)), out(YESTERDAY)],
    "unsynced": [out(YESTERDAY)],
    "negative": [out(YESTERDAY)],
    "requested": [out(YESTERDAY)],
    "ordered": [out(YESTERDAY)],
    "received": [stock(days_before_yesterday(1)), out(YESTERDAY)],
    "returning": [stock(FOUR_WEEKS_AGO), stock(YESTERDAY)],
    "running_down": [
        stock(TWO_WEEKS_AGO, be_stock=50.0),
        stock(YESTERDAY, be_stock=2.0),
    ],
}


@pytest.fixture(scope="module")
def yesterday(spark, tmp_path_factory):
    sourced_skus = [sku for sku in STOCK_HISTORIES if sku != "unsourced"]
    folder = write_tables(
        tmp_path_factory.mktemp("snapshot"),
        daily_stock=[
            row | {"sku_id": sku}
            for sku, rows in STOCK_HISTORIES.items()
            for row in rows * 2
        ],
        sourcing_daily=[
            sourcing(day, sku_id=sku, model_name="n.a.", item_name="")
            for sku in sourced_skus
            for day in (FOUR_WEEKS_AGO, TWO_WEEKS_AGO, YESTERDAY)
        ],
        warehouse_daily=[
            warehouse(YESTERDAY, 5.0, sku_id="unsynced"),
            warehouse(YESTERDAY, -2.0, sku_id="negative"),
            warehouse(days_before_yesterday(6), sku_id="out_14_days", color="Red"),
            warehouse(days_before_yesterday(7), sku_id="out_15_days", color="Red"),
        ],
        purchase_requests=[
            request(1, days_before_yesterday(14), status=1),
            request(2, days_before_yesterday(20)),
            request(3, days_before_yesterday(5)),
        ],
        request_lines=[
            line(1, sku_id="requested"),
            line(2, sku_id="ordered"),
            line(3, sku_id="received"),
        ],
        purchase_orders=[
            make_order(2, days_before_yesterday(14), ["ordered"]),
            make_order(3, days_before_yesterday(4), ["received"]),
        ],
        receipt_lines=[make_receipt(3, YESTERDAY, sku_id="received")],
    )
    rows = snapshot.availability_snapshot(spark, folder).collect()
    return {row.sku_id: row for row in rows if row.as_of == YESTERDAY}


@pytest.mark.parametrize(
    "sku, expected",
    [
        (
            "one_day",
            dict(
                l30d_demand=4,
                volatility=0,
                coverage=2,
                reorder_point=8,
                reorder_recommendation="yes",
            ),
        ),
        ("no_demand", dict(l30d_demand=0, coverage=91, reorder_recommendation="no")),
        ("nan_stock", dict(be_stock=None, coverage=None, reorder_recommendation="yes")),
        ("unknown_marker", dict(purchasable_today="y", days_since_purchasable=0)),
        ("half_day", dict(coverage=0)),
        ("day_and_half", dict(coverage=2)),
        (
            "never_on_offer",
            dict(
                l30d_demand=None,
                volatility=None,
                safety_stock=None,
                reorder_recommendation="yes",
            ),
        ),
        ("never_on_offer", dict(last_purchasable_date=None, days_since_purchasable=40)),
        (
            "out_14_days",
            dict(slow_colour_last_week="yes", days_since_po=90, days_since_pr=None),
        ),
        (
            "out_15_days",
            dict(slow_colour_last_week="no", item_name=None, model_name=None),
        ),
        (
            "requested",
            dict(
                pr_in_progress="y",
                po_in_progress="n",
                reorder_recommendation="no",
                incoming_stock=10,
            ),
        ),
        (
            "ordered",
            dict(
                pr_generated="y",
                pr_in_progress="y",
                po_in_progress="y",
                days_pr_to_po=6,
            ),
        ),
        (
            "received",
            dict(
                po_generated="y",
                po_in_progress="n",
                last_inbound_date=YESTERDAY,
                cancelled_pr_po="yes",
            ),
        ),
        ("returning", dict(previous_recommendation=None)),
        (
            "running_down",
            dict(previous_recommendation="no", reorder_recommendation="yes"),
        ),
    ],
)
def test_snapshot_values(yesterday, sku, expected):
    assert {column: yesterday[sku][column] for column in expected} == expected


def test_unavailable_skus_have_expected_stockout_cause(yesterday):
    assert {
        (sku, cause)
        for sku, row in yesterday.items()
        for cause in STOCKOUT_CAUSES
        if row[cause]
    } == {
        ("unsynced", "stock_sync_issue"),
        ("out_14_days", "oos_recent_no_pr"),
        ("received", "oos_recent_no_pr"),
        ("out_15_days", "oos_long_no_pr"),
        ("never_on_offer", "oos_long_no_pr"),
        ("requested", "pr_but_no_po"),
        ("ordered", "po_but_no_stock"),
    }


def test_unsourced_skus_are_excluded(yesterday):
    assert yesterday.keys() == STOCK_HISTORIES.keys() - {"unsourced"}


def test_lookback_is_30_days_for_demand_and_31_for_organic_sales(spark, tables):
    baseline_rows = [
        stock(days_before_yesterday(offset), 1.0) for offset in range(1, 30)
    ]
    folder = tables(
        daily_stock=[
            stock(days_before_yesterday(30), 500.0),
            *baseline_rows,
            stock(YESTERDAY, 20.0),
        ]
    )
    yesterday_filter = f"as_of = '{YESTERDAY}'"
    demand = get_single_row(snapshot.trimmed_demand(spark, folder), yesterday_filter)
    assert (demand["observed_days"], demand["spike_days"], demand["l30d_demand"]) == (
        30,
        1,
        1.0,
    )
    assert (
        get_single_row(snapshot.organic_day_sales(spark, folder), yesterday_filter)[
            "organic_sales"
        ]
        == 20.0
    )


def test_weekly_demand_is_anchored_to_latest_sourcing_date(spark, tables):
    history = [
        stock(days_before_yesterday(33), 8.0),
        stock(TWO_WEEKS_AGO, 2.0),
        stock(days_before_yesterday(4), 2.0),
        stock(YESTERDAY, 99.0),
    ]
    folder = tables(
        daily_stock=history, sourcing_daily=[sourcing(days_before_yesterday(3))]
    )
    profile = get_single_row(snapshot.weekly_demand_profile(spark, folder))
    assert (profile["as_of"], profile["demand_w1"], profile["demand_w2"]) == (
        TWO_WEEKS_AGO,
        4.0,
        5.0,
    )
    assert (profile["demand_w5"], profile["demand_w6"], profile["demand_8w"]) == (
        8.0,
        None,
        8.0,
    )


def test_report_dates_are_relative_to_run_date(spark, tables):
    folder = tables(
        daily_stock=[stock(days_before_yesterday(offset)) for offset in range(60)]
    )
    status_df = snapshot.purchasable_status(spark, folder, RUN_DATE - timedelta(10))
    assert collect_sorted_rows(status_df, "as_of") == [
        (days_before_yesterday(37),),
        (days_before_yesterday(23),),
        (days_before_yesterday(10),),
    ]


def test_far_future_rows_shift_weekly_anchor_without_growing_date_index(spark, tables):
    far_future_date = date(9999, 12, 24)
    daily_sales = [(days_before_yesterday(offset), 2.0) for offset in range(10)] + [
        (far_future_date, 9.0),
        (far_future_date - timedelta(106), 4.0),
    ]
    folder = tables(
        daily_stock=[
            stock(day, sales, grass_region=country)
            for day, sales in daily_sales
            for country in ("ID", "TH")
        ],
        sourcing_daily=[
            sourcing(far_future_date),
            sourcing(YESTERDAY, grass_region="TH"),
        ],
    )
    positions_df = build_weekly_positions(load_run_inputs(spark, folder, RUN_DATE))
    actual_df = positions_df.selectExpr(
        "country", "demand_w1", "demand_w2", "demand_w12", "size(sales_series.before)"
    )
    assert collect_sorted_rows(actual_df) == [
        ("ID", 9.0, None, 4.0, 11),
        ("TH", 2.0, 2.0, None, 11),
    ]
