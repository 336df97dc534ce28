"""Test projections, replays and reviews against hand-computed rows and day-by-day loops over reference SQL results."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from shelfline.queries.arguments import RUN_DATE
from shelfline.queries.crosscheck import crosscheck_sql
from shelfline.queries.demand import flash_sale_outcomes
from shelfline.queries.inventory import stock_runout_projection, surplus_supply_review
from shelfline.queries.purchasing import request_need_audit
from shelfline.queries.reorder import reorder_policy_replay
from shelfline.run_calendar import date_range
from tests.support import (
    CALENDAR,
    YESTERDAY,
    days_before_yesterday,
    assert_same_rows,
    data_dir,
    line,
    noon_epoch,
    make_order,
    out,
    make_receipt,
    request,
    collect_sorted_rows,
    sourcing,
    run_reference_sql,
    stock,
    warehouse,
)


@pytest.fixture(params=["sample", "awkward"])
def folder(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else data_dir("sf0.01")


def query_rows_by_sku(folder, sql):
    columns, rows = run_reference_sql(folder, sql)
    rows_by_sku = defaultdict(list)
    for row in (dict(zip(columns, row)) for row in rows):
        rows_by_sku[row["country"], row["sku_id"]].append(row)
    return rows_by_sku


def clamp_units(units):
    return max(units or 0.0, 0.0)


def allocate_units(units, demand):
    """Allocate units to demand and return the remaining units and the unmet demand."""
    return (
        remainder if remainder >= 1e-6 else 0.0
        for remainder in (units - demand, demand - units)
    )


def make_booking(day, units, **fields):
    return (
        dict(
            itemid=1,
            modelid=0,
            grass_region="ID",
            stock=units,
            start_time=noon_epoch(day),
        )
        | fields
    )


def test_runout_projection_matches_reference_loop(spark, folder):
    advice, warehouse_positions = (
        query_rows_by_sku(folder, f"{crosscheck_sql(name)} WHERE as_of = '{YESTERDAY}'")
        for name in ("reorder_advice", "warehouse_position")
    )
    open_lines = query_rows_by_sku(
        folder,
        f"{crosscheck_sql('order_line_outcomes')} WHERE confirmed_units > received_units",
    )
    bookings = query_rows_by_sku(
        folder,
        """SELECT grass_region AS country, itemid || '_' || modelid AS sku_id, stock,
            make_timestamp(start_time * 1000000)::DATE AS day
        FROM flash_sale_stock WHERE stock > 0 AND NOT isnan(stock)""",
    )
    days = date_range(RUN_DATE, RUN_DATE + timedelta(27))
    expected = []
    for sku, (row,) in advice.items():
        units_due, unscheduled_units, lead_time = Counter(), 0, row["avg_lead_time"]
        for open_line in open_lines[sku]:
            day = open_line["po_date"] + timedelta(math.ceil(clamp_units(lead_time)))
            units = open_line["confirmed_units"] - open_line["received_units"]
            if lead_time is None or day < RUN_DATE:
                unscheduled_units += units
            else:
                units_due[day] += units
        units = opening_stock = clamp_units(
            warehouse_positions[sku][0]["stock_on_hand"]
        )
        unmet_demand = {}
        for day in days:
            demand = clamp_units(row["l30d_demand"]) + sum(
                sale["stock"] for sale in bookings[sku] if sale["day"] == day
            )
            units, unmet_demand[day] = allocate_units(units + units_due[day], demand)
        outcome = (
            sum(unmet_demand.values()),
            next(filter(unmet_demand.get, days), None),
            units,
        )
        outcome = (None,) * 3 if row["l30d_demand"] is None else outcome
        expected.append(
            (
                *sku,
                opening_stock,
                sum(units_due[day] for day in days),
                unscheduled_units,
                *outcome,
            )
        )
    assert_same_rows(
        collect_sorted_rows(stock_runout_projection(spark, folder)), expected
    )


def test_policy_replay_matches_reference_loop(spark, folder):
    panel_sql = (
        f"SELECT *, reorder_date AS grass_date FROM ({crosscheck_sql('reorder_panel')})"
    )
    sql = f"""SELECT * FROM ({panel_sql})
        JOIN ({crosscheck_sql("stock_history")}) USING (country, sku_id, grass_date)
        LEFT JOIN ({crosscheck_sql("sourcing_history")}) USING (country, sku_id, grass_date)
        WHERE grass_date >= '{CALENDAR.sourcing_start}' ORDER BY grass_date"""
    expected = []
    for sku, rows in query_rows_by_sku(folder, sql).items():
        units = clamp_units(rows[0]["be_stock"])
        open_order = None
        order_count = 0
        daily_results = []
        for row in rows:
            day = row["grass_date"]
            demand_rate = clamp_units(row["l30d_demand"])
            if row is not rows[0]:
                if open_order and open_order[0] <= day:
                    units, open_order = units + open_order[1], None
                demand = (
                    demand_rate
                    if row["real_sales"] == "x"
                    else clamp_units(row["sales"]) + clamp_units(row["flash_sales"])
                )
                units, lost_sales = allocate_units(units, demand)
                daily_results.append(
                    (demand, lost_sales, units, clamp_units(row["be_stock"]))
                )
            if (
                demand_rate > 0
                and not open_order
                and units / demand_rate <= clamp_units(row["reorder_point"]) + 1e-9
            ):
                open_order = (
                    day + timedelta(math.ceil(3 + clamp_units(row["avg_lead_time"]))),
                    28 * demand_rate,
                )
                order_count += 1
        if daily_results:
            demand, lost_sales, *stock_series = zip(*daily_results)
            stock_metrics = [
                metric
                for levels in stock_series
                for metric in (levels.count(0), sum(levels) / len(levels))
            ]
            expected.append(
                (
                    *sku,
                    len(daily_results),
                    sum(demand),
                    sum(lost_sales),
                    *stock_metrics,
                    order_count,
                )
            )
    assert_same_rows(
        collect_sorted_rows(reorder_policy_replay(spark, folder)), expected
    )


def test_flash_sale_causes_stockout_before_order_arrives(spark, tables):
    folder = tables(
        daily_stock=[stock(YESTERDAY)],
        warehouse_daily=[warehouse(YESTERDAY, 7.0)],
        sourcing_daily=[sourcing(YESTERDAY, avg_lead_time=20.5)],
        flash_sale_stock=[
            make_booking(days_before_yesterday(-2), 3.0),
            make_booking(days_before_yesterday(-2), 3.0),
            make_booking(days_before_yesterday(-29), 99.0),
        ],
        purchase_requests=[
            request(1, days_before_yesterday(30)),
            request(2, days_before_yesterday(30)),
        ],
        purchase_orders=[
            make_order(1, YESTERDAY),
            make_order(2, days_before_yesterday(21)),
        ],
        receipt_lines=[make_receipt(2, days_before_yesterday(3), quantity=4)],
    )
    # Day 2 needs 7 units with only 6 left, days 3 to 20 are out of stock, and the 10 units due on day 21 cover the last 8 days.
    assert collect_sorted_rows(stock_runout_projection(spark, folder)) == [
        ("ID", "1_0", 7.0, 10, 6, 19.0, days_before_yesterday(-2), 2.0)
    ]


def test_replay_orders_immediately_and_loses_sales_until_order_arrives(spark, tables):
    stock_rows = [
        stock(days_before_yesterday(6), 2.0, be_stock=3.0),
        stock(days_before_yesterday(5), 2.0),
        out(days_before_yesterday(4)),
        stock(days_before_yesterday(1), 2.0, flash_sales=4.0),
    ]
    folder = tables(
        daily_stock=stock_rows,
        sourcing_daily=[
            sourcing(days_before_yesterday(6), avg_lead_time=0.5),
            sourcing(days_before_yesterday(0)),
        ],
    )
    # 56 units are due after four days. Closing stock on the replayed days is 1, 0 and 50.
    assert collect_sorted_rows(reorder_policy_replay(spark, folder)) == [
        ("ID", "1_0", 3, 10.0, 1.0, 1, 17.0, 1, 20 / 3, 1)
    ]


def test_surplus_is_attributed_to_latest_orders_first(spark, tables):
    folder = tables(
        daily_stock=[
            stock(YESTERDAY),
            stock(YESTERDAY, 0.0, sku_id="2_0"),
            out(YESTERDAY, sku_id="3_0"),
        ],
        warehouse_daily=[
            warehouse(YESTERDAY, 80.0),
            warehouse(YESTERDAY, 4.0, sku_id="2_0", cogs=None),
        ],
        flash_sale_stock=[make_booking(days_before_yesterday(-5), 2.5)],
        purchase_requests=[
            request(number, days_before_yesterday(30)) for number in (1, 9, 10)
        ],
        purchase_orders=[
            make_order(1, days_before_yesterday(9), ["1_0", "3_0"]),
            make_order(9, days_before_yesterday(2)),
            make_order(10, days_before_yesterday(2)),
        ],
    )
    assert collect_sorted_rows(surplus_supply_review(spark, folder)) == [
        ("ID", "1_0", "PO10", days_before_yesterday(2), 94, 10.0, 6.0, 18.0),
        ("ID", "1_0", "PO9", days_before_yesterday(2), 94, 10.0, 10.0, 30.0),
        ("ID", "2_0", None, None, 0, 4.0, 4.0, None),
    ]


def test_flash_sale_baseline_excludes_sale_and_stockout_days(spark, tables):
    folder = tables(
        daily_stock=[
            *(
                stock(days_before_yesterday(41), 99.0),
                stock(days_before_yesterday(40), 1.0),
                stock(days_before_yesterday(20), 3.0),
                out(days_before_yesterday(15)),
                stock(days_before_yesterday(12), 50.0),
            ),
            *(
                stock(days_before_yesterday(10), 4.0, flash_sales=9.0),
                out(days_before_yesterday(9)),
                out(days_before_yesterday(3)),
                out(days_before_yesterday(2)),
            ),
        ],
        flash_sale_stock=[
            make_booking(days_before_yesterday(10), 3.0),
            make_booking(days_before_yesterday(10), 3.0),
            make_booking(days_before_yesterday(12), 1.0),
            make_booking(days_before_yesterday(20), 0.0),
        ]
        + [
            make_booking(days_before_yesterday(5), 2.0, itemid=2),
            make_booking(RUN_DATE, 2.0),
            make_booking(days_before_yesterday(5), 2.0, start_time=0),
        ],
    )
    assert collect_sorted_rows(flash_sale_outcomes(spark, folder))[1:] == [
        ("ID", "1_0", days_before_yesterday(10), 6.0, 9.0, 1.5, 2.0, 11.0, 2),
        ("ID", "2_0", days_before_yesterday(5), 2.0, None, None, None, None, 0),
    ]


def test_request_audit_uses_latest_advice_before_request_date(spark, tables):
    folder = tables(
        daily_stock=[
            stock(days_before_yesterday(20), 2.0, be_stock=1.0),
            stock(days_before_yesterday(9), 2.0),
            stock(days_before_yesterday(9), 2.0, sku_id="2_0"),
        ],
        sourcing_daily=[sourcing(YESTERDAY)],
        purchase_requests=[
            request(1, days_before_yesterday(9)),
            request(2, days_before_yesterday(3)),
            request(3, days_before_yesterday(3), status=2),
        ],
        request_lines=[
            *(
                line(1),
                line(1),
                line(1, quantity=4, reason=None),
                line(1, reason="Re-Inbound"),
                line(3),
            ),
            *(line(2), line(2, sku_id="2_0"), line(2, sku_id="0_0")),
        ],
    )
    audit_df = request_need_audit(spark, folder)
    assert collect_sorted_rows(
        audit_df,
        "pr_id",
        "sku_id",
        "requested_units",
        "advice_date",
        "finding",
        "requested_days",
    ) == [
        ("PR1", "1_0", 14, days_before_yesterday(20), "advised", 7.0),
        ("PR2", "0_0", 10, None, "no_advice", None),
        ("PR2", "1_0", 10, days_before_yesterday(9), "already_open", 5.0),
        ("PR2", "2_0", 10, days_before_yesterday(9), "ample_cover", 5.0),
    ]
