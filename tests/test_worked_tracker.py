"""Test the tracker and its downstream reports against hand-calculated results for seven SKUs.

Every SKU sells two units a day, so its reorder point is 3 days plus its lead time. A stock of 100
covers 50 days and is sufficient; a stock of 10 covers 5 and is not. The tracked decision is 27 days old.
"""

import pytest

from shelfline.queries.directory import discover_queries
from shelfline.session import map_concurrently
from tests.support import (
    FOUR_WEEKS_AGO,
    TWO_WEEKS_AGO,
    YESTERDAY,
    days_before_yesterday,
    assert_same_rows,
    line,
    make_listing,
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

DAYS = range(41)


def history(sku_id, low=(), out_on=(), missing=(), **overrides):
    return [
        (
            out(days_before_yesterday(offset), sku_id=sku_id, **overrides)
            if offset in out_on
            else stock(
                days_before_yesterday(offset),
                2.0,
                sku_id=sku_id,
                be_stock=10.0 if offset in low else 100.0,
                **overrides
            )
        )
        for offset in DAYS
        if offset not in missing
    ]


def sourced(sku_id, offsets=DAYS, **overrides):
    return [
        sourcing(days_before_yesterday(offset), sku_id=sku_id, **overrides)
        for offset in offsets
    ]


TABLES = dict(
    daily_stock=[
        # The first three SKUs share a request and an order: partially delivered, fully delivered, never delivered.
        *history("1_0", low=range(21, 30)),
        *history("2_0", low=range(27, 30), l30d_forecast=0.0),
        *history("3_0", low=range(21, 30), out_on=range(4)),
        # Never requested, out of stock just before the decision, and missing yesterday's row.
        *history("4_0", low=DAYS, out_on=[28], missing=[0]),
        # Requested despite sufficient stock.
        *history("5_0"),
        # No longer sourced as of yesterday.
        *history("6_0", low=DAYS, out_on=[0]),
        # Out of stock yesterday although the warehouse has stock.
        *history("1_0", out_on=[0], grass_region="TH"),
    ],
    sourcing_daily=[
        *sourced("1_0"),
        *sourced("2_0", supplier_id=8, supplier_name="Eight", avg_lead_time=6.0),
        *sourced("3_0", supplier_id=None, supplier_name=None),
        *sourced("4_0"),
        *sourced("5_0"),
        *sourced("6_0", DAYS[1:]),
        *sourced("6_0", [0], sourcing_status=1),
        *sourced("1_0", grass_region="TH"),
    ],
    warehouse_daily=[
        warehouse(YESTERDAY, 100.0),
        warehouse(YESTERDAY, 5.0, grass_region="TH", cogs=1.5),
    ],
    item_profile=[
        *(
            make_listing(1),
            make_listing(2, main_cat=2),
            make_listing(3, main_cat=9),
            make_listing(4),
        ),
        make_listing(1, grass_region="TH"),
    ],
    category_map=[
        dict(catid=1, country="ID", cat_cluster="Play"),
        dict(catid=2, country="ID", cat_cluster="Home"),
    ],
    supplier_master=[
        dict(supplier_id=7, country="ID", purchase_type="Outright"),
        dict(supplier_id=8, country="ID", purchase_type="Dropship"),
    ],
    supplier_skus=[
        dict(sku_id=sku, supplier_id=supplier_id, ctime=0)
        for sku, supplier_id in (("1_0", 7), ("2_0", 8), ("3_0", 7))
    ],
    purchase_requests=[
        request(1, days_before_yesterday(25)),
        request(2, days_before_yesterday(10)),
    ],
    request_lines=[
        line(1),
        line(1, sku_id="2_0"),
        line(1, sku_id="3_0"),
        line(2, sku_id="5_0"),
    ],
    purchase_orders=[make_order(1, days_before_yesterday(24), ["1_0", "2_0", "3_0"])],
    receipt_lines=[
        make_receipt(1, days_before_yesterday(20), quantity=8),
        make_receipt(1, days_before_yesterday(20), sku_id="2_0", inbound_id="IN0"),
    ],
)

# Lead time, cost, purchasable, forecast, price, days to stock-out, prior stock-out, 90-day sales, cancelled.
EXPECTED_STATUS = {
    ("ID", "1_0"): (5.0, 3.0, "y", 2.0, 4.0, None, 0, 82.0, "no"),
    ("ID", "2_0"): (6.0, None, "y", 0.0, 4.0, None, 0, 82.0, "no"),
    ("ID", "3_0"): (5.0, None, "n", 2.0, 4.0, 24, 0, 74.0, "no"),
    ("ID", "4_0"): (5.0, None, None, None, None, None, 1, 78.0, "no"),
    ("ID", "5_0"): (5.0, None, "y", 2.0, None, None, 0, 82.0, "yes"),
    ("TH", "1_0"): (5.0, 1.5, "n", 2.0, 4.0, None, 0, 80.0, "no"),
}
# Days to request, to order, to receipt and in total; days of cover at the decision and at the request; fulfilment rate.
EXPECTED_FOLLOW_UP = {
    ("ID", "1_0"): (2, 1, 4, 7, 5.0, 10.0, 0.8),
    ("ID", "2_0"): (2, 1, 4, 7, 91.0, 91.0, 1.0),
    ("ID", "3_0"): (2, 1, None, None, 5.0, 10.0, None),
    ("ID", "4_0"): (None, None, None, None, 5.0, None, None),
    ("ID", "6_0"): (None, None, None, None, 5.0, None, None),
}
# SKU attributes as of the decision date, then the recommendation, stock, days of cover and reorder point.
EXPECTED_DECISION = {
    ("ID", "1_0"): (
        "Play",
        "Toys",
        1,
        "Shop",
        7,
        "Seven",
        "buyer",
        None,
        "Kite",
        None,
        "Outright",
        "yes",
        10,
        5,
        8,
    ),
    ("ID", "2_0"): (
        "Home",
        "Toys",
        1,
        "Shop",
        8,
        "Eight",
        "buyer",
        None,
        "Kite",
        None,
        "Dropship",
        "yes",
        10,
        5,
        9,
    ),
    ("ID", "3_0"): (
        None,
        "Toys",
        1,
        "Shop",
        None,
        None,
        "buyer",
        None,
        "Kite",
        None,
        "Outright",
        "yes",
        10,
        5,
        8,
    ),
    ("ID", "4_0"): (
        "Play",
        "Toys",
        1,
        "Shop",
        7,
        "Seven",
        "buyer",
        None,
        "Kite",
        None,
        None,
        "yes",
        10,
        5,
        8,
    ),
    ("ID", "5_0"): (
        None,
        "Toys",
        1,
        None,
        7,
        "Seven",
        "buyer",
        None,
        "Kite",
        None,
        None,
        "no",
        100,
        50,
        8,
    ),
    ("TH", "1_0"): (
        None,
        "Toys",
        1,
        "Shop",
        7,
        "Seven",
        "buyer",
        None,
        "Kite",
        None,
        None,
        "no",
        100,
        50,
        8,
    ),
}
# (TH, ID) values for each report block: two weeks ago, yesterday, and yesterday weighted by demand.
EXPECTED_AVAILABILITY = {
    "total": [(1, 6), (1, 5), (2, 10)],
    "purchasable": [(1, 6), (0, 3), (0, 6)],
    "stock_sync_issue": [(0, 0), (1, 0), (2, 0)],
    "oos_recent_no_pr": [(0, 0), (0, 1), (0, 2)],
    "pr_but_no_po": [(0, 0)] * 3,
    "po_but_no_stock": [(0, 0)] * 3,
    "oos_long_no_pr": [(0, 0)] * 3,
    "others": [(0, 0), (0, 1), (0, 2)],
}


def make_regional_values(thailand_value, indonesia_value):
    return None, thailand_value, None, indonesia_value, None, None


EXPECTED_ROWS = {
    "tracked_sku_status": [(*sku, *status) for sku, status in EXPECTED_STATUS.items()],
    "reorder_follow_up": [
        (*sku, *(("PR1", "PO1") if follow_up[0] else (None, None)), *follow_up)
        for sku, follow_up in EXPECTED_FOLLOW_UP.items()
    ],
    "replenishment_tracker": [
        (
            *sku,
            *EXPECTED_DECISION[sku],
            *EXPECTED_STATUS[sku],
            *EXPECTED_FOLLOW_UP.get(sku, [None] * 7),
        )
        for sku in EXPECTED_STATUS
    ],
    # The cluster tie breaks alphabetically. The SKU without a supplier has no row, but determines the purchase type.
    "request_lead_time_report": [
        ("ID", "PR1", 7, "Seven", 1.0, 5.0, 5.0, "Home", "Outright"),
        ("ID", "PR1", 8, "Eight", 2.0, 91.0, 91.0, "Home", "Outright"),
    ],
    # Both deliveries took four days, so the lower inbound ID breaks the tie.
    "receipt_lead_time_report": [
        (
            "ID",
            "PR1",
            "PO1",
            "IN0",
            8,
            "Eight",
            91.0,
            2.0,
            1.0,
            4.0,
            7.0,
            "Home",
            "Outright",
            6.0,
        ),
    ],
    "regional_availability_summary": [
        (block, metric, *make_regional_values(*pair))
        for metric, pairs in EXPECTED_AVAILABILITY.items()
        for block, pair in zip(["two_weeks_ago", "yesterday", "demand_weighted"], pairs)
    ],
    "regional_replenishment_summary": [
        ("tracked", *make_regional_values(1, 5)),
        ("hit_reorder_point", *make_regional_values(0, 4)),
        ("requested", *make_regional_values(0, 3)),
        ("ordered", *make_regional_values(0, 3)),
        ("received", *make_regional_values(0, 2)),
        ("not_requested", *make_regional_values(0, 1)),
        ("out_of_stock", *make_regional_values(0, 1)),
        ("mean_rop_to_pr", *make_regional_values(None, 2)),
        ("mean_pr_to_po", *make_regional_values(None, 1)),
        ("mean_po_to_inbound", *make_regional_values(None, 4)),
        ("mean_rop_to_oos", *make_regional_values(None, 24)),
        ("mean_fulfilment", *make_regional_values(None, 0.9)),
    ],
    "cause_transitions": [
        ("ID", FOUR_WEEKS_AGO, "purchasable", "purchasable", TWO_WEEKS_AGO, 6, 1.0),
        ("ID", TWO_WEEKS_AGO, "purchasable", "purchasable", YESTERDAY, 3, 3 / 6),
        ("ID", TWO_WEEKS_AGO, "purchasable", "oos_recent_no_pr", YESTERDAY, 1, 1 / 6),
        ("ID", TWO_WEEKS_AGO, "purchasable", "absent", YESTERDAY, 1, 1 / 6),
        ("ID", TWO_WEEKS_AGO, "purchasable", "others", YESTERDAY, 1, 1 / 6),
        ("TH", FOUR_WEEKS_AGO, "purchasable", "purchasable", TWO_WEEKS_AGO, 1, 1.0),
        ("TH", TWO_WEEKS_AGO, "purchasable", "stock_sync_issue", YESTERDAY, 1, 1.0),
    ],
    # Each SKU has 27 days old enough to backtest. Of the 'yes' days, twelve for 4_0 and one for 6_0 precede a stock-out.
    "advice_backtest": [
        ("ID", "yes", False, 64, 13, 13 / 64, (sum(range(1, 13)) + 14) / 13),
        ("ID", "no", True, 22, 4, 4 / 22, 12.5),
        ("ID", "no", False, 75, 0, 0.0, None),
        ("TH", "no", False, 27, 1, 1 / 27, 14.0),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    source_dir = write_tables(tmp_path_factory.mktemp("worked"), **TABLES)
    queries = discover_queries()
    return dict(
        zip(
            EXPECTED_ROWS,
            map_concurrently(
                spark,
                lambda name: collect_sorted_rows(queries[name](spark, source_dir)),
                EXPECTED_ROWS,
            ),
        )
    )


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name], EXPECTED_ROWS[name])
