"""Generate small source tables with as many edge cases as the feeds' data contracts allow.

All names and ids are synthetic, and the invalid bytes and control characters are intentional.
Values are sampled from short lists, so that ties, nulls and boundary dates are common.
"""

from __future__ import annotations

import math
import random
from datetime import date

from shelfline.functions.dates import SECONDS_PER_DAY, midnight_epoch
from tests.support import days_before_yesterday, morning_timestamp

SKU_IDS = [
    "1_0",
    "1_1",
    "2_0",
    "3_5",
    "4_0",
    "5_0",
    "6_0",
    "007_0",
    "8",
    "BUNDLE-9",
    "99999999999999999999_1",
]
# For each country, how many days before yesterday its sourcing feed ends; None if it has no sourcing feed.
SOURCING_LAG = {"ID": 0, "TH": 0, "MY": -1, "SG": 2, "VN": None}
TEXT_VALUES = [
    None,
    "",
    "n.a.",
    "plain",
    " padded ",
    'a "b", c\\',
    "two\r\nlines",
    "bell\x07",
    "é",
    "Ｚ",
    "😀",
]
PURCHASE_TYPES = ["Outright", "Dropship", None]
NUMERIC_VALUES = [None, math.nan, -1.0, 0.0, 0.0, 0.5, 2.0, 3.0, 7.0, 40.0]
SALES_PATTERNS = [
    [0.0],
    [2.0],
    [0.0] * 9 + [5.0],
    [-1.0, 1.0],
    [1.0, 2.0, 3.0] * 6 + [60.0],
    NUMERIC_VALUES,
    [None],
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    skus = [
        (country, sku_id)
        for country in SOURCING_LAG
        for sku_id in SKU_IDS
        if rng.random() < 0.9
    ]
    unique_tables = _generate_master_data(rng) | {
        "purchase_requests": [
            _generate_purchase_request(rng, pr_id) for pr_id in range(220)
        ]
    }
    tables_with_duplicates = (
        _generate_daily_feeds(rng, skus)
        | _generate_listings(rng)
        | _generate_purchase_documents(rng, unique_tables["purchase_requests"])
    )
    for rows in tables_with_duplicates.values():
        rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
    return unique_tables | tables_with_duplicates


def _random_epoch(rng: random.Random, day: date) -> int:
    return midnight_epoch(day) + rng.choice([0, 1, SECONDS_PER_DAY - 1])


def _generate_daily_feeds(
    rng: random.Random, skus: list[tuple[str, str]]
) -> dict[str, list[dict]]:
    pick = rng.choice
    feeds = {"daily_stock": [], "warehouse_daily": [], "sourcing_daily": []}
    for country, sku_id in skus:
        sales_pattern = pick(SALES_PATTERNS)
        row_probability = pick([0.3, 0.9, 1, 1])
        lag = SOURCING_LAG[country]
        is_out = rng.random() < 0.4
        flip_probability = pick([0, 0.03, 0.2, 0.2])
        for days_back in range(100, -2, -1):
            key = dict(
                sku_id=sku_id,
                grass_date=days_before_yesterday(days_back),
                grass_region=country,
            )
            is_out ^= rng.random() < flip_probability
            if rng.random() < row_probability:
                row = dict(
                    contract_type=pick(["B2C"] * 20 + ["B2B2C", "b2c", None]),
                    category=pick(TEXT_VALUES[:4]),
                )
                row |= dict(
                    shopid=pick([1, 2, None]),
                    sales=pick(sales_pattern),
                    flash_sales=pick(NUMERIC_VALUES),
                )
                row |= dict(
                    real_sales=(
                        "x"
                        if is_out
                        else pick(["0", "2", "2", "02", "2\n", "X", "", None])
                    )
                )
                row |= dict(
                    be_stock=pick(NUMERIC_VALUES), l30d_forecast=pick(NUMERIC_VALUES)
                )
                row |= dict(
                    loaded_at=morning_timestamp(
                        days_before_yesterday(days_back - pick([1, 1, 1, 2, 7, 8, 40]))
                    )
                )
                feeds["daily_stock"].append(key | row)
            if rng.random() < 0.9:
                row = dict(
                    cogs=pick(NUMERIC_VALUES),
                    color=pick(["Green"] * 12 + ["Red", "Grey", "red", "Black ", None]),
                )
                feeds["warehouse_daily"].append(
                    key | row | dict(stock_on_hand=pick(NUMERIC_VALUES))
                )
            for _ in range(
                pick([0, *[1, 1, 2, 3] * 4])
                if lag is not None and lag <= days_back < 50
                else 0
            ):
                row = dict(
                    sourcing_status=pick([0] * 12 + [1, 3, None]),
                    supplier_id=pick([1, 1, 2, 3, None]),
                )
                row |= dict(
                    avg_lead_time=pick(NUMERIC_VALUES),
                    stddev_lead_time=pick(NUMERIC_VALUES),
                    merchandiser=pick(TEXT_VALUES[:4]),
                )
                row |= dict(
                    supplier_name=pick(TEXT_VALUES),
                    item_name=pick(TEXT_VALUES),
                    model_name=pick(TEXT_VALUES),
                )
                feeds["sourcing_daily"].append(key | row)
    return feeds


def _generate_master_data(rng: random.Random) -> dict[str, list[dict]]:
    pick = rng.choice
    return {
        "category_map": [
            dict(catid=catid, country=country, cat_cluster=pick(["Home", "Wear", None]))
            for country in SOURCING_LAG
            for catid in (1, 2, 3)
        ],
        "supplier_master": [
            dict(
                supplier_id=supplier_id,
                country=pick(list(SOURCING_LAG)),
                purchase_type=pick(PURCHASE_TYPES),
            )
            for supplier_id in range(40)
        ],
    }


def _generate_listings(rng: random.Random) -> dict[str, list[dict]]:
    pick = rng.choice
    models = [
        dict(itemid=i, modelid=m, grass_region=c)
        for c in SOURCING_LAG
        for i in range(1, 9)
        for m in (0, 1, 5)
    ]
    shop_names = [None, b"", b"Shop", "ร้าน".encode()[:-1], b"\xff\xfe!", b"tab\t\x00"]
    return {
        "item_profile": [
            model
            | dict(
                is_b2c=pick([1] * 8 + [0, None]),
                shop_name=pick(shop_names),
                item_price=pick(NUMERIC_VALUES),
            )
            | dict(main_cat=pick([1, 2, 3, 4, None]), brand=pick(TEXT_VALUES))
            for model in rng.sample(models, len(models) * 9 // 10)
        ],
        "supplier_skus": [
            dict(
                sku_id=pick(SKU_IDS),
                supplier_id=rng.randrange(44),
                ctime=_random_epoch(rng, days_before_yesterday(pick([300, 9, -1, -2]))),
            )
            for _ in range(70)
        ],
        "flash_sale_stock": [
            pick(models[:30])
            | pick([{}, {}, {}, {"modelid": None}])
            | dict(
                stock=pick(NUMERIC_VALUES),
                start_time=pick(
                    [
                        None,
                        0,
                        *(
                            _random_epoch(rng, days_before_yesterday(-days_ahead))
                            for days_ahead in range(6)
                        ),
                    ]
                ),
            )
            for _ in range(200)
        ],
    }


def _generate_purchase_request(rng: random.Random, pr_id: int) -> dict:
    row = dict(
        id=pr_id, request_id=f"PR{pr_id}", country=rng.choice(list(SOURCING_LAG))
    )
    row |= dict(
        status=rng.choice([1, 2, 3, 4, 4, 4, 4, 4, 5, 6]),
        status_text=rng.choice(TEXT_VALUES),
    )
    return row | dict(
        ctime=_random_epoch(rng, days_before_yesterday(rng.randrange(-1, 115)))
    )


def _generate_purchase_documents(
    rng: random.Random, requests: list[dict]
) -> dict[str, list[dict]]:
    """Generate request lines, purchase orders and receipts.

    Outside TH, old purchases are completed, so that SKUs become due for reordering again.
    """
    pick = rng.choice
    lines, orders, receipts = [], [], []
    for request in requests:
        inject_anomalies = request["country"] == "TH" or request[
            "ctime"
        ] > midnight_epoch(days_before_yesterday(12))

        def maybe_corrupt(value, *anomalies):
            return (
                pick(anomalies) if inject_anomalies and rng.random() < 0.25 else value
            )

        requested_skus = rng.choices([*SKU_IDS, "0_0"], k=pick([0, 1, 1, 2, 3]))
        for sku_id in requested_skus:
            row = dict(
                pr_id=maybe_corrupt(request["id"], -1),
                sku_id=sku_id,
                quantity=pick([0, 1, 10]),
            )
            reason = pick(["Planned"] * 6 + ["Re-Inbound", "re-inbound", None])
            lines.append(
                row | dict(reason=reason, sourcing_status=pick([0, 0, 0, None]))
            )
        for _ in range(maybe_corrupt(1, 0, 2)):
            order_id = f"PO{len(orders)}"
            order_time = request["ctime"] + pick([-1, 0, 1, 2]) * SECONDS_PER_DAY
            order_lines = [
                dict(
                    sku_id=maybe_corrupt(sku, None),
                    confirmed_quantity=pick([None, 0, 10, 10]),
                )
                for sku in requested_skus
            ]
            row = dict(
                order_id=order_id,
                request_id=maybe_corrupt(request["request_id"], None, "PR?"),
                ctime=order_time,
            )
            sku_lines = maybe_corrupt(
                order_lines, None, [], [*order_lines, None], order_lines * 2
            )
            orders.append(row | dict(status=pick([1, 2, 3, 4, 5]), sku_lines=sku_lines))
            for sku_id in requested_skus * maybe_corrupt(pick([1, 2]), 0):
                inbound_time = (
                    order_time
                    + pick([-1, 0, 2, 3, 5, 14]) * SECONDS_PER_DAY
                    + pick([0, 0, 1])
                )
                row = dict(
                    inbound_id=f"IN{order_id}{pick('ab')}",
                    order_id=maybe_corrupt(order_id, "PO?"),
                    sku_id=sku_id,
                )
                receipts.append(
                    row
                    | dict(
                        inbound_time=maybe_corrupt(inbound_time, None),
                        quantity=pick([None, -1, 0, 4, 4, 10]),
                    )
                )
    return {
        "request_lines": lines,
        "purchase_orders": orders,
        "receipt_lines": receipts,
    }
