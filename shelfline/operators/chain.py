"""The purchase chain: a denormalised table of purchase requests, request lines, orders and receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.dates import utc_date
from shelfline.functions.purchasing import RE_INBOUND
from shelfline.functions.text import NULL_TOKEN
from shelfline.operators.bloom import BloomFilter
from shelfline.operators.hot_keys import (
    MAX_ROWS_PER_TASK,
    HotKeys,
    explode_arrays,
    drop_unmatched_parts,
)
from shelfline.operators.relational import union_all

CHAIN_COLUMNS = (
    *("country", "sku_id", "pr_id", "pr_date", "pr_status", "status_text"),
    *("pr_reason", "pr_quantity", "sourcing_status"),
    *("order_id", "po_date", "po_status", "po_quantity"),
    *("inbound_id", "inbound_date", "inbound_quantity"),
)

# Placeholder for null components of a trace key, except the received quantity, which uses NULL_TOKEN.
MISSING_TRACE_PART = "nan"


def purchase_chain(
    requests: DataFrame,
    lines: DataFrame,
    orders: DataFrame,
    receipts: DataFrame,
    task_rows: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Left-join every request to its lines, orders and receipts; stages not yet reached are null.

    Each order of a request is paired with each of the request's lines, whether or not it contains that SKU.
    Every input is deduplicated before it is joined, so duplicates never fan out and the
    result is distinct without an extra shuffle.

    Each join salts the keys that have more than ``task_rows`` rows, also without an extra shuffle.
    """
    request_rows = requests.select(
        "id",
        "country",
        F.col("request_id").alias("pr_id"),
        utc_date("ctime").alias("pr_date"),
        F.col("status").alias("pr_status"),
        "status_text",
    )
    line_rows = lines.selectExpr(
        "pr_id AS id",
        "sku_id",
        "reason AS pr_reason",
        "quantity AS pr_quantity",
        "sourcing_status",
    )
    order_rows = orders.select(
        F.col("request_id").alias("pr_id"),
        "order_id",
        utc_date("ctime").alias("po_date"),
        F.col("status").alias("po_status"),
    )
    entry_rows = orders.select("order_id", F.inline("sku_lines")).toDF(
        "order_id", "item", "po_quantity"
    )
    receipt_rows = receipts.select(
        "order_id",
        F.col("sku_id").alias("item"),
        "inbound_id",
        utc_date("inbound_time").alias("inbound_date"),
        F.col("quantity").alias("inbound_quantity"),
    )
    # Lines without an order cannot match in the next join, so salt their key with pr_id to avoid skew on common SKUs.
    item_key = F.expr("IF(order_id IS NULL, concat_ws(' ', pr_id, sku_id), sku_id)")
    return (
        _join_lines_and_orders(request_rows, line_rows, order_rows, task_rows)
        .withColumn("item", item_key)
        .transform(_join_deliveries, entry_rows, receipt_rows, task_rows)
        .selectExpr(*CHAIN_COLUMNS)
    )


def prefilter_documents(
    requests: DataFrame, lines: DataFrame, orders: DataFrame, receipts: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Bloom-filter ``lines``, ``orders`` and ``receipts`` to the rows that might belong to ``requests``.

    The resulting chain is unchanged. Other rows are dropped in the scan stage, so shuffle volume
    is roughly proportional to the share of requests selected.
    """
    lines = BloomFilter(requests.selectExpr("id AS pr_id"), ["pr_id"]).keep(lines)
    orders = BloomFilter(requests, ["request_id"]).keep(orders)
    return lines, orders, BloomFilter(orders, ["order_id"]).keep(receipts)


def _join_lines_and_orders(
    requests: DataFrame, lines: DataFrame, orders: DataFrame, task_rows: int
) -> DataFrame:
    """Pair each request's lines with its orders. Each combination of line salt and order salt is its own join key."""
    hot_orders = HotKeys.of(orders, ["pr_id"], task_rows)
    hot_lines = HotKeys.of(lines, ["id"], task_rows)
    ordered = hot_orders.nest(requests, orders, "orders").withColumnRenamed(
        "salt", "order_part"
    )
    lines = (
        hot_orders.known_by(["id"], requests)
        .repeat(lines)
        .drop("parts")
        .withColumnRenamed("salt", "order_part")
    )
    return explode_arrays(
        hot_lines.nest(ordered, lines, "lines", also_on=["order_part"]),
        "lines",
        "orders",
    ).drop("salt")


def _join_deliveries(
    ordered: DataFrame, entries: DataFrame, receipts: DataFrame, task_rows: int
) -> DataFrame:
    """Left-join ordered lines to their distinct order entries and receipts, which share one shuffle.

    An order's entries fit in a single source row, so only receipts can exceed the per-task row limit.
    """
    keys = ["order_id", "item"]
    hot_keys = HotKeys.of(receipts, keys, task_rows)
    salted_inputs = [
        hot_keys.repeat(entries)
        .selectExpr("*", "struct(po_quantity) AS entry")
        .filter("item IS NOT NULL"),
        hot_keys.deal(receipts).selectExpr(
            "*", "struct(inbound_id, inbound_date, inbound_quantity) AS receipt"
        ),
    ]
    # Grouping by more than the join keys forces a reshuffle of this side, so AQE can split skew on the other side.
    deliveries = (
        union_all(salted_inputs)
        .groupBy(*keys, "salt", "parts")
        .agg(
            F.expr("collect_set(entry) AS entries"),
            F.expr("collect_set(receipt) AS receipts"),
        )
    )
    joined = hot_keys.repeat(ordered).join(
        deliveries.drop("parts"), [*keys, "salt"], "left"
    )
    return explode_arrays(
        drop_unmatched_parts(joined, "receipts"), "entries", "receipts"
    )


def filter_actual_purchases(chain: DataFrame) -> DataFrame:
    """Filter the chain to actual purchases, excluding requests without lines and re-inbound bookings."""
    return chain.filter(
        F.isnotnull("sku_id") & ~F.col("pr_reason").eqNullSafe(RE_INBOUND)
    )


def with_trace_keys(chain: DataFrame) -> DataFrame:
    """Add human-readable keys that buyers use to look up a row's request line and receipt."""

    def format_part(name: str, default: str = MISSING_TRACE_PART):
        return F.coalesce(F.col(name).cast("string"), F.lit(default))

    receipt_parts = [
        format_part("request_trace"),
        format_part("order_id"),
        format_part("inbound_quantity", NULL_TOKEN),
        format_part("po_quantity"),
        format_part("pr_date"),
    ]
    return chain.withColumn(
        "request_trace",
        F.expr("concat(CAST(pr_quantity AS string), '_', pr_reason, '_', pr_id)"),
    ).withColumn("receipt_trace", F.concat_ws("_", *receipt_parts))


def fulfilment(chain: DataFrame, count_lines_once: bool = False) -> DataFrame:
    """Compute the ratio of received to requested units for each SKU, request and order with a receipt.

    The reports sum both over chain rows, so a line with two partial deliveries is double-counted as requested.
    Set ``count_lines_once`` to count each distinct line and receipt only once.
    """
    keys = ["country", "sku_id", "pr_id", "order_id"]
    received = chain.filter("inbound_quantity IS NOT NULL")
    if count_lines_once:
        line_cols = ["pr_reason", "pr_quantity", "sourcing_status"]
        receipt_cols = ["inbound_id", "inbound_date", "inbound_quantity"]
        received = received.groupingSets(
            [[*keys, *line_cols], [*keys, *receipt_cols]],
            *keys,
            *line_cols,
            *receipt_cols,
        ).count()
    totals = received.groupBy(*keys).agg(
        F.count("inbound_quantity").alias("receipt_rows"),
        F.sum("pr_quantity").alias("requested_units"),
        F.sum("inbound_quantity").alias("received_units"),
    )
    return totals.withColumn(
        "fulfilment", F.try_divide("received_units", "requested_units")
    )
