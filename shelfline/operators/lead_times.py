"""Lead times from reorder signals to purchase requests, orders and receipts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.purchasing import is_active_purchase
from shelfline.functions.stock import coverage
from shelfline.keys import REQUEST, SKU, SUPPLIER
from shelfline.operators.relational import first_row_per_key, lookup
from shelfline.operators.tracker import PURCHASE_ORDERING, with_lead_times
from shelfline.run_calendar import RunCalendar

DOCUMENT_COLUMNS = (*PURCHASE_ORDERING, "inbound_id")
SUPPLIER_COLUMNS = ("supplier_id", "supplier_name")
REQUEST_LABELS = ("cat_cluster", "purchase_type")
REQUEST_MEASURES = ("lead_time_rop_to_pr", "coverage_at_rop", "coverage_at_pr")
RECEIPT_MEASURES = (
    "coverage_at_pr",
    "lead_time_rop_to_pr",
    "lead_time_pr_to_po",
    "lead_time_po_to_inbound",
    "lead_time_rop_to_inbound",
)


def collect_daily_requests(chain: DataFrame, calendar: RunCalendar) -> DataFrame:
    """Return one row per SKU with ``requests``: the first active request of each panel day before yesterday."""
    in_period = (F.col("pr_date") >= calendar.panel_start) & (
        F.col("pr_date") < calendar.yesterday
    )
    candidates = chain.filter(is_active_purchase() & in_period).select(
        *SKU, *DOCUMENT_COLUMNS
    )
    return (
        first_row_per_key(candidates, [*SKU, "pr_date"], DOCUMENT_COLUMNS[1:])
        .groupBy(*SKU)
        .agg(
            F.sort_array(F.collect_list(F.struct(*DOCUMENT_COLUMNS))).alias("requests")
        )
    )


def match_signals(
    panel: DataFrame, requests: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Match each ``is_signal`` panel row to its SKU's first request on or after the signal date.

    This is a forward as-of join to the output of :func:`collect_daily_requests`. Both sides are joined
    as one row per SKU with at most one entry per day, so the join does not fan out. The signals'
    ``extra_cols`` are passed through.
    """
    coverage_entry = F.struct(
        "reorder_date", coverage(F.col("be_stock"), F.col("l30d_forecast"))
    )
    signals = panel.groupBy(*SKU).agg(
        F.collect_list(
            F.when(F.col("is_signal"), F.struct("reorder_date", *extra_cols))
        ).alias("signals"),
        F.map_from_entries(F.collect_list(coverage_entry)).alias("cover_by_date"),
    )
    next_request = F.get(
        F.filter(
            "requests", lambda request: request["pr_date"] >= F.col("reorder_date")
        ),
        0,
    )
    return (
        signals.join(requests, SKU)
        .select("*", F.inline("signals"))
        .filter("reorder_date <= element_at(requests, -1).pr_date")
        .withColumn("request", next_request)
        .selectExpr(
            *("country", "sku_id", "reorder_date", *extra_cols, "request.*"),
            "try_element_at(cover_by_date, reorder_date) AS coverage_at_rop",
            "try_element_at(cover_by_date, request.pr_date) AS coverage_at_pr",
        )
        .transform(with_lead_times, F.col("reorder_date"))
    )


def request_lead_times(signals: DataFrame) -> DataFrame:
    """Compute the mean signal-to-request lead time and mean stock coverage at both dates, per request and supplier.

    ``signals`` must be matched signals enriched with the SKU's supplier, cluster and purchase type.
    """
    keys = ["country", "pr_id", *SUPPLIER_COLUMNS]
    means = (
        signals.dropna(subset=list(SUPPLIER_COLUMNS))
        .groupBy(*keys)
        .agg(*_mean_aggregates(REQUEST_MEASURES))
    )
    return lookup(means, _most_common_request_labels(signals), REQUEST).select(
        *keys, *REQUEST_MEASURES, *REQUEST_LABELS
    )


def compute_receipt_lead_times(
    signals: DataFrame, supplier_lead_times: DataFrame, calendar: RunCalendar
) -> DataFrame:
    """Compute mean lead times of the fastest delivery per request and order, with the supplier's planned lead time."""
    order_keys = ["country", "pr_id", "order_id"]
    delivery_keys = ["inbound_id", *SUPPLIER_COLUMNS]
    deliveries = (
        signals.filter(
            F.col("inbound_date").between(calendar.panel_start, calendar.yesterday)
        )
        .dropna(subset=list(SUPPLIER_COLUMNS))
        .groupBy(*order_keys, *delivery_keys)
        .agg(*_mean_aggregates(RECEIPT_MEASURES))
    )
    return (
        first_row_per_key(
            deliveries,
            ["order_id", *REQUEST],
            ["lead_time_po_to_inbound", *delivery_keys],
        )
        .transform(lookup, _most_common_request_labels(signals), REQUEST)
        .transform(
            lookup, supplier_lead_times.select(*SUPPLIER, "avg_lead_time"), SUPPLIER
        )
        .select(
            *order_keys,
            *delivery_keys,
            *RECEIPT_MEASURES,
            *REQUEST_LABELS,
            "avg_lead_time",
        )
    )


def _mean_aggregates(column_names: Sequence[str]) -> list[Column]:
    return [F.avg(name).alias(name) for name in column_names]


def _most_common_request_labels(signals: DataFrame) -> DataFrame:
    """Return the most frequent cluster and purchase type among each request's signals; ties use the lowest value."""
    return signals.groupBy(*REQUEST).agg(
        *(F.mode(name, deterministic=True).alias(name) for name in REQUEST_LABELS)
    )
