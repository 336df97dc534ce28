"""Purchase status of each SKU as of a given date.

The purchase chain can be heavily skewed towards one SKU, such as the placeholder for packing material.
All steps therefore use aggregations, which partially aggregate a SKU's rows before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.dates import date_array, within_days
from shelfline.functions.purchasing import (
    ORDERED_REQUEST_STATUS,
    RECEIVING_ORDER_STATUSES,
    is_closed_request,
    is_active_order,
    is_active_purchase,
    is_active_request,
    is_rejected_request,
)
from shelfline.functions.text import y_or_n, yes_or_no
from shelfline.keys import SKU, SKU_AS_OF

# Lookback windows in calendar days, including the as-of date.
DOCUMENT_DAYS = 85
PROGRESS_DAYS = 15
CANCELLATION_DAYS = 14
# Default for days_since_po when there is no order.
NO_ORDER_DAYS = 90

# Default progress flags for a SKU with no purchase requests.
DEFAULT_PROGRESS_FLAGS = {
    "pr_generated": "n",
    "po_generated": "n",
    "pr_in_progress": "n",
    "po_in_progress": "n",
    "cancelled_pr_po": "no",
}


def latest_document_aggregates() -> list[Column]:
    """Return aggregate expressions for the latest active request, active order, rejection and receipt."""
    as_of, pr_date = F.col("as_of"), F.col("pr_date")
    latest_request = F.max(
        F.when(
            is_active_purchase() & within_days(pr_date, as_of, DOCUMENT_DAYS),
            F.struct("pr_date", "pr_id", "pr_quantity"),
        )
    )
    latest_order = F.max(
        F.when(
            is_active_order() & within_days(F.col("po_date"), as_of, DOCUMENT_DAYS),
            F.struct("po_date", "order_id"),
        )
    )
    has_required_fields = F.expr(
        "status_text IS NOT NULL AND pr_reason IS NOT NULL AND sourcing_status IS NOT NULL AND po_quantity IS NOT NULL"
    )
    is_delivered = (
        (F.col("pr_status") == ORDERED_REQUEST_STATUS)
        & F.col("po_status").isin(*RECEIVING_ORDER_STATUSES)
        & ~F.col("inbound_quantity").eqNullSafe(0)
        & has_required_fields
    )
    return [
        latest_request["pr_date"].alias("pr_creation_date"),
        latest_request["pr_id"].alias("last_pr_id"),
        latest_request["pr_quantity"].alias("incoming_stock"),
        latest_order["po_date"].alias("po_creation_date"),
        latest_order["order_id"].alias("last_order_id"),
        F.max(F.when(is_rejected_request() & (pr_date < as_of), pr_date)).alias(
            "last_rejected_date"
        ),
        F.max(F.when(is_delivered & (pr_date < as_of), F.col("inbound_date"))).alias(
            "last_inbound_date"
        ),
    ]


def _is_recent(date_col: str) -> Column:
    return within_days(F.col(date_col), F.col("as_of"), PROGRESS_DAYS)


def progress_flag_aggregates() -> list[Column]:
    """Return aggregate expressions that flag purchases created, still open or closed in the last two weeks.

    An order implies a request, so each order flag also sets the corresponding request flag.
    """
    is_requested = is_active_request() & _is_recent("pr_date")
    is_ordered = is_active_order() & _is_recent("po_date")
    is_awaiting_order = is_requested & F.expr("po_date IS NULL OR po_date > as_of")
    is_awaiting_receipt = is_ordered & F.expr(
        "inbound_date IS NULL OR inbound_date > as_of"
    )
    is_closed = is_closed_request() & within_days(
        F.col("pr_date"), F.col("as_of"), CANCELLATION_DAYS
    )
    return [
        y_or_n(F.bool_or(is_requested | is_ordered)).alias("pr_generated"),
        y_or_n(F.bool_or(is_ordered)).alias("po_generated"),
        y_or_n(F.bool_or(is_awaiting_order | is_awaiting_receipt)).alias(
            "pr_in_progress"
        ),
        y_or_n(F.bool_or(is_awaiting_receipt)).alias("po_in_progress"),
        yes_or_no(F.bool_or(is_closed)).alias("cancelled_pr_po"),
    ]


def aggregate_purchase_state(
    chain: DataFrame, dates: Sequence[date], agg_exprs: Sequence[Column]
) -> DataFrame:
    """Compute ``agg_exprs`` for every SKU in the purchase chain on each of ``dates``, in a single aggregation."""
    state = (
        chain.withColumn("as_of", F.explode(date_array(dates)))
        .groupBy(*SKU_AS_OF)
        .agg(*agg_exprs)
    )
    return state.selectExpr(
        "country", *(name for name in state.columns if name != "country")
    )


def compute_recent_progress(chain: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Compute the progress flags for SKUs and dates with a recent request or order; no flag can be set otherwise."""
    return (
        chain.filter(
            F.greatest("pr_date", "po_date") > min(dates) - timedelta(PROGRESS_DAYS)
        )
        .withColumn("as_of", F.explode(date_array(dates)))
        .filter(_is_recent("pr_date") | _is_recent("po_date"))
        .groupBy(*SKU_AS_OF)
        .agg(*progress_flag_aggregates())
    )


def with_purchase_progress(
    positions: DataFrame, chain: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Add only the progress flags."""
    return positions.join(
        compute_recent_progress(chain, dates), SKU_AS_OF, "left"
    ).fillna(DEFAULT_PROGRESS_FLAGS)


def with_purchase_state(
    positions: DataFrame, chain: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Add the progress flags, the latest purchase documents and the day counts derived from their dates.

    ``positions`` must include ``last_purchasable_date``.
    """
    state = aggregate_purchase_state(
        chain, dates, [*latest_document_aggregates(), *progress_flag_aggregates()]
    )
    return (
        positions.join(state, SKU_AS_OF, "left")
        .fillna(DEFAULT_PROGRESS_FLAGS)
        .withColumns(
            {
                "days_pr_to_oos": F.datediff(
                    "last_purchasable_date", "pr_creation_date"
                ),
                "days_pr_to_po": F.datediff("po_creation_date", "pr_creation_date"),
                "days_since_pr": F.datediff("as_of", "pr_creation_date"),
                "days_since_po": F.coalesce(
                    F.datediff("as_of", "po_creation_date"), F.lit(NO_ORDER_DAYS)
                ),
            }
        )
    )


def compute_open_spans(chain: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return the date range in which each chain row was open as ``span``, clipped to ``[start_date, end_date]``.

    A purchase opens on the earlier of its active request and active order dates, and is no longer open
    on the receipt date. Clipping bounds the number of distinct spans regardless of the chain's size.
    """
    opened_date = F.least(
        F.when(is_active_request(), F.col("pr_date")),
        F.when(is_active_order(), F.col("po_date")),
    )
    span = F.struct(
        F.greatest(opened_date, F.lit(start_date)).alias("first"),
        F.least(F.date_sub("inbound_date", 1), F.lit(end_date)).alias("last"),
    )
    return (
        chain.filter(opened_date.isNotNull())
        .select(*SKU, "pr_id", "pr_date", span.alias("span"))
        .filter("span.first <= span.last")
    )


def compute_open_purchase_days(
    chain: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the open request count and oldest request date for each SKU and day with an open purchase.

    Spans are grouped by request first and exploded into days only after that shuffle.
    """
    days_per_span = F.transform(
        "spans",
        lambda span: F.sequence(F.unix_date(span["first"]), F.unix_date(span["last"])),
    )
    open_days = F.array_distinct(F.flatten(days_per_span))
    return (
        compute_open_spans(chain, start_date, end_date)
        .groupBy("pr_id", "pr_date", *SKU)
        .agg(F.collect_set("span").alias("spans"))
        .select(*SKU, "pr_date", F.explode(open_days).alias("day"))
        .groupBy("country", "sku_id", F.date_from_unix_date("day").alias("open_date"))
        .agg(
            F.count("*").alias("open_requests"),
            F.min("pr_date").alias("oldest_pr_date"),
        )
    )
