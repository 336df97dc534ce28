"""Status codes of purchase requests (PR) and purchase orders (PO)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Request statuses. The rejected group also includes deleted and withdrawn requests.
ACTIVE_REQUEST_STATUSES = (1, 3, 4)
REJECTED_REQUEST_STATUSES = (2, 5, 6)
# Status of an active request that has been converted to orders.
ORDERED_REQUEST_STATUS = 4
# Order statuses: active (4 is cancelled), and the subset in which goods can be received.
ACTIVE_ORDER_STATUSES = (1, 2, 3, 5)
RECEIVING_ORDER_STATUSES = (2, 3, 5)
# Reason code for a request line that receives goods back into stock without a purchase.
RE_INBOUND = "Re-Inbound"


def is_active_request() -> Column:
    return F.col("pr_status").isin(*ACTIVE_REQUEST_STATUSES)


def is_rejected_request() -> Column:
    return F.col("pr_status").isin(*REJECTED_REQUEST_STATUSES)


def is_closed_request() -> Column:
    """Check whether the request is no longer pending. Reports show this as ``cancelled_pr_po``."""
    return F.col("pr_status").isin(*REJECTED_REQUEST_STATUSES, ORDERED_REQUEST_STATUS)


def is_active_order() -> Column:
    return F.col("po_status").isin(*ACTIVE_ORDER_STATUSES)


def is_active_purchase() -> Column:
    """Check whether the request is active and its order, if any, is also active."""
    return is_active_request() & (F.isnull("order_id") | is_active_order())
