"""Column expressions for classifying stock rows and applying the reorder and stockout rules."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfline.functions.dates import SECONDS_PER_DAY, utc_date
from shelfline.functions.series import TOLERANCE, exceeds

# Sentinel value of real_sales on days when the SKU was not purchasable.
STOCKOUT_MARKER = "x"
# Contract types under which the retailer holds the stock itself.
OWN_STOCK_CONTRACTS = ("B2C", "B2B2C")
# Warehouse colour codes for slow-moving or dead stock.
SLOW_COLOURS = ("Red", "Black", "Grey")
# Reasons why an actively sourced SKU is not purchasable; each is a flag column in the snapshot.
STOCKOUT_CAUSES = (
    "stock_sync_issue",
    "oos_recent_no_pr",
    "pr_but_no_po",
    "po_but_no_stock",
    "oos_long_no_pr",
)

ACTIVELY_SOURCED = 0
DEMAND_DAYS = 30
INTERNAL_LEAD_DAYS = 3
NO_DEMAND_COVER_DAYS = 91.0
MAX_VOLATILITY_DAYS = 7.0
RECENT_STOCKOUT_DAYS = 14
# Quantities below this are treated as floating-point error.
UNIT_TOLERANCE = 1e-6
# Sentinel duration meaning "never", small enough not to overflow date arithmetic.
NEVER_SENTINEL_DAYS = 10_000_000


def is_out() -> Column:
    """Check whether the SKU was out of stock (not purchasable) that day. Null-safe: a null marker gives false."""
    return F.col("real_sales").eqNullSafe(STOCKOUT_MARKER)


def is_own_stock() -> Column:
    return F.col("contract_type").isin(*OWN_STOCK_CONTRACTS)


def is_slow_stock() -> Column:
    return F.col("color").isin(*SLOW_COLOURS)


def is_demand_observed() -> Column:
    """Check whether the row is a valid demand observation: sales are non-null and the SKU was purchasable."""
    return ~is_out() & F.isnotnull("sales")


def units_sold() -> Column:
    """Return regular plus flash sales, treating nulls as zero."""
    return F.zeroifnull("sales") + F.zeroifnull("flash_sales")


def clip_to_zero(column: str) -> Column:
    """Replace null and negative values in ``column`` with 0."""
    return F.greatest(column, F.lit(0.0))


def zero_if_negligible(units: Column) -> Column:
    """Return ``units``, or 0 if the value is null, negative or below ``UNIT_TOLERANCE``."""
    return F.when(units >= UNIT_TOLERANCE, units).otherwise(0.0)


def ceil_days(days: Column) -> Column:
    """Round a non-null duration up to whole days, capped at ``NEVER_SENTINEL_DAYS``."""
    return F.ceil(F.least(days, F.lit(NEVER_SENTINEL_DAYS))).cast("int")


def load_date() -> Column:
    """Return the UTC date on which the row was ingested."""
    return utc_date(F.unix_seconds("loaded_at"))


def loaded_before(day: date | Column) -> Column:
    """Check whether the row was ingested before the start of ``day`` in UTC.

    Unlike a filter on :func:`load_date`, this supports predicate pushdown.
    """
    return F.col("loaded_at") < F.timestamp_seconds(
        F.unix_date(F.lit(day)).cast("bigint") * SECONDS_PER_DAY
    )


def coverage(stock: Column, daily_demand: Column) -> Column:
    """Return days of cover: 0 with no stock, ``NO_DEMAND_COVER_DAYS`` with no demand, otherwise stock / demand."""
    return (
        F.when(stock == 0, 0.0)
        .when(daily_demand != 0, stock / daily_demand)
        .when((daily_demand == 0) & (stock > 0), NO_DEMAND_COVER_DAYS)
    )


def volatility(mean_sales: Column, stddev_sales: Column) -> Column:
    """Return the coefficient of variation of daily sales, read as days and capped at ``MAX_VOLATILITY_DAYS``."""
    return (
        F.when(F.zeroifnull(stddev_sales) == 0, 0.0)
        .when(mean_sales == 0, MAX_VOLATILITY_DAYS)
        .otherwise(F.least(stddev_sales / mean_sales, F.lit(MAX_VOLATILITY_DAYS)))
    )


def safety_stock(stddev_lead_time: Column, demand_volatility: Column) -> Column:
    """Return safety stock in days, combining lead time variability and demand volatility.

    A null ``stddev_lead_time`` is ignored. If only ``demand_volatility`` is null, the result is null.
    """
    return F.when(
        stddev_lead_time.isNull(), F.zeroifnull(F.abs(demand_volatility))
    ).otherwise(
        F.sqrt(
            stddev_lead_time * stddev_lead_time + demand_volatility * demand_volatility
        )
    )


def reorder_point(safety_days: Column, lead_time: Column) -> Column:
    """Return the days of cover at or below which a SKU must be reordered."""
    return INTERNAL_LEAD_DAYS + safety_days + F.zeroifnull(lead_time)


def recommendation(
    in_progress: Column, cover_days: Column, reorder_days: Column
) -> Column:
    """Return 'no' if a purchase is in progress or cover is known to exceed the reorder point, otherwise 'yes'."""
    return F.when(in_progress | exceeds(cover_days, reorder_days), "no").otherwise(
        "yes"
    )


def coverage_lower_bound(stock: Column, mean_sales: Column) -> Column:
    """Return a lower bound on days of cover for positive ``stock``.

    Assumes non-negative sales. The bound holds because removing spikes can only lower the mean.
    """
    cover_days = F.try_divide(stock, mean_sales * (1 + TOLERANCE))
    return F.when(
        (stock > 0) & mean_sales.isNotNull(),
        F.least(cover_days, F.lit(NO_DEMAND_COVER_DAYS)),
    )


def stockout_cause() -> Column:
    """Return which of :data:`STOCKOUT_CAUSES` applies to an unpurchasable, actively sourced SKU; null if none does."""
    on_hand = F.col("stock_on_hand")
    stockout_days = F.col("days_since_purchasable")
    zero_stock_cause = (
        F.when(F.col("po_in_progress") == "y", "po_but_no_stock")
        .when(F.col("pr_in_progress") == "y", "pr_but_no_po")
        .when(stockout_days <= RECENT_STOCKOUT_DAYS, "oos_recent_no_pr")
        .when(stockout_days > RECENT_STOCKOUT_DAYS, "oos_long_no_pr")
    )
    return F.when(
        (F.col("sourcing_status") == ACTIVELY_SOURCED)
        & (F.col("purchasable_today") == "n"),
        F.when(on_hand > 0, "stock_sync_issue").when(on_hand == 0, zero_stock_cause),
    )


def availability_state() -> Column:
    """Classify a snapshot row as 'purchasable', its flagged stockout cause, or 'others'."""
    state = F.when(F.col("purchasable_today") == "y", "purchasable")
    for cause in STOCKOUT_CAUSES:
        state = state.when(F.col(cause) == 1, cause)
    return state.otherwise("others")
