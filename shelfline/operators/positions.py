"""Stock positions: one row per SKU and as-of date, with the SKU's sales history attached.

The stock feed is shuffled once to aggregate it to one row per SKU. Every demand and availability measure
is then a projection of that row, whether computed for three report dates or daily over eight weeks.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.dates import on_dates
from shelfline.functions.series import collect_daily_series, index_by_date
from shelfline.functions.stock import is_out
from shelfline.keys import SKU
from shelfline.operators.demand import LONGEST_WINDOW_DAYS


def build_sku_histories(
    stock: DataFrame,
    dates: Sequence[date],
    carry_cols: Sequence[str] = (),
    where: Column | None = None,
) -> DataFrame:
    """Aggregate the stock feed to one row per SKU, with four columns of at most one entry per day.

    * ``purchasable_dates``: the dates on which the SKU was purchasable.
    * ``sales_days``: the non-null sales on those dates.
    * ``sales_series``: the sales within the longest lookback window of ``dates``, indexed by date.
    * ``positions``: ``as_of``, ``is_out`` and ``carry_cols`` for the SKU's rows on ``dates``,
      optionally filtered by the ``where`` condition.
    """
    position = F.struct(
        F.col("grass_date").alias("as_of"), is_out().alias("is_out"), *carry_cols
    )
    is_position = (
        on_dates("grass_date", dates)
        if where is None
        else on_dates("grass_date", dates) & where
    )
    # Drop null keys up front. Downstream joins would push this filter into only some branches, preventing shuffle reuse.
    valid_stock = stock.filter("sku_id IS NOT NULL AND country IS NOT NULL")
    histories = valid_stock.groupBy(*SKU).agg(
        collect_daily_series("sales", where=~is_out()).alias("days"),
        F.collect_set(F.when(is_position, position)).alias("positions"),
    )
    lookback_days = (max(dates) - min(dates)).days + LONGEST_WINDOW_DAYS
    sales_days = F.filter("days", lambda day: day["sales"].isNotNull())
    return histories.select(
        *SKU,
        F.col("days.grass_date").alias("purchasable_dates"),
        sales_days.alias("sales_days"),
        index_by_date(sales_days, "sales", F.lit(max(dates)), lookback_days).alias(
            "sales_series"
        ),
        "positions",
    )


def to_positions(histories: DataFrame) -> DataFrame:
    """Explode SKU histories into one row per as-of date on which the SKU has a stock row."""
    return histories.select("*", F.inline("positions")).drop("positions", "sales_days")


def build_stock_positions(
    stock: DataFrame, dates: Sequence[date], carry_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the stock positions on ``dates``, with history up to the latest of those dates."""
    return to_positions(
        build_sku_histories(
            stock.filter(F.col("grass_date") <= max(dates)), dates, carry_cols
        )
    )
