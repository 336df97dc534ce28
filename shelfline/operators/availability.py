"""SKU availability as of a date: purchasable status, warehouse stock and stock-out causes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.dates import date_array, on_dates, within_days
from shelfline.functions.series import collect_daily_series
from shelfline.functions.stock import (
    STOCKOUT_CAUSES,
    STOCKOUT_MARKER,
    is_slow_stock,
    stockout_cause,
)
from shelfline.functions.text import y_or_n, yes_or_no
from shelfline.keys import SKU, SKU_AS_OF

SLOW_COLOUR_DAYS = 7


def select_as_of_rows(feed: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Filter a daily feed to ``dates`` and rename ``grass_date`` to ``as_of`` to match the stock position key."""
    return feed.filter(on_dates("grass_date", dates)).withColumnRenamed(
        "grass_date", "as_of"
    )


def with_purchasable_status(positions: DataFrame) -> DataFrame:
    """Add ``purchasable_today``, ``last_purchasable_date`` and ``days_since_purchasable``.

    A SKU that was never purchasable is assigned the longest stock-out duration in its country,
    so call this on all of the country's positions, before any filtering.
    """
    return with_days_since_purchasable(with_last_purchasable_date(positions))


def with_last_purchasable_date(positions: DataFrame) -> DataFrame:
    """Add the columns of :func:`with_purchasable_status` that depend only on the SKU's own history."""
    as_of = F.col("as_of")
    previous_purchasable_date = F.array_max(
        F.filter("purchasable_dates", lambda day: day < as_of)
    )
    return positions.withColumns(
        {
            "purchasable_today": y_or_n(~F.col("is_out")),
            "last_purchasable_date": F.when(
                F.col("is_out"), previous_purchasable_date
            ).otherwise(as_of),
        }
    )


def with_days_since_purchasable(dated: DataFrame) -> DataFrame:
    """Add ``days_since_purchasable``, which requires all of a country's positions. Scans ``dated`` twice."""
    return (
        with_earliest_purchasable_date(dated)
        .withColumn(
            "days_since_purchasable",
            F.datediff("as_of", F.coalesce("last_purchasable_date", "earliest_date")),
        )
        .drop("earliest_date")
    )


def with_earliest_purchasable_date(df: DataFrame) -> DataFrame:
    """Add ``earliest_date``: the minimum ``last_purchasable_date`` per country and as-of date."""
    earliest_dates = df.groupBy("country", "as_of").agg(
        F.min("last_purchasable_date").alias("earliest_date")
    )
    return df.join(F.broadcast(earliest_dates), ["country", "as_of"], "left")


def with_stock_on_hand(
    positions: DataFrame, colours: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Add only the warehouse's ``stock_on_hand``, defaulting to zero when it is missing."""
    on_hand = (
        select_as_of_rows(colours, dates)
        .groupBy(*SKU_AS_OF)
        .agg(F.max("stock_on_hand").alias("stock_on_hand"))
    )
    return positions.join(on_hand, SKU_AS_OF, "left").withColumn(
        "stock_on_hand", F.zeroifnull("stock_on_hand")
    )


def with_warehouse_position(
    positions: DataFrame,
    warehouse: DataFrame,
    reserves: DataFrame,
    dates: Sequence[date],
) -> DataFrame:
    """Add cost, colour, stock on hand, stock net of campaign reserves, and a recent slow-moving stock flag."""
    lookback_dates = sorted(
        {day - timedelta(offset) for day in dates for offset in range(SLOW_COLOUR_DAYS)}
    )
    is_as_of = F.col("grass_date") == F.col("as_of")
    as_of_values = (
        F.max(F.when(is_as_of, F.col(name))).alias(name)
        for name in ("cogs", "color", "stock_on_hand")
    )
    inventory = (
        warehouse.filter(on_dates("grass_date", lookback_dates))
        .withColumn("as_of", F.explode(date_array(dates)))
        .filter(
            is_as_of
            | (
                is_slow_stock()
                & within_days(F.col("grass_date"), F.col("as_of"), SLOW_COLOUR_DAYS)
            )
        )
        .groupBy(*SKU_AS_OF)
        .agg(*as_of_values, F.bool_or(is_slow_stock()).alias("was_slow"))
    )
    on_hand = F.zeroifnull("stock_on_hand")
    unreserved = F.greatest(on_hand - F.zeroifnull("reserved_stock"), F.lit(0.0))
    return (
        positions.join(reserves.select(*SKU, "reserved_stock"), SKU, "left")
        .join(inventory, SKU_AS_OF, "left")
        .withColumns(
            {
                "stock_on_hand": on_hand,
                "sellable_stock": F.when(on_hand == 0, 0.0).otherwise(unreserved),
                "slow_colour_last_week": yes_or_no(F.col("was_slow")),
            }
        )
        .drop("was_slow")
    )


def with_cause_flags(positions: DataFrame) -> DataFrame:
    """One-hot encode the stock-out cause as a 0/1 column per cause; at most one is 1."""
    flags = (
        f"CAST(cause <=> '{cause}' AS int) AS {cause}" for cause in STOCKOUT_CAUSES
    )
    return (
        positions.withColumn("cause", stockout_cause())
        .selectExpr("*", *flags)
        .drop("cause")
    )


def find_onsets(days: Column, since: date) -> Column:
    """Return an ``(oos_date, previous_date)`` pair for each transition from purchasable to out of stock.

    Both days must be on or after ``since``, and the earlier one must have a ``real_sales`` value:
    an unknown status followed by a stock-out is not evidence of a transition.
    """

    def to_onset(day: Column, index: Column) -> Column:
        previous = F.get(days, index - 1)
        was_purchasable = (previous["grass_date"] >= since) & ~previous[
            "real_sales"
        ].isin("", STOCKOUT_MARKER)
        onset = F.struct(
            day["grass_date"].alias("oos_date"),
            previous["grass_date"].alias("previous_date"),
        )
        return F.when((day["real_sales"] == STOCKOUT_MARKER) & was_purchasable, onset)

    return F.array_compact(F.transform(days, to_onset))


def find_stockout_onsets(stock: DataFrame, since: date) -> DataFrame:
    """Return each date from ``since`` onwards on which a SKU went out of stock, numbered per SKU."""
    return (
        stock.filter(F.col("grass_date") >= since)
        .groupBy(*SKU)
        .agg(collect_daily_series("real_sales").alias("days"))
        .select(
            *SKU,
            F.posexplode(find_onsets(F.col("days"), since)).alias("index", "onset"),
        )
        .selectExpr("country", "sku_id", "onset.*", "index + 1 AS onset_number")
    )
