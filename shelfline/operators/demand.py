"""Demand measures for stock positions. Days on which the SKU was not purchasable are always excluded."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions import series
from shelfline.functions.dates import date_array, within_days
from shelfline.functions.series import let
from shelfline.functions.stock import DEMAND_DAYS, volatility

# Window lengths in calendar days, including the as-of date.
ORGANIC_DAYS = 31
VOLATILITY_DAYS = 85
LONGEST_WINDOW_DAYS = max(DEMAND_DAYS, ORGANIC_DAYS, VOLATILITY_DAYS)

PROFILE_WEEKS = 12
AVERAGED_WEEKS = 8
WEEKS_BETWEEN_REPORTS = 2
WEEKLY_COLUMNS = tuple(f"demand_w{week}" for week in range(PROFILE_WEEKS, 0, -1))


def _with_window_measures(
    positions: DataFrame, window_days: int, **measures: Callable[[Column], Column]
) -> DataFrame:
    """Add ``measures`` computed over the trailing ``window_days`` days of sales.

    The window is stored in a temporary column so that it is sliced only once and benefits from codegen.
    """
    return (
        positions.withColumn(
            "recent_sales",
            series.trailing_values(F.col("sales_series"), F.col("as_of"), window_days),
        )
        .withColumns(
            {name: measure(F.col("recent_sales")) for name, measure in measures.items()}
        )
        .drop("recent_sales")
    )


def _in_volatility_window(day: Column) -> Column:
    return within_days(day, F.col("as_of"), VOLATILITY_DAYS)


def _volatility(sales: Column) -> Column:
    was_purchasable = ~F.col("is_out") | F.exists(
        "purchasable_dates", _in_volatility_window
    )
    return F.when(was_purchasable, series.with_mean_stddev(sales, volatility))


def with_trimmed_demand(positions: DataFrame) -> DataFrame:
    """Add ``l30d_demand``: mean daily sales over 30 days, excluding campaign spikes."""
    return _with_window_measures(
        positions, DEMAND_DAYS, l30d_demand=series.trimmed_mean
    )


def with_trimming_details(positions: DataFrame) -> DataFrame:
    """Add ``l30d_demand`` and its inputs: the observed day count, the spike threshold and the spike day count."""
    return _with_window_measures(
        positions,
        DEMAND_DAYS,
        observed_days=lambda sales: F.size(sales).cast("bigint"),
        spike_limit=series.spike_limit,
        spike_days=lambda sales: (
            F.size(sales) - F.size(series.remove_spikes(sales))
        ).cast("bigint"),
        l30d_demand=series.trimmed_mean,
    )


def with_volatility(positions: DataFrame) -> DataFrame:
    """Add ``volatility`` over twelve weeks; null if the SKU was never purchasable in that window."""
    return _with_window_measures(positions, VOLATILITY_DAYS, volatility=_volatility)


def with_volatility_details(positions: DataFrame) -> DataFrame:
    """Add ``volatility`` and its inputs: the purchasable day count, and the mean and standard deviation of sales."""
    purchasable_days = F.size(F.filter("purchasable_dates", _in_volatility_window))
    return _with_window_measures(
        positions.withColumn("purchasable_days", purchasable_days.cast("bigint")),
        VOLATILITY_DAYS,
        mean_sales=series.mean,
        stddev_sales=lambda sales: series.with_mean_stddev(
            sales, lambda _, stddev: stddev
        ),
        volatility=_volatility,
    )


def with_organic_sales(positions: DataFrame) -> DataFrame:
    """Add ``organic_sales``: the day's ``sales``, or zero if they exceed the trailing month's ``spike_limit``."""
    is_spike = series.exceeds(F.col("sales"), F.col("spike_limit"))
    with_spike_limit = _with_window_measures(
        positions, ORGANIC_DAYS, spike_limit=series.spike_limit
    )
    return with_spike_limit.withColumn(
        "organic_sales", F.when(is_spike, 0.0).otherwise(F.col("sales"))
    )


def with_weekly_readings(histories: DataFrame, stock_history: DataFrame) -> DataFrame:
    """Add ``weekly_readings`` to SKU histories: trimmed demand at twelve weekly offsets, newest first.

    Offsets count back from ``newest_date``, the country's latest date in ``stock_history``. The readings
    do not depend on the as-of date, so they are computed once per SKU.
    """
    latest_dates = stock_history.groupBy("country").agg(
        F.max("grass_date").alias("newest_date")
    )

    def compute_readings(sales: Column) -> Column:
        def compute_reading(weeks_back: Column) -> Column:
            window_end = F.date_sub("newest_date", 7 * weeks_back)
            return let(
                series.trailing_values(sales, window_end, DEMAND_DAYS),
                series.trimmed_mean,
            )

        return F.transform(
            F.sequence(F.lit(0), F.lit(PROFILE_WEEKS - 1)), compute_reading
        )

    lookback_days = 7 * (PROFILE_WEEKS - 1) + DEMAND_DAYS
    indexed_sales = series.index_by_date(
        F.col("sales_days"), "sales", F.col("newest_date"), lookback_days
    )
    return histories.join(F.broadcast(latest_dates), "country", "left").withColumn(
        "weekly_readings", let(indexed_sales, compute_readings)
    )


def with_weekly_profile(
    positions: DataFrame, report_dates: Sequence[date]
) -> DataFrame:
    """Expand ``weekly_readings`` into one column per week and average the eight weeks up to the report date."""
    report_index = (
        F.array_position(
            date_array(sorted(report_dates, reverse=True)), F.col("as_of")
        ).cast("int")
        - 1
    )
    trailing_readings = F.slice(
        "weekly_readings", WEEKS_BETWEEN_REPORTS * report_index + 1, AVERAGED_WEEKS
    )
    week_exprs = (
        f"weekly_readings[{index}] AS {name}"
        for index, name in enumerate(reversed(WEEKLY_COLUMNS))
    )
    return (
        positions.withColumn(
            "demand_8w", let(F.array_compact(trailing_readings), series.mean)
        )
        .selectExpr("*", *week_exprs)
        .drop("weekly_readings")
    )
