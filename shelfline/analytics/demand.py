"""Demand analytics over full SKU history: baselines, day effects, smoothing and upstream forecast accuracy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions import series
from shelfline.functions.dates import week_start
from shelfline.functions.stock import is_demand_observed
from shelfline.keys import SKU
from shelfline.operators.relational import sku_days, sku_window
from shelfline.sources.folders import materialise

FORECAST_HORIZON_DAYS = 7
# Day factors have converged once no factor changes by more than this in an iteration.
FACTOR_TOLERANCE = 1e-3


def observed_days(stock: DataFrame) -> DataFrame:
    """Collect each SKU's ``(grass_date, sales)`` on days with observed demand into a date-sorted ``days`` array."""
    return (
        stock.filter(is_demand_observed())
        .groupBy(*SKU)
        .agg(series.collect_daily_series("sales").alias("days"))
    )


def converged_baseline(stock: DataFrame) -> DataFrame:
    """Compute each SKU's mean sales after iteratively removing spikes until none remain.

    Every pass except the last removes at least one value, so a fold with one step per value always
    converges. The iteration runs within each SKU's row, so no driver-side loop is needed.
    """

    def make_state(retained_sales: Column, passes: Column, converged: Column) -> Column:
        return F.struct(
            retained_sales.alias("kept"),
            passes.alias("passes"),
            converged.alias("settled"),
        )

    def trim_once(state: Column, _: Column) -> Column:
        def next_state(retained_sales: Column) -> Column:
            converged = F.size(retained_sales) == F.size(state["kept"])
            return make_state(
                retained_sales, state["passes"] + (~converged).cast("int"), converged
            )

        return F.when(state["settled"], state).otherwise(
            series.let(series.remove_spikes(state["kept"]), next_state)
        )

    sales = F.col("days.sales")
    trimmed_sales = F.col("trimmed.kept")
    return (
        observed_days(stock)
        .withColumn(
            "trimmed",
            F.aggregate(sales, make_state(sales, F.lit(0), F.lit(False)), trim_once),
        )
        .select(
            "country",
            "sku_id",
            F.size(sales).cast("bigint").alias("observed_days"),
            F.size(trimmed_sales).cast("bigint").alias("kept_days"),
            F.col("trimmed.passes").alias("rounds"),
            series.mean(trimmed_sales).alias("baseline_demand"),
            F.array_max(trimmed_sales).alias("highest_kept"),
        )
    )


def croston_forecast(stock: DataFrame, smoothing: float = 0.1) -> DataFrame:
    """Forecast intermittent demand with Croston's method: smoothed demand size over smoothed demand interval."""

    def smooth_exponentially(values: Column) -> Column:
        def update(level: Column, value: Column) -> Column:
            return F.coalesce((1 - smoothing) * level + smoothing * value, value)

        return F.aggregate(values, F.lit(None).cast("double"), update)

    indexed_sales = F.transform(
        "days",
        lambda day, i: F.struct((i + 1).alias("period"), day["sales"].alias("size")),
    )
    periods = F.col("period_numbers")
    intervals = F.transform(
        periods, lambda period, i: period - F.coalesce(F.get(periods, i - 1), F.lit(0))
    )
    return (
        observed_days(stock)
        .withColumn("sales", F.filter(indexed_sales, lambda period: period["size"] > 0))
        .withColumn("period_numbers", F.col("sales.period"))
        .select(
            "country",
            "sku_id",
            F.size("days").cast("bigint").alias("periods"),
            F.size(periods).cast("bigint").alias("sale_periods"),
            smooth_exponentially(F.col("sales.size")).alias("smoothed_size"),
            smooth_exponentially(intervals).alias("smoothed_wait"),
        )
        .withColumn(
            "daily_forecast",
            F.zeroifnull(F.col("smoothed_size") / F.col("smoothed_wait")),
        )
    )


def day_factors(stock: DataFrame, iterations: int | None = 10) -> DataFrame:
    """Estimate each day's demand relative to the country's average day, controlling for SKU mix.

    Sales are modelled as SKU level times day factor and fitted by iterative proportional fitting.
    This needs only per-SKU totals, per-day totals and each SKU's observation dates, so the feed is
    shuffled once and SKUs observed on the same dates are grouped into one pattern. Each iteration
    joins the patterns to the broadcast factors (one row per country) and shuffles only per-day sums.
    With ``iterations=None``, the fit runs until the factors converge.
    """
    sku_histories = materialise(
        observed_days(stock.filter("sales >= 0")), "observed-days"
    )
    daily_totals = materialise(
        sku_histories.select("country", F.inline("days"))
        .groupBy("country", "grass_date")
        .agg(F.count("*").alias("observed_skus"), F.sum("sales").alias("sales"))
        .groupBy("country")
        .agg(series.collect_daily_series("observed_skus", "sales").alias("calendar")),
        "day-totals",
    )
    patterns = materialise(
        sku_histories.groupBy("country", F.col("days.grass_date").alias("dates"))
        .agg(F.sum(series.total(F.col("days.sales"))).alias("sales"))
        .join(
            F.broadcast(
                daily_totals.selectExpr("country", "calendar.grass_date AS all_dates")
            ),
            "country",
        )
        .selectExpr(
            "country",
            "transform(dates, day -> int(array_position(all_dates, day)) - 1) AS slots",
            "sales",
        ),
        "observation-patterns",
    )
    factors = daily_totals.withColumn(
        "factors", F.array_repeat(F.lit(1.0), F.size("calendar"))
    )
    if iterations is None:
        factors = _fit_until_converged(patterns, factors, daily_totals)
    for _ in range(iterations or 0):
        factors = _refit_factors(patterns, factors, daily_totals)
    return _relative_factors(factors)


def _relative_factors(factors: DataFrame) -> DataFrame:
    return factors.select(
        "country",
        series.mean(F.col("factors")).alias("usual"),
        F.inline(F.arrays_zip("calendar", "factors")),
    ).selectExpr(
        "country",
        "calendar.grass_date",
        "calendar.observed_skus",
        "try_divide(factors, usual) AS day_factor",
    )


def _fit_until_converged(
    patterns: DataFrame, factors: DataFrame, daily_totals: DataFrame
) -> DataFrame:
    while True:
        previous_factors = factors
        factors = materialise(
            _refit_factors(patterns, factors, daily_totals), "day-factors"
        )
        factors_by_day = _relative_factors(
            previous_factors.unionByName(factors)
        ).groupBy("country", "grass_date")
        deltas = factors_by_day.agg(
            F.expr("nanvl(max(day_factor) - min(day_factor), 0) AS moved")
        )
        if deltas.filter(F.col("moved") > FACTOR_TOLERANCE).isEmpty():
            return factors


def _refit_factors(
    patterns: DataFrame, factors: DataFrame, daily_totals: DataFrame
) -> DataFrame:
    """Run one iteration: fit the levels to the current day factors, then refit the factors to those levels."""
    level_sql = "zeroifnull(try_divide(sales, aggregate(slots, 0D, (total, slot) -> total + factors[slot])))"
    factors_sql = "zip_with(calendar, levels, (day, slot) -> coalesce(try_divide(day.sales, slot.level), 0D))"
    return (
        patterns.join(F.broadcast(factors.select("country", "factors")), "country")
        .selectExpr("country", "slots", f"{level_sql} AS level")
        .selectExpr("country", "level", "explode(slots) AS slot")
        .groupBy("country", "slot")
        .agg(F.expr("sum(level) AS level"))
        .groupBy("country")
        .agg(F.expr("sort_array(collect_list(struct(slot, level))) AS levels"))
        .join(F.broadcast(daily_totals), "country")
        .selectExpr("country", "calendar", f"{factors_sql} AS factors")
    )


def forecast_accuracy(stock: DataFrame) -> DataFrame:
    """Compare the upstream forecast with mean sales over the next seven days, by category and week."""
    horizon_window = sku_window(F.unix_date("grass_date")).rangeBetween(
        1, FORECAST_HORIZON_DAYS
    )
    abs_error = F.abs(F.col("l30d_forecast") - F.col("actual"))
    return (
        sku_days(
            stock,
            "category",
            "l30d_forecast",
            F.when(is_demand_observed(), F.col("sales")).alias("demand"),
        )
        .withColumn("actual", F.avg("demand").over(horizon_window))
        .dropna(subset=["l30d_forecast", "actual"])
        .groupBy("country", "category", week_start("grass_date").alias("week_start"))
        .agg(
            F.count("*").alias("cases"),
            F.avg("l30d_forecast").alias("mean_forecast"),
            F.avg("actual").alias("mean_actual"),
            F.avg(abs_error).alias("mean_abs_error"),
            F.try_divide(F.sum(abs_error), F.sum(F.abs("actual"))).alias(
                "weighted_error"
            ),
        )
    )
