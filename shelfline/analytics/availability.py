"""Availability analytics: weekly and per-shop availability, stock-out spells and lost sales."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.dates import week_start
from shelfline.functions.series import collect_daily_series
from shelfline.functions.stock import (
    STOCKOUT_CAUSES,
    DEMAND_DAYS,
    availability_state,
    is_out,
    is_demand_observed,
)
from shelfline.keys import SKU, SKU_DAY
from shelfline.operators.relational import lookup, sku_days, sku_window

BACKTEST_HORIZON_DAYS = 14


def availability_share(sku_day_count: Column, out_day_count: Column) -> Column:
    return (sku_day_count - out_day_count) / sku_day_count


def weekly_availability_rollup(stock: DataFrame, catalog: DataFrame) -> DataFrame:
    """Roll up weekly availability to four levels: category (3), cluster (2), country (1) and overall (0).

    Each SKU-week is encoded as a 7-bit mask, so duplicate rows set the same bit and count once. A SKU
    that changes category within a week is counted in each category, but only once at higher levels.
    """
    day_bit = F.expr("shiftleft(1, weekday(grass_date))")
    rollup_cols = ["week_start", "country", "cat_cluster", "category"]
    is_first_category = (
        ~F.lag("week_start")
        .over(sku_window("week_start"))
        .eqNullSafe(F.col("week_start"))
    )
    category_totals = (
        stock.groupBy(*SKU, week_start("grass_date").alias("week_start"), "category")
        .agg(
            F.bit_or(day_bit).alias("listed"),
            F.bit_or(F.when(is_out(), day_bit).otherwise(0)).alias("out"),
        )
        .join(catalog.select(*SKU, "cat_cluster"), SKU, "left")
        .withColumn("is_first", is_first_category)
        .groupBy(*rollup_cols)
        .agg(
            F.sum(F.bit_count("listed")).alias("sku_days"),
            F.sum(F.bit_count("out")).alias("out_days"),
            F.count("*").alias("skus"),
            F.count_if("is_first").alias("first_skus"),
        )
    )
    level = 3 - F.bit_count(F.grouping_id())
    return (
        category_totals.groupingSets(
            [rollup_cols[:depth] for depth in range(1, len(rollup_cols) + 1)],
            *rollup_cols,
        )
        .agg(
            level.alias("level_number"),
            F.sum("sku_days").alias("sku_days"),
            F.sum("out_days").alias("out_days"),
            F.when(level == 3, F.sum("skus"))
            .otherwise(F.sum("first_skus"))
            .alias("skus"),
        )
        .select(
            "week_start",
            "level_number",
            *rollup_cols[1:],
            "sku_days",
            "out_days",
            "skus",
        )
        .withColumn(
            "availability", availability_share(F.col("sku_days"), F.col("out_days"))
        )
    )


def daily_shop_availability(stock: DataFrame) -> DataFrame:
    """Compute each shop's daily SKU counts, rolling 7-day availability and share of its country's stock-outs.

    Ranks are derived from a histogram of stock-out counts to avoid sorting a country's shops in one task.
    """
    country_day_keys = ["country", "grass_date"]
    shop_counts = (
        stock.filter("country IS NOT NULL AND grass_date IS NOT NULL")
        .select(*SKU_DAY, "shopid", is_out().alias("is_out"))
        .distinct()
        .groupBy("country", "shopid", "grass_date")
        .agg(F.count("*").alias("listed_skus"), F.count_if("is_out").alias("out_skus"))
    )
    day_window = Window.partitionBy(*country_day_keys)
    higher_counts_window = day_window.orderBy(F.desc("out_skus")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = (
        shop_counts.groupBy(*country_day_keys, "out_skus")
        .agg(F.count("*").alias("shops"))
        .select(
            *country_day_keys,
            "out_skus",
            F.try_divide(
                "out_skus", F.sum(F.col("out_skus") * F.col("shops")).over(day_window)
            ).alias("share_of_stockouts"),
            (F.zeroifnull(F.sum("shops").over(higher_counts_window)) + 1)
            .cast("int")
            .alias("stockout_rank"),
        )
    )
    window_7d = (
        Window.partitionBy("shopid", "country")
        .orderBy(F.unix_date("grass_date"))
        .rangeBetween(-6, 0)
    )
    rolling_availability = shop_counts.withColumn(
        "availability_7d",
        availability_share(
            F.sum("listed_skus").over(window_7d), F.sum("out_skus").over(window_7d)
        ),
    )
    return lookup(rolling_availability, ranks, [*country_day_keys, "out_skus"]).select(
        *rolling_availability.columns, "share_of_stockouts", "stockout_rank"
    )


def stockout_spells(stock: DataFrame) -> DataFrame:
    """Return one row per run of consecutive out-of-stock days. A missing day ends a run with an unknown outcome.

    Runs are detected within each SKU's daily array, which avoids exploding and sorting the daily rows.
    """

    def find_boundaries(offset: int) -> Column:
        """Return the out-of-stock days whose ``neighbour``, ``offset`` days away, is missing or not out of stock."""

        def boundary_or_null(day: Column, index: Column) -> Column:
            adjacent_entry = F.get("days", index + offset)
            neighbour = F.when(
                adjacent_entry["grass_date"] == F.date_add(day["grass_date"], offset),
                adjacent_entry,
            )
            boundary = F.struct(
                day["grass_date"].alias("day"), neighbour.alias("neighbour")
            )
            return F.when(
                day["is_out"] & ~neighbour["is_out"].eqNullSafe(True), boundary
            )

        return F.array_compact(F.transform("days", boundary_or_null))

    return (
        stock.groupBy(*SKU)
        .agg(collect_daily_series(is_out().alias("is_out"), "be_stock").alias("days"))
        .select(
            *SKU,
            F.inline(
                F.arrays_zip(
                    find_boundaries(-1).alias("first"), find_boundaries(1).alias("last")
                )
            ),
        )
        .selectExpr(
            *("country", "sku_id", "first.day AS start_date", "last.day AS end_date"),
            "datediff(last.day, first.day) + 1 AS spell_days",
            "first.neighbour IS NOT NULL AS seen_starting",
            "last.neighbour IS NOT NULL AS recovered",
            "last.neighbour.be_stock AS restock_units",
        )
    )


def estimate_lost_sales(stock: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimate lost sales per SKU from its mean demand over the 30 days before each out-of-stock day."""
    trailing_window = sku_window(F.unix_date("grass_date")).rangeBetween(
        -DEMAND_DAYS, -1
    )
    return (
        sku_days(
            stock,
            is_out().alias("is_out"),
            F.when(is_demand_observed(), F.col("sales")).alias("demand"),
        )
        .withColumn("expected", F.avg("demand").over(trailing_window))
        .filter("is_out")
        .groupBy(*SKU)
        .agg(
            F.count("*").alias("out_days"),
            F.count("expected").alias("estimated_days"),
            F.sum("expected").alias("lost"),
        )
        .join(catalog.select(*SKU, "item_price"), SKU, "left")
        .selectExpr(
            "country",
            "sku_id",
            "out_days",
            "estimated_days",
            "lost AS lost_units",
            "lost * item_price AS lost_revenue",
        )
    )


def costliest_stockouts(snapshot: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each buyer's ``top_n`` stock-outs by daily loss, given a single day's snapshot.

    Spark also applies the rank limit before the shuffle, so a buyer with most of the SKUs causes no skew.
    The loss is computed as a decimal so that equal losses tie exactly.
    """
    daily_loss = F.expr(
        "try_cast(l30d_demand AS decimal(18, 2)) * try_cast(item_price AS decimal(19, 2))"
    )
    rank_window = Window.partitionBy("merchandiser", "country").orderBy(
        F.desc("daily_loss"), "sku_id"
    )
    return (
        snapshot.withColumns({"cause": availability_state(), "daily_loss": daily_loss})
        .filter(F.col("cause").isin(*STOCKOUT_CAUSES) & F.isnotnull("daily_loss"))
        .withColumn("loss_rank", F.row_number().over(rank_window))
        .filter(F.col("loss_rank") <= top_n)
        .select(
            "country",
            "merchandiser",
            "loss_rank",
            "sku_id",
            "cause",
            F.col("daily_loss").cast("double"),
        )
    )


def state_transitions(snapshot: DataFrame, report_dates: Sequence[date]) -> DataFrame:
    """Count SKUs by availability state transition between consecutive report dates."""

    def state_on(report_date: date) -> Column:
        return F.coalesce(
            F.max(F.when(F.col("as_of") == report_date, F.col("state"))),
            F.lit("absent"),
        )

    transitions = [
        F.struct(
            F.lit(from_date).alias("from_date"),
            state_on(from_date).alias("from_state"),
            state_on(to_date).alias("to_state"),
            F.lit(to_date).alias("to_date"),
        )
        for from_date, to_date in pairwise(report_dates)
    ]
    from_state_window = Window.partitionBy("country", "from_date", "from_state")
    return (
        snapshot.withColumn("state", availability_state())
        .groupBy(*SKU)
        .agg(F.array(*transitions).alias("moves"))
        .select("country", F.inline("moves"))
        .filter("from_state != 'absent' OR to_state != 'absent'")
        .groupBy("country", "from_date", "from_state", "to_state", "to_date")
        .agg(F.count("*").alias("skus"))
        .withColumn("share", F.col("skus") / F.sum("skus").over(from_state_window))
    )


def daily_cause_counts(causes: DataFrame) -> DataFrame:
    """Count total SKUs, purchasable SKUs and stock-outs by cause, per country and as-of date."""
    return causes.groupBy("country", "as_of").agg(
        F.count("*").alias("skus"),
        F.count_if(F.col("purchasable_today") == "y").alias("purchasable_skus"),
        *(F.sum(cause).alias(cause) for cause in STOCKOUT_CAUSES),
    )


def backtest_recommendations(panel: DataFrame, panel_end: date) -> DataFrame:
    """Compute the two-week stock-out rate of in-stock SKUs, grouped by that day's reorder recommendation.

    Only days whose full two-week horizon falls within the panel are evaluated.
    """
    reorder_date = F.col("reorder_date")
    future_window = sku_window(reorder_date.desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    days_to_stockout = F.datediff(
        F.min(F.when(F.col("is_out"), reorder_date)).over(future_window), reorder_date
    )
    return (
        panel.withColumn("wait", days_to_stockout)
        .filter(
            ~F.col("is_out")
            & (reorder_date <= panel_end - timedelta(BACKTEST_HORIZON_DAYS))
        )
        .withColumn(
            "wait", F.when(F.col("wait") <= BACKTEST_HORIZON_DAYS, F.col("wait"))
        )
        .groupBy("country", "reorder_recommendation", "in_progress")
        .agg(
            F.count("*").alias("cases"),
            F.count("wait").alias("ran_out"),
            (F.count("wait") / F.count("*")).alias("stockout_rate"),
            F.avg("wait").alias("mean_days_to_stockout"),
        )
    )
