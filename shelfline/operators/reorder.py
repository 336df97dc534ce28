"""The daily panel of reorder decisions, and the reorder signals derived from it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions import series
from shelfline.functions import stock as rules
from shelfline.functions.dates import date_array
from shelfline.keys import SKU
from shelfline.operators.bloom import BloomFilter
from shelfline.operators.demand import with_trimmed_demand, with_volatility
from shelfline.operators.positions import build_sku_histories, to_positions
from shelfline.operators.purchasing import compute_open_spans
from shelfline.operators.relational import sku_window
from shelfline.operators.sourcing import collect_sourcing_by_day
from shelfline.run_calendar import date_range

LEAD_TIME_COLUMNS = ("avg_lead_time", "stddev_lead_time")
PANEL_MEASURES = (
    *("l30d_demand", "volatility", "coverage", "safety_stock"),
    *("reorder_point", "in_progress", "reorder_recommendation"),
)
RUN_DETAIL_COLUMNS = ("run_end_date", "calm_date", "start_censored", "lead_time_is_new")


def is_reorder_recommended() -> Column:
    return F.col("reorder_recommendation") == "yes"


def with_reorder_decision(positions: DataFrame, in_progress: Column) -> DataFrame:
    """Add coverage, safety stock, reorder point and the recommendation to positions with demand and lead times."""
    return (
        positions.withColumns(
            {
                "coverage": rules.coverage(F.col("be_stock"), F.col("l30d_demand")),
                "safety_stock": rules.safety_stock(
                    F.col("stddev_lead_time"), F.col("volatility")
                ),
            }
        )
        .withColumn(
            "reorder_point",
            rules.reorder_point(F.col("safety_stock"), F.col("avg_lead_time")),
        )
        .withColumn(
            "reorder_recommendation",
            rules.recommendation(
                in_progress, F.col("coverage"), F.col("reorder_point")
            ),
        )
    )


def with_previous_recommendation(
    advice: DataFrame, report_dates: Sequence[date]
) -> DataFrame:
    """Add the recommendation from the previous report date, or null if the SKU has no row on that date."""
    report_index = F.array_position(date_array(sorted(report_dates)), F.col("as_of"))
    previous_report_window = sku_window(report_index).rangeBetween(-1, -1)
    return advice.withColumn(
        "previous_recommendation",
        F.max("reorder_recommendation").over(previous_report_window),
    )


def reorder_panel(
    stock: DataFrame,
    sourcing: DataFrame,
    chain: DataFrame,
    first: date,
    last: date,
    decisions_only: bool = False,
    skus: DataFrame | None = None,
) -> DataFrame:
    """Compute the reorder decision for every stock row from ``first`` through ``last``; see :func:`decide_days`.

    ``skus`` restricts the panel to those SKUs and is read twice. A Bloom filter drops nearly all other SKUs
    at scan time, shrinking the three shuffles proportionally; a semi join removes the false positives.
    """
    if skus is not None:
        stock, sourcing, chain = map(
            BloomFilter(skus, SKU).keep, (stock, sourcing, chain)
        )
    histories = panel_histories(stock, first, last)
    if skus is not None:
        histories = histories.join(skus, SKU, "left_semi")
    sourcing = sourcing.filter(F.col("grass_date").between(first, last))
    return decide_days(
        histories, sourcing, collect_purchase_spans(chain, first, last), decisions_only
    )


def panel_histories(
    stock: DataFrame,
    first: date,
    last: date,
    carry: Sequence[str] = ("l30d_forecast",),
    where: Column | None = None,
) -> DataFrame:
    """Run :func:`shelfline.operators.positions.build_sku_histories` with a position for each day of the panel."""
    return build_sku_histories(
        stock.filter(F.col("grass_date") <= last),
        date_range(first, last),
        ["be_stock", *carry],
        where,
    )


def collect_purchase_spans(chain: DataFrame, first: date, last: date) -> DataFrame:
    """Collect each SKU's distinct open-purchase date ranges within the panel period into ``spans``."""
    return (
        compute_open_spans(chain, first, last)
        .groupBy(*SKU)
        .agg(F.collect_set("span").alias("spans"))
    )


def decide_days(
    histories: DataFrame,
    sourcing: DataFrame,
    spans: DataFrame | None,
    decisions_only: bool = False,
) -> DataFrame:
    """Compute the reorder decision for each position in ``histories``, with its date as ``reorder_date``.

    Lead times and spans (see :func:`collect_purchase_spans`) are aggregated to one row per SKU and joined
    before the days are exploded. The panel itself is therefore never shuffled and stays partitioned by SKU
    for downstream windows. If ``spans`` is None, no purchase is treated as in progress.

    A day with a purchase in progress or with ample stock is a 'no' regardless of its exact demand and
    volatility. ``decisions_only`` skips computing them on those days.
    """
    lead_times = collect_sourcing_by_day(sourcing, "lead_times", *LEAD_TIME_COLUMNS)
    enriched = histories.join(lead_times, SKU, "left")
    has_open_purchase = F.lit(False)
    if spans is not None:
        enriched = enriched.join(spans, SKU, "left")
        has_open_purchase = F.exists(
            "spans", lambda span: F.col("as_of").between(span["first"], span["last"])
        )
    skip_measures = (
        F.col("in_progress") | _has_ample_stock() if decisions_only else F.lit(False)
    )
    return (
        to_positions(enriched)
        .selectExpr(
            "*",
            *(
                f"try_element_at(lead_times, as_of).{name} AS {name}"
                for name in LEAD_TIME_COLUMNS
            ),
        )
        .withColumn("in_progress", has_open_purchase.eqNullSafe(True))
        .withColumn("settled", skip_measures)
        .withColumn("sales_series", F.when(~F.col("settled"), F.col("sales_series")))
        .transform(with_trimmed_demand)
        .transform(with_volatility)
        .transform(with_reorder_decision, F.col("in_progress") | F.col("settled"))
        .drop("lead_times", "spans", "settled", "sales_series", "purchasable_dates")
        .withColumnRenamed("as_of", "reorder_date")
    )


def _has_ample_stock() -> Column:
    """Check whether the lower bound on coverage exceeds the upper bound on the reorder point. Never null.

    This takes one pass over a month of sales; the exact values take four, plus two over twelve weeks.
    The bounds hold only for a SKU that is purchasable and has no negative sales.
    """
    sales = F.col("sales_series")
    mean_sales = series.let(
        series.trailing_values(sales, F.col("as_of"), rules.DEMAND_DAYS), series.mean
    )
    min_coverage = series.let(
        mean_sales, lambda mean: rules.coverage_lower_bound(F.col("be_stock"), mean)
    )
    max_safety_stock = rules.safety_stock(
        F.col("stddev_lead_time"), F.lit(rules.MAX_VOLATILITY_DAYS)
    )
    is_bounded = ~F.col("is_out") & (F.array_min(sales["values"]) >= 0)
    return (
        is_bounded
        & series.exceeds(
            min_coverage, rules.reorder_point(max_safety_stock, F.col("avg_lead_time"))
        )
    ).eqNullSafe(True)


def with_signal_flag(panel: DataFrame, chronological: bool = False) -> DataFrame:
    """Add ``is_signal``, which marks the boundary between a run of consecutive 'yes' days and a 'no'.

    By default it marks the last day of the run, the day before the buyer acted, as the reports do. With
    ``chronological`` it marks the first day, when the reorder became necessary.
    """
    adjacent_recommendation = (F.lag if chronological else F.lead)(
        "reorder_recommendation"
    ).over(sku_window("reorder_date"))
    return panel.withColumn(
        "is_signal", is_reorder_recommended() & adjacent_recommendation.eqNullSafe("no")
    )


def with_run_starts(panel: DataFrame) -> DataFrame:
    """Flag the first day of each run of 'yes' days as ``is_signal`` and add its :data:`RUN_DETAIL_COLUMNS`.

    * ``run_end_date``: the run's last day so far. ``calm_date``: the date of the 'no' that ended it, if any.
    * ``start_censored``: the run starts on the SKU's first row, so its true start may be earlier.
    * ``lead_time_is_new``: the previous row had no lead time, so an existing need may have gone undetected.
    """
    date_window = sku_window("reorder_date")
    lookahead_window = sku_window(F.desc("reorder_date")).rowsBetween(
        Window.unboundedPreceding, 0
    )

    def find_next_date(condition: Column) -> Column:
        return F.min(F.when(condition, F.col("reorder_date"))).over(lookahead_window)

    previous_recommendation = F.lag("reorder_recommendation").over(date_window)
    had_no_lead_time = F.lag(F.isnull("avg_lead_time"), 1, False).over(date_window)
    flagged = panel.withColumns(
        {
            "is_signal": is_reorder_recommended()
            & ~previous_recommendation.eqNullSafe("yes"),
            "ends_run": ~F.lead("reorder_recommendation")
            .over(date_window)
            .eqNullSafe("yes"),
            "start_censored": previous_recommendation.isNull(),
            "lead_time_is_new": F.isnotnull("avg_lead_time") & had_no_lead_time,
        }
    )
    date_exprs = {
        "run_end_date": find_next_date(F.col("ends_run")),
        "calm_date": find_next_date(~is_reorder_recommended()),
    }
    return flagged.withColumns(date_exprs).drop("ends_run")


def reorder_signals(panel: DataFrame) -> DataFrame:
    """Return the last day of each completed run of 'yes' days, with the run's start date and row count."""
    date_window = sku_window("reorder_date")
    is_run_start = (
        ~F.lag("reorder_recommendation")
        .over(date_window)
        .eqNullSafe(F.col("reorder_recommendation"))
    )
    run_start = F.last(
        F.when(F.col("starts_run"), F.struct("reorder_date", "row")), ignorenulls=True
    )
    return (
        with_signal_flag(panel)
        .withColumns(
            {"row": F.row_number().over(date_window), "starts_run": is_run_start}
        )
        .withColumn(
            "start",
            run_start.over(date_window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .filter("is_signal")
        .selectExpr(
            *("country", "sku_id", "reorder_date", "reorder_point"),
            "start.reorder_date AS run_start_date",
            "CAST(row - start.row + 1 AS bigint) AS run_rows",
        )
    )


def find_latest_reorder_block(panel: DataFrame) -> DataFrame:
    """Return the first day of each SKU's latest run of 'yes' days, falling back to the SKU's earliest day.

    A run that starts on the SKU's second day is ignored: a single 'no' at the start of the
    panel is not enough evidence that the run started there.
    """
    row_number = F.col("row")
    is_candidate = (row_number == 1) | (F.col("is_signal") & (row_number > 2))
    latest_candidate = F.max(
        F.when(
            is_candidate,
            F.struct("reorder_date", "reorder_recommendation", "reorder_point"),
        )
    )
    return (
        with_signal_flag(panel, chronological=True)
        .withColumn("row", F.row_number().over(sku_window("reorder_date")))
        .groupBy(*SKU)
        .agg(
            latest_candidate.alias("chosen"),
            F.bool_or(is_reorder_recommended()).alias("has_yes"),
        )
        .select("country", "sku_id", "chosen.*", "has_yes")
    )
