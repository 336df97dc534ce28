"""Detect anomalous SKU days for buyers to review, relative to each SKU's own baseline."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.analytics.demand import day_factors
from shelfline.functions.stock import is_demand_observed
from shelfline.keys import SKU, SKU_DAY
from shelfline.operators.relational import (
    outer_join_feeds,
    sku_days,
    sku_window,
    union_all,
)
from shelfline.sources.folders import materialise
from shelfline.sources.splits import scale_shuffles_to_input

# Converts a median absolute deviation (MAD) to a standard deviation for normally distributed data.
MAD_TO_STDDEV = 1.4826


@dataclass(frozen=True)
class AnomalyCheck:
    """An observed column, its expected column, and the pattern to report when it is far above or below."""

    name: str
    observed: str
    expected: str
    above: str | None
    below: str | None
    # A ledger should reconcile exactly at any stock level. The variance of other values grows with their size.
    is_ledger: bool = False

    def miss(self) -> Column:
        transform = F.col if self.is_ledger else _anscombe_transform
        return transform(self.observed) - transform(self.expected)


ANOMALY_CHECKS = (
    AnomalyCheck("sales", "demand", "expected_demand", "sales_spike", "sales_slump"),
    # Higher stock than expected indicates a delivery, so it is not flagged.
    AnomalyCheck(
        "count",
        "stock_on_hand",
        "expected_stock",
        None,
        "unexplained_stock_loss",
        is_ledger=True,
    ),
    AnomalyCheck(
        "offer",
        "be_stock",
        "stock_on_hand",
        "offered_without_stock",
        "stock_not_offered",
    ),
)


def detect_anomalies(
    stock: DataFrame, warehouse: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Return one row per episode: a SKU's run of days with the same ``pattern`` and a score of at least ``threshold``.

    An episode starts on ``grass_date`` and has ``flagged_days`` up to ``last_date``; days that cannot
    be checked do not end it. ``observed``, ``expected`` and ``score`` (a robust z-score) come from
    its highest-scoring day.

    Expected sales are the SKU's baseline times the country's day factor, so campaigns are not
    flagged. Expected warehouse stock is the previous day's stock minus the day's sales, and expected
    shop stock is the warehouse stock. The centre and spread of each SKU's residuals are estimated
    with the median and MAD, which are robust to the outliers themselves.
    """
    sku_partition = Window.partitionBy(*SKU)
    country_day_factors = day_factors(stock, iterations=None).select(
        "country", "grass_date", "day_factor"
    )
    shop = stock.select(
        *SKU_DAY,
        "be_stock",
        F.when(is_demand_observed(), F.greatest("sales", F.lit(0.0))).alias("demand"),
        F.expr("sales + zeroifnull(flash_sales) AS sold"),
    )
    exposure = F.sum(F.when(F.isnotnull("demand"), F.col("day_factor"))).over(
        sku_partition
    )
    date_window = sku_window()
    day = F.col("grass_date")
    opening_stock = F.when(
        F.lag(day).over(date_window) == F.date_sub(day, 1),
        F.lag("stock_on_hand").over(date_window),
    )
    # Shuffle both feeds once by SKU; matching their days and every window reuse that partitioning.
    combined_feeds = union_all([shop, warehouse.select(*SKU_DAY, "stock_on_hand")])
    residuals = (
        outer_join_feeds(
            SKU_DAY, sku_days(combined_feeds, *combined_feeds.drop(*SKU_DAY).columns)
        )
        .join(F.broadcast(country_day_factors), ["country", "grass_date"], "left")
        .withColumns(
            {
                "expected_demand": F.try_divide(
                    F.sum("demand").over(sku_partition), exposure
                )
                * F.col("day_factor"),
                "expected_stock": opening_stock - F.col("sold"),
            }
        )
        .withColumns({check.name: check.miss() for check in ANOMALY_CHECKS})
        .withColumns(
            {
                f"usual_{check.name}": F.median(check.name).over(sku_partition)
                for check in ANOMALY_CHECKS
            }
        )
    )

    def score_check(check: AnomalyCheck) -> Column:
        residual = F.col(check.name)
        median_residual = F.col(f"usual_{check.name}")
        # A day that matches its expected value is never anomalous, even if the SKU usually deviates.
        excess = F.least(
            F.abs(residual), F.signum(residual) * (residual - median_residual)
        )
        # Floor the spread at 1: transformed counts have unit noise, and any ledger may be off by one.
        spread = F.greatest(
            MAD_TO_STDDEV
            * F.median(F.abs(residual - median_residual)).over(sku_partition),
            F.lit(1.0),
        )
        return F.struct(
            F.when(residual > 0, check.above).otherwise(check.below).alias("pattern"),
            F.col(check.observed).alias("observed"),
            F.col(check.expected).alias("expected"),
            (excess / spread).alias("score"),
        )

    def with_sequence_number(check: AnomalyCheck) -> Column:
        """Add ``number`` to the check's result: a running count of the SKU's days on which it could be evaluated."""
        result = F.col(f"found_{check.name}")
        return result.withField(
            "number",
            F.count(result.score).over(
                date_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )

    flagged = (
        residuals.select(
            *SKU_DAY,
            *(
                score_check(check).alias(f"found_{check.name}")
                for check in ANOMALY_CHECKS
            ),
        )
        .withColumn("findings", F.array(*map(with_sequence_number, ANOMALY_CHECKS)))
        .select(*SKU_DAY, F.inline("findings"))
        .filter((F.col("score") >= threshold) & F.isnotnull("pattern"))
    )
    with scale_shuffles_to_input(combined_feeds):
        return materialise(_episodes(flagged), "episodes")


def _episodes(flagged: DataFrame) -> DataFrame:
    """Group flagged days into episodes (gaps and islands): ``number`` minus the row number is constant within one."""
    row_number = F.row_number().over(
        Window.partitionBy(*SKU, "pattern").orderBy("number")
    )
    worst_day = F.expr(
        "max_by(struct(observed, expected, score), struct(score, grass_date)) AS worst"
    )
    date_bounds = F.min_by("grass_date", "number").alias("first_date"), F.max(
        "grass_date"
    ).alias("last_date")
    return (
        flagged.withColumn("episode", F.col("number") - row_number)
        .groupBy(*SKU, "pattern", "episode")
        .agg(worst_day, *date_bounds, F.count("*").alias("flagged_days"))
        .selectExpr(
            "country",
            "sku_id",
            "first_date AS grass_date",
            "pattern",
            "worst.*",
            "last_date",
            "flagged_days",
        )
    )


def _anscombe_transform(units: str) -> Column:
    """Apply the Anscombe transform, which stabilises the variance of counts across magnitudes."""
    return 2 * F.sqrt(F.when(F.col(units) < 0, 0.0).otherwise(F.col(units)) + 3 / 8)
