"""Per-country summary sheets and the two regional summaries that compare countries.

Summaries are computed in long format as cells: one row per ``block`` and ``metric``, with its ``metric_value``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.stock import (
    ACTIVELY_SOURCED,
    STOCKOUT_CAUSES,
    availability_state,
)
from shelfline.operators.relational import build_label_grid
from shelfline.operators.reorder import is_reorder_recommended
from shelfline.run_calendar import RunCalendar

# Country column order in the regional summaries.
REGION_COUNTRIES = ("MY", "TH", "TW", "ID", "VN", "PH")

AVAILABILITY_BLOCKS = ("two_weeks_ago", "yesterday", "demand_weighted")
AVAILABILITY_METRICS = ("total", "purchasable", "others", *STOCKOUT_CAUSES)
# Breakdown of 'others' on the country sheets: SKUs that are unavailable but not on any action list.
OTHER_REASONS = (
    "sourcing_status_1",
    "sourcing_status_2",
    "sourcing_status_3",
    "sourcing_status_other",
    "negative_stock",
    "no_sales_history",
)

REPLENISHMENT_BLOCKS = ("tracker",)
REPLENISHMENT_COUNTS = (
    "tracked",
    "hit_reorder_point",
    "requested",
    "ordered",
    "received",
    "not_requested",
    "out_of_stock",
)
# Maps each mean metric to the tracker column it averages.
REPLENISHMENT_MEANS = {
    "mean_rop_to_pr": "lead_time_rop_to_pr",
    "mean_pr_to_po": "lead_time_pr_to_po",
    "mean_po_to_inbound": "lead_time_po_to_inbound",
    "mean_rop_to_oos": "rop_to_oos",
    "mean_fulfilment": "fulfilment",
}
REPLENISHMENT_METRICS = (*REPLENISHMENT_COUNTS, *REPLENISHMENT_MEANS)

ALL_CLUSTERS = "(all)"
NO_CLUSTER = "(none)"


def select_summary_periods(snapshot: DataFrame, calendar: RunCalendar) -> DataFrame:
    """Filter the snapshot to the summary dates and label each row's ``period`` as 'two_weeks_ago' or 'yesterday'."""
    as_of = F.col("as_of")
    return snapshot.filter(
        as_of.isin(calendar.two_weeks_ago, calendar.yesterday)
    ).withColumn(
        "period",
        F.when(as_of == calendar.yesterday, "yesterday").otherwise("two_weeks_ago"),
    )


def compute_availability_cells(
    periods: DataFrame, group_cols: Sequence[str] = ("country",)
) -> DataFrame:
    """Count SKUs by availability state in each period, and add a demand-weighted block for yesterday."""
    period = F.col("period")
    state = F.col("state")
    status = F.col("sourcing_status")
    other_reason = (
        F.when(
            status.isin(1, 2, 3),
            F.concat(F.lit("sourcing_status_"), status.cast("string")),
        )
        .when(status != ACTIVELY_SOURCED, "sourcing_status_other")
        .when(F.col("stock_on_hand") < 0, "negative_stock")
        .otherwise("no_sales_history")
    )
    blocks = F.when(
        period == "yesterday", F.array(period, F.lit("demand_weighted"))
    ).otherwise(F.array(period))
    weight = F.when(
        F.col("block") == "demand_weighted", F.zeroifnull("l30d_demand")
    ).otherwise(1.0)
    metrics = [*AVAILABILITY_METRICS, *OTHER_REASONS]
    return (
        periods.withColumn("state", availability_state())
        .withColumn("block", F.explode(blocks))
        .withColumns(
            {"reason": F.when(state == "others", other_reason), "weight": weight}
        )
        .groupBy(*group_cols, "block")
        .agg(
            *(
                F.expr(
                    f"sum(IF('{name}' IN ('total', state, reason), weight, 0)) AS {name}"
                )
                for name in metrics
            )
        )
        .unpivot([*group_cols, "block"], metrics, "metric", "metric_value")
    )


def compute_replenishment_cells(
    tracker: DataFrame, group_cols: Sequence[str] = ("country",)
) -> DataFrame:
    """Compute purchase funnel counts, mean lead times and mean fulfilment for SKUs that hit their reorder point."""
    needs_reorder = is_reorder_recommended()
    measures = {
        "tracked": F.count("*"),
        "hit_reorder_point": F.count_if(needs_reorder),
        "requested": F.count_if(needs_reorder & F.isnotnull("lead_time_rop_to_pr")),
        "ordered": F.count_if(needs_reorder & F.isnotnull("lead_time_pr_to_po")),
        "received": F.count_if(needs_reorder & F.isnotnull("lead_time_po_to_inbound")),
        "not_requested": F.count_if(needs_reorder & F.isnull("lead_time_rop_to_pr")),
        "out_of_stock": F.count_if(needs_reorder & (F.col("purchasable") == "n")),
        **{
            name: F.avg(F.when(needs_reorder, F.col(column)))
            for name, column in REPLENISHMENT_MEANS.items()
        },
    }
    return (
        tracker.groupBy(*group_cols, F.lit("tracker").alias("block"))
        .agg(
            *(measure.cast("double").alias(name) for name, measure in measures.items())
        )
        .unpivot([*group_cols, "block"], list(measures), "metric", "metric_value")
    )


def summarise_regional_availability(
    periods: DataFrame, countries: Sequence[str] = REGION_COUNTRIES
) -> DataFrame:
    """Summarise availability and stockout causes, with one ``value_<country>`` column per country."""
    return _pivot_by_country(
        compute_availability_cells(periods),
        AVAILABILITY_BLOCKS,
        AVAILABILITY_METRICS,
        countries,
    )


def summarise_regional_replenishment(
    tracker: DataFrame, countries: Sequence[str] = REGION_COUNTRIES
) -> DataFrame:
    """Summarise the outcomes of reorder decisions, with one ``value_<country>`` column per country."""
    return _pivot_by_country(
        compute_replenishment_cells(tracker),
        REPLENISHMENT_BLOCKS,
        REPLENISHMENT_METRICS,
        countries,
    )


def unpivot_summary(
    summary: DataFrame, countries: Sequence[str] = REGION_COUNTRIES
) -> DataFrame:
    """Unpivot a regional summary from one column per country to one row per cell."""
    renamed = summary.withColumnsRenamed(
        {_value_column(country): country for country in countries}
    )
    id_cols = [name for name in renamed.columns if name not in countries]
    return renamed.unpivot(id_cols, list(countries), "country", "metric_value")


def country_sheets(periods: DataFrame, tracker: DataFrame) -> DataFrame:
    """Build each country's availability and replenishment sheets, overall and per category cluster.

    ``line`` is the row order within a sheet. ``share`` is the fraction of all SKUs on the availability
    sheet, and the fraction of tracked SKUs for the count metrics on the replenishment sheet.
    """
    group_cols = ["country", "cat_cluster"]
    clusters = F.explode(
        F.array(F.lit(ALL_CLUSTERS), F.coalesce("cat_cluster", F.lit(NO_CLUSTER)))
    )
    metric = F.col("metric")
    value = F.col("metric_value")

    def build_sheet(
        name: str,
        cells: DataFrame,
        ordered_metrics: Sequence[str],
        share_metrics: Sequence[str],
    ) -> DataFrame:
        total = F.max(F.when(metric == ordered_metrics[0], value)).over(
            Window.partitionBy(*group_cols, "block")
        )
        return cells.select(
            "country",
            F.lit(name).alias("sheet"),
            "block",
            "cat_cluster",
            F.array_position(F.lit(list(ordered_metrics)), metric)
            .cast("int")
            .alias("line"),
            metric,
            value,
            F.when(metric.isin(*share_metrics), F.try_divide(value, total)).alias(
                "share"
            ),
        )

    availability = compute_availability_cells(
        periods.withColumn("cat_cluster", clusters), group_cols
    ).filter(metric != "others")
    availability_metrics = ("total", "purchasable", *OTHER_REASONS, *STOCKOUT_CAUSES)
    replenishment = compute_replenishment_cells(
        tracker.withColumn("cat_cluster", clusters), group_cols
    )
    return build_sheet(
        "availability", availability, availability_metrics, availability_metrics
    ).unionByName(
        build_sheet(
            "replenishment", replenishment, REPLENISHMENT_METRICS, REPLENISHMENT_COUNTS
        )
    )


def _value_column(country: str) -> str:
    return f"value_{country.lower()}"


def _pivot_by_country(
    cells: DataFrame,
    blocks: Sequence[str],
    metrics: Sequence[str],
    countries: Sequence[str],
) -> DataFrame:
    """Pivot cells by country onto a fixed set of rows; a country with no data gets an all-null column."""
    label_grid = build_label_grid(cells.sparkSession, block=blocks, metric=metrics)
    agg_exprs = (
        F.max(F.when(F.col("country") == country, F.col("metric_value"))).alias(
            _value_column(country)
        )
        for country in countries
    )
    return (
        cells.filter(F.col("metric").isin(*metrics))
        .unionByName(label_grid, allowMissingColumns=True)
        .groupBy("block", "metric")
        .agg(*agg_exprs)
    )
