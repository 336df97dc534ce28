"""Plans for the replenishment tracker and its two lead-time tables.

``decisions`` has one row per SKU with a reorder decision from four weeks ago. The daily job reads
that date's rows from a saved snapshot; a standalone report computes only the part it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.keys import SKU, SKU_AS_OF
from shelfline.operators import lead_times, tracker
from shelfline.operators.availability import select_as_of_rows
from shelfline.operators.reorder import (
    RUN_DETAIL_COLUMNS,
    reorder_panel,
    with_run_starts,
    with_signal_flag,
)
from shelfline.operators.reports import DESCRIPTION_COLUMNS, as_reported
from shelfline.operators.sourcing import get_latest_supplier_lead_times
from shelfline.plans.inputs import RunInputs
from shelfline.plans.snapshot import build_reorder_advice, sourced, with_description
from shelfline.sources.folders import materialise

DECISION_COLUMNS = (
    *("country", "sku_id", *DESCRIPTION_COLUMNS),
    *("reorder_recommendation", "be_stock", "coverage", "reorder_point"),
)
STATUS_COLUMNS = (
    *("avg_lead_time", "cogs", "purchasable", "forecast_yesterday", "item_price"),
    *("rop_to_oos", "previous_date_oos", "total_90d_sales", "cancelled_pr_po"),
)
FOLLOW_UP_COLUMNS = (
    *(
        "lead_time_rop_to_pr",
        "lead_time_pr_to_po",
        "lead_time_po_to_inbound",
        "lead_time_rop_to_inbound",
    ),
    *("coverage_at_rop", "coverage_at_pr", "fulfilment"),
)
SIGNAL_LABELS = (*lead_times.SUPPLIER_COLUMNS, *lead_times.REQUEST_LABELS)


def panel(
    inputs: RunInputs, decisions_only: bool = False, skus: DataFrame | None = None
) -> DataFrame:
    """Compute the daily reorder decision for ``skus`` (default: all SKUs) over the last 56 days."""
    start_date = inputs.calendar.panel_start
    end_date = inputs.calendar.yesterday
    return reorder_panel(
        inputs.stock_history,
        inputs.sourcing,
        inputs.chain,
        start_date,
        end_date,
        decisions_only,
        skus,
    )


def select_tracked_skus(inputs: RunInputs, labelled: bool = False) -> DataFrame:
    """Return the tracked SKUs, with their supplier, cluster and purchase type if ``labelled``.

    The selection depends on only two days of the feeds, so no history is read.
    """
    dates = [inputs.calendar.four_weeks_ago]
    listed_skus = select_as_of_rows(inputs.stock, dates).select(*SKU_AS_OF).distinct()
    sourced_skus = sourced(
        listed_skus, inputs, dates, ["sourcing_status", *lead_times.SUPPLIER_COLUMNS]
    )
    tracked_skus = tracker.filter_actively_sourced(
        sourced_skus, inputs.sourcing, inputs.calendar
    )
    return (
        as_reported(with_description(tracked_skus, inputs))
        if labelled
        else tracked_skus
    )


def build_past_decisions(inputs: RunInputs, described: bool = False) -> DataFrame:
    """Compute the reorder decisions from four weeks ago, sharing the stock history shuffle with downstream steps."""
    return build_reorder_advice(
        inputs.with_shared_stock(), [inputs.calendar.four_weeks_ago], described
    )


def build_stock_status(inputs: RunInputs, decisions: DataFrame) -> DataFrame:
    """Filter decisions to actively sourced SKUs and add their stock status since the decision date."""
    return (
        tracker.filter_actively_sourced(decisions, inputs.sourcing, inputs.calendar)
        .join(inputs.stock_days, SKU, "left")
        .transform(tracker.with_stock_status, inputs.calendar)
    )


def build_sku_status(inputs: RunInputs, decisions: DataFrame) -> DataFrame:
    """Extend :func:`build_stock_status` with each SKU's current cost, price and cancellations."""
    return tracker.with_current_terms(
        build_stock_status(inputs, decisions),
        inputs.extract("cost"),
        inputs.catalog,
        inputs.chain,
        inputs.calendar,
    )


def build_sku_tracker(inputs: RunInputs, decisions: DataFrame) -> DataFrame:
    """Build one row per tracked SKU, covering its decision four weeks ago through yesterday, with both dates."""
    calendar = inputs.calendar
    return (
        build_sku_status(inputs, decisions.selectExpr(*DECISION_COLUMNS))
        .transform(tracker.with_follow_up, inputs.chain, calendar)
        .selectExpr(*DECISION_COLUMNS, *STATUS_COLUMNS, *FOLLOW_UP_COLUMNS)
        .withColumns(
            {
                "decision_date": F.lit(calendar.four_weeks_ago),
                "report_date": F.lit(calendar.yesterday),
            }
        )
    )


def build_matched_signals(inputs: RunInputs, tracked_skus: DataFrame) -> DataFrame:
    """Match each reorder signal of ``tracked_skus`` to the first active purchase request that followed it."""
    decisions, requests = _build_panel_and_requests(inputs, tracked_skus)
    return lead_times.match_signals(with_signal_flag(decisions), requests)


def build_matched_runs(inputs: RunInputs, tracked_skus: DataFrame) -> DataFrame:
    """Match the first day of each signal run to a request. A run is ``lapsed`` if a 'no' decision preceded the request."""
    decisions, requests = _build_panel_and_requests(inputs, tracked_skus)
    matched_runs = lead_times.match_signals(
        with_run_starts(decisions), requests, RUN_DETAIL_COLUMNS
    )
    return matched_runs.withColumn(
        "lapsed", F.expr("(calm_date < pr_date) <=> true")
    ).drop("calm_date")


def _build_panel_and_requests(
    inputs: RunInputs, tracked_skus: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the decision panel and daily requests. The panel skips SKUs with no request, since they cannot match."""
    requests = lead_times.collect_daily_requests(inputs.chain, inputs.calendar)
    requested_skus = materialise(
        tracked_skus.select(*SKU).join(requests, SKU, "left_semi"), "requested-skus"
    )
    return panel(inputs, decisions_only=True, skus=requested_skus), requests


def build_labelled_signals(inputs: RunInputs, tracked_skus: DataFrame) -> DataFrame:
    """Materialise :func:`build_matched_signals` with the lead-time tables' grouping columns, so both tables reuse it."""
    return materialise(
        build_matched_signals(inputs, tracked_skus).join(
            tracked_skus.select(*SKU, *SIGNAL_LABELS), SKU
        ),
        "signals",
    )


def build_receipt_table(inputs: RunInputs, signals: DataFrame) -> DataFrame:
    return lead_times.compute_receipt_lead_times(
        signals, get_latest_supplier_lead_times(inputs.sourcing), inputs.calendar
    )
