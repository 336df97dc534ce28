"""Component queries of the replenishment tracker, which reports the outcome of reorder decisions from four weeks ago."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfline.keys import SKU
from shelfline.operators import availability
from shelfline.operators.chain import fulfilment
from shelfline.operators.lead_times import DOCUMENT_COLUMNS, REQUEST_MEASURES
from shelfline.operators.reorder import is_reorder_recommended
from shelfline.operators.tracker import with_follow_up
from shelfline.plans import tracking
from shelfline.queries.arguments import RUN_DATE, load_run_inputs

_MATCH_COLUMNS = (
    "country",
    "sku_id",
    "reorder_date",
    *DOCUMENT_COLUMNS,
    *REQUEST_MEASURES,
)


def stockout_onsets(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the days in the last four weeks on which a SKU went from purchasable to out of stock."""
    inputs = load_run_inputs(spark, data_dir, run_date)
    return availability.find_stockout_onsets(
        inputs.stock_history, inputs.calendar.four_weeks_ago
    )


def order_fulfilment(
    spark: SparkSession, data_dir: str, count_lines_once: bool = False
) -> DataFrame:
    """Compare received and requested units for every SKU, request and order with a receipt."""
    return fulfilment(
        load_run_inputs(spark, data_dir, RUN_DATE).chain, count_lines_once
    )


def reorder_follow_up(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the time to request, order and receipt for SKUs recommended for reorder four weeks ago."""
    inputs = load_run_inputs(spark, data_dir, run_date).with_shared_chain()
    return (
        tracking.build_past_decisions(inputs)
        .filter(is_reorder_recommended())
        .join(inputs.stock_days, SKU, "left")
        .transform(with_follow_up, inputs.chain, inputs.calendar)
        .select("country", "sku_id", "pr_id", "order_id", *tracking.FOLLOW_UP_COLUMNS)
    )


def tracked_sku_status(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each tracked SKU's current status: availability, days to stockout, cost, price and 90-day sales."""
    inputs = load_run_inputs(spark, data_dir, run_date).with_shared_chain()
    status_df = tracking.build_sku_status(inputs, tracking.build_past_decisions(inputs))
    return status_df.select("country", "sku_id", *tracking.STATUS_COLUMNS)


def signal_to_request(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Match each tracked SKU's reorder signals to the first active request raised on or after the signal date."""
    inputs = load_run_inputs(spark, data_dir, run_date).with_shared_chain()
    return tracking.build_matched_signals(
        inputs, tracking.select_tracked_skus(inputs)
    ).select(*_MATCH_COLUMNS)


def reorder_reaction_times(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Like :func:`signal_to_request`, but measure buyers' response time from the first day of each reorder streak.

    A signal is dated the last day before a purchase began, so measuring from it understates the delay.
    Three flags mark streaks to exclude from averages: ``start_censored`` (the streak may predate the
    data), ``lead_time_is_new`` (it only appeared once a lead time became available) and ``lapsed``
    (it ended before the request was raised).
    """
    inputs = load_run_inputs(spark, data_dir, run_date).with_shared_chain()
    streaks_df = tracking.build_matched_runs(
        inputs, tracking.select_tracked_skus(inputs)
    )
    return streaks_df.select(
        *_MATCH_COLUMNS, "run_end_date", "start_censored", "lead_time_is_new", "lapsed"
    )
