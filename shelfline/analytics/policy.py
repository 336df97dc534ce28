"""Reorder policy evaluation: simulate the policy on historical data and audit purchase requests against it."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.dates import midnight_epoch, utc_date
from shelfline.functions.purchasing import ACTIVE_REQUEST_STATUSES, RE_INBOUND
from shelfline.functions.series import exceeds, let, mean, total
from shelfline.functions.stock import (
    INTERNAL_LEAD_DAYS,
    clip_to_zero,
    zero_if_negligible,
    ceil_days,
)
from shelfline.keys import SKU
from shelfline.operators.relational import lookup
from shelfline.operators.reorder import decide_days, is_reorder_recommended

# Days of demand covered by each simulated order.
ORDER_DAYS = 28

# Schema of the simulation state carried from one day to the next.
_STATE = {
    "stock": "double",
    "on_order": "double",
    "due": "int",
    "lost": "double",
    "stock_days": "double",
    "empty_days": "bigint",
    "orders": "bigint",
}


def replay_policy(panel: DataFrame, order_days: int = ORDER_DAYS) -> DataFrame:
    """Simulate each SKU's stock and lost demand when always ordering at the reorder point, alongside actual stock.

    ``panel`` holds daily sales, stock, demand, lead time and reorder point; missing or negative values are
    treated as 0. The simulation starts from the stock in a SKU's first row and allows one open order at a
    time. Actual out-of-stock days record no sales, so their demand is imputed from ``l30d_demand``.
    """
    demand_rate = clip_to_zero("l30d_demand")
    epoch_day = F.unix_date("reorder_date")
    daily_record = F.struct(
        epoch_day.alias("number"),
        clip_to_zero("be_stock").alias("actual"),
        F.when(F.col("is_out"), demand_rate)
        .otherwise(clip_to_zero("sales") + clip_to_zero("flash_sales"))
        .alias("demand"),
        demand_rate.alias("rate"),
        clip_to_zero("reorder_point").alias("reorder_point"),
        (
            epoch_day + ceil_days(INTERNAL_LEAD_DAYS + clip_to_zero("avg_lead_time"))
        ).alias("due"),
    )

    def reorder_if_needed(state: Column, day: Column) -> Column:
        is_low_stock = ~exceeds(F.try_divide(state.stock, day.rate), day.reorder_point)
        state_after_order = _update_state(
            state, on_order=order_days * day.rate, due=day.due, orders=state.orders + 1
        )
        return F.when(
            (state.on_order == 0) & is_low_stock, state_after_order
        ).otherwise(state)

    def simulate_day(state: Column, day: Column) -> Column:
        received_units = F.when(state.due <= day.number, state.on_order).otherwise(0.0)
        balance = state.stock + received_units - day.demand
        closing_stock = zero_if_negligible(balance)
        state_after_demand = _update_state(
            state,
            stock=closing_stock,
            on_order=state.on_order - received_units,
            lost=state.lost + zero_if_negligible(-balance),
            stock_days=state.stock_days + closing_stock,
            empty_days=state.empty_days + (closing_stock == 0).cast("bigint"),
        )
        return let(
            state_after_demand,
            lambda updated_state: reorder_if_needed(updated_state, day),
        )

    first_day = F.col("days")[0]
    zero_state = F.struct(
        *(F.lit(0).cast(dtype).alias(name) for name, dtype in _STATE.items())
    )
    final_state = F.aggregate(
        "later",
        reorder_if_needed(_update_state(zero_state, stock=first_day.actual), first_day),
        simulate_day,
    )
    return (
        panel.groupBy(*SKU)
        .agg(F.sort_array(F.collect_list(daily_record)).alias("days"))
        .filter("size(days) > 1")
        .withColumn("later", F.expr("slice(days, 2, size(days))"))
        .select(*SKU, "later", F.inline(F.array(final_state)))
        .select(
            *("country", "sku_id"),
            F.size("later").cast("bigint").alias("replayed_days"),
            total(F.col("later.demand")).alias("demand_units"),
            F.col("lost").alias("lost_units"),
            "empty_days",
            (F.col("stock_days") / F.size("later")).alias("mean_stock"),
            F.size(F.filter("later.actual", lambda units: units == 0))
            .cast("bigint")
            .alias("actual_empty_days"),
            mean(F.col("later.actual")).alias("actual_mean_stock"),
            F.col("orders").alias("orders_placed"),
        )
    )


def _update_state(state: Column, **updates: Column) -> Column:
    return F.struct(*(updates.get(name, state[name]).alias(name) for name in _STATE))


def requested_units(
    requests: DataFrame, lines: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Sum ``requested_units`` per request and SKU for active requests created in ``[start_date, end_date]``."""
    in_period = (F.col("ctime") >= midnight_epoch(start_date)) & (
        F.col("ctime") < midnight_epoch(end_date + timedelta(1))
    )
    active_requests = requests.filter(
        F.col("status").isin(*ACTIVE_REQUEST_STATUSES) & in_period
    )
    purchase_lines = (
        lines.filter(~F.col("reason").eqNullSafe(RE_INBOUND))
        .distinct()
        .withColumnRenamed("pr_id", "id")
    )
    return (
        purchase_lines.join(active_requests, "id")
        .groupBy(
            F.col("request_id").alias("pr_id"), *SKU, utc_date("ctime").alias("pr_date")
        )
        .agg(F.sum("quantity").alias("requested_units"))
    )


def audit_requests(
    request_lines: DataFrame,
    histories: DataFrame,
    sourcing: DataFrame,
    spans: DataFrame,
) -> DataFrame:
    """Compare each row of :func:`requested_units` with its SKU's latest reorder decision before the request date.

    The remaining arguments are as in :func:`shelfline.operators.reorder.decide_days`. Decisions are
    computed only for the dates that a request is compared with.
    """

    def latest_position_before(pr_date: Column) -> Column:
        return F.array_max(
            F.filter("positions", lambda position: position.as_of < pr_date)
        ).withField("pr_date", pr_date)

    request_dates = request_lines.groupBy(*SKU).agg(
        F.collect_set("pr_date").alias("request_days")
    )
    advice = (
        histories.join(request_dates, SKU)
        .withColumn(
            "positions",
            F.array_compact(F.transform("request_days", latest_position_before)),
        )
        .transform(decide_days, sourcing, spans)
    )
    finding = (
        F.when(F.isnull("reorder_date"), "no_advice")
        .when(is_reorder_recommended(), "advised")
        .when(F.col("in_progress"), "already_open")
        .otherwise("ample_cover")
    )
    return lookup(request_lines, advice, [*SKU, "pr_date"]).select(
        *("country", "pr_id", "sku_id", "pr_date", "requested_units"),
        F.col("reorder_date").alias("advice_date"),
        *("coverage", "reorder_point"),
        finding.alias("finding"),
        F.expr(
            "IF(l30d_demand > 0, requested_units / l30d_demand, NULL) AS requested_days"
        ),
    )
