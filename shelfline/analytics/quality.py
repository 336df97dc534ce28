"""Data quality checks on the source tables, to run before building reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.dates import date_array, on_dates
from shelfline.functions.stock import is_out, is_own_stock
from shelfline.keys import ORDER_LINE, SKU_DAY
from shelfline.operators.relational import (
    outer_join_feeds,
    build_label_grid,
    lookup,
    union_all,
)


def feed_readiness(
    stock: DataFrame,
    warehouse: DataFrame,
    latest_dates: DataFrame,
    dates: Sequence[date],
    expected_countries: Sequence[str],
) -> DataFrame:
    """Flag each country and date with no own-stock SKU in both feeds, and include the latest stock feed date."""
    date_filter = on_dates("grass_date", dates)
    ready_df = (
        stock.filter(date_filter & is_own_stock())
        .select(*SKU_DAY)
        .distinct()
        .join(
            warehouse.filter(date_filter).select(*SKU_DAY).distinct(),
            SKU_DAY,
            "left_semi",
        )
        .groupBy("country")
        .agg(F.collect_set("grass_date").alias("ready_dates"))
    )
    latest_df = latest_dates.withColumnRenamed("latest_date", "latest_stock_date")
    return (
        outer_join_feeds(
            ["country"],
            build_label_grid(stock.sparkSession, country=expected_countries),
            latest_df,
            ready_df,
        )
        .withColumn("as_of", F.explode(date_array(dates)))
        .withColumn(
            "is_empty", F.expr("array_contains(ready_dates, as_of) IS NOT TRUE")
        )
        .select("country", "as_of", "is_empty", "latest_stock_date")
    )


def stock_validation_error() -> Column:
    """Return the first validation rule that a stock row fails, or null if the row is valid."""
    sales = F.col("sales")
    marker = F.col("real_sales")
    marker_is_number = marker.rlike(r"\A[0-9]+\z")
    return (
        F.when(~F.col("sku_id").rlike(r"\A[0-9]+_[0-9]+\z"), "bad_key")
        .when(sales.isNull() | marker.isNull() | F.isnull("be_stock"), "missing_value")
        .when(F.least("sales", "flash_sales", "be_stock") < 0, "negative_value")
        .when(~is_out() & ~marker_is_number, "bad_marker")
        .when(is_out() & (sales > 0), "sold_while_unavailable")
        .when(
            marker_is_number & (marker.try_cast("double") != sales), "marker_mismatch"
        )
    )


def audit_purchase_records(
    requests: DataFrame, lines: DataFrame, orders: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Find documents that the purchase chain joins would silently drop, or that predate their parent."""
    line_counts = (
        lines.distinct()
        .groupBy(F.col("pr_id").alias("id"))
        .agg(F.count("*").alias("line_count"))
    )
    request_violations = _rule_violations(
        requests.select("id", "request_id").join(line_counts, "id", "full"),
        {
            "request_without_lines": "line_count IS NULL",
            "line_without_request": "request_id IS NULL",
        },
        document="coalesce(request_id, CAST(id AS string))",
        records="coalesce(line_count, 1)",
    )
    order_violations = _rule_violations(
        orders.select("order_id", "request_id", "ctime")
        .distinct()
        .join(
            requests.selectExpr("request_id", "ctime AS request_time"),
            "request_id",
            "left",
        ),
        {
            "order_without_request": "request_time IS NULL",
            "order_before_request": "ctime < request_time",
        },
        document="order_id",
    )
    order_times = orders.groupBy("order_id").agg(F.min("ctime").alias("order_time"))
    ordered_skus = orders.selectExpr(
        "order_id", "explode(sku_lines.sku_id) AS sku_id"
    ).distinct()
    receipt_violations = _rule_violations(
        receipts.distinct()
        .transform(lookup, order_times, ["order_id"])
        .transform(
            lookup, ordered_skus.withColumn("was_ordered", F.lit(True)), ORDER_LINE
        ),
        {
            "receipt_without_order": "order_time IS NULL",
            "receipt_before_order": "inbound_time < order_time",
            "receipt_not_ordered": "order_time IS NOT NULL AND was_ordered IS NULL",
        },
        document="inbound_id",
    )
    return (
        union_all([request_violations, order_violations, receipt_violations])
        .groupBy("problem", "document_id")
        .agg(F.sum("records").alias("records"))
    )


def _rule_violations(
    df: DataFrame, rules: Mapping[str, str], document: str, records: str = "1"
) -> DataFrame:
    """Return one row per input row and violated rule. ``rules`` maps problem names to SQL failure conditions."""
    problems = F.array(
        *(F.when(F.expr(condition), problem) for problem, condition in rules.items())
    )
    return df.select(
        F.explode(problems).alias("problem"),
        F.expr(document).alias("document_id"),
        F.expr(records).alias("records"),
    ).filter("problem IS NOT NULL")
