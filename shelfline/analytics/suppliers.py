"""Supplier analytics: delivery performance, SKU sourcing history and groups of alternative suppliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.keys import SKU
from shelfline.operators.graph import connected_components
from shelfline.operators.relational import lookup, sku_window
from shelfline.operators.sourcing import deduplicate_sourcing

PERIOD_COLUMNS = ("supplier_id", "sourcing_status", "merchandiser")


def scorecard(order_lines: DataFrame) -> DataFrame:
    """Compute fill rate, actual lead time and on-time rate per supplier, from order lines with a ``supplier_id``.

    The exact median uses little memory: Spark keeps a count per distinct lead time rather than every row.
    """
    measurable = F.isnotnull("lead_days") & (F.col("confirmed_units") > 0)
    on_time = (F.col("lead_days") <= F.col("planned_days")).cast("int")
    return (
        order_lines.filter("supplier_id IS NOT NULL")
        .groupBy("country", "supplier_id")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            F.count("*").alias("line_count"),
            F.count("lead_days").alias("delivered_lines"),
            F.avg("lead_days").alias("mean_lead_days"),
            F.median("lead_days").alias("median_lead_days"),
            F.try_divide(
                F.sum(F.when(measurable, F.col("received_units"))),
                F.sum(F.when(measurable, F.col("confirmed_units"))),
            ).alias("fill_rate"),
            F.count(on_time).alias("planned_lines"),
            F.avg(on_time).alias("on_time_rate"),
        )
    )


def sourcing_periods(sourcing: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each SKU's supplier, sourcing status and merchandiser.

    ``valid_to`` is exclusive, and null for the current period.
    """
    window = sku_window()
    attributes = F.struct(*PERIOD_COLUMNS)
    remaining_days = (
        F.count("*").over(Window.partitionBy(*SKU)) - F.row_number().over(window) + 1
    )
    return (
        deduplicate_sourcing(sourcing, *PERIOD_COLUMNS)
        .withColumns(
            {
                "changed": ~attributes.eqNullSafe(F.lag(attributes).over(window)),
                "days_left": remaining_days,
            }
        )
        .filter("changed")
        .select(
            "country",
            "sku_id",
            F.col("grass_date").alias("valid_from"),
            F.lead("grass_date").over(window).alias("valid_to"),
            F.row_number().over(window).alias("period_number"),
            *PERIOD_COLUMNS,
            (F.col("days_left") - F.lead("days_left", 1, 0).over(window)).alias(
                "observed_days"
            ),
        )
    )


def sourcing_groups(supplier_master: DataFrame, supplier_skus: DataFrame) -> DataFrame:
    """Group the suppliers in each country that share a SKU, directly or transitively.

    Each supplier of a SKU is linked only to that SKU's lowest supplier ID. This gives the same connected
    components as linking all pairs, with at most one edge per supplier-SKU link.
    """
    suppliers = supplier_master.select("supplier_id", "country")
    links = (
        supplier_skus.select("sku_id", "supplier_id")
        .distinct()
        .join(suppliers, "supplier_id")
    )
    sku_stats = links.groupBy(*SKU).agg(
        F.min("supplier_id").alias("low"), F.count("*").alias("sources")
    )
    edges = (
        lookup(links, sku_stats, SKU)
        .filter("supplier_id > low")
        .selectExpr("supplier_id AS high", "low")
    )
    components = connected_components(edges).withColumnRenamed("node", "supplier_id")
    sku_counts = sku_stats.groupBy(F.col("low").alias("supplier_id")).agg(
        F.count("*").alias("led_skus"),
        F.count_if(F.col("sources") == 1).alias("sole_source_skus"),
    )
    members = (
        suppliers.join(components, "supplier_id", "left")
        .join(sku_counts, "supplier_id", "left")
        .fillna(0, ["led_skus", "sole_source_skus"])
        .withColumn("group_id", F.coalesce("root", "supplier_id"))
    )
    group_stats = members.groupBy("group_id").agg(
        F.count("*").alias("group_suppliers"), F.sum("led_skus").alias("group_skus")
    )
    return lookup(members, group_stats, ["group_id"]).select(
        "supplier_id",
        "country",
        "group_id",
        "group_suppliers",
        "group_skus",
        "sole_source_skus",
    )
