"""Ranks and running totals over groups too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.sources.folders import materialise


def with_running_totals(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], value_col: str
) -> DataFrame:
    """Add ``rank`` and the ``running_total`` and ``group_total`` of ``value_col``. ``order_by`` must have no ties.

    A window over the group would sort a whole country in one task. Instead, rows are range-partitioned,
    ranked within each partition and offset by the totals of the preceding partitions. Range boundaries
    are sampled and may change on recomputation, so the partitioned data is materialised before reuse.
    """
    partitioned = materialise(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "range", F.spark_partition_id()
        ),
        "ranges",
    )
    group_window = Window.partitionBy(*group_cols)
    offset_window = group_window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy(*group_cols, "range")
        .agg(F.count("*").alias("size"), F.sum(value_col).alias("subtotal"))
        .select(
            *group_cols,
            "range",
            F.zeroifnull(F.sum("size").over(offset_window)).alias("rank"),
            F.zeroifnull(F.sum("subtotal").over(offset_window)).alias("running_total"),
            F.sum("subtotal").over(group_window).alias("group_total"),
        )
    )
    running_window = (
        Window.partitionBy(*group_cols, "range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(offsets, [*group_cols, "range"])
        .withColumns(
            {
                "rank": F.col("rank") + F.row_number().over(running_window),
                "running_total": F.col("running_total")
                + F.sum(value_col).over(running_window),
            }
        )
        .drop("range")
    )
