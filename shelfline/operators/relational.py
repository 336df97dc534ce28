"""General-purpose joins and aggregations that tolerate key skew."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from shelfline.functions.series import collect_daily_series
from shelfline.keys import SKU


def lookup(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join ``rows`` to a lookup ``table`` with one row per join key. The keys may be skewed in ``rows``.

    Adaptive query execution splits a skewed partition only if both join sides come directly from a shuffle.
    A ``table`` that was just aggregated by the join keys does not, so it is rebalanced first.
    """
    return rows.join(table.hint("rebalance"), list(keys), "left")


def first_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key by ``order_by``, ascending with nulls last; the other columns break ties.

    Uses an aggregation instead of a window, so each task shuffles only one row per key.
    """
    tiebreak_cols = [
        name for name in rows.columns if name not in keys and name not in order_by
    ]
    sort_key = ", ".join(
        f"{name} IS NULL, {name}" for name in [*order_by, *tiebreak_cols]
    )
    first_rows = rows.groupBy(*keys).agg(F.expr(f"min(struct({sort_key})) AS lowest"))
    return first_rows.selectExpr(
        *(name if name in keys else f"lowest.{name} AS {name}" for name in rows.columns)
    )


def outer_join_feeds(keys: Sequence[str], *feeds: DataFrame) -> DataFrame:
    """Full outer join ``feeds`` in one pre-aggregated shuffle. Rows sharing a key within a feed must be duplicates."""
    unioned = union_all(feeds)
    return unioned.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in unioned.columns if name not in keys)
    )


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def sku_days(feed: DataFrame, *fields: str | Column) -> DataFrame:
    """Deduplicate a daily feed to one row per SKU and day, partitioned by SKU.

    This takes one shuffle, which later windows and aggregations by SKU reuse; ``distinct`` followed by
    a window takes two.
    """
    return (
        feed.groupBy(*SKU)
        .agg(collect_daily_series(*fields).alias("days"))
        .select(*SKU, F.inline("days"))
    )


def sku_window(order_by: str | Column = "grass_date") -> WindowSpec:
    """Return a window partitioned by SKU, for DataFrames already reduced to one row per SKU and day."""
    return Window.partitionBy(*SKU).orderBy(order_by)


def build_label_grid(spark: SparkSession, **dimensions: Sequence) -> DataFrame:
    """Build the Cartesian product of small lists of literal labels, used as the fixed rows of a report."""
    grid = spark.range(0, 1, 1, 1)
    for name, labels in dimensions.items():
        grid = grid.withColumn(name, F.explode(F.lit(list(labels))))
    return grid.drop("id")
