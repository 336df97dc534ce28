"""Weekly rolling forecast origins, used to build training examples from each SKU's full history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.series import collect_daily_series
from shelfline.keys import SKU
from shelfline.operators.relational import sku_window

HORIZON_DAYS = 7


def build_weekly_origins(
    stock: DataFrame, fields: Sequence[str | Column], cutoff: date, lookback_weeks: int
) -> DataFrame:
    """Return one row per SKU and ``origin``, with its lookback (``before``) and horizon (``after``) daily records.

    Data after ``cutoff`` is excluded. The origins are ``cutoff`` and every earlier date on the same
    weekday for which the SKU has data in the following week. Each row up to ``cutoff`` therefore falls
    in the horizon of exactly one origin, regardless of its age. The history is shuffled once.
    """
    weeks_back = F.zeroifnull(
        F.floor(F.datediff(F.lit(cutoff), "day.grass_date") / HORIZON_DAYS) + 1
    ).cast("int")
    lookback_window = sku_window("weeks_back").rangeBetween(1, lookback_weeks)
    return (
        stock.filter(F.col("grass_date") <= cutoff)
        .groupBy(*SKU)
        .agg(collect_daily_series(*fields).alias("days"))
        .selectExpr(*SKU, "explode(array_append(days, NULL)) AS day")
        .groupBy(*SKU, weeks_back.alias("weeks_back"))
        .agg(F.collect_list("day").alias("after"))
        .select(
            *SKU,
            F.date_sub(F.lit(cutoff), HORIZON_DAYS * F.col("weeks_back")).alias(
                "origin"
            ),
            F.sort_array(
                F.flatten(F.collect_list("after").over(lookback_window))
            ).alias("before"),
            "after",
        )
    )
