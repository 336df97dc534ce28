"""Salted many-to-one joins that handle skew without detecting hot keys first.

Each row on the large side is assigned one of 64 salts. The matching lookup row is replicated only for
the salts its key actually uses, so rare keys add no overhead and hot keys are spread over 64 tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The salts used by a key are stored as a bitmask in a single long.
NUM_SALTS = 64


def with_salt(df: DataFrame, *salt_cols: str | Column) -> DataFrame:
    """Add a deterministic ``salt`` hashed from ``salt_cols``, so a retried task partitions its rows identically."""
    return df.withColumn("salt", F.hash(*salt_cols).bitwiseAND(NUM_SALTS - 1))


def collect_salts() -> Column:
    """Return the aggregate expression ``salts``, a bitmask of the salts present in a group."""
    return F.expr("bit_or(shiftleft(1L, salt))").alias("salts")


def explode_salts(df: DataFrame) -> DataFrame:
    """Replicate each row once for every ``salt`` set in its ``salts`` bitmask."""
    return (
        df.withColumn("salt", F.explode(F.lit(list(range(NUM_SALTS)))))
        .filter("getbit(salts, salt) = 1")
        .drop("salts")
    )


def with_group_measures(
    df: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    salt_cols: Sequence[str],
) -> DataFrame:
    """Compute ``agg_exprs`` per group and add the results to each row. Null keys form their own group.

    Equivalent to a window partitioned by ``keys``, but avoids processing each group in a single task.
    """
    salted = with_salt(df, *salt_cols).withColumn("group_key", F.struct(*keys))
    group_aggregates = salted.groupBy("group_key").agg(*agg_exprs, collect_salts())
    return salted.join(explode_salts(group_aggregates), ["group_key", "salt"]).drop(
        "group_key", "salt"
    )


def salted_left_join(
    df: DataFrame,
    lookup_table: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
) -> DataFrame:
    """Left-join ``df`` to ``lookup_table`` on salted join keys. ``df`` is read twice."""
    salted = with_salt(df, *salt_cols)
    lookup_with_salts = lookup_table.join(
        salted.groupBy(*keys).agg(collect_salts()), list(keys)
    )
    return salted.join(explode_salts(lookup_with_salts), [*keys, "salt"], "left").drop(
        "salt"
    )
