"""Aggregates over a partitioned Parquet feed, computed from footer statistics without scanning rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.sources.folders import Folder

# Aggregate pushdown requires the DataSource V2 Parquet reader, which is disabled by default.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def read_max_by_partition(
    folder: Folder, schema: str, partition_key: str, column: str
) -> DataFrame | None:
    """Return the ``maximum`` of ``column`` for each non-empty ``partition_key`` partition.

    Returns None if the folder is not partitioned by ``partition_key``. The DataFrame belongs to a
    separate session, so the pushdown settings do not affect other jobs.
    """
    if partition_key not in (partition_columns := folder.partition_columns()):
        return None
    # Pushdown requires grouping by all partition columns, and footers only have statistics for data columns.
    aggregates = [] if column in partition_columns else [F.max(column).alias(column)]
    feed_df = (
        _create_pushdown_session(folder.spark).read.schema(schema).parquet(folder.path)
    )
    partition_stats_df = feed_df.groupBy(*partition_columns).agg(
        F.count("*").alias("row_count"), *aggregates
    )
    return (
        partition_stats_df.filter("row_count > 0")
        .groupBy(partition_key)
        .agg(F.max(column).alias("maximum"))
    )


def _create_pushdown_session(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    for name, value in (
        spark.conf.getAll | _AGGREGATE_PUSHDOWN_SETTINGS
    ).items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session
