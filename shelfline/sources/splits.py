"""Input split and shuffle partition sizing for the daily feeds.

Spark sizes tasks by compressed bytes. A feed row takes a few bytes in Parquet but over a hundred in
a sort or hash table, so a default-sized task would need gigabytes of memory.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext, suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shelfline.session import overridden

# About a million feed rows. Override per session with ``SPLIT_SETTING``.
SPLIT_BYTES = 4 << 20
SPLIT_SETTING = "spark.shelfline.splitBytes"

# Approximate ratio of a feed row's shuffle size to its Parquet size.
_SHUFFLE_EXPANSION_FACTOR = 4


def get_split_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(SPLIT_SETTING, str(SPLIT_BYTES)))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, based on its input files."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def read_in_small_splits(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Return the table or stream opened by ``read_fn`` as a DataFrame in ``spark``, with one small split per task.

    Spark splits files at execution time, using the settings of the session that opened them. The files
    are therefore opened in a cloned session, leaving the split size of the caller's other reads unchanged.
    A Parquet row group is never split.
    """
    df = read_fn(spark)
    split_bytes = get_split_bytes(spark)
    is_small = (
        not df.isStreaming
        and estimate_size_bytes(df)
        <= split_bytes * spark.sparkContext.defaultParallelism
    )
    if is_small or spark._jconf.filesMaxPartitionBytes() <= split_bytes:
        return df
    scan_session = _clone_session(spark)
    scan_session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    scan_session.conf.set("spark.sql.files.openCostInBytes", split_bytes // 64)
    view_name = f"shelfline_scan_{uuid.uuid4().hex}"
    read_fn(scan_session).createGlobalTempView(view_name)
    try:
        qualified_name = f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        return (
            spark.readStream.table(qualified_name)
            if df.isStreaming
            else spark.table(qualified_name)
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def scale_shuffles_to_input(feed_df: DataFrame) -> AbstractContextManager:
    """Return a context manager that uses a shuffle partition per split of ``feed_df``, coalescing only small ones."""
    return override_shuffle_partitions(
        feed_df.sparkSession, feed_df.rdd.getNumPartitions()
    )


def override_shuffle_partitions(
    spark: SparkSession, num_partitions: int
) -> AbstractContextManager:
    """Like :func:`scale_shuffles_to_input`, for an explicit ``num_partitions``. A no-op up to one partition per core."""
    if num_partitions <= spark.sparkContext.defaultParallelism:
        return nullcontext()
    split_bytes = get_split_bytes(spark)
    settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": max(
            num_partitions, spark._jconf.numShufflePartitions()
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": min(
            _SHUFFLE_EXPANSION_FACTOR * split_bytes,
            _get_advisory_partition_bytes(spark),
        ),
    }
    return overridden(spark, {name: str(value) for name, value in settings.items()})


def _get_advisory_partition_bytes(spark: SparkSession) -> int:
    size_string = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        size_string
    )


def _clone_session(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # Static configs cannot be set on a session, but they are application-wide and so already shared.
        with suppress(AnalysisException):
            session.conf.set(name, value)
    session.catalog.setCurrentCatalog(spark.catalog.currentCatalog())
    return session
