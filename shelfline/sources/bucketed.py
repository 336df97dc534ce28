"""Store a daily feed bucketed by SKU so that downstream aggregations and joins by SKU avoid shuffling it."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.keys import SKU
from shelfline.sources.catalog import CatalogTable, to_sql_literal
from shelfline.sources.splits import estimate_size_bytes
from shelfline.sources.stored import SCHEMA_FILE, PartitionedTable

# Minimum bucket size, unless smaller buckets are needed to keep all cores busy.
MIN_BUCKET_BYTES = 1 << 20

_BUCKETS_FILE = "_buckets"


def estimate_bucket_count(feed_df: DataFrame) -> int:
    """Return a bucket count equal to the number of shuffle partitions, or lower for a small feed."""
    spark = feed_df.sparkSession
    target_buckets = max(
        estimate_size_bytes(feed_df) // MIN_BUCKET_BYTES,
        spark.sparkContext.defaultParallelism,
    )
    return min(target_buckets, spark._jconf.numShufflePartitions())


class BucketedFeed(PartitionedTable):
    """A table of daily SKU rows, partitioned by country and bucketed by the full SKU key.

    The files have two extra columns. ``sku_country`` is a copy of the country, because a partition
    column cannot also be a bucket column. Rows are deduplicated so that duplicates do not skew bucket
    sizes, and ``delivered`` sums to the row count before deduplication.

    Spark only reads bucketing metadata from its catalog. The folder is therefore registered as an
    external table while in use, and a later session needs only the folder.
    """

    @property
    def buckets(self) -> int:
        """The number of buckets, or 0 if the feed was saved without bucketing."""
        return (
            int(self.folder.read_text(_BUCKETS_FILE))
            if self.folder.contains(_BUCKETS_FILE)
            else 0
        )

    def save(
        self, feed_df: DataFrame, countries: Collection[str], buckets: int
    ) -> None:
        """Overwrite the rows for ``countries``. The first save fixes the number of ``buckets``; 0 disables bucketing."""
        packed_df = _pack_by_sku(feed_df)
        if buckets and not self.folder.contains(SCHEMA_FILE):
            self._claim(_unpack_rows(packed_df))
            self.folder.write_text(_BUCKETS_FILE, str(buckets))
        if not self.buckets:
            self.replace(feed_df, compact=False, country=countries)
            return
        # If the bucket count equals the shuffle partition count, the rows are already in place and Spark skips this shuffle.
        repartitioned_df = packed_df.repartition(self.buckets, *SKU)
        # Sort the packed SKUs into file order, so neither the writer nor readers have to sort the daily rows.
        sorted_df = repartitioned_df.sortWithinPartitions(
            "country", F.pmod(F.hash(*SKU), F.lit(self.buckets)), "sku_id"
        )
        with self._declared_in_catalog() as table:
            table.replace(_unpack_rows(sorted_df), countries, compact=False)

    @contextmanager
    def opened(self, countries: Collection[str]) -> Iterator[DataFrame]:
        """Yield the rows for ``countries`` with their SKU bucketing visible to Spark, valid within the ``with`` block."""
        if not self.buckets:
            yield self.read(country=countries)
            return
        with self._declared_in_catalog() as table:
            df = table.read().filter(F.col("country").isin(*countries))
            yield df.withColumn("country", F.col("sku_country")).drop(
                "sku_country", "delivered"
            )

    @contextmanager
    def _declared_in_catalog(self) -> Iterator[CatalogTable]:
        spark = self.folder.spark
        table = CatalogTable(spark, f"shelfline_feed_{uuid.uuid4().hex}")
        bucket_clause = (
            f"CLUSTERED BY (sku_id, sku_country) INTO {self.buckets} BUCKETS"
        )
        table.create(
            self.schema,
            f"{bucket_clause} LOCATION {to_sql_literal(self.folder.qualified_path)}",
        )
        try:
            spark.catalog.recoverPartitions(table.name)
            yield table
        finally:
            # The table is external, so this removes the catalog entry but keeps the data files.
            spark.sql(f"DROP TABLE {table.name}")


def _pack_by_sku(feed_df: DataFrame) -> DataFrame:
    """Collect each SKU's distinct rows, deduplicating map-side before a single shuffle that partitions by SKU."""
    return feed_df.groupBy(*SKU).agg(
        F.collect_set(F.struct(*feed_df.drop(*SKU).columns)).alias("rows"),
        F.count("*").alias("delivered"),
    )


def _unpack_rows(packed_df: DataFrame) -> DataFrame:
    return packed_df.select(
        *SKU, "delivered", F.posexplode("rows").alias("number", "row")
    ).selectExpr(
        *SKU,
        "row.*",
        "country AS sku_country",
        "IF(number = 0, delivered, 0L) AS delivered",
    )
