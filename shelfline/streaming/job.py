"""Shared streaming components: the file source, the checkpointed base job, and idempotent appends."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfline.session import overridden
from shelfline.sources.folders import Folder
from shelfline.sources.schemas import SOURCE_SCHEMAS
from shelfline.sources.splits import read_in_small_splits
from shelfline.sources.stored import PartitionedTable
from shelfline.sources.tables import normalise_source

MAX_BATCH_BYTES = 64 << 30

# Keep state on the executors' local disks and checkpoint only each batch's changelog.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_source_stream(
    spark: SparkSession,
    table: str,
    landing_path: str,
    batch_bytes: int | None = MAX_BATCH_BYTES,
    **options: str | int,
) -> DataFrame:
    """Stream the Parquet files of a source ``table`` from ``landing_path``, using its declared schema.

    A backlog is read oldest file first, in micro-batches of about ``batch_bytes``, or in one batch if that is None.
    """
    rate_limit = (
        {"maxBytesPerTrigger": batch_bytes}
        if batch_bytes and "maxFilesPerTrigger" not in options
        else {}
    )

    def read_stream(session: SparkSession) -> DataFrame:
        reader = session.readStream.schema(SOURCE_SCHEMAS[table])
        return reader.options(recursiveFileLookup=True, **rate_limit | options).parquet(
            landing_path
        )

    return normalise_source(read_in_small_splits(spark, read_stream))


class StreamJob(ABC):
    """Base class for a streaming job that stores its checkpoint and tables under ``folder``."""

    feeds: tuple[str, ...] = ("daily_stock",)
    # Whether :meth:`prepare` uses Spark's state store, in which case each batch contains only updated rows.
    is_stateful = False

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query from its checkpoint, given one stream for each of ``feeds``.

        By default it processes the available data and stops. With an interval such as
        ``every="5 minutes"``, it keeps running on a processing-time trigger.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.option("checkpointLocation", (self.folder / "checkpoint").path)
            .trigger(**trigger)
        )
        if not self.is_stateful:
            return writer.foreachBatch(self.process).start()
        with overridden(self.folder.spark, ROCKSDB_STATE_STORE_CONF):
            return writer.outputMode("update").foreachBatch(self.process).start()

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Transform the input streams into the rows and columns the job needs."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the stored tables. Must be idempotent, as Spark retries a batch after a failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current result from the stored tables."""


def collect_distinct_values(df: DataFrame, columns: Sequence[str]) -> dict[str, list]:
    """Collect the distinct values of each column. Meant for low-cardinality columns such as dates and countries."""
    return (
        df.select(*columns)
        .distinct()
        .agg(*(F.collect_set(name).alias(name) for name in columns))
        .first()
        .asDict()
    )


def append_new_records(
    table: PartitionedTable,
    df: DataFrame,
    keys: Sequence[str],
    pruning_columns: Sequence[str] = (),
    touched: dict[str, list] | None = None,
) -> dict[str, list]:
    """Deduplicate ``df`` on ``keys`` and append the records whose keys are not yet in the table.

    Only the partitions present in ``df`` are scanned, and within them only files that overlap its range
    of ``pruning_columns``, so duplicates must have equal values in those columns. Returns the
    :func:`collect_distinct_values` of the partition and pruning columns. A caller that already knows
    the possible values can pass them as ``touched`` to save a pass over ``df``.
    """
    touched = touched or collect_distinct_values(
        df, [*table.partition_by, *pruning_columns]
    )
    if all(touched.values()):
        existing_df = table.read(**{name: touched[name] for name in table.partition_by})
        for name in pruning_columns:
            existing_df = existing_df.filter(
                F.col(name).between(min(touched[name]), max(touched[name]))
            )
        table.append(
            df.dropDuplicates(list(keys)).join(
                existing_df.select(*keys), list(keys), "left_anti"
            )
        )
    return touched
