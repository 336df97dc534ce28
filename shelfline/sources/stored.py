"""Output tables, stored as plain partitioned files that any engine can read."""

from __future__ import annotations

import json
import random
import re
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfline.sources.folders import Folder
from shelfline.sources.formats import BYTE_ORDER_MARK, PARQUET, FileFormat
from shelfline.sources.splits import read_in_small_splits

SCHEMA_FILE = "_schema.json"

# The characters that Spark percent-encodes in partition folder names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognises as empty."""
    return (
        spark.range(1)
        .limit(0)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
    )


class PartitionedTable:
    """A table that supports overwriting or appending to individual partitions without affecting the others.

    The schema is stored in a sidecar file, so CSV and empty tables are also read back with the right
    types. That file doubles as an ownership marker: partitions in a folder without it are treated as
    external data and are never overwritten. With a declared DDL ``schema``, the table can be read before
    its first write.
    """

    def __init__(
        self,
        folder: Folder,
        partition_by: Sequence[str] = ("country",),
        file_format: FileFormat = PARQUET,
        schema: str | None = None,
    ) -> None:
        self.folder = folder
        self.partition_by = list(partition_by)
        self._format = file_format
        self._declared = StructType.fromDDL(schema) if schema else None

    @property
    def schema(self) -> StructType:
        return self._declared or StructType.fromJson(
            json.loads(self.folder.read_text(SCHEMA_FILE))
        )

    def read(self, **partitions: Collection) -> DataFrame:
        """Read the whole table, or list and read only the given partitions, e.g. ``read(country=["ID"])``."""
        spark, schema = self.folder.spark, self.schema
        if not self.holds(**partitions):
            return create_empty_df(spark, schema)
        folders = self._leaves(partitions) if partitions else [self.folder]

        def read(session: SparkSession) -> DataFrame:
            reader = session.read.format(self._format.name).options(
                **self._format.options, basePath=self.folder.path
            )
            return (
                reader.schema(schema)
                .load([folder.path for folder in folders])
                .selectExpr(*schema.names)
            )

        return (
            read_in_small_splits(spark, read)
            if self._format == PARQUET
            else read(spark)
        )

    def holds(self, **partitions: Collection) -> bool:
        """Return whether any of the given partitions exists."""
        return all(partitions.values()) and self.folder.contains(
            "/".join(self._patterns(partitions))
        )

    def replace(
        self, df: DataFrame, *, compact: bool = True, **scope: Collection
    ) -> None:
        """Overwrite the partitions in ``scope``, by default the whole table, with ``df``.

        Partitions in scope that receive no rows are truncated, whereas a plain dynamic partition overwrite
        would leave their stale rows in place. A scope with no values gives a plain dynamic overwrite.
        ``compact`` evens out file sizes at the cost of a shuffle.
        """
        self._claim(df)
        existing_files = [
            (partition, partition.any_name("part-*"))
            for partition in self._leaves(scope)
        ]
        writer = self._writer(df, compact).option("partitionOverwriteMode", "dynamic")
        writer.save(self.folder.path, mode="overwrite")
        for partition, file_name in existing_files:
            if file_name and partition.contains(file_name):
                empty_df = create_empty_df(df.sparkSession, df.schema).drop(
                    *self.partition_by
                )
                empty_df.write.options(**self._format.options).save(
                    partition.path, self._format.name, mode="overwrite"
                )
        if self.folder.read_text(SCHEMA_FILE) != df.schema.json():
            self.folder.write_text(SCHEMA_FILE, df.schema.json())

    def append(self, df: DataFrame, *, compact: bool = True) -> None:
        self._claim(df)
        # Use a unique staging directory so this write does not commit files left behind by a crashed one.
        staging_options = {
            "mapreduce.job.application.attempt.id": random.SystemRandom().randrange(
                1, 2**31
            )
        }
        self._writer(df, compact).options(**staging_options).save(
            self.folder.path, mode="append"
        )

    def _claim(self, df: DataFrame) -> None:
        if self.folder.contains(SCHEMA_FILE):
            return
        if self.holds():
            raise FileExistsError(
                f"{self.folder.path} holds data that was not written as this table"
            )
        self.folder.write_text(SCHEMA_FILE, df.schema.json())

    def _writer(self, df: DataFrame, compact: bool) -> DataFrameWriter:
        if self._format.byte_order_mark:
            first_column = next(
                name for name in df.columns if name not in self.partition_by
            )
            df = df.withColumnRenamed(first_column, BYTE_ORDER_MARK + first_column)
        # Unlike repartition, rebalance splits a skewed partition across multiple tasks.
        writer = (df.hint("rebalance", *self.partition_by) if compact else df).write
        return (
            writer.format(self._format.name)
            .options(**self._format.options)
            .partitionBy(*self.partition_by)
        )

    def _patterns(self, partitions: Mapping[str, Collection]) -> list[str]:
        """Build one glob pattern per partition level, matching only the given values."""
        if unknown := partitions.keys() - set(self.partition_by):
            raise ValueError(
                f"{self.folder.path} is not partitioned by {', '.join(sorted(unknown))}"
            )
        return [
            f"{name}={_build_partition_glob(partitions[name]) if name in partitions else '*'}"
            for name in self.partition_by
        ]

    def _leaves(self, scope: Mapping[str, Collection]) -> list[Folder]:
        folders = [self.folder] if all(scope.values()) else []
        for pattern in self._patterns(scope):
            folders = [
                folder / name for folder in folders for name in folder.names(pattern)
            ]
        return folders


class ChangelogTable:
    """A keyed table, stored as an append-only log of the rows that each batch changed.

    The current row for a key is the one with the highest ``batch_id``. Partially written or replayed
    batches are therefore safe, and readers need no coordination with the writer.
    """

    def __init__(self, folder: Folder, schema: str, keys: Sequence[str]) -> None:
        self.changes = PartitionedTable(
            folder, ["batch_id"], schema=f"{schema}, batch_id bigint"
        )
        self._keys = list(keys)

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return the latest row for each key. ``key_filter``, if given, is applied before the shuffle."""
        changes_df = (
            key_filter(self.changes.read()) if key_filter else self.changes.read()
        )
        columns = changes_df.drop("batch_id").columns
        latest_row = F.max_by(
            F.struct(*(name for name in columns if name not in self._keys)), "batch_id"
        )
        return (
            changes_df.groupBy(*self._keys)
            .agg(latest_row.alias("row"))
            .select(*self._keys, "row.*")
            .select(*columns)
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        self.changes.append(
            df.selectExpr("*", f"{batch_id}L AS batch_id"), compact=False
        )

    def batch_ids(self) -> list[int]:
        return sorted(map(int, self.changes.folder.partition_values("batch_id")))

    def consolidate(self) -> list[Folder]:
        """Append a full snapshot to the latest batch and return the older batch folders, which can then be deleted.

        Run this between batches to compact the log when reads become slow.
        """
        *older_ids, latest_id = self.batch_ids() or [0]
        if older_ids:
            self.append(self.read(), latest_id)
        return [self.changes.folder / f"batch_id={batch_id}" for batch_id in older_ids]


def _build_partition_glob(values: Collection) -> str:
    escaped_values = (
        _PARTITION_ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", str(value))
        for value in values
    )
    return (
        "{"
        + ",".join(re.sub("[,}]", r"\\\g<0>", escaped) for escaped in escaped_values)
        + "}"
    )
