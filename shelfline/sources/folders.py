"""Hadoop file system helpers and scratch storage under the shared checkpoint directory."""

from __future__ import annotations

import tempfile
import uuid
from functools import cached_property
from itertools import count
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from shelfline.session import overridden
from shelfline.sources.splits import read_in_small_splits, override_shuffle_partitions

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Folder:
    """A directory on any Hadoop-compatible file system, with helpers for listings and small metadata files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers that are unaware of Hadoop's default file system."""
        return self._file_system.makeQualified(self._location()).toUri().toASCIIString()

    @property
    def qualified_path(self) -> str:
        """The absolute path with its scheme, for catalogs, which resolve other paths against their own location."""
        return self._file_system.makeQualified(self._location()).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._location())

    def contains(self, pattern: str) -> bool:
        """Return whether any path under the folder matches the glob ``pattern``."""
        return len(self._matches(pattern)) > 0

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of entries matching ``pattern``, or an empty list if the folder does not exist."""
        return sorted(entry.getPath().getName() for entry in self._matches(pattern))

    def partition_columns(self) -> list[str]:
        """Infer the partition columns by following a single partition path."""
        name = self.any_name("*=*")
        return (
            [name.partition("=")[0], *(self / name).partition_columns()] if name else []
        )

    def partition_values(self, column: str) -> list[str]:
        """Return the partition values parsed from the ``<column>=<value>`` subfolder names."""
        return [unquote(name.partition("=")[2]) for name in self.names(f"{column}=*")]

    def any_name(self, pattern: str) -> str | None:
        """Return the name of one entry matching ``pattern``, without fetching the others."""
        return next(
            (entry.getPath().getName() for entry in self._matches(pattern)), None
        )

    def create(self) -> Folder:
        self._file_system.mkdirs(self._location())
        return self

    def create_temporary(self, label: str) -> Folder:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        temp_folder = (self / f"{label}-{uuid.uuid4().hex}").create()
        self._file_system.deleteOnExit(temp_folder._location())
        return temp_folder

    def move_to(self, target: Folder) -> None:
        if not self._file_system.rename(self._location(), target._location()):
            raise OSError(f"could not move {self.path} to {target.path}")

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._location(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        stream = self._file_system.create(self._location(name), True)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def _matches(self, pattern: str):
        return self._file_system.globStatus(self._location(pattern)) or []

    def _location(self, name: str = ""):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(
            f"{self.path}/{name}"
        )

    @cached_property
    def _file_system(self):
        return self._location().getFileSystem(self.spark._jsc.hadoopConfiguration())


def create_scratch_folder(spark: SparkSession, label: str) -> Folder:
    """A new folder under ``spark.checkpoint.dir``, which every executor can reach and none takes with it."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="shelfline-"))
        checkpoint_dir = context.getCheckpointDir()
    return Folder(spark, checkpoint_dir).create_temporary(label)


def materialise(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, for plans that reuse the result.

    This truncates the lineage, survives executor loss, allows column pruning on each read, and
    gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = (create_scratch_folder(spark, label) / "rows").path
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def in_small_tasks(rows: DataFrame, *feeds: DataFrame) -> DataFrame:
    """Evaluate ``rows``, which groups ``feeds`` by SKU and day, with one shuffle partition per input split.

    A lazy plan would use the session's fixed shuffle partition count regardless of the number of groups.
    If any feed has more splits than there are cores, the result is therefore computed eagerly with
    :func:`materialise`. Otherwise ``rows`` is returned unchanged.
    """
    spark = rows.sparkSession
    split_counts = [feed.rdd.getNumPartitions() for feed in feeds]
    if max(split_counts) <= spark.sparkContext.defaultParallelism:
        return rows
    with override_shuffle_partitions(spark, sum(split_counts)):
        return materialise(rows, "result")


class ScratchWorkspace:
    """A scratch folder for the intermediate tables of one computation, deleted on exit.

    A result used after the ``with`` block must not depend on those tables: :func:`materialise` it first.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._folder = create_scratch_folder(spark, label)
        self._numbers = count()

    def __enter__(self) -> ScratchWorkspace:
        return self

    def __exit__(self, *_) -> None:
        self.close()

    def new_folder(self, label: str) -> Folder:
        return self._folder / f"{next(self._numbers)}-{label}"

    def store(
        self, rows: DataFrame, label: str, *, small_splits: bool = False
    ) -> DataFrame:
        """Materialise ``rows`` as an intermediate table and clean up the upstream shuffle files.

        Set ``small_splits`` for data that is as highly compressible as a daily feed.
        """
        path = self.new_folder(label).path

        def read(spark: SparkSession) -> DataFrame:
            return spark.read.schema(rows.schema).parquet(path)

        with overridden(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
            rows.write.parquet(path)
        return (
            read_in_small_splits(self._folder.spark, read)
            if small_splits
            else read(self._folder.spark)
        )

    def close(self) -> None:
        self._folder._file_system.cancelDeleteOnExit(self._folder._location())
        self._folder._file_system.delete(self._folder._location(), True)
