"""Exact deduplication with stateful Structured Streaming, using only DataFrame functions.

For each digest, Spark's RocksDB state store holds the id of the first document seen with it and the
locator (file and row) of its text. There is no watermark, so state never expires. A later document
with the same digest is a candidate, and counts as a duplicate only after both texts are fetched and
compared byte for byte. Each row's result is written to a ledger, which determines the rows to keep.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shelfline.llm.corpus import ascii_lower, select_texts
from shelfline.operators.bloom import BloomFilter
from shelfline.operators.relational import lookup
from shelfline.operators.salting import salted_left_join
from shelfline.session import overridden
from shelfline.sources.folders import Folder, ScratchWorkspace, materialise
from shelfline.sources.stored import create_empty_df

_DOCUMENT_SCHEMA = "doc_id bigint, text string"
_LOCATOR_TYPE = "struct<file: string, row: bigint>"
# Each ledger entry has two tables: all rows with the first occurrence of their digest, and hash collisions.
_LEDGER_SCHEMAS = {
    "arrivals": f"digest string, doc_id bigint, locator {_LOCATOR_TYPE}, first_id bigint, original {_LOCATOR_TYPE}",
    "mismatches": f"locator {_LOCATOR_TYPE}, variant string",
}

# Maximum number of candidate files to prune the scan to by path. Above this, all files are scanned.
_MOST_LISTED_FILES = 10_000

_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Share one memory budget across all partitions on an executor, and disable disk preallocation.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


class DuplicateStream:
    """Incrementally deduplicate the Parquet data at ``source``, a file or a folder that may receive new files.

    ``folder`` holds the checkpoint and the ledger, so later runs read only new files but still
    deduplicate against all earlier texts. Source files must be immutable because locators reference
    their rows. A batch that encounters a modified file fails, and succeeds once the file is restored.

    A micro-batch reads at most ``batch_bytes`` of new files, plus any old files needed to verify candidates.
    """

    def __init__(self, source: str, folder: Folder, batch_bytes: int = 1 << 40) -> None:
        self._spark = folder.spark
        self._source = _as_glob(source)
        self._folder = folder
        self._ledger = folder / "ledger"
        self._batch_bytes = batch_bytes

    def start(self, every: str | None = None) -> StreamingQuery:
        """Process the available files and stop, or keep polling if ``every`` gives a trigger interval."""
        reader = self._spark.readStream.schema(_DOCUMENT_SCHEMA).option(
            "maxBytesPerTrigger", self._batch_bytes
        )
        documents = _with_locator(
            reader.parquet(self._source, recursiveFileLookup=True)
        )
        new_rows = documents.select(
            "doc_id", "locator", _digest(_normalise_text("text")).alias("digest")
        )
        # Order by micro-batch timestamp first, so later batches never overwrite a digest's state.
        timestamped = new_rows.withColumn("seen_at", F.current_timestamp())
        state = timestamped.groupBy("digest").agg(
            F.min(F.struct("seen_at", "doc_id", "locator")).alias("first")
        )
        writer = (
            new_rows.unionByName(state, allowMissingColumns=True)
            .writeStream.outputMode("update")
            .option("checkpointLocation", (self._folder / "checkpoint").path)
            .foreachBatch(self._record)
            .trigger(**{"processingTime": every} if every else {"availableNow": True})
        )
        with overridden(self._spark, _ROCKSDB_STATE_CONFIG):
            return writer.start()

    def catch_up(self) -> DuplicateStream:
        self.start().awaitTermination()
        return self

    def decisions(self) -> DataFrame:
        """Return the deduplication result for every row processed so far.

        The columns are ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``first_id``.

        Texts are duplicates if they are identical after lower-casing A-Z; null is treated as empty.
        Exactly one row per group is ``kept``: the one with the largest ``doc_id``, with null ids
        sorting lowest and ties going to the last row. ``first_id`` is the first document seen with
        the digest. Unlike ``keep_id``, it does not change when more duplicates arrive.
        """
        arrivals, mismatches = (
            self._read(self._ledger / "batch-*", name) for name in _LEDGER_SCHEMAS
        )
        ledger = arrivals.join(mismatches, "locator", "left").fillna("", "variant")
        keys = ["digest", "variant"]
        groups = ledger.groupBy(*keys).agg(
            F.expr("max(struct(doc_id, locator)) AS keeper"), F.expr("count(*) AS size")
        )
        return lookup(ledger, groups.filter("size > 1"), keys).selectExpr(
            "doc_id",
            "coalesce(keeper.doc_id, doc_id) AS keep_id",
            "coalesce(size, 1) AS group_size",
            "coalesce(locator = keeper.locator, true) AS kept",
            "digest AS text_sha256",
            "first_id",
        )

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        """Idempotently write a micro-batch, containing new rows and the state of their digests, to the ledger."""
        entry_dir = self._ledger.create() / f"batch-{batch_id}"
        with ScratchWorkspace(self._spark, "arrivals") as workspace:
            # Materialise the batch even on replay, because computing it is what commits its state.
            rows = workspace.store(batch_df, "batch")
            if entry_dir.exists():
                return
            state = rows.filter("first IS NOT NULL").select(
                "digest", "first.doc_id", "first.locator"
            )
            new_rows = rows.filter("first IS NULL").drop("first")
            arrivals = lookup(
                new_rows, state.toDF("digest", "first_id", "original"), ["digest"]
            )
            staging_dir = self._folder / f"staged-{uuid.uuid4().hex}"
            arrivals.write.parquet((staging_dir / "arrivals").path)
            candidates = (
                self._read(staging_dir, "arrivals")
                .filter("locator != original")
                .drop("doc_id", "first_id")
            )
            self._mismatches(candidates, workspace).write.parquet(
                (staging_dir / "mismatches").path
            )
            staging_dir.move_to(entry_dir)

    def _read(self, entries: Folder, table: str) -> DataFrame:
        schema = StructType.fromDDL(_LEDGER_SCHEMAS[table])
        if not entries.contains(table):
            return create_empty_df(self._spark, schema)
        return self._spark.read.schema(schema).parquet((entries / table).path)

    def _mismatches(
        self, candidates: DataFrame, workspace: ScratchWorkspace
    ) -> DataFrame:
        """Return hash collisions: candidates whose text differs from the first text with the same digest.

        The candidate's own text becomes its ``variant`` key. The batch fails if either text is missing
        or modified, so no candidate is marked as a duplicate without verification.
        """
        locators = candidates.selectExpr(
            "explode(array(locator, original)) AS locator", "digest"
        ).distinct()
        source = self._spark.read.schema(_DOCUMENT_SCHEMA).parquet(
            self._source, recursiveFileLookup=True
        )
        files = [
            row.file
            for row in locators.select("locator.file")
            .distinct()
            .take(_MOST_LISTED_FILES + 1)
        ]
        if len(files) <= _MOST_LISTED_FILES:
            source = source.filter(F.col("_metadata.file_path").isin(files))
        fetched = (
            BloomFilter(locators, ["locator"])
            .keep(_with_locator(source))
            .join(locators.hint("shuffle_hash"), "locator")
            .withColumn("text", _normalise_text("text"))
        )
        is_intact = _digest(F.col("text")) == F.col("digest")
        texts = workspace.store(
            fetched.select("locator", F.when(is_intact, F.col("text")).alias("text")),
            "texts",
        )
        originals = salted_left_join(
            candidates,
            texts.toDF("original", "original_text"),
            ["original"],
            ["locator"],
        )
        error = F.expr(
            "raise_error(IF(text IS NULL, locator, original).file || ' has changed since it was taken in')"
        )
        collisions = originals.join(texts, "locator", "left").filter(
            F.coalesce(F.expr("text != original_text"), error)
        )
        return collisions.selectExpr("locator", "concat('=', text) AS variant")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return :meth:`DuplicateStream.decisions` for a batch DataFrame by staging its texts as Parquet files."""
    with ScratchWorkspace(docs.sparkSession, "exact-duplicates") as workspace:
        path = workspace.new_folder("documents").path
        select_texts(docs).write.parquet(path)
        return materialise(
            DuplicateStream(path, workspace.new_folder("stream"))
            .catch_up()
            .decisions(),
            "duplicates",
        )


def _as_glob(path: str) -> str:
    """Convert a path to an equivalent glob, since a streaming source accepts a plain path only for a folder."""
    return re.sub(r"([^/]+)/*$", r"{\1}", path)


def _with_locator(df: DataFrame) -> DataFrame:
    locator = (
        "struct(_metadata.file_path AS file, _metadata.row_index AS row) AS locator"
    )
    return df.selectExpr("doc_id", locator, "text")


def _normalise_text(name: str) -> Column:
    return ascii_lower(F.coalesce(name, F.lit("")))


def _digest(text: Column) -> Column:
    return F.sha2(text, 256)
