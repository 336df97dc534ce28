"""Detect daily feed rows that arrived since a previous job by comparing file manifests.

A timestamp alone is not enough, because a file often becomes visible long after it was written.
Each job therefore saves a manifest of the files it saw, and the next job compares that with its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.operators.relational import union_all
from shelfline.sources.tables import FILE_METADATA_COLUMNS, SourceTables

_FILE_KEY = ["feed", *FILE_METADATA_COLUMNS]


def build_file_manifest(tables: SourceTables, feeds: Iterable[str]) -> DataFrame:
    """Return one row per ``feed`` and non-empty file, with its ``latest_date``. Only the date column is read."""
    feeds_df = union_all(
        [tables.with_files(feed).withColumn("feed", F.lit(feed)) for feed in feeds]
    )
    return feeds_df.groupBy(*_FILE_KEY).agg(F.max("grass_date").alias("latest_date"))


def read_new_arrivals(
    tables: SourceTables,
    previous_manifest: DataFrame,
    current_manifest: DataFrame,
    history_starts: Mapping[str, date],
) -> dict[str, DataFrame] | None:
    """Return, for each feed in ``history_starts``, at least the rows of files added since ``previous_manifest``.

    Files older than the oldest new file are not opened. Returns None if a file overlapping its feed's
    history window was deleted or modified, because the rows it contained can no longer be identified.
    """
    files_df = previous_manifest.withColumnRenamed("latest_date", "earlier_date").join(
        current_manifest, _FILE_KEY, "full"
    )
    changes_df = files_df.groupBy("feed").agg(
        F.expr(
            "min(unix_micros(file_modification_time)) FILTER (WHERE earlier_date IS NULL) AS oldest_new"
        ),
        F.expr("max(earlier_date) FILTER (WHERE latest_date IS NULL) AS latest_lost"),
    )
    min_new_mtime_by_feed = {}
    for change in changes_df.collect():
        if change.latest_lost and change.latest_lost >= history_starts[change.feed]:
            return None
        min_new_mtime_by_feed[change.feed] = change.oldest_new

    def read_new_rows(feed: str) -> DataFrame:
        min_mtime = F.timestamp_micros(
            F.lit(min_new_mtime_by_feed.get(feed)).cast("bigint")
        )
        return (
            tables.with_files(feed)
            .filter(F.col("file_modification_time") >= min_mtime)
            .drop(*FILE_METADATA_COLUMNS)
        )

    return {feed: read_new_rows(feed) for feed in history_starts}
