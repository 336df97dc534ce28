"""Backfill a streaming job by replaying stored tables in arrival order."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfline.session import map_concurrently
from shelfline.sources.folders import Folder, create_scratch_folder
from shelfline.sources.tables import SourceTables
from shelfline.streaming.job import StreamJob, read_source_stream

# For each feed, a SQL expression that increases with a row's arrival time.
ARRIVAL_TIME_COLUMNS = {
    "daily_stock": "loaded_at",
    "warehouse_daily": "grass_date",
    "purchase_orders": "ctime",
    "receipt_lines": "coalesce(inbound_time, 0)",
}


def replay(job: StreamJob, tables: SourceTables, num_batches: int = 3) -> StreamJob:
    """Replay all rows of the job's feeds through a new ``job``, in ``num_batches`` batches of similar size.

    The query stops after each batch and restarts from its checkpoint, as it does when a
    scheduler runs it.
    """
    spark = tables.spark
    scratch_dir = create_scratch_folder(spark, "replay")
    map_concurrently(
        spark,
        lambda feed: _stage_batches(
            tables, feed, scratch_dir / "staged" / feed, num_batches
        ),
        job.feeds,
    )
    landing_dirs = {
        feed: (scratch_dir / "landing" / feed).create() for feed in job.feeds
    }
    for batch_index in range(num_batches):
        for feed, landing_dir in landing_dirs.items():
            staged_dir = scratch_dir / "staged" / feed / f"instalment={batch_index}"
            if staged_dir.exists():
                staged_dir.move_to(landing_dir / str(batch_index))
        # The files of a staged batch are unordered, so they must be read in a single micro-batch.
        streams = [
            read_source_stream(spark, feed, landing_dir.path, batch_bytes=None)
            for feed, landing_dir in landing_dirs.items()
        ]
        job.start(*streams).awaitTermination()
    return job


def _stage_batches(
    tables: SourceTables, feed: str, folder: Folder, num_batches: int
) -> None:
    """Split a feed into arrival-time ranges and write each one as a separate batch.

    Range filters let the scan skip data, whereas a single partitioned write would sort every row.
    """
    df = tables.raw(feed)
    arrival_time = F.expr(ARRIVAL_TIME_COLUMNS[feed])
    fractions = [step / num_batches for step in range(1, num_batches + 1)]
    quantiles = (
        df.agg(
            F.slice(
                F.percentile_approx(arrival_time, fractions, 100), 1, num_batches - 1
            )
        ).first()[0]
        or []
    )
    boundaries = [F.lit(quantile) for quantile in sorted(quantiles)]

    def write_batch(batch_index: int) -> None:
        batch_df = (
            df.filter(arrival_time > boundaries[batch_index - 1]) if batch_index else df
        )
        batch_df = (
            batch_df.filter(arrival_time <= boundaries[batch_index])
            if batch_index < len(boundaries)
            else batch_df
        )
        if not batch_df.isEmpty():
            batch_df.write.parquet((folder / f"instalment={batch_index}").path)

    map_concurrently(tables.spark, write_batch, range(len(boundaries) + 1))
