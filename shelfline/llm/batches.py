"""Helpers for running NumPy kernels over Arrow batches of bounded size."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfline.sources.folders import create_scratch_folder

# Kernel output: one array or list per column of the output schema.
Columns = Sequence

SLICE_BYTES = 2 << 20


def map_partitions(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to each partition's iterator of Arrow batches."""
    spark_schema, arrow_schema = _prepare_kernel(df.sparkSession, schema)

    def run_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(list(columns), schema=arrow_schema)
            for columns in kernel(batches)
        )

    return df.mapInArrow(run_kernel, spark_schema)


def map_slices(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Columns],
    schema: str,
    sized_by: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to each slice from :func:`slice_batches`, so memory use does not grow with partition size."""
    return map_partitions(
        df,
        lambda batches: map(kernel, slice_batches(batches, sized_by, slice_bytes)),
        schema,
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to each group as a single table. The caller must bound the group size."""
    spark_schema, arrow_schema = _prepare_kernel(df.sparkSession, schema)

    def run_kernel(group: pa.Table) -> pa.Table:
        return pa.table(list(kernel(group)), schema=arrow_schema)

    return df.groupBy(*keys).applyInArrow(run_kernel, spark_schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    sized_by: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices with at most ``slice_bytes`` in column ``sized_by``, not counting their first row."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch[sized_by]).to_numpy(), dtype=np.int64)
            // slice_bytes
        )
        boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(batch)]
        yield from (
            batch.slice(start, end - start)
            for start, end in pairwise(boundaries)
            if end > start
        )


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null string or binary values, and the offsets that delimit them."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Invert :func:`flatten_bytes` for ``items`` of any width. ``offsets`` are in items, not bytes."""
    buffers = [
        None,
        pa.py_buffer(np.asarray(offsets, np.int64) * items.itemsize),
        pa.py_buffer(items),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the offsets that delimit consecutive segments of the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def _prepare_kernel(spark: SparkSession, schema: str) -> tuple[StructType, pa.Schema]:
    _ship_package(spark)
    spark_schema = StructType.fromDDL(schema)
    return spark_schema, to_arrow_schema(spark_schema)


@cache
def _ship_package(spark: SparkSession) -> None:
    """Zip and distribute this package so executors can import it even if it is not installed there."""
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as zip_file:
        for source_path in package_dir.rglob("*.py"):
            zip_file.write(source_path, source_path.relative_to(package_dir.parent))
    folder = create_scratch_folder(spark, "code")
    zip_name = f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    folder.write_bytes(zip_name, buffer.getvalue())
    spark.sparkContext.addPyFile((folder / zip_name).uri)
