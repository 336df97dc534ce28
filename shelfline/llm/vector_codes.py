"""Product quantisation: encode each vector as one byte per subvector, with codebooks fitted by Lloyd's algorithm.

All arithmetic uses integers, so the result does not depend on the partitioning. Each iteration is one
pass over a stored table of every vector with its assigned centroids and its exact distances to them.
If a subvector's centroid did not move, it is still the nearest of the unmoved centroids, so only the
moved ones need to be compared. Vectors are never shuffled; only the per-centroid sums are.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.batches import (
    Columns,
    binary_array,
    flatten_bytes,
    map_partitions,
    sizes_to_offsets,
    slice_batches,
)
from shelfline.sources.folders import Folder, ScratchWorkspace, materialise

MAX_CODEBOOK_SIZE = 256

_CODEBOOKS_FILE = "codebooks.json"


@dataclass(frozen=True)
class CompressedVectors:
    """Integer ``codebooks`` indexed by subvector, centroid and component, and one row of ``codes`` per vector."""

    codebooks: np.ndarray
    codes: DataFrame
    scale: int

    def decoded(self) -> DataFrame:
        """Return the codes with each reconstructed vector as ``approximation``, in the units of the input."""

        def lookup_centroid(part: int, codebook: np.ndarray) -> Column:
            # Pass the codebook as JSON so the query plan holds one literal instead of one per component.
            centroids = F.from_json(
                F.lit(json.dumps((codebook / self.scale).tolist())),
                "array<array<double>>",
            )
            return centroids[
                F.conv(F.hex(F.substring("code", part, 1)), 16, 10).cast("int")
            ]

        subvectors = [
            lookup_centroid(part, codebook)
            for part, codebook in enumerate(self.codebooks, 1)
            if codebook.size
        ]
        return self.codes.withColumn(
            "approximation", F.concat(F.array().cast("array<double>"), *subvectors)
        )

    def applied_to(
        self, vectors: DataFrame, carry: Sequence[str] = ()
    ) -> CompressedVectors:
        """Encode new ``vectors`` with the existing codebooks, in one pass without a shuffle.

        Rows are handled as in :func:`compress_vectors`, with the expected dimension taken from the codebooks.
        """
        parts, entries, subvector_dim = self.codebooks.shape
        points = _prepare_points(
            vectors.filter(F.size("embedding") == parts * subvector_dim),
            parts,
            self.scale,
            carry,
        )
        return replace(
            self,
            codes=_select_codes(
                _assign_codes(points, self.codebooks, np.ones((parts, entries), bool))
            ),
        )

    def save(self, folder: Folder) -> None:
        """Write the codes as Parquet, then the codebooks, which mark the folder complete. Never overwrites."""
        self.codes.write.parquet((folder / "codes").path)
        payload = {
            "scale": self.scale,
            "shape": self.codebooks.shape,
            "components": self.codebooks.ravel().tolist(),
        }
        folder.write_text(_CODEBOOKS_FILE, json.dumps(payload))

    @classmethod
    def load(cls, folder: Folder) -> CompressedVectors:
        payload = json.loads(folder.read_text(_CODEBOOKS_FILE))
        codebooks = np.array(payload["components"], np.int64).reshape(payload["shape"])
        return cls(
            codebooks,
            folder.spark.read.parquet((folder / "codes").path),
            payload["scale"],
        )


def compress_vectors(
    vectors: DataFrame,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
    carry: Sequence[str] = (),
) -> CompressedVectors:
    """Fit codebooks and encode each ``embedding`` as ``vec_id``, the ``carry`` columns, ``code`` and ``error``.

    Each component ``x`` is quantised to ``floor(scale * x)``, and each vector is split into ``parts``
    equal consecutive subvectors. The codebooks are initialised from the ``entries`` vectors with the
    smallest ids. Each round assigns every subvector to its nearest centroid (lowest index on a tie) and
    moves each used centroid to the floor of its subvectors' mean. ``code`` holds one byte per subvector
    from a final assignment, and ``error`` is the squared reconstruction error.

    A vector is dropped if it is null, has a null or non-finite component, or does not match the table's
    dimension: the most common length divisible by ``parts``, the shorter on a tie. Every other row is
    encoded regardless of its id. For initialisation, null ids sort last and duplicate ids are ordered by
    their vectors' bytes. Too few vectors give fewer centroids, and none give an empty result. Other
    columns are ignored. Components so large that an error could overflow a long are rejected.
    """
    if parts < 1 or not 1 <= entries <= MAX_CODEBOOK_SIZE:
        raise ValueError(
            f"parts must be positive, and entries from 1 to {MAX_CODEBOOK_SIZE}"
        )
    spark = vectors.sparkSession
    workspace = ScratchWorkspace(spark, "vectors")
    try:
        state = workspace.store(_prepare_points(vectors, parts, scale, carry), "points")
        codebooks = _init_codebooks(state, parts, entries)
        state = state.filter(F.octet_length("point") == 4 * parts * codebooks.shape[2])
        moved = np.ones(codebooks.shape[:2], bool)
        for remaining_rounds in range(rounds, -1, -1):
            previous_workspace, workspace = workspace, ScratchWorkspace(
                spark, "vectors"
            )
            with previous_workspace:
                state = workspace.store(
                    _assign_codes(state, codebooks, moved), "assigned"
                )
            new_codebooks = (
                _update_centroids(state, codebooks) if remaining_rounds else codebooks
            )
            moved, codebooks = (new_codebooks != codebooks).any(axis=2), new_codebooks
            state = state.filter("code IS NOT NULL").drop("totals")
            if not moved.any():
                break
        return CompressedVectors(
            codebooks, materialise(_select_codes(state), "codes"), scale
        )
    finally:
        workspace.close()


def update_assignments(
    points: np.ndarray,
    codebook: np.ndarray,
    moved: np.ndarray,
    assignments: np.ndarray,
    distances: np.ndarray,
) -> None:
    """Update one subspace's ``assignments`` and ``distances`` in place after some centroids ``moved``."""
    stale_rows = np.flatnonzero(moved[assignments])
    stable_rows = np.flatnonzero(~moved[assignments])
    assignments[stale_rows], distances[stale_rows] = _nearest(
        points[stale_rows], codebook
    )
    if moved.any():
        nearest, distance = _nearest(points[stable_rows], codebook[moved])
        candidate = np.flatnonzero(moved)[nearest]
        is_better = (distance < distances[stable_rows]) | (
            distance == distances[stable_rows]
        ) & (candidate < assignments[stable_rows])
        assignments[stable_rows[is_better]], distances[stable_rows[is_better]] = (
            candidate[is_better],
            distance[is_better],
        )


def _nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centroid (lowest index on a tie) and the squared distance to it."""
    partial_distances = (entries**2).sum(axis=1) - 2 * points @ entries.T
    return partial_distances.argmin(axis=1), partial_distances.min(axis=1) + (
        points**2
    ).sum(axis=1)


def _prepare_points(
    vectors: DataFrame, parts: int, scale: int, carry: Sequence[str]
) -> DataFrame:
    """Quantise each valid vector to a ``point``, keeping the pass-through columns in a ``carried`` struct."""
    valid_vectors = vectors.filter(
        f"size(embedding) > 0 AND size(embedding) % {parts} = 0 AND forall(embedding, x -> abs(x) < double('inf'))"
    ).select(F.struct("vec_id", *carry).alias("carried"), "embedding")
    return map_partitions(
        valid_vectors,
        partial(_quantise_vectors, scale),
        f"{_get_carried_schema(valid_vectors)}, point binary",
    )


def _assign_codes(
    state: DataFrame, codebooks: np.ndarray, moved: np.ndarray
) -> DataFrame:
    schema = f"{_get_carried_schema(state)}, point binary, code binary, distances binary, error bigint, totals array<bigint>"
    return map_partitions(state, partial(_assign_partition, codebooks, moved), schema)


def _select_codes(state: DataFrame) -> DataFrame:
    return state.filter("code IS NOT NULL").select("carried.*", "code", "error")


def _get_carried_schema(df: DataFrame) -> str:
    return df.select("carried").schema.toNullable().toDDL()


def _quantise_vectors(
    scale: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Convert each vector to a ``point`` of packed 32-bit integers."""
    for batch in batches:
        sizes = pc.list_value_length(batch["embedding"]).to_numpy()
        components = np.floor(
            batch["embedding"].flatten().cast(pa.float64()).to_numpy() * scale
        )
        if np.abs(components).max(initial=0) >= (
            limit := math.isqrt(2**61 // int(sizes.max(initial=1)))
        ):
            raise OverflowError(
                f"components must stay below {limit / scale:g}; choose a smaller scale"
            )
        yield batch["carried"], binary_array(
            components.astype("<i4"), sizes_to_offsets(sizes)
        )


def _init_codebooks(points: DataFrame, parts: int, entries: int) -> np.ndarray:
    with_size = points.withColumn("size", F.octet_length("point"))
    if not (
        most_common := with_size.groupBy("size")
        .count()
        .orderBy(F.desc("count"), "size")
        .first()
    ):
        return np.zeros((parts, 0, 0), np.int64)
    sorted_points = with_size.filter(F.col("size") == most_common["size"]).orderBy(
        F.asc_nulls_last("carried.vec_id"), "point"
    )
    initial_centroids = np.array(
        [np.frombuffer(row.point, "<i4") for row in sorted_points.take(entries)],
        np.int64,
    )
    return initial_centroids.reshape(len(initial_centroids), parts, -1).swapaxes(0, 1)


def _assign_partition(
    codebooks: np.ndarray, moved: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield a partition's reassigned rows, then one ``totals`` row with each centroid's component sums and count."""
    parts, entries, subvector_dim = codebooks.shape
    totals = np.zeros((parts, entries, subvector_dim + 1), np.int64)
    for batch in slice_batches(batches, "point"):
        points = (
            _unpack_matrix(batch, "point", "<i4", parts * subvector_dim)
            .astype(np.int64)
            .reshape(-1, parts, subvector_dim)
        )
        code, distances = _unpack_matrix(batch, "code", "u1", parts), _unpack_matrix(
            batch, "distances", "<i8", parts
        )
        for part in range(parts):
            update_assignments(
                points[:, part],
                codebooks[part],
                moved[part],
                code[:, part],
                distances[:, part],
            )
            for position, values in enumerate([*points[:, part].T, 1]):
                np.add.at(totals[part, :, position], code[:, part], values)
        packed = (
            binary_array(values.ravel(), np.arange(len(batch) + 1) * parts)
            for values in (code, distances)
        )
        yield batch["carried"], batch["point"], *packed, distances.sum(axis=1), [
            None
        ] * len(batch)
    yield *[[None]] * 5, [totals.ravel()]


def _unpack_matrix(
    batch: pa.RecordBatch, column: str, dtype: str, row_length: int
) -> np.ndarray:
    """Unpack a binary column into a writable matrix, or return zeros if no iteration has produced it yet."""
    if column not in batch.column_names:
        return np.zeros((len(batch), row_length), dtype)
    return (
        flatten_bytes(batch[column])[0]
        .view(dtype)
        .reshape(len(batch), row_length)
        .copy()
    )


def _update_centroids(state: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Return the codebooks with each used centroid moved to the floor of its subvectors' mean."""
    parts, entries, subvector_dim = codebooks.shape
    totals = np.zeros((parts, entries, subvector_dim + 1), np.int64)
    for position, total in (
        state.select(F.posexplode("totals")).groupBy("pos").sum("col").collect()
    ):
        totals.flat[position] = total
    sums = totals[..., :subvector_dim]
    counts = totals[..., subvector_dim:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), codebooks)
