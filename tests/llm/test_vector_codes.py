import hashlib
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import functions as F

from shelfline.llm import vector_codes
from shelfline.llm.queries import embedding_codes
from shelfline.llm.vector_codes import (
    CompressedVectors,
    compress_vectors,
    update_assignments,
)
from tests.support import data_dir, get_physical_plan, collect_sorted_rows

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def table(rows):
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def reference_kmeans(
    vectors, n_subspaces=8, n_centroids=16, n_iterations=6, scale=4096
):
    """Return the codebooks and each vector's code and error using brute-force k-means. ``vectors`` must be sorted by ID."""
    subspace_dim = len(vectors[0]) // n_subspaces
    codebooks, assignments = [], []
    for subspace in range(n_subspaces):
        points = [
            [
                math.floor(scale * x)
                for x in vector[subspace * subspace_dim : (subspace + 1) * subspace_dim]
            ]
            for vector in vectors
        ]
        codebook = points[:n_centroids]
        for remaining in range(n_iterations, -1, -1):
            nearest = [
                min(
                    (sum((a - b) ** 2 for a, b in zip(point, centroid)), index)
                    for index, centroid in enumerate(codebook)
                )
                for point in points
            ]
            for index in range(len(codebook) if remaining else 0):
                if members := [
                    point
                    for point, (_, cluster) in zip(points, nearest)
                    if cluster == index
                ]:
                    codebook[index] = [
                        sum(values) // len(members) for values in zip(*members)
                    ]
        codebooks.append(codebook)
        assignments.append(nearest)
    encoded = [
        (bytes(index for _, index in row), sum(distance for distance, _ in row))
        for row in zip(*assignments)
    ]
    return codebooks, encoded


def expected_report(rows):
    rows = sorted(
        row
        for row in rows
        if row[1] and all(x is not None and math.isfinite(x) for x in row[1])
    )
    codebooks, encoded = reference_kmeans([vector for _, vector, _ in rows])
    digest = hashlib.sha256(
        ",".join(map(str, np.ravel(codebooks))).encode()
    ).hexdigest()
    error_by_label = Counter()
    for (*_, label), (_, error) in zip(rows, encoded):
        error_by_label[label] += error
    return [
        (row[0], code.hex(), error, error_by_label[row[2]], digest)
        for row, (code, error) in zip(rows, encoded)
    ]


@pytest.mark.parametrize("rounds, partitions", [(0, 1), (3, 7), (30, 2)])
def test_matches_reference_kmeans_with_many_ties(spark, rounds, partitions):
    rng = random.Random(rounds)
    vectors = [[rng.randint(-6, 6) / 2 for _ in range(4)] for _ in range(300)]
    vectors[1] = vectors[0]
    vectors_df = spark.createDataFrame(table(enumerate(vectors))).repartition(
        partitions
    )
    compressed = compress_vectors(
        vectors_df, parts=2, entries=7, rounds=rounds, scale=1
    )
    codebooks, encoded = reference_kmeans(vectors, 2, 7, rounds, 1)
    assert compressed.codebooks.tolist() == codebooks
    assert collect_sorted_rows(compressed.codes) == [
        (vec_id, *row) for vec_id, row in enumerate(encoded)
    ]


def test_stable_points_are_compared_only_to_moved_centroids_and_ties_pick_lowest_index(
    monkeypatch,
):
    comparison_counts = []
    original_nearest = vector_codes._nearest

    def nearest_spy(points, centroids):
        comparison_counts.append(len(points) * len(centroids))
        return original_nearest(points, centroids)

    monkeypatch.setattr(vector_codes, "_nearest", nearest_spy)
    points = np.array([[5], [15], [29], [100]])
    codebook = np.array([[0], [10], [20], [30]])
    assignments = np.array([0, 2, 3, 1])
    distances = np.array([25, 25, 1, 0])
    update_assignments(
        points, codebook, np.array([False, True, False, False]), assignments, distances
    )
    assert (assignments.tolist(), distances.tolist()) == (
        [0, 1, 3, 3],
        [25, 25, 1, 4900],
    )
    assert sum(comparison_counts) == 3 * 1 + 1 * 4


def test_error_is_squared_distance_to_decoded_vector(spark):
    vectors = np.random.default_rng(1).integers(-4096, 4096, (300, 6)) / 4096
    compressed = compress_vectors(
        spark.createDataFrame(table(enumerate(vectors))), parts=3, entries=200, rounds=1
    )
    for row in compressed.decoded().collect():
        assert (
            ((vectors[row.vec_id] - row.approximation) * 4096) ** 2
        ).sum() == row.error


def test_loaded_codebooks_reproduce_fitted_codes(spark, output):
    vectors = np.random.default_rng(2).integers(-3, 4, (200, 4)) / 2
    fitted = compress_vectors(
        spark.createDataFrame(table(enumerate(vectors))),
        parts=2,
        entries=5,
        rounds=2,
        scale=2,
    )
    fitted.save(output)
    loaded = CompressedVectors.load(output)
    invalid_rows = [
        (-1, None),
        (-2, []),
        (-3, [1.0] * 6),
        (-4, [1.0, 1.0, 1.0, math.nan]),
        (-5, [1.0, 1.0, 1.0, None]),
    ]
    reencoded_df = loaded.applied_to(
        spark.createDataFrame(table([*enumerate(vectors), *invalid_rows]))
    ).codes
    assert (
        collect_sorted_rows(reencoded_df)
        == collect_sorted_rows(loaded.codes)
        == collect_sorted_rows(fitted.codes)
    )
    assert "Exchange" not in get_physical_plan(reencoded_df)
    with pytest.raises(AnalysisException, match="already exists"):
        fitted.save(output)


def test_codebooks_fitted_without_valid_vectors_produce_no_codes(spark, output):
    compress_vectors(spark.createDataFrame(table([(1, None)]))).save(output)
    assert (
        CompressedVectors.load(output)
        .applied_to(spark.createDataFrame(table([(2, [1.0] * 8)])))
        .codes.count()
        == 0
    )


def test_decodes_with_production_size_codebooks(spark):
    codebooks = np.random.default_rng(3).integers(-4096, 4096, (8, 256, 128))
    code = bytes(range(248, 256))
    (row,) = (
        CompressedVectors(
            codebooks, spark.range(1).withColumn("code", F.lit(code)), 4096
        )
        .decoded()
        .collect()
    )
    assert (
        row.approximation == (codebooks[range(8), list(code)].ravel() / 4096).tolist()
    )


def test_drops_invalid_vectors_and_groups_null_labels_together(spark, tmp_path):
    rng = random.Random(4)
    rows = [
        (vec_id, [rng.uniform(-1, 1) for _ in range(16)], rng.choice([None, 1, 2]))
        for vec_id in range(60)
    ]
    rows += [
        (-1 - index, [0.5] * 15 + [invalid_value], 1)
        for index, invalid_value in enumerate([None, math.nan, math.inf, -math.inf])
    ]
    rows += [(-9, None, 1), (-10, [], 2)]
    pq.write_table(table(rows), tmp_path / "embeddings.parquet")
    assert collect_sorted_rows(
        embedding_codes(spark, str(tmp_path))
    ) == expected_report(rows)


def test_handles_edge_case_ids_dimensions_and_columns_with_fewer_vectors_than_centroids(
    spark,
):
    rows = [
        (None, [1.0, 1.0]),
        (5, [3.0, 3.0]),
        (5, [2.0, 2.0]),
        (5, [2.0, 2.0]),
        (1, [9.0] * 4),
        (2, [9.0] * 3),
    ]
    conflicting_columns = dict.fromkeys(
        ["point", "code", "error", "carried", "size", "totals"], F.lit("extra")
    )
    vectors_df = spark.createDataFrame(table(rows)).withColumns(conflicting_columns)
    compressed = compress_vectors(vectors_df, parts=2, scale=1, carry=["point"])
    assert compressed.codebooks.tolist() == [[[2], [2], [3], [1]]] * 2
    assert collect_sorted_rows(compressed.codes, "vec_id", "code") == [
        (None, b"\3\3"),
        (5, b"\0\0"),
        (5, b"\0\0"),
        (5, b"\2\2"),
    ]
    assert compressed.codes.columns == ["vec_id", "point", "code", "error"]


def test_handles_empty_input_and_raises_on_int64_overflow(spark, tmp_path):
    pq.write_table(table([]), tmp_path / "embeddings.parquet")
    assert embedding_codes(spark, str(tmp_path)).count() == 0
    assert (
        compress_vectors(spark.createDataFrame(table([(1, None)]))).decoded().count()
        == 0
    )
    with pytest.raises(PythonException, match="smaller scale"):
        compress_vectors(spark.createDataFrame(table([(1, [1e30] * 8)])))


def test_query_matches_reference_on_sample_embeddings(spark):
    source_dir = data_dir("sf0.001")
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{source_dir}/embeddings.parquet").to_pylist()
    ]
    assert collect_sorted_rows(embedding_codes(spark, source_dir)) == expected_report(
        rows
    )
