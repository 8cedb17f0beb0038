"""Test k-means against a reference Lloyd implementation and stress-test the geometric drift bound."""

import random

import numpy as np
import pytest

from shelfwatch.llm.drift_kmeans import (
    compute_drift_bounds,
    compute_cluster_drift,
    cluster_vectors,
    select_initial_centroids,
)

MAX_INT64 = 2**63 - 1


def table(spark, vectors, ids=None):
    rows = list(zip(ids or range(len(vectors)), vectors))
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<bigint>")


def reference_kmeans(vectors, centroids, rounds):
    for iteration in range(rounds + 1):
        nearest = [
            min(
                (sum((a - b) ** 2 for a, b in zip(vector, centroid)), i)
                for i, centroid in enumerate(centroids)
            )
            for vector in vectors
        ]
        if iteration == rounds:
            return [(i, min(distance, MAX_INT64)) for distance, i in nearest], centroids
        members = [
            [v for v, (_, i) in zip(vectors, nearest) if i == cluster]
            for cluster in range(len(centroids))
        ]
        centroids = [
            [sum(axis) // len(points) for axis in zip(*points)] or old
            for points, old in zip(members, centroids)
        ]


def make_blobs(rng, count, dimensions, spread, center_limit):
    centers = [
        [rng.randint(-center_limit, center_limit) for _ in range(dimensions)]
        for _ in range(12)
    ]
    return [
        [x + rng.randint(-spread, spread) for x in rng.choice(centers)]
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    "dimensions, spread, reach",
    [(2, 1, 1), (3, 40, 300), (20, 50, 10), (4, 2**61, 2**61)],
    ids=["ties", "blobs", "overlapping", "huge"],
)
def test_matches_reference_kmeans(spark, dimensions, spread, reach):
    vectors = make_blobs(random.Random(dimensions), 500, dimensions, spread, reach)
    seeds = [*vectors[:8], vectors[0]]
    result = cluster_vectors(
        table(spark, vectors).repartition(3), np.array(seeds), rounds=4
    )
    expected, centroids = reference_kmeans(vectors, seeds, 4)
    assert [
        (row.cluster, row.distance)
        for row in result.assignments.orderBy("vec_id").collect()
    ] == expected
    for row, centroid in zip(
        result.clusters.orderBy("cluster").collect(), centroids, strict=True
    ):
        distances = [
            distance for cluster, distance in expected if cluster == row.cluster
        ]
        assert (row.centroid, row.size, row.cluster_inertia) == (
            centroid,
            len(distances),
            min(sum(distances), MAX_INT64),
        )
    assert result.inertia == min(sum(distance for _, distance in expected), MAX_INT64)


def test_bounds_skip_full_scan_for_most_vectors(spark):
    vectors_df = table(spark, make_blobs(random.Random(1), 3000, 3, 40, 1000))
    first_count, *later_counts = cluster_vectors(
        vectors_df, select_initial_centroids(vectors_df, 12, 3), rounds=4
    ).scanned
    assert first_count == 3000 and sum(later_counts) < 0.5 * 3000 * len(later_counts)


@pytest.mark.parametrize("dimensions", [1, 2, 3, 8])
def test_drift_bound_holds_for_points_within_radius(dimensions):
    rng = np.random.default_rng(dimensions)
    centroids, shifts = (
        rng.normal(size=(1500, dimensions)) * rng.choice([0, 0.3, 1, 5], (1500, 1))
        for _ in range(2)
    )
    points = rng.normal(size=(800, 1, dimensions))
    points *= rng.choice([1, 1, 0.5, 0], (800, 1, 1)) / np.linalg.norm(
        points, axis=2, keepdims=True
    )
    distance_decreases = np.linalg.norm(points - centroids, axis=2) - np.linalg.norm(
        points - centroids - shifts, axis=2
    )
    bounds = compute_drift_bounds(centroids, shifts, 1.0)
    drifts = np.linalg.norm(shifts, axis=1)
    assert (distance_decreases.max(axis=0) <= bounds).all() and (
        bounds <= drifts + 1e-4
    ).all()
    assert bounds.sum() < 0.3 * drifts.sum()


def test_full_drift_applies_only_when_centroid_moves_toward_cluster():
    def compute_drift(new_centroid):
        return compute_cluster_drift(
            np.array([[0, 0], [100, 0]]),
            np.array([[0, 0], new_centroid]),
            np.array([10.0, 0]),
        )[0]

    assert compute_drift([80, 0]) == pytest.approx(20, abs=1e-3)
    assert 0 < compute_drift([100, 4]) < 0.4
    assert compute_drift([120, 0]) < -15


def test_handles_invalid_vectors_and_null_or_duplicate_ids(spark):
    vectors = [[1, 1], [1, 1], [9, 9], None, [1, None], [1, 2, 3], [], [7, 7]]
    vectors_df = table(spark, vectors, [1, 1, None, 2, 3, 4, 5, 1]).selectExpr(
        "*", "'x' AS cluster", "'y' AS bound"
    )
    seeds = select_initial_centroids(vectors_df, 16, 2)
    assert seeds.tolist() == [[1, 1], [1, 1], [7, 7], [9, 9]]
    result = cluster_vectors(vectors_df, seeds, rounds=3)
    assert sorted(map(tuple, result.assignments.collect()), key=str) == [
        (1, 0, 0),
        (1, 0, 0),
        (1, 2, 0),
        (None, 3, 0),
    ]
    assert result.scanned == (4,)


def test_handles_single_centroid_and_empty_input(spark):
    result = cluster_vectors(table(spark, [[-3], [0]]), np.array([[5]]), rounds=2)
    assert (result.clusters.first().centroid, result.inertia) == ([-2], 5)
    result = cluster_vectors(
        table(spark, []), select_initial_centroids(table(spark, []), 3, 2), rounds=2
    )
    assert (result.assignments.count(), result.clusters.count(), result.inertia) == (
        0,
        0,
        0,
    )


def test_rejects_float_embeddings_and_oversized_centroid_matrix(spark):
    with pytest.raises(TypeError, match="integers"):
        select_initial_centroids(
            spark.sql("SELECT 1 AS vec_id, array(0.5D) AS embedding"), 1, 1
        )
    with pytest.raises(ValueError, match="centroids times dimensions"):
        select_initial_centroids(table(spark, []), 1 << 20, 64)
