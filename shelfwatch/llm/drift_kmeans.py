"""Exact k-means with geometrically tightened drift bounds, based on Ryšavý and Hamerly (2016).

Each vector stores a lower bound on its distance to every centroid other than its own. When centroids
move, the classic method decreases that bound by the largest displacement. However, each cluster has a
bounding sphere, and a centroid moving past or away from it approaches its points by much less than
the full displacement. ``compute_drift_bounds`` computes this tighter bound in the plane spanned by the
sphere's centre and the centroid's old and new positions. A vector closer to its own centroid than its
lower bound keeps its cluster; only the rest are compared with all centroids. The result is identical
to that of Lloyd's algorithm.

Vectors are never shuffled. Each round is a narrow transformation that writes them and their bounds to
the shared folder, and the driver collects only one sum per cluster and component. Vectors and centroids
are integers, so the result does not depend on partitioning.

Edge cases: vectors that are null, contain a null or differ in length from the centroids are dropped.
Every other row gets a result, including duplicates and rows with a null id. Ties go to the centroid
with the lower index, and an empty cluster keeps its centroid. Distances and their sums are clamped to
the maximum bigint. Other columns are ignored, and empty input produces empty results.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.frames import ddl_to_arrow_schema, materialize_shared
from shelfwatch.llm.vectors import (
    HIGHEST,
    select_exact_dtype,
    select_integer_vectors,
    to_padded_matrix,
    to_bigint,
)
from shelfwatch.sinks.folders import materialize, work_folder

# Limits the broadcast centroids and their collected sums to 32 MB.
MAX_CENTROID_COMPONENTS = 1 << 22
# Maximum number of distances a task holds in memory at once.
MAX_DISTANCES_PER_BLOCK = 1 << 21
# Relative tolerance on the bounds, so that rounding error never hides a nearer centroid or a tie.
ROUNDING_MARGIN = 1e-6

_STATE_SCHEMA = "vec_id bigint, embedding array<bigint>, cluster int, distance bigint, reach double, bound double, scanned int"
_CLUSTER_STATS_SCHEMA = "cluster int, reach double, sums array<decimal(38, 0)>"


@dataclass(frozen=True)
class ClusteringResult:
    """The result of ``cluster_vectors``.

    ``assignments`` has ``vec_id``, ``cluster`` and the squared ``distance``. ``clusters`` has one row per
    ``cluster`` with its ``centroid``, ``size`` and ``cluster_inertia`` (the sum of squared distances).
    ``inertia`` is the total over all clusters. ``scanned`` holds, for each assignment pass, the number
    of vectors that had to be compared with all centroids.
    """

    assignments: DataFrame
    clusters: DataFrame
    inertia: int
    scanned: tuple[int, ...]


@dataclass(frozen=True)
class _ClusterStats:
    """Each cluster's radius and exact aggregates over its vectors."""

    radii: np.ndarray
    sizes: np.ndarray
    inertias: np.ndarray
    scanned: np.ndarray
    sums: np.ndarray


def select_initial_centroids(
    vectors_df: DataFrame, k: int, dimensions: int, seed: int = 1
) -> np.ndarray:
    """Return the first ``k`` vectors of length ``dimensions``, ordered by the SHA-256 of ``<seed>:<vec_id>``.

    Returns all of them if there are fewer than ``k``. Null ids sort last, and duplicate ids are ordered by vector.
    """
    _validate_centroid_size(k, dimensions)
    sort_key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    sampled_rows = (
        _filter_valid_vectors(vectors_df, dimensions)
        .orderBy(sort_key.asc_nulls_last(), "embedding")
        .limit(k)
        .collect()
    )
    return np.array([row.embedding for row in sampled_rows], np.int64).reshape(
        -1, dimensions
    )


def cluster_vectors(
    vectors_df: DataFrame, centroids: np.ndarray, rounds: int
) -> ClusteringResult:
    """Cluster ``vectors_df`` (``vec_id`` and an integer ``embedding``), starting from the rows of ``centroids``.

    Each round assigns every vector to its nearest centroid and moves each centroid to the mean of its
    vectors, rounded down. A final assignment pass follows. Stops early once no centroid moves.
    """
    spark = vectors_df.sparkSession
    centroids = np.asarray(centroids, np.int64)
    _validate_centroid_size(max(len(centroids), 1), centroids.shape[1])
    state_df = _filter_valid_vectors(vectors_df, centroids.shape[1]).selectExpr(
        "*", "0 AS cluster", "0D AS bound"
    )
    if rounds < 0 or not (len(centroids) or state_df.isEmpty()):
        raise ValueError(
            "rounds must not be negative, and vectors need at least one centroid"
        )

    drift, scan_counts = np.zeros(len(centroids)), []
    with ExitStack() as even_stack, ExitStack() as odd_stack:
        for round_idx in range(rounds + 1):
            # Alternate work folders so that only the current input and output tables exist at any time.
            stack = odd_stack if round_idx % 2 else even_stack
            stack.close()
            state_df = materialize(
                _assign_clusters(state_df, centroids, drift),
                stack.enter_context(work_folder(spark)),
            )
            stats = _aggregate_cluster_stats(state_df, *centroids.shape)
            scan_counts.append(int(stats.scanned.sum()))
            non_empty, new_centroids = stats.sizes > 0, centroids.copy()
            new_centroids[non_empty] = (
                stats.sums[non_empty] // stats.sizes[non_empty, None]
            )
            if round_idx == rounds or np.array_equal(new_centroids, centroids):
                break
            drift, centroids = (
                compute_cluster_drift(centroids, new_centroids, stats.radii),
                new_centroids,
            )
        assignments_df = materialize_shared(
            state_df.select("vec_id", "cluster", "distance"), "clusters"
        )

    schema_ddl = (
        "cluster int, centroid array<bigint>, size bigint, cluster_inertia bigint"
    )
    columns = [
        np.arange(len(centroids)),
        centroids.tolist(),
        to_bigint(stats.sizes),
        to_bigint(stats.inertias),
    ]
    clusters_df = spark.createDataFrame(
        pa.table(columns, schema=ddl_to_arrow_schema(schema_ddl))
    )
    return ClusteringResult(
        assignments_df,
        clusters_df,
        min(int(stats.inertias.sum()), HIGHEST),
        tuple(scan_counts),
    )


def compute_drift_bounds(
    starts: np.ndarray, displacements: np.ndarray, radius: float
) -> np.ndarray:
    """Bound how much closer each displacement brings its centroid to any point in a sphere around the origin.

    Take a displacement of length ``m`` and a point at distances ``d`` and ``e`` from its endpoints, whose
    projection lies ``a`` past the midpoint. Its distance decreases by ``d - e = 2ma / (d + e)``. Since
    ``d + e`` is at least ``m`` and at least twice the point's distance from the midpoint, the decrease is
    at most ``2a`` and at most ``m`` times the cosine of the point's angle to the displacement. The smallest
    such angle on the sphere is at a tangent. If the whole sphere lies behind the midpoint, the centroid
    moves away from every point and the bound is negative.
    """
    lengths = np.linalg.norm(displacements, axis=1)
    centres = -(starts + displacements / 2)
    distances = np.linalg.norm(centres, axis=1)
    parallel = np.einsum("cd,cd->c", centres, displacements) / np.where(
        lengths > 0, lengths, 1
    )
    perpendicular, tangents = (
        np.sqrt(np.maximum(distances**2 - side**2, 0)) for side in (parallel, radius)
    )
    misses_sphere = (distances > radius) & (parallel < tangents)
    cosines = np.where(
        misses_sphere,
        (parallel * tangents + perpendicular * radius)
        / np.where(misses_sphere, distances, 1) ** 2,
        1,
    )
    max_projection = parallel + radius
    max_distance = np.hypot(distances + radius, lengths / 2)
    receding_bounds = (
        lengths * max_projection / np.where(max_distance > 0, max_distance, 1)
    )
    bounds = np.where(
        max_projection > 0,
        np.minimum(lengths * cosines, 2 * max_projection),
        receding_bounds,
    )
    return bounds + ROUNDING_MARGIN * (lengths + distances)


def compute_cluster_drift(
    old_centroids: np.ndarray, new_centroids: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """For each cluster, bound how much closer any other centroid has moved to any of its vectors."""
    old_centroids, new_centroids = (
        c.astype(select_exact_dtype(old_centroids, new_centroids))
        for c in (old_centroids, new_centroids)
    )
    displacements = (new_centroids - old_centroids).astype(np.float64)
    drift = np.zeros(len(old_centroids))
    for cluster, radius in enumerate(radii):
        bounds = compute_drift_bounds(
            (old_centroids - old_centroids[cluster]).astype(np.float64),
            displacements,
            radius,
        )
        drift[cluster] = np.delete(bounds, cluster).max(initial=-np.inf)
    return drift


def reassign_points(
    points: np.ndarray, clusters: np.ndarray, bounds: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Update the points' ``clusters`` and lower ``bounds`` in place.

    Returns each point's squared distance to its centroid, and whether it required a scan of all centroids.
    """
    points, centroids = (
        matrix.astype(select_exact_dtype(points, centroids))
        for matrix in (points, centroids)
    )
    distances = ((points - centroids[clusters]) ** 2).sum(axis=1)
    needs_scan = _float_sqrt(distances) * (1 + ROUNDING_MARGIN) >= bounds
    squared_norms = (centroids**2).sum(axis=1)
    num_blocks = 1 + len(points) * len(centroids) // MAX_DISTANCES_PER_BLOCK
    for rows in np.array_split(np.flatnonzero(needs_scan), num_blocks):
        distance_matrix = (
            (points[rows] ** 2).sum(axis=1)[:, None]
            - 2 * points[rows] @ centroids.T
            + squared_norms
        )
        nearest = np.arange(len(rows)), distance_matrix.argmin(axis=1)
        clusters[rows], distances[rows] = nearest[1], distance_matrix[nearest]
        distance_matrix[nearest] = np.inf
        bounds[rows] = _float_sqrt(distance_matrix.min(axis=1)) * (1 - ROUNDING_MARGIN)
    return distances, needs_scan


def _assign_clusters(
    state_df: DataFrame, centroids: np.ndarray, drift: np.ndarray
) -> DataFrame:
    broadcast = state_df.sparkSession.sparkContext.broadcast((centroids, drift))
    schema = ddl_to_arrow_schema(_STATE_SCHEMA)

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids, drift = broadcast.value
        for batch in batches:
            points = to_padded_matrix(batch["embedding"], centroids.shape[1])
            clusters = np.array(batch["cluster"])
            bounds = batch["bound"].to_numpy() - drift[clusters]
            distances, scanned = reassign_points(points, clusters, bounds, centroids)
            columns = (
                clusters,
                to_bigint(distances),
                _float_sqrt(distances),
                bounds,
                scanned.astype(np.int32),
            )
            yield pa.record_batch(
                [batch["vec_id"], batch["embedding"], *columns], schema=schema
            )

    return state_df.select("vec_id", "embedding", "cluster", "bound").mapInArrow(
        assign_partition, _STATE_SCHEMA
    )


def _aggregate_cluster_stats(
    state_df: DataFrame, k: int, dimensions: int
) -> _ClusterStats:
    """Compute per-cluster statistics. Tasks pre-aggregate, so each emits one row per cluster regardless of its size."""
    schema = ddl_to_arrow_schema(_CLUSTER_STATS_SCHEMA)
    metric_cols = ("one", "distance", "scanned")

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        radii = np.zeros(k)
        sums = np.zeros((k, len(metric_cols) + dimensions), object)
        for batch in (batch.sort_by("cluster") for batch in batches):
            cluster_ids, starts = np.unique(batch["cluster"], return_index=True)
            values = np.column_stack(
                [
                    *(batch[name] for name in metric_cols),
                    to_padded_matrix(batch["embedding"], dimensions),
                ]
            )
            # Sum the high and low 32 bits separately to avoid bigint overflow.
            high, low = (
                np.add.reduceat(half, starts).astype(object)
                for half in (values >> 32, values & 0xFFFFFFFF)
            )
            sums[cluster_ids] += (high << 32) + low
            radii[cluster_ids] = np.maximum(
                radii[cluster_ids],
                np.maximum.reduceat(batch["reach"].to_numpy(), starts),
            )
        cluster_ids = np.flatnonzero(sums[:, 0])
        yield pa.record_batch(
            [cluster_ids, radii[cluster_ids], sums[cluster_ids].tolist()], schema=schema
        )

    partial_df = state_df.selectExpr(
        "cluster", "reach", "1L AS one", *metric_cols[1:], "embedding"
    ).mapInArrow(aggregate_partition, _CLUSTER_STATS_SCHEMA)
    grouped = partial_df.selectExpr(
        "cluster", "reach", "posexplode(sums) AS (place, value)"
    ).groupBy("cluster", "place")
    totals = grouped.agg(
        F.max("reach").alias("reach"), F.sum("value").alias("value")
    ).toArrow()
    radii = np.zeros(k)
    sums = np.zeros((k, len(metric_cols) + dimensions), object)
    radii[totals["cluster"].to_numpy()] = totals["reach"].to_numpy()
    sums[totals["cluster"].to_numpy(), totals["place"].to_numpy()] = [
        int(value.as_py()) for value in totals["value"]
    ]
    return _ClusterStats(
        radii, *sums[:, : len(metric_cols)].T, sums[:, len(metric_cols) :]
    )


def _filter_valid_vectors(vectors_df: DataFrame, dimensions: int) -> DataFrame:
    return select_integer_vectors(vectors_df).filter(F.size("embedding") == dimensions)


def _float_sqrt(squares: np.ndarray) -> np.ndarray:
    return np.sqrt(squares.astype(np.float64))


def _validate_centroid_size(k: int, dimensions: int) -> None:
    if min(k, dimensions) < 1 or k * dimensions > MAX_CENTROID_COMPONENTS:
        raise ValueError(
            f"centroids times dimensions must lie between 1 and {MAX_CENTROID_COMPONENTS}"
        )
