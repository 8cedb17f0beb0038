"""Exact top-k search with a KD-tree per shard.

The vectors are partitioned into shards of bounded byte size, and each shard's tree is built and
materialized once. Queries are then processed in blocks. Each block first searches a single shard. A query's
k-th score there is then used as a lower bound on all shards, to prune bounding boxes that can't reach it.

Edge cases: a row is dropped if its id or vector is null, or a component is null or not finite.
Shorter vectors are padded with zeros. Ties go to the smaller id. Rows are deduplicated by id,
keeping the smallest vector. A query gets fewer than k rows if there are fewer candidates. Other
columns are ignored, and an empty input on either side produces an empty result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from shelfwatch.llm.arrays import lengths_to_offsets
from shelfwatch.llm.frames import materialize_shared, workspace
from shelfwatch.llm.shard_search import (
    BLOCK_ROWS,
    SHARD_BYTES,
    IndexArrays,
    ShardIndexes,
    plan_shards,
)
from shelfwatch.llm.vectors import HIGHEST, LOWEST, is_finite, to_padded_matrix
from shelfwatch.operators.relational import keep_first

METRICS = ("inner_product", "euclidean")
# Relative tolerance added to upper bounds, so that rounding never prunes a bounding box that contains a tie.
ROUNDING_MARGIN = 1e-9


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    metric: str = "inner_product",
    exclude_self: bool = True,
    shard_bytes: int = SHARD_BYTES,
    block_rows: int = BLOCK_ROWS,
    leaf_rows: int = 512,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` vectors.

    Both inputs have ``vec_id`` and ``embedding``. The score is the inner product, or the negative
    squared distance for 'euclidean'. It is an exact bigint, clamped to that type's range, if both inputs
    hold integers, and a double otherwise. ``exclude_self`` skips the vector with the query's id.
    """
    if k < 1 or metric not in METRICS:
        raise ValueError(f"k must be at least 1, and metric one of {METRICS}")
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in (vectors, queries)
    )
    numeric_type = "bigint" if is_integral else "double"
    output_schema = f"query_id bigint, vec_id bigint, score {numeric_type}"

    with workspace(vectors.sparkSession) as materialize:
        vectors, queries = materialize(
            _filter_valid_vectors(vectors, numeric_type)
        ), materialize(_filter_valid_vectors(queries, numeric_type))
        num_shards, dim = plan_shards(vectors.union(queries), shard_bytes)

        def build_tree(shard: pa.Table) -> IndexArrays:
            return split_points(
                to_padded_matrix(shard["embedding"], dim),
                shard["vec_id"].to_numpy(),
                leaf_rows,
            )

        def search_tree(tree: IndexArrays, block: pa.RecordBatch) -> list[np.ndarray]:
            query_matrix = to_padded_matrix(block["embedding"], dim)
            query_ids = block["vec_id"].to_numpy()
            dtype = _select_score_dtype(query_matrix, tree["lows"][1], tree["highs"][1])
            tree |= {
                name: tree[name].astype(dtype, copy=False)
                for name in ("points", "lows", "highs")
            }
            min_scores = block["floor"].fill_null(0).to_numpy().astype(dtype)
            min_scores[np.array(block["floor"].is_null())] = -np.inf
            excluded_ids = query_ids if exclude_self else None
            query_idx, ids, scores = KdTree(**tree, metric=metric).search(
                query_matrix.astype(dtype), k, min_scores, excluded_ids
            )
            scores = (
                scores.clip(LOWEST, HIGHEST).astype(np.int64)
                if is_integral
                else scores.astype(np.float64)
            )
            return [query_ids[query_idx], ids, scores]

        trees = ShardIndexes.build(vectors, num_shards, build_tree, materialize)
        unbounded_queries = queries.withColumn("floor", F.lit(None).cast(numeric_type))
        initial_hits = trees.search(
            unbounded_queries, search_tree, output_schema, block_rows, everywhere=False
        )
        min_scores = initial_hits.groupBy(F.col("query_id").alias("vec_id")).agg(
            F.when(F.count("*") == k, F.min("score")).alias("floor")
        )
        candidates = trees.search(
            materialize(queries.join(min_scores, "vec_id", "left")),
            search_tree,
            output_schema,
            block_rows,
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return materialize_shared(
            candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
                f"rank <= {k}"
            ),
            "top_k",
        )


def split_points(points: np.ndarray, ids: np.ndarray, leaf_rows: int) -> IndexArrays:
    """Build the arrays of a ``KdTree``. Splitting by position keeps it balanced even with duplicate points."""
    num_leaves = 1 << max(0, math.ceil(math.log2(len(points) / max(leaf_rows, 2))))
    lows, highs = np.zeros((2, 2 * num_leaves, points.shape[1]), points.dtype)
    indices_by_node = {1: np.arange(len(points))}
    for node in range(1, 2 * num_leaves):
        node_points = points[indices_by_node[node]]
        lows[node], highs[node] = node_points.min(axis=0), node_points.max(axis=0)
        if node < num_leaves:
            mid = len(node_points) // 2
            axis = np.argmax(highs[node] / 2 - lows[node] / 2)
            partitioned = indices_by_node.pop(node)[
                np.argpartition(node_points[:, axis], mid)
            ]
            indices_by_node[2 * node], indices_by_node[2 * node + 1] = (
                partitioned[:mid],
                partitioned[mid:],
            )
    order = np.concatenate(list(indices_by_node.values()))
    offsets = lengths_to_offsets(list(map(len, indices_by_node.values())))
    return {
        "points": points[order],
        "ids": ids[order],
        "edges": offsets,
        "lows": lows,
        "highs": highs,
    }


@dataclass
class KdTree:
    """A KD-tree split at the median of the widest axis, with a tight bounding box (``lows``, ``highs``) per node.

    Node 1 is the root and node ``n`` has children ``2n`` and ``2n + 1``. ``edges`` holds leaf offsets into ``points``.
    """

    points: np.ndarray
    ids: np.ndarray
    edges: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    metric: str
    leaves_scored: int = 0

    @property
    def leaves(self) -> int:
        return len(self.edges) - 1

    def search(
        self,
        queries: np.ndarray,
        k: int,
        min_scores: np.ndarray,
        excluded_ids: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, ids and scores of each query's top ``k`` points that meet its minimum score.

        Each query runs its own best-first traversal. The traversals advance in lockstep, so that
        each step takes only a few vectorized operations.
        """
        all_query_idx = np.arange(len(queries))
        scores = np.full((len(queries), k), -np.inf, queries.dtype)
        ids = np.zeros((len(queries), k), np.int64)
        frontier = np.full((len(queries), 2 * self.leaves), -np.inf, queries.dtype)
        frontier[:, 1] = self._bounds(queries, np.ones_like(all_query_idx))
        while True:
            nodes = frontier.argmax(axis=1)
            thresholds = np.maximum(min_scores, scores[:, -1])
            bounds = frontier[all_query_idx, nodes]
            active = (bounds > -np.inf) & (bounds >= thresholds)
            if not active.any():
                query_idx, ranks = np.nonzero(scores > -np.inf)
                return query_idx, ids[query_idx, ranks], scores[query_idx, ranks]
            frontier[all_query_idx, nodes] = -np.inf
            query_idx = np.flatnonzero(active & (nodes < self.leaves))
            for children in (2 * nodes[query_idx], 2 * nodes[query_idx] + 1):
                frontier[query_idx, children] = self._bounds(
                    queries[query_idx], children
                )
            hits = []
            for leaf in np.unique(nodes[active & (nodes >= self.leaves)]):
                query_idx = np.flatnonzero(active & (nodes == leaf))
                leaf_slice = slice(*self.edges[leaf - self.leaves :][:2])
                leaf_ids = self.ids[leaf_slice]
                leaf_scores = self._scores(queries[query_idx], self.points[leaf_slice])
                allowed = (
                    True
                    if excluded_ids is None
                    else leaf_ids != excluded_ids[query_idx, None]
                )
                hit_rows, hit_cols = np.nonzero(
                    (leaf_scores >= thresholds[query_idx, None]) & allowed
                )
                hits.append(
                    (
                        query_idx[hit_rows],
                        leaf_ids[hit_cols],
                        leaf_scores[hit_rows, hit_cols],
                    )
                )
                self.leaves_scored += len(query_idx)
            if hits:
                _merge(ids, scores, *map(np.concatenate, zip(*hits)))

    def _bounds(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return each query's upper bound on the score of any point in its node's bounding box."""
        lows, highs = self.lows[nodes], self.highs[nodes]
        if self.metric == "euclidean":
            terms = -((queries - queries.clip(lows, highs)) ** 2)
        else:
            terms = np.maximum(queries * lows, queries * highs)
        return terms.sum(axis=1) + ROUNDING_MARGIN * np.abs(terms).sum(axis=1)

    def _scores(self, queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        if self.metric == "euclidean":
            return np.stack(
                [-((queries - point) ** 2).sum(axis=1) for point in points], axis=1
            )
        return np.einsum("qd,pd->qp", queries, points)


def _merge(
    ids: np.ndarray,
    scores: np.ndarray,
    query_idx: np.ndarray,
    new_ids: np.ndarray,
    new_scores: np.ndarray,
) -> None:
    """Merge new hits into each query's top-k ``ids`` and ``scores`` in place."""
    affected_queries = np.unique(query_idx)
    k = ids.shape[1]
    query_idx = np.concatenate([affected_queries.repeat(k), query_idx])
    all_ids = np.append(ids[affected_queries], new_ids)
    all_scores = np.append(scores[affected_queries], new_scores)
    order = np.lexsort((all_ids, -all_scores, query_idx))
    top_idx = order[
        np.searchsorted(query_idx[order], affected_queries)[:, None] + np.arange(k)
    ]
    ids[affected_queries], scores[affected_queries] = (
        all_ids[top_idx],
        all_scores[top_idx],
    )


def _select_score_dtype(*arrays: np.ndarray) -> type:
    """Return a float dtype that represents the scores of integer vectors of this magnitude exactly."""
    max_abs = max(np.abs(values.astype(np.float64)).max(initial=0) for values in arrays)
    return (
        np.float64
        if 2 * max_abs * math.sqrt(arrays[0].shape[-1]) < 2**26
        else np.longdouble
    )


def _filter_valid_vectors(df: DataFrame, number: str) -> DataFrame:
    df = df.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast(f"array<{number}>")
    )
    return keep_first(
        df.filter(F.col("vec_id").isNotNull() & is_finite("embedding")),
        ["vec_id"],
        ["embedding"],
    )
