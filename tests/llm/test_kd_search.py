"""Test k-d tree top-k search against brute-force pairwise scoring."""

import numpy as np
import pytest

from shelfwatch.llm import kd_search
from shelfwatch.llm.kd_search import KdTree, split_points, top_k


def table(spark, vectors, element_type="bigint"):
    return spark.createDataFrame(
        list(enumerate(vectors)), f"vec_id bigint, embedding array<{element_type}>"
    )


@pytest.mark.parametrize("metric", ["inner_product", "euclidean"])
def test_matches_brute_force_across_shards_and_blocks_with_ties_and_duplicates(
    spark, metric
):
    points = np.random.default_rng(5).integers(-4, 5, (600, 4))
    points[::3] = points[0]
    scores = (
        points @ points.T
        if metric == "inner_product"
        else -((points[:, None] - points) ** 2).sum(axis=2)
    )
    expected = []
    for query in range(0, 600, 10):
        neighbors = [
            neighbor
            for neighbor in np.argsort(-scores[query], kind="stable").tolist()
            if neighbor != query
        ]
        expected += [
            (query, rank, neighbor, scores[query, neighbor])
            for rank, neighbor in enumerate(neighbors[:5], 1)
        ]
    vectors_df = table(spark, points.tolist())
    result_df = top_k(
        vectors_df,
        vectors_df.filter("vec_id % 10 = 0"),
        5,
        metric,
        shard_bytes=4500,
        block_rows=25,
        leaf_rows=4,
    )
    assert sorted(map(tuple, result_df.collect())) == expected


def test_handles_fewer_than_k_neighbors_ragged_vectors_and_large_values(spark):
    large = 2**30 + 1
    vectors_df = table(spark, [[large, 1], [large], [large, 1, 9], [], None, [1, None]])
    result_df = top_k(vectors_df, vectors_df.filter("vec_id = 0"), 5, shard_bytes=80)
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 2, large * large + 1),
        (0, 2, 1, large * large),
        (0, 3, 3, 0),
    ]


def test_supports_float_embeddings_and_self_matches(spark):
    vectors_df = table(spark, [[0.0, 0.0], [0.5, 0.0], [3.0, 4.0]], "double")
    result_df = top_k(
        vectors_df, vectors_df.filter("vec_id = 0"), 2, "euclidean", exclude_self=False
    )
    assert sorted(map(tuple, result_df.collect())) == [(0, 1, 0, 0.0), (0, 2, 1, -0.25)]


def test_bounding_boxes_and_score_thresholds_prune_leaves():
    rng = np.random.default_rng(6)
    tree = KdTree(
        **split_points(rng.random((4096, 3)), np.arange(4096), 16), metric="euclidean"
    )
    queries = rng.random((50, 3))
    tree.search(queries, 5, np.full(50, -np.inf))
    baseline_leaves, tree.leaves_scored = tree.leaves_scored, 0
    tree.search(queries, 5, np.full(50, -1e-4))
    assert (
        tree.leaves_scored < baseline_leaves / 2
        and baseline_leaves < 0.05 * 50 * tree.leaves
    )


def test_indexes_each_vector_once_across_query_blocks(spark, monkeypatch):
    def count_and_split(points, ids, leaf_rows):
        indexed_count.add(len(points))
        return split_points(points, ids, leaf_rows)

    indexed_count = spark.sparkContext.accumulator(0)
    vectors_df = table(spark, [[i % 7, i] for i in range(100)])
    monkeypatch.setattr(kd_search, "split_points", count_and_split)
    assert (
        top_k(vectors_df, vectors_df, 1, shard_bytes=2000, block_rows=20).count()
        == indexed_count.value
        == 100
    )
