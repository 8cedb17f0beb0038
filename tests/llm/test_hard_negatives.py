"""Test hard negative mining against a brute-force reference and verify R-tree pruning."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwatch.llm.hard_negatives import mine_hard_negatives, mine_negatives_for_pairs
from shelfwatch.llm.str_tree import WindowSearch, build_rtree

VECTOR_SCHEMA = "vec_id bigint, label string, embedding array<bigint>"
SMALL_SHARD_OPTIONS = {
    "shard_bytes": 6000,
    "block_rows": 16,
    "leaf_rows": 4,
    "fanout": 3,
}


def collect_hard_negatives(spark, rows, every=5, **options):
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA).selectExpr(
        "*", "'x' AS shard", "'y' AS rank", "1 AS is_anchor"
    )
    return sorted(
        map(
            tuple,
            mine_hard_negatives(
                vectors_df, F.col("vec_id") % every == 0, **options
            ).collect(),
        )
    )


def brute_force_negatives(rows, every=5):
    triplets = []
    for anchor, label, vector in (row for row in rows if row[0] % every == 0):
        scores = (
            (sum(a * b for a, b in zip(vector, other)), vec_id, other_label)
            for vec_id, other_label, other in rows
            if vec_id != anchor
        )
        ranked = sorted(scores, key=lambda hit: (-hit[0], hit[1]))
        for pos_score, positive, _ in [hit for hit in ranked if hit[2] == label][:5]:
            negatives = [
                hit
                for hit in ranked
                if hit[2] != label and 50 * pos_score <= 100 * hit[0] <= 95 * pos_score
            ]
            triplets += [
                (anchor, positive, rank, vec_id, pos_score, score)
                for rank, (score, vec_id, _) in enumerate(negatives[:3], 1)
            ]
    return sorted(triplets)


@pytest.mark.parametrize(
    "lengths, reach, labels",
    [
        ([3], 50, "abc"),
        ([2], 2, "ab"),
        ([0, 1, 7], 9, "aaaaaaab"),
        ([40], 30, range(150)),
        ([3], 2**30, "ab"),
    ],
    ids=["plain", "ties", "ragged", "rare_labels", "beyond_doubles"],
)
def test_matches_brute_force(spark, lengths, reach, labels):
    rng = random.Random(reach)
    rows = [
        (
            vec_id,
            str(rng.choice(labels)),
            [rng.randint(-reach, reach) for _ in range(rng.choice(lengths))],
        )
        for vec_id in range(-100, 300)
    ]
    expected = brute_force_negatives(rows)
    assert (
        len(expected) > 100
        and collect_hard_negatives(spark, rows, **SMALL_SHARD_OPTIONS) == expected
    )


def test_handles_heavily_duplicated_vector(spark):
    rng = random.Random(5)
    rows = [
        (vec_id, rng.choice("ab"), [rng.randint(0, 9), 7] if vec_id % 3 else [7, 6])
        for vec_id in range(3000)
    ]
    assert collect_hard_negatives(spark, rows, every=50) == brute_force_negatives(
        rows, every=50
    )


def test_handles_score_window_boundaries_nulls_and_duplicate_ids(spark):
    rows = [(0, "a", [1]), (1, "a", [100]), (2, "a", [0]), (3, "a", [-10])]
    rows += [
        (vec_id, "b", [score])
        for vec_id, score in {11: 96, 12: 95, 13: 50, 14: 49, 16: 0, 17: -7}.items()
    ]
    rows += [
        (12, "b", [95]),
        (13, "b", [70]),
        (None, "b", [80]),
        (21, None, [80]),
        (22, "b", None),
        (23, "b", [None]),
    ]
    assert collect_hard_negatives(spark, rows) == [
        (0, 1, 1, 12, 100, 95),
        (0, 1, 2, 13, 100, 50),
        (0, 2, 1, 16, 0, 0),
    ]


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(0, "a", [1]), (1, "b", [1])],
        [(0, "a", [2]), (5, "a", [2])],
        [(1, "a", [])],
    ],
)
def test_returns_empty_when_no_triplets_exist(spark, rows):
    assert collect_hard_negatives(spark, rows) == []


def test_mines_explicit_pairs_with_mixed_labels_and_skewed_anchor(spark):
    def compute_score(left_id, right_id):
        return sum(a * b for a, b in zip(rows[left_id][2], rows[right_id][2]))

    rng = random.Random(8)
    rows = [
        (
            vec_id,
            rng.choice("abc"),
            [rng.randint(-3, 9) for _ in range(rng.choice([0, 2, 3]))],
        )
        for vec_id in range(150)
    ]
    rows[7] = (7, "a", [4, 1, 2])
    pairs = {
        *((7, vec_id) for vec_id in range(150)),
        *((vec_id, vec_id + 1) for vec_id in range(40)),
    }
    expected = []
    for anchor, positive in pairs:
        pos_score = compute_score(anchor, positive)
        candidates = (
            (-compute_score(anchor, vec_id), vec_id)
            for vec_id, label, _ in rows
            if label != rows[anchor][1] and vec_id != positive
        )
        negatives = sorted(
            hit
            for hit in candidates
            if 50 * pos_score <= -100 * hit[0] <= 100 * pos_score
        )
        expected += [
            (anchor, positive, rank, vec_id, pos_score, -negated)
            for rank, (negated, vec_id) in enumerate(negatives[:2], 1)
        ]
    pairs_df = spark.createDataFrame(
        [*pairs, (7, 1), (None, 1), (1, None), (1, 999)],
        "anchor_id int, positive_id int",
    )
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    pairs_df = pairs_df.withColumn("label", F.lit("x"))
    result_df = mine_negatives_for_pairs(
        vectors_df, pairs_df, negatives=2, percent=(50, 100), **SMALL_SHARD_OPTIONS
    )
    assert len(expected) > 200 and sorted(map(tuple, result_df.collect())) == sorted(
        expected
    )
    assert mine_negatives_for_pairs(vectors_df, pairs_df.limit(0)).count() == 0


@pytest.fixture(scope="module")
def tree():
    rng = np.random.default_rng(0)
    return build_rtree(
        rng.integers(-1000, 1000, (30_000, 3)),
        np.arange(30_000),
        rng.integers(0, 3, 30_000),
        16,
        8,
    )


def test_leaves_are_full_and_bounding_boxes_are_tight(tree):
    assert (
        sorted(tree.ids) == list(range(30_000))
        and tree.is_leaf.sum() <= 30_000 / 16 + 3
    )
    for node, children in enumerate(map(slice, tree.starts, tree.ends)):
        lows, highs = (
            (tree.points, tree.points)
            if tree.is_leaf[node]
            else (tree.lows, tree.highs)
        )
        assert (tree.lows[node] == lows[children].min(axis=0)).all()
        assert (tree.highs[node] == highs[children].max(axis=0)).all()


@pytest.mark.parametrize(
    "floor, ceiling, share",
    [(-(2**40), 2**40, 0.01), (0, 300_000, 0.15), (2**30, 2**40, 0)],
)
def test_prunes_nodes_outside_score_window_or_below_kth_score(
    tree, floor, ceiling, share
):
    queries = tree.points[::600].astype(np.int64), tree.ids[::600], tree.labels[::600]
    search = WindowSearch(
        tree,
        queries,
        np.full((50, 1), floor),
        np.full((50, 1), ceiling),
        3,
        same_label=False,
    )
    query_indices, _, _, scores = search.run()
    for i, (vector, _, label) in enumerate(zip(*queries)):
        all_scores = np.sort(tree.points[tree.labels != label] @ vector)[::-1]
        assert (
            scores[query_indices == i].tolist()
            == all_scores[(floor <= all_scores) & (all_scores <= ceiling)][:3].tolist()
        )
    assert search.leaves_scored <= share * 50 * tree.is_leaf.sum()
