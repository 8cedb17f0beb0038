"""Mine (anchor, positive, hard negative) training triples using exact R-tree search.

A hard negative has a different label from the anchor but scores nearly as high as the positive.
Candidates that score even higher are excluded as likely mislabelled. Vectors are partitioned into
shards of bounded size regardless of label, and each shard's ``str_tree`` is bulk-loaded once. The anchors
then query the trees in two passes: one for positives, and one for negatives in each positive's score window.
When the positives are known, ``mine_negatives_for_pairs`` runs only the second pass.

Edge cases: rows with a null id, label, vector or vector component are dropped. Shorter vectors are
zero-padded. Ties go to the smaller id. Rows are deduplicated by id, keeping the smallest vector and
label. Anchors without positives, and positives without a negative in their window, produce no rows;
a negative score has an empty window. Scores are clamped to the bigint range. Other columns are
ignored, and empty input produces an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.frames import materialize_shared, workspace
from shelfwatch.llm.shard_search import (
    BLOCK_ROWS,
    SHARD_BYTES,
    IndexArrays,
    ShardIndexes,
    plan_shards,
)
from shelfwatch.llm.str_tree import RTree, WindowSearch, build_rtree
from shelfwatch.llm.vectors import (
    HIGHEST,
    LOWEST,
    select_exact_dtype,
    select_integer_vectors,
    to_padded_matrix,
    to_bigint,
)
from shelfwatch.operators.relational import keep_first

_POSITIVE_SCHEMA = "anchor_id bigint, positive_id bigint, positive_score bigint"
_UnpackFn = Callable[
    [pa.Table | pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]
]


def mine_hard_negatives(
    vectors_df: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    shard_bytes: int = SHARD_BYTES,
    block_rows: int = BLOCK_ROWS,
    leaf_rows: int = 256,
    fanout: int = 16,
) -> DataFrame:
    """Return triples as ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``vectors_df`` has ``vec_id``, a ``label`` of any type and an integer ``embedding``. Scores are inner
    products with the anchor. For each row matching ``is_anchor``, selects the top ``positives`` among other
    rows with the same label. For each positive, selects the top ``negatives`` among rows with a different
    label that score between ``percent[0]`` and ``percent[1]`` percent of the positive's score.
    """
    _validate_mining_params(min(positives, negatives), percent)
    with workspace(vectors_df.sparkSession) as materialize_fn:
        prepared_df = materialize_fn(_prepare_vectors(vectors_df, is_anchor))
        trees, unpack = _build_shard_trees(
            prepared_df, shard_bytes, leaf_rows, fanout, materialize_fn
        )

        def find_positives(
            tree: IndexArrays, block: pa.RecordBatch
        ) -> list[np.ndarray]:
            unbounded_windows = np.full((len(block), 1), LOWEST), np.full(
                (len(block), 1), HIGHEST
            )
            search = WindowSearch(
                RTree(**tree),
                unpack(block),
                *unbounded_windows,
                positives,
                same_label=True,
            )
            anchor_idx, _, ids, scores = search.run()
            return [search.query_ids[anchor_idx], ids, scores]

        anchors_df = materialize_fn(prepared_df.filter("is_anchor"))
        pairs = trees.search(anchors_df, find_positives, _POSITIVE_SCHEMA, block_rows)
        pairs = _rank_top_k(pairs, ["anchor_id"], "positive", positives).groupBy(
            F.col("anchor_id").alias("vec_id")
        )
        pairs = pairs.agg(
            F.collect_list(F.struct("positive_id", "positive_score")).alias("found")
        )
        queries_df = materialize_fn(
            anchors_df.join(
                pairs.select("vec_id", "found.positive_id", "found.positive_score"),
                "vec_id",
            )
        )
        return _search_triples(
            trees, unpack, queries_df, positives, negatives, percent, block_rows
        )


def mine_negatives_for_pairs(
    vectors_df: DataFrame,
    pairs_df: DataFrame,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    shard_bytes: int = SHARD_BYTES,
    block_rows: int = BLOCK_ROWS,
    leaf_rows: int = 256,
    fanout: int = 16,
) -> DataFrame:
    """Like ``mine_hard_negatives``, but for known (``anchor_id``, ``positive_id``) pairs such as clicks or citations.

    A positive may have any label, and is never a negative for its own pair. Each pair is searched
    independently, so an anchor may have any number of pairs. Pairs are deduplicated, and are dropped
    if either id is null or does not match a valid vector.
    """
    _validate_mining_params(negatives, percent)
    with workspace(vectors_df.sparkSession) as materialize_fn:
        prepared_df = materialize_fn(
            _prepare_vectors(vectors_df, F.lit(False)).drop("is_anchor")
        )
        trees, unpack = _build_shard_trees(
            prepared_df, shard_bytes, leaf_rows, fanout, materialize_fn
        )
        ids_df = pairs_df.selectExpr(
            "bigint(anchor_id) AS vec_id", "bigint(positive_id) AS positive_id"
        ).distinct()
        positives_df = prepared_df.selectExpr(
            "vec_id AS positive_id", "embedding AS partner"
        )
        score = F.arrow_udf(_inner_products, "bigint")("embedding", "partner")
        array_cols = {
            "positive_id": F.array("positive_id"),
            "positive_score": F.array(score),
        }
        queries_df = materialize_fn(
            ids_df.join(positives_df, "positive_id")
            .join(prepared_df, "vec_id")
            .withColumns(array_cols)
            .drop("partner")
        )
        return _search_triples(
            trees, unpack, queries_df, 1, negatives, percent, block_rows
        )


def compute_score_windows(
    scores: np.ndarray, counts: np.ndarray, percent: tuple[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return inclusive integer bounds at ``percent`` of each row's first ``counts`` scores; other windows are empty."""
    exact_scores = scores.astype(object)
    is_valid = np.arange(scores.shape[1]) < counts[:, None]
    lower_bounds = to_bigint(-(-percent[0] * exact_scores // 100))
    upper_bounds = to_bigint(percent[1] * exact_scores // 100)
    return np.where(is_valid, lower_bounds, HIGHEST), np.where(
        is_valid, upper_bounds, LOWEST
    )


def _validate_mining_params(top_k: int, percent: tuple[int, int]) -> None:
    if top_k < 1 or not 0 <= percent[0] < percent[1]:
        raise ValueError(
            "ask for at least one positive and one negative, and for a rising range of percentages"
        )


def _prepare_vectors(vectors_df: DataFrame, is_anchor: Column) -> DataFrame:
    df = select_integer_vectors(
        vectors_df, F.col("label"), is_anchor.alias("is_anchor")
    ).dropna(subset=["vec_id", "label"])
    df = keep_first(df, ["vec_id"], ["embedding", "label", F.desc("is_anchor")])
    return df.withColumn("label", F.xxhash64("label"))


def _build_shard_trees(
    df: DataFrame, shard_bytes: int, leaf_rows: int, fanout: int, materialize_fn: Keep
) -> tuple[ShardIndexes, _UnpackFn]:
    """Return per-shard R-trees for a materialized table, and a function that unpacks its rows into vectors, ids and labels."""
    shards, dimensions = plan_shards(df, shard_bytes)

    def unpack(
        table: pa.Table | pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return (
            to_padded_matrix(table["embedding"], dimensions),
            table["vec_id"].to_numpy(),
            table["label"].to_numpy(),
        )

    def build_tree(shard: pa.Table) -> IndexArrays:
        return build_rtree(*unpack(shard), leaf_rows, fanout)._asdict()

    return ShardIndexes.build(df, shards, build_tree, materialize_fn), unpack


def _search_triples(
    trees: ShardIndexes,
    unpack: _UnpackFn,
    queries_df: DataFrame,
    positives: int,
    negatives: int,
    percent: tuple[int, int],
    block_rows: int,
) -> DataFrame:
    """Find negatives for anchors whose ``positive_id`` and ``positive_score`` arrays hold up to ``positives`` entries."""
    # Fetch one extra candidate: a window that includes the positive's score may return the positive itself.
    num_candidates = negatives + 1

    def find_negatives(tree: IndexArrays, block: pa.RecordBatch) -> list[np.ndarray]:
        positive_ids, positive_scores = (
            to_padded_matrix(block[name], positives)
            for name in ("positive_id", "positive_score")
        )
        windows = compute_score_windows(
            positive_scores, block["positive_id"].value_lengths().to_numpy(), percent
        )
        search = WindowSearch(
            RTree(**tree), unpack(block), *windows, num_candidates, same_label=False
        )
        anchor_idx, window_idx, ids, scores = search.run()
        return [
            search.query_ids[anchor_idx],
            positive_ids[anchor_idx, window_idx],
            positive_scores[anchor_idx, window_idx],
            ids,
            scores,
        ]

    candidates_df = trees.search(
        queries_df,
        find_negatives,
        f"{_POSITIVE_SCHEMA}, negative_id bigint, negative_score bigint",
        block_rows,
    )
    triples_df = _rank_top_k(
        candidates_df.filter("negative_id != positive_id"),
        ["anchor_id", "positive_id"],
        "negative",
        negatives,
    )
    output_cols = (
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )
    return materialize_shared(triples_df.select(*output_cols), "hard_negatives")


def _inner_products(left: pa.Array, right: pa.Array) -> pa.Array:
    dimensions = max(
        vectors.value_lengths().to_numpy().max(initial=1) for vectors in (left, right)
    )
    matrices = [to_padded_matrix(vectors, int(dimensions)) for vectors in (left, right)]
    left_matrix, right_matrix = (
        matrix.astype(select_exact_dtype(*matrices)) for matrix in matrices
    )
    return pa.array(to_bigint((left_matrix * right_matrix).sum(axis=1)))


def _rank_top_k(
    candidates_df: DataFrame, group_cols: list[str], col_prefix: str, k: int
) -> DataFrame:
    """Rank candidates and keep the top ``k`` per group. Groups stay small because each shard emits only its best rows."""
    rank = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(
            F.desc(f"{col_prefix}_score"), f"{col_prefix}_id"
        )
    )
    return candidates_df.withColumn("rank", rank).filter(F.col("rank") <= k)
