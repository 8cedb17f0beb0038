"""Length-bucketed batching, with bucket lengths chosen to minimise padding.

Documents are split into sequences of at most ``max_length`` tokens, so nothing is truncated. Only the
length histogram, which has at most ``max_length`` rows, is collected to the driver, where dynamic
programming finds the optimal bucket lengths. Within each bucket, sequences are shuffled
deterministically and assigned to batches that fill the token budget.

Edge cases: a document with a null or non-positive length yields one row with 0 tokens and no bucket
or batch. Rows with the same id and length get a copy index and are all batched; null ids are valid.
Ties between bucket sets go to the one with shorter lengths, comparing the longest first.
Other columns are ignored. Empty input produces empty output. Results are deterministic.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.arrays import lengths_to_offsets
from shelfwatch.llm.frames import materialize_shared, with_prefix_sum, workspace
from shelfwatch.operators.relational import explode_range, union_all


def find_optimal_buckets(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return up to ``n_buckets`` bucket lengths that minimise total padding, in ascending order."""
    lengths = sorted(histogram)
    cumulative_counts = lengths_to_offsets(
        np.array([histogram[length] for length in lengths], np.int64)
    )
    n_buckets = min(n_buckets, len(lengths))
    # min_cost[b, n] is the minimum padded token count for the n shortest lengths using b buckets.
    min_cost = np.full((n_buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    split_points = np.zeros_like(min_cost)
    min_cost[0, 0] = 0
    for end, length in enumerate(lengths, 1):
        candidate_costs = min_cost[:-1, :end] + length * (
            cumulative_counts[end] - cumulative_counts[:end]
        )
        min_cost[1:, end], split_points[1:, end] = candidate_costs.min(
            axis=1
        ), candidate_costs.argmin(axis=1)
    bucket_lengths, end = [], len(lengths)
    for n_remaining in range(n_buckets, 0, -1):
        bucket_lengths.append(lengths[end - 1])
        end = split_points[n_remaining, end]
    return bucket_lengths[::-1]


def bucket_batches(
    documents: DataFrame,
    max_length: int = 2048,
    n_buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Split and batch ``documents`` (columns ``doc_id`` and ``n_tokens``), returning one row per sequence.

    A sequence spans ``n_tokens`` tokens from offset ``start`` in one ``copy`` of ``doc_id``. It is padded
    to ``bucket_length`` and occupies row ``slot`` of batch ``batch_id``. Batch ids start at 0. Batches hold
    at most ``token_budget`` tokens including padding, and only the last in each bucket may be partial.
    """
    if not 1 <= max_length <= token_budget or n_buckets < 1:
        raise ValueError(
            "max_length must be from 1 to token_budget, and n_buckets at least 1"
        )
    with workspace(documents.sparkSession) as materialize:
        sequences_df = materialize(_split_into_sequences(documents, max_length))
        non_empty_df = sequences_df.filter("n_tokens > 0")
        histogram = dict(non_empty_df.groupBy("n_tokens").count().collect())
        bucket_lengths = np.array(
            find_optimal_buckets(histogram, n_buckets) or [max_length]
        )
        bucket_counts = np.bincount(
            np.searchsorted(bucket_lengths, list(histogram)),
            list(histogram.values()),
            len(bucket_lengths),
        )
        batch_offsets = lengths_to_offsets(
            np.ceil(bucket_counts / (token_budget // bucket_lengths)).astype(np.int64)
        )

        bucket_index = F.size(
            F.filter(F.lit(bucket_lengths), lambda length: length < F.col("n_tokens"))
        )
        bucketed_df = non_empty_df.withColumns(
            {
                "bucket": bucket_index,
                "draw": F.xxhash64(F.lit(seed), *non_empty_df.columns),
            }
        )
        numbered_df = with_prefix_sum(
            bucketed_df,
            "bucket",
            ["draw", *non_empty_df.columns],
            F.lit(1),
            materialize,
        ).withColumns(
            {
                "bucket_length": F.lit(bucket_lengths)[F.col("bucket")],
                "first_batch": F.lit(batch_offsets)[F.col("bucket")],
            }
        )
        batched_df = numbered_df.selectExpr(
            *non_empty_df.columns,
            "bucket_length",
            "bucket_length - n_tokens AS padding",
            f"first_batch + before DIV ({token_budget} DIV bucket_length) AS batch_id",
            f"before % ({token_budget} DIV bucket_length) AS slot",
        )
        return materialize_shared(
            union_all(batched_df, sequences_df.filter("n_tokens = 0")), "batches"
        )


def _split_into_sequences(documents: DataFrame, max_length: int) -> DataFrame:
    length = F.greatest(F.col("n_tokens").cast("bigint"), F.lit(0))
    copy_counts_df = documents.groupBy("doc_id", length.alias("length")).count()
    return (
        explode_range(copy_counts_df, F.lit(0), F.col("count") - 1, "copy")
        .selectExpr(
            "*",
            f"explode(sequence(0L, greatest(length - 1, 0), {max_length})) AS start",
        )
        .selectExpr(
            "doc_id",
            "copy",
            "start",
            f"least(length - start, {max_length}) AS n_tokens",
        )
    )
