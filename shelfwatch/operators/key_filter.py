"""Approximate membership filters on hashed keys, using a size-bounded bitmap to avoid shuffling rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.sinks.folders import materialize

# Target number of hashes counted per task. Duplicate hashes are recorded in a bitmap of at most 32 MB.
HASHES_PER_TASK = 1 << 20
BITMAP_WORDS = 1 << 22


def build_duplicate_key_filter(
    df: DataFrame, keys: Sequence[str | Column], row_count: int, work: str
) -> Column:
    """Build a predicate that matches all rows with duplicate ``keys``, plus a few false positives.

    ``df`` should be materialized, with about ``row_count`` rows. Only hashes are shuffled. Null keys compare equal.
    """
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, row_count // HASHES_PER_TASK
    )
    hash_counts = (
        df.select(F.xxhash64(*keys).alias("hash"))
        .repartition(num_partitions, "hash")
        .groupBy("hash")
        .count()
    )
    in_bitmap = bitmap_test(
        materialize(hash_counts.filter("count > 1").drop("count"), work),
        F.col("hash"),
        BITMAP_WORDS,
    )

    @F.arrow_udf("boolean")
    def is_candidate_duplicate(hashes: pa.Array) -> pa.Array:
        return pa.array(in_bitmap(hashes.to_numpy()))

    return is_candidate_duplicate(F.xxhash64(*keys))


def bitmap_test(
    table: DataFrame, key_hash: Column, max_words: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Build an executor-side membership test that matches every 64-bit ``key_hash`` in the materialized ``table``.

    The false positive rate is about 1 in 64, and rises once the number of keys exceeds ``max_words``.
    """
    bitmap = np.zeros(min(table.count() + 1, max_words), np.int64)
    hashes_by_word = table.select(key_hash.alias("key")).groupBy(
        F.pmod(F.shiftright("key", 6), F.lit(len(bitmap)))
    )
    word_indices, bitmasks = (
        hashes_by_word.agg(F.expr("bit_or(shiftleft(1L, int(key & 63)))"))
        .toArrow()
        .columns
    )
    bitmap[word_indices.to_numpy()] = bitmasks.to_numpy()
    broadcast_bitmap = table.sparkSession.sparkContext.broadcast(bitmap)
    return (
        lambda keys: broadcast_bitmap.value[(keys >> 6) % len(broadcast_bitmap.value)]
        >> (keys & 63)
        & 1
        == 1
    )
