"""General-purpose DataFrame operations that tolerate data skew."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE_BLOCK_SIZE = 10_000

# A task can sort this many rows, including their name columns, in under 100 MB.
ROWS_PER_TASK = 1 << 19


def estimate_num_partitions(df: DataFrame, row_count: int) -> int:
    """Estimate the partitions needed to explode ``df`` into ``row_count`` rows. Shuffle size is a poor guide here."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(row_count / ROWS_PER_TASK),
    )


class SkewStats(NamedTuple):
    """A table's row count and a predicate that matches rows with a hot key."""

    rows: int
    is_crowded: Column


def compute_skew_stats(df: DataFrame, key: str) -> SkewStats:
    """Count the rows of ``df`` and identify hot values of ``key``.

    A key is hot if it exceeds an eighth of ``ROWS_PER_TASK``, so the driver collects at most eight hashes per task.
    """
    key_counts = df.groupBy(F.xxhash64(key).alias("hash")).count()
    hot_key_hash = F.when(F.col("count") > ROWS_PER_TASK // 8, F.col("hash"))
    row_count, hot_hashes = key_counts.select(
        F.sum("count"), F.collect_list(hot_key_hash)
    ).first()
    return SkewStats(row_count or 0, F.xxhash64(key).isin(hot_hashes))


def hash_prefixed_keys(keys: Sequence[str | Column]) -> list[str | Column]:
    """Prefix ``keys`` with their hash so Spark sorts on eight bytes instead of long strings. Grouping is unchanged."""
    return [F.xxhash64(*keys), *keys]


def keep_first(
    df: DataFrame, keys: Sequence[str | Column], order_by: Sequence[str | Column]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row according to ``order_by``. Null keys compare equal.

    Spark also applies the rank filter before the shuffle, so a hot key shuffles only one row per task.
    """
    window = Window.partitionBy(*hash_prefixed_keys(keys)).orderBy(*order_by)
    return (
        df.withColumn("_place", F.row_number().over(window))
        .filter("_place = 1")
        .drop("_place")
    )


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a ``summary`` that has one row per key, using null-safe equality.

    Adaptive execution splits a skewed join partition only if both sides come directly from a
    shuffle, which a summary just grouped by the same keys does not. Packing the keys into one
    struct forces a separate shuffle. If the summary is small enough, it is broadcast instead.
    """
    join_key = F.struct(*keys)
    summary = summary.withColumn("_key", join_key).drop(*keys)
    return df.withColumn("_key", join_key).join(summary, "_key", how).drop("_key")


def checksum(*cols: str | Column) -> Column:
    """Aggregate a group's rows into a checksum string that ignores order but reflects duplicates."""
    row_hash = F.xxhash64(*cols, *map(F.isnull, cols))
    return F.concat_ws(":", F.count("*"), F.sum(row_hash.cast("decimal(28)")))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_range(
    df: DataFrame, start: Column, end: Column, output_col: str
) -> DataFrame:
    """Emit one row per integer from ``start`` to ``end`` inclusive, or none if ``end`` is smaller or null.

    Long ranges are split into blocks and repartitioned across the cluster before being exploded.
    """
    bounds = df.withColumns(
        {"_first": start.cast("bigint"), "_last": end.cast("bigint")}
    )
    blocks = bounds.filter("_first <= _last").withColumn(
        "_first", F.explode(F.sequence("_first", "_last", F.lit(RANGE_BLOCK_SIZE)))
    )
    numbers = F.sequence(
        "_first", F.least("_last", F.col("_first") + (RANGE_BLOCK_SIZE - 1))
    )
    return (
        blocks.repartition(
            df.sparkSession.sparkContext.defaultParallelism, *blocks.columns
        )
        .withColumn(output_col, F.explode(numbers.cast("array<int>")))
        .drop("_first", "_last")
    )


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan with too few splits so that expensive per-row work uses every core.

    A scan with at least one split per two cores, which includes any large scan, is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )


def relabel(df: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    """Replace each ``style_label`` in ``column`` with its ``store_name``, leaving unmatched values unchanged."""
    joined = df.join(labels, F.col(column) == F.col("style_label"), "left")
    return joined.withColumn(column, F.coalesce("store_name", column)).select(
        *df.columns
    )


def split_by_time(df: DataFrame, time_col: str, num_splits: int) -> list[DataFrame]:
    """Split ``df`` into ``num_splits`` consecutive, equal-length time ranges, using filters that allow data skipping."""
    min_micros, max_micros = df.select(
        F.unix_micros(F.min(time_col)), F.unix_micros(F.max(time_col))
    ).first()
    if min_micros is None:
        return [df] * num_splits
    boundaries = [
        F.timestamp_micros(
            F.lit(min_micros + (max_micros + 1 - min_micros) * i // num_splits)
        )
        for i in range(num_splits + 1)
    ]
    return [
        df.filter((F.col(time_col) >= start) & (F.col(time_col) < end))
        for start, end in pairwise(boundaries)
    ]
