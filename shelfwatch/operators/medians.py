"""Exact medians for groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.operators.relational import join_summary, estimate_num_partitions
from shelfwatch.sinks.folders import materialize

# Histogram buckets (bands) have a relative width of 0.1%, so an order of magnitude spans about 2,300 of them.
BANDS_PER_LOG_UNIT = 1000

# Groups with up to this many values fit comfortably in one task's memory.
FEW_VALUES = 1 << 16


def exact_median(counts: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact ``median`` of positive values per key, averaging the middle two for even counts.

    ``counts`` contains the keys, ``value_col`` and each value's frequency as ``count``. Spark's built-in
    ``median`` holds all of a group's distinct values in one task's memory. This instead locates the middle
    ranks with a fine-grained histogram and sorts only the one or two buckets that contain them.
    Values are shuffled once, by bucket. Both the histogram and the join to the median buckets reuse that partitioning.
    """
    bucket = F.struct(
        *keys, F.floor(F.log(value_col) * BANDS_PER_LOG_UNIT).alias("number")
    )
    bucketed = (
        counts.filter(F.isnotnull(value_col))
        .select(bucket.alias("band"), value_col, "count")
        .repartition("band")
    )
    contains_median = "upto >= (total + 1) DIV 2 AND upto - count <= total DIV 2"
    key_window = Window.partitionBy(*keys)
    # Referencing the value column lets the histogram reuse the same shuffle as the join.
    histogram = bucketed.groupBy("band").agg(
        F.sum(F.when(F.isnotnull(value_col), F.col("count"))).alias("count")
    )
    median_buckets = (
        histogram.select("band.*", "count")
        .withColumns(
            {
                "upto": F.sum("count").over(key_window.orderBy("number")),
                "total": F.sum("count").over(key_window),
            }
        )
        .filter(contains_median)
        .withColumn("band", F.struct(*keys, "number"))
        .selectExpr("band", "total", "upto - count AS below")
    )
    running_window = (
        Window.partitionBy("band")
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        bucketed.join(median_buckets, "band")
        .withColumn("upto", F.col("below") + F.sum("count").over(running_window))
        .filter(contains_median)
        .select("band.*", value_col)
        .groupBy(*keys)
        .agg(F.avg(value_col).alias("median"))
    )


def median_of_lists(df: DataFrame, keys: Sequence[str], work: str) -> DataFrame:
    """Compute exact medians for high-cardinality keys from a materialized table of ``counts`` arrays (value, count).

    Only large groups use ``exact_median``. Small ones gain nothing from bucketing and are shuffled once, by key.
    """
    group_sizes = df.groupBy(*keys).agg(F.sum(F.size("counts")).alias("size"))
    skewed_keys = materialize(
        group_sizes.filter(F.col("size") > FEW_VALUES).select(*keys), work
    )
    large_groups = join_summary(df, skewed_keys, keys, "left_semi").select(
        *keys, F.inline("counts")
    )
    num_partitions = estimate_num_partitions(
        df, df.select(F.sum(F.size("counts"))).first()[0] or 0
    )
    small_groups = (
        join_summary(df, skewed_keys, keys, "left_anti")
        .repartition(num_partitions, *keys)
        .select(*keys, F.inline("counts"))
    )
    medians = small_groups.groupBy(*keys).agg(
        F.percentile("value", 0.5, F.col("count")).alias("median")
    )
    # Pre-aggregate by value so that a value shared by many arrays does not skew its bucket's partition.
    value_counts = large_groups.groupBy(*keys, "value").agg(
        F.sum("count").alias("count")
    )
    return medians.unionByName(exact_median(value_counts, keys, "value"))
