"""Split skewed pools of near-duplicates so that the Jaccard join avoids an all-pairs comparison.

When the original of a text is missing, its variants may all fall just below the threshold for any anchor.
Their *consensus* (the shingles in a majority of them) approximates the original, and each variant is
represented by its missing and added shingles. Two variants that share such a difference are compared in a
sub-pool keyed by it. For two that share none, the similarity depends only on their difference counts: they
are similar if and only if their ``slack`` values sum to at least 0. Both are then also similar to the variant
with the maximum slack, and are assigned to a sub-pool anchored on it. No similar pair is therefore lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.frames import MaterializeFn
from shelfwatch.operators.relational import join_summary

# A pool is skewed if more than this many of its members are not attached to its anchor.
CROWD_MEMBERS = 512
# Approximate cost of shuffling a set to one more pool, measured in pairwise comparisons within a tile.
PAIRS_PER_MOVE = 128


def find_skewed_pools(members: DataFrame) -> DataFrame:
    """Return each skewed ``pool`` with its ``n_members`` and the number of ``pairs`` that tiles would compare."""
    pool_stats = members.groupBy("pool").agg(
        F.count("*").alias("n_members"), F.expr("count_if(NOT attached) AS loose")
    )
    return pool_stats.filter(f"loose > {CROWD_MEMBERS}").withColumn(
        "pairs", F.expr("double(loose) * n_members")
    )


def split_skewed_pools(
    skewed_pools: DataFrame,
    members: DataFrame,
    sets: DataFrame,
    percent: int,
    all_links: bool,
    materialize: MaterializeFn,
) -> tuple[DataFrame, DataFrame]:
    """Split the skewed pools where that at least halves the cost, and return them with their sub-pools' members.

    A sub-pool keyed by a difference has at most half of its parent's members, so repeated splitting ends quickly.
    """
    member_sets = join_summary(
        members.select("pool", "node", "probes"), skewed_pools, ["pool"], "inner"
    ).join(sets, "node")
    variants = materialize(_diff_from_consensus(member_sets, percent))
    max_slack = variants.groupBy("pool").agg(F.max("slack").alias("most"))
    # A null difference is the key of the sub-pool anchored on the variant with the maximum slack.
    exploded = join_summary(variants, max_slack, ["pool"]).selectExpr(
        *("pool", "node", "probes", "slack"),
        "explode(if(slack + most >= 0, array_append(differences, bigint(NULL)), differences)) AS difference",
    )
    subpools = exploded.groupBy("pool", "difference").agg(
        F.expr("double(count(*)) AS n"),
        F.expr("max(struct(slack, node)).node AS anchor"),
    )
    subpools = materialize(subpools.filter("n > 1"))
    split_cost = F.expr(
        f"sum(n * ({PAIRS_PER_MOVE} + if(difference IS NOT NULL OR {all_links}, n, 0))) AS work"
    )
    split_pools = materialize(
        skewed_pools.join(
            subpools.groupBy("pool").agg(split_cost), "pool", "left"
        ).filter("2 * nvl(work, 0) <= pairs")
    )
    reassigned = join_summary(
        exploded,
        subpools.join(split_pools, "pool", "semi"),
        ["pool", "difference"],
        "inner",
    ).filter("anchor != node")
    return split_pools, reassigned.selectExpr(
        "xxhash64(pool, difference) AS pool", "anchor", "node", "probes"
    )


def _diff_from_consensus(member_sets: DataFrame, percent: int) -> DataFrame:
    pool_shingles = member_sets.selectExpr(
        "pool", "n_members", "explode(shingles) AS shingle"
    )
    majority_shingles = (
        pool_shingles.groupBy(*pool_shingles.columns)
        .count()
        .filter("2 * count > n_members")
    )
    consensus = majority_shingles.groupBy("pool").agg(
        F.collect_list("shingle").alias("consensus")
    )
    variants = join_summary(member_sets, consensus, ["pool"]).withColumn(
        "consensus", F.coalesce("consensus", F.array())
    )
    return variants.selectExpr(
        *("pool", "node", "probes"),
        "array_except(consensus, shingles) AS lacked",
        "array_except(shingles, consensus) AS added",
        "concat(lacked, added) AS differences",
        f"{100 - percent}L * size(consensus) - 200L * size(lacked) - {2 * percent}L * size(added) AS slack",
    ).drop("lacked", "added")
