"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Each source gets a target word count based on its weight. As many full copies of the source as fit
are always included, and the remainder is sampled without replacement: each document gets an inclusion
probability and a random number, and is ranked by its random odds divided by its inclusion odds. Like
the target, the sample size is measured in words: the sample is the prefix of the ranking whose word
count is closest to the remainder. A source therefore misses its target by at most half a document.

Edge cases: a null source is treated like any other source, and a source without a weight is not
sampled. A null or negative size counts as 0, and such a document is never selected. Rows with the
same id (including null), source and size get the same random number and are selected together.
Result columns overwrite input columns of the same name. Empty input gives empty output. Results
are deterministic.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.frames import (
    materialize_shared,
    with_prefix_sum,
    with_struct_fields,
    workspace,
)
from shelfwatch.operators.relational import join_summary


def assign_cyclic_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, assigning ``weights`` round-robin in code point order, nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.lit([float(weight) for weight in weights])[source_index % len(weights)]
    return (
        documents.select("source").distinct().select("source", weight.alias("weight"))
    )


def plan_mix(
    documents: DataFrame,
    weights_df: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    size_exponent: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Build the sampling plan for ``apply_mix``, with one row per source.

    ``documents`` must have ``doc_id``, ``source`` and ``size``, and is scanned several times. The targets
    sum to ``share`` of the total size. Each is capped at ``max_copies`` times its source's size, and the
    excess is redistributed to the other sources by weight. Inclusion probabilities are proportional to
    ``size ** size_exponent``, capped at 1: an exponent of 0 samples uniformly, and 1 in proportion to size.
    """
    with workspace(documents.sparkSession) as materialize:
        sizes_df = documents.select(
            "doc_id", "source", _non_negative_size().alias("size")
        )
        histogram_df = materialize(
            sizes_df.groupBy("source", "size").agg(F.sum("size").alias("words"))
        )
        sources_df = join_summary(
            histogram_df.groupBy("source").agg(F.sum("words").alias("source_size")),
            weights_df.groupBy("source").agg(F.max("weight").alias("weight")),
            ["source"],
        ).withColumns(
            {
                "weight": F.greatest(F.col("weight").cast("double"), F.lit(0.0)),
                "limit": F.col("source_size") * max_copies,
                "amount": F.sum("source_size").over(Window.partitionBy())
                * float(share),
            }
        )
        targets_df = materialize(
            _solve_water_filling(sources_df, [], "source").selectExpr(
                "source",
                "source_size",
                "least(limit, level * weight) AS target",
                "if(source_size = 0, 0, floor(target / source_size)) AS whole_copies",
                "target - whole_copies * source_size AS amount",
            )
        )
        size_buckets_df = join_summary(
            histogram_df, targets_df, ["source"]
        ).withColumns(
            {
                "limit": F.col("words"),
                "weight": F.col("words")
                * F.pow(F.greatest("size", F.lit(1)), size_exponent),
            }
        )
        plans_df = materialize(
            _solve_water_filling(size_buckets_df, ["source"], "size")
            .select(
                *targets_df.columns,
                "level",
                F.lit(float(size_exponent)).alias("exponent"),
                F.lit(seed).alias("seed"),
            )
            .distinct()
            .select("source", F.struct("*").alias("plan"))
        )
        ranked_df = join_summary(
            sizes_df.filter("size > 0"), plans_df, ["source"]
        ).withColumn("rank", _pareto_rank(F.col("plan")))
        candidates_df = ranked_df.groupBy("source", "rank").agg(
            F.sum("size").alias("words"), F.max("plan.amount").alias("amount")
        )
        sampled_df = with_prefix_sum(
            candidates_df, "source", ["rank"], F.col("words"), materialize
        ).filter("before + words / 2 < amount")
        cutoffs_df = sampled_df.groupBy("source").agg(
            F.max("rank").alias("last_rank"), F.count("*").alias("n_drawn")
        )
        return materialize_shared(
            join_summary(plans_df.select("plan.*"), cutoffs_df, ["source"]).drop(
                "amount"
            ),
            "mix_plan",
        )


def apply_mix(documents: DataFrame, plans_df: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target``, ``inclusion``, ``copies`` and ``taken`` (copies times size).

    Each document's result depends only on its own row and its source's plan, so texts are not
    shuffled as long as Spark considers the plans small enough to broadcast.
    """
    plan_alias = f"_{uuid.uuid4().hex}"
    plan = F.col(plan_alias)
    joined_df = documents.join(
        plans_df.select(F.struct("*").alias(plan_alias)),
        F.col("source").eqNullSafe(plan.source),
        "left",
    )
    is_sampled = F.coalesce(_pareto_rank(plan) <= plan.last_rank, F.lit(False))
    copies = F.coalesce(
        F.when(_non_negative_size() > 0, plan.whole_copies + is_sampled.cast("int")),
        F.lit(0),
    )
    result_struct = F.struct(
        plan.source_size.alias("source_size"),
        plan.target.alias("target"),
        _inclusion_probability(plan).alias("inclusion"),
        copies.cast("int").alias("copies"),
        (copies * _non_negative_size()).alias("taken"),
    )
    return with_struct_fields(joined_df, result_struct).drop(plan_alias)


def _non_negative_size() -> Column:
    return F.greatest(F.col("size").cast("bigint"), F.lit(0))


def _inclusion_probability(plan: Column) -> Column:
    return F.when(
        _non_negative_size() > 0,
        F.least(plan.level * F.pow(_non_negative_size(), plan.exponent), F.lit(1.0)),
    ).otherwise(0.0)


def _pareto_rank(plan: Column) -> Column:
    """Return random odds divided by inclusion odds: 0 if the inclusion probability is 1, and null if it is 0."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(plan.seed, "doc_id", _non_negative_size()), 12)
        + 0.5
    ) / 2**52
    return (
        uniform
        / (1 - uniform)
        * F.try_divide(1 - _inclusion_probability(plan), _inclusion_probability(plan))
    )


def _solve_water_filling(
    df: DataFrame, partition_columns: Sequence[str], tiebreak_column: str
) -> DataFrame:
    """Add the ``level`` at which the allocations ``least(limit, level * weight)`` sum to ``amount``.

    Rows saturate in order of ``limit / weight``. Each row yields a candidate level by assuming that all
    preceding rows are saturated. No candidate exceeds the true level, so the maximum is the solution.
    """
    group_window = Window.partitionBy(*partition_columns)
    running_window = group_window.orderBy(
        F.try_divide("limit", "weight").asc_nulls_last(), tiebreak_column
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    remaining_amount = (
        F.col("amount") - F.sum("limit").over(running_window) + F.col("limit")
    )
    remaining_weight = F.sum("weight").over(
        running_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    remaining_weight = (
        remaining_weight - F.sum("weight").over(running_window) + F.col("weight")
    )
    candidates_df = df.withColumn(
        "level",
        F.when(F.col("weight") > 0, remaining_amount / remaining_weight).otherwise(0.0),
    )
    return candidates_df.withColumn("level", F.max("level").over(group_window))
