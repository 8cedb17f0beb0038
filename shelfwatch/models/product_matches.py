"""Classifies whether two names refer to the same product, using a model trained on reviewed pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.text import delete, match_name
from shelfwatch.models.training import (
    mark_holdout,
    write_quality_metrics,
    predict_probability,
)
from shelfwatch.sinks.folders import resolve_output_folder
from shelfwatch.sinks.tables import replace_table
from shelfwatch.sources.tables import read_table


def _similarity_features(a: Column, b: Column) -> dict[str, Column]:
    """Build symmetric similarity features for two normalized names.

    Listings of the same product add or omit tokens, whereas a related model substitutes them.
    The features therefore distinguish unmatched tokens on both sides from those on only one side.
    """
    tokenizers = {
        "words": lambda name: F.split(name, " "),
        "numbers": lambda name: F.regexp_extract_all(name, F.lit("[0-9]+"), 0),
        "trigrams": lambda name: F.regexp_extract_all(
            delete(name, " "), F.lit("(?=(...))")
        ),
    }
    features = {"same_letters": (delete(a, " ") == delete(b, " ")).cast("double")}
    for token_type, tokenize in tokenizers.items():
        left, right = tokenize(a), tokenize(b)
        diff_sizes = [
            F.size(F.array_except(left, right)),
            F.size(F.array_except(right, left)),
        ]
        overlap = F.size(F.array_intersect(left, right)) + 1
        features[f"{token_type}_jaccard"] = overlap / (
            overlap + diff_sizes[0] + diff_sizes[1]
        )
        features[f"{token_type}_containment"] = overlap / (
            overlap + F.least(*diff_sizes)
        )
        features[f"{token_type}_conflict"] = F.signum(F.least(*diff_sizes))
        features[f"{token_type}_differ"] = F.signum(F.greatest(*diff_sizes))
    return features


def score_pairs(pairs: DataFrame, output_dir: str) -> DataFrame:
    """Return the match probability as ``score`` for every pair, including unreviewed pairs."""
    name_cols = (match_name(F.col(f"product_{side}")).alias(side) for side in "ab")
    normalized_pairs = pairs.select("pair_id", "same_article", *name_cols)
    features = _similarity_features(F.col("a"), F.col("b"))
    examples = replace_table(
        normalized_pairs.withColumns(features), f"{output_dir}/examples"
    )
    examples, _ = mark_holdout(
        examples, "same_article", F.least("a", "b"), F.greatest("a", "b")
    )

    train_df = examples.filter("same_article IS NOT NULL AND NOT held_out")
    predictions = predict_probability(
        examples, train_df, list(features), "same_article", output_dir
    ).selectExpr(
        "pair_id", "same_article", "held_out", "score", "score >= 0.5 AS predicted"
    )
    accuracy = "avg(int(predicted = same_article)) AS accuracy"
    write_quality_metrics(
        predictions.filter("held_out").selectExpr("count(*) AS held_out", accuracy),
        output_dir,
    )
    return predictions


def product_match_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the reviewed name pairs and score all pairs, including those awaiting review."""
    return score_pairs(
        read_table(spark, data_dir, "match_labels"),
        resolve_output_folder(spark, output_dir, "product_matches"),
    )
