"""Shared training utilities: name features, the holdout split, model persistence and quality metrics."""

from __future__ import annotations

import logging

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.text import match_name
from shelfwatch.sinks.folders import materialize, work_folder
from shelfwatch.sinks.tables import replace_table, replacing

log = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5

# Terms are hashed to this many features, which bounds the model size regardless of catalogue size.
NUM_HASH_FEATURES = 1 << 16
CHAR_NGRAM_SIZE = 5

# Summation order across tasks is nondeterministic. Rounding keeps the floating-point noise out of the results.
SCORE_DECIMALS = 6


def with_terms(df: DataFrame) -> DataFrame:
    """Add ``terms``: the words of ``product`` plus character n-grams across words, since some shops omit spaces."""
    compact_name = F.concat(F.lit("^"), F.replace("terms", F.lit(" ")), F.lit("$"))
    char_ngrams = F.regexp_extract_all(
        compact_name, F.lit(f"(?=(.{{{CHAR_NGRAM_SIZE}}}))")
    )
    normalized = df.withColumn("terms", match_name(F.col("product")))
    return normalized.withColumn("terms", F.concat(F.split("terms", " "), char_ngrams))


def build_term_vectorizer() -> HashingTF:
    """Build a vectorizer that hashes ``terms`` into binary ``features``, with no minimum term frequency."""
    return HashingTF(
        inputCol="terms",
        outputCol="features",
        binary=True,
        numFeatures=NUM_HASH_FEATURES,
    )


def mark_holdout(
    df: DataFrame, label_col: str, *split_keys: Column
) -> tuple[DataFrame, int]:
    """Flag about a fifth of the labelled rows as ``held_out``; return the result and the training row count.

    The split hashes ``split_keys``, so it is deterministic, independent of the label, and keeps rows
    with equal keys on the same side. If it would leave the training set empty, nothing is held out.
    """
    has_label = F.isnotnull(label_col)
    is_holdout = has_label & (F.pmod(F.xxhash64(*split_keys), HOLDOUT_MODULUS) == 0)
    labelled_count, holdout_count = df.select(
        F.count_if(has_label), F.count_if(is_holdout)
    ).first()
    if holdout_count == labelled_count:
        is_holdout, holdout_count = F.lit(False), 0
    return df.withColumn("held_out", is_holdout), labelled_count - holdout_count


def fit_and_save(
    stages: list[Estimator | Transformer], train_df: DataFrame, output_dir: str
) -> PipelineModel:
    """Fit a pipeline, save it as ``model`` in ``output_dir`` and return the reloaded model."""
    model_path = f"{output_dir}/model"
    with replacing(train_df.sparkSession, model_path) as staging_path:
        Pipeline(stages=stages).fit(train_df).save(staging_path)
    return PipelineModel.load(model_path)


def predict_probability(
    df: DataFrame,
    train_df: DataFrame,
    feature_cols: list[str],
    label_col: str,
    output_dir: str,
) -> DataFrame:
    """Add a probability ``score`` from a logistic regression fitted on ``train_df``, or 0.5 if that is empty.

    The solver makes dozens of passes over its input, so identical examples are first collapsed into weighted rows.
    """
    weighted_examples = (
        train_df.selectExpr(*feature_cols, f"double({label_col}) AS label")
        .groupBy(*feature_cols, "label")
        .count()
    )
    with work_folder(df.sparkSession) as work:
        return predict_from_weighted_examples(
            df, materialize(weighted_examples, work), feature_cols, output_dir
        )


def predict_from_weighted_examples(
    df: DataFrame, train_df: DataFrame, feature_cols: list[str], output_dir: str
) -> DataFrame:
    """Score like ``predict_probability``, given a materialized ``train_df`` with a 0/1 ``label`` and a ``count`` weight."""
    if train_df.isEmpty():
        return df.withColumn("score", F.lit(0.5))
    stages = [
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        LogisticRegression(
            family="binomial", weightCol="count", regParam=0.001, maxIter=30, tol=1e-4
        ),
    ]
    model = fit_and_save(stages, train_df, output_dir)
    return model.transform(df).withColumn(
        "score", F.round(vector_to_array("probability")[1], SCORE_DECIMALS)
    )


def write_quality_metrics(metrics: DataFrame, output_dir: str) -> None:
    """Write one row of metrics to the ``quality`` table in ``output_dir`` and log it."""
    saved_metrics = replace_table(metrics, f"{output_dir}/quality")
    if log.isEnabledFor(logging.INFO):
        log.info("quality of %s: %s", output_dir, saved_metrics.first().asDict())
