"""Classifies products by type, using a model trained on hand-labelled names."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.text import ascii_lower
from shelfwatch.models.training import (
    fit_and_save,
    mark_holdout,
    write_quality_metrics,
    build_term_vectorizer,
    with_terms,
)
from shelfwatch.operators.relational import keep_first
from shelfwatch.sinks.folders import resolve_output_folder
from shelfwatch.sinks.tables import replace_table
from shelfwatch.sources.tables import read_table


def majority_labels(labels: DataFrame) -> DataFrame:
    """Return each labelled ``product`` with its most frequent type as ``label``, breaking ties alphabetically."""
    label_counts = (
        labels.filter("product_type IS NOT NULL")
        .groupBy("product", F.col("product_type").alias("label"))
        .count()
    )
    return keep_first(label_counts, ["product"], [F.desc("count"), "label"]).drop(
        "count"
    )


def assign_types(products: DataFrame, labels: DataFrame, output_dir: str) -> DataFrame:
    """Return ``products`` with their ``label``, if any, and the type ``predicted`` from the name alone.

    Naive Bayes trains in a single pass and is robust to a small amount of label noise.
    """
    examples = replace_table(majority_labels(labels), f"{output_dir}/examples")
    examples, train_count = mark_holdout(examples, "label", ascii_lower("product"))
    products_with_labels = products.join(examples, "product", "left").fillna(
        {"held_out": False}
    )
    if not train_count:
        return products_with_labels.withColumn("predicted", F.lit(None).cast("string"))

    stages = [
        StringIndexer(
            inputCol="type", outputCol="type_no", stringOrderType="alphabetAsc"
        ),
        build_term_vectorizer(),
        NaiveBayes(labelCol="type_no", smoothing=0.1),
    ]
    train_df = with_terms(examples.filter("NOT held_out")).withColumnRenamed(
        "label", "type"
    )
    model = fit_and_save(stages, train_df, output_dir)
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=model.stages[0].labels
    )

    def predict(df: DataFrame) -> DataFrame:
        return label_decoder.transform(model.transform(with_terms(df))).select(
            *df.columns, "predicted"
        )

    holdout_predictions = predict(examples.filter("held_out"))
    write_quality_metrics(
        holdout_predictions.selectExpr(
            "count(*) AS held_out", "avg(int(predicted = label)) AS accuracy"
        ),
        output_dir,
    )
    return predict(products_with_labels)


def product_type_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the labelled names and predict a type for every product in the warehouse."""
    products = read_table(spark, data_dir, "offer_history").select("product").distinct()
    labels = read_table(spark, data_dir, "product_labels")
    return assign_types(
        products, labels, resolve_output_folder(spark, output_dir, "product_types")
    )
