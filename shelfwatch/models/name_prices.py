"""Estimates peso prices from product names, to impute missing prices and validate those of new products."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.text import ascii_lower
from shelfwatch.models.training import (
    fit_and_save,
    mark_holdout,
    write_quality_metrics,
    build_term_vectorizer,
    with_terms,
)
from shelfwatch.operators.asof import convert_to_pesos
from shelfwatch.operators.medians import median_of_lists
from shelfwatch.operators.series import (
    SERIES_KEY,
    compute_daily_closes,
    filter_unpriced,
)
from shelfwatch.sinks.folders import materialize, resolve_output_folder, work_folder
from shelfwatch.sinks.tables import replace_table
from shelfwatch.sources.tables import read_table

# L2 penalty as a pseudo-count: a term that occurs in this many names has its coefficient shrunk by half.
RIDGE_PENALTY = 20.0

# Log prices are clipped to this bound so that prices stay finite and positive.
MAX_LOG_PRICE = 700.0

# Round estimates to steps of 0.1% to hide floating-point noise from nondeterministic summation order.
LOG_DECIMALS = 3


def compute_median_prices(
    offers: DataFrame, fx_rates: DataFrame, work: str
) -> DataFrame:
    """Return each distinct ``product`` with its median daily peso price as ``actual``, or null if it has none."""
    prices = convert_to_pesos(compute_daily_closes(offers), fx_rates)
    # Each series is in a single partition, so counting and collecting its prices needs no shuffle.
    price_counts = prices.groupBy(
        *SERIES_KEY, F.col("price_pesos").alias("value")
    ).count()
    non_null_entry = F.when(F.isnotnull("value"), F.struct("value", "count"))
    histograms = price_counts.groupBy(*SERIES_KEY).agg(
        F.collect_list(non_null_entry).alias("counts")
    )
    materialized = materialize(histograms.select("product", "counts"), work)
    medians = median_of_lists(materialized, ["product"], work).withColumnRenamed(
        "median", "actual"
    )
    # The histograms cover every priced product. Reading names from the offers would shuffle each once per input split.
    product_names = materialized.select("product").union(
        filter_unpriced(offers).select("product")
    )
    return product_names.distinct().join(medians, "product", "left")


def estimate_prices(products: DataFrame, output_dir: str) -> DataFrame:
    """Add a price ``estimate`` from a ridge regression of log ``actual`` on the terms in the product name."""
    examples = replace_table(with_terms(products), f"{output_dir}/examples")
    examples, train_count = mark_holdout(examples, "actual", ascii_lower("product"))
    if not train_count:
        return examples.drop("terms").withColumn("estimate", F.lit(None).cast("double"))

    def clip(log_price: Column) -> Column:
        return F.greatest(
            F.least(log_price, F.lit(MAX_LOG_PRICE)), F.lit(-MAX_LOG_PRICE)
        )

    train_df = examples.filter("actual IS NOT NULL AND NOT held_out").withColumn(
        "label", clip(F.log("actual"))
    )
    regression = LinearRegression(
        solver="l-bfgs",
        regParam=RIDGE_PENALTY / train_count,
        standardization=False,
        maxIter=25,
    )
    model = fit_and_save([build_term_vectorizer(), regression], train_df, output_dir)
    estimate = F.exp(clip(F.round("prediction", LOG_DECIMALS)))
    predictions = model.transform(examples).select(
        "product", "actual", "held_out", estimate.alias("estimate")
    )

    median = train_df.select(F.percentile_approx("actual", 0.5)).scalar()
    holdout_predictions = predictions.filter("held_out").withColumn("guess", median)
    metrics = holdout_predictions.selectExpr(
        "count(*) AS held_out",
        "avg(abs(ln(estimate / actual))) AS log_error",
        "avg(abs(ln(guess / actual))) AS log_error_of_median",
    )
    write_quality_metrics(metrics, output_dir)
    return predictions


def price_from_name_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a price model on product names and estimate a price for every product."""
    offers = read_table(spark, data_dir, "offer_history")
    fx_rates = read_table(spark, data_dir, "fx_rates")
    with work_folder(spark) as work:
        return estimate_prices(
            compute_median_prices(offers, fx_rates, work),
            resolve_output_folder(spark, output_dir, "name_prices"),
        )
