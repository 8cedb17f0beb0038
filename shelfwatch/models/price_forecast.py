"""Predicts which products will change price by the next snapshot, so they can be fetched first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.functions.prices import DOLLARS
from shelfwatch.models.training import (
    write_quality_metrics,
    predict_from_weighted_examples,
)
from shelfwatch.operators.series import (
    SERIES_KEY,
    series_window,
    explode_yearly_closes,
    with_previous_close,
    collect_yearly_closes,
)
from shelfwatch.sinks.folders import materialize, resolve_output_folder, work_folder
from shelfwatch.sinks.tables import COMPRESSION_CODEC, replace_table
from shelfwatch.sources.tables import read_table

# Point-in-time features as of each daily close. Rates are smoothed with a prior of one change in five closes.
FEATURES = {
    "own_odds": "ln((changes + 1) / (closes - changes + 3))",
    "store_odds": "ln(store_ratio)",
    "steady_for": "ln(1 + date_diff(day, steady_since))",
    "just_rose": "if(step > 0, 1, 0)",
    "just_fell": "if(step < 0, 1, 0)",
    "looks_misread": "double(abs(ln(price) - usual) > 1.5)",
    "on_sale": "double(list_price > price)",
    "fresh_sale": "if(list_price > price, 1 - sale_share, 0)",
    "sale_age": "if(list_price > price, ln(1 + date_diff(day, steady_since)), 0)",
    "in_dollars": f"double(price_currency = '{DOLLARS}')",
}


def _with_series_history(closes: DataFrame) -> DataFrame:
    """Add running series statistics to each close, plus ``next_day`` and whether the price ``changed`` by then."""
    window, price = series_window(), F.col("price")
    deltas = closes.withColumn("step", price - F.lag(price).over(window))
    return deltas.withColumns(
        {
            "closes": F.count("*").over(window),
            "changes": F.count_if(F.expr("step != 0")).over(window),
            "steady_since": F.max(F.expr("if(step = 0, NULL, day)")).over(window),
            "usual": F.avg(F.log(price)).over(window),
            "sale_share": F.avg(F.expr("int(list_price > price)")).over(window),
            "next_day": F.lead("day").over(window),
            "changed": F.lead(price).over(window) != price,
        }
    )


def _compute_store_change_ratios(closes: DataFrame) -> DataFrame:
    """Return ``ratios`` per store and ``year``: a map from day to the cumulative ratio of changed to unchanged closes."""
    running_window = Window.partitionBy("store").orderBy("day")
    running_counts = (
        with_previous_close(closes)
        .groupBy("store", "day")
        .agg(
            F.sum(F.count_if(F.expr("price != old_price")))
            .over(running_window)
            .alias("changes"),
            F.sum(F.count("old_price")).over(running_window).alias("comparisons"),
        )
    )
    ratios = F.collect_list(
        F.struct("day", F.expr("(changes + 1) / (comparisons - changes + 4)"))
    )
    by_store_year = running_counts.groupBy(
        "store", F.trunc("day", "year").alias("year")
    )
    return by_store_year.agg(F.map_from_entries(ratios).alias("ratios"))


def _with_features(yearly_closes: DataFrame, close_count: int, work: str) -> DataFrame:
    """Compute features for each close that has a successor. Store ratios are joined before the arrays are exploded."""
    store_ratios = materialize(
        _compute_store_change_ratios(
            explode_yearly_closes(yearly_closes.drop("list_price"), close_count)
        ),
        work,
    )
    enriched = yearly_closes.join(store_ratios, ["store", "year"]).withColumn(
        "store_ratio", F.expr("transform(day, d -> ratios[d])")
    )
    history = _with_series_history(
        explode_yearly_closes(enriched.drop("ratios"), close_count)
    ).filter("next_day IS NOT NULL")
    feature_exprs = (f"{expr} AS {name}" for name, expr in FEATURES.items())
    return history.selectExpr(*SERIES_KEY, "next_day", "changed", *feature_exprs)


def _aggregate_examples(examples: DataFrame, test_day: Column) -> DataFrame:
    """Collapse identical examples into one row with a ``count``. Only test rows (``tested``) keep their series key.

    Aggregation runs in the tasks that produce the examples, whose row count is bounded, unlike a scan's input split.
    """
    is_test = F.col("next_day") == test_day
    key_cols = (F.when(is_test, F.col(name)).alias(name) for name in SERIES_KEY)
    return examples.groupBy(
        is_test.alias("tested"), *key_cols, "changed", *FEATURES
    ).count()


def _evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Compute the Brier score and ROC AUC. For the AUC, scores are binned in steps of 0.001."""
    score_bins = predictions.groupBy(F.round("score", 3).alias("step")).agg(
        F.count_if("changed").alias("hits"),
        F.count_if(~F.col("changed")).alias("misses"),
        F.expr("sum(pow(score - int(changed), 2)) AS squared_error"),
    )
    return score_bins.withColumn(
        "misses_up_to", F.sum("misses").over(Window.orderBy("step"))
    ).selectExpr(
        "sum(hits + misses) AS series",
        "sum(hits) AS changed",
        "try_divide(sum(hits * (misses_up_to - misses / 2)), double(sum(hits)) * sum(misses)) AS auc",
        "sum(squared_error) / sum(hits + misses) AS brier_score",
    )


def forecast_changes(offers: DataFrame, output_dir: str) -> DataFrame:
    """Return the price change probability (``score``) and the actual outcome for each series on the latest day.

    The model is trained on transitions between earlier closes, so no data leaks from the latest day.
    """
    with work_folder(offers.sparkSession) as work:
        yearly_closes = materialize(
            collect_yearly_closes(offers, with_list_price=True),
            work,
            codec=COMPRESSION_CODEC,
        )
        last_day, close_count = yearly_closes.select(
            F.max(F.array_max("day")), F.sum(F.size("day"))
        ).first()
        examples = materialize(
            _aggregate_examples(
                _with_features(yearly_closes, close_count or 0, work), F.lit(last_day)
            ),
            work,
        )
        train_df = examples.filter("NOT tested").selectExpr(
            *FEATURES, "double(changed) AS label", "count"
        )
        predictions = predict_from_weighted_examples(
            examples.filter("tested"), train_df, list(FEATURES), output_dir
        )
        forecast = replace_table(
            predictions.select(*SERIES_KEY, "changed", "score"),
            f"{output_dir}/forecast",
        )
    write_quality_metrics(_evaluate_predictions(forecast), output_dir)
    return forecast


def price_change_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast price changes for the latest day in the offer history from the preceding days."""
    offers = read_table(spark, data_dir, "offer_history")
    return forecast_changes(
        offers, resolve_output_folder(spark, output_dir, "price_forecast")
    )
