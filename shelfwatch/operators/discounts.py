"""Discount and sale analysis over daily closing prices that include a ``list_price``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.times import week_start
from shelfwatch.operators.series import HASHED_SERIES_KEY, SERIES_KEY, series_window

ON_SALE = "list_price > price"


def aggregate_discounts(closes: DataFrame) -> DataFrame:
    """Compute discounted close counts and mean discount depth by week and store, with all subtotals.

    Closes are pre-aggregated because the cube quadruples its input rows.
    """
    weekly_store_totals = closes.groupBy(week_start("day").alias("week"), "store").agg(
        F.count("*").alias("closes"),
        F.expr(f"count_if({ON_SALE}) AS discounted"),
        F.expr("sum(1 - price / list_price) AS depth"),
    )
    return (
        weekly_store_totals.cube("week", "store")
        .agg(
            F.expr(
                "array('week_store', 'week', 'store', 'all')[int(grouping_id())] AS level"
            ),
            F.sum("closes").alias("closes"),
            F.sum("discounted").alias("discounted"),
            F.try_divide(F.sum("depth"), F.sum("discounted")).alias("mean_depth"),
        )
        .select("level", "week", "store", "closes", "discounted", "mean_depth")
    )


def get_top_discounts(closes: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` deepest discounts per day and currency. Each task shuffles only its local top N."""
    rank_window = Window.partitionBy("day", "price_currency").orderBy(
        "paid_share", "store", "product"
    )
    return (
        closes.filter(ON_SALE)
        .withColumn("paid_share", F.expr("price / list_price"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "day",
            "price_currency",
            "place",
            "store",
            "product",
            "price",
            "list_price",
            "paid_share",
        )
    )


def find_inflated_sales(closes: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Find sales whose initial list price exceeds every closing price in the preceding ``lookback_days``."""
    day_window = series_window(F.unix_date("day"))
    lookback_window = day_window.rangeBetween(-lookback_days, -1)
    closes_with_history = closes.withColumns(
        {
            "was_on_sale": F.lag(F.expr(ON_SALE)).over(day_window),
            "prior_high": F.max("price").over(lookback_window),
            "prior_low": F.min("price").over(lookback_window),
        }
    )
    return closes_with_history.filter(
        f"{ON_SALE} AND NOT was_on_sale AND list_price > prior_high"
    ).selectExpr(
        *SERIES_KEY,
        "day",
        "price",
        "list_price",
        "prior_high",
        "prior_low",
        "price >= prior_low AS no_saving",
    )


def find_sale_episodes(closes: DataFrame) -> DataFrame:
    """Group consecutive discounted closes into sale episodes, with the prices before, during and after each."""
    window = series_window()
    closes_with_sale_id = closes.withColumns(
        {
            "sale": F.count_if(~F.expr(ON_SALE)).over(window),
            "before": F.lag("price").over(window),
            "after": F.lead("price").over(window),
        }
    )
    return (
        closes_with_sale_id.filter(ON_SALE)
        .groupBy(*HASHED_SERIES_KEY, "sale")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").alias("closes"),
            F.min("price").alias("lowest_price"),
            F.min_by("before", "day").alias("price_before"),
            F.max_by("after", "day").alias("price_after"),
        )
        .drop("series_hash", "sale")
    )
