"""Approximate aggregations using bounded-size sketches, which are built per task and then merged."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.times import utc_day
from shelfwatch.operators.series import priced

# 2**14 registers: at most 16 KB per daily sketch, with a standard error of 0.8%.
HLL_PRECISION = 14

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error is about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# Tracking this many prices keeps the count error below 0.04% of all offers.
MAX_TRACKED_PRICES = 10_000


def build_daily_sketches(offers: DataFrame) -> DataFrame:
    """Return the offer count and a HyperLogLog ``sketch`` of (store, product) pairs for each UTC day."""
    return offers.groupBy(utc_day("timestamp").alias("day")).agg(
        F.count("*").alias("offers"),
        F.hll_sketch_agg(F.xxhash64("store", "product"), HLL_PRECISION).alias("sketch"),
    )


def estimate_assortment_sizes(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into offer counts and estimated distinct products per day, week, month and overall."""
    periods = "stack(4, 'day', day, 'week', trunc(day, 'week'), 'month', trunc(day, 'month'), 'all', date(NULL))"
    return (
        daily_sketches.selectExpr("*", f"{periods} AS (grain, period)")
        .groupBy("grain", "period")
        .agg(
            F.coalesce("period", F.min("day")).alias("period_start"),
            F.sum("offers").alias("offers"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("products"),
        )
        .drop("period")
    )


def estimate_price_quantiles(offers: DataFrame) -> DataFrame:
    """Estimate the price ``QUANTILES`` per store, currency and month. Each estimate is an observed price."""
    keys = ["store", "price_currency", "month"]
    estimates = F.percentile_approx(
        "price", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        priced(offers)
        .withColumn("month", F.trunc(utc_day("timestamp"), "month"))
        .groupBy(*keys)
        .agg(F.count("*").alias("offers"), estimates.alias("found"))
        .select(
            *keys,
            "offers",
            *(
                F.get("found", index).alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )


def estimate_common_prices(offers: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return the prices whose estimated share of their currency's offers is at least ``min_share``.

    The default allows for sketch error: it returns every price with a true share of at least 0.5% and none below 0.4%.
    """
    return (
        priced(offers)
        .groupBy("price_currency")
        .agg(
            F.expr(
                f"approx_top_k(price, {math.ceil(1 / min_share)}, {MAX_TRACKED_PRICES}) AS top"
            ),
            F.count("*").alias("total"),
        )
        .selectExpr("price_currency", "inline(top) AS (price, offers)", "total")
        .filter(F.col("offers") >= F.col("total") * min_share)
    )
