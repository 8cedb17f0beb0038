"""Price indices over daily closing prices. Both use geometric means of price ratios (Jevons)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.times import week_start
from shelfwatch.operators.series import HASHED_SERIES_KEY, with_previous_close


def compute_chained_index(closes: DataFrame) -> DataFrame:
    """Compute each store's daily ``link`` to its previous observed day and the chained index (base 100).

    Log ratios are pre-aggregated by comparison day. The store's previous day is derived from that
    aggregate, which avoids shuffling all of a store's series to one task.
    """
    log_ratio_sums = (
        with_previous_close(closes)
        .groupBy("store", "day", "previous_day")
        .agg(
            F.count("*").alias("series"),
            F.expr("sum(ln(price) - ln(old_price)) AS log_ratios"),
        )
    )
    day_window = Window.partitionBy("store").orderBy(F.unix_date("day"))
    previous_store_day = F.max("day").over(
        day_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    links = (
        log_ratio_sums.withColumn(
            "adjacent", F.col("previous_day") == previous_store_day
        )
        .groupBy("store", "day")
        .agg(
            F.expr("sum(if(adjacent, series, 0)) AS matched"),
            F.expr("sum(if(adjacent, log_ratios / series, 0)) AS log_link"),
        )
    )
    index = 100 * F.exp(F.sum("log_link").over(day_window))
    return links.select(
        "store",
        "day",
        "matched",
        F.exp("log_link").alias("link"),
        index.alias("price_index"),
    )


def compute_geks_index(closes: DataFrame) -> DataFrame:
    """Compute the GEKS index per currency and week, with the first week as base 100.

    Each comparison with the first week is averaged over all weeks as link periods, so a price
    that reverts after a sale causes no chain drift.
    """
    comparisons = compare_weeks(closes)
    first_week = F.min("base").over(Window.partitionBy("price_currency"))
    # Negating a log ratio reverses the comparison, giving the change from the first week to the link week.
    link_window = Window.partitionBy("price_currency", "base")
    log_ratio_from_first = F.max(
        F.expr("if(week = first_week, -log_ratio, NULL)")
    ).over(link_window)
    return (
        comparisons.withColumn("first_week", first_week)
        .withColumn("from_first", log_ratio_from_first)
        .groupBy("price_currency", "week")
        .agg(
            F.max("series").alias("series_count"),
            F.expr("100 * exp(avg(from_first + log_ratio)) AS price_index"),
        )
    )


def compare_weeks(closes: DataFrame) -> DataFrame:
    """Compute the mean ``log_ratio`` of ``week`` to ``base`` for each pair of weeks with ``series`` in common.

    To avoid a self-join, each batch is pivoted into a series-by-week matrix. Two matrix products
    give the partial sums for all week pairs at once, and only those sums are shuffled.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for currency in pc.unique(batch["price_currency"]):
                series = batch["weeks"].filter(
                    pc.equal(batch["price_currency"], currency)
                )
                flat_weeks, flat_log_prices = series.flatten().flatten()
                weeks = flat_weeks.dictionary_encode()
                indices = (
                    pc.list_parent_indices(series).to_numpy(),
                    weeks.indices.to_numpy(),
                )
                observed, log_prices = np.zeros((2, len(series), len(weeks.dictionary)))
                observed[indices], log_prices[indices] = 1.0, flat_log_prices.to_numpy()
                match_counts = observed.T @ observed
                log_sums = observed.T @ log_prices
                base_idx, week_idx = np.nonzero(match_counts)
                yield pa.record_batch(
                    {
                        "price_currency": pa.repeat(currency, len(base_idx)),
                        "base": weeks.dictionary.take(base_idx),
                        "week": weeks.dictionary.take(week_idx),
                        "series": match_counts[base_idx, week_idx].astype(np.int64),
                        "log_ratios": log_sums[base_idx, week_idx]
                        - log_sums[week_idx, base_idx],
                    }
                )

    return (
        closes.groupBy(*HASHED_SERIES_KEY, week_start("day").alias("week"))
        .agg(F.avg(F.log("price")).alias("log_price"))
        .groupBy(*HASHED_SERIES_KEY)
        .agg(F.collect_list(F.struct("week", "log_price")).alias("weeks"))
        .select("price_currency", "weeks")
        .mapInArrow(
            compute_partial_sums,
            "price_currency string, base date, week date, series bigint, log_ratios double",
        )
        .groupBy("price_currency", "base", "week")
        .agg(
            F.sum("series").alias("series"),
            F.expr("sum(log_ratios) / sum(series) AS log_ratio"),
        )
    )
