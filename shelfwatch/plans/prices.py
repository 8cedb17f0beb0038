"""Price history jobs. See ``operators.series`` for the definitions of a series and its daily close."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.times import utc_day, is_in_date_range
from shelfwatch.operators import asof, discounts, indices, series, sketches
from shelfwatch.operators.relational import join_summary
from shelfwatch.operators.series import PERIOD_SCHEMA, SERIES_KEY, compute_daily_closes
from shelfwatch.sinks.folders import materialize, resolve_output_folder, work_folder
from shelfwatch.sinks.tables import (
    COMPRESSION_CODEC,
    read_table_or_empty,
    replace_table,
)
from shelfwatch.sinks.upserts import KeyedTable
from shelfwatch.sources.tables import read_table


def _read_daily_closes(
    spark: SparkSession, data_dir: str, with_list_price: bool = False
) -> DataFrame:
    return compute_daily_closes(
        read_table(spark, data_dir, "offer_history"), with_list_price
    )


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each product's price changes between consecutive snapshots."""
    return series.changes(_read_daily_closes(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag prices that differ from the product's median by 10x or more, e.g. due to misparsed separators."""
    return series.find_outliers(_read_daily_closes(spark, data_dir))


def repricing_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and size of price increases and cuts per shop and month."""
    return series.compute_repricing_stats(_read_daily_closes(spark, data_dir))


def prices_in_pesos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each daily price to pesos using the exchange rate as of that day."""
    return asof.convert_to_pesos(
        _read_daily_closes(spark, data_dir), read_table(spark, data_dir, "fx_rates")
    )


def period_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of price validity periods in the output ``folder``."""
    return KeyedTable(
        spark, f"{folder}/price_periods", PERIOD_SCHEMA, SERIES_KEY, cluster_by="store"
    )


def merge_periods(table: KeyedTable, load: DataFrame, offers: DataFrame) -> None:
    """Upsert validity periods for the series in ``load``. ``offers`` is the full history, including ``load``.

    New days extend or close the stored periods, and repeating the last day is a no-op; neither
    reads the history. Only series with late-arriving changes are recomputed from it.
    New days never affect closed periods, so those are carried over without being sorted with the daily closes.
    """
    with work_folder(table.spark) as work:
        closes = materialize(compute_daily_closes(load, with_list_price=True), work)
        stored_periods = materialize(
            table.read(only=closes), work, codec=COMPRESSION_CODEC
        )
        classified_closes = materialize(
            series.classify_closes(closes, stored_periods), work
        )
        open_periods = stored_periods.filter("valid_to IS NULL")
        closed_periods = stored_periods.filter("valid_to IS NOT NULL")
        periods = series.validity_periods(
            classified_closes.filter("standing = 'new'"), earlier=open_periods
        ).unionByName(closed_periods)
        if not (late_closes := classified_closes.filter("standing = 'late'")).isEmpty():
            late_keys = late_closes.select(*SERIES_KEY).distinct()
            historical_closes = compute_daily_closes(
                join_summary(offers, late_keys, SERIES_KEY, "left_semi"),
                with_list_price=True,
                part_of=offers,
            )
            periods = join_summary(
                periods, late_keys, SERIES_KEY, "left_anti"
            ).unionByName(series.validity_periods(historical_closes))
        table.upsert(periods)


def price_intervals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally maintain a table of price validity periods (SCD Type 2).

    The first run builds the table from all but the latest day, then merges that day. ``merged_days`` stores
    each day's offer count and checksum, so later runs merge only days that are new or have late-arriving data.
    """
    offers = read_table(spark, data_dir, "offer_history")
    folder = resolve_output_folder(spark, output_dir, "prices")
    table = period_table(spark, folder)
    day = utc_day("timestamp")
    checksum = F.sum(
        F.xxhash64(*SERIES_KEY, "timestamp", "price", "price_no_discount").cast(
            "decimal(28)"
        )
    )
    daily_stats = (
        series.priced(offers)
        .groupBy(day.alias("day"))
        .agg(F.count("*").alias("offers"), checksum.alias("sum"))
    )
    with work_folder(spark) as work:
        daily_stats, merged_stats = materialize(daily_stats, work), read_table_or_empty(
            spark, f"{folder}/merged_days", daily_stats.schema
        )
        if changed_days := sorted(
            row.day for row in daily_stats.subtract(merged_stats).collect()
        ):
            if table.version() < 0:
                initial_offers, changed_days = (
                    offers.filter(
                        ~is_in_date_range("timestamp", changed_days[-1], date.max)
                    ),
                    changed_days[-1:],
                )
                table.upsert(
                    series.validity_periods(
                        compute_daily_closes(initial_offers, with_list_price=True)
                    )
                )
            incremental_offers = offers.filter(
                is_in_date_range("timestamp", changed_days[0], changed_days[-1])
                & day.isin(changed_days)
            )
            merge_periods(table, incremental_offers, offers)
            replace_table(daily_stats, f"{folder}/merged_days")
    return table.read()


def store_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained price index per shop from products matched across consecutive snapshot days."""
    return indices.compute_chained_index(_read_daily_closes(spark, data_dir))


def market_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a weekly GEKS index across all shops, avoiding chain drift from sales and assortment changes."""
    return indices.compute_geks_index(_read_daily_closes(spark, data_dir))


def discount_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate discount frequency and depth by week and shop, with all subtotals."""
    return discounts.aggregate_discounts(
        _read_daily_closes(spark, data_dir, with_list_price=True)
    )


def top_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's twenty deepest discounts across all shops, per currency."""
    return discounts.get_top_discounts(
        _read_daily_closes(spark, data_dir, with_list_price=True)
    )


def inflated_list_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose initial list price exceeds every price the shop charged in the previous 30 days."""
    return discounts.find_inflated_sales(
        _read_daily_closes(spark, data_dir, with_list_price=True)
    )


def sale_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's sale episodes, with their duration and the prices before, during and after."""
    return discounts.find_sale_episodes(
        _read_daily_closes(spark, data_dir, with_list_price=True)
    )


def approx_assortment_size(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``daily_sketches`` and use them to estimate distinct product counts per day, week, month and overall."""
    daily_sketches = sketches.build_daily_sketches(
        read_table(spark, data_dir, "offer_history")
    )
    stored_sketches = replace_table(
        daily_sketches,
        f"{resolve_output_folder(spark, output_dir, 'prices')}/daily_sketches",
    )
    return sketches.estimate_assortment_sizes(stored_sketches)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per shop, currency and month."""
    return sketches.estimate_price_quantiles(
        read_table(spark, data_dir, "offer_history")
    )


def approx_common_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent price points in each currency."""
    return sketches.estimate_common_prices(read_table(spark, data_dir, "offer_history"))
