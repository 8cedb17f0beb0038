"""Jobs that match products and compare shops."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.operators import competition, levels, matching
from shelfwatch.operators.series import compute_daily_closes
from shelfwatch.sinks.folders import resolve_output_folder, work_folder
from shelfwatch.sinks.tables import replace_table
from shelfwatch.sources.tables import read_table


def cheapest_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's daily price across shops and identify the cheapest shop."""
    return competition.get_best_quotes(read_table(spark, data_dir, "offer_history"))


def price_cut_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often other shops follow a shop's price cut on the same product within a week."""
    return competition.compute_price_cut_responses(
        compute_daily_closes(read_table(spark, data_dir, "offer_history"))
    )


def closest_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's three closest competitors, ranked by the number of shared products."""
    return competition.find_closest_competitors(
        read_table(spark, data_dir, "offer_history")
    )


def similar_product_names(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``similar_names``: all pairs of near-duplicate names, as candidate product matches."""
    return _write_derived_table(
        spark, data_dir, output_dir, "similar_names", matching.similar_names
    )


def product_groups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``product_master``: names grouped across shops into connected components of fuzzy matches."""
    return _write_derived_table(
        spark, data_dir, output_dir, "product_master", matching.name_groups
    )


def product_lineage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``lineages``, which track each product across renames and moves to keep its history continuous."""
    return _write_derived_table(
        spark, data_dir, output_dir, "lineages", matching.lineages
    )


def store_price_levels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``price_levels``: the estimated overall price level of each shop."""

    def estimate_levels(offers: DataFrame, work: str) -> DataFrame:
        return levels.estimate_price_levels(
            competition.get_latest_log_prices(offers), work
        )

    return _write_derived_table(
        spark, data_dir, output_dir, "price_levels", estimate_levels
    )


def _write_derived_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    name: str,
    derive: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    """Apply ``derive`` to the offer history and write the result before its intermediate tables are deleted."""
    with work_folder(spark) as work:
        result = derive(read_table(spark, data_dir, "offer_history"), work)
        return replace_table(
            result, f"{resolve_output_folder(spark, output_dir, 'market')}/{name}"
        )
