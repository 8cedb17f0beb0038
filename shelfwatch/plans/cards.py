"""Jobs that extract product cards from pages, clean their text fields and audit both steps."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.operators import cleaning, extraction, page_checks
from shelfwatch.operators.captures import filter_by_runs, collect_run_ids
from shelfwatch.sinks.folders import resolve_output_folder
from shelfwatch.sinks.tables import read_table_or_empty, replace_partitions
from shelfwatch.sources.tables import read_table


def card_extraction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: Iterable[int] | None = None,
) -> DataFrame:
    """Extract raw cards into the ``cards`` table, so that price cleaning can be rerun without the HTML.

    Overwrites only the partitions for the given runs (all by default) and returns the full table.
    """
    captures = filter_by_runs(read_table(spark, data_dir, "page_captures"), runs)
    cards = extraction.raw_cards(captures)
    path = f"{resolve_output_folder(spark, output_dir, 'cards')}/cards"
    replace_partitions(
        cards,
        path,
        ["run_id"],
        covering=[(run_id,) for run_id in collect_run_ids(captures)],
    )
    return read_table_or_empty(spark, path, cards.schema)


def _read_cleaned_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw cards and add cleaned values alongside the raw text columns."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("raw_cards", "cleaning_rules", "site_catalog")
    )
    return cleaning.clean_cards(*tables)


def raw_card_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw card text into typed names, prices, currencies, URLs and timestamps using each module's rules."""
    value_columns = (
        "product",
        "price",
        "price_no_discount",
        "price_currency",
        "url",
        "timestamp",
    )
    return _read_cleaned_cards(spark, data_dir).select(
        "card_id", "run_id", "module", "store", *value_columns, "error"
    )


def duplicate_drop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that keep-first deduplication drops, with and without store and URL in the key."""
    return cleaning.count_dropped_duplicates(_read_cleaned_cards(spark, data_dir))


def price_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the prices that a module's separator rules reject or parse incorrectly."""
    return cleaning.find_misparsed_prices(*_read_cards_and_rules(spark, data_dir))


def currency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each rule-assigned currency with the card's currency symbol, to detect dollars recorded as pesos."""
    return cleaning.count_currency_conflicts(*_read_cards_and_rules(spark, data_dir))


def layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stores whose pages still load but yield fewer than half as many cards, e.g. after a redesign."""
    return page_checks.compute_card_yield(read_table(spark, data_dir, "page_captures"))


def repeated_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages that duplicate an earlier one, a sign of a stale page count or an ignored page number."""
    return page_checks.find_repeated_pages(read_table(spark, data_dir, "page_captures"))


def field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect partial redesigns where a store's cards still parse but one field, such as the list price, has moved."""
    return page_checks.compute_field_coverage(
        read_table(spark, data_dir, "page_captures")
    )


def page_count_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the catalog's page counts against captured pages, to avoid wasted requests and missed products."""
    captures = read_table(spark, data_dir, "page_captures")
    sites = read_table(spark, data_dir, "site_catalog")
    return page_checks.audit_page_counts(captures, sites)


def stock_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each platform store's share of sold-out products, which are excluded from its snapshot."""
    return page_checks.compute_sold_out_shares(
        read_table(spark, data_dir, "page_captures")
    )


def installment_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the installment terms that price cleaning discards."""
    return page_checks.extract_installment_terms(
        read_table(spark, data_dir, "page_captures")
    )


def _read_cards_and_rules(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "raw_cards"), read_table(
        spark, data_dir, "cleaning_rules"
    )
