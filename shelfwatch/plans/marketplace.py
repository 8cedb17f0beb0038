"""Jobs that load and analyse marketplace sellers' offers."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.text import trim_space
from shelfwatch.operators import marketplace
from shelfwatch.operators.captures import filter_by_runs, collect_run_ids
from shelfwatch.operators.marketplace import SELLER_OFFER_SCHEMA
from shelfwatch.operators.relational import join_summary
from shelfwatch.plans.snapshots import full_run_snapshot
from shelfwatch.sinks import catalog, csv_export
from shelfwatch.sinks.actions import run_concurrently
from shelfwatch.sinks.folders import materialize, resolve_output_folder, work_folder
from shelfwatch.sinks.offer_table import OfferTable
from shelfwatch.sinks.tables import (
    read_table_or_empty,
    replace_partitions,
    replace_table,
    replacing,
)
from shelfwatch.sinks.warehouse import Warehouse
from shelfwatch.sources.schemas import OFFER_SCHEMA
from shelfwatch.sources.tables import read_table


def marketplace_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sellers_file: str | None = None,
    runs: Iterable[int] | None = None,
    table: str | None = None,
) -> DataFrame:
    """Load the followed sellers' offers from the marketplace search results.

    Sellers are read from ``marketplace_sellers``, or from a text file with one account per line.
    Each run overwrites its own load in ``table`` (e.g. ``dataset.table``), so sellers removed from the
    list are dropped from the result. The output folder also receives the rejected cards, per-run counts
    of rejections and duplicates, one CSV file per store and day, and offer counts per followed seller,
    which help detect misspelt names. The table is created if missing and may be externally managed.
    """
    external_table = OfferTable.if_made_elsewhere(spark, table)
    table, folder = catalog.destination(
        spark, None if external_table else table, output_dir, "marketplace"
    )
    warehouse = Warehouse(spark, f"{folder}/marketplace")
    runs = None if runs is None else list(runs)
    captures = filter_by_runs(
        read_table(spark, data_dir, "marketplace_pages", checked=True), runs
    )
    if sellers_file:
        seller_name = trim_space(F.col("value"))
        raw_sellers = spark.read.text(sellers_file).withColumns(
            {"line_id": seller_name, "seller": seller_name, "store": seller_name}
        )
    else:
        raw_sellers = read_table(spark, data_dir, "marketplace_sellers", checked=True)
    sellers = marketplace.parse_followed_sellers(raw_sellers)

    with work_folder(spark) as work:
        cards = materialize(marketplace.validate_seller_cards(captures, sellers), work)
        run_ids = collect_run_ids(captures)
        replace_runs = partial(
            replace_partitions,
            by=["run_id"],
            covering=[(run_id,) for run_id in run_ids],
        )
        replace_runs(
            cards.filter("reason IS NOT NULL"), f"{folder}/marketplace_quarantine"
        )
        offers = marketplace.deduplicate_seller_offers(cards)
        for run_id in run_ids:
            warehouse.replace(
                f"run-{run_id}",
                filter_by_runs(offers, [run_id]),
                provenance=offers.drop(*OFFER_SCHEMA.names).columns,
            )
        loaded_offers = read_table_or_empty(spark, warehouse.path, SELLER_OFFER_SCHEMA)
        replace_runs(
            marketplace.count_cards_by_run(
                cards, filter_by_runs(loaded_offers, run_ids)
            ),
            f"{folder}/marketplace_loads",
        )
    if external_table:
        tagged_offers = filter_by_runs(loaded_offers, run_ids).withColumn(
            "load", F.expr("'marketplace-' || run_id")
        )
        external_table.append(
            tagged_offers, [f"marketplace-{run_id}" for run_id in run_ids]
        )
    else:
        catalog.publish(spark, table, warehouse.path, OFFER_SCHEMA)

    offer_counts = join_summary(
        sellers,
        loaded_offers.groupBy("seller").agg(F.count("*").alias("offers")),
        ["seller"],
    ).fillna(0)
    with replacing(spark, f"{folder}/marketplace_exports") as staging_path:
        export = partial(
            csv_export.export_by_store_and_day, loaded_offers, staging_path
        )
        run_concurrently(
            spark, export, partial(replace_table, offer_counts, f"{folder}/sellers")
        )
    return filter_by_runs(loaded_offers, runs)


def channel_price_gaps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare each shop's marketplace prices with those on its own site and those of its cheapest competitor."""
    folder = resolve_output_folder(spark, output_dir, "channels")
    snapshot_jobs = (
        partial(job, spark, data_dir, folder)
        for job in (marketplace_snapshot, full_run_snapshot)
    )
    return marketplace.compare_channel_prices(*run_concurrently(spark, *snapshot_jobs))


def unlisted_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find marketplace accounts missing from the seller list and match each to the shop with the most similar assortment."""
    table_names = ("marketplace_pages", "marketplace_sellers", "offer_history")
    return marketplace.find_unlisted_accounts(
        *(read_table(spark, data_dir, name) for name in table_names)
    )
