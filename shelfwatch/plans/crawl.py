"""Crawl jobs: build the URL frontier, report fetch outcomes and select the pages to parse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.text import digest
from shelfwatch.operators import captures, discovery, frontier, gating
from shelfwatch.sinks import catalog
from shelfwatch.sinks.folders import materialize, resolve_output_folder, work_folder
from shelfwatch.sinks.tables import replace_table
from shelfwatch.sources import shop_lists
from shelfwatch.sources.capture_store import CaptureStore
from shelfwatch.sources.tables import read_table


def page_frontier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Expand the site catalog into the URLs that a run must fetch, and write them to ``frontier``."""
    pages = frontier.planned_pages(
        read_table(spark, data_dir, "site_catalog", checked=True)
    )
    return replace_table(
        pages, f"{resolve_output_folder(spark, output_dir, 'crawl')}/frontier"
    )


def catalog_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import the hand-kept lists in the folder ``shop_lists`` into one typed catalogue, ``site_catalog.parquet``.

    ``sources.shop_lists`` describes the records. Bad ones go to ``bad_sites`` with their text and a reason.
    Returns each imported site with the number of pages that it plans and the address of the last.
    """
    folder = resolve_output_folder(spark, output_dir, "crawl")
    lines = shop_lists.read_lines(spark, f"{data_dir}/shop_lists")
    with work_folder(spark) as work_dir:
        valid_sites, invalid_sites = shop_lists.split_valid_sites(
            materialize(shop_lists.validate_lines(lines), work_dir)
        )
        replace_table(invalid_sites, f"{folder}/bad_sites")
        return frontier.count_planned_pages(
            replace_table(valid_sites, f"{folder}/site_catalog.parquet")
        )


def catalog_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the catalog rows that would fetch nothing, fetch the same page repeatedly or break the crawl."""
    return frontier.validate_catalog(read_table(spark, data_dir, "site_catalog"))


def refetch_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the planned pages still missing from each run, and write them to ``refetch`` for a restart."""
    planned_pages = frontier.planned_pages(read_table(spark, data_dir, "site_catalog"))
    missing_pages = frontier.find_pages_to_refetch(
        read_table(spark, data_dir, "page_captures"), planned_pages
    )
    return replace_table(
        missing_pages, f"{resolve_output_folder(spark, output_dir, 'crawl')}/refetch"
    )


def open_paging_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """For categories paginated until the first error, report where each ended or where fetching must resume."""
    return frontier.compute_paging_extent(*_read_captures_and_sites(spark, data_dir))


def menu_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract subcategory URLs from the home pages of menu-crawled stores."""
    return discovery.menu_links(*_read_captures_and_sites(spark, data_dir)).drop(
        "module"
    )


def subcategory_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each discovered subcategory's page count from its pagination controls, or report why it is missing."""
    return discovery.subcategories(*_read_captures_and_sites(spark, data_dir)).drop(
        "module"
    )


def discovered_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the discovered subcategories into product pages, and flag those already captured."""
    page_captures, sites = _read_captures_and_sites(spark, data_dir)
    return discovery.expand_discovered_pages(
        page_captures, discovery.subcategories(page_captures, sites)
    ).drop("module")


def nav_link_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract candidate category URLs from the navigation menus of sites that are not in the catalog."""
    return discovery.extract_navigation_paths(read_table(spark, data_dir, "pages"))


def latest_capture_per_url(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the capture store into ``latest_captures``, keeping the latest response per URL and run.

    Returns the retained rows, with the number of distinct ``captures`` for each URL and run.
    """
    page_captures = read_table(spark, data_dir, "page_captures")
    keys = ["run_id", "url"]
    path = f"{resolve_output_folder(spark, output_dir, 'crawl')}/latest_captures"
    latest = replace_table(
        captures.get_latest_captures(page_captures, keys), path
    ).selectExpr(
        *keys,
        "capture_id",
        "status",
        "fetched_at",
        "bigint(length(html)) AS html_chars",
    )
    return latest.join(
        page_captures.groupBy(*keys).agg(
            F.count_distinct("capture_id").alias("captures")
        ),
        keys,
    )


def page_revisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Add new captures to the bucketed ``capture_store``, and detect pages that changed since their previous run.

    Returns the latest capture per URL and run, computed without a shuffle. URLs that stay
    'unchanged' can be fetched less often.
    """
    table, folder = catalog.destination(spark, table, output_dir, "capture_store")
    store = CaptureStore.open(spark, table, f"{folder}/capture_store", buckets)
    store.add(read_table(spark, data_dir, "page_captures", checked=True))
    return captures.detect_revisions(
        store.read().withColumn("content", digest(F.col("html")))
    )


def retry_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the four-retry policy to the request log and report each page's outcome, including exhausted retries."""
    return captures.resolve_retries(read_table(spark, data_dir, "page_captures"))


def page_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each site's error policy to decide which captured pages proceed to card extraction."""
    return gating.gate_by_site(*_read_captures_and_sites(spark, data_dir))


def _read_captures_and_sites(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "page_captures"), read_table(
        spark, data_dir, "site_catalog"
    )
