"""Discovers pages for shops without a page list by following the home page, menu and pagination."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shelfwatch.functions.markup import HtmlPage, SelectorStep
from shelfwatch.functions.statuses import HTTP_OK, failed
from shelfwatch.functions.text import parse_unsigned_int, trim_space
from shelfwatch.operators.captures import LISTING_KEY, get_latest_captures
from shelfwatch.operators.extraction import parse_pages
from shelfwatch.operators.relational import explode_range, keep_first, join_summary
from shelfwatch.shops.layouts import (
    MENU_ENTRY,
    MENU_FIELDS,
    MENU_GROUP,
    MENU_HEADER,
    PAGER_BUTTON,
)
from shelfwatch.shops.modules import ALL_MODULES, is_in_modules
from shelfwatch.shops.rules import Module
from shelfwatch.sources.schemas import INT, STRING, columns

MENU_ENTRY_KEY = (*LISTING_KEY, "group_no", "entry_no")
LANDING_KEY = (*LISTING_KEY, "url")

# Query string appended to a subcategory URL to request a specific page from a menu-crawled shop.
PAGE_QUERY = "?currentpage={}&sortBy=variant.name%2Casc"
MAX_PAGER_DIGITS = 6

_MENU_SCHEMA = columns(
    links=ArrayType(
        columns(
            group_no=INT,
            entry_no=INT,
            group_name=STRING,
            entry_name=STRING,
            link=STRING,
        )
    )
)


def _page_query() -> Column:
    prefix, suffix = PAGE_QUERY.split("{}")
    return F.concat(F.lit(prefix), F.col("page_no").cast("string"), F.lit(suffix))


def subcategory_url() -> Column:
    """Derive the subcategory URL from ``url`` and ``page_no``, or null if the row is not a subcategory page."""
    url, query = F.col("url"), _page_query()
    is_page = (F.col("page_no") >= 1) & url.endswith(query)
    return F.when(is_page, F.left(url, F.length(url) - F.length(query)))


def filter_menu_captures(
    captures: DataFrame, modules: Sequence[Module], kind: str
) -> DataFrame:
    """Return captures of the given ``kind`` for the menu-crawled ``modules``."""
    return captures.filter(
        is_in_modules(module for module in modules if module.menu_crawled)
        & (F.col("kind") == kind)
    )


def _select_html(captures: DataFrame) -> DataFrame:
    return captures.select("capture_id", *LANDING_KEY, "status", "fetched_at", "html")


def menu_links(
    captures: DataFrame, sites: DataFrame, modules: Sequence[Module] = ALL_MODULES
) -> DataFrame:
    """Extract menu entries with links from each listing's latest home page, if its fetch succeeded.

    Groups and entries are numbered in document order, counting entries without a link.
    """

    def parse_menu(page: HtmlPage) -> tuple:
        name_field = MENU_FIELDS["name"]
        link_field = MENU_FIELDS["link"]
        links = [
            (
                group_no,
                entry_no,
                page.read(MENU_HEADER, group),
                page.read(name_field, entry),
                page.read(link_field, entry),
            )
            for group_no, group in enumerate(page.find_all(MENU_GROUP), 1)
            for entry_no, entry in enumerate(page.find_all(MENU_ENTRY, group), 1)
        ]
        return (links,)

    home_pages = get_latest_captures(
        parse_pages(
            _select_html(filter_menu_captures(captures, modules, "home")),
            parse_menu,
            _MENU_SCHEMA,
        ),
        LISTING_KEY,
    )
    return (
        home_pages.filter(F.col("status") == HTTP_OK)
        .join(sites.select("site_id", "link_prefix"), "site_id")
        .selectExpr(*LISTING_KEY, "link_prefix", "inline(links)")
        .selectExpr(
            *MENU_ENTRY_KEY, "group_name", "entry_name", "link_prefix || link AS url"
        )
        .filter("url IS NOT NULL")
    )


def subcategories(
    captures: DataFrame, sites: DataFrame, modules: Sequence[Module] = ALL_MODULES
) -> DataFrame:
    """Return each menu link with its landing page's ``verdict`` and, if 'paged', its ``last_page``.

    After a 'failed' landing page, later entries in the same group are marked 'cut'. A landing page
    is 'missing' if it was never fetched, and 'one_page' if its pager has no page numbers.
    """

    def parse_pager(page: HtmlPage) -> tuple:
        return ([page.text(button) for button in page.find_all(PAGER_BUTTON)],)

    pagers = parse_pages(
        _select_html(filter_menu_captures(captures, modules, "landing")),
        parse_pager,
        columns(buttons=ArrayType(STRING)),
    )
    page_numbers = F.transform(
        "buttons", lambda text: parse_unsigned_int(trim_space(text), MAX_PAGER_DIGITS)
    )
    landings = get_latest_captures(pagers, LANDING_KEY).select(
        *LANDING_KEY,
        failed(F.col("status")).alias("failed"),
        F.array_max(page_numbers).cast("int").alias("highest"),
    )
    # A group comes from one page's menu, so each window partition is bounded by the size of one input row.
    preceding_window = (
        Window.partitionBy(*LISTING_KEY, "group_no")
        .orderBy("entry_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    verdict = (
        F.when(F.max("failed").over(preceding_window), "cut")
        .when(F.isnull("failed"), "missing")
        .when(F.col("failed"), "failed")
        .when(F.isnull("highest"), "one_page")
        .otherwise("paged")
    )
    links_with_verdict = join_summary(
        menu_links(captures, sites, modules), landings, LANDING_KEY
    ).withColumn("verdict", verdict)
    return links_with_verdict.selectExpr(
        *MENU_ENTRY_KEY,
        "url",
        "verdict",
        "if(verdict = 'paged', highest, NULL) AS last_page",
    )


def get_single_page_landings(
    landings: DataFrame, subcategories_df: DataFrame
) -> DataFrame:
    """Return the latest landing capture (without html) and first menu entry for each 'one_page' subcategory."""
    entries = keep_first(
        subcategories_df.filter("verdict = 'one_page'").select(*MENU_ENTRY_KEY, "url"),
        LANDING_KEY,
        ["group_no", "entry_no"],
    )
    return join_summary(
        get_latest_captures(landings.drop("html"), LANDING_KEY),
        entries,
        LANDING_KEY,
        "inner",
    )


def expand_discovered_pages(
    captures: DataFrame,
    subcategories_df: DataFrame,
    modules: Sequence[Module] = ALL_MODULES,
) -> DataFrame:
    """Expand paginated subcategories into one row per page, with a ``captured`` flag."""
    planned = explode_range(
        subcategories_df, F.lit(1), F.col("last_page"), "page_no"
    ).withColumn("url", F.concat("url", _page_query()))
    join_key = [*LISTING_KEY, "page_no", "url"]
    captured = (
        filter_menu_captures(captures, modules, "list")
        .selectExpr(*join_key, "true AS seen")
        .distinct()
    )
    return join_summary(planned, captured, join_key).selectExpr(
        *MENU_ENTRY_KEY, "page_no", "url", "seen IS NOT NULL AS captured"
    )


def extract_navigation_paths(pages: DataFrame) -> DataFrame:
    """Extract site-relative navigation paths per host and count the pages that link to each."""

    def parse_nav_links(page: HtmlPage) -> tuple:
        anchors = {
            a
            for menu in page.find_all(SelectorStep("nav"))
            for a in page.find_all(SelectorStep("a"), menu)
        }
        return ([page.attributes(a).get("href") for a in sorted(anchors)],)

    host_pattern = r"(?i)\Ahttps?://([^/?#]*)"
    http_pages = pages.filter(
        F.col("url").rlike(host_pattern) & F.isnotnull("html")
    ).select(
        "page_id",
        F.lower(F.regexp_extract("url", host_pattern, 1)).alias("host"),
        "html",
    )
    relative_links = F.filter(
        "links", lambda link: link.startswith("/") & ~link.startswith("//")
    )
    paths = F.array_distinct(
        F.transform(relative_links, lambda link: F.substring_index(link, "#", 1))
    )
    return (
        parse_pages(http_pages, parse_nav_links, columns(links=ArrayType(STRING)))
        .select("host", F.explode(paths).alias("path"), "page_id")
        .groupBy("host", "path")
        .agg(F.count("*").alias("page_count"), F.min("page_id").alias("first_page_id"))
    )
