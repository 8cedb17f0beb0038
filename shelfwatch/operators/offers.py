"""Extract offers from captured pages.

``validate_cards`` parses the HTML in a single pass and returns the *outcomes* table: one row per
extracted card, plus one row at pos 0 for each page that yielded none. Offers, quarantine records
and reports are all cheap views of that table.
"""

from __future__ import annotations

from collections.abc import Sequence
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwatch.functions.prices import PLACEHOLDER_LIST_PRICE
from shelfwatch.functions.text import to_number
from shelfwatch.functions.times import truncate_to_seconds
from shelfwatch.operators.captures import SHOP_RUN_KEY, filter_product_pages
from shelfwatch.operators.discovery import get_single_page_landings
from shelfwatch.operators.extraction import extract_cards, explode_cards, get_layouts
from shelfwatch.operators.gating import gate_by_module, is_excluded_by_status
from shelfwatch.operators.key_filter import build_duplicate_key_filter
from shelfwatch.operators.relational import keep_first, join_summary, relabel, union_all
from shelfwatch.shops.modules import is_in_modules, case_by_module
from shelfwatch.shops.rules import DedupScope, Module
from shelfwatch.sources.schemas import (
    BIGINT,
    BOOLEAN,
    INT,
    OFFER_SCHEMA,
    STRING,
    TIMESTAMP,
    columns,
    concat_schemas,
)

CARD_SOURCE_SCHEMA = columns(capture_id=BIGINT, pos=INT, run_id=BIGINT, module=STRING)
SNAPSHOT_SCHEMA = concat_schemas(CARD_SOURCE_SCHEMA, OFFER_SCHEMA)
QUARANTINE_SCHEMA = concat_schemas(
    CARD_SOURCE_SCHEMA, columns(store=STRING, reason=STRING, evidence=STRING)
)
# A load's quarantine also stores the columns needed to rebuild an offer when a card's prices are reparsed.
REPLAYABLE_SCHEMA = concat_schemas(
    QUARANTINE_SCHEMA,
    columns(
        site_id=BIGINT,
        group_no=INT,
        entry_no=INT,
        page_no=INT,
        page_url=STRING,
        fetched_at=TIMESTAMP,
    ),
    columns(on_landing=BOOLEAN, product=STRING, url=STRING, agency=STRING),
)

# Crawl order of cards. Deduplication keeps the first offer in this order.
# Landing pages sort last so that their offers never displace those from product pages.
CARD_ORDER = (
    "on_landing",
    "site_id",
    "group_no",
    "entry_no",
    "page_no",
    "page_url",
    "pos",
)

# Rejection reasons that indicate a broken rule or page. All others mark intentionally skipped pages.
FAULT_REASONS = ("missing_field", "bad_number", "no_container")

# At or above this card count, it is cheaper to find candidate duplicates first and shuffle only those.
MANY_CARDS = 1 << 19


def validate_cards(
    captures: DataFrame,
    modules: Sequence[Module],
    sites: DataFrame | None = None,
    menus: DataFrame | None = None,
) -> DataFrame:
    """Return the outcomes for ``modules``: parsed cards, with a rejection ``reason`` for unusable cards and pages.

    ``sites`` is required for modules with relative links, and ``menus`` for menu-crawled modules.
    """
    layouts = get_layouts(modules)
    pages = filter_product_pages(captures, layouts)
    classified_pages = gate_by_module(pages, modules, menus)
    if landing_modules := [module for module in modules if module.single_pages]:
        is_landing = is_in_modules(landing_modules) & (F.col("kind") == "landing")
        landings = get_single_page_landings(captures.filter(is_landing), menus)
        classified_pages = union_all(
            classified_pages, landings.withColumn("verdict", F.lit("parse"))
        )
        pages = captures.filter(
            is_landing | is_in_modules(modules) & (F.col("kind") == "list")
        )
    classified_pages = _with_link_prefix(classified_pages, modules, sites)
    pages_to_parse = pages.withColumn(
        "html", F.when(~is_excluded_by_status(modules), F.col("html"))
    )
    extracted = (
        classified_pages.join(
            extract_cards(pages_to_parse, layouts).hint("merge"), "capture_id"
        )
        .withColumn("page_reason", _page_rejection_reason(modules))
        .withColumn("cards", F.expr("if(page_reason IS NULL, cards, NULL)"))
    )
    cards = _with_texts(explode_cards(extracted, keep_empty=True), modules)
    parsed = cards.withColumns(
        {
            "price": to_number(F.col("texts.price")),
            "listed": to_number(F.col("texts.list_price")),
        }
    )
    price = F.col("price")
    list_price = F.col("listed")
    is_page = F.col("pos") == 0
    needs_repair = is_in_modules(
        m for m in modules if m.repairs_list_price
    ) & list_price.eqNullSafe(PLACEHOLDER_LIST_PRICE)
    validated = parsed.withColumn(
        "reason",
        F.when(is_page, F.col("page_reason")).otherwise(
            _card_rejection_reason(modules)
        ),
    )
    evidence = F.to_json(F.struct("url", "status", "title", "card"))
    return validated.select(
        *CARD_SOURCE_SCHEMA.names,
        "store",
        (F.col("kind") == "landing").alias("on_landing"),
        "site_id",
        "group_no",
        "entry_no",
        "page_no",
        F.col("url").alias("page_url"),
        "fetched_at",
        "texts.product",
        "price",
        F.when(needs_repair, price).otherwise(list_price).alias("price_no_discount"),
        F.col("texts.currency").alias("price_currency"),
        F.concat("link_prefix", "link").alias("url"),
        "agency",
        needs_repair.alias("repaired"),
        "reason",
        F.when(F.isnotnull("reason"), evidence).alias("evidence"),
    )


def _with_link_prefix(
    pages: DataFrame, modules: Sequence[Module], sites: DataFrame | None
) -> DataFrame:
    relative_link_modules = [module for module in modules if module.relative_links]
    if not relative_link_modules:
        return pages.withColumn("link_prefix", F.lit(""))
    if sites is None:
        raise ValueError("modules with relative links need the site catalogue")
    prefix = F.when(
        is_in_modules(relative_link_modules), F.col("link_prefix")
    ).otherwise("")
    return pages.join(
        sites.select("site_id", "link_prefix"), "site_id", "left"
    ).withColumn("link_prefix", prefix)


def _page_rejection_reason(modules: Sequence[Module]) -> Column:
    error_title = case_by_module(
        [m for m in modules if m.error_title], lambda m: m.error_title
    )
    return (
        F.when(F.col("verdict") != "parse", F.col("verdict"))
        .when(F.coalesce("title", error_title) == error_title, "error_page")
        .when(F.col("has_container"), None)
        .when(is_in_modules(m for m in modules if m.container_optional), "not_loaded")
        .otherwise("no_container")
    )


def _with_texts(cards: DataFrame, modules: Sequence[Module]) -> DataFrame:
    """Add the ``texts`` extracted by each card's module, along with the card's ``link`` and ``agency``."""
    fields = {name for module in modules for name in module.layout.fields}
    raw_cols = {
        name: F.expr(f"card.{name}" if name in fields else "string(NULL)")
        for name in ("link", "agency")
    }
    texts = case_by_module(modules, lambda m: m.reading.texts(), attrgetter("reading"))
    return with_words(cards.withColumns(raw_cols), modules).withColumn("texts", texts)


def with_words(cards: DataFrame, modules: Sequence[Module]) -> DataFrame:
    """Add the ``words`` token array referenced by the SQL expressions of each card's module."""
    tokens = case_by_module(
        [m for m in modules if m.reading.words],
        lambda m: m.reading.tokens(),
        attrgetter("reading"),
    )
    return cards.withColumn("words", tokens.cast("array<string>"))


def _card_rejection_reason(modules: Sequence[Module]) -> Column:
    def is_missing(field: str) -> Column:
        return is_in_modules(m for m in modules if field in m.layout.fields) & F.isnull(
            field
        )

    missing_price = F.expr(
        "texts.price IS NULL OR texts.list_price IS NULL OR texts.currency IS NULL"
    )
    needs_price = ~is_in_modules(m for m in modules if m.price_optional)
    missing_field = (
        F.isnull("texts.product")
        | is_missing("link")
        | is_missing("agency")
        | (missing_price & needs_price)
    )
    invalid_number = F.expr(
        "texts.price IS NOT NULL AND (price IS NULL OR listed IS NULL)"
    )
    return F.when(missing_field, "missing_field").when(invalid_number, "bad_number")


def with_null_installments(df: DataFrame) -> DataFrame:
    """Add the three installment columns with the empty defaults that every load writes."""
    return df.selectExpr(
        "*",
        "bigint(NULL) AS installments",
        "0D AS installment_payment",
        "'' AS installment_currency",
    )


def accepted(outcomes: DataFrame) -> DataFrame:
    """Return the cards that passed validation."""
    return outcomes.filter("pos > 0 AND reason IS NULL")


def offer_dedup_key(modules: Sequence[Module]) -> list[str | Column]:
    """Return the key columns used to deduplicate cards."""
    across_stores = is_in_modules(
        m for m in modules if m.duplicates is DedupScope.ACROSS_STORES
    )
    by_link = is_in_modules(m for m in modules if m.duplicates is DedupScope.SAME_LINK)
    by_currency = is_in_modules(
        m for m in modules if m.duplicates is DedupScope.SAME_CURRENCY
    )
    store_key = F.when(~across_stores, F.col("store"))
    scope_key = F.when(by_link, F.col("url")).when(by_currency, F.col("price_currency"))
    return [
        "run_id",
        "module",
        "product",
        "price",
        "price_no_discount",
        store_key,
        scope_key,
    ]


def deduplicate_offers(
    outcomes: DataFrame,
    modules: Sequence[Module],
    labels: DataFrame | None = None,
    *extra_cols: Column,
    work: str | None = None,
) -> DataFrame:
    """Return the first accepted card per offer, with the ``SNAPSHOT_SCHEMA`` columns and any ``extra_cols``.

    Cards with an agency are attributed to that agency; ``labels`` maps agency labels to names.
    Given a ``work`` directory and a large materialized table, only candidate duplicates are shuffled.
    """
    cards = accepted(outcomes)
    dedup_key = offer_dedup_key(modules)
    if work and (row_count := outcomes.count()) >= MANY_CARDS:
        is_candidate = build_duplicate_key_filter(cards, dedup_key, row_count, work)
        deduped = keep_first(
            cards.filter(is_candidate), dedup_key, CARD_ORDER
        ).unionByName(cards.filter(~is_candidate))
    else:
        deduped = keep_first(cards, dedup_key, CARD_ORDER)
    if labels is not None and any(
        "agency" in module.layout.fields for module in modules
    ):
        deduped = relabel(deduped, labels, "agency")
    offers = deduped.withColumns(
        {
            "store": F.coalesce("agency", "store"),
            "timestamp": truncate_to_seconds("fetched_at"),
        }
    )
    return with_null_installments(offers).select(*SNAPSHOT_SCHEMA.names, *extra_cols)


def get_quarantine_records(
    outcomes: DataFrame, schema: StructType = QUARANTINE_SCHEMA
) -> DataFrame:
    """Return rejected cards and malformed pages. ``evidence`` holds the URL and raw text as JSON."""
    return outcomes.filter(F.col("reason").isin(*FAULT_REASONS)).select(*schema.names)


def get_skipped_pages(outcomes: DataFrame) -> DataFrame:
    """Return skipped pages with the reason for each. 'store_lost' marks shops whose whole run was dropped."""
    skipped = outcomes.filter(~F.col("reason").isin(*FAULT_REASONS))
    return skipped.selectExpr(*SHOP_RUN_KEY, "site_id", "page_url AS url", "reason")


def find_faulty_shops(outcomes: DataFrame) -> DataFrame:
    """Return the shop runs that have quarantined records, with counts per rejection reason."""
    counts = [
        F.count_if(F.col("reason") == reason).alias(reason) for reason in FAULT_REASONS
    ]
    return (
        get_quarantine_records(outcomes)
        .groupBy(*SHOP_RUN_KEY)
        .agg(F.count("*").alias("faults"), *counts)
    )


def exclude_shops(outcomes: DataFrame, shops: DataFrame) -> DataFrame:
    """Drop the outcomes of the shop runs listed in ``shops``."""
    return join_summary(outcomes, shops, SHOP_RUN_KEY, "left_anti")
