"""Page-level data quality checks and metrics: layout drift, duplicate pages, stock and installment terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.prices import DOLLARS, PESOS
from shelfwatch.functions.statuses import HTTP_OK
from shelfwatch.functions.text import NUMBER_PATTERN, tokens
from shelfwatch.operators.captures import LISTING_KEY, SHOP_RUN_KEY
from shelfwatch.operators.extraction import (
    explode_cards,
    parse_final_pages,
    get_layouts,
)
from shelfwatch.operators.relational import keep_first, join_summary
from shelfwatch.shops.layouts import PLATFORM_TILES
from shelfwatch.shops.modules import get_modules

# Matches e.g. '6 x de $ 255.00 sin interés'. Expects a single space before and after each token.
INSTALLMENT_PLAN_PATTERN = (
    rf" ([0-9]{{1,3}}) x de (\$ )?({NUMBER_PATTERN}) (sin interés )?"
)


def _get_successful_pages(captures: DataFrame) -> DataFrame:
    return parse_final_pages(captures, get_layouts(), ["name"]).filter(
        F.col("status") == HTTP_OK
    )


def _with_digest(pages: DataFrame) -> DataFrame:
    """Return each page's card count ``n`` and a ``digest`` of its card names, used to group duplicate pages."""
    return pages.selectExpr(
        "capture_id",
        *LISTING_KEY,
        "page_no",
        "sha2(to_json(cards), 256) digest",
        "size(cards) n",
    )


def compute_card_yield(captures: DataFrame, drift_threshold: float = 0.5) -> DataFrame:
    """Count cards and successfully loaded pages per shop and run.

    ``drifted`` is true if cards per page fell below ``drift_threshold`` times the previous run's value.
    """
    shop_counts = (
        _get_successful_pages(captures)
        .groupBy(*SHOP_RUN_KEY)
        .agg(
            F.count("*").alias("page_count"),
            F.count_if(F.size("cards") == 0).alias("empty_pages"),
            F.sum(F.size("cards")).alias("cards"),
        )
    )
    cards_per_page = F.col("cards") / F.col("page_count")
    previous_yield = F.lag(cards_per_page).over(
        Window.partitionBy("module", "store").orderBy("run_id")
    )
    return shop_counts.withColumns(
        {
            "previous_yield": previous_yield,
            "drifted": (cards_per_page < previous_yield * drift_threshold).eqNullSafe(
                True
            ),
        }
    )


def find_repeated_pages(captures: DataFrame) -> DataFrame:
    """Return pages with the same card names, in the same order, as an earlier page of their listing."""
    duplicate_key = [*LISTING_KEY, "digest"]
    pages = _with_digest(_get_successful_pages(captures)).filter("n > 0")
    page_ranges = pages.groupBy(*duplicate_key).agg(
        F.min("page_no").alias("first_page_no"), F.max("page_no").alias("last")
    )
    return (
        join_summary(
            pages, page_ranges.filter("first_page_no < last"), duplicate_key, "inner"
        )
        .filter("page_no > first_page_no")
        .selectExpr(
            "capture_id",
            "run_id",
            "site_id",
            "page_no",
            "first_page_no",
            "bigint(n) AS cards",
        )
    )


def compute_sold_out_shares(captures: DataFrame) -> DataFrame:
    """Compute the share of ``listed`` products with no available tile, per run and platform shop."""
    products = (
        explode_cards(parse_final_pages(captures, {"platform": PLATFORM_TILES}))
        .filter("card.link IS NOT NULL")
        .groupBy("run_id", "store", "card.link")
        .agg(F.expr("bool_and(card.availability != '1') AS gone"))
    )
    return (
        products.groupBy("run_id", "store")
        .agg(F.count("*").alias("listed"), F.count_if("gone").alias("sold_out"))
        .withColumn("sold_out_share", F.expr("sold_out / listed"))
    )


def extract_installment_terms(captures: DataFrame) -> DataFrame:
    """Extract the first installment plan from each fashion card's price box, using the offer schema's conventions."""
    cards = explode_cards(
        parse_final_pages(captures, get_layouts(get_modules(["fashion"])))
    )
    normalized_text = F.concat(
        F.lit(" "), F.array_join(tokens(F.col("card.box")), " "), F.lit(" ")
    )
    cards_with_plan = cards.withColumn(
        "plan", F.regexp_substr(normalized_text, F.lit(INSTALLMENT_PLAN_PATTERN))
    ).filter("plan IS NOT NULL")
    count, currency_symbol, payment, interest_free = (
        F.regexp_extract("plan", INSTALLMENT_PLAN_PATTERN, group)
        for group in (1, 2, 3, 4)
    )
    return cards_with_plan.select(
        "capture_id",
        "pos",
        "store",
        F.col("card.name").alias("product"),
        count.cast("bigint").alias("installments"),
        payment.cast("double").alias("installment_payment"),
        F.when(currency_symbol != "", PESOS)
        .otherwise(DOLLARS)
        .alias("installment_currency"),
        (interest_free != "").alias("interest_free"),
    )


def compute_field_coverage(
    captures: DataFrame, drift_threshold: float = 0.5
) -> DataFrame:
    """Compute the ``share`` of cards in which each layout field is non-null, per shop and run.

    ``faded`` is true if the share fell below ``drift_threshold`` times its value in the shop's previous run.
    """
    layouts = get_layouts()
    cards = explode_cards(
        parse_final_pages(captures, layouts).filter(F.col("status") == HTTP_OK)
    )
    fields = cards.schema["card"].dataType.names
    counts = cards.groupBy(*SHOP_RUN_KEY).agg(
        F.count("*").alias("cards"),
        *(F.count(f"card.{field}").alias(field) for field in fields),
    )
    layout_fields = [
        f"{module}.{field}"
        for module, layout in layouts.items()
        for field in layout.fields
    ]
    share = F.col("present") / F.col("cards")
    previous_share = F.lag(share).over(
        Window.partitionBy("module", "store", "field").orderBy("run_id")
    )
    return (
        counts.unpivot([*SHOP_RUN_KEY, "cards"], fields, "field", "present")
        .filter(F.concat_ws(".", "module", "field").isin(layout_fields))
        .withColumns(
            {
                "share": share,
                "faded": (share < previous_share * drift_threshold).eqNullSafe(True),
            }
        )
    )


def audit_page_counts(captures: DataFrame, sites: DataFrame) -> DataFrame:
    """Find sites whose manually configured ``last_page`` looks wrong, based on their latest run with cards.

    A page is useful if it has cards and does not duplicate an earlier page. The finding is 'too_high'
    if pages were loaded beyond the last useful one. It is 'maybe_too_low' if the last of several
    pages has the maximum card count, since a listing rarely ends exactly on a page boundary.
    """
    distinct_pages = (
        _with_digest(_get_successful_pages(captures))
        .groupBy(*LISTING_KEY, "digest", "n")
        .agg(F.min("page_no").alias("first"), F.max("page_no").alias("last"))
    )
    listings = distinct_pages.groupBy("run_id", "site_id").agg(
        F.expr("max(struct(first, n)) FILTER (WHERE n > 0) AS useful"),
        F.expr("count_if(n > 0) AS useful_pages"),
        F.max("last").alias("last_loaded"),
        F.max("n").alias("fullest"),
    )
    latest_listings = keep_first(
        listings.filter("useful_pages > 0"), ["site_id"], [F.desc("run_id")]
    )
    finding = F.when(
        F.expr("useful.first < least(last_loaded, last_page)"), "too_high"
    ).when(
        F.expr("useful.first >= last_page AND useful.n = fullest AND useful_pages > 1"),
        "maybe_too_low",
    )
    return (
        latest_listings.join(
            sites.filter("paging = 'closed' AND last_page IS NOT NULL"), "site_id"
        )
        .withColumns({"last_useful_page": F.col("useful.first"), "finding": finding})
        .filter("finding IS NOT NULL")
        .select(
            "site_id", "store", "run_id", "last_page", "last_useful_page", "finding"
        )
    )
