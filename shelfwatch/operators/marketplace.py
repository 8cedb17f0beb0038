"""Extract offers from marketplace search results, where each page has cards from multiple sellers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.prices import DOLLARS, normalize_decimal_comma, shown_currency
from shelfwatch.functions.statuses import HTTP_OK
from shelfwatch.functions.text import (
    identifies_product,
    match_name,
    to_number,
    trim_space,
)
from shelfwatch.functions.times import truncate_to_seconds
from shelfwatch.operators.captures import get_latest_captures
from shelfwatch.operators.competition import get_sellers_by_name, with_match_name
from shelfwatch.operators.extraction import extract_cards, explode_cards
from shelfwatch.operators.offers import with_null_installments
from shelfwatch.operators.relational import keep_first, join_summary
from shelfwatch.operators.series import priced
from shelfwatch.shops.layouts import MARKETPLACE
from shelfwatch.sources.schemas import (
    BIGINT,
    INT,
    OFFER_SCHEMA,
    STRING,
    columns,
    concat_schemas,
)

SELLER_OFFER_SCHEMA = concat_schemas(
    columns(capture_id=BIGINT, pos=INT, run_id=BIGINT, seller=STRING), OFFER_SCHEMA
)


def normalize_account_name(name: Column) -> Column:
    """Trim and uppercase a seller account name to match the marketplace format. Return null if blank."""
    return F.nullif(F.upper(trim_space(name)), F.lit(""))


def parse_followed_sellers(seller_list: DataFrame) -> DataFrame:
    """Map each ``seller`` in the manually maintained list to its ``store``, keeping the first line per seller."""
    normalized = seller_list.withColumn(
        "seller", normalize_account_name(F.col("seller"))
    ).filter("seller IS NOT NULL")
    return keep_first(normalized, ["seller"], ["line_id"]).select("seller", "store")


def result_cards(captures: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """Return each ``card`` with its page metadata. Use each page's latest capture, and skip the page if it failed."""
    latest = get_latest_captures(
        captures.drop("html"), ["run_id", "search_id", "page_no", "url"]
    ).filter(F.col("status") == HTTP_OK)
    successful = captures.filter(F.col("status") == HTTP_OK).withColumn(
        "module", F.lit("marketplace")
    )
    extracted = extract_cards(successful, {"marketplace": MARKETPLACE}, fields)
    return explode_cards(latest.join(extracted.hint("merge"), "capture_id"))


def validate_seller_cards(captures: DataFrame, sellers: DataFrame) -> DataFrame:
    """Parse the followed ``sellers``' cards into typed columns, with a rejection ``reason`` for invalid cards."""
    cards = result_cards(captures)
    card = F.col("card")
    currency = shown_currency(F.col("card.symbol"))
    parsed = cards.select(
        *("capture_id", "pos", "run_id", "search_id", "page_no"),
        F.col("url").alias("page_url"),
        normalize_account_name(card["seller"]).alias("seller"),
        card["name"].alias("product"),
        to_number(normalize_decimal_comma(card["price"])).alias("price"),
        to_number(
            normalize_decimal_comma(F.coalesce(card["old"], card["price"]))
        ).alias("price_no_discount"),
        F.when(currency == DOLLARS, DOLLARS)
        .otherwise(card["symbol"])
        .alias("price_currency"),
        card["link"].alias("url"),
        truncate_to_seconds("fetched_at").alias("timestamp"),
        "card",
    )
    reason = """CASE
        WHEN product IS NULL OR url IS NULL OR card.price IS NULL OR card.symbol IS NULL THEN 'missing_field'
        WHEN price IS NULL OR price_no_discount IS NULL THEN 'bad_number' END AS reason"""
    validated = parsed.selectExpr(
        "*", reason, "nvl2(reason, to_json(card), NULL) AS evidence"
    ).drop("card")
    return join_summary(validated, sellers, ["seller"], "inner")


def deduplicate_seller_offers(cards: DataFrame) -> DataFrame:
    """Return the first valid card per run, seller and offer, in ``SELLER_OFFER_SCHEMA``."""
    dedup_key = [
        "run_id",
        "seller",
        "product",
        "price",
        "price_no_discount",
        "price_currency",
    ]
    deduped = keep_first(
        cards.filter("reason IS NULL"),
        dedup_key,
        ["search_id", "page_no", "page_url", "pos"],
    )
    return with_null_installments(deduped).select(*SELLER_OFFER_SCHEMA.names)


def count_cards_by_run(cards: DataFrame, offers: DataFrame) -> DataFrame:
    """Count ``cards`` per run, broken down into ``rejected``, ``duplicates`` and loaded ``offers``."""
    card_counts = cards.groupBy("run_id").agg(
        F.count("*").alias("cards"), F.count("reason").alias("rejected")
    )
    counts = card_counts.join(
        offers.groupBy("run_id").agg(F.count("*").alias("offers")), "run_id", "left"
    ).fillna(0)
    return counts.selectExpr(
        "run_id",
        "cards",
        "rejected",
        "cards - rejected - offers AS duplicates",
        "offers",
    )


def find_unlisted_accounts(
    captures: DataFrame, seller_list: DataFrame, offers: DataFrame
) -> DataFrame:
    """Find each ``seller`` missing from ``seller_list``, with its ``products`` count and the store it overlaps most.

    Products are distinct match names. Each name maps to at most 100 stores, which avoids a cross join of
    sellers and stores. Names are pre-aggregated before a seller's rows are shuffled to one task.
    """
    cards = result_cards(captures, ["name", "seller"])
    listings = cards.select(
        normalize_account_name(F.col("card.seller")).alias("seller"), "card.name"
    ).filter("seller IS NOT NULL")
    unlisted = join_summary(
        listings.distinct(),
        parse_followed_sellers(seller_list),
        ["seller"],
        "left_anti",
    )
    names = unlisted.select(
        "seller", match_name(F.col("name")).alias("match_name")
    ).distinct()
    # Add a null-store row per name so that one pass counts both the total and the per-store overlap.
    matches = join_summary(
        names, get_sellers_by_name(offers), ["match_name"]
    ).withColumn(
        "store",
        F.explode(
            F.array_append(F.coalesce("sellers", F.array()), F.lit(None).cast("string"))
        ),
    )
    counts = matches.groupBy("seller", "store").agg(
        F.count_if(identifies_product(F.col("match_name"))).alias("names")
    )
    sellers = counts.groupBy("seller").agg(
        F.max("names").alias("products"),
        F.expr(
            "min(struct(-names AS rank, store)) FILTER (WHERE store IS NOT NULL) AS best"
        ),
    )
    return sellers.selectExpr(
        "seller",
        "products",
        "best.store AS closest_store",
        "coalesce(-best.rank, 0) AS shared",
    )


def compare_channel_prices(
    marketplace_offers: DataFrame, site_offers: DataFrame
) -> DataFrame:
    """Compare each store's lowest marketplace and site prices per run and article with its cheapest competitor's.

    The cheapest competitor is always one of the two cheapest marketplace stores, so no pairwise join is needed.
    """
    keys = ["run_id", "match_name", "price_currency"]

    def get_min_prices(offers: DataFrame, alias: str) -> DataFrame:
        return (
            with_match_name(priced(offers))
            .groupBy(*keys, "store")
            .agg(F.min("price").alias(alias))
        )

    prices = get_min_prices(marketplace_offers, "marketplace_price")
    price_rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy("marketplace_price", "store")
    )
    cheapest = (
        prices.withColumn("place", price_rank).filter("place <= 2").groupBy(*keys)
    )
    cheapest = cheapest.agg(
        F.collect_list(F.struct("store", "marketplace_price")).alias("leaders")
    )
    return join_summary(
        prices.join(get_min_prices(site_offers, "site_price"), [*keys, "store"]),
        cheapest,
        keys,
    ).selectExpr(
        *(
            "run_id",
            "store",
            "match_name",
            "price_currency",
            "marketplace_price",
            "site_price",
        ),
        "marketplace_price / site_price AS price_ratio",
        "array_min(filter(leaders, leader -> leader.store != store).marketplace_price) AS rival_price",
    )
