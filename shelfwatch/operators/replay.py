"""Recover offers from cards that were quarantined because their module could not parse a price."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.prices import (
    DOLLARS,
    PESOS,
    PLACEHOLDER_LIST_PRICE,
    inferred_price,
    shown_currency,
)
from shelfwatch.operators.offers import deduplicate_offers, offer_dedup_key
from shelfwatch.operators.relational import join_summary
from shelfwatch.shops.modules import (
    ALL_MODULES,
    is_in_modules,
    get_modules,
    case_by_module,
)
from shelfwatch.shops.second_readings import (
    CUSTOM_PRICE_EXTRACTORS,
    extract_default_prices,
)
from shelfwatch.sources.schemas import STRING, columns

_CARD_SCHEMA = columns(
    **{field: STRING for module in ALL_MODULES for field in module.layout.fields}
)


def reparse_quarantined_cards(quarantine: DataFrame) -> DataFrame:
    """Reparse 'bad_number' cards and return those priced in pesos or dollars, with ``reason`` cleared.

    The decimal separator is inferred, and the currency is the one displayed to the shopper.
    """
    card = F.col("card")
    custom_texts = case_by_module(
        get_modules(CUSTOM_PRICE_EXTRACTORS),
        lambda module: F.array(*CUSTOM_PRICE_EXTRACTORS[module.name](card)),
    )
    extracted = (
        quarantine.filter("reason = 'bad_number'")
        .withColumn("card", F.from_json("evidence", columns(card=_CARD_SCHEMA))["card"])
        .withColumn(
            "texts", F.coalesce(custom_texts, F.array(*extract_default_prices(card)))
        )
    )
    price, list_price = (inferred_price(F.col("texts")[i]) for i in (0, 1))
    is_placeholder = is_in_modules(m for m in ALL_MODULES if m.repairs_list_price) & (
        list_price == PLACEHOLDER_LIST_PRICE
    )
    parsed = extracted.withColumns(
        {
            "price": price,
            "price_no_discount": F.when(
                list_price.isNull() | is_placeholder, price
            ).otherwise(list_price),
            "price_currency": shown_currency(
                F.coalesce(card["symbol"], F.col("texts")[2])
            ),
            "reason": F.lit(None).cast("string"),
        }
    )
    return parsed.filter(
        F.isnotnull("price") & F.col("price_currency").isin(PESOS, DOLLARS)
    ).drop("card", "texts")


def get_recovered_offers(
    cards: DataFrame, loaded_offers: DataFrame, captures: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return deduplicated offers from reparsed ``cards`` that are not in ``loaded_offers``, flagged ``recovered``.

    Deduplication uses the crawled store, which for agency offers is only available in ``captures``.
    """
    dedup_key = F.struct(*offer_dedup_key(ALL_MODULES)).alias("identity")
    existing_offers = join_summary(
        loaded_offers.drop("store"),
        captures.select("capture_id", "store").distinct(),
        ["capture_id"],
    )
    new_cards = cards.select("*", dedup_key).join(
        existing_offers.select(dedup_key), "identity", "left_anti"
    )
    return deduplicate_offers(new_cards, ALL_MODULES, labels).withColumn(
        "recovered", F.lit(True)
    )
