"""Extract a card's raw prices so they can be reparsed without the module's separator rules.

Each extractor takes a card and returns the price and list price strings with their separators
intact, plus the full text of the field that contains the price.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch.functions.prices import DOLLARS
from shelfwatch.functions.text import delete, apply_replacements, token_at, tokens

PriceColumns = tuple[Column, Column, Column]


def extract_default_prices(card: Column) -> PriceColumns:
    return card["price"], card["old"], card["price"]


def _extract_sale_prices(signal: str, card: Column) -> PriceColumns:
    """Use the sale and old prices if the ``signal`` field is not null, otherwise the regular price for both."""
    price, list_price = (
        F.nvl2(card[signal], card[field], card["price"]) for field in ("sale", "old")
    )
    return price, list_price, price


def _normalize_dollar_sign(text: Column) -> Column:
    """Replace 'U$S' with '$' so that rules that split on '$' don't break it into separate tokens."""
    return apply_replacements(text, (DOLLARS, "$"))


def _extract_bazaar_prices(card: Column) -> PriceColumns:
    cleaned = delete(_normalize_dollar_sign(card["box"]), "Precio habitual", "De")
    amounts = tokens(apply_replacements(cleaned, ("Precio de oferta", " "), ("$", " ")))
    return (
        token_at(amounts, F.nvl2(card["old"], F.lit(2), F.lit(1))),
        token_at(amounts, 1),
        card["box"],
    )


def _extract_fashion_prices(card: Column) -> PriceColumns:
    amounts = tokens(
        delete(
            _normalize_dollar_sign(card["box"]),
            "$",
            "12 x de",
            "sin interés",
            "De",
            "Para",
            "O",
        )
    )
    count = F.array_size(amounts)
    price = F.when(count.isin(2, 5), token_at(amounts, 1)).when(
        count.isin(3, 6), token_at(amounts, 2)
    )
    return price, token_at(amounts, 1), card["box"]


def _extract_mall_prices(card: Column) -> PriceColumns:
    amounts = tokens(delete(_normalize_dollar_sign(card["box"]), "\n", "USD", "$U"))
    count = F.array_size(amounts)
    price_pos = F.when(count.isin(2, 3), count).otherwise(1)
    list_price_pos = F.when(count == 3, 3).otherwise(1)
    return token_at(amounts, price_pos), token_at(amounts, list_price_pos), card["box"]


def _extract_telecom_prices(card: Column) -> PriceColumns:
    in_heading = card["heading"].contains("A solo")
    heading = tokens(delete(_normalize_dollar_sign(card["heading"]), "A solo", "\n"))
    plan = tokens(_normalize_dollar_sign(card["plan"]))
    amount = F.when(in_heading, token_at(heading, 2)).otherwise(token_at(plan, 6))
    return amount, amount, F.when(in_heading, card["heading"]).otherwise(card["plan"])


# Extractors for modules whose prices can't be read directly from their price fields.
CUSTOM_PRICE_EXTRACTORS = {
    "appliances": partial(_extract_sale_prices, "old"),
    "audio": partial(_extract_sale_prices, "sale"),
    "bazaar": _extract_bazaar_prices,
    "deals": partial(_extract_sale_prices, "sale"),
    "fashion": _extract_fashion_prices,
    "mall": _extract_mall_prices,
    "office": partial(_extract_sale_prices, "old"),
    "telecom": _extract_telecom_prices,
}
