"""Cleans raw card text using the ``cleaning_rules`` table and audits the results.

Rules are stored as data and joined to each card, so changing a rule requires no code change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.prices import inferred_price, shown_currency
from shelfwatch.functions.text import apply_replacements_from_column, to_number
from shelfwatch.functions.times import CARD_TIME_FORMAT, parse_utc
from shelfwatch.operators.offers import with_null_installments
from shelfwatch.operators.relational import keep_first
from shelfwatch.shops.modules import ALL_MODULES, is_in_modules
from shelfwatch.shops.rules import DedupScope

# Error code for a null in each cleaned column. Only the first matching error is reported.
ERROR_CODES = {
    "price_steps": "no_rule",
    "product": "no_name",
    "price": "bad_price",
    "price_no_discount": "bad_list_price",
    "price_currency": "no_currency",
    "timestamp": "bad_time",
}


def _with_rules(cards: DataFrame, rules: DataFrame) -> DataFrame:
    """Deduplicate cards and join each to its module's rule, dropping invalid rule steps."""
    valid_step_exprs = (
        f"filter({steps_col}, step -> step.find != '' AND step.put IS NOT NULL) AS {steps_col}"
        for steps_col in ("name_steps", "price_steps", "currency_marks")
    )
    return cards.distinct().join(
        rules.selectExpr("module", "default_currency", *valid_step_exprs),
        "module",
        "left",
    )


def _parse_price(text_expr: str) -> Column:
    return to_number(
        apply_replacements_from_column(F.expr(text_expr), F.col("price_steps"))
    )


def _currency_text() -> Column:
    return F.coalesce("currency_raw", "price_raw")


def _resolve_currency() -> Column:
    matching_marks = F.filter(
        "currency_marks", lambda mark: _currency_text().contains(mark["find"])
    )
    return F.coalesce(F.get(matching_marks, 0)["put"], "default_currency")


def clean_cards(cards: DataFrame, rules: DataFrame, sites: DataFrame) -> DataFrame:
    """Return distinct cards with typed values and their first ``error``. Invalid cards keep their other values."""
    cards_with_rules = _with_rules(cards, rules).join(
        sites.select("site_id", "link_prefix"), "site_id", "left"
    )
    cleaned_cols = {
        "product": apply_replacements_from_column(
            F.col("name_raw"), F.col("name_steps")
        ),
        "price": _parse_price("price_raw"),
        "price_no_discount": _parse_price("coalesce(list_raw, price_raw)"),
        "price_currency": _resolve_currency(),
        "url": F.expr("coalesce(link_prefix, '') || href_raw"),
        "timestamp": parse_utc(F.col("captured_text"), CARD_TIME_FORMAT),
    }
    typed_cards = cards_with_rules.withColumns(cleaned_cols)
    error = F.coalesce(
        *(F.when(F.isnull(name), code) for name, code in ERROR_CODES.items())
    )
    return typed_cards.select(*cards.columns, *cleaned_cols, error.alias("error"))


def get_loadable_offers(cleaned_cards: DataFrame) -> DataFrame:
    """Return the first valid card for each offer in each run, ready to load into the warehouse."""
    dedup_across_stores = is_in_modules(
        m for m in ALL_MODULES if m.duplicates is DedupScope.ACROSS_STORES
    )
    dedup_key = [
        "run_id",
        "module",
        F.when(~dedup_across_stores, F.col("store")),
        "product",
        "price",
        "price_no_discount",
    ]
    deduplicated = keep_first(
        cleaned_cards.filter("error IS NULL"),
        dedup_key,
        ["site_id", "page_no", "pos", "card_id"],
    )
    return with_null_installments(deduplicated)


def count_dropped_duplicates(cleaned_cards: DataFrame) -> DataFrame:
    """Count the cards dropped per run and module under three increasingly specific deduplication keys."""
    offer_key = ["product", "price", "price_no_discount"]
    counts_by_key = cleaned_cards.groupBy(
        "run_id", "module", *offer_key, "store", "url"
    ).agg(F.expr("count_if(error IS NULL) AS n"))
    card_count = F.sum("n")
    return (
        counts_by_key.filter("n > 0")
        .groupBy("run_id", "module")
        .agg(
            card_count.alias("cards"),
            (card_count - F.count_distinct(*offer_key)).alias("dropped"),
            (card_count - F.count_distinct(*offer_key, "store")).alias(
                "dropped_within_store"
            ),
            (card_count - F.count("*")).alias("dropped_with_url"),
        )
    )


def find_misparsed_prices(cards: DataFrame, rules: DataFrame) -> DataFrame:
    """Find cards whose price the rule 'rejected' or 'misread', based on the inferred decimal separator."""
    report_cols = ["card_id", "module", "store", "price_raw"]
    cards_with_rules = _with_rules(
        cards.filter("price_raw RLIKE '[0-9]'").select(*report_cols), rules
    ).filter("price_steps IS NOT NULL")
    parsed_prices = cards_with_rules.select(
        *report_cols,
        _parse_price("price_raw").alias("rule_price"),
        inferred_price(F.col("price_raw")).alias("inferred_price"),
    )
    return parsed_prices.filter("NOT rule_price <=> inferred_price").selectExpr(
        "*", "nvl2(rule_price, 'misread', 'rejected') AS finding"
    )


def count_currency_conflicts(cards: DataFrame, rules: DataFrame) -> DataFrame:
    """Count cards per shop by the rule's ``assigned`` currency and the card's ``shown`` currency, flagging conflicts."""
    priced_cards = cards.filter("price_raw IS NOT NULL").select(
        "card_id", "module", "store", "price_raw", "currency_raw"
    )
    return (
        _with_rules(priced_cards, rules)
        .filter("price_steps IS NOT NULL")
        .groupBy(
            "module",
            "store",
            F.coalesce(_resolve_currency(), F.lit("none")).alias("assigned"),
            shown_currency(_currency_text()).alias("shown"),
        )
        .agg(F.count("*").alias("cards"))
        .withColumn(
            "conflict",
            F.expr("assigned != shown AND assigned != 'none' AND shown != 'none'"),
        )
    )
