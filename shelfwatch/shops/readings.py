"""Column expressions that extract offer values from a module's card fields.

Errors propagate as nulls: a missing field is null, so every value derived from it is also null and the
card is rejected. Rules make a field optional by giving it a default.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch.functions.prices import (
    DOLLARS,
    PESOS,
    extract_amount_text,
    shown_currency,
)
from shelfwatch.functions.text import apply_replacements, tokens

ReplacementPairs = tuple[tuple[str, str], ...]


class ListPriceDefault(StrEnum):
    """When the list price falls back to the price."""

    IF_MISSING = "if_missing"
    IF_EMPTY = "if_empty"  # if missing, or empty after cleaning
    NEVER = "never"  # a card without a list price is rejected


class PriceFormat(StrEnum):
    """The expected format of a price string after the replacement steps."""

    PLAIN = "plain"  # only a number, with a point as the decimal separator
    INFERRED = "inferred"  # free text; the first amount is parsed and its separators are inferred


class CurrencyFormat(StrEnum):
    """How to resolve the currency when none of the rule's currency markers match."""

    PLAIN = "plain"  # use the default
    SHOWN = "shown"  # use any common peso or dollar symbol, else the default; a foreign symbol rejects the card


class RuleEntry(NamedTuple):
    """An entry in a rule ``column``: its ``text``, 1-based position (``place``) and per-card ``applies`` predicate."""

    column: str
    place: int
    text: str
    applies: Column


@dataclass(frozen=True)
class ExtractionSpec:
    """The SQL expression that selects each offer value and the replacements that clean it.

    Expressions can reference ``card``, a struct of the layout's fields, and ``words``, the tokenized ``words`` text.
    """

    name: str
    price: str
    list_price: str | None
    currency: str
    words: str | None = None
    name_steps: ReplacementPairs = ()
    price_steps: ReplacementPairs = ()
    list_price_steps: ReplacementPairs = ()
    currency_steps: ReplacementPairs = ()
    word_steps: ReplacementPairs = ()
    list_price_default: ListPriceDefault = ListPriceDefault.IF_MISSING
    currency_marks: ReplacementPairs = ()
    default_currency: str | None = None
    price_format: PriceFormat = PriceFormat.PLAIN
    currency_format: CurrencyFormat = CurrencyFormat.PLAIN

    def tokens(self) -> Column:
        """Build the ``words`` column that ``texts`` depends on."""
        return tokens(_clean_text(self.words or "NULL", self.word_steps))

    def texts(self) -> Column:
        """Build a struct of ``product``, ``currency``, and ``price`` and ``list_price`` ready for numeric parsing."""
        price = self._amount(self.price, self.price_steps)
        fields = {
            "product": _clean_text(self.name, self.name_steps),
            "price": price,
            "list_price": self._list_price(price),
            "currency": self._currency(),
        }
        return F.named_struct(
            *(arg for name, text in fields.items() for arg in (F.lit(name), text))
        )

    def parts(self) -> Iterator[RuleEntry]:
        """Yield an entry for each replacement step and currency marker.

        A step applies if it matches the output of the preceding steps. A marker applies if it is the first to match.
        """
        source_exprs = {
            "word_steps": self.words,
            "name_steps": self.name,
            "price_steps": self.price,
            "list_price_steps": self.list_price,
            "currency_steps": self.currency,
        }
        for column, sql_expr in source_exprs.items():
            steps = getattr(self, column) if sql_expr else ()
            for index, (search, _) in enumerate(steps):
                yield RuleEntry(
                    column,
                    index + 1,
                    search,
                    _clean_text(sql_expr, steps[:index]).contains(search),
                )
        text = _clean_text(self.currency, self.currency_steps)
        unmatched = F.lit(True)
        for position, (marker, _) in enumerate(self.currency_marks, 1):
            yield RuleEntry(
                "currency_marks", position, marker, unmatched & text.contains(marker)
            )
            unmatched &= ~text.contains(marker)

    def _amount(self, sql_expr: str, steps: ReplacementPairs) -> Column:
        text = _clean_text(sql_expr, steps)
        return (
            extract_amount_text(text)
            if self.price_format is PriceFormat.INFERRED
            else text
        )

    def _list_price(self, price: Column) -> Column:
        if self.list_price is None:
            return price
        list_price = self._amount(self.list_price, self.list_price_steps)
        if self.list_price_default is ListPriceDefault.IF_EMPTY:
            list_price = F.nullif(list_price, F.lit(""))
        return (
            list_price
            if self.list_price_default is ListPriceDefault.NEVER
            else F.coalesce(list_price, price)
        )

    def _currency(self) -> Column:
        """Return the first matching marker's currency, else the default, or the text itself if neither is set."""
        text = _clean_text(self.currency, self.currency_steps)
        currency = F.when(F.lit(False), "")
        for marker, code in self.currency_marks:
            currency = currency.when(text.contains(marker), code)
        if self.currency_format is CurrencyFormat.SHOWN:
            code_by_symbol = {
                PESOS: PESOS,
                DOLLARS: DOLLARS,
                "none": self.default_currency,
            }
            code_map = F.create_map(
                *(F.lit(value) for pair in code_by_symbol.items() for value in pair)
            )
            return currency.otherwise(F.try_element_at(code_map, shown_currency(text)))
        if not self.currency_marks and self.default_currency is None:
            return text
        return currency.otherwise(self.default_currency)


def _clean_text(sql_expr: str, steps: ReplacementPairs) -> Column:
    return apply_replacements(F.expr(f"string({sql_expr})"), *steps)
