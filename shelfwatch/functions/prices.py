"""Column expressions for price parsing, currency detection and price validation."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch.functions.text import apply_replacements

# The two currency codes used in the warehouse.
PESOS = "$"
DOLLARS = "U$S"

# Placeholder that some shops display when a product has no list price.
PLACEHOLDER_LIST_PRICE = 1_000_000.0

# Patterns for an amount with optional separators, and for the separators in it that are not the decimal mark.
AMOUNT_PATTERN = "[0-9](?:[0-9.,]*[0-9])?"
THOUSANDS_SEPARATOR_PATTERN = r"[.,](?![0-9]{1,2}\z)"


def normalize_decimal_comma(text: Column) -> Column:
    """Rewrite '1.299,50' as '1299.50'."""
    return apply_replacements(text, (".", ""), (",", "."))


def shown_currency(text: Column) -> Column:
    """Detect the currency displayed in ``text``: ``DOLLARS``, 'other', ``PESOS`` or 'none'."""
    return (
        F.when(text.rlike(r"(?i)U\$S|US\$|USD"), DOLLARS)
        .when(text.rlike(r"(?i)R\$|EUR"), "other")
        .when(text.rlike(r"(?i)\$|UYU"), PESOS)
        .otherwise("none")
    )


def inferred_price(text: Column) -> Column:
    """Parse the first amount in ``text``, inferring the number format.

    A final separator followed by one or two digits is the decimal mark and all others are
    thousands separators, so '1.299,00', '1,299.00' and '1.299' all parse as 1299.
    """
    return _normalize_separators(F.regexp_substr(text, F.lit(AMOUNT_PATTERN))).try_cast(
        "double"
    )


def extract_amount_text(text: Column) -> Column:
    """Like ``inferred_price``, but return a numeric string, which is empty if ``text`` has no digits."""
    return _normalize_separators(F.regexp_extract(text, AMOUNT_PATTERN, 0))


def _normalize_separators(amount: Column) -> Column:
    return F.translate(
        F.regexp_replace(amount, THOUSANDS_SEPARATOR_PATTERN, ""), ",", "."
    )


def is_finite(amount: Column) -> Column:
    """Return false for both infinities and for NaN, which Spark orders above infinity."""
    return (amount > -math.inf) & (amount < math.inf)


def is_positive(amount: Column) -> Column:
    """Check that ``amount`` is finite and positive, in a form that supports Parquet predicate pushdown."""
    return (amount > 0) & (amount < math.inf)


def list_price(price: Column, price_no_discount: Column) -> Column:
    """Return the advertised list price if it is finite, above ``price`` and not the placeholder, else ``price``."""
    is_valid = (
        (price_no_discount > price)
        & (price_no_discount < math.inf)
        & (price_no_discount != PLACEHOLDER_LIST_PRICE)
    )
    return F.when(is_valid, price_no_discount).otherwise(price)


def nan_to_null(amount: Column | str) -> Column:
    """Replace NaN with null so that missing prices have a single representation in comparisons."""
    return F.nanvl(amount, F.lit(None).cast("double"))
