"""Text cleaning expressions. Whitespace always means Unicode whitespace, including the no-break space."""

from __future__ import annotations

import re
import string
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"

# Placeholder that some shop modules use when a product card has no name.
DEFAULT_PRODUCT_NAME = "No name given"


def apply_replacements(text: Column, *replacements: tuple[str, str]) -> Column:
    """Apply literal ``(old, new)`` replacements in the order given."""
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def delete(text: Column, *substrings: str) -> Column:
    """Remove every occurrence of each substring, in the order given."""
    for substring in substrings:
        text = F.replace(text, F.lit(substring))
    return text


def apply_replacements_from_column(text: Column, replacements: Column) -> Column:
    """Like ``apply_replacements``, but read the replacements from an ``array<struct<find, put>>`` column."""
    return F.aggregate(
        replacements,
        text,
        lambda acc, replacement: F.replace(
            acc, replacement["find"], replacement["put"]
        ),
    )


def tokens(text: Column) -> Column:
    """Split ``text`` into whitespace-delimited tokens."""
    return F.regexp_extract_all(text, F.lit(f"[^{WHITESPACE_PATTERN}]+"), 0)


def token_at(token_array: Column, position: int | Column) -> Column:
    """Return the token at the 1-based ``position``: '' if out of range, or null for a null array."""
    return F.array_join(F.slice(token_array, position, 1), "")


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is empty or contains only whitespace."""
    return ~text.rlike(f"[^{WHITESPACE_PATTERN}]")


def to_number(text: Column) -> Column:
    """Parse ASCII digits with an optional sign and decimal point; return null for anything else.

    A plain cast is not enough: it accepts '12d', '1e3' and 'NaN', fails on no-break spaces
    and incurs the cost of an exception for every invalid value.
    """
    numeric_text = F.regexp_extract(
        text, rf"\A{WHITESPACE_PATTERN}*+({NUMBER_PATTERN}){WHITESPACE_PATTERN}*+\z", 1
    )
    return F.nullif(numeric_text, F.lit("")).cast("double")


def parse_unsigned_int(text: Column, max_digits: int) -> Column:
    """Parse one to ``max_digits`` ASCII digits as a bigint; return null for anything else."""
    return F.regexp_substr(text, F.lit(rf"\A[0-9]{{1,{max_digits}}}\z")).cast("bigint")


def trim_space(text: Column) -> Column:
    """Strip leading and trailing whitespace from ``text``."""
    return F.regexp_replace(
        text,
        rf"\A{WHITESPACE_PATTERN}++|(?<!{WHITESPACE_PATTERN}){WHITESPACE_PATTERN}++\z",
        "",
    )


def digest(text: Column) -> Column:
    """Return a 16-byte MD5 hash to shuffle in place of ``text``. Collisions are negligible even for a trillion texts."""
    return F.unhex(F.md5(text))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z only. Spark's ``lower`` takes seconds to build its Unicode tables in every new JVM."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


@cache
def _build_ascii_decompositions() -> dict[str, str]:
    """Map non-ASCII characters to their NFKD form, where that form contains ASCII letters or digits."""
    decompositions = (
        (char, unicodedata.normalize("NFKD", char))
        for char in map(chr, range(0x80, 0x20000))
    )
    return {
        char: form
        for char, form in decompositions
        if form != char and re.search("[A-Za-z0-9]", form)
    }


def match_name(product: Column) -> Column:
    """Normalize a product name for matching across shops: 'Sill\xf3n  "XL"' becomes 'sillon xl'.

    The name is decomposed (NFKD), stripped of combining marks and lowercased, and every run of
    characters outside a-z and 0-9 becomes one space. Spark has no Unicode normalization function,
    but only decompositions that yield ASCII matter here, and those fit in a lookup map. Accented
    Latin-1 letters use ``translate``; only names with rarer characters are decomposed via the map.
    """
    decompositions = _build_ascii_decompositions()
    name = F.coalesce(product, F.lit(""))
    latin1_chars = [char for char in decompositions if "\xc0" <= char <= "\xff"]
    ascii_chars = (
        "".join(decompositions[char][0] for char in latin1_chars)
        + string.ascii_uppercase
    )
    lookup_map = F.str_to_map(
        F.lit("\n".join(f"{char}\t{form}" for char, form in decompositions.items())),
        F.lit("\n"),
        F.lit("\t"),
    )
    segments = F.regexp_extract_all(name, F.lit(r"(?s)\p{ASCII}++|."), 0)
    decomposed = F.array_join(
        F.transform(
            segments,
            lambda segment: F.coalesce(F.try_element_at(lookup_map, segment), segment),
        ),
        "",
    )
    needs_decomposition = name.rlike(r"[^\p{ASCII}\xa0\xc0-\xff]")
    without_marks = F.when(
        needs_decomposition, F.regexp_replace(decomposed, r"\p{M}+", "")
    ).otherwise(name)
    lowercased = F.translate(
        without_marks,
        "".join(latin1_chars) + string.ascii_uppercase,
        ascii_chars.lower(),
    )
    return F.trim(F.regexp_replace(lowercased, "[^a-z0-9]+", " "))


def identifies_product(normalized_name: Column) -> Column:
    """Check that a name normalized by ``match_name`` is neither empty nor the default placeholder."""
    return ~normalized_name.isin("", DEFAULT_PRODUCT_NAME.lower())
