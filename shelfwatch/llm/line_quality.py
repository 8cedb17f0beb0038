"""Line-level quality filtering: drop lines that fail a rule and reject documents that lose too much text.

Uses only row-level built-in expressions, so there are no shuffles or Python UDFs.

Edge cases: null texts are treated as empty. Texts without words have counts of 0 and are rejected.
Texts are never truncated. Rows are evaluated independently, including duplicates. Output columns
overwrite input columns of the same name. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.frames import (
    WORD_PATTERN,
    bind_once,
    with_struct_fields,
    word_count,
)

RULE_NAMES = ("navigation", "boilerplate", "punctuation")

SYMBOL_PATTERN = "[#*$%&|<>]"
SENTENCE_END_PATTERN = r"""[.!?…。！？؟।]["'”’»)\]]*+"""
PUNCTUATION_RUN_PATTERN = "[!?#*$%&<>=~^]{2,}+"
MENU_SEPARATOR_PATTERN = r"[|›•·]|\s[»>/](?=\s)"
# Cheap prefilter: menu separators and punctuation runs need one of these characters, and most lines have none.
ANY_PUNCTUATION_PATTERN = "[|·»/!?#*$%&<>=~^›•]"

# Link and button labels that indicate navigation when they appear alone on a line.
NAVIGATION_LABELS = (
    "about us",
    "back to top",
    "click here",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "sign in",
    "sign up",
    "skip to content",
)

# Phrases specific to site-wide boilerplate, in English, French, German and Spanish.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "alle rechte vorbehalten",
    "derechos reservados",
    "enable javascript",
    "follow us on",
    "lorem ipsum",
    "subscribe to our newsletter",
    "tous droits réservés",
)

# Boilerplate topics in the same languages. These can also appear in ordinary prose.
BOILERPLATE_TOPICS = (
    "cookie policy",
    "datenschutzerklärung",
    "política de privacidad",
    "politique de confidentialité",
    "privacy policy",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
    "utilise des cookies",
    "utiliza cookies",
    "verwendet cookies",
)

# Words that refer to the site or address the reader, in the same languages.
SITE_REFERENCE_PATTERN = r"\b(?:we|our|you|your|site|website|nous|notre|vous|wir|unsere[rn]?|nuestra|sitio|usted)\b"
COPYRIGHT_PATTERN = r"©|(?:copyright|\(c\))\W{0,5}(?:19|20)\d\d"
LINK_PATTERN = r"://|\bwww\.|\w@\w+\."


@dataclass(frozen=True)
class LineRules:
    """Line filtering rules and the maximum fraction of text a document may lose.

    * navigation: the line is only a link label, or has two or more menu separators and at least
      one per ``words_per_separator`` words;
    * boilerplate: the line is at most ``notice_chars`` long and has one of the ``phrases``, a copyright mark,
      one of the ``topics`` plus a site reference or notice formatting, or notice formatting as the first or last
      of several lines. Notice formatting means a link, or a fraction of capitals and digits above ``formal_share``;
    * punctuation: the line lacks terminal punctuation and has fewer than two sentence endings, or has two or more
      punctuation runs such as ``!!`` or ``###`` and at least one per ``words_per_mark_run`` words.
    """

    max_loss: float = 0.3
    words_per_separator: int = 5
    words_per_mark_run: int = 5
    notice_chars: int = 300
    formal_share: float = 0.4
    labels: Sequence[str] = NAVIGATION_LABELS
    phrases: Sequence[str] = BOILERPLATE_PHRASES
    topics: Sequence[str] = BOILERPLATE_TOPICS

    def first_failed(self, line: Column, is_boundary_line: Column) -> Column:
        """Return the name of the first rule that ``line`` fails, or null if it passes all of them."""
        is_label = line.rlike(
            rf"(?iu)\A[^\p{{L}}]*+{_build_phrase_pattern(self.labels)}[^\p{{L}}]*+\z"
        )
        is_notice = (F.length(line) <= self.notice_chars) & self._is_notice(
            line, is_boundary_line
        )
        is_prose = line.rlike(rf"(?s)\A.*{SENTENCE_END_PATTERN}\s*+\z") | (
            _count_matches(line, rf"{SENTENCE_END_PATTERN}(?:\s|\z)") >= 2
        )

        def apply_rules(has_punctuation: Column) -> Column:
            is_menu = has_punctuation & _has_high_match_density(
                line, MENU_SEPARATOR_PATTERN, self.words_per_separator
            )
            is_noisy = has_punctuation & _has_high_match_density(
                line, PUNCTUATION_RUN_PATTERN, self.words_per_mark_run
            )
            failed_rule = F.when(is_label | is_menu, "navigation").when(
                is_notice, "boilerplate"
            )
            return failed_rule.when(~is_prose | is_noisy, "punctuation")

        return bind_once(line.rlike(ANY_PUNCTUATION_PATTERN), apply_rules)

    def _is_notice(self, line: Column, is_boundary_line: Column) -> Column:
        def is_boilerplate(line_lower: Column) -> Column:
            has_notice_format = line_lower.rlike(LINK_PATTERN) | (
                _count_matches(line, r"[\p{Lu}0-9]")
                > self.formal_share * F.length(line)
            )
            topic_check = F.when(
                _contains_any(line_lower, self.topics),
                line_lower.rlike(SITE_REFERENCE_PATTERN) | has_notice_format,
            )
            return (
                _contains_any(line_lower, self.phrases)
                | line_lower.rlike(COPYRIGHT_PATTERN)
                | topic_check.otherwise(is_boundary_line & has_notice_format)
            )

        return bind_once(F.lower(line), is_boilerplate)


def clean_lines(
    documents: DataFrame, rules: LineRules = LineRules(), text_col: str = "text"
) -> DataFrame:
    """Add ``clean_text``, per-rule counts of removed lines, ``lost_share`` and ``accepted``.

    ``lost_share`` is the fraction of characters removed, measured over lines that contain a word.
    Lines without words are also dropped, but are excluded from the metrics.
    """

    def summarise(lines: Column) -> Column:
        valid_lines = F.filter(lines, lambda line: line.failed.isNull()).text
        total_chars, retained_chars = (
            F.length(F.array_join(texts, "")) for texts in (lines.text, valid_lines)
        )

        def count_removed_lines(rule: str) -> Column:
            return F.size(F.filter(lines, lambda line: line.failed == rule)).alias(
                f"n_{rule}_lines"
            )

        return F.struct(
            F.array_join(valid_lines, "\n").alias("clean_text"),
            *map(count_removed_lines, RULE_NAMES),
            F.coalesce(
                F.try_divide(total_chars - retained_chars, total_chars), F.lit(0.0)
            ).alias("lost_share"),
            (
                (retained_chars > 0)
                & (total_chars - retained_chars <= total_chars * rules.max_loss)
            ).alias("accepted"),
        )

    def classify_lines(lines: Column) -> Column:
        def with_failed_rule(line: Column, index: Column) -> Column:
            is_boundary_line = (index == 0) != (index == F.size(lines) - 1)
            return F.struct(
                line.alias("text"),
                rules.first_failed(line, is_boundary_line).alias("failed"),
            )

        return F.transform(lines, with_failed_rule)

    return with_struct_fields(
        documents,
        bind_once(
            bind_once(_non_blank_lines(F.col(text_col)), classify_lines), summarise
        ),
    )


def text_statistics(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Add count statistics for the unmodified text.

    Adds ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines``
    (duplicates of an earlier line, ignoring lines without words) and ``n_repeat_words`` (words
    covered by a word trigram that occurs more than once).
    """
    text = F.coalesce(F.col(text_col), F.lit(""))

    def compute_statistics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": _count_matches(text, SYMBOL_PATTERN),
            "n_dup_lines": bind_once(
                _non_blank_lines(text),
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            "n_repeat_words": F.when(
                F.size(words) > 3, _count_repeated_words(words)
            ).otherwise(0),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    return with_struct_fields(
        documents,
        bind_once(
            F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), compute_statistics
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated trigrams. Sorts by hash to find candidates, then by text to confirm duplicates."""
    trigrams = F.arrays_zip(
        *(F.slice(words, start, F.size(words) - 2) for start in (1, 2, 3))
    )
    packed_keys = F.transform(
        trigrams,
        lambda trigram, position: F.shiftleft(F.xxhash64(trigram), 32).bitwiseOR(
            position
        ),
    )

    def find_collision_positions(keys: Column) -> Column:
        collision_indices = F.filter(
            F.sequence(F.lit(1), F.size(keys) - 1),
            lambda i: F.shiftright(keys[i].bitwiseXOR(keys[i - 1]), 32) == 0,
        )
        colliding_keys = F.array_distinct(
            F.flatten(
                F.transform(collision_indices, lambda i: F.array(keys[i - 1], keys[i]))
            )
        )
        return F.transform(
            colliding_keys, lambda key: key.bitwiseAND(2**31 - 1).cast("int")
        )

    def get_trigram(position: Column) -> Column:
        trigram = F.concat_ws(
            " ", words[position], words[position + 1], words[position + 2]
        )
        return F.struct(trigram.alias("run"), position.alias("place"))

    def count_covered_words(candidates: Column) -> Column:
        duplicates = F.filter(
            candidates,
            lambda x, i: x.run.isin(
                F.get(candidates, i - 1).run, F.get(candidates, i + 1).run
            ),
        )
        covered_positions = F.transform(
            duplicates.place,
            lambda position: F.array(position, position + 1, position + 2),
        )
        return F.size(F.array_distinct(F.flatten(covered_positions)))

    return bind_once(
        F.sort_array(
            F.transform(
                bind_once(F.sort_array(packed_keys), find_collision_positions),
                get_trigram,
            )
        ),
        count_covered_words,
    )


def _non_blank_lines(text: Column) -> Column:
    return F.filter(
        F.split(F.coalesce(text, F.lit("")), "\n"),
        lambda line: line.rlike(WORD_PATTERN),
    )


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _has_high_match_density(line: Column, pattern: str, words_per_match: int) -> Column:
    return bind_once(
        _count_matches(line, pattern),
        lambda n_matches: (n_matches >= 2)
        & (n_matches * words_per_match >= word_count(line)),
    )


def _contains_any(line_lower: Column, phrases: Sequence[str]) -> Column:
    return reduce(
        or_, (line_lower.contains(phrase.lower()) for phrase in phrases), F.lit(False)
    )


def _build_phrase_pattern(phrases: Sequence[str]) -> str:
    """Build a regex matching any of the literal ``phrases``. It never matches if ``phrases`` is empty."""
    return "(?:" + ("|".join(rf"\Q{phrase}\E" for phrase in phrases) or "(?!)") + ")"
