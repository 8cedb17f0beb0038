"""Detect licence notices anywhere in a text using MinHash LSH and exact verification.

Texts and templates are split into three-word shingles, ignoring case and punctuation. MinHash bands
are computed over sliding windows of each text and joined to the template bands to find candidates.
Each candidate is then verified: the fraction of the template's shingles found nearby (containment)
must reach the threshold, and its key phrases, such as the licence name and version, must match
exactly. This all runs as built-in expressions in the scan stage; only matches and ids
are shuffled.

Edge cases: null texts and texts with fewer than three words have no matches. Texts are never truncated.
Rows sharing an id (including null) count as one document, and each row gets all of its matches. When the
best matches of different licences overlap, they are ranked by shingle count, then containment, and the
top one is kept, including ties. Other columns are ignored. Empty input produces empty output.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.frames import bind_once
from shelfwatch.llm.license_templates import PROPRIETARY, TEMPLATES
from shelfwatch.operators.relational import join_summary

SHINGLE_WORDS = 3
# Sliding window size and stride, in shingles. Any span of WINDOW - STRIDE + 1 shingles
# is fully contained in at least one window.
WINDOW = 6
STRIDE = 3
# The templates and their index are broadcast. This limit keeps the index to a few million rows.
MAX_TEMPLATE_CHARS = 1_000_000


def required_hash_pairs(max_miss_rate: float) -> int:
    """Return the number of hash function pairs needed to meet ``max_miss_rate`` even for a one-shingle template."""
    return math.ceil(math.log(max_miss_rate) / math.log(1 - 1 / WINDOW) / 2)


def miss_probability(
    n_shingles: Column, threshold: float, rows_per_band: int, n_bands: int
) -> Column:
    """Estimate the probability that no LSH band retrieves a template with ``n_shingles`` shingles.

    Assumes the worst case, where the edits allowed by ``threshold`` are evenly spread, so every window
    of the notice has the same modest Jaccard similarity to a template window.
    """
    covered_span = WINDOW - STRIDE + 1
    n_shared = F.when(
        n_shingles <= covered_span, F.ceil(threshold * n_shingles)
    ).otherwise(max(math.floor(threshold * covered_span), 1))
    similarity = n_shared / (WINDOW + F.least(n_shingles, F.lit(WINDOW)) - n_shared)
    return F.pow(
        1 - F.pow(similarity, rows_per_band),
        n_bands * F.greatest(F.floor(n_shingles / WINDOW), F.lit(1)),
    )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
    max_miss_rate: float = 1e-3,
    fallback: str = PROPRIETARY,
) -> DataFrame:
    """Return ``doc_id``, the sorted ``licenses`` found in ``text``, and ``matches`` (the best per licence).

    ``templates`` are (licence, notice) pairs. Each notice needs at least three words, with key phrases in
    braces. The ``fallback`` licence is reported only if no other licence matches. Each match has
    ``license``, ``containment``, ``n_shingles`` and the zero-based ``first_word`` and ``last_word``.
    A template uses two-row bands if their false negative probability is at most ``max_miss_rate``.
    Otherwise it uses twice as many one-row bands, which always meet that bound.
    """
    if not templates or not 0 < threshold <= 1 or not 0 < max_miss_rate < 1:
        raise ValueError(
            "templates must not be empty, and threshold and miss must lie between 0 and 1"
        )
    if sum(len(notice) for _, notice in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"scan for at most {MAX_TEMPLATE_CHARS} characters of templates at a time"
        )
    n_hash_pairs = required_hash_pairs(max_miss_rate)
    templates_df = _build_templates_df(documents.sparkSession, templates)
    index_df = (
        _compute_lsh_bands(templates_df, 1, n_hash_pairs)
        .filter(
            F.col("paired")
            == (
                miss_probability(F.size("shingles"), threshold, 2, n_hash_pairs)
                <= max_miss_rate
            )
        )
        .selectExpr("band", "template", f"start - start % {WINDOW} AS offset")
        .distinct()
    )
    templates_df = templates_df.selectExpr(
        "*", "size(shingles) AS span", "array_distinct(shingles) AS wanted"
    ).drop("shingles")
    shingles_df = documents.select(
        "doc_id", _hash_shingles(F.col("text")).alias("shingles")
    )
    candidates_df = (
        _compute_lsh_bands(shingles_df, STRIDE, n_hash_pairs)
        .join(F.broadcast(index_df), "band")
        .join(F.broadcast(templates_df), "template")
    )

    # A candidate only gives the approximate start of the notice. The margin allows for that and for inserted words.
    excerpts_df = candidates_df.selectExpr(
        "*",
        f"{2 * WINDOW} + int(span / 4) AS margin",
        "greatest(start - offset - margin, 0) AS skipped",
        "slice(shingles, skipped + 1, span + 2 * margin) AS excerpt",
        "array_intersect(excerpt, wanted) AS found",
    )
    is_match = (F.size("found") / F.size("wanted") >= threshold) & (
        F.size(F.array_except("keys", "excerpt")) == 0
    )
    matches_df = excerpts_df.filter(is_match).selectExpr(
        "doc_id",
        "license",
        "size(found) / size(wanted) AS containment",
        "size(found) AS n_shingles",
        "skipped + array_position(excerpt, found[0]) - 1 AS first_word",
        f"skipped + array_position(excerpt, element_at(found, -1)) + {SHINGLE_WORDS - 2} AS last_word",
    )
    best_matches_df = matches_df.groupBy("doc_id", "license").agg(
        F.expr(
            """max_by(struct(license, containment, n_shingles, first_word, last_word),
                      struct(n_shingles, containment, -first_word, -last_word)) AS match"""
        )
    )
    doc_matches_df = best_matches_df.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("match")).alias("matches")
    )
    retained_matches = F.filter(
        "matches", lambda match: ~_is_superseded(match, F.col("matches"), fallback)
    )
    result_df = join_summary(
        documents.select("doc_id"), doc_matches_df, ["doc_id"]
    ).withColumn("matches", F.nvl(retained_matches, F.array()))
    return result_df.select(
        "doc_id", F.col("matches.license").alias("licenses"), "matches"
    )


def _build_templates_df(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    licenses, texts = (F.lit(list(column)) for column in zip(*templates))
    ids_df = spark.range(len(templates), numPartitions=1).select(
        F.col("id").cast("int").alias("template")
    )
    template_id = F.col("template")
    key_phrases = F.regexp_extract_all(texts[template_id], F.lit(r"\{([^{}]*)\}"))
    key_shingles = F.flatten(F.array_compact(F.transform(key_phrases, _hash_shingles)))
    return ids_df.withColumns(
        {
            "license": licenses[template_id],
            "shingles": _hash_shingles(texts[template_id]),
            "keys": key_shingles,
        }
    )


def _hash_shingles(text: Column) -> Column:
    """Return the 64-bit shingle hashes in text order, or null if there are none."""

    def build_shingles(words: Column) -> Column:
        def hash_shingle(position: Column) -> Column:
            return F.xxhash64(
                *(words[position + offset] for offset in range(SHINGLE_WORDS))
            )

        last_start = F.size(words) - SHINGLE_WORDS
        return F.when(
            last_start >= 0, F.transform(F.sequence(F.lit(0), last_start), hash_shingle)
        )

    return bind_once(
        F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0), build_shingles
    )


def _compute_lsh_bands(df: DataFrame, stride: int, n_hash_pairs: int) -> DataFrame:
    """Emit three ``band`` rows per window ``start`` and hash pair: one for each MinHash and one ``paired``.

    Windows and hash functions are exploded into rows rather than kept in arrays, so Spark codegen emits plain loops.
    """
    last_index = F.size("shingles") - 1
    starts = F.sequence(
        F.lit(0), F.greatest(last_index - WINDOW + stride, F.lit(0)), F.lit(stride)
    )
    windows_df = df.withColumn("start", F.explode(F.when(last_index >= 0, starts)))
    shingle_cols = {
        f"member{step}": F.get("shingles", F.least(F.col("start") + step, last_index))
        for step in range(WINDOW)
    }
    salts = F.array(
        *(F.xxhash64(F.lit(pair_index)) for pair_index in range(n_hash_pairs))
    )
    salted_df = windows_df.withColumns(shingle_cols).withColumn(
        "salt", F.explode(salts)
    )
    minhashes = {
        name: F.least(
            *(
                F.xxhash64(F.col(shingle_col).bitwiseXOR(salt))
                for shingle_col in shingle_cols
            )
        )
        for name, salt in (("one", F.col("salt")), ("other", F.bitwise_not("salt")))
    }
    bands_df = salted_df.withColumns(minhashes).selectExpr(
        "*", "posexplode(array(one, other, one ^ other)) AS (kind, band)"
    )
    return bands_df.select(
        *df.columns, "start", "band", (F.col("kind") == 2).alias("paired")
    )


def _is_superseded(match: Column, matches: Column, fallback: str) -> Column:
    def rank_key(candidate: Column) -> Column:
        return F.array(candidate.n_shingles, candidate.containment)

    def supersedes_match(other: Column) -> Column:
        overlaps = (other.first_word <= match.last_word) & (
            match.first_word <= other.last_word
        )
        is_better = (match.license == fallback) | overlaps & (
            rank_key(other) > rank_key(match)
        )
        return is_better & (other.license != fallback)

    return F.exists(matches, supersedes_match)
