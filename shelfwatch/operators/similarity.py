"""Exact Jaccard similarity self-join on word sets, where one frequent word alone does not create a candidate pair.

Two sets that share ``n`` words reach a similarity of 0.8 only if they have at most ``n / 4`` unshared
words in total. Each set therefore generates *signatures*, its possible overlaps with a match, each with
a count of skipped words. Sets become candidates only on equal signatures with compatible skip counts.

* With up to 11 shared words, at most two are skipped and the signature is the full intersection.
  Every candidate pair is a match, so the cost is proportional to the output size.
* Longer sets have too many such subsets. Their signatures are the first few shared words in rarest-first
  order (prefix filtering, after Bayardo et al. 2007 and Wang et al. 2012). Word frequency is computed
  over long sets only, where boilerplate is frequent even if it is rare overall.

Block sizes are not capped: a hot signature is salted into tiles that are joined by separate tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.text import digest
from shelfwatch.operators.relational import join_summary, union_all
from shelfwatch.sinks.folders import materialize

# Minimum ratio of shared to unshared words in a match, equivalent to a Jaccard similarity of 0.8.
SHARED_PER_UNSHARED = 4

# With at least this many shared words, a match can have three unshared words.
LONG_SET_SIZE = 3 * SHARED_PER_UNSHARED

# Long sets use three-word signatures. With this many shared words or more, that is too expensive and one is used.
VERY_LONG_SET_SIZE = 12 * SHARED_PER_UNSHARED

TILE_SIZE = 1000

# A block contains the sets indexed under the same signature and skip count.
BLOCKING_KEY = ("signature", "host_skips")


def find_similar_sets(
    sets: DataFrame, work_dir: str, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return each pair of sets with a Jaccard ``similarity`` of at least 0.8 once, as structs ``a`` and ``b``.

    ``sets`` must have one row per ``id`` with sorted, distinct ``words``. It is scanned several times.
    """
    members = _get_block_members(sets, work_dir)
    return _verify_candidates(
        _generate_candidate_pairs(
            members, members.filter("hosts"), BLOCKING_KEY, tile_size
        ),
        sets,
    )


def find_spanning_edges(
    sets: DataFrame, work_dir: str, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return a subset of the similar pairs, as ``id_a`` and ``id_b``, that preserves the connected components.

    Each block member is compared with the block's representative, ``hub``. Members that match it are already
    connected and need no pairwise comparison, so a clique costs no more than a star graph.
    """
    members = _get_block_members(sets, work_dir)
    id_exprs = ("a.id AS id_a", "b.id AS id_b")
    hub_edges = materialize(
        _verify_candidates(members.selectExpr("id", "hub AS host"), sets).selectExpr(
            *id_exprs
        ),
        work_dir,
    )
    flagged_members = (
        members.selectExpr("*", "least(id, hub) AS id_a", "greatest(id, hub) AS id_b")
        .join(
            hub_edges.selectExpr("*", "true AS matches_hub"), ["id_a", "id_b"], "left"
        )
        .selectExpr(
            *BLOCKING_KEY,
            "id",
            "hosts",
            "id = hub OR matches_hub IS NOT NULL AS linked",
        )
    )
    probe_side = materialize(flagged_members, work_dir)
    index_side = probe_side.filter("hosts").withColumn(
        "linked", F.expr("explode(if(linked, array(false), array(false, true)))")
    )
    return hub_edges.union(
        _verify_candidates(
            _generate_candidate_pairs(
                probe_side, index_side, [*BLOCKING_KEY, "linked"], tile_size
            ),
            sets,
        ).selectExpr(*id_exprs)
    )


def _get_block_members(sets: DataFrame, work_dir: str) -> DataFrame:
    """Return the entries of blocks that have multiple members, at least one of them on the index side.

    ``hub`` is the block's smallest index-side ID.
    """
    entries = materialize(
        _entries(union_all(_deletion_signatures(sets), _prefix_signatures(sets))),
        work_dir,
    )
    blocks = entries.groupBy(*BLOCKING_KEY).agg(
        F.count("*").alias("size"), F.expr("min(if(hosts, id, NULL)) AS hub")
    )
    return materialize(
        join_summary(
            entries,
            blocks.filter("size > 1 AND hub IS NOT NULL"),
            BLOCKING_KEY,
            "inner",
        ),
        work_dir,
    )


def _generate_candidate_pairs(
    probe_side: DataFrame, index_side: DataFrame, keys: Sequence[str], tile_size: int
) -> DataFrame:
    """Pair each probe-side ``id`` with each index-side ID (``host``) on ``keys``, salting the join key by tile."""
    tile_counts = index_side.groupBy(*keys).agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    salted_keys = [*keys, "tile"]
    salted_index = join_summary(index_side, tile_counts, keys, "inner").selectExpr(
        *keys, "pmod(xxhash64(id), tiles) AS tile", "id AS host"
    )
    replicated_probes = join_summary(probe_side, tile_counts, keys, "inner").selectExpr(
        *keys, "explode(sequence(0, tiles - 1)) AS tile", "id"
    )
    return replicated_probes.join(salted_index, salted_keys).select("id", "host")


def _verify_candidates(candidates: DataFrame, sets: DataFrame) -> DataFrame:
    return (
        candidates.filter("id != host")
        .selectExpr("least(id, host) AS id_a", "greatest(id, host) AS id_b")
        .distinct()
        .join(sets.selectExpr("id AS id_a", "struct(*) AS a"), "id_a")
        .join(sets.selectExpr("id AS id_b", "struct(*) AS b"), "id_b")
        .selectExpr(
            "a",
            "b",
            "size(array_intersect(a.words, b.words)) shared",
            "size(a.words) + size(b.words) total",
        )
        .filter(F.col("shared") >= F.expr("total - 2 * shared") * SHARED_PER_UNSHARED)
        .selectExpr("a", "b", "shared / (total - shared) AS similarity")
    )


def _max_unshared_sql(max_shared: str) -> str:
    """Return SQL for the maximum number of unshared words in a match with at most ``max_shared`` shared words."""
    return f"int(({max_shared}) DIV {SHARED_PER_UNSHARED})"


def _deletion_signatures(sets: DataFrame) -> DataFrame:
    """Generate signatures by deleting up to two words from each short set. ``first`` and ``second`` are 1-based."""

    def can_skip_sql(count: int) -> str:
        return f"{count} <= {_max_unshared_sql(f'size - {count}')} AND size - {count} < {LONG_SET_SIZE}"

    return (
        sets.selectExpr("id", "words", "size(words) AS size")
        .filter(f"size - 2 < {LONG_SET_SIZE}")
        .selectExpr(
            "*",
            f"explode(sequence(0, if(({can_skip_sql(1)}) OR ({can_skip_sql(2)}), size, 0))) AS second",
        )
        .selectExpr(
            "*",
            f"explode(sequence(0, if({can_skip_sql(2)}, greatest(second - 1, 0), 0))) AS first",
        )
        .withColumn(
            "kept",
            F.expr("filter(words, (word, i) -> i + 1 != first AND i + 1 != second)"),
        )
        .withColumn("skips", F.expr("int(first > 0) + int(second > 0)"))
        .filter(f"size - skips < {LONG_SET_SIZE}")
        .withColumn("signature", digest(F.array_join("kept", " ")))
        .selectExpr("id", "size", "skips", "signature")
    )


def _prefix_signatures(sets: DataFrame) -> DataFrame:
    words = sets.filter(F.size("words") >= LONG_SET_SIZE).select(
        "id", F.explode("words").alias("word")
    )
    rarest_first = (
        join_summary(words, words.groupBy("word").count(), ["word"], "inner")
        .groupBy("id")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "word")))["word"].alias(
                "words"
            )
        )
    )
    max_skips = f"int(size DIV {SHARED_PER_UNSHARED + 1})"
    prefix_lengths = f"array_compact(array(if(size - {max_skips} < {VERY_LONG_SET_SIZE}, 3, NULL), if(size >= {VERY_LONG_SET_SIZE}, 1, NULL)))"
    prefixes = rarest_first.selectExpr("id", "words", "size(words) AS size").selectExpr(
        "*",
        f"explode({prefix_lengths}) AS length",
        "0 AS place",
        "CAST(array() AS array<string>) AS picked",
    )
    for word_no in (1, 2, 3):
        positions = f"if({word_no} <= length, sequence(place + 1, {max_skips} + {word_no}), array(place))"
        prefixes = prefixes.withColumn("place", F.explode(F.expr(positions)))
        prefixes = prefixes.withColumn(
            "picked", F.expr("array_append(picked, element_at(words, place))")
        )
    # Words are never empty, so the leading space prevents collisions with deletion signatures.
    signature = digest(F.concat_ws(" ", F.lit(""), "picked"))
    signatures = prefixes.withColumn("signature", signature)
    return signatures.selectExpr("id", "size", "place - length AS skips", "signature")


def _entries(signatures: DataFrame) -> DataFrame:
    """Emit a block entry for each skip count a matching set could have, up to the signature's own count.

    In a pair, the set with fewer skips is the index side (``hosts``), and its skip count determines the block.
    """
    max_index_skips = f"least(skips, {_max_unshared_sql('size - skips')} - skips)"
    entries = signatures.filter(f"{max_index_skips} >= 0").selectExpr(
        "*", f"explode(sequence(0, {max_index_skips})) AS host_skips"
    )
    return entries.selectExpr(
        "signature", "host_skips", "id", "host_skips = skips AS hosts"
    )
