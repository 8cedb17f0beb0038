"""The pigeonhole filter of the Jaccard join, based on Deng, Li, Wen and Feng (2015).

Sets are bucketed into size bands, and each band hash-partitions the shingle universe into a fixed
number of *segments*. Two similar sets differ in at most ``reach`` shingles. Suppose a set allocates 0, 1
or 2 units to each segment, more than ``reach`` in total. Then any similar set matches it exactly in a
segment with a unit, or differs by one shingle in a segment with two. It is therefore enough to index each
segment's subset and its 1-deletion neighbourhood (the subset minus any one shingle). Each set can allocate
its units to the shortest posting lists, which avoids the hot keys from passages that many documents share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    list_sums,
    offsets_to_parent_indices,
    concat_ranges,
    chunk_by_weight,
    splitmix64,
    build_shingle_sets,
    unpack_lists,
)
from shelfwatch.llm.frames import MaterializeFn, ddl_to_arrow_schema, map_text_chunks

# Ratio between the maximum set sizes of consecutive bands.
BAND_GROWTH = 1.5
# A band has this many times the segments its largest set needs, so every set can choose which to probe.
SEGMENT_SLACK = 1.2
TEXT_CHUNK_BYTES = 512 << 10
SHINGLES_PER_CHUNK = 1 << 17


class SizeBands:
    """Size bands for a similarity threshold in percent. A pair is matched in the band of its larger set."""

    def __init__(self, percent: int) -> None:
        self.percent = percent
        self.tops = np.unique(
            (BAND_GROWTH ** np.arange(np.log(2**33) / np.log(BAND_GROWTH))).astype(
                np.int64
            )
        )
        self.segments = np.ceil(
            SEGMENT_SLACK * (self.reach(self.tops, np.arange(len(self.tops))) + 1)
        ).astype(np.int64)

    def reach(self, sizes: np.ndarray, band_ids: np.ndarray) -> np.ndarray:
        """Return the maximum size of the symmetric difference between each set and a similar set in the given band."""
        max_sizes = np.minimum(sizes * 100 // self.percent, self.tops[band_ids])
        return (sizes + max_sizes) * (100 - self.percent) // (100 + self.percent)

    def band_of(self, size: Column) -> Column:
        return F.size(
            F.filter(F.lit(self.tops), lambda upper_bound: upper_bound < size)
        )

    def visits(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of set indices and band ids, for every band in which a set could have a match."""
        first_band, last_band = np.searchsorted(
            self.tops, [sizes, sizes * 100 // self.percent]
        )
        band_counts = (last_band - first_band + 1) * (sizes > 0)
        return offsets_to_parent_indices(
            lengths_to_offsets(band_counts)
        ), concat_ranges(first_band, band_counts)

    def cut(
        self, shingles: np.ndarray, sizes: np.ndarray, band_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Partition sorted sets into segments, and return each segment's signature and each shingle's segment index.

        A signature is a sum of hashes, so a 1-deletion signature takes a single subtraction.
        """
        segment_counts = self.segments[band_ids]
        high_bits = (shingles >> np.uint64(33)).astype(np.int64)
        segment_idx = np.repeat(lengths_to_offsets(segment_counts)[:-1], sizes) + (
            high_bits * np.repeat(segment_counts, sizes) >> 31
        )
        salts = splitmix64(
            concat_ranges(band_ids.astype(np.int64) << 40, segment_counts).astype(
                np.uint64
            )
            + GOLDEN_RATIO_64
        )
        return (
            salts
            + list_sums(
                shingles,
                lengths_to_offsets(np.bincount(segment_idx, minlength=len(salts))),
            ),
            segment_idx,
        )


def hash_shingle_sets(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return list_sums(shingles, offsets).view(np.int64)


def find_candidate_sets(
    texts: DataFrame, classes: DataFrame, width: int, bands: SizeBands
) -> DataFrame:
    """Return the ``classes`` of equal sets that may be similar to another, with their candidate ``bands``.

    Most sets have more than ``reach`` segments that no other set has. Allocating one unit to each
    yields no candidates, so these sets are pruned before their deletion neighbourhoods are built.
    """

    def compute_signatures(batch: pa.RecordBatch) -> list[np.ndarray]:
        shingles, offsets = build_shingle_sets(batch["text"], width)
        set_idx, band_ids = bands.visits(np.diff(offsets))
        sizes = np.diff(offsets)[set_idx]
        segment_counts = bands.segments[band_ids]
        signatures, _ = bands.cut(
            shingles[concat_ranges(offsets[set_idx], sizes)], sizes, band_ids
        )
        reach_and_band = bands.reach(sizes, band_ids) << 8 | band_ids
        return [
            signatures.view(np.int64),
            hash_shingle_sets(shingles, offsets)[set_idx].repeat(segment_counts),
            reach_and_band.repeat(segment_counts),
        ]

    signature_stats = (
        map_text_chunks(
            texts.select("text"),
            compute_signatures,
            "signature bigint, holder bigint, visit bigint",
            TEXT_CHUNK_BYTES,
        )
        .groupBy("signature")
        .agg(
            F.min("holder").alias("set_hash"),
            F.max("holder").alias("other"),
            F.max("visit").alias("visit"),
        )
    )
    prunable = (
        signature_stats.filter("set_hash = other")
        .groupBy("set_hash", "visit")
        .count()
        .filter("count > shiftright(visit, 8)")
    )
    pruned_bands = prunable.groupBy("set_hash").agg(
        F.expr("collect_list(int(visit & 255)) AS settled")
    )
    eligible_bands = F.sequence(
        bands.band_of(F.col("size")),
        bands.band_of(F.expr(f"size * 100 DIV {bands.percent}")),
    )
    remaining_bands = F.array_except(eligible_bands, F.coalesce("settled", F.array()))
    classes_with_bands = classes.join(pruned_bands, "set_hash", "left").withColumn(
        "bands", remaining_bands
    )
    return classes_with_bands.filter(F.size("bands") > 0).drop("settled")


def build_index_entries(
    sets: DataFrame, bands: SizeBands, materialize: MaterializeFn
) -> DataFrame:
    """Build the inverted index, with a row for each posting ``list`` that a ``node`` is indexed in or ``probes``.

    ``sets`` has ``node``, ``shingles`` and ``bands``. For any two similar sets, each probes a list that
    contains the other. ``centrality`` is high for a set that shares its segments with many others.
    """
    entries = _entries(sets, bands)
    list_lengths = entries.groupBy("signature").agg(
        F.count_if("whole").alias("wholes"),
        F.count_if(~F.col("whole")).alias("deletions"),
    )
    shared_entries = entries.join(
        materialize(list_lengths.filter("wholes > 0 AND wholes + deletions > 1")),
        "signature",
    )
    node_band_window = Window.partitionBy("node", "band")
    num_segments = F.lit(bands.segments)[F.col("band")]
    allocated = _allocate_probes(shared_entries.repartition("node")).withColumns(
        {
            "centrality": F.sum(F.expr("if(unit = 1, wholes, 0)")).over(
                node_band_window
            )
            / num_segments,
            "has_candidates": F.bool_or("chosen").over(node_band_window),
        }
    )
    # A posting list is keyed by its signature, or by the bitwise complement if it holds 1-deletion subsets.
    index_entries = allocated.filter("has_candidates").selectExpr(
        "node",
        "centrality",
        """stack(2, if(whole, signature, ~signature), false, seeks_wholes,
                    if(seeks_wholes, signature, ~signature), true, chosen) AS (list, probes, used)""",
    )
    return index_entries.filter("used").drop("used")


def _entries(sets: DataFrame, bands: SizeBands) -> DataFrame:
    """Return the signatures of each ``whole`` segment and of its 1-deletion subsets."""
    output_schema = "node bigint, band int, spare bigint, segment int, signature bigint, whole boolean"
    arrow_schema = ddl_to_arrow_schema(output_schema)

    def generate_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_by_weight(
                pc.list_value_length(batch["shingles"]).to_numpy(), SHINGLES_PER_CHUNK
            ):
                node_ids, band_ids = (
                    batch[name][chunk].to_numpy() for name in ("node", "band")
                )
                shingles, offsets = unpack_lists(batch["shingles"][chunk])
                sizes = np.diff(offsets)
                segment_counts = bands.segments[band_ids]
                whole_signatures, segment_idx = bands.cut(
                    shingles.view(np.uint64), sizes, band_ids
                )
                signatures = np.concatenate(
                    [
                        whole_signatures.view(np.int64),
                        whole_signatures.view(np.int64)[segment_idx] - shingles,
                    ]
                )
                segment_idx = np.concatenate(
                    [np.arange(len(whole_signatures)), segment_idx]
                )
                row_idx = offsets_to_parent_indices(lengths_to_offsets(segment_counts))[
                    segment_idx
                ]
                segment = concat_ranges(0, segment_counts)[segment_idx]
                spare_units = 2 * segment_counts - bands.reach(sizes, band_ids) - 1
                is_whole = np.arange(len(segment_idx)) < len(whole_signatures)
                yield pa.record_batch(
                    [
                        node_ids[row_idx],
                        band_ids[row_idx],
                        spare_units[row_idx],
                        segment,
                        signatures,
                        is_whole,
                    ],
                    schema=arrow_schema,
                )

    return sets.select("node", F.explode("bands").alias("band"), "shingles").mapInArrow(
        generate_entries, output_schema
    )


def _allocate_probes(shared_entries: DataFrame) -> DataFrame:
    """Return one row per possible probe, marked ``chosen`` if it is allocated a unit and its list has other sets.

    The cost of a unit is the length of the posting lists it probes. Each segment has two units, the
    second usable only after the first, and each set skips its ``spare`` most expensive units.
    """
    probes = shared_entries.selectExpr(
        "*", "explode(if(whole, array(1, 2), array(2))) AS unit"
    ).selectExpr(
        "*",
        "unit = 1 OR NOT whole AS seeks_wholes",
        "CASE WHEN unit = 1 THEN wholes - 1 WHEN whole THEN deletions ELSE wholes END AS found",
    )
    segment_window = Window.partitionBy("node", "band", "segment")
    first_cost, second_cost = (
        F.sum(F.expr(f"if(unit = {unit}, found, 0)")).over(segment_window)
        for unit in (1, 2)
    )
    probes_with_cost = probes.withColumn(
        "cost",
        F.when(F.col("unit") == 1, first_cost).otherwise(
            F.greatest(first_cost, second_cost)
        ),
    )
    cost_desc_window = Window.partitionBy("node", "band").orderBy(
        F.desc("cost"), F.desc("unit"), "segment"
    )
    return probes_with_cost.withColumn(
        "chosen",
        (F.dense_rank().over(cost_desc_window) > F.col("spare")) & (F.col("found") > 0),
    )
