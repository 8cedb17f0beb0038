"""An exact self-join of documents on the Jaccard similarity of their word shingles.

A document's shingle set is its distinct n-grams of ``width`` words, with A to Z lower-cased; a shorter
text is one shingle. Shingles are compared by 64-bit hashes and whole sets by 128-bit hashes. Documents
with equal sets form an equivalence class, and only one per class is joined. ``jaccard_signatures``
generates the candidates and ``jaccard_verification`` verifies them. Posting lists are never truncated,
so no link (similar pair) is missed.

Edge cases: a text that is null or has no words has an empty set and no links. Every input row
produces one output row, including duplicates. Rows with the same id count as one document. A row with a
null id takes the class of its set if another row provides an id for it; otherwise its class is null.
Other columns are ignored. Empty input produces empty results.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.arrays import splitmix64, build_shingle_sets
from shelfwatch.llm.frames import (
    MaterializeFn,
    with_text_features,
    map_text_chunks,
    materialize_shared,
    workspace,
)
from shelfwatch.llm.jaccard_signatures import (
    TEXT_CHUNK_BYTES,
    SizeBands,
    build_index_entries,
    hash_shingle_sets,
    find_candidate_sets,
)
from shelfwatch.llm.jaccard_verification import verify_candidates
from shelfwatch.llm.key_bitmap import build_bitmap_filter
from shelfwatch.operators.components import connected_components
from shelfwatch.sinks.folders import work_folder

SET_KEY_COLUMNS = ["set_hash", "set_check"]
# Limit intermediate tables to one file per core or per this many corpus shingles, whichever gives more files.
# Each file needs its own writer buffers, and on a local disk Hadoop may spawn several processes for it.
SHINGLES_PER_FILE = 1 << 20


def jaccard_components(
    documents: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents that are connected by links of at least ``percent`` similarity.

    Returns ``doc_id``, ``n_shingles``, ``class_id`` (the minimum id with an equal set) and
    ``component_id`` (the minimum id in the connected component).
    """
    with workspace(documents.sparkSession) as materialize:
        members, links, num_files = _run_similarity_join(
            documents, width, percent, False, materialize
        )
        roots = _find_component_roots(
            links.select("doc_id", "other_id"), materialize, num_files
        )
        components = members.join(roots, "class_id", "left").withColumn(
            "component_id", F.coalesce("root", "class_id")
        )
        return materialize_shared(
            components.select(*members.columns, "component_id").coalesce(num_files),
            "jaccard_components",
        )


def jaccard_links(
    documents: DataFrame, width: int = 5, percent: int = 80
) -> tuple[DataFrame, DataFrame]:
    """Return each document's class, and every link of at least ``percent`` similarity between two classes.

    The first DataFrame has ``doc_id``, ``n_shingles`` and ``class_id``; the second has ``class_id``,
    a greater ``other_id`` and their ``similarity``. A group of near-duplicates has quadratically many
    links, so prefer ``jaccard_components`` when only the groups are needed.
    """
    with workspace(documents.sparkSession) as materialize:
        members, links, _ = _run_similarity_join(
            documents, width, percent, True, materialize
        )
        canonical_links = links.selectExpr(
            "least(doc_id, other_id) AS class_id",
            "greatest(doc_id, other_id) AS other_id",
            "similarity",
        )
        return materialize_shared(members, "jaccard_classes"), materialize_shared(
            canonical_links.distinct(), "jaccard_links"
        )


def _find_component_roots(
    links: DataFrame, materialize: MaterializeFn, num_files: int
) -> DataFrame:
    with work_folder(links.sparkSession) as work_dir:
        return materialize(
            connected_components(links, work_dir, num_files).toDF("class_id", "root")
        )


def _run_similarity_join(
    documents: DataFrame,
    width: int,
    percent: int,
    all_links: bool,
    materialize: MaterializeFn,
) -> tuple[DataFrame, DataFrame, int]:
    """Return the class members, the links between classes, and the target file count per table for this corpus."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be at least 1, and percent from 1 to 100")

    def compute_set_features(texts: pa.Array) -> list[np.ndarray]:
        shingles, offsets = build_shingle_sets(texts, width)
        return [
            np.diff(offsets),
            hash_shingle_sets(shingles, offsets),
            hash_shingle_sets(splitmix64(shingles), offsets),
        ]

    # Ids may be duplicated, so use a composite key of id and text hash.
    texts = documents.select(
        F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("row"), "text"
    )
    feature_schema = "size bigint, set_hash bigint, set_check bigint"
    features = materialize(
        with_text_features(
            texts, "text", compute_set_features, feature_schema, TEXT_CHUNK_BYTES
        ).drop("text")
    )
    corpus_size = features.selectExpr("nvl(sum(size + 1), 0)").first()[0]
    num_files = max(
        features.sparkSession.sparkContext.defaultParallelism,
        corpus_size // SHINGLES_PER_FILE,
    )

    def materialize_coalesced(df: DataFrame) -> DataFrame:
        return materialize(df.coalesce(num_files))

    valid_rows = features.filter("size > 0 AND row.doc_id IS NOT NULL")
    classes = materialize_coalesced(
        valid_rows.groupBy(*SET_KEY_COLUMNS, "size").agg(F.min("row").alias("row"))
    )

    bands = SizeBands(percent)
    candidates = materialize_coalesced(
        find_candidate_sets(texts, classes, width, bands).drop(*SET_KEY_COLUMNS)
    )
    shingled = _attach_shingles(texts, candidates, width)
    sets = materialize_coalesced(
        shingled.select(
            F.monotonically_increasing_id().alias("node"),
            "row.doc_id",
            "size",
            "bands",
            "shingles",
        )
    )
    links = verify_candidates(
        materialize_coalesced(build_index_entries(sets, bands, materialize_coalesced)),
        sets,
        percent,
        all_links,
        materialize_coalesced,
    )

    members = features.join(
        classes.select(*SET_KEY_COLUMNS, F.col("row.doc_id").alias("least_id")),
        SET_KEY_COLUMNS,
        "left",
    )
    class_id_expr = "if(size = 0, row.doc_id, least_id) AS class_id"
    return (
        members.selectExpr("row.doc_id", "size AS n_shingles", class_id_expr),
        links,
        num_files,
    )


def _attach_shingles(texts: DataFrame, candidates: DataFrame, width: int) -> DataFrame:
    """Add ``shingles`` to the candidate rows. A bitmap filter drops most other texts during the scan."""
    might_contain = build_bitmap_filter(candidates, F.xxhash64("row"))

    def shingle_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        batch = batch.filter(might_contain(batch["key"].to_numpy()))
        shingles, offsets = build_shingle_sets(batch["text"], width)
        return [
            batch["row"],
            pa.ListArray.from_arrays(offsets, shingles.view(np.int64)),
        ]

    output_schema = (
        f"row {texts.schema['row'].dataType.simpleString()}, shingles array<bigint>"
    )
    shingled = map_text_chunks(
        texts.withColumn("key", F.xxhash64("row")),
        shingle_batch,
        output_schema,
        TEXT_CHUNK_BYTES,
    )
    return shingled.dropDuplicates(["row"]).join(candidates, "row")
