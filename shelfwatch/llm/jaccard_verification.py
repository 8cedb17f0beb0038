"""Verify the candidates of the Jaccard join exactly, without materializing candidate pairs.

Near-duplicates co-occur in many posting lists. The lists are therefore merged into pools around an
*anchor*, the most central nearby set, and each pool member is compared with its anchor once. Skewed pools,
where many members remain unattached, are split by ``jaccard_crowds`` and their sub-pools are processed
the same way. The remaining comparisons run in tiles of bounded size, so a large pool is spread over many
tasks and each set is shuffled once per tile rather than once per candidate.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.arrays import offsets_to_parent_indices, unpack_lists
from shelfwatch.llm.frames import MaterializeFn
from shelfwatch.llm.jaccard_crowds import find_skewed_pools, split_skewed_pools
from shelfwatch.operators.relational import join_summary, union_all

# Target number of shingles per tile side, where each set counts as its size plus SET_OVERHEAD.
TILE_SHINGLES = 1 << 19
SET_OVERHEAD = 1 << 9
SHINGLES_PER_PRODUCT = 2048


def verify_candidates(
    index_entries: DataFrame,
    sets: DataFrame,
    percent: int,
    all_links: bool,
    materialize: MaterializeFn,
) -> DataFrame:
    """Return ``doc_id``, ``other_id`` and ``similarity`` for the candidates that meet the threshold.

    The result may contain duplicates. Unless ``all_links`` is set, a link may be omitted if other
    links already connect its endpoints. Two sets that are both linked to their anchor are then not
    compared, which makes the cost linear for a group of near-duplicates.
    """
    shingle_sets = sets.select("node", "doc_id", "size", "shingles")
    pools = _build_candidate_pools(index_entries, materialize).withColumn(
        "pool", F.col("anchor")
    )
    anchor_comparisons = []
    unsplit_members = []
    while True:
        members = materialize(
            _with_anchors(pools, shingle_sets, percent).selectExpr(
                "*", f"linked AND {not all_links} AS attached"
            )
        )
        anchor_comparisons.append(members)
        if (skewed_pools := find_skewed_pools(members)).isEmpty():
            break
        split_pools, pools = split_skewed_pools(
            materialize(skewed_pools),
            members,
            shingle_sets,
            percent,
            all_links,
            materialize,
        )
        unsplit_members.append(members.join(split_pools, "pool", "anti"))
    anchor_links = (
        union_all(*anchor_comparisons)
        .filter("linked")
        .selectExpr("doc_id", "other_id", "common / either AS similarity")
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _compare_sets(
            tile.filter(tile["left"]),
            tile.filter(pc.invert(tile["left"])),
            percent,
            all_links,
        )

    tiles = _tiles(union_all(*unsplit_members, members)).join(shingle_sets, "node")
    return anchor_links.union(
        tiles.groupBy("pool", "grid", "row", "column").applyInArrow(
            compare_tile, anchor_links.schema
        )
    )


def _with_anchors(pools: DataFrame, shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Compare each member with its anchor."""
    return (
        pools.join(shingle_sets, "node")
        .join(
            shingle_sets.toDF("anchor", "other_id", "other_size", "other_shingles"),
            "anchor",
        )
        .withColumn(
            "common",
            F.size(F.array_intersect("shingles", "other_shingles")).cast("bigint"),
        )
        .drop("shingles", "other_shingles")
        .selectExpr(
            "*",
            "size + other_size - common AS either",
            f"100 * common >= {percent} * either AS linked",
        )
    )


def _build_candidate_pools(
    index_entries: DataFrame, materialize: MaterializeFn
) -> DataFrame:
    """Pair each ``anchor`` with every other ``node`` that is indexed in or ``probes`` one of its posting lists."""
    posting_lists = index_entries.groupBy("list").agg(
        F.expr("max(struct(centrality, node)) AS leader"),
        F.expr(
            "bool_or(probes) AND NOT bool_and(probes) AND min(node) < max(node) AS has_candidates"
        ),
    )
    entries_with_leader = index_entries.join(
        materialize(posting_lists.filter("has_candidates")), "list"
    )
    node_leaders = materialize(
        entries_with_leader.groupBy("node", "leader").agg(
            F.bool_or("probes").alias("probes")
        )
    )
    leader_anchors = (
        node_leaders.filter("probes")
        .groupBy(F.col("node").alias("leader"))
        .agg(F.max("leader").node.alias("anchor"))
    )
    node_anchors = join_summary(
        node_leaders.withColumn("leader", F.col("leader.node")),
        leader_anchors,
        ["leader"],
    )
    members = node_anchors.withColumn("anchor", F.coalesce("anchor", "leader")).filter(
        "anchor != node"
    )
    return members.groupBy("anchor", "node").agg(F.bool_or("probes").alias("probes"))


def _tiles(members: DataFrame) -> DataFrame:
    """Assign members to tiles so that two in the same pool share a tile if one probes and they aren't both attached."""
    sides = members.selectExpr(
        "pool",
        "node",
        f"size + {SET_OVERHEAD} AS weight",
        """stack(4, 0, true, probes AND NOT attached, 0, false, true,
                    1, true, probes AND attached, 1, false, NOT probes AND NOT attached) AS (grid, left, dealt)""",
    ).filter("dealt")
    grids = sides.groupBy("pool", "grid").agg(
        F.expr(f"ceil(sum(if(left, weight, 0)) / {TILE_SHINGLES}) AS rows"),
        F.expr(f"ceil(sum(if(left, 0, weight)) / {TILE_SHINGLES}) AS columns"),
        F.expr("min(node) < max(node) AS has_pairs"),
    )
    grid_members = join_summary(
        sides,
        grids.filter("rows > 0 AND columns > 0 AND has_pairs"),
        ["pool", "grid"],
        "inner",
    )
    return grid_members.selectExpr(
        "*",
        "pmod(xxhash64(node), if(left, rows, columns)) AS own",
        "explode(sequence(0, if(left, columns, rows) - 1)) AS opposite",
    ).selectExpr(
        "pool",
        "grid",
        "if(left, own, opposite) AS row",
        "if(left, opposite, own) AS column",
        "left",
        "node",
    )


def _compare_sets(
    left: pa.Table, right: pa.Table, percent: int, all_links: bool
) -> pa.Table:
    intersection_sizes = _intersection_sizes(left["shingles"], right["shingles"])
    union_sizes = (
        left["size"].to_numpy()[:, None] + right["size"].to_numpy() - intersection_sizes
    )
    left_idx, right_idx = np.nonzero(
        (100 * intersection_sizes >= percent * union_sizes)
        & (intersection_sizes < union_sizes)
    )
    if not all_links:
        forest_edges = _find_spanning_forest(
            left_idx, len(left) + right_idx, len(left) + len(right)
        )
        left_idx = left_idx[forest_edges]
        right_idx = right_idx[forest_edges]
    endpoints = {
        "doc_id": left["doc_id"].take(left_idx),
        "other_id": right["doc_id"].take(right_idx),
    }
    return pa.table(
        {
            **endpoints,
            "similarity": intersection_sizes[left_idx, right_idx]
            / union_sizes[left_idx, right_idx],
        }
    )


def _intersection_sizes(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices over the shingles both sides share."""
    sides = [unpack_lists(left), unpack_lists(right)]
    shared_shingles = np.intersect1d(
        *(pc.unique(shingles).to_numpy() for shingles, _ in sides), assume_unique=True
    )
    coordinates = []
    for shingles, offsets in sides:
        shingle_idx = (
            pc.index_in(shingles, pa.array(shared_shingles)).fill_null(-1).to_numpy()
        )
        order = np.argsort(shingle_idx)
        coordinates.append(
            (
                offsets_to_parent_indices(offsets)[order],
                shingle_idx[order],
                len(offsets) - 1,
            )
        )
    sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(shared_shingles), SHINGLES_PER_PRODUCT):
        block_width = min(SHINGLES_PER_PRODUCT, len(shared_shingles) - start)
        matrices = []
        for set_idx, shingle_idx, num_sets in coordinates:
            block = slice(*np.searchsorted(shingle_idx, [start, start + block_width]))
            matrices.append(np.zeros((num_sets, block_width), np.float32))
            matrices[-1][set_idx[block], shingle_idx[block] - start] = 1
        sizes += (matrices[0] @ matrices[1].T).astype(np.int64)
    return sizes


def _find_spanning_forest(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the edge indices of a spanning forest: fewer than ``num_nodes`` edges that preserve connectivity."""
    roots = np.arange(num_nodes)
    forest_edges = [np.zeros(0, np.int64)]
    while len(crossing_edges := np.flatnonzero(roots[src] != roots[dst])):
        endpoint_roots = roots[src[crossing_edges]], roots[dst[crossing_edges]]
        higher_roots, first_idx = np.unique(
            np.maximum(*endpoint_roots), return_index=True
        )
        roots[higher_roots] = np.minimum(*endpoint_roots)[first_idx]
        forest_edges.append(crossing_edges[first_idx])
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return np.concatenate(forest_edges)
