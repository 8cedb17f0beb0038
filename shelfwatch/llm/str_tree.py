"""An R-tree over labelled integer vectors for inner-product search within score windows. Runs on executors.

The tree is bulk-loaded bottom-up with Sort-Tile-Recursive (Leutenegger, Lopez and Edgington, 1997), using
the label as the first axis. Each node stores the minimum bounding box and label range of its vectors.
In each dimension, a query's product with any vector in a box lies between its products with the box's
lower and upper bounds, so summing the per-dimension extremes bounds every score in the box.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from shelfwatch.llm.arrays import lengths_to_offsets, concat_ranges, chunk_by_weight
from shelfwatch.llm.vectors import HIGHEST, select_exact_dtype, to_bigint


class RTree(NamedTuple):
    """An array-backed R-tree, with vectors in leaf order and nodes stored by level from the leaves to the root.

    A node's range ``[starts, ends)`` indexes vectors for a leaf and child nodes otherwise.
    """

    points: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    low_labels: np.ndarray
    high_labels: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    is_leaf: np.ndarray


def build_rtree(
    points: np.ndarray, ids: np.ndarray, labels: np.ndarray, leaf_size: int, fanout: int
) -> RTree:
    """Bulk-load non-empty ``points``, with up to ``leaf_size`` vectors per leaf and ``fanout`` children per node."""
    if leaf_size < 1 or fanout < 2:
        raise ValueError(
            "a leaf needs room for one vector, and a node for two children"
        )
    order, page_offsets = _pack_pages(points, labels, leaf_size)
    points = points[order]
    ids = ids[order]
    labels = labels[order]
    level, levels = (
        _build_parent_nodes(
            [points, points, labels, labels], page_offsets, 0, is_leaf=True
        ),
        [],
    )
    while len(level[0]) > 1:
        order, page_offsets = _pack_pages(level[0] / 2 + level[1] / 2, level[2], fanout)
        level_offset = sum(len(lower_level[0]) for lower_level in levels)
        levels.append([column[order] for column in level])
        level = _build_parent_nodes(
            levels[-1], page_offsets, level_offset, is_leaf=False
        )
    storage_dtype = np.min_scalar_type(min(int(points.min()), ~int(points.max())))
    return RTree(
        points.astype(storage_dtype),
        ids,
        labels,
        *map(np.concatenate, zip(*levels, level)),
    )


def _build_parent_nodes(
    children: list[np.ndarray],
    page_offsets: np.ndarray,
    level_offset: int,
    is_leaf: bool,
) -> list[np.ndarray]:
    """Build the ``RTree`` node columns, with one node per page of ``children`` delimited by ``page_offsets``."""
    bounds = [
        ufunc.reduceat(child_bounds, page_offsets[:-1])
        for ufunc, child_bounds in zip([np.minimum, np.maximum] * 2, children)
    ]
    return [
        *bounds,
        level_offset + page_offsets[:-1],
        level_offset + page_offsets[1:],
        np.full(len(page_offsets) - 1, is_leaf),
    ]


def _pack_pages(
    centres: np.ndarray, labels: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the item indices in page order and the page offsets. Top-level slabs end at label boundaries."""
    label_order = np.argsort(labels, kind="stable")
    label_counts = np.unique(labels, return_counts=True)[1]
    axes = np.argsort(-centres.std(axis=0), kind="stable")
    label_offsets = lengths_to_offsets(label_counts)
    slabs = (
        label_order[label_offsets[chunk.start] : label_offsets[chunk.stop]]
        for chunk in chunk_by_weight(label_counts, capacity)
    )
    pages = [page for slab in slabs for page in _tiles(centres, slab, axes, capacity)]
    return np.concatenate(pages), lengths_to_offsets([len(page) for page in pages])


def _tiles(
    centres: np.ndarray, indices: np.ndarray, axes: np.ndarray, capacity: int
) -> Iterator[np.ndarray]:
    """Sort on the first axis, split into about ``num_pages ** (1 / len(axes))`` slabs, and recurse on the other axes."""
    num_pages = math.ceil(len(indices) / capacity)
    if num_pages == 1:
        yield indices
        return
    indices = indices[np.argsort(centres[indices, axes[0]], kind="stable")]
    slab_size = capacity * math.ceil(
        num_pages / math.ceil(num_pages ** (1 / len(axes)))
    )
    for start in range(0, len(indices), slab_size):
        yield from _tiles(
            centres, indices[start : start + slab_size], axes[1:], capacity
        )


class WindowSearch:
    """Search one tree for the top ``k`` vectors in each score window of each query.

    ``min_scores`` and ``max_scores`` are inclusive bounds, with one row per query and one column per window.
    Candidates must have the query's label if ``same_label`` is true, and a different label otherwise; the
    query itself is excluded. Results are ranked by descending score, with ties broken by ascending id.
    """

    def __init__(
        self,
        tree: RTree,
        queries: tuple[np.ndarray, np.ndarray, np.ndarray],
        min_scores: np.ndarray,
        max_scores: np.ndarray,
        k: int,
        same_label: bool,
    ) -> None:
        vectors, self.query_ids, self.query_labels = queries
        self.tree = tree
        self.ceilings = max_scores
        self.same_label = same_label
        self.number = select_exact_dtype(vectors, tree.lows[-1:], tree.highs[-1:])
        self.vectors = vectors.astype(self.number)
        self.signed_parts = np.hstack(
            [np.maximum(vectors, 0), np.minimum(vectors, 0)]
        ).astype(self.number)
        # Empty top-k slots hold the window's lower bound, so the last slot is always the score threshold.
        self.scores = min_scores[:, :, None].repeat(k, axis=2)
        self.ids, self.empty = np.full_like(self.scores, HIGHEST), np.ones(
            self.scores.shape, bool
        )
        self.leaves_scored = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Run the search and return the query index, window index, vector id and score of each hit.

        Each query has a best-first priority queue of nodes. All queries advance in lockstep, and the number of
        nodes popped doubles after each step that reaches a leaf, so one matrix product per node serves many queries.
        """
        queue = self._entries(
            np.arange(len(self.vectors)), np.array([len(self.tree.starts) - 1])
        )
        nodes_per_step = 1
        while queue.size:
            queue = queue[:, np.lexsort((~queue[3], queue[0]))]
            pop_mask = concat_ranges(0, np.bincount(queue[0])) < nodes_per_step
            batch = queue[:, pop_mask]
            pending = [queue[:, ~pop_mask]]
            batch = batch[:, np.argsort(batch[1], kind="stable")]
            nodes, starts = np.unique(batch[1], return_index=True)
            for node, query_indices in zip(nodes, np.split(batch[0], starts[1:])):
                child_slice = slice(self.tree.starts[node], self.tree.ends[node])
                if self.tree.is_leaf[node]:
                    self._score_leaf(query_indices, child_slice)
                else:
                    pending.append(
                        self._entries(
                            query_indices,
                            np.arange(child_slice.start, child_slice.stop),
                        )
                    )
            nodes_per_step *= 2 if self.tree.is_leaf[nodes].any() else 1
            queue = self._promising(np.hstack(pending))
        query_indices, window_indices, _ = filled_slots = np.nonzero(~self.empty)
        return (
            query_indices,
            window_indices,
            self.ids[filled_slots],
            self.scores[filled_slots],
        )

    def _entries(self, query_indices: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Build (query, node, lower bound, upper bound) queue columns for the nodes that may pass the label filter."""
        tree = self.tree
        labels = self.query_labels[query_indices, None]
        if self.same_label:
            label_mask = (tree.low_labels[nodes] <= labels) & (
                labels <= tree.high_labels[nodes]
            )
        else:
            label_mask = (tree.low_labels[nodes] != labels) | (
                labels != tree.high_labels[nodes]
            )
        lows = tree.lows[nodes].astype(self.number)
        highs = tree.highs[nodes].astype(self.number)
        score_bounds = (
            self.signed_parts[query_indices] @ np.hstack(corners).T
            for corners in ((lows, highs), (highs, lows))
        )
        query_pos, node_pos = np.nonzero(label_mask)
        return np.stack(
            [
                query_indices[query_pos],
                nodes[node_pos],
                *(to_bigint(bound[label_mask]) for bound in score_bounds),
            ]
        )

    def _promising(self, queue: np.ndarray) -> np.ndarray:
        """Prune entries that cannot reach the top k of any window. Ties with the k-th score stay, as they may win on id."""
        query_indices, _, lower_bounds, upper_bounds = queue
        thresholds = np.maximum(
            self.scores[query_indices, :, -1], lower_bounds[:, None]
        )
        return queue[
            :,
            (
                thresholds
                <= np.minimum(self.ceilings[query_indices], upper_bounds[:, None])
            ).any(axis=1),
        ]

    def _score_leaf(self, query_indices: np.ndarray, leaf_slice: slice) -> None:
        self.leaves_scored += len(query_indices)
        scores = to_bigint(
            self.vectors[query_indices]
            @ self.tree.points[leaf_slice].astype(self.number).T
        )
        thresholds = self.scores[query_indices, :, -1]
        max_scores = self.ceilings[query_indices]
        min_threshold = np.where(thresholds <= max_scores, thresholds, HIGHEST).min(
            axis=1, keepdims=True
        )
        query_pos, point_pos = np.nonzero(
            (scores >= min_threshold)
            & (scores <= max_scores.max(axis=1, keepdims=True))
        )
        query_indices = query_indices[query_pos]
        ids = self.tree.ids[leaf_slice][point_pos, None]
        scores = scores[query_pos, point_pos, None]
        has_same_label = (
            self.tree.labels[leaf_slice][point_pos] == self.query_labels[query_indices]
        )
        is_eligible = (has_same_label == self.same_label)[:, None] & (
            ids != self.query_ids[query_indices, None]
        )
        enters_top_k = (scores > thresholds[query_pos]) | (
            scores == thresholds[query_pos]
        ) & (ids <= self.ids[query_indices, :, -1])
        hit_indices, window_indices = np.nonzero(
            is_eligible & enters_top_k & (scores <= max_scores[query_pos])
        )
        if len(hit_indices):
            self._merge(
                query_indices[hit_indices] * thresholds.shape[1] + window_indices,
                ids[hit_indices, 0],
                scores[hit_indices, 0],
            )

    def _merge(
        self, list_indices: np.ndarray, new_ids: np.ndarray, new_scores: np.ndarray
    ) -> None:
        """Merge new hits into the top-k lists. ``list_indices`` holds each hit's flattened (query, window) index."""
        k = self.ids.shape[2]
        affected_lists = np.unique(list_indices)
        top_k_views = [
            view.reshape(-1, k) for view in (self.ids, self.scores, self.empty)
        ]
        new_hits = new_ids, new_scores, np.zeros(len(list_indices), bool)
        ids, scores, is_empty = merged = [
            np.append(view[affected_lists], new_values)
            for view, new_values in zip(top_k_views, new_hits)
        ]
        list_indices = np.append(affected_lists.repeat(k), list_indices)
        order = np.lexsort((is_empty, ids, ~scores, list_indices))
        top_k_indices = order[
            np.searchsorted(list_indices[order], affected_lists)[:, None] + np.arange(k)
        ]
        for view, values in zip(top_k_views, merged):
            view[affected_lists] = values[top_k_indices]
