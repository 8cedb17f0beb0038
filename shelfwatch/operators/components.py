"""Connected components for graphs with arbitrary diameter and node degree.

Each iteration contracts edges within each partition, then applies the large-star and small-star
steps of Kiveris et al. (2014), which converge in a logarithmic number of iterations in practice.
Both steps are a grouped minimum and a join, so no task collects a node's neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.relational import join_summary
from shelfwatch.sinks.folders import materialize

# A task contracts this many Arrow batches at a time: a million edges at the default batch size.
BATCHES_PER_CONTRACTION = 100


def connected_components(
    edges: DataFrame, work_dir: str, max_files: int | None = None
) -> DataFrame:
    """Map every non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` must have two columns of the same orderable type. Each iteration is checkpointed to ``work_dir``,
    so losing an executor recomputes only part of one iteration. If the graph size is known, use
    ``max_files`` to limit the number of files per checkpoint.
    """

    def checkpoint(df: DataFrame) -> DataFrame:
        return materialize(df.coalesce(max_files) if max_files else df, work_dir)

    src_col, dst_col = edges.columns
    links = edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    while True:
        links = checkpoint(
            _contract_locally(links.filter("node != root").distinct()).distinct()
        )
        if _has_converged(links):
            return links
        links = _small_star(checkpoint(_large_star(links)))


def _min_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Relink each node to its parent's smallest parent, if there is one."""
    grandparents = _min_neighbour(links).withColumnRenamed("node", "root")
    return join_summary(links, grandparents, ["root"]).selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and any other parents it has to its smallest parent."""
    return join_summary(links, _min_neighbour(links), ["node"], "inner").selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )


def _has_converged(links: DataFrame) -> bool:
    """Return whether every node links to exactly one root and no root has an outgoing link."""
    endpoints_by_id = links.selectExpr(
        "stack(2, node, true, root, false) AS (id, points)"
    ).groupBy("id")
    return (
        endpoints_by_id.agg(F.expr("bool_or(points) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def _contract_locally(links: DataFrame) -> DataFrame:
    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, BATCHES_PER_CONTRACTION)):
            endpoints = pa.concat_batches(chunk).columns
            nodes = pc.unique(pa.concat_arrays(endpoints)).sort()
            left, right = (
                pc.index_in(endpoint, nodes).to_numpy() for endpoint in endpoints
            )
            roots = np.arange(len(nodes))
            while (roots[left] != roots[right]).any():
                left, right = roots[left], roots[right]
                np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
                while (roots[roots] != roots).any():
                    roots = roots[roots]
            non_root_indices = np.flatnonzero(roots != np.arange(len(nodes)))
            yield pa.record_batch(
                {
                    "node": nodes.take(non_root_indices),
                    "root": nodes.take(roots[non_root_indices]),
                }
            )

    return links.mapInArrow(contract_batches, links.schema)
