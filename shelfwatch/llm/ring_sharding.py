"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many virtual nodes on a hash ring, and each row's key hashes to a ring position. The
row's home shard is the owner of the next node clockwise. A shard accepts rows in order of ``ticket``,
a second hash used as a priority, until it reaches capacity. Overflow rows move clockwise to the next
shard with free capacity. No shard exceeds its capacity, only overflow rows leave their home shard,
and few rows are reassigned when rows or shards are added.

The first pass shuffles the table once and writes the shard files. Later passes process only the
overflow, and each fills about half of the remaining shards. Rows are numbered within small ticket
ranges (spans) and offset by a prefix sum of the span counts, so no shard has to fit in a single task.
Only built-in expressions are used, and the driver collects one count per shard.

A growing corpus does not need a full rewrite. An incremental write starts from the existing shard
loads and continues their slot numbering, so existing rows do not move and loads stay bounded. If
shards were added to the ring, an old shard that is now over capacity keeps its rows and accepts no more.

Edge cases: every row is assigned, regardless of content. A null key is treated like any other key.
Rows with the same key share a home shard but overflow individually, so loads stay bounded under
heavy key skew. Duplicate texts with different keys are distributed like any other rows. Result
columns overwrite input columns of the same name, and empty input gives empty output. Results are
deterministic, regardless of input partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.llm.frames import MaterializeFn, with_prefix_sum, workspace
from shelfwatch.sinks.folders import FileSystemClient
from shelfwatch.sinks.tables import replacing

RING_BITS = 62
RING_SIZE = 1 << RING_BITS
# Capped because the ring is broadcast, with at most three rows per virtual node.
MAX_NODES = 1 << 20
# Expected maximum number of rows per ticket span.
SPAN_ROWS = 8192
OVERFLOW_SLOT = -1

RESULT_COLUMNS = ("position", "ticket", "home_shard", "slot", "shard")


@dataclass(frozen=True)
class HashRing:
    """A consistent hash ring of ``shards`` shards, each with ``virtual_nodes`` virtual nodes.

    ``slack`` is the fraction by which a shard may exceed the average load. With zero slack, shard row
    counts differ by at most one. Higher values keep more rows in their home shard.
    """

    shards: int
    virtual_nodes: int = 256
    slack: float = 0.0
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.shards, self.virtual_nodes) < 1
            or self.shards * self.virtual_nodes > MAX_NODES
            or self.slack < 0
        ):
            raise ValueError(
                f"a ring needs 1 to {MAX_NODES} virtual nodes in all, and a slack of at least 0"
            )

    def capacities(self, num_rows: int) -> list[int]:
        """Return each shard's row capacity for a table of ``num_rows`` rows."""
        base_capacity, remainder = divmod(
            num_rows + math.ceil(num_rows * self.slack), self.shards
        )
        return [base_capacity + (shard < remainder) for shard in range(self.shards)]

    def hashed(self, salt: str, *columns: Column | str) -> Column:
        """Hash ``columns`` into ``[0, RING_SIZE)``. Different salts give independent hashes."""
        return F.shiftrightunsigned(
            F.xxhash64(F.lit(f"{salt}:{self.seed}"), *columns), 64 - RING_BITS
        )

    def nodes(self, shards_df: DataFrame) -> DataFrame:
        """Return one row per virtual node of each ``shard``. A node's ``point`` does not depend on other shards."""
        nodes_df = shards_df.withColumn(
            "node", F.explode(F.sequence(F.lit(1), F.lit(self.virtual_nodes)))
        )
        return nodes_df.withColumn("point", self.hashed("node", "shard", "node")).drop(
            "node"
        )


def write_shards(
    df: DataFrame,
    path: str,
    ring: HashRing,
    key_column: str = "doc_id",
    after: DataFrame | None = None,
) -> DataFrame:
    """Write ``df`` to ``path`` partitioned by ``shard``, publish all partitions together, and read them back.

    Adds each row's ``shard``, its ``slot`` in that shard (contiguous from 0 and ascending in every file),
    its ``home_shard``, and the ``position`` and ``ticket`` that determined them. For an incremental write,
    pass all rows previously written to other paths as ``after``. Only their ``shard`` column is read.
    """
    spark, fs, loads = (
        df.sparkSession,
        FileSystemClient(df.sparkSession, path),
        _count_rows_per_shard(after, ring),
    )
    with workspace(spark) as materialize, replacing(
        spark, path
    ) as staging_dir, fs.scratch(staging_dir) as scratch_dir:
        pending_df, capacities = _assign_ring_positions(
            df, key_column, ring, materialize
        ), ring.capacities(df.count() + sum(loads.values()))
        max_free_slots = max(capacities[shard] - load for shard, load in loads.items())
        while True:
            assigned_df, routed_counts = _assign_shard_slots(
                pending_df,
                _build_ring_arcs(spark, ring, loads, capacities),
                ring,
                max_free_slots,
                materialize,
            )
            assigned_df.write.partitionBy("shard").parquet(staging_dir, mode="append")
            if all(
                loads[shard] + count <= capacities[shard]
                for shard, count in routed_counts.items()
            ):
                break
            loads = {
                shard: load + routed_counts.get(shard, 0)
                for shard, load in loads.items()
            }
            loads = {
                shard: load for shard, load in loads.items() if load < capacities[shard]
            }
            fs.move(
                f"{staging_dir}/shard={OVERFLOW_SLOT}",
                overflow_dir := f"{scratch_dir}/for-{len(loads)}-shards",
            )
            pending_df = _pack_payload(
                spark.read.schema(assigned_df.drop("shard").schema).parquet(
                    overflow_dir
                ),
                *RESULT_COLUMNS[:3],
            )
    return spark.read.schema(assigned_df.schema).parquet(path)


def _count_rows_per_shard(
    existing_df: DataFrame | None, ring: HashRing
) -> dict[int, int]:
    """Count the rows of ``existing_df`` in each shard of the ring."""
    loads = dict.fromkeys(range(ring.shards), 0)
    if existing_df is not None:
        valid_shard = F.when(F.col("shard").between(0, ring.shards - 1), F.col("shard"))
        loads |= dict(existing_df.groupBy(valid_shard).count().collect())
    if None in loads:
        raise ValueError(
            "the earlier rows lie in shards that the ring lacks; write all rows anew instead"
        )
    return loads


def _pack_payload(df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Nest the caller's columns in a ``row`` struct to avoid name collisions, and select it with ``extra_columns``."""
    payload_columns = [
        "`" + name.replace("`", "``") + "`" for name in df.drop(*RESULT_COLUMNS).columns
    ]
    return df.select(F.struct(*payload_columns).alias("row"), *extra_columns)


def _assign_ring_positions(
    df: DataFrame, key_column: str, ring: HashRing, materialize: MaterializeFn
) -> DataFrame:
    """Add ``position`` and ``ticket``. Rows that share a position are numbered, and the number salts their ticket."""
    positioned_df = _pack_payload(df, ring.hashed("key", key_column).alias("position"))
    duplicate_positions_df = materialize(
        positioned_df.groupBy("position").count().filter("count > 1").drop("count")
    )
    numbered_df = positioned_df.withColumn("before", F.lit(0).cast("bigint"))
    if not duplicate_positions_df.isEmpty():
        sort_keys = {
            "content": F.xxhash64(F.to_json("row")),
            "row_no": F.monotonically_increasing_id(),
        }
        collisions_df = materialize(
            positioned_df.join(duplicate_positions_df, "position", "semi").withColumns(
                sort_keys
            )
        )
        collisions_df = with_prefix_sum(
            collisions_df, "position", list(sort_keys), F.lit(1), materialize
        ).select(*numbered_df.columns)
        numbered_df = numbered_df.join(
            duplicate_positions_df, "position", "anti"
        ).unionByName(materialize(collisions_df))
    ticket = ring.hashed("ticket", "position", "before")
    return numbered_df.select(
        "row", "position", ticket.alias("ticket"), F.expr("int(NULL) AS home_shard")
    )


def _ring_cell(position: Column | str, ring: HashRing) -> Column:
    """Bucket a position into equal-width cells, roughly one per node, so its arc can be found with an equi-join."""
    return F.shiftright(
        position, RING_BITS - (ring.shards * ring.virtual_nodes).bit_length()
    )


def _build_ring_arcs(
    spark: SparkSession, ring: HashRing, loads: Mapping[int, int], capacities: list[int]
) -> DataFrame:
    """Build the arcs ``[first, last]`` ending at the nodes of the shards in ``loads``, one row per arc and ``cell``.

    Omitting a full shard's nodes is equivalent to skipping them during the clockwise lookup.
    """
    values_sql = ", ".join(
        f"({shard}, {load}L, {capacities[shard]}L)" for shard, load in loads.items()
    )
    nodes_df = ring.nodes(
        spark.sql(f"VALUES {values_sql} AS shards(shard, load, capacity)").coalesce(1)
    )
    # Handle wraparound: repeat the nodes at +RING_SIZE so the first node also owns the arc after the last one.
    unrolled_df = nodes_df.withColumn(
        "point", F.explode(F.array("point", F.col("point") + RING_SIZE))
    )
    arc_start = F.lag("point", default=-1).over(Window.orderBy("point", "shard")) + 1
    arcs_df = unrolled_df.withColumns(
        {"first": arc_start, "last": F.least("point", F.lit(RING_SIZE - 1))}
    ).filter("first <= last")
    return arcs_df.withColumn(
        "cell",
        F.explode(F.sequence(_ring_cell("first", ring), _ring_cell("last", ring))),
    )


def _assign_shard_slots(
    pending_df: DataFrame,
    arcs_df: DataFrame,
    ring: HashRing,
    max_free_slots: int,
    materialize: MaterializeFn,
) -> tuple[DataFrame, dict[int, int]]:
    """Route each row to its arc's shard. Return the rows with their slots, and the count routed to each shard."""
    num_partitions = int(
        pending_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    span_bits = max(
        max_free_slots // SPAN_ROWS, 2 * num_partitions // ring.shards
    ).bit_length()
    join_condition = (_ring_cell("position", ring) == F.col("cell")) & F.col(
        "position"
    ).between(F.col("first"), F.col("last"))
    routed_df = pending_df.join(F.broadcast(arcs_df), join_condition).withColumn(
        "span", F.shiftright("ticket", RING_BITS - span_bits)
    )

    span_counts_df = materialize(routed_df.groupBy("shard", "span").count())
    span_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("span")
    ) - F.col("count")
    rank_in_span = F.row_number().over(
        Window.partitionBy("shard", "span").orderBy("ticket", "position")
    )
    numbered_df = routed_df.join(
        span_counts_df.select("shard", "span", span_offset.alias("earlier")),
        ["shard", "span"],
    ).withColumn("slot", F.col("load") + F.col("earlier") + rank_in_span - 1)
    assigned_df = numbered_df.selectExpr(
        *(
            "row.*",
            "position",
            "ticket",
            "coalesce(home_shard, shard) AS home_shard",
            "slot",
        ),
        f"if(slot < capacity, shard, {OVERFLOW_SLOT}) AS shard",
    )
    return assigned_df, dict(span_counts_df.groupBy("shard").sum("count").collect())
