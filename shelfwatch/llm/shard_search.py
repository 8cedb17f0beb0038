"""Sharded index search: build one index per shard once, then stream blocks of queries against it.

A task holds one index and one query block in memory at a time. Indexes are materialized in the shared
directory and never replicated. Only the serialized, compressed queries are sent to every shard.
"""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.frames import MaterializeFn, ddl_to_arrow_schema

IndexArrays = dict[str, np.ndarray]

# Target in-memory size of a shard's vectors. Smaller shards are used only to keep all cores busy.
SHARD_BYTES = 64 << 20
MIN_SHARD_ROWS = 256
BLOCK_ROWS = 2048


@dataclass(frozen=True)
class ShardIndexes:
    """A materialized table holding the serialized index arrays of each shard."""

    table: DataFrame
    shards: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        num_shards: int,
        index_fn: Callable[[pa.Table], IndexArrays],
        materialize: MaterializeFn,
    ) -> ShardIndexes:
        """Hash-partition ``df`` on ``vec_id`` alone, index each shard with ``index_fn``, and materialize the result."""

        def build_shard_index(shard_table: pa.Table) -> pa.Table:
            np.savez_compressed(buffer := io.BytesIO(), **index_fn(shard_table))
            return pa.table(
                {"shard": shard_table["shard"][:1], "payload": [buffer.getvalue()]}
            )

        sharded_df = df.withColumn(
            "shard", F.pmod(F.xxhash64("vec_id"), F.lit(num_shards)).cast("int")
        )
        shard_groups = sharded_df.repartitionById(num_shards, "shard").groupBy("shard")
        return cls(
            materialize(
                shard_groups.applyInArrow(
                    build_shard_index, "shard int, payload binary"
                )
            ),
            num_shards,
        )

    def search(
        self,
        queries_df: DataFrame,
        search_fn: Callable[[IndexArrays, pa.RecordBatch], Sequence],
        output_schema: str,
        block_rows: int = BLOCK_ROWS,
        everywhere: bool = True,
    ) -> DataFrame:
        """Apply ``search_fn`` to every pair of index and query block, returning rows with ``output_schema``.

        ``queries_df`` should be materialized. If ``everywhere`` is false, each block is sent to a single shard.
        """
        arrow_schema = ddl_to_arrow_schema(output_schema)

        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), block_rows):
                    buffer = io.BytesIO()
                    options = pa.ipc.IpcWriteOptions(compression="zstd")
                    with pa.ipc.new_stream(
                        buffer, batch.schema, options=options
                    ) as writer:
                        writer.write_batch(batch.slice(start, block_rows))
                    yield pa.record_batch({"payload": [buffer.getvalue()]})

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            loaded_shard, index = None, {}
            for batch in batches:
                for shard, is_block, payload in zip(*batch.columns):
                    if not is_block.as_py():
                        loaded_shard = shard
                        index = dict(np.load(io.BytesIO(payload.as_py())))
                    elif shard == loaded_shard:
                        block = pa.ipc.open_stream(
                            payload.as_buffer()
                        ).read_next_batch()
                        yield pa.record_batch(
                            list(search_fn(index, block)), schema=arrow_schema
                        )

        blocks_df = queries_df.repartition(
            1 + queries_df.count() // block_rows
        ).mapInArrow(serialize_blocks, "payload binary")
        all_shards_expr = f"explode(sequence(0, {self.shards - 1}))"
        single_shard_expr = f"pmod(hash(payload), {self.shards})"
        routed_blocks_df = blocks_df.selectExpr(
            all_shards_expr if everywhere else single_shard_expr, "true", "payload"
        )
        combined_df = self.table.selectExpr(
            "shard", "false AS is_block", "payload"
        ).union(routed_blocks_df)
        sorted_df = combined_df.repartitionById(
            self.shards, "shard"
        ).sortWithinPartitions("shard", "is_block")
        return sorted_df.mapInArrow(search_partition, output_schema)


def plan_shards(
    vectors_df: DataFrame, shard_bytes: int = SHARD_BYTES
) -> tuple[int, int]:
    """Return the number of shards to use for ``vectors_df`` and its maximum ``embedding`` dimension."""
    num_vectors, max_dim = vectors_df.select(
        F.count("*"), F.greatest(F.max(F.size("embedding")), F.lit(1))
    ).first()
    num_cores = vectors_df.sparkSession.sparkContext.defaultParallelism
    return (
        max(
            math.ceil(num_vectors * 8 * (max_dim + 2) / shard_bytes),
            min(num_cores, num_vectors // MIN_SHARD_ROWS),
            1,
        ),
        max_dim,
    )
