"""Resize Arrow batches by byte size and pack them for shuffles. This module is pickled by value for executors."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PACKED_BATCH_SCHEMA = "bucket bigint, size bigint, content binary"

# Approximate size of the batches of packed rows that the Python worker returns to the JVM.
PACKED_BATCH_BYTES = 512 << 10


def merged(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Coalesce batches, flushing as soon as the buffer reaches ``target_bytes``. Never yields an empty batch."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= target_bytes:
            merged_batch = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield merged_batch
    if buffer:
        yield pa.concat_batches(buffer)


def split_batch_by_weight(
    batch: pa.RecordBatch, weights: np.ndarray, max_weight: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices whose ``weights`` sum to at most ``max_weight``, not counting the last row."""
    starts = np.flatnonzero(
        np.diff((weights.cumsum(dtype=np.int64) - weights) // max_weight, prepend=-1)
    )
    return (batch[start:end] for start, end in pairwise([*starts.tolist(), len(batch)]))


def map_chunks(
    batches: Iterable[pa.RecordBatch],
    chunk_bytes: int,
    func: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
) -> Iterator[pa.RecordBatch]:
    """Apply ``func`` to chunks of about ``chunk_bytes``, interleaving its output with reads of the next chunk.

    A worker that writes many megabytes without reading fills the socket buffers in both directions and can deadlock.
    """
    buffer, buffered_bytes, results = [], 0, iter(())
    for batch in filter(len, batches):
        yield from islice(results, 1)
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= chunk_bytes:
            yield from results
            chunk = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            results = func(chunk)
    yield from results
    if buffer:
        yield from func(pa.concat_batches(buffer))


def pack_batch_by_bucket(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Serialize and compress the other columns of each ``bucket`` into one ``PACKED_BATCH_SCHEMA`` row."""
    batch = batch.sort_by("bucket")
    buckets, starts = np.unique(batch["bucket"].to_numpy(), return_index=True)
    rows = batch.drop_columns("bucket")
    sizes = []
    payloads = []
    for start, end in pairwise([*starts.tolist(), len(rows)]):
        serialized = rows[start:end].serialize()
        sizes.append(serialized.size)
        payloads.append(pa.compress(serialized, "zstd", asbytes=True))
    packed_batch = pa.record_batch(
        {"bucket": buckets, "size": sizes, "content": payloads}
    )
    return split_batch_by_weight(
        packed_batch, np.array([*map(len, payloads)]), PACKED_BATCH_BYTES
    )


def unpack_buckets(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Yield an iterator of lazily decompressed batches per bucket. A bucket's packed rows must be contiguous."""
    packed_rows = (row for batch in batches for row in batch.to_pylist())
    for _, bucket_rows in groupby(packed_rows, itemgetter("bucket")):
        payloads = (
            pa.decompress(row["content"], row["size"], "zstd") for row in bucket_rows
        )
        yield (pa.ipc.read_record_batch(payload, schema) for payload in payloads)
