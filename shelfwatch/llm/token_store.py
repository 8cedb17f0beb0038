"""Store token ids in raw binary shards, with an index for constant-time document lookup.

    manifest.json         token id dtype, end id and number of index partitions
    shards/000012.bin     raw little-endian token ids, sorted by document id across shards in filename order
    index/000003.mph      a ``PerfectHash`` followed by one ``INDEX_ENTRY_DTYPE`` record per slot

A key's *fingerprint* is its 64-bit xxHash, which is collision-free for integers. It selects the index
partition, whose perfect hash gives a slot; the fingerprint stored in that slot rejects unknown keys.
Tasks read and write files through PyArrow. Each file is committed by rename, and task retries are
idempotent. The store as a whole becomes visible only once it is complete.

Edge cases: a null text is treated as empty and yields only the end id. Texts are never truncated. Rows
with duplicate ids are all written, and the index points to the first. Rows with a null id are written
first and are not indexed. Other columns are ignored. Empty input produces an empty store.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem, FileType, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.arrays import lengths_to_offsets, chunk_by_weight, chunk_texts
from shelfwatch.llm.frames import ddl_to_arrow_schema, workspace
from shelfwatch.llm.perfect_hash import PerfectHash
from shelfwatch.llm.tokenizing import TEXT_CHUNK_BYTES, TextEncoder
from shelfwatch.operators.relational import keep_first
from shelfwatch.sinks.folders import FileSystemClient
from shelfwatch.sinks.tables import replacing

# ``start`` is a document's token offset within the whole store; ``offset`` is its token offset within its shard.
INDEX_ENTRY_DTYPE = np.dtype(
    [
        ("fingerprint", "<i8"),
        ("start", "<i8"),
        ("offset", "<i8"),
        ("shard", "<i4"),
        ("n_tokens", "<u4"),
    ]
)
FINGERPRINT_SEED = 42
IDS_PER_READ = 1 << 21
MAX_CACHED_PARTS = 16


def write_token_store(
    documents: DataFrame, path: str, encoder: TextEncoder, keys_per_part: int = 65_536
) -> None:
    """Tokenize ``text`` and write a store keyed by the integer ``doc_id``, overwriting any store at ``path``.

    Each range partition becomes one shard, so the session's shuffle settings determine the shard size.
    """
    spark = documents.sparkSession
    with workspace(spark) as materialize, replacing(spark, path) as staging_path:
        for folder in ("shards", "index"):
            FileSystemClient(spark, staging_path).create_folder(
                f"{staging_path}/{folder}"
            )
        locations_df = materialize(_write_shards(documents, staging_path, encoder))
        sizes_df = locations_df.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
        starts_df = sizes_df.select(
            "shard",
            (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias(
                "before"
            ),
        )
        entries_df = locations_df.join(materialize(starts_df), "shard").filter(
            "doc_id IS NOT NULL"
        )
        entries_df = keep_first(
            entries_df.withColumn("start", F.col("before") + F.col("offset")),
            ["doc_id"],
            ["start"],
        )
        n_parts = 1 + locations_df.count() // keys_per_part
        n_keys = _write_index(
            entries_df.withColumns(_index_key_columns(n_parts)), staging_path
        )
        with _atomic_write(f"{staging_path}/manifest.json") as file:
            manifest = {
                "id_type": encoder.id_type.str,
                "end_id": encoder.end_id,
                "parts": n_parts,
                "keys": n_keys,
            }
            file.write(json.dumps(manifest).encode())


def read_token_store(keys_df: DataFrame, path: str) -> DataFrame:
    """Look up each ``doc_id`` and return its ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers).

    Keys missing from the store are dropped. Only keys and locations are shuffled.
    """
    store = TokenStore(FileSystemClient(keys_df.sparkSession, path).qualified(path))
    location_ddl = (
        "doc_id bigint, start bigint, n_tokens bigint, shard int, offset bigint"
    )
    output_ddl = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    location_schema = ddl_to_arrow_schema(location_ddl)
    output_schema = ddl_to_arrow_schema(output_ddl)

    def locate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, entries = store.locate(batch["fingerprint"].to_numpy())
            fields = (
                np.ascontiguousarray(entries[name])
                for name in location_schema.names[1:]
            )
            yield pa.record_batch(
                [batch["doc_id"].filter(found), *fields], schema=location_schema
            )

    def fetch_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards, offsets, lengths = (
                batch[name].to_numpy() for name in ("shard", "offset", "n_tokens")
            )
            for chunk in chunk_by_weight(lengths, IDS_PER_READ):
                ids = store.read(shards[chunk], offsets[chunk], lengths[chunk]).astype(
                    "<u4"
                )
                buffers = [
                    None,
                    pa.py_buffer(4 * lengths_to_offsets(lengths[chunk])),
                    pa.py_buffer(ids),
                ]
                payloads = pa.Array.from_buffers(
                    pa.large_binary(), chunk.stop - chunk.start, buffers
                )
                yield pa.record_batch(
                    [*batch[chunk].columns[:3], payloads], schema=output_schema
                )

    lookup_df = (
        keys_df.select(F.col("doc_id").cast("bigint"))
        .filter("doc_id IS NOT NULL")
        .withColumns(_index_key_columns(store.parts))
    )
    locations_df = (
        lookup_df.hint("rebalance", "part")
        .sortWithinPartitions("part")
        .mapInArrow(locate_keys, location_ddl)
    )
    bucketed_df = locations_df.withColumn(
        "stretch", F.expr(f"start DIV {IDS_PER_READ}")
    )
    # Location rows are tiny compared with the tokens they point to, so AQE must not coalesce these partitions by size.
    n_partitions = int(keys_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        bucketed_df.repartition(n_partitions, "stretch")
        .sortWithinPartitions("start")
        .mapInArrow(fetch_tokens, output_ddl)
    )


class TokenStore:
    """Random-access reader for training processes: ``TokenStore(path)[doc_id]`` returns an array of token ids."""

    def __init__(self, path: str) -> None:
        self.path, self._parts = path, {}
        manifest = json.loads(self._read_file("manifest.json"))
        self.id_type = np.dtype(manifest["id_type"])
        self.parts = manifest["parts"]
        self._keys = manifest["keys"]

    def __len__(self) -> int:
        return self._keys

    def __getitem__(self, doc_id: int) -> np.ndarray:
        fingerprint = xxhash.xxh64_intdigest(
            int(doc_id).to_bytes(8, "little", signed=True), FINGERPRINT_SEED
        )
        found, entry = self.locate(np.array([fingerprint], np.uint64).view(np.int64))
        if not found[0]:
            raise KeyError(doc_id)
        return self.read(entry["shard"], entry["offset"], entry["n_tokens"])

    def locate(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the fingerprints found in the store, and their index entries."""
        entries = np.zeros(len(fingerprints), INDEX_ENTRY_DTYPE)
        part_ids = fingerprints % self.parts
        for part_id in np.unique(part_ids).tolist():
            rows, (perfect_hash, part_entries) = np.flatnonzero(
                part_ids == part_id
            ), self._part(part_id)
            slots = perfect_hash.slots(fingerprints[rows].view(np.uint64))
            entries[rows[slots >= 0]] = part_entries[slots[slots >= 0]]
        found = (entries["fingerprint"] == fingerprints) & (entries["n_tokens"] > 0)
        return found, entries[found]

    def read(
        self, shards: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Read and concatenate the token ids at the given locations. Adjacent ranges are coalesced into one read."""
        (fs, root), ends, itemsize = (
            _resolve_filesystem(self.path),
            offsets + lengths,
            self.id_type.itemsize,
        )
        breaks = 1 + np.flatnonzero(
            (shards[1:] != shards[:-1]) | (offsets[1:] != ends[:-1])
        )
        buffers = []
        for first, last in zip([0, *breaks], [*(breaks - 1), -1]):
            with fs.open_input_file(f"{root}/shards/{shards[first]:06d}.bin") as file:
                buffers.append(
                    file.read_at(
                        itemsize * (ends[last] - offsets[first]),
                        itemsize * offsets[first],
                    )
                )
        return np.frombuffer(b"".join(buffers), self.id_type, int(lengths.sum()))

    def _part(self, part_id: int) -> tuple[PerfectHash, np.ndarray]:
        if part_id not in self._parts:
            if len(self._parts) == MAX_CACHED_PARTS:
                del self._parts[next(iter(self._parts))]
            (fs, root), name = (
                _resolve_filesystem(self.path),
                f"index/{part_id:06d}.mph",
            )
            is_missing = fs.get_file_info(f"{root}/{name}").type == FileType.NotFound
            data = (
                PerfectHash.build(np.zeros(0, np.uint64)).to_bytes()
                if is_missing
                else self._read_file(name)
            )
            perfect_hash, hash_size = PerfectHash.from_bytes(data)
            self._parts[part_id] = perfect_hash, np.frombuffer(
                data, INDEX_ENTRY_DTYPE, offset=hash_size
            )
        return self._parts[part_id]

    def _read_file(self, name: str) -> bytes:
        fs, root = _resolve_filesystem(self.path)
        with fs.open_input_file(f"{root}/{name}") as file:
            return file.read()


def _write_shards(documents: DataFrame, folder: str, encoder: TextEncoder) -> DataFrame:
    """Return each document's shard location. Evaluating the result writes the shards as a side effect."""
    location_ddl = "doc_id bigint, shard int, offset bigint, n_tokens bigint"
    encode = encoder.for_tasks(documents.sparkSession)
    schema = ddl_to_arrow_schema(location_ddl)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        with _atomic_write(f"{folder}/shards/{shard:06d}.bin") as file:
            for batch in chain([first_batch], batches):
                for chunk in chunk_texts(batch["text"], TEXT_CHUNK_BYTES):
                    ids, offsets = encode(batch["text"][chunk])
                    file.write(ids)
                    locations = [
                        np.full(len(offsets) - 1, shard),
                        tokens_written + offsets[:-1],
                        np.diff(offsets),
                    ]
                    yield pa.record_batch(
                        [batch["doc_id"][chunk], *locations], schema=schema
                    )
                    tokens_written += len(ids)

    texts_df = documents.select(
        F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("tie"), "text"
    )
    return (
        texts_df.repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .mapInArrow(write_shard, location_ddl)
    )


def _write_index(entries_df: DataFrame, folder: str) -> int:
    """Write the index partitions and return the total number of keys."""

    def write_part(part: pa.Table) -> pa.Table:
        keys = part["fingerprint"].to_numpy().view(np.uint64)
        perfect_hash = PerfectHash.build(keys)
        part_entries = np.zeros(len(keys), INDEX_ENTRY_DTYPE)
        slots = perfect_hash.slots(keys)
        for name in INDEX_ENTRY_DTYPE.names:
            part_entries[name][slots] = part[name].to_numpy()
        with _atomic_write(f"{folder}/index/{part['part'][0].as_py():06d}.mph") as file:
            file.write(perfect_hash.to_bytes() + part_entries.tobytes())
        return pa.table({"keys": [len(keys)]})

    return (
        entries_df.groupBy("part")
        .applyInArrow(write_part, "keys bigint")
        .agg(F.sum("keys"))
        .first()[0]
        or 0
    )


def _index_key_columns(n_parts: int) -> dict[str, Column]:
    return {
        "fingerprint": F.xxhash64("doc_id"),
        "part": F.pmod(F.xxhash64("doc_id"), F.lit(n_parts)),
    }


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path, which is not URL-encoded, to a PyArrow filesystem and path."""
    if "://" not in path:
        return LocalFileSystem(), path.removeprefix("file:")
    return FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


@contextmanager
def _atomic_write(path: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it to ``path`` on success."""
    fs, target_path = _resolve_filesystem(path)
    temp_path = f"{target_path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(temp_path) as file:
        yield file
    fs.move(temp_path, target_path)
