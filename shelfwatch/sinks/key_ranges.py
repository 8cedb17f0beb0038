"""Range-partitioned Parquet directories with a data-skipping index for key lookups.

Rows are partitioned by the hash of a clustering key, such as the store, then by a *slot*, a short hash of all keys.
A load covering a few stores therefore touches few files. Large stores are still split into normal-sized files,
so a load covering a few of their products also touches few files. The index has one row per file and store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.relational import union_all
from shelfwatch.sinks.folders import FileSystemClient
from shelfwatch.sources.schemas import BIGINT, STRING, columns

NUM_HASH_SLOTS = 1 << 16

_INDEX_PATH = "_index/ranges"
_INDEX_SCHEMA = columns(
    file=STRING, cluster=BIGINT, first_slot=BIGINT, last_slot=BIGINT
)


def write_indexed(
    df: DataFrame, path: str, cluster_by: str, keys: Sequence[str]
) -> None:
    """Write ``df`` and its key range index to the new directory ``path``."""
    cluster_hash = F.xxhash64(cluster_by)
    slot = _hash_slot(keys)
    df.repartitionByRange(cluster_hash, slot).write.parquet(path)
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    index_df = written_df.groupBy(F.col("_metadata.file_name"), cluster_hash).agg(
        F.min(slot), F.max(slot)
    )
    index_df.toDF(*_INDEX_SCHEMA.names).write.parquet(f"{path}/{_INDEX_PATH}")


def find_candidate_files(
    lookup_df: DataFrame, folders: Sequence[str], cluster_by: str, keys: Sequence[str]
) -> list[str]:
    """Return the files in ``folders`` that may contain a key in ``lookup_df``, plus any unindexed directories.

    ``lookup_df`` must have the ``cluster_by`` column. If any other key column is missing, only ``cluster_by`` is matched.
    """
    spark = lookup_df.sparkSession
    fs = FileSystemClient(lookup_df.sparkSession, folders[0])
    indexed_folders = [
        folder for folder in folders if fs.exists(f"{folder}/{_INDEX_PATH}")
    ]
    if not indexed_folders:
        return list(folders)

    def read_index(folder: str) -> DataFrame:
        index_df = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/{_INDEX_PATH}")
        return index_df.withColumn("file", F.concat(F.lit(f"{folder}/"), "file"))

    slot = (
        _hash_slot(keys)
        if set(keys) <= set(lookup_df.columns)
        else F.lit(None).cast("bigint")
    )
    hashes_df = lookup_df.select(
        F.xxhash64(cluster_by).alias("wanted"), slot.alias("slot")
    ).distinct()
    in_range = F.expr(
        "wanted = cluster AND (slot IS NULL OR slot BETWEEN first_slot AND last_slot)"
    )
    matched_df = (
        hashes_df.join(union_all(*map(read_index, indexed_folders)), in_range)
        .select("file")
        .distinct()
    )
    return [
        *(folder for folder in folders if folder not in indexed_folders),
        *sorted(file for (file,) in matched_df.collect()),
    ]


def _hash_slot(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(NUM_HASH_SLOTS))
