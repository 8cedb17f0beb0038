"""Plain Parquet tables that never expose partial writes to readers.

Rows are written to a hidden staging directory next to the destination and then renamed into place.
Published data is never deleted: anything a rerun overwrites is archived to ``_replaced``, which is hidden
from scans, so a bad rerun can be rolled back and retention is left to the table owner.
An overwrite takes two renames. Between them the old directory is backed up in ``_leaving``; if the job
stops at that point, it is restored when the table is next opened. Only one job may use a table at a time.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfwatch.sinks.folders import FileSystemClient

# Offers are mostly names and URLs, which Spark's default codec compresses poorly.
COMPRESSION_CODEC = "zstd"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty and prunes from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Recover any interrupted table or partition overwrite, then return whether a table exists at ``path``."""
    fs = FileSystemClient(spark, path)
    _settle(fs, *posixpath.split(fs.qualified(path)))
    for name in fs.children(f"{path}/_leaving"):
        _settle(fs, path, unquote(name))
    return fs.exists(path)


def read_table_or_empty(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read the table at ``path`` with ``schema``, or return an empty DataFrame if it doesn't exist."""
    if not table_exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path whose contents replace ``path`` if the block succeeds."""
    fs = FileSystemClient(spark, path)
    parent, name = posixpath.split(fs.qualified(path))
    with fs.scratch(parent) as temp_dir:
        yield f"{temp_dir}/{name}"
        _swap_folder(fs, f"{temp_dir}/{name}", parent, name)


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    with replacing(rows.sparkSession, path) as staging_path:
        rows.write.parquet(staging_path, compression=COMPRESSION_CODEC)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_once(rows: DataFrame, path: str) -> None:
    """Write ``rows`` to ``path`` unless it already exists, in which case ``rows`` is not evaluated."""
    if not table_exists(rows.sparkSession, path):
        replace_table(rows, path)


def replace_partitions(
    rows: DataFrame,
    path: str,
    by: Sequence[str],
    covering: Iterable[Sequence[int | str]] = (),
    gather: bool = True,
) -> None:
    """Overwrite the partitions present in ``rows`` and leave the others unchanged.

    ``covering`` lists the recomputed values of ``by`` (numbers or strings that need no escaping). Any of
    those partitions that no longer have rows are cleared, unlike with Spark's dynamic partition overwrite.
    """
    fs = FileSystemClient(rows.sparkSession, path)
    recomputed_partitions = {
        "/".join(f"{name}={value}" for name, value in zip(by, key)) for key in covering
    }
    with fs.scratch(path) as temp_dir:
        staged_partitions = set(
            stage_partitions(rows, fs, f"{temp_dir}/rows", by, gather)
        )
        for partition in sorted(staged_partitions | recomputed_partitions):
            _swap_folder(
                fs,
                (
                    f"{temp_dir}/rows/{partition}"
                    if partition in staged_partitions
                    else None
                ),
                path,
                partition,
            )


def append_partitions(rows: DataFrame, path: str, by: Sequence[str]) -> None:
    """Append ``rows`` to a partitioned table, one complete file at a time, without modifying existing files."""
    fs = FileSystemClient(rows.sparkSession, path)
    with fs.scratch(path) as temp_dir:
        for partition in stage_partitions(rows, fs, f"{temp_dir}/rows", by):
            for name in fs.children(f"{temp_dir}/rows/{partition}"):
                fs.move(
                    f"{temp_dir}/rows/{partition}/{name}", f"{path}/{partition}/{name}"
                )


def stage_partitions(
    rows: DataFrame,
    fs: FileSystemClient,
    path: str,
    by: Sequence[str],
    gather: bool = True,
) -> list[str]:
    """Write ``rows`` to ``path`` and return the relative paths of the partition directories.

    ``gather`` rebalances the data so small partitions get one file and large ones are split across tasks. Disable
    it for tables too large to shuffle, preferably with a session from ``session.build_direct_write_session``.
    """
    (rows.hint("rebalance", *by) if gather else rows).write.partitionBy(*by).parquet(
        path, compression=COMPRESSION_CODEC
    )
    partition_dirs = [""]
    for column in by:
        partition_dirs = [
            posixpath.join(parent, name)
            for parent in partition_dirs
            for name in fs.children(posixpath.join(path, parent))
            if name.startswith(f"{column}=")
        ]
    return partition_dirs


def _swap_folder(
    fs: FileSystemClient, staging_path: str | None, parent: str, name: str
) -> None:
    """Archive the directory ``name`` under ``parent``, replacing it with ``staging_path`` if provided."""
    if fs.exists(f"{parent}/{name}"):
        _settle(fs, parent, name)
        fs.move(
            f"{parent}/{name}",
            (
                _get_backup_path(parent, name)
                if staging_path
                else new_archive_path(parent, name)
            ),
        )
    if staging_path:
        fs.move(staging_path, f"{parent}/{name}")
    if fs.exists(_get_backup_path(parent, name)):
        fs.move(_get_backup_path(parent, name), new_archive_path(parent, name))


def _settle(fs: FileSystemClient, parent: str, name: str) -> None:
    """Recover an interrupted overwrite: archive the backup if the new directory exists, otherwise restore it."""
    if fs.exists(_get_backup_path(parent, name)):
        target_exists = fs.exists(f"{parent}/{name}")
        fs.move(
            _get_backup_path(parent, name),
            new_archive_path(parent, name) if target_exists else f"{parent}/{name}",
        )


def _get_backup_path(parent: str, name: str) -> str:
    return f"{parent}/_leaving/{quote(name, safe='')}"


def new_archive_path(parent: str, name: str) -> str:
    """Return a unique archive path for ``name`` under ``parent``, hidden from table scans."""
    return f"{parent}/_replaced/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}/{name}"
