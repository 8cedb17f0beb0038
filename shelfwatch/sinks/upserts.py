"""Merge-on-read upserts on plain Parquet: write only changed keys, and read the latest rows for each key."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwatch.operators.relational import join_summary
from shelfwatch.sinks import key_ranges
from shelfwatch.sinks.folders import FileSystemClient
from shelfwatch.sinks.tables import (
    create_empty_df,
    table_exists,
    replacing,
    stage_partitions,
)
from shelfwatch.sources.schemas import BIGINT, columns, concat_schemas

_VERSION_FOLDER_PATTERN = re.compile(r"([0-9]{12})-(changes|full)")


@dataclass(frozen=True)
class KeyedTable:
    """A table stored as immutable, versioned directories, each containing all rows for the keys it changes.

    A version is committed with a single rename, so an interrupted upsert leaves the previous version
    readable. Every ``compact_every`` versions, the table is compacted into a full snapshot that reads
    start from; older directories are then no longer needed and may be expired.

    ``split_by`` partitions the table by a numeric or date key. Each partition has its own versions
    and snapshots, so the cost of an upsert doesn't grow with the partitions it doesn't touch.

    Tables that can't be partitioned this way can set a ``cluster_by`` key. Files are then range-partitioned
    and indexed by key (see ``key_ranges``), so key lookups open only the files that may contain a match.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    split_by: str | None = None
    compact_every: int = 8
    cluster_by: str | None = None

    def version(self) -> int:
        """Return the latest version number, or -1 if the table has no versions."""
        return max(
            (
                version
                for partition in self._parts()
                for version, _ in self._folders(partition)
            ),
            default=-1,
        )

    def read(
        self,
        only: DataFrame | None = None,
        before: int | None = None,
        within: Iterable | None = None,
    ) -> DataFrame:
        """Read the current state of the table, or its state prior to version ``before``.

        ``only`` filters to the keys in that DataFrame, joining on whichever key columns it has.
        ``within`` prunes to the given ``split_by`` values; other partitions are never listed.
        """
        partition_versions = [
            self._folders(partition, before) for partition in self._parts(within)
        ]
        paths = [path for versions in partition_versions for _, path in versions]
        if (
            paths
            and self.cluster_by
            and only is not None
            and self.cluster_by in only.columns
        ):
            key_cols = [
                F.col(key).cast(self.schema[key].dataType)
                for key in self.keys
                if key in only.columns
            ]
            paths = key_ranges.find_candidate_files(
                only.select(*key_cols), paths, self.cluster_by, self.keys
            )
        if not paths:
            return create_empty_df(self.spark, self.schema)
        df = self.spark.read.schema(
            concat_schemas(self.schema, columns(version=BIGINT))
        ).parquet(*paths)
        if only is not None:
            join_keys = [key for key in self.keys if key in only.columns]
            df = join_summary(
                df, only.select(*join_keys).distinct(), join_keys, "left_semi"
            )
        if max(map(len, partition_versions)) > 1:
            # Filtering on a rank would make Spark sort each entire input split before the shuffle.
            latest_version = F.max("version").over(Window.partitionBy(*self.keys))
            df = df.withColumn("newest", latest_version).filter("version = newest")
        return df.select(*self.schema.names)

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Upsert ``df``, replacing all existing rows with matching keys.

        Streaming jobs pass the batch ID as ``version``, so a replayed batch writes only what is missing.
        """
        version = self.version() + 1 if version is None else version
        if self.split_by:
            partition_filters = [[value] for value in self._write_parts(df, version)]
        elif version > self.version():
            self._write_once(
                self._numbered(df, version), f"{self.path}/{version:012d}-changes"
            )
            partition_filters = [None]
        else:
            return
        for within in partition_filters:
            (partition_path,) = self._parts(within)
            if len(self._folders(partition_path)) > self.compact_every:
                self._write_once(
                    self._numbered(self.read(within=within), version),
                    f"{partition_path}/{version:012d}-full",
                )

    def _write_once(self, df: DataFrame, path: str) -> None:
        if table_exists(self.spark, path):
            return
        with replacing(self.spark, path) as staging_path:
            if self.cluster_by:
                key_ranges.write_indexed(df, staging_path, self.cluster_by, self.keys)
            else:
                df.write.parquet(staging_path)

    def _write_parts(self, df: DataFrame, version: int) -> list[str]:
        """Write a version to each partition present in ``df`` in a single pass, and return the partition values."""
        fs = FileSystemClient(self.spark, self.path)
        versioned_df = self._numbered(df, version).withColumn(
            "part", F.col(self.split_by)
        )
        with fs.scratch(self.path) as temp_dir:
            staged_partitions = stage_partitions(
                versioned_df, fs, f"{temp_dir}/rows", ["part"]
            )
            values = [name.removeprefix("part=") for name in staged_partitions]
            for value, partition_path in zip(values, self._parts(values)):
                if not fs.exists(target := f"{partition_path}/{version:012d}-changes"):
                    fs.move(f"{temp_dir}/rows/part={value}", target)
        return values

    def _numbered(self, df: DataFrame, version: int) -> DataFrame:
        return df.selectExpr(*self.schema.names, f"bigint({version}) AS version")

    def _parts(self, within: Iterable | None = None) -> list[str]:
        if not self.split_by:
            return [self.path]
        if within is not None:
            return [f"{self.path}/{self.split_by}-{value}" for value in within]
        names = FileSystemClient(self.spark, self.path).children(self.path)
        return [
            f"{self.path}/{name}"
            for name in names
            if name.startswith(f"{self.split_by}-")
        ]

    def _folders(
        self, partition_path: str, before: int | None = None
    ) -> list[tuple[int, str]]:
        """Return a partition's latest snapshot and subsequent changes as (version, path) pairs."""
        active_versions = []
        for name in FileSystemClient(self.spark, partition_path).children(
            partition_path
        ):
            if (match := _VERSION_FOLDER_PATTERN.fullmatch(name)) and (
                before is None or int(match[1]) < before
            ):
                if match[2] == "full":
                    active_versions.clear()
                active_versions.append((int(match[1]), f"{partition_path}/{name}"))
        return active_versions
