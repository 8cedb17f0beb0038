"""Exactly-once appends of named loads to an existing, externally owned catalog table.

The table is never recreated and its owner's files are never modified. Each load is first staged in full
as a numbered journal entry under the table's directory, where it is hidden from readers::

    _loads/<load>/000002/entry.json     the checksum of the load's offers, and its file list
    _loads/<load>/000002/day=.../...    the load's files that are not currently in the table

Each file is then moved to the catalog location of its date partition, and new partitions are committed
by registering them in the catalog. A file is always either in the journal or in the table, so an
interrupted load is resumed by moving the remaining files. If a load's offers have changed, it gets a new
entry, and the previous entry's files are moved back to the journal first.

New partitions appear atomically; in existing ones, a load appears file by file. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwatch.functions.times import utc_day
from shelfwatch.operators.relational import checksum
from shelfwatch.sinks.catalog import describe_table, is_unmanaged_table, to_sql_literal
from shelfwatch.sinks.folders import FileSystemClient
from shelfwatch.sinks.tables import stage_partitions
from shelfwatch.sources.schemas import DATE, OFFER_SCHEMA
from shelfwatch.sources.tables import check_schema

_LOAD_MARKER = "shelfwatch_load"
_LOADED_FILE_PATTERN = r"\A(.+)-[0-9]{6}-part-"


class IncompatibleTableError(ValueError):
    """Raised when offers can't be appended to a table, or not with exactly-once semantics."""


@dataclass(frozen=True)
class _LoadVersion:
    """One version of a load. ``files`` are relative to ``folder`` and prefixed with their partition directory."""

    folder: str
    checksum: str | None
    files: list[str]

    def name_in_table(self, file: str) -> str:
        return "-".join([*self.folder.split("/")[-2:], posixpath.basename(file)])


@dataclass(frozen=True)
class OfferTable:
    """A Parquet table with the ten offer columns in any order. Extra columns and date partitioning are optional."""

    spark: SparkSession
    name: str
    location: str
    schema: StructType
    day_column: str | None

    @classmethod
    def open(cls, spark: SparkSession, name: str) -> OfferTable:
        """Look up and validate the table, raising ``IncompatibleTableError`` with all errors found."""
        if not spark.catalog.tableExists(name):
            raise IncompatibleTableError(f"there is no table {name}")
        metadata = describe_table(spark, name)
        schema = spark.table(name).schema
        if (
            metadata.get("provider", "").lower() != "parquet"
            or "num_buckets" in metadata
        ):
            raise IncompatibleTableError(
                f"{name} is not a Parquet table without buckets"
            )
        # Unlike the DataFrame schema, DESCRIBE TABLE distinguishes CHAR/VARCHAR from STRING.
        column_rows = spark.sql("DESCRIBE TABLE IDENTIFIER(?)", [name]).collect()[
            : len(schema)
        ]
        column_types = {row.col_name.lower(): row.data_type for row in column_rows}
        errors = []
        for field in OFFER_SCHEMA:
            if (
                actual_type := column_types.get(field.name, "missing")
            ) != field.dataType.simpleString():
                errors.append(
                    f"{field.name} is {actual_type}, expected {field.dataType.simpleString()}"
                )
        partition_cols = metadata.get("partition_columns", [])
        if [schema[column].dataType for column in partition_cols] not in ([], [DATE]):
            errors.append(
                f"it is partitioned by {', '.join(partition_cols)}, not by one date"
            )
        if errors:
            raise IncompatibleTableError(f"{name}: {'; '.join(errors)}")
        return cls(
            spark, name, metadata["location"], schema, next(iter(partition_cols), None)
        )

    @classmethod
    def if_made_elsewhere(
        cls, spark: SparkSession, name: str | None
    ) -> OfferTable | None:
        """Open ``name`` if it is externally owned, or return None if the job should manage its own table."""
        return cls.open(spark, name) if is_unmanaged_table(spark, name) else None

    def read(self) -> DataFrame:
        """Read the ten offer columns and each row's source ``load``, which is null for the owner's files."""
        load = F.nullif(
            F.regexp_extract("_metadata.file_name", _LOADED_FILE_PATTERN, 1), F.lit("")
        )
        return self.spark.table(self.name).select(
            *OFFER_SCHEMA.names, load.alias("load")
        )

    def append(
        self, offers_df: DataFrame, loads: Collection[str], gather: bool = True
    ) -> list[str]:
        """Idempotently write each of ``loads``, using the rows of ``offers_df`` with that ``load`` value.

        Load names consist of letters, digits, - and _. The partition value is the UTC date of ``timestamp``,
        and any extra table columns are set to null. Returns the names of new or changed loads.
        Rebalancing (``gather``) is unnecessary if the offers are scanned from files that each hold one load.
        """
        check_schema(offers_df, OFFER_SCHEMA, "offers")
        fs = FileSystemClient(self.spark, self.location)
        offers_df = offers_df.filter(F.col("load").isin(list(loads)))
        checksums = dict(
            offers_df.groupBy("load").agg(checksum(*OFFER_SCHEMA.names)).collect()
        )
        journal = {load: self._entries(fs, load) for load in sorted(loads)}
        latest = {load: entries[-1] for load, entries in journal.items() if entries}
        changed_loads = [
            load
            for load in journal
            if checksums.get(load)
            != (latest[load].checksum if load in latest else None)
        ]
        self._require_intact(
            fs, [latest[load] for load in changed_loads if load in latest]
        )
        if changed_loads:
            with fs.scratch(self.location) as temp_dir:
                staged_files = self._stage(
                    offers_df.filter(F.col("load").isin(changed_loads)),
                    fs,
                    f"{temp_dir}/rows",
                    gather,
                )
                for load in changed_loads:
                    staging_path, version = (
                        f"{temp_dir}/rows/{_LOAD_MARKER}={load}",
                        len(journal[load]) + 1,
                    )
                    metadata = {
                        "checksum": checksums.get(load),
                        "files": staged_files.get(load, []),
                    }
                    journal[load].append(
                        entry := _LoadVersion(
                            f"{self.location}/_loads/{load}/{version:06d}", **metadata
                        )
                    )
                    fs.write_text(f"{staging_path}/entry.json", json.dumps(metadata))
                    fs.move(staging_path, entry.folder)
        self._settle(fs, [entries for entries in journal.values() if entries])
        return changed_loads

    def _entries(self, fs: FileSystemClient, load: str) -> list[_LoadVersion]:
        load_dir = f"{self.location}/_loads/{load}"
        version_paths = (f"{load_dir}/{version}" for version in fs.children(load_dir))
        return [
            _LoadVersion(path, **json.loads(fs.read_text(f"{path}/entry.json")))
            for path in version_paths
        ]

    def _stage(
        self, offers_df: DataFrame, fs: FileSystemClient, path: str, gather: bool
    ) -> dict[str, list[str]]:
        """Stage all loads with the table's schema in a single pass, and return the file paths for each load."""
        day = F.coalesce(
            utc_day("timestamp"),
            F.raise_error("an offer without a timestamp has no day"),
        )
        exprs = {name: F.col(name) for name in OFFER_SCHEMA.names} | {
            (self.day_column or "").lower(): day
        }
        aligned_cols = (
            exprs.get(f.name.lower(), F.lit(None)).cast(f.dataType).alias(f.name)
            for f in self.schema
        )
        aligned_df = offers_df.select(F.col("load").alias(_LOAD_MARKER), *aligned_cols)
        staged_files = {}
        for folder in stage_partitions(
            aligned_df,
            fs,
            path,
            [_LOAD_MARKER, *filter(None, [self.day_column])],
            gather,
        ):
            load, _, partition = folder.removeprefix(f"{_LOAD_MARKER}=").partition("/")
            names = (
                name
                for name in fs.children(f"{path}/{folder}")
                if name.endswith(".parquet")
            )
            staged_files.setdefault(load, []).extend(
                posixpath.join(partition, name) for name in names
            )
        return staged_files

    def _places(
        self, entries: Collection[_LoadVersion]
    ) -> tuple[dict[str, str], set[str]]:
        """Return the partition locations for ``entries``, and the partitions not yet registered in the catalog."""
        if not self.day_column or not entries:
            return {"": self.location}, set()
        required = {
            posixpath.dirname(file) for entry in entries for file in entry.files
        }
        registered = required & {
            name
            for (name,) in self.spark.sql(
                "SHOW PARTITIONS IDENTIFIER(?)", [self.name]
            ).collect()
        }
        locations = {
            partition: f"{self.location}/{partition}" for partition in required
        }
        locations |= {
            partition: describe_table(
                self.spark, self.name, _build_partition_clause(partition)
            )["location"]
            for partition in registered
        }
        return locations, required - registered

    def _require_intact(
        self, fs: FileSystemClient, entries: Collection[_LoadVersion]
    ) -> None:
        """Raise if any file of ``entries`` is missing from both the table and the journal.

        Rows the owner has rewritten into other files can't be rolled back, so replacing their load would duplicate them.
        """
        locations, _ = self._places(entries)
        for entry in entries:
            for file in entry.files:
                published_path = (
                    f"{locations[posixpath.dirname(file)]}/{entry.name_in_table(file)}"
                )
                if not fs.exists(published_path) and not fs.exists(
                    f"{entry.folder}/{file}"
                ):
                    raise IncompatibleTableError(
                        f"{published_path} is gone, so its load can't be replaced"
                    )

    def _settle(
        self, fs: FileSystemClient, journal: Collection[list[_LoadVersion]]
    ) -> None:
        """Roll back each load's older entries, then publish its latest entry and register new partitions."""
        locations, unregistered = self._places(
            [entry for entries in journal for entry in entries]
        )
        for entries in journal:
            for entry in entries:
                for file in entry.files:
                    paths = (
                        f"{entry.folder}/{file}",
                        f"{locations[posixpath.dirname(file)]}/{entry.name_in_table(file)}",
                    )
                    source, target = paths if entry is entries[-1] else reversed(paths)
                    if fs.exists(source):
                        fs.move(source, target)
        if new_partitions := [
            partition
            for partition in sorted(unregistered)
            if fs.exists(locations[partition])
        ]:
            clauses = " ".join(
                f"{_build_partition_clause(partition)} LOCATION {to_sql_literal(locations[partition])}"
                for partition in new_partitions
            )
            self.spark.sql(
                f"ALTER TABLE IDENTIFIER(?) ADD IF NOT EXISTS {clauses}", [self.name]
            )
        self.spark.catalog.refreshTable(self.name)


def _build_partition_clause(partition: str) -> str:
    column, _, day = partition.rpartition("=")
    return f"PARTITION (`{column}` = {to_sql_literal(day)})"
