"""Versioned, atomically published releases of CSV files, with one file per store and day.

    manifest-000002.jsonl                      one line per file: path, bytes, store, day, records, checksum
    files-<id>/<task>/Casa Sur_03042024.csv    immutable data file

The highest-numbered manifest defines the current release. Adding it is the only step that changes what readers
see, so no directory rename is needed. Files with unchanged records are reused rather than rewritten. After the
commit, unreferenced files are archived to ``_replaced`` next to the destination, so a reader still on the old
release fails instead of mixing versions. Concurrent writers are not supported.

Users open these files in spreadsheets and sometimes overwrite or move them. An audit detects every file whose
records no longer match the manifest, so the next release can rewrite only those files.
"""

from __future__ import annotations

import posixpath
import re
import threading
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.times import utc_day
from shelfwatch.operators.relational import checksum, join_summary
from shelfwatch.sinks import csv_export
from shelfwatch.sinks.file_writers import FILES_PREFIX, ReleaseSource
from shelfwatch.sinks.folders import FileSystemClient, to_arrow_uri, materialize
from shelfwatch.sinks.tables import new_archive_path, create_empty_df
from shelfwatch.sources.csv_ranges import RANGE_BYTES
from shelfwatch.sources.schemas import BIGINT, DATE, STRING, columns

MANIFEST_SCHEMA = columns(
    path=STRING, bytes=BIGINT, store=STRING, day=DATE, records=BIGINT, checksum=STRING
)

# Spark rejects one of the calls if two threads register a data source concurrently.
_registration_lock = threading.Lock()

_FILE_KEY = ["store", "day"]
_MANIFEST_NAME = "manifest-{:06d}.jsonl"
_CHANGE_TYPE_SQL = """CASE WHEN path IS NULL THEN 'added' WHEN checksum IS NULL THEN 'removed'
                  WHEN checksum = checksum_before THEN 'kept' ELSE 'replaced' END"""
_FILE_STATE_SQL = """CASE WHEN bytes IS NULL THEN 'unlisted' WHEN bytes_found IS NULL THEN 'missing'
                 WHEN has_header AND checksum = checksum_found THEN 'intact' ELSE 'altered' END"""


@dataclass(frozen=True)
class ReleaseStore:
    """Publishes, reads and audits the releases in one destination directory."""

    spark: SparkSession
    folder: str

    def number(self) -> int:
        """Return the current release number, or 0 if nothing has been published."""
        return max(self._numbers(), default=0)

    def manifest(self) -> DataFrame:
        """Read the manifest of the current release, with one row per file."""
        if not (version := self.number()):
            return create_empty_df(self.spark, MANIFEST_SCHEMA)
        return self.spark.read.json(
            f"{self.folder}/{_MANIFEST_NAME.format(version)}",
            MANIFEST_SCHEMA,
            mode="FAILFAST",
        )

    def read(self) -> DataFrame:
        """Read the offers in the current release, along with their ``file_name``."""
        return csv_export.read_exported_files(
            self.manifest().select("path", "bytes"), self.folder
        )

    def audit(self, work_dir: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
        """Fully read each file in the manifest and validate its header and records, ignoring record order.

        Returns one row per ``path``, materialized in ``work_dir``, with ``store``, ``day``, ``records``,
        ``records_found`` and ``state``: 'intact', 'altered', 'missing', or 'unlisted' for an orphan file.
        """
        existing_df = self._present().withColumnRenamed("bytes", "bytes_found")
        files_df = materialize(
            self.manifest().join(existing_df, "path", "full"), work_dir
        )
        readable_df = files_df.filter(
            "bytes IS NOT NULL AND bytes_found > 0"
        ).selectExpr("path", "bytes_found AS bytes")
        repartitioned_df = readable_df.repartition(
            self.spark.sparkContext.defaultParallelism
        )
        file_stats = csv_export.read_raw_records(
            repartitioned_df, self.folder, range_bytes
        ).groupBy("path", "has_header")
        file_stats = file_stats.agg(
            F.count("*").alias("records_found"),
            checksum("text").alias("checksum_found"),
        )
        audit_df = (
            files_df.join(file_stats, "path", "left")
            .fillna(0, ["records_found"])
            .withColumn("state", F.expr(_FILE_STATE_SQL))
        )
        return materialize(
            audit_df.select("path", *_FILE_KEY, "records", "records_found", "state"),
            work_dir,
        )

    def publish(
        self, offers_df: DataFrame, work_dir: str, damaged_df: DataFrame | None = None
    ) -> DataFrame:
        """Publish the already materialized ``offers_df`` as a new release, unless it matches the current one.

        Returns one row per ``store`` and ``day`` in either release, materialized in ``work_dir``, with ``change``
        ('added', 'removed', 'kept' or 'replaced') and the old and new record counts, ``offers_before`` and ``offers``.
        Files whose ``path`` is in ``damaged_df`` are rewritten even if their records haven't changed.
        """
        store = F.coalesce("store", F.lit("")).alias("store")
        day = utc_day("timestamp").alias("day")
        lines_df = offers_df.select(
            store, day, csv_export.format_csv_record().alias("text")
        )
        stats_df = lines_df.groupBy(*_FILE_KEY).agg(
            F.count("*").alias("records"), checksum("text").alias("checksum")
        )
        version = self.number()
        renames = {"records": "records_before", "checksum": "checksum_before"}
        manifest_df = self.manifest()
        if damaged_df is not None:
            manifest_df = manifest_df.join(
                damaged_df.selectExpr("path", "true AS damaged"), "path", "left"
            )
            manifest_df = manifest_df.withColumn(
                "checksum", F.expr("if(damaged, NULL, checksum)")
            ).drop("damaged")
        diff_df = stats_df.join(
            manifest_df.withColumnsRenamed(renames), _FILE_KEY, "full"
        )
        files_df = materialize(
            diff_df.withColumn("change", F.expr(_CHANGE_TYPE_SQL)), work_dir
        )
        if not version or not files_df.filter("change != 'kept'").isEmpty():
            self._commit(
                lines_df, files_df.filter("change != 'removed'"), version + 1, work_dir
            )
        self._move_out_unlisted()
        count_exprs = (
            "coalesce(records_before, 0) AS offers_before",
            "coalesce(records, 0) AS offers",
        )
        return files_df.selectExpr(*_FILE_KEY, "change", *count_exprs)

    def _numbers(self) -> list[int]:
        names = FileSystemClient(self.spark, self.folder).children(self.folder)
        return sorted(
            int(match[1])
            for name in names
            if (match := re.fullmatch(r"manifest-([0-9]+)\.jsonl", name))
        )

    def _commit(
        self, lines_df: DataFrame, files_df: DataFrame, version: int, work_dir: str
    ) -> None:
        FileSystemClient(self.spark, self.folder).create_folder(self.folder)
        name_cols = csv_export.build_dated_file_name()
        spool_uri = to_arrow_uri(self.spark, work_dir)
        changed_df = join_summary(
            lines_df, files_df.filter("change != 'kept'"), _FILE_KEY, "left_semi"
        )
        manifest_df = files_df.select(
            *name_cols,
            F.expr("if(change = 'kept', path, NULL) AS path"),
            "bytes",
            F.to_json(F.struct(*_FILE_KEY, "records", "checksum")).alias("about"),
        )
        chunks_df = manifest_df.join(
            csv_export.write_spool_files(
                changed_df.select(*name_cols, "text"), spool_uri
            ),
            ["stem", "suffix"],
            "left",
        )
        with _registration_lock:
            self.spark.dataSource.register(ReleaseSource)
        csv_export.in_file_order(chunks_df).write.format(ReleaseSource.name()).mode(
            "append"
        ).save(
            destination=to_arrow_uri(self.spark, self.folder),
            spools=spool_uri,
            manifest=_MANIFEST_NAME.format(version),
            header=csv_export.HEADER.decode(),
        )

    def _present(self) -> DataFrame:
        """Return the ``path`` and ``bytes`` of every file in the release data directories, listed on the executors."""
        root_uri = to_arrow_uri(self.spark, self.folder)

        def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(root_uri)
            for folder in (
                folder for batch in batches for folder in batch["path"].to_pylist()
            ):
                entries = fs.get_file_info(
                    FileSelector(f"{root}/{folder}", recursive=True)
                )
                sizes = {
                    posixpath.relpath(entry.path, root): entry.size
                    for entry in entries
                    if entry.is_file
                }
                arrays = [
                    pa.array(list(sizes), pa.string()),
                    pa.array(list(sizes.values()), pa.int64()),
                ]
                yield pa.record_batch(arrays, ["path", "bytes"])

        names = FileSystemClient(self.spark, self.folder).children(self.folder)
        data_dirs = pa.array(
            [name for name in names if name.startswith(FILES_PREFIX)], pa.string()
        )
        return self.spark.createDataFrame(pa.table({"path": data_dirs})).mapInArrow(
            list_files, MANIFEST_SCHEMA[:2]
        )

    def _move_out_unlisted(self) -> None:
        """Archive old manifests and any files that the current manifest doesn't reference.

        Using a file listing rather than the release diff also cleans up after a job that was killed while publishing.
        """
        fs = FileSystemClient(self.spark, self.folder)
        archive_path = new_archive_path(*posixpath.split(fs.qualified(self.folder)))
        source_uri = to_arrow_uri(self.spark, self.folder)
        target_uri = to_arrow_uri(self.spark, archive_path)

        def archive_files(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            (arrow_fs, root), (_, archive_root) = FileSystem.from_uri(
                source_uri
            ), FileSystem.from_uri(target_uri)
            for path in (
                path for batch in batches for path in batch["path"].to_pylist()
            ):
                if arrow_fs.get_file_info(f"{root}/{path}").type != FileType.NotFound:
                    arrow_fs.create_dir(posixpath.dirname(f"{archive_root}/{path}"))
                    arrow_fs.move(f"{root}/{path}", f"{archive_root}/{path}")
            yield from ()

        unlisted_df = self._present().join(self.manifest(), "path", "left_anti")
        # A single task lists all files of a release. Moving them is much slower, so repartition across all cores.
        unlisted_df = unlisted_df.repartition(
            self.spark.sparkContext.defaultParallelism
        )
        unlisted_df.mapInArrow(archive_files, "nothing string").write.format(
            "noop"
        ).mode("append").save()
        for name in map(_MANIFEST_NAME.format, self._numbers()[:-1]):
            fs.move(f"{self.folder}/{name}", f"{archive_path}/{name}")
