"""Resolve and register job output tables in the session catalog."""

from __future__ import annotations

import hashlib
import json
import posixpath

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from shelfwatch.sinks.folders import FileSystemClient, resolve_output_folder


def describe_table(spark: SparkSession, table: str, partition: str = "") -> dict:
    """Return the catalog metadata for a table, or for the partition given by a PARTITION clause."""
    (row,) = spark.sql(
        f"DESCRIBE TABLE EXTENDED IDENTIFIER(?) {partition} AS JSON", [table]
    ).collect()
    return json.loads(row[0])


def to_sql_literal(text: str) -> str:
    """Quote ``text`` as a SQL string literal, for clauses that don't support parameter markers."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_unmanaged_table(spark: SparkSession, table: str | None) -> bool:
    """Return whether ``table`` exists but lacks the ``recursiveFileLookup`` option that ``publish`` sets."""
    if not table or not spark.catalog.tableExists(table):
        return False
    return "recursivefilelookup" not in map(
        str.lower, describe_table(spark, table).get("storage_properties", ())
    )


def destination(
    spark: SparkSession, table: str | None, output_dir: str | None, subdir: str
) -> tuple[str, str]:
    """Resolve a job's destination table name and the output folder that stores it under ``subdir``.

    An existing table resolves to its own folder. If no name is given, one is derived from the folder.
    A table stored at any other location is rejected, so it is never written to.
    """
    if table and spark.catalog.tableExists(table):
        location = describe_table(spark, table).get("location", "")
        folder = output_dir.rstrip("/") if output_dir else posixpath.dirname(location)
        if (
            not folder
            or FileSystemClient(spark, folder).qualified(f"{folder}/{subdir}")
            != location
        ):
            raise ValueError(
                f"the table {table} exists, but is not the {subdir} of this job's output folder"
            )
        return table, folder
    folder = resolve_output_folder(spark, output_dir, subdir)
    return (
        table or f"{subdir}_{hashlib.sha256(folder.encode()).hexdigest()[:16]}",
        folder,
    )


def publish(spark: SparkSession, table: str, path: str, schema: StructType) -> None:
    """Create or refresh an external table over all Parquet files under ``path``. Dropping it keeps the files.

    For a qualified name such as ``prices.offers``, the database is created if it doesn't exist.
    """
    if not spark.catalog.tableExists(table):
        fs = FileSystemClient(spark, path)
        fs.create_folder(path)
        if database := table.rpartition(".")[0]:
            spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [database])
        spark.catalog.createTable(
            table, fs.qualified(path), "parquet", schema, recursiveFileLookup="true"
        )
    spark.catalog.refreshTable(table)
