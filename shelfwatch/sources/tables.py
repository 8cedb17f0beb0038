"""Reads the input tables, each a Parquet file or folder named ``<table>.parquet``.

A manually maintained table may instead be ``<table>.json``, an array of objects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfwatch.sinks.folders import FileSystemClient
from shelfwatch.sources.schemas import TABLE_SCHEMAS

MANUALLY_MAINTAINED_TABLES = (
    "site_catalog",
    "cleaning_rules",
    "store_labels",
    "marketplace_sellers",
)


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def read_table(
    spark: SparkSession, data_dir: str, name: str, checked: bool = False
) -> DataFrame:
    """Read a table with its declared schema.

    With ``checked``, the schema is first validated against one Parquet footer, so that a missing or
    mistyped column fails fast instead of being read as null.
    """
    path = f"{data_dir.rstrip('/')}/{name}"
    reader = spark.read.schema(TABLE_SCHEMAS[name])
    if name in MANUALLY_MAINTAINED_TABLES and FileSystemClient(spark, path).exists(
        f"{path}.json"
    ):
        return reader.json(f"{path}.json", multiLine=True, mode="FAILFAST")
    if checked:
        check_schema(spark.read.parquet(f"{path}.parquet"), TABLE_SCHEMAS[name], name)
    return reader.parquet(f"{path}.parquet")


def check_schema(df: DataFrame, expected_schema: StructType, label: str) -> None:
    """Raise ``SchemaMismatchError`` unless ``df`` has every expected column with the expected type.

    An int is accepted for a bigint: Spark widens it losslessly and infers int for partition columns.
    """
    actual_types = dict(df.dtypes)
    mismatches = []
    for field in expected_schema:
        actual = actual_types.get(field.name, "missing")
        expected = field.dataType.simpleString()
        if actual != expected and (actual, expected) != ("int", "bigint"):
            mismatches.append(f"{field.name} is {actual}, expected {expected}")
    if mismatches:
        raise SchemaMismatchError(f"{label}: {'; '.join(mismatches)}")
