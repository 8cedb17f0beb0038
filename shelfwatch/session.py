"""SparkSession builders with settings tuned for these jobs.

Results do not depend on these settings or on the session time zone, so any session can be used.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # One shop can account for a third of a table, so split skewed join partitions even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # HTML compresses so well that even a small file is worth splitting across several tasks.
    "spark.sql.files.openCostInBytes": "128k",
    # Recording the call site of every Column makes building the extraction expressions several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Unlike the default type, this one has the min/max statistics that let scans skip data by date.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Each task keeps one writer open per output partition and falls back to sorting only above the writer limit.
# Small row groups bound the memory used by the open writers.
DIRECT_WRITE_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": "48",
    "parquet.block.size": str(8 << 20),
    "spark.sql.parquet.compression.codec": "zstd",
}


def build_session(
    name: str = "shelfwatch",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. ``settings`` extend and override the defaults."""
    builder = SparkSession.builder.appName(name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def build_direct_write_session(spark: SparkSession) -> SparkSession:
    """Clone ``spark`` into a session whose tasks write partitioned tables as they scan, without sorting.

    A separate session is needed because a write fails if these settings change while it is being planned.
    """
    write_session = spark.newSession()
    inherited_conf = write_session.conf.getAll
    for name, value in {**DIRECT_WRITE_SETTINGS, **spark.conf.getAll}.items():
        if inherited_conf.get(name) != value:
            write_session.conf.set(name, value)
    write_session.catalog.setCurrentDatabase(spark.catalog.currentDatabase())
    return write_session
