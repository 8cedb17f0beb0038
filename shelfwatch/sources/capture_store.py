"""Stores page captures in a read-optimized catalog table.

The table is partitioned by run, and bucketed and sorted by URL, so all captures of a URL share a bucket
across runs. The HTML is shuffled once, on write. Finding a URL's latest capture or comparing its runs
then needs no shuffle, and a filter on one URL is pruned to a single bucket.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.operators.captures import filter_by_runs, collect_run_ids
from shelfwatch.sinks.catalog import to_sql_literal
from shelfwatch.sinks.folders import FileSystemClient, materialize, work_folder
from shelfwatch.sources.schemas import TABLE_SCHEMAS

CAPTURE_SCHEMA = TABLE_SCHEMAS["page_captures"]


@dataclass(frozen=True)
class CaptureStore:
    """A bucketed table of deduplicated captures, registered in the catalog as ``name``."""

    spark: SparkSession
    name: str
    buckets: int

    @classmethod
    def open(
        cls, spark: SparkSession, name: str, path: str, buckets: int | None = None
    ) -> CaptureStore:
        """Create or open the store at ``path`` and register it in the catalog as ``name``.

        Reads use one task per bucket. ``buckets`` sets the bucket count of a new store and defaults to the
        session's shuffle partition count. It is saved with the data, which can't be read with any other count.
        """
        fs = FileSystemClient(spark, path)
        bucket_count_path = f"{path}/_buckets"
        if not fs.exists(bucket_count_path):
            fs.write_text(
                bucket_count_path,
                str(buckets or spark.conf.get("spark.sql.shuffle.partitions")),
            )
        stored_buckets = int(fs.read_text(bucket_count_path))
        if buckets not in (None, stored_buckets):
            raise ValueError(
                f"the store at {path} has {stored_buckets} buckets, not {buckets}"
            )
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS IDENTIFIER(?) ({CAPTURE_SCHEMA.toDDL()}) USING parquet PARTITIONED BY (run_id)
                CLUSTERED BY (url) SORTED BY (url, fetched_at, capture_id) INTO {stored_buckets} BUCKETS
                LOCATION {to_sql_literal(fs.qualified(path))}""",
            [name],
        )
        # This also recovers partitions that an interrupted job wrote but never registered in the catalog.
        spark.catalog.recoverPartitions(name)
        spark.catalog.refreshTable(name)
        return cls(spark, name, stored_buckets)

    def read(self) -> DataFrame:
        """Return all captures in the ``page_captures`` schema."""
        return self.spark.table(self.name).select(*CAPTURE_SCHEMA.names)

    def add(self, captures: DataFrame) -> None:
        """Append the captures that are not yet stored. Idempotent, so it is safe to retry after an interruption.

        Existing runs are compared by ID only, and only those with late-arriving captures are read in full.
        """
        partitions = self.spark.sql(
            "SHOW PARTITIONS IDENTIFIER(?)", [self.name]
        ).collect()
        existing_runs = {
            int(partition.removeprefix("run_id=")) for (partition,) in partitions
        }
        incoming_runs = collect_run_ids(captures)
        with work_folder(self.spark) as work_dir:
            new_df = filter_by_runs(
                captures, [run for run in incoming_runs if run not in existing_runs]
            )
            if overlapping_runs := [
                run for run in incoming_runs if run in existing_runs
            ]:
                incoming_ids, existing_ids = (
                    filter_by_runs(df, overlapping_runs).select("run_id", "capture_id")
                    for df in (captures, self.read())
                )
                late_ids = materialize(incoming_ids.subtract(existing_ids), work_dir)
                new_df = new_df.unionByName(
                    filter_by_runs(captures, collect_run_ids(late_ids)).join(
                        late_ids, "capture_id", "left_semi"
                    )
                )
            # One task per bucket writes one file per run and bucket, and deduplication needs no extra shuffle.
            row_number = F.row_number().over(
                Window.partitionBy("url", "capture_id").orderBy("capture_id")
            )
            deduped_df = (
                new_df.repartition(self.buckets, "url")
                .withColumn("copy_no", row_number)
                .filter("copy_no = 1")
            )
            deduped_df.select(*self.spark.table(self.name).columns).write.insertInto(
                self.name
            )
