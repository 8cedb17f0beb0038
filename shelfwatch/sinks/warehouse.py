"""The warehouse table: offers in the ten-column schema, appended one named load at a time."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators.relational import checksum
from shelfwatch.sinks.folders import FileSystemClient
from shelfwatch.sinks.tables import (
    table_exists,
    read_table_or_empty,
    replace_table,
    replacing,
    stage_partitions,
    write_once,
)
from shelfwatch.sources.schemas import OFFER_SCHEMA
from shelfwatch.sources.tables import check_schema

NUM_TIME_RANGES = 8


@dataclass(frozen=True)
class Warehouse:
    """A Parquet table partitioned by ``load``. Each load is committed atomically."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Return the offers from all loads."""
        return read_table_or_empty(self.spark, self.path, OFFER_SCHEMA)

    def loads(self) -> list[str]:
        """Return the names of the loads in the table."""
        folders = (
            FileSystemClient(self.spark, self.path).children(self.path)
            if table_exists(self.spark, self.path)
            else []
        )
        return [
            name.removeprefix("load=") for name in folders if name.startswith("load=")
        ]

    def load_path(self, load: str) -> str:
        """Return the partition path for ``load``."""
        return f"{self.path}/load={load}"

    def append(
        self, load: str, offers: DataFrame, provenance: Sequence[str] = ()
    ) -> None:
        """Write ``offers`` as the partition ``load``, unless it already exists.

        ``provenance`` columns are stored with the load but are not returned by ``read``.
        """
        check_schema(offers, OFFER_SCHEMA, f"load {load}")
        write_once(
            offers.select(*provenance, *OFFER_SCHEMA.names), self.load_path(load)
        )

    def append_by_time(self, load: str, offers: DataFrame) -> None:
        """Append a long history without a shuffle, limiting each file to one of ``NUM_TIME_RANGES`` time ranges."""
        check_schema(offers, OFFER_SCHEMA, f"load {load}")
        if table_exists(self.spark, self.load_path(load)):
            return
        fs = FileSystemClient(self.spark, self.path)
        seconds = F.unix_seconds("timestamp")
        min_ts, max_ts = (
            bound or 0
            for bound in offers.select(F.min(seconds), F.max(seconds)).first()
        )
        df = offers.select(
            *OFFER_SCHEMA.names,
            F.floor((seconds - min_ts) * NUM_TIME_RANGES / (max_ts - min_ts + 1)).alias(
                "span"
            ),
        )
        with replacing(self.spark, self.load_path(load)) as staging_dir, fs.scratch(
            self.path
        ) as temp_dir:
            fs.create_folder(staging_dir)
            for index, partition in enumerate(
                stage_partitions(df, fs, f"{temp_dir}/rows", ["span"], gather=False)
            ):
                for name in fs.children(f"{temp_dir}/rows/{partition}"):
                    fs.move(
                        f"{temp_dir}/rows/{partition}/{name}",
                        f"{staging_dir}/{index}-{name}",
                    )
            if not fs.children(staging_dir):
                offers.select(*OFFER_SCHEMA.names).write.mode("append").parquet(
                    staging_dir
                )

    def replace(
        self, load: str, offers: DataFrame, provenance: Sequence[str] = ()
    ) -> None:
        """Create or overwrite the partition ``load``, unless its rows are unchanged. Other loads are unaffected."""
        check_schema(offers, OFFER_SCHEMA, f"load {load}")
        df = offers.select(*provenance, *OFFER_SCHEMA.names)
        path = self.load_path(load)
        if table_exists(self.spark, path):
            existing_df = read_table_or_empty(self.spark, path, df.schema)
            checksum_expr = checksum(*df.columns)
            old_checksum, new_checksum = (
                existing_df.agg(checksum_expr).union(df.agg(checksum_expr)).collect()
            )
            if old_checksum == new_checksum:
                return
        replace_table(df, path)
