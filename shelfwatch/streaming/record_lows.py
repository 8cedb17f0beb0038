"""Streaming alerts for prices that set a new record low for their product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.operators.series import SERIES_KEY, priced
from shelfwatch.sinks.folders import resolve_output_folder
from shelfwatch.sources.schemas import DOUBLE, STRING, TIMESTAMP, columns
from shelfwatch.sources.tables import read_table
from shelfwatch.streaming.job import StreamJob

RECORD_LOW_SCHEMA = columns(
    store=STRING,
    product=STRING,
    price_currency=STRING,
    timestamp=TIMESTAMP,
    price=DOUBLE,
    previous_low=DOUBLE,
)


class RecordLows(StreamJob):
    """Tracks the record lows of each price series, ordered by event time rather than arrival time.

    A late offer can invalidate existing record lows but never turns a previously discarded offer
    into one, so the record lows are the only state required.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.lows = self.table(
            "lows", RECORD_LOW_SCHEMA, SERIES_KEY, cluster_by="store"
        )

    def condense(self, batch: DataFrame) -> DataFrame:
        """Keep the earliest observation of each price per series, since only that one can be a record low."""
        return (
            priced(batch)
            .groupBy(*SERIES_KEY, "price")
            .agg(F.min("timestamp").alias("timestamp"))
        )

    def merge(self, changes: DataFrame, version: int) -> None:
        series_window = Window.partitionBy(*SERIES_KEY)
        preceding_window = series_window.orderBy(
            "timestamp", "price", "arriving"
        ).rowsBetween(Window.unboundedPreceding, -1)
        stored = (
            self.lows.read(only=changes)
            .drop("previous_low")
            .withColumn("arriving", F.lit(False))
        )
        record_lows = (
            stored.unionByName(changes.withColumn("arriving", F.lit(True)))
            .withColumn("previous_low", F.min("price").over(preceding_window))
            .filter("previous_low IS NULL OR price < previous_low")
        )
        self.lows.upsert(
            record_lows.withColumn(
                "changed", F.max("arriving").over(series_window)
            ).filter("changed"),
            version,
        )

    def result(self) -> DataFrame:
        return self.lows.read().filter("previous_low IS NOT NULL")


def stream_record_lows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the offer history through ``RecordLows``."""
    offers = read_table(spark, data_dir, "offer_history").select(
        *SERIES_KEY, "price", "timestamp"
    )
    job = RecordLows(spark, resolve_output_folder(spark, output_dir, "record_lows"))
    return job.replay(offers, "timestamp", offers.columns)
