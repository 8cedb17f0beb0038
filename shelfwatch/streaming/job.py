"""Shared base for streaming jobs: runs the checkpointed query and replays stored tables through it.

No job sets a watermark on fetch time, because captures can arrive days late and must still be
processed. Results are written to keyed tables versioned by batch ID, so reprocessing a micro-batch
after a crash is idempotent.
"""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shelfwatch.operators.relational import join_summary, split_by_time
from shelfwatch.sinks.actions import run_concurrently
from shelfwatch.sinks.folders import FileSystemClient, materialize, work_folder
from shelfwatch.sinks.tables import replacing, write_once
from shelfwatch.sinks.upserts import KeyedTable


def read_file_stream(
    spark: SparkSession, folder: str, schema: StructType, **options: str
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder`` or its subfolders."""
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, **options)
        .parquet(folder)
    )


class StreamJob(ABC):
    """Base class for jobs that incrementally update the tables in ``folder`` from a stream."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def condense(self, batch: DataFrame) -> DataFrame:
        """Reduce a micro-batch to the changes that ``merge`` needs."""
        return batch

    @abstractmethod
    def merge(self, changes: DataFrame, version: int) -> None:
        """Merge a micro-batch's changes into the tables. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Resume from the checkpoint. Run indefinitely with ``trigger_interval``, otherwise until caught up."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.foreachBatch(self._handle)
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self.folder}/checkpoint"
        )

    def replay(
        self, df: DataFrame, arrival_col: str, keys: Sequence[str], num_batches: int = 3
    ) -> DataFrame:
        """Replay ``df`` through the stream in ``num_batches`` batches, ordered by ``arrival_col``.

        The query stops after each batch and restarts from its checkpoint, as a scheduled job
        would. A later replay resumes with the pending batches, then ingests the rows whose
        ``keys`` are not yet in the inbox folder.
        """
        fs = FileSystemClient(self.spark, self.folder)
        pending_dir = f"{self.folder}/waiting"
        inbox_dir = f"{self.folder}/inbox"
        if not (is_resuming := fs.exists(pending_dir)):
            with replacing(self.spark, pending_dir) as staging_dir:
                batches = enumerate(split_by_time(df, arrival_col, num_batches))
                run_concurrently(
                    self.spark,
                    *(
                        partial(batch.write.parquet, f"{staging_dir}/{n:06d}")
                        for n, batch in batches
                    ),
                )
        fs.create_folder(inbox_dir)
        stream = read_file_stream(self.spark, inbox_dir, df.schema)
        for name in fs.children(pending_dir):
            fs.move(f"{pending_dir}/{name}", f"{inbox_dir}/{name}")
            self.start(stream).awaitTermination()
        if is_resuming:
            self._deliver_missing(df, keys, inbox_dir)
            self.start(stream).awaitTermination()
        return self.result()

    def table(
        self, name: str, schema: StructType, keys: Sequence[str], **layout: str
    ) -> KeyedTable:
        """Return a keyed table in the job's folder. ``layout`` sets its partitioning or clustering."""
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, keys, **layout)

    def _deliver_missing(
        self, df: DataFrame, keys: Sequence[str], inbox_dir: str
    ) -> None:
        inbox_df = self.spark.read.schema(df.schema).parquet(
            inbox_dir, recursiveFileLookup=True
        )
        with work_folder(self.spark) as work_dir:
            missing_keys = materialize(
                df.select(*keys).subtract(inbox_df.select(*keys).distinct()), work_dir
            )
            if not missing_keys.isEmpty():
                write_once(
                    join_summary(df, missing_keys, keys, "left_semi"),
                    f"{inbox_dir}/late-{uuid.uuid4().hex}",
                )

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        # Materialize first so that the batch is read only once and the planner has size statistics.
        with work_folder(self.spark) as work_dir:
            self.merge(
                materialize(self.condense(batch), work_dir, self.spark), batch_id
            )
