"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwatch.llm.arrays import release_memory, chunk_texts
from shelfwatch.operators.relational import join_summary
from shelfwatch.sinks.folders import materialize, resolve_output_folder, work_folder

# A word is a run of non-whitespace characters. Java regexes only treat ASCII whitespace as whitespace.
WORD_PATTERN = r"\S+"

SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Spark's default batch sizes suit short rows. With a full document per row they use hundreds of megabytes per task.
BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": 3 << 20,
    "spark.sql.parquet.columnarReaderBatchSize": 256,
    "parquet.block.size": 32 << 20,
}

MaterializeFn = Callable[[DataFrame], DataFrame]

_defaults_lock = threading.Lock()
_defaults_in_use = Counter()


def word_count(text_col: str | Column) -> Column:
    """Return the number of words, or 0 for null.

    Counts separators, because matching the words themselves allocates several objects per word.
    """
    normalized = F.regexp_replace(
        F.concat_ws("", F.lit(" "), text_col, F.lit(" ")), r"\s\s+|[\t-\r]", " "
    )
    return (
        F.octet_length(normalized)
        - F.octet_length(F.replace(normalized, F.lit(" ")))
        - 1
    ).cast("bigint")


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns of the same name."""
    temp_col = f"_{uuid.uuid4().hex}"
    df = df.withColumn(temp_col, struct_col)
    return df.withColumns(
        {field: df[temp_col][field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def ddl_to_arrow_schema(schema_ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def with_text_features(
    df: DataFrame,
    text_col: str,
    compute_fn: Callable[[pa.Array], Sequence],
    schema_ddl: str,
    chunk_bytes: int,
) -> DataFrame:
    """Add the ``schema_ddl`` columns by applying ``compute_fn`` to text chunks of about ``chunk_bytes``, without a shuffle."""
    schema = ddl_to_arrow_schema(schema_ddl)

    def compute_batch(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(list(compute_fn(texts[chunk])), schema=schema)
            for chunk in chunk_texts(texts, chunk_bytes)
        ]
        # Workers outlive the job, and Arrow's memory pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()
        return pa.concat_batches(batches).to_struct_array()

    # Declared non-deterministic so that a filter on the result doesn't make Spark compute it twice.
    return with_struct_fields(
        df,
        F.arrow_udf(compute_batch, schema_ddl).asNondeterministic()(
            F.col(text_col).cast("string")
        ),
    )


def map_text_chunks(
    df: DataFrame,
    compute_fn: Callable[[pa.RecordBatch], Sequence],
    schema_ddl: str,
    chunk_bytes: int,
) -> DataFrame:
    """Map ``compute_fn`` over chunks of rows, each holding about ``chunk_bytes`` of ``text``."""
    schema = ddl_to_arrow_schema(schema_ddl)

    def compute_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_texts(batch["text"], chunk_bytes):
                yield pa.record_batch(list(compute_fn(batch[chunk])), schema=schema)
            pa.default_memory_pool().release_unused()
        # Free executor memory for the shuffle that follows, during which this worker is idle.
        release_memory()

    return df.mapInArrow(compute_batches, schema_ddl)


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Apply any ``settings`` not already set on the session, and unset them when the last context using them exits."""
    with _defaults_lock:
        managed_keys = [
            key
            for key in settings
            if _defaults_in_use[id(spark), key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            _defaults_in_use[id(spark), key] += 1
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _defaults_lock:
            for key in managed_keys:
                _defaults_in_use[id(spark), key] -= 1
                if not _defaults_in_use[id(spark), key]:
                    spark.conf.unset(key)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[MaterializeFn]:
    """Yield a function that materializes a DataFrame in the shared folder until the context exits.

    A materialized table survives executor loss and is never recomputed, so within the context Spark
    is configured to clean up each step's shuffle files as soon as the step finishes.
    """
    with session_defaults(spark, SHUFFLE_CLEANUP_SETTINGS), work_folder(
        spark
    ) as work_dir:
        yield lambda df: materialize(df, work_dir)


def materialize_shared(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as a table in the shared folder that outlives any workspace."""
    return materialize(df, resolve_output_folder(df.sparkSession, None, label))


def with_prefix_sum(
    df: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    amount: Column,
    materialize_fn: MaterializeFn,
) -> DataFrame:
    """Add a ``before`` column with the sum of ``amount`` over the preceding rows in each group.

    Scales to groups of any size: each is range-partitioned, and only its partition totals go to a single task.
    """
    partitioned_df = materialize_fn(
        df.repartitionByRange(group_col, *order_cols).withColumn(
            "_range", F.spark_partition_id()
        )
    )

    def sum_preceding(
        value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum(value).over(window) - value

    totals_df = partitioned_df.groupBy(group_col, "_range").agg(
        F.sum(amount).alias("total")
    )
    offsets_df = materialize_fn(
        totals_df.select(
            group_col,
            "_range",
            sum_preceding(F.col("total"), [group_col], ["_range"]).alias("before"),
        )
    )
    joined_df = join_summary(partitioned_df, offsets_df, [group_col, "_range"])
    return joined_df.withColumn(
        "before",
        F.col("before") + sum_preceding(amount, [group_col, "_range"], order_cols),
    ).drop("_range")
