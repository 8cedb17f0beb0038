"""Price time series for individual products.

Only *priced* offers are used: those with a finite, positive price in pesos or dollars. A *series* is
keyed by store, product and currency. Its *close* on a UTC day is its latest offer that day.

``compute_daily_closes`` deduplicates offers to one row per series and day, partially in bounded chunks
before the shuffle and fully after it. A series is then bounded by the number of days, so window functions
over it are safe under any skew. Closes are shuffled as arrays, so the series key is sent once per year
instead of once per day, and are exploded only in the task that processes them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfwatch.functions.batches import (
    PACKED_BATCH_SCHEMA,
    map_chunks,
    merged,
    unpack_buckets,
    pack_batch_by_bucket,
)
from shelfwatch.functions.prices import DOLLARS, PESOS, is_positive, list_price
from shelfwatch.functions.times import MICROS_PER_SECOND, utc_day
from shelfwatch.operators.medians import exact_median
from shelfwatch.operators.relational import (
    SkewStats,
    join_summary,
    compute_skew_stats,
    estimate_num_partitions,
)
from shelfwatch.sources.schemas import BIGINT, DATE, DOUBLE, STRING, columns

SERIES_KEY = ("store", "product", "price_currency")

# Closes also carry a hash of the series key. Putting it first lets sorts compare eight bytes and
# keeps a series' rows adjacent, which makes shuffles smaller and later sorts faster.
HASHED_SERIES_KEY = ("series_hash", *SERIES_KEY)

# Offers compress 20x in Parquet, so an input split is too large to sort in memory. A chunk of this size fits.
CHUNK_BYTES = 24 << 20

# Buckets are hash partitioned, so a small number of tasks is only balanced if buckets far outnumber them.
MIN_BUCKETS = 256

MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

PERIOD_SCHEMA = columns(
    store=STRING,
    product=STRING,
    price_currency=STRING,
    valid_from=DATE,
    valid_to=DATE,
    last_seen=DATE,
    price=DOUBLE,
    list_price=DOUBLE,
    closes=BIGINT,
)


def _is_priced() -> Column:
    return F.col("price_currency").isin(PESOS, DOLLARS) & is_positive(F.col("price"))


def priced(offers: DataFrame) -> DataFrame:
    """Return offers with a valid price."""
    return offers.filter(_is_priced())


def filter_unpriced(offers: DataFrame) -> DataFrame:
    """Return offers without a valid price, including those with a null price or currency."""
    return offers.filter(~_is_priced().eqNullSafe(True))


def compute_daily_closes(
    offers: DataFrame, with_list_price: bool = False, part_of: DataFrame | None = None
) -> DataFrame:
    """Return the close for each series and ``day``. Timestamp ties go to the lowest price, then the highest list price.

    Offers are counted to size the partitions. If they are filtered by a join, pass their source table as ``part_of``.
    """
    skew_stats = compute_skew_stats(offers if part_of is None else part_of, "store")
    return explode_yearly_closes(
        collect_yearly_closes(offers, with_list_price, skew_stats), skew_stats.rows
    )


def collect_yearly_closes(
    offers: DataFrame,
    with_list_price: bool = False,
    skew_stats: SkewStats | None = None,
) -> DataFrame:
    """Collect closes into one row per series and ``year``, with parallel arrays for ``day`` and each price column.

    When a load is larger than a chunk, no series repeats within a chunk and each offer becomes a one-element array.
    Each chunk therefore emits one compressed batch per bucket instead of one row per array. A store's series share
    a bucket, where their similar names and timestamps compress well; a skewed store is spread across all buckets.
    ``skew_stats`` by store, computed here if omitted, is used to keep buckets small enough to merge in memory.
    """
    price_exprs = {"price": F.col("price")}
    sort_order = {"time": "descending", "price": "ascending"}
    if with_list_price:
        price_exprs["list_price"], sort_order["list_price"] = (
            list_price(F.col("price"), F.col("price_no_discount")),
            "descending",
        )
    keys = [*SERIES_KEY, "year"]
    value_cols = list(sort_order)
    price_cols = list(price_exprs)
    arrow_types = dict.fromkeys(SERIES_KEY, pa.string()) | {
        "year": pa.date32(),
        "time": pa.list_(pa.int64()),
    }
    arrow_schema = pa.schema(
        arrow_types | dict.fromkeys(price_cols, pa.list_(pa.float64()))
    )

    def aggregate_closes(
        key_batch: pa.RecordBatch, quotes: pa.RecordBatch, parent_indices: np.ndarray
    ) -> pa.RecordBatch:
        """Collect the daily closes of each distinct key, with keys in order of first appearance.

        ``parent_indices`` maps each row of ``quotes`` to its row in ``key_batch``.
        """
        codes = [
            column.dictionary_encode("encode").indices.to_numpy()
            for column in key_batch.select(keys).columns
        ]
        composite_codes = pa.array(
            np.ravel_multi_index(codes, [column.max() + 1 for column in codes])
        )
        group_ids = composite_codes.dictionary_encode().indices.take(parent_indices)
        sort_keys = [("group", "ascending"), *sort_order.items()]
        sorted_indices = pc.sort_indices(
            quotes.append_column("group", group_ids), sort_keys
        ).to_numpy()
        is_group_start = np.diff(group_ids.to_numpy()[sorted_indices], prepend=-1) != 0
        is_close = is_group_start | (
            np.diff(
                quotes["time"].to_numpy()[sorted_indices] // MICROS_PER_DAY, prepend=0
            )
            != 0
        )
        closes = quotes.take(sorted_indices[is_close])
        offsets = np.append(
            np.flatnonzero(is_group_start[is_close]), len(closes)
        ).astype(np.int32)
        list_arrays = [
            pa.ListArray.from_arrays(offsets, column) for column in closes.columns
        ]
        return pa.record_batch(
            key_batch.take(parent_indices[sorted_indices[is_group_start]]).columns
            + list_arrays,
            key_batch.column_names + value_cols,
        )

    def convert_times_to_days(yearly_closes: pa.RecordBatch) -> pa.RecordBatch:
        days = pa.array(
            (yearly_closes["time"].values.to_numpy() // MICROS_PER_DAY).astype(
                np.int32
            ),
            pa.date32(),
        )
        return yearly_closes.set_column(
            len(keys),
            "day",
            pa.ListArray.from_arrays(yearly_closes["time"].offsets, days),
        )

    def pack_chunk(chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yearly_closes = aggregate_closes(
            chunk.drop_columns(value_cols),
            chunk.select(value_cols),
            np.arange(len(chunk)),
        )
        return pack_batch_by_bucket(
            yearly_closes.select(arrow_schema.names)
            .cast(arrow_schema)
            .append_column("bucket", yearly_closes["bucket"])
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map_chunks(batches, CHUNK_BYTES, pack_chunk)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge partial results by bucket, holding only one bucket's closes and one input chunk in memory."""
        for bucket in unpack_buckets(batches, arrow_schema):
            yearly_closes = pa.RecordBatch.from_pylist([], arrow_schema)
            for batch in merged(bucket, CHUNK_BYTES):
                chunk = pa.concat_batches([yearly_closes.cast(arrow_schema), batch])
                quotes = pa.record_batch(
                    [chunk[name].flatten() for name in value_cols], value_cols
                )
                yearly_closes = aggregate_closes(
                    chunk.select(keys),
                    quotes,
                    pc.list_parent_indices(chunk["time"]).to_numpy(),
                )
            # Keep the years of a series adjacent so its key columns compress well in the next shuffle.
            yield convert_times_to_days(yearly_closes).sort_by(
                [(key, "ascending") for key in keys]
            )

    skew_stats = skew_stats or compute_skew_stats(offers, "store")
    num_partitions = estimate_num_partitions(offers, skew_stats.rows)
    bucket_hash = F.xxhash64("store", F.when(skew_stats.is_crowded, F.col("product")))
    time_exprs = {
        "year": F.trunc(utc_day("timestamp"), "year"),
        "time": F.unix_micros("timestamp"),
    }
    quotes = (
        priced(offers).withColumns(time_exprs | price_exprs).select(*keys, *value_cols)
    )
    schema_template = quotes.select(
        *keys, *(F.array(name).alias(name) for name in value_cols)
    )
    output_schema = schema_template.select(
        *keys, F.array(F.lit(None).cast("date")).alias("day"), *price_cols
    ).schema
    packed_batches = quotes.withColumn(
        "bucket", F.pmod(bucket_hash, max(num_partitions, MIN_BUCKETS))
    ).mapInArrow(pack_partition, PACKED_BATCH_SCHEMA)
    return (
        packed_batches.repartition(num_partitions, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(merge_partition, output_schema)
    )


def explode_yearly_closes(yearly_closes: DataFrame, max_rows: int) -> DataFrame:
    """Explode the output of ``collect_yearly_closes`` into daily rows, in partitions small enough to sort in memory.

    ``max_rows`` is an upper bound on the output size, used to choose the partition count. Each series stays in one
    partition. So does each store unless it is too large, which lets tasks aggregate by store locally.
    """
    zipped = F.arrays_zip(*yearly_closes.drop(*SERIES_KEY, "year").columns)
    partitioned = yearly_closes.repartitionByRange(
        estimate_num_partitions(yearly_closes, max_rows), *SERIES_KEY
    ).withColumn("series_hash", F.xxhash64(*SERIES_KEY))
    return partitioned.select(*HASHED_SERIES_KEY, F.inline(zipped))


def series_window(order_by: str | Column = "day") -> WindowSpec:
    """Return a window partitioned by series and ordered by ``order_by``."""
    return Window.partitionBy(*HASHED_SERIES_KEY).orderBy(order_by)


def with_previous_close(closes: DataFrame) -> DataFrame:
    """Add ``previous_day`` and ``old_price`` from the series' previous close, regardless of the gap."""
    window = series_window()
    return closes.withColumns(
        {
            "previous_day": F.lag("day").over(window),
            "old_price": F.lag("price").over(window),
        }
    )


def changes(closes: DataFrame) -> DataFrame:
    """Return closes whose price differs from the previous close."""
    return (
        with_previous_close(closes)
        .filter("price != old_price")
        .selectExpr(
            *SERIES_KEY, "day", "previous_day", "old_price", "price AS new_price"
        )
        .withColumn("price_ratio", F.expr("new_price / old_price"))
    )


def find_outliers(
    closes: DataFrame, factor: float = 10.0, min_closes: int = 5
) -> DataFrame:
    """Return closes at least ``factor`` times above ('high') or below ('low') their series' median."""
    window = Window.partitionBy(*HASHED_SERIES_KEY)
    price = F.col("price")
    median = F.col("median_price")
    median_expr = F.when(
        F.count("*").over(window) >= min_closes, F.median("price").over(window)
    )
    direction = F.when(price >= median * factor, "high").when(
        median >= price * factor, "low"
    )
    with_median = closes.select(
        *SERIES_KEY, "day", "price", median_expr.alias("median_price")
    )
    return with_median.withColumn("direction", direction).filter(
        "direction IS NOT NULL"
    )


def compute_repricing_stats(closes: DataFrame) -> DataFrame:
    """Count price comparisons, rises and cuts per store and month, with the median relative size of a change."""
    keys = ["store", "month"]
    change_counts = (
        with_previous_close(closes)
        .filter("old_price IS NOT NULL")
        .groupBy(
            "store",
            F.trunc("day", "month").alias("month"),
            F.expr("(price - old_price) / old_price AS step"),
        )
        .count()
    )
    totals = change_counts.groupBy(*keys).agg(
        F.expr("sum(count) AS comparisons"),
        F.expr("sum(if(step > 0, count, 0)) AS rises"),
        F.expr("sum(if(step < 0, count, 0)) AS cuts"),
    )
    # Referencing the count prevents this filter from being pushed below the shuffle shared with the totals.
    change_sizes = change_counts.withColumn(
        "size", F.expr("if(step != 0 AND count > 0, abs(step), NULL)")
    )
    return join_summary(
        totals, exact_median(change_sizes, keys, "size"), keys
    ).withColumnRenamed("median", "median_size")


def validity_periods(closes: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Merge consecutive closes with the same price and list price into SCD Type 2 rows (``PERIOD_SCHEMA``).

    Periods in ``earlier`` are extended or closed as needed. They must end before ``closes`` begin.
    """
    intervals = closes.selectExpr(
        *SERIES_KEY,
        "day AS valid_from",
        "day AS last_seen",
        "price",
        "list_price",
        "1L AS closes",
    )
    if earlier is not None:
        intervals = intervals.unionByName(earlier.drop("valid_to"))
    window = series_window("valid_from")
    prices = F.struct("price", "list_price")
    return (
        intervals.withColumn("series_hash", F.xxhash64(*SERIES_KEY))
        .withColumn("opens", ~prices.eqNullSafe(F.lag(prices).over(window)))
        .withColumn("period", F.count_if("opens").over(window))
        .groupBy(*HASHED_SERIES_KEY, "period", "price", "list_price")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max("last_seen").alias("last_seen"),
            F.sum("closes").alias("closes"),
        )
        .withColumn("valid_to", F.lead("valid_from").over(window))
        .select(*PERIOD_SCHEMA.names)
    )


def classify_closes(closes: DataFrame, periods: DataFrame) -> DataFrame:
    """Add ``standing``: 'new' if a close follows its series' periods, 'known' if it is their last close, else 'late'."""
    current_periods = periods.filter("valid_to IS NULL").selectExpr(
        *SERIES_KEY, "last_seen", "struct(price, list_price) AS prices"
    )
    status = (
        F.when(F.expr("last_seen IS NULL OR day > last_seen"), "new")
        .when(F.expr("day = last_seen AND struct(price, list_price) = prices"), "known")
        .otherwise("late")
    )
    return closes.join(current_periods, list(SERIES_KEY), "left").select(
        *closes.columns, status.alias("standing")
    )
