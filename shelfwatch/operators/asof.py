"""As-of joins to a calendar table, which has one row per run or day regardless of data volume."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.prices import PESOS, is_positive
from shelfwatch.functions.times import utc_day
from shelfwatch.operators.relational import keep_first
from shelfwatch.operators.series import SERIES_KEY


def join_as_of(
    df: DataFrame,
    time_col: str,
    calendar: DataFrame,
    start_col: str,
    to_day: Callable[[str], Column],
) -> DataFrame:
    """Left-join each row to the calendar row with the latest ``start_col`` at or before its ``time_col``.

    Each calendar row is exploded to one row per day of its validity interval, which turns the range
    condition into an equi-join; ``df`` is neither sorted nor exploded. Rows past the end of the
    calendar use its last day as the join key. Values in ``start_col`` must be unique.
    """
    intervals = calendar.withColumn(
        "_until", F.lead(start_col).over(Window.orderBy(start_col))
    )
    daily_intervals = intervals.withColumn(
        "_day",
        F.explode(
            F.sequence(
                to_day(start_col), F.coalesce(to_day("_until"), to_day(start_col))
            )
        ),
    )
    keyed = df.withColumn(
        "_wanted",
        F.least(to_day(time_col), calendar.select(F.max(to_day(start_col))).scalar()),
    )
    join_condition = F.expr(
        f"_wanted = _day AND {time_col} >= {start_col} AND (_until IS NULL OR {time_col} < _until)"
    )
    return keyed.join(daily_intervals, join_condition, "left").drop(
        "_wanted", "_day", "_until"
    )


def with_run_number(runs: DataFrame) -> DataFrame:
    """Return the crawl runs with ``run_no``, a 1-based sequence number in chronological order."""
    run_number = F.row_number().over(Window.orderBy("started_at", "run_id"))
    return runs.select("run_id", "started_at", run_number.alias("run_no"))


def with_run(offers: DataFrame, runs: DataFrame) -> DataFrame:
    """Add ``run_id`` and ``run_no`` of the latest run that started at or before the offer's timestamp."""
    run_starts = keep_first(with_run_number(runs), ["started_at"], [F.desc("run_no")])
    return join_as_of(offers, "timestamp", run_starts, "started_at", utc_day).drop(
        "started_at"
    )


def filter_to_run_time_range(
    offers: DataFrame, runs: DataFrame, run_ids: Sequence[int]
) -> DataFrame:
    """Filter offers to the time range spanned by ``run_ids``. The predicate is pushed down to the scan."""
    intervals = runs.withColumn(
        "ended_at", F.lead("started_at").over(Window.orderBy("started_at", "run_id"))
    )
    bounds = (
        "unix_micros(min(started_at))",
        "unix_micros(max_by(ended_at, struct(started_at, run_id)))",
    )
    start, end = (
        intervals.filter(F.col("run_id").isin(list(run_ids)))
        .selectExpr(*bounds)
        .first()
    )
    offers_since_start = offers.filter(
        F.col("timestamp") >= F.timestamp_micros(F.lit(start).cast("bigint"))
    )
    return (
        offers_since_start
        if end is None
        else offers_since_start.filter(
            F.col("timestamp") < F.timestamp_micros(F.lit(end))
        )
    )


def convert_to_pesos(closes: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Add ``price_pesos`` and, for dollar prices, the ``rate_date`` of the latest valid exchange rate as of that day."""
    closes_with_rates = join_as_of(
        closes,
        "day",
        fx_rates.filter(is_positive(F.col("pesos_per_dollar"))),
        "rate_date",
        F.col,
    )
    needs_conversion = F.col("price_currency") != PESOS
    return closes_with_rates.select(
        *SERIES_KEY,
        "day",
        "price",
        F.when(needs_conversion, F.col("rate_date")).alias("rate_date"),
        F.when(needs_conversion, F.expr("price * pesos_per_dollar"))
        .otherwise(F.col("price"))
        .alias("price_pesos"),
    )
