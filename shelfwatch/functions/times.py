"""UTC timestamp and date expressions that are independent of the session time zone."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000

# Timestamp formats used by raw cards and CSV exports.
CARD_TIME_FORMAT = "MM/dd/yyyy HH:mm:ss"
EXPORT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def time_bucket_index(time: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket of width ``bucket_seconds`` that contains ``time``."""
    micros = F.unix_micros(time)
    bucket_micros = F.lit(bucket_seconds * MICROS_PER_SECOND)
    return F.call_function("div", micros - F.pmod(micros, bucket_micros), bucket_micros)


def truncate_to_seconds(time: Column | str) -> Column:
    """Truncate ``time`` to whole seconds."""
    return F.timestamp_seconds(F.unix_seconds(time))


def utc_day(time: Column | str) -> Column:
    """Return the UTC date of ``time``."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int"))


def is_in_date_range(time: str, start_date: date, end_date: date) -> Column:
    """Check whether ``time`` is within the inclusive UTC date range, in a form that supports predicate pushdown."""
    return F.expr(
        f"{time} BETWEEN TIMESTAMP '{start_date} 00:00:00Z' AND TIMESTAMP '{end_date} 23:59:59.999999Z'"
    )


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return F.trunc(day, "week")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def parse_utc(text: Column, time_format: str) -> Column:
    """Parse a UTC timestamp that exactly matches the all-numeric ``time_format``; return null if invalid."""
    format_regex = re.sub(
        "[A-Za-z]", "[0-9]", time_format.replace("yyyy", "(?!0000)yyyy")
    )
    parsed = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(time_format + "X"))
    return F.when(text.rlike(rf"\A{format_regex}\z"), parsed)


def format_utc(time: Column | str) -> Column:
    """Format ``time`` as a UTC string in ``EXPORT_TIME_FORMAT``."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("SECOND", F.unix_seconds(time), epoch).cast("string")
