"""Request log operators: select each page's final capture and resolve its retry outcome.

A *listing* groups captures by run, module and site. A *page* groups a listing's captures by
kind, page number and URL, and its *final capture* is the latest one. Rows with the same
``capture_id`` are duplicates. Nothing in this module reads ``html``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.statuses import HTTP_OK, retryable
from shelfwatch.functions.times import seconds_between
from shelfwatch.operators.relational import keep_first

LISTING_KEY = ("run_id", "module", "site_id")
PAGE_KEY = (*LISTING_KEY, "kind", "page_no", "url")
SHOP_RUN_KEY = ("run_id", "module", "store")

# The initial request plus four retries.
MAX_REQUESTS = 5


def filter_by_runs(df: DataFrame, run_ids: Iterable[int] | None) -> DataFrame:
    """Filter to the given runs, or return all rows if ``run_ids`` is None."""
    return df if run_ids is None else df.filter(F.col("run_id").isin(list(run_ids)))


def collect_run_ids(df: DataFrame) -> list[int]:
    """Return the sorted distinct run IDs. Collecting is safe: there are only a few runs a week, whatever their size."""
    return sorted(run_id for (run_id,) in df.select("run_id").distinct().collect())


def filter_product_pages(
    captures: DataFrame, modules: Iterable[str] | None = None
) -> DataFrame:
    """Filter to product page captures, optionally restricted to ``modules``."""
    pages = captures.filter("kind = 'list'")
    return (
        pages if modules is None else pages.filter(F.col("module").isin(list(modules)))
    )


def get_latest_captures(captures: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest capture per key by ``fetched_at``, breaking ties by the highest ``capture_id``."""
    return keep_first(captures, keys, [F.desc("fetched_at"), F.desc("capture_id")])


def get_final_captures(captures: DataFrame) -> DataFrame:
    """Return the final capture of each page, without the ``html`` column."""
    return get_latest_captures(captures.drop("html"), PAGE_KEY)


def resolve_retries(captures: DataFrame, max_requests: int = MAX_REQUESTS) -> DataFrame:
    """Return one row per page with the capture that determined its outcome under the retry policy.

    The first non-retryable response resolves a page as 'ok' or 'other_status'. Otherwise the page is
    'pending' until ``max_requests`` is reached, then 'gave_up'. Attempts beyond that limit are ignored.
    """
    attempt_window = Window.partitionBy(*PAGE_KEY).orderBy("fetched_at", "capture_id")
    attempts = (
        captures.select(*PAGE_KEY, "capture_id", "status", "fetched_at")
        .distinct()
        .withColumn("tries", F.row_number().over(attempt_window))
        .filter(F.col("tries") <= max_requests)
    )
    status = F.col("status")
    attempt = F.struct("tries", "capture_id", "status", "fetched_at")
    pages = attempts.groupBy(*PAGE_KEY).agg(
        F.coalesce(F.min(F.when(~retryable(status), attempt)), F.max(attempt)).alias(
            "deciding"
        ),
        F.min("fetched_at").alias("first_fetched_at"),
    )
    outcome = (
        F.when(status == HTTP_OK, "ok")
        .when(~retryable(status), "other_status")
        .when(F.col("tries") == max_requests, "gave_up")
        .otherwise("pending")
    )
    return pages.select("*", "deciding.*").select(
        "capture_id",
        "run_id",
        "site_id",
        "page_no",
        "url",
        outcome.alias("outcome"),
        "status",
        "tries",
        seconds_between("first_fetched_at", "fetched_at").alias("waited_seconds"),
    )


def detect_revisions(captures: DataFrame) -> DataFrame:
    """Return the latest capture per URL and run, with its ``revision`` relative to the URL's previous run.

    ``captures`` must be deduplicated and have a digest of the HTML as ``content``. ``revision`` is 'first',
    'unchanged' if status and content match the previous run, or 'changed'.
    """
    latest_capture = F.max(
        F.struct("fetched_at", "capture_id", "status", "content")
    ).alias("newest")
    latest_per_run = (
        captures.groupBy("url", "run_id")
        .agg(latest_capture, F.count("*").alias("captures"))
        .select("*", "newest.*")
    )
    response = F.struct("status", "content")
    prev_response = F.lag(response).over(Window.partitionBy("url").orderBy("run_id"))
    revision = (
        F.when(prev_response.isNull(), "first")
        .when(prev_response == response, "unchanged")
        .otherwise("changed")
    )
    return latest_per_run.select(
        "run_id",
        "url",
        "capture_id",
        "status",
        "fetched_at",
        "captures",
        revision.alias("revision"),
    )
