"""Builds the crawl frontier from the site catalogue, validates the catalogue and finds pages left to fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.statuses import HTTP_OK, retryable
from shelfwatch.operators.captures import get_latest_captures, filter_product_pages
from shelfwatch.operators.gating import SITE_POLICIES
from shelfwatch.operators.relational import explode_range, join_summary

PAGING_KINDS = ("closed", "listed", "open", "discovered", "single")

# Only the start page is planned for open and discovered sites, since later pages depend on the responses.
_PAGE_RANGES = """
    CASE paging
        WHEN 'closed' THEN array(struct(coalesce(first_page, 1) AS first, last_page AS last))
        WHEN 'listed' THEN transform(
            array_distinct(array_compact(page_list)), page -> named_struct('first', page, 'last', page))
        WHEN 'open' THEN array(struct(coalesce(first_page, 0) AS first, coalesce(first_page, 0) AS last))
        WHEN 'discovered' THEN array(struct(0 AS first, 0 AS last))
        WHEN 'single' THEN array(struct(1 AS first, 1 AS last))
    END"""


def _with_paging_plan(sites: DataFrame) -> DataFrame:
    """Add the site's page ``ranges``, URL template ``pieces`` and the number of placeholders ``unfilled`` by args."""
    return sites.selectExpr(
        "*",
        f"filter({_PAGE_RANGES}, range -> range.first <= range.last) AS ranges",
        "split(url_template, '[{][}]') AS pieces",
    ).withColumn("unfilled", F.expr("size(pieces) - 1 - coalesce(array_size(args), 0)"))


def planned_pages(sites: DataFrame) -> DataFrame:
    """Return one row per site and page to fetch, with its URL.

    The template's '{}' placeholders are filled with the site's args, then the page number. A site with
    additional placeholders can't be fetched and produces no rows.
    """
    ranges = (
        _with_paging_plan(sites)
        .filter("unfilled <= 1")
        .selectExpr(
            "site_id",
            "module",
            "store",
            "unfilled",
            """array_join(transform(slice(pieces, 1, size(pieces) - 1),
                                    (piece, i) -> piece || coalesce(get(args, i), '')), '') AS head""",
            "element_at(pieces, -1) AS tail",
            "inline(ranges)",
        )
    )
    return explode_range(ranges, F.col("first"), F.col("last"), "page_no").selectExpr(
        "site_id",
        "page_no",
        "module",
        "store",
        "head || if(unfilled = 1, string(page_no), '') || tail AS url",
    )


def count_planned_pages(sites: DataFrame) -> DataFrame:
    """Return each site with its ``planned_pages`` count and ``last_url``, the URL of its highest-numbered page."""
    page_counts = (
        planned_pages(sites)
        .groupBy("site_id")
        .agg(F.count("*"), F.max_by("url", "page_no"))
    )
    return sites.join(
        page_counts.toDF("site_id", "pages", "last_url"), "site_id", "left"
    ).selectExpr(
        "site_id",
        "module",
        "store",
        "url_template",
        "paging",
        "coalesce(pages, 0) AS planned_pages",
        "last_url",
    )


def validate_catalog(sites: DataFrame) -> DataFrame:
    """Return one row per site and ``problem`` that would cause an empty, duplicate or failed crawl."""
    dedup_key = ["module", "store", "url_template", "args"]
    site_plans = _with_paging_plan(sites).withColumn(
        "args", F.expr("coalesce(args, array())")
    )
    first_site_ids = site_plans.groupBy(*dedup_key).agg(
        F.min("site_id").alias("original")
    )
    has_multiple_pages = "paging = 'open' OR size(ranges) > 1 OR exists(ranges, range -> range.first < range.last)"
    checks = {
        "bad_paging": ~F.col("paging").isin(*PAGING_KINDS),
        "bad_policy": ~F.col("on_error").isin(
            [policy.value for policy in SITE_POLICIES]
        ),
        "bad_url": ~F.col("url_template").rlike(r"\Ahttps?://"),
        "no_pages": F.expr(
            "paging IN ('closed', 'listed') AND coalesce(array_size(ranges), 0) = 0"
        ),
        "unfilled_placeholder": F.expr("unfilled > 1"),
        "page_ignored": F.expr(f"unfilled < 1 AND ({has_multiple_pages})"),
        "duplicate": F.expr("site_id > original"),
    }
    problems = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    return join_summary(site_plans, first_site_ids, dedup_key).select(
        "site_id", F.explode(problems).alias("problem"), "store"
    )


def find_pages_to_refetch(captures: DataFrame, frontier: DataFrame) -> DataFrame:
    """Find the planned pages that are 'never_fetched' or still 'retryable' for each run in ``captures``.

    Every run is expected to fetch the whole frontier. The number of runs grows with time, not with the
    number of shops, so run IDs are collected into one small array that is exploded for each page.
    """
    join_key = ["run_id", "site_id", "page_no", "url"]
    run_ids = captures.select(F.collect_set("run_id")).scalar()
    expected_pages = frontier.withColumn("runs", run_ids).withColumn(
        "run_id", F.explode("runs")
    )
    fetch_stats = captures.groupBy(*join_key).agg(
        F.count_distinct("capture_id").alias("tries"),
        F.bool_or(F.col("status").eqNullSafe(HTTP_OK)).alias("succeeded"),
        F.max(F.struct("fetched_at", "capture_id", "status"))["status"].alias(
            "last_status"
        ),
    )
    needs_fetch = F.isnull("tries") | (
        ~F.col("succeeded") & retryable(F.col("last_status"))
    )
    return (
        join_summary(expected_pages, fetch_stats, join_key)
        .filter(needs_fetch)
        .selectExpr(
            "run_id",
            "site_id",
            "page_no",
            "store",
            "url",
            "nvl2(tries, 'retryable', 'never_fetched') AS reason",
            "coalesce(tries, 0) AS tries",
            "last_status",
        )
    )


def compute_paging_extent(captures: DataFrame, sites: DataFrame) -> DataFrame:
    """Return each run's stop page and state ('ended' or 'unfinished') for sites paginated until the first error.

    Pagination can stop only at the first page or right after a successful one. Each captured page emits
    those candidates, and the lowest one not fetched successfully is the stop page. This avoids an
    ordered scan of a site's pages.
    """
    open_sites = sites.filter("paging = 'open'").selectExpr(
        "site_id", "coalesce(first_page, 0) AS start"
    )
    pages = get_latest_captures(
        filter_product_pages(captures).join(open_sites, "site_id"),
        ["run_id", "site_id", "page_no"],
    )
    candidates = pages.selectExpr(
        "run_id",
        "site_id",
        "start",
        f"""stack(3, page_no, true, status,
                     start, false, int(NULL),
                     if(status = {HTTP_OK}, page_no + 1, NULL), false, int(NULL)) AS (stop_page, captured, stop_status)""",
    )
    distinct_candidates = (
        candidates.filter("stop_page >= start")
        .groupBy("run_id", "site_id", "start", "stop_page")
        .agg(
            F.max("captured").alias("captured"),
            F.max("stop_status").alias("stop_status"),
        )
    )
    stop_pages = distinct_candidates.groupBy("run_id", "site_id", "start").agg(
        F.expr(
            f"min(struct(stop_page, captured, stop_status)) FILTER (WHERE NOT stop_status <=> {HTTP_OK}) AS stop"
        ),
        F.count_if("captured").alias("captured_pages"),
    )
    return stop_pages.selectExpr(
        "run_id",
        "site_id",
        "stop.stop_page - start AS good_pages",
        "stop.stop_page",
        "if(stop.captured, 'ended', 'unfinished') AS state",
        "stop.stop_status",
        "captured_pages - (stop.stop_page - start) - int(stop.captured) AS pages_beyond",
    )
