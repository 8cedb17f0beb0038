"""Selects the pages to parse from HTTP statuses alone, without reading ``html``.

A failed page can also invalidate the rest of its category or its shop's entire run. Failures are
propagated by joining back small aggregates of the failed pages instead of using window
functions, so no category or shop has to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.statuses import failed, retryable
from shelfwatch.operators.captures import (
    LISTING_KEY,
    SHOP_RUN_KEY,
    get_final_captures,
    filter_product_pages,
)
from shelfwatch.operators.discovery import subcategory_url
from shelfwatch.operators.relational import keep_first, join_summary
from shelfwatch.shops.modules import is_in_modules, case_by_module
from shelfwatch.shops.rules import Module, ErrorPolicy

# Maximum number of failed pages allowed per shop and run.
ERROR_BUDGET = 5

# Error policies allowed in the site catalogue.
SITE_POLICIES = (
    ErrorPolicy.IGNORE,
    ErrorPolicy.SKIP,
    ErrorPolicy.BREAK,
    ErrorPolicy.FAIL,
    ErrorPolicy.BUDGET,
)


def apply_policies(
    pages: DataFrame,
    policies: Collection[ErrorPolicy],
    category: Sequence[str] = LISTING_KEY,
    error_budget: int = ERROR_BUDGET,
) -> DataFrame:
    """Add a ``verdict`` to final captures that have a ``policy`` column.

    The verdict is 'parse', 'failed', 'cut' (after a failure in the same ``category``), 'store_lost', or
    'no_policy' if the row's policy is not in ``policies``. Joins not required by ``policies`` are skipped.
    """
    status = F.col("status")
    input_cols = pages.columns

    def has_policy(*candidates: ErrorPolicy) -> Column:
        return F.col("policy").isin([policy.value for policy in candidates])

    verdict = F.when(~has_policy(*policies).eqNullSafe(True), "no_policy")
    failures = pages.filter(failed(status))
    if {ErrorPolicy.FAIL, ErrorPolicy.BUDGET, ErrorPolicy.STORE_BUDGET} & set(policies):
        shop_failure_stats = (
            failures.filter(retryable(status))
            .groupBy(*SHOP_RUN_KEY)
            .agg(F.count_if(status.isNull()).alias("unanswered"))
        )
        pages = join_summary(pages, shop_failure_stats, SHOP_RUN_KEY)
        over_budget = has_policy(ErrorPolicy.BUDGET, ErrorPolicy.STORE_BUDGET) & (
            F.col("unanswered") > error_budget
        )
        verdict = verdict.when(
            (has_policy(ErrorPolicy.FAIL) & F.isnotnull("unanswered")) | over_budget,
            "store_lost",
        )
    verdict = verdict.when(
        (has_policy(ErrorPolicy.SKIP, ErrorPolicy.BREAK) & failed(status))
        | (has_policy(ErrorPolicy.SKIP_RETRYABLE) & retryable(status))
        | (has_policy(ErrorPolicy.BUDGET) & status.isNull()),
        "failed",
    )
    if ErrorPolicy.BREAK in policies:
        first_failures = failures.groupBy(*category).agg(
            F.min("page_no").alias("first_failure")
        )
        pages = join_summary(pages, first_failures, category)
        verdict = verdict.when(
            has_policy(ErrorPolicy.BREAK) & F.expr("page_no >= first_failure"), "cut"
        )
    return pages.select(*input_cols, verdict.otherwise("parse").alias("verdict"))


def gate_by_site(captures: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the verdict for each final product page, using its site's error policy from the catalogue.

    Sites with discovered pages are excluded because their failures are handled per menu entry.
    """
    policies = sites.selectExpr("site_id", "paging", "on_error AS policy")
    pages = get_final_captures(filter_product_pages(captures)).join(
        policies, "site_id", "left"
    )
    return (
        apply_policies(pages, SITE_POLICIES)
        .filter("NOT paging <=> 'discovered'")
        .select("capture_id", "run_id", "site_id", "page_no", "verdict")
    )


def is_excluded_by_status(modules: Sequence[Module]) -> Column:
    """Return whether a capture's own status excludes it under its module's policy, so parsing can be skipped."""

    def has_policy(*policies: ErrorPolicy) -> Column:
        return is_in_modules(
            module for module in modules if module.on_error in policies
        )

    status = F.col("status")
    excludes_failed = has_policy(ErrorPolicy.SKIP, ErrorPolicy.BREAK)
    excludes_retryable = has_policy(ErrorPolicy.SKIP_RETRYABLE, ErrorPolicy.FAIL)
    return (excludes_failed & failed(status)) | (excludes_retryable & retryable(status))


def gate_by_module(
    pages: DataFrame,
    modules: Sequence[Module],
    subcategories_df: DataFrame | None = None,
) -> DataFrame:
    """Return the final captures of product ``pages`` with a ``verdict`` from their module's error policy.

    ``subcategories_df`` holds the discovered subcategories and is required if any module is menu-crawled.
    Pages of those modules get the ``group_no`` and ``entry_no`` of the first menu entry that leads to
    them, or are marked 'unplanned' if there is none.
    """
    policies = {module.on_error for module in modules}
    policy = case_by_module(
        modules,
        lambda module: module.on_error.value,
        alike=lambda module: module.on_error,
    )
    final_captures = get_final_captures(pages).withColumn("policy", policy)
    if not any(module.menu_crawled for module in modules):
        return apply_policies(final_captures, policies).selectExpr(
            "*", "0 AS group_no", "0 AS entry_no"
        )
    if subcategories_df is None:
        raise ValueError("menu-crawled modules need the discovered subcategories")

    is_menu_crawled = is_in_modules(module for module in modules if module.menu_crawled)
    final_captures = final_captures.withColumn(
        "subcategory", F.when(is_menu_crawled, subcategory_url())
    )
    pages_with_verdict = apply_policies(
        final_captures, policies, category=(*LISTING_KEY, "subcategory")
    )
    join_key = [*LISTING_KEY, "subcategory"]
    paged_subcategories = (
        subcategories_df.filter("verdict = 'paged'")
        .drop("verdict")
        .withColumnRenamed("url", "subcategory")
    )
    pages_with_menu_entry = join_summary(
        pages_with_verdict,
        keep_first(paged_subcategories, join_key, ["group_no", "entry_no"]),
        join_key,
    )
    is_unplanned = is_menu_crawled & F.expr("last_page IS NULL OR page_no > last_page")
    return pages_with_menu_entry.withColumn(
        "verdict", F.when(is_unplanned, "unplanned").otherwise(F.col("verdict"))
    )
