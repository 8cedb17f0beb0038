"""Run reports: counts of fetched, rejected, dropped and loaded records, and completion status per shop."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.statuses import failed
from shelfwatch.functions.times import seconds_between
from shelfwatch.operators.captures import (
    LISTING_KEY,
    PAGE_KEY,
    SHOP_RUN_KEY,
    get_latest_captures,
)
from shelfwatch.operators.discovery import filter_menu_captures
from shelfwatch.operators.offers import CARD_ORDER, accepted, offer_dedup_key
from shelfwatch.operators.relational import keep_first, join_summary, union_all
from shelfwatch.shops.modules import is_in_modules
from shelfwatch.shops.rules import Module
from shelfwatch.sources.schemas import BIGINT, columns

UNIT_KEY = ("run_id", "module")
CARD_COUNTS_SCHEMA = columns(
    cards=BIGINT,
    rejected=BIGINT,
    withheld=BIGINT,
    duplicates=BIGINT,
    offers=BIGINT,
    repaired_list_prices=BIGINT,
)


def with_card_counts(
    units: DataFrame,
    outcomes: DataFrame,
    usable_outcomes: DataFrame,
    loaded_offers: DataFrame,
) -> DataFrame:
    """Add the ``CARD_COUNTS_SCHEMA`` columns to ``units``, which has one row per run and module.

    Each card counts as rejected, withheld (accepted but not in ``usable_outcomes``), duplicate or loaded.
    """
    indicators = union_all(
        outcomes.filter("pos > 0").selectExpr(
            *UNIT_KEY, "1 AS card", "reason", "repaired"
        ),
        accepted(usable_outcomes).selectExpr(*UNIT_KEY, "1 AS candidate"),
        loaded_offers.selectExpr(*UNIT_KEY, "1 AS offer"),
    )
    counts = indicators.groupBy(*UNIT_KEY).agg(
        F.expr("count(card) AS cards"),
        F.expr("count(reason) AS rejected"),
        F.expr("count(card) - count(reason) - count(candidate) AS withheld"),
        F.expr("count(candidate) - count(offer) AS duplicates"),
        F.expr("count(offer) AS offers"),
        F.expr("count_if(repaired AND reason IS NULL) AS repaired_list_prices"),
    )
    return units.join(counts, list(UNIT_KEY), "left").fillna(
        0, CARD_COUNTS_SCHEMA.names
    )


def get_skipped_subcategories(
    menus: DataFrame, captures: DataFrame, modules: Sequence[Module]
) -> DataFrame:
    """Return discovered subcategories that yielded no pages to parse, in the schema of skipped pages."""
    shops = get_latest_captures(
        filter_menu_captures(captures, modules, "home"), LISTING_KEY
    ).select(*LISTING_KEY, "store")
    uses_landing_page = is_in_modules(
        module for module in modules if module.single_pages
    ) & (F.col("verdict") == "one_page")
    skipped = join_summary(
        menus.filter((F.col("verdict") != "paged") & ~uses_landing_page),
        shops,
        LISTING_KEY,
    )
    return skipped.selectExpr(*SHOP_RUN_KEY, "site_id", "url", "verdict AS reason")


def summarize_runs(
    captures: DataFrame, outcomes: DataFrame, modules: Sequence[Module]
) -> DataFrame:
    """Summarize shop and page counts, fetch duration in minutes and card outcomes per run and module."""
    pages = captures.groupBy(*PAGE_KEY).agg(
        F.min("fetched_at").alias("first_fetched_at"),
        F.max(F.struct("fetched_at", "capture_id", "status")).alias("final"),
        F.collect_set("store").alias("stores"),
    )
    is_first_store = F.col("store_no") == 0
    fetch_stats = (
        pages.select("*", F.posexplode("stores").alias("store_no", "store"))
        .groupBy(*UNIT_KEY)
        .agg(
            F.count_distinct("store").alias("stores"),
            F.count_if(is_first_store).alias("page_count"),
            F.count_if(is_first_store & failed(F.col("final.status"))).alias(
                "failed_pages"
            ),
            (
                seconds_between(F.min("first_fetched_at"), F.max("final.fetched_at"))
                / 60
            ).alias("minutes"),
        )
    )
    distinct_offers = accepted(outcomes).select(*offer_dedup_key(modules)).distinct()
    return with_card_counts(fetch_stats, outcomes, outcomes, distinct_offers).select(
        *UNIT_KEY,
        "stores",
        "page_count",
        "failed_pages",
        "cards",
        "rejected",
        "duplicates",
        "offers",
        "minutes",
    )


def summarize_attempts(attempts: DataFrame, max_attempts: int) -> DataFrame:
    """Summarize the attempt log per run and shop, with the outcome ('done', 'failed' or 'unfinished') and last error."""
    error = F.when(
        F.isnotnull("error_text"),
        F.struct(
            "started_at",
            "attempt_id",
            F.substring_index("error_text", "\n", 1).alias("line"),
        ),
    )
    shop_stats = attempts.groupBy(*SHOP_RUN_KEY).agg(
        F.count_distinct("attempt_id").alias("tries"),
        F.when(F.expr("bool_or(ended_at IS NOT NULL AND error_text IS NULL)"), "done")
        .when(F.max("attempt") >= max_attempts, "failed")
        .otherwise("unfinished")
        .alias("outcome"),
        F.max("attempt").alias("highest"),
        (seconds_between(F.min("started_at"), F.max("ended_at")) / 60).alias("minutes"),
        F.max(error)["line"].alias("last_error"),
    )
    return shop_stats.selectExpr(
        *SHOP_RUN_KEY,
        "tries",
        "outcome",
        "if(outcome = 'unfinished', highest + 1, NULL) AS next_attempt",
        "minutes",
        "last_error",
    )


def compute_module_states(shop_outcomes: DataFrame) -> DataFrame:
    """Classify each module by its latest run: 'working' if all shops are done, 'down' if none are, else 'degraded'.

    ``shop_outcomes`` holds the attempt summaries. ``last_clean_run`` is the module's latest 'working' run.
    """
    runs = shop_outcomes.groupBy(*UNIT_KEY).agg(
        F.count("*").alias("shops"), F.expr("count_if(outcome = 'done') AS done")
    )
    modules = runs.groupBy("module").agg(
        F.max(F.struct("run_id", "shops", "done")).alias("latest"),
        F.expr("max(run_id) FILTER (WHERE done = shops) AS last_clean_run"),
    )
    state_sql = "CASE latest.done WHEN latest.shops THEN 'working' WHEN 0 THEN 'down' ELSE 'degraded' END AS state"
    return modules.selectExpr("module", "latest.*", state_sql, "last_clean_run")


def count_cross_shop_dedup_losses(outcomes: DataFrame) -> DataFrame:
    """Count distinct ``offers`` per shop and run, and how many are ``lost`` by deduplicating across shops.

    ``lost_to_other_currency`` counts false duplicates, which have the same amount in a different currency.
    """
    offer_key = [*UNIT_KEY, "product", "price", "price_no_discount"]
    shop_offers = keep_first(accepted(outcomes), [*offer_key, "store"], CARD_ORDER)
    retained_offers = keep_first(shop_offers, offer_key, CARD_ORDER).selectExpr(
        *offer_key, "store AS keeper", "price_currency AS kept_currency"
    )
    return (
        join_summary(shop_offers, retained_offers, offer_key, "inner")
        .groupBy("run_id", "store")
        .agg(
            F.count("*").alias("offers"),
            F.expr("count_if(store != keeper) AS lost"),
            F.expr(
                "count_if(price_currency != kept_currency) AS lost_to_other_currency"
            ),
        )
    )
