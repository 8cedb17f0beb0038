"""Upkeep of the offer history: validation, compaction, backfill and checks on each load."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.prices import (
    DOLLARS,
    PESOS,
    PLACEHOLDER_LIST_PRICE,
    is_finite,
    is_positive,
    nan_to_null,
)
from shelfwatch.functions.text import DEFAULT_PRODUCT_NAME, is_blank
from shelfwatch.functions.times import utc_day, is_in_date_range
from shelfwatch.operators.asof import with_run_number, with_run
from shelfwatch.operators.key_filter import build_duplicate_key_filter
from shelfwatch.operators.relational import keep_first, join_summary, hash_prefixed_keys
from shelfwatch.sources.schemas import DOUBLE, STRING, TIMESTAMP, columns

# How the style text of an agency's logo begins.
STYLE_LABEL_PREFIX = "background-image"

# The rules whose violation is counted but does not make an offer unusable.
TOLERATED_RULES = ("no_url",)

OFFER_DEDUP_KEY = ("store", "product", "price", "price_no_discount", "url", "timestamp")
CURRENT_OFFER_SCHEMA = columns(
    store=STRING,
    product=STRING,
    price=DOUBLE,
    price_no_discount=DOUBLE,
    price_currency=STRING,
    url=STRING,
    first_seen=TIMESTAMP,
    last_seen=TIMESTAMP,
)


def get_date_range(offers: DataFrame) -> tuple[date, date] | None:
    """The first and the last UTC day that has offers; None without any."""
    first, last = offers.select(
        utc_day(F.min("timestamp")), utc_day(F.max("timestamp"))
    ).first()
    return None if first is None else (first, last)


def filter_to_load_dates(table: DataFrame, load: DataFrame) -> DataFrame:
    """The offers of ``table`` from the first to the last day of ``load``; the scan skips the rest."""
    days = get_date_range(load)
    return table.filter(is_in_date_range("timestamp", *days) if days else F.lit(False))


def _violation_conditions() -> dict[str, Column]:
    price = F.col("price")
    listed = F.col("price_no_discount")
    return {
        "no_name": is_blank(F.col("product"))
        | (F.col("product") == DEFAULT_PRODUCT_NAME),
        "no_price": price.isNull() | ~is_positive(price),
        "list_below_price": is_finite(price) & is_finite(listed) & (listed < price),
        "list_sentinel": listed == PLACEHOLDER_LIST_PRICE,
        "unknown_currency": F.isnull("price_currency")
        | ~F.col("price_currency").isin(PESOS, DOLLARS),
        "no_url": F.isnull("url") | (F.col("url") == ""),
    }


def split_valid_offers(offers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The usable offers, and the others with the ``rules`` that they break."""
    breaches = _violation_conditions()
    unusable = F.greatest(
        *(test for rule, test in breaches.items() if rule not in TOLERATED_RULES)
    )
    rules = F.array_compact(
        F.array(*(F.when(test, rule) for rule, test in breaches.items()))
    )
    return offers.filter(~unusable), offers.filter(unusable).withColumn("rules", rules)


def count_rule_violations(offers: DataFrame) -> DataFrame:
    """Per store and broken rule, the number of ``violations`` and their ``share`` of its rows."""
    breaches = _violation_conditions()
    counts = (F.count_if(test).alias(rule) for rule, test in breaches.items())
    return (
        offers.groupBy("store")
        .agg(F.count("*").alias("offers"), *counts)
        .unpivot(["store", "offers"], list(breaches), "rule", "violations")
        .filter("violations > 0")
        .selectExpr("store", "rule", "violations", "violations / offers AS share")
    )


def compact_offers(offers: DataFrame, runs: DataFrame, work: str) -> DataFrame:
    """Each offer once per run, as first read, with ``run_id`` and the number of its ``copies``.

    Most offers have no copy. So hashes are counted first, and an offer whose hash occurs once stays
    in the task that scans it. Only the others are shuffled, and compared in full.
    """
    keys = [
        "run_id",
        "store",
        "product",
        "price",
        "price_no_discount",
        "price_currency",
        "url",
    ]
    others = [
        "timestamp",
        "installments",
        "installment_payment",
        "installment_currency",
    ]
    rows = with_run(offers, runs).withColumns(
        {name: nan_to_null(name) for name in ("price", "price_no_discount")}
    )
    suspected = build_duplicate_key_filter(rows, keys, offers.count(), work)
    groups = rows.filter(suspected).groupBy(*hash_prefixed_keys(keys))
    firsts = groups.agg(
        F.min(F.struct(*others)).alias("first"), F.count("*").alias("copies")
    )
    return firsts.select(*keys, "first.*", "copies").union(
        rows.filter(~suspected).selectExpr(*keys, *others, "1L")
    )


def count_label_usage(offers: DataFrame, labels: DataFrame) -> DataFrame:
    """The style labels that stand in for a store, whether they have a name yet, and how often."""
    stores = offers.groupBy("store").agg(
        F.count("*").alias("offers"), F.max("timestamp").alias("last_seen")
    )
    return (
        stores.join(labels, F.col("store") == F.col("style_label"), "left")
        .filter(
            F.isnotnull("style_label") | F.col("store").startswith(STYLE_LABEL_PREFIX)
        )
        .selectExpr(
            "store AS old_store",
            "coalesce(store_name, store) AS new_store",
            "style_label IS NOT NULL AS mapped",
            "offers",
            "last_seen",
        )
    )


def find_missing_offers(archived: DataFrame, table: DataFrame) -> DataFrame:
    """The archived offers that ``table`` lacks, each from the first file and record that has it."""
    candidates = keep_first(archived, OFFER_DEDUP_KEY, ["file_id", "record_no"])
    present = filter_to_load_dates(table, archived).select(*OFFER_DEDUP_KEY).distinct()
    return join_summary(candidates, present, OFFER_DEDUP_KEY, "left_anti")


def merge_current_offers(current: DataFrame, load: DataFrame) -> DataFrame:
    """Each product's newest offer among the ``current`` ones and a ``load``, as ``CURRENT_OFFER``.

    Ties go to the lowest values, nulls last. The merge is a minimum, so neither the order of
    loads nor their repetition matters.
    """
    values = ("price", "price_no_discount", "price_currency", "url")
    seen = load.selectExpr(
        "store", "product", *values, "timestamp AS first_seen", "timestamp AS last_seen"
    )
    newest_first = ", ".join(
        ["-unix_micros(last_seen)", *(f"{name} IS NULL, {name}" for name in values)]
    )
    return (
        current.unionByName(seen)
        .groupBy(*hash_prefixed_keys(["store", "product"]))
        .agg(
            F.expr(f"min(struct({newest_first})) AS newest"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .select(
            "store",
            "product",
            *(f"newest.{name}" for name in values),
            "first_seen",
            "last_seen",
        )
    )


def compute_assortment_changes(offers: DataFrame, runs: DataFrame) -> DataFrame:
    """Per store and run, its ``products`` and those ``added``, ``returned`` and ``removed``.

    Products are counted by the run in which they were last seen. The store's previous run is
    then found among those few counts, so a store's products never meet in one task.
    """
    products = with_run(offers, runs).groupBy(*hash_prefixed_keys(["store", "product"]))
    counts = (
        products.agg(F.sort_array(F.collect_set("run_no")).alias("seen_in"))
        .selectExpr("store", "seen_in", "posexplode(seen_in) AS (place, run_no)")
        .groupBy("store", "run_no", F.expr("get(seen_in, place - 1) AS last_seen"))
        .count()
    )
    in_order = Window.partitionBy("store").orderBy("run_no")
    by_run = (
        counts.withColumn(
            "previous_run",
            F.max("run_no").over(in_order.rangeBetween(Window.unboundedPreceding, -1)),
        )
        .groupBy("store", "run_no")
        .agg(
            F.expr("sum(count) AS products"),
            F.expr("sum(if(last_seen IS NULL, count, 0)) AS added"),
            F.expr("sum(if(last_seen < previous_run, count, 0)) AS returned"),
        )
    )
    removed = F.lag("products", default=0).over(in_order) + F.expr(
        "added + returned - products"
    )
    named = by_run.withColumn("removed", removed).join(with_run_number(runs), "run_no")
    return named.select("store", "run_id", "products", "added", "returned", "removed")


def find_load_gaps(
    offers: DataFrame, runs: DataFrame, thin: float = 0.5, swollen: float = 1.5
) -> DataFrame:
    """Runs in which a store's load is 'missing', or 'thin' or 'swollen' against its median load.

    Every load speaks for the runs up to the store's next one, which fills in those without offers.
    """
    loads = (
        with_run(offers, runs)
        .filter("run_id IS NOT NULL")
        .groupBy("store", "run_no")
        .count()
    )
    of_store = Window.partitionBy("store")
    # Mentioning the count lets this share the shuffle of the loads instead of scanning again.
    last_run = loads.filter("count > 0").select(F.max("run_no")).scalar()
    spans = loads.select(
        "store",
        "count",
        F.col("run_no").alias("loaded_in"),
        F.median("count").over(of_store).alias("usual"),
        (F.lead("run_no").over(of_store.orderBy("run_no")) - 1).alias("until"),
    ).withColumn("until", F.coalesce("until", last_run))
    count, usual = F.col("offers"), F.col("usual")
    finding = (
        F.when(count == 0, "missing")
        .when(count < usual * thin, "thin")
        .when(count > usual * swollen, "swollen")
    )
    return (
        spans.withColumn("run_no", F.explode(F.sequence("loaded_in", "until")))
        .withColumn("offers", F.expr("if(run_no = loaded_in, count, 0)"))
        .join(with_run_number(runs), "run_no")
        .select("store", "run_id", "offers", "usual", finding.alias("finding"))
        .filter("finding IS NOT NULL")
    )


def compute_daily_totals(offers: DataFrame, *counts: Column) -> DataFrame:
    """Per ``store`` and UTC ``day``: the ``offers``, any further ``counts``, and the sum of the finite prices."""
    amount = F.when(is_finite(F.col("price")), F.col("price")).otherwise(0.0)
    days = offers.groupBy("store", utc_day("timestamp").alias("day"))
    return days.agg(
        F.count("*").alias("offers"), *counts, F.sum(amount).alias("price_sum")
    )
