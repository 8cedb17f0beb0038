"""Compares shops based on the products they have in common."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.text import digest, identifies_product, match_name
from shelfwatch.operators.relational import keep_first, join_summary
from shelfwatch.operators.series import (
    SERIES_KEY,
    collect_yearly_closes,
    priced,
    with_previous_close,
)

ARTICLE_KEY = ("match_name", "price_currency")


def with_match_name(df: DataFrame) -> DataFrame:
    """Add the product's ``match_name`` and drop rows whose name does not identify a product."""
    # The generator blocks predicate pushdown, so the name is computed once and not again in the filter.
    normalized = df.withColumn(
        "match_name", F.explode(F.array(match_name(F.col("product"))))
    )
    return normalized.filter(identifies_product(F.col("match_name")))


def get_best_quotes(offers: DataFrame) -> DataFrame:
    """Return the price spread and cheapest store per article and day with two or more stores.

    Each store's quote is its lowest close. The history is scanned once. Names are normalized and shuffled
    once per series and year, and articles with a single series are filtered out early. The median uses
    partially aggregated counts per price point, so no task holds all quotes for a name that every shop sells.
    """
    day_key = [*ARTICLE_KEY, "day"]
    year_key = [*ARTICLE_KEY, "year"]
    listings = with_match_name(collect_yearly_closes(offers))
    shared_listings = join_summary(
        listings,
        listings.groupBy(*year_key).count().filter("count > 1"),
        year_key,
        "left_semi",
    )
    # Arrays of closes are much smaller than their exploded rows, so partitions must not be coalesced by size.
    num_partitions = int(offers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_store = shared_listings.repartition(num_partitions, *ARTICLE_KEY, "store")
    closes = by_store.select(
        *ARTICLE_KEY, "store", F.inline(F.arrays_zip("day", "price"))
    )
    quotes = closes.groupBy(*day_key, "store").agg(F.min("price").alias("price"))
    spreads = quotes.groupBy(*day_key).agg(
        F.count("*").alias("stores"),
        F.min("price").alias("lowest"),
        F.median("price").alias("median_price"),
        F.max("price").alias("highest"),
        F.expr("min(struct(price, store IS NULL, store)).store AS best_store"),
    )
    return spreads.filter("stores >= 2")


def compute_price_cut_responses(closes: DataFrame, window_days: int = 7) -> DataFrame:
    """Return each store's price ``cuts``, how many another store ``followed`` within ``window_days``, and the mean lag.

    Avoids a pairwise join of cuts. The min and max store name per article and day are enough to tell
    whether another store cut the price, so each cut checks at most ``window_days`` daily aggregates.
    """
    cuts = (
        with_match_name(with_previous_close(closes).filter("price < old_price"))
        .groupBy(*ARTICLE_KEY, "day", "store")
        .count()
    )
    lookahead_window = (
        Window.partitionBy(*ARTICLE_KEY)
        .orderBy(F.unix_date("day"))
        .rangeBetween(1, window_days)
    )
    # Referencing the count lets Spark reuse the shuffle for the cuts instead of recomputing them.
    later_cuts = (
        cuts.filter("count > 0")
        .groupBy(*ARTICLE_KEY, "day")
        .agg(F.min("store").alias("lowest"), F.max("store").alias("highest"))
        .select(
            *ARTICLE_KEY,
            "day",
            F.collect_list(F.struct("day", "lowest", "highest"))
            .over(lookahead_window)
            .alias("later"),
        )
    )
    lag_days_expr = "date_diff(array_min(filter(later, cut -> cut.lowest != store OR cut.highest != store).day), day)"
    return (
        join_summary(cuts, later_cuts.filter("size(later) > 0"), [*ARTICLE_KEY, "day"])
        .withColumn("wait", F.expr(lag_days_expr))
        .groupBy("store")
        .agg(
            F.expr("sum(count) AS cuts"),
            F.expr("sum(nvl2(wait, count, 0)) AS followed"),
            F.expr(
                "try_divide(sum(wait * count), sum(nvl2(wait, count, 0))) AS mean_lag_days"
            ),
        )
    )


def get_sellers_by_name(offers: DataFrame, max_sellers: int = 100) -> DataFrame:
    """Return each ``match_name`` with ``sellers``, a sorted array of the stores that sell it.

    Names sold by more than ``max_sellers`` stores, such as gift cards, are excluded because they
    do not indicate competition.
    """
    listings = (
        with_match_name(offers.select("product", "store").distinct())
        .select("match_name", "store")
        .distinct()
    )
    # One seller over the limit is enough to exclude a name, so no task needs to collect more than that.
    seller_no = F.row_number().over(Window.partitionBy("match_name").orderBy("store"))
    return (
        listings.withColumn("seller_no", seller_no)
        .filter(F.col("seller_no") <= max_sellers + 1)
        .groupBy("match_name")
        .agg(F.sort_array(F.collect_list("store")).alias("sellers"))
        .filter(F.size("sellers") <= max_sellers)
    )


def find_closest_competitors(
    offers: DataFrame, top_n: int = 3, max_sellers: int = 100
) -> DataFrame:
    """Return each store's ``top_n`` competitors, ranked by the number of shared match names.

    Names with the same sellers are aggregated first, so store pairs are generated once
    per distinct seller set instead of once per name.
    """
    seller_sets = get_sellers_by_name(offers, max_sellers).groupBy("sellers").count()
    seller_sets = seller_sets.withColumn("store", F.explode("sellers"))
    assortment_sizes = seller_sets.groupBy("store").agg(F.sum("count").alias("names"))
    rank = F.row_number().over(
        Window.partitionBy("store").orderBy(F.desc("shared"), "rival")
    )
    return (
        seller_sets.withColumn(
            "rival", F.explode(F.array_remove("sellers", F.col("store")))
        )
        .groupBy("store", "rival")
        .agg(F.sum("count").alias("shared"))
        .withColumn("place", rank)
        .filter(F.col("place") <= top_n)
        .join(assortment_sizes, "store")
        .selectExpr("store", "place", "rival", "shared", "shared / names AS overlap")
    )


def get_latest_log_prices(offers: DataFrame) -> DataFrame:
    """Return the ``log_price`` of the latest offer per store and article, breaking ties by lowest price."""
    order_by = [F.desc("timestamp"), "price"]
    latest_per_series = keep_first(
        priced(offers).select(*SERIES_KEY, "timestamp", "price"), SERIES_KEY, order_by
    )
    latest_offers = keep_first(
        with_match_name(latest_per_series), ["store", *ARTICLE_KEY], order_by
    )
    article_hash = digest(F.concat_ws("|", *ARTICLE_KEY))
    return latest_offers.select(
        "store", article_hash.alias("article"), F.log("price").alias("log_price")
    )
