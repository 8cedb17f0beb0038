"""Entity resolution for product names: by token similarity across shops, and by shared URLs within a shop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.text import DEFAULT_PRODUCT_NAME, digest
from shelfwatch.operators.competition import with_match_name
from shelfwatch.operators.components import connected_components
from shelfwatch.operators.relational import join_summary
from shelfwatch.operators.similarity import find_spanning_edges, find_similar_sets
from shelfwatch.sinks.folders import materialize


def _tokenize_names(offers: DataFrame) -> DataFrame:
    """Tokenize each distinct ``match_name`` into sorted, distinct ``words``."""
    names = (
        with_match_name(offers.select("product").distinct())
        .select("match_name")
        .distinct()
    )
    return names.withColumn(
        "words", F.expr("sort_array(array_distinct(split(match_name, ' ')))")
    )


def similar_names(offers: DataFrame, work: str) -> DataFrame:
    """Find all pairs of match names whose token sets have a Jaccard similarity of at least 0.8."""
    names = materialize(
        _tokenize_names(offers).withColumn("id", digest(F.col("match_name"))), work
    )
    return find_similar_sets(names, work).selectExpr(
        "least(a.match_name, b.match_name) AS name_a",
        "greatest(a.match_name, b.match_name) AS name_b",
        "similarity",
    )


def _with_component(nodes: DataFrame, edges: DataFrame, work: str) -> DataFrame:
    """Add the connected component ``root`` of each ``node``. An isolated node is its own root."""
    return nodes.join(connected_components(edges, work), "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def name_groups(offers: DataFrame, work: str) -> DataFrame:
    """Cluster similar match names transitively. Label each with its group's size and first name in sort order."""
    names = materialize(
        _tokenize_names(offers).withColumn("id", digest(F.array_join("words", " "))),
        work,
    )
    token_sets = materialize(names.select("id", "words").distinct(), work)
    labeled = _with_component(
        names.selectExpr("match_name", "id AS node"),
        find_spanning_edges(token_sets, work),
        work,
    )
    groups = labeled.groupBy("root").agg(
        F.min("match_name").alias("group_name"), F.count("*").alias("group_size")
    )
    return join_summary(labeled, groups, ["root"], "inner").select(
        "match_name", "group_name", "group_size"
    )


def lineages(offers: DataFrame, work: str) -> DataFrame:
    """Map each store's product names to the earliest name they are connected to through shared URLs.

    Names that share a URL are linked to a single hub node rather than pairwise.
    """
    observations = materialize(
        offers.filter(~F.col("product").isin("", DEFAULT_PRODUCT_NAME))
        .groupBy("store", "product", "url")
        .agg(F.min("timestamp").alias("first_seen"))
        .withColumn(
            "node", digest(F.concat_ws(":", F.length("store"), "store", "product"))
        ),
        work,
    )
    product_urls = observations.filter("url != ''")
    hubs = product_urls.groupBy("url", "store").agg(
        F.min("node").alias("hub"), F.count("*").alias("names")
    )
    edges = join_summary(
        product_urls, hubs.filter("names > 1"), ["url", "store"], "inner"
    ).select("node", "hub")

    names = observations.groupBy("node", "store", "product").agg(
        F.min("first_seen").alias("seen")
    )
    labeled = _with_component(names, edges, work)
    groups = labeled.groupBy("root").agg(
        F.min(F.struct("seen", "product")).alias("first"), F.count("*").alias("names")
    )
    return join_summary(labeled, groups, ["root"], "inner").selectExpr(
        "store",
        "product",
        "first.product AS first_name",
        "first.seen AS first_seen",
        "names",
    )
