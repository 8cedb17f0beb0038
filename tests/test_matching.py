"""Check set similarity, connected components, product lineage and price levels against brute-force references."""

import math
import random
import re
import unicodedata
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from shelfwatch.operators.components import connected_components
from shelfwatch.operators.levels import estimate_price_levels
from shelfwatch.operators.similarity import find_spanning_edges, find_similar_sets
from shelfwatch.plans import market
from tests.support import (
    assert_same_rows,
    group_rows,
    load,
    make_offer,
    read_priced_offers,
    write_tables,
)


def match_name(product):
    unaccented = "".join(
        c
        for c in unicodedata.normalize("NFKD", product)
        if not unicodedata.combining(c)
    )
    name = re.sub("[^a-z0-9]+", " ", unaccented.lower()).strip()
    return None if name in ("", "no name given") else name


def brute_force_similar_pairs(sets):
    for (a, left), (b, right) in combinations(sorted(sets.items()), 2):
        if 5 * (overlap := len(left & right)) >= 4 * (
            union_size := len(left) + len(right) - overlap
        ):
            yield a, b, overlap / union_size


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b, *_ in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def make_near_duplicates(seed):
    """Generate word sets sized around the algorithm selection thresholds, with variants differing by a few words."""
    rng, sets = random.Random(seed), set()
    for size in [*range(1, 22), 30, 44, 47, 48, 49, 55, 60, 130]:
        vocabulary = [f"w{n}" for n in range(size + size // 3 + 3)]
        base = rng.sample(vocabulary, size)
        for _ in range(25):
            subset = rng.sample(base, size - rng.randint(0, size // 5 + (size > 1)))
            sets.add(
                frozenset(
                    subset + rng.sample(vocabulary, rng.randint(0, size // 3 + 2))
                )
            )
    return dict(enumerate(sorted(sets, key=sorted)))


@pytest.mark.parametrize("seed", [1, 2])
def test_similar_sets_of_all_sizes(spark, tmp_path, seed):
    sets = make_near_duplicates(seed)
    sets_df = spark.createDataFrame(
        [(n, sorted(words)) for n, words in sets.items()], "id int, words array<string>"
    )
    expected = list(brute_force_similar_pairs(sets))
    pairs = find_similar_sets(sets_df, str(tmp_path), tile_size=3).select(
        "a.id", "b.id", "similarity"
    )
    assert sorted(map(tuple, pairs.collect())) == expected
    edges = set(
        map(tuple, find_spanning_edges(sets_df, str(tmp_path), tile_size=3).collect())
    )
    assert edges < {(a, b) for a, b, _ in expected} and find_connected_components(
        sets, edges
    ) == find_connected_components(sets, expected)


@pytest.mark.parametrize("common_words", [8, 20])
def test_name_clique_is_grouped_without_enumerating_pairs(
    spark, tmp_path, common_words
):
    prefix = " ".join(f"w{n}" for n in range(common_words))
    offers = [make_offer(f"{prefix} n{n}") for n in range(20_000)]
    groups = market.product_groups(spark, write_tables(tmp_path, offer_history=offers))
    assert [tuple(row) for row in groups.drop("match_name").distinct().collect()] == [
        (f"{prefix} n0", 20_000)
    ]


def test_similar_names_and_product_groups(spark, data_dir):
    names = {
        match_name(product)
        for product in {row["product"] for row in load(data_dir, "offer_history")}
    } - {None}
    pairs = list(
        brute_force_similar_pairs({name: frozenset(name.split()) for name in names})
    )
    expected = [
        {"name_a": a, "name_b": b, "similarity": similarity}
        for a, b, similarity in pairs
    ]
    assert_same_rows(market.similar_product_names(spark, data_dir), expected)
    groups = find_connected_components(names, pairs).items()
    expected = [
        {"match_name": name, "group_name": min(group), "group_size": len(group)}
        for name, group in groups
    ]
    assert_same_rows(market.product_groups(spark, data_dir), expected)


def test_connected_components_with_long_chains_and_hubs_across_partitions(
    spark, tmp_path, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(3)
    chain = rng.sample(range(600), 600)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, n) for n in range(700, 1300)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(220)
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "a int, b int"), str(tmp_path)
    ).collect()
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    roots = [
        (node, min(group)) for node, group in expected.items() if node != min(group)
    ]
    assert sorted(map(tuple, actual)) == sorted(roots)


def test_product_lineage(spark, data_dir):
    offers = [
        row
        for row in load(data_dir, "offer_history")
        if row["product"] not in ("", "No name given")
    ]
    first_seen_by_key = {
        key: min(row["timestamp"] for row in rows)
        for key, rows in group_rows(offers, "store", "product").items()
    }
    edges = [
        ((store, rows[0]["product"]), (store, row["product"]))
        for (store, url), rows in group_rows(offers, "store", "url").items()
        for row in rows
        if url
    ]
    expected = []
    for (store, product), lineage in find_connected_components(
        first_seen_by_key, edges
    ).items():
        first_seen, first_name = min(
            (first_seen_by_key[key], key[1]) for key in lineage
        )
        origin = {
            "first_name": first_name,
            "first_seen": first_seen,
            "names": len(lineage),
        }
        expected.append({"store": store, "product": product, **origin})
    assert any(row["names"] > 2 for row in expected)
    assert_same_rows(market.product_lineage(spark, data_dir), expected)


def least_squares_levels(data_dir):
    quotes_by_product = defaultdict(dict)
    for row in sorted(
        read_priced_offers(data_dir), key=lambda row: (row["timestamp"], -row["price"])
    ):
        if name := match_name(row["product"]):
            quotes_by_product[name, row["price_currency"]][row["store"]] = math.log(
                row["price"]
            )
    multi_store_quotes = [
        quotes for quotes in quotes_by_product.values() if len(quotes) > 1
    ]
    stores = sorted({store for quotes in multi_store_quotes for store in quotes})
    one_hot = np.eye(len(stores) + len(multi_store_quotes))
    design_rows = [
        one_hot[stores.index(store)] + one_hot[len(stores) + n]
        for n, quotes in enumerate(multi_store_quotes)
        for store in quotes
    ]
    targets = [
        log_price for quotes in multi_store_quotes for log_price in quotes.values()
    ] + [0] * len(stores)
    solution = np.linalg.lstsq(
        np.vstack([*design_rows, math.sqrt(5) * one_hot[: len(stores)]]), targets
    )[0]
    return [
        {
            "store": store,
            "articles": sum(store in quotes for quotes in multi_store_quotes),
            "price_level": math.exp(level),
        }
        for store, level in zip(stores, solution)
    ]


def test_price_levels(spark, data_dir):
    assert_same_rows(
        market.store_price_levels(spark, data_dir), least_squares_levels(data_dir)
    )


def test_price_levels_handle_skew_from_product_sold_by_every_store(spark, tmp_path):
    rng = random.Random(3)
    sellers = {"milk": range(8), "lamp": [0, 1], "sofa": [1, 2, 5]}
    quotes = [
        (name, f"Shop {n}", rng.uniform(50, 150))
        for name, store_ids in sellers.items()
        for n in store_ids
    ]
    data_dir = write_tables(
        tmp_path,
        offer_history=[
            make_offer(name, price, store=store) for name, store, price in quotes
        ],
    )
    prices = spark.createDataFrame(quotes, "article string, store string, price double")
    log_prices = prices.selectExpr("article", "store", "ln(price) AS log_price")
    assert_same_rows(
        estimate_price_levels(log_prices, f"{tmp_path}/work", sellers_in_a_task=3),
        least_squares_levels(data_dir),
    )
