"""Tests for loading seller offers from synthetic search results and comparing prices with the stores' own sites."""

import re
import unicodedata
from collections import Counter
from contextlib import suppress

from shelfwatch.plans.marketplace import (
    channel_price_gaps,
    marketplace_snapshot,
    unlisted_sellers,
)
from tests.slow_pages import parse
from tests.slow_snapshots import get_latest_capture, number
from tests.support import (
    assert_same_rows,
    time_at,
    make_capture,
    group_rows,
    load,
    make_offer,
    select_keys,
    platform_card,
    write_tables,
)


def result(seller, name, amount, symbol="$", old=""):
    old_price_html = (
        f'<s class="was"><span class="amount">{old}</span></s>' if old else ""
    )
    return (
        f'<li class="result"><a class="result-link" href="/{name}"><h2>{name}</h2></a>{old_price_html}<div class="now">'
        f'<span class="symbol">{symbol}</span><span class="amount">{amount}</span></div>'
        f'<span class="seller">{seller}</span></li>'
    )


def search(capture_id, *results, page_no=1, status=200):
    metadata = {
        "run_id": 1,
        "search_id": 1,
        "page_no": page_no,
        "url": f"/search/{page_no}",
        "status": status,
    }
    html = f'<ol class="results">{"".join(results)}</ol>'
    return {
        "capture_id": capture_id,
        "fetched_at": time_at(seconds=capture_id),
        "html": html,
        **metadata,
    }


SELLERS = [
    {"line_id": line_id, "seller": seller, "store": store}
    for line_id, (seller, store) in enumerate(
        [
            (" diseño\xa0", "Shop"),
            ("DISEÑO", "Late"),
            ("OUTLET", "Shop"),
            ("RIVAL", "Rival"),
            ("TYPO", "T"),
            (" ", "X"),
        ]
    )
]
PAGES = [
    search(1, result("DISEÑO", "Replaced", "1")),
    *[
        search(
            2,
            result("Diseño ", "Mesa", "1.200,50", old="1.500"),
            *[result("RIVAL", "MESA", "1.100")] * 2,
        )
    ]
    * 2,
    search(
        3,
        result("OUTLET", "mesa!", "900"),
        result("DISEÑO", "Silla", "30", "US$"),
        page_no=2,
    ),
    search(
        4,
        result("RIVAL", "Cama", "Agotado"),
        result("UNLISTED", "Mesa", "5"),
        result("", "Mesa", "6"),
        page_no=3,
    ),
    search(5, result("RIVAL", "Under an error", "7"), page_no=4, status=404),
]


def test_snapshot_loads_tracked_sellers_and_applies_seller_list_changes(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path, marketplace_pages=PAGES, marketplace_sellers=SELLERS
    )
    out = tmp_path / "out"
    snapshot = marketplace_snapshot(spark, data_dir, str(out), table="sellers.followed")
    actual = snapshot.select(
        "capture_id", "pos", "store", "price", "price_no_discount", "price_currency"
    )
    assert sorted(map(tuple, actual.collect())) == [
        (2, 1, "Shop", 1200.5, 1500, "$"),
        (2, 2, "Rival", 1100, 1100, "$"),
        (3, 1, "Shop", 900, 900, "$"),
        (3, 2, "Shop", 30, 30, "U$S"),
    ]
    counts = spark.read.parquet(f"{out}/sellers").select("seller", "offers")
    assert dict(counts.collect()) == {"DISEÑO": 2, "OUTLET": 1, "RIVAL": 1, "TYPO": 0}
    assert [
        row.reason
        for row in spark.read.parquet(f"{out}/marketplace_quarantine").collect()
    ] == ["bad_number"]
    counts = spark.read.parquet(f"{out}/marketplace_loads").select(
        "cards", "rejected", "duplicates", "offers"
    )
    assert tuple(counts.first()) == (6, 1, 1, 4)

    for num_unknown in (0, 1500):
        (tmp_path / "list.txt").write_text(
            "\n".join(["rival", "", *map(str, range(num_unknown))]), encoding="utf-8"
        )
        snapshot = marketplace_snapshot(
            spark,
            data_dir,
            sellers_file=f"{tmp_path}/list.txt",
            table="sellers.followed",
        )
        assert [row.seller for row in snapshot.collect()] == ["RIVAL"] and spark.table(
            "sellers.followed"
        ).count() == 1
        assert [path.name for path in (out / "marketplace_exports").iterdir()] == [
            "rival_01292024.csv"
        ]


def test_channel_gaps_use_lowest_price_per_channel_and_cheapest_competitor(
    spark, tmp_path
):
    store_pages = [
        make_capture(
            1,
            platform_card("Mesa", "1.000")
            + platform_card("Mésa", "2.000")
            + platform_card("Silla"),
        )
    ]
    data_dir = write_tables(
        tmp_path,
        marketplace_pages=PAGES,
        marketplace_sellers=SELLERS,
        page_captures=store_pages,
    )
    gaps = channel_price_gaps(spark, data_dir).collect()
    assert list(map(tuple, gaps)) == [(1, "Shop", "mesa", "$", 900, 1000, 0.9, 1100)]


FIELDS = {
    "product": "h2",
    "url": "a.result-link@href",
    "price": "div.now span.amount",
    "symbol": "div.now span.symbol",
    "old": "s.was span.amount",
}


def normalize_account(name):
    return (name or "").strip().upper()


def iter_cards_in_order(data_dir):
    pages = group_rows(
        load(data_dir, "marketplace_pages"), "run_id", "search_id", "page_no", "url"
    )
    for page in (get_latest_capture(captures) for _, captures in sorted(pages.items())):
        container = page["status"] == 200 and parse(page["html"]).follow("ol.results")
        for pos, card in enumerate(container.all("li.result") if container else [], 1):
            fields = {name: card.field(selector) for name, selector in FIELDS.items()}
            yield {
                **page,
                **fields,
                "pos": pos,
                "seller": normalize_account(card.field("span.seller")),
            }


def test_snapshot_matches_reference_on_sample_data(spark, sample_dir):
    lines = sorted(
        load(sample_dir, "marketplace_sellers"), key=lambda line: -line["line_id"]
    )
    store_by_seller = {
        normalize_account(line["seller"]): line["store"]
        for line in lines
        if normalize_account(line["seller"])
    }
    unique_offers = {}
    for card in (
        card
        for card in iter_cards_in_order(sample_dir)
        if card["seller"] in store_by_seller
    ):
        if None in select_keys(card, "product", "url", "price", "symbol").values():
            continue
        with suppress(ValueError):
            raw_prices = card["price"], (
                card["price"] if card["old"] is None else card["old"]
            )
            price, list_price = (
                number(text.replace(".", "").replace(",", ".")) for text in raw_prices
            )
            currency = (
                "U$S"
                if re.search(r"(?i)US\$|U\$S|USD", card["symbol"])
                else card["symbol"]
            )
            row = {
                **select_keys(card, "run_id", "seller", "product"),
                "store": store_by_seller[card["seller"]],
            }
            row |= {
                "price": price,
                "price_no_discount": list_price,
                "price_currency": currency,
            }
            unique_offers.setdefault(
                tuple(row.values()), row | select_keys(card, "capture_id", "pos", "url")
            )
    expected = list(unique_offers.values())
    assert_same_rows(
        marketplace_snapshot(spark, sample_dir).select(*expected[0]), expected
    )


def test_unlisted_sellers_match_reference_on_sample_data(spark, sample_dir):
    def get_normalized_names(rows):
        decomposed = {
            unicodedata.normalize("NFKD", row["product"] or "") for row in rows
        }
        unaccented = (
            "".join(char for char in name if not unicodedata.combining(char))
            for name in decomposed
        )
        return {
            " ".join(re.findall("[a-z0-9]+", name.lower())) for name in unaccented
        } - {"", "no name given"}

    offers_by_store = group_rows(load(sample_dir, "offer_history"), "store")
    names_by_store = {
        store: get_normalized_names(rows) for (store,), rows in offers_by_store.items()
    }
    store_counts = Counter(name for names in names_by_store.values() for name in names)
    listed_sellers = {
        "",
        *(
            normalize_account(line["seller"])
            for line in load(sample_dir, "marketplace_sellers")
        ),
    }
    expected = []
    for (seller,), cards in group_rows(
        iter_cards_in_order(sample_dir), "seller"
    ).items():
        distinctive_names = {
            name for name in get_normalized_names(cards) if store_counts[name] <= 100
        }
        neg_overlap, store = min(
            (-len(distinctive_names & names), store)
            for store, names in names_by_store.items()
        )
        if seller not in listed_sellers:
            best_match = {
                "closest_store": store if neg_overlap else None,
                "shared": -neg_overlap,
            }
            expected.append(
                {
                    "seller": seller,
                    "products": len(get_normalized_names(cards)),
                    **best_match,
                }
            )
    assert_same_rows(unlisted_sellers(spark, sample_dir), expected)


def test_unlisted_sellers_with_ties_common_products_and_missing_names(spark, tmp_path):
    names = {
        "tie": ["Mesa", "MÉSA!", "Silla", "Cama"],
        "gifts": ["Gift card"],
        "mute": ["", "No name given"],
    }
    cards = [
        result(seller, name, "junk")
        for seller, products in {**names, "rival": ["Mesa"]}.items()
        for name in products
    ]
    pages = [
        search(1, *cards, '<li class="result"><span class="seller">bare</span></li>')
    ]
    history = [make_offer("Gift card", store=str(i)) for i in range(101)]
    history += [make_offer("mesa", store="b"), make_offer("Silla", store="B")]
    data_dir = write_tables(
        tmp_path,
        marketplace_pages=pages * 2,
        marketplace_sellers=SELLERS,
        offer_history=history,
    )
    assert sorted(map(tuple, unlisted_sellers(spark, data_dir).collect())) == [
        ("BARE", 0, None, 0),
        ("GIFTS", 1, None, 0),
        ("MUTE", 0, None, 0),
        ("TIE", 3, "B", 1),
    ]
