"""Test the models for holdout accuracy, reproducibility and data leakage."""

import math
import re
import statistics
from contextlib import suppress
from collections import Counter, defaultdict

import numpy as np

from shelfwatch.functions.markup import HtmlPage
from shelfwatch.models.layout_rules import (
    to_rule_table,
    layout_rule_learning,
    learned_rule_run,
    propose_rules,
)
from shelfwatch.models.name_prices import price_from_name_model
from shelfwatch.models.price_forecast import price_change_forecast
from shelfwatch.models.product_matches import product_match_model
from shelfwatch.models.product_types import product_type_model
from shelfwatch.plans.prices_sql import PRICE_CHANGES, PRICES_IN_PESOS
from shelfwatch.shops.rules import compile_rules
from shelfwatch.sources.tables import read_table
from tests.slow_pages import extract_cards
from tests.slow_snapshots import parse_card, get_reference_run
from tests.support import (
    assert_same_rows,
    make_capture,
    group_rows,
    load,
    make_offer,
    platform_card,
    collect_rows,
    run_sql,
    write_tables,
)


def held_out(rows, label_col):
    labeled = [row for row in rows if row[label_col] is not None]
    holdout = [row for row in rows if row["held_out"]]
    assert (
        all(row[label_col] is not None for row in holdout)
        and 0.1 <= len(holdout) / len(labeled) <= 0.3
    )
    return holdout


def read_quality_metrics(spark, output_dir):
    assert (output_dir / "model/metadata").exists()
    return spark.read.parquet(f"{output_dir}/quality").first()


def test_product_types(spark, sample_dir, tmp_path):
    label_counts = defaultdict(Counter)
    for label in load(sample_dir, "product_labels"):
        label_counts[label["product"]].update(filter(None, [label["product_type"]]))
    rows = collect_rows(product_type_model(spark, sample_dir, str(tmp_path)))
    products = {row["product"] for row in load(sample_dir, "offer_history")}
    assert sorted(row["product"] for row in rows) == sorted(products)
    for row in rows:
        counts = label_counts[row["product"]]
        assert row["predicted"] and row["label"] == min(
            counts,
            key=lambda product_type: (-counts[product_type], product_type),
            default=None,
        )
    assert (
        statistics.mean(
            row["predicted"] == row["label"] for row in held_out(rows, "label")
        )
        > 0.85
    )
    assert read_quality_metrics(spark, tmp_path).accuracy > 0.85


def test_product_types_with_single_label_handle_blank_unseen_and_uppercase_names(
    spark, tmp_path
):
    offers = [make_offer(name) for name in ("", "🔥", "Mesa", "MESA", "never seen")]
    labels = [{"label_id": 1, "product": "Mesa", "product_type": "muebles"}]
    rows = collect_rows(
        product_type_model(
            spark, write_tables(tmp_path, offer_history=offers, product_labels=labels)
        )
    )
    assert [row["predicted"] for row in rows] == ["muebles"] * 5


def test_product_matches_ignore_order_and_case(spark, sample_dir, tmp_path):
    rows = collect_rows(product_match_model(spark, sample_dir, f"{tmp_path}/out"))
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in rows
    )
    accuracy = statistics.mean(
        row["predicted"] == row["same_article"]
        for row in held_out(rows, "same_article")
    )
    assert accuracy > 0.9 and math.isclose(
        accuracy, read_quality_metrics(spark, tmp_path / "out").accuracy
    )

    swapped_pairs = [
        {
            **pair,
            "product_a": pair["product_b"].encode().swapcase().decode(),
            "product_b": pair["product_a"],
        }
        for pair in load(sample_dir, "match_labels")
    ]
    assert_same_rows(
        product_match_model(spark, write_tables(tmp_path, match_labels=swapped_pairs)),
        rows,
    )


def test_product_matches_handle_single_class_labels(spark, tmp_path):
    pairs = [
        {
            "pair_id": n,
            "product_a": "",
            "product_b": "x" * n,
            "same_article": n > 1 or None,
        }
        for n in range(4)
    ]
    rows = collect_rows(
        product_match_model(spark, write_tables(tmp_path, match_labels=pairs))
    )
    assert len(rows) == 4 and all(0 <= row["score"] <= 1 for row in rows)


def test_forecast_ranks_price_changes_higher_without_test_day_leakage(
    spark, sample_dir, tmp_path
):
    offers = load(sample_dir, "offer_history")
    test_day = max(row["timestamp"] for row in offers).date()
    forecast_df = price_change_forecast(spark, sample_dir, f"{tmp_path}/out")
    rows = collect_rows(forecast_df)
    series_keys = ("store", "product", "price_currency")
    changes = (
        row
        for row in run_sql(sample_dir, PRICE_CHANGES).to_pylist()
        if row["day"] == test_day
    )
    assert (
        group_rows((row for row in rows if row["changed"]), *series_keys).keys()
        == group_rows(changes, *series_keys).keys()
    )

    positive_scores, negative_scores = (
        np.array([row["score"] for row in rows if row["changed"] == label])
        for label in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert (
        auc > 0.65
        and abs(auc - read_quality_metrics(spark, tmp_path / "out").auc) < 0.005
    )

    perturbed_offers = [
        (
            {**row, "price": row["price"] * 3}
            if row["price"] and row["timestamp"].date() == test_day
            else row
        )
        for row in offers
    ]
    perturbed_forecast_df = price_change_forecast(
        spark, write_tables(tmp_path, offer_history=perturbed_offers)
    )
    assert_same_rows(perturbed_forecast_df.drop("changed"), forecast_df.drop("changed"))


def test_price_from_name_model(spark, sample_dir, tmp_path):
    rows = collect_rows(price_from_name_model(spark, sample_dir, str(tmp_path)))
    closing_prices = run_sql(sample_dir, PRICES_IN_PESOS).to_pylist()
    prices_by_product = group_rows(
        (row for row in closing_prices if row["price_pesos"]), "product"
    )
    medians = {
        product: statistics.median(row["price_pesos"] for row in daily_rows)
        for (product,), daily_rows in prices_by_product.items()
    }
    products = {row["product"] for row in load(sample_dir, "offer_history")}
    assert {row["product"]: row["actual"] for row in rows} == {
        product: medians.get(product) for product in products
    }
    assert all(0 < row["estimate"] < math.inf for row in rows)

    holdout = held_out(rows, "actual")
    baseline = statistics.median(
        row["actual"] for row in rows if row["actual"] and not row["held_out"]
    )
    log_error = statistics.mean(
        abs(math.log(row["estimate"] / row["actual"])) for row in holdout
    )
    assert log_error < 0.5 * statistics.mean(
        abs(math.log(baseline / row["actual"])) for row in holdout
    )
    assert math.isclose(log_error, read_quality_metrics(spark, tmp_path).log_error)
    assert_same_rows(price_from_name_model(spark, sample_dir), rows)


def test_price_from_name_model_with_single_priced_product(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, offer_history=[make_offer("Mesa", 250.0), make_offer("", None)]
    )
    assert [
        round(row["estimate"])
        for row in collect_rows(price_from_name_model(spark, data_dir))
    ] == [250, 250]


def test_proposes_rules_only_for_unrecognized_layouts(spark, tmp_path):
    prices = {"Mesa": 1200.0, "Silla": 300.0, "Cama": 5000.0}
    cards_html = "".join(
        f'<li class="tile"><i>-10%</i><b id="n{price}" role="title">{name.upper()}</b>'
        f'<b class="eur">$ {price:.0f}</b></li>'
        for name, price in {**prices, "Novedad": 70.0}.items()
    )
    pages = [
        make_capture(1, f"<ul><li>Menu</li></ul><ul>{cards_html}</ul>", module="new"),
        make_capture(2, "".join(map(platform_card, prices))),
    ]
    data_dir = write_tables(
        tmp_path,
        page_captures=pages,
        offer_history=[make_offer(*item) for item in prices.items()],
    )
    proposals_df = layout_rule_learning(spark, data_dir).select(
        "module", "role", "tag", "attribute", "value"
    )
    assert sorted(map(tuple, proposals_df.collect())) == [
        ("new", "card", "li", "class", "tile"),
        ("new", "name", "b", "role", "title"),
        ("new", "price", "b", "class", "eur"),
    ]


def test_proposes_rules_for_names_split_across_tags_when_card_selector_still_matches(
    spark, tmp_path
):
    prices = {
        "Mesa de roble muy larga y ancha": 1200.0,
        "Sillón de cuero muy suave y bajo": 300.0,
    }
    cards_html = "".join(
        f'<div data-disp="1"><h5>{" ".join(f"<em>{word}</em>" for word in name.split())}</h5><u>$ {price:.0f}</u></div>'
        for name, price in prices.items()
    )
    known_offers = [make_offer(*item) for item in prices.items()]
    data_dir = write_tables(
        tmp_path,
        page_captures=[make_capture(1, cards_html)],
        offer_history=known_offers,
    )
    proposals_df = layout_rule_learning(spark, data_dir)
    assert {row.role: row.tag for row in proposals_df.collect()} == {
        "card": "div",
        "name": "h5",
        "price": "u",
    }


def test_product_types_detect_keyword_inside_name_without_spaces(spark, tmp_path):
    type_by_keyword = {"Cartera": "bag", "Sandalia": "shoe"}
    type_by_name = {
        f"Nuevisima{n}{word}{n}Artesanal": product_type
        for word, product_type in type_by_keyword.items()
        for n in range(20)
    }
    labels = [
        {"product": name, "product_type": product_type}
        for name, product_type in type_by_name.items()
    ]
    offers = [
        make_offer(f"NuevisimaGran{word}MuyArtesanal") for word in type_by_keyword
    ]
    predictions_df = product_type_model(
        spark, write_tables(tmp_path, product_labels=labels, offer_history=offers)
    )
    assert [row.predicted for row in predictions_df.orderBy("product").collect()] == [
        "bag",
        "shoe",
    ]


def test_learned_rules_extract_names_and_prices_from_next_run(
    spark, sample_dir, tmp_path
):
    pages = [page for page in get_reference_run(sample_dir).pages if page["cards"]]
    first_run = min(page["run_id"] for page in pages)
    captures_df = read_table(spark, sample_dir, "page_captures").filter(
        f"run_id = {first_run}"
    )
    proposals_df = propose_rules(
        captures_df, read_table(spark, sample_dir, "offer_history"), {}, str(tmp_path)
    )
    rules = compile_rules(
        [row.asDict() for row in to_rule_table(proposals_df).collect()]
    )
    layouts = {
        (m.source, store): m.layout
        for m in rules.modules
        for store in rules.takeovers[m.name].stores
    }
    assert rules.faults == {}

    def extract_digits(text):
        return re.sub("[^0-9]", "", text or "")

    name_matches, price_matches = [], []
    for page in (page for page in pages if page["run_id"] == first_run + 1):
        html_page, layout = HtmlPage(page["html"]), layouts.get(
            (page["module"], page["store"])
        )
        name_field = layout and layout.fields.get("name")
        names = (
            {
                (html_page.read(name_field, card) or "").strip()
                for card in layout.find_cards(html_page, "")
            }
            if name_field
            else set()
        )
        name_matches += [
            card["name"].strip() in names for card in page["cards"] if card["name"]
        ]
        price_field = layout and layout.fields.get("price")
        amounts = (
            {
                extract_digits(html_page.read(price_field, card))
                for card in layout.find_cards(html_page, "")
            }
            if price_field
            else set()
        )
        expected_amounts = (
            extract_digits(card.get("sale") or card.get("price"))
            for card in page["cards"]
        )
        price_matches += [amount in amounts for amount in expected_amounts if amount]
    assert statistics.mean(name_matches) > 0.9 and statistics.mean(price_matches) > 0.8


def test_learned_rules_load_offers_from_redesigned_shops(spark, sample_dir):
    expected = set()
    for page in (
        page
        for page in get_reference_run(sample_dir).pages
        if "data-v2-" in (page["html"] or "")
    ):
        for card in (
            extract_cards({**page, "html": page["html"].replace("data-v2-", "")}) or []
        ):
            with suppress(KeyError, ValueError):
                values, _ = parse_card(page["module"], card, "")
                expected.add(
                    (
                        page["store"],
                        values["product"],
                        values["price"],
                        values["price_currency"],
                    )
                )
    actual = learned_rule_run(spark, sample_dir).select(
        "store", "product", "price", "price_currency"
    )
    actual = set(map(tuple, actual.collect()))
    assert len(actual & expected) > 0.85 * max(len(actual), len(expected))
