"""Test rule change previews and usage counts against a pure Python reference. All shops are fictional."""

import json
from collections import Counter

import pytest

from shelfwatch.plans.loader import Inputs
from shelfwatch.plans.rule_runs import rule_change_preview, rule_usage
from shelfwatch.shops.rules import load_corrected_rules
from tests.slow_snapshots import get_reference_run
from tests.support import make_capture, platform_card, collect_rows, write_tables
from tests.test_rules import (
    BAKERY_RULE,
    BAKERY_HTML,
    PLATFORM_RULE,
    REDESIGN_RULE,
    run_rules,
    collect_sorted,
)

COUNT_COLUMNS = "accepted_before accepted_after gained lost renamed repriced other_currency relinked".split()


def write_rule_file(path, rules):
    path.write_text(json.dumps(rules))
    return str(path)


def run_preview(spark, base_dir, pages, proposed_rules, current_rules=None):
    rule_paths = write_rule_file(
        base_dir / "new.json", proposed_rules
    ), current_rules and write_rule_file(base_dir / "old.json", current_rules)
    return rule_change_preview(
        spark,
        write_tables(base_dir, page_captures=pages),
        f"{base_dir}/out",
        *rule_paths,
    )


def test_inferred_price_and_shown_currency_formats_need_no_cleaning_steps(
    spark, tmp_path
):
    raw_prices = [
        "$ 1.299,00",
        "U$S 1,299.50",
        "uyu 1.000",
        "only 7",
        "€ 3,5",
        "R$ 40",
        "$ ask",
    ]
    html = "".join(
        f"<li><b>{n}</b><i>{text}</i><s> </s></li>"
        for n, text in enumerate(raw_prices, 1)
    )
    rule = {
        "module": "kiosk",
        "cards": "li",
        "fields": {"name": "b", "price": "i", "old": "s"},
    }
    rule |= {
        "price_format": "inferred",
        "currency_format": "shown",
        "list_price_default": "if_empty",
    }
    rule |= {"currency_marks": [["€", "EUR"]], "default_currency": "U$S"}
    offers_df = run_rules(
        spark, tmp_path, [make_capture(1, html, module="kiosk")], [rule]
    )
    assert collect_sorted(
        offers_df, "product", "price", "price_no_discount", "price_currency"
    ) == [
        ("1", 1299, 1299, "$"),
        ("2", 1299.5, 1299.5, "U$S"),
        ("3", 1000, 1000, "$"),
        ("4", 7, 7, "U$S"),
        ("5", 3.5, 3.5, "EUR"),
    ]
    rejected = collect_sorted(
        spark.read.parquet(f"{tmp_path}/out/quarantine"), "pos", "reason"
    )
    assert rejected == [(6, "missing_field"), (7, "bad_number")]


def test_preview_counts_and_lists_each_change_type(spark, tmp_path):
    proposed_rule = {
        **BAKERY_RULE,
        "name_steps": [],
        "fields": {**BAKERY_RULE["fields"], "price": "i", "link": "b"},
    }
    proposed_rule |= {
        "currency": "if(card.price LIKE '%kr', NULL, 'NOK')",
        "currency_marks": [],
    }
    counts_df = run_preview(
        spark,
        tmp_path,
        [make_capture(1, BAKERY_HTML, module="bakery")] * 2,
        [proposed_rule],
        [BAKERY_RULE],
    )
    assert collect_sorted(counts_df, "run_id", "source", "store", *COUNT_COLUMNS) == [
        (1, "bakery", "Shop", 2, 2, 1, 1, 1, 1, 1, 1)
    ]
    changed_cards_df = spark.read.parquet(f"{tmp_path}/out/changed_cards")
    assert collect_sorted(
        changed_cards_df,
        "pos",
        "changes",
        "before.price",
        "after.price",
        "after.reason",
    ) == [
        (1, ["renamed", "repriced", "other_currency", "relinked"], 1200.5, 9, None),
        (2, ["lost"], 7, 7, "missing_field"),
        (4, ["gained"], 5, 5, None),
    ]
    assert not (tmp_path / "out/offers").exists()


def test_preview_compares_store_override_and_new_module_with_bundled_rules(
    spark, tmp_path
):
    pages = [
        make_capture(1, platform_card("New").replace("class=", "look=")),
        make_capture(2, platform_card("Not yet redesigned"), page_no=2),
        make_capture(3, platform_card("Untouched"), site_id=2, store="Other"),
        make_capture(4, BAKERY_HTML, module="bakery"),
    ]
    counts_df = run_preview(
        spark,
        tmp_path,
        pages,
        [PLATFORM_RULE, {**REDESIGN_RULE, "marker": "look="}, BAKERY_RULE],
    )
    assert collect_sorted(counts_df, "source", "store", *COUNT_COLUMNS[:4]) == [
        ("bakery", "Shop", 0, 2, 2, 0),
        ("platform", "Other", 1, 1, 0, 0),
        ("platform", "Shop", 1, 1, 1, 1),
    ]


def test_preview_reads_no_pages_for_unchanged_or_invalid_rules(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(Inputs, "read", None)
    assert (
        run_preview(
            spark, tmp_path, [make_capture(1, platform_card("Mesa"))], [PLATFORM_RULE]
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="bakery: price_format is 'roman'"):
        run_preview(
            spark,
            tmp_path,
            [],
            [PLATFORM_RULE, {**BAKERY_RULE, "price_format": "roman"}],
        )


def test_corrected_rules_change_only_prices_and_currencies(spark, sample_dir, tmp_path):
    counts = collect_rows(rule_change_preview(spark, sample_dir, str(tmp_path)))
    totals = {
        col_name: sum(row[col_name] for row in counts) for col_name in COUNT_COLUMNS
    }
    assert {row["source"] for row in counts} == {
        rule["module"] for rule in load_corrected_rules()
    }
    assert all(
        row["accepted_after"] == row["accepted_before"] + row["gained"] - row["lost"]
        for row in counts
    )
    assert (
        totals["renamed"] == totals["relinked"] == 0 < totals["repriced"]
        and totals["gained"] > totals["lost"]
    )
    rejection_reasons = {
        (row["capture_id"], row["pos"]): row["reason"]
        for row in get_reference_run(sample_dir).quarantine
    }
    for card in collect_rows(spark.read.parquet(f"{tmp_path}/changed_cards")):
        assert card["before"]["reason"] == rejection_reasons.get(
            (card["capture_id"], card["pos"])
        )


def test_rule_usage_applies_steps_sequentially_and_counts_only_first_currency_match(
    spark, tmp_path
):
    rule = {
        **BAKERY_RULE,
        "fields": {"name": "b", "price": "i.now | i", "typo": "u"},
        "name_steps": [["R", "B"], ["B"]],
    }
    rule |= {
        "price_steps": [["kr"], ["k"]],
        "currency_marks": [["€", "EUR"], ["€ 1", "ONE"], ["k", "SEK"]],
    }
    data_dir = write_tables(
        tmp_path, page_captures=[make_capture(1, BAKERY_HTML, module="bakery")] * 2
    )
    usage_df = rule_usage(
        spark,
        data_dir,
        rules_path=write_rule_file(tmp_path / "rules.json", [rule, PLATFORM_RULE]),
    )
    assert set(collect_sorted(usage_df, "module", "cards")) == {("bakery", 4)}
    assert collect_sorted(usage_df, "part", "place", "text", "used") == [
        *[
            ("currency_marks", 1, "€", 2),
            ("currency_marks", 2, "€ 1", 0),
            ("currency_marks", 3, "k", 1),
        ],
        *[
            ("fields", 1, "name", 4),
            ("fields", 2, "price", 4),
            ("fields", 3, "typo", 0),
        ],
        *[("name_steps", 1, "R", 2), ("name_steps", 2, "B", 3)],
        *[("price_steps", 1, "kr", 1), ("price_steps", 2, "k", 1)],
    ]


def test_bundled_field_usage_matches_reference_parser(spark, data_dir):
    card_counts, field_counts = Counter(), Counter()
    for page in get_reference_run(data_dir).pages:
        for card in page["cards"] or []:
            card_counts[page["module"]] += 1
            field_counts.update(
                (page["module"], name.lower())
                for name, text in card.items()
                if text is not None
            )
    usage = collect_rows(rule_usage(spark, data_dir).filter("part = 'fields'"))
    assert {row["module"]: row["cards"] for row in usage} == card_counts
    assert {
        (row["module"], row["text"]): row["used"] for row in usage if row["used"]
    } == field_counts
