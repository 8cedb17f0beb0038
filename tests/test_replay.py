"""Test recovery of quarantined cards. The malformed prices are synthetic test data."""

import json

import pytest

from shelfwatch.operators.replay import reparse_quarantined_cards
from shelfwatch.plans import loader, snapshots
from tests.support import make_capture, platform_card, write_tables

# Module, card and the expected (price, list price, currency) after reparsing, or None if unrecoverable.
CARDS = [
    ("linens", {"price": "$ 99,50", "old": "antes"}, (99.5, 99.5, "$")),
    ("linens", {"price": "U$S 1,299.00", "old": "U$S 1.500"}, (1299, 1500, "U$S")),
    ("linens", {"price": "R$ 5,50"}, None),
    ("linens", {"price": "5,50"}, None),
    ("linens", {"price": "$ consultar"}, None),
    ("gadgets", {"price": "$ 1,5", "symbol": "usd"}, (1.5, 1.5, "U$S")),
    ("office", {"price": "$ 1", "sale": "U$S 8", "old": "$ 9"}, (8, 9, "U$S")),
    ("deals", {"price": "$ 1", "sale": "$ 8 c/u", "old": "$ 1.000.000"}, (8, 8, "$")),
    ("audio", {"price": "u$s 7*", "old": "u$s 9"}, (7, 7, "U$S")),
    (
        "bazaar",
        {"box": "Precio habitual U$S 1.200,5Precio de oferta U$S 990", "old": "x"},
        (990, 1200.5, "U$S"),
    ),
    (
        "fashion",
        {"box": "De $ 1.500,00 Para $ 990,90 O 12 x de $ 82 sin interés"},
        (990.9, 1500, "$"),
    ),
    ("fashion", {"box": "$ 990"}, None),
    ("mall", {"box": "$U 1.500* $U 1.200*"}, (1200, 1500, "$")),
    ("telecom", {"heading": "A solo U$S 12,5"}, (12.5, 12.5, "U$S")),
    (
        "telecom",
        {"heading": "Oferta", "plan": "Por $ 1 mes y 2.499,9"},
        (2499.9, 2499.9, "$"),
    ),
]


def test_reparse_quarantined_cards(spark):
    rows = [
        (pos, module, "bad_number", json.dumps({"card": card}))
        for pos, (module, card, _) in enumerate(CARDS)
    ]
    actual = reparse_quarantined_cards(
        spark.createDataFrame(
            rows, "pos int, module string, reason string, evidence string"
        )
    ).collect()
    expected = {pos: parsed for pos, (_, _, parsed) in enumerate(CARDS) if parsed}
    assert {
        row.pos: (row.price, row.price_no_discount, row.price_currency)
        for row in actual
    } == expected


def test_interrupted_or_repeated_replay_loads_each_offer_exactly_once(
    spark, tmp_path, monkeypatch
):
    prices = [
        ("Mesa", "5 c/u"),
        ("Mesa", "5"),
        ("Silla", "7*"),
        ("Silla", "7 c/u"),
        ("Cama", "gratis"),
    ]
    data_dir = write_tables(
        tmp_path,
        page_captures=[
            make_capture(1, "".join(platform_card(*card) for card in prices))
        ],
    )
    output_dir = f"{tmp_path}/out"

    def collect_positions(df):
        return sorted(row.pos for row in df.collect())

    def raise_interrupt(*_, **__):
        raise KeyboardInterrupt

    snapshots.full_run_snapshot(spark, data_dir, output_dir)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(loader, "replace_partitions", raise_interrupt)
        snapshots.quarantine_replay(spark, data_dir, output_dir)
    for _ in range(2):
        assert collect_positions(
            snapshots.quarantine_replay(spark, data_dir, output_dir)
        ) == [3]
        assert collect_positions(spark.read.parquet(f"{output_dir}/offers")) == [2, 3]
        assert collect_positions(spark.read.parquet(f"{output_dir}/quarantine")) == [5]
    assert collect_positions(
        snapshots.full_run_snapshot(spark, data_dir, output_dir)
    ) == [2]
