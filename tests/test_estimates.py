"""Sketches stay within their error bounds, and the median is exact."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta

from shelfwatch.operators.medians import exact_median
from shelfwatch.operators.sketches import QUANTILES
from shelfwatch.plans import prices
from tests.support import (
    assert_same_rows,
    group_rows,
    load,
    make_offer,
    read_priced_offers,
    collect_rows,
    write_tables,
)


def test_assortment_sizes(spark, data_dir):
    offers = load(data_dir, "offer_history")
    periods = defaultdict(list)
    first_day = min(row["timestamp"] for row in offers).date()
    for row in offers:
        day = row["timestamp"].date()
        starts = {
            "day": day,
            "week": day - timedelta(day.weekday()),
            "month": day.replace(day=1),
            "all": first_day,
        }
        for period in starts.items():
            periods[period].append((row["store"], row["product"]))
    actual = collect_rows(prices.approx_assortment_size(spark, data_dir))
    assert sorted((row["grain"], row["period_start"]) for row in actual) == sorted(
        periods
    )
    for row in actual:
        product_keys = periods[row["grain"], row["period_start"]]
        assert row["offers"] == len(product_keys)
        assert abs(row["products"] - len(set(product_keys))) <= max(
            2, 0.05 * len(set(product_keys))
        )


def test_price_quantiles(spark, data_dir):
    keys = ("store", "price_currency", "month")
    offers = (
        {**row, "month": row["timestamp"].date().replace(day=1)}
        for row in read_priced_offers(data_dir)
    )
    groups = group_rows(offers, *keys)
    actual = group_rows(
        collect_rows(prices.approx_price_quantiles(spark, data_dir)), *keys
    )
    assert actual.keys() == groups.keys()
    for key, (row,) in actual.items():
        amounts = [offer["price"] for offer in groups[key]]
        assert row["offers"] == len(amounts)
        assert row["p10"] <= row["p50"] <= row["p90"] <= row["p99"]
        for name, quantile in QUANTILES.items():
            assert row[name] in amounts
            assert sum(amount < row[name] for amount in amounts) <= (
                quantile + 0.01
            ) * len(amounts)
            assert sum(amount <= row[name] for amount in amounts) >= (
                quantile - 0.01
            ) * len(amounts)


def check_common_prices(spark, data_dir):
    counts = Counter(
        (row["price_currency"], row["price"]) for row in read_priced_offers(data_dir)
    )
    totals = Counter(currency for currency, _ in counts.elements())
    rows = collect_rows(prices.approx_common_prices(spark, data_dir))
    actual = {(row["price_currency"], row["price"]): row for row in rows}
    assert (
        actual.keys()
        >= {key for key, count in counts.items() if count >= 0.005 * totals[key[0]]}
        != set()
    )
    for key, row in actual.items():
        assert row["total"] == totals[key[0]]
        assert counts[key] >= 0.004 * row["total"]
        assert abs(row["offers"] - counts[key]) <= 0.001 * row["total"]


def test_common_prices(spark, data_dir):
    check_common_prices(spark, data_dir)


def test_common_prices_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    amounts = [0.5] * 500 + [0.4] * 399 + [float(n) for n in range(1, 99_102)]
    check_common_prices(
        spark,
        write_tables(
            tmp_path, offer_history=[make_offer(price=amount) for amount in amounts]
        ),
    )


def test_exact_median(spark):
    rng = random.Random(5)
    samplers = (
        lambda: rng.lognormvariate(0, 3),
        lambda: 1 + rng.random() / 500,
        lambda: float(rng.randint(1, 3)),
    )
    rows = [
        (key, samplers[key % 3](), rng.randint(1, 3))
        for key in range(90)
        for _ in range(1 + key // 3)
    ]
    values = defaultdict(list)
    for key, value, count in rows:
        values[key] += [value] * count
    counts = spark.createDataFrame(
        [*rows, (1, None, 50), (99, None, 1)], "key int, value double, count bigint"
    )
    expected = [
        {"key": key, "median": statistics.median(group)}
        for key, group in values.items()
    ]
    assert_same_rows(exact_median(counts, ["key"], "value"), expected)
