"""Small edge cases for each job, with hand-computed expected rows."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pytest

from shelfwatch.plans import cards, crawl, market, prices, runs, warehouse
from tests.support import (
    START,
    assert_same_rows,
    time_at,
    make_capture,
    make_offer,
    write_tables,
)

CASES = {}


def register_case(job, columns, expected, **tables):
    CASES[job.__name__] = (
        job,
        tables,
        [dict(zip(columns.split(), row, strict=True)) for row in expected],
    )


def day(offset):
    return START.date() + timedelta(offset)


def make_price_series(prices_by_day, **overrides):
    """Build offers from a dict mapping each day offset to a price or a (price, list price) pair."""
    pairs = {
        offset: value if isinstance(value, tuple) else (value, value)
        for offset, value in prices_by_day.items()
    }
    return [
        make_offer(
            price=price,
            price_no_discount=list_price,
            timestamp=time_at(days=n),
            **overrides,
        )
        for n, (price, list_price) in pairs.items()
    ]


def pages(site_id, *statuses, first=1):
    source = {"site_id": site_id, "store": f"Shop {site_id}"}
    return [
        make_capture(100 * site_id + n, page_no=n, status=status, **source)
        for n, status in enumerate(statuses, first)
    ]


def make_site(site_id, **overrides):
    defaults = {
        "url_template": "https://shop.example/{}",
        "paging": "closed",
        "last_page": 2,
        "on_error": "skip",
    }
    return {
        "site_id": site_id,
        "module": "platform",
        "store": f"Shop {site_id}",
        **defaults,
        **overrides,
    }


def make_attempt(attempt_no, store, error=None, run_id=1, module="mall"):
    timestamps = {
        "started_at": time_at(minutes=10 * attempt_no),
        "ended_at": time_at(minutes=10 * attempt_no + 1),
    }
    keys = {
        "attempt_id": 1000 * run_id + 10 * ord(store) + attempt_no,
        "run_id": run_id,
        "module": module,
        "store": store,
    }
    return {**keys, **timestamps, "attempt": attempt_no, "error_text": error}


def raw_cards(*card_overrides):
    """Build one card per dict of overrides, starting from valid defaults. IDs start at 1 and every row is duplicated."""
    source = {
        "run_id": 1,
        "site_id": 1,
        "module": "mall",
        "store": "Shop",
        "page_no": 1,
    }
    defaults = {
        "name_raw": "Mesa",
        "href_raw": "/mesa",
        "price_raw": "$ 100",
        "captured_text": "01/29/2024 00:00:00",
    }
    return [
        {"card_id": n, "pos": n, **source, **defaults, **overrides}
        for n, overrides in enumerate(card_overrides, 1)
    ] * 2


MALL_RULE = {
    "module": "mall",
    "name_steps": [],
    "price_steps": [{"find": token, "put": ""} for token in ("USD", "$", ".")],
    "currency_marks": [{"find": "$", "put": "$"}, {"find": "USD", "put": "U$S"}],
}
CALENDAR = [
    {"run_id": run_id, "started_at": time_at(days=run_id), "started_by": "schedule"}
    for run_id in range(8)
]

register_case(
    crawl.page_gate,
    "capture_id verdict",
    [
        *((101 + n, "failed") for n in range(5)),
        *((201 + n, "store_lost") for n in range(7)),
        *((106, "parse"), (301, "parse"), (302, "failed"), (303, "cut")),
        *((401, "store_lost"), (402, "store_lost"), (501, "parse"), (601, "no_policy")),
    ],
    page_captures=[
        *pages(1, *[None] * 5, 500),
        *pages(2, *[None] * 6, 200),
        *pages(3, 200, 301, 200),
        *pages(4, 200, 404),
        *pages(5, 301),
        *pages(6, 200),
    ],
    site_catalog=[
        make_site(n, on_error=policy)
        for n, policy in enumerate(["budget", "budget", "break", "fail", "fail"], 1)
    ],
)
register_case(
    crawl.retry_resolution,
    "capture_id outcome tries waited_seconds",
    [
        (14, "gave_up", 5, 4.0),
        (24, "ok", 5, 4.0),
        (33, "pending", 4, 3.0),
        (40, "other_status", 1, 0.0),
    ],
    page_captures=[
        make_capture(10 * page_no + n, page_no=page_no, status=status)
        for page_no, statuses in enumerate(
            [[503] * 5 + [200], [None] * 4 + [200], [429] * 4, [301, 200]], 1
        )
        for n, status in enumerate(statuses)
    ],
)
register_case(
    crawl.open_paging_extent,
    "site_id good_pages stop_page state stop_status pages_beyond",
    [(1, 2, 2, "ended", 404, 1), (2, 0, 0, "unfinished", None, 2)],
    page_captures=[*pages(1, 200, 200, 404, 200, first=0), *pages(2, 200, 200)],
    site_catalog=[make_site(1, paging="open"), make_site(2, paging="open")],
)
register_case(
    crawl.refetch_list,
    "page_no reason tries last_status",
    [(2, "retryable", 1, 503), (4, "never_fetched", 0, None)],
    page_captures=pages(1, 200, 503, 301) * 2,
    site_catalog=[make_site(1, last_page=4)],
)
register_case(
    crawl.catalog_validation,
    "site_id problem",
    [
        (2, "duplicate"),
        (3, "no_pages"),
        (4, "bad_url"),
        (4, "page_ignored"),
        (5, "bad_paging"),
        (5, "bad_policy"),
    ],
    site_catalog=[
        make_site(1),
        make_site(2, store="Shop 1", args=[]),
        make_site(3, last_page=0),
        make_site(4, url_template="shop.example/all"),
        make_site(5, paging="Closed", on_error="retry"),
    ],
)
register_case(
    cards.raw_card_cleaning,
    "card_id price price_no_discount price_currency timestamp error",
    [
        (1, 1299.5, 1299.5, "U$S", time_at(hours=13), None),
        (2, 20.0, None, "$", time_at(hours=13), "bad_list_price"),
        (3, 20.0, 20.0, "$", None, "bad_time"),
    ],
    raw_cards=[
        {
            "card_id": card_id,
            "module": "m",
            "name_raw": "Mesa",
            "captured_text": "01/29/2024 13:00:00",
            **overrides,
        }
        for card_id, overrides in {
            1: {"price_raw": "USD 1.299,50"},
            2: {"price_raw": "20", "list_raw": "antes"},
            3: {"price_raw": "20", "captured_text": "02/30/2024 13:00:00"},
        }.items()
    ],
    cleaning_rules=[
        {
            "module": "m",
            "name_steps": [],
            "price_steps": [("USD", ""), (".", ""), (",", ".")],
            "currency_marks": [("USD", "U$S")],
            "default_currency": "$",
        }
    ],
)
register_case(
    runs.attempt_report,
    "store tries outcome next_attempt minutes last_error",
    [
        ("A", 2, "done", None, 11.0, "timeout"),
        ("B", 1, "failed", None, 1.0, "x"),
        ("C", 1, "unfinished", 5, 1.0, "x"),
    ],
    job_attempts=[
        make_attempt(1, "A", "timeout\nat page 3"),
        make_attempt(2, "A"),
        make_attempt(5, "B", "x"),
        make_attempt(4, "C", "x"),
    ],
)
register_case(
    runs.module_status,
    "module run_id state last_clean_run",
    [("mall", 2, "degraded", 1), ("bags", 1, "down", None)],
    job_attempts=[
        make_attempt(1, "A"),
        make_attempt(1, "A", None, 2),
        make_attempt(1, "B", "x", 2),
        make_attempt(5, "C", "x", 1, "bags"),
    ],
)
register_case(
    warehouse.assortment_changes,
    "run_id products added returned removed",
    [(0, 2, 2, 0, 0), (1, 2, 1, 0, 1), (3, 1, 0, 1, 2)],
    offer_history=[
        make_offer(name, timestamp=time_at(days=n))
        for name, n in zip("abbcca", (0, 0, 1, 1, 1, 3))
    ],
    crawl_runs=CALENDAR,
)
register_case(
    warehouse.snapshot_gaps,
    "run_id offers usual finding",
    [(1, 0, 4.0, "missing"), (2, 1, 4.0, "thin"), (7, 7, 4.0, "swollen")],
    offer_history=[
        make_offer(timestamp=time_at(days=n))
        for n, size in enumerate([4, 0, 1, 2, 4, 4, 6, 7])
        for _ in range(size)
    ],
    crawl_runs=CALENDAR,
)
register_case(
    prices.price_changes,
    "day previous_day old_price new_price price_ratio",
    [(day(9), day(1), 100.0, 80.0, 0.8)],
    offer_history=make_price_series({0: 100, 1: 70, 1.5: 100, 9: 90})
    + make_price_series({9: 80, 10: 0}),
)
register_case(
    prices.price_outliers,
    "price median_price direction",
    [(1000.0, 100.0, "high"), (10.0, 100.0, "low")],
    offer_history=make_price_series(dict(enumerate([10, 11, 100, 999, 1000])))
    + make_price_series({0: 1, 1: 1, 2: 1, 3: 99}, product="Few"),
)
register_case(
    prices.repricing_frequency,
    "month comparisons rises cuts median_size",
    [(date(2024, 1, 1), 2, 1, 1, 0.3), (date(2024, 2, 1), 1, 0, 0, None)],
    offer_history=make_price_series({0: 100, 1: 110, 2: 55, 3: 55}),
)
register_case(
    prices.store_price_index,
    "day matched link price_index",
    [(day(0), 0, 1.0, 100.0), (day(1), 2, 4.0, 400.0), (day(5), 1, 0.5, 200.0)],
    offer_history=make_price_series({0: 1, 1: 2, 5: 1})
    + make_price_series({0: 5, 1: 40}, product="B")
    + make_price_series({0: 9, 5: 1}, product="C"),
)
# The bilateral Jevons indices are J(0,1) = 2, J(1,2) = 2 and J(0,2) = sqrt(4 * 256) = 32.
# Relative to week 0, weeks 1 and 2 are therefore (2 * 2 * 16)^(1/3) and (32 * 4 * 32)^(1/3).
register_case(
    prices.market_price_index,
    "week series_count price_index",
    [(day(0), 2, 100.0), (day(7), 1, 400.0), (day(14), 2, 1600.0)],
    offer_history=make_price_series({0: 1, 7: 1, 13: 4, 14: 4})
    + make_price_series({0: 1, 14: 256}, product="B"),
)
register_case(
    prices.discount_rollup,
    "level closes discounted mean_depth",
    [
        *((level, 2, 2, 0.35) for level in ("week_store", "week")),
        *((level, 1, 0, None) for level in ("week_store", "week")),
        *((level, 3, 2, 0.35) for level in ("store", "all")),
    ],
    offer_history=make_price_series({0: (50, 100), 6: (80, 100), 7: (80, 1_000_000)}),
)
register_case(
    prices.top_discounts,
    "place product paid_share",
    [(1, "z", 0.1), *((rank, chr(63 + rank), 0.5) for rank in range(2, 21))],
    offer_history=[make_offer(chr(65 + n), 5, price_no_discount=10) for n in range(25)]
    + make_price_series({0: (1, 10)}, product="z"),
)
register_case(
    prices.inflated_list_prices,
    "day prior_high prior_low no_saving",
    [(day(31), 110.0, 100.0, True)],
    offer_history=make_price_series(
        {0: 150, 1: 110, 9: 100, 31: (100, 150), 32: (90, 200), 33: 100, 34: (50, 100)}
    ),
)
register_case(
    prices.sale_episodes,
    "first_day last_day closes lowest_price price_before price_after",
    [(day(0), day(9), 2, 70.0, None, 95.0), (day(11), day(11), 1, 60.0, 95.0, None)],
    offer_history=make_price_series({0: (80, 100), 9: (70, 100), 10: 95, 11: (60, 95)}),
)
register_case(
    market.cheapest_store,
    "match_name stores lowest median_price highest best_store",
    [("sillon xl", 4, 10.0, 15.0, 90.0, "B")],
    offer_history=[
        *(
            make_offer("Sillón XL", price, store=store)
            for store, price in [("a", 10), ("B", 50), ("C", 20), ("D", 90)]
        ),
        *(make_offer(name, 10, store="B") for name in ("SILLON  xl!", "XL Sillón")),
    ],
)
register_case(
    market.closest_competitors,
    "store place rival shared overlap",
    [
        (f"{store:03d}", rank, f"{competitor:03d}", 1, 1.0)
        for store in range(100)
        for rank, competitor in enumerate(
            [other for other in range(4) if other != store][:3], 1
        )
    ],
    offer_history=[
        make_offer(f"Sold by {count}", store=f"{store:03d}")
        for count in (100, 101)
        for store in range(count)
    ],
)
register_case(
    market.price_cut_responses,
    "store cuts followed mean_lag_days",
    [("First", 3, 1, 7.0), ("Second", 3, 0, None)],
    offer_history=[
        row
        for product, lag in {
            "Same day": 0,
            "A week": 7,
            "Too late": 8,
            "No name given": 1,
        }.items()
        for store, cut_day in (("First", 1), ("Second", 1 + lag))
        for row in make_price_series(
            {0: 100, cut_day: 90}, product=product, store=store
        )
    ],
)
register_case(
    cards.currency_audit,
    "assigned shown cards conflict",
    [
        ("$", "$", 1, False),
        ("$", "U$S", 2, True),
        ("$", "other", 1, True),
        ("U$S", "U$S", 1, False),
        ("none", "U$S", 1, False),
        ("none", "none", 1, False),
    ],
    raw_cards=raw_cards(
        *(
            {"price_raw": text}
            for text in ("$ 1", "U$S 1", "us$ 1", "R$ 1", "usd 1", "1", None)
        ),
        {"currency_raw": "USD"},
        {"module": "without_a_rule"},
    ),
    cleaning_rules=[MALL_RULE],
)
register_case(
    cards.price_format_audit,
    "card_id rule_price inferred_price finding",
    [
        (2, 125.0, 12.5, "misread"),
        (3, None, 1299.0, "rejected"),
        (4, None, 1299.0, "rejected"),
        (5, None, 3.0, "rejected"),
    ],
    raw_cards=raw_cards(
        *(
            {"price_raw": text}
            for text in (
                "$ 1.299",
                "12.5",
                "1.299,00",
                "1,299.00",
                "3 x 40",
                "7.",
                "ask",
                None,
            )
        ),
        {"module": "without_a_rule", "price_raw": "12.5"},
    ),
    cleaning_rules=[MALL_RULE],
)
register_case(
    cards.duplicate_drop_counts,
    "run_id cards dropped dropped_within_store dropped_with_url",
    [(1, 8, 5, 4, 2), (2, 1, 0, 0, 0)],
    raw_cards=raw_cards(
        *(
            {},
            {"price_raw": "USD 100"},
            {"href_raw": None},
            {"href_raw": None},
            {"href_raw": "/other"},
        ),
        *(
            {"store": "Rival"},
            {"name_raw": "mesa"},
            {"list_raw": "$ 120"},
            {"run_id": 2},
        ),
        *({"captured_text": None}, {"run_id": 3, "price_raw": "$ ask"}),
    ),
    cleaning_rules=[MALL_RULE],
)
register_case(
    crawl.latest_capture_per_url,
    "run_id url capture_id status html_chars captures",
    [(1, "/a", 2, 500, None, 2), (1, "/A", 4, 200, 2, 2), (2, "/a", 5, 200, 0, 2)],
    page_captures=[
        *[make_capture(1, "answered", url="/a", stored_at=time_at(days=9))] * 2,
        make_capture(2, None, url="/a", status=500, site_id=2, kind="home"),
        make_capture(4, "ñ\N{SHOPPING TROLLEY}", url="/A", fetched_at=START),
        make_capture(3, "at the same time", url="/A", fetched_at=START),
        make_capture(5, url="/a", run_id=2),
        make_capture(6, "fetched earlier", url="/a", run_id=2, fetched_at=START),
    ],
)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def run_job(job, data_dir, tables):
        return job(spark, write_tables(data_dir, **tables)).toArrow()

    with ThreadPoolExecutor(6) as pool:
        data_dirs = {name: tmp_path_factory.mktemp(name) for name in CASES}
        return {
            name: pool.submit(run_job, job, data_dirs[name], tables)
            for name, (job, tables, _) in CASES.items()
        }


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(results, name):
    expected = CASES[name][2]
    assert_same_rows(results[name].result().select(list(expected[0])), expected)
