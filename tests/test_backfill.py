"""Check the backfill of offers omitted by the default rules against the reference implementation."""

import copy

from shelfwatch.plans import snapshots
from tests.slow_pages import extract_cards
from tests.slow_snapshots import get_latest_capture, get_reference_run
from tests.support import (
    assert_same_rows,
    make_capture,
    group_rows,
    select_keys,
    platform_card,
    write_tables,
)

EMPTY_INSTALLMENTS = {
    "installments": None,
    "installment_payment": 0.0,
    "installment_currency": "",
}
OFFER_KEY = ("run_id", "store", "product", "price", "price_no_discount")


def get_first_per_key(accepted, *keys):
    sorted_cards = (card for *_, card in sorted(accepted, key=lambda item: item[0]))
    return {
        key: {**cards[0], **EMPTY_INSTALLMENTS}
        for key, cards in group_rows(sorted_cards, *keys).items()
    }


def get_expected_backfill(reference):
    """Return the offers the backfill should add and the landing page cards it should quarantine."""
    loaded = group_rows(reference.offers(), "capture_id", "pos")
    platform_offers = get_first_per_key(
        [item for item in reference.accepted if item[2]["module"] == "platform"],
        *OFFER_KEY,
        "price_currency",
    )
    added = [
        {**row, "cause": "shared_price"}
        for row in platform_offers.values()
        if (row["capture_id"], row["pos"]) not in loaded
    ]

    landing_run = copy.copy(reference)
    by_url = group_rows(
        reference.captures, "module", "kind", "run_id", "site_id", "url"
    )
    landing_run.accepted, landing_run.quarantine = [], []
    for entry in (
        entry for entry in reference.subcategories if entry["verdict"] == "one_page"
    ):
        page = get_latest_capture(
            by_url[
                "hardware", "landing", entry["run_id"], entry["site_id"], entry["url"]
            ]
        )
        landing_run.read_page(
            {**page, "cards": extract_cards(page)},
            [entry["group_no"], entry["entry_no"]],
        )
    hardware_offers = group_rows(reference.module_offers("hardware"), *OFFER_KEY)
    added += [
        {**row, "cause": "one_page"}
        for key, row in get_first_per_key(landing_run.accepted, *OFFER_KEY).items()
        if key not in hardware_offers
    ]
    return added, [
        rows[0]
        for rows in group_rows(landing_run.quarantine, "capture_id", "pos").values()
    ]


def test_backfill_adds_only_omitted_offers(spark, data_dir, tmp_path):
    added, rejected = get_expected_backfill(get_reference_run(data_dir))
    assert_same_rows(
        snapshots.omitted_offer_backfill(spark, data_dir, str(tmp_path)), added
    )
    offers_df = spark.read.parquet(f"{tmp_path}/offers").select("capture_id", "pos")
    assert_same_rows(
        offers_df,
        [
            select_keys(row, "capture_id", "pos")
            for row in get_reference_run(data_dir).offers() + added
        ],
    )
    quarantine_df = spark.read.schema(
        "capture_id bigint, pos int, reason string"
    ).parquet(f"{tmp_path}/landing_quarantine")
    assert_same_rows(
        quarantine_df.select("capture_id", "pos", "reason"),
        [select_keys(row, "capture_id", "pos", "reason") for row in rejected],
    )


def make_tool_card(name, price="$ 5"):
    price_html = f'<div class="main gridView"><span class="amount">{price}</span></div>'
    return f'<div itemprop="offers"><a href="/t"><h2>{name}</h2></a>{price_html}</div>'


def test_backfill_is_idempotent_and_matches_snapshot_with_options_enabled(
    spark, tmp_path
):
    def make_hardware_capture(capture_id, kind, path, html):
        return make_capture(capture_id, html, module="hardware", kind=kind, url=path)

    menu = "".join(
        f'<li class="service-item"><a href="{path}"></a></li>'
        for path in ("/one", "/one", "/many")
    )
    captures = [
        make_hardware_capture(
            1, "home", "/", f'<div class="flyout-container">{menu}</div>'
        ),
        make_hardware_capture(
            2,
            "landing",
            "/one",
            make_tool_card("Saw")
            + make_tool_card("Axe")
            + make_tool_card("Axe")
            + make_tool_card("File", "ask"),
        ),
        make_hardware_capture(
            3,
            "landing",
            "/many",
            make_tool_card("Not read") + '<button class="pager-button">1</button>',
        ),
        make_hardware_capture(
            4,
            "list",
            "/many?currentpage=1&sortBy=variant.name%2Casc",
            make_tool_card("Saw"),
        ),
        make_capture(
            5, platform_card("Mesa") * 2 + platform_card("Mesa").replace("UYU", "USD")
        ),
        make_capture(6, platform_card("Mesa"), site_id=2, store="Other"),
    ]
    data_dir = write_tables(
        tmp_path,
        page_captures=captures,
        site_catalog=[{"site_id": 1, "link_prefix": ""}],
    )

    def collect_card_keys(df):
        return sorted((row.capture_id, row.pos) for row in df.collect())

    for _ in range(2):
        assert collect_card_keys(
            snapshots.omitted_offer_backfill(spark, data_dir, f"{tmp_path}/out")
        ) == [(2, 2), (5, 3), (6, 1)]
    assert collect_card_keys(
        spark.read.parquet(f"{tmp_path}/out/landing_quarantine")
    ) == [(2, 4)]
    backfilled = collect_card_keys(spark.read.parquet(f"{tmp_path}/out/offers"))
    snapshot_df = snapshots.full_run_snapshot(
        spark, data_dir, f"{tmp_path}/out", per_store=True, single_pages=True
    )
    assert (
        backfilled
        == collect_card_keys(snapshot_df)
        == collect_card_keys(spark.read.parquet(f"{tmp_path}/out/offers"))
        and len(backfilled) == 5
    )
