"""Test the HTML parsing jobs, excluding snapshots, against pure Python reference implementations."""

import re
from collections import defaultdict

from shelfwatch.plans import cards, crawl
from tests.slow_pages import parse
from tests.slow_snapshots import number, get_reference_run
from tests.support import (
    assert_same_rows,
    make_capture,
    group_rows,
    load,
    select_keys,
    platform_card,
    write_tables,
)

RAW_FIELDS = {"name": "name", "href": "link", "list": "old", "currency": "symbol"}


def test_card_extraction(spark, data_dir):
    expected = []
    for page in get_reference_run(data_dir).pages:
        for pos, card in enumerate(page["cards"] or [], 1):
            raw_values = {
                f"{prefix}_raw": card.get(field) for prefix, field in RAW_FIELDS.items()
            }
            prices = (
                card.get(field) for field in ("sale", "price", "box", "plan", "heading")
            )
            raw_values["price_raw"] = next(
                (text for text in prices if text is not None), None
            )
            expected.append(
                {
                    **select_keys(page, "capture_id", "run_id", "module", "store"),
                    "pos": pos,
                    **raw_values,
                }
            )
    assert_same_rows(cards.card_extraction(spark, data_dir), expected)


def test_discovery(spark, data_dir):
    reference = get_reference_run(data_dir)
    assert {"paged", "one_page"} <= {row["verdict"] for row in reference.subcategories}
    assert_same_rows(crawl.menu_links(spark, data_dir), reference.menu_links)
    assert_same_rows(
        crawl.subcategory_page_counts(spark, data_dir), reference.subcategories
    )
    assert_same_rows(crawl.discovered_frontier(spark, data_dir), reference.frontier)


def test_layout_drift(spark, data_dir):
    fetched_pages = [
        page for page in get_reference_run(data_dir).pages if page["status"] == 200
    ]
    expected, last_yield = [], {}
    for (run_id, module, store), pages in sorted(
        group_rows(fetched_pages, "run_id", "module", "store").items()
    ):
        card_counts = [len(page["cards"] or []) for page in pages]
        previous = last_yield.get((module, store))
        last_yield[module, store] = sum(card_counts) / len(card_counts)
        metrics = {
            "page_count": len(card_counts),
            "empty_pages": card_counts.count(0),
            "cards": sum(card_counts),
        }
        trend = {
            "previous_yield": previous,
            "drifted": last_yield[module, store] < (previous or 0) / 2,
        }
        expected.append(
            {"run_id": run_id, "module": module, "store": store, **metrics, **trend}
        )
    assert any(row["drifted"] for row in expected)
    assert_same_rows(cards.layout_drift(spark, data_dir), expected)


def test_repeated_pages(spark, data_dir):
    fetched_pages = (
        page
        for page in get_reference_run(data_dir).pages
        if page["status"] == 200 and page["cards"]
    )
    pages_with_names = [
        {**page, "names": tuple(card["name"] for card in page["cards"])}
        for page in fetched_pages
    ]
    expected = [
        select_keys(page, "capture_id", "run_id", "site_id", "page_no")
        | {"first_page_no": first_page_no, "cards": len(page["names"])}
        for page_group in group_rows(
            pages_with_names, "run_id", "module", "site_id", "names"
        ).values()
        for page in page_group
        if page["page_no"]
        > (first_page_no := min(other["page_no"] for other in page_group))
    ]
    assert expected
    assert_same_rows(cards.repeated_pages(spark, data_dir), expected)


def test_stock_availability(spark, data_dir):
    availability = defaultdict(lambda: defaultdict(bool))
    for page in get_reference_run(data_dir).pages:
        for div in (
            parse(page["html"]).all("div") if page["module"] == "platform" else []
        ):
            if (
                "data-disp" in div.attributes
                and (link := div.field("a.tit@href")) is not None
            ):
                availability[page["run_id"], page["store"]][link] |= (
                    div.attributes["data-disp"] == "1"
                )
    expected = [
        {
            "run_id": run_id,
            "store": store,
            "listed": len(links),
            "sold_out": sold_out,
            "sold_out_share": sold_out / len(links),
        }
        for (run_id, store), links in availability.items()
        for sold_out in [list(links.values()).count(False)]
    ]
    assert_same_rows(cards.stock_availability(spark, data_dir), expected)


def find_first_plan(tokens):
    for start in range(len(tokens)):
        count, *rest = tokens[start:]
        if re.fullmatch("[0-9]{1,3}", count) and rest[:2] == ["x", "de"]:
            has_peso_sign = rest[2:3] == ["$"]
            try:
                payment = number("".join(rest[2 + has_peso_sign : 3 + has_peso_sign]))
            except ValueError:
                continue
            return {
                "installments": int(count),
                "installment_payment": payment,
                "installment_currency": "$" if has_peso_sign else "U$S",
                "interest_free": rest[3 + has_peso_sign : 5 + has_peso_sign]
                == ["sin", "interés"],
            }
    return None


def test_installment_plans(spark, data_dir):
    expected = [
        {
            **select_keys(page, "capture_id", "store"),
            "pos": pos,
            "product": card["name"],
            **plan,
        }
        for page in get_reference_run(data_dir).pages
        for pos, card in enumerate(page["cards"] or [], 1)
        if page["module"] == "fashion"
        and (plan := find_first_plan((card["box"] or "").split()))
    ]
    assert expected
    assert_same_rows(cards.installment_plans(spark, data_dir), expected)


def test_nav_link_discovery(spark, data_dir):
    page_ids_by_link = defaultdict(set)
    for page in load(data_dir, "pages"):
        if (page["url"] or "").lower().startswith(("http://", "https://")):
            host = re.split("[/?#]", page["url"].split("://", 1)[1])[0].lower()
            for link in (
                a.attributes.get("href", "")
                for nav in parse(page["html"]).all("nav")
                for a in nav.all("a")
            ):
                if link.startswith("/") and not link.startswith("//"):
                    page_ids_by_link[host, link.split("#")[0]].add(page["page_id"])
    expected = [
        {
            "host": host,
            "path": path,
            "page_count": len(page_ids),
            "first_page_id": min(page_ids),
        }
        for (host, path), page_ids in page_ids_by_link.items()
    ]
    assert expected
    assert_same_rows(crawl.nav_link_discovery(spark, data_dir), expected)


def test_field_coverage(spark, data_dir):
    fetched_pages = [
        page
        for page in get_reference_run(data_dir).pages
        if page["status"] == 200 and page["cards"]
    ]
    expected, last_share = [], {}
    for (run_id, module, store), pages in sorted(
        group_rows(fetched_pages, "run_id", "module", "store").items()
    ):
        extracted_cards = [card for page in pages for card in page["cards"]]
        for field in extracted_cards[0]:
            non_null_count = sum(card[field] is not None for card in extracted_cards)
            share = non_null_count / len(extracted_cards)
            previous = last_share.get((module, store, field), 0)
            last_share[module, store, field] = share
            metrics = {
                "cards": len(extracted_cards),
                "present": non_null_count,
                "share": share,
                "faded": share < previous / 2,
            }
            expected.append(
                {
                    "run_id": run_id,
                    "module": module,
                    "store": store,
                    "field": field,
                    **metrics,
                }
            )
    assert any(row["faded"] for row in expected)
    assert_same_rows(cards.field_coverage(spark, data_dir), expected)


def test_page_count_advice(spark, tmp_path):
    listings = {
        1: ["ab", "cd", "e"],
        2: ["ab", "c", ""],
        3: ["ab", "ab", "ab"],
        4: ["ab", "cd", "ef"],
        5: ["ab", "cd", None],
        6: ["", "", ""],
    }
    pages = [make_capture(1, platform_card("x"), site_id=2, page_no=3, run_id=0)] + [
        make_capture(
            10 * site_id + n,
            "".join(map(platform_card, names)),
            site_id=site_id,
            page_no=n,
        )
        for site_id, listing in listings.items()
        for n, names in enumerate(listing, 1)
        if names is not None
    ]
    sites = [
        {"site_id": site_id, "store": "Shop", "paging": "closed", "last_page": 3}
        for site_id in listings
    ]
    advice_df = cards.page_count_advice(
        spark, write_tables(tmp_path, page_captures=pages, site_catalog=sites)
    )
    actual = sorted(
        map(tuple, advice_df.select("site_id", "last_useful_page", "finding").collect())
    )
    assert actual == [(2, 2, "too_high"), (3, 1, "too_high"), (4, 3, "maybe_too_low")]
