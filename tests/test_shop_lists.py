"""Shop lists of every shape, and made-up damage to them."""

import json

from shelfwatch.plans.crawl import catalog_import, page_frontier
from shelfwatch.sources.schemas import TABLE_SCHEMAS
from tests.support import (
    assert_same_rows,
    load,
    select_keys,
    collect_rows,
    write_tables,
)

URL = "https://a.example/{}"


def make_site_line(site_id, entry, module="mall"):
    return json.dumps(
        {"site_id": site_id, "module": module, "store": "Shop", "entry": entry}
    )


def run_catalog_import(spark, base_dir, lines):
    (base_dir / "shop_lists").mkdir()
    for file_index in (0, 1):
        (base_dir / f"shop_lists/{file_index}.jsonl").write_text(
            "\n".join(lines[file_index::2]), encoding="utf-8"
        )
    return catalog_import(spark, str(base_dir), f"{base_dir}/out")


def test_import_parses_all_formats_and_reports_rejection_reasons(spark, tmp_path):
    valid_cases = {
        make_site_line(1, URL, "bags"): ("open", 1, "https://a.example/0"),
        make_site_line(2, {"url": "//b", "scroll": 1}, "deals"): ("single", 1, "//b"),
        make_site_line(3, {"url": "//c"}, "unknown"): ("discovered", 1, "//c"),
        make_site_line(4, {"url": URL, "pages": [4, None, 0, 4]}): (
            "listed",
            2,
            "https://a.example/4",
        ),
        make_site_line(5, {"url": URL, "pages": []}): ("listed", 0, None),
        make_site_line(6, {"link": "//d", "link_scroll": URL, "pages": 12}): (
            "closed",
            12,
            "https://a.example/12",
        ),
        make_site_line(
            7, {"url": "/{}/{}/{}", "pages": 2, "category": "tv", "limit": 100}
        ): ("closed", 2, "/tv/100/2"),
        make_site_line(
            8, {"url": "/{}/{}/{}", "pages": 1, "category": None, "limit": None}
        ): ("closed", 1, "///1"),
        make_site_line(9, {"url": "/{}/{}", "pages": 3}): ("closed", 0, None),
    }
    invalid_cases = {
        make_site_line(10, URL)[:-1]: "invalid_json",
        make_site_line("11", URL): "unnamed_site",
        "[1]": "unnamed_site",
        make_site_line(12, None): "no_entry",
        make_site_line(13, {"url": 5}): "no_url",
        make_site_line(14, [URL]): "no_url",
        make_site_line(15, {"url": URL, "pages": None}): "no_pages",
        **{
            make_site_line(16, {"url": URL, "pages": pages}): "bad_pages"
            for pages in ("3", 1.5, [1, "x"], 2**40, [2**40], {})
        },
        **{make_site_line(17, url): "site_id_taken" for url in ("//e", "//f")},
    }
    sites = (
        run_catalog_import(
            spark,
            tmp_path,
            [*valid_cases, " ", *invalid_cases, next(iter(valid_cases))],
        )
        .orderBy("site_id")
        .collect()
    )
    assert [(site.paging, site.planned_pages, site.last_url) for site in sites] == list(
        valid_cases.values()
    )
    assert (
        dict(
            spark.read.parquet(f"{tmp_path}/out/bad_sites")
            .select("text", "reason")
            .collect()
        )
        == invalid_cases
    )

    catalog_df = spark.read.parquet(f"{tmp_path}/out/site_catalog.parquet").orderBy(
        "site_id"
    )
    assert catalog_df.schema == TABLE_SCHEMAS["site_catalog"]
    defaults = [(site.on_error, site.link_prefix) for site in catalog_df.take(3)]
    assert defaults == [("ignore", "https://a.example"), ("skip", None), ("skip", None)]


def test_catalog_round_trip_preserves_frontier_for_all_paging_modes(
    spark, sample_dir, tmp_path
):
    def make_entry(site):
        url_fields = {
            "url": site["url_template"],
            **dict(zip(["category", "limit"], site["args"] or [])),
        }
        paging_fields = {
            "single": {"scroll": 1},
            "listed": {"pages": site["page_list"]},
            "closed": {"pages": site["last_page"]},
        }
        return (
            site["url_template"]
            if site["paging"] == "open"
            else url_fields | paging_fields.get(site["paging"], {})
        )

    paging_modes = {"open", "single", "discovered", "listed", "closed"}
    sites = [
        {**site, "first_page": None}
        for site in load(sample_dir, "site_catalog")
        if site["paging"] in paging_modes
    ]
    lines = [
        json.dumps(
            {
                **select_keys(site, "site_id", "module", "store"),
                "entry": make_entry(site),
            }
        )
        for site in sites
    ]
    assert {
        row["paging"]
        for row in collect_rows(run_catalog_import(spark, tmp_path, lines))
    } == paging_modes
    expected_df = page_frontier(
        spark, write_tables(tmp_path / "given", site_catalog=sites)
    )
    assert_same_rows(page_frontier(spark, f"{tmp_path}/out"), expected_df)
