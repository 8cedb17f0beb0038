"""Test that jobs return and export the same data in a reused output directory as in a fresh one."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfwatch.plans import prices, snapshots, warehouse
from shelfwatch.streaming import monitors, platform_offers, record_lows
from tests.support import (
    assert_same_rows,
    time_at,
    make_capture,
    make_offer,
    platform_card,
    collect_rows,
    write_tables,
)

FAILURES = [make_capture(10 + n, page_no=2 + n, status=503) for n in range(6)]
TABLES_BEFORE = {
    "page_captures": [
        make_capture(1, platform_card("Mesa") + platform_card("Silla", "gratis")),
        *FAILURES[1:],
    ],
    "offer_history": [
        make_offer(timestamp=time_at(days=day_offset)) for day_offset in (-9, -7, -5)
    ],
}
TABLES_AFTER = {
    "page_captures": [
        *TABLES_BEFORE["page_captures"],
        FAILURES[0],
        make_capture(2, platform_card("Cama"), site_id=2, store="B"),
    ],
    "offer_history": [
        *TABLES_BEFORE["offer_history"],
        make_offer(price=70.0, timestamp=time_at(days=-8)),
    ],
}
LATE_PAGES = {**TABLES_AFTER, "offer_history": TABLES_BEFORE["offer_history"]}

PACKAGE_HTML = """<section class="container-fluid"><div class="container pt-3"><div class="col-12 col-md-4 package">
    <a class="card" href="/1"><div class="col-12">Trip</div></a><a class="btn btn-primary">USD 9</a>
    <div class="agency px-3" style="logo">"""
TRAVEL = {
    "page_captures": [make_capture(1, PACKAGE_HTML, module="travel")],
    "site_catalog": [{"site_id": 1, "link_prefix": ""}],
}
NEW_LABEL = {
    **TRAVEL,
    "store_labels": [{"style_label": "logo", "store_name": "Agency"}],
}
NEW_PREFIX = {**TRAVEL, "site_catalog": [{"site_id": 1, "link_prefix": "//b"}]}

LATE_DATA_JOBS = (
    snapshots.platform_snapshot,
    prices.price_intervals,
    warehouse.csv_backup_restore,
    monitors.stream_fetch_health,
    monitors.stream_error_budget,
    monitors.stream_crawl_sessions,
    platform_offers.stream_platform_offers,
    record_lows.stream_record_lows,
)
RUN_SEQUENCES = {
    "warehouse_refresh": [
        (warehouse.warehouse_refresh, TABLES_BEFORE),
        (warehouse.warehouse_refresh, LATE_PAGES),
    ],
    "strict_after_lenient": [
        (snapshots.full_run_snapshot, TABLES_AFTER),
        (snapshots.all_or_nothing_run, TABLES_AFTER),
    ],
    "lenient_after_strict": [
        (snapshots.all_or_nothing_run, TABLES_AFTER),
        (snapshots.full_run_snapshot, TABLES_AFTER),
    ],
    "new_label": [
        (snapshots.travel_snapshot, TRAVEL),
        (snapshots.travel_snapshot, NEW_LABEL),
    ],
    "new_prefix": [
        (snapshots.travel_snapshot, TRAVEL),
        (snapshots.travel_snapshot, NEW_PREFIX),
    ],
    **{
        job.__name__: [(job, TABLES_BEFORE), (job, TABLES_AFTER)]
        for job in LATE_DATA_JOBS
    },
}


def read_exported_records(output_dir):
    """Return sorted (file name, line) pairs from all exported CSV files, excluding headers."""
    files = output_dir.glob("exports/**/*.csv")
    return sorted(
        (path.name, line)
        for path in files
        for line in path.read_text(encoding="utf-8").splitlines()[1:]
    )


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def run_sequence(base_dir, steps):
        return base_dir, [
            collect_rows(
                job(
                    spark,
                    write_tables(base_dir / f"tables{index}", **tables),
                    f"{base_dir}/{output_name}",
                )
            )
            for index, ((job, tables), output_name) in enumerate(
                zip([*steps, steps[-1]], ["used", "used", "fresh"])
            )
        ]

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_sequence, tmp_path_factory.mktemp(name), steps)
            for name, steps in RUN_SEQUENCES.items()
        }


@pytest.mark.parametrize("name", RUN_SEQUENCES)
def test_rerun_matches_fresh_run(results, name):
    base_dir, (initial_rows, rerun_rows, fresh_rows) = results[name].result()
    assert_same_rows(rerun_rows, fresh_rows)
    assert sorted(map(str, initial_rows)) != sorted(map(str, fresh_rows))
    assert read_exported_records(base_dir / "used") == read_exported_records(
        base_dir / "fresh"
    )


def test_rerun_removes_stale_exports_after_non_exporting_job(spark, tmp_path):
    output_dir = tmp_path / "out"
    empty_page_dir = write_tables(
        tmp_path / "after", page_captures=[make_capture(2, "")]
    )
    snapshots.full_run_snapshot(
        spark, write_tables(tmp_path / "before", **TABLES_BEFORE), str(output_dir)
    )
    snapshots.platform_snapshot(spark, empty_page_dir, str(output_dir))
    assert len(read_exported_records(output_dir)) == 1
    assert (
        snapshots.full_run_snapshot(spark, empty_page_dir, str(output_dir)).count() == 0
        and read_exported_records(output_dir) == []
    )


def test_refresh_with_unchanged_input_rewrites_no_files(spark, tmp_path):
    def refresh_and_list_files():
        warehouse.warehouse_refresh(
            spark, write_tables(tmp_path, **TABLES_AFTER), f"{tmp_path}/out"
        )
        return {
            path
            for name in ("warehouse", "price_changes")
            for path in tmp_path.glob(f"out/{name}/**/*.parquet")
        }

    assert refresh_and_list_files() == refresh_and_list_files() != set()
