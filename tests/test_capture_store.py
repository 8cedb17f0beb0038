"""Check that the bucketed capture store deduplicates captures and can be read without a shuffle."""

import pytest

from shelfwatch.operators.captures import get_latest_captures
from shelfwatch.plans.crawl import page_revisions
from shelfwatch.sources.capture_store import CaptureStore
from tests.support import (
    assert_same_rows,
    make_capture,
    get_executed_plan,
    make_df,
    write_tables,
)

EARLY_CAPTURES = [
    make_capture(1, "old"),
    *[make_capture(2, "same")] * 2,
    make_capture(3, "same", run_id=2),
    make_capture(4, None, run_id=2, page_no=2, status=None),
]
LATER_CAPTURES = [
    make_capture(5, "late", run_id=2),
    make_capture(6, "late", run_id=4),
    make_capture(7, None, run_id=4, page_no=2, status=500),
]


def test_page_revisions_handle_late_captures_without_shuffle(spark, tmp_path):
    def collect_revisions(name, captures):
        revisions_df = page_revisions(
            spark,
            write_tables(tmp_path / name, page_captures=captures),
            f"{tmp_path}/out",
            buckets=4,
        )
        assert not any("Exchange" in line for line in get_executed_plan(revisions_df))
        return sorted(
            (row.capture_id, row.captures, row.revision)
            for row in revisions_df.collect()
        )

    assert collect_revisions("early", EARLY_CAPTURES) == [
        (2, 2, "first"),
        (3, 1, "unchanged"),
        (4, 1, "first"),
    ]
    expected = [
        (2, 2, "first"),
        (4, 1, "first"),
        (5, 2, "changed"),
        (6, 1, "unchanged"),
        (7, 1, "changed"),
    ]
    assert collect_revisions("later", EARLY_CAPTURES + LATER_CAPTURES) == expected


def test_store_reopens_without_catalog_entry_and_prunes_buckets_by_url(
    spark, tmp_path, settings
):
    CaptureStore.open(spark, "forgotten", str(tmp_path), buckets=5).add(
        make_df(spark, "page_captures", EARLY_CAPTURES)
    )
    store = CaptureStore.open(spark, "found_again", str(tmp_path))
    store.add(make_df(spark, "page_captures", EARLY_CAPTURES + LATER_CAPTURES))
    assert_same_rows(
        store.read(), EARLY_CAPTURES[:2] + EARLY_CAPTURES[3:] + LATER_CAPTURES
    )
    assert not any(
        "Exchange" in line
        for line in get_executed_plan(
            get_latest_captures(store.read(), ["run_id", "url"])
        )
    )

    settings({"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"})
    single_url_df = store.read().filter("url = 'https://shop.example/2'")
    assert any(
        "SelectedBucketsCount: 1 out of 5" in line
        for line in get_executed_plan(single_url_df)
    )
    with pytest.raises(ValueError, match="has 5 buckets"):
        CaptureStore.open(spark, "found_again", str(tmp_path), buckets=6)
