"""Test that CSV releases are published atomically, reuse unchanged files and leave no stale files."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from shelfwatch.plans.exports import export_publication, release_audit
from shelfwatch.sinks import csv_export
from shelfwatch.sinks.releases import ReleaseStore
from tests.support import (
    assert_same_rows,
    time_at,
    make_capture,
    make_df,
    make_offer,
    platform_card,
    write_tables,
)


def make_plain_offer(product, store, **overrides):
    return make_offer(product, store=store, url=None, installments=None, **overrides)


UNCHANGED_OFFERS = [
    make_plain_offer('a "b",\nc', "Año/1"),
    make_plain_offer("Silla", "Año/1"),
]
FIRST_RELEASE = [
    *UNCHANGED_OFFERS,
    make_plain_offer("Mesa", "Twice"),
    make_plain_offer("Mesa", "Gone"),
]
SECOND_RELEASE = [
    *UNCHANGED_OFFERS[::-1],
    *[make_plain_offer("Mesa", "Twice")] * 2,
    make_plain_offer("Mesa", "Gone", timestamp=time_at(days=1)),
]


@pytest.fixture
def publish(spark, tmp_path):
    def publish_offers(offers):
        changes_df = ReleaseStore(spark, f"{tmp_path}/out").publish(
            make_df(spark, "offer_history", offers), f"{tmp_path}/work"
        )
        return sorted(
            (row.store, row.day.day, row.change, row.offers_before, row.offers)
            for row in changes_df.collect()
        )

    return publish_offers


def get_file_mtimes(directory):
    return {
        str(path.relative_to(directory)): path.stat().st_mtime_ns
        for path in directory.rglob("*")
        if path.is_file()
    }


def assert_release_equals(spark, release_dir, version, expected_offers):
    manifest_name = f"manifest-{version:06d}.jsonl"
    entries = [
        json.loads(line)
        for line in (release_dir / manifest_name)
        .read_text(encoding="utf-8")
        .splitlines()
    ]
    assert sorted(get_file_mtimes(release_dir)) == sorted(
        [manifest_name, *(entry["path"] for entry in entries)]
    )
    assert sum(entry["records"] for entry in entries) == len(expected_offers)
    assert_same_rows(
        ReleaseStore(spark, str(release_dir)).read().drop("file_name"), expected_offers
    )


def test_publish_writes_only_changed_files_and_is_idempotent(spark, tmp_path, publish):
    assert [change for _, _, change, *_ in publish(FIRST_RELEASE)] == ["added"] * 3
    mtimes_before = get_file_mtimes(tmp_path / "out")
    assert publish(SECOND_RELEASE) == [
        ("Año/1", 29, "kept", 2, 2),
        ("Gone", 29, "removed", 1, 0),
        ("Gone", 30, "added", 0, 1),
        ("Twice", 29, "replaced", 1, 2),
    ]
    assert_release_equals(spark, tmp_path / "out", 2, SECOND_RELEASE)
    mtimes_after = get_file_mtimes(tmp_path / "out")
    ((unchanged_path, _),) = mtimes_before.items() & mtimes_after.items()
    assert unchanged_path.endswith("/Año%2F1_01292024.csv") and (
        tmp_path / "out" / unchanged_path
    ).read_bytes().startswith(b"\xef\xbb\xbf")
    assert len(list(tmp_path.glob("_replaced/*/out/*/*/*.csv"))) == 2
    assert {change for _, _, change, *_ in publish(SECOND_RELEASE[::-1])} == {
        "kept"
    } and get_file_mtimes(tmp_path / "out") == mtimes_after


def test_publish_failure_on_last_file_leaves_release_unchanged(
    spark, tmp_path, publish, monkeypatch
):
    def sort_with_missing_spool(chunks_df):
        corrupted_df = chunks_df.withColumn(
            "spool", F.expr("if(stem = 'Twice', 'made-up-loss', spool)")
        )
        return corrupted_df.repartition(1).sortWithinPartitions("stem", "suffix")

    publish(FIRST_RELEASE)
    mtimes_before = get_file_mtimes(tmp_path / "out")
    with monkeypatch.context() as patch, pytest.raises(Exception, match="made-up-loss"):
        patch.setattr(csv_export, "in_file_order", sort_with_missing_spool)
        publish(SECOND_RELEASE)
    assert get_file_mtimes(tmp_path / "out") == mtimes_before
    assert_release_equals(spark, tmp_path / "out", 1, FIRST_RELEASE)


def test_publish_cleans_up_orphan_files_from_interrupted_run(
    spark, tmp_path, publish, monkeypatch
):
    def raise_interrupt(_):
        raise KeyboardInterrupt

    publish(FIRST_RELEASE)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(ReleaseStore, "_move_out_unlisted", raise_interrupt)
        publish(SECOND_RELEASE)
    (tmp_path / "out/files-killed").mkdir()
    (tmp_path / "out/files-killed/Half_01292024.csv").write_text("store,pro")
    assert_same_rows(
        ReleaseStore(spark, f"{tmp_path}/out").read().drop("file_name"), SECOND_RELEASE
    )
    publish(SECOND_RELEASE)
    assert_release_equals(spark, tmp_path / "out", 2, SECOND_RELEASE)
    publish([])
    assert_release_equals(spark, tmp_path / "out", 3, [])


def test_next_release_reflects_late_arriving_capture(spark, tmp_path):
    pages = [
        make_capture(1, platform_card("Mesa")),
        make_capture(2, platform_card("Cama", "7"), site_id=2, store="Other"),
    ]
    export_publication(
        spark, write_tables(tmp_path / "early", page_captures=pages), f"{tmp_path}/out"
    )
    late_data_dir = write_tables(
        tmp_path / "late", page_captures=[*pages, make_capture(3, "")]
    )
    assert sorted(
        map(
            tuple, export_publication(spark, late_data_dir, f"{tmp_path}/out").collect()
        )
    ) == [
        ("Other", date(2024, 1, 29), "kept", 1, 1, 7),
        ("Shop", date(2024, 1, 29), "removed", 1, 0, 0),
    ]


# Simulated file corruption typical of spreadsheets and file managers, keyed by the affected store.
CORRUPTIONS = {
    "Edited": lambda content: content.replace(b"100.0", b"900.0", 1),
    "Cut": lambda content: content[: content.index(b"\nc")],
    "Doubled": lambda content: content + content.partition(b"\n")[2],
    "Recoded": lambda content: content.decode().encode("utf-16"),
    "Unmarked": lambda content: content.decode("utf-8-sig").encode(),
    "Headed": lambda content: content.partition(b"\n")[0],
    "Emptied": lambda content: b"",
}


def test_audit_detects_each_corruption_and_repair_rewrites_only_affected_files(
    spark, tmp_path, publish
):
    offers = [
        *UNCHANGED_OFFERS,
        *(make_plain_offer('a "b",\nc', store) for store in [*CORRUPTIONS, "Renamed"]),
    ]
    publish(offers)
    for store, corrupt in CORRUPTIONS.items():
        (file,) = tmp_path.glob(f"out/*/*/{store}_*")
        file.write_bytes(corrupt(file.read_bytes()))
    (file,) = tmp_path.glob("out/*/*/Renamed_*")
    file.rename(file.with_name("mine.csv"))

    release_store = ReleaseStore(spark, f"{tmp_path}/out")
    mtimes_before = get_file_mtimes(tmp_path / "out")
    audit_df = release_store.audit(f"{tmp_path}/work", range_bytes=50)
    expected_states = {
        **dict.fromkeys(CORRUPTIONS, "altered"),
        "Año/1": "intact",
        "Renamed": "missing",
        None: "unlisted",
    }
    assert (
        dict(audit_df.select("store", "state").collect()) == expected_states
        and get_file_mtimes(tmp_path / "out") == mtimes_before
    )
    record_counts = dict(audit_df.select("store", "records_found").collect())
    assert [
        record_counts[store]
        for store in ("Año/1", "Cut", "Doubled", "Headed", "Renamed")
    ] == [2, 1, 2, 0, 0]

    release_store.publish(
        make_df(spark, "offer_history", offers),
        f"{tmp_path}/work",
        audit_df.filter("state != 'intact'"),
    )
    assert_release_equals(spark, tmp_path / "out", 2, offers)
    assert len(mtimes_before.items() & get_file_mtimes(tmp_path / "out").items()) == 1
    assert len(list(tmp_path.glob("_replaced/*/out/*/*/*.csv"))) == len(CORRUPTIONS) + 1


def test_release_audit_repairs_only_when_requested(spark, tmp_path):
    def run_audit(**options):
        return [
            (row.file_name, row.state)
            for row in release_audit(spark, data_dir, output_dir, **options).collect()
        ]

    data_dir = write_tables(
        tmp_path, page_captures=[make_capture(1, platform_card("Mesa"))]
    )
    output_dir = f"{tmp_path}/out"
    assert run_audit() == [("Shop_01292024.csv", "intact")]
    next(tmp_path.glob("out/releases/*/*/*.csv")).write_text("made-up damage")
    assert run_audit() == run_audit(repair=True) == [("Shop_01292024.csv", "altered")]
    assert run_audit() == [("Shop_01292024.csv", "intact")]
