"""Tests that streaming results match batch results regardless of row order, batching, duplicates and restarts."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfwatch.sinks.upserts import KeyedTable
from shelfwatch.sources.schemas import TABLE_SCHEMAS
from shelfwatch.streaming import results_sql
from shelfwatch.streaming.job import read_file_stream
from shelfwatch.streaming.monitors import (
    CrawlSessions,
    ErrorBudget,
    FetchHealth,
    stream_crawl_sessions,
)
from shelfwatch.streaming.platform_offers import PlatformOffers, stream_platform_offers
from shelfwatch.streaming.record_lows import RecordLows
from tests.slow_snapshots import get_reference_run
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    time_at,
    make_capture,
    load,
    platform_card,
    collect_rows,
)


def deliver(job, input_dir, table, rows):
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
    )
    query = job.start(read_file_stream(job.spark, str(input_dir), TABLE_SCHEMAS[table]))
    query.awaitTermination()
    return query


def crash_after_next_upsert(patch):
    original_upsert = KeyedTable.upsert

    def upsert_and_crash(*args):
        original_upsert(*args)
        raise RuntimeError("made-up crash")

    patch.setattr(KeyedTable, "upsert", upsert_and_crash)


def deliver_with_duplicates_and_crash(job, input_dir, table, data_dir, monkeypatch):
    """Stream the table in random order as three overlapping batches, crashing partway through the second."""
    rows = load(data_dir, table)
    random.Random(11).shuffle(rows)
    split_size = len(rows) // 3
    deliver(job, input_dir, table, rows[:split_size])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        crash_after_next_upsert(patch)
        deliver(job, input_dir, table, rows[split_size // 2 : 2 * split_size])
    deliver(job, input_dir, table, rows[split_size:])


@pytest.mark.parametrize(
    ("kind", "table", "statement"),
    [
        (FetchHealth, "page_captures", results_sql.FETCH_HEALTH),
        (ErrorBudget, "page_captures", results_sql.ERROR_BUDGET_ALARMS),
        (CrawlSessions, "page_captures", results_sql.CRAWL_SESSIONS),
        (RecordLows, "offer_history", results_sql.RECORD_LOWS),
    ],
    ids=["health", "budget", "sessions", "lows"],
)
def test_stream_matches_batch_despite_reordering_duplicates_and_crash(
    spark, awkward_dir, tmp_path, monkeypatch, kind, table, statement
):
    job = kind(spark, f"{tmp_path}/out")
    deliver_with_duplicates_and_crash(
        job, tmp_path / "inbox", table, awkward_dir, monkeypatch
    )
    assert_matches_sql(job.result(), awkward_dir, statement)


def test_platform_offers_match_reference_despite_reordering_duplicates_and_crash(
    spark, data_dir, tmp_path, monkeypatch
):
    job = PlatformOffers(spark, f"{tmp_path}/out")
    reference = get_reference_run(data_dir)
    deliver_with_duplicates_and_crash(
        job, tmp_path / "inbox", "page_captures", data_dir, monkeypatch
    )
    assert_same_rows(job.result(), reference.module_offers("platform"))
    assert_same_rows(
        job.quarantine().drop("evidence"),
        [row for row in reference.quarantine if row["module"] == "platform"],
    )


def test_platform_replay_matches_snapshot(spark, sample_dir):
    assert_same_rows(
        stream_platform_offers(spark, sample_dir),
        get_reference_run(sample_dir).module_offers("platform"),
    )


def test_emptied_page_retracts_offer_and_restores_duplicate(spark, tmp_path):
    job = PlatformOffers(spark, f"{tmp_path}/out")

    def process_batch(*pages):
        deliver(job, tmp_path / "inbox", "page_captures", list(pages))
        return [row["capture_id"] for row in collect_rows(job.result())]

    assert process_batch(make_capture(2, platform_card("Mesa"), page_no=2)) == [2]
    assert process_batch(make_capture(1, platform_card("Mesa"))) == [1]
    assert process_batch(make_capture(3, None)) == [2]
    assert (
        process_batch(
            make_capture(4, "", page_no=2), make_capture(1, platform_card("Mesa"))
        )
        == []
    )


def test_late_request_merges_two_sessions(spark, tmp_path):
    job = CrawlSessions(spark, f"{tmp_path}/out")
    deliver(
        job, tmp_path / "inbox", "page_captures", [make_capture(0), make_capture(600)]
    )
    assert job.result().count() == 2
    deliver(job, tmp_path / "inbox", "page_captures", [make_capture(300, status=None)])
    expected_session = {
        "store": "Shop",
        "session_start": time_at(),
        "session_end": time_at(seconds=600),
        "requests": 3,
        "failed": 1,
    }
    assert_same_rows(job.result(), [expected_session])


def test_session_spans_midnight(spark, tmp_path):
    job = CrawlSessions(spark, f"{tmp_path}/out")
    deliver(
        job,
        tmp_path / "inbox",
        "page_captures",
        [make_capture(-100), make_capture(200), make_capture(501)],
    )
    assert sorted(row.requests for row in job.result().collect()) == [1, 2]


@pytest.mark.parametrize("kind", [FetchHealth, CrawlSessions])
def test_late_batch_is_counted_and_reads_only_affected_date_partitions(
    spark, tmp_path, monkeypatch, kind
):
    def read_and_track_files(*args, **kwargs):
        df = original_read(*args, **kwargs)
        scanned_files.extend(path for path in df.inputFiles() if job.folder in path)
        return df

    job = kind(spark, f"{tmp_path}/out")
    input_dir = tmp_path / "inbox"
    scanned_files = []
    original_read = KeyedTable.read
    deliver(
        job,
        input_dir,
        "page_captures",
        [make_capture(1), make_capture(2, fetched_at=time_at(days=400))],
    )
    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "read", read_and_track_files)
        query = deliver(
            job, input_dir, "page_captures", [make_capture(1), make_capture(3)]
        )
    assert scanned_files and all("/day-2024-01-29/" in path for path in scanned_files)
    assert not query.lastProgress.stateOperators
    assert sorted(row.requests for row in job.result().collect()) == [1, 2]


def test_late_failure_updates_alarm_without_stateful_operators(spark, tmp_path):
    job = ErrorBudget(spark, f"{tmp_path}/out")

    def process_batch(*requests):
        assert not deliver(
            job, tmp_path / "inbox", "page_captures", list(requests)
        ).lastProgress.stateOperators
        return [
            (row["capture_id"], row["bad_pages"]) for row in collect_rows(job.result())
        ]

    assert process_batch(make_capture(1)) == []
    assert process_batch(
        *(make_capture(10 * page, status=500, page_no=page) for page in range(1, 7))
    ) == [(60, 6)]
    assert process_batch(
        make_capture(99, status=500, page_no=1), make_capture(5, status=None, page_no=6)
    ) == [(50, 6)]


def test_replay_resumes_after_crash(spark, awkward_dir, tmp_path, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        crash_after_next_upsert(patch)
        stream_crawl_sessions(spark, awkward_dir, str(tmp_path))
    resumed_df = stream_crawl_sessions(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(resumed_df, awkward_dir, results_sql.CRAWL_SESSIONS)


def test_session_gap_is_inclusive_on_both_sides_of_midnight(spark, tmp_path):
    offsets_by_store = {
        "Before": [-300, 0],
        "After": [-1, 299],
        "Too long": [-1, 300],
        "Noon": [43_200, 43_500],
    }
    requests = [
        (store, offset)
        for store, offsets in offsets_by_store.items()
        for offset in offsets
    ]
    pages = [
        make_capture(capture_id, store=store, fetched_at=time_at(seconds=offset))
        for capture_id, (store, offset) in enumerate(requests)
    ]
    job = CrawlSessions(spark, f"{tmp_path}/out")
    deliver(job, tmp_path / "inbox", "page_captures", pages)
    actual = sorted((row.store, row.requests) for row in job.result().collect())
    assert actual == [
        ("After", 2),
        ("Before", 2),
        ("Noon", 2),
        ("Too long", 1),
        ("Too long", 1),
    ]
