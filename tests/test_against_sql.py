"""Check every job that can be expressed in SQL against its reference query."""

import pytest

from shelfwatch.plans import (
    cards,
    cards_sql,
    crawl,
    crawl_sql,
    exports,
    exports_sql,
    market,
    market_sql,
    prices,
    prices_sql,
    runs,
    runs_sql,
    warehouse,
    warehouse_sql,
)
from shelfwatch.streaming import monitors, record_lows, results_sql
from tests.support import assert_matches_sql, submit_jobs

BATCH_JOBS = {
    cards: cards_sql,
    crawl: crawl_sql,
    exports: exports_sql,
    market: market_sql,
    prices: prices_sql,
    runs: runs_sql,
    warehouse: warehouse_sql,
}
SQL_BY_JOB = {
    getattr(job_module, name.lower()): query
    for job_module, sql_module in BATCH_JOBS.items()
    for name, query in vars(sql_module).items()
    if name.isupper() and query.startswith(("\nWITH", "\nSELECT"))
} | {
    monitors.stream_fetch_health: results_sql.FETCH_HEALTH,
    monitors.stream_error_budget: results_sql.ERROR_BUDGET_ALARMS,
    monitors.stream_crawl_sessions: results_sql.CRAWL_SESSIONS,
    record_lows.stream_record_lows: results_sql.RECORD_LOWS,
}


@pytest.fixture(scope="module")
def results(spark, data_dir):
    yield from submit_jobs(spark, data_dir, SQL_BY_JOB)


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(results, data_dir, job):
    assert assert_matches_sql(results[job].result(), data_dir, SQL_BY_JOB[job]) > 0
