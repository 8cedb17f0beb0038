"""Streaming monitors for the fetcher: request health, error budgets and crawl sessions."""

from __future__ import annotations

from abc import abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwatch.functions.statuses import HTTP_TOO_MANY_REQUESTS, failed
from shelfwatch.functions.times import seconds_between, time_bucket_index, utc_day
from shelfwatch.operators.captures import SHOP_RUN_KEY, collect_run_ids
from shelfwatch.operators.gating import ERROR_BUDGET
from shelfwatch.sinks.actions import run_concurrently
from shelfwatch.sinks.folders import resolve_output_folder
from shelfwatch.sources.schemas import (
    BIGINT,
    DATE,
    INT,
    STRING,
    TIMESTAMP,
    columns,
    concat_schemas,
)
from shelfwatch.sources.tables import read_table
from shelfwatch.streaming.job import StreamJob

HEALTH_WINDOW_SECONDS = 600
LATE_AFTER_SECONDS = 3600
SESSION_GAP_SECONDS = 300

_SHOP_RUN_SCHEMA = columns(run_id=BIGINT, module=STRING, store=STRING)
_SHOP_PAGE_SCHEMA = concat_schemas(
    _SHOP_RUN_SCHEMA, columns(site_id=BIGINT, kind=STRING, page_no=INT, url=STRING)
)
HEALTH_SCHEMA = columns(
    module=STRING,
    window_start=TIMESTAMP,
    requests=BIGINT,
    failed=BIGINT,
    throttled=BIGINT,
    late=BIGINT,
)
FAILED_PAGE_SCHEMA = concat_schemas(
    _SHOP_PAGE_SCHEMA, columns(fetched_at=TIMESTAMP, capture_id=BIGINT)
)
ALARM_SCHEMA = concat_schemas(
    _SHOP_RUN_SCHEMA, columns(capture_id=BIGINT, alarm_at=TIMESTAMP, bad_pages=BIGINT)
)
SESSION_SCHEMA = columns(
    store=STRING,
    session_start=TIMESTAMP,
    session_end=TIMESTAMP,
    requests=BIGINT,
    failed=BIGINT,
)


class _DailySummary(StreamJob):
    """Aggregates requests by UTC fetch date, deduplicating captures regardless of how late they arrive.

    Duplicates share a fetch timestamp, so processed capture IDs are stored in a table partitioned by fetch date,
    like the summary. Each batch reads and writes only its own partitions. Spark's state store is not used.
    """

    def __init__(
        self, spark: SparkSession, folder: str, name: str, schema: StructType, key: str
    ) -> None:
        super().__init__(spark, folder)
        day_schema = columns(day=DATE)
        self.seen = self.table(
            "seen",
            concat_schemas(day_schema, columns(capture_id=BIGINT)),
            ["day", "capture_id"],
            split_by="day",
        )
        self.summary = self.table(
            name, concat_schemas(day_schema, schema), ["day", key], split_by="day"
        )

    @abstractmethod
    def summarise(self, requests: DataFrame, earlier: DataFrame) -> DataFrame:
        """Merge new ``requests`` into the existing summary rows in ``earlier``."""

    def condense(self, batch: DataFrame) -> DataFrame:
        requests = batch.select(
            "capture_id", "module", "store", "status", "fetched_at", "stored_at"
        )
        return requests.distinct().withColumn("day", utc_day("fetched_at"))

    def merge(self, changes: DataFrame, version: int) -> None:
        if days := [day for (day,) in changes.select("day").distinct().collect()]:
            new_requests = changes.join(
                self.seen.read(before=version, within=days), "capture_id", "left_anti"
            )
            summary = self.summarise(
                new_requests,
                self.summary.read(only=changes, before=version, within=days),
            )
            upserts = partial(self.seen.upsert, new_requests, version), partial(
                self.summary.upsert, summary, version
            )
            run_concurrently(self.spark, *upserts)


class FetchHealth(_DailySummary):
    """Counts total, failed, throttled and late requests per module in ten-minute windows of fetch time."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, "windows", HEALTH_SCHEMA, "module")

    def summarise(self, requests: DataFrame, earlier: DataFrame) -> DataFrame:
        window_start = F.timestamp_seconds(
            time_bucket_index("fetched_at", HEALTH_WINDOW_SECONDS)
            * HEALTH_WINDOW_SECONDS
        )
        metric_conditions = {
            "requests": F.lit(True),
            "failed": failed(F.col("status")),
            "throttled": F.col("status").eqNullSafe(HTTP_TOO_MANY_REQUESTS),
            "late": seconds_between("fetched_at", "stored_at") > LATE_AFTER_SECONDS,
        }
        indicator_cols = (
            condition.cast("bigint").alias(name)
            for name, condition in metric_conditions.items()
        )
        combined = requests.select(
            "day", "module", window_start.alias("window_start"), *indicator_cols
        ).unionByName(earlier)
        return combined.groupBy("day", "module", "window_start").agg(
            *(F.sum(name).alias(name) for name in metric_conditions)
        )

    def result(self) -> DataFrame:
        return self.summary.read().drop("day")


class ErrorBudget(StreamJob):
    """Emits one alarm per shop and run, timestamped when the budget is exceeded (by default, the sixth failed page).

    Failed pages are partitioned by run, and each batch reads only its own runs. Spark's state store is not used.
    """

    def __init__(
        self, spark: SparkSession, folder: str, budget: int = ERROR_BUDGET
    ) -> None:
        super().__init__(spark, folder)
        self.budget = budget
        self.bad_pages = self.table(
            "bad_pages", FAILED_PAGE_SCHEMA, _SHOP_PAGE_SCHEMA.names, split_by="run_id"
        )
        self.alarms = self.table(
            "alarms", ALARM_SCHEMA, SHOP_RUN_KEY, split_by="run_id"
        )

    def condense(self, batch: DataFrame) -> DataFrame:
        return _get_first_failure_per_page(batch.filter(failed(F.col("status"))))

    def merge(self, changes: DataFrame, version: int) -> None:
        if not (run_ids := collect_run_ids(changes)):
            return
        stored_failures = self.bad_pages.read(
            only=changes, before=version, within=run_ids
        )
        self.bad_pages.upsert(
            _get_first_failure_per_page(changes.unionByName(stored_failures)), version
        )
        failed_pages = self.bad_pages.read(
            only=changes.select(*SHOP_RUN_KEY), within=run_ids
        )
        failure_rank = F.row_number().over(
            Window.partitionBy(*SHOP_RUN_KEY).orderBy("fetched_at", "capture_id")
        )
        first_over_budget = failed_pages.withColumn("place", failure_rank).filter(
            F.col("place") == self.budget + 1
        )
        failure_counts = failed_pages.groupBy(*SHOP_RUN_KEY).agg(
            F.count("*").alias("bad_pages")
        )
        alarms = first_over_budget.join(
            failure_counts, list(SHOP_RUN_KEY)
        ).withColumnRenamed("fetched_at", "alarm_at")
        self.alarms.upsert(alarms, version)

    def result(self) -> DataFrame:
        return self.alarms.read()


class CrawlSessions(_DailySummary):
    """Sessionizes each shop's requests, splitting on gaps longer than ``gap_seconds`` (five minutes by default).

    Spark's session windows would send all of a shop's requests to one task and can't emit a
    session before a watermark closes it. Instead, each batch is pre-aggregated into time buckets one
    gap wide, so that no bucket spans two sessions, and the buckets are merged with the stored sessions
    for their day. Sessions that cross midnight are merged at read time. This shuffles only the sessions
    within one gap of midnight, which is at most two per shop and day.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap_seconds: int = SESSION_GAP_SECONDS
    ) -> None:
        super().__init__(spark, folder, "sessions", SESSION_SCHEMA, "store")
        self.gap_seconds = gap_seconds

    def summarise(self, requests: DataFrame, earlier: DataFrame) -> DataFrame:
        buckets = requests.groupBy(
            "day", "store", time_bucket_index("fetched_at", self.gap_seconds)
        ).agg(
            F.min("fetched_at").alias("session_start"),
            F.max("fetched_at").alias("session_end"),
            F.count("*").alias("requests"),
            F.count_if(failed(F.col("status"))).alias("failed"),
        )
        return self._join_up(
            buckets.select(*earlier.columns).union(earlier), "day", "store"
        )

    def result(self) -> DataFrame:
        sessions = self.summary.read()
        gap = F.make_dt_interval(secs=F.lit(self.gap_seconds))
        near_midnight = utc_day(F.col("session_start") - gap) != utc_day(
            F.col("session_end") + gap
        )
        boundary_sessions = self._join_up(sessions.filter(near_midnight), "store")
        return boundary_sessions.unionByName(
            sessions.filter(~near_midnight).drop("day")
        )

    def _join_up(self, intervals: DataFrame, *within: str) -> DataFrame:
        window_spec = Window.partitionBy(*within).orderBy("session_start")
        previous_max_end = F.max("session_end").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            intervals.withColumn(
                "opens",
                seconds_between(previous_max_end, "session_start") > self.gap_seconds,
            )
            .withColumn("session", F.count_if("opens").over(window_spec))
            .groupBy(*within, "session")
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                F.sum("requests").alias("requests"),
                F.sum("failed").alias("failed"),
            )
            .drop("session")
        )


def stream_fetch_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the request log through ``FetchHealth``."""
    return _replay_requests(
        FetchHealth(spark, resolve_output_folder(spark, output_dir, "fetch_health")),
        data_dir,
    )


def stream_error_budget(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the request log through ``ErrorBudget``."""
    return _replay_requests(
        ErrorBudget(spark, resolve_output_folder(spark, output_dir, "error_budget")),
        data_dir,
    )


def stream_crawl_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the request log through ``CrawlSessions``."""
    return _replay_requests(
        CrawlSessions(
            spark, resolve_output_folder(spark, output_dir, "crawl_sessions")
        ),
        data_dir,
    )


def _get_first_failure_per_page(failures: DataFrame) -> DataFrame:
    first_failure = F.min(F.struct("fetched_at", "capture_id")).alias("first")
    return (
        failures.groupBy(*_SHOP_PAGE_SCHEMA.names)
        .agg(first_failure)
        .select(*_SHOP_PAGE_SCHEMA.names, "first.*")
    )


def _replay_requests(job: StreamJob, data_dir: str) -> DataFrame:
    return job.replay(
        read_table(job.spark, data_dir, "page_captures").drop("html"),
        "stored_at",
        ["capture_id"],
    )
