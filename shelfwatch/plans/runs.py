"""Run reporting jobs: rejected records, loaded offers and completion status per shop."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.operators import offers, reports
from shelfwatch.operators.captures import collect_run_ids
from shelfwatch.plans.loader import Inputs
from shelfwatch.shops.modules import ALL_MODULES, get_modules
from shelfwatch.sinks.actions import MAX_ATTEMPTS
from shelfwatch.sinks.folders import resolve_output_folder, work_folder
from shelfwatch.sinks.tables import (
    read_table_or_empty,
    replace_partitions,
    replace_table,
)
from shelfwatch.sources.tables import read_table


def run_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: Iterable[int] | None = None,
) -> DataFrame:
    """List every card and page that the modules reject, without loading anything.

    Use this as a dry run after fixing a rule. Overwrites the ``rejects`` partitions for the given
    runs (default: all) and returns the full table.
    """
    inputs = Inputs.read(spark, data_dir, runs=runs)
    path = f"{resolve_output_folder(spark, output_dir, 'runs')}/rejects"
    with work_folder(spark) as work:
        outcomes, _ = inputs.judge(ALL_MODULES, work)
        partitions = [(run_id,) for run_id in collect_run_ids(inputs.captures)]
        replace_partitions(
            offers.get_quarantine_records(outcomes), path, ["run_id"], partitions
        )
    return read_table_or_empty(spark, path, offers.QUARANTINE_SCHEMA)


def run_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the duration and the fetched, rejected, dropped and loadable counts per run and module."""
    inputs = Inputs.read(spark, data_dir)
    with work_folder(spark) as work:
        outcomes, _ = inputs.judge(ALL_MODULES, work)
        report = reports.summarize_runs(inputs.captures, outcomes, ALL_MODULES)
        return replace_table(
            report, f"{resolve_output_folder(spark, output_dir, 'runs')}/run_report"
        )


def attempt_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the attempt log to show which shops finished, failed permanently or need a retry."""
    return reports.summarize_attempts(
        read_table(spark, data_dir, "job_attempts"), MAX_ATTEMPTS
    )


def module_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each module's state (working, degraded or down) and its last fully successful run."""
    return reports.compute_module_states(attempt_report(spark, data_dir))


def cross_store_losses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each platform shop's offers that are dropped from the snapshot as duplicates of an earlier shop's."""
    platform_modules = get_modules(["platform"])
    with work_folder(spark) as work:
        outcomes, _ = Inputs.read(spark, data_dir, platform_modules).judge(
            platform_modules, work
        )
        losses = reports.count_cross_shop_dedup_losses(outcomes)
        return replace_table(
            losses,
            f"{resolve_output_folder(spark, output_dir, 'runs')}/cross_store_losses",
        )
