"""Jobs that export offers as CSV files for external consumers and audit the exported files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.operators.history import compute_daily_totals
from shelfwatch.plans.loader import Inputs, SnapshotJob
from shelfwatch.sinks import csv_export
from shelfwatch.sinks.folders import resolve_output_folder, work_folder
from shelfwatch.sinks.releases import ReleaseStore
from shelfwatch.sinks.tables import replace_table
from shelfwatch.sources.tables import read_table


def export_publication(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the offers to ``releases`` as one release of dated CSV files with a manifest.

    Late-arriving captures and new agency names are loaded first, and only the affected files are written.
    Returns the changes since the last release and the sum of the exported prices, per store and day.
    """
    return publish_snapshot(
        Inputs.read(spark, data_dir),
        resolve_output_folder(spark, output_dir, "snapshot"),
    )


def publish_snapshot(inputs: Inputs, output_dir: str) -> DataFrame:
    """Publish ``inputs`` as in ``export_publication``. If a module fails to load, the last release is kept."""
    releases = ReleaseStore(inputs.captures.sparkSession, f"{output_dir}/releases")
    with work_folder(releases.spark) as work_dir:
        changes = releases.publish(_load_all_offers(inputs, output_dir), work_dir)
        report = changes.join(
            compute_daily_totals(releases.read()).drop("offers"),
            ["store", "day"],
            "left",
        )
        return replace_table(
            report.fillna(0.0, ["price_sum"]), f"{output_dir}/release_changes"
        )


def release_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    repair: bool = False,
) -> DataFrame:
    """Find the CSV files that were modified, truncated, deleted or added since the release was published.

    Returns each file with its ``state`` before any repair. If no release exists, an initial one is published.
    With ``repair``, any finding triggers a publish that also rewrites the damaged files
    and moves unexpected files out. All externally changed files are preserved in ``_replaced``.
    """
    folder = resolve_output_folder(spark, output_dir, "snapshot")
    releases = ReleaseStore(spark, f"{folder}/releases")
    with work_folder(spark) as work_dir:
        if not releases.number():
            releases.publish(
                _load_all_offers(Inputs.read(spark, data_dir), folder), work_dir
            )
        files = replace_table(releases.audit(work_dir), f"{folder}/release_audit")
        if (
            repair
            and not (damaged_files := files.filter("state != 'intact'")).isEmpty()
        ):
            releases.publish(
                _load_all_offers(Inputs.read(spark, data_dir), folder),
                work_dir,
                damaged_files,
            )
    return files.selectExpr(
        "substring_index(path, '/', -1) AS file_name", "* EXCEPT (path)"
    )


def single_file_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the full offer history to ``single/offers.csv``, for tools that accept only one file.

    Returns control totals for the consumer: the offer count and price sum per store and day, as
    read back from the file. The read is parallelized across all tasks regardless of file size.
    """
    folder = f"{resolve_output_folder(spark, output_dir, 'exports')}/single"
    csv_export.export_single_csv(
        read_table(spark, data_dir, "offer_history"), folder, "offers"
    )
    return compute_daily_totals(csv_export.read_export(spark, folder))


def _load_all_offers(inputs: Inputs, output_dir: str) -> DataFrame:
    job = SnapshotJob(inputs, output_dir, daily_exports=False)
    if errors := job.run().errors:
        raise ExceptionGroup(
            f"nothing was published, as {', '.join(errors)} failed",
            list(errors.values()),
        )
    return job.offers()
