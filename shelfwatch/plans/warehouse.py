"""Jobs that load, export and maintain the warehouse table."""

from __future__ import annotations

import time
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.times import is_in_date_range
from shelfwatch.operators import cleaning, history, series
from shelfwatch.operators.asof import filter_to_run_time_range
from shelfwatch.operators.captures import filter_by_runs, collect_run_ids
from shelfwatch.operators.relational import (
    checksum,
    join_summary,
    relabel,
    split_by_time,
)
from shelfwatch.plans.loader import Inputs, SnapshotJob, record_job_metrics
from shelfwatch.session import build_direct_write_session
from shelfwatch.shops.modules import ALL_MODULES, is_in_modules, get_modules
from shelfwatch.sinks import catalog, csv_export
from shelfwatch.sinks.actions import run_concurrently, run_with_retries
from shelfwatch.sinks.folders import materialize, resolve_output_folder, work_folder
from shelfwatch.sinks.offer_table import OfferTable
from shelfwatch.sinks.tables import (
    table_exists,
    read_table_or_empty,
    replace_partitions,
    replace_table,
    replacing,
)
from shelfwatch.sinks.upserts import KeyedTable
from shelfwatch.sinks.warehouse import Warehouse
from shelfwatch.sources.csv_archive import (
    ARCHIVE_RECORD_SCHEMA,
    read_archive_folder,
    read_archive_table,
)
from shelfwatch.sources.schemas import (
    BIGINT,
    OFFER_SCHEMA,
    STRING,
    TABLE_SCHEMAS,
    columns,
    concat_schemas,
)
from shelfwatch.sources.tables import read_table

HISTORY_LOAD_ID = "history"
_CARD_OFFER_SCHEMA = concat_schemas(columns(module=STRING), OFFER_SCHEMA)

_LoadCallbacks = dict[str, Callable[[], object]]


def warehouse_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the pending raw cards and append them to the ``warehouse`` table, one load per run.

    Each load is atomic and idempotent. Invalid cards are quarantined in ``bad_cards``.
    Returns the table's offer count and price total per store and day.
    """
    folder = resolve_output_folder(spark, output_dir, "warehouse")
    with work_folder(spark) as work:
        warehouse, cleaned_cards = run_concurrently(
            spark,
            partial(_open_warehouse, spark, data_dir, folder),
            partial(materialize, _read_pending_cards(spark, data_dir), work),
        )
        pending_run_ids = _quarantine_bad_cards(cleaned_cards, folder)
        offers = cleaning.get_loadable_offers(cleaned_cards)
        # Submit the last load twice to simulate a retry after a crash that left its commit status unknown.
        for run_id in [*pending_run_ids, *pending_run_ids[-1:]]:
            warehouse.append(
                f"run-{run_id}", filter_by_runs(offers, [run_id]), provenance=["module"]
            )
    return history.compute_daily_totals(warehouse.read())


def warehouse_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: Iterable[int] | None = None,
    modules: Iterable[str] | None = None,
    table: str | None = None,
    reload: bool = False,
) -> DataFrame:
    """Run the full pipeline: load pending cards and captured pages into the warehouse and detect price changes.

    The warehouse is the catalog table ``table``, created from ``offer_history`` if it doesn't exist.
    If it was created externally, its rows serve as the history and are not modified. Cards and pages are
    loaded per run. Each load overwrites its own earlier rows if they differ, gets five attempts and fails
    independently; ``refreshes`` records the duration and failures. ``price_changes`` covers both existing and
    new offers. Returns the offer count, appended count, price total, and price rises and cuts per store and day.
    """
    start_time = time.monotonic()
    existing_table = OfferTable.if_made_elsewhere(spark, table)
    table, folder = catalog.destination(
        spark, None if existing_table else table, output_dir, "warehouse"
    )
    runs = None if runs is None else list(runs)
    selected_modules = get_modules(modules)
    module_filter = F.lit(True) if modules is None else is_in_modules(selected_modules)
    snapshot = SnapshotJob(
        Inputs.read(spark, data_dir, selected_modules, runs), folder, selected_modules
    )
    with work_folder(spark) as work:
        warehouse, cleaned_cards, result = run_concurrently(
            spark,
            lambda: existing_table or _open_warehouse(spark, data_dir, folder),
            partial(
                materialize,
                filter_by_runs(_read_pending_cards(spark, data_dir), runs),
                work,
            ),
            partial(snapshot.run, reload),
        )
        cards = {
            run_id: filter_by_runs(cleaned_cards, [run_id]).filter(module_filter)
            for run_id in _quarantine_bad_cards(cleaned_cards, folder)
        }
        if existing_table:
            loads = _plan_existing_table_loads(
                existing_table, cards, snapshot, result.errors
            )
        else:
            loads = _plan_warehouse_loads(warehouse, cards, snapshot, module_filter)
        failed_loads = [
            load_id
            for load_id, load_fn in loads.items()
            if run_with_retries(load_fn, load_id)
        ]
    if existing_table:
        stored_offers = existing_table.read()
        is_appended = F.isnotnull("load")
    else:
        catalog.publish(spark, table, warehouse.path, OFFER_SCHEMA)
        stored_offers = read_table_or_empty(
            spark, warehouse.path, concat_schemas(OFFER_SCHEMA, columns(load=STRING))
        )
        is_appended = F.col("load") != HISTORY_LOAD_ID

    changes = _refresh_price_changes(
        stored_offers.drop("load"), f"{folder}/price_changes"
    )
    record_job_metrics(
        spark,
        f"{folder}/refreshes",
        start_time,
        len(loads) - len(failed_loads),
        [*failed_loads, *result.errors],
    )
    change_counts = changes.groupBy("store", "day").agg(
        F.expr("count_if(new_price > old_price) AS rises"),
        F.expr("count_if(new_price < old_price) AS cuts"),
    )
    totals = history.compute_daily_totals(
        stored_offers, F.count_if(is_appended).alias("appended")
    )
    return totals.join(change_counts, ["store", "day"], "left").fillna(
        0, ["rises", "cuts"]
    )


def daily_csv_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Export one day (default: the latest) to ``daily/<day>/`` as one CSV file per store.

    Re-exporting a day overwrites only that day's folder. Returns the rows read back from the export.
    """
    offers = read_table(spark, data_dir, "offer_history")
    day = day or max(history.get_date_range(offers) or [date.today()])
    folder = f"{resolve_output_folder(spark, output_dir, 'exports')}/daily/{day}"
    with replacing(spark, folder) as staging_path:
        csv_export.export_by_store_and_day(
            offers.filter(is_in_date_range("timestamp", day, day)), staging_path
        )
    file_day = F.left(F.substring_index("file_name", "_", -1), F.lit(8))
    return csv_export.read_export(spark, folder).select(
        file_day.alias("file_day"), *OFFER_SCHEMA.names
    )


def csv_archive_import(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Import legacy CSV exports into ``archived_offers`` and quarantine malformed records in ``bad_records``.

    Reads the rows of ``export_files``, or the files in ``archive_dir``, which may also
    include exports written by this library.
    """
    folder = resolve_output_folder(spark, output_dir, "archive")
    with work_folder(spark) as work:
        valid_records = _extract_valid_records(
            _read_archive(spark, data_dir, archive_dir), folder, work
        )
        return replace_table(
            valid_records.select("file_id", *ARCHIVE_RECORD_SCHEMA.names),
            f"{folder}/archived_offers",
        )


def csv_backup_restore(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Back up the history and legacy exports to ``backup`` as CSV, then restore ``table`` from that backup alone.

    Each offer's ``form`` indicates whether it came from an 'export' or an 'archive' file. Malformed records
    are written to ``unrestored`` with their file name. Rerunning overwrites all three outputs.
    """
    table, folder = catalog.destination(spark, table, output_dir, "restored")
    archive = read_table(spark, data_dir, "export_files").filter("csv_text IS NOT NULL")
    legacy_files = archive.selectExpr(
        "'archive' AS stem", "'-' || file_id AS suffix", "csv_text AS text"
    )
    with replacing(spark, f"{folder}/backup") as staging_path:
        run_concurrently(
            spark,
            partial(
                csv_export.export_in_parts,
                read_table(spark, data_dir, "offer_history"),
                staging_path,
                "offers",
            ),
            partial(csv_export.write_files, legacy_files, staging_path, header=b""),
        )
    # Write offers directly to the table, then re-read only the files in which malformed records were observed.
    observation = Observation()
    malformed_file_ids = F.expr(
        "collect_set(if(problem IS NULL, NULL, file_id)) AS damaged"
    )
    records = read_archive_folder(spark, f"{folder}/backup").observe(
        observation, malformed_file_ids
    )
    restored_offers = records.filter("problem IS NULL").select(
        "form", *OFFER_SCHEMA.names
    )
    with replacing(spark, f"{folder}/restored") as staging_path:
        restored_offers.write.parquet(staging_path, compression="zstd")
        reread_records = read_archive_folder(
            spark, f"{folder}/backup", file_ids=list(observation.get["damaged"])
        )
        malformed_records = reread_records.filter("problem IS NOT NULL").select(
            "file_name", "record_no", "problem", "record"
        )
        replace_table(malformed_records, f"{folder}/unrestored")
    catalog.publish(spark, table, f"{folder}/restored", restored_offers.schema)
    return spark.table(table)


def archive_backfill_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Append the archived offers missing from the ``warehouse`` table as a single load, and return them.

    The merge is idempotent: rerunning it inserts nothing.
    """
    folder = resolve_output_folder(spark, output_dir, "warehouse")
    with work_folder(spark) as work:
        warehouse, archived_offers = run_concurrently(
            spark,
            partial(_open_warehouse, spark, data_dir, folder),
            partial(
                _extract_valid_records,
                _read_archive(spark, data_dir, archive_dir),
                folder,
                work,
            ),
        )
        load_id = f"backfill-{len(warehouse.loads())}"
        warehouse.append(
            load_id,
            history.find_missing_offers(archived_offers, warehouse.read()),
            provenance=["file_id"],
        )
    return read_table_or_empty(
        spark,
        warehouse.load_path(load_id),
        concat_schemas(columns(file_id=BIGINT), OFFER_SCHEMA),
    )


def current_offer_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table in ``folder`` that holds the latest offer per product and store."""
    keys = ["product", "store"]
    return KeyedTable(
        spark,
        f"{folder}/current_offers",
        history.CURRENT_OFFER_SCHEMA,
        keys,
        cluster_by="store",
    )


def upsert_current_offers(table: KeyedTable, load: DataFrame) -> None:
    """Upsert a load, even if late or duplicated. Reads only files with its products and writes only their rows."""
    table.upsert(history.merge_current_offers(table.read(only=load), load))


def current_offer_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arrival: Sequence[int] = (0, 2, 2, 1),
) -> DataFrame:
    """Build the current offers table by upserting the history in time-based batches.

    ``arrival`` sets the batch order. The default simulates one duplicate and one late-arriving batch.
    """
    offers = read_table(spark, data_dir, "offer_history")
    table = current_offer_table(
        spark, resolve_output_folder(spark, output_dir, "warehouse")
    )
    batches = split_by_time(offers, "timestamp", max(arrival) + 1)
    for batch_index in arrival:
        upsert_current_offers(table, batches[batch_index])
    return table.read()


def history_compaction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: Sequence[int] | None = None,
) -> DataFrame:
    """Write the history to ``compacted``, removing the duplicates that retried loads appended within a run.

    Overwrites only the partitions for the given runs (default: all) and returns the full table.
    """
    write_session = build_direct_write_session(spark)
    offers = read_table(write_session, data_dir, "offer_history")
    crawl_runs = read_table(write_session, data_dir, "crawl_runs")
    if runs is not None:
        offers = filter_to_run_time_range(offers, crawl_runs, runs)
    path = f"{resolve_output_folder(spark, output_dir, 'warehouse')}/compacted"
    with work_folder(spark) as work:
        compacted = filter_by_runs(
            history.compact_offers(offers, crawl_runs, work), runs
        ).select("run_id", *OFFER_SCHEMA.names, "copies")
        replace_partitions(
            compacted,
            path,
            ["run_id"],
            covering=[(run_id,) for run_id in runs or ()],
            gather=False,
        )
    table = read_table_or_empty(spark, path, compacted.schema)
    return table.drop("installments", "installment_payment", "installment_currency")


def history_relabel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the history to ``relabelled`` with style labels mapped to agency names, and return the labels in use."""
    offers = read_table(spark, data_dir, "offer_history")
    labels = read_table(spark, data_dir, "store_labels")
    replace_table(
        relabel(offers, labels, "store"),
        f"{resolve_output_folder(spark, output_dir, 'warehouse')}/relabelled",
    )
    return history.count_label_usage(offers, labels)


def history_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the history into ``clean`` and ``unusable`` offers, and count the violations per store."""
    offers = read_table(spark, data_dir, "offer_history", checked=True)
    folder = resolve_output_folder(spark, output_dir, "warehouse")
    valid_offers, invalid_offers = history.split_valid_offers(offers)
    run_concurrently(
        spark,
        partial(replace_table, valid_offers, f"{folder}/clean"),
        partial(replace_table, invalid_offers, f"{folder}/unusable"),
    )
    return history.count_rule_violations(offers)


def assortment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the added, relisted and removed products per shop and run."""
    offers = read_table(spark, data_dir, "offer_history")
    crawl_runs = read_table(spark, data_dir, "crawl_runs")
    return history.compute_assortment_changes(offers, crawl_runs)


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the runs in which a shop's load is missing, abnormally small or duplicated."""
    return history.find_load_gaps(
        read_table(spark, data_dir, "offer_history"),
        read_table(spark, data_dir, "crawl_runs"),
    )


def _open_warehouse(spark: SparkSession, data_dir: str, folder: str) -> Warehouse:
    """Open the warehouse table in ``folder``, seeding it with the full history on first use.

    Each file of the initial load covers one time range, so date filters can skip the other files.
    """
    warehouse = Warehouse(spark, f"{folder}/warehouse")
    warehouse.append_by_time(
        HISTORY_LOAD_ID,
        read_table(
            build_direct_write_session(spark), data_dir, "offer_history", checked=True
        ),
    )
    return warehouse


def _plan_warehouse_loads(
    warehouse: Warehouse,
    cards: Mapping[int, DataFrame],
    snapshot: SnapshotJob,
    wanted: Column,
) -> _LoadCallbacks:
    """Build separate card and page load callbacks per run. Rows of modules not matching ``wanted`` are preserved."""

    def load_cards(run_id: int) -> None:
        retained_offers = read_table_or_empty(
            warehouse.spark, warehouse.load_path(f"run-{run_id}"), _CARD_OFFER_SCHEMA
        ).filter(~wanted)
        offers = cleaning.get_loadable_offers(cards[run_id]).select(
            *retained_offers.columns
        )
        warehouse.replace(
            f"run-{run_id}", retained_offers.union(offers), provenance=["module"]
        )

    def load_pages(run_id: int) -> None:
        warehouse.replace(
            f"pages-{run_id}",
            filter_by_runs(replace(snapshot, modules=ALL_MODULES).offers(), [run_id]),
        )

    loads = {f"run-{run_id}": partial(load_cards, run_id) for run_id in cards}
    return loads | {
        f"pages-{run_id}": partial(load_pages, run_id)
        for run_id in collect_run_ids(snapshot.inputs.captures)
    }


def _plan_existing_table_loads(
    table: OfferTable,
    cards: Mapping[int, DataFrame],
    snapshot: SnapshotJob,
    failed_modules: Collection[str],
) -> _LoadCallbacks:
    """Build the card and page load callbacks for an existing table.

    Page loads share their load IDs with the snapshot jobs, so either can run first without duplicating rows.
    """
    units = [unit for unit in snapshot.units() if unit[1] not in failed_modules]
    safe_module_name = F.when(
        F.col("module").rlike(r"\A\w{1,100}\z"), F.col("module")
    ).otherwise(F.md5("module"))
    load_id_col = F.concat_ws("-", F.lit("cards"), "run_id", safe_module_name)

    def load_cards(run_id: int) -> None:
        load_ids = [
            load_id
            for (load_id,) in cards[run_id].select(load_id_col).distinct().collect()
        ]
        table.append(
            cleaning.get_loadable_offers(cards[run_id]).withColumn("load", load_id_col),
            load_ids,
        )

    def load_pages(run_id: int) -> None:
        snapshot.deliver(table, [unit for unit in units if unit[0] == run_id])

    loads = {f"cards-{run_id}": partial(load_cards, run_id) for run_id in cards}
    return loads | {
        f"pages-{run_id}": partial(load_pages, run_id) for run_id, _ in sorted(units)
    }


def _read_pending_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = (
        read_table(spark, data_dir, name)
        for name in ("raw_cards", "cleaning_rules", "site_catalog")
    )
    return cleaning.clean_cards(*tables)


def _quarantine_bad_cards(cleaned_cards: DataFrame, folder: str) -> list[int]:
    """Overwrite the ``bad_cards`` partition of each run in ``cleaned_cards``, and return those run IDs."""
    pending_run_ids = collect_run_ids(cleaned_cards)
    rejected_cards = cleaned_cards.filter("error IS NOT NULL").select(
        *TABLE_SCHEMAS["raw_cards"].names, "error"
    )
    replace_partitions(
        rejected_cards,
        f"{folder}/bad_cards",
        ["run_id"],
        [(run_id,) for run_id in pending_run_ids],
    )
    return pending_run_ids


def _refresh_price_changes(offers: DataFrame, path: str) -> DataFrame:
    """Incrementally refresh the price changes at ``path``, recomputing only stores whose offers changed.

    Changes are detected by a per-store checksum saved with the table, regardless of which job made them.
    """
    spark = offers.sparkSession
    checksums_subdir = "_basis/stores"
    with work_folder(spark) as work:
        checksum_col = checksum(
            "product", "price_currency", "price", "price_no_discount", "timestamp"
        ).alias("content")
        current_checksums = materialize(offers.groupBy("store").agg(checksum_col), work)
        all_checksums = (
            current_checksums.union(
                read_table_or_empty(
                    spark, f"{path}/{checksums_subdir}", current_checksums.schema
                )
            )
            if table_exists(spark, path)
            else current_checksums
        )
        changed_stores = (
            all_checksums.groupBy("store", "content")
            .count()
            .filter("count = 1")
            .select("store")
            .distinct()
        )
        changed_stores = materialize(changed_stores, work)
        # On the first refresh every store counts as changed, so skip the join to avoid shuffling all offers.
        affected_offers = (
            join_summary(offers, changed_stores, ["store"], "left_semi")
            if table_exists(spark, path)
            else offers
        )
        new_changes = series.changes(
            series.compute_daily_closes(affected_offers, part_of=offers)
        )
        if not table_exists(spark, path) or not changed_stores.isEmpty():
            retained_changes = join_summary(
                read_table_or_empty(spark, path, new_changes.schema),
                changed_stores,
                ["store"],
                "left_anti",
            )
            with replacing(spark, path) as staging_path:
                new_changes.unionByName(retained_changes).write.parquet(staging_path)
                current_checksums.write.parquet(f"{staging_path}/{checksums_subdir}")
    return read_table_or_empty(spark, path, new_changes.schema)


def _read_archive(
    spark: SparkSession, data_dir: str, archive_dir: str | None
) -> DataFrame:
    if archive_dir:
        return read_archive_folder(spark, archive_dir)
    return read_archive_table(read_table(spark, data_dir, "export_files"))


def _extract_valid_records(archive: DataFrame, folder: str, work: str) -> DataFrame:
    """Parse the archive once, quarantine malformed records and return the valid ones."""
    records = materialize(archive, work)
    malformed_records = records.filter("problem IS NOT NULL").select(
        "file_id", "record_no", "problem", "record"
    )
    replace_table(malformed_records, f"{folder}/bad_records")
    return records.filter("problem IS NULL")
