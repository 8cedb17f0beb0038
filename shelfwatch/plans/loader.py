"""Snapshot job that turns captured pages into offers, quarantine records, exports and reports.

The unit of work is one run of one module. The job maintains these datasets in the output folder::

    offers/      the ten offer columns and each offer's source card, partitioned by run_id and module
    quarantine/  rejected cards and malformed pages, same partitioning
    skipped/     unread pages (lost shops, one-page subcategories, ...), same partitioning
    withheld/    shops excluded in strict mode and their fault counts, same partitioning
    exports/     the CSV files
    outdated/    export partitions that contained replaced offers, so later exports rewrite them
    loads/       one row of counts per load of a unit, written last
    jobs/        one row per job with its duration and failed modules

A unit is complete if its latest row in ``loads`` matches its current ``InputFingerprint`` and was
written with the same options. A rerun reloads only incomplete units (interrupted loads, late-arriving
pages, or a changed rule, link prefix or agency name) and overwrites their previous output. The job is
therefore idempotent: it never appends duplicates, and an incremental run matches a full rebuild.
"""

from __future__ import annotations

import logging
import time
import warnings
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.times import utc_day, is_in_date_range
from shelfwatch.operators import discovery, offers, replay, reports
from shelfwatch.operators.captures import filter_by_runs
from shelfwatch.operators.relational import checksum, keep_first, join_summary
from shelfwatch.operators.reports import CARD_COUNTS_SCHEMA, UNIT_KEY
from shelfwatch.operators.routing import apply_routes
from shelfwatch.session import build_direct_write_session
from shelfwatch.shops.modules import ALL_MODULES, is_in_modules, with_optional_offers
from shelfwatch.shops.rules import Module
from shelfwatch.sinks import csv_export
from shelfwatch.sinks.actions import (
    MAX_ATTEMPTS,
    IncompleteJob,
    cancelled_after,
    run_concurrently,
    run_with_retries,
)
from shelfwatch.sinks.folders import FileSystemClient, materialize, work_folder
from shelfwatch.sinks.offer_table import OfferTable
from shelfwatch.sinks.tables import (
    COMPRESSION_CODEC,
    append_partitions,
    table_exists,
    read_table_or_empty,
    replace_partitions,
    replace_table,
    replacing,
)
from shelfwatch.sources.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    OFFER_SCHEMA,
    STRING,
    columns,
    concat_schemas,
)
from shelfwatch.sources.tables import read_table

log = logging.getLogger(__name__)

LoadUnit = tuple[int, str]

_CARD_KEY = ["capture_id", "pos"]
_FINGERPRINT_SCHEMA = columns(
    run_id=BIGINT, module=STRING, source=STRING, captures=BIGINT, checksum=STRING
)
LOAD_SCHEMA = concat_schemas(
    columns(load=BIGINT),
    _FINGERPRINT_SCHEMA,
    columns(strict=BOOLEAN, exported=BOOLEAN),
    CARD_COUNTS_SCHEMA,
)
# Offers added after the initial load have ``recovered`` set by a replay or ``cause`` set by a backfill.
STORED_OFFER_SCHEMA = concat_schemas(
    offers.SNAPSHOT_SCHEMA, columns(recovered=BOOLEAN, cause=STRING)
)
_STALE_EXPORT_SCHEMA = columns(run_id=BIGINT, module=STRING, store=STRING, day=DATE)


class InputFingerprint(NamedTuple):
    """Fingerprint of a unit's inputs: the ``source`` module, its capture count and a checksum.

    The checksum covers the capture IDs, the module's rule, and the link prefixes and agency names it uses.
    """

    source: str
    captures: int
    checksum: str


@dataclass(frozen=True)
class Inputs:
    """Input tables for a snapshot. ``sites`` and ``labels`` are optional for modules that don't use them.

    ``routes`` lists the shop runs that were rerouted to other modules.
    """

    captures: DataFrame
    sites: DataFrame | None = None
    labels: DataFrame | None = None
    routes: DataFrame | None = None

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        modules: Sequence[Module] = ALL_MODULES,
        runs: Iterable[int] | None = None,
    ) -> Inputs:
        """Read the tables required by ``modules`` and validate them against their declared schemas."""
        return cls(
            filter_by_runs(
                read_table(spark, data_dir, "page_captures", checked=True), runs
            ),
            (
                read_table(spark, data_dir, "site_catalog", checked=True)
                if _modules_using_sites(modules)
                else None
            ),
            (
                read_table(spark, data_dir, "store_labels", checked=True)
                if _modules_using_labels(modules)
                else None
            ),
        )

    def captures_of(self, modules: Sequence[Module]) -> DataFrame:
        """Return the captures assigned to ``modules`` after applying any routes."""
        source_captures = self.captures.filter(
            F.col("module").isin(sorted({module.source for module in modules}))
        )
        return (
            source_captures
            if self.routes is None
            else apply_routes(source_captures, self.routes)
        ).filter(is_in_modules(modules))

    def units(
        self, modules: Sequence[Module] = ALL_MODULES
    ) -> dict[LoadUnit, InputFingerprint]:
        """Return the fingerprint of each unit with captures, collecting only one row per run and module."""
        captures = (
            self.captures_of(modules)
            .select(*UNIT_KEY, "capture_id", "site_id")
            .distinct()
        )
        link_prefix = labels_checksum = F.lit(None).cast("string")
        if self.sites is not None and _modules_using_sites(modules):
            captures = captures.join(
                self.sites.select("site_id", "link_prefix"), "site_id", "left"
            )
            link_prefix = F.when(
                is_in_modules(_modules_using_sites(modules)), F.col("link_prefix")
            )
        if self.labels is not None and _modules_using_labels(modules):
            captures = captures.withColumn(
                "labels", self.labels.agg(checksum(*self.labels.columns)).scalar()
            )
            labels_checksum = F.when(
                is_in_modules(_modules_using_labels(modules)), F.col("labels")
            )
        summaries = captures.groupBy(*UNIT_KEY).agg(
            F.count("*"), checksum("capture_id", link_prefix, labels_checksum)
        )
        modules_by_name = {module.name: module for module in modules}
        return {
            (run_id, name): InputFingerprint(
                modules_by_name[name].source,
                count,
                f"{modules_by_name[name].fingerprint}:{digest}",
            )
            for run_id, name, count, digest in summaries.collect()
        }

    def judge(
        self, modules: Sequence[Module], work: str
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return card validation outcomes and any discovered subcategories, both materialized in ``work``."""
        subcategories = None
        if any(module.menu_crawled for module in modules):
            subcategories = materialize(
                discovery.subcategories(self.captures, self.sites, modules), work
            )
        return (
            materialize(
                offers.validate_cards(
                    self.captures, modules, self.sites, subcategories
                ),
                work,
                codec=COMPRESSION_CODEC,
            ),
            subcategories,
        )


@dataclass(frozen=True)
class JobResult:
    """Result of a job run. ``errors`` holds the last error of each module that exhausted its retries."""

    loaded: frozenset[LoadUnit]
    errors: dict[str, Exception]
    minutes: float


@dataclass(frozen=True)
class SnapshotJob:
    """Loads the incomplete units of ``modules`` into ``output_dir``.

    ``strict`` excludes a shop's entire run if any of its cards or pages is invalid.
    ``daily_exports`` controls whether CSV files are written per store and day.
    ``table`` names an existing ``OfferTable`` that receives every offer once, including replays and backfills.
    ``time_limit`` is the timeout per attempt in seconds; an attempt that exceeds it is cancelled and fails.
    ``faults`` names modules that cannot be run at all; they are reported with the failed modules.
    """

    inputs: Inputs
    output_dir: str
    modules: Sequence[Module] = ALL_MODULES
    strict: bool = False
    daily_exports: bool = True
    table: str | None = None
    time_limit: float | None = None
    faults: Collection[str] = ()

    @property
    def spark(self) -> SparkSession:
        return self.inputs.captures.sparkSession

    def offers(self) -> DataFrame:
        """Return the offers loaded for this job's modules, excluding replays and backfills."""
        return self._loaded_offers().filter(is_in_modules(self.modules))

    def recovered_offers(self) -> DataFrame:
        """Return the offers added by a quarantine replay."""
        return (
            self._stored_offers()
            .filter(is_in_modules(self.modules) & F.col("recovered"))
            .select(*offers.SNAPSHOT_SCHEMA.names)
        )

    def backfilled_offers(self) -> DataFrame:
        """Return the offers added by a backfill, with their ``cause``."""
        backfilled = self._stored_offers().filter(
            is_in_modules(self.modules) & F.isnotnull("cause")
        )
        return backfilled.select(
            *offers.CARD_SOURCE_SCHEMA.names, "cause", *OFFER_SCHEMA.names
        )

    def units(self) -> dict[LoadUnit, InputFingerprint]:
        """Return this job's units with their current input fingerprints."""
        return self.inputs.units(self.modules)

    def recorded(self, alike: bool = False) -> dict[LoadUnit, InputFingerprint]:
        """Return the fingerprint of each unit's latest load; with ``alike``, only if its options satisfy this job's."""
        latest_loads = keep_first(
            read_table_or_empty(self.spark, f"{self.output_dir}/loads", LOAD_SCHEMA),
            UNIT_KEY,
            [F.desc("load")],
        )
        if alike:
            latest_loads = latest_loads.filter(
                (F.col("strict") == self.strict)
                & (F.col("exported") >= self.daily_exports)
            )
        return {
            (run_id, name): InputFingerprint(*fields)
            for run_id, name, *fields in latest_loads.select(
                *_FINGERPRINT_SCHEMA.names
            ).collect()
        }

    def run(self, reload: bool = False) -> JobResult:
        """Load incomplete units, or all units if ``reload`` is set, isolating failures by module.

        All modules are first loaded in a single scan. If that fails, each is retried separately. Modules
        that exhaust their retries are listed in an ``IncompleteJob`` warning. An incompatible ``table``
        is rejected before anything is written.
        """
        started = time.monotonic()
        target = self.table and OfferTable.open(self.spark, self.table)
        units = self.units()
        completed_units = {} if reload else self.recorded(alike=True)
        pending_units = {
            unit: fingerprint
            for unit, fingerprint in units.items()
            if completed_units.get(unit) != fingerprint
        }
        module_names = _module_names(pending_units)
        errors = {}
        if len(module_names) < 2 or self._attempt(
            partial(self.load, pending_units), "all modules", tries=1
        ):
            for name in module_names:
                module_units = {
                    unit: fingerprint
                    for unit, fingerprint in pending_units.items()
                    if unit[1] == name
                }
                if error := self._attempt(partial(self.load, module_units), name):
                    errors[name] = error
        successful_units = [unit for unit in units if unit[1] not in errors]
        if target and (
            error := self._attempt(
                partial(self.deliver, target, successful_units), self.table
            )
        ):
            raise error
        loaded_units = frozenset(
            unit for unit in pending_units if unit[1] not in errors
        )
        minutes = record_job_metrics(
            self.spark,
            f"{self.output_dir}/jobs",
            started,
            len(loaded_units),
            [*errors, *self.faults],
        )
        return JobResult(loaded_units, errors, minutes)

    def deliver(self, target: OfferTable, units: Collection[LoadUnit]) -> None:
        """Sync the stored offers of ``units`` to ``target``.

        Replayed and backfilled offers belong to their unit's load. If an improved rule later picks them up
        in a regular load, that load replaces them, so no card is duplicated in the table.
        The stored offers are already partitioned by unit, so the scan tasks write them without a shuffle.
        """
        stored_offers = self._stored_offers(
            build_direct_write_session(self.spark)
        ).filter(_unit_filter(units))
        tagged_offers = stored_offers.withColumn(
            "load", F.concat_ws("-", F.lit("run"), *UNIT_KEY)
        )
        target.append(
            tagged_offers,
            [f"run-{run_id}-{name}" for run_id, name in units],
            gather=False,
        )

    def load(self, units: Mapping[LoadUnit, InputFingerprint]) -> None:
        """Load ``units`` in a single pass over their captures, propagating any error."""
        # Units with no remaining captures are cleared, which works with any module.
        modules = [
            module for module in self.modules if module.name in _module_names(units)
        ] or self.modules[:1]
        unit_predicate = _unit_filter(units)
        inputs = replace(
            self.inputs,
            captures=self.inputs.captures_of(modules).filter(unit_predicate),
            routes=None,
        )
        fingerprint_table = pa.table(
            [*zip(*units), *zip(*units.values())], _FINGERPRINT_SCHEMA.names
        )
        load_records = self.spark.createDataFrame(fingerprint_table).coalesce(1)

        with work_folder(self.spark) as work:
            outcomes, subcategories = inputs.judge(modules, work)
            if has_offers_table := table_exists(
                self.spark, f"{self.output_dir}/offers"
            ):
                stale_partitions = _get_export_partitions(
                    self._loaded_offers().filter(unit_predicate), *UNIT_KEY
                )
                load_partition = self._next_load()
                # Write records without options first, so every job sees these units as incomplete if this one fails.
                replace_table(load_records, f"{self.output_dir}/loads/{load_partition}")
                replace_table(
                    stale_partitions, f"{self.output_dir}/outdated/{load_partition}"
                )
            retained_outcomes = self._write_tables(
                inputs, modules, outcomes, subcategories, units, work
            )
            loaded_offers = self._loaded_offers().filter(unit_predicate)
            load_path = f"{self.output_dir}/loads/{self._next_load()}"
            options = {
                "strict": F.lit(self.strict),
                "exported": F.lit(self.daily_exports),
            }
            counts = reports.with_card_counts(
                load_records.withColumns(options),
                outcomes,
                retained_outcomes,
                loaded_offers,
            )
            with replacing(self.spark, load_path) as staging_path:
                export = partial(
                    self._export,
                    loaded_offers,
                    unit_predicate if has_offers_table else None,
                    work,
                )
                run_concurrently(
                    self.spark, export, partial(counts.write.parquet, staging_path)
                )

        if log.isEnabledFor(logging.INFO):
            for row in (
                self.spark.read.parquet(load_path)
                .drop("checksum")
                .orderBy(*UNIT_KEY)
                .collect()
            ):
                log.info("loaded %s", row.asDict())

    def backfill(self) -> None:
        """Append the offers that the loaded units only yield when ``with_optional_offers`` is applied.

        Each card is added at most once, so an interrupted backfill is safe to rerun. Rejected cards from
        landing pages go to ``landing_quarantine``. Reloading a unit removes its backfilled offers.
        """
        if not (
            modules := [
                with_optional_offers(module)
                for module in self.modules
                if with_optional_offers(module) != module
            ]
        ):
            return
        units = self.inputs.units(modules)
        inputs = replace(
            self.inputs, captures=self.inputs.captures_of(modules), routes=None
        )
        with work_folder(self.spark) as work:
            outcomes, _ = inputs.judge(modules, work)
            rejected = offers.get_quarantine_records(outcomes.filter("on_landing"))
            replace_partitions(
                rejected,
                f"{self.output_dir}/landing_quarantine",
                UNIT_KEY,
                covering=units,
            )
            cause = F.expr("if(on_landing, 'one_page', 'shared_price') AS cause")
            stored_offers = self._stored_offers().filter(_unit_filter(units))
            new_offers = offers.deduplicate_offers(
                outcomes, modules, inputs.labels, cause
            ).join(stored_offers, _CARD_KEY, "left_anti")
            append_partitions(new_offers, f"{self.output_dir}/offers", UNIT_KEY)

    def replay_quarantine(self) -> None:
        """Reparse quarantined cards, append the recovered offers and remove those cards from quarantine.

        Offers are appended first and never duplicated, so an interrupted replay is safe to rerun.
        Reloading a unit quarantines its cards again.
        """
        offers_path = f"{self.output_dir}/offers"
        quarantine_path = f"{self.output_dir}/quarantine"
        quarantine = read_table_or_empty(
            self.spark, quarantine_path, offers.REPLAYABLE_SCHEMA
        ).filter(is_in_modules(self.modules))
        with work_folder(self.spark) as work:
            recovered_cards = materialize(
                replay.reparse_quarantined_cards(quarantine), work
            )
            if units := {
                tuple(row)
                for row in recovered_cards.select(*UNIT_KEY).distinct().collect()
            }:
                stored_offers = self._stored_offers().filter(_unit_filter(units))
                captures = self.inputs.captures.filter(_unit_filter(units))
                append_partitions(
                    replay.get_recovered_offers(
                        recovered_cards, stored_offers, captures, self.inputs.labels
                    ),
                    offers_path,
                    UNIT_KEY,
                )
                remaining = quarantine.filter(_unit_filter(units)).join(
                    recovered_cards, _CARD_KEY, "left_anti"
                )
                replace_partitions(remaining, quarantine_path, UNIT_KEY, covering=units)

    def _attempt(
        self, action: Callable[[], object], label: str, tries: int = MAX_ATTEMPTS
    ) -> Exception | None:
        def run_with_timeout() -> None:
            with cancelled_after(self.spark, self.time_limit):
                action()

        return run_with_retries(run_with_timeout, label, tries)

    def _stored_offers(self, spark: SparkSession | None = None) -> DataFrame:
        return read_table_or_empty(
            spark or self.spark, f"{self.output_dir}/offers", STORED_OFFER_SCHEMA
        )

    def _loaded_offers(self) -> DataFrame:
        return (
            self._stored_offers()
            .filter("recovered IS NULL AND cause IS NULL")
            .select(*offers.SNAPSHOT_SCHEMA.names)
        )

    def _next_load(self) -> str:
        dir_names = FileSystemClient(self.spark, self.output_dir).children(
            f"{self.output_dir}/loads"
        )
        load_ids = (
            int(name.removeprefix("load="))
            for name in dir_names
            if name.startswith("load=")
        )
        return f"load={max(load_ids, default=0) + 1}"

    def _write_tables(
        self,
        inputs: Inputs,
        modules: Sequence[Module],
        outcomes: DataFrame,
        subcategories: DataFrame | None,
        units: Iterable,
        work: str,
    ) -> DataFrame:
        """Overwrite the partitions of ``units`` in every table; return the outcomes not excluded by strict mode."""
        retained_outcomes = outcomes
        skipped = offers.get_skipped_pages(outcomes)
        if subcategories is not None:
            skipped = skipped.unionByName(
                reports.get_skipped_subcategories(
                    subcategories, inputs.captures, modules
                )
            )
        tables = {
            "quarantine": offers.get_quarantine_records(
                outcomes, offers.REPLAYABLE_SCHEMA
            ),
            "skipped": skipped,
        }
        if self.strict:
            tables["withheld"] = offers.find_faulty_shops(outcomes)
            retained_outcomes = offers.exclude_shops(outcomes, tables["withheld"])
        elif table_exists(self.spark, f"{self.output_dir}/withheld"):
            tables["withheld"] = offers.find_faulty_shops(outcomes).limit(0)
        tables["offers"] = offers.deduplicate_offers(
            retained_outcomes, modules, inputs.labels, work=work
        )
        write = partial(replace_partitions, by=UNIT_KEY, covering=units)
        run_concurrently(
            self.spark,
            *(
                partial(write, df, f"{self.output_dir}/{name}")
                for name, df in tables.items()
            ),
        )
        return retained_outcomes

    def _export(
        self, loaded: DataFrame, unit_predicate: Column | None, work: str
    ) -> None:
        """Export a load to CSV. ``unit_predicate`` selects its units, or is None if the table is new.

        Units from the same day share export files, so those are rebuilt from the table. Every file that ever
        contained these units is also rebuilt, because a job with exports disabled may have removed their rows.
        """
        export_dir = f"{self.output_dir}/exports"
        if not self.daily_exports:
            return
        if unit_predicate is None:
            csv_export.export_by_store_and_day(loaded, export_dir)
        else:
            stale_partitions = read_table_or_empty(
                self.spark, f"{self.output_dir}/outdated", _STALE_EXPORT_SCHEMA
            ).filter(unit_predicate)
            partitions = materialize(
                _get_export_partitions(loaded)
                .union(stale_partitions.drop(*UNIT_KEY))
                .distinct(),
                work,
            )
            first_day, last_day = partitions.select(F.min("day"), F.max("day")).first()
            if first_day is not None:
                offers_in_range = self._loaded_offers().filter(
                    is_in_date_range("timestamp", first_day, last_day)
                )
                offers_to_export = join_summary(
                    offers_in_range.withColumn("day", utc_day("timestamp")),
                    partitions,
                    partitions.columns,
                    "left_semi",
                )
                csv_export.export_by_store_and_day(
                    offers_to_export, export_dir, even_if_empty=partitions
                )


def record_job_metrics(
    spark: SparkSession, path: str, started: float, loaded: int, failures: Iterable[str]
) -> float:
    """Log a job's duration and failures, append its metrics to the table at ``path``, and return the elapsed minutes."""
    minutes = (time.monotonic() - started) / 60
    failed = sorted(failures)
    log.info("finished in %.2f minutes; failed: %s", minutes, failed or "nothing")
    spark.range(1, numPartitions=1).select(
        F.now().alias("finished_at"),
        F.lit(minutes).alias("minutes"),
        F.lit(loaded).alias("loaded"),
        F.lit(failed).cast("array<string>").alias("failed"),
    ).write.mode("append").parquet(path)
    if failed:
        warnings.warn(
            f"failed on every try: {', '.join(failed)}", IncompleteJob, stacklevel=2
        )
    return minutes


def _modules_using_sites(modules: Sequence[Module]) -> list[Module]:
    return [
        module for module in modules if module.relative_links or module.menu_crawled
    ]


def _modules_using_labels(modules: Sequence[Module]) -> list[Module]:
    return [module for module in modules if "agency" in module.layout.fields]


def _module_names(units: Collection[LoadUnit]) -> list[str]:
    return sorted({name for _, name in units})


def _unit_filter(units: Collection[LoadUnit]) -> Column:
    """Build a predicate for ``units`` that supports partition and row group pruning."""
    modules_by_runs: dict[tuple[int, ...], list[str]] = {}
    for name in _module_names(units):
        run_ids = tuple(sorted(run_id for run_id, module in units if module == name))
        modules_by_runs.setdefault(run_ids, []).append(name)
    predicate = F.lit(False)
    for run_ids, module_names in modules_by_runs.items():
        predicate |= F.col("run_id").isin(*run_ids) & F.col("module").isin(module_names)
    return predicate


def _get_export_partitions(df: DataFrame, *beside: str) -> DataFrame:
    return df.select(*beside, "store", utc_day("timestamp").alias("day")).distinct()
