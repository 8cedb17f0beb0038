"""Snapshot jobs: one per module, plus jobs that run all modules.

Each job incrementally loads what is missing from its output folder and returns the offers read
back from the written table. See ``plans.loader`` for the other outputs. Common options:

* ``runs``: load only these runs. ``reload``: also reprocess completed loads.
* ``table``: an existing table, to which each run of each module is appended exactly once.
* ``time_limit``: the timeout per attempt, in seconds.
* ``per_store`` and ``single_pages``: also load the offers described in ``shops.modules.with_optional_offers``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.operators.captures import filter_by_runs
from shelfwatch.plans.loader import Inputs, SnapshotJob
from shelfwatch.shops.modules import MODULES, get_modules, with_optional_offers
from shelfwatch.shops.rules import Module
from shelfwatch.sinks import csv_export
from shelfwatch.sinks.folders import resolve_output_folder
from shelfwatch.sinks.offer_table import OfferTable


def _run_snapshot(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    runs: Iterable[int] | None,
    modules: Sequence[Module],
    reload: bool,
    **options: object,
) -> DataFrame:
    runs = None if runs is None else list(runs)
    job = SnapshotJob(
        Inputs.read(spark, data_dir, modules, runs), folder, modules, **options
    )
    result = job.run(reload)
    if result.errors and not result.loaded:
        raise ExceptionGroup("no module could be loaded", list(result.errors.values()))
    return filter_by_runs(job.offers(), runs)


def full_run_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: Iterable[int] | None = None,
    modules: Iterable[str] | None = None,
    strict: bool = False,
    reload: bool = False,
    table: str | None = None,
    time_limit: float | None = None,
    per_store: bool = False,
    single_pages: bool = False,
) -> DataFrame:
    """Load the given runs and modules (default: all), resuming where the previous job stopped.

    A module that keeps failing is recorded in ``jobs`` and does not stop the others; the job
    raises only if nothing could be loaded.
    """
    folder = resolve_output_folder(spark, output_dir, "snapshot")
    selected_modules = [
        with_optional_offers(module, per_store, single_pages)
        for module in get_modules(modules)
    ]
    return _run_snapshot(
        spark,
        data_dir,
        folder,
        runs,
        selected_modules,
        reload,
        strict=strict,
        table=table,
        time_limit=time_limit,
    )


def all_or_nothing_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reload: bool = False,
    table: str | None = None,
) -> DataFrame:
    """Run the full snapshot in strict mode: any invalid card or broken page blocks that shop's load for the run."""
    return full_run_snapshot(
        spark, data_dir, output_dir, strict=True, reload=reload, table=table
    )


def quarantine_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reload: bool = False,
    table: str | None = None,
) -> DataFrame:
    """Reprocess cards quarantined for price errors and return the recovered offers.

    Updates the full snapshot, then reparses those cards using the inferred decimal separator and their
    displayed currency. Their offers are added to the table as ``recovered``; cards that still fail stay quarantined.
    """
    with _backfill_context(spark, data_dir, output_dir, reload, table) as job:
        job.replay_quarantine()
    return job.recovered_offers()


def omitted_offer_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reload: bool = False,
    table: str | None = None,
) -> DataFrame:
    """Backfill the full snapshot with the offers that the default rules omit, and return them.

    ``cause`` is 'shared_price' for offers dropped as duplicates of an offer in another shop or currency,
    and 'one_page' for offers in single-page subcategories. Already loaded offers are not modified.
    """
    with _backfill_context(spark, data_dir, output_dir, reload, table) as job:
        job.backfill()
    return job.backfilled_offers()


@contextmanager
def _backfill_context(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    reload: bool,
    table: str | None,
) -> Iterator[SnapshotJob]:
    """Run the full snapshot and yield its job. After the block's backfill, write each unit to ``table`` in full."""
    folder = resolve_output_folder(spark, output_dir, "snapshot")
    target = table and OfferTable.open(spark, table)
    full_run_snapshot(spark, data_dir, folder, reload=reload)
    yield (job := SnapshotJob(Inputs.read(spark, data_dir), folder))
    if target:
        job.deliver(
            target,
            [
                unit
                for unit, _ in job.units().items() & job.recorded(alike=True).items()
            ],
        )


def platform_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: Iterable[int] | None = None,
    reload: bool = False,
    table: str | None = None,
    time_limit: float | None = None,
    per_store: bool = False,
) -> DataFrame:
    """Load offers for all shops on the hosting platform, deduplicated across shops.

    This is the main job. The returned offers overwrite a single export file, ``exports/platform/platform.csv``.
    """
    folder = resolve_output_folder(spark, output_dir, "platform")
    selected_modules = [with_optional_offers(MODULES["platform"], per_store)]
    options = {"daily_exports": False, "table": table, "time_limit": time_limit}
    offers = _run_snapshot(
        spark, data_dir, folder, runs, selected_modules, reload, **options
    ).drop("module")
    csv_export.export_single_csv(offers, f"{folder}/exports/platform", "platform")
    return offers


def hardware_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: Iterable[int] | None = None,
    reload: bool = False,
    table: str | None = None,
    time_limit: float | None = None,
    single_pages: bool = False,
) -> DataFrame:
    """Load shops crawled by menu and pagination; single-page subcategories are opt-in, otherwise listed in ``skipped``."""
    options = {
        "reload": reload,
        "table": table,
        "time_limit": time_limit,
        "single_pages": single_pages,
    }
    return full_run_snapshot(
        spark, data_dir, output_dir, runs, ["hardware"], **options
    ).drop("module")


def _make_module_job(name: str, description: str) -> Callable[..., DataFrame]:
    """Create a job that loads one module with the retries, reporting and options of the full snapshot."""

    def job(
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        runs: Iterable[int] | None = None,
        reload: bool = False,
        table: str | None = None,
        time_limit: float | None = None,
    ) -> DataFrame:
        options = {"reload": reload, "table": table, "time_limit": time_limit}
        return full_run_snapshot(
            spark, data_dir, output_dir, runs, [name], **options
        ).drop("module")

    job.__name__ = job.__qualname__ = f"{name}_snapshot"
    job.__doc__ = description
    return job


appliances_snapshot = _make_module_job(
    "appliances",
    "Categories paged until the first error, with struck-out list prices in either currency.",
)
audio_snapshot = _make_module_job(
    "audio", "Dollar prices with US separators; other currencies are booked as 0 'NA'."
)
bags_snapshot = _make_module_job(
    "bags",
    "Browser-rendered pages with relative links; pages that did not finish loading are passed over.",
)
bazaar_snapshot = _make_module_job(
    "bazaar",
    "Multi-vendor collections: the vendor joins the name, and prices come from a worded box.",
)
boutique_snapshot = _make_module_job(
    "boutique", "Clothing with typed old and final prices; failed pages are skipped."
)
deals_snapshot = _make_module_job(
    "deals",
    "Shops fetched with retries; the placeholder list price is repaired and counted in ``loads``.",
)
electronics_snapshot = _make_module_job(
    "electronics",
    "Microdata cards with relative links and defaults for missing names and prices.",
)
fashion_snapshot = _make_module_job(
    "fashion",
    "Prices mixed with instalment terms; shops over their error budget are listed in ``skipped``.",
)
furniture_snapshot = _make_module_job(
    "furniture",
    "Categories paged until the first error, where a price's place in its box says which it is.",
)
gadgets_snapshot = _make_module_job(
    "gadgets",
    "Microdata cards without links, with defaults for missing names and prices.",
)
leather_snapshot = _make_module_job(
    "leather",
    "Lists whose markup depends on the page's address; only the final price is read.",
)
linens_snapshot = _make_module_job(
    "linens", "A fixed set of long category pages with best and old prices."
)
mall_snapshot = _make_module_job(
    "mall", "Pages whose title tells an error page, with prices in a free-text box."
)
menswear_snapshot = _make_module_job(
    "menswear", "Endless-scroll pages; products that show no price are kept."
)
nursery_snapshot = _make_module_job(
    "nursery",
    "Single-page shops; one that loses a page loses its run and is listed in ``skipped``.",
)
office_snapshot = _make_module_job(
    "office", "Supply shops whose price box holds one price, or a new and an old one."
)
phones_snapshot = _make_module_job(
    "phones", "Handset catalogues with one price and a relative link."
)
rewards_snapshot = _make_module_job(
    "rewards", "Loyalty shops, where every card shows a member price and a list price."
)
telecom_snapshot = _make_module_job(
    "telecom",
    "Devices whose price stands in a sales phrase or in the contract wording.",
)
travel_snapshot = _make_module_job(
    "travel",
    "Packages on portals, told apart by their link and booked under their agency's name.",
)
vintage_snapshot = _make_module_job(
    "vintage", "Grid pages whose cards carry their own link."
)
