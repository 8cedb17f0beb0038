"""Incrementally updates the platform snapshot as page captures arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.operators.captures import (
    filter_product_pages,
    filter_by_runs,
    collect_run_ids,
)
from shelfwatch.operators.offers import (
    QUARANTINE_SCHEMA,
    SNAPSHOT_SCHEMA,
    accepted,
    deduplicate_offers,
    validate_cards,
    get_quarantine_records,
)
from shelfwatch.operators.relational import join_summary
from shelfwatch.shops.modules import MODULES
from shelfwatch.sinks.actions import run_concurrently
from shelfwatch.sinks.folders import materialize, resolve_output_folder, work_folder
from shelfwatch.sinks.tables import read_table_or_empty, write_once
from shelfwatch.sources.schemas import (
    BIGINT,
    INT,
    STRING,
    TIMESTAMP,
    columns,
    concat_schemas,
)
from shelfwatch.sources.tables import read_table
from shelfwatch.streaming.job import StreamJob

PLATFORM_MODULE = MODULES["platform"]
OFFER_KEY = ["run_id", "product", "price", "price_no_discount"]
_PAGE_SCHEMA = columns(run_id=BIGINT, site_id=BIGINT, page_no=INT, page_url=STRING)
FINAL_CAPTURE_SCHEMA = concat_schemas(
    _PAGE_SCHEMA, columns(fetched_at=TIMESTAMP, capture_id=BIGINT)
)


class PlatformOffers(StreamJob):
    """Maintains offers so that, after each batch, ``result`` matches ``platform_snapshot`` on the pages so far.

    Each page is parsed once and appended to its run's ``cards`` log. When a page gets a new final
    capture, only the offers affected by its old or new cards are recomputed. An offer with
    no remaining cards is soft-deleted by upserting it with a null ``capture_id``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.finals = self.table(
            "final_captures",
            FINAL_CAPTURE_SCHEMA,
            _PAGE_SCHEMA.names,
            split_by="run_id",
        )
        self.offers = self.table(
            "offers", SNAPSHOT_SCHEMA, OFFER_KEY, split_by="run_id"
        )

    def condense(self, batch: DataFrame) -> DataFrame:
        return validate_cards(batch, [PLATFORM_MODULE])

    def merge(self, changes: DataFrame, version: int) -> None:
        if not (run_ids := collect_run_ids(changes)):
            return
        with work_folder(self.spark) as work_dir:
            ranked_captures = materialize(
                self._contenders(changes, run_ids, version), work_dir
            )
            new_final_captures = ranked_captures.filter("arriving AND place = 1")
            new_cards = changes.join(new_final_captures, "capture_id", "left_semi")
            log_paths = {
                run_id: f"{self.folder}/cards/run-{run_id}" for run_id in run_ids
            }
            run_concurrently(
                self.spark,
                partial(self.finals.upsert, new_final_captures, version),
                partial(
                    write_once,
                    get_quarantine_records(new_cards),
                    f"{self.folder}/quarantine/batch={version}",
                ),
                *(
                    partial(
                        write_once,
                        filter_by_runs(accepted(new_cards), [run_id]),
                        f"{log_paths[run_id]}/{version}",
                    )
                    for run_id in run_ids
                ),
            )
            cards = self.spark.read.schema(changes.schema).parquet(
                *log_paths.values(), recursiveFileLookup=True
            )
            affected_keys = (
                cards.join(ranked_captures, "capture_id", "left_semi")
                .select(*OFFER_KEY)
                .distinct()
            )
            affected_cards = join_summary(cards, affected_keys, OFFER_KEY, "left_semi")
            current_cards = affected_cards.join(
                self.finals.read(within=run_ids), "capture_id", "left_semi"
            )
            self.offers.upsert(
                join_summary(
                    affected_keys,
                    deduplicate_offers(current_cards, [PLATFORM_MODULE]),
                    OFFER_KEY,
                ),
                version,
            )

    def result(self) -> DataFrame:
        return self.offers.read().filter("capture_id IS NOT NULL").drop("module")

    def quarantine(self) -> DataFrame:
        """Return the rejected cards from the current final captures."""
        rejected = read_table_or_empty(
            self.spark, f"{self.folder}/quarantine", QUARANTINE_SCHEMA
        )
        return rejected.join(self.finals.read(), "capture_id", "left_semi")

    def _contenders(
        self, outcomes: DataFrame, runs: list[int], version: int
    ) -> DataFrame:
        """Rank the incoming and stored final captures of each page in the batch; the latest has ``place`` 1."""
        incoming = outcomes.filter("pos <= 1").selectExpr(
            *FINAL_CAPTURE_SCHEMA.names, "true AS arriving"
        )
        stored = self.finals.read(
            only=incoming, before=version, within=runs
        ).withColumn("arriving", F.lit(False))
        latest_first = Window.partitionBy(*_PAGE_SCHEMA.names).orderBy(
            F.desc("fetched_at"), F.desc("capture_id"), "arriving"
        )
        return stored.unionByName(incoming).withColumn(
            "place", F.row_number().over(latest_first)
        )


def stream_platform_offers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the platform's captured pages through ``PlatformOffers``."""
    pages = filter_product_pages(
        read_table(spark, data_dir, "page_captures"), [PLATFORM_MODULE.name]
    )
    job = PlatformOffers(
        spark, resolve_output_folder(spark, output_dir, "platform_offers")
    )
    return job.replay(pages, "stored_at", ["capture_id"])
