"""Command-line interface: ``python -m shelfwatch <job> --input <table directory>``.

Every public function in the job modules with the signature ``(spark, data_dir, ...)`` is exposed as
a subcommand, and its remaining parameters become that subcommand's options.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import warnings
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.models import (
    layout_rules,
    name_prices,
    price_forecast,
    product_matches,
    product_types,
)
from shelfwatch.plans import (
    cards,
    crawl,
    exports,
    market,
    marketplace,
    prices,
    rule_runs,
    runs,
    snapshots,
    warehouse,
)
from shelfwatch.session import build_session
from shelfwatch.shops.modules import MODULES
from shelfwatch.sinks.actions import IncompleteJob
from shelfwatch.sources.schemas import TABLE_SCHEMAS
from shelfwatch.streaming import monitors, platform_offers, record_lows
from shelfwatch.streaming.job import read_file_stream

JOB_MODULES = (
    *(
        snapshots,
        rule_runs,
        runs,
        crawl,
        cards,
        warehouse,
        exports,
        prices,
        market,
        marketplace,
    ),
    *(monitors, platform_offers, record_lows),
    *(layout_rules, name_prices, price_forecast, product_matches, product_types),
)

# Streaming jobs that can watch a directory, each with the table that defines its input schema.
STREAMING_MONITORS = {
    "crawl_sessions": (monitors.CrawlSessions, "page_captures"),
    "error_budget": (monitors.ErrorBudget, "page_captures"),
    "fetch_health": (monitors.FetchHealth, "page_captures"),
    "platform_offers": (platform_offers.PlatformOffers, "page_captures"),
    "record_lows": (record_lows.RecordLows, "offer_history"),
}

OPTIONS = {
    "output_dir": (
        "--output",
        {
            "help": "folder for the job's tables (default: a new one in spark.checkpoint.dir)"
        },
    ),
    "runs": ("--runs", {"nargs": "+", "type": int, "help": "only these runs"}),
    "modules": (
        "--modules",
        {"nargs": "+", "choices": list(MODULES), "help": "only these modules"},
    ),
    "strict": (
        "--strict",
        {"action": "store_true", "help": "withhold every shop that has a fault"},
    ),
    "reload": ("--reload", {"action": "store_true", "help": "redo finished work"}),
    "repair": (
        "--repair",
        {"action": "store_true", "help": "publish the damaged files again"},
    ),
    "day": ("--day", {"type": date.fromisoformat, "help": "a UTC day, as YYYY-MM-DD"}),
    "archive_dir": (
        "--archive",
        {"help": "a folder of CSV exports to read instead of the export_files table"},
    ),
    "sellers_file": ("--sellers", {"help": "a text file with a seller per line"}),
    "table": (
        "--table",
        {"help": "the name of the destination table in the session's catalog"},
    ),
    "rules_path": (
        "--rules",
        {"help": "a rule table, as a TOML or JSON file or in Parquet"},
    ),
    "current_rules_path": (
        "--current-rules",
        {"help": "the rule table to compare with (default: the bundled one)"},
    ),
    "time_limit": (
        "--time-limit",
        {"type": float, "help": "cancel a try after so many seconds"},
    ),
    "per_store": (
        "--per-store",
        {
            "action": "store_true",
            "help": "drop duplicates only within a shop and currency",
        },
    ),
    "single_pages": (
        "--single-pages",
        {"action": "store_true", "help": "read subcategories that have no pager too"},
    ),
    "buckets": (
        "--buckets",
        {"type": int, "help": "the number of buckets of a new capture store"},
    ),
}


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfwatch", description="Retail offer jobs on PySpark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="job")
    for name, job in get_jobs().items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        job_parser.add_argument(
            "--input", dest="data_dir", required=True, help="folder of the input tables"
        )
        job_parser.add_argument(
            "--save",
            help="write the result to this new Parquet folder instead of showing it",
        )
        for parameter in inspect.signature(job).parameters:
            if parameter in OPTIONS:
                flag, argument_kwargs = OPTIONS[parameter]
                job_parser.add_argument(flag, dest=parameter, **argument_kwargs)

    watch_parser = subparsers.add_parser(
        "watch", help="Run a streaming job on the Parquet files that land in a folder."
    )
    watch_parser.add_argument("stream", choices=list(STREAMING_MONITORS))
    watch_parser.add_argument(
        "--inbox", required=True, help="folder that the files land in"
    )
    watch_parser.add_argument(
        "--output", required=True, help="folder for the job's tables and checkpoint"
    )
    watch_parser.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute', instead of catching up once",
    )
    watch_parser.add_argument(
        "--batch-bytes",
        type=int,
        default=1 << 30,
        help="take a backlog in batches of about this size",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if the job completed without some of its loads."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfwatch").setLevel(logging.INFO)
    command = options.pop("command")
    master = options.pop("master")
    spark = SparkSession.getActiveSession() or build_session(
        f"shelfwatch {command}", master
    )

    if command == "watch":
        monitor_cls, table_name = STREAMING_MONITORS[options["stream"]]
        stream_df = read_file_stream(
            spark,
            options["inbox"],
            TABLE_SCHEMAS[table_name],
            maxBytesPerTrigger=options["batch_bytes"],
        )
        monitor_cls(spark, options["output"]).start(
            stream_df, options["every"]
        ).awaitTermination()
        return 0

    save_path = options.pop("save")
    with warnings.catch_warnings(record=True) as caught_warnings:
        warnings.simplefilter("always", IncompleteJob)
        result_df = get_jobs()[command](spark, **options)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(truncate=50)
    for warning in caught_warnings:
        logging.warning("%s", warning.message)
    return int(any(warning.category is IncompleteJob for warning in caught_warnings))
