"""Command-line interface: ``python -m shelfwatch.llm <job> --input <table directory>``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shelfwatch.llm import queries
from shelfwatch.session import build_session

JOBS = (
    queries.near_duplicate_groups,
    queries.quality_report,
    queries.nearest_embeddings,
    queries.text_likelihoods,
    queries.document_languages,
    queries.source_mix,
    queries.toxicity_scores,
    queries.token_export,
    queries.document_licenses,
    queries.training_batches,
    queries.embedding_clusters,
    queries.document_shards,
    queries.training_triples,
)

OPTIONS = {
    "output_dir": (
        "--output",
        "folder for the job's files (default: a new one in spark.checkpoint.dir)",
    ),
    "tokenizer_dir": (
        "--tokenizers",
        "folder of the tokenizer file (default: the variable TOKENIZER_DIR)",
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="shelfwatch.llm", description="Corpus jobs on PySpark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            job.__name__, help=description.replace("%", "%%"), description=description
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument(
            "--input", dest="data_dir", required=True, help="folder of the input tables"
        )
        job_parser.add_argument(
            "--save",
            help="write the result to this new Parquet folder instead of showing it",
        )
        for parameter, (flag, help_text) in OPTIONS.items():
            if parameter in inspect.signature(job).parameters:
                job_parser.add_argument(flag, dest=parameter, help=help_text)

    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    master = options.pop("master")
    save_path = options.pop("save")
    result_df = job(
        SparkSession.getActiveSession()
        or build_session(f"shelfwatch {job.__name__}", master),
        **options,
    )
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(truncate=50)


if __name__ == "__main__":
    main()
