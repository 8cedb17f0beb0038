"""Reads a stored rule table and validates every row before any page is parsed."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import cache

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shelfwatch.shops.readings import ExtractionSpec
from shelfwatch.shops.rules import Rule, RuleSet, compile_rules, parse_toml_rules
from shelfwatch.sinks.folders import FileSystemClient

# Rules are compiled into the query plan, so they must fit on the driver.
MAX_RULE_BYTES = 8 << 20


def read_rules(spark: SparkSession, path: str) -> list[Rule]:
    """Read rules from a ``.toml`` file, a ``.json`` file with an array of objects, or otherwise a Parquet table."""
    fs = FileSystemClient(spark, path)
    if fs.size(path) > MAX_RULE_BYTES:
        raise ValueError(
            f"{path} has more than {MAX_RULE_BYTES} bytes; split the rules over several jobs"
        )
    if path.endswith(".toml"):
        return parse_toml_rules(fs.read_text(path))
    if path.endswith(".json"):
        rows = json.loads(fs.read_text(path))
        return rows if isinstance(rows, list) else [rows]
    return [row.asDict(recursive=True) for row in spark.read.parquet(path).collect()]


def compile_and_validate_rules(spark: SparkSession, rows: Sequence[Rule]) -> RuleSet:
    """Run ``compile_rules`` and also reject rules whose SQL fails Spark analysis against their card fields."""

    @cache
    def get_analysis_error(spec: ExtractionSpec, fields: tuple[str, ...]) -> str | None:
        card_df = spark.sql(
            f"SELECT struct({', '.join(f'string(NULL) AS `{name}`' for name in fields)}) AS card"
        )
        try:
            # Wrapping in an aggregate makes Spark reject anything but deterministic, row-level expressions.
            card_df.select(F.max(spec.tokens()))
            card_df.withColumn("words", spec.tokens()).select(F.max(spec.texts()))
        except AnalysisException as error:
            return str(error).strip().partition(" SQLSTATE")[0].splitlines()[0]
        return None

    rules = compile_rules(rows)
    analysis_errors = {
        module.name: get_analysis_error(module.reading, tuple(module.layout.fields))
        for module in rules.modules
    }
    errors = rules.faults | {
        name: reason for name, reason in analysis_errors.items() if reason
    }
    return RuleSet(
        tuple(module for module in rules.modules if module.name not in errors),
        errors,
        rules.takeovers,
    )
