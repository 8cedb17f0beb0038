"""Jobs for rule-table modules, which support new and redesigned shops without code changes."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators import rule_trials
from shelfwatch.operators.captures import filter_by_runs, collect_run_ids
from shelfwatch.operators.routing import find_routes
from shelfwatch.plans.loader import (
    InputFingerprint,
    Inputs,
    JobResult,
    SnapshotJob,
    LoadUnit,
)
from shelfwatch.shops.rules import (
    Rule,
    RuleSet,
    load_bundled_rules,
    load_corrected_rules,
)
from shelfwatch.sinks.actions import run_concurrently
from shelfwatch.sinks.folders import materialize, resolve_output_folder, work_folder
from shelfwatch.sinks.tables import create_empty_df, replace_table
from shelfwatch.sources.rule_tables import compile_and_validate_rules, read_rules

# Untested rules are the most likely to hang, so this job has a default timeout.
TIME_LIMIT_SECONDS = 4 * 3600.0


@dataclass(frozen=True)
class RuleJob(SnapshotJob):
    """A snapshot job that supports reassigning shops between modules."""

    def units(self) -> dict[LoadUnit, InputFingerprint]:
        """Return the load units, plus an empty unit for each loaded one whose shops were all reassigned in this job."""
        units = super().units()
        module_names = {module.name for module in self.modules}
        reassigned_units = {
            unit: InputFingerprint(fingerprint.source, 0, "")
            for unit, fingerprint in self.recorded().items()
            if unit not in units
            and unit[1] not in self.faults
            and module_names & {unit[1], fingerprint.source}
        }
        run_ids = collect_run_ids(self.inputs.captures) if reassigned_units else []
        return units | {
            unit: fingerprint
            for unit, fingerprint in reassigned_units.items()
            if unit[0] in run_ids
        }

    def held_runs(self) -> dict[str, list[int]]:
        """Return the runs each invalid module has loaded. It keeps its shops in those runs and gets none in others."""
        nonempty_units = (
            [
                unit
                for unit, fingerprint in self.recorded().items()
                if fingerprint.captures
            ]
            if self.faults
            else []
        )
        return {
            module: [run_id for run_id, name in nonempty_units if name == module]
            for module in self.faults
        }

    def offers(self) -> DataFrame:
        """Return the loaded offers. Earlier loads of now-invalid modules are retained until their rules are fixed."""
        return self._loaded_offers().filter(
            F.col("module").isin([*self.faults, *(m.name for m in self.modules)])
        )


def rule_table_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules_path: str | None = None,
    table: str | None = None,
    runs: Iterable[int] | None = None,
    time_limit: float | None = None,
    reload: bool = False,
) -> DataFrame:
    """Load offers for the modules defined in a rule table (default: the bundled rules).

    See ``shops.rules`` for the row format. Invalid rows are skipped. An attempt is cancelled after
    ``time_limit`` seconds (default: four hours), and a module that fails five attempts does not block the
    others. The ``modules`` table records each module's state and failure reason. After a rule changes,
    the next job overwrites only that module's offers.
    """
    rules = compile_and_validate_rules(
        spark, read_rules(spark, rules_path) if rules_path else load_bundled_rules()
    )
    runs = None if runs is None else list(runs)
    inputs = Inputs.read(spark, data_dir, rules.modules, runs)
    folder = resolve_output_folder(spark, output_dir, "snapshot")
    timeout = time_limit or TIME_LIMIT_SECONDS
    job = RuleJob(
        inputs,
        folder,
        rules.modules,
        table=table,
        time_limit=timeout,
        faults=rules.faults,
    )
    with work_folder(spark) as work:
        if rules.takeovers:
            routes = materialize(
                find_routes(inputs.captures, rules.takeovers, job.held_runs()), work
            )
            job = replace(job, inputs=replace(inputs, routes=routes))
        result = job.run(reload)
    replace_table(
        spark.createDataFrame(_build_module_report(rules, result)).coalesce(1),
        f"{folder}/modules",
    )
    return filter_by_runs(job.offers(), runs)


def rule_change_preview(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules_path: str | None = None,
    current_rules_path: str | None = None,
    runs: Iterable[int] | None = None,
) -> DataFrame:
    """Dry-run a proposed rule table and report the changes per shop, without loading any offers.

    The proposed rules default to ``corrected_rules.toml`` and the current rules to the bundled ones. Only
    pages affected by the proposal are parsed. Each changed card is written to ``changed_cards`` with both
    parse results. Invalid rows in either table raise an error that lists them all.
    """
    current = _load_valid_rules(spark, current_rules_path, load_bundled_rules())
    proposed, runs = _load_valid_rules(spark, rules_path, load_corrected_rules()), (
        None if runs is None else list(runs)
    )
    changed_sources = {
        m.source
        for m in proposed.modules
        if proposed.reading([m.source]) != current.reading([m.source])
    }
    folder = resolve_output_folder(spark, output_dir, "rule_preview")
    with work_folder(spark) as work:

        def parse_cards(rules: RuleSet) -> DataFrame:
            if not rules.modules:
                return create_empty_df(spark, rule_trials.PARSED_CARD_SCHEMA)
            outcomes, _ = _build_routed_inputs(
                spark, data_dir, rules, runs, work
            ).judge(rules.modules, work)
            return rule_trials.get_parsed_cards(outcomes, rules.modules)

        parsed_dfs = run_concurrently(
            spark,
            *(
                partial(parse_cards, rules.reading(changed_sources))
                for rules in (current, proposed)
            ),
        )
        card_diff = materialize(rule_trials.diff_parsed_cards(*parsed_dfs), work)
        replace_table(
            card_diff.filter(F.size("changes") > 0), f"{folder}/changed_cards"
        )
        return replace_table(
            rule_trials.count_changes(card_diff), f"{folder}/rule_changes"
        )


def rule_usage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules_path: str | None = None,
    runs: Iterable[int] | None = None,
) -> DataFrame:
    """Count the cards matched by each field, cleaning step and currency symbol in a rule table.

    An entry with no matches has a typo, is shadowed by an earlier entry, or targets markup that the shops
    no longer use. Defaults to the bundled rules. Invalid rows raise an error.
    """
    rules = _load_valid_rules(spark, rules_path, load_bundled_rules())
    path = resolve_output_folder(spark, output_dir, "rule_usage")
    with work_folder(spark) as work:
        captures = _build_routed_inputs(spark, data_dir, rules, runs, work).captures
        return replace_table(
            rule_trials.compute_rule_coverage(captures, rules.modules),
            f"{path}/rule_usage",
        )


def _load_valid_rules(
    spark: SparkSession, path: str | None, default: list[Rule]
) -> RuleSet:
    rules = compile_and_validate_rules(
        spark, read_rules(spark, path) if path else default
    )
    if rules.faults or not rules.modules:
        reasons = "; ".join(
            f"{name}: {reason}" for name, reason in rules.faults.items()
        )
        raise ValueError(f"{path} can't be tried: {reasons or 'it has no rows'}")
    return rules


def _build_routed_inputs(
    spark: SparkSession,
    data_dir: str,
    rules: RuleSet,
    runs: Iterable[int] | None,
    work: str,
) -> Inputs:
    """Read the input tables for ``rules`` and assign each capture to the module that parses it."""
    inputs = Inputs.read(spark, data_dir, rules.modules, runs)
    routes = (
        materialize(find_routes(inputs.captures, rules.takeovers, {}), work)
        if rules.takeovers
        else None
    )
    return replace(
        inputs, captures=replace(inputs, routes=routes).captures_of(rules.modules)
    )


def _build_module_report(rules: RuleSet, result: JobResult) -> pa.Table:
    outcomes = {module.name: ("unchanged", None) for module in rules.modules}
    outcomes |= {
        name: ("loaded" if name in outcomes else "withdrawn", None)
        for _, name in result.loaded
    }
    outcomes |= {
        name: ("failed", str(error).strip().partition("\n")[0])
        for name, error in result.errors.items()
    }
    outcomes |= {name: ("faulty", reason) for name, reason in rules.faults.items()}
    rows = [
        {"module": name, "state": state, "reason": reason}
        for name, (state, reason) in outcomes.items()
    ]
    return pa.Table.from_pylist(
        rows, pa.schema(dict.fromkeys(["module", "state", "reason"], pa.string()))
    )
