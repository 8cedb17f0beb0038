"""Evaluate parsing rules on captured pages: diff two rule versions card by card and measure rule coverage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.extraction import (
    explode_cards,
    parse_final_pages,
    get_layouts,
)
from shelfwatch.operators.offers import with_words
from shelfwatch.shops.modules import case_by_module
from shelfwatch.shops.readings import RuleEntry
from shelfwatch.shops.rules import Module
from shelfwatch.sources.schemas import (
    BIGINT,
    DOUBLE,
    INT,
    STRING,
    columns,
    concat_schemas,
)

_CARD_SCHEMA = columns(
    capture_id=BIGINT, pos=INT, run_id=BIGINT, source=STRING, store=STRING
)
_PARSED_FIELDS_SCHEMA = concat_schemas(
    columns(
        module=STRING,
        reason=STRING,
        product=STRING,
        price=DOUBLE,
        price_no_discount=DOUBLE,
    ),
    columns(price_currency=STRING, url=STRING, agency=STRING),
)
PARSED_CARD_SCHEMA = concat_schemas(_CARD_SCHEMA, columns(read=_PARSED_FIELDS_SCHEMA))

# The columns compared for each change type when both rule versions accept a card.
DIFF_COLUMNS = {
    "renamed": ("product", "agency"),
    "repriced": ("price", "price_no_discount"),
    "other_currency": ("price_currency",),
    "relinked": ("url",),
}
CHANGE_TYPES = ("gained", "lost", *DIFF_COLUMNS)


def get_parsed_cards(outcomes: DataFrame, modules: Sequence[Module]) -> DataFrame:
    """Return each card's parsed fields as ``read``, and the module that captured its page as ``source``."""
    cards = outcomes.filter("pos > 0").withColumn(
        "source", case_by_module(modules, lambda module: module.source)
    )
    return cards.select(
        *_CARD_SCHEMA.names, F.struct(*_PARSED_FIELDS_SCHEMA.names).alias("read")
    )


def diff_parsed_cards(before: DataFrame, after: DataFrame) -> DataFrame:
    """Full outer join the ``before`` and ``after`` parse results and list each card's ``changes``.

    Cards are matched by capture and position, so join keys are unique regardless of shop size. If a rule
    finds a new card ahead of existing ones, those shift position and are all reported as changed.
    """
    old = before.withColumnRenamed("read", "before")
    new = after.withColumnRenamed("read", "after")
    accepted_before = _is_accepted("before")
    accepted_after = _is_accepted("after")
    conditions = {
        "gained": accepted_after & ~accepted_before,
        "lost": accepted_before & ~accepted_after,
    }
    for change, fields in DIFF_COLUMNS.items():
        is_unchanged = F.expr(
            " AND ".join(f"before.{field} <=> after.{field}" for field in fields)
        )
        conditions[change] = accepted_before & accepted_after & ~is_unchanged
    changes = F.array_compact(
        F.array(*(F.when(conditions[change], change) for change in CHANGE_TYPES))
    )
    return old.join(new, _CARD_SCHEMA.names, "full").withColumn("changes", changes)


def count_changes(card_diffs: DataFrame) -> DataFrame:
    """Count cards accepted before and after, and cards with each change type, per run, ``source`` and store."""
    return card_diffs.groupBy("run_id", "source", "store").agg(
        *(
            F.count_if(_is_accepted(side)).alias(f"accepted_{side}")
            for side in ("before", "after")
        ),
        *(
            F.count_if(F.array_contains("changes", change)).alias(change)
            for change in CHANGE_TYPES
        ),
    )


def compute_rule_coverage(captures: DataFrame, modules: Sequence[Module]) -> DataFrame:
    """Count how many of a module's ``cards`` each field, parsing step and currency marker is ``used`` on.

    Includes all cards on final product pages regardless of status, and omits modules with no cards. Cards
    that match the same rules are aggregated map-side, and only those aggregates are exploded.
    """
    rules_by_module = {module.name: _parts(module) for module in modules}
    cards = with_words(
        explode_cards(parse_final_pages(captures, get_layouts(modules))), modules
    )
    match_flags = case_by_module(
        modules,
        lambda module: F.array(
            *(rule.applies for rule in rules_by_module[module.name])
        ),
    )
    match_counts = cards.groupBy("module", match_flags.alias("applying")).count()
    rule_counts = (
        match_counts.selectExpr(
            "module", "count", "posexplode(applying) AS (number, applies)"
        )
        .groupBy("module", "number")
        .agg(
            F.expr("sum(count) AS cards"), F.expr("sum(if(applies, count, 0)) AS used")
        )
    )
    rule_rows = [
        (name, i, rule.column, rule.place, rule.text)
        for name, rules in rules_by_module.items()
        for i, rule in enumerate(rules)
    ]
    schema = columns(module=STRING, number=INT, part=STRING, place=INT, text=STRING)
    return (
        captures.sparkSession.createDataFrame(rule_rows, schema)
        .join(rule_counts, ["module", "number"])
        .drop("number")
    )


def _parts(module: Module) -> list[RuleEntry]:
    numbered_fields = enumerate(module.layout.fields, 1)
    field_rules = (
        RuleEntry("fields", position, name, F.col("card")[name].isNotNull())
        for position, name in numbered_fields
    )
    return [*field_rules, *module.reading.parts()]


def _is_accepted(side: str) -> Column:
    return F.expr(f"{side} IS NOT NULL AND {side}.reason IS NULL")
