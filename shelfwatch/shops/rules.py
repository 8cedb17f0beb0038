"""Rule tables. Each row defines a module, so a new or redesigned shop needs no code changes.

Only ``module``, ``cards`` and ``fields`` are required. See ``shops.selectors`` for the selector syntax.

Routing
    ``module``: the module name. The module reads the captures with that name.
    ``takes_from``: read captures with this name instead. A shop's entire run is rerouted if the shop is
    in ``stores`` and any of its HTML contains ``marker``. One of the two conditions may be omitted.
    ``like``: the parent to inherit unset values from, looked up in the table and then in the bundled modules.
Layout
    ``container``, ``cards`` and ``fields``: selectors. The ``link`` and ``agency`` fields provide an offer's
    URL and store. ``variants``: alternative container or card selectors for URLs containing a substring.
    ``renamed_attributes``: new names for the attributes that the selectors match on.
Extraction
    ``name``, ``price``, ``list_price``, ``currency``: Spark SQL expressions, defaulting to ``card.name``,
    ``card.price``, ``card.old`` and the price expression. ``words``: text whose tokens they can use as ``words``.
    ``name_steps`` etc.: literal ``[search, replacement]`` pairs or ``[search]`` deletions, applied in order.
    ``list_price_steps`` defaults to ``price_steps``. ``list_price_default``: see ``ListPriceDefault``.
    ``currency_marks``: ``[marker, currency]`` pairs. The first match is used, else ``default_currency``.
    ``price_format``, ``currency_format``: see ``PriceFormat`` and ``CurrencyFormat``; these can make steps unnecessary.
Policy
    ``on_error``, ``duplicates`` and the boolean flags of ``Module``.
"""

from __future__ import annotations

import hashlib
import re
import tomllib
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from enum import StrEnum
from importlib.resources import files
from typing import Any

from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from shelfwatch.shops.layouts import Layout
from shelfwatch.shops.readings import (
    CurrencyFormat,
    ListPriceDefault,
    ReplacementPairs,
    PriceFormat,
    ExtractionSpec,
)
from shelfwatch.shops.selectors import parse_field, parse_path, parse_step
from shelfwatch.sources.schemas import BOOLEAN, STRING, columns

Rule = Mapping[str, Any]

_ROUTING_COLUMNS = ("takes_from", "marker", "stores")
_STEP_COLUMNS = (
    "name_steps",
    "price_steps",
    "list_price_steps",
    "currency_steps",
    "word_steps",
)
_FLAG_COLUMNS = (
    "relative_links",
    "menu_crawled",
    "single_pages",
    "container_optional",
    "price_optional",
    "repairs_list_price",
)
_IDENTIFIER_PATTERN = re.compile("[a-z][a-z0-9_]{0,99}")

RULE_SCHEMA = columns(
    **dict.fromkeys(["module", "like", "takes_from", "marker"], STRING),
    stores=ArrayType(STRING),
    container=STRING,
    cards=STRING,
    fields=MapType(STRING, STRING),
    variants=ArrayType(columns(url_contains=STRING, container=STRING, cards=STRING)),
    renamed_attributes=MapType(STRING, STRING),
    **dict.fromkeys(["name", "price", "list_price", "currency", "words"], STRING),
    **dict.fromkeys([*_STEP_COLUMNS, "currency_marks"], ArrayType(ArrayType(STRING))),
    **dict.fromkeys(
        [
            "list_price_default",
            "default_currency",
            "on_error",
            "duplicates",
            "error_title",
        ],
        STRING,
    ),
    **dict.fromkeys(["price_format", "currency_format"], STRING),
    **dict.fromkeys(_FLAG_COLUMNS, BOOLEAN),
)


class ErrorPolicy(StrEnum):
    """How a failed page is handled."""

    IGNORE = "ignore"  # parse the page anyway
    SKIP = "skip"  # skip the page
    SKIP_RETRYABLE = "skip_retryable"  # skip the page only if its status is retryable
    BREAK = "break"  # skip the page and the rest of its category
    FAIL = "fail"  # fail the shop's entire run if the page's status is retryable
    BUDGET = (
        "budget"  # skip pages with no response, and fail the shop's run on the sixth
    )
    STORE_BUDGET = "store_budget"  # skip no pages, but fail the shop's run on the sixth with no response


class DedupScope(StrEnum):
    """The scope within which cards with the same name and prices are deduplicated."""

    WITHIN_STORE = "within_store"
    ACROSS_STORES = "across_stores"
    SAME_LINK = "same_link"  # within a store
    SAME_CURRENCY = "same_currency"  # within a store


@dataclass(frozen=True)
class RoutingOverride:
    """Reroutes runs from the ``source`` module when the shop is in ``stores`` and its HTML contains ``marker``."""

    source: str
    marker: str | None
    stores: tuple[str, ...]


@dataclass(frozen=True)
class Module:
    """Configuration for extracting offers from the pages of one shop system.

    ``source``: the name under which its pages are captured.
    ``relative_links``: links need the site's ``link_prefix``.
    ``menu_crawled``: only pages reachable from the shop's menu and pagers are parsed.
    ``single_pages``: the landing page of a subcategory without a pager is also parsed.
    ``container_optional``: a page without the container is skipped instead of quarantined.
    ``price_optional``: a card without a price or currency is kept with null values.
    ``repairs_list_price``: the placeholder list price is replaced by the price.
    ``error_title``: pages with this title or no title are treated as error pages regardless of status.
    """

    name: str
    source: str
    layout: Layout
    reading: ExtractionSpec
    on_error: ErrorPolicy
    duplicates: DedupScope
    relative_links: bool
    menu_crawled: bool
    single_pages: bool
    container_optional: bool
    price_optional: bool
    repairs_list_price: bool
    error_title: str | None

    @property
    def fingerprint(self) -> str:
        """A hash of everything in the rule that could affect an offer."""
        return hashlib.sha256(repr(self).encode()).hexdigest()[:16]


@dataclass(frozen=True)
class RuleSet:
    """The valid ``modules`` of a rule table, and an error message for each invalid one.

    ``takeovers`` includes the routing overrides of invalid rows, so data they loaded isn't reloaded by another module.
    """

    modules: tuple[Module, ...]
    faults: dict[str, str]
    takeovers: dict[str, RoutingOverride]

    def reading(self, sources: Collection[str]) -> RuleSet:
        """Return a rule set with only the valid modules that read captures from ``sources``."""
        modules = tuple(module for module in self.modules if module.source in sources)
        return RuleSet(
            modules,
            {},
            {
                m.name: self.takeovers[m.name]
                for m in modules
                if m.name in self.takeovers
            },
        )


def parse_toml_rules(text: str) -> list[Rule]:
    """Parse rule rows from a TOML document with one table per module."""
    tables = tomllib.loads(text).items()
    return [
        {**rule, "module": name} if isinstance(rule, dict) else {name: rule}
        for name, rule in tables
    ]


def load_bundled_rules() -> list[Rule]:
    """Load the rules for the modules bundled with the library."""
    return parse_toml_rules(
        files(__package__).joinpath("module_rules.toml").read_text(encoding="utf-8")
    )


def load_corrected_rules() -> list[Rule]:
    """Load corrections for bundled modules whose separator or currency rules misparse their price fields."""
    return parse_toml_rules(
        files(__package__).joinpath("corrected_rules.toml").read_text(encoding="utf-8")
    )


def compile_rules(rows: Sequence[Rule]) -> RuleSet:
    """Compile each row into a module, isolating errors per row. Row order and exact duplicates have no effect."""
    distinct_rows = []
    for row in map(_drop_nulls, rows):
        if row not in distinct_rows:
            distinct_rows.append(row)
    names = [
        row.get("module") if isinstance(row, dict) else None for row in distinct_rows
    ]
    names = [
        name if isinstance(name, str) else f"row {number}"
        for number, name in enumerate(names, 1)
    ]
    table = dict(zip(names, distinct_rows))
    counts = Counter(names)
    table |= {
        name: ValueError(f"{counts[name]} different rows are called {name}")
        for name in counts
        if counts[name] > 1
    }
    bundled = {row["module"]: row for row in load_bundled_rules()}
    modules = []
    errors = {}
    overrides = {}
    for name in sorted(table):
        try:
            row = _validate_rule(table[name])
            if row.keys() & _ROUTING_COLUMNS:
                overrides[name] = _build_routing_override(row)
            modules.append(_build_module(_resolve_inheritance(row, table, bundled)))
        except ValueError as error:
            errors[name] = str(error)
    return RuleSet(tuple(modules), errors, overrides)


def _drop_nulls(value: Any) -> Any:
    if isinstance(value, Mapping):
        return {
            key: _drop_nulls(item) for key, item in value.items() if item is not None
        }
    return (
        [_drop_nulls(item) for item in value]
        if isinstance(value, list | tuple)
        else value
    )


def _validate_rule(row: Any) -> Rule:
    if not isinstance(row, dict):
        raise (
            row
            if isinstance(row, ValueError)
            else ValueError("a row must be a table of named values")
        )
    for column, value in row.items():
        if column not in RULE_SCHEMA.names:
            raise ValueError(f"there is no column {column!r}")
        if not _matches_type(value, RULE_SCHEMA[column].dataType):
            raise ValueError(
                f"{column} must be {RULE_SCHEMA[column].dataType.simpleString()}"
            )
    for name in (row.get("module", ""), *row.get("fields", ())):
        if not _IDENTIFIER_PATTERN.fullmatch(name):
            raise ValueError(
                f"the name {name!r} must be a lower-case word, in which digits and _ may follow"
            )
    return row


def _matches_type(value: Any, data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return isinstance(value, list) and all(
            _matches_type(item, data_type.elementType) for item in value
        )
    if isinstance(data_type, MapType | StructType):
        keys_valid = isinstance(value, dict) and (
            isinstance(data_type, MapType) or value.keys() <= set(data_type.names)
        )
        return keys_valid and all(isinstance(item, str) for item in value.values())
    return isinstance(value, bool if data_type == BOOLEAN else str)


def _resolve_inheritance(
    row: Rule,
    table: Mapping[str, Any],
    bundled: Mapping[str, Rule],
    visited: Sequence[str] = (),
) -> Rule:
    """Fill in ``row`` from the parent rule named by ``like``. Fields are merged; routing is not inherited."""
    parent_name = row.get("like")
    visited = (*visited, row["module"])
    if parent_name is None:
        return row
    if parent_name in table and parent_name not in visited:
        parent = _resolve_inheritance(
            _validate_rule(table[parent_name]), table, bundled, visited
        )
    elif parent_name in bundled:
        parent = _resolve_inheritance(bundled[parent_name], bundled, {})
    else:
        raise ValueError(
            f"like names {parent_name!r}, which is no module or leads in a circle"
        )
    inherited = {
        column: value
        for column, value in parent.items()
        if column not in _ROUTING_COLUMNS
    }
    return {
        **inherited,
        **row,
        "fields": parent.get("fields", {}) | row.get("fields", {}),
    }


def _build_routing_override(row: Rule) -> RoutingOverride:
    if (
        not row.get("takes_from")
        or row["takes_from"] == row["module"]
        or not (row.get("marker") or row.get("stores"))
    ):
        raise ValueError(
            "takes_from must name another module, and goes together with a marker or stores"
        )
    return RoutingOverride(
        row["takes_from"], row.get("marker"), tuple(row.get("stores", ()))
    )


def _build_module(rule: Rule) -> Module:
    if rule.get("single_pages") and not rule.get("menu_crawled"):
        raise ValueError("single_pages needs menu_crawled")
    return Module(
        name=rule["module"],
        source=rule.get("takes_from", rule["module"]),
        layout=_build_layout(rule),
        reading=_build_extraction_spec(rule),
        on_error=_parse_enum(rule, "on_error", ErrorPolicy),
        duplicates=_parse_enum(rule, "duplicates", DedupScope),
        error_title=rule.get("error_title"),
        **{flag: rule.get(flag, False) for flag in _FLAG_COLUMNS},
    )


def _build_layout(rule: Rule) -> Layout:
    if not rule.get("cards") or not rule.get("fields"):
        raise ValueError("cards and fields are needed")
    if not all(variant.get("url_contains") for variant in rule.get("variants", ())):
        raise ValueError("each variant needs url_contains")
    renames = rule.get("renamed_attributes")
    fields = {
        name: parse_field(selector, renames)
        for name, selector in sorted(rule["fields"].items())
    }

    def make_layout(config: Rule, variants: dict[str, Layout]) -> Layout:
        container = parse_path(config.get("container", ""), renames)
        return Layout(parse_step(config["cards"], renames), fields, container, variants)

    return make_layout(
        rule,
        {
            v["url_contains"]: make_layout({**rule, **v}, {})
            for v in rule.get("variants", ())
        },
    )


def _build_extraction_spec(rule: Rule) -> ExtractionSpec:
    rule = {
        "price": "card.price",
        "list_price_steps": rule.get("price_steps", []),
        **rule,
    }
    return ExtractionSpec(
        name=rule.get("name", "card.name"),
        price=rule["price"],
        list_price=rule.get(
            "list_price", "card.old" if "old" in rule["fields"] else None
        ),
        currency=rule.get("currency", rule["price"]),
        words=rule.get("words"),
        list_price_default=_parse_enum(rule, "list_price_default", ListPriceDefault),
        currency_marks=_parse_pairs(rule, "currency_marks", shortest=2),
        default_currency=rule.get("default_currency"),
        price_format=_parse_enum(rule, "price_format", PriceFormat),
        currency_format=_parse_enum(rule, "currency_format", CurrencyFormat),
        **{column: _parse_pairs(rule, column, shortest=1) for column in _STEP_COLUMNS},
    )


def _parse_pairs(rule: Rule, column: str, shortest: int) -> ReplacementPairs:
    for pair in rule.get(column, ()):
        if not shortest <= len(pair) <= 2 or not pair[0]:
            raise ValueError(
                f"{column} holds {pair}, which is not a text to find and one to put"
            )
    return tuple(
        (search, "".join(replacement)) for search, *replacement in rule.get(column, ())
    )


def _parse_enum(rule: Rule, column: str, enum_cls: type[StrEnum]) -> StrEnum:
    """Parse ``column`` as an enum member, defaulting to the first member if it is unset."""
    values = [member.value for member in enum_cls]
    if rule.get(column, values[0]) not in values:
        raise ValueError(
            f"{column} is {rule[column]!r}, but must be one of {', '.join(values)}"
        )
    return enum_cls(rule.get(column, values[0]))
