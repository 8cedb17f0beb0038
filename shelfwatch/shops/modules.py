"""The bundled modules. A module is a page layout plus its extraction rules, shared by many shops."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import replace
from operator import attrgetter

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch.shops.rules import DedupScope, Module, load_bundled_rules, compile_rules

ALL_MODULES = compile_rules(load_bundled_rules()).modules
MODULES = {module.name: module for module in ALL_MODULES}


def get_modules(names: Iterable[str] | None) -> tuple[Module, ...]:
    """Return the named bundled modules without duplicates, or all of them if ``names`` is None."""
    requested = list(MODULES if names is None else dict.fromkeys(names))
    if unknown := [name for name in requested if name not in MODULES]:
        raise ValueError(
            f"unknown modules {unknown}; choose from {list(MODULES)}, or describe them in a rule table"
        )
    return tuple(MODULES[name] for name in requested)


def with_optional_offers(
    module: Module, per_store: bool = True, single_pages: bool = True
) -> Module:
    """Return ``module`` configured to also extract the offers it excludes by default. No other offers are lost.

    ``per_store`` keeps offers that would be dropped as duplicates of those in another shop or currency.
    ``single_pages`` includes the subcategories of a menu-crawled shop that have only a landing page.
    """
    if per_store and module.duplicates is DedupScope.ACROSS_STORES:
        module = replace(module, duplicates=DedupScope.SAME_CURRENCY)
    return (
        replace(module, single_pages=True)
        if single_pages and module.menu_crawled
        else module
    )


def is_in_modules(modules: Iterable[Module]) -> Column:
    """Return a predicate that is true where the ``module`` column names one of ``modules``."""
    names = [module.name for module in modules]
    return F.col("module").isin(names) if names else F.lit(False)


def case_by_module(
    modules: Sequence[Module],
    value_fn: Callable[[Module], Column | str],
    alike: Callable[[Module], Hashable] = attrgetter("name"),
) -> Column:
    """Build a CASE expression that evaluates to ``value_fn`` of the row's module, or null for other modules.

    Modules with the same ``alike`` key share a branch, which keeps the generated code small.
    """
    groups, case_expr = {}, F.when(F.lit(False), None)
    for module in modules:
        groups.setdefault(alike(module), []).append(module)
    for group in groups.values():
        case_expr = case_expr.when(is_in_modules(group), value_fn(group[0]))
    return case_expr
