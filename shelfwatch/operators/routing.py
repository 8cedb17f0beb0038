"""Route the runs of redesigned shops to the modules that can parse them."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.captures import SHOP_RUN_KEY
from shelfwatch.shops.rules import RoutingOverride


def find_routes(
    captures: DataFrame,
    overrides: Mapping[str, RoutingOverride],
    allowed_runs: Mapping[str, Collection[int]],
) -> DataFrame:
    """Return one row per shop run that matches a routing override, with the target module as ``taken_by``.

    A module in ``allowed_runs`` only matches the runs listed for it. If several overrides match, those that
    list the shop explicitly take priority, with ties broken by module name. The HTML is searched before the
    shuffle, so each task emits one row per shop run.
    """
    module_names = sorted(
        overrides, key=lambda name: (not overrides[name].stores, name)
    )
    matched_priority = F.when(F.lit(False), 0)
    for priority, override in enumerate(overrides[name] for name in module_names):
        condition = F.col("module") == override.source
        if module_names[priority] in allowed_runs:
            condition &= F.col("run_id").isin(
                list(allowed_runs[module_names[priority]])
            )
        if override.stores:
            condition &= F.col("store").isin(*override.stores)
        if override.marker:
            condition &= F.col("html").contains(override.marker)
        matched_priority = matched_priority.when(condition, priority)
    candidates = captures.filter(
        F.col("module").isin(*{override.source for override in overrides.values()})
    )
    routes = candidates.groupBy(*SHOP_RUN_KEY).agg(
        F.get(F.lit(module_names), F.min(matched_priority)).alias("taken_by")
    )
    return routes.filter("taken_by IS NOT NULL")


def apply_routes(captures: DataFrame, routes: DataFrame) -> DataFrame:
    """Replace each capture's ``module`` with the target of its route, if it has one."""
    routed = captures.join(routes, list(SHOP_RUN_KEY), "left")
    return routed.withColumn("module", F.coalesce("taken_by", "module")).select(
        *captures.columns
    )
