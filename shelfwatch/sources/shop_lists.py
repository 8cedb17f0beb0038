"""Parses manually maintained shop lists, whose records come in several formats, into the site catalog.

A list is a JSON Lines file whose objects have ``site_id``, ``module``, ``store`` and ``entry``. The entry's
structure determines the site's pagination mode:

    "https://…?page={}"                      open: until the first error
    {"url": …, "scroll": 1}                  single: one page
    {"url": …}                               discovered: from the site's menu
    {"url": …, "pages": [0, 1, 4]}           listed
    {"url": …, "pages": 12}                  closed: from 1 to 12

``link_scroll`` is an alias for ``url``. ``category`` and ``limit`` fill the first two placeholders of the
URL. Each line is parsed once, as a VARIANT, and validated independently, so a bad record doesn't affect others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.text import is_blank
from shelfwatch.operators.relational import keep_first, join_summary
from shelfwatch.shops.modules import ALL_MODULES, is_in_modules, case_by_module
from shelfwatch.shops.rules import Module, ErrorPolicy
from shelfwatch.sources.schemas import TABLE_SCHEMAS

SITE_SCHEMA = TABLE_SCHEMAS["site_catalog"]

# Maps module-only error policies to their closest site-level equivalent.
_SITE_ERROR_POLICIES = {
    ErrorPolicy.SKIP_RETRYABLE: ErrorPolicy.SKIP,
    ErrorPolicy.STORE_BUDGET: ErrorPolicy.BUDGET,
}


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``folder`` recursively and return the ``file`` and ``text`` of every non-blank line."""
    lines = spark.read.text(folder, recursiveFileLookup=True).filter(
        ~is_blank(F.col("value"))
    )
    return lines.selectExpr("_metadata.file_name AS file", "value AS text")


def validate_lines(
    lines: DataFrame, modules: Sequence[Module] = ALL_MODULES
) -> DataFrame:
    """Add the site catalog columns to ``lines``, plus a rejection ``reason`` for invalid lines.

    Shop lists specify neither an error policy nor a link prefix. A site inherits its module's policy, or
    'skip' if the module is unknown. If the module uses relative links, the link prefix is the URL's origin.
    """

    def get_field(path: str, data_type: str = "variant") -> Column:
        return F.try_variant_get("record", f"$.{path}", data_type)

    def get_type(path: str) -> Column:
        """Return the type of the field at ``path``: 'VOID' for a JSON null, or '' if the field is missing."""
        return F.coalesce(F.schema_of_variant(get_field(path)), F.lit(""))

    is_bare_url = get_type("entry") == "STRING"
    pages_type = get_type("entry.pages")
    url_fields = ("entry", "entry.url", "entry.link_scroll")
    template = F.coalesce(
        *(
            F.when(get_type(path) == "STRING", get_field(path, "string"))
            for path in url_fields
        )
    )
    paging = (
        F.when(is_bare_url, "open")
        .when(pages_type == "BIGINT", "closed")
        .when(pages_type.isin("ARRAY<BIGINT>", "ARRAY<VOID>"), "listed")
        .when(
            pages_type == "",
            F.when(get_type("entry.scroll") != "", "single").otherwise("discovered"),
        )
    )
    has_args = (get_type("entry.category") != "") | (get_type("entry.limit") != "")
    policy = case_by_module(
        modules,
        lambda m: _SITE_ERROR_POLICIES.get(m.on_error, m.on_error).value,
        lambda m: m.on_error,
    )
    origin = F.regexp_substr(template, F.lit(r"(?i)\Ahttps?://[^/?#]+"))
    id_types = {"site_id": "BIGINT", "module": "STRING", "store": "STRING"}
    id_columns = {
        name: F.when(get_type(name) == data_type, get_field(name, data_type))
        for name, data_type in id_types.items()
    }
    site_columns = {
        "category": get_field("entry.category", "string"),
        "url_template": template,
        "args": F.when(
            has_args,
            F.array(
                get_field("entry.category", "string"),
                get_field("entry.limit", "string"),
            ),
        ),
        "paging": paging,
        "first_page": F.lit(None).cast("int"),
        "last_page": F.when(pages_type == "BIGINT", get_field("entry.pages", "int")),
        "page_list": get_field("entry.pages", "array<int>"),
        "on_error": F.coalesce(policy, F.lit(ErrorPolicy.SKIP.value)),
        "link_prefix": F.when(
            is_in_modules(module for module in modules if module.relative_links), origin
        ),
    }
    page_numbers = F.coalesce(
        get_field("entry.pages", "array<bigint>"),
        F.array(get_field("entry.pages", "bigint")),
    )
    reason = (
        F.when(F.isnull("record"), "invalid_json")
        .when(
            F.expr("site_id IS NULL OR module IS NULL OR store IS NULL"), "unnamed_site"
        )
        .when(get_type("entry").isin("", "VOID"), "no_entry")
        .when(F.isnull("url_template"), "no_url")
        .when(pages_type == "VOID", "no_pages")
        .when(
            F.isnull("paging")
            | F.exists(page_numbers, lambda page: ~page.between(-(2**31), 2**31 - 1)),
            "bad_pages",
        )
    )
    # explode() ensures each line is parsed once; a plain column would be re-parsed for every field access.
    parsed_df = lines.withColumn("record", F.explode(F.array(F.try_parse_json("text"))))
    return (
        parsed_df.withColumns(id_columns)
        .withColumns(site_columns)
        .withColumn("reason", reason)
        .drop("record")
    )


def split_valid_sites(validated_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split materialized ``validate_lines`` output into the site catalog and rejects (``file``, ``text``, ``reason``).

    Identical records are deduplicated. Conflicting records for a ``site_id`` are all rejected, as none takes precedence.
    """
    valid_df = validated_lines.filter("reason IS NULL")
    row_hash = F.xxhash64(F.to_json(F.struct(*SITE_SCHEMA.names)))
    conflicting_ids = (
        valid_df.groupBy("site_id")
        .agg((F.min(row_hash) != F.max(row_hash)).alias("differs"))
        .filter("differs")
    )
    sites = keep_first(
        join_summary(valid_df, conflicting_ids, ["site_id"], "left_anti"),
        ["site_id"],
        ["site_id"],
    )
    conflicts = join_summary(
        valid_df, conflicting_ids, ["site_id"], "left_semi"
    ).withColumn("reason", F.lit("site_id_taken"))
    rejected_df = validated_lines.filter("reason IS NOT NULL").unionByName(conflicts)
    return sites.select(*SITE_SCHEMA.names), rejected_df.select(
        "file", "text", "reason"
    )
