"""Parses captured HTML into cards in the scan stage.

HTML is by far the widest column, so it is parsed map-side to avoid shuffling it. Every capture
is parsed, including those superseded by a later fetch, and only the cards are shuffled for the
join that selects the final captures.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from shelfwatch.functions import markup
from shelfwatch.functions.batches import split_batch_by_weight
from shelfwatch.functions.markup import HtmlPage
from shelfwatch.operators.captures import get_final_captures, filter_product_pages
from shelfwatch.operators.relational import repartition_small_scan
from shelfwatch.shops import layouts
from shelfwatch.shops.layouts import PAGE_TITLE, Layout
from shelfwatch.shops.modules import ALL_MODULES
from shelfwatch.shops.rules import Module
from shelfwatch.sources.schemas import BOOLEAN, STRING, columns, concat_schemas

# Serialize these modules with the tasks, so executors don't need the package installed and never run stale rules.
cloudpickle.register_pickle_by_value(markup)
cloudpickle.register_pickle_by_value(layouts)

# Parsed Python objects use many times the memory of the raw HTML, so results are flushed after this many input bytes.
MARKUP_BYTES = 512 << 10


def parse_pages(
    pages: DataFrame,
    parse_fn: Callable[..., tuple],
    result_schema: StructType,
    using: Sequence[str] = (),
) -> DataFrame:
    """Parse each page, replacing ``html`` and the ``using`` columns with the ``result_schema`` columns.

    ``parse_fn`` receives the parsed page and the row's ``using`` values. The first column of ``pages``
    should be an ID, which is used to repartition small scans across the available cores.
    """
    passthrough_schema = pages.drop("html", *using).schema
    passthrough_cols = passthrough_schema.names
    result_cols = result_schema.names
    result_type = to_arrow_type(result_schema)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from split_batch_by_weight(
                batch,
                pc.binary_length(batch["html"]).fill_null(0).to_numpy(),
                MARKUP_BYTES,
            )
            pa.default_memory_pool().release_unused()

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            rows = zip(batch["html"], *(batch[name].to_pylist() for name in using))
            parsed = pa.array(
                [parse_fn(HtmlPage(html.as_py()), *args) for html, *args in rows],
                result_type,
            )
            arrays = [batch[name] for name in passthrough_cols] + parsed.flatten()
            yield pa.RecordBatch.from_arrays(arrays, passthrough_cols + result_cols)

    return repartition_small_scan(pages, passthrough_cols[0]).mapInArrow(
        parse_batches, concat_schemas(passthrough_schema, result_schema)
    )


def get_layouts(modules: Sequence[Module] = ALL_MODULES) -> dict[str, Layout]:
    """Return a mapping of module name to layout."""
    return {module.name: module.layout for module in modules}


def extract_cards(
    captures: DataFrame,
    layouts_by_module: Mapping[str, Layout],
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per distinct capture with ``capture_id``, ``title``, ``has_container`` and ``cards``.

    ``cards`` is an array of structs in document order, containing ``fields`` (by default, all fields
    defined in the layouts). Fields missing from a card or its module are null. Every capture's module
    must have a layout.
    """
    field_names = fields or sorted(
        {name for layout in layouts_by_module.values() for name in layout.fields}
    )

    def parse_cards(page: HtmlPage, module: str, url: str) -> tuple:
        layout = layouts_by_module[module]
        cards = layout.find_cards(page, url)
        nulls = [None] * len(cards or ())
        values = (
            (
                page.read_each(layout.fields[name], cards)
                if name in layout.fields
                else nulls
            )
            for name in field_names
        )
        return (
            page.read(PAGE_TITLE),
            cards is not None,
            list(zip(*values)) if cards else [],
        )

    card_type = columns(**dict.fromkeys(field_names, STRING))
    result_schema = columns(
        title=STRING, has_container=BOOLEAN, cards=ArrayType(card_type)
    )
    pages = captures.select("capture_id", "module", "url", "html")
    # Deduplicate with row_number: unlike an aggregate, it doesn't copy the cards and leaves rows sorted for the sort-merge join.
    row_number = F.row_number().over(
        Window.partitionBy("capture_id").orderBy("capture_id")
    )
    parsed_pages = parse_pages(
        pages, parse_cards, result_schema, using=("module", "url")
    )
    return (
        parsed_pages.withColumn("copy_no", row_number)
        .where("copy_no = 1")
        .drop("copy_no")
    )


def parse_final_pages(
    captures: DataFrame,
    layouts_by_module: Mapping[str, Layout],
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Return the final capture of each product page for the given modules, with ``cards`` in place of html."""
    pages = filter_product_pages(captures, layouts_by_module)
    return get_final_captures(pages).join(
        extract_cards(pages, layouts_by_module, fields).hint("merge"), "capture_id"
    )


def explode_cards(pages: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode to one row per ``card`` with a 1-based ``pos``. With ``keep_empty``, empty pages get a row at pos 0."""
    explode_fn = F.posexplode_outer if keep_empty else F.posexplode
    exploded = pages.select("*", explode_fn("cards").alias("pos", "card")).drop("cards")
    return exploded.withColumn("pos", F.expr("coalesce(pos + 1, 0)"))


def raw_cards(captures: DataFrame) -> DataFrame:
    """Extract raw card text from every final product page, using a common schema for all modules."""
    return explode_cards(parse_final_pages(captures, get_layouts())).selectExpr(
        "capture_id",
        "pos",
        "run_id",
        "module",
        "store",
        "card.name AS name_raw",
        "card.link AS href_raw",
        "coalesce(card.sale, card.price, card.box, card.plan, card.heading) AS price_raw",
        "card.old AS list_raw",
        "card.symbol AS currency_raw",
    )
