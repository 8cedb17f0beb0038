"""Proposes extraction rules for new and redesigned shops, using known products as weak labels.

No manual labelling is needed. On pages that the current rules cannot parse, an element whose text
matches a known product name is labelled *name*; its largest enclosing element that contains no
other known name is labelled *card*; and an amount in that card that is close to the product's
latest price is labelled *price*. Every tag, alone and combined with each of its attributes, is
then scored as a candidate selector, and the best one per shop and role is proposed.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Iterator, Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from shelfwatch.functions.markup import HtmlPage
from shelfwatch.functions.prices import (
    AMOUNT_PATTERN,
    DOLLARS,
    THOUSANDS_SEPARATOR_PATTERN,
    PESOS,
    inferred_price,
)
from shelfwatch.functions.statuses import HTTP_OK
from shelfwatch.functions.text import delete, digest
from shelfwatch.operators.captures import filter_product_pages
from shelfwatch.operators.competition import with_match_name
from shelfwatch.operators.extraction import parse_final_pages, get_layouts, parse_pages
from shelfwatch.operators.relational import keep_first, join_summary, union_all
from shelfwatch.operators.series import priced
from shelfwatch.plans.rule_runs import rule_table_run
from shelfwatch.shops.layouts import Layout
from shelfwatch.shops.modules import ALL_MODULES, is_in_modules
from shelfwatch.shops.rules import RULE_SCHEMA, ErrorPolicy
from shelfwatch.sinks.folders import materialize, resolve_output_folder, work_folder
from shelfwatch.sinks.tables import create_empty_df, replace_table
from shelfwatch.sources.schemas import INT, STRING, columns
from shelfwatch.sources.tables import read_table

SHOP_KEY = ("module", "store")

# Maximum factor by which a price may differ from the last observed price.
PRICE_TOLERANCE = 1.25

# Fallback attributes that may hold the product name when an element has no text.
CAPTION_ATTRIBUTES = ("title", "alt")

# Currency symbols that shops use for dollar prices.
DOLLAR_SYMBOLS = ("U$S", "u$s", "US$", "USD")

# A card is parseable if it has at least one field from each group.
REQUIRED_FIELDS = (("name",), ("price", "sale", "box", "heading"))

_SELECTORS_TYPE = ArrayType(columns(tag=STRING, attribute=STRING, value=STRING))
_ELEMENT_SCHEMA = columns(
    start=INT,
    end=INT,
    letters=BinaryType(),
    figure=STRING,
    read_from=STRING,
    selectors=_SELECTORS_TYPE,
)


def _extract_unparsed_elements(
    captures: DataFrame, layouts: Mapping[str, Layout]
) -> DataFrame:
    """Return one row per element of the HTTP 200 pages where ``layouts`` miss the cards or their fields.

    Text of any length is processed, but never leaves the task. ``letters`` is the digest of the element's
    normalized text without spaces, and ``figure`` is its first number. Both come from the element's text,
    or from the attribute named in ``read_from``.
    """

    def normalize_text(text: str) -> bytes:
        return (
            re.sub("[^A-Za-z0-9]+", "", unicodedata.normalize("NFKD", text))
            .lower()
            .encode()
        )

    def is_parseable(page: HtmlPage, layout: Layout, url: str) -> bool:
        cards = layout.find_cards(page, url) or []
        field_groups = (
            [layout.fields[name] for name in group if name in layout.fields]
            for group in REQUIRED_FIELDS
        )
        match_counts = (
            sum(map(any, zip(*(page.read_each(field, cards) for field in group))))
            for group in field_groups
        )
        return all(2 * count > len(cards) for count in match_counts)

    def extract_elements(page: HtmlPage) -> Iterator[tuple]:
        fragments = page.pieces()
        number_pattern = re.compile("[0-9][0-9.,]*")
        normalized_fragments = [normalize_text(fragment) for fragment in fragments]
        text = "".join(fragments)
        normalized_text = memoryview(b"".join(normalized_fragments))
        text_offsets, normalized_offsets = (
            list(accumulate(map(len, parts)))
            for parts in (fragments, normalized_fragments)
        )
        for start, tag, end in page.elements():
            attributes, source_attr = page.attributes(start), None
            content = normalized_text[
                normalized_offsets[start] : normalized_offsets[end]
            ]
            number_match = number_pattern.search(
                text, text_offsets[start], text_offsets[end]
            )
            if not content and (
                source_attr := next(filter(attributes.get, CAPTION_ATTRIBUTES), None)
            ):
                content = normalize_text(attributes[source_attr])
                number_match = number_pattern.search(attributes[source_attr])
            attr_pairs = {
                *attributes.items(),
                *(("class", token) for token in attributes.get("class", "").split()),
            }
            selectors = [
                (tag, None, None),
                *((tag, *pair) for pair in sorted(attr_pairs)),
            ]
            yield start, end, (
                hashlib.md5(content).digest() if content else None
            ), number_match and number_match[0], source_attr, selectors

    def parse_page(page: HtmlPage, layout: str, url: str) -> tuple:
        return (
            (
                []
                if layout in layouts and is_parseable(page, layouts[layout], url)
                else list(extract_elements(page))
            ),
        )

    ok_captures = filter_product_pages(captures).filter(F.col("status") == HTTP_OK)
    pages = ok_captures.selectExpr(
        "capture_id", *SHOP_KEY, "module AS layout", "url", "html"
    )
    page_elements = parse_pages(
        pages,
        parse_page,
        columns(elements=ArrayType(_ELEMENT_SCHEMA)),
        using=("layout", "url"),
    )
    unparsed_pages = page_elements.filter("size(elements) > 0")
    return unparsed_pages.dropDuplicates(["capture_id"]).selectExpr(
        "capture_id", *SHOP_KEY, "inline(elements)"
    )


def _get_known_products(offers: DataFrame) -> DataFrame:
    """Return the digest of each normalized name without spaces, with its latest price per currency."""
    latest_price = F.max(F.struct("timestamp", "price")).alias("last")
    products = priced(offers).groupBy("product", "price_currency").agg(latest_price)
    return (
        with_match_name(products)
        .groupBy(
            digest(delete(F.col("match_name"), " ")).alias("letters"), "price_currency"
        )
        .agg(F.max("last")["price"].alias("price"))
        .groupBy("letters")
        .agg(F.collect_list("price").alias("prices"))
    )


def _label_examples(elements: DataFrame, known_products: DataFrame) -> DataFrame:
    """Label each element with its enclosing ``card`` and its ``role``, on pages with multiple known names.

    All windows are partitioned by page.
    """
    page_window = Window.partitionBy("capture_id")
    lookahead = page_window.orderBy(F.desc("start"))
    lookbehind = page_window.orderBy("start")
    # Many elements have a null join key. To avoid skew, give them a per-page key that matches no name.
    join_key = F.expr("coalesce(letters, binary('#' || capture_id))")
    joined = join_summary(
        elements.withColumn("letters", join_key), known_products, ["letters"]
    )
    is_name = F.isnotnull("prices")

    def last_value_where(
        condition: Column, value: Column, window: WindowSpec
    ) -> Column:
        return F.last(F.when(condition, value), ignorenulls=True).over(window)

    next_name = F.lag("name").over(lookahead)
    prev_card_end = F.max(F.expr("if(holds_one, end, NULL)")).over(
        lookbehind.rowsBetween(Window.unboundedPreceding, -1)
    )
    annotated = (
        joined.withColumn(
            "name",
            last_value_where(
                is_name, F.struct("start", "letters", "prices"), lookahead
            ),
        )
        .withColumn(
            "other_name_at",
            F.when(
                is_name & (next_name["letters"] != F.col("letters")), next_name["start"]
            ),
        )
        .withColumn("telling", F.max("other_name_at").over(page_window))
        .withColumn("other_name_at", F.min("other_name_at").over(lookahead))
        .filter("telling IS NOT NULL")
        .withColumn(
            "holds_one",
            F.expr("name.start < end AND end <= coalesce(other_name_at, end)"),
        )
        .withColumn(
            "is_card",
            F.col("holds_one")
            & (F.coalesce(prev_card_end, F.lit(0)) <= F.col("start")),
        )
        .withColumn(
            "card",
            last_value_where(
                F.col("is_card"), F.struct("start", "end", "name.prices"), lookbehind
            ),
        )
        .withColumn("amount", inferred_price(F.col("figure")))
    )
    amount = F.col("amount")
    is_price = F.exists(
        "card.prices",
        lambda price: amount.between(price / PRICE_TOLERANCE, price * PRICE_TOLERANCE),
    )
    role = (
        F.when(F.col("is_card"), "card").when(is_name, "name").when(is_price, "price")
    )
    card_start = F.expr("if(start < card.end, card.start, NULL)")
    element_cols = ["capture_id", *SHOP_KEY, "start", "end", "selectors", "read_from"]
    return annotated.select(*element_cols, card_start.alias("card"), role.alias("role"))


def _select_best_selectors(examples: DataFrame) -> DataFrame:
    """Return the best selector per shop and role.

    A card selector should match the labelled cards with few false positives, so it is scored by F1.
    A field takes the first match within a card, so its selector is scored by the fraction of cards
    where that match is correct. Ties go to the selector that encloses the least markup.
    """
    candidates = examples.withColumn("selector", F.explode("selectors"))
    card_stats = candidates.groupBy(*SHOP_KEY, "selector").agg(
        F.lit("card").alias("role"),
        F.expr("count_if(role = 'card') AS agreeing"),
        F.count("*").alias("matches"),
    )
    field_stats = (
        candidates.filter("start > card")
        .groupBy("capture_id", "card", *SHOP_KEY, "selector")
        .agg(
            F.expr(
                "min_by(struct(role, read_from, end - start AS tags), start) AS first"
            )
        )
        .filter("first.role IS NOT NULL")
        .groupBy(*SHOP_KEY, "selector", "first.role", "first.read_from")
        .agg(F.count("*").alias("agreeing"), F.sum("first.tags").alias("tags"))
    )
    totals = (
        examples.filter("role = 'card'")
        .groupBy(*SHOP_KEY)
        .agg(F.count("*").alias("examples"))
    )
    scored = join_summary(
        card_stats.filter("agreeing > 0").unionByName(field_stats, True),
        totals,
        SHOP_KEY,
        "inner",
    ).withColumn(
        "score", F.expr("2 * agreeing / (examples + coalesce(matches, examples))")
    )
    order_by = [
        F.desc("score"),
        "read_from",
        "tags",
        F.isnull("selector.attribute"),
        "selector",
    ]
    best_selectors = keep_first(scored, [*SHOP_KEY, "role"], order_by)
    return best_selectors.select(
        *SHOP_KEY, "role", "selector.*", "read_from", "examples", "agreeing", "score"
    )


def propose_rules(
    captures: DataFrame, offers: DataFrame, layouts: Mapping[str, Layout], work: str
) -> DataFrame:
    """Return the proposed selector (``tag``, ``attribute``, ``value``) and its score per shop and ``role``."""
    return _select_best_selectors(
        materialize(
            _label_examples(
                _extract_unparsed_elements(captures, layouts),
                _get_known_products(offers),
            ),
            work,
        )
    )


def find_parseable_shops(
    captures: DataFrame, layouts: Mapping[str, Layout]
) -> DataFrame:
    """Return the shops for which ``layouts`` parse most of the HTTP 200 pages in their latest run."""
    field_groups = (
        ", ".join(f"card.{name}" for name in group) for group in REQUIRED_FIELDS
    )
    conditions = (
        f"2 * size(filter(cards, card -> coalesce({group}) IS NOT NULL)) > size(cards)"
        for group in field_groups
    )
    pages = parse_final_pages(
        captures, layouts, [name for group in REQUIRED_FIELDS for name in group]
    )
    by_shop_run = pages.filter(F.col("status") == HTTP_OK).groupBy("run_id", *SHOP_KEY)
    parse_rates = by_shop_run.agg(
        F.avg(F.expr(" AND ".join(conditions)).cast("int")).alias("share")
    )
    return (
        parse_rates.groupBy(*SHOP_KEY)
        .agg(F.max_by("share", "run_id").alias("share"))
        .filter("share > 0.5")
    )


def to_rule_table(proposals: DataFrame) -> DataFrame:
    """Build a rule per proposed layout with card, name and price selectors, overriding its shops' existing rule.

    The shop's number format is unknown, so the decimal separator is inferred. A card is priced in dollars if
    its text contains a dollar symbol, otherwise in pesos. Failed pages are skipped and links are not extracted.
    """
    quoted_value = "trim(BOTH '[]' FROM to_json(array(value)))"
    attr_filter = f"if(attribute = 'class', '.' || {quoted_value}, '[' || attribute || '=' || {quoted_value} || ']')"
    selector = F.expr(f"concat_ws('', tag, {attr_filter}, '@' || read_from)")
    roles = ["card", "name", "price"]
    shop_selectors = (
        proposals.groupBy(*SHOP_KEY).pivot("role", roles).agg(F.max(selector))
    )
    layouts = (
        shop_selectors.dropna()
        .groupBy("module", *roles)
        .agg(F.sort_array(F.collect_list("store")).alias("stores"))
    )
    rules = layouts.select(
        F.concat(
            F.lit("learned_"), F.md5(F.to_json(F.struct("module", *roles)))[1:12]
        ).alias("module"),
        F.col("module").alias("takes_from"),
        "stores",
        F.col("card").alias("cards"),
        F.expr("map('name', name, 'price', price, 'text', '') AS fields"),
        F.lit(
            f"regexp_replace(regexp_extract(card.price, r'{AMOUNT_PATTERN}', 0), r'{THOUSANDS_SEPARATOR_PATTERN}', '')"
        ).alias("price"),
        F.lit([[",", "."]]).alias("price_steps"),
        F.lit("card.text").alias("currency"),
        F.lit([[symbol, DOLLARS] for symbol in DOLLAR_SYMBOLS]).alias("currency_marks"),
        F.lit(PESOS).alias("default_currency"),
        F.lit(ErrorPolicy.SKIP.value).alias("on_error"),
        is_in_modules(module for module in ALL_MODULES if module.menu_crawled).alias(
            "menu_crawled"
        ),
    )
    return union_all(create_empty_df(proposals.sparkSession, RULE_SCHEMA), rules)


def layout_rule_learning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``proposed_rules`` for shops whose pages contain known products that no rule extracts."""
    captures = read_table(spark, data_dir, "page_captures")
    offers = read_table(spark, data_dir, "offer_history")
    with work_folder(spark) as work:
        proposals = propose_rules(captures, offers, get_layouts(), work)
        return replace_table(
            proposals,
            f"{resolve_output_folder(spark, output_dir, 'layout_rules')}/proposed_rules",
        )


def learned_rule_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load offers from new and redesigned shops using learned rules, until handwritten rules are available.

    The proposals are written to the ``learned_rules`` rule table, which is then run by ``rule_table_run``.
    A shop whose existing rule fails on only a few pages keeps that rule and is not loaded here.
    """
    output_path = resolve_output_folder(spark, output_dir, "layout_rules")
    parseable_shops = find_parseable_shops(
        read_table(spark, data_dir, "page_captures"), get_layouts()
    )
    proposals = layout_rule_learning(spark, data_dir, output_path).join(
        parseable_shops, list(SHOP_KEY), "anti"
    )
    replace_table(to_rule_table(proposals), f"{output_path}/learned_rules")
    return rule_table_run(spark, data_dir, output_path, f"{output_path}/learned_rules")
