"""Tests for rule-defined modules: selectors, validation, takeovers, reruns and timeouts. All shops are fictional."""

import json
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from shelfwatch.functions.markup import FieldSelector, SelectorStep
from shelfwatch.plans.loader import SnapshotJob
from shelfwatch.plans.rule_runs import rule_table_run
from shelfwatch.shops.modules import ALL_MODULES, MODULES
from shelfwatch.shops.rules import RULE_SCHEMA, load_bundled_rules, compile_rules
from shelfwatch.shops.selectors import parse_field
from shelfwatch.sinks.actions import IncompleteJob, cancelled_after, run_concurrently
from shelfwatch.sources.rule_tables import compile_and_validate_rules, read_rules
from shelfwatch.sources.schemas import OFFER_SCHEMA
from tests.support import make_capture, platform_card, write_tables

BAKERY_RULE = {
    "module": "bakery",
    "container": "main ul.breads",
    "cards": "li",
    "fields": {"name": "b", "link": "a@href", "price": "i.now | i", "old": "s"},
    "name_steps": [["*"]],
    "price_steps": [["€"], ["kr"], [" "], [",", "."]],
    "currency_marks": [["€", "EUR"], ["kr", "SEK"]],
    "on_error": "break",
}
BAKERY_HTML = """<main><ul class=breads>
    <li><a href=/1><b>Rye*</b></a><i>9</i><i class=now>€ 1 200,5</i><s>1 300</s></li>
    <li><a href=/2><b>Bun</b></a><i>7 kr</i></li>
    <li><a href=/3><b>Tart</b></a><i>ask €</i></li>
    <li><a href=/4><b>Roll</b></a><i>5</i></li></ul></main>"""
PLATFORM_RULE = {"module": "platform", "like": "platform"}
REDESIGN_RULE = {
    "module": "fresh",
    "like": "platform",
    "takes_from": "platform",
    "renamed_attributes": {"class": "look"},
}


def run_rules(spark, base_dir, pages, rules, **options):
    tables_dir = base_dir / f"tables{len(list(base_dir.glob('tables*')))}"
    data_dir = write_tables(tables_dir, page_captures=pages)
    (tables_dir / "rules.json").write_text(json.dumps(rules))
    return rule_table_run(
        spark, data_dir, f"{base_dir}/out", f"{tables_dir}/rules.json", **options
    )


def collect_sorted(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()))


def read_module_states(spark, base_dir):
    return dict(
        collect_sorted(spark.read.parquet(f"{base_dir}/out/modules"), "module", "state")
    )


@pytest.mark.parametrize(
    "selector, field",
    [
        ("", FieldSelector(())),
        ("@HREF", FieldSelector((), "href")),
        (
            ' LI."a b"  span.c#2 @title ',
            FieldSelector(
                (SelectorStep("li", "a b"), SelectorStep("span", "c", nth=2)), "title"
            ),
        ),
        (
            "p[x=http://a/b c]|p[y]",
            FieldSelector(
                (SelectorStep("p", None, "x", "http://a/b c"),),
                None,
                FieldSelector((SelectorStep("p", None, "y"),)),
            ),
        ),
        (
            r'a.b[c="] \" | @"]',
            FieldSelector((SelectorStep("a", "b", "c", '] " | @'),)),
        ),
    ],
)
def test_parses_valid_selectors(selector, field):
    assert parse_field(selector) == field


@pytest.mark.parametrize(
    "selector",
    [".price", "a > b", "a.b.c", "a[x", 'a."x', "a#0", "a@", "a@b c", "a |", "a,b"],
)
def test_rejects_invalid_selectors(selector):
    with pytest.raises(ValueError, match="selector"):
        parse_field(selector)


def test_bundled_rules_are_valid_in_all_formats(spark, tmp_path):
    spark.createDataFrame(load_bundled_rules()[::-1] * 2, RULE_SCHEMA).write.parquet(
        f"{tmp_path}/rules"
    )
    (tmp_path / "rules.json").write_text(json.dumps(load_bundled_rules()))
    (tmp_path / "rules.toml").write_text(
        "".join(f'[{name}]\nlike = "{name}"\n' for name in MODULES)
    )
    for name in ("rules", "rules.json", "rules.toml"):
        assert (
            compile_rules(read_rules(spark, f"{tmp_path}/{name}")).modules
            == ALL_MODULES
        )
    assert (
        len(ALL_MODULES) == 23
        and compile_and_validate_rules(spark, load_bundled_rules()).faults == {}
    )


@pytest.mark.parametrize(
    "change, reason",
    [
        ({"colour": "red"}, "no column 'colour'"),
        ({"price_steps": "€"}, "price_steps must be array"),
        ({"relative_links": "yes"}, "relative_links must be boolean"),
        ({"cards": None}, "cards and fields are needed"),
        ({"cards": "ul li"}, "single step"),
        ({"container": "ul@id"}, "lead to an element"),
        ({"fields": {"Name": "b"}}, "lower-case word"),
        ({"variants": [{"cards": "p"}]}, "needs url_contains"),
        ({"name_steps": [["", "x"]]}, "not a text to find"),
        ({"currency_marks": [["€"]]}, "not a text to find"),
        ({"on_error": "retry"}, "must be one of ignore, skip"),
        ({"single_pages": True}, "needs menu_crawled"),
        ({"like": "other"}, "no module or leads in a circle"),
        ({"marker": "new"}, "takes_from must name"),
        ({"price": "card.sale"}, "FIELD_NOT_FOUND"),
        ({"price": "replace(card.price"}, "PARSE_SYNTAX_ERROR"),
        ({"price": "max(card.price)"}, "NESTED_AGGREGATE"),
        ({"name": "uuid()"}, "NONDETERMINISTIC"),
        ({"words": "words[0]"}, "UNRESOLVED_COLUMN"),
    ],
)
def test_invalid_rule_is_reported_without_affecting_other_rules(spark, change, reason):
    rules = compile_and_validate_rules(
        spark, [{**BAKERY_RULE, "module": "other", **change}, BAKERY_RULE]
    )
    assert [module.name for module in rules.modules] == [
        "bakery"
    ] and reason in rules.faults["other"]


def test_rejects_rules_without_valid_unique_module_name():
    rows = [
        BAKERY_RULE,
        {**BAKERY_RULE, "cards": "p"},
        {"cards": "p"},
        "text",
        {**BAKERY_RULE, "module": "a/b"},
        PLATFORM_RULE,
        PLATFORM_RULE,
    ]
    rules = compile_rules([*rows, {"module": "heir", "like": "bakery"}])
    assert (rules.modules, rules.faults.keys()) == (
        (MODULES["platform"],),
        {"bakery", "row 3", "row 4", "a/b", "heir"},
    )


def test_single_rule_defines_new_module(spark, tmp_path):
    pages = [
        make_capture(1, BAKERY_HTML, module="bakery"),
        make_capture(2, "<main></main>", module="bakery", page_no=2),
        make_capture(3, module="bakery", page_no=3, status=500),
        make_capture(
            4,
            BAKERY_HTML.replace("Bun", "Behind a failure"),
            module="bakery",
            page_no=4,
        ),
        make_capture(5, platform_card("Of no module in the table")),
    ]
    with pytest.warns(IncompleteJob, match="typo"):
        offers_df = run_rules(
            spark,
            tmp_path,
            pages,
            [BAKERY_RULE, {**BAKERY_RULE, "module": "typo", "cards": "li["}],
        )
    assert collect_sorted(
        offers_df, "product", "price", "price_no_discount", "price_currency", "url"
    ) == [
        ("Bun", 7, 7, "SEK", "/2"),
        ("Rye", 1200.5, 1300, "EUR", "/1"),
    ]
    rejected = collect_sorted(
        spark.read.parquet(f"{tmp_path}/out/quarantine"), "capture_id", "pos", "reason"
    )
    assert rejected == [
        (1, 3, "bad_number"),
        (1, 4, "missing_field"),
        (2, 0, "no_container"),
    ]
    assert read_module_states(spark, tmp_path) == {"bakery": "loaded", "typo": "faulty"}


@pytest.mark.filterwarnings("ignore::shelfwatch.sinks.actions.IncompleteJob")
def test_rule_changes_replace_module_offers_without_duplicates(spark, tmp_path):
    pages = [
        make_capture(1, platform_card("New").replace("class=", "look=")),
        make_capture(2, platform_card("Old"), page_no=2),
        make_capture(3, platform_card("Next run"), run_id=2),
        make_capture(4, platform_card("Captured as such"), module="fresh"),
        make_capture(5, BAKERY_HTML, module="bakery"),
    ]

    def run_and_collect(*extra_rules):
        offers_df = run_rules(
            spark,
            tmp_path,
            pages,
            [BAKERY_RULE, PLATFORM_RULE, *extra_rules],
            table="ruled",
        )
        assert collect_sorted(
            spark.table("ruled"), "product", "price"
        ) == collect_sorted(offers_df, "product", "price")
        return collect_sorted(
            offers_df.filter("module != 'bakery'"), "module", "product"
        ), read_module_states(spark, tmp_path)

    spark.sql(f"CREATE TABLE ruled ({OFFER_SCHEMA.toDDL()}) USING parquet")
    original_offers = [("platform", "Next run"), ("platform", "Old")]
    redesigned_offers = [("fresh", "New"), ("platform", "Next run")]
    assert run_and_collect()[0] == original_offers
    expected_states = {"bakery": "unchanged", "platform": "loaded", "fresh": "loaded"}
    assert run_and_collect({**REDESIGN_RULE, "marker": "look="}) == (
        redesigned_offers,
        expected_states,
    )
    invalid_rule = {**REDESIGN_RULE, "stores": ["Shop"], "on_error": "panic"}
    assert run_and_collect(invalid_rule) == (
        redesigned_offers,
        {**expected_states, "platform": "unchanged", "fresh": "faulty"},
    )
    assert run_and_collect() == (
        original_offers,
        {**expected_states, "fresh": "withdrawn"},
    )
    assert "New" not in (tmp_path / "out/exports/Shop_01292024.csv").read_text(
        encoding="utf-8"
    )


def test_timeout_cancels_only_jobs_started_in_its_context(spark):
    def run_sleep_job(seconds):
        df = spark.range(1, numPartitions=1)
        return df.select(
            F.expr(f"java_method('java.lang.Thread', 'sleep', {seconds * 1000}L)")
        ).collect()

    with ThreadPoolExecutor(1) as pool:
        unrelated_future = pool.submit(run_sleep_job, 4)
        start_time = time.monotonic()
        with pytest.raises(TimeoutError, match="after 2 seconds"), cancelled_after(
            spark, 2
        ):
            run_concurrently(spark, lambda: run_sleep_job(600))
        assert (
            time.monotonic() - start_time < 100 and len(unrelated_future.result()) == 1
        )
    assert not spark.sparkContext.getJobTags() and len(run_sleep_job(0)) == 1


def test_hanging_module_times_out_five_times_without_blocking_others(
    spark, tmp_path, monkeypatch, caplog, no_pauses
):
    def attempt_with_longer_platform_timeout(job, action, label, **options):
        """Extend the platform timeout, since the short test timeout could cancel a healthy module on a busy machine."""
        return original_attempt(
            replace(job, time_limit=600) if label == "platform" else job,
            action,
            label,
            **options,
        )

    original_attempt = SnapshotJob._attempt
    monkeypatch.setattr(SnapshotJob, "_attempt", attempt_with_longer_platform_timeout)
    spark.udf.register("stall", lambda text: time.sleep(600))
    pages = [
        make_capture(1, BAKERY_HTML, module="bakery"),
        make_capture(2, platform_card("Mesa")),
    ]
    with pytest.warns(IncompleteJob, match="bakery"):
        offers_df = run_rules(
            spark,
            tmp_path,
            pages,
            [{**BAKERY_RULE, "name": "stall(card.name)"}, PLATFORM_RULE],
            time_limit=3,
        )
    assert collect_sorted(offers_df, "product") == [("Mesa",)]
    assert sum("failed for bakery" in record.message for record in caplog.records) == 5
    report = collect_sorted(
        spark.read.parquet(f"{tmp_path}/out/modules"), "module", "state", "reason"
    )
    assert report == [
        ("bakery", "failed", "cancelled after 3 seconds"),
        ("platform", "loaded", None),
    ]
