"""Unit tests for the HTML parser. The malformed pages are synthetic test data."""

import time
import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwatch.functions.markup import FieldSelector, HtmlPage, SelectorStep
from tests.slow_pages import parse

HTML_FRAGMENTS = [
    "<div>",
    "<DIV class='a b'>",
    '<div class="a">',
    "</div>",
    "<span class=a>",
    "</SPAN >",
    "<p>",
    "</p>",
    "<span/>",
    "<a href=/x/>",
    '<a title="1>2" href="?a&amp;b">',
    "</a>",
    "<br>",
    "</br>",
    "<img src=x>",
    "<!-- <div> -->",
    "<script>'<div>'</script>",
    "<!DOCTYPE html>",
    "x",
    " \r\n",
    "&amp;",
    "&#243;",
    "1 < 2",
    "<style>a{}</style>",
]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25).map("".join))
def test_matches_standard_library_parser(html):
    page, tree = HtmlPage(html), parse(html)
    steps = {"div.a": SelectorStep("div", "a"), 'div."a b"': SelectorStep("div", "a b")}
    steps |= {tag: SelectorStep(tag) for tag in ("div", "span", "a")}
    for selector, step in steps.items():
        actual = [
            (
                page.text(e),
                page.attributes(e),
                len(page.find_all(SelectorStep("span"), e)),
            )
            for e in page.find_all(step)
        ]
        assert actual == [
            (node.text(), node.attributes, len(node.all("span")))
            for node in tree.all(selector)
        ]


@settings(max_examples=500, deadline=None, database=None)
@given(st.text("<>/!-=\"'& ;#ab\n", max_size=40))
def test_malformed_html_does_not_raise(html):
    page = HtmlPage(html)
    for element, *_ in page.elements():
        page.text(element)
        page.attributes(element)


def test_selector_path_does_not_backtrack():
    page = HtmlPage("<p><i>1</i></p><p><b>2</b></p>")
    assert page.read(FieldSelector((SelectorStep("p"), SelectorStep("b")))) is None
    assert (
        page.read(FieldSelector((SelectorStep("p", nth=2), SelectorStep("b")))) == "2"
    )


def test_self_closing_slash_does_not_close_non_void_element():
    page = HtmlPage("<p><span/>1<br/>2</p>3")
    assert [
        page.read(FieldSelector((SelectorStep(tag),))) for tag in ("span", "br")
    ] == ["12", ""]


def test_text_excludes_only_comments_and_scripts():
    assert (
        HtmlPage("<p>1<style>2</style><script>3</script><!--4-->5</p>").text(0) == "125"
    )


def test_distinguishes_empty_from_missing_values():
    page = HtmlPage("<a href></a>")
    assert [
        page.read(FieldSelector((SelectorStep("a"),), name))
        for name in (None, "href", "title")
    ] == ["", "", None]


def test_entity_like_query_parameters_are_not_unescaped():
    page = HtmlPage('<a href="?a=1&copy=2&region=3&amp;b=&#65;">')
    assert page.attributes(0)["href"] == "?a=1&copy=2&region=3&b=A"


def test_truncated_tag_is_ignored():
    page = HtmlPage('<p>10<a href="/x')
    assert (page.text(0), page.find_all(SelectorStep("a"))) == ("10", [])


def test_oversized_numeric_character_references_do_not_raise():
    entity = f"&#{'9' * 5000};"
    page = HtmlPage(f'<p title="{entity}">{entity}')
    assert page.text(0) and page.attributes(0)["title"]


@pytest.mark.parametrize(
    "piece",
    [
        "<a ",
        '<a b="',
        "<!--",
        "<script>",
        "<script ",
        "<",
        "</",
        "<p>",
        "<p></i>",
        "<a =x/>",
    ],
)
def test_pathological_html_parses_in_linear_time(piece):
    start_time = time.perf_counter()
    HtmlPage(piece * 100_000)
    assert time.perf_counter() - start_time < 5


def test_inline_images_are_not_cached_across_pages():
    tracemalloc.start()
    try:
        for i in range(200):
            # The image data is synthetic.
            data_uri = f"data:image/png;base64,{i}{'A' * 100_000}"
            assert HtmlPage(f'<img alt="Mesa" src="{data_uri}">').attributes(0) == {
                "alt": "Mesa",
                "src": data_uri,
            }
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2 << 20
