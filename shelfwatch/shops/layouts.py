"""Page layouts that locate cards and fields, plus selectors that are not part of any module's rule.

The tag, class and attribute names below come from the shops' HTML and must match it exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from shelfwatch.functions.markup import FieldSelector, HtmlPage, SelectorStep
from shelfwatch.shops.selectors import parse_field, parse_path, parse_step


@dataclass(frozen=True)
class Layout:
    """Selectors for a page. ``cards`` matches descendants of ``container``, or of the page if ``container`` is empty.

    ``variants`` maps a URL substring to the container and card selectors to use instead on matching pages.
    """

    cards: SelectorStep
    fields: dict[str, FieldSelector]
    container: tuple[SelectorStep, ...] = ()
    variants: dict[str, Layout] = field(default_factory=dict)

    def find_cards(self, page: HtmlPage, url: str) -> list[int] | None:
        """Return the cards of the page at ``url`` in document order, or None if the container is missing."""
        layout = next(
            (
                variant
                for substring, variant in self.variants.items()
                if substring in url
            ),
            self,
        )
        container = page.find(layout.container)
        return None if container is None else page.find_all(layout.cards, container)


def _parse_fields(**selectors: str) -> dict[str, FieldSelector]:
    return {name: parse_field(selector) for name, selector in selectors.items()}


PAGE_TITLE = parse_field("h1.page-heading")

# All tiles on a platform page, including sold-out ones.
PLATFORM_TILES = Layout(
    parse_step("div[data-disp]"),
    _parse_fields(link="a.tit@href", availability="@data-disp"),
)

# The menu on a menu-crawled shop's home page and the pager on a landing page.
MENU_GROUP = parse_step("div.flyout-container")
MENU_HEADER = parse_field("div.flyout-header")
MENU_ENTRY = parse_step("li.service-item")
MENU_FIELDS = _parse_fields(name="a", link="a@href")
PAGER_BUTTON = parse_step("button.pager-button")

# Marketplace search results, where one page contains cards from many sellers.
MARKETPLACE = Layout(
    container=parse_path("ol.results"),
    cards=parse_step("li.result"),
    fields=_parse_fields(
        name="h2",
        link="a.result-link@href",
        price="div.now span.amount",
        symbol="div.now span.symbol",
        old="s.was span.amount",
        seller="span.seller",
    ),
)
