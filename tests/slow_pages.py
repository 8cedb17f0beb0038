"""Slow reference HTML extractor that builds a DOM tree with the standard library and searches it recursively."""

import re
from html.parser import HTMLParser

VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
STEP_PATTERN = re.compile(
    r'(\w+)(?:\."([^"]+)"|\.([\w-]+)|\[([\w-]+)=([^\]]+)\])?(?:#(\d))?'
)

_MICRODATA = {
    "name": "span[itemprop=name]",
    "price": "span[itemprop=price]",
    "symbol": "span.pmoneda",
    "old": "div.precio_antes span.antes",
}
_TAXED_PRICE_SELECTOR = 'span."price-container price-final_price tax" span.price'


def _build_fields(name, link=None, **selectors):
    """Map fields to selectors. ``link`` is a full selector, or a suffix ("" or " a") for the ``name`` selector."""
    if link is not None:
        selectors["link"] = (name + link if link in ("", " a") else link) + "@href"
    return {"name": name, **selectors}


# Maps each module to its (container, card, field) selectors. 'x|y' falls back to y if x is missing.
LAYOUTS = {
    "platform": (
        "",
        "div[data-disp=1]",
        _build_fields(
            "a.tit",
            "",
            price='strong."precio venta" span.monto',
            symbol='strong."precio venta" span.sim',
            old='del."precio lista" span.monto',
        ),
    ),
    "boutique": (
        'ol."products list items product-items grid-2"',
        "li",
        _build_fields(
            "a.product-item-link",
            "",
            price="span[data-price-type=finalPrice] span.price",
            old="span[data-price-type=oldPrice] span.price",
        ),
    ),
    "telecom": (
        'div."row rowEquipos"',
        "div.contBottom",
        _build_fields("a@title", "a", heading="h3", plan="p.ptcptf"),
    ),
    "linens": (
        'div."product-list n1colunas"',
        "li[layout=shelf-main]",
        _build_fields(
            "span.product-description",
            'a."product-link tracked"',
            price="span.best-price",
            old="span.old-price",
        ),
    ),
    "bags": (
        "div.page-body",
        "div.item-box",
        _build_fields(
            "div.details h2.product-title a",
            "",
            price='span."price actual-price"',
            old='span."price old-price"',
        ),
    ),
    "nursery": (
        "",
        'div."info-product boxProductos"',
        _build_fields(
            "a.not-href-hover",
            "",
            price="span.price_fraction",
            symbol="span.price_symbol",
            old="div.price_old",
        ),
    ),
    "menswear": (
        "",
        "div.product-inner",
        _build_fields(
            "h3.product-title",
            " a",
            price='span."Price-amount amount"',
            symbol="span.Price-currencySymbol",
        ),
    ),
    "electronics": (
        "",
        "article[itemtype=http://schema.example/Product]",
        {**_MICRODATA, "link": "div.accont a@href"},
    ),
    "gadgets": ("", "article[itemtype=http://schema.example/Product]", _MICRODATA),
    "office": (
        "",
        'div."col-sm-25 col-xs-6"',
        _build_fields(
            "div.name",
            "div.image a",
            price="div.price",
            sale="span.price-new",
            old="span.price-old",
        ),
    ),
    "bazaar": (
        'div."grid grid--uniform grid--collection"',
        "div.grid-product__meta",
        _build_fields(
            'div."grid-product__title body"',
            vendor="div.grid-product__vendor",
            box="div.grid-product__price",
            old="span.grid-product__price--original",
        ),
    ),
    "fashion": (
        'div."gallery flex"',
        'article."summary-element pointer"',
        _build_fields('span."brandName t-body"', box='div."priceContainer flex"'),
    ),
    "appliances": (
        'ul."products products-loop"',
        "li",
        _build_fields(
            "h3.product-name a",
            "",
            price='span."Price-amount amount"',
            sale="span.price ins",
            old="span.price del",
        ),
    ),
    "travel": (
        'section.container-fluid div."container pt-3"',
        'div."col-12 col-md-4 package"',
        _build_fields(
            "div.col-12",
            "a.card",
            price='a."btn btn-primary"',
            agency='div."agency px-3"@style',
        ),
    ),
    "rewards": (
        "",
        'li."item product product-item"',
        _build_fields(
            'h2."product name"',
            " a",
            price="span.price-wrapper",
            old=_TAXED_PRICE_SELECTOR,
        ),
    ),
    "phones": (
        "div.device-list",
        "div.device-item",
        _build_fields("div.device-title", "a.device-click", price="span.device-price"),
    ),
    "furniture": (
        "",
        "li.product",
        _build_fields(
            "h4.card-title",
            " a",
            old='div."container-price price-card" span',
            price='div."container-price price-card" span#2',
        ),
    ),
    "leather": (
        'ol."products list items product-items special"',
        "li",
        _build_fields(
            "a.product-item-link",
            "a",
            price="span[data-price-type=finalPrice] span.price",
        ),
    ),
    "vintage": (
        'div."grid-3-4-desktop grid-2-mobile"',
        "div.datos",
        {
            "name": "h3.nombre",
            "link": "@href",
            "price": "span[itemprop=price]",
            "old": "p.old-price span.price",
        },
    ),
    "hardware": (
        "",
        "div[itemprop=offers]",
        _build_fields(
            "h2",
            "a",
            price='div."main gridView" span.amount|div."main gridView AB" span.amount',
            old='div."sub gridView" span.amount#3|div."sub gridView AB" span.amount#3',
        ),
    ),
    "mall": (
        "ul.productGrid",
        "li.product",
        _build_fields("h4.card-title", " a", box='div."container-price price-card"'),
    ),
    "deals": (
        'ol."products list items product-items"',
        'li."item product product-item"',
        _build_fields(
            "a.product-item-link",
            "",
            price=_TAXED_PRICE_SELECTOR,
            sale="span.special-price span.price",
            old="span.old-price span.price",
        ),
    ),
    "audio": (
        "",
        'div."product-layout has-extra-button"',
        _build_fields(
            "div.name",
            " a",
            price="span.price-normal",
            sale="span.price-new",
            old="span.price-old",
        ),
    ),
}


def layout(module, url):
    container_selector, card_selector, fields = LAYOUTS[module]
    if module == "leather" and ("ver-todo" in url or "sale" in url):
        container_selector = 'ol."products list items product-items"'
    if module == "mall" and "moda-mujer" in url:
        card_selector = 'li."product has-custom-displays"'
    return container_selector, card_selector, fields


class Node:
    def __init__(self, tag, attributes=()):
        self.tag = tag
        self.attributes = {k: v or "" for k, v in attributes}
        self.children = []

    def text(self):
        return "".join(
            child if isinstance(child, str) else child.text() for child in self.children
        )

    def descendants(self):
        for child in self.children:
            if isinstance(child, Node):
                yield child
                yield from child.descendants()

    def all(self, step):
        tag, exact_class, class_token, attribute, value, _ = STEP_PATTERN.fullmatch(
            step
        ).groups()
        return [
            node
            for node in self.descendants()
            if node.tag == tag
            and exact_class in (None, node.attributes.get("class", ""))
            and class_token in (None, *node.attributes.get("class", "").split())
            and (attribute is None or node.attributes.get(attribute) == value)
        ]

    def follow(self, path):
        node = self
        for step in STEP_PATTERN.finditer(path):
            matches = node.all(step[0])[int(step[6] or 1) - 1 :]
            if not matches:
                return None
            node = matches[0]
        return node

    def field(self, selector):
        for alternative in selector.split("|"):
            path, _, attribute = alternative.partition("@")
            if node := self.follow(path):
                return node.attributes.get(attribute) if attribute else node.text()
        return None


class _TreeBuilder(HTMLParser):
    CDATA_CONTENT_ELEMENTS = ("script",)

    def __init__(self):
        super().__init__()
        self.stack = [Node("document")]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, attrs)
        self.stack[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    handle_startendtag = handle_starttag

    def handle_endtag(self, tag):
        indices = [i for i, node in enumerate(self.stack) if node.tag == tag]
        if indices:
            del self.stack[indices[-1] :]

    def handle_data(self, data):
        if self.stack[-1].tag != "script":
            self.stack[-1].children.append(data)


def parse(html):
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.stack[0]


def extract_cards(capture):
    """Return the fields of each product card in a captured page, or None if the container is missing."""
    container_selector, card_selector, fields = layout(
        capture["module"], capture["url"]
    )
    root = parse(capture["html"]).follow(container_selector)
    return root and [
        {name: card.field(selector) for name, selector in fields.items()}
        for card in root.all(card_selector)
    ]
