"""Generates small edge-case tables: nulls, ties, duplicates, invalid values and malformed HTML.

All shops, products, URLs and defects are synthetic. Values are sampled from short lists
with a fixed seed, so that collisions and ties are common.
"""

import math
import random
from datetime import date
from html import escape
from itertools import count

from tests.slow_pages import LAYOUTS, STEP_PATTERN, Node, layout
from tests.support import time_at, make_capture, make_offer, write_tables

STORES = [
    "Casa",
    "casa",
    "Año 100%",
    "a/b: c?",
    "_x",
    "",
    "logo-1",
    'background-image: url("/7.svg");',
    "Ω" * 150,
]
PRODUCTS = [
    "Mesa roble",
    "MESA  ROBLE",
    "mesa róble",
    "Roble mesa",
    "No name given",
    "no name, GIVEN",
    "",
    " \xa0",
    "🔥",
    'Tele 43", "smart"',
    "dos\nlíneas\r\ny\rmás",
    " borde ",
    "a b c d",
    "a b c d e",
    "a b c d e f",
    "back\\slash\\",
]
PRICES = [100.0] * 6 + [
    80.0,
    80.0,
    99.5,
    120.0,
    1.0,
    10000.0,
    12345678.9,
    0.0,
    -5.0,
    None,
    math.nan,
    math.inf,
]
STATUSES = [200] * 12 + [None, None, 404, 429, 503, 301, 410]
AMOUNTS = [
    "10",
    "10",
    "25",
    "1.299",
    "1.299,50",
    "1,299.50",
    "1.000",
    "1.000.000",
    "0",
    "+7",
    ".5",
    "5.",
]
JUNK = ["", " ", "12d", "NaN", "1e3", "Consultar", "١٢", "1 2", "\n 8\N{EM SPACE}"]
MARKS = [
    "",
    "",
    "$",
    "$ ",
    "$\xa0",
    "$U\xa0",
    "USD ",
    "U$S ",
    "UYU ",
    "u$s ",
    "US$",
    "R$ ",
    "eur ",
]


def write(folder, seed=7):
    rng = random.Random(seed)
    sites = _random_sites(rng)
    run_days = (2, 5, 5, 9, 16, 17, 37, 70)
    rates = {3: 39.5, 4: None, 5: math.nan, 6: 0.0, 9: 40.25, 14: 41.0}
    return write_tables(
        folder,
        offer_history=_with_duplicates(rng, [_random_offer(rng) for _ in range(2500)]),
        page_captures=_with_duplicates(rng, _random_captures(rng, sites)),
        site_catalog=sites,
        raw_cards=_with_duplicates(
            rng, [_random_raw_card(rng, card_id) for card_id in range(1200)]
        ),
        job_attempts=_with_duplicates(
            rng, [_attempt(rng, attempt_id) for attempt_id in range(90)]
        ),
        export_files=[_export(rng, file_id) for file_id in range(40)],
        cleaning_rules=[
            _random_rule(rng, module)
            for module in ("platform", "bags", "office", "deals")
        ],
        crawl_runs=[
            {"run_id": 20 - n, "started_at": time_at(days=day, hours=12)}
            for n, day in enumerate(run_days)
        ],
        store_labels=[
            {"style_label": f"logo-{n}", "store_name": f"logo-{n + 1}"} for n in (1, 2)
        ],
        fx_rates=[
            {"rate_date": date(2024, 2, day), "pesos_per_dollar": rate}
            for day, rate in rates.items()
        ],
        pages=[_random_web_page(rng, page_id) for page_id in range(60)],
    )


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _random_offer(rng):
    day = rng.choice([0, 2, 3, 5, 9, 10, 16, 17, 33, 40, 41])
    timestamp = time_at(days=day, seconds=rng.choice([0, 43200, 43200, 86399.999999]))
    price = rng.choice(PRICES)
    return make_offer(
        rng.choice(PRODUCTS),
        price,
        timestamp,
        rng.choice(STORES[: 3 + day % 7]),
        price_no_discount=rng.choice(
            [price, price, 150.0, 110.0, 1_000_000.0, None, math.nan, math.inf]
        ),
        price_currency=rng.choice(["$"] * 6 + ["U$S", "U$S", "", "NA", None]),
        url=rng.choice(
            [
                None,
                "",
                *(f"https://shop.example/{rng.randrange(900)}" for _ in range(2)),
            ]
        ),
        installment_currency=rng.choice(["", None, "$"]),
    )


def _random_sites(rng):
    templates = [
        "https://s.example/{}",
        "https://s.example/{}/{}",
        "http://s.example/",
        "{}{}{}",
        "HTTP://s/{{}}",
    ]
    return [
        {
            "site_id": site_id,
            "module": rng.choice(["bags", "office"]),
            "store": rng.choice(STORES[:2]),
            "url_template": rng.choice(templates),
            "args": rng.choice([None, None, [], ["a"], [None], ["{}", "$1\\"]]),
            "paging": rng.choice(
                [
                    "closed",
                    "closed",
                    "listed",
                    "open",
                    "open",
                    "single",
                    "discovered",
                    "Closed",
                ]
            ),
            "first_page": rng.choice([None, 0, 1, 1, 2, 9]),
            "last_page": rng.choice([None, 0, 1, 3]),
            "page_list": rng.choice([None, [], [None], [2, 2], [0, 1, None, 1]]),
            "on_error": rng.choice(
                ["ignore", "skip", "break", "fail", "budget", "retry", "skip_retryable"]
            ),
            "link_prefix": (
                "https://s.example" if site_id % 3 else rng.choice([None, ""])
            ),
        }
        for site_id in range(1, 70)
    ]


def _random_captures(rng, sites):
    capture_ids, rows = count(1), []

    def add_captures(make_html, statuses=STATUSES, **overrides):
        for _ in range(rng.choice([1, 1, 1, 1, 2, 7])):
            fetched_at = time_at(
                seconds=rng.randrange(150) * 300 + rng.choice([0, 0, 0, 0.000001, 17.5])
            )
            stored_at = fetched_at + rng.choice([0, 1, 1.0003, 50]) * (
                time_at(hours=1) - time_at()
            )
            row = make_capture(
                next(capture_ids),
                make_html(),
                status=rng.choice(statuses),
                fetched_at=fetched_at,
                stored_at=stored_at,
            )
            rows.append({**row, **overrides})

    for module_index, module in enumerate([*LAYOUTS, "Platform"]):
        for run_id, site_no in ((1, 1), (1, 2), (2, 2), (2, 3), (3, 2), (3, 3)):
            site_id = 3 * module_index + site_no
            listing = {
                "module": module,
                "run_id": run_id,
                "site_id": site_id,
                "store": rng.choice(STORES[:4]),
            }
            if module == "hardware":
                _crawl_menu(rng, add_captures, listing)
            always_fails = module in ("fashion", "office", "audio") and site_id % 3 == 1
            statuses = (
                [None, None, None, 503]
                if always_fails
                else [200] if run_id == 3 else STATUSES
            )
            for page_no in (
                range(12) if always_fails else rng.sample([0, 1, 1, 2, 3, 4], 5)
            ):
                url = f"https://s.example/{rng.choice([page_no, page_no, 'sale', 'moda-mujer'])}"
                add_captures(
                    lambda: _random_listing_page(rng, module, url),
                    statuses,
                    page_no=page_no,
                    url=url,
                    **listing,
                )
    return rows


def _crawl_menu(rng, add_captures, listing):
    def make_menu_html():
        entries = [
            '<a href="/0">A &amp; B</a>',
            "<a>none</a>",
            "",
            *(f"<A HREF=/{n}> {n} </A>" for n in range(7)),
        ]
        groups = (
            rng.choice(["", '<div class="flyout-header"> H </div>'])
            + "".join(
                f'<li class="x service-item">{entry}</li>'
                for entry in rng.choices(entries, k=4)
            )
            for _ in range(4)
        )
        return "".join(
            f'<div class="flyout-container">{group}</div>' for group in groups
        )

    def make_pager_html():
        labels = rng.sample(
            ["", "…", "0", "2", "\xa03 ", "004", "10", "1234567", "-1", "٣"],
            rng.randrange(4),
        )
        return "".join(
            f'<button class="pager-button">{label}</button>' for label in labels
        )

    statuses = STATUSES + [200] * 25
    add_captures(
        make_menu_html,
        statuses,
        kind="home",
        page_no=0,
        url="https://s.example/",
        **listing,
    )
    for base_url in (f"https://s.example/{n}" for n in range(6)):
        add_captures(
            make_pager_html,
            statuses,
            kind="landing",
            page_no=0,
            url=base_url,
            **listing,
        )
        for page_no in range(5):
            url = f"{base_url}?currentpage={rng.choice([page_no] * 9 + [1])}&sortBy=variant.name%2Casc"
            add_captures(
                lambda: _random_listing_page(rng, "hardware", url),
                statuses,
                page_no=page_no,
                url=url,
                **listing,
            )


def _random_price(rng, currency_symbols=MARKS):
    return (
        rng.choice(JUNK)
        if rng.random() < 0.08
        else rng.choice(currency_symbols) + rng.choice(AMOUNTS)
    )


def _random_field_text(rng, module, field, currency_symbols):
    if field == "name":
        return rng.choice(
            ["Mesa", "Mesa", "Silla & <co>", "\r\n  Me sa\nCL\n\t\t\t\t\t", ""]
        )
    if field == "box":
        words = {
            "bazaar": ["Precio habitual", "Precio de oferta", "De"],
            "fashion": [
                "De",
                "Para",
                "O",
                "12 x de",
                "6 x de $ 9.5",
                "3 x de 4 sin interés",
                "1234 x de 5",
            ],
        }.get(module, ["\n"])
        return " ".join(
            rng.choice([_random_price(rng, currency_symbols), rng.choice(words)])
            for _ in range(rng.randrange(6))
        )
    choices = {
        "link": ["/p?a=1&b=2", "/q", ""],
        "symbol": ["$", "$", "USD", "UYU", "$U", "$USD", " $", ""],
        "agency": ["logo-1", "logo-2", "logo-9", ""],
        "vendor": ["Sur", ""],
        "heading": ["A solo\n $ 1.299", "A solo U$S\xa025 hoy", "A solo $", "Plan"],
        "plan": ["Por $ al mes desde 1.500 final", "Por $ 3"],
    }
    return (
        rng.choice(choices[field])
        if field in choices
        else _random_price(rng, currency_symbols)
    )


def _get_or_create_element(node, path):
    """Return the element at ``path`` under ``node``, creating any missing elements along the path."""
    for step in STEP_PATTERN.finditer(path):
        tag, exact_class, class_token, attribute, value, nth = step.groups()
        while len(node.all(step[0])) < int(nth or 1):
            required_attribute = (
                ("class", exact_class or f"wide {class_token}")
                if exact_class or class_token
                else (attribute or "id", value or "x")
            )
            node.children.append(Node(tag, [required_attribute]))
        node = node.all(step[0])[int(nth or 1) - 1]
    return node


def _random_listing_page(rng, module, url):
    if rng.random() < 0.06:
        return rng.choice([None, "", '{"error": 503}'])
    container_selector, card_selector, field_selectors = layout(module.lower(), url)
    page = Node("html")
    if rng.random() < 0.9:
        title = rng.choice(["Todo"] * 7 + ["", "Error 404 - No se encontró la página"])
        _get_or_create_element(page, "h1.page-heading").children.append(title)
    container = _get_or_create_element(page, container_selector)
    for _ in range(rng.choice([0, 1, 1, 5, 9, 14])):
        card = _get_or_create_element(Node("div"), card_selector)
        currency_symbols = [rng.choice(MARKS + ["", "$"] * 4)]
        for field, selector in field_selectors.items():
            if rng.random() < (0.5 if field in ("old", "sale") else 0.93):
                path, _, attribute = rng.choice(selector.split("|")).partition("@")
                element = _get_or_create_element(card, path)
                text = _random_field_text(rng, module, field, currency_symbols)
                (
                    element.attributes.update({attribute: text})
                    if attribute
                    else element.children.append(text)
                )
        rng.choice([container] * 9 + [page]).children.append(card)
    html = _render(rng, page)
    should_truncate = rng.random() < 0.05 and html.endswith("l>")
    return (
        html[: html.index("</", rng.randrange(len(html) // 2 + 1))]
        if should_truncate
        else html
    )


def _render(rng, node):
    if isinstance(node, str):
        return escape(node).replace("\xa0", rng.choice(["\xa0", "&nbsp;", "&#160;"]))
    tag = rng.choice([node.tag, node.tag, node.tag.upper()])
    quote = rng.choice("\"'")
    attributes = "".join(
        f" {name}={quote}{escape(value)}{quote}"
        for name, value in node.attributes.items()
    )
    noise = rng.choice(
        [""] * 25 + ["<br>", "<img alt='a>b'/>", "</b>", "<!-- <li><a>x -->"]
    )
    closing_tag = "" if rng.random() < 0.02 else f"</{node.tag}>"
    script = '<script>s = "<li><span>1"</SCRIPT>' if node.tag == "html" else ""
    return f"<{tag}{attributes}>{noise}{''.join(_render(rng, child) for child in node.children)}{script}{closing_tag}"


def _random_raw_card(rng, card_id):
    timestamps = ["02/29/2024 23:59:59"] * 9 + ["03/10/2024 02:30:00"] * 9
    timestamps += [
        "02/30/2024 10:00:00",
        "2/9/2024 10:00:00",
        "03/01/2024 24:00:00",
        "03/01/2024 10:00:00\n",
        "",
        None,
    ]
    return {
        "card_id": card_id,
        "run_id": rng.choice([29, 30]),
        "site_id": rng.choice([1, 2, 3, 6, 99]),
        "module": rng.choice(
            ["platform", "platform", "bags", "office", "deals", "unruled"]
        ),
        "store": rng.choice(STORES[:3]),
        "page_no": rng.randrange(2),
        "pos": rng.randrange(2),
        "name_raw": rng.choice(["Mesa", "Me\nsa", "Silla", "", None]),
        "href_raw": rng.choice(["/a", "/b", "", None]),
        "price_raw": rng.choice(
            [
                _random_price(rng, ["", "$"]),
                _random_price(rng),
                _random_price(rng, [""]) + rng.choice(["", ",-"]),
                None,
            ]
        ),
        "list_raw": rng.choice([None, None, _random_price(rng, [""])]),
        "currency_raw": rng.choice([None, *MARKS]),
        "captured_text": rng.choice(timestamps),
    }


def _random_rule(rng, module):
    def make_steps(*pairs):
        pairs = [*pairs, ("", "x"), (None, "x"), ("1", None)]
        return rng.sample(
            [
                None,
                *(
                    {"find": search, "put": replacement}
                    for search, replacement in pairs
                ),
            ],
            len(pairs),
        )

    return {
        "module": module,
        "name_steps": make_steps(("\n", ""), ("Mesa", "Silla")),
        "price_steps": make_steps((".", ""), (",", "."), ("$", ""), ("USD", "")),
        "currency_marks": make_steps(
            ("$", "$"), ("U$S", "U$S"), ("USD", "U$S"), ("UYU", "none")
        ),
        "default_currency": None if module == "bags" else "$",
    }


def _attempt(rng, attempt_id):
    started_at = time_at(minutes=rng.randrange(3))
    return {
        "attempt_id": attempt_id,
        "run_id": rng.randrange(4),
        "module": "bags",
        "store": rng.choice(STORES),
        "attempt": rng.randrange(1, 7),
        "started_at": started_at,
        "ended_at": rng.choice([None, time_at(minutes=3.25)]),
        "error_text": rng.choice(
            [None, "", "Timeout\r\n  at page 3", "\nlate", "Refused"]
        ),
    }


def _export(rng, file_id):
    def make_csv_row():
        cells = [
            rng.choice(["7"] * 12 + ["007", "", "-1", "1" * 19, " 1"]),
            rng.choice(["Casa", "Casa", '"casa"', ""]),
            rng.choice(
                ["Mesa roble", "Mesa roble", '"a, ""b""\r\nc"', ' 43" ', "a\rb", '""']
            ),
            rng.choice(["100.0"] * 9 + ["", " 80 ", '"99,5"', "99,5", "1e3", " "]),
            rng.choice(["100.0", ""]),
            rng.choice(["$", "U$S", ""]),
            rng.choice([""] * 9 + ["12", "1.0"]),
            "0.0",
            "",
            rng.choice(["", '""', "https://shop.example/1"]),
            rng.choice(
                ["2024-01-29 12:00:00"] * 9
                + ["2024-03-10 02:30:00", "2023-02-29 00:00:00", "2024-01-29", ""]
            ),
        ]
        return rng.choice([",".join(cells)] * 12 + ["", " "])

    line_ending = rng.choice(["\n", "\r\n"])
    text = (
        line_ending.join(
            [
                "\N{BYTE ORDER MARK},store,product",
                *(make_csv_row() for _ in range(rng.randrange(20))),
            ]
        )
        + line_ending
    )
    text = rng.choice(
        [
            text,
            text,
            text,
            text.rstrip(),
            text[: rng.randrange(len(text))],
            text + '8,"cut\noff',
            None,
        ]
    )
    return {
        "file_id": file_id,
        "file_name": "Casa_01292024.csv",
        "written_at": time_at(),
        "csv_text": text,
    }


def _random_web_page(rng, page_id):
    links = [
        'href="/a#top"',
        "HREF=/A?x=1&amp;y",
        "href='/a'",
        'href="//cdn.example"',
        'href="b"',
        "name=x",
        "href=/#",
    ]
    anchors = [
        "".join(f"<a {link}>x</a>" for link in rng.sample(links, 2)) for _ in range(4)
    ]
    html = (
        "<NAV>{}<nav>{}</nav><!-- {} -->".format(*anchors)
        + rng.choice(["</nav>", ""])
        + anchors[3]
    )
    urls = [
        "https://One.example/x",
        "HTTP://one.example?q",
        "http://two.example:80#f",
        "ftp://one.example",
        None,
    ]
    return {
        "page_id": page_id,
        "url": rng.choice(urls),
        "html": rng.choice([html] * 9 + [None]),
    }
