"""Pure-Python reference implementation of the discovery and snapshot jobs, operating on lists of rows."""

import re
from collections import Counter
from functools import cache

from tests.slow_pages import LAYOUTS, extract_cards, parse
from tests.support import group_rows, load, select_keys

RETRYABLE_STATUSES = {
    None,
    400,
    401,
    403,
    404,
    406,
    408,
    429,
    451,
    500,
    502,
    503,
    504,
    522,
    524,
}
FAIL_FAST_MODULES = "appliances bazaar electronics furniture gadgets leather office rewards vintage".split()
LINK_PREFIX_MODULES = "bags electronics hardware phones travel".split()

# Substrings that each module removes from product names.
NAME_EDITS = {
    "appliances": ["\n\t\t\t", "\t\t"],
    "boutique": ["\r\n", "\n", "  "],
    "furniture": ["\nCL", "\n"],
    "leather": ["\r\n", " "],
    **dict.fromkeys(["deals", "mall", "menswear", "rewards"], ["\n"]),
}

# Substrings that each module removes from prices; 'x>y' replaces x with y instead.
PRICE_EDITS = {
    "appliances": ["USD", "$", "."],
    "audio": [",", "u$s"],
    "boutique": ["UYU", "."],
    "deals": ["U$S", "$", ",", "."],
    "leather": ["$", "USD", ".", ","],
    "menswear": [",", "$"],
    "office": ["\n", ".", ",>.", "$", "US"],
    "platform": [".", ",>."],
    "rewards": ["U$S", "$", ".", ",>."],
    "telecom": ["."],
    "travel": ["USD", "$"],
    "vintage": ["$U\xa0", "."],
    **dict.fromkeys(["bags", "furniture", "linens", "phones"], ["$", "."]),
}

# Symbol that each module looks for in the price text to detect pesos or dollars; defaults to '$' (pesos).
CURRENCY_MARKS = {"boutique": "UYU", "mall": "$U", "vintage": "$U"}
DOLLAR_MARKS = {"appliances": "USD", "deals": "U$S", "rewards": "U$S", "travel": "USD"}


def apply_edits(text, edits):
    for edit in edits:
        old, _, new = edit.partition(">")
        text = text.replace(old, new)
    return text


def number(text):
    if not re.fullmatch(r"[+-]?[0-9]*\.?[0-9]*", text.strip()):
        raise ValueError(text)
    return float(text)


def nth(text, position):
    return "".join(text.split()[position - 1 : position])


def extract_price_texts(module, card):
    """Return a card's price, list price and currency as text. Raises KeyError if a required field is missing."""
    if module == "telecom":
        if "A solo" in card["heading"]:
            phrase = apply_edits(card["heading"], ["A solo", "\n"])
            return nth(phrase, 2), nth(phrase, 2), nth(phrase, 1)
        return nth(card["plan"], 6), nth(card["plan"], 6), nth(card["plan"], 2)
    if module == "menswear":
        return card.get("price"), card.get("price"), card.get("symbol")
    if module in ("electronics", "gadgets", "fashion") and not card.keys() & {
        "price",
        "old",
        "box",
    }:
        return "0", "0", ""

    discount_field = {
        "appliances": "old",
        "office": "old",
        "audio": "sale",
        "deals": "sale",
    }.get(module)
    if discount_field:
        price, list_price = (
            (card["sale"], card["old"])
            if discount_field in card
            else (card["price"], card["price"])
        )
    elif module in ("bazaar", "fashion", "mall"):
        price = list_price = card["box"]
    else:
        price, list_price = card["price"], (
            card["old"] if module == "rewards" else card.get("old", card["price"])
        )
    is_pesos = (
        DOLLAR_MARKS[module] not in price
        if module in DOLLAR_MARKS
        else CURRENCY_MARKS.get(module, "$") in price
    )
    currency = "$" if is_pesos else "U$S"

    match module:
        case "platform":
            currency = apply_edits(card["symbol"], ["USD>U$S", "UYU>$"])
        case "electronics":
            currency = apply_edits(card["symbol"], ["$U>$", "USD>U$S"])
        case "gadgets":
            currency = apply_edits(card["symbol"], ["USD>U$S", "$U>$"])
        case "audio":
            price, list_price, currency = (
                (price, list_price, "U$S") if "u$s" in price else ("0", "0", "NA")
            )
        case "nursery":
            price, currency = apply_edits(price, [".00", ".", ",>."]), (
                "$" if card["symbol"] == "$" else "U$S"
            )
            list_price = (
                apply_edits(list_price, [".00", ".", ",>.", "$"])
                if "old" in card
                else price
            )
        case "furniture":
            list_price = apply_edits(list_price, ["$", ".", "\n", " "]) or price
        case "hardware":
            symbol = next((symbol for symbol in ("$", "USD ") if symbol in price), None)
            price = apply_edits(price, [".", symbol]) if symbol else ""
            list_price = (
                apply_edits(list_price, [".", "$", "USD"]) if "old" in card else price
            )
        case "bazaar":
            box = apply_edits(
                price,
                ["Precio habitual", "De", ".", "Precio de oferta> ", "$> ", ",>."],
            )
            price, list_price = nth(box, 2 if "old" in card else 1), nth(box, 1)
        case "fashion":
            box = apply_edits(price, ["$", "12 x de", "sin interés", "De", "Para", "O"])
            price, list_price = nth(
                box, {2: 1, 5: 1, 3: 2, 6: 2}.get(len(box.split()), 999)
            ), nth(box, 1)
        case "mall":
            box = apply_edits(price, ["\n", ".", ",>.", "USD", "$U"])
            price, list_price = (
                nth(box, n)
                for n in {2: (2, 1), 3: (3, 3)}.get(len(box.split()), (1, 1))
            )
    return price, list_price, currency


def parse_card(module, fields, prefix):
    """Parse a card into (offer, agency). Raises KeyError for a missing field, else ValueError for an invalid number."""
    card = {name: value for name, value in fields.items() if value is not None}
    if module in ("electronics", "gadgets"):
        card.setdefault("name", "No name given")
    product = apply_edits(card["name"], NAME_EDITS.get(module, [])) + (
        " " + card["vendor"] if "vendor" in fields else ""
    )
    url, agency = (
        card[name] if name in fields else None for name in ("link", "agency")
    )
    if module in LINK_PREFIX_MODULES:
        url = None if prefix is None else prefix + url
    *amounts, currency = extract_price_texts(module, card)
    price, list_price = (
        None if text is None else number(apply_edits(text, PRICE_EDITS.get(module, [])))
        for text in amounts
    )
    list_price = price if module == "deals" and list_price == 1_000_000 else list_price
    offer = {
        "product": product,
        "price": price,
        "price_no_discount": list_price,
        "price_currency": currency,
        "url": url,
    }
    return offer, agency


def get_latest_capture(captures):
    return max(
        captures, key=lambda capture: (capture["fetched_at"], capture["capture_id"])
    )


def finals(captures):
    captures_by_page = group_rows(
        captures, "run_id", "module", "site_id", "kind", "page_no", "url"
    )
    return [
        get_latest_capture(page_captures) for page_captures in captures_by_page.values()
    ]


class ReferenceRun:
    """Expected job outputs for the captures in one data directory."""

    def __init__(self, data_dir):
        self.captures = load(data_dir, "page_captures")
        self.prefixes = {
            site["site_id"]: site["link_prefix"]
            for site in load(data_dir, "site_catalog")
        }
        self.labels = {
            label["style_label"]: label["store_name"]
            for label in load(data_dir, "store_labels")
        }
        self.pages = [
            page
            for page in finals(self.captures)
            if page["kind"] == "list" and page["module"] in LAYOUTS
        ]
        for page in self.pages:
            page["cards"] = extract_cards(page)
        self.menu_links = []
        self.subcategories = []
        self.frontier = []
        self._discover()
        self.accepted, self.quarantine = [], []
        for page, entry in self._counted_pages():
            self.read_page(page, entry)

    def _discover(self):
        hardware_captures = [
            capture for capture in self.captures if capture["module"] == "hardware"
        ]
        by_url = group_rows(hardware_captures, "run_id", "site_id", "kind", "url")
        for (run_id, site_id, kind), captures in group_rows(
            hardware_captures, "run_id", "site_id", "kind"
        ).items():
            if (
                kind != "home"
                or get_latest_capture(captures)["status"] != 200
                or self.prefixes.get(site_id) is None
            ):
                continue
            for group_no, group in enumerate(
                parse(get_latest_capture(captures)["html"]).all("div.flyout-container"),
                1,
            ):
                group_failed = False
                for entry_no, entry in enumerate(group.all("li.service-item"), 1):
                    if entry.field("a@href") is None:
                        continue
                    url = self.prefixes[site_id] + entry.field("a@href")
                    key = {
                        "run_id": run_id,
                        "site_id": site_id,
                        "group_no": group_no,
                        "entry_no": entry_no,
                    }
                    names = {
                        "group_name": group.field("div.flyout-header"),
                        "entry_name": entry.field("a"),
                    }
                    verdict, last_page = self._judge_landing(
                        by_url[run_id, site_id, "landing", url]
                    )
                    if group_failed:
                        verdict, last_page = "cut", None
                    group_failed = verdict in ("cut", "failed")
                    self.menu_links.append({**key, **names, "url": url})
                    self.subcategories.append(
                        {**key, "url": url, "verdict": verdict, "last_page": last_page}
                    )
                    for page_no in range(1, (last_page or 0) + 1):
                        page_url = (
                            f"{url}?currentpage={page_no}&sortBy=variant.name%2Casc"
                        )
                        captured = any(
                            c["page_no"] == page_no
                            for c in by_url[run_id, site_id, "list", page_url]
                        )
                        self.frontier.append(
                            {
                                **key,
                                "page_no": page_no,
                                "url": page_url,
                                "captured": captured,
                            }
                        )

    @staticmethod
    def _judge_landing(captures):
        if not captures:
            return "missing", None
        if get_latest_capture(captures)["status"] != 200:
            return "failed", None
        texts = [
            button.text().strip()
            for button in parse(get_latest_capture(captures)["html"]).all(
                "button.pager-button"
            )
        ]
        page_numbers = [int(text) for text in texts if re.fullmatch("[0-9]{1,6}", text)]
        return ("paged", max(page_numbers)) if page_numbers else ("one_page", None)

    def _counted_pages(self):
        by_site = group_rows(self.pages, "run_id", "module", "site_id")
        by_store = group_rows(self.pages, "run_id", "module", "store")
        by_page_key = group_rows(
            self.pages, "module", "run_id", "site_id", "page_no", "url"
        )
        entry_by_capture_id = {}
        frontier_by_entry = group_rows(
            self.frontier, "run_id", "site_id", "group_no", "entry_no"
        )
        for (run_id, site_id, *entry), planned_pages in frontier_by_entry.items():
            page_keys = [
                ("hardware", run_id, site_id, row["page_no"], row["url"])
                for row in planned_pages
            ]
            for page in (
                page for page_key in page_keys for page in by_page_key[page_key]
            ):
                if page["status"] != 200:
                    break
                entry_by_capture_id.setdefault(page["capture_id"], entry)

        for page in self.pages:
            module, status = page["module"], page["status"]
            site_pages = by_site[page["run_id"], module, page["site_id"]]
            status_counts = Counter(
                other["status"]
                for other in by_store[page["run_id"], module, page["store"]]
            )
            title = module == "mall" and parse(page["html"]).field("h1.page-heading")
            skip_conditions = (
                module in FAIL_FAST_MODULES
                and any(
                    other["status"] != 200 and other["page_no"] <= page["page_no"]
                    for other in site_pages
                ),
                module in ("audio", "boutique") and status != 200,
                module == "deals" and status in RETRYABLE_STATUSES,
                module == "fashion" and status_counts[None] >= 6,
                module == "nursery" and status_counts.keys() & RETRYABLE_STATUSES,
                module == "hardware" and page["capture_id"] not in entry_by_capture_id,
                title in (None, "Error 404 - No se encontró la página"),
            )
            if not any(skip_conditions):
                yield page, entry_by_capture_id.get(page["capture_id"], [])

    def read_page(self, page, entry):
        source = select_keys(page, "capture_id", "run_id", "module", "store")
        if page["cards"] is None and page["module"] not in ("bags", "deals", "fashion"):
            self.quarantine.append({**source, "pos": 0, "reason": "no_container"})
        for pos, fields in enumerate(page["cards"] or [], 1):
            try:
                offer, agency = parse_card(
                    page["module"], fields, self.prefixes.get(page["site_id"])
                )
            except (KeyError, ValueError) as error:
                reason = (
                    "missing_field" if isinstance(error, KeyError) else "bad_number"
                )
                self.quarantine.append({**source, "pos": pos, "reason": reason})
            else:
                sort_key = (page["site_id"], entry, page["page_no"], page["url"], pos)
                timestamp = page["fetched_at"].replace(microsecond=0)
                self.accepted.append(
                    (
                        sort_key,
                        agency,
                        {**source, "pos": pos, **offer, "timestamp": timestamp},
                    )
                )

    def offers(self, strict=False, across_stores=("platform",)):
        excluded_stores = group_rows(
            self.quarantine if strict else [], "run_id", "module", "store"
        )
        empty_installments = {
            "installments": None,
            "installment_payment": 0.0,
            "installment_currency": "",
        }
        deduplicated = {}
        for _, agency, card in sorted(self.accepted, key=lambda item: item[0]):
            run_id, module, store = store_key = (
                card["run_id"],
                card["module"],
                card["store"],
            )
            scope = (
                run_id,
                module,
                module in across_stores or store,
                module == "travel" and card["url"],
            )
            seller = store if agency is None else self.labels.get(agency, agency)
            if store_key not in excluded_stores:
                dedup_key = (
                    *scope,
                    card["product"],
                    card["price"],
                    card["price_no_discount"],
                )
                deduplicated.setdefault(
                    dedup_key, {**card, **empty_installments, "store": seller}
                )
        return list(deduplicated.values())

    def module_offers(self, module, **options):
        module_rows = (row for row in self.offers(**options) if row["module"] == module)
        return [
            {name: value for name, value in row.items() if name != "module"}
            for row in module_rows
        ]


get_reference_run = cache(ReferenceRun)
