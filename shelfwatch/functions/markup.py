"""Lenient HTML parser and element selectors. Runs on executors and never raises on malformed markup.

An end tag closes the nearest open element with the same name, along with any open descendants;
unmatched end tags are ignored. Void elements have no content, and self-closing syntax such as
``<div/>`` has no effect on other elements. Comments and scripts contribute neither elements nor
text, and any elements still open are closed at the end of the page.

No DOM tree is built. A single regex split indexes the tags: an element is identified by the index
of its start tag, and its descendants are the indices up to the tag that closes it. Attributes and
entities are decoded lazily, only when a rule needs them.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from html import unescape
from html.entities import html5
from typing import NamedTuple

DOCUMENT_ROOT = -1

# Elements that cannot have content, per the HTML standard.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_TAG_BODY = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"?+|'[^']*+'?+|)[^>=]*+)*+"""
_MARKUP = re.compile(
    rf"""<(?: [sS](?i:cript)(?=[\s/>]){_TAG_BODY}>(?:[^<]++|<(?!/(?i:script)[\s/>]))*+
            | (/?[a-zA-Z][^\s/>]*+)({_TAG_BODY})>
            | !--.*?(?:-->|\Z)
            | /?[a-zA-Z].*
            | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY = re.compile(r"&(#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[A-Za-z0-9]+[;=]?)")
_NUMERIC_ENTITY = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# Pages repeat the same few start tags, so parsed attributes are cached across pages.
# Long tags, such as inline images, are not cached: a few thousand of them would take gigabytes.
_ATTRIBUTE_CACHE: dict[str, dict[str, str]] = {}
_MAX_ATTRIBUTE_CACHE_SIZE = 4096
_MAX_CACHE_KEY_LENGTH = 1024


class SelectorStep(NamedTuple):
    """Selects the ``nth`` descendant matching a tag name and, optionally, a class or an attribute.

    A single-word ``css_class`` matches any token of the class attribute; a multi-word one must
    match it exactly. ``attribute`` must equal ``value``, or just be present if ``value`` is None.
    ``class_attribute`` supports shops that store their classes in a different attribute.
    """

    tag: str
    css_class: str | None = None
    attribute: str | None = None
    value: str | None = None
    nth: int = 1
    class_attribute: str = "class"

    def accepts(self, attributes: dict[str, str]) -> bool:
        if self.css_class is not None:
            classes = attributes.get(self.class_attribute, "")
            if classes != self.css_class and self.css_class not in classes.split():
                return False
        if self.attribute is None:
            return True
        return self.attribute in attributes and self.value in (
            None,
            attributes[self.attribute],
        )


class FieldSelector(NamedTuple):
    """Selects the text or an attribute of the element at ``path``, trying ``fallback`` if it is missing."""

    path: tuple[SelectorStep, ...]
    attribute: str | None = None
    fallback: FieldSelector | None = None


def _decode_entities(text: str) -> str:
    """Decode HTML entities. Numeric references are truncated first, because ``int`` rejects thousands of digits."""
    return unescape(_NUMERIC_ENTITY.sub(r"&#\1", text))


def _parse_attributes(tag_body: str) -> dict[str, str]:
    """Parse a tag's attributes, decoding entities but preserving query strings such as '?a=1&copy=2'."""
    attributes = {
        name.lower(): double_quoted or single_quoted or unquoted
        for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(tag_body)
    }
    if "&" in tag_body:
        for name, value in attributes.items():
            attributes[name] = _ENTITY.sub(
                lambda m: (
                    _decode_entities(m[0]) if m[1][0] == "#" or m[1] in html5 else m[0]
                ),
                value,
            )
    if len(tag_body) <= _MAX_CACHE_KEY_LENGTH:
        if len(_ATTRIBUTE_CACHE) >= _MAX_ATTRIBUTE_CACHE_SIZE:
            _ATTRIBUTE_CACHE.clear()
        _ATTRIBUTE_CACHE[tag_body] = attributes
    return attributes


class HtmlPage:
    """A parsed page whose elements are addressed by index; ``DOCUMENT_ROOT`` is the ancestor of all of them."""

    def __init__(self, html: str | None) -> None:
        parts = _MARKUP.split(html or "")
        names, bodies = parts[1::3], parts[2::3]
        ends = [len(names)] * (len(names) + 1)
        by_tag = defaultdict(list)
        open_by_tag, stack = defaultdict(list), []
        for index, name in enumerate(names):
            if name is None:
                continue
            name = name.lower()
            if name[0] != "/":
                by_tag[name].append(index)
                if name in VOID_ELEMENTS:
                    ends[index] = index
                else:
                    tag_stack = open_by_tag[name]
                    tag_stack.append(index)
                    stack.append(tag_stack)
            elif tag_stack := open_by_tag[name[1:]]:
                while (inner_tag_stack := stack.pop()) is not tag_stack:
                    ends[inner_tag_stack.pop()] = index
                ends[tag_stack.pop()] = index
        self._texts = parts[0::3]
        self._bodies = bodies
        self._ends = ends
        self._by_tag = by_tag
        self._matches: dict[SelectorStep, list[int]] = {}

    def elements(self) -> list[tuple[int, str, int]]:
        """Return ``(start index, tag name, end index)`` for every element."""
        return [
            (index, tag, self._ends[index])
            for tag, indices in self._by_tag.items()
            for index in indices
        ]

    def attributes(self, element: int) -> dict[str, str]:
        """Return the element's attributes, keyed by lowercase name."""
        tag_body = self._bodies[element]
        return _ATTRIBUTE_CACHE.get(tag_body) or _parse_attributes(tag_body)

    def text(self, element: int) -> str:
        """Return the element's text content, preserving whitespace."""
        segments = self._texts[element + 1 : self._ends[element] + 1]
        joined = "".join(segments)
        return "".join(map(_decode_entities, segments)) if "&" in joined else joined

    def pieces(self) -> list[str]:
        """Return the text segments before each tag and after the last one.

        An element's segments run from its start index + 1 through its end index.
        """
        return [
            _decode_entities(segment) if "&" in segment else segment
            for segment in self._texts
        ]

    def find_all(self, step: SelectorStep, within: int = DOCUMENT_ROOT) -> list[int]:
        """Return all descendants matching ``step``, including nested matches, in document order."""
        matches = self._matching(step)
        return matches[
            bisect_right(matches, within) : bisect_left(matches, self._ends[within])
        ]

    def find(
        self, path: tuple[SelectorStep, ...], within: int = DOCUMENT_ROOT
    ) -> int | None:
        """Resolve ``path`` without backtracking: each step searches only within the previous step's match."""
        return self._follow(path, [within])[0]

    def read(self, field: FieldSelector, within: int = DOCUMENT_ROOT) -> str | None:
        """Return the field's value, or None if its element or attribute is missing."""
        return self.read_each(field, [within])[0]

    def read_each(self, field: FieldSelector, elements: list[int]) -> list[str | None]:
        """Return the field's value within each of ``elements``; see ``read``."""
        matches = self._follow(field.path, elements)
        attribute = field.attribute
        if attribute is None:
            values = [None if e is None else self.text(e) for e in matches]
        else:
            values = [
                None if e is None else self.attributes(e).get(attribute)
                for e in matches
            ]
        if field.fallback:
            return [
                self.read(field.fallback, e) if value is None else value
                for e, value in zip(elements, values)
            ]
        return values

    def _follow(
        self, path: tuple[SelectorStep, ...], elements: list[int | None]
    ) -> list[int | None]:
        ends = self._ends
        for step in path:
            matches, offset = self._matching(step), step.nth - 1
            elements = [
                (
                    descendant
                    if e is not None
                    and (descendant := matches[bisect_right(matches, e) + offset])
                    < ends[e]
                    else None
                )
                for e in elements
            ]
        return elements

    def _matching(self, step: SelectorStep) -> list[int]:
        """Return the elements matching ``step``, padded with ``nth`` sentinel indices past the last tag."""
        matches = self._matches.get(step)
        if matches is None:
            matches = self._by_tag.get(step.tag, [])
            if step.css_class or step.attribute:
                substring = step.css_class or step.value or ""
                bodies = self._bodies
                candidates = [
                    e for e in matches if substring in bodies[e] or "&" in bodies[e]
                ]
                matches = [e for e in candidates if step.accepts(self.attributes(e))]
            matches = self._matches[step] = (
                matches + [self._ends[DOCUMENT_ROOT]] * step.nth
            )
        return matches
