"""Parser for the selector syntax used in rules.

    li.product             an ``li`` whose class attribute contains the token ``product``
    li."item sale"         an ``li`` whose class attribute is exactly ``item sale``
    div[data-disp=1]       a ``div`` with this attribute value, optionally quoted; ``[data-disp]`` matches any value
    div.box span#2         the second ``span`` in the first ``div.box``
    h3 a@href              an attribute instead of the text; ``@href`` alone reads it from the card itself
    span.sale | span.price the first alternative that matches

An empty selector selects the card or page itself. Quoted strings use JSON escaping.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping

from shelfwatch.functions.markup import FieldSelector, SelectorStep

_NAME_PATTERN = r"[A-Za-z][\w:-]*+"
_QUOTED_PATTERN = r'"(?:[^"\\]|\\.)*+"'
_STEP_PATTERN = re.compile(
    rf"""\s*+(?P<tag>{_NAME_PATTERN})
         (?:\.(?P<css_class>[\w-]++|{_QUOTED_PATTERN}))?
         (?:\[(?P<attribute>{_NAME_PATTERN})(?:=(?P<value>{_QUOTED_PATTERN}|[^\]"]*+))?\])?
         (?:\#(?P<nth>[1-9][0-9]{{0,3}}))?
         (?![^\s@|])""",
    re.VERBOSE,
)
_SUFFIX_PATTERN = re.compile(
    rf"\s*+(?:@(?P<attribute>{_NAME_PATTERN}))?\s*+(?:\|\s*+(?P<fallback>.+))?",
    re.DOTALL,
)


def parse_field(
    selector: str, renames: Mapping[str, str] | None = None
) -> FieldSelector:
    """Parse a field selector. Invalid syntax raises a ``ValueError`` that shows where parsing failed.

    ``renames`` applies to the attributes that the steps match on, but not to the attribute being extracted.
    """
    steps, pos = [], 0
    while match := _STEP_PATTERN.match(selector, pos):
        steps.append(_build_step(match, renames or {}))
        pos = match.end()
    if not (suffix := _SUFFIX_PATTERN.fullmatch(selector, pos)):
        raise ValueError(
            f"the selector {selector!r} can't be read from {selector[pos:].strip()!r} on"
        )
    attribute = suffix["attribute"]
    fallback = suffix["fallback"]
    return FieldSelector(
        tuple(steps),
        attribute and attribute.lower(),
        fallback and parse_field(fallback, renames),
    )


def parse_path(
    selector: str, renames: Mapping[str, str] | None = None
) -> tuple[SelectorStep, ...]:
    """Parse an element selector into its steps."""
    field = parse_field(selector, renames)
    if field.attribute or field.fallback:
        raise ValueError(
            f"the selector {selector!r} must lead to an element, without @ or |"
        )
    return field.path


def parse_step(selector: str, renames: Mapping[str, str] | None = None) -> SelectorStep:
    """Parse a single-step selector used to find all matching elements."""
    path = parse_path(selector, renames)
    if len(path) != 1 or path[0].nth != 1:
        raise ValueError(f"the selector {selector!r} must be a single step, without #")
    return path[0]


def _build_step(match: re.Match, renames: Mapping[str, str]) -> SelectorStep:
    def resolve_attr(attribute: str | None) -> str | None:
        return attribute and renames.get(attribute.lower(), attribute).lower()

    css_class, value = (
        json.loads(v) if v and v[0] == '"' else v
        for v in match.group("css_class", "value")
    )
    nth = int(match["nth"] or 1)
    return SelectorStep(
        match["tag"].lower(),
        css_class,
        resolve_attr(match["attribute"]),
        value,
        nth,
        resolve_attr("class"),
    )
