"""Resolve the CSS properties that affect visible text, from ``style`` attributes and embedded style sheets.

A rule is unconditional (``certain``) if its selector has only a tag name, classes and an id, and it is outside any
media query. Other rules depend on the device, user interaction or surrounding elements. They never hide an element,
but can override a rule that would, so ambiguous text is kept. External style sheets are not fetched.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from flawlake.llm.html_tree import Element

_HIDING_VALUES = frozenset("collapse hidden none".split())
# Pages only hide these elements temporarily, until a script reveals them.
_ROOT_TAGS = frozenset("body html".split())

_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*+:\s*+([a-z-]++)(\s*+!\s*+important)?"
)
_COMMENT_OR_STRING = re.compile(
    r"""/\*.*?(?:\*/|\Z)|<!--|-->|"[^"\n]*+"?|'[^'\n]*+'?""", re.DOTALL
)
_UP_TO_BRACE = re.compile(r"([^{}]*+)([{}]|\Z)")
_COMBINATOR = re.compile(r"[\s>+~]++")
_FEATURE = re.compile(r"[.#]?(?:[\w-]|\\.)++")
_COMPOUND = re.compile(rf"\*?(?:{_FEATURE.pattern})*+")


class _Declaration(NamedTuple):
    """A CSS property declaration. Declarations sort in cascade order, so the last takes precedence."""

    important: bool
    inline: bool
    specificity: tuple[int, ...]
    position: tuple[int, int]
    name: str
    value: str
    certain: bool


# Maps a selector's required features to its highest-precedence declarations, keyed by (property, certain).
_Rules = dict[frozenset[str], dict[tuple[str, bool], _Declaration]]


def apply_styles(root: Element) -> None:
    """Set ``style`` on every element in the tree that has a matching declaration."""
    elements = list(_iter_elements(root))
    index = _build_rule_index(
        element for element in elements if element.name == "style"
    )
    for element in elements:
        declarations = (
            list(_match_declarations(element, index))
            if index and element.name not in _ROOT_TAGS
            else []
        )
        if "style" in element.attributes:
            declarations += _parse_declarations(element.attributes["style"], rule=0)
        if declarations:
            element.style = _cascade(declarations)


def _iter_elements(root: Element) -> Iterator[Element]:
    """Yield all descendant elements in document order, skipping inert template content."""
    stack = root.children[::-1]
    while stack:
        if not isinstance(node := stack.pop(), str):
            yield node
            stack += node.children[::-1] if node.name != "template" else ()


def _parse_declarations(text: str, rule: int) -> list[_Declaration]:
    """Parse the declarations in a ``style`` attribute or rule body, without selector information."""
    return [
        _Declaration(bool(important), True, (), (rule, position), name, value, True)
        for position, (name, value, important) in enumerate(
            _DECLARATION.findall(text.lower())
        )
    ]


def _blocks(sheet: Element) -> Iterator[tuple[str, str, bool]]:
    """Yield each rule's selector text, its declaration text, and whether it applies without further conditions."""
    media_matches = sheet.attributes.get("media", "").strip().lower() in (
        "",
        "all",
        "screen",
    )
    open_blocks = []
    for text, brace in _UP_TO_BRACE.findall(
        _COMMENT_OR_STRING.sub("", "".join(sheet.children))
    ):
        if brace == "{":
            open_blocks.append(text.rpartition(";")[2])
        elif open_blocks:
            selectors = open_blocks.pop()
            yield selectors, text, media_matches and not open_blocks and "(" not in selectors


def _build_rule_index(sheets: Iterable[Element]) -> dict[str, _Rules]:
    """Index rules by their last selector feature, so each element is checked only against candidate rules."""
    index: dict[str, _Rules] = defaultdict(dict)
    for rule, (selectors, text, unconditional) in enumerate(
        block for sheet in sheets for block in _blocks(sheet)
    ):
        by_property = {
            declaration.name: declaration
            for declaration in sorted(_parse_declarations(text, rule))
        }
        for selector in map(str.strip, selectors.split(",")) if by_property else ():
            subject = _COMPOUND.match(_COMBINATOR.split(selector)[-1])[0]
            features = _parse_selector_features(subject)
            specificity = (
                selector.count("#"),
                sum(map(selector.count, ".:[")),
                len(_FEATURE.findall(selector)),
            )
            certain = unconditional and subject == selector != ""
            bucket = index[features[-1] if features else "*"].setdefault(
                frozenset(features), {}
            )
            for name, declaration in by_property.items():
                candidate = declaration._replace(
                    inline=False, specificity=specificity, certain=certain
                )
                if certain or candidate.value not in _HIDING_VALUES:
                    bucket[name, certain] = max(
                        candidate, bucket.get((name, certain), candidate)
                    )
    return index


def _parse_selector_features(compound: str) -> list[str]:
    """Return the tag name, classes and id that a compound selector requires. Only the tag name is case-insensitive."""
    return [
        part.replace("\\", "") if part[0] in ".#" else part.lower()
        for part in _FEATURE.findall(compound)
    ]


def _match_declarations(
    element: Element, index: dict[str, _Rules]
) -> Iterator[_Declaration]:
    classes = (f".{name}" for name in element.attributes.get("class", "").split())
    features = {"*", element.name, f"#{element.attributes.get('id', '')}", *classes}
    for feature in features:
        for required_features, declarations in index.get(feature, {}).items():
            if required_features <= features:
                yield from declarations.values()


def _cascade(declarations: list[_Declaration]) -> dict[str, str]:
    style = {}
    for declaration in sorted(declarations):
        if declaration.certain:
            style[declaration.name] = declaration.value
        elif style.get(declaration.name) in _HIDING_VALUES:
            del style[declaration.name]
    return style
