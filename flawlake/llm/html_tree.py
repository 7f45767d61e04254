"""Parse HTML into an element tree, handling implied tags. Any string is accepted as input."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field

# Tag names from the HTML standard, grouped by how they are parsed and laid out.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
CELLS = frozenset("td th".split())
ROW_GROUPS = frozenset("tbody tfoot thead".split())
TABLE_PARTS = CELLS | ROW_GROUPS | {"caption", "colgroup", "tr"}
BLOCKS = (
    HEADINGS
    | LISTS
    | frozenset(
        """address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form
    header hgroup hr legend li listing main nav p plaintext pre search section summary table xmp""".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed frame hr img input keygen link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript plaintext script style textarea title xmp".split()
)
_SCOPE_TAGS = CELLS | frozenset("applet caption marquee object table template".split())
_FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
_TABLE_STRUCTURE_TAGS = ROW_GROUPS | {"colgroup", "table", "tr"}

# Maps a start tag to the open elements it implicitly closes and the boundary elements that stop the search.
_IMPLIED_END_TAGS = {
    "a": ({"a"}, BLOCKS),
    "button": ({"button"}, ()),
    "li": ({"li"}, LISTS),
    "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rb", "rp", "rt"}, {"ruby"})),
}

# These patterns never backtrack, so even malformed markup is parsed in linear time.
_MARKUP = re.compile(
    r"""<(?: (?P<end>/?) (?P<name>[a-zA-Z][^\s/>]*+)
             (?P<attributes>(?: [^>=]++ | =\s*+(?: "[^"]*+"? | '[^']*+'? | [^\s>]*+ ) )*+) (?P<closed>>?)
           | !--(?: -?> | .*?(?: --!?> | \Z ) )
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?""", re.ASCII
)
_RAW_TEXT_ENDS = {
    name: re.compile(rf"</{name}[\s/>]|\Z", re.ASCII | re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}
_LONG_NUMERIC_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*+([0-9]{0,8})[0-9]*+")


@dataclass(eq=False, repr=False)
class Element:
    """An HTML element with its child elements and text nodes. ``style`` is populated by ``html_styles``."""

    name: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)
    style: dict[str, str] = field(default_factory=dict)


def build_tree(page: str) -> Element:
    """Parse a page and return its root element. Comments, declarations and a truncated final tag are dropped."""
    page = (
        page.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    builder, position = _TreeBuilder(), 0
    while match := _MARKUP.search(page, position):
        builder.add_text(_unescape(page[position : match.start()]))
        position = match.end()
        if not match["closed"]:
            continue
        tag = match["name"].lower()
        if match["end"]:
            builder.end(tag)
        elif builder.start(tag, match["attributes"]) and tag in _RAW_TEXT_TAGS:
            text = page[position : _RAW_TEXT_ENDS[tag].search(page, position).start()]
            builder.add_text(_unescape(text) if tag in ("textarea", "title") else text)
            position += len(text)
    builder.add_text(_unescape(page[position:]))
    return builder.root


def _unescape(text: str) -> str:
    """Decode character references. Long numeric ones are shortened first to stay within Python's int parsing limit."""
    return (
        html.unescape(_LONG_NUMERIC_REFERENCE.sub(r"&#0\1", text))
        if "&" in text
        else text
    )


def _parse_attributes(source: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first value of any duplicate name."""
    return {
        name.lower(): "".join(values)
        for name, *values in reversed(_ATTRIBUTE.findall(source))
    }


class _TreeBuilder:
    """Builds the tree from a stack of open elements, indexed by tag name so lookup cost is independent of depth."""

    def __init__(self) -> None:
        self.root = Element("")
        self._open = [self.root]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._blocks, self._scopes = [0], [0]

    def add_text(self, text: str) -> None:
        if text:
            self._open[-1].children.append(text)

    def start(self, tag: str, attributes: str) -> bool:
        """Apply any implied end tags, then add the element. Return whether it is left open."""
        if tag == "head" or (tag in ("html", "body") and self._depths[tag]):
            return False
        if tag in TABLE_PARTS:
            if not self._depths["table"]:
                return False
            self._prepare_table(tag)
        elif tag in _IMPLIED_END_TAGS:
            tags_to_close, boundary_tags = _IMPLIED_END_TAGS[tag]
            if self._nearest(tags_to_close):
                self._end_above(
                    self._nearest(tags_to_close),
                    max(self._scopes[-1], self._nearest(boundary_tags)),
                )
        elif tag == "table" and self._open[-1].name in _TABLE_STRUCTURE_TAGS:
            self.end("table")
        if tag in BLOCKS:
            self._end_above(
                self._nearest(["p"]), max(self._scopes[-1], self._nearest(["button"]))
            )
            if tag in HEADINGS and self._open[-1].name in HEADINGS:
                self._pop_to(len(self._open) - 1)
        self._push(Element(tag, _parse_attributes(attributes) if attributes else {}))
        if tag in _VOID_TAGS or (
            attributes.endswith("/") and self._nearest(["svg", "math"])
        ):
            self._pop_to(len(self._open) - 1)
            return False
        return True

    def end(self, tag: str) -> None:
        """Close the nearest matching element, unless it is outside the current cell (or block, for inline tags)."""
        depth = self._nearest(HEADINGS if tag in HEADINGS else [tag])
        if tag == "br" or (tag == "p" and depth <= self._scopes[-1]):
            if self.start(tag, ""):
                self.end(tag)
        elif tag == "template":
            self._end_above(depth, 0)
        elif tag == "table" or tag in TABLE_PARTS:
            self._end_above(depth, self._nearest(["table", "template"]))
        elif tag in BLOCKS or tag in _SCOPE_TAGS or tag == "button":
            self._end_above(depth, self._scopes[-1])
        elif tag in _FORMATTING_TAGS and self._scopes[-1] < depth < self._blocks[-1]:
            # Misnested formatting element: leave the block open and close the element when the block closes.
            self._depths[tag].pop()
        elif tag not in ("html", "body"):
            self._end_above(depth, max(self._blocks[-1], self._scopes[-1]))

    def _prepare_table(self, tag: str) -> None:
        """Close all elements open inside a table part's parent, and insert an implied ``tr`` if a cell has no row."""
        parent_tags = ["table", "template"]
        if tag == "tr" or tag in CELLS:
            parent_tags += [*ROW_GROUPS, "tr"] if tag in CELLS else ROW_GROUPS
        self._pop_to(self._nearest(parent_tags) + 1)
        if tag in CELLS and self._open[-1].name != "tr":
            self._push(Element("tr"))

    def _nearest(self, tags: Iterable[str]) -> int:
        return max(
            [depths[-1] for tag in tags if (depths := self._depths.get(tag))], default=0
        )

    def _end_above(self, depth: int, min_depth: int) -> None:
        if depth and depth >= min_depth:
            self._pop_to(depth)

    def _push(self, element: Element) -> None:
        self._open[-1].children.append(element)
        self._depths[element.name].append(len(self._open))
        if element.name in BLOCKS:
            self._blocks.append(len(self._open))
        if element.name in _SCOPE_TAGS:
            self._scopes.append(len(self._open))
        self._open.append(element)

    def _pop_to(self, size: int) -> None:
        """Pop the stack down to ``size`` elements, then keep popping those whose end tag has already been seen."""
        while (top := len(self._open) - 1) and (
            top >= size or self._depths[self._open[top].name][-1:] != [top]
        ):
            for depths in (
                self._depths[self._open.pop().name],
                self._blocks,
                self._scopes,
            ):
                if depths and depths[-1] == top:
                    depths.pop()
