"""Render the visible text of an element tree, similar to a text-mode browser.

Visibility is determined by the HTML standard's default styles, the ``hidden`` attribute and each element's ``style``.
Scripts are not executed. Tags contribute only whitespace and list item markers.
"""

from __future__ import annotations

import itertools
import re
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

from flawlake.llm.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    LISTS,
    ROW_GROUPS,
    TABLE_PARTS,
    Element,
)

# Tags grouped by default browser rendering: hidden, preformatted, separated by a margin, or starting a new line.
_HIDDEN_TAGS = frozenset(
    """audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title
    video""".split()
)
_PREFORMATTED_TAGS = frozenset("listing plaintext pre textarea xmp".split())
_BLANK_LINE_TAGS = (
    HEADINGS
    | LISTS
    | _PREFORMATTED_TAGS
    | frozenset("blockquote dl figure hr p table".split())
)
_LINE_BREAK_TAGS = BLOCKS | TABLE_PARTS | {"optgroup", "option"}
# Inline-block elements separate the words on either side of them.
_INLINE_BLOCK_TAGS = frozenset("button img input select".split())
_ROW_GROUP_ORDER = {"thead": -1, "tfoot": 1}
_BLOCK_DISPLAYS = frozenset(
    "block flex flow-root grid list-item table table-row".split()
)

# These limits cap the padding a page can generate. They never truncate text.
_MAX_INDENT = 40
_MAX_COLUMN_WIDTH = 80
_MAX_COLUMN_SPAN = 64
_MAX_PADDING = 400
_MAX_ROWSPAN_COLUMNS = 128
_COLUMN_GAP = 2

_SPACES = re.compile(r"[ \t\n\f\r]{2,}|[\t\n\f\r]")
_NUMBER = re.compile(r"\s*([+-]?[0-9]{1,9})")


class _LayoutContext(NamedTuple):
    """Layout state that an element inherits from its parent."""

    visible: bool = True
    preformatted: bool = False
    indent: int = 0
    markers: Iterator[str] | None = None


class _LineBuffer:
    """Output buffer that defers line breaks and spaces until the next write, so consecutive ones collapse."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks = 0
        self.space = False
        self.marker = ""

    def set_off(self, breaks: int, space: bool = False) -> None:
        self.breaks, self.space = max(self.breaks, breaks), self.space or space

    def write(self, text: str, indent: int) -> None:
        if self.breaks or not self.parts:
            self.parts.append(
                "\n" * (self.breaks if self.parts else 0) + self.marker.rjust(indent)
            )
        elif self.space:
            self.parts.append(" ")
        self.parts.append(text)
        self.breaks, self.space, self.marker = 0, False, ""

    def flow(self, text: str, context: _LayoutContext) -> None:
        if context.preformatted:
            for line_idx, line in enumerate(
                (text.removeprefix("\n") if self.breaks > 1 else text).split("\n")
            ):
                self.breaks += line_idx > 0
                if line:
                    self.write(line, context.indent)
            return
        text = _SPACES.sub(" ", text)
        self.space |= text.startswith(" ")
        if text != " ":
            self.write(text.strip(" "), context.indent)
            self.space = text.endswith(" ")


def visible_text(root: Element, context: _LayoutContext = _LayoutContext()) -> str:
    """Render the visible text of a tree, using an explicit stack to support any nesting depth."""
    buffer = _LineBuffer()
    stack = [_render_element(root, context, buffer)]
    while stack:
        if child_args := next(stack[-1], None):
            stack.append(_render_element(*child_args, buffer))
        else:
            stack.pop()
    return "".join(buffer.parts)


def _render_element(
    element: Element, context: _LayoutContext, buffer: _LineBuffer
) -> Iterator[tuple[Element, _LayoutContext]]:
    """Write an element's text nodes, yielding each child element when the caller should render it."""
    if _is_hidden(element):
        return
    tag = element.name
    context = _with_element_style(element, context)
    breaks = _count_line_breaks(element, context)
    buffer.set_off(breaks, tag in _INLINE_BLOCK_TAGS)
    children, table_rows = element.children, []
    if tag == "br":
        buffer.breaks = min(buffer.breaks + 1, 2)
    elif tag in LISTS:
        context = context._replace(markers=_list_markers(element))
    elif tag == "li":
        buffer.marker = next(context.markers) if context.markers else "- "
        context = _with_indent(context, len(buffer.marker))
    elif tag in ("blockquote", "dd"):
        context = _with_indent(context, 2)
    elif tag == "details" and "open" not in element.attributes:
        children = [
            child for child in _visible_children(element) if child.name == "summary"
        ][:1]
    elif tag == "table" and _is_data_table(element):
        children, table_rows = _split_table(element, context)
    for child in children:
        if not isinstance(child, str):
            yield child, context
        elif context.visible:
            buffer.flow(child, context)
    for row in _align_rows(table_rows) if table_rows else ():
        buffer.set_off(1)
        buffer.write(row, context.indent)
    if tag == "li":
        buffer.marker = ""
    buffer.set_off(breaks, tag in _INLINE_BLOCK_TAGS)


def _is_hidden(element: Element) -> bool:
    tag, attributes = element.name, element.attributes
    if tag in _HIDDEN_TAGS or (tag == "dialog" and "open" not in attributes):
        return True
    return (
        element.style.get("display", "none" if "hidden" in attributes else "") == "none"
    )


def _visible_children(element: Element) -> list[Element]:
    return [
        child
        for child in element.children
        if not isinstance(child, str) and not _is_hidden(child)
    ]


def _with_element_style(element: Element, context: _LayoutContext) -> _LayoutContext:
    style = element.style
    if style.get("visibility") in ("visible", "hidden", "collapse"):
        context = context._replace(visible=style["visibility"] == "visible")
    if element.name in _PREFORMATTED_TAGS or "white-space" in style:
        context = context._replace(
            preformatted=style.get("white-space", "pre").startswith("pre")
        )
    return context


def _with_indent(context: _LayoutContext, width: int) -> _LayoutContext:
    return context._replace(indent=min(context.indent + width, _MAX_INDENT))


def _count_line_breaks(element: Element, context: _LayoutContext) -> int:
    """Return the number of line breaks around an element. Two leave a blank line; blocks in a list get only one."""
    display = element.style.get("display", "")
    if display.startswith("inline") and element.name != "li":
        return 0
    if element.name in _BLANK_LINE_TAGS:
        return 1 if context.markers else 2
    return int(element.name in _LINE_BREAK_TAGS or display in _BLOCK_DISPLAYS)


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _NUMBER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _list_markers(element: Element) -> Iterator[str]:
    """Yield the marker (dash or number) for each list item."""
    if element.name != "ol":
        yield from itertools.repeat("- ")
    items = [child for child in _visible_children(element) if child.name == "li"]
    step = -1 if "reversed" in element.attributes else 1
    number = _parse_int_attribute(element, "start", len(items) if step < 0 else 1)
    for item in itertools.chain(items, itertools.repeat(element)):
        number = _parse_int_attribute(item, "value", number)
        yield f"{number}. "
        number += step


def _is_data_table(table: Element) -> bool:
    """Check that no cell holds more than one paragraph. Other tables are layout tables, rendered cell by cell."""
    stack = [(child, table) for child in _visible_children(table)]
    cells_with_paragraph = set()
    while stack:
        element, cell = stack.pop()
        if element.name in _BLANK_LINE_TAGS:
            if element.name != "p" or cell in cells_with_paragraph:
                return False
            cells_with_paragraph.add(cell)
        stack += [
            (child, element if element.name in CELLS else cell)
            for child in _visible_children(element)
        ]
    return True


def _split_table(
    table: Element, context: _LayoutContext
) -> tuple[list[Element | str], list[list[tuple[Element, str]]]]:
    """Split a table into nodes rendered above it (caption and misplaced content) and rows of ``(cell, text)``."""
    leading_nodes, rows = [], []

    def visit(parent: Element, parent_context: _LayoutContext) -> None:
        for child in sorted(
            parent.children,
            key=lambda node: _ROW_GROUP_ORDER.get(getattr(node, "name", ""), 0),
        ):
            if isinstance(child, str) or not (
                child.name in CELLS or child.name in ROW_GROUPS or child.name == "tr"
            ):
                leading_nodes.append(child)
            elif _is_hidden(child):
                continue
            elif child.name in CELLS:
                rows[-1].append(
                    (
                        child,
                        _SPACES.sub(
                            " ",
                            visible_text(child, _LayoutContext(parent_context.visible)),
                        ),
                    )
                )
            else:
                rows.extend([[]] if child.name == "tr" else [])
                visit(child, _with_element_style(child, parent_context))

    visit(table, context)
    return leading_nodes, rows


def _align_rows(rows: list[list[tuple[Element, str]]]) -> Iterator[str]:
    """Yield each non-empty row as a line, padded to left-align the cells in each column."""
    positioned_rows = list(_assign_cell_columns(rows))
    widths = [0] * max((end for row in positioned_rows for _, end, _ in row), default=0)
    for start, end, text in sorted(
        itertools.chain(*positioned_rows), key=lambda cell: cell[1] - cell[0]
    ):
        required_width = min(_display_width(text), _MAX_COLUMN_WIDTH) + _COLUMN_GAP
        widths[end - 1] += max(0, required_width - sum(widths[start:end]))
    offsets = [0, *itertools.accumulate(widths)]
    for row in filter(None, positioned_rows):
        parts, position = [], 0
        for start, _, text in row:
            padding = min(
                max(offsets[start] - position, _COLUMN_GAP if parts else 0),
                _MAX_PADDING,
            )
            parts.append(" " * padding + text)
            position += padding + _display_width(text)
        yield "".join(parts)


def _assign_cell_columns(
    rows: list[list[tuple[Element, str]]],
) -> Iterator[list[tuple[int, int, str]]]:
    """Yield each row's non-empty cells as ``(start, end, text)``, skipping columns occupied by earlier rowspans."""
    occupied_until_row: dict[int, int] = {}
    for row_idx, row in enumerate(rows):
        column, cells = 0, []
        for cell, text in row:
            while occupied_until_row.get(column, 0) > row_idx:
                column += 1
            colspan = min(
                max(_parse_int_attribute(cell, "colspan", 1), 1), _MAX_COLUMN_SPAN
            )
            rowspan = _parse_int_attribute(cell, "rowspan", 1) or len(rows)
            occupied_until_row.update(
                dict.fromkeys(
                    range(column, min(column + colspan, _MAX_ROWSPAN_COLUMNS)),
                    row_idx + rowspan,
                )
            )
            cells += [(column, column + colspan, text)] if text else []
            column += colspan
        yield cells


def _display_width(text: str) -> int:
    """Return the width of ``text`` in monospace columns."""
    if text.isascii():
        return len(text)
    return sum(
        (
            0
            if unicodedata.combining(char)
            else 1 + (unicodedata.east_asian_width(char) in "WF")
        )
        for char in text
    )
