"""Extract the visible text of web pages, formatted as in a text-mode browser."""

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from shelfrank.llm.columns import make_text_udf, with_struct_fields
from shelfrank.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
    parse,
)

# Elements whose content browsers do not render.
_HIDDEN_TAGS = set(
    "audio canvas datalist iframe noembed noframes noscript rp script style template title video".split()
)
_SVG_HIDDEN_TAGS = {"defs", "desc", "metadata"}
_PREFORMATTED_TAGS = {"listing", "pre", "textarea", "xmp"}
_LINE_BREAK_TAGS = BLOCK_TAGS | CELL_TAGS | {"caption", "option"}
_PARAGRAPH_TAGS = (
    HEADING_TAGS | LIST_TAGS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)

# Cap padding and indentation so output size stays proportional to input size. Text is never truncated.
MAX_COLUMN_WIDTH = 60
MAX_INDENT = 40
MAX_SPAN = 64
MAX_TABLE_DEPTH = 4

_SPACES = re.compile(r"[\t\n\f][ \t\n\f]*| [ \t\n\f]+")
_STYLE = re.compile(r"(?:^|;)\s*(display|visibility)\s*:\s*([a-z-]+)")
_NUMBER = re.compile(r"\s*(-?[0-9]{1,9})")


def _get_int_attribute(element: Element, name: str, default: int) -> int:
    match = _NUMBER.match(element.attributes.get(name, ""))
    return int(match[1]) if match else default


def _parse_style(element: Element) -> dict[str, str]:
    return (
        dict(_STYLE.findall(element.attributes["style"].lower()))
        if "style" in element.attributes
        else {}
    )


def _is_displayed(node: Element | str) -> bool:
    """Return whether the node is an element that occupies space in the layout."""
    if (
        isinstance(node, str)
        or node.tag in _HIDDEN_TAGS
        or node.tag in _SVG_HIDDEN_TAGS
        or "hidden" in node.attributes
    ):
        return False
    return _parse_style(node).get("display") != "none" and (
        node.tag != "dialog" or "open" in node.attributes
    )


def _display_width(line: str) -> int:
    """Return the width of the line in monospace columns."""
    if line.isascii():
        return len(line)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in line
        if not unicodedata.combining(char)
    )


class _TextBuffer:
    """Output buffer that defers line breaks, spaces and list markers until more text is written."""

    def __init__(self):
        self._parts: list[str] = []
        self._space = False
        self.breaks = 0
        self.marker = ""

    def write(self, text: str, indent: str) -> None:
        if self.breaks or not self._parts:
            self._parts += "\n" * self.breaks if self._parts else "", self.marker.ljust(
                len(indent)
            )
        elif self._space:
            self._parts.append(" ")
        self._parts.append(text)
        self.breaks, self.marker, self._space = 0, "", False

    def flow(self, text: str, indent: str) -> None:
        """Append text, collapsing whitespace."""
        text = _SPACES.sub(" ", text)
        self._space |= text.startswith(" ")
        if stripped := text.strip(" "):
            self.write(stripped, indent)
            self._space = text.endswith(" ")

    def verbatim(self, text: str, indent: str) -> None:
        for line_index, line in enumerate(text.split("\n")):
            self.breaks += line_index > 0
            if line:
                self.write(line, indent)

    def __str__(self) -> str:
        return "".join(self._parts)


@dataclass(frozen=True)
class _Context:
    """Rendering state that an element inherits from its parent."""

    lines: _TextBuffer
    indent: str = ""
    is_preformatted: bool = False
    is_visible: bool = True
    table_depth: int = 0
    next_number: list[int] | None = None

    def changed(self, **changes) -> "_Context":
        return _Context(**{**vars(self), **changes})

    def within(self, element: Element) -> "_Context":
        visibility = _parse_style(element).get("visibility")
        if visibility not in ("collapse", "hidden", "visible"):
            return self
        return self.changed(is_visible=visibility == "visible")


_LayoutSteps = Iterator[tuple[Element, _Context]]


def _format_table(rows: list[list[tuple[int, int, list[str]]]]) -> str:
    """Format rows of ``(column, span, lines)`` cells as text, padding each column to its widest cell."""
    column_offsets = {0: 0}
    cells = sorted(
        (column + span, column, max(map(_display_width, lines)))
        for row in rows
        for column, span, lines in row
    )
    for end, column, width in cells:
        for new_column in range(len(column_offsets), end + 1):
            column_offsets[new_column] = column_offsets[new_column - 1]
        column_offsets[end] = max(
            column_offsets[end],
            column_offsets[column] + min(width, MAX_COLUMN_WIDTH) + 2 * (width > 0),
        )
    output_lines = []
    for row in rows:
        height = max((len(lines) for _, _, lines in row if lines != [""]), default=0)
        line_parts = [[] for _ in range(height)]
        line_widths = [0] * height
        for column, _, lines in row:
            for line_index, line in filter(
                lambda indexed_line: indexed_line[1], enumerate(lines)
            ):
                padding = max(
                    column_offsets[column] - line_widths[line_index],
                    2 * (line_widths[line_index] > 0),
                )
                line_parts[line_index] += (
                    " " * min(padding, MAX_SPAN * MAX_COLUMN_WIDTH),
                    line,
                )
                line_widths[line_index] += padding + _display_width(line)
        output_lines += map("".join, line_parts)
    return "\n".join(output_lines)


class _ColumnOccupancy:
    """Tracks the occupied columns of a row group, including cells that span multiple rows."""

    def __init__(self):
        self._row = 0
        # One byte per column plus a trailing free sentinel, so one search can skip thousands of occupied columns.
        self._taken = bytearray(1)
        self._taken_until: dict[int, int] = {}
        self._ending: dict[int, list[int]] = {}

    def next_row(self) -> None:
        self._row += 1
        for column in self._ending.pop(self._row, ()):
            self._taken[column] = self._taken_until[column] > self._row

    def take(self, min_column: int, colspan: int, rowspan: int) -> int:
        """Place a cell in the first free column at or after ``min_column`` and return that column."""
        start_column = self._taken.index(0, min_column)
        end_row = self._row + rowspan
        self._taken += bytes(max(start_column + colspan + 1 - len(self._taken), 0))
        for column in range(start_column, start_column + colspan):
            self._taken[column], self._taken_until[column] = 1, max(
                self._taken_until.get(column, 0), end_row
            )
            self._ending.setdefault(end_row, []).append(column)
        return start_column


def _table(table: Element, context: _Context) -> _LayoutSteps:
    rows = []
    for group in filter(_is_displayed, table.children):
        if group.tag not in ROW_GROUP_TAGS:
            yield group, context
            continue
        occupancy = _ColumnOccupancy()
        for row in filter(_is_displayed, group.children):
            row_context = context.within(group).within(row)
            cells = []
            column = 0
            for cell in filter(_is_displayed, row.children):
                colspan = min(max(_get_int_attribute(cell, "colspan", 1), 1), MAX_SPAN)
                # A rowspan of zero extends to the end of the row group.
                rowspan = max(
                    _get_int_attribute(cell, "rowspan", 1) or len(group.children), 1
                )
                column = occupancy.take(column, colspan, rowspan)
                cell_buffer = _TextBuffer()
                yield cell, row_context.changed(
                    lines=cell_buffer, indent="", table_depth=context.table_depth + 1
                )
                cells.append((column, colspan, str(cell_buffer).split("\n")))
                column += colspan
            rows.append(cells)
            occupancy.next_row()
    context.lines.verbatim(_format_table(rows), context.indent)


def _start_list_item(item: Element, context: _Context) -> _Context:
    marker = "- "
    if counter := context.next_number:
        number = _get_int_attribute(item, "value", counter[0])
        marker, counter[0] = f"{number}. ", number + counter[1]
    context.lines.marker = (
        context.lines.marker[: len(context.indent)].ljust(len(context.indent)) + marker
    )
    return context.changed(indent=" " * min(len(context.lines.marker), MAX_INDENT))


def _render_element(element: Element, context: _Context) -> _LayoutSteps:
    """Render an element, yielding each child element for the caller to render before resuming."""
    tag, buffer, children = element.tag, context.lines, element.children
    is_nested_list = tag in LIST_TAGS and context.indent
    min_breaks = (
        2
        if tag in _PARAGRAPH_TAGS and not is_nested_list
        else int(tag in _LINE_BREAK_TAGS)
    )
    buffer.breaks = max(buffer.breaks, min_breaks) + (tag == "br")
    context = context.within(element)
    if tag in _PREFORMATTED_TAGS:
        context = context.changed(is_preformatted=True)
        if children and isinstance(children[0], str):
            children = [children[0].removeprefix("\n"), *children[1:]]
    elif tag == "ol":
        step = -1 if "reversed" in element.attributes else 1
        default_start = (
            1
            if step > 0
            else sum(child.tag == "li" for child in filter(_is_displayed, children))
        )
        context = context.changed(
            next_number=[_get_int_attribute(element, "start", default_start), step]
        )
    elif tag in LIST_TAGS:
        context = context.changed(next_number=None)
    elif tag == "li":
        context = _start_list_item(element, context)
    elif tag in ("blockquote", "dd"):
        context = context.changed(indent=(context.indent + "  ")[:MAX_INDENT])
    elif tag == "details" and "open" not in element.attributes:
        children = [
            child for child in filter(_is_displayed, children) if child.tag == "summary"
        ][:1]
    elif tag == "table" and context.table_depth < MAX_TABLE_DEPTH:
        yield from _table(element, context)
        children = []

    for child in children:
        if _is_displayed(child):
            yield child, context
        elif isinstance(child, str) and context.is_visible:
            (buffer.verbatim if context.is_preformatted else buffer.flow)(
                child, context.indent
            )
    buffer.breaks = max(buffer.breaks, min_breaks)
    if tag == "li":
        buffer.marker = ""


def extract_visible_text(html: str) -> str:
    """Return the visible text of a single HTML page."""
    buffer = _TextBuffer()
    stack = [_render_element(parse(html), _Context(buffer))]
    while stack:
        if child := next(stack[-1], None):
            stack.append(_render_element(*child))
        else:
            stack.pop()
    return str(buffer).replace("\xa0", " ")


def extract_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the visible text of each page's ``html``, including navigation and footers.

    Block elements start a new line and paragraphs are separated by a blank line. List items are prefixed
    with a dash or number, preformatted text keeps its whitespace, and table cells are aligned in columns.
    Scripts, styles, titles, collapsed ``details`` content, and anything hidden by the ``hidden`` attribute
    or an inline style are omitted; stylesheets are not applied.

    Malformed markup is repaired, never rejected. Null or empty pages produce an empty string. Rows are
    rendered independently without a shuffle, so ids and duplicate rows have no effect.
    """

    def render_batch(html_batch: pa.Array) -> dict:
        raw_pages = html_batch.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return {
            "text": [
                extract_visible_text(page.decode(errors="replace"))
                for page in raw_pages
            ]
        }

    return with_struct_fields(pages, make_text_udf(render_batch, "text STRING")("html"))
