"""Extract the visible text of web pages, formatted as in a text-mode browser.

Block elements start on a new line, with a blank line around paragraphs, headings, lists and tables. List items get
a bullet or number and their content is indented. Table cells are left-aligned by column.
"""

import re
import unicodedata
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from staycast.llm.hot_groups import unique_column_name
from staycast.llm.html_styles import Styles
from staycast.llm.html_tree import CELLS, HEADINGS, LISTS, Element, parse
from staycast.llm.texts import batch_texts, to_utf8_bytes

BULLET = "* "
COLUMN_GAP = 2

_MARGIN_TAGS = (
    HEADINGS | LISTS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
_INDENTS = {"blockquote": "  ", "dd": "  "}
_BLOCK_DISPLAYS = frozenset(
    {"block", "flex", "flow-root", "grid", "list-item", "table", "table-row"}
)
_PRESERVE_WHITESPACE_MODES = frozenset({"break-spaces", "pre", "pre-wrap"})

# Lines over the column limit overflow their cell instead of widening the column, and alignment padding stops at the
# page width. Both limits keep the padding proportional to the text; neither truncates it.
_MAX_COLUMN_WIDTH = 120
_MAX_PAGE_WIDTH = 1000

_COLLAPSIBLE_WHITESPACE = re.compile("[\t\n\f\r][\t\n\f\r ]*| [\t\n\f\r ]+")
_INTEGER = re.compile(r"\s*(-?[0-9]{1,9})")


def with_visible_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add each page's ``title`` and all of its visible ``text``, including navigation and footers.

    A null or empty page yields empty text and a null title. Malformed markup is repaired, never rejected. Rows are
    converted independently, without a shuffle, so duplicates are kept. Existing columns of the same name are replaced.
    """

    @arrow_udf("title string, text string")
    def render_pages(html_array: pa.Array) -> pa.Array:
        result_type = pa.struct({"title": pa.string(), "text": pa.string()})
        chunks = [
            pa.array(list(map(render, batch)), result_type)
            for _, batch in batch_texts(html_array)
        ]
        return pa.chunked_array(chunks, result_type).combine_chunks()

    page_col = unique_column_name(pages, "page")
    fields = {name: col(page_col)[name] for name in ("title", "text")}
    return (
        pages.withColumn(page_col, render_pages(to_utf8_bytes(html_col)))
        .withColumns(fields)
        .drop(page_col)
    )


def render(markup: str) -> tuple[str | None, str]:
    """Return the title and visible text of a single page."""
    page = parse(markup.removeprefix("\ufeff").replace("\r\n", "\n").replace("\0", ""))
    styles = Styles.parse(page.style_sheets)
    # Use html and body only for ancestor matching: a page that hides itself entirely relies on a script to show it.
    for element in (Element("html", {}, []), page.body):
        _, styles = styles.enter(element)
    context = _RenderContext(
        styles, is_visible=True, white_space="normal", markers=None, table=None
    )
    return page.title, "\n".join(_render_lines(page.body, context))


class _TextBuffer:
    """A buffer of rendered lines. Spaces and line breaks are deferred until more text is written."""

    def __init__(self):
        self._lines: list[list[str]] = [[]]
        self._breaks = 0
        self._space = False

    def lines(self) -> list[str]:
        text = "\n".join(
            "".join(line).replace("\xa0", " ").rstrip() for line in self._lines
        ).strip("\n")
        return text.split("\n") if text else []

    def separate(self, num_breaks: int) -> None:
        self._breaks = max(self._breaks, num_breaks)

    def break_line(self) -> None:
        self._breaks += 1

    def write(self, text: str, white_space: str) -> None:
        preserve_spaces = white_space in _PRESERVE_WHITESPACE_MODES
        for i, line in enumerate(
            text.split("\n") if preserve_spaces or white_space == "pre-line" else [text]
        ):
            if i:
                self.break_line()
            if preserve_spaces:
                self._put(line)
            else:
                line = _COLLAPSIBLE_WHITESPACE.sub(" ", line)
                self._space |= line.startswith(" ")
                self._put(line.strip(" "))
                self._space |= line.endswith(" ")

    def paste(self, lines: list[str], marker: str = "") -> None:
        """Append rendered lines, prefixing the first with ``marker`` and indenting the rest to match."""
        if lines:
            self.write(marker + f"\n{' ' * len(marker)}".join(lines), "pre")

    def _put(self, text: str) -> None:
        if text:
            self._lines.extend([] for _ in range(self._breaks))
            self._lines[-1].append(
                " " + text if self._space and self._lines[-1] else text
            )
            self._breaks, self._space = 0, False


class _Table:
    """The cells of a table, stored by row with their column range and lines of text."""

    def __init__(self):
        self._rows: list[list[tuple[int, int, list[str]]]] = []
        self._reaching_down: dict[int, tuple[int, int]] = {}

    def add_row(self) -> None:
        self._rows.append([])

    def add_cell(self, lines: list[str], colspan: int, rowspan: int) -> None:
        if not self._rows:
            self.add_row()
        row = self._rows[-1]
        start_col = row[-1][1] if row else 0
        while self._reaching_down.get(start_col, (0, 0))[1] > len(self._rows):
            start_col = self._reaching_down[start_col][0]
        self._reaching_down[start_col] = start_col + colspan, len(self._rows) + rowspan
        row.append((start_col, start_col + colspan, lines))

    def lines(self) -> list[str]:
        offsets = self._column_starts()
        rendered_lines = []
        for row in self._rows:
            height = max((len(lines) for *_, lines in row), default=0)
            line_parts = [[] for _ in range(height)]
            line_ends = [-COLUMN_GAP] * height
            for start_col, _, lines in row:
                for i, line in enumerate(lines):
                    offset = max(
                        min(offsets[start_col], _MAX_PAGE_WIDTH),
                        line_ends[i] + COLUMN_GAP,
                    )
                    line_parts[i].append(" " * (offset - max(line_ends[i], 0)) + line)
                    line_ends[i] = offset + _display_width(line)
            rendered_lines.extend(map("".join, line_parts))
        return rendered_lines

    def _column_starts(self) -> dict[int, int]:
        cells_by_end: dict[int, list[tuple[int, int]]] = {}
        for start, end, lines in (cell for row in self._rows for cell in row):
            cells_by_end.setdefault(start, [])
            if lines:
                cells_by_end.setdefault(end, []).append(
                    (start, min(max(map(_display_width, lines)), _MAX_COLUMN_WIDTH))
                )
        offsets, offset = {}, 0
        for column, cells in sorted(cells_by_end.items()):
            offset = offsets[column] = max(
                [
                    offset,
                    *(offsets[start] + width + COLUMN_GAP for start, width in cells),
                ]
            )
        return offsets


class _RenderContext(NamedTuple):
    """Inherited rendering state: styles, visibility, white-space mode, and any directly enclosing list and table."""

    styles: Styles
    is_visible: bool
    white_space: str
    markers: "_Markers | None"
    table: _Table | None


class _Markers:
    """Generates the bullets or numbers for the items of one list."""

    def __init__(self, element: Element):
        self._is_ordered = element.tag == "ol"
        self._step = -1 if "reversed" in element.attributes else 1
        num_items = len(element.children_named("li"))
        self._number = (
            _get_int_attribute(element, "start", num_items if self._step < 0 else 1)
            - self._step
        )

    def of(self, item: Element) -> str:
        self._number = _get_int_attribute(item, "value", self._number + self._step)
        return f"{self._number}. " if self._is_ordered else BULLET


def _render_lines(element: Element, context: _RenderContext) -> list[str]:
    buffer = _TextBuffer()
    _render_children(element, buffer, context)
    return buffer.lines()


def _render_children(
    element: Element, buffer: _TextBuffer, context: _RenderContext
) -> None:
    for child in element.children:
        if not isinstance(child, str):
            _render_element(child, buffer, context)
        else:
            buffer.write(child if context.is_visible else " ", context.white_space)


def _render_element(
    element: Element, buffer: _TextBuffer, context: _RenderContext
) -> None:
    tag, (style, styles) = element.tag, context.styles.enter(element)
    if style.get("display") == "none":
        return
    if styles is not context.styles:
        context = context._replace(styles=styles)
    if tag == "details" and "open" not in element.attributes:
        element = element._replace(children=element.children_named("summary")[:1])
    if style.get("visibility") in ("visible", "hidden", "collapse"):
        context = context._replace(is_visible=style["visibility"] == "visible")
    if "white-space" in style:
        context = context._replace(white_space=style["white-space"])

    is_block = style.get("display") in _BLOCK_DISPLAYS or tag == "table"
    has_margin = tag in _MARGIN_TAGS and not (tag in LISTS and context.markers)
    num_breaks = is_block * (1 + has_margin)
    buffer.separate(num_breaks)
    if tag == "br":
        buffer.break_line()
    elif tag == "table":
        # Captions and any text outside the cells go directly to the buffer, so they appear above the table.
        table = _Table()
        _render_children(element, buffer, context._replace(table=table))
        buffer.separate(1)
        buffer.paste(table.lines())
    elif tag in CELLS and context.table:
        spans = (
            max(_get_int_attribute(element, name, 1), 1)
            for name in ("colspan", "rowspan")
        )
        context.table.add_cell(
            _render_lines(element, context._replace(table=None, markers=None)), *spans
        )
    elif tag == "tr" and context.table:
        context.table.add_row()
        _render_children(element, buffer, context)
    elif tag == "li" and is_block:
        marker = context.markers.of(element) if context.markers else BULLET
        buffer.paste(_render_lines(element, context), marker)
    elif is_block and (tag in _INDENTS or "white-space" in style):
        buffer.paste(_render_lines(element, context), _INDENTS.get(tag, ""))
    else:
        _render_children(
            element,
            buffer,
            context._replace(markers=_Markers(element)) if tag in LISTS else context,
        )
    buffer.separate(num_breaks)


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _display_width(line: str) -> int:
    """Return the width of the line in monospace character cells."""
    if line.isascii():
        return len(line)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in line
        if not unicodedata.combining(char)
    )
