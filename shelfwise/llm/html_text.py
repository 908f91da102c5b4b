"""Visible text of HTML pages, laid out as a reader sees it.

A page is parsed into a tree with the tags that HTML lets authors leave out, and
the tree is rendered as text: blocks on lines of their own with a blank line
where browsers leave a margin, list items behind their markers, table cells
aligned in columns.  Nothing that is visible is left out, menus included.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Collection, Iterator
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shelfwise.llm.frames import with_arrays, with_fields

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is text up to their end tag, not markup.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
UNSEEN = frozenset("head script style template noscript iframe noembed noframes object audio video canvas svg datalist title".split())
#: Blocks with a margin, and those without.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr menu fieldset".split())
BLOCKS = SPACED | frozenset(
    "address article aside body center dd details dialog div dt figcaption footer form header hgroup html legend li main nav "
    "option search section summary tbody td tfoot th thead tr caption".split()
)
#: Start tags that end open elements: those named first, as far as the
#: innermost of those named second.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr", "caption"}, {"table"}),
    **{tag: ({"thead", "tbody", "tfoot", "tr", "caption"}, {"table"}) for tag in ("thead", "tbody", "tfoot")},
    "body": ({"head"}, {"html"}),
}
#: What may stand in a head; anything else ends it.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: Elements that an end tag or an implied end of an outer one does not reach through.
WALLS = frozenset({"table", "td", "th", "caption", "template", "html"})

#: Elements deeper than this become siblings, as in browsers.
DEEPEST = 200
#: A wider cell does not widen its column.
WIDEST = 60
#: Columns and rows that one cell may take up, as in browsers.
MOST_COLUMNS, MOST_ROWS = 1000, 65_534

# A quote opens a value only right after "=", and the page's end ends a tag.
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*(?:"[^"]*"|'[^']*')?)*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S
)
_ATTRIBUTE = re.compile(r"""([^\s/>=][^\s/>=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
_MAY_HIDE = re.compile("hidden|style", re.I)
_HIDING_STYLE = re.compile(r"(?<![\w-])(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.I)
_NUMBER = re.compile(r"\s*\+?([0-9]{1,9})")
_SPACE = re.compile(r"[ \t\n\r\f]+")


class Element:
    __slots__ = ("tag", "hidden", "children", "columns", "rows")

    def __init__(self, tag: str, hidden: bool = False):
        self.tag, self.hidden, self.children = tag, hidden, []
        self.columns = self.rows = 1  # taken up by a table cell


class OpenElements:
    """The elements that have started and not ended, outermost first, and where
    each tag stands among them."""

    def __init__(self, root: Element):
        self._elements = [root]
        self._places: dict[str, list[int]] = {}

    @property
    def last(self) -> Element:
        return self._elements[-1]

    def push(self, element: Element) -> None:
        """Opens ``element`` within the last one.  Below DEEPEST its content goes
        to the element that it stands in, unless it is hidden."""
        self.last.children.append(element)
        if len(self._elements) >= DEEPEST and not element.hidden:
            element = Element(element.tag)
            element.children = self.last.children
        self._places.setdefault(element.tag, []).append(len(self._elements))
        self._elements.append(element)

    def pop(self) -> None:
        self._places[self._elements.pop().tag].pop()

    def end(self, tags: Collection[str], walls: Collection[str]) -> None:
        """Closes an open element of ``tags`` within the innermost wall, with all
        it holds: the innermost of one tag, the outermost of several."""
        wall = max((places[-1] for tag in walls if tag not in tags and (places := self._places.get(tag))), default=0)
        found = [places for tag in tags if (places := self._places.get(tag)) and places[-1] > wall]
        if found:
            first = found[0][-1] if len(tags) == 1 else min(places[bisect_right(places, wall)] for places in found)
            while len(self._elements) > first:
                self.pop()


def parse(html: str) -> Element:
    root = Element("html")
    opened, at = OpenElements(root), 0
    while True:
        token = _TOKEN.search(html, at)
        if text := html[at : token.start() if token else len(html)]:
            if opened.last.tag == "head" and text.strip():
                opened.pop()
            opened.last.children.append(unescape(text))
        if not token:
            return root
        at = token.end()
        tag = (token[2] or "").lower()
        if not tag or tag == "html":
            continue
        if token[1]:
            opened.end({tag}, WALLS)
            continue
        if tag in IMPLIED_ENDS:
            opened.end(*IMPLIED_ENDS[tag])
        if tag in BLOCKS:
            opened.end({"p"}, WALLS)
        if opened.last.tag == "head" and tag not in IN_HEAD:
            opened.pop()
        element = Element(tag, tag in UNSEEN or _is_hidden(token[3]))
        if tag in ("td", "th") and "span" in token[3].lower():
            given = _attributes(token[3])
            element.columns = _span(given.get("colspan"), MOST_COLUMNS) or 1
            element.rows = _span(given.get("rowspan"), MOST_ROWS) or MOST_ROWS
        if tag in RAW:
            opened.last.children.append(element)
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])", re.I).search(html, at)
            element.children.append(unescape(html[at : end.start() if end else len(html)]))
            at = end.start() if end else len(html)
        elif tag in VOID:
            opened.last.children.append(element)
        else:
            opened.push(element)


def _attributes(text: str) -> dict[str, str]:
    values: dict[str, str] = {}
    for name, *value in _ATTRIBUTE.findall(text):
        values.setdefault(name.lower(), "".join(value))  # The first of a name counts.
    return values


def _is_hidden(attributes: str) -> bool:
    """Whether a start tag has the attribute ``hidden`` or a style that hides."""
    if not _MAY_HIDE.search(attributes):
        return False
    values = _attributes(attributes)
    return "hidden" in values or bool(_HIDING_STYLE.search(unescape(values.get("style", ""))))


def _span(value: str | None, most: int) -> int:
    """How many columns or rows an attribute names; 1 where it names none."""
    number = _NUMBER.match(value or "")
    return min(int(number[1]), most) if number else 1


class Page:
    """Lines of text under construction."""

    def __init__(self):
        self.lines: list[str] = []
        self._line: list[str] = []
        self._gap = False

    def add(self, element: Element) -> Page:
        for child in element.children:
            if isinstance(child, str):
                self._line.append(_SPACE.sub(" ", child))
            elif child.hidden:
                continue
            elif child.tag == "br":
                self._line.append("\n")
            elif child.tag in BLOCKS:
                self._block(child)
            else:
                self.add(child)
        return self

    def finish(self) -> list[str]:
        self._end_line()
        return self.lines

    def _block(self, element: Element) -> None:
        self._end_line()
        spaced = element.tag in SPACED
        self._gap |= spaced
        if element.tag == "table":
            self._put(_table(element))
        elif element.tag == "pre":
            self._put(_plain(element).strip("\n").split("\n"))
        elif element.tag in ("ul", "ol", "menu"):
            self._list(element)
        else:
            self.add(element)
            self._end_line()
        self._gap |= spaced

    def _list(self, element: Element) -> None:
        number = 0
        for child in element.children:
            if isinstance(child, Element) and child.tag == "li" and not child.hidden:
                number += 1
                marker = f"{number}. " if element.tag == "ol" else "- "
                if lines := Page().add(child).finish():
                    self._put([marker + lines[0], *(" " * len(marker) + line if line else "" for line in lines[1:])])
            elif isinstance(child, Element) or child.strip():
                loose = Element("div")
                loose.children.append(child)
                self.add(loose)
                self._end_line()

    def _end_line(self) -> None:
        if self._line:
            text, self._line = "".join(self._line), []
            self._put([line for part in text.split("\n") if (line := _SPACE.sub(" ", part).strip(" "))])

    def _put(self, lines: list[str]) -> None:
        if lines:
            if self._gap and self.lines:
                self.lines.append("")
            self._gap = False
            self.lines += lines


def _plain(element: Element) -> str:
    """Text with its white space as it stands."""
    parts = []
    for child in element.children:
        if isinstance(child, str):
            parts.append(child)
        elif child.tag == "br":
            parts.append("\n")
        elif not child.hidden:
            parts.append(_plain(child))
    return "".join(parts)


class Grid:
    """Where the cells of a table stand."""

    def __init__(self):
        self.rows: list[list[tuple[int, int, list[str]]]] = []  # first column, columns, lines
        self._taken: dict[int, int] = {}  # column: rows that a cell from above still covers

    def add_row(self, cells: list[tuple[int, int, list[str]]]) -> None:
        """Adds cells of some columns, rows and lines, each at the first free column."""
        row, column, below = [], 0, {c: n - 1 for c, n in self._taken.items() if n > 1}
        for columns, rows, lines in cells:
            while column in self._taken:
                column += 1
            row.append((column, columns, lines))
            if rows > 1:
                below.update(dict.fromkeys(range(column, column + columns), rows - 1))
            column += columns
        self.rows.append(row)
        self._taken = below

    def end_group(self) -> None:
        """No cell reaches out of its group of rows."""
        self._taken = {}

    def lines(self) -> list[str]:
        starts = sorted({column for row in self.rows for column, _, _ in row})
        widths = dict.fromkeys(starts, 0)
        wide = []
        for row in self.rows:
            for column, columns, lines in row:
                width = max((len(line) for line in lines if len(line) <= WIDEST), default=0)
                last = starts[bisect_left(starts, column + columns) - 1]
                if last == column:
                    widths[column] = max(widths[column], width)
                else:
                    wide.append((column, last, width))
        for column, last, width in wide:
            covered = starts[bisect_left(starts, column) : bisect_right(starts, last)]
            widths[last] += max(0, width - sum(widths[c] + 2 for c in covered) + 2)
        places = dict(zip(starts, accumulate((widths[c] + 2 for c in starts), initial=0)))
        text = []
        for row in self.rows:
            for k in range(max((len(lines) for _, _, lines in row), default=0)):
                line = ""
                for column, _, lines in row:
                    if k < len(lines):
                        line = (line + "  " * bool(line)).ljust(places[column]) + lines[k]
                text.append(line)
        return text


def _table(table: Element) -> list[str]:
    """Rows of cells in aligned columns; anything else in the table goes first."""
    grid, loose = Grid(), Page()

    def content(cell: Element) -> tuple[int, int, list[str]]:
        return cell.columns, cell.rows, [] if cell.hidden else Page().add(cell).finish()

    def collect(element: Element) -> None:
        for child in element.children:
            if isinstance(child, str):
                if child.strip():
                    loose._line.append(child)
            elif child.hidden:
                continue
            elif child.tag in ("thead", "tbody", "tfoot"):
                grid.end_group()
                collect(child)
                grid.end_group()
            elif child.tag == "tr":
                cells = [c for c in child.children if isinstance(c, Element) and c.tag in ("td", "th")]
                grid.add_row([content(cell) for cell in cells])
                rest = Element("div")
                rest.children = [c for c in child.children if not (isinstance(c, Element) and c.tag in ("td", "th"))]
                loose.add(rest)
            elif child.tag in ("td", "th"):
                grid.add_row([content(child)])
            else:
                wrapper = Element("div")
                wrapper.children.append(child)
                loose.add(wrapper)

    collect(table)
    return loose.finish() + grid.lines()


def visible_text(html: str | None) -> str:
    """The page's text; a null or empty page has none."""
    return "\n".join(Page().add(parse(html)).finish()) if html else ""


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the visible text in place of the HTML; a null page has an
    empty text, and repeated rows stay.  A column that bears the name ``text_col``
    is replaced."""
    fields = T.StructType([f for f in with_fields(pages.schema, {text_col: T.StringType()}) if f.name != html_col or f.name == text_col])

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [visible_text(html.as_py()) for html in batch[html_col]]
            yield with_arrays(batch, {text_col: pa.array(texts, pa.string())}, drop=(html_col,) if html_col != text_col else ())

    return pages.mapInArrow(render, fields)
