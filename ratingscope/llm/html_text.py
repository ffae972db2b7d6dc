"""The visible text of web pages, laid out as a reader sees it.

The page is parsed into open elements with the end tags that HTML lets authors leave out,
and elements that no reader sees (scripts, styles, ``hidden``, ``display:none``) are
skipped. Blocks begin on new lines, paragraphs and headings are set apart by a blank line,
list items are marked and indented, and the cells of a table's columns are aligned, also
where cells span several columns or rows.

An element is rendered when it closes, into the lines of the block around it, so deeply
nested pages need no recursion.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.llm.storage import read_documents

VOID = set("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = set("head title script style template noscript iframe object audio video canvas datalist".split())
#: Parts of drawings and formulas that aren't rendered where they stand.
UNSEEN_WITHIN = {
    "svg": set("defs desc metadata symbol clippath mask marker pattern lineargradient radialgradient filter".split()),
    "math": {"annotation", "annotation-xml"},
}
#: Their texts are set apart, so that a fraction's numbers or two labels don't read as one.
SET_APART = {"svg": {"text"}, "math": {"mi", "mn", "mo", "ms", "mtext"}}
#: Boxes within a line, whose texts don't touch.
BOXES = {"button", "select", "textarea"}
LISTS = {"ul", "ol", "menu"}
SPACED = LISTS | set("p h1 h2 h3 h4 h5 h6 dl table pre blockquote figure".split())
BLOCKS = SPACED | set(
    "html body div section article aside nav header footer main address li dt dd tr td th caption form fieldset "
    "details summary figcaption thead tbody tfoot option hr dialog legend center hgroup search".split()
)
#: opening tag: (open elements that it closes, elements at which the search stops)
IMPLIED_ENDS = {
    "li": ({"li"}, LISTS),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}),
    "body": ({"head"}, {"html"}),
}
#: Start tags that may stand in head; any other ends it.
IN_HEAD = set("head html title base basefont bgsound link meta style script noscript noframes template".split())
CLOSES_PARAGRAPH = BLOCKS - set("li dt dd tr td th caption thead tbody tfoot option legend html body".split())
SCOPE_ENDS = {"table", "td", "th", "caption", "html"}
HIDING_STYLE = re.compile(r"(?:^|;)\s*display\s*:\s*none", re.I)
VISIBILITY = re.compile(r"(?:^|;)\s*visibility\s*:\s*(visible|hidden|collapse)", re.I)
WHOLE_NUMBER = re.compile(r"\s*([+-]?[0-9]{1,9})")
SPACES = re.compile(r"[ \t\n\r\f]+")
#: Cells wider than this stay whole, but narrower ones in their column aren't padded to their width.
ALIGNED_WIDTH = 80
#: Cells that begin in later columns than this keep to their own row, which bounds the blank space in a page's text.
SPANNED_COLUMNS = 100


class Cell(NamedTuple):
    lines: list[str]
    columns: int = 1
    rows: int = 1


@dataclass
class Block:
    """An open block element: finished lines, and the words of the line being filled."""

    tag: str
    unseen: bool = False
    preformatted: bool = False
    span: tuple[int, int] = (1, 1)  # of a cell: columns and rows
    number: int | None = None  # of a list item that states its own
    inline: list[str] = field(default_factory=list)
    lines: list[str] = field(default_factory=list)
    gap: bool = False
    items: int = 0
    rows: list[list[Cell]] = field(default_factory=list)

    def end_line(self) -> None:
        text = "".join(self.inline)
        self.inline.clear()
        if self.preformatted:
            self.add(text.strip("\n").split("\n") if text.strip() else [])
        else:
            self.add([line for line in (SPACES.sub(" ", part).strip(" ") for part in text.split("\v")) if line])

    def add(self, lines: list[str], spaced: bool = False) -> None:
        if lines:
            if self.lines and (spaced or self.gap):
                self.lines.append("")
            self.lines += lines
            self.gap = spaced


def placed(rows: list[list[Cell]]) -> list[list[tuple[int, Cell]]]:
    """Every cell with its column, which lies right of cells that reach down from rows above."""
    reach: dict[int, int] = {}  # column: the first row that is free again
    table = []
    for number, row in enumerate(rows):
        column, cells = 0, []
        for cell in row:
            while reach.get(column, 0) > number:
                column += 1
            cells.append((column, cell))
            if cell.rows > 1:
                reach |= dict.fromkeys(range(column, min(column + cell.columns, SPANNED_COLUMNS)), number + cell.rows)
            column += cell.columns
        table.append(cells)
    return table


def aligned(rows: list[list[Cell]]) -> list[str]:
    """Lines of a table; cells may have several lines each."""
    table = placed(rows)
    begins = sorted({column for row in table for column, _ in row})
    widths = [0] * len(begins)
    spans = [[(bisect_left(begins, column), bisect_left(begins, column + cell.columns), cell.lines) for column, cell in row] for row in table]
    for first, end, lines in sorted((span for row in spans for span in row), key=lambda span: span[1] - span[0]):
        width = max((len(line) for line in lines if len(line) <= ALIGNED_WIDTH), default=0)
        widths[end - 1] += max(0, width - sum(widths[first:end]) - 2 * (end - first - 1))
    text = []
    for row in spans:
        for number in range(max((len(lines) for _, _, lines in row), default=0)):
            parts, at = [], 0
            for first, end, lines in row:
                parts += [" " * width for width in widths[at:first]]
                parts.append((lines[number] if number < len(lines) else "").ljust(sum(widths[first:end]) + 2 * (end - first - 1)))
                at = end
            text.append("  ".join(parts).rstrip())
    return text


def whole_number(value: str | None, otherwise: int | None) -> int | None:
    """The number that an attribute begins with."""
    found = WHOLE_NUMBER.match(value or "")
    return int(found[1]) if found else otherwise


class PageText(HTMLParser):
    """Feeds on a page's HTML and gives its visible text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool]] = []  # every open element, whether it takes its content away, and whether its own text is invisible
        self.names: Counter[str] = Counter()  # of open elements
        self.blocks = [Block("html")]
        self.hidden = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        if tag in CLOSES_PARAGRAPH:
            self._close_within({"p"}, SCOPE_ENDS)
        elif tag in IMPLIED_ENDS:
            closed, stops = IMPLIED_ENDS[tag]
            self._close_within(closed, stops)
        if tag == "br":
            self.handle_data("\n" if self._preformatted() else "\v")
        if tag == "hr" and not self.hidden:
            self.blocks[-1].end_line()
        if tag in VOID:
            return
        if tag in BOXES:
            self.handle_data(" ")
        given = dict(attrs)
        style = given.get("style") or ""
        hides = tag in UNSEEN or self._within(UNSEEN_WITHIN, tag) or "hidden" in given or bool(HIDING_STYLE.search(style)) or (tag == "dialog" and "open" not in given)
        stated = VISIBILITY.findall(style)
        veiled = stated[-1].lower() != "visible" if stated else bool(self.open) and self.open[-1][2]
        self.open.append((tag, hides, veiled))
        self.names[tag] += 1
        self.hidden += hides
        if tag in BLOCKS:
            block = Block(tag, unseen=self.hidden > 0, preformatted=tag == "pre" or self._preformatted())
            if tag in ("td", "th"):
                rows = whole_number(given.get("rowspan"), 1)
                block.span = min(max(whole_number(given.get("colspan"), 1), 1), 1_000), rows if rows > 0 else 65_534 if rows == 0 else 1
            elif tag == "li":
                block.number = whole_number(given.get("value"), None)
            elif tag == "ol":
                block.items = whole_number(given.get("start"), 1) - 1
            self.blocks.append(block)

    def handle_endtag(self, tag: str) -> None:
        if self._within(SET_APART, tag) or tag in BOXES:
            self.handle_data(" ")
        stops = SCOPE_ENDS - {tag} if tag not in ("html", "body", "table") else set()
        self._close_within({tag}, stops)

    def handle_data(self, data: str) -> None:
        if data.strip(" \t\n\r\f\v"):
            self._end_head()
        if self.names["textarea"] and data != "\v":
            data = data.replace("\v", " ")
            self.blocks[-1].inline += [data if self._preformatted() else data.replace("\n", "\v")] if self._visible() else []
        elif self._visible():
            self.blocks[-1].inline.append(data if data in ("\v", "\n") or self._preformatted() else data.replace("\v", " "))

    def _end_head(self) -> None:
        """Close head if it is the innermost open element: authors may leave out its end tag."""
        if self.open and self.open[-1][0] == "head":
            self._close_last()

    def _within(self, parts: dict[str, set[str]], tag: str) -> bool:
        return any(tag in tags and self.names[outer] > 0 for outer, tags in parts.items())

    def _preformatted(self) -> bool:
        return self.blocks[-1].preformatted

    def _visible(self) -> bool:
        return not self.hidden and not (self.open and self.open[-1][2])

    def _close_within(self, tags: set[str], stops: set[str]) -> None:
        """Close the outermost open element of ``tags`` that lies inside the innermost of ``stops``."""
        if not any(self.names[tag] for tag in tags):
            return
        found = None
        for at in range(len(self.open) - 1, -1, -1):
            name = self.open[at][0]
            if name in tags:
                found = at
                if len(tags) == 1:
                    break
            elif name in stops:
                break
        while found is not None and len(self.open) > found:
            self._close_last()

    def _close_last(self) -> None:
        tag, hides, _ = self.open.pop()
        self.names[tag] -= 1
        self.hidden -= hides
        if tag not in BLOCKS:
            return
        block = self.blocks.pop()
        if block.unseen:
            return
        block.end_line()
        around = self.blocks[-1]
        around.end_line()
        if tag in ("td", "th") and around.tag == "tr":
            around.rows.append([Cell(block.lines, *block.span)])
        elif tag == "tr" and around.tag in ("table", "thead", "tbody", "tfoot"):
            around.rows.append([cell for one in block.rows for cell in one])
            around.add(block.lines)
        elif tag in ("thead", "tbody", "tfoot") and around.tag == "table":
            left = range(len(block.rows), 0, -1)  # no cell reaches beyond its group of rows
            around.rows += [[cell._replace(rows=min(cell.rows, most)) for cell in row] for most, row in zip(left, block.rows)]
            around.add(block.lines)
        elif tag == "li":
            around.items = around.items + 1 if block.number is None else block.number
            mark = f"{around.items}. " if around.tag == "ol" else "- "
            around.add([(mark if number == 0 else " " * len(mark) if line else "") + line for number, line in enumerate(block.lines)])
        else:
            lines = block.lines + aligned([[cell for one in block.rows for cell in one]] if tag == "tr" else block.rows)
            around.add(lines, spaced=tag in SPACED and not (tag in LISTS and around.tag == "li"))

    def text(self) -> str:
        self.close()
        while self.open:
            self._close_last()
        self.blocks[0].end_line()
        return "\n".join(self.blocks[0].lines)


def page_text(html: str | None) -> str:
    """The visible text of a page; empty for null and for pages that show nothing."""
    page = PageText()
    page.feed(html or "")
    return page.text()


def page_texts(pages: DataFrame) -> DataFrame:
    """``(page_id, text)`` per row of ``pages (page_id, html)``.

    Broken markup is read as far as it goes and never fails. Repeated rows give repeated
    results, other columns are ignored, and an empty table gives an empty result.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = [page_text(html.as_py()) for html in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], ["page_id", "text"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("html").cast("string").alias("html")).mapInArrow(each, "page_id long, text string")


def run_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of all pages."""
    return page_texts(read_documents(spark, data_dir, "pages"))
