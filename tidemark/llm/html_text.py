"""HTML extraction: pages rendered to plain text the way a browser lays them out."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.words import frees_memory
from tidemark.session import read_table

MARKUP = re.compile("<(?=[a-zA-Z!?/])")
NAME = re.compile(r"</?([a-zA-Z][^\s/>]*)")
BODY = re.compile("(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>")
MARK = re.compile("[>\"']")
SPACES = re.compile(r"[ \t\n\f\r]+")
ATTRIBUTE = re.compile(r"""([^\s/=>][^\s/=>]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+)))?""")
START = re.compile(r"\s*(\d{1,9})")

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
UNSEEN = {"head", "script", "style", "template", "title", "noscript", "object", "iframe", "select",
          "datalist", "audio", "video", "canvas"}
RAW = {"script", "style", "title", "textarea", "iframe", "noscript"}
# Any other tag, and any text, ends a head that is still open.
IN_HEAD = {"html", "head", "title", "base", "basefont", "bgsound", "link", "meta", "script", "style", "template", "noscript", "noframes"}
# Parts of drawings and formulas that aren't shown where they stand, and parts that hold HTML again.
UNDRAWN = {"defs", "desc", "metadata", "symbol", "clippath", "mask", "pattern", "marker", "annotation", "annotation-xml"}
HOLDS_HTML = {"foreignobject", "desc", "title", "mi", "mo", "mn", "ms", "mtext", "annotation-xml"}
WIDEST = 80  # columns with longer lines aren't padded
DEEPEST = 20  # lists within more lists aren't indented further
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Blocks with an empty line around them, and blocks that only start a line.
APART = {"p", "blockquote", "pre", "ul", "ol", "dl", "figure", "table", "hr", *HEADINGS}
BLOCKS = APART | {"address", "article", "aside", "body", "center", "dd", "details", "dialog", "div", "dt", "fieldset",
                  "figcaption", "footer", "form", "header", "hgroup", "html", "legend", "li", "main", "menu", "nav",
                  "search", "section", "summary", "caption", "tr", "td", "th", "thead", "tbody", "tfoot"}
# A tag that opens ends those elements, up to the nearest element of the second set.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    **{x: ({"thead", "tbody", "tfoot", "caption"}, {"table"}) for x in ("thead", "tbody", "tfoot")},
    **{x: ({"p"}, {"td", "th", "li", "table", "button"}) for x in BLOCKS - {
        "li", "dt", "dd", "td", "th", "tr", "thead", "tbody", "tfoot", "caption", "html", "body"}},
}

# Tags that end a drawing or formula that is still open.
ENDS_DRAWING = HEADINGS | {
    "b", "big", "blockquote", "body", "br", "center", "code", "dd", "div", "dl", "dt", "em", "embed", "head", "hr", "i", "img",
    "li", "listing", "menu", "meta", "nobr", "ol", "p", "pre", "ruby", "s", "small", "span", "strong", "strike", "sub", "sup",
    "table", "tt", "u", "ul", "var"}


def read_attributes(source: str) -> dict[str, str]:
    """Attributes by lower-case name; the first of equal names counts."""
    found: dict[str, str] = {}
    for name, *values in ATTRIBUTE.findall(source):
        found.setdefault(name.lower(), unescape("".join(values)))
    return found


def hides(attributes: dict[str, str]) -> bool:
    """Whether the hidden attribute or the inline style hides an element; a display in the style overrides the attribute."""
    style = {}
    for declaration in attributes.get("style", "").lower().split(";"):
        name, _, value = declaration.partition(":")
        style[name.strip()] = value.replace("!", " ").strip().split(" ")[0]
    return style.get("display", "none" if "hidden" in attributes else "") == "none" or style.get("visibility") == "hidden"


class Markup:
    """Finds the comments and tags of a page in time that grows with its length, however many stay open."""

    def __init__(self, html: str):
        self.html, self.last = html, html.rfind(">")
        self.open: set[int] = set()  # quotes from which no tag ends
        self.clear = (0, -1)  # a range without quotes and ends of tags, and what follows it

    def body_end(self, at: int) -> int:
        """Where the tag ends whose name ends at ``at``; -1 if it stays open."""
        if not self.open:
            body = BODY.match(self.html, at)
            if body:
                return body.end()
        seen = []
        while True:
            if not self.clear[0] <= at <= self.clear[1]:
                mark = MARK.search(self.html, at)
                self.clear = (at, mark.start() if mark else len(self.html))
            at = self.clear[1]
            if self.html[at:at + 1] == ">":
                return at + 1
            seen.append(at)
            to = -1 if at in self.open or at == len(self.html) else self.html.find(self.html[at], at + 1)
            if to < 0:
                self.open.update(seen)
                return -1
            at = to + 1

    def next(self, at: int) -> tuple[int, int, str, bool, str]:
        """Start and end of the next comment or tag, a tag's name, whether it is an end tag, and its attributes."""
        while (found := MARKUP.search(self.html, at)):
            start = found.start()
            if self.html.startswith("<!--", start):
                end = self.html.find("-->", start + 4)
                return start, len(self.html) if end < 0 else end + 3, "", False, ""
            if start > self.last:
                at = self.html.find("<!--", start)
                if at < 0:
                    break
                continue
            name = NAME.match(self.html, start)
            if not name:
                return start, self.html.find(">", start) + 1, "", False, ""
            end = self.body_end(name.end())
            if end >= 0:
                return start, end, name[1].lower(), self.html[start + 1] == "/", self.html[name.end():end - 1]
            if self.html[start + 1] == "/":
                return start, self.html.find(">", start) + 1, "", False, ""
            at = start + 1
        return len(self.html), len(self.html), "", False, ""


class Flow:
    """Text of one flow of blocks: a page or a table cell."""

    def __init__(self):
        self.parts: list[str] = []
        self.breaks = 0  # line feeds due before the next text
        self.space = False

    def text(self, words: str, keep_spaces: bool) -> None:
        if keep_spaces:
            self.put(words)
            return
        shown = SPACES.sub(" ", words)
        if shown == " ":
            self.space = True
        elif shown:
            self.space |= shown[0] == " "
            self.put(shown.strip(" "))
            self.space = shown[-1] == " "

    def put(self, words: str) -> None:
        if self.parts:
            self.parts.append("\n" * self.breaks if self.breaks else " " * self.space)
        self.parts.append(words)
        self.breaks, self.space = 0, False

    def line(self, breaks: int) -> None:
        self.breaks, self.space = max(self.breaks, breaks), False

    def result(self) -> str:
        return "".join(self.parts)


class Element:
    __slots__ = ("name", "hidden", "flow", "drawing", "number", "rows")

    def __init__(self, name: str, hidden: bool, flow: Flow, drawing: bool = False):
        self.name, self.hidden, self.flow = name, hidden, flow
        self.drawing = drawing  # what it holds is SVG or MathML
        self.number: int | None = None  # the next number of an ordered list
        self.rows: list[list[str]] = []  # finished cells of a table


def aligned(rows: list[list[str]]) -> str:
    """Cells in columns: each row's lines, padded to the widest line of their column unless that is very wide."""
    rows = [[cell.split("\n") for cell in row] for row in rows if row]
    widths = [max(len(line) for row in rows if k < len(row) for line in row[k])
              for k in range(max(map(len, rows), default=0))]
    widths = [w if w <= WIDEST else 0 for w in widths]
    lines = []
    for row in rows:
        for at in range(max(map(len, row))):
            cells = ((cell[at] if at < len(cell) else "").ljust(w) for cell, w in zip(row, widths))
            lines.append("  ".join(cells).rstrip())
    return "\n".join(lines)


class Page:
    """A page being rendered; the open elements are the branch of the tree that grows."""

    def __init__(self):
        self.open = [Element("", False, Flow())]
        self.counts: dict[str, int] = {}
        self.lists: list[Element] = []  # the open ones
        self.tables: list[Element] = []

    def close(self) -> None:
        element, parent = self.open.pop(), self.open[-1]
        name = element.name
        self.counts[name] -= 1
        for kept in (self.lists, self.tables):
            if kept and kept[-1] is element:
                kept.pop()
        if name in ("td", "th") and element.flow is not parent.flow:
            table = self.tables[-1] if self.tables else None
            if table and not table.hidden and not element.hidden:
                if not table.rows:
                    table.rows.append([])
                table.rows[-1].append(element.flow.result())
        elif name == "table" and not element.hidden:
            if any(element.rows):
                parent.flow.line(2)
                parent.flow.put(aligned(element.rows))
            parent.flow.line(2)
        elif name in BLOCKS and not element.hidden:
            parent.flow.line(2 if name in APART and not self.counts.get("li") else 1)
        elif name == "text" and element.drawing and not element.hidden:
            parent.flow.line(1)

    def close_through(self, names: set[str], limits: set[str]) -> None:
        """End the nearest open element of those names, and what it holds, unless a limit stands between."""
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].name in names:
                while len(self.open) > at:
                    self.close()
                return
            if self.open[at].name in limits:
                return

    def start(self, name: str, source: str) -> bool:
        """Take in a start tag; tells whether an element is open now."""
        if self.open[-1].name == "head" and name not in IN_HEAD:
            self.close()
        if name in ENDS_DRAWING:
            while self.open[-1].drawing:
                self.close()
        if name in ENDS:
            names, limits = ENDS[name]
            if any(self.counts.get(x) for x in names):
                self.close_through(names, limits)
        parent = self.open[-1]
        if name in VOID:
            if not parent.hidden and name == "br":
                parent.flow.breaks, parent.flow.space = parent.flow.breaks + 1, False
            elif not parent.hidden and name == "hr":
                parent.flow.line(2)
            return False
        if parent.drawing and source.endswith("/"):
            return False
        attributes = read_attributes(source) if source.strip() else {}
        hidden = parent.hidden or name in UNSEEN or (parent.drawing and name in UNDRAWN) or (bool(attributes) and hides(attributes))
        drawing = name in ("svg", "math") or (parent.drawing and name not in HOLDS_HTML)
        element = Element(name, hidden, parent.flow, drawing)
        self.open.append(element)
        self.counts[name] = self.counts.get(name, 0) + 1
        if name in ("ul", "ol", "menu"):
            self.lists.append(element)
        elif name == "table":
            self.tables.append(element)
        if hidden:
            return True
        if name in ("td", "th") and self.counts.get("table"):
            element.flow = Flow()
        elif name == "tr" and self.counts.get("table"):
            self.tables[-1].rows.append([])
        elif name in BLOCKS:
            element.flow.line(2 if name in APART and not self.counts.get("li") else 1)
        elif name == "text" and drawing:
            element.flow.line(1)
        if name == "ol":
            start = START.match(attributes.get("start", ""))
            element.number = int(start[1]) if start else 1
        elif name == "li":
            lists, mark = self.lists, "-"
            if lists and lists[-1].number is not None:
                mark, lists[-1].number = f"{lists[-1].number}.", lists[-1].number + 1
            element.flow.put("  " * min(max(0, len(lists) - 1), DEEPEST) + mark)
            element.flow.space = True
        return True

    def end(self, name: str) -> None:
        if self.counts.get(name):
            self.close_through({name}, {"table"} if name not in ("table", "body", "html") else set())


def render(html: str) -> str:
    """All visible text of a page, with its blocks, lists and table columns."""
    page, at, size, markup = Page(), 0, len(html), Markup(html)
    while at < size:
        start, end, name, ends, source = markup.next(at)
        words = html[at:start]
        if page.open[-1].name == "head" and words.strip(" \t\n\f\r"):
            page.close()
        here = page.open[-1]
        if words and not here.hidden:
            here.flow.text(unescape(words) if "&" in words else words, bool(page.counts.get("pre")))
        at = end
        if not name:
            continue
        if ends:
            page.end(name)
            continue
        if page.start(name, source) and name in RAW:  # its content isn't markup
            stop = re.compile(rf"</{name}", re.I).search(html, at)
            end = stop.start() if stop else size
            if name == "textarea" and end > at and not page.open[-1].hidden:
                page.open[-1].flow.text(unescape(html[at:end]).removeprefix("\n"), True)
            at = end
    while len(page.open) > 1:
        page.close()
    return page.open[0].flow.result()


def extract_text(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url and its visible text.

    Blocks start lines, paragraphs and headings stand between empty lines, list
    items carry a dash or their number, and table cells are padded into columns.
    Text fields, drawings and formulas give the text that they show. Scripts,
    styles, the head, form choices and elements hidden by attribute or inline
    style are left out. End tags that HTML lets authors omit are implied.

    Odd input: null html gives null, html without visible text an empty string;
    unclosed and misnested tags never fail. Repeated rows and null ids are
    rendered like others. Other columns are ignored.
    """

    @frees_memory
    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = [None if html is None else render(html) for html in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(text, pa.string())], ["page_id", "url", "text"])

    return (pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
            .mapInArrow(rendered, "page_id long, url string, text string"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible text of every row of the pages table."""
    return extract_text(read_table(spark, tables_dir, "pages"))
