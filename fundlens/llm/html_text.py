"""Visible text of web pages, laid out as a reader sees it.

A small tree builder supplies the tags that authors leave out. A second pass leaves out
what is not shown and writes the rest: blocks apart from each other, lists with their
marks, and tables with their columns aligned.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.llm.texts import text_function

VOID = set("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = set(
    "head script style template noscript title iframe object datalist".split()
)
# Parts of drawings and formulas that are not displayed where they stand.
HIDDEN_INSIDE = {
    "svg": set("clippath defs desc marker mask metadata pattern symbol".split()),
    "math": set("annotation annotation-xml mphantom".split()),
}
BLOCKS = set(
    "address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary "
    "table tr ul caption tbody thead tfoot".split()
)
SPACED = set("p blockquote dl figure h1 h2 h3 h4 h5 h6 ol pre table ul menu".split())
# An opening tag ends an open element named before the colon, up to an enclosing one after it.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tfoot": ({"thead", "tbody"}, {"table"}),
    "option": ({"option"}, {"select"}),
    "body": ({"head"}, {"html"}),
}
# Any other tag, and any text, ends an open head.
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
TABLE_PARTS = set("caption td th tr thead tbody tfoot".split())
INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(hidden|collapse)", re.I)
MOST_DEEP = 200


@dataclass
class Node:
    tag: str
    shown: bool = True
    start: int = 1
    children: list = field(default_factory=list)
    attrs: dict = field(default_factory=dict)


def number(value: str | None, otherwise: int) -> int:
    """An attribute that should be a whole number."""
    return int(value) if value and re.fullmatch(r"-?\d{1,9}", value, re.A) else otherwise


class TreeBuilder(HTMLParser):
    """Elements and texts of a page, with implied end tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("html")
        self.open = [self.root]
        # A hidden element beyond the greatest depth, and how many of its kind are open.
        self.skipped, self.n_skipped = "", 0

    def close_up_to(self, tags: set[str], within: set[str]) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag in tags:
                del self.open[k:]
                return
            if self.open[k].tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.skipped:
            self.n_skipped += tag == self.skipped
            return
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self.open.pop()
        if tag in BLOCKS:
            self.close_up_to({"p"}, {"td", "th", "table", "button"})
        if tag in ENDS:
            self.close_up_to(*ENDS[tag])
        values = dict(attrs)
        shown = tag not in HIDDEN and "hidden" not in values
        shown = shown and not INVISIBLE.search(values.get("style") or "")
        for outer, parts in HIDDEN_INSIDE.items():
            shown = shown and not (tag in parts and any(n.tag == outer for n in self.open))
        node = Node(tag, shown, number(values.get("start"), 1), attrs=values)
        self.open[-1].children.append(node)
        # Beyond a fixed depth elements stand beside each other, so no page is too deep to read.
        if tag not in VOID and len(self.open) < MOST_DEEP:
            self.open.append(node)
        elif tag not in VOID and not shown:
            self.skipped, self.n_skipped = tag, 1

    def handle_endtag(self, tag: str) -> None:
        if self.skipped:
            self.n_skipped -= tag == self.skipped
            if not self.n_skipped:
                self.skipped = ""
            return
        if tag == "table":
            self.close_up_to({tag}, set())
        else:
            self.close_up_to({tag}, {"table"} if tag in TABLE_PARTS else {"td", "th", "table"})

    def handle_data(self, data: str) -> None:
        if self.skipped:
            return
        if self.open[-1].tag == "head" and data.strip():
            self.open.pop()
        self.open[-1].children.append(data)


class Writer:
    """Text of a tree: runs of blanks become one, and blocks start on new lines."""

    def __init__(self):
        self.parts: list[str] = []
        self.breaks = 0
        self.blank = False

    def line(self, breaks: int) -> None:
        self.breaks = max(self.breaks, breaks)

    def write(self, text: str, exact: bool = False) -> None:
        if exact:
            body = text
        else:
            body = " ".join(text.split())
            self.blank |= text[:1].isspace()
        if body:
            if self.parts:
                self.parts.append("\n" * self.breaks if self.breaks else " " * self.blank)
            self.parts.append(body)
            self.breaks = 0
            self.blank = False
        self.blank |= text[-1:].isspace() and not exact

    def text(self) -> str:
        return "".join(self.parts)


def inside(node: Node, tags: set[str]) -> list[Node]:
    """The outermost elements with some tags inside an element."""
    found = []
    for child in node.children:
        if isinstance(child, Node):
            found += [child] if child.tag in tags else inside(child, tags) if child.shown else []
    return found


def shown_options(select: Node) -> list[Node]:
    """The chosen option of a drop-down field, or all options of a list field."""
    options = inside(select, {"option"})
    size = select.attrs.get("size") or ""
    if "multiple" in select.attrs or re.fullmatch(r"0*([2-9]|[1-9]\d+)", size, re.A):
        return [o for o in options if o.shown]
    chosen = [o for o in options if "selected" in o.attrs]
    return chosen[-1:] or [o for o in options if "disabled" not in o.attrs][:1]


def render(node: Node, out: Writer, exact: bool = False) -> None:
    """Write what an element shows."""
    item = node.start
    for child in node.children:
        if isinstance(child, str):
            if node.tag != "details" or "open" in node.attrs:
                out.write(child, exact)
        elif not child.shown:
            continue
        elif node.tag == "details" and "open" not in node.attrs and child.tag != "summary":
            continue
        elif child.tag == "br":
            out.breaks += 1
        elif child.tag == "select":
            for k, option in enumerate(shown_options(child)):
                out.line(int(k > 0))
                label = option.attrs.get("label")
                render(Node("option", children=[label]) if label else option, out)
        elif child.tag == "svg":
            for label in inside(child, {"text", "foreignobject"}):
                if label.shown:
                    out.line(1)
                    render(label, out)
                    out.line(1)
        elif child.tag == "table":
            out.line(2)
            for row in table_lines(child):
                out.write(row, exact=True)
                out.line(1)
            out.line(2)
        else:
            apart = child.tag in SPACED and node.tag != "li"
            gap = 2 if apart else int(child.tag in BLOCKS)
            out.line(gap)
            if child.tag == "li":
                inner = Writer()
                render(child, inner, exact)
                item = number(child.attrs.get("value"), item)
                mark = f"{item}. " if node.tag == "ol" else "- "
                item += 1
                out.write(mark + inner.text().replace("\n", "\n" + " " * len(mark)), exact=True)
            else:
                render(child, out, exact or child.tag == "pre")
            out.line(gap)


def rows_of(node: Node) -> list[Node]:
    """The rows of a table, also inside its sections; anything else stands as a row."""
    rows = []
    for child in node.children:
        if isinstance(child, str):
            rows += [Node("tr", children=[child])] if child.strip() else []
        elif child.shown and child.tag in {"thead", "tbody", "tfoot"}:
            rows += rows_of(child)
        elif child.shown:
            rows.append(child if child.tag == "tr" else Node("tr", children=[child]))
    return rows


def table_lines(table: Node) -> list[str]:
    """Lines of a table, every column as wide as its widest cell."""
    grid = []
    # How many more rows a cell above reaches down into, by column.
    taken: dict[int, int] = {}
    for row in rows_of(table):
        cells = []
        for child in row.children:
            if isinstance(child, str) and not child.strip() or isinstance(child, Node) and not child.shown:
                continue
            inner = Writer()
            whole = isinstance(child, str) or child.tag in {"select", "svg"}
            render(Node("td", children=[child]) if whole else child, inner)
            while taken.get(len(cells), 0):
                taken[len(cells)] -= 1
                cells.append("")
            attrs = {} if isinstance(child, str) else child.attrs
            across = min(max(number(attrs.get("colspan"), 1), 1), 1_000)
            for k in range(across):
                taken[len(cells) + k] = max(number(attrs.get("rowspan"), 1), 1) - 1
            cells += [" ".join(inner.text().split()), *[""] * (across - 1)]
        for column in [c for c in taken if c >= len(cells)]:
            taken[column] = max(0, taken[column] - 1)
        if any(cells):
            grid.append(cells)
    widths = [
        max(len(row[k]) for row in grid if k < len(row)) for k in range(max(map(len, grid), default=0))
    ]
    # One very long cell must not pad every other row to its own length.
    widths = [min(w, 40) for w in widths]
    return ["  ".join(c.ljust(w) for c, w in zip(row, widths)).rstrip() for row in grid]


def visible_text(html: str) -> str:
    """All text that a page shows, without its markup."""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    out = Writer()
    render(builder.root, out)
    return out.text()


def text_of(html: Column) -> Column:
    """The visible text of each page; null and empty pages give an empty text."""

    def body(column: pa.Array) -> pa.Array:
        return pa.array([visible_text(h) if h else "" for h in column.to_pylist()], pa.string())

    return text_function(body, "string")(html)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and visible ``text`` of every page, repeated rows included."""
    return pages.select("page_id", "url", text_of(F.col("html")).alias("text"))
