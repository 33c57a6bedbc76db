"""Visible text of web pages, laid out as a browser would place it.

A tree builder closes and opens the tags that authors leave out, elements that a
browser doesn't show are skipped, and the rest is rendered with its paragraphs,
list markers and aligned table columns; pages laid out with tables keep the
paragraphs and lists inside the cells. Pages are independent, so Spark spreads
them over its tasks without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

#: A name and perhaps a value. As in browsers, a quote opens a string only right after the equals sign.
_ATTRIBUTE = r"""[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+|(?=>))|(?!\s*+=))"""
_TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++|{_ATTRIBUTE})*+)>", re.S)
_OPENS = re.compile(r"/?[a-zA-Z]|[!?]")
_ATTRIBUTES = re.compile(_ATTRIBUTE)
_USED = re.compile("hidden|style|start", re.I)
_UNSEEN = re.compile(r"(?:^|[;\s])(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.I)
_START = re.compile(r"\s*(\d{1,9})")

DEEPEST = 512
WIDEST = 60
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title".split())
NOT_SHOWN = frozenset("datalist head noscript script style template title".split())
IN_HEAD = frozenset("base link meta noscript script style template title".split())
PARAGRAPHS = frozenset("blockquote dl fieldset figure h1 h2 h3 h4 h5 h6 hr ol p pre table ul".split())
LINES = frozenset("address article aside body caption dd details div dt figcaption footer form header html legend li main nav option section summary tr".split())

TABLE_PARTS = frozenset("caption tbody td tfoot th thead tr".split())

#: What an opening tag ends, and the elements that shield what lies outside them.
_ROWS, _CELLS = frozenset({"tr", "td", "th"}), frozenset({"td", "th"})
ENDS = {
    "li": (frozenset({"li"}), frozenset({"ol", "ul"})), "dt": (frozenset({"dt", "dd"}), frozenset({"dl"})), "dd": (frozenset({"dt", "dd"}), frozenset({"dl"})),
    "td": (_CELLS, frozenset({"table"})), "th": (_CELLS, frozenset({"table"})), "tr": (_ROWS, frozenset({"table"})), "option": (frozenset({"option"}), frozenset({"select"})),
    **{x: (frozenset({"thead", "tbody", "tfoot", *_ROWS}), frozenset({"table"})) for x in ("thead", "tbody", "tfoot")},
    **{x: (frozenset({"p"}), frozenset({"td", "th", "table", "button"})) for x in (PARAGRAPHS | LINES) - {"li", "dt", "dd", "tr", "option", "body", "html", "caption"}},
}


def read_attributes(source: str) -> dict[str, str]:
    """Values by lower-case name; of a repeated name, the first counts."""
    found = {}
    for m in _ATTRIBUTES.finditer(source):
        rest, _, value = m[0][1:].partition("=")
        value = value.lstrip()
        found.setdefault((m[0][0] + rest.rstrip()).lower(), unescape(value[1:-1] if value[:1] in ("'", '"') else value))
    return found


class Node:
    """An element with its children: nodes and pieces of text."""

    __slots__ = ("children", "seen", "start", "tag")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.children = tag, []
        values = read_attributes(attributes) if _USED.search(attributes) else {}
        self.seen = tag not in NOT_SHOWN and "hidden" not in values and not _UNSEEN.search(values.get("style", ""))
        self.start = int(m[1]) if tag == "ol" and (m := _START.match(values.get("start", ""))) else 1


def build_tree(html: str) -> Node:
    """The page's elements; end tags without a start are ignored and missing tags are supplied.

    As in browsers, elements below DEEPEST levels become siblings, and a tag that
    never ends takes the rest of the page with it.
    """
    root = Node("html")
    stack, at = [root], 0

    def close(tags: frozenset, shields: frozenset) -> None:
        for k in range(len(stack) - 1, 0, -1):
            if stack[k].tag in tags:
                del stack[k:]
                return close(tags, shields)
            if stack[k].tag in shields:
                return None

    def open_(tag: str, attributes: str = "") -> None:
        node = Node(tag, attributes)
        stack[-1].children.append(node)
        if tag not in VOID and len(stack) < DEEPEST:
            stack.append(node)

    text = 0
    while (at := html.find("<", at)) >= 0:
        m = _TOKEN.match(html, at)
        if not m and _OPENS.match(html, at + 1):
            break
        if not m:
            at += 1
            continue
        if at > text:
            stack[-1].children.append(html[text:at])
        text = at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if m[1]:
            shields = frozenset() if tag in ("table", "body", "html") else frozenset({"table"}) if tag in _ROWS or tag.startswith("t") else frozenset({"td", "th"})
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].tag == tag:
                    del stack[k:]
                    break
                if stack[k].tag in shields:
                    break
            continue
        if tag in ("html", "body"):
            close(frozenset({"head"}), frozenset())
            continue
        if tag in TABLE_PARTS and not any(n.tag == "table" for n in stack):
            continue
        if stack[-1].tag == "head" and tag not in IN_HEAD:
            stack.pop()
        if tag in ENDS:
            close(*ENDS[tag])
        if tag in _CELLS and stack[-1].tag in ("table", "thead", "tbody", "tfoot"):
            open_("tr")
        open_(tag, m[3])
        if tag in RAW:
            end = re.compile(f"</{tag}\\s*>", re.I).search(html, at)
            (stack.pop() if stack[-1].tag == tag else Node(tag)).children.append(html[at : end.start() if end else len(html)])
            text = at = end.end() if end else len(html)
    end = at if at >= 0 else len(html)
    if end > text:
        stack[-1].children.append(html[text:end])
    return root


class _Page:
    """Text laid out so far, with the line breaks and the space that are due before the next word."""

    def __init__(self):
        self.parts: list[str] = []
        self.breaks, self.space, self.margin, self.marker = 0, False, "", ""
        self.rows: list[list[str]] = []

    def block(self, breaks: int) -> None:
        self.breaks, self.space = max(self.breaks, breaks), False

    def end_line(self) -> None:
        """A line break of the author's; a second one leaves a line blank."""
        self.breaks, self.space = min(self.breaks + 1, 2), False

    def write(self, text: str, kept: bool = False) -> None:
        words = text if kept else " ".join(text.split())
        if not words.strip("\n" if kept else None):
            self.space |= bool(text)
            return
        if self.parts and self.breaks:
            self.parts.append("\n" * self.breaks)
        elif self.parts and (self.space or text[0].isspace()) and not kept:
            self.parts.append(" ")
        if self.breaks or not self.parts:
            self.parts.append(self.marker or self.margin)
            self.marker = ""
        self.parts.append(words.replace("\n", f"\n{self.margin}") if kept else words)
        self.breaks, self.space = 0, not kept and text[-1].isspace()

    def text(self) -> str:
        return "".join(self.parts)


def _table_text(rows: list[list[str]]) -> str:
    """Rows as lines with aligned columns. A row with a cell of several lines puts its cells below each other instead.

    A column with a longer cell than WIDEST isn't padded, so that the text stays in proportion to the page.
    """
    flat = [not any("\n" in cell for cell in row) for row in rows]
    widths = [0] * max(map(len, rows))
    for row in (r for r, one_line in zip(rows, flat) if one_line):
        for k, cell in enumerate(row):
            widths[k] = max(widths[k], len(cell))
    widths = [w if w <= WIDEST else 0 for w in widths]
    parts = []
    for k, row in enumerate(rows):
        if k:
            parts.append("\n" if flat[k - 1] and flat[k] else "\n\n")
        parts.append("  ".join(cell.ljust(w) for cell, w in zip(row, widths)).rstrip() if flat[k] else "\n\n".join(filter(None, row)))
    return "".join(parts)


def render(root: Node) -> str:
    """The text of all visible elements. Works with a stack of its own, so that nesting can be as deep as it likes."""
    pages, lists, kept = [_Page()], [], 0
    stack: list[tuple[Node, Iterator]] = [(root, iter(root.children))]
    while stack:
        node, children = stack[-1]
        child = next(children, None)
        page = pages[-1]
        if isinstance(child, str):
            if node.tag not in ("table", "thead", "tbody", "tfoot", "tr"):
                page.write(unescape(child) if "&" in child else child, kept > 0)
            elif child.strip():
                pages[-1].write(unescape(child))
            continue
        if child is not None:
            if not child.seen:
                continue
            tag = child.tag
            if tag == "br":
                page.end_line()
            elif tag in PARAGRAPHS or tag in LINES:
                page.block(2 if tag in PARAGRAPHS and not (lists and tag in ("ol", "ul")) else 1)
            if tag in ("ol", "ul"):
                lists.append([tag, child.start, page.margin])
            elif tag == "li":
                kind, number, margin = lists[-1] if lists else ("ul", 1, page.margin)
                mark = f"{number}. " if kind == "ol" else "- "
                page.marker, page.margin = margin + mark, margin + " " * len(mark)
                if lists:
                    lists[-1][1] += 1
            elif tag == "pre":
                kept += 1
            elif tag == "table":
                pages.append(_Page())
            elif tag == "tr":
                page.rows.append([])
            elif tag in _CELLS:
                pages.append(_Page())
            stack.append((child, iter(child.children)))
            continue
        stack.pop()
        tag = node.tag
        if tag in ("ol", "ul") and lists:
            page.margin = lists.pop()[2]
        elif tag == "li":
            page.marker, page.margin = "", lists[-1][2] if lists else ""
        elif tag == "pre":
            kept -= 1
        elif tag in _CELLS:
            cell = pages.pop().text().strip("\n")
            if "\n" not in cell:
                cell = " ".join(cell.split())
            if not pages[-1].rows:
                pages[-1].rows.append([])
            pages[-1].rows[-1].append(cell)
        elif tag == "table":
            inner = pages.pop()
            rows = [r for r in inner.rows if any(r)]
            for text in (inner.text(), _table_text(rows) if rows else ""):
                if text:
                    pages[-1].block(1)
                    pages[-1].write(text, kept=True)
        if tag in PARAGRAPHS or tag in LINES:
            pages[-1].block(2 if tag in PARAGRAPHS and not (lists and tag in ("ol", "ul")) else 1)
    return pages[0].text()


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [render(build_tree(html.as_py())) if html.is_valid else None for html in batch.column("html")]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), pa.array(texts, pa.string())], names=["page_id", "text"])


def visible_text(pages: DataFrame) -> DataFrame:
    """page_id and text of every page. Null html gives null, html that shows nothing an empty text."""
    return pages.select("page_id", "html").mapInArrow(_extract, "page_id long, text string")
