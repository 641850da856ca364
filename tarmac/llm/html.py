"""Renders web pages as plain text the way a browser lays them out.

A small tree builder supplies the end tags that HTML leaves out and drops what is not
shown. The renderer keeps the layout: blank lines between blocks, list marks with their
indent, preformatted text, and table cells padded to columns. Tables that only arrange a
page become plain blocks, cell after cell.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Generator, Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import zip_longest
from textwrap import wrap

import pyarrow as pa
from pyspark.sql import DataFrame

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>", re.S)
_SPACE = re.compile(r"[ \t\n\r\f]+")
_ATTRIBUTE = re.compile(r"([^\s/>=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]*)))?")
_MAY_HIDE = re.compile("hidden|style", re.I)
_HIDING_STYLE = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.I)
_ORDERED_FROM = re.compile(r"(?:^|\s)start\s*=\s*[\"']?(\d{1,9})")

# A colgroup holds nothing that is shown, and its end tag is often left out.
VOID = frozenset("area base br col colgroup embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
UNSEEN = frozenset("head script style template iframe noembed noframes datalist noscript title object audio video canvas svg".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr".split())
BLOCK = SPACED | frozenset(
    "address article aside body dd details dialog div dt fieldset figcaption footer form header html legend li main nav "
    "section summary tr caption tbody thead tfoot optgroup option".split()
)
# What a start tag closes when it is still open, and the elements such a search stays inside.
_CLOSES = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th", "caption"), "td": ("td", "th", "caption"), "th": ("td", "th", "caption"),
    "tbody": ("tbody", "thead", "tfoot", "tr", "td", "th", "caption"), "tfoot": ("tbody", "thead", "tr", "td", "th", "caption"),
    "thead": ("caption",),
    "option": ("option",), "optgroup": ("option", "optgroup"), "body": ("head",),
}
_INSIDE = {"li": ("ul", "ol"), "dt": ("dl",), "dd": ("dl",)}
# Stands for the edge of a block in preformatted text; pages can't hold this character.
_EDGE = "\0"
# Text in a cell is wrapped at this width if the table has columns after it; longer words stay whole.
WIDEST_CELL = 80


@dataclass
class Node:
    tag: str
    attributes: str = ""
    children: list = field(default_factory=list)


def is_hidden(attributes: str) -> bool:
    """Whether the attributes of a start tag hide its element."""
    if not _MAY_HIDE.search(attributes):
        return False
    values: dict[str, str] = {}
    for name, *value in _ATTRIBUTE.findall(attributes):
        values.setdefault(name.lower(), unescape("".join(value)))
    return "hidden" in values or bool(_HIDING_STYLE.search(values.get("style", "")))


def build_tree(page: str) -> Node:
    """Tree of the shown elements and texts of a page."""
    root = Node("html")
    stack, at = [root], 0
    # How many elements of each kind are open, so that a search starts only if it can end.
    open_tags: Counter[str] = Counter()

    def close(depth: int) -> None:
        open_tags.subtract(n.tag for n in stack[depth:])
        del stack[depth:]

    while at < len(page):
        token = _TOKEN.search(page, at)
        text = page[at : token.start() if token else len(page)]
        if text:
            stack[-1].children.append(unescape(text))
        if not token:
            break
        at, tag = token.end(), (token[2] or "").lower()
        if not tag:
            continue
        if token[1]:
            if open_tags[tag] > 0:
                close(next(d for d in range(len(stack) - 1, 0, -1) if stack[d].tag == tag))
            continue
        raw = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*>", re.I) if tag in RAW else None
        if raw:
            end = raw.search(page, at)
            content, at = page[at : end.start() if end else len(page)], end.end() if end else len(page)
            if tag not in UNSEEN and not is_hidden(token[3]):
                stack[-1].children.append(Node(tag, "", [unescape(content)]))
            continue
        closes = _CLOSES.get(tag, ("p", "head") if tag in BLOCK else ())
        inside = _INSIDE.get(tag, ("table",))
        for depth in range(len(stack) - 1, 0, -1) if any(open_tags[t] > 0 for t in closes) else ():
            if stack[depth].tag in inside:
                break
            if stack[depth].tag in closes:
                close(depth)
        node = Node(tag, token[3])
        stack[-1].children.append(node)
        if tag not in VOID and not token[3].endswith("/"):
            stack.append(node)
            open_tags[tag] += 1
    return root


def unnested(steps: Generator) -> object:
    """Result of a generator that yields further generators in place of calling itself.

    They wait on a list and not on the interpreter's stack, so elements may be nested to any depth.
    """
    waiting, result = [steps], None
    while waiting:
        try:
            waiting.append(waiting[-1].send(result))
            result = None
        except StopIteration as end:
            waiting.pop()
            result = end.value
    return result


class Layout:
    """Lines of text under construction."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line = ""
        self.indent = ""
        self.mark = ""

    def write(self, text: str) -> None:
        text = _SPACE.sub(" ", text)
        self.line += text.lstrip() if not self.line or self.line.endswith((" ", "\n")) else text

    def end_line(self, blank: bool = False) -> None:
        if self.line.strip():
            lead = self.indent[: len(self.indent) - len(self.mark)] + self.mark
            self.lines.append((lead + self.line).rstrip())
            self.mark = ""
        self.line = ""
        if blank and self.lines and self.lines[-1]:
            self.lines.append("")

    def place(self, lines: Iterable[str]) -> None:
        """Adds lines that are laid out already."""
        for line in lines:
            if line.strip():
                self.line = line
                self.end_line()
            else:
                self.lines.append("")


def _wrapped(line: str) -> list[str]:
    return wrap(line, WIDEST_CELL, break_long_words=False, break_on_hyphens=False) if len(line) > WIDEST_CELL else [line]


def _holds(node: Node, tags: tuple[str, ...]) -> bool:
    """Whether an element has one of the tags in it, outside of tables within."""
    left = [node]
    while left:
        for child in left.pop().children:
            if isinstance(child, Node):
                if child.tag in tags:
                    return True
                if child.tag != "table":
                    left.append(child)
    return False


def _preformatted(node: Node) -> str:
    """Text of an element as it stands, whatever elements are in it."""
    parts, left = [], [node]
    while left:
        part = left.pop()
        if isinstance(part, str):
            parts.append(part.replace(_EDGE, "") if part is not _EDGE else part)
        elif part.tag == "br":
            parts.append("\n")
        elif part is node or part.tag not in UNSEEN and not is_hidden(part.attributes):
            # A block inside begins and ends a line.
            edge = [_EDGE] if part is not node and part.tag in BLOCK else []
            left += [*edge, *reversed(part.children), *edge]
    return re.sub(f"\n?{_EDGE}+\n?", "\n", "".join(parts)).strip("\n")


def _sort_table(node: Node, rows: list[list[Node]], outside: list[Node | str], row: list[Node] | None = None) -> Generator:
    """Adds the cells of a table to its rows, and what is shown but stands in no cell to ``outside``."""
    for child in node.children:
        if isinstance(child, str):
            outside.append(child)
        elif child.tag in UNSEEN or is_hidden(child.attributes):
            continue
        elif child.tag in ("td", "th"):
            if row is None:
                rows.append(row := [])
            row.append(child)
        elif child.tag == "tr":
            rows.append(cells := [])
            outside.append(" ")
            yield _sort_table(child, rows, outside, cells)
            row = None
        elif child.tag in ("tbody", "thead", "tfoot"):
            yield _sort_table(child, rows, outside)
            row = None
        elif _holds(child, ("tr", "td", "th")):
            yield _sort_table(child, rows, outside, row)
        else:
            outside.append(child)


def _table(table: Node, out: Layout) -> Generator:
    rows: list[list[Node]] = []
    outside: list[Node | str] = []
    yield _sort_table(table, rows, outside)
    # Like a browser, show what stands in no cell before the table.
    for part in outside:
        if isinstance(part, str):
            out.write(part)
        else:
            yield _render(part, out)
    out.end_line()
    cells = []
    for row in rows:
        cells.append([])
        for cell in row:
            cells[-1].append((yield _rendered(cell)).split("\n"))
    columns = max(map(len, cells), default=0)
    # Tables of one column, and those with blocks of text or tables in a cell, only arrange the page.
    if columns < 2 or any("" in c[1:] for row in cells for c in row) or any(_holds(c, ("table",)) for row in rows for c in row):
        for lines in (c for row in cells for c in row):
            out.end_line(blank=len(lines) > 1)
            out.place(lines)
            out.end_line(blank=len(lines) > 1)
        return
    cells = [[[part for line in c for part in _wrapped(line)] if i < columns - 1 else c for i, c in enumerate(row)] for row in cells]
    widths = [min(WIDEST_CELL, max(len(line) for row in cells if i < len(row) for line in row[i])) for i in range(columns)]
    for row in cells:
        out.place("  ".join(c.ljust(w) for c, w in zip(line, widths)) for line in zip_longest(*row, fillvalue=""))


def _render(node: Node, out: Layout) -> Generator:
    tag = node.tag
    if tag in UNSEEN or is_hidden(node.attributes):
        return
    if tag == "br":
        lines = len(out.lines)
        out.end_line()
        if len(out.lines) == lines and out.lines:
            out.end_line(blank=True)
        return
    if tag in BLOCK:
        out.end_line(blank=tag in SPACED and not (tag in ("ul", "ol") and out.indent))
    if tag == "pre":
        for line in _preformatted(node).split("\n"):
            lead = out.indent[: len(out.indent) - len(out.mark)] + out.mark
            out.lines.append((lead + line).rstrip())
            out.mark = ""
    elif tag == "table":
        yield _table(node, out)
    else:
        before = out.indent
        start = _ORDERED_FROM.search(node.attributes) if tag == "ol" else None
        number = int(start[1]) if start else 1
        for child in node.children:
            if isinstance(child, str):
                out.write(child)
            elif child.tag == "li" and tag in ("ul", "ol"):
                mark = f"{number}. " if tag == "ol" else "- "
                number += 1
                out.end_line()
                out.indent, out.mark = before + " " * len(mark), mark
                yield _render(child, out)
                out.indent, out.mark = before, ""
            else:
                yield _render(child, out)
    if tag in BLOCK:
        out.end_line(blank=tag in SPACED and not (tag in ("ul", "ol") and out.indent))


def _rendered(node: Node) -> Generator:
    out = Layout()
    yield _render(node, out)
    out.end_line()
    return "\n".join(out.lines).strip("\n")


def render(node: Node) -> str:
    return unnested(_rendered(node))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 200):
            part = batch.slice(at, 200)
            texts = [render(build_tree(page or "")) for page in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("page_id"), pa.array(texts, pa.string())], ["page_id", "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """The visible text of every row of ``pages`` (``page_id``, ``html``), laid out in lines.

    Returns ``page_id`` and ``text``. A null or empty page gives an empty text, a page that
    is not HTML its own text; unclosed and misnested tags are repaired, and repeated rows
    are rendered each.
    """
    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "html").mapInArrow(_texts, f"page_id {kind}, text string")
