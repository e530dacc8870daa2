"""Render HTML pages to the text a reader would see.

A tree builder closes the tags that HTML lets authors leave out (`</p>`, `</li>`,
`</td>`, ...), and a renderer walks the tree: blocks start on a line of their own,
paragraphs and headings are set off by an empty line, list items get their bullet or
number and are indented, table cells line up in columns, and whatever is not shown
(scripts, styles, the head, hidden elements) is left out.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?/](?![a-zA-Z])[^>]*+(?:>|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"([^\s/][^\s/=]*+)(?:\s*+=\s*+(?:\"([^\"]*+)\"?+|'([^']*+)'?+|(\S++))?+)?+")
HIDING = re.compile(r"hidden|style|display|visibility", re.IGNORECASE)  # a tag without any of these names is shown
DECLARATION = re.compile(r"(?:^|;)\s*+(display|visibility)\s*+:\s*+([a-z-]++)", re.IGNORECASE)
SPACES = re.compile(r"[ \t\r\n\f]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
UNSEEN = frozenset("head script style template noscript title iframe noembed noframes datalist object audio video canvas".split())
UNSEEN_SVG = frozenset("defs symbol clippath mask pattern marker title desc metadata style script".split())
UNSEEN_MATH = frozenset("annotation annotation-xml mphantom style script".split())
SVG_TEXT = frozenset("text tspan textpath a foreignobject".split())  # only text directly in these is drawn
APART = frozenset("text mtd".split())  # drawn at a place of their own, so never joined to their neighbours
# HTML inside SVG or MathML: allowed in the first, and the second end the drawing when they stand elsewhere in it.
HOSTS = frozenset("foreignobject desc title annotation-xml mi mo mn ms mtext".split())
BREAKOUT = frozenset(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li menu meta nobr ol p pre ruby s small span strong strike "
    "sub sup table tt u ul var".split()
)
BLOCKS = frozenset(
    "address article aside blockquote body caption center details dialog dd div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup "
    "hr html legend li main menu nav ol optgroup option p pre search section summary table tbody td tfoot th thead tr ul".split()
)
SPACED = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul menu".split())
CLOSES_P = BLOCKS - frozenset("body caption dd dt html legend li optgroup option tbody td tfoot th thead tr".split())
# For a tag that opens: the tags it ends, and those beyond which nothing is ended.
CELLS, ROWS = frozenset(["td", "th"]), frozenset(["td", "th", "tr"])
SECTIONS = ROWS | {"thead", "tbody", "tfoot", "caption"}
IMPLIED = {
    "li": (frozenset(["li"]), frozenset(["ul", "ol", "menu", "table"])),
    "dt": (frozenset(["dt", "dd"]), frozenset(["dl", "table"])),
    "dd": (frozenset(["dt", "dd"]), frozenset(["dl", "table"])),
    "td": (CELLS, frozenset(["tr", "table"])),
    "th": (CELLS, frozenset(["tr", "table"])),
    "tr": (ROWS, frozenset(["table"])),
    **{x: (SECTIONS, frozenset(["table"])) for x in ("thead", "tbody", "tfoot")},
    "body": (frozenset(["head"]), frozenset()),
    "option": (frozenset(["option"]), frozenset(["select", "datalist"])),
    "optgroup": (frozenset(["option", "optgroup"]), frozenset(["select", "datalist"])),
    **{x: (frozenset(["select"]), frozenset()) for x in ("select", "input", "textarea")},
}
BARRIERS = frozenset(["td", "th", "table", "caption", "foreignobject"])  # a stray end tag inside does not reach out of these
WIDEST = 40  # no column is wider; what stands right of a longer cell starts below it
DEEPEST = 12  # tables nested deeper are rendered as plain blocks


@dataclass
class Node:
    """An element: its tag, raw attributes, children (elements and text), and whether it is part of an `svg` or `math`."""

    tag: str
    attributes: str = ""
    children: list = field(default_factory=list)
    drawing: str = ""

    def values(self) -> dict[str, str]:
        """The attributes by name in lower case; of repeated ones the first counts."""
        found: dict[str, str] = {}
        for x in ATTRIBUTE.finditer(self.attributes):
            found.setdefault(x[1].lower(), html.unescape(x[2] or x[3] or x[4] or ""))
        return found

    def number(self, name: str, default: int) -> int:
        """The whole number an attribute starts with."""
        found = re.match(r"\s*([+-]?\d{1,9})", self.values().get(name, "")) if self.attributes else None
        return int(found[1]) if found else default

    def unseen(self) -> bool:
        """Whether a browser leaves out the element with all it contains."""
        if self.tag in {"svg": UNSEEN_SVG, "math": UNSEEN_MATH}.get(self.drawing, UNSEEN):
            return True
        if not self.attributes or not HIDING.search(self.attributes):
            return False
        values = self.values()
        style = {k: values[k].strip().lower() for k in ("display", "visibility") if self.drawing == "svg" and k in values}
        style |= {x[1].lower(): x[2].lower() for x in DECLARATION.finditer(values.get("style", ""))}
        if style.get("display") == "none" or style.get("visibility") == "hidden":
            return True
        return "hidden" in values and "display" not in style and not self.drawing and values["hidden"].lower() != "until-found"

    def inside(self, *tags: str) -> list[Node]:
        """All elements with one of these tags within this one, in page order."""
        found, todo = [], [self]
        while todo:
            node = todo.pop()
            if node.tag in tags:
                found.append(node)
            todo.extend(x for x in reversed(node.children) if isinstance(x, Node))
        return found


def closed_at_once(attributes: str) -> bool:
    """Whether a tag ends in a slash that is not part of an attribute's value."""
    return attributes.endswith("/") and max((x.end() for x in ATTRIBUTE.finditer(attributes)), default=0) < len(attributes)


def shown_options(select: Node) -> list[Node]:
    """What a select shows: all options of a list, else the selected one or the first that can be chosen."""
    options, groups = select.inside("option"), select.inside("optgroup")
    if "multiple" in select.values() or select.number("size", 1) > 1:
        gone = {id(x) for group in groups if group.unseen() for x in group.inside("option", "optgroup")}
        lines = [x for x in select.inside("option", "optgroup") if id(x) not in gone and not x.unseen()]
        return [Node("div", "", [x.values().get("label") or Node("span", "", x.children if x.tag == "option" else [])]) for x in lines]
    barred = {id(x) for group in groups if "disabled" in group.values() for x in group.inside("option")}
    chosen = [x for x in options if "selected" in x.values()][-1:]
    chosen = chosen or [x for x in options if "disabled" not in x.values() and id(x) not in barred][:1]
    return [Node("span", "", [x.values().get("label") or Node("span", "", x.children)]) for x in chosen]


def parse(page: str) -> Node:
    """The element tree of a page; any text is a page, and nothing in it is an error."""
    root = Node("#root")
    stack, opened = [root], Counter()

    def close(depth: int) -> None:
        for node in stack[depth:]:
            opened[node.tag] -= 1
        del stack[depth:]

    def end_implied(tags: frozenset, scope: frozenset) -> None:
        left, last, i = sum(opened[t] for t in tags), None, len(stack) - 1
        while left and stack[i].tag not in scope:
            if stack[i].tag in tags:
                left, last = left - 1, i
            i -= 1
        if last:
            close(last)

    at, n = 0, len(page)
    while at < n:
        found = TOKEN.search(page, at)
        if not found:
            stack[-1].children.append(html.unescape(page[at:]))
            break
        if found.start() > at:
            stack[-1].children.append(html.unescape(page[at : found.start()]))
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if found["end"]:
            if tag in ("br", "p") and not opened[tag]:
                stack[-1].children.append(Node(tag))
            elif opened[tag] > 0:
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i].tag == tag:
                        close(i)
                        break
                    if stack[i].tag in BARRIERS and tag not in SECTIONS and tag != "table":
                        break
            continue
        if tag in BREAKOUT and stack[-1].drawing:
            depth = len(stack)
            while stack[depth - 1].drawing and stack[depth - 1].tag not in HOSTS:
                depth -= 1
            close(depth)
        if tag in IMPLIED:
            end_implied(*IMPLIED[tag])
        if tag in CLOSES_P:
            if opened["head"] > 0:
                end_implied(frozenset(["head"]), frozenset())
            end_implied(frozenset(["p"]), BARRIERS)
        around = stack[-1]
        node = Node(tag, found["attributes"], drawing=tag if tag in ("svg", "math") else "" if around.tag in HOSTS else around.drawing)
        around.children.append(node)
        if node.drawing and closed_at_once(node.attributes):
            continue
        if tag in RAW:
            done = re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.IGNORECASE).search(page, at)
            body = page[at : done.start() if done else n]
            node.children.append(html.unescape(body) if tag in ("textarea", "title") else body)
            at = done.end() if done else n
        elif tag not in VOID:
            stack.append(node)
            opened[tag] += 1
    return root


class Renderer:
    """Collects the lines of one flow of text: a page or a table cell."""

    def __init__(self, depth: int = 0):
        self.lines: list[str] = []
        self.line: list[str] = []
        self.indent, self.marker, self.depth = 0, "", depth
        self.gap = False

    def text(self, text: str, keep: bool = False) -> None:
        if keep:
            first, *rest = text.split("\n")
            self._add(first)
            for x in rest:
                self.end_line(always=True)
                self._add(x)
            return
        text = SPACES.sub(" ", text)
        if text.startswith(" ") and (not self.line or self.line[-1].endswith(" ")):
            text = text[1:]
        self._add(text)

    def _add(self, text: str) -> None:
        if text:
            self.line.append(text)

    def end_line(self, always: bool = False) -> None:
        text = "".join(self.line).rstrip(" ")
        self.line = []
        if text or always:
            if self.gap and self.lines:
                self.lines.append("")
            self.gap = False
            lead = " " * max(self.indent - len(self.marker), 0) + self.marker if text else ""
            self.lines.append(lead + text)
            if text:
                self.marker = ""

    def block(self, spaced: bool) -> None:
        self.end_line()
        self.gap |= spaced and not self.marker

    def flow(self, top: Node) -> list[str]:
        """Render everything in `top`, without recursion except for table cells."""
        todo: list = [(top, False, False, None)]
        while todo:
            node, closing, keep, items = todo.pop()
            if isinstance(node, str):
                self.text(node, keep)
                continue
            tag = node.tag
            if closing:
                self.block(tag in SPACED and items is None)
                if tag in ("ul", "ol", "menu", "blockquote", "dd"):
                    self.indent -= 4
                elif tag == "li":
                    self.marker = ""
                continue
            if node.unseen():
                continue
            if tag == "select":
                todo.extend((x, False, False, None) for x in reversed(shown_options(node)))
                continue
            if node.drawing:
                children = node.children
                if node.drawing == "svg" and tag not in SVG_TEXT:
                    children = [x for x in children if isinstance(x, Node)]
                elif tag == "mfrac":
                    over, *under = [x for x in children if isinstance(x, Node)] or [""]
                    children = [over, *(y for x in under for y in ("/", x))]
                if tag in APART:
                    children = [" ", *children, " "]
                todo.extend((x, False, False, None) for x in reversed(children))
                continue
            if tag == "br":
                self.end_line(always=True)
            elif tag == "img":
                self.text(node.values().get("alt", ""))
            elif tag == "table" and self.depth < DEEPEST:
                self.block(True)
                self.table(node)
                self.gap = True
            if tag in VOID or (tag == "table" and self.depth < DEEPEST):
                if tag == "hr":
                    self.block(True)
                continue
            inner = None
            if tag in BLOCKS:
                nested = tag in ("ul", "ol", "menu") and self.indent > 0
                self.block(tag in SPACED and not nested)
                todo.append((node, True, keep, True if nested else None))
                if tag in ("ul", "ol", "menu", "blockquote", "dd"):
                    self.indent += 4
                if tag == "ol":
                    inner = [node.number("start", 1)]
                elif tag == "li":
                    self.marker = f"{items[0]}. " if isinstance(items, list) else "- "
                    if isinstance(items, list):
                        items[0] += 1
            keep = keep or tag in ("pre", "textarea", "xmp")
            todo.extend((child, False, keep, inner) for child in reversed(node.children))
        self.end_line()
        return self.lines

    def table(self, table: Node) -> None:
        """Lay out the rows of a table in columns; what stands outside the cells comes first."""
        rows, todo = [], [(x, None) for x in reversed(table.children)]
        while todo:
            node, row = todo.pop()
            if isinstance(node, str):
                if node.strip():
                    self.text(node)
            elif node.unseen():
                continue
            elif node.tag in CELLS:
                if row is None:
                    row = []
                    rows.append(row)
                inner = Node("div", "", node.children)
                down = node.number("rowspan", 1)
                row.append((Renderer(self.depth + 1).flow(inner), min(max(1, node.number("colspan", 1)), 1000), down if down > 0 else len(table.children) + 65534))
            elif node.tag in ("tr", "thead", "tbody", "tfoot", "colgroup"):
                if node.tag == "tr":
                    row = []
                    rows.append(row)
                todo.extend((x, row) for x in reversed(node.children))
            else:
                self.block(False)
                self.lines += [" " * self.indent + x if x else x for x in Renderer(self.depth + 1).flow(Node("div", "", [node]))]
        self.end_line()
        placed, taken = [], {}  # taken: the rows that cells from above still reach into, by column
        for row in rows:
            cells, column, reach = [], 0, {}
            for lines, across, down in row:
                while taken.get(column, 0) > 0:
                    column += 1
                cells.append((column, lines, across))
                reach |= dict.fromkeys(range(column, column + across), down)
                column += across
            placed.append(cells)
            taken = {c: n - 1 for c, n in (taken | reach).items() if n > 1}
        widths: Counter = Counter()
        for column, lines, across in (cell for cells in placed for cell in cells):
            widths[column] = max(widths[column], min(WIDEST, max(map(len, lines), default=0)) if across == 1 else 0)
        starts = list(accumulate((widths[c] + 2 for c in range(max(widths, default=0))), initial=0))
        for cells in placed:
            drawn: list[str] = []
            for column, lines, _ in cells:
                left = starts[column]
                top = len(drawn)
                while top and len(drawn[top - 1]) <= max(0, left - 2):
                    top -= 1
                drawn += [""] * (top + len(lines) - len(drawn))
                for k, text in enumerate(lines, top):
                    drawn[k] = drawn[k].ljust(left) + text if text else drawn[k]
            for text in drawn:
                self.line = [text]
                self.end_line()


def render(page: str | None) -> str:
    """The visible text of an HTML page; empty for null."""
    return "\n".join(Renderer().flow(parse(page))).strip("\n") if page else ""


def page_text(page: Column) -> Column:
    """The visible text of each page; null pages give an empty text."""

    @F.arrow_udf(T.StringType())
    def rendered(pages: pa.Array) -> pa.Array:
        return pa.array((render(x.as_py()) for x in pages), pa.string())

    return rendered(page)
