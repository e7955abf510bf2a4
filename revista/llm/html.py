"""Render web pages as text that keeps the layout a reader sees.

Start tags close the elements they imply the end of, so unclosed page heads, paragraphs,
list items and table cells come out as browsers show them. All visible text is kept: scripts,
styles, page heads and elements hidden by attribute or inline style are not visible.
Blocks are set apart by line breaks, list items get bullets or numbers, and the columns
of a table are aligned. Menus show the chosen option, and formulas are written in one line.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from html.parser import HTMLParser

from pyspark.sql import DataFrame, SparkSession

from revista.llm.columns import map_column
from revista.session import table_path

HIDDEN_TAGS = set("head title script style template noscript iframe object datalist audio video canvas".split())
#: Parts of drawings and formulas that are not shown.
HIDDEN_PARTS = {"svg": set("desc defs metadata symbol clippath mask pattern marker".split()), "math": set("annotation annotation-xml mphantom".split())}
#: What stands in front of a part of a drawing or formula; 0 is a line break.
PART_MARKS = {"svg": {"text": 0}, "math": {"mtr": 0, "mtd": " ", "msqrt": "√", "mroot": "√"}}
#: Signs in front of the second and third part of a formula's element, which differ in place only.
PLACE_SIGNS = {"mfrac": "/", "msub": "_", "msup": "^", "munder": "_", "mover": "^", "msubsup": "_^", "munderover": "_^"}
HEAD_TAGS = set("base basefont bgsound link meta noframes noscript script style template title".split())
VOID_TAGS = set("area base br col embed hr img input link meta param source track wbr".split())
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl pre blockquote table figure".split())
LINES = set("div section article header footer nav main aside address form fieldset li dt dd tr caption figcaption details summary body html hr".split())
OWN_TEXT = set("li td th table caption pre textarea option".split())  # laid out apart, then placed in the page
#: Open elements that a start tag ends, and the elements that this does not reach beyond.
ENDS = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "caption"}, {"table"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tbody": ({"tr", "caption", "thead", "tbody"}, {"table"}),
    "tfoot": ({"tr", "thead", "tbody"}, {"table"}),
    "body": ({"head"}, set()),
    "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"option", "optgroup"}, {"select", "datalist"}),
}
ENDS |= {tag: ({"p"}, {"td", "th", "li", "table", "button"}) for tag in (SPACED | LINES) - ENDS.keys()}
SEALED = ("template", "noscript")  # end tags in them end nothing outside
MOST_COLUMNS, MOST_ROWS = 1000, 65534  # that browsers let a cell span
NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)
VISIBILITY = re.compile(r"visibility\s*:\s*(\w+)", re.I)


def laid_out(parts: list) -> str:
    """Text of inline strings and breaks; a number is a break with so many empty lines."""
    lines, inline, gap = [], [], 0
    for part in [*parts, 0]:
        if isinstance(part, str):
            inline.append(part)
            continue
        text = part[0] if isinstance(part, tuple) else " ".join("".join(inline).split())
        if isinstance(part, tuple) and (before := " ".join("".join(inline).split())):
            lines += [""] * (gap if lines else 0) + [before]
            gap = 0
        inline = []
        if text:
            lines += [""] * (gap if lines else 0) + [text]
            gap = 0
        gap = max(gap, part) if isinstance(part, int) else gap
    return "\n".join(lines)


def aligned(rows: list[list[tuple[str, int, int]]]) -> str:
    """Table rows as lines; cells (text, columns, rows) of one column start below each other.

    A cell that spans several columns or rows leaves its place free in the others.
    """
    placed, taken = [], {}  # taken: for how many more rows a cell above reaches into a column
    for row in rows:
        line, column, below = [], 0, {k: left - 1 for k, left in taken.items() if left > 1}
        for text, across, down in row:
            while column in taken:
                column += 1
            line.append((column, column + across, " ".join(text.split())))
            if down > 1:
                below |= dict.fromkeys(range(column, column + across), down - 1)
            column += across
        placed.append(line)
        taken = below
    starts = sorted({cell[0] for line in placed for cell in line})
    place = {column: k for k, column in enumerate(starts)}
    before: list[list[tuple[int, int]]] = [[] for _ in range(len(starts) + 1)]  # cells that end where a column starts
    for line in placed:
        for start, end, text in line:
            before[bisect_left(starts, end)].append((place[start], len(text)))
    left: list[int] = []
    for cells in before[:-1]:
        left.append(max((left[k] + size + 2 for k, size in cells), default=left[-1] if left else 0))
    lines = []
    for line in placed:
        shown = ""
        for start, _, text in line:
            shown = shown.ljust(left[place[start]]) + text
        lines.append(shown.rstrip())
    return "\n".join(filter(None, lines))


def number(text: str | None, default: int, most: int = 1 << 31) -> int:
    """The whole number that an attribute starts with."""
    found = re.match(r"\s*([+-]?[0-9]{1,9})", text or "")
    return min(int(found[1]), most) if found else default


class PageText(HTMLParser):
    """Reads a page; ``text`` is what it shows."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.page: list = []
        #: (tag, where its text goes, whether it is hidden, what it counts or collects: list
        #: items, table rows, options of a menu, parts of a formula)
        self.open: list[tuple[str, list, bool, list]] = [("", self.page, False, [])]
        self.places = defaultdict(list)  # where in that list the elements of a tag are
        self.gone: list[bool] = [False]  # whether an element takes no room; if not, parts of a hidden one may be visible
        self.sealed: list[int] = [0]  # places of the elements that are hidden themselves
        self.feed(html)
        self.close()
        while len(self.open) > 1:
            self.end()
        self.text = laid_out(self.page)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.open[-1][0] == "textarea":
            self.handle_data(self.get_starttag_text())
            return
        if self.open[-1][0] == "head":
            if tag in ("html", "head"):
                return
            if tag not in HEAD_TAGS:
                self.end()
        ends, within = ENDS.get(tag, ((), ()))
        # What stands in a hidden element ends nothing around it.
        while (k := self.last(ends)) > self.last(within) and k >= self.sealed[-1]:
            self.end_from(k)
        outer, parts, hidden, counted = self.open[-1]
        if outer in PLACE_SIGNS:
            if not hidden:
                parts.append(PLACE_SIGNS[outer][len(counted) - 1 : len(counted)] if counted else "")
            counted.append(tag)
        if tag == "br":
            parts.append(0)
        elif tag == "img" and not hidden:
            parts.append(dict(attrs).get("alt") or "")
        if tag in SPACED or tag in LINES:
            parts.append(int(tag in SPACED))
        if tag in VOID_TAGS:
            return
        values, collected = dict(attrs), []
        style = values.get("style") or ""
        unseen = tag in HIDDEN_TAGS or "hidden" in values or bool(NOT_SHOWN.search(style))
        if tag == "select":
            collected.append("multiple" in values or (values.get("size") or "1").strip() not in ("0", "1"))
        elif tag == "option":
            menu = self.around("select")
            unseen = unseen and not (menu and not menu[3][0])  # a menu shows its choice even if the list leaves it out
            collected += ["" if hidden or unseen else values.get("label"), "selected" in values, "disabled" in values]
        elif drawn := self.around("svg", "math"):
            unseen = unseen or tag in HIDDEN_PARTS[drawn[0]]
            if tag in PART_MARKS[drawn[0]] and not (hidden or unseen):
                parts.append(PART_MARKS[drawn[0]][tag])
        if tag in ("td", "th"):
            collected += [max(number(values.get("colspan"), 1, MOST_COLUMNS), 1), number(values.get("rowspan"), 1, MOST_ROWS)]
        elif tag == "ol":
            collected.append(number(values.get("start"), 1) - 1)
        elif tag == "li":
            collected.append(values.get("value"))
        gone = self.gone[-1] or unseen
        veil = VISIBILITY.findall(style)
        veiled = hidden if not veil else veil[-1].lower() in ("hidden", "collapse")
        self.places[tag].append(len(self.open))
        if unseen or (veiled and not hidden):
            self.sealed.append(len(self.open))
        self.open.append((tag, [] if tag in OWN_TEXT else parts, gone or veiled, collected))
        self.gone.append(gone)

    def last(self, tags) -> int:
        """Place of the innermost open element with one of these tags, 0 if there is none."""
        return max((self.places[tag][-1] for tag in tags if self.places[tag]), default=0)

    def around(self, *tags: str) -> tuple[str, list, bool, list] | None:
        """The innermost open element with one of these tags."""
        place = self.last(tags)
        return self.open[place] if place else None

    def end_from(self, place: int) -> None:
        while len(self.open) > place:
            self.end()

    def handle_endtag(self, tag: str) -> None:
        if self.open[-1][0] == "textarea" != tag:
            self.handle_data(f"</{tag}>")
            return
        place = self.last([tag])
        if place and place >= self.last(["table", *SEALED]):
            self.end_from(place)

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip():
            self.end()
        _, parts, hidden, _ = self.open[-1]
        if not hidden:
            parts.append(data)

    def end(self) -> None:
        """Close the innermost element and place its text."""
        tag, parts, hidden, rows = self.open.pop()
        self.places[tag].pop()
        gone = self.gone.pop()
        if self.sealed[-1] == len(self.open):
            self.sealed.pop()
        outer, table = self.open[-1][1], self.around("table")
        if tag in ("td", "th"):
            if not table:
                outer += [laid_out(parts), " "]
            elif not gone:
                if not table[3]:
                    table[3].append([])
                across, down = rows
                table[3][-1].append((laid_out(parts), across, down or MOST_ROWS))
        elif tag == "tr":
            if table and not gone:
                table[3].append([])
        elif tag == "table":
            outer += [1, (laid_out(parts),), (aligned(rows),), 1]
        elif tag == "li":
            text, mark = laid_out(parts), "- "
            around = self.around("ul", "ol")
            if around and around[0] == "ol" and not gone:
                around[3][0] = number(rows[0], around[3][0] + 1)
                mark = f"{around[3][0]}. "
            outer += [(mark + text.replace("\n", "\n  ") if text else "",), 0]
        elif tag == "pre":
            outer += [("".join("\n" if isinstance(p, int) else p if isinstance(p, str) else p[0] for p in parts).strip("\n"),), 1]
        elif tag == "textarea":
            outer += [("".join(parts).strip("\n"),), 0]
        elif tag == "option":
            label, chosen, disabled = rows
            text, menu = label or laid_out(parts), self.around("select")
            if menu:
                menu[3].append((text, chosen, disabled))
            else:
                outer.append(text)
        elif tag == "select":
            whole, *options = rows
            chosen = [text for text, selected, _ in options if selected][-1:] or [text for text, _, disabled in options if not disabled][:1]
            outer += [part for text, *_ in options for part in (0, text)] + [0] if whole else [" ", *chosen, " "]
        elif tag in ("text", "mtr") and self.around("svg", "math"):
            outer.append(0)
        elif tag == "caption":
            outer += [laid_out(parts), 0]
        elif tag in SPACED or tag in LINES:
            outer.append(int(tag in SPACED))


def with_page_text(df: DataFrame, column: str = "html", keep: list[str] | None = None) -> DataFrame:
    """``df`` with ``text``, what each page shows; null and empty pages show nothing."""
    return map_column(df, column, "text string", lambda pages: {"text": [PageText(p).text for p in pages.to_pylist()]}, keep)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible text of every web page, in its layout."""
    return with_page_text(spark.read.parquet(table_path(tables_dir, "pages")), keep=["page_id", "url"])
