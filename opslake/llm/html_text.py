"""Render the visible text of web pages, laid out as a reader sees it.

A tree builder reads the tags and adds the end tags that HTML lets authors leave out.
Each element's text is finished when it closes: blocks stand on their own lines,
paragraphs and headings have an empty line around them, list items have a bullet or
their number, and the cells of a table are padded to straight columns. Scripts,
styles, the head and elements hidden by attribute or inline style show nothing. The head
ends where anything comes that may not stand in it, with or without its end tag.

Odd input: null and empty pages give an empty text. Unclosed and misnested tags are
closed where a parent ends. After a tag whose quotes never close, tags end at the next
``>``; what follows the last ``>`` of a page is text. Repeated rows are rendered one by one. Other columns are
ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

VOID = set("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = set("head script style template noscript iframe object datalist svg title annotation annotation-xml".split())
RAW = {"script", "style", "iframe", "noscript", "title"}
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl blockquote pre table figure".split())
BLOCKS = SPACED | set("address article aside body caption dd details div dt fieldset figcaption footer form header hgroup "
                      "hr html legend li main menu nav option section summary tr".split())
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
CELLS, ROWS = {"td", "th"}, {"thead", "tbody", "tfoot"}
#: The open elements that a start tag ends, and the parents that such an end doesn't reach beyond.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "option": ({"option"}, {"select"}), "tr": ({"tr"}, {"table"}), "td": (CELLS, {"tr", "table"}),
        "th": (CELLS, {"tr", "table"}), "body": ({"head"}, set())}
ENDS |= {tag: (ROWS | {"tr"}, {"table"}) for tag in ROWS}
ENDS |= {tag: ({"p"}, {"table", "td", "th", "li", "button"}) for tag in BLOCKS - set(ENDS) - {"html"}}

#: Stands for a space that must stay as it is, until the text is finished.
KEPT = "\ue000"

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|[^<]+|<""", re.S)
_LOOSE_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][^\s/>]*)([^>]*)>|[^<]+|<""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/"'][^\s=/]*)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"']\S*))?""")
_REMOVES = re.compile(r"(?:^|;)\s*display\s*:\s*none\s*(?:!\s*important\s*)?(?:;|$)", re.I)
_VISIBILITY = re.compile(r"(?:^|;)\s*visibility\s*:\s*(hidden|collapse|visible)\s*(?:!\s*important\s*)?(?=;|$)", re.I)
_MAY_HIDE = re.compile("hidden|style", re.I)


class Element:
    """An open element; ``parts`` holds text, and numbers for the least line breaks there.

    ``hidden`` takes all that it holds away. ``unseen`` only blanks its text, and an inner
    element can be visible again.
    """

    __slots__ = ("tag", "hidden", "unseen", "keeps_space", "parts", "rows", "items")

    def __init__(self, tag: str, hidden: bool, unseen: bool, keeps_space: bool):
        self.tag, self.hidden, self.unseen, self.keeps_space = tag, hidden, unseen, keeps_space
        self.parts: list[str | int] = []
        self.rows: list[list[str]] = []
        self.items = 0


def visibility(attributes: str) -> tuple[bool, bool | None]:
    """Whether attributes take an element away, and whether they blank it; None leaves that as it is."""
    if not _MAY_HIDE.search(attributes):
        return False, None
    given: dict[str, str] = {}
    for name, value in _ATTRIBUTE.findall(attributes):
        given.setdefault(name.lower(), value)
    style = re.sub(r"/\*.*?\*/", "", unescape(given.get("style", "").strip("\"'")), flags=re.S)
    said = _VISIBILITY.findall(style)
    return "hidden" in given or bool(_REMOVES.search(style)), said[-1].lower() != "visible" if said else None


def laid_out(parts: list[str | int]) -> str:
    """Text with its line breaks: the largest number asked for at each place."""
    lines, breaks = [], 0
    for part in parts:
        if isinstance(part, int):
            breaks = max(breaks, part)
        elif part.strip(" ") or not breaks:
            if breaks and lines:
                lines.append("\n" * breaks)
            breaks = 0
            lines.append(part)
    return re.sub(r" *\n *", "\n", re.sub(" {2,}", " ", "".join(lines))).strip(" \n")


def aligned(rows: list[list[str]]) -> str:
    """Cells in straight columns, two spaces apart."""
    widths: list[int] = []
    for row in rows:
        widths += [0] * (len(row) - len(widths))
        for i, cell in enumerate(row):
            widths[i] = max(widths[i], len(cell))
    padded = ((KEPT * 2).join(c + KEPT * (w - len(c)) for c, w in zip(row, widths, strict=False)) for row in rows)
    return "\n".join(line.rstrip(KEPT + " ") for line in padded)


class Page:
    """The open elements of a page, innermost last."""

    def __init__(self):
        self.open = [Element("", False, False, False)]
        self.names: Counter[str] = Counter()

    def start(self, tag: str, attributes: str) -> None:
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self.close(self.open[-1])
        ended, bounds = ENDS.get(tag, ((), ()))
        if any(self.names[t] for t in ended):
            for element in reversed(self.open):
                if element.tag in ended:
                    self.close(element)
                    break
                if element.tag in bounds:
                    break
        if tag in CELLS and self.open[-1].tag != "tr" and self.names["table"]:
            self.start("tr", "")
        top = self.open[-1]
        if tag == "br":
            top.parts.append("\n")
        elif tag not in VOID:
            gone, unseen = visibility(attributes)
            self.open.append(Element(tag, top.hidden or tag in HIDDEN or gone, top.unseen if unseen is None else unseen,
                                     top.keeps_space or tag in ("pre", "textarea")))
            self.names[tag] += 1
        elif tag == "hr":
            top.parts.append(1)

    def end(self, tag: str) -> None:
        if self.names[tag]:
            for element in reversed(self.open):
                if element.tag == tag:
                    self.close(element)
                    return
                if element.tag == "table" and tag not in ("table", "body", "html"):
                    return

    def close(self, last: Element) -> None:
        """Finish the innermost elements up to ``last`` and give their text to their parents."""
        while True:
            element = self.open.pop()
            self.names[element.tag] -= 1
            if not element.hidden:
                self._finish(element, self.open[-1])
            if element is last:
                return

    def _finish(self, element: Element, parent: Element) -> None:
        tag = element.tag
        if tag in CELLS and parent.tag == "tr":
            parent.rows.append([laid_out(element.parts).replace("\n", " ")])
        elif tag == "tr" and self.names["table"]:
            table = next(e for e in reversed(self.open) if e.tag == "table")
            table.rows.append([cell for row in element.rows for cell in row])
            parent.parts += element.parts
        elif tag == "tr":
            parent.parts += [1, *element.parts, 1, aligned([[cell for row in element.rows for cell in row]]), 1]
        elif tag == "table":
            parent.parts += [2, *element.parts, 1, aligned(element.rows), 2]
        elif tag == "li":
            parent.items += 1
            if element.unseen and not laid_out(element.parts):
                return
            mark = f"{parent.items}. " if parent.tag == "ol" else "- "
            parent.parts += [1, mark + laid_out(element.parts), 1]
        elif tag in BLOCKS:
            gap = 2 if tag in SPACED and not (tag in ("ul", "ol") and self.names["li"]) else 1
            parent.parts += [gap, *element.parts, gap]
        else:
            parent.parts += element.parts

    def text(self, raw: str) -> None:
        if self.open[-1].tag == "head" and raw.strip():
            self.close(self.open[-1])
        top = self.open[-1]
        if not top.hidden and not top.unseen:
            text = unescape(raw) if "&" in raw else raw
            top.parts.append(text.replace(" ", KEPT).replace("\t", KEPT * 4) if top.keeps_space
                             else re.sub(r"[ \t\n\r\f]+", " ", text))


def visible_text(html: str | None) -> str:
    """The text that a page shows."""
    page, at, html = Page(), 0, html or ""
    last, tokens = html.rfind(">"), _TOKEN
    while at < len(html):
        if at > last:
            page.text(html[at:])
            break
        token = tokens.match(html, at)
        if token[0] == "<" and tokens is _TOKEN and (broken := _LOOSE_TOKEN.match(html, at))[2]:
            token, tokens = broken, _LOOSE_TOKEN
        at = token.end()
        tag = (token[2] or "").lower()
        if not tag:
            if not token[0].startswith(("<!", "<?")):
                page.text(token[0])
        elif token[1]:
            page.end(tag)
        else:
            page.start(tag, token[3])
            if tag in RAW:
                close = re.compile(f"</{tag}", re.I).search(html, at)
                at = close.start() if close else len(html)
    if len(page.open) > 1:
        page.close(page.open[1])
    return laid_out(page.open[0].parts).replace(KEPT, " ")


def rendered_pages(pages: DataFrame) -> DataFrame:
    """(page_id, text) of each page."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch["page_id"].cast(pa.int64()),
                                   pa.array([visible_text(h.as_py()) for h in batch["html"]], pa.string())],
                                  names=["page_id", "text"])
    return pages.select("page_id", "html").mapInArrow(run, "page_id bigint, text string")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render all web pages of the corpus as text."""
    return rendered_pages(spark.read.parquet(f"{sf_dir}/pages.parquet"))
