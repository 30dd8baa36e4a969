"""Main text of web pages by the distribution of text over lines.

A page is stripped of its markup, one line per block of text.  Menus, adverts,
forms and the like leave blank lines.  The text lengths are summed over a
sliding window of lines: the sums surge where the article begins and dive where
it ends.  These points are moved out to the borders of the element that holds
the lines, or of the element that the page marks as its article, so short first
and last paragraphs stay, and so does text behind an advert.

Some pages stand in a form as a whole.  A form that holds an article or most of
the page's text is therefore read like any other element.
"""

from __future__ import annotations

import html
import re
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from skywx.llm.batches import with_columns

#: Lines that a window spans, and that a removed element leaves blank.
WINDOW = 3
#: Elements whose content is not markup, or never shown as text.
RAW = "script|style|noscript|template|textarea|title|svg|iframe|select|object|canvas|math"
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})\b[^>]*(?<!/)>.*?(?:</\1\s*>|\Z)"
    # A quote counts only behind "=", and a tag without an end reaches to the end of the page, as browsers read it.
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none""", re.IGNORECASE)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
#: What a reader fills in, and the text per field that a form needs to be more than its labels.
FIELD = re.compile(r"<(?:textarea|select|input(?![^>]*\btype\s*=\s*[\"']?(?:hidden|submit|button|image)\b))\b", re.IGNORECASE)
FIELD_TEXT = 50
ARTICLE_START = re.compile(r"<(?:article|main)\b", re.IGNORECASE)
#: Elements, and words of a class, id or role, that mark what is not the article.
ASIDE_TAGS = set("nav footer aside form button dialog menu".split())
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies dialog discussion disqus footer gdpr login menu modal nav navbar navigation"
    " newsletter notice notices notification pagination pager popup promo promotion recommended related replies search"
    " share sharing sidebar signup social sponsor sponsored subscribe toolbar".split()
)
#: The same for what may be part of an article when it stands inside one.
HEADER_WORDS = set("header masthead".split())
ARTICLE_TAGS = {"article", "main"}
#: Elements that hold a paragraph or a list rather than a part of the page.
PARAGRAPHS = set("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd pre blockquote table thead tbody tr td th figure figcaption".split())


class Line(NamedTuple):
    """A block's text, its length outside links, the articles around it and the part of the page that holds it."""

    text: str
    length: int
    articles: tuple[int, ...]
    part: int
ARTICLE_WORDS = set("article articlebody content entry main post story".split())


def _words(attributes: str) -> set[str]:
    found = " ".join(value for _, value in ATTRIBUTE.findall(attributes))
    return set(re.findall(r"[a-z0-9]+", found.lower())) if found else set()


class _Page:
    """Lines of a page: text, length outside links, and the article element around each."""

    def __init__(self, whole_forms: set[int]) -> None:
        self.whole_forms = whole_forms  # where the forms start that are read like any other element
        self.left_forms: list[list[int]] = []  # where the content of each other form starts and ends
        self.lines: list[Line] = []
        self.text: list[str] = []
        self.linked = 0
        self.open: list[tuple[str, bool, int]] = []  # elements, whether each is an article, and the part around its text
        self.articles: tuple[int, ...] = ()
        self.seen = 0
        self.dropped: str | None = None  # the element being left out, and how often its name is open
        self.depth = 0
        self.link = False

    def part(self) -> int:
        return self.open[-1][2] if self.open else 0

    def end_line(self) -> None:
        line = " ".join(html.unescape("".join(self.text)).split())
        if line:
            self.lines.append(Line(line, max(0, len(line) - self.linked), self.articles, self.part()))
        self.text, self.linked = [], 0

    def add(self, text: str) -> None:
        if self.dropped is None:
            self.text.append(text)
            if self.link:
                self.linked += len(" ".join(html.unescape(text).split()))

    def reads_form(self, at: int) -> bool:
        return at in self.whole_forms or any(name == "form" for name, _, _ in self.open)

    def start(self, tag: str, attributes: str, at: int) -> None:
        if self.dropped is not None:
            if self.dropped in ("p", "li") and (tag == self.dropped or (self.dropped == "p" and tag not in INLINE)):
                self.dropped = None  # the end tag was left out
            else:
                self.depth += tag == self.dropped
                return
        words = _words(attributes) if "=" in attributes else set()
        if tag not in ("html", "body") and tag not in VOID:
            aside = words & ASIDE_WORDS or HIDDEN.search(attributes) or (not self.articles and (tag == "header" or words & HEADER_WORDS))
            if not aside and tag == "form" and not self.reads_form(at):
                self.left_forms.append([at])
                aside = True
            if aside or (tag in ASIDE_TAGS and tag != "form"):
                if tag not in INLINE:
                    self.end_line()
                    self.lines += [Line("", 0, self.articles, self.part())] * WINDOW
                self.dropped, self.depth = tag, 1
                return
        if tag == "a":
            self.link = True
        if tag in INLINE:
            if tag == "br":
                self.text.append(" ")
            return
        self.end_line()
        if tag not in VOID:
            article = tag in ARTICLE_TAGS or (tag in ("div", "section", "td") and bool(words & ARTICLE_WORDS))
            self.seen += 1
            self.open.append((tag, article, self.part() if tag in PARAGRAPHS else self.seen))
            if article:
                self.articles += (self.seen,)

    def end(self, tag: str, at: int) -> None:
        if self.dropped is not None:
            if tag == self.dropped:
                self.depth -= 1
                if not self.depth:
                    self.dropped = None
                    if tag == "form" and self.left_forms and len(self.left_forms[-1]) == 1:
                        self.left_forms[-1].append(at)
                return
            if self.dropped not in ("p", "li") or tag in INLINE or all(name != tag for name, _, _ in self.open):
                return
            self.dropped = None
        if tag == "a":
            self.link = False
        if tag in INLINE:
            return
        self.end_line()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                closed = sum(article for _, article, _ in self.open[at:])
                self.articles = self.articles[: len(self.articles) - closed]
                del self.open[at:]
                break


def _parse(page: str, whole_forms: set[int]) -> _Page:
    parsed, at = _Page(whole_forms), 0
    for match in MARKUP.finditer(page):
        if match.start() > at:
            parsed.add(page[at : match.start()])
        at = match.end()
        if match[3]:
            if match[2]:
                parsed.end(match[3].lower(), match.start())
            else:
                parsed.start(match[3].lower(), match[4], at)
    parsed.add(page[at:])
    parsed.end_line()
    return parsed


def read_lines(page: str) -> list[Line]:
    """The lines of a page without its markup; removed elements leave blank ones."""
    parsed = _parse(page, set())
    around = sum(line.length for line in parsed.lines)
    whole = set()
    for start, *end in parsed.left_forms:
        content = page[start : end[0] if end else len(page)]
        held = sum(line.length for line in _parse(content, set()).lines)
        if held > FIELD_TEXT * len(FIELD.findall(content)) and (held > around or ARTICLE_START.search(content)):
            whole.add(start)
    return _parse(page, whole).lines if whole else parsed.lines


def main_text(page: str | None) -> str:
    """The page's article: its blocks in order, one per line; empty without text."""
    lines = read_lines(page or "")
    total = [0, *accumulate(line.length for line in lines)]
    if not total[-1]:
        return "\n".join(line.text for line in lines if line.text)
    sums = [total[min(at + WINDOW, len(lines))] - total[at] for at in range(len(lines))]
    peak = max(range(len(lines)), key=sums.__getitem__)
    while not lines[peak].length:
        peak += 1
    if around := lines[peak].articles[:1]:
        inside = [at for at, line in enumerate(lines) if line.articles[:1] == around]
        surge, dive = inside[0], inside[-1]
    else:
        surge, dive = _spread(lines, total, peak)
    return "\n".join(line.text for line in lines[surge : dive + 1] if line.text)


def _spread(lines: list[Line], total: list[int], peak: int) -> tuple[int, int]:
    """The first and last line around the peak without a blank window or a part of the page left half."""
    borders: dict[int, list[int]] = {}
    for at, line in enumerate(lines):
        if line.text:
            borders.setdefault(line.part, [at, at])[1] = at
    surge = dive = first = last = peak
    while True:
        for at in {surge, dive}:
            if lines[at].text:
                first, last = min(first, borders[lines[at].part][0]), max(last, borders[lines[at].part][1])
        if surge and (surge > first or total[surge] > total[max(0, surge - WINDOW)]):
            surge -= 1
        elif dive + 1 < len(lines) and (dive < last or total[min(dive + 1 + WINDOW, len(lines))] > total[dive + 1]):
            dive += 1
        else:
            return surge, dive


def extract_main_text(pages: DataFrame, page: str = "html") -> DataFrame:
    """Adds ``main_text`` to every row; a null or empty page has an empty one.

    A column that is already named so is replaced; all other columns stay.
    """

    def compute(found: pa.Array) -> list:
        return [pa.array([main_text(value) for value in found.to_pylist()], pa.string())]

    return with_columns(pages, page, pa.schema([("main_text", pa.string())]), compute)
