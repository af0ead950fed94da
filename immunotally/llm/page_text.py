"""The main text of web pages.

A page is read as a stream of parser events. Its text is laid out in lines, one
per block. Lines of running text have much text per tag, lines of menus little;
smoothed over neighbouring lines, these ratios fall into two clusters, and the
smallest element that holds all of the upper cluster is the content, or else the
page's own article or main element. All blocks in it belong to the text, short
ones included, except those whose elements name them as something else, such as
a form or a list of comments. Such a name counts for little when the element
holds the article itself: whole pages stand in one form, or in a wrapper whose
class mentions the sidebar beside the text.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that end a line of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol
    p pre search section summary table tbody td tfoot th thead title tr ul""".split())
#: Elements without a closing tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold an article's text.
SKIPPED = frozenset("""script style noscript template head title button select textarea svg iframe object
    canvas""".split())
#: Elements that hold other text than the article, unless an article or main stands in them.
BESIDE = frozenset("nav footer aside menu dialog".split())
#: Words of a class, id or role that name an element as no part of the text.
MARKED = frozenset("""ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments cookie
    cookies consent disqus footer header masthead menu modal nav navbar navigation newsletter notice notices pager
    pagination popup promo promoted related respond share sharing sidebar social sponsor sponsored subscribe
    complementary contentinfo search""".split())
#: Words that such names hold besides. Any other word names something else: ``social-science``, ``has-sidebar``.
LAYOUT = frozenset("""area articles bar block bottom box button buttons column container desktop first form global group
    icons inner item items large last left links list main mobile outer page posts primary right secondary section
    signup site slot small stories thread top trail unit widget widgets wrap wrapper""".split())
#: Words that name a section by its id; other ids of sections tell what their text is about.
ASIDE_IDS = frozenset("comment comments disqus newsletter related respond".split())
#: Words that name an article's own header.
OWN_HEADER = frozenset("article content entry post story".split())
#: Headings and paragraphs, whose ids are marks to jump to.
TEXTS = frozenset("h1 h2 h3 h4 h5 h6 p".split())
#: Elements that may hold the content; a page's own header inside one stays.
HOLDERS = frozenset("article main section div td body html".split())
CONTROLS = frozenset("input select textarea button".split())


def _words(name: str) -> set[str]:
    return {w for w in re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", name).lower()) if len(w) > 1}


class _Line(NamedTuple):
    text: str
    tags: int
    #: Characters inside links.
    linked: int
    #: The innermost element around the line.
    node: int


class _Lines(HTMLParser):
    """Collects a line for each block, and the tree of elements. Elements are
    numbered as they open, after 0, which holds the whole page; so each comes
    after the one around it. ``skip`` counts the open elements that are no part
    of the text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[_Line] = []
        self.open: list[tuple[str, int]] = []
        #: For each tag, where its open elements stand in ``open``.
        self.places: dict[str, list[int]] = {}
        self.parts: list[str] = []
        self.tags = self.skip = self.linked = self.comments_end = 0
        self.parents, self.holders = [0], [0]
        self.articles: set[int] = set()
        self.mains: set[int] = set()
        #: Elements whose names speak against them, and the forms among them.
        self.doubtful: set[int] = set()
        self.forms: set[int] = set()
        #: Elements in which a field or button stands, with no other element for text around it.
        self.controls: set[int] = set()

    def inside(self, *tags: str) -> bool:
        return any(self.places.get(tag) for tag in tags)

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append(_Line(text, self.tags, self.linked, self.open[-1][1] if self.open else 0))
            self.tags = 0
        self.linked = 0
        self.parts.clear()

    def marked(self, tag: str, attrs: dict[str, str | None]) -> bool:
        """Whether a name of the element says that it is no part of the text."""
        if tag in ("html", "body", "article", "main") or tag in TEXTS - {"p"}:
            return False
        own = self.inside("article", "main")
        names = [(name, False) for key in ("class", "role") for name in (attrs.get(key) or "").split()]
        if tag != "p" and attrs.get("id"):
            names.append((attrs["id"] or "", True))
        for name, is_id in names:
            words = _words(name)
            told = words & MARKED - ({"header"} if own else set())
            if told and words <= MARKED | LAYOUT and (tag != "section" or not is_id or told & ASIDE_IDS):
                return True
        return False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
            if tag == "p":
                self.close_tag("p", BLOCKS - {"p"})
            elif tag in ("li", "dt", "dd", "tr", "td", "th"):
                self.close_tag(tag, frozenset(("ul", "ol", "dl", "table", "tbody", "thead")))
        elif tag == "br":
            self.parts.append(" ")
        named = dict(attrs)
        if tag in CONTROLS and named.get("type") != "hidden":
            self.controls.add(next((n for t, n in reversed(self.open[-20:]) if t in BLOCKS), 0))
        if tag in EMPTY:
            return
        node = len(self.parents)
        self.parents.append(self.open[-1][1] if self.open else 0)
        if tag in HOLDERS:
            self.holders.append(node)
        marked = bool(attrs) and self.marked(tag, named)
        if tag == "main" or named.get("role") == "main":
            self.mains.add(node)
        if node in self.mains or tag == "article":
            self.articles.add(node)
        if tag == "form" and not self.inside("form"):
            self.forms.add(node)
        own_header = self.inside("article", "main") or not OWN_HEADER.isdisjoint(_words(named.get("class") or ""))
        if node in self.forms or marked or tag in BESIDE or tag == "header" and not own_header:
            self.doubtful.add(node)
        self.skip += tag in SKIPPED
        self.places.setdefault(tag, []).append(len(self.open))
        self.open.append((tag, node))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def close_tag(self, tag: str, barriers: frozenset[str]) -> None:
        """Close the innermost open ``tag`` and all inside it, unless one of
        the barriers is open inside it."""
        at = self.places.get(tag)
        if at and not any(inner[-1] > at[-1] for b in barriers if (inner := self.places.get(b))):
            for _ in range(len(self.open) - at[-1]):
                closed, _ = self.open.pop()
                self.places[closed].pop()
                self.skip -= closed in SKIPPED

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
        self.close_tag(tag, frozenset() if tag in HOLDERS or tag in SKIPPED or tag in BESIDE or tag == "form" else HOLDERS)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...``, which only some kinds of documents may hold."""
        end = self.rawdata.find("]]>" if self.rawdata.startswith("<![CDATA[", i) else ">", i)
        return self.rawdata.find(">", end) + 1 if end >= 0 else -1

    def parse_comment(self, i: int, report: int = 1) -> int:
        """Skip a comment; one without an end goes as far as the next tag's."""
        if i < self.comments_end:
            return super().parse_comment(i, report)
        return self.rawdata.find(">", i) + 1 or -1

    def read(self, html: str) -> None:
        """Take in a whole page. What follows the last tag's end is text, whatever it looks like."""
        tags = html.rfind(">") + 1
        self.comments_end = max(html.rfind("-->"), html.rfind("--!>"))
        self.feed(html[:tags])
        self.close()
        self.handle_data(unescape(html[tags:].partition("<!--")[0]))
        self.end_line()

    def handle_data(self, data: str) -> None:
        if not self.skip:
            self.parts.append(data)
            if self.places.get("a"):
                self.linked += len(data.strip())


def _smooth(ratios: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """Each ratio averaged with its neighbours under a bell curve."""
    reach = int(3 * sigma)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    total = np.convolve(ratios, weights, mode="full")[reach:reach + len(ratios)]
    return total / np.convolve(np.ones(len(ratios)), weights, mode="full")[reach:reach + len(ratios)]


def _doubts(page: _Lines, cleared: set[int]) -> list[tuple[int, int]]:
    """For each element, the outermost doubtful one around it, and how many there are."""
    out = [(0, 0)]
    for node in range(1, len(page.parents)):
        outer, n = out[page.parents[node]]
        out.append((outer or node, n + 1) if node in page.doubtful and node not in cleared else (outer, n))
    return out


def _sums(page: _Lines, values: list[int]) -> list[int]:
    """The sum of the lines' values in each element."""
    out = [0] * len(page.parents)
    for line, value in zip(page.lines, values):
        out[line.node] += value
    for node in range(len(out) - 1, 0, -1):
        out[page.parents[node]] += out[node]
    return out


def _within(page: _Lines, nodes: set[int]) -> list[bool]:
    """For each element, whether it is one of ``nodes`` or stands in one."""
    out = [0 in nodes]
    for node in range(1, len(page.parents)):
        out.append(out[page.parents[node]] or node in nodes)
    return out


def _cleared(page: _Lines, running: np.ndarray) -> set[int]:
    """The doubtful elements that hold the article after all."""
    weight = _sums(page, [len(line.text) * bool(good) for line, good in zip(page.lines, running)])
    largest = max((weight[n] for n in page.articles - page.mains), default=0)
    seen: set[int] = set()
    for node in page.articles:
        # much shorter articles in doubtful places are teasers
        if weight[node] and (node in page.mains or 2 * weight[node] >= largest) and node not in page.doubtful:
            while node and node not in seen:
                seen.add(node)
                node = page.parents[node]
    cleared = page.doubtful & seen
    in_article = _within(page, page.articles)
    while page.forms - cleared:
        # some pages stand in one form as a whole; text beside its fields belongs to the form
        doubts, shown, has_article, hidden = _doubts(page, cleared), 0, False, Counter()
        for line, good in zip(page.lines, running):
            outer, n = doubts[line.node]
            if good and not n:
                shown += len(line.text)
                has_article = has_article or in_article[line.node]
            elif good and n == 1 and outer in page.forms - page.controls and line.node not in page.controls:
                hidden[outer] += len(line.text)
        most, n = max(hidden.items(), key=lambda x: x[1], default=(0, 0))
        if n <= shown * (9 if has_article else 1):
            break
        cleared.add(most)
    return cleared


def _content(page: _Lines, shown: list[bool], running: np.ndarray) -> list[bool]:
    """Which lines stand in the same element as the running text."""
    in_article = _within(page, page.articles)
    main = [len(line.text) * bool(good and own) for line, good, own in zip(page.lines, running, shown)]
    if sum(n for n, line in zip(main, page.lines) if in_article[line.node]) >= 0.8 * sum(main) > 0:
        return [own and in_article[line.node] for line, own in zip(page.lines, shown)]
    texts = _sums(page, [len(line.text) * own for line, own in zip(page.lines, shown)])
    links = _sums(page, [line.linked * own for line, own in zip(page.lines, shown)])
    whole = _sums(page, main)
    kept = -1
    for node in reversed(page.holders):
        if whole[node] < whole[0]:
            continue
        # headings and introductions often stand around the text's own element, and so do menus
        if kept >= 0 and 2 * (links[node] - links[kept]) > texts[node] - texts[kept]:
            break
        kept = node
    inside = _within(page, {kept})
    return [own and inside[line.node] for line, own in zip(page.lines, shown)]


def main_text(html: str | None) -> str:
    """The main text of a page: white space inside a block becomes one space,
    blocks are joined by one space. Empty when there is none; broken markup is
    read as far as it goes."""
    page = _Lines()
    page.read(html or "")
    if not page.lines:
        return ""
    ratios = _smooth(np.array([len(line.text) / max(line.tags, 1) for line in page.lines]))
    # a short menu beside a long block has a high ratio too
    running = (ratios >= min(ratios.std(), ratios.max())) & np.array([2 * line.linked <= len(line.text) for line in page.lines])
    cleared = _cleared(page, running)
    doubts = _doubts(page, cleared)
    fields = page.controls if page.forms & cleared else set()
    shown = [not doubts[line.node][1] and line.node not in fields for line in page.lines]
    return " ".join(line.text for line, kept in zip(page.lines, _content(page, shown, running)) if kept)


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with ``text_col``, the main text of each page, in place of any
    column of that name. Null and empty pages give an empty text."""
    @F.pandas_udf("string")
    def text_of(html: pd.Series) -> pd.Series:
        return html.map(main_text, na_action=None)

    return pages.withColumn(text_col, text_of(html_col))
