"""Main text of web pages by the distribution of text over lines.

Markup is cut into lines at block elements. Parts that never belong to an article
(navigation, scripts, adverts and so on) leave a gap. Forms, and parts whose class or id only
suggests that they lie outside, stay if they hold the page's heading or article, and the
doubtful ones also if most of their text is no links. Sums of text length over
windows of ``WINDOW`` lines show where text surges. The text begins with the first
stretch between gaps that surges and ends with the last; everything between them belongs to
it. Where one of them lies in an ``article``, the text reaches to the edge of that
article, and back to the page's heading in any case. Outside articles, lines that are mostly links do not add to the sums and fall away at
the edges. Where a page marks its article or main part, only lines in it are weighed.

If no window reaches ``SURGE`` characters, the fullest stretch of lines counts as a surge.
NULL and empty pages, and pages without text, give an empty string.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import partial
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.llm.text import table

WINDOW = 3
SURGE = 80
#: Elements whose content is never article text.
OUTSIDE = frozenset("head nav footer aside noscript template select button iframe object svg canvas dialog menu audio video map".split())
RAW = "script|style|textarea|title|xmp"
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SECTIONS = frozenset("article main section body header".split())
#: Elements that an article has and what surrounds it lacks.
HEADS = frozenset("h1 article main".split())
#: Words in a class or id that mark notices, adverts, menus and reader comments.
OUTSIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies disqus footer menu modal nav navbar newsletter notice popup promo promotion related share sharing sidebar social sponsor sponsored subscribe widget".split()
)
#: Of these, words that also occur in names of an article's own parts, such as ``market-share``.
DOUBTFUL = frozenset("menu notice promotion related share sharing social widget".split())
COMMENTS = frozenset("comment comments disqus".split())
TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<({RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*)>|<[/!?][^>]*>""", re.S | re.I
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


class Part(NamedTuple):
    """Of an element: lengths of its text and link text, share of the page's text, whether it has one of ``HEADS`` and is closed."""

    text: int
    linked: int
    share: float
    headed: bool
    closed: bool


def parts_of(html: str, tokens: list[re.Match]) -> Callable[[int], Part]:
    """What the element that the token with a given number opens holds."""
    ends: dict[int, int] = {}
    opened: dict[str, list[int]] = {}
    sums = [(0, 0, 0)]
    at = text = linked = heads = 0
    for i, m in enumerate(tokens):
        name = (m[3] or "").lower()
        size = len(html[at : m.start()].strip())
        text += size
        linked += size * bool(opened.get("a"))
        at = m.end()
        sums.append((text, linked, heads))
        if m[2]:
            if opened.get(name):
                ends[opened[name].pop()] = i
        elif name and name not in VOID:
            opened.setdefault(name, []).append(i)
            heads += name in HEADS
    text += len(html[at:].strip())
    sums.append((text, linked, heads))

    def part(i: int) -> Part:
        own = [b - a for a, b in zip(sums[i + 1], sums[ends[i] + 1 if i in ends else -1], strict=True)]
        return Part(own[0], own[1], own[0] / max(1, text), own[2] > (tokens[i][3].lower() in HEADS), i in ends)

    return part


def names_in(attributes: str) -> set[str]:
    """Words of the class, id and role; names that say what an element has, such as ``has-sidebar``, do not count."""
    named = " ".join("".join(m) for m in NAMES.findall(attributes)).lower().split()
    return {word for name in named if not re.match("(has|with|no)[-_]", name) for word in re.split(r"[^a-z]+", name)}


def is_outside(name: str, attributes: str, in_article: bool, part: Callable[[], Part]) -> bool:
    if name in OUTSIDE or (name == "header" and not in_article):
        return True
    if name == "form":
        return not (part().headed or part().share > 0.5)
    if not attributes or name in ("html", "body", "article", "main") and "comment" not in attributes:
        return False
    found = OUTSIDE_NAMES & names_in(attributes)
    if not found or found & COMMENTS:
        return bool(found)
    if part().headed:
        return False
    return not found <= DOUBTFUL or 2 * part().linked > part().text


class Line(NamedTuple):
    """Text, length of link text, whether it is in a marked part, number of its article or 0, and whether it is a heading."""

    text: str
    linked: int
    marked: bool
    article: int
    heading: bool = False


def lines_of(html: str) -> list[Line]:
    """The lines of a page; gaps are empty ones."""
    lines: list[Line] = []
    text: list[str] = []
    linked = articles = depth = at = 0
    open_articles = number = 0
    skipped, in_link, heading, comments = "", False, False, False
    tokens = list(TOKEN.finditer(html))
    part = parts_of(html, tokens)

    def flush(gap: bool = False) -> None:
        nonlocal linked
        line = " ".join(unescape("".join(text)).split())
        if line:
            lines.append(Line(line, linked, articles > 0, number if open_articles else 0, heading))
        if gap and lines and lines[-1][0]:
            lines.append(Line("", 0, articles > 0, number if open_articles else 0))
        text.clear()
        linked = 0

    for i, m in enumerate(tokens):
        if not skipped and m.start() > at:
            text.append(html[at : m.start()])
            linked += in_link * (m.start() - at)
        at = m.end()
        closing, name = m[2], (m[3] or "").lower()
        if not name:
            continue
        if skipped and not (not comments and name in ("article", "main", "body") and not closing and skipped not in ("article", "main")):
            if name == skipped:
                depth += -1 if closing else 1
                if not depth:
                    skipped = ""
            continue
        skipped = ""
        if not closing and name not in VOID and is_outside(name, m[4], articles > 0, partial(part, i)):
            flush(gap=name not in INLINE)
            skipped, depth = name, 1
            comments = part(i).closed and not COMMENTS.isdisjoint(names_in(m[4]))
        elif name == "a":
            in_link = not closing
        elif name not in INLINE:
            flush(gap=name in SECTIONS)
            heading = name == "h1" and not closing
            if name in ("article", "main"):
                articles = max(0, articles + (-1 if closing else 1))
            if name == "article":
                number += not closing and not open_articles
                open_articles = max(0, open_articles + (-1 if closing else 1))
    if not skipped:
        text.append(html[at:])
    flush(gap=True)
    return lines


def main_text(html: str | None) -> str:
    """The text from the first surge to the last dive, blocks joined by one space."""
    lines = lines_of(html or "")
    if any(x.marked and x.text for x in lines):
        lines = [x if x.marked else Line("", 0, False, 0) for x in lines]
    sizes = [len(x.text) if x.article or 2 * x.linked <= len(x.text) else 0 for x in lines]
    stretches: list[tuple[int, int, int]] = []
    start = 0
    for i, (line, *_) in enumerate(lines):
        if line:
            continue
        if i > start:
            own = sizes[start:i]
            stretches.append((max(sum(own[k : k + WINDOW]) for k in range(len(own))), start, i))
        start = i + 1
    least = max(1, min(SURGE, max(stretches, default=(0,))[0]))
    surges = [(first, end) for top, first, end in stretches if top >= least]
    if not surges:
        return ""
    first, end = surges[0][0], surges[-1][1]
    while not sizes[first]:
        first += 1
    while not sizes[end - 1]:
        end -= 1
    first = min([i for i, x in enumerate(lines[:first]) if x.heading], default=first)
    article = [x.article for x in lines]
    while first and article[first] and article[first - 1] == article[first]:
        first -= 1
    while end < len(lines) and article[end - 1] and article[end] == article[end - 1]:
        end += 1
    return " ".join(line for line, *_ in lines[first:end] if line)


def extract(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with their main text instead of the markup, as column ``text``."""

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text, na_action=None)

    others = [pages[f"`{c}`"] for c in pages.columns if c not in (html, "text")]
    return pages.select(*others, texts(pages[html]).alias("text"))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text and its length for every page."""
    texts = extract(table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
