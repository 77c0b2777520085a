"""Main text of web pages by the distribution of text over line blocks.

Markup is stripped and every block element becomes a line.  Lines in menus,
notices, adverts and the like count as empty, and empty lines are left out.
Text lengths are summed over windows of neighbouring lines; a stretch of text
begins where the sum first rises above a threshold and ends where it last falls
below.  Headings and short paragraphs in between belong to it.  Stretches are
parted by the borders of ``article`` and ``main`` elements, and by lists of links
to other pages unless the text on both sides is longer than the list.  The
stretch with most text is the main text.  If most of it stands in one ``article``
or ``main`` element, the stretch is fitted to that element, which keeps short
paragraphs at its ends.
"""

from __future__ import annotations

import html as references
import re
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Lines in a window, and characters in it from which it counts as text.
WINDOW, SURGE = 3, 80
#: Links from which neighbouring lines without other words are a list of links.
LINKS = 3

#: Elements whose text is never shown or never belongs to an article.
DROPPED = frozenset("nav footer aside form button select option textarea noscript iframe svg object template dialog menu".split())
#: Elements whose content is raw text up to their end tag.
RAW = frozenset("script style title textarea noscript iframe template xmp".split())
#: Words in class or id that mark a part of the page outside the article.
NOISE = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo related replies share sharing "
    "sidebar social sponsor sponsored subscribe widget".split()
)
#: Elements that stand inside a line.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
#: First or last parts of class names that tell how a page is laid out, not what an element holds: ``has-sidebar``, ``menu-open``.
STATES = frozenset("has with no without is not hide show active closed collapsed disabled enabled free hidden off on open ready visible".split())
#: Marks of reader comments, which may be ``article`` elements themselves.
COMMENTS = frozenset("comment comments disqus replies reply".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTENT = frozenset(("article", "main"))

#: A comment, a declaration or a tag.  What the page leaves open runs to its end, so each character is read once.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))*+)(?:>|\Z)""", re.S)
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORD = re.compile(r"[a-z]+")
_ELSEWHERE = re.compile(r"""\bhref\s*=\s*["']?\s*[^"'\s#>]""", re.I)

#: Text, number of the article that holds it (0: none), and number of links if all its words stand in links to other pages.
Line = tuple[str, int, int]


def _is_noise(name: str, attributes: str, in_article: bool) -> bool:
    if name in DROPPED or name == "header" and not in_article:
        return True
    if not attributes or name in ("html", "body", "main"):
        return False
    noise = COMMENTS if name == "article" else NOISE
    for marks in _MARKS.findall(attributes):
        for parts in map(_WORD.findall, marks.lower().split()):
            if parts and parts[0] not in STATES and parts[-1] not in STATES and not noise.isdisjoint(parts):
                return True
    return False


def lines_of(page: str) -> list[Line]:
    """The lines of a page that hold text, without dropped ones."""
    lines: list[Line] = []
    piece: list[str] = []
    unlinked: list[str] = []  # the parts of the line outside of links
    dropped: list[str] = []  # open elements inside a dropped one, that one first
    article = articles = depth = at = links = 0
    linked = around = False  # inside a link, and one that began before this line

    def end_line() -> None:
        text = " ".join(references.unescape("".join(piece)).split())
        if text:
            lines.append((text, article, 0 if links and re.search(r"\w", references.unescape("".join(unlinked))) else links))
        piece.clear()
        unlinked.clear()

    while True:
        tag = _TAG.search(page, at)
        if not dropped:
            piece.append(page[at : tag.start() if tag else len(page)])
            if not linked:
                unlinked.append(piece[-1])
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        closing, name = bool(tag[1]), tag[2].lower()
        comment = name == "article" and not closing and _is_noise(name, tag[3], article > 0)
        if name in CONTENT and not closing and not comment and "article" not in dropped:
            dropped.clear()  # an unclosed menu ends where the article begins
        if not closing and name in RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if dropped:
            if closing and name in dropped:
                while dropped.pop() != name:
                    pass
            elif not closing and name not in VOID and (comment or name == dropped[0]):
                dropped.append(name)
            continue
        if name in INLINE and (closing or not _is_noise(name, tag[3], article > 0)):
            if name == "br":
                piece.append(" ")
            elif name == "a":
                linked, around = not closing and bool(_ELSEWHERE.search(tag[3])), False
                links += linked
            continue
        end_line()
        linked = around = linked and (around or not closing)  # an unclosed link ends with the element that holds it
        links = int(linked)
        if comment:
            dropped.append(name)
        elif name in CONTENT:
            depth += -1 if closing else 1
            if not closing and depth == 1:
                articles += 1
            depth = max(0, depth)
            article = articles if depth else 0
        elif not closing and name not in VOID and _is_noise(name, tag[3], article > 0):
            dropped.append(name)
    end_line()
    return lines


def _parts(lines: list[Line]) -> Iterator[tuple[int, int]]:
    """Start and end of the runs of lines between lists of links and borders of articles."""
    start = at = inside = 0
    for (article, linked), run in groupby(lines, lambda line: (line[1], line[2] > 0)):
        links = [n for _, _, n in run]
        is_list = linked and not article and sum(links) >= LINKS
        if is_list or article != inside:
            yield start, at
            start = at + len(links) * is_list
        inside = article
        at += len(links)
    yield start, at


def main_text(page: str | None) -> str:
    """The lines of a page's main text, joined by line breaks; empty if there is none."""
    lines = lines_of(page or "")
    sizes = [len(text) for text, _, _ in lines]
    stretches: list[tuple[int, int, int]] = []  # characters, start and end
    for start, end in _parts(lines):
        full = [i for i in range(start, end) if sum(sizes[i : min(end, i + WINDOW)]) >= SURGE]
        if not full:
            continue
        start, end = full[0], min(end, full[-1] + WINDOW)
        text = sum(sizes[start:end])
        if stretches and lines[start][1] == lines[stretches[-1][1]][1]:
            before, first, last = stretches[-1]
            between = sum(sizes[last:start])
            if between < min(before, text):
                stretches.pop()
                start, text = first, before + between + text
        stretches.append((text, start, end))
    text, start, end = max(stretches, key=lambda s: s[0], default=(0, 0, len(lines)))
    held = {}
    for size, (_, article, _) in zip(sizes[start:end], lines[start:end]):
        held[article] = held.get(article, 0) + size
    most = max(held, key=held.get, default=0)
    if most and 2 * held[most] >= text:
        return "\n".join(line for line, article, _ in lines if article == most)
    return "\n".join(line for line, _, _ in lines[start:end])


def extract(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``page_id``, ``url``, the main ``text`` and its length in characters; a null page counts as empty."""

    @F.pandas_udf("string")
    def text_of(htmls: pd.Series) -> pd.Series:
        return pd.Series([main_text(page) for page in htmls], dtype=object)

    found = pages.select("page_id", "url", text_of(F.col(html_col)).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract(spark.read.parquet(f"{folder}/pages.parquet"))
