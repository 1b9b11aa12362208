"""Main text of web pages by comparison with the neighbouring page.

Pages are put in order of host and path, so that the nearest URLs of a host stand side
by side.  A page's text lines are aligned with its neighbours' lines by longest common
subsequence, and lines that they share are template text and go.  A neighbour that shares
nearly all of a page's text is a copy and deletes nothing.  Where a page has an article
element, markup alone decides: its lines stay, and menus and adverts inside it go.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rewardlens.llm.storage import stored

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|object|select|textarea|button)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+|[^>]*)>|<[!?/][^>]*>", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark meter nobr q s samp small "
                   "span strike strong sub sup time tt u var wbr img".split())
TEMPLATE_TAGS = frozenset("head nav footer aside form dialog menu".split())
#: Words in class, id and role values that mark text around an article.
TEMPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog discussion disqus footer gdpr login menu modal nav navbar navigation newsletter notice "
    "notices notification overlay pagination popup promo promotion recommended related respond search share sharing sidebar "
    "signup social sponsor sponsored subscribe subscription toolbar widget".split())
SITE_HEADER = frozenset("header masthead topbar".split())     # template outside articles, their title inside
_OUTSIDE, _MAIN, _ARTICLE = 0, 1, 2
COPY = 0.9        # share of a page's text from which a neighbour counts as a copy of it


def text_lines(html: str, whole_names: bool = False) -> list[tuple[str, int, bool]]:
    """A page's blocks of text in order: (text, landmark around it, marked as template).

    Any part of a class name marks an element as template, such as ``has-sidebar``.  With
    ``whole_names`` only whole names do, never those of the body, and forms count as text.
    """
    lines, parts = [], []
    open_: list[tuple[str, int, bool]] = []
    level, template = _OUTSIDE, False

    def end_block() -> None:
        if parts:
            text = " ".join("".join(parts).split())
            if text:
                lines.append((text, level, template))
            parts.clear()

    def close(at: int) -> None:
        nonlocal level, template
        del open_[at:]
        _, level, template = open_[-1] if open_ else ("", _OUTSIDE, False)

    at = 0
    for tag in _TAG.finditer(html):
        if tag.start() > at:
            text = html[at:tag.start()]
            parts.append(unescape(text) if "&" in text else text)
        at = tag.end()
        name = tag[3]
        if not name:
            continue
        name = name.lower()
        if name in VOID:
            if name not in INLINE:
                parts.append(" ")
            continue
        if tag[2]:
            found = next((k for k in range(len(open_) - 1, -1, -1) if open_[k][0] == name), None)
            if name not in INLINE:
                end_block()
            if found is not None and (name not in INLINE or found == len(open_) - 1):
                if name in INLINE and open_[found][1:] != (open_[found - 1][1:] if found else (_OUTSIDE, False)):
                    end_block()
                close(found)
            continue
        attributes, inner, hides = tag[4], level, template
        if name not in INLINE:
            end_block()
            paragraph = next((k for k in range(len(open_) - 1, -1, -1) if open_[k][0] not in INLINE), None)
            if name == "body":
                close(0)
            elif paragraph is not None and open_[paragraph][0] == "p":
                close(paragraph)
            inner, hides = level, template
            hides = hides or (name in TEMPLATE_TAGS and not (whole_names and name == "form")) or (name == "header" and inner < _ARTICLE)
            inner = _ARTICLE if name == "article" else max(inner, _MAIN) if name == "main" else inner
        if attributes and "=" in attributes or "hidden" in attributes:
            names = {w for m in _NAMES.finditer(attributes)
                     for w in re.split(r"\s+" if whole_names else r"[^a-z]+", (m[1] or m[2] or m[3] or "").lower())}
            if name in ("html", "body"):
                names = set()
            hides = hides or not names.isdisjoint(TEMPLATE_NAMES) or bool(_HIDDEN.search(attributes)) or (
                inner < _ARTICLE and not names.isdisjoint(SITE_HEADER))
            if "articlebody" in names:
                inner = _ARTICLE
            if name in INLINE and hides != template:
                end_block()
        open_.append((name, inner, hides))
        level, template = inner, hides
    rest = html[at:]
    parts.append(unescape(rest.partition("<")[0] if re.match(r"[^<]*<[/a-z!]", rest, re.I) else rest))
    end_block()
    return lines


def common_lines(mine: list[int], other: list[int]) -> set[int]:
    """Positions in ``mine`` on a longest common subsequence with ``other`` (bit-parallel)."""
    where: dict[int, int] = {}
    for k, line in enumerate(other):
        where[line] = where.get(line, 0) | 1 << k
    full, rows = (1 << len(other)) - 1, []
    state = full
    for line in mine:
        match = state & where.get(line, 0)
        state = ((state + match) | (state - match)) & full
        rows.append(state)
    found, row, column = set(), len(mine) - 1, len(other) - 1
    while row >= 0 and column >= 0:
        if rows[row] >> column & 1:
            column -= 1
        elif row and not rows[row - 1] >> column & 1:
            row -= 1
        else:
            found.add(row)
            row, column = row - 1, column - 1
    return found


def _marks(lines: list[tuple[str, int, bool]]) -> list[int]:
    """Hashes of the lines outside articles, the only ones that a neighbour can delete."""
    return [xxhash.xxh3_64_intdigest(text) >> 1 for text, level, _ in lines if level < _ARTICLE]


def main_text(html: str | None, *neighbours: list[int]) -> str:
    """The article's text, given the hashed lines of neighbouring pages."""
    lines = text_lines(html or "")
    if all(template for _, level, template in lines if level == _ARTICLE):     # no article, or one inside a marked wrapper
        again = text_lines(html or "", whole_names=True)
        if any(level == _ARTICLE and not template for _, level, template in again) or all(template for _, _, template in lines):
            lines = again
    outside = [k for k, line in enumerate(lines) if line[1] < _ARTICLE]
    size = lambda places: sum(len(lines[k][0]) for k in places if not lines[k][2])
    deleted = set()
    for other in neighbours:
        if other is not None and len(other):
            shared = {outside[k] for k in common_lines(_marks(lines), list(other))}
            if size(shared) < COPY * size(outside):
                deleted |= shared
    kept = [(text, level) for k, (text, level, template) in enumerate(lines) if not template and k not in deleted]
    best = max((level for _, level in kept), default=_OUTSIDE)
    return " ".join(text for text, level in kept if level == best)


def _neighbours(pages: DataFrame) -> DataFrame:
    """``host, path, before, after``: the hashed lines of the URLs before and after each URL of a host."""
    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"host": batch["host"], "path": batch["path"],
                                "marks": [np.array(_marks(text_lines(h or "")), np.int64) for h in batch["html"]]})

    marked = pages.select("host", "path", "html").mapInPandas(mark, "host string, path string, marks array<long>")
    urls = (marked.groupBy("host", "path").agg(F.min("marks").alias("marks"))
            .repartitionByRange("host", "path").sortWithinPartitions("host", "path")
            .withColumn("place", F.monotonically_increasing_id()))
    urls = stored(urls, "urls").withColumn("part", F.shiftright("place", 33))
    one, within, across = F.struct("host", "marks"), Window.partitionBy("part").orderBy("place"), Window.orderBy("part")
    ends = urls.groupBy("part").agg(F.min_by(one, "place").alias("first"), F.max_by(one, "place").alias("last"))   # a row per partition
    ends = ends.select("part", F.lag("last").over(across).alias("earlier"), F.lead("first").over(across).alias("later"))
    sides = urls.join(F.broadcast(ends), "part").select(
        "host", "path", F.coalesce(F.lag(one).over(within), "earlier").alias("before"),
        F.coalesce(F.lead(one).over(within), "later").alias("after"))
    return stored(sides.select("host", "path", *[F.when(F.col(f"{s}.host") == F.col("host"), F.col(f"{s}.marks")).alias(s)
                                                 for s in ("before", "after")]), "neighbours")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``page_id, url, html``.

    Null or empty html gives an empty text.  Pages with a null or relative URL have no
    neighbours; pages that share a URL have the same ones.
    """
    address = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)([^#]*)"
    host = F.lower(F.regexp_extract("url", address, 1))
    placed = pages.select(F.col("page_id").cast("string"), "url", "html", F.when(host != "", host).alias("host"),
                          F.regexp_extract("url", address, 2).alias("path"))
    placed = placed.withColumns({"host": F.coalesce("host", F.concat(F.lit("?"), F.coalesce("page_id", F.lit("")))),
                                 "path": F.coalesce("path", F.lit(""))})

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(*row) for row in zip(batch["html"], batch["before"], batch["after"])]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts,
                                "n_chars": [len(t) for t in texts]})

    return (placed.join(_neighbours(placed), ["host", "path"], "left").select("page_id", "url", "html", "before", "after")
            .mapInPandas(extract, "page_id string, url string, text string, n_chars long")
            .withColumn("page_id", F.col("page_id").cast("long")))
