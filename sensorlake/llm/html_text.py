"""Main text of web pages as a maximum-scoring run of words and tags.

A page is read as a sequence of words and tags. A word scores one; a tag
scores minus its weight, which labelled pages give: the more often a tag
lies outside the article there, the more it costs. Elements that are never
article text (menus, forms, adverts, comments, ...) are skipped. One
linear scan finds the contiguous run with the highest sum: the article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.texts import slices

#: Elements whose content is raw data rather than markup.
RAW = "script|style|noscript|template|textarea|iframe|object|svg|math|canvas|select|xmp"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-z][a-z0-9:-]*)([^>]*)(?:>|\Z)|<[!?][^>]*>""",
    re.IGNORECASE | re.DOTALL,
)
#: Tags that do not end a run of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements never part of the article.
SKIPPED_ELEMENTS = frozenset("head title nav header footer aside form menu dialog button fieldset".split())
SKIPPED_ROLES = frozenset("navigation banner complementary contentinfo search form alert alertdialog dialog menu menubar".split())
#: Words in a class or id that name page furniture.
SKIPPED_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright "
    "disclaimer disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices notification "
    "pagination pager popup promo promotion related replies respond share sharing sidebar signup social sponsor sponsored "
    "subscribe subscription toolbar widget".split()
)
#: Names that tell what an element contains or lacks, as in "with-sidebar", not what it is.
LAYOUT_NAME = re.compile(r"(?<!\S)(?:with|has|no|without)[-_]\S*")
#: Elements that hold the article where an author has labelled it.
ARTICLE = frozenset(["article", "main"])
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.IGNORECASE)

#: Words that a tag found only outside articles costs.
HIGHEST_COST = 4.0
#: Words that a tag costs which no labelled page has: inside a marked article, and elsewhere.
UNKNOWN_INSIDE, UNKNOWN_OUTSIDE = 0.1, HIGHEST_COST / 2
#: Tags of articles and of page furniture before any labelled page is seen: (inside, outside).
PRIOR = {"p": (8, 1), "br": (8, 1), "h1": (8, 1), "h2": (8, 1), "h3": (8, 1), "a": (4, 4), "li": (4, 4), "ul": (4, 4), "div": (2, 4)}


def is_furniture(name: str, attributes: str) -> bool:
    """Is this element a menu, notice, advert, form, comment section or the like?"""
    if name in SKIPPED_ELEMENTS:
        return True
    if not attributes or name in ARTICLE or name in ("html", "body"):
        return False
    for key, value in ATTRIBUTE.findall(attributes):
        key, value = key.lower(), value.strip("\"'").lower()
        if key == "hidden" or key == "aria-hidden" and value == "true" or key == "role" and value in SKIPPED_ROLES:
            return True
        if key in ("class", "id") and not SKIPPED_NAMES.isdisjoint(re.split(r"[^a-z]+", LAYOUT_NAME.sub("", value))):
            return True
    return False


def read_page(html: str) -> Iterator[tuple[str, str, bool]]:
    """Visible parts of a page in order: (tag, "", in article) or ("", text, in article).

    An element left open ends with the element around it.
    """
    stack: list[str] = []
    skipped = -1  # stack height at which furniture began
    articles = 0
    done = 0
    for found in TOKEN.finditer(html):
        if skipped < 0 and found.start() > done:
            yield "", html[done: found.start()], articles > 0
        done = found.end()
        name = found[3] or found[6]
        if not name:
            continue
        name = name.lower()
        if name in VOID or name in INLINE and skipped < 0 and not (found[4] and is_furniture(name, found[4])):
            if skipped < 0:
                yield name, "", articles > 0
            continue
        if found[2] or found[5]:
            if name in stack:
                while stack:
                    top = stack.pop()
                    articles -= top in ARTICLE
                    if top == name:
                        break
                if len(stack) <= skipped:
                    skipped = -1
                    continue
        else:
            # A paragraph or list item ends where the next begins.
            if stack and stack[-1] == name and name in ("p", "li", "td", "th", "tr", "dd", "dt", "option"):
                stack.pop()
                if len(stack) <= skipped:
                    skipped = -1
            if name == "body":
                skipped = -1
            if skipped < 0 and is_furniture(name, found[4] or found[7] or ""):
                skipped = len(stack)
            stack.append(name)
            articles += name in ARTICLE
        if skipped < 0:
            yield name, "", articles > 0 and name not in ARTICLE
    if skipped < 0 and done < len(html):
        yield "", html[done:], articles > 0


def main_text(html: str, costs: dict[str, float]) -> str:
    """Text of the highest-scoring run; blocks and white space are joined by one space."""
    pieces: list[str] = []
    best = total = 0.0
    start = first = last = 0
    for tag, text, within in read_page(html):
        if tag:
            total -= costs.get(tag, UNKNOWN_INSIDE if within else UNKNOWN_OUTSIDE)
            if tag not in INLINE:
                pieces.append(" ")
        else:
            text = unescape(text) if "&" in text else text
            pieces.append(text)
            total += len(text.split())
        if total <= 0:
            total, start = 0.0, len(pieces)
        elif total > best:
            best, first, last = total, start, len(pieces)
    return " ".join("".join(pieces[first:last]).split())


def learn_tag_costs(pages: DataFrame, max_pages: int = 1000, html_column: str = "html") -> dict[str, float]:
    """Cost of each tag from at most ``max_pages`` pages whose author marked the article."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, html_column):
            inside, outside = Counter(), Counter()
            for html in batch.column(html_column).to_pylist():
                for tag, _, within in read_page(html):
                    if tag:
                        (inside if within else outside)[tag] += 1
            tags = sorted(inside | outside)
            yield pa.RecordBatch.from_pydict({"tag": tags, "inside": [inside[t] for t in tags], "outside": [outside[t] for t in tags]},
                                             schema=pa.schema([("tag", pa.string()), ("inside", pa.int64()), ("outside", pa.int64())]))

    labelled = pages.select(html_column).where(F.col(html_column).rlike("(?i)</(article|main)>")).limit(max_pages)
    rows = labelled.mapInArrow(tally, "tag string, inside long, outside long").groupBy("tag").agg(F.sum("inside"), F.sum("outside"))
    counts = dict(PRIOR)
    for tag, inside, outside in rows.orderBy(F.desc(F.col("sum(inside)") + F.col("sum(outside)")), "tag").limit(1000).collect():
        before = PRIOR.get(tag, (1, 1))
        counts[tag] = inside + before[0], outside + before[1]
    return {tag: HIGHEST_COST * outside / (inside + outside) for tag, (inside, outside) in counts.items()}


def extract_main_text(pages: DataFrame, costs: dict[str, float], id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Id, URL, main text and its length in code points for every page.

    Character references are decoded. A null or empty page, or one without a
    word outside page furniture, has an empty text. Repeated rows each give a row.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, html_column):
            texts = [main_text(html, costs) if html else "" for html in batch.column(html_column).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_column), batch.column(url_column), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                [id_column, url_column, "text", "n_chars"],
            )

    kind = pages.schema[id_column].dataType.simpleString()
    return pages.select(id_column, url_column, html_column).mapInArrow(extract, f"{id_column} {kind}, {url_column} string, text string, n_chars long")
