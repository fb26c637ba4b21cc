"""Extracts the main text of web pages by a maximum-scoring run of words and tags.

A page becomes a row of words and tags.  Words score a point; tags cost
something, and those that usually stand outside articles cost much.  The costs
come from pages that mark their article.  One linear scan finds the run with the
highest sum.  Elements that say they are menus, adverts, forms, comments and the
like are taken out first, so that they neither end the run nor enter the text.
An element that only hints at it, such as one of class ``no-sidebar``, stays in
if it holds most of the page's words.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.common import texts_of
from farebox.sources.tables import read_table

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*> |
    <(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*+(?=>)|[^>]*)>""",
    re.S | re.X,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements whose content is no markup.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
RAW_ENDS = {name: re.compile(rf"</{name}\b[^>]*>", re.I) for name in RAW}
#: Elements that never hold main text.
ASIDE = RAW | frozenset("head nav header footer aside form noscript template svg button select dialog menu object canvas".split())
#: Words of a class, id or role that mark an element as none of the article.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsored promo promotion banner cookie cookies consent notice notices alert popup modal "
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar header footer comment comments disqus respond reply replies "
    "share sharing social related newsletter subscribe signup login search complementary contentinfo".split()
)
#: Elements too large to leave out for a word in their class.
WHOLE = frozenset("html body main article".split())
COMMENT_WORDS = frozenset("comment comments reply replies".split())
#: Elements within a line; any other ends a block, and br counts as white space.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
#: Elements that end without a closing tag, by what starts next or with the element around them.
_BLOCKS = frozenset(
    "p div ul ol dl table h1 h2 h3 h4 h5 h6 section article aside blockquote pre form header footer nav main hr figure address "
    "fieldset details".split()
)
ENDED_BY = {"p": _BLOCKS, "li": frozenset(["li"])} | {
    name: frozenset(group.split()) for group in ("dt dd", "tr", "td th tr", "option optgroup", "thead tbody tfoot") for name in group.split()
}
ENDED_BY["tr"] = frozenset("tr tbody tfoot".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Costs: of any tag, at most for one that stands outside articles, and of one never seen.
LEAST_COST, MOST_COST, UNKNOWN_COST = 0.05, 50.0, 0.3
#: Tag names that get a cost of their own, the most frequent ones.
KNOWN_TAGS = 1000


def aside_marks(name: str, rest: str) -> tuple[bool, bool]:
    """Whether an element stands outside the article for sure, and whether a part of its class, id or role hints at it."""
    if name in ASIDE:
        return name != "form", True
    if "=" not in rest or name in INLINE:
        return False, False
    words = COMMENT_WORDS if name == "article" else frozenset() if name in WHOLE else ASIDE_WORDS
    names = [re.findall("[a-z]+", n) for m in NAMED.finditer(rest) for n in (m[1] or m[2] or m[3] or "").lower().split()]
    return any(n and words.issuperset(n) for n in names), any(not words.isdisjoint(n) for n in names)


def parts_of(page: str) -> list[tuple[str, str]]:
    """``tag, text`` of a page in order, one of them empty; closing tags start with ``/``.

    Elements outside any article by name or class come as the tag ``aside``.  One
    that is never closed, though it should be, is taken for none.
    """
    parts: list[tuple[str, str]] = []
    words = [0]  # up to each part
    opened: list[tuple[str, int, bool, bool]] = []
    count: Counter[str] = Counter()
    asides: list[tuple[int, int, bool]] = []

    def add(tag: str, text: str) -> None:
        parts.append((tag, text))
        words.append(words[-1] + len(text.split()))

    def close(end: int, by_tag: bool) -> None:
        name, start, sure, hinted = opened.pop()
        count[name] -= 1
        if hinted and (by_tag or name in ENDED_BY):
            asides.append((start, end, sure))

    at = 0
    while m := TAG.search(page, at):
        if m.start() > at:
            add("", html.unescape(page[at : m.start()]))
        at = m.end()
        if not (name := (m["name"] or "").lower()):
            add("", "")
        elif m["end"]:
            if count[name]:
                while opened[-1][0] != name:
                    close(len(parts), False)
                close(len(parts) + 1, True)
            add("/" + name, "")
        elif name in RAW:
            end = RAW_ENDS[name].search(page, at)
            at = end.end() if end else at
            add("aside", "")
        else:
            while opened and name in ENDED_BY.get(opened[-1][0], ()):
                close(len(parts), False)
            if name not in VOID:
                opened.append((name, len(parts), *aside_marks(name, m["rest"])))
                count[name] += 1
            add(name, "")
    if at < len(page):
        add("", html.unescape(page[at:]))
    while opened:
        close(len(parts), False)
    kept, at = [], 0
    for start, end, sure in sorted(asides, key=lambda a: (a[0], -a[1])):
        if start >= at and (sure or 2 * (words[end] - words[start]) <= words[-1]):
            kept += [*parts[at:start], ("aside", "")]
            at = end
    return kept + parts[at:]


def best_run(scores: list[float]) -> tuple[int, int]:
    """``start, end`` of the first run with the highest positive sum; ``0, 0`` without one."""
    best, span, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, span = total, (start, i + 1)
    return span


def main_text(page: str, costs: dict[str, float]) -> str:
    """The text of the best run: blocks joined by one space, white space collapsed."""
    parts = list(parts_of(page))
    scores = [len(text.split()) if text else -costs.get(tag, UNKNOWN_COST) for tag, text in parts]
    start, end = best_run(scores)
    joined = "".join(text or ("" if tag.lstrip("/") in INLINE else " ") for tag, text in parts[start:end])
    return " ".join(joined.split())


def tag_costs(pages: DataFrame) -> dict[str, float]:
    """What each tag costs, by how often it stands outside the article of pages that mark one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, outside = Counter(), Counter()
        for batch in batches:
            for page in texts_of(batch, "html"):
                tags = [tag for tag, _ in parts_of(page) if tag]
                if "article" in tags:
                    depth = 0
                    for tag in tags:
                        depth -= tag == "/article"
                        (inside if depth > 0 else outside)[tag] += 1
                        depth += tag == "article"
        tags = [*(inside.keys() | outside.keys())]
        yield pa.RecordBatch.from_pydict(
            {"tag": pa.array(tags, pa.string()), "inside": pa.array([inside[t] for t in tags], pa.int64()), "outside": pa.array([outside[t] for t in tags], pa.int64())}
        )

    counts = pages.select("html").mapInArrow(count, "tag string, inside long, outside long").groupBy("tag").agg(
        F.sum("inside").alias("inside"), F.sum("outside").alias("outside")
    )
    top = counts.orderBy(F.desc(F.col("inside") + F.col("outside")), "tag").limit(KNOWN_TAGS).collect()
    costs = {r.tag: LEAST_COST + MOST_COST * r.outside / (r.inside + r.outside) for r in top}
    return {t: LEAST_COST for t in ("p", "/p", "br", *INLINE, *(f"/{i}" for i in INLINE))} | costs | {"aside": LEAST_COST}


def extract(pages: DataFrame, costs: dict[str, float]) -> DataFrame:
    """``page_id, url, text`` of every row; null or empty html, or none with words, gives an empty text."""
    shared = pages.sparkSession.sparkContext.broadcast(costs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page, shared.value) for page in texts_of(batch, "html")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kind}, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_table(spark, data_dir, "pages")
    return extract(pages, tag_costs(pages)).withColumn("n_chars", F.length("text").cast("long"))
