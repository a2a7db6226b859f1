"""Main text of web pages: the stretch of a page with the most words for the fewest tags.

A page is read as a row of words and tags.  Every word scores one point and every tag costs some; one linear scan finds
the stretch with the highest sum.  The text of that stretch, block by block, is the page's main text.

What a tag costs, and which elements are page furniture (menus, adverts, comments) whose text never counts, comes from
labelled pages: those that mark their own article with one ``<article>`` element.  Every page of a table that does so
takes part.  ``FURNITURE`` and ``TAG_PRIOR`` say what holds until enough pages have shown otherwise.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words in the tag, class, id or role of elements that surround or interrupt an article.
FURNITURE = frozenset("""
    ad ads advert advertisement adverts advertising aside banner breadcrumb breadcrumbs captcha comment comments complementary
    consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus footer form gdpr header login masthead
    menu menubar modal nav navbar navigation newsletter notice notification outbrain pager pagination popup promo promotion
    recommended related replies reply respond search share sharing sidebar signup skip social sponsor sponsored subscribe
    subscription taboola toolbar widget""".split())
#: Words in the names of an article's own parts; its header holds its title.
ARTICLE = frozenset("article body content entry main post story".split())
#: Elements whose text a reader never sees as text.
UNSEEN = "script|style|template|noscript|title|textarea|select|button|svg|math|iframe|object|canvas|video|audio"
BLOCKS = frozenset("""
    address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4
    h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: The share of pages with a tag that use it outside their article only, as assumed at first.
TAG_PRIOR = {"a": 0.4, "article": 1.0, "main": 1.0, "body": 1.0, "div": 0.3, "section": 0.3, "td": 0.3, "li": 0.1}
OTHER_TAGS = 0.01
#: How many pages that assumption counts for.
PRIOR_PAGES = 50
#: Words that a tag costs which no article uses.
DEAREST_TAG = 8.0
#: Share of its text outside articles from which an element's name counts as furniture.
FURNITURE_SHARE = 0.95
#: Names and tags kept from the labelled pages, the most frequent first.
KEPT_WEIGHTS = 20_000

_PARTS = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<unseen>{UNSEEN})\b[^>]*>.*?(?:</(?P=unseen)\s*>|\Z)|<[!?][^>]*>"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<about>(?:[^>"']|"[^"]*"|'[^']*')*+)>|<(?P<broken>/?[a-z])[^>]*(?:>|\Z)"""
    r"|(?P<text>[^<]+|<)", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def element_names(tag: str, about: str) -> list[str]:
    """Lower-case words of an element's class, id and role, and its tag if that says what the element is for."""
    names = [tag] if tag in FURNITURE or tag in ARTICLE else []
    for found in _NAMES.findall(about) if about else ():
        names += [w.lower() for w in _NAME_WORDS.findall("".join(found))]
    return names


def page_parts(html: str) -> Iterator[tuple[str, str, tuple[frozenset[str], ...]]]:
    """(tag, text, names of the open elements that have any) for every tag and run of text; a run of text has no tag."""
    elements: list[tuple[str, tuple[frozenset[str], ...]]] = [("", ())]
    opened: Counter[str] = Counter()

    def close(tag: str) -> None:
        while True:
            last = elements.pop()[0]
            opened[last] -= 1
            if last == tag:
                return

    for part in _PARTS.finditer(html):
        if part["text"]:
            yield "", part["text"], elements[-1][1]
        elif part["tag"]:
            tag = part["tag"].lower()
            if part["end"]:
                yield tag, "", elements[-1][1]
                if opened[tag]:
                    close(tag)
                continue
            if tag in BLOCKS and opened["p"]:               # a new block ends an open paragraph
                inline = next(i for i in range(len(elements) - 1, -1, -1) if elements[i][0] in BLOCKS or not i)
                if elements[inline][0] == "p":
                    close("p")
            if tag not in VOID:
                names = frozenset(element_names(tag, part["about"]))
                elements.append((tag, (*elements[-1][1], names) if names else elements[-1][1]))
                opened[tag] += 1
            yield tag, "", elements[-1][1]


class PageWeights:
    """What tags cost and which names are furniture, from (kind, name, inside, outside) counts of labelled pages."""

    def __init__(self, counts: list[tuple[str, str, int, int]] = ()):
        self.cost, self.furniture = {}, set(FURNITURE)
        uses = {tag: (0, 0) for tag in TAG_PRIOR} | {n: (i, o) for kind, n, i, o in counts if kind == "tag"}
        for tag, (inside, outside) in uses.items():
            share = ((outside + PRIOR_PAGES * TAG_PRIOR.get(tag, OTHER_TAGS)) / (inside + outside + PRIOR_PAGES))
            self.cost[tag] = DEAREST_TAG * share
        for kind, name, inside, outside in counts:
            if kind == "name" and outside >= FURNITURE_SHARE * (inside + outside + 1):
                self.furniture.add(name)
        self._known: dict[tuple, bool] = {}

    def is_furniture(self, around: tuple[frozenset[str], ...]) -> bool:
        """Whether any of the elements around a part of the page is furniture."""
        found = self._known.get(around)
        if found is None:
            if len(self._known) > 10_000:
                self._known.clear()
            in_article = any(names & {"article", "main"} for names in around)
            found = self._known[around] = any(
                names & self.furniture - ({"header"} if in_article or names & ARTICLE else set()) for names in around)
        return found


def main_text(html: str | None, weights: PageWeights) -> str:
    """The blocks of the page's best stretch, joined by newlines; empty if it has no text of its own."""
    blocks: list[list[str]] = [[]]
    sums, start, best = 0.0, 0, (0.0, 0, 0)
    for tag, text, around in page_parts(html or ""):
        if tag in BLOCKS and blocks[-1]:
            blocks.append([])
        if weights.is_furniture(around):
            continue
        if not tag:
            text = unescape(text)
            blocks[-1].append(text)
            sums += len(text.split())
            if sums > best[0]:
                best = (sums, start, len(blocks))
            continue
        if tag == "br":
            blocks[-1].append(" ")
        sums -= weights.cost.get(tag, DEAREST_TAG * OTHER_TAGS)
        if sums <= 0:
            sums, start = 0.0, len(blocks) - (not blocks[-1])
    _, first, last = best
    return "\n".join(filter(None, (" ".join("".join(b).split()) for b in blocks[first:last])))


def labelled_counts(html: str) -> Counter[tuple[str, str, bool]]:
    """Each tag, by whether the page's one article uses it, and how often each element name has text in and out of it."""
    counts: Counter[tuple[str, str, bool]] = Counter()
    tags: dict[str, bool] = {}
    known = PageWeights()
    for tag, text, around in page_parts(html):
        if known.is_furniture(around):
            continue
        inside = any("article" in names for names in around)
        if tag:
            tags[tag] = tags.get(tag, False) or (inside and tag != "article")
        elif text.strip():
            counts.update(("name", name, inside) for name in frozenset().union(*around))
    counts.update(("tag", tag, inside) for tag, inside in tags.items())
    return counts


def fit(pages: DataFrame, html: str = "html") -> PageWeights:
    """Weights from all pages that hold exactly one ``<article>``; without any, those assumed at first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = sum((labelled_counts(page.as_py()) for page in batch.column(0)), Counter())
            yield pa.RecordBatch.from_pydict({
                "kind": pa.array([k[0] for k in counts], pa.string()), "name": pa.array([k[1] for k in counts], pa.string()),
                "inside": pa.array([n * k[2] for k, n in counts.items()], pa.int64()),
                "outside": pa.array([n * (not k[2]) for k, n in counts.items()], pa.int64())})

    labelled = pages.select(F.col(html).cast("string").alias("html")).where(F.size(F.split("html", r"(?i)<article[\s>]")) == 2)
    counts = labelled.mapInArrow(run, "kind string, name string, inside long, outside long")
    used = counts.groupBy("kind", "name").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
    return PageWeights([tuple(r) for r in used.orderBy(F.desc(F.col("inside") + F.col("outside")), "kind", "name")
                        .limit(KEPT_WEIGHTS).collect()])


def extract(pages: DataFrame, weights: PageWeights, keep: tuple[str, ...] = ("page_id", "url"), html: str = "html") -> DataFrame:
    """The columns ``keep`` of every page with its main ``text`` and that text's length ``n_chars``.

    White space within a block becomes one space, and character references their characters.  Pages that are null, empty
    or without an article have an empty text; repeated rows all stay, and other columns are left out.
    """
    kept = pages.select(*keep, F.col(html).cast("string").alias("_html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), weights) for page in batch.column(len(keep))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(keep)], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=[*keep, "text", "n_chars"])

    columns = [f"`{name}` {kind}" for name, kind in kept.dtypes[:-1]]
    return kept.mapInArrow(run, ", ".join([*columns, "text string", "n_chars long"]))
