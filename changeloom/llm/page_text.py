"""Main text of web pages: structure first, then site templates by subtree hash.

A page is read as a stream of elements. Elements whose tag, class, id or role says
that they are navigation, header, footer, advert, comments and the like are
skipped with all they hold; if the page has an article or main element, the rest
outside it is skipped too. Names count only as a whole, and never skip an article or
main element or what contains one: themes give such names to layouts as well. Only
replies and links to other stories that follow an article may be articles themselves.

What a site repeats without saying so is found by counting. Every container
element left (not single paragraphs, headings or list items, which a copied
article also repeats) is hashed from the hashes of what it holds. Spark counts the hashes per host,
and subtrees that recur on several of a host's pages are deleted, unless they
hold most of the page's text; so are forms. Pages with the same text count as one, so copies of an
article do not make its parts a template.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.llm.texts import byte_texts
from changeloom.sources.sinks import materialize

#: A subtree is a template if it is on pages of a host with at least this many
#: different texts, however large the host.
MIN_PAGES = 10

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
SKIPPED = frozenset("head title nav header footer aside script style noscript template button select textarea "
                    "iframe svg canvas object dialog menu".split())
SKIPPED_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar side nav "
    "navbar navigation menu breadcrumb breadcrumbs footer header masthead cookie cookies consent gdpr notice notices "
    "notification alert popup modal overlay newsletter subscribe subscription signup login share sharing social "
    "comment comments commentlist disqus replies related recommended widget toolbar pagination pager complementary "
    "contentinfo search dialog "
    "ad-banner ad-container ad-slot ad-unit ad-wrapper adsbygoogle banner-ad google-ad site-header site-footer "
    "site-navigation main-navigation post-navigation main-nav site-nav top-nav nav-menu main-menu mobile-menu "
    "breadcrumb-trail cookie-banner cookie-bar cookie-consent cookie-notice newsletter-signup newsletter-form "
    "share-buttons social-links social-share social-icons search-form "
    "comment-list comment-form comment-respond comments-area related-posts related-articles related-stories".split())
#: After an article, elements of these names hold other articles: replies and teasers.
FOLLOWING_NAMES = frozenset(
    "comment comments commentlist comment-list comments-area disqus replies related recommended related-posts "
    "related-articles related-stories".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr img".split())
CONTAINERS = frozenset("div section ul ol dl table figure details center fieldset".split())
#: Elements that may stand in a head; any other, or text, ends one that is still open.
HEAD = frozenset("title meta link base style script noscript template".split())
#: An opening tag ends an open element of these kinds, as browsers do.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}


class PageReader(HTMLParser):
    """Collects a page's text outside skipped elements, and the place and hash of
    each container in it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parts: list[str] = []
        # Tag, first part, skips, bodies before a named one or -1, hashes of what it holds.
        self.stack: list[tuple[str, int, bool, int, list[int]]] = []
        self.open: Counter[str] = Counter()
        self.skipping = 0
        self.containers: list[tuple[int, int, int]] = []  # first part, end, hash
        self.forms: list[tuple[int, int]] = []
        self.articles: list[tuple[str, int, int]] = []
        self.begun = {"article": 0, "main": 0}

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD:
            self._end_head()
        if tag not in INLINE:
            self.parts.append(" ")
        if tag in VOID:
            return
        ends = CLOSES.get(tag)
        if ends and self.stack and self.stack[-1][0] in ends:
            self.handle_endtag(self.stack[-1][0])
        skips, names = tag in SKIPPED, set()
        for name, value in attrs if not skips and tag not in ("html", "body") else ():
            if name == "hidden":
                skips = True
            elif name in ("class", "id", "role") and value:
                names.update(value.lower().replace("_", "-").split())
        named = -1
        if tag in self.begun:
            self.begun[tag] += not (skips or self.skipping)
        elif self.begun["article"] and not FOLLOWING_NAMES.isdisjoint(names):
            skips = True
        elif not SKIPPED_NAMES.isdisjoint(names):
            named = sum(self.begun.values())
        self.skipping += skips
        self.stack.append((tag, len(self.parts), skips, named, []))
        self.open[tag] += 1

    def _end_head(self) -> None:
        if self.stack and self.stack[-1][0] == "head":
            self.handle_endtag("head")

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.parts.append(" ")
        if not self.open[tag]:
            return
        if tag in INLINE and next(t for t, *_ in reversed(self.stack) if t == tag or t not in INLINE) != tag:
            return  # a stray inline end tag does not end the blocks opened since
        while self.stack:
            open_tag, *rest = self.stack.pop()
            self.open[open_tag] -= 1
            self._closed(open_tag, *rest)
            if open_tag == tag:
                return

    def _closed(self, tag: str, first: int, skips: bool, named: int, held: list[int]) -> None:
        self.skipping -= skips
        if self.skipping or skips:
            return
        if named == sum(self.begun.values()):  # no article or main element in it
            del self.parts[first:]
            self.parts.append("" if tag in INLINE else " ")
            for spans in (self.containers, self.forms):
                while spans and spans[-1][0] >= first:
                    spans.pop()
            return
        digest = xxhash.xxh3_64_intdigest(f"{tag} {held}")
        if held and self.stack:
            self.stack[-1][4].append(digest)
        if tag in ("article", "main"):
            self.articles.append((tag, first, len(self.parts)))
        elif tag == "form":
            self.forms.append((first, len(self.parts)))
        elif tag in CONTAINERS and held:
            self.containers.append((first, len(self.parts), digest - (1 << 63)))

    def handle_data(self, data: str) -> None:
        text = " ".join(data.split())
        if text:
            self._end_head()
        if not self.skipping:
            self.parts.append(data)
            if text and self.stack:
                self.stack[-1][4].append(xxhash.xxh3_64_intdigest(text))

    def finish(self) -> None:
        self.close()
        while self.stack:
            self._closed(*self.stack.pop())


def read_page(html: str) -> PageReader:
    page = PageReader()
    page.feed(html)
    page.finish()
    return page


def main_text(html: str, templates: set[int] = frozenset()) -> str:
    """The page's main text with single spaces, without forms and the containers whose
    hash is in ``templates``, unless one holds half of the text or more."""
    return _kept_text(read_page(html), templates)


def _kept_text(page: PageReader, templates: set[int] = frozenset()) -> str:
    kind = "article" if any(t == "article" for t, _, _ in page.articles) else "main"
    spans = [(a, b) for t, a, b in page.articles if t == kind]
    keep = bytearray(len(page.parts)) if spans else bytearray(b"\1" * len(page.parts))
    for a, b in spans:
        keep[a:b] = b"\1" * (b - a)
    whole = sum(len(p) for p, k in zip(page.parts, keep) if k)
    ends = [0, *accumulate(map(len, page.parts))]
    for a, b in page.forms + [(a, b) for a, b, digest in page.containers if digest in templates]:
        if 2 * (ends[b] - ends[a]) < whole:
            keep[a:b] = bytes(b - a)
    return " ".join("".join(p if k else " " for p, k in zip(page.parts, keep)).split())


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        read = [read_page(h.decode()) for h in byte_texts(batch["html"])]
        yield pa.record_batch({
            "row": batch["row"], "host": batch["host"],
            "body": pa.array([xxhash.xxh3_64_intdigest(_kept_text(p)) - (1 << 63) for p in read], pa.int64()),
            "subtrees": pa.array([list({d for _, _, d in p.containers}) for p in read], pa.list_(pa.int64())),
        })


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(h.decode(), set(t or ()))
                 for h, t in zip(byte_texts(batch["html"]), batch["templates"].to_pylist())]
        yield pa.record_batch({"page_id": batch["page_id"], "url": batch["url"], "text": pa.array(texts, pa.string()),
                               "n_chars": pa.array(map(len, texts), pa.int64())})


def page_templates(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """Hashes of each page's own subtrees that recur across its host: ``row, templates``.
    ``pages`` has ``row``, ``host`` and ``html``; pages without such subtrees are left
    out. A list holds no more than its page does, on a host of any size."""
    found = materialize(pages.sparkSession, pages.mapInArrow(
        _subtrees, "row long, host string, body long, subtrees array<long>")
        .filter("size(subtrees) > 0"), "page-subtrees")
    own = found.select("row", "host", "body", F.explode("subtrees").alias("subtree"))
    recurring = (own.select("host", "subtree", "body").distinct()
                 .groupBy("host", "subtree").agg(F.count("*").alias("n")).filter(F.col("n") >= min_pages))
    return (own.join(recurring, ["host", "subtree"])
            .groupBy("row").agg(F.collect_set("subtree").alias("templates")))


def extract_main_text(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages``.

    Needs ``page_id``, ``url`` and ``html``; other columns are ignored. Null and
    empty html, and pages without main text, give an empty text. Pages without a
    url share one host without a name.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.col("html"), host.alias("host"))
    rows = rows.withColumn("row", F.xxhash64("page_id", "url", "html"))
    found = page_templates(rows.select("row", "host", "html"), min_pages)
    return rows.join(found, "row", "left").select("page_id", "url", "html", "templates").mapInArrow(
        _texts, "page_id long, url string, text string, n_chars long")
