"""Main text of web pages, found with page templates learned per host.

Pages of one site share a template. Each page becomes a stream of text slots at their places among the tags; repeated
groups, such as list items or headings with their paragraphs, fold into one. The streams of a host are then aligned one
after another into a wrapper, a regular expression without alternatives: slots that only some pages have become
optional. A text slot that says the same on nearly all pages of a host is part of the template; others carry content, and
a few odd pages change nothing. The main text is what stands in content slots outside menus, headers, footers, sidebars, notices, adverts and forms. Pages
that mark their article need no template: all of its text is kept.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusrank.llm.url_filter import url_host
from corpusrank.session import materialize

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?\]\]>|<[!?][^>]*>|</?[a-zA-Z](?:[^>\"']|\"[^\"]*\"|'[^']*')*>|[^<]+|<", re.S)
NAME = re.compile(r"</?([a-zA-Z][\w:-]*)")
LABELS = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements whose content is never text of the page.
RAW = {"script", "style", "template", "noscript", "iframe", "svg", "textarea", "title", "object", "canvas"}
#: Elements that hold something other than the article.
ASIDE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select", "head"}
#: Words in class, id or role that mark such a part.
ASIDE_WORDS = {"ad", "ads", "advert", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
               "contentinfo", "cookie", "cookies", "discussion", "disqus", "footer", "header", "login", "masthead", "menu", "modal", "nav",
               "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "replies", "search", "share", "sharing",
               "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
#: Words that say nothing about a part's kind when they stand beside one of those, as in ``site-header`` or ``comments-link``.
PLACE_WORDS = {"area", "bar", "block", "bottom", "box", "container", "content", "inner", "item", "items", "left", "link", "links", "list", "main",
               "outer", "page", "pages", "panel", "post", "posts", "primary", "right", "row", "secondary", "section", "site", "top", "wrap", "wrapper"}
#: Elements that run on in the line; all others begin a new block.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
MAIN = ("article", "main")
#: Fewer different pages do not tell what a host repeats.
LEAST_PAGES = 3
#: A slot is fixed if the pages that say the same there outnumber the others by this share of the host's pages.
FIXED_SHARE = 0.8
RAREST, LONGEST_GROUP = 20, 8


def _aside(name: str, tag: str) -> bool:
    if name in ASIDE:
        return True
    if name in ("body", "html", "article", "main"):
        return False
    # A name counts as a whole: a page "with-sidebar" is no sidebar, nor is a section on "search-algorithms" a search box.
    names = [re.findall("[a-z]+", n) for found in LABELS.findall(tag) for n in "".join(found).lower().split()]
    return any(ASIDE_WORDS.intersection(n) and (ASIDE_WORDS | PLACE_WORDS).issuperset(n) for n in names)


def blocks(html: str) -> Iterator[tuple[str, str, bool]]:
    """``(path, text, aside)`` of every non-empty block of text, in page order.

    The path names the open elements. An end tag closes everything opened since its start tag; one without a start
    tag does nothing. Raw elements end only at their own end tag. A marked element within a line, such as a share
    link, is left out of its block, which runs on after it.
    """
    open_tags: list[tuple[str, bool]] = []
    parts: list[str] = []
    where, beside, muted = "", False, False

    def flush() -> Iterator[tuple[str, str, bool]]:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            yield where, text, beside

    position = 0
    while found := TOKEN.match(html, position):
        token, position = found[0], found.end()
        named = NAME.match(token)
        if not named:
            if not muted and (token[0] != "<" or token == "<"):
                parts.append(token)
            continue
        name, closing = named[1].lower(), token[1] == "/"
        if name in INLINE:
            if name == "br":
                parts.append(" ")
            at = next((i for i in reversed(range(len(open_tags))) if open_tags[i][0] == name), None) if muted else None
            if at is not None and (closing or name == "a"):
                del open_tags[at:]
                where, beside, at = "/".join(t for t, _ in open_tags), any(a for _, a in open_tags), None
            if not closing and name not in VOID and not token.endswith("/>") and (at is not None or _aside(name, token)):
                open_tags.append((name, _aside(name, token)))
            muted = any(a and t in INLINE for t, a in open_tags)
            continue
        yield from flush()
        if name in RAW and not closing:
            end = re.compile(rf"</{name}\s*>", re.I).search(html, position)
            position = end.end() if end else len(html)
            continue
        if closing:
            at = next((i for i in reversed(range(len(open_tags))) if open_tags[i][0] == name), None)
            if at is not None:
                del open_tags[at:]
        elif name not in VOID and not token.endswith("/>"):
            last = next((i for i in reversed(range(len(open_tags))) if open_tags[i][0] not in INLINE), None)
            if name in ("p", "li") and last is not None and open_tags[last][0] == name:
                del open_tags[last:]
            open_tags.append((name, _aside(name, token)))
        where, beside = "/".join(t for t, _ in open_tags), any(a for _, a in open_tags)
        muted = any(a and t in INLINE for t, a in open_tags)
    yield from flush()


def text_digest(page: Iterable[tuple[str, str, bool]]) -> int:
    """A 63-bit checksum of the text in a page's ``blocks`` that is not beside the article."""
    text = "\n".join(text for _, text, aside in page if not aside)
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest()) >> 1


class Slot(NamedTuple):
    """A text slot of a wrapper: where it stands, what most pages say there, how many more say so than not, and on how many it is."""

    path: str
    text: str | None
    lead: int
    pages: int

    def joined(self, other: Slot) -> Slot:
        """The same slot on both sides' pages."""
        most, least = (self, other) if self.lead >= other.lead else (other, self)
        lead = self.lead + other.lead if self.text == other.text else most.lead - least.lead
        return Slot(self.path, most.text, lead, self.pages + other.pages)


def template_stream(page: Iterable[tuple[str, str, bool]]) -> list[Slot]:
    """A page's ``blocks`` as slots, where a repeated group of up to ``LONGEST_GROUP`` slots, such as heading and
    paragraph, stands once and without text."""
    stream: list[Slot] = []
    for path, text, _ in page:
        stream.append(Slot(path, text, 1, 1))
        for size in range(1, min(LONGEST_GROUP, len(stream) // 2) + 1):
            if stream[-1].path == stream[-1 - size].path and all(stream[-i].path == stream[-i - size].path for i in range(2, size + 1)):
                stream[-2 * size:] = [Slot(s.path, None, 0, 1) for s in stream[-size:]]
                break
    return stream


def matching_slots(a: list[Slot], b: list[Slot]) -> list[tuple[int, int]]:
    """Pairs of slots with the same path, in order.

    Equal slots at both ends are matched first, then the longest rising run of paths that each side has once; the gaps
    between those are treated in the same way.
    """
    pairs, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        i, j, k, m = gaps.pop()
        while i < j and k < m and a[i].path == b[k].path:
            pairs.append((i, k))
            i, k = i + 1, k + 1
        while i < j and k < m and a[j - 1].path == b[m - 1].path:
            j, m = j - 1, m - 1
            pairs.append((j, m))
        once = [{path: at for at, path in enumerate(paths, start) if count[path] == 1} for start, paths in
                ((i, [s.path for s in a[i:j]]), (k, [s.path for s in b[k:m]])) for count in [Counter(paths)]]
        anchors = _longest_rising([(at, once[1][path]) for path, at in once[0].items() if path in once[1]])
        pairs += anchors
        edges = [(i - 1, k - 1), *anchors, (j, m)]
        gaps += [(p + 1, r, q + 1, s) for (p, q), (r, s) in zip(edges, edges[1:]) if anchors and p + 1 < r and q + 1 < s]
    return sorted(pairs)


def _longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence of ``pairs``, sorted by their first number, in which the second rises too."""
    ends: list[int] = []
    last: list[int] = []
    before: list[int] = []
    for n, (_, value) in enumerate(pairs):
        at = bisect_left(ends, value)
        before.append(last[at - 1] if at else -1)
        ends[at:at + 1], last[at:at + 1] = [value], [n]
    found, n = [], last[-1] if last else -1
    while n >= 0:
        found.append(pairs[n])
        n = before[n]
    return found[::-1]


def align(wrapper: list[Slot], stream: list[Slot]) -> list[Slot]:
    """Merge two wrappers, or a wrapper and a page. Slots that only one side has stay as optional ones."""
    merged, i, k = [], 0, 0
    for a, b in [*matching_slots(wrapper, stream), (len(wrapper), len(stream))]:
        merged += wrapper[i:a] + stream[k:b]
        if a < len(wrapper):
            merged.append(wrapper[a].joined(stream[b]))
        i, k = a + 1, b + 1
    return merged


def without_rare(wrapper: list[Slot], pages: int) -> list[Slot]:
    """Leave out slots that fewer than one in ``RAREST`` of the pages so far have. A slot of the template loses at most that
    share of its pages so, and a wrapper is never longer than ``RAREST`` average pages."""
    return [s for s in wrapper if s.pages * RAREST >= pages]


def main_text(html: str | None, template: frozenset[tuple[str, str]] = frozenset()) -> str:
    """Text of the page's article, one block a line.

    Pages with an ``article`` or ``main`` element are cut to it, to ``main`` if its articles hold less than half of its
    text, as teasers do; from others, slots that belong to the host's ``template`` are left out. A null or empty page has
    no text.
    """
    found = [(path, text) for path, text, aside in blocks(html or "") if not aside]
    article, main = ([t for p, t in found if element in p.split("/")] for element in MAIN)
    if article or main:
        return "\n".join(article if 2 * sum(map(len, article)) >= sum(map(len, main)) else main)
    return "\n".join(t for p, t in found if (p, t) not in template)


def host_wrappers(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``host``, its ``pages`` and ``fixed``, the slots (``path`` and ``text``) that say the same on nearly all of them.

    Each task aligns its own pages of a host first, so a host with very many pages sends one partial wrapper per
    task. Hosts with fewer than ``LEAST_PAGES`` pages of different text have no fixed slots. ``texts`` holds checksums of
    different texts, as many as it takes to tell.
    """
    slot = pa.struct([("path", pa.string()), ("text", pa.string()), ("lead", pa.int64()), ("pages", pa.int64())])
    kind = "host string, pages long, texts array<long>, wrapper array<struct<path:string,text:string,lead:long,pages:long>>"

    def rows(hosts: dict[str, tuple[int, set[int], list[Slot]]]) -> pa.RecordBatch:
        return pa.record_batch({
            "host": pa.array(list(hosts), pa.string()), "pages": pa.array([n for n, _, _ in hosts.values()], pa.int64()),
            "texts": pa.array([sorted(d)[:LEAST_PAGES] for _, d, _ in hosts.values()], pa.list_(pa.int64())),
            "wrapper": pa.array([[s._asdict() for s in w] for _, _, w in hosts.values()], pa.list_(slot))})

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hosts: dict[str, tuple[int, set[int], list[Slot]]] = {}
        for batch in batches:
            for host, page in zip(batch.column(0).to_pylist(), batch.column(1)):
                n, texts, wrapper = hosts.get(host, (0, set(), []))
                found = list(blocks(page.as_py()))
                if len(texts) < LEAST_PAGES:
                    texts.add(text_digest(found))
                hosts[host] = n + 1, texts, without_rare(align(wrapper, template_stream(found)), n + 1)
        yield rows(hosts)

    def merge(table: pa.Table) -> pa.Table:
        parts = sorted(zip(table["pages"].to_pylist(), table["wrapper"].to_pylist()), key=repr, reverse=True)
        total, wrapper = 0, []
        for n, part in parts:
            total += n
            wrapper = without_rare(align(wrapper, [Slot(**s) for s in part]), total)
        texts = {d for found in table["texts"].to_pylist() for d in found}
        return pa.Table.from_batches([rows({table["host"][0].as_py(): (total, texts, wrapper)})])

    source = pages.where(F.col(html) != "").select(url_host(F.col(url)).alias("host"), F.col(html).alias("html"))
    wrappers = source.mapInArrow(learn, kind).groupBy("host").applyInArrow(merge, kind)
    fixed = F.filter("wrapper", lambda s: (F.size("texts") >= LEAST_PAGES) & (s["lead"] >= FIXED_SHARE * F.col("pages")))
    return wrappers.select("host", "pages", F.transform(
        fixed, lambda s: F.struct(s["path"].alias("path"), s["text"].alias("text"))).alias("fixed"))


def extract_text(html: Column, fixed: Column) -> Column:
    """The main text of each page, given its host's fixed slots (or null)."""
    @F.arrow_udf("string")
    def texts(pages: pa.Array, templates: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py(), frozenset((s["path"], s["text"]) for s in template.as_py() or ()))
                         for page, template in zip(pages, templates)], pa.string())

    return texts(html, fixed)


def extract_pages(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html", large_hosts: int = 500) -> DataFrame:
    """One row per page: its id, url and ``text``. Pages without a host are taken on their own; other columns of
    ``pages`` play no part.

    Hosts with more than one in ``large_hosts`` of all pages, fewer than that many, have their templates broadcast, so
    that their pages are not gathered by host. Repeated rows are kept."""
    wrappers = materialize(host_wrappers(pages, url, html), "page_templates").withColumnRenamed("host", "_host")
    least = (wrappers.agg(F.sum("pages")).first()[0] or 0) / large_hosts
    large, others = F.broadcast(wrappers.where(F.col("pages") > least)), wrappers.where(F.col("pages") <= least)
    rows = pages.select(F.col(page_id), F.col(url), F.col(html).alias("_html"))
    host = url_host(F.col(url)) == F.col("_host")
    joined = rows.join(large, host).unionByName(rows.join(large, host, "left_anti").join(others, host, "left"), allowMissingColumns=True)
    return joined.select(page_id, url, extract_text(F.col("_html"), F.col("fixed")).alias("text"))
