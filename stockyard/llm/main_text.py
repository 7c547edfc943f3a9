"""Main text of web pages, found by agreement between the pages of a host.

1. Every page scores its containers by the text they hold outside links, menus, adverts and
   the like, and names the one that holds its article.
2. A container's path is made of tags and classes, with numbers left out, so pages built from
   one template name the same path. Spark counts the votes for each path of a host.
3. Every page is read again with the paths that at least a tenth of its host's votes name.
   A page whose own guess went wrong, because its article is short or a box beside it is
   long, gets its text from where its neighbours have theirs.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.llm.rows import from_row, with_row
from stockyard.llm.words import blocks
from stockyard.operators.skew import spread_join
from stockyard.session import materialize

#: A path wins with at least this share of its host's votes, so a host has ten at most.
LEAST_SHARE = 0.1
#: The container of the article holds at least this share of a page's text.
MOST_TEXT = 2 / 3
#: Paths of all hosts are sent to every executor if they have at most this many characters.
BROADCAST_CHARACTERS = 8 << 20
#: A container is known by itself and so many containers around it.
PATH_STEPS = 6

#: The host in an address, without user and port.
HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
#: Elements whose content is not markup, then comments, tags and declarations.
TOKEN = re.compile(
    r"<(script|style|title|textarea|iframe|xmp|noembed|noframes)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>|\Z)"
    r"|<!--.*?(?:-->|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"'=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+|[\"'])*+)>"
    r"|<[a-z!?/][^>]*(?:>|\Z)", re.S | re.I)
ATTRIBUTE = re.compile(
    r"([^\s=/\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"']+)))?")

#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol p "
    "pre search section summary table tbody tfoot thead tr ul".split())
#: Elements inside a row of a table: their texts are parted by a space.
CELLS = frozenset(("td", "th"))
#: Elements without content; a line break counts as white space.
EMPTY = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold the article's text.
LEFT_OUT = frozenset(
    "aside audio button canvas datalist dialog footer head map menu nav noscript object search select "
    "svg template video".split())
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: Elements that may be the container of an article.
CONTAINERS = frozenset(("article", "body", "div", "html", "main", "section"))
#: Words in classes, ids and roles of what stands around an article.
AROUND = frozenset(
    "ad ads advert advertisement advertisements advertising adverts banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies copyright disqus footer gdpr "
    "menu modal nav navbar navigation newsletter notice notices notification pager pagination "
    "popup promo promotion recommended related respond search share sharing sidebar signup skip "
    "social sponsor sponsored subscribe subscription toolbar widget widgets".split())
#: Words that say something about the layout and not about the element itself.
LAYOUT = frozenset("has no with without".split())
#: What an open element is closed by besides its own end, and what stops the search for it.
CLOSED_BY = {
    "li": (frozenset(("li",)), frozenset(("ul", "ol", "menu", "dir"))),
    "dd": (frozenset(("dd", "dt")), frozenset(("dl",))),
    "dt": (frozenset(("dd", "dt")), frozenset(("dl",))),
    "tr": (frozenset(("tr",)), frozenset(("table",))),
    "td": (CELLS, frozenset(("tr", "table"))),
    "th": (CELLS, frozenset(("tr", "table"))),
}
_WORD = re.compile(r"[a-z]+|[A-Z]+(?![a-z])|[A-Z][a-z]*")
_NUMBER = re.compile(r"\d+")


def _attributes(text: str) -> dict[str, str]:
    found = {}
    for m in ATTRIBUTE.finditer(text):
        found.setdefault(m[1].lower(), m[2] or m[3] or m[4] or "")
    return found


def _names(attributes: dict[str, str]) -> set[str]:
    """Words in the names that an element is given; names about its layout say nothing."""
    words = set()
    for name in (attributes.get("class", "") + " " + attributes.get("id", "") + " "
                 + attributes.get("role", "")).split():
        own = [w.lower() for w in _WORD.findall(name)]
        if not LAYOUT.intersection(own):
            words.update(own)
    return words


class Page:
    """Blocks of text of a page outside menus, adverts and the like, and their containers.

    ``parents``, ``tags`` and ``paths`` describe the containers in page order; ``texts`` are
    (container, text, characters in links, stands in a form).
    """

    def __init__(self, source: str):
        self.parents, self.tags, self.paths = [-1], [""], [()]
        self.texts: list[tuple[int, str, int, bool]] = []
        self._open = [("", 0, False, False)]  # tag, container, is it left out, is it a header
        self._count = Counter()
        self._parts, self._linked, self._link = [], 0, False
        self._left_out = self._forms = self._headers = self._headings = 0
        at = 0
        for m in TOKEN.finditer(source):
            if m.start() > at:
                self._add(source[at:m.start()])
            at = m.end()
            if m[3]:
                tag = m[3].lower()
                if m[2]:
                    self._end(tag)
                else:
                    self._start(tag, m[4])
        self._add(source[at:])
        self._flush()

    def _add(self, text: str) -> None:
        # A header within the article has its headings; the rest of it is left out.
        if not self._left_out and (not self._headers or self._headings):
            text = html.unescape(text) if "&" in text else text
            self._parts.append(text)
            if self._link:
                self._linked += len(text.strip())

    def _flush(self) -> None:
        if self._parts:
            text = " ".join("".join(self._parts).split())
            if text:
                self.texts.append((self._open[-1][1], text, self._linked, self._forms > 0))
            self._parts, self._linked = [], 0

    def _start(self, tag: str, rest: str) -> None:
        if tag in EMPTY:
            if tag == "hr":
                self._flush()
            elif tag == "br":
                self._add(" ")
            return
        block = tag in BLOCKS
        if tag == "a":
            self._link = "href" in rest.lower()
        if block:
            self._flush()
            self._link = False
            if self._count["p"]:
                self._close_up_to(("p",), BLOCKS)
        elif tag in CELLS:
            self._add(" ")
        if tag in CLOSED_BY:
            self._close_up_to(*CLOSED_BY[tag])
        attributes = _attributes(rest) if rest.strip() else {}
        names = _names(attributes) if attributes and tag not in ("html", "body", "main") else set()
        container = self._open[-1][1]
        header = tag == "header" or "header" in names and tag not in HEADINGS
        out = (tag in LEFT_OUT or "hidden" in attributes or not AROUND.isdisjoint(names)
               or "display:none" in attributes.get("style", "").replace(" ", "").lower()
               or header and self.tags[container] in ("", "html", "body"))
        if not (block or tag in CELLS or out or header or self._left_out):
            return  # plain markup within a block
        if block and not self._left_out and not out:
            part = tag + "".join(sorted(
                {"." + _NUMBER.sub("", c) for c in attributes.get("class", "").split()}))
            self.parents.append(container)
            self.tags.append(tag)
            self.paths.append((*self.paths[container][1 - PATH_STEPS:], part))
            container = len(self.parents) - 1
        self._open.append((tag, container, out, header))
        self._track(1)

    def _track(self, step: int) -> None:
        """Count the innermost open element among those around the text, or no longer."""
        tag, _, out, header = self._open[-1]
        self._count[tag] += step
        self._left_out += step * out
        self._headers += step * header
        self._forms += step * (tag == "form")
        self._headings += step * (tag in HEADINGS)

    def _pop(self) -> None:
        if self._open[-1][0] in BLOCKS:
            self._flush()
        self._track(-1)
        self._open.pop()

    def _close_up_to(self, tags, stops) -> None:
        """Close the nearest open element of ``tags`` unless one of ``stops`` lies before it."""
        for i in range(len(self._open) - 1, 0, -1):
            tag = self._open[i][0]
            if tag in tags:
                while len(self._open) > i:
                    self._pop()
                return
            if tag in stops:
                return

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._link = False
        if tag in BLOCKS:
            self._flush()
        if self._count[tag] > 0:
            while self._open[-1][0] != tag:
                self._pop()
            self._pop()

    def _without_forms(self) -> list[tuple[int, str, int, bool]]:
        """Texts outside forms; some systems put the whole page into one, which then counts."""
        inside = sum(len(t[1]) for t in self.texts if t[3])
        if 2 * inside > sum(len(t[1]) for t in self.texts):
            return self.texts
        return [t for t in self.texts if not t[3]]

    def article(self) -> int:
        """The container of the article by this page's own text; 0 for a page without any."""
        held = [0] * len(self.parents)
        title = 0
        for container, text, linked, _ in self._without_forms():
            held[container] += max(len(text) - 2 * linked, 0)
            if not title and self.tags[container] == "h1":
                title = container
        for i in range(len(held) - 1, 0, -1):
            held[self.parents[i]] += held[i]
        # Containers come after those around them: the last with enough text is the innermost.
        best = max((i for i, n in enumerate(held) if n > 0 and n >= MOST_TEXT * held[0]), default=0)
        around = [best]
        while self.parents[around[-1]] > 0:
            around.append(self.parents[around[-1]])
        for i in around:
            if self.tags[i] in ("article", "main"):
                return i
        # The title may stand just outside what holds the rest of the article.
        while title and title not in around and self.tags[title] != "header":
            title = self.parents[title]
        if title in around and self.tags[title] not in ("body", "html"):
            best = title
        while self.tags[best] not in CONTAINERS and self.parents[best] > 0:
            best = self.parents[best]
        return best

    def text(self, paths: list[str]) -> str:
        """The text in the containers of the first of ``paths`` that has any on this page.

        If the page has none of these containers, its own guess is taken.
        """
        own = [">".join(p) for p in self.paths]
        known = [p for p in paths if p in set(own)]
        for path in known or [None]:
            inside = [False] * len(own)
            start = self.article() if path is None else -1
            for i in range(len(own)):
                inside[i] = own[i] == path or i == start or (i > 0 and inside[self.parents[i]])
            found = [t[1] for t in self._without_forms() if inside[t[0]]]
            if found:
                return "\n\n".join(found)
        return ""


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in blocks(batches, "html"):
        votes = Counter()
        for host, source in zip(part.column("host").to_pylist(), part.column("html").to_pylist()):
            page = Page(source or "")
            best = page.article()
            if best:
                votes[host, ">".join(page.paths[best])] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array([h for h, _ in votes], pa.string()), pa.array([p for _, p in votes], pa.string()),
             pa.array(list(votes.values()), pa.int64())], ["host", "path", "n"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in blocks(from_row(batches, "html"), "html"):
        texts = [Page(source or "").text(paths or []) for source, paths in
                 zip(part.column("html").to_pylist(), part.column("paths").to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [part.column("row"), pa.array(texts, pa.string())], ["row", "text"])


def host_paths(pages: DataFrame) -> DataFrame:
    """``host, n, paths``: the pages of ``pages`` (host, html) that voted, and the winning paths."""
    votes = materialize(pages.select("host", "html").mapInArrow(
        _vote, "host string, path string, n long")
        .groupBy("host", "path").agg(F.sum("n").alias("n")), "path-votes")
    hosts = votes.groupBy("host").agg(F.sum("n").alias("n_pages"))
    ranked = F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("less"), "path")))
    return (spread_join(votes, hosts, "host", ["path"])
            .where(F.col("n") >= LEAST_SHARE * F.col("n_pages"))
            .groupBy("host").agg(F.max("n_pages").alias("n"), ranked["path"].alias("paths")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``row, text`` for every row of ``pages`` (url, html).

    ``row`` is the input row as a struct, whatever its columns are called. ``text`` is the
    article without menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    comments: character references decoded, white space within a block made one space, and
    blocks joined by an empty line. Headings within an article's header belong to it.

    A page without any such text, or with null html, gives an empty text. Pages without a
    readable address are taken as one host. Repeated rows vote and are returned each time.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), HOST, 1))
    rows, kind = with_row(pages, host.alias("host"))
    paths = materialize(host_paths(rows.select("host", "row.html")), "host-paths")
    size = paths.agg(F.sum(F.length("host") + F.length(F.array_join("paths", " ")))).first()[0]
    if (size or 0) <= BROADCAST_CHARACTERS:
        found = rows.join(F.broadcast(paths), "host", "left")
    else:
        found = spread_join(rows, paths.select("host", "paths"), "host", ["row.html"], "left",
                            counts=paths.select("host", "n"))
    return found.select("row", "paths").mapInArrow(_extract, f"row {kind}, text string")
