"""Main text of web pages, by differencing neighbouring pages of a site.

Pages of one host are sorted by URL path, and each is compared with the
neighbour whose path is most alike and that is not a copy of it, such as a print
view.  The lines of both are aligned by their longest common subsequence: what
they share is the site's frame, not the page's text, and goes.  Lines inside an
article stay even if every page has them, such as the heading of a summary.  What the markup
names as a menu, notice, advert, form or comments goes in any case.  Without a
neighbour to compare, a page with an article is cut down to it.
"""

from __future__ import annotations

import html
import os
import re
from bisect import bisect_left
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import islice, zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Different pages looked at on either side of a page.
NEIGHBOURS = 4
# A neighbour that leaves less than this share of a page's text is a copy of it.
COPY_REST = 0.1

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title)\b.*?(?:</\1\s*>|\Z)"
                    r"|<(/?)([a-zA-Z][\w-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
# Elements that run on within a line of text.
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                    "span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_FRAME = frozenset("nav footer aside form button select dialog menu iframe svg head".split())
_MAIN = frozenset(("article", "main"))
# Elements whose end tag may be missing, with the open ones that they end, up to the list or table around them.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "tr": {"tr", "td", "th"},
         "td": {"td", "th"}, "th": {"td", "th"}}
_HOLDERS = frozenset("ul ol menu dl select table".split())
_NAMES = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
# Whole names of elements that are frame.
_FRAME_NAME = re.compile(r"ads?(?:[-_]\w+)*|advert\w*|banner|breadcrumbs?|cookies?|comments?(?:[-_]?(?:area|body|list|section|thread))?|cookie[-_](?:banner|notice)|menu|navigation|navbar"
                         r"|newsletter|notice|promo|related|sidebar|sponsor\w*|subscribe", re.I)


def _named_frame(attributes: str) -> bool:
    return any(_FRAME_NAME.fullmatch(name) for m in _NAMES.finditer(attributes) for name in (m[1] or m[2] or m[3] or "").split())


def lines(page: str | None) -> list[tuple[str, bool, bool]]:
    """``(text, in an article, part of the frame by its markup)`` of every block with text.

    Names such as ``sidebar`` do not make an element frame that is or holds an article or the whole page.
    """
    out: list[tuple[str, list[list]]] = []
    open_tags: list[list] = []                  # name, article, frame by its tag, frame by its names
    parts: list[str] = []
    page = page or ""

    def flush() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            out.append((text, open_tags.copy()))

    at = 0
    for m in _TOKEN.finditer(page):
        parts.append(page[at:m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        if name in _INLINE:
            if name == "br":
                parts.append(" ")
            continue
        flush()
        if m[2]:
            depth = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == name), None)
            if depth is not None:
                del open_tags[depth:]
        elif name not in _VOID:
            if open_tags and open_tags[-1][0] == "p":       # a paragraph holds no other block
                open_tags.pop()
            if name in _ENDS:
                start = next((i + 1 for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] in _HOLDERS), 0)
                ended = next((i for i in range(start, len(open_tags)) if open_tags[i][0] in _ENDS[name]), len(open_tags))
                del open_tags[ended:]
            inside = any(tag[1] for tag in open_tags)
            whole = name in _MAIN or name in ("html", "body")
            if whole:
                for tag in open_tags:
                    tag[3] = False
            frame = name in _FRAME or name == "header" and not inside
            open_tags.append([name, name in _MAIN, frame, not whole and _named_frame(m[4])])
    parts.append(re.sub(r"<[^>]*\Z", "", page[at:]))        # a page may be cut inside a tag
    flush()
    return [(text, any(tag[1] for tag in tags), any(tag[2] or tag[3] for tag in tags)) for text, tags in out]


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Indexes in ``a`` of a longest common subsequence with ``b``."""
    where: dict[str, list[int]] = {}
    for j, line in enumerate(b):
        where.setdefault(line, []).append(j)
    ends: list[int] = []                        # smallest end in b of a common subsequence of each length
    tails: list[tuple] = []
    for i, line in enumerate(a):
        for j in reversed(where.get(line, ())):
            k = bisect_left(ends, j)
            link = (i, tails[k - 1] if k else None)
            ends[k:k + 1], tails[k:k + 1] = [j], [link]
    out, link = set(), tails[-1] if tails else None
    while link:
        out.add(link[0])
        link = link[1]
    return out


def main_text(own: list[tuple[str, bool, bool]], neighbours: list[list[tuple[str, bool, bool]]]) -> str:
    """A page's text without its frame, given the pages around it, the nearest first.

    A neighbour that leaves hardly anything of the page is a copy of it and tells
    nothing about the frame.
    """
    text = [line for line, _, frame in own if not frame]
    known = [{line for line, _, _ in page} for page in neighbours]
    rest = [sum(len(line) for line in text if line not in page) for page in known]
    least = max(max(rest, default=0) / 2, sum(map(len, text)) * COPY_REST, 1)
    others = [i for i, n in enumerate(rest) if n >= least]
    gone: set[int] = set()
    if others:
        outside = [i for i, (_, inside, _) in enumerate(own) if not inside]
        shared = shared_lines([own[i][0] for i in outside], [t for t, inside, _ in neighbours[others[0]] if not inside])
        gone = {outside[i] for i in shared}
    only_inside = not others and any(inside for _, inside, _ in own)
    return "\n\n".join(line for i, (line, inside, frame) in enumerate(own)
                       if not frame and i not in gone and (inside or not only_inside))


def page_texts(rows: Iterable[tuple]) -> Iterator[tuple]:
    """``(id, url, text)`` of pages ``(id, url, host, path, lines)`` that come sorted by host and path.

    Successive pages with the same lines are handled as one.
    """
    def nearest_first(here: tuple, around: list[tuple]) -> list[list]:
        near = [page for page in around if page[0] == here[0]]
        return [page[2] for page in sorted(near, key=lambda page: -len(os.path.commonprefix([here[1], page[1]])))]

    def distinct() -> Iterator[tuple | None]:
        page = None
        for key, url, host, path, own in rows:
            if page is None or page[0] != host or page[2] != own:
                if page:
                    yield page
                page = (host, path, own, [])
            page[3].append((key, url))
        if page:
            yield page
        yield from [None] * NEIGHBOURS

    before, after = deque(maxlen=NEIGHBOURS), deque()
    for page in distinct():
        after.append(page)
        if len(after) > NEIGHBOURS:
            here = after.popleft()
            around = [p for pair in zip_longest(reversed(before), after) for p in pair if p]
            text = main_text(here[2], nearest_first(here, around))
            yield from ((key, url, text) for key, url in here[3])
            before.append(here)


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(id_col, url_col, text, n_chars)`` for every row of ``pages``.

    Blocks are joined by an empty line.  A null page gives an empty text.  Pages
    with a null or odd URL are compared among themselves.  Sorting by host and
    path deals a large site over many tasks; a page at the edge of a task is
    compared with the neighbours it has there.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    dealt = (pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).cast("string").alias("html"))
             .withColumn("host", F.lower(F.regexp_extract(url, r"^\w+://([^/?#]*)", 1)))
             .withColumn("path", F.regexp_extract(url, r"^(?:\w+://[^/?#]*)?([^?#]*)", 1)))
    order = ["host", "path", "id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = []

        def rows():
            for batch in batches:
                kinds[:] = [*batch.schema.types[:2], pa.string(), pa.int64()]
                for i in range(batch.num_rows):
                    key, link, page, host, path = (c[i].as_py() for c in batch.columns)
                    yield key, link, host, path, lines(page)

        texts = page_texts(rows())
        while out := [(key, link, text, len(text)) for key, link, text in islice(texts, 500)]:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

    names = ["id", "url", "text", "n_chars"]
    id_type, url_type = (pages.schema[c].dataType.simpleString() for c in (id_col, url_col))
    return (dealt.repartitionByRange(*order).sortWithinPartitions(*order).select("id", "url", "html", "host", "path")
            .mapInArrow(run, f"id {id_type}, url {url_type}, text string, n_chars bigint")
            .withColumnsRenamed({"id": id_col, "url": url_col}))
