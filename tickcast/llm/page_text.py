"""Main text of web pages: what a page shares with the nearest page of its host is template, not content.

Pages are sorted by host and URL path, so that a page stands beside those whose
path is most like its own. Its text lines are aligned with the nearest one's by
their longest common subsequence, and the shared lines are deleted. An ``article``
(or ``main``) element is evidence for its lines: they stay while any of them
differs, and text outside of it stays if it differs too. Differencing alone misses boilerplate that
differs from page to page, such as adverts and dated footers, so lines whose
markup names them as such go as well.
"""

from __future__ import annotations

import html
import re
import zlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickcast.session import stored

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>""", re.S)
NAMES = re.compile(r"""(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
#: Elements whose content is no text, or not text of the page.
RAW = frozenset("script style textarea title noscript template iframe svg math canvas object".split())
#: Those whose content goes on to the end of the page if nothing closes them; others are then empty.
TO_THE_END = frozenset("script style textarea title".split())
#: Elements that hold no main text.
ASIDE = frozenset("nav footer aside form button select dialog menu".split())
#: Words in class, id or role that mark menus, notices, adverts, comments and the like.
ASIDE_NAMES = frozenset("""
    ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment commentlist comments complementary consent
    contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notices pagination
    popup promo promoted related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget
""".split())
#: Parts that may follow such a word in a class name, and first parts that say something about an element or its subject instead.
FORMS = frozenset("""
    area bar block bottom box button buttons container count footer form header inner item items label left link links list menu
    message overlay panel posts right section slot text title top unit widget wrap wrapper
""".split())
STATES = frozenset("category format has hentry is no not status tag type with without".split())
#: These mark a page's own header, but are part of the text inside an article.
HEADER = "header"
#: Before ``header`` in a class name, these say that it is the page's.
WHOLE_PAGE = frozenset("global main page site top".split())
ARTICLE = frozenset(("article", "main"))
BLOCKS = frozenset("""
    address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2
    h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul
""".split())
#: Elements without content, and those that the next of their kind ends.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SELF_ENDING = frozenset("p li dt dd tr td th option".split())


#: Share of the characters from which two pages are copies of one another.
NEARLY_ALL = 0.9


@dataclass
class Line:
    """One block of text, whether its markup names it as boilerplate, and the number of the article it lies in, or 0."""

    text: str
    aside: bool
    article: int


def names_aside(name: str, in_article: bool) -> bool:
    """Whether a whole class name, id or role names an aside: by its last word, or by its first with a usual ending."""
    words = [w for w in re.split(r"[_-]+", name) if w]
    if not words or len(words) > 1 and words[0] in STATES:
        return False
    if words[-1] == HEADER and words[0] in WHOLE_PAGE:
        return not in_article
    while len(words) > 1 and (words[-1] in FORMS or words[-1].isdigit()) and words[-1] not in ASIDE_NAMES:
        words.pop()
    return words[-1] in ASIDE_NAMES or words[-1] == HEADER and not in_article


def is_aside(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is marked as something other than main text."""
    if tag in ASIDE or tag == HEADER and not in_article:
        return True
    if not attributes or tag in ("html", "body"):
        return False
    return bool(HIDDEN.search(attributes)) or tag not in ARTICLE and any(
        names_aside(name, in_article) for match in NAMES.finditer(attributes)
        for name in (match[2] or match[3] or match[4] or "").lower().split())


def only_named(tag: str, attributes: str) -> bool:
    """Whether an aside is one by its class, id or role alone."""
    return tag not in ASIDE and tag != HEADER and not HIDDEN.search(attributes)


def page_lines(source: str | None) -> list[Line]:
    """The non-empty text blocks of a page in order, with character references decoded and white space joined."""
    source = source or ""
    lines: list[Line] = []
    parts: list[str] = []
    at, articles, number = 0, 0, 0
    outer, depth = "", 0        # the outermost open element that is marked as an aside, and how deep it nests itself
    named, since = False, 0     # whether only its name marks it, and its first line

    def end_block() -> None:
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            lines.append(Line(text, bool(outer), number if articles else 0))

    while True:
        match = TAG.search(source, at)
        parts.append(html.unescape(source[at:match.start() if match else len(source)]))
        if not match:
            end_block()
            return lines
        at = match.end()
        closing, tag, attributes = match[1], (match[2] or "").lower(), match[3] or ""
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
        if tag in RAW and not closing:
            end = None if attributes.endswith("/") and tag not in TO_THE_END else re.compile(rf"</{tag}\b[^>]*>", re.I).search(source, at)
            at = end.end() if end else len(source) if tag in TO_THE_END else at
            continue
        if tag in ARTICLE and not closing and outer and named:
            end_block()
            outer = ""          # what holds an article is no aside, whatever its name
            for line in lines[since:]:
                line.aside = False
        starts_aside = not closing and not outer and tag not in VOID and is_aside(tag, attributes, articles > 0)
        if tag in BLOCKS or starts_aside or outer == tag:
            end_block()
        if tag in ARTICLE and not outer and not starts_aside:
            number += not closing and (not articles or tag == "article")
            articles = max(articles + (-1 if closing else 1), 0)
        if outer == tag:
            depth += -1 if closing or tag in SELF_ENDING else 1
            if depth <= 0:
                outer = ""
                if not closing and is_aside(tag, attributes, articles > 0):
                    outer, depth = tag, 1
                    named, since = only_named(tag, attributes), len(lines)
        elif starts_aside and not attributes.endswith("/"):
            outer, depth = tag, 1
            named, since = only_named(tag, attributes), len(lines)


def packed(lines: list[Line]) -> bytes:
    """The lines that are not marked as boilerplate, each after its article's number, compressed."""
    return zlib.compress("\n".join(f"{x.article} {x.text}" for x in lines if not x.aside).encode("utf-8", "surrogatepass"), 1)


def unpacked(content: bytes) -> list[Line]:
    text = zlib.decompress(content).decode("utf-8", "surrogatepass")
    pairs = (line.split(" ", 1) for line in text.split("\n")) if text else ()
    return [Line(words, False, int(article)) for article, words in pairs]


def shared_lines(own: list[str], other: list[str]) -> set[int]:
    """Places in ``own`` of a longest common subsequence with ``other``."""
    places: dict[str, list[int]] = {}
    for i, line in enumerate(other):
        places.setdefault(line, []).append(i)
    ends: list[int] = []                    # the earliest end in ``other`` of a common subsequence of each length
    chains: list[tuple[int, tuple | None]] = []
    for i, line in enumerate(own):
        for j in reversed(places.get(line, ())):
            k = bisect_left(ends, j)
            link = (i, chains[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                chains.append(link)
            else:
                ends[k], chains[k] = j, link
    shared, chain = set(), chains[-1] if chains else None
    while chain:
        shared.add(chain[0])
        chain = chain[1]
    return shared


def main_text(lines: list[Line], nearest: list[Line] | None) -> str:
    """The lines that are left without those shared with the nearest page and those marked as asides.

    A line in an article goes only if the nearest page has all of that article,
    as it has a teaser, and if the page has other text of its own.
    """
    own = [x for x in lines if not x.aside]
    shared = shared_lines([x.text for x in own], [x.text for x in nearest if not x.aside]) if nearest else set()
    differing = {x.article for i, x in enumerate(own) if i not in shared}
    return "\n".join(x.text for i, x in enumerate(own) if i not in shared or x.article and (x.article in differing or not differing))


def near_copies(lines: list[Line], other: list[Line]) -> bool:
    """Whether two pages share nearly all of their text that is not marked as boilerplate."""
    own, others = ([x.text for x in page if not x.aside] for page in (lines, other))
    if own == others:
        return True
    common = sum(len(own[i]) for i in shared_lines(own, others))
    return common >= NEARLY_ALL * max(sum(map(len, own)), sum(map(len, others)))


def closeness(path: str, other: str) -> int:
    """Length of the common beginning of two URL paths."""
    same = next((i for i, (a, b) in enumerate(zip(path, other)) if a != b), min(len(path), len(other)))
    return same


class Page(NamedTuple):
    """A page in the order of host, path and id."""

    page_id: int | None
    url: str | None
    host: str | None
    path: str
    packed: bytes | None
    lines: list[Line]


def nearest_lines(path: str, before: Page | None, after: Page | None) -> list[Line] | None:
    """Lines of the neighbour whose path is more like ``path``."""
    beside = [x for x in (before, after) if x]
    return max(beside, key=lambda x: closeness(path, x.path)).lines if beside else None


def same_host(page: Page, other: Page | None) -> Page | None:
    return other if other and page.host and other.host == page.host else None


PAGE_KEY = ["page_id", "url", "host", "path"]
TEXT = "page_id long, url string, text string, n_chars long"
#: A page's text, or a page at the edge of its partition whose neighbours are not known yet (``run`` is 0 in the
#: first group of copies and 1 in the last), or one that another partition needs (``place``, see ``_texts``).
FOUND = "page_id long, url string, text string, part int, run int, place int, host string, path string, lines binary"
BESIDE = "part int, run int, before_path string, before binary, after_path string, after binary"
BATCH_CHARACTERS = 1 << 22


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Record batches of a bounded size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + sum(len(x) for x in row if isinstance(x, (str, bytes)))
        if size >= BATCH_CHARACTERS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    columns = list(zip(*held)) or [()] * len(schema)
    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _schema(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in ddl.split(", "))])


def _packed_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pages with their text lines instead of their markup, which is most of a page."""
    for batch in batches:
        lines = pa.array((packed(page_lines(source.as_py())) for source in batch.column("html")), pa.binary())
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in PAGE_KEY), lines], names=[*PAGE_KEY, "lines"])


def _texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of a partition's pages, and what its edges need.

    A run is a group of neighbouring copies. Other partitions may need the first
    page of the first two runs (places 0 and 1) and the last page of the last two
    (places 2 and 3).
    """
    part = TaskContext.get().partitionId()

    def edge(page: Page, run: int) -> tuple:
        return page.page_id, page.url, None, part, run, None, page.host, page.path, page.packed

    def needed(page: Page, place: int) -> tuple:
        return None, None, None, part, None, place, page.host, page.path, page.packed

    def rows():
        runs, before, held, latest = 0, None, [], None
        for batch in batches:
            for row in zip(*[batch.column(c) for c in (*PAGE_KEY, "lines")]):
                page_id, url, host, path, lines = (x.as_py() for x in row)
                page = Page(page_id, url, host, path or "", lines, unpacked(lines))
                if latest and latest.host == page.host and near_copies(page.lines, latest.lines):
                    if page.lines == latest.lines:      # equal pages share their lines, so that many take little memory
                        page = page._replace(packed=latest.packed, lines=latest.lines)
                else:
                    for x in held:
                        yield x.page_id, x.url, main_text(x.lines, nearest_lines(x.path, same_host(x, before), same_host(x, page))), \
                            *[None] * 6
                    if runs < 2:
                        yield needed(page, runs)
                    runs, before, held = runs + 1, latest, []
                if runs == 1:
                    yield edge(page, 0)
                else:
                    held.append(page)
                latest = page
        yield from (edge(page, 1) for page in held)
        if before:
            yield needed(before, 2)
        if latest:
            yield needed(latest, 3)

    return _batches(rows(), _schema(FOUND))


def _beside(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pages before and after the first and the last run of each partition, from the pages at all edges in order."""
    def parts():
        part, pages = None, {}
        for batch in batches:
            for number, place, host, path, lines in zip(*[batch.column(c).to_pylist() for c in ("part", "place", "host", "path", "lines")]):
                if number != part and pages:
                    yield part, pages
                    pages = {}
                part, pages[place] = number, Page(None, None, host, path, lines, unpacked(lines))
        if pages:
            yield part, pages

    def rows():
        waiting, before, latest = [], None, None    # edges whose run may go on, the page before it, and its last page

        def known(own: Page, after: Page | None) -> list[tuple]:
            pages = [same_host(own, x) for x in (before, after)]
            return [(*edge, *[v for x in pages for v in ((x.path, x.packed) if x else (None, None))]) for edge in waiting]

        for part, pages in parts():
            first = pages[0]
            if latest and (latest.host != first.host or not near_copies(first.lines, latest.lines)):
                yield from known(latest, first)
                waiting, before = [], latest
            waiting.append((part, 0))
            if 1 in pages:
                yield from known(first, pages[1])
                waiting, before = [(part, 1)], pages[2]
            latest = pages[3]
        if latest:
            yield from known(latest, None)

    return _batches(rows(), _schema(BESIDE))


def _edge_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of the pages at the edges, now that their neighbours are known."""
    def rows():
        sources, beside = None, None
        for batch in batches:
            for page_id, url, path, lines, *found in zip(*batch.columns):
                path, lines, *found = (x.as_py() for x in (path, lines, *found))
                if found != sources:
                    sources = found
                    beside = [None if found[i] is None else Page(None, None, None, found[i], None, unpacked(found[i + 1])) for i in (0, 2)]
                yield page_id.as_py(), url.as_py(), main_text(unpacked(lines), nearest_lines(path, *beside))

    return _batches(rows(), _schema("page_id long, url string, text string"))


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` for every row of ``pages(page_id, url, html)``.

    Lines are joined by one line feed. A null page has no text; any other gives
    the lines that are neither shared nor marked. Rows are spread over tasks by
    host, path and id, so a large host takes many tasks. The nearest page is the
    neighbour in this order with the more similar path, past copies of the page
    itself; partitions pass on the pages at their edges, so the result does not
    depend on how rows are dealt. A page without a neighbour on its host, or
    without a URL, is judged by its markup alone.
    """
    address = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)([^?#]*)"
    rows = pages.select(F.col("page_id").cast("long"), "url", "html", F.lower(F.regexp_extract("url", address, 1)).alias("host"),
                        F.regexp_extract("url", address, 2).alias("path"))
    rows = rows.mapInArrow(_packed_lines, "page_id long, url string, host string, path string, lines binary")
    order = ["host", "path", "page_id"]
    found = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_texts, FOUND), "page_texts")
    # At most four pages of each partition, read one after another.
    edges = found.filter("place is not null").select("part", "place", "host", "path", "lines")
    beside = edges.repartition(1).sortWithinPartitions("part", "place").mapInArrow(_beside, BESIDE)
    at_edges = found.filter("run is not null").join(beside, ["part", "run"]) \
        .select("page_id", "url", "path", "lines", "before_path", "before", "after_path", "after")
    texts = found.filter("run is null and place is null").select("page_id", "url", "text") \
        .unionByName(at_edges.mapInArrow(_edge_texts, "page_id long, url string, text string"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
