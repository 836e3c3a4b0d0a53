"""Extract the main text of web pages.

Markup says where an article is on most pages; its text is then taken without
the menus, notices and other furniture inside it. On pages whose markup
doesn't say, furniture is found by comparison: each page is paired with a near
neighbour by URL within the host that isn't a copy of it, their lines are
aligned by longest common subsequence, and the shared lines go.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evmart.llm.common import text_slices
from evmart.operators.ordering import sequence_numbers
from evmart.session import stored

MAIN = {"article", "main"}
#: Elements that hold no running text of the article.
FURNITURE = {
    "aside", "button", "canvas", "dialog", "footer", "form", "head", "header", "iframe", "menu", "nav", "noscript",
    "object", "script", "select", "style", "svg", "template", "textarea", "title",
}
WORD = (
    r"(?:ads?|advert[a-z]*|banner|breadcrumbs?|comments?|consent|cookies?|disclaimer|footer|header|menu|nav[a-z]*|newsletter|notices?"
    r"|popup|promo[a-z]*|related|replies|share|sharing|sidebar|social|sponsor[a-z]*|subscribe|toolbar|widget)\d*"
)
OWNER = r"(?:article|bottom|global|left|main|page|post|primary|right|secondary|site|top|user)"
PART = r"(?:area|articles|bar|box|buttons?|form|icons?|items?|links?|list|posts|section|stories|\d+)"
#: Whole names of class, id and role that mark such elements: "user-comments", but not "has-comments" or "with-sidebar".
FURNITURE_NAME = re.compile(rf"(?:{OWNER}[-_]+)*{WORD}(?:[-_]+(?:{WORD}|{PART}))*")
#: Pages are copies if less than this share of one's text isn't in the other.
LEAST_OWN = 0.05
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements within a line; all others begin a new one.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark", "q", "s",
    "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Elements whose end tag may be left out: they end where one of these begins beside them.
IMPLIED_END = {
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}), "li": {"li"}, **dict.fromkeys(("optgroup", "option"), {"option"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}), **dict.fromkeys(("tbody", "tfoot", "thead", "tr"), {"td", "th", "tr"}),
}
MAY_STAY_OPEN = {"p", *IMPLIED_END} | INLINE


class PageLines(HTMLParser):
    """Collects a page's lines of text outside furniture, and those within its main element.

    An article inside an element that only its name marks as furniture may be
    a comment, or the main text in a wrapper. It ranks below other main
    elements, and counts if the page has none.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool, int]] = []  # element; is it in furniture by kind, or by name; rank as main text
        self.pieces: dict[int, list[str]] = {0: [], 1: [], 2: []}
        self.rank = 0  # the highest found

    @property
    def inside(self) -> tuple[bool, bool, int]:
        return self.open[-1][1:] if self.open else (False, False, 0)

    def end_implied(self, tag: str) -> None:
        """End what was left open and can't hold ``tag``: a paragraph before any block, an item before the next one."""
        ends = IMPLIED_END.get(tag, ())
        for i in range(len(self.open) - 1, -1, -1):
            name = self.open[i][0]
            if name == "p" or name in ends:
                del self.open[i:]
            if name not in MAY_STAY_OPEN or name in ends:
                break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE and self.open and self.open[-1][0] in MAY_STAY_OPEN:
            self.end_implied(tag)
        hidden, named, rank = self.inside
        if tag not in INLINE:
            self.pieces[rank].append("\n")
        if tag in EMPTY:
            return
        marks = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).lower() if attrs else ""
        hidden = hidden or tag in FURNITURE
        if tag in MAIN and not hidden:
            rank = 1 if tag == "article" and (named or rank == 1) else 2
            named = False
            self.rank = max(self.rank, rank)
        elif tag not in ("html", "body"):
            named = named or any(map(FURNITURE_NAME.fullmatch, marks.split()))
        self.open.append((tag, hidden, named, rank))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.pieces[self.inside[2]].append("\n")
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break

    def handle_data(self, data: str) -> None:
        hidden, named, rank = self.inside
        if not (hidden or named):
            self.pieces[rank].append(data if "\n" not in data else data.replace("\n", " "))


def page_lines(html: str | None) -> tuple[list[str], bool]:
    """A page's lines, and whether its markup told which are the main text."""
    parser = PageLines()
    parser.feed(html or "")
    parser.close()
    lines = (" ".join(line.split()) for line in "".join(parser.pieces[parser.rank]).split("\n"))
    return [line for line in lines if line], parser.rank > 0


def without_shared(lines: list[str], other: list[str]) -> list[str]:
    """``lines`` without their longest common subsequence with ``other``.

    Matches are taken in order of ``lines``; a longest run of them whose
    places in ``other`` rise is found by bisection.
    """
    places: defaultdict[str, list[int]] = defaultdict(list)
    for j in range(len(other) - 1, -1, -1):
        places[other[j]].append(j)
    ends: list[int] = []  # of the best run of each length, its last place in ``other``
    links: list[tuple[int, tuple | None]] = []
    for i, line in enumerate(lines):
        for j in places.get(line, ()):
            at = bisect_left(ends, j)
            link = (i, links[at - 1] if at else None)
            if at == len(ends):
                ends.append(j)
                links.append(link)
            else:
                ends[at], links[at] = j, link
    shared, link = set(), links[-1] if links else None
    while link:
        shared.add(link[0])
        link = link[1]
    return [line for i, line in enumerate(lines) if i not in shared]


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text): the main text of every page, its blocks joined by one space.

    ``pages`` needs page_id, url and html; other columns are not read. Null
    and empty pages have an empty text. A page whose markup doesn't mark its
    main text loses the lines that it shares with a near page in URL order
    within its host. Copies don't serve for this; if only they are found, the
    page keeps all its lines. Repeated rows are pages of their own.
    """
    kinds = {name: pages.schema[name].dataType.simpleString() for name in ("page_id", "url")}

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            found = [page_lines(html) for html in batch.column("html").to_pylist()]
            text = pa.array([" ".join(lines) if sure or not lines else None for lines, sure in found], pa.string())
            lines = pa.array([None if sure else lines for lines, sure in found], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], text, lines], ["row", "page_id", "url", "text", "lines"])

    rows = pages.select(F.monotonically_increasing_id().alias("row"), "page_id", "url", "html")
    parsed = stored(rows.mapInArrow(parse, f"row long, page_id {kinds['page_id']}, url {kinds['url']}, text string, lines array<string>"))
    sure = parsed.where("text IS NOT NULL").select("page_id", "url", "text")
    unsure = parsed.where("text IS NULL")
    return sure if unsure.isEmpty() else sure.unionByName(_by_difference(unsure))


def _by_difference(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of pages given as (row, page_id, url, lines), without what neighbours share.

    Pages of a host with equal lines are compared as one. Each is compared
    with those 1, 2, 4, ... places away, at most the host's first and last,
    until one is no copy.
    """
    site = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)"
    url = F.coalesce(F.col("url"), F.lit(""))
    host, path = F.lower(F.regexp_extract(url, site, 1)), F.regexp_replace(url, site, "")
    digest = F.sha2(F.array_join("lines", "\n").cast("binary"), 256)
    keyed = stored(pages.select("row", host.alias("host"), path.alias("path"), digest.alias("digest")))
    firsts = stored(keyed.groupBy("host", "digest").agg(F.min(F.struct("path", "row")).alias("first")))
    order = firsts.select("host", "first.path", "first.row")
    places = sequence_numbers(order, [F.col("host"), F.col("path"), F.col("row")], "place").select("row", "host", "place")
    places, names = stored(places), ["row", "place", "first", "last", "lines"]
    ends = places.groupBy("host").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    distinct = stored(places.join(ends, "host").join(pages.select("row", "lines"), "row").select(*names))

    def subtract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for lines, before, after, spent in zip(*(batch.column(name).to_pylist() for name in ("lines", "before", "after", "spent")), strict=True):
                whole = " ".join(lines)
                left = (" ".join(without_shared(lines, other)) for other in (before, after))
                texts.append(next((text for text in left if len(text) >= LEAST_OWN * len(whole)), whole if spent else None))
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(texts, pa.string())], [*names, "text"])

    def lines_at(place: str) -> DataFrame:
        return distinct.select(F.col("place").alias(f"{place}_place"), F.col("lines").alias(place))

    left, found, step = distinct, None, 1
    while found is None or not left.isEmpty():
        before, after = F.greatest(F.col("place") - step, "first"), F.least(F.col("place") + step, "last")
        near = left.withColumns({"before_place": before, "after_place": after})
        near = near.join(lines_at("before"), "before_place").join(lines_at("after"), "after_place")
        near = near.select(*names, "before", "after", F.expr("before_place = first AND after_place = last").alias("spent"))
        compared = stored(near.mapInArrow(subtract, "row long, place long, first long, last long, lines array<string>, text string"))
        texts = compared.where("text IS NOT NULL").select(F.col("row").alias("first_row"), "text")
        found = texts if found is None else found.unionByName(texts)
        left, step = compared.where("text IS NULL").drop("text"), 2 * step
    same = keyed.join(firsts, ["host", "digest"]).select("row", F.col("first.row").alias("first_row"))
    return pages.drop("text").join(same, "row").join(found, "first_row").select("page_id", "url", "text")
