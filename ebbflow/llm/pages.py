"""Main text of web pages: differences between neighbouring pages, within declared articles.

A page is read into lines, one per block of text; menus, notices, adverts, comments and
the like are left out where the markup names them. Every page is compared with the nearest ones
before and after it in URL order on the same host that tell another story: their lines are aligned by
a longest common subsequence, and a shared line is deleted if it also stands with several other stories of
the host. An article that is repeated with another date or advert therefore stays. If the page declares an
article, only lines in it are main text, and one of them is only deleted if it stands with most stories of
the host, like a call to subscribe below every article; a short paragraph that some articles share stays.

Pages are compared by hashes of their lines, so that texts need not move.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from ebbflow.llm.storage import stored
from ebbflow.operators.ordered import max_before, order_bounds, running_aggregate

#: Pages that are put in URL order in one task.
PAGES_PER_BLOCK = 100_000
#: Different stories that a line must stand with on a host to belong to the site.
SITE_STORIES = 3

BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section
summary table tbody td tfoot th thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NEVER_TEXT = frozenset("""aside button dialog footer head iframe label legend menu nav noscript object script
select style svg template textarea title""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: A class, id or role with one of these words marks an element as something other than main text,
#: if all its other words are among ``PLAIN_NAMES``.
SIDE_NAMES = frozenset("""ad ads advert advertisement banner breadcrumb breadcrumbs comment comments
complementary consent contentinfo cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation
newsletter notice popup promo promoted related replies respond share sharing sidebar social sponsor
sponsored subscribe toolbar widget""".split())
#: Words that say where or in what shape something stands. Words of the layout around an article, such as
#: main, page or with, are not among them.
PLAIN_NAMES = frozenset("""area articles bar block bottom box button buttons container count desktop div fixed form
group header heading icons inline inner item items left link links list mobile panel popular posts primary right
secondary section signup site small sticky the thread title top unit user users""".split())
#: These name a part of what an element is named after first, as in ``comment-body``, or else the article.
PART_NAMES = frozenset("body content text wrap wrapper".split())
#: An opening tag of these closes an open ``p``.
ENDS_PARAGRAPH = BLOCKS - {"body", "html", "head", "td", "th", "tr", "tbody", "thead", "tfoot"}

#: Which open elements end where a tag opens, by tag: the innermost of the first tags, unless one of
#: the second ones stands further inside.
IMPLIED_ENDS = {
    **dict.fromkeys(ENDS_PARAGRAPH, (("p",), ("table", "td", "th", "caption", "button", "object"))),
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
    **dict.fromkeys(("option", "optgroup"), (("option",), ("select",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("tr", "table"))),
    "tr": (("tr",), ("table",)),
    **dict.fromkeys(("tbody", "thead", "tfoot"), (("tbody", "thead", "tfoot"), ("table",))),
}

_NAME = re.compile("[a-z]+")
_SPACE = re.compile(r"\s+")


class Element(NamedTuple):
    """An open element, with what it takes over from those around it."""

    tag: str = ""
    #: Its text is never read, not even a declared article in it.
    gone: bool = False
    #: Its text is only read in a declared article: ``frame`` for a header or form, ``side`` for a side name.
    aside: str = ""
    #: 2 in a declared article, 1 if something with a side name stands around that, else 0.
    article: int = 0


def names_side_matter(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    """Whether a class, id or role names side matter; a heading's id only repeats its text."""
    names = [n for k, v in attrs if v and (k in ("class", "role") or k == "id" and tag not in HEADINGS)
             for n in v.lower().split()]
    for parts in map(_NAME.findall, names):
        others = [x for x in parts if x not in SIDE_NAMES]
        if len(others) < len(parts) and all(x in PLAIN_NAMES or len(x) == 1 or x in PART_NAMES and parts[0] in SIDE_NAMES
                                            for x in others):
            return True
    return False


class PageLines(HTMLParser):
    """Collects ``(line, rank of the declared article it lies in)`` in page order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int]] = []
        self.open: list[Element] = []
        self.places: dict[str, list[int]] = {}  # where each tag stands in open
        self.pieces: list[str] = []

    def _end_line(self) -> None:
        if not self.pieces:
            return
        text = _SPACE.sub(" ", "".join(self.pieces)).strip()
        if text:
            self.lines.append((text, self.open[-1].article if self.open else 0))
        self.pieces = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag in BLOCKS:
                self._end_line()
            elif tag == "br":
                self.pieces.append(" ")
            return
        if tag in IMPLIED_ENDS:
            self._close_implied(*IMPLIED_ENDS[tag])
            if tag in ("li", "dt", "dd"):
                self._close_implied(*IMPLIED_ENDS["p"])
        if tag in BLOCKS:
            self._end_line()
        _, gone, aside, article = self.open[-1] if self.open else Element()
        if tag in ("article", "main") or ("role", "main") in attrs:
            if not article:
                aside, article = "", 1 if aside == "side" else 2
            elif aside == "frame" and not self.places.get("article"):
                aside = ""
        elif tag not in ("html", "body") and names_side_matter(tag, attrs):
            aside = "side"
        elif tag == ("form" if article else "header"):
            aside = aside or "frame"
        gone = gone or tag in NEVER_TEXT or any(k == "hidden" for k, _ in attrs)
        self.places.setdefault(tag, []).append(len(self.open))
        self.open.append(Element(tag, gone, aside, article))

    def _last(self, tags: tuple[str, ...]) -> int:
        """Where the innermost open element with one of ``tags`` stands; -1 if there is none."""
        last = -1
        for tag in tags:
            places = self.places.get(tag)
            if places and places[-1] > last:
                last = places[-1]
        return last

    def _close_implied(self, closed: tuple[str, ...], within: tuple[str, ...]) -> None:
        at = self._last(closed)
        if at >= 0 and at > self._last(within):
            self._close(at)

    def _close(self, at: int) -> None:
        """End an element and those in it, such as inline elements that a paragraph's end cuts short."""
        if any(e.tag in BLOCKS for e in self.open[at:]):
            self._end_line()
        for element in self.open[at:]:
            self.places[element.tag].pop()
        del self.open[at:]

    def handle_endtag(self, tag: str) -> None:
        at = self._last((tag,))
        if at >= 0:
            self._close(at)

    def handle_data(self, data: str) -> None:
        if not (self.open and (self.open[-1].gone or self.open[-1].aside)):
            self.pieces.append(data)

    def close(self) -> None:
        super().close()
        self._end_line()


def page_lines(html: str | None) -> list[tuple[str, bool]]:
    """``(line, whether it lies in a declared article)`` in page order.

    Articles inside something with a side name, such as teasers, only count if there are no others.
    """
    parser = PageLines()
    parser.feed(html or "")
    parser.close()
    best = max((article for _, article in parser.lines), default=0)
    return [(text, 0 < article == best) for text, article in parser.lines]


def shared_lines(own: list[str], other: list[str]) -> set[int]:
    """Places in ``own`` on a longest common subsequence of two lists of lines."""
    places: dict[str, list[int]] = {}
    for k, line in enumerate(other):
        places.setdefault(line, []).append(k)
    ends: list[int] = []  # the least last place in other of a common subsequence of each length
    chains: list[tuple] = []
    for k, line in enumerate(own):
        for place in reversed(places.get(line, [])):
            length = bisect_left(ends, place)
            chain = (k, chains[length - 1] if length else None)
            ends[length:length + 1], chains[length:length + 1] = [place], [chain]
    found, chain = set(), chains[-1] if chains else None
    while chain:
        found.add(chain[0])
        chain = chain[1]
    return found


@F.arrow_udf(StructType([StructField("declared", BooleanType()), StructField("lines", ArrayType(StringType())),
                         StructField("main", ArrayType(BooleanType()))]))
def _lines(pages: pa.Array) -> pa.Array:
    """The lines of pages, and which of them lie in the declared article, or all if there is none."""
    rows = []
    for page in pages:
        lines = page_lines(page.as_py())
        declared = any(article for _, article in lines)
        rows.append({"declared": declared, "lines": [t for t, _ in lines], "main": [a or not declared for _, a in lines]})
    return pa.array(rows, pa.struct([("declared", pa.bool_()), ("lines", pa.list_(pa.string())), ("main", pa.list_(pa.bool_()))]))


@F.arrow_udf(ArrayType(IntegerType()))
def _shared_places(pages: pa.Array, common: pa.Array, before: pa.Array, after: pa.Array) -> pa.Array:
    """Those of the ``common`` places of a page whose lines a neighbour shares."""
    rows = []
    for own, places, *others in zip(*(x.to_pylist() for x in (pages, common, before, after)), strict=True):
        shared = set().union(*(shared_lines(own, other) for other in others if other))
        rows.append(sorted(shared.intersection(places)))
    return pa.array(rows, pa.list_(pa.int32()))


def _in_url_order(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url and more) with host and position, which grows with host, path and page_id and is unique."""
    host = F.coalesce(F.regexp_extract("url", "^[a-zA-Z]+://([^/?#]*)", 1), F.lit(""))
    order, columns = ["host", "path", "page_id", "arrival"], pages.columns
    pages = (pages.withColumns({"host": host, "path": F.regexp_replace("url", "^[a-zA-Z]+://[^/]*", ""),
                                "arrival": F.monotonically_increasing_id()})
                  .repartitionByRange(*order).sortWithinPartitions(*order))
    return stored(pages.select(*columns, "host", F.monotonically_increasing_id().alias("position")), "ordered-pages")


def _stories(pages: DataFrame) -> DataFrame:
    """position and story, the hash of the line that tells most about a page.

    That is a long line on few pages of the host. Pages that repeat an article with another
    date or a short advert have the same one, and a notice on all pages is none. Lines outside a
    declared article have no ``chars`` and tell nothing.
    """
    lines = pages.select("host", "position", F.inline(F.array_distinct(F.arrays_zip("lines", "chars")))) \
                 .withColumnRenamed("lines", "line")
    seen = lines.groupBy("host", "line").agg(F.count("*").alias("seen"))
    sizes = pages.groupBy("host").agg(F.count("*").alias("size"))
    weight = F.col("chars") * (F.col("size") + 1 - F.col("seen"))
    return (lines.join(seen.join(sizes, "host"), ["host", "line"])
                 .groupBy("position").agg(F.max(F.struct(weight.alias("weight"), "line"))["line"].alias("story")))


def _site_lines(pages: DataFrame) -> DataFrame:
    """position and common, the places of a page's main lines that stand with several stories of the host.

    In a declared article, they must stand with most of its stories.
    """
    lines = (pages.select("host", "position", "story", "declared", F.posexplode(F.arrays_zip("lines", "chars")).alias("place", "x"))
                  .select("host", "position", "story", "declared", "place", F.col("x.lines").alias("line"), F.col("x.chars").alias("chars")))
    stories = pages.select("host", "story").distinct().groupBy("host").agg(F.count("*").alias("stories"))
    site = (lines.select("host", "line", "story").distinct().groupBy("host", "line").agg(F.count("*").alias("n"))
                 .where(F.col("n") >= SITE_STORIES).join(stories, "host"))
    return (lines.where("chars > 0").join(site, ["host", "line"]).where(~F.col("declared") | (2 * F.col("n") > F.col("stories")))
                 .groupBy("position").agg(F.collect_list("place").alias("common")))


def _neighbours(pages: DataFrame, step: int, name: str) -> DataFrame:
    """position and ``name``, the position of the nearest page of the host with another story.

    It is sought before (``step`` 1) or after (-1) the page. Pages are ordered in blocks, and
    what was last seen in a block is carried into the next.
    """
    rows = pages.select("host", "position", "story", (F.col("position") * step).alias("order"))
    blocks = {"order": "order", "keys": ["host"], "rows_per_block": PAGES_PER_BLOCK,
              "bounds": order_bounds(rows, "order", PAGES_PER_BLOCK)}
    rows = max_before(rows, F.struct("order", "story"), out="last", **blocks)
    turn = F.when(F.col("last.story") != F.col("story"), F.col("last.order"))
    return (running_aggregate(rows, value=turn, how="max", out="near", **blocks)
            .select("position", (F.col("near") * step).alias(name)))


def _site_places(pages: DataFrame) -> DataFrame:
    """row and site, the places of the lines that a page has from its site, for pages with such lines."""
    pages = _in_url_order(pages)
    pages = stored(pages.join(_stories(pages), "position"), "stories")
    found = pages.select("position", "row", "lines").join(_site_lines(pages), "position")
    for step, name in ((1, "before"), (-1, "after")):
        other = pages.select(F.col("position").alias(name), F.col("lines").alias(f"{name}_lines"))
        found = found.join(_neighbours(pages, step, name), "position").join(other, name, "left")
    found = found.select("row", _shared_places("lines", "common", "before_lines", "after_lines").alias("site"))
    return stored(found.where(F.size("site") > 0), "site-lines")


def main_text(pages: DataFrame) -> DataFrame:
    """The main text of every row of ``pages`` (page_id, url, html).

    Returns page_id, url, text (blocks joined by an empty line; empty if there are none) and n_chars.
    Null html is empty. Pages are compared with the nearest pages of
    their host that tell another story, one before and one after them in URL order, and lose the
    shared lines that stand with at least ``SITE_STORIES`` stories, and in a declared article with most stories, of
    the host; on a host with fewer, they keep all lines. Large hosts are ordered in blocks, so one host never lands in one task.
    Pages with a null url count as one host. Repeated rows are each returned. Other columns are ignored.
    """
    pages = pages.select("page_id", "url", _lines(F.col("html").cast("string")).alias("read")).select("page_id", "url", "read.*")
    chars = F.zip_with("lines", "main", lambda line, main: F.when(main, F.length(line)).otherwise(0))
    pages = stored(pages.select("page_id", "url", "declared", "lines", F.transform("lines", lambda line: F.xxhash64(line)).alias("hashes"),
                                chars.alias("chars"), F.monotonically_increasing_id().alias("row")), "page-lines")
    site = _site_places(pages.where(F.size("lines") > 0).select(
        "row", "page_id", "url", "declared", F.col("hashes").alias("lines"), "chars"))
    none = F.array().cast("array<int>")
    own = F.filter("lines", lambda _, k: (F.get("chars", k) > 0) & ~F.array_contains(F.coalesce("site", none), k))
    return (pages.join(site, "row", "left").select("page_id", "url", F.array_join(own, "\n\n").alias("text"))
                 .withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every row of ``pages``."""
    return main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
