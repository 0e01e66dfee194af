"""Main text of web pages by site style trees.

Pages of one host share a template. Merging their document trees shows, for every
place in the template, how much pages differ there, in the elements that they put
there (presentation) and in the words (content). Both are measured as normalised
entropies: a place where every page says the same has importance 0, one where every
page differs has importance 1. Branches of low importance are cut from each page. Tags,
roles and classes also mark what is no article text, but layouts are named after their
parts too ("no-sidebar"), so a mark never cuts an element that holds the article."""

from __future__ import annotations

import html
import re
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.runtime import new_run_dir, store_table
from orchard.sources import read_table

#: A place that two or more pages show counts as boilerplate below this importance.
MIN_IMPORTANCE = 0.1

#: Elements that hold the article where a page has them.
MAIN_TAGS = {"article", "main"}
#: Elements that never hold article text.
OTHER_TAGS = set(
    "head title nav footer aside button select textarea dialog menu iframe object svg canvas audio video".split()
)
#: Elements that seldom hold it, though some sites put a whole page in a form.
MARKED_TAGS = {"header", "form"}
#: Words that mark menus, notices, adverts, comments and the like, where a class, id or
#: role is made up of them and of words for parts of a layout. A section of an article
#: named "related-work" is no list of related pages.
OTHER_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent "
    "gdpr notice alert menu nav navbar navigation breadcrumb breadcrumbs pagination pager sidebar widget masthead "
    "header footer contentinfo complementary search login signup newsletter subscribe subscription share sharing "
    "social related recommended comment comments respond reply replies disqus popup modal dialog hidden".split()
)
#: Those of them that mark what readers wrote, which may be longer than the article.
READER_WORDS = set("comment comments respond reply replies disqus".split())
#: How much more text than the rest such an element needs to count as the article.
READER_FACTOR = 4
#: Words for parts of a layout, which say nothing about what is in them.
LAYOUT_WORDS = set(
    "area article bar block body bottom box button buttons card column container content desktop fixed form global group "
    "icons inner item items layout left link links list main mobile outer page panel post posts primary right row "
    "secondary section site slot sticky text title top unit user wrap wrapper zone".split()
)
#: Elements whose id repeats their text, and so marks nothing.
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
VOID_TAGS = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
#: An element whose start ends an open element of one of these tags.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Tags that an implied end does not reach beyond.
SCOPES = {"html", "body", "table", "ul", "ol", "dl", "div", "article", "section", "main", "select", "blockquote"}

#: Whatever is not closed reaches to the end of the page, so that nothing is read twice.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^=>]++|=\s*+(?:\"[^\"]*\"|'[^']*')|=)*+)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_WORD = re.compile(r"[a-z]+")
_LOW_BITS = (1 << 64) - 1


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass"))


def _signed(x: int) -> int:
    return (x & _LOW_BITS) - (1 << 63)


@lru_cache(maxsize=10_000)
def _kind(tag: str, attributes: str) -> tuple[str, int]:
    """How an element is named within its parent, and its mark: 0 for none, else how
    much more text than the rest it needs to count as the article."""
    names = [set(_WORD.findall(name)) for m in _NAMES.findall(attributes) for name in "".join(m).lower().split()]
    words = set().union(*names)
    telling = set().union(*(n for n in names if n <= OTHER_WORDS | LAYOUT_WORDS)) & OTHER_WORDS
    marked = tag in MARKED_TAGS or telling and tag not in HEADINGS and tag not in ("html", "body")
    mark = (1 if READER_WORDS.isdisjoint(telling) else READER_FACTOR) if marked else 0
    return ".".join([tag, *sorted(words)]), mark


class _OpenElements:
    """The elements that are open at a point of the page, outermost first. The depths of
    each tag are at hand, so that ending an element needs no search."""

    def __init__(self):
        self.stack, self.depths, self.scopes = [("", 0)], {}, [0]

    def innermost(self) -> int:
        return self.stack[-1][1]

    def add(self, tag: str, element: int) -> None:
        self.depths.setdefault(tag, []).append(len(self.stack))
        if tag in SCOPES:
            self.scopes.append(len(self.stack))
        self.stack.append((tag, element))

    def end(self, tags: set[str], reach: int = 0) -> None:
        """End the innermost element of one of ``tags``, and all within it, unless it
        lies outside of the depth ``reach``."""
        depth = max((self.depths[tag][-1] for tag in tags if self.depths.get(tag)), default=0)
        while depth and depth >= reach and len(self.stack) > depth:
            tag, _ = self.stack.pop()
            self.depths[tag].pop()
            if tag in SCOPES:
                self.scopes.pop()


class Page:
    """The elements of one page in page order, and its text pieces.

    ``parent``, ``place`` (a hash of the names from the root down), ``inline``,
    ``article`` (its tag is one for articles), ``other`` (it or one around it never holds
    article text) and ``mark`` have an entry per element; ``pieces`` holds element and text, where
    the text ``None`` is a block boundary."""

    def __init__(self, source: str):
        self.parent, self.place, self.inline = [-1], [0], [False]
        self.article, self.other, self.mark = [False], [False], [0]
        self.pieces: list[tuple[int, str | None]] = []
        around, at = _OpenElements(), 0
        for found in _MARKUP.finditer(source):
            if found.start() > at:
                self.pieces.append((around.innermost(), source[at : found.start()]))
            at = found.end()
            tag = (found[3] or "").lower()
            if not tag:
                continue
            if tag not in INLINE_TAGS:
                self.pieces.append((around.innermost(), None))
            if found[2]:
                around.end({tag})
            elif tag not in VOID_TAGS:
                if tag not in INLINE_TAGS:
                    around.end(ENDS.get(tag, {"p"}), around.scopes[-1])
                around.add(tag, self._open(around.innermost(), tag, found[4] or ""))
        if at < len(source):
            self.pieces.append((around.innermost(), source[at:]))

    def _open(self, parent: int, tag: str, attributes: str) -> int:
        name, mark = _kind(tag, attributes if "=" in attributes else "")
        self.parent.append(parent)
        self.place.append(_hash(f"{self.place[parent]}>{name}"))
        self.inline.append(tag in INLINE_TAGS)
        self.other.append(tag in OTHER_TAGS or self.other[parent])
        self.article.append(tag in MAIN_TAGS)
        self.mark.append(mark)
        return len(self.parent) - 1

    def places(self) -> list[dict[str, int]]:
        """Place, presentation and content of every block that may hold article text.
        A word in bold that all pages share is no branch of the template."""
        n = len(self.parent)
        shown, said = [0] * n, [0] * n
        for element, text in self.pieces:
            if text and text.strip():
                said[element] += _hash(" ".join(text.split()))
        for element in range(n - 1, 0, -1):
            around = self.parent[element]
            shown[around] = shown[around] + self.place[element] + 3 * shown[element] & _LOW_BITS
            said[around] += said[element]
        return [
            {"place": _signed(self.place[e]), "shown": _signed(shown[e]), "said": _signed(said[e])}
            for e in range(1, n)
            if said[e] and not self.inline[e] and not self.other[e]
        ]

    def _judged(self, marked: set[int], unimportant: set[int]) -> tuple[list[bool], list[bool], list[bool]]:
        """Per element whether it is in the main part, which is the whole page where no
        tag names one, in an unimportant branch, and in a marked or other element.
        Elements around the main part are no branches of it."""
        n = len(self.parent)
        main, low, off = [False] * n, [False] * n, [False] * n
        for e in range(1, n):
            parent = self.parent[e]
            off[e] = off[parent] or self.other[e] or e in marked
            main[e] = main[parent] or self.article[e] and not off[e]
        only_main = any(main)
        for e in range(1, n):
            parent = self.parent[e]
            inside = main[parent] or not only_main and parent > 0
            low[e] = low[parent] or inside and _signed(self.place[e]) in unimportant
        return [m or not only_main for m in main], low, off

    def _article_holders(self, main: list[bool], low: list[bool]) -> set[int]:
        """The marked elements around most of the text that the style tree leaves in
        the main part. Text counts for the innermost marked element around it."""
        nearest = [0] * len(self.parent)
        for e in range(1, len(nearest)):
            nearest[e] = e if self.mark[e] else nearest[self.parent[e]]
        sizes = {0: 0.0}
        for e, text in self.pieces:
            if text and main[e] and not low[e] and not self.other[e]:
                sizes[nearest[e]] = sizes.get(nearest[e], 0.0) + len(text.strip()) / (self.mark[nearest[e]] or 1)
        holders, e = set(), max(sizes, key=sizes.get)
        while e > 0:
            holders.add(e)
            e = self.parent[e]
        return holders

    def text(self, unimportant: set[int]) -> str:
        """The article: text of the main part in page order, without unimportant
        branches and without marked elements that do not hold the article."""
        marked = {e for e, mark in enumerate(self.mark) if mark}
        main, low, off = self._judged(marked, unimportant)
        holders = marked & self._article_holders(main, low) if marked else marked
        if holders:
            main, low, off = self._judged(marked - holders, unimportant)
        kept = [
            " " if text is None else html.unescape(text)
            for e, text in self.pieces
            if text is None or main[e] and not low[e] and not off[e]
        ]
        return " ".join("".join(kept).split())


def _places(pages: pa.Array) -> pa.Array:
    fields = [("place", pa.int64()), ("shown", pa.int64()), ("said", pa.int64())]
    return pa.array([Page(p.as_py() or "").places() for p in pages], pa.list_(pa.struct(fields)))


def _texts(pages: pa.Array, unimportant: pa.Array) -> pa.Array:
    return pa.array(
        [Page(p.as_py() or "").text(set(u.as_py() or ())) for p, u in zip(pages, unimportant)], pa.string()
    )


def host_of(url):
    return F.lower(F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]+)", 1))


def unimportant_places(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``host`` and ``unimportant``, the places of its style tree whose importance
    is below ``MIN_IMPORTANCE``.

    Pages of a host that say the same are merged into one first, so that copies of
    an article do not look like a template. Importance is the larger of the two
    entropies over all elements at a place, each divided by its largest value."""
    measure = F.arrow_udf(_places, "array<struct<place: bigint, shown: bigint, said: bigint>>")
    elements = (
        pages.select(host_of(F.col(url_col)).alias("host"), measure(F.col(html_col)).alias("elements"))
        .filter("host != ''")
        .withColumn("page", F.get("elements", F.lit(0))["said"])
        .select("host", "page", F.inline("elements"))
        .distinct()
    )
    views = F.inline(F.array(*[F.struct(F.lit(v).alias("view"), F.col(v).alias("value")) for v in ("shown", "said")]))
    counts = elements.select("host", "place", views).groupBy("host", "place", "view", "value").count()
    n, n_log_n = F.sum("count"), F.sum(F.col("count") * F.log("count"))
    entropy = F.try_divide(F.log(n) - n_log_n / n, F.log(n))
    entropies = counts.groupBy("host", "place", "view").agg(n.alias("n"), entropy.alias("entropy"))
    return (
        entropies.filter("n > 1")
        .groupBy("host", "place")
        .agg(F.max("entropy").alias("importance"))
        .filter(F.col("importance") < MIN_IMPORTANCE)
        .groupBy("host")
        .agg(F.collect_list("place").alias("unimportant"))
    )


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Add ``main_text``, the article of each page, to its columns.

    Character references are decoded, white space within a block becomes one blank
    and blocks are joined by one blank. A null or empty page has the empty text. A
    page without a host is judged by its own elements only. Repeated rows count as
    one page of the style tree and each get their text. Further columns pass
    through, whatever their names, but an earlier ``main_text`` is replaced.
    """
    found = store_table(unimportant_places(pages, url_col, html_col), new_run_dir(pages.sparkSession, "style_trees"))
    own = pages.select(F.struct("*").alias("row"), host_of(F.col(url_col)).alias("own_host"))
    text = F.arrow_udf(_texts, "string").asNondeterministic()
    others = [F.col(f"row.`{c}`") for c in pages.columns if c.lower() != "main_text"]
    return own.join(found, F.col("own_host") == F.col("host"), "left").select(
        *others, text(F.col(f"row.`{html_col}`"), F.col("unimportant")).alias("main_text")
    )


def page_texts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Main text of every page, with its length in code points."""
    pages = read_table(spark, table_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select(
        "page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars")
    )
