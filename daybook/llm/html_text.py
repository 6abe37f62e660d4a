"""The main text of web pages, without what a site repeats around it.

Every element of a page is a subtree with a hash. Spark counts, for each host,
on how many pages with different articles a subtree occurs; those that recur
are the site's template and are deleted. Elements that say what they are, such
as menus, footers or forms, are left out also where a host has few pages.
What an element's class says does not count if the page's article lies in it.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import executors
from daybook.llm.arrays import column_function
from daybook.llm.saved import saved, unpack

#: A subtree is template if it occurs beside at least so many different articles of a host, and beside this share of them.
RECURRING, SHARE = 5, 0.3

#: Elements that never hold a page's main text.
LEFT_OUT = set(
    "aside button canvas datalist dialog embed footer form head header iframe input menu meta nav noscript object "
    "option script select style svg template textarea title video audio".split()
)
#: Words in an element's class or id that say the same.
LABEL = (
    r"(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|comment-list|cookies?|consent|disclaimer|footer|header|login|masthead|menu|"
    r"modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo\w*|related|replies|reply|share|sharing|sidebar|signup|social|"
    r"sponsor\w*|subscribe|toolbar|widget)"
)
LABELS = re.compile(rf"(?:^|[\s_-]){LABEL}(?:$|[\s_-])", re.IGNORECASE)
#: Inside an article such a word may be its subject, as in "market-share" or "social-history". There it must be the whole name but for words for boxes.
BOXES = "area|bar|block|box|buttons?|container|form|icons?|inner|links?|list|section|widget|wrap|wrapper"
WHOLE_LABELS = re.compile(rf"(?<!\S)(?:(?:article|entry|page|post|site)[_-])?{LABEL}(?:[_-](?:{BOXES}))*(?!\S)", re.IGNORECASE)
#: Labels that also name parts of an article, such as "section-header": inside one they count only as a whole class name, on headings never.
HEADINGS = re.compile(r"(?<![^\s_-])(?:header|banner|masthead)(?![^\s_-])", re.IGNORECASE)
WHOLE_HEADINGS = re.compile(r"(?<!\S)(?:header|banner|masthead)(?!\S)", re.IGNORECASE)
#: Class names of elements that hold articles other than the page's own.
OTHERS = re.compile(r"(?<!\S)(?:comments?|comment-list|replies|reply|related|promo|sponsored)(?!\S)", re.IGNORECASE)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text; all others start a new block.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
#: Elements that hold the text itself: inside an article they stay, however often a site repeats them.
TEXT = INLINE | set("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote td th tr tbody thead table ul ol dl figure figcaption".split())
#: Elements that end when the next of their kind starts.
CLOSED_BY_NEXT = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ENDS_PARAGRAPH = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())


def _says_left_out(tag: str, named: str, in_article: bool) -> bool:
    """Does the class, id or role of an element say that it holds no main text?"""
    if not LABELS.search(named):
        return False
    if (WHOLE_LABELS if in_article else LABELS).search(HEADINGS.sub("", named)):
        return True
    return tag not in ("h1", "h2", "h3", "h4", "h5", "h6") and (not in_article or bool(WHOLE_HEADINGS.search(named)))


class PageTree(HTMLParser):
    """The elements of one page in document order, and its pieces of text.

    ``host`` seeds the hashes, so equal subtrees of two hosts have different ones.
    """

    def __init__(self, html: str, host: str = ""):
        super().__init__(convert_charrefs=True)
        self._seed = xxhash.xxh64_intdigest(host)
        self.tags, self.parents, self.hashes = ["#page"], [-1], [xxhash.xxh64("#page", self._seed)]
        self.in_article = [False]
        self._by_tag, self._by_label, self._others = [False], [False], [False]
        self.pieces: list[tuple[int, int, str]] = []  #: element, block, text
        self._open, self._block = [0], 0
        self.feed(html)
        self.close()
        self.handle_endtag("#page")
        self.left_out = self._find_left_out()

    def handle_starttag(self, tag, attrs):
        if tag in ENDS_PARAGRAPH and "p" in map(self.tags.__getitem__, self._open[-3:]):
            self.handle_endtag("p")
        if self.tags[self._open[-1]] in CLOSED_BY_NEXT.get(tag, ()):
            self.handle_endtag(self.tags[self._open[-1]])
        parent = self._open[-1]
        named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        inside = self.in_article[parent]
        # A heading block inside an article is part of it.
        part = tag in ("html", "body") or inside and tag == "header"
        self._by_tag.append(not part and tag in LEFT_OUT)
        self._by_label.append(not part and bool(named) and _says_left_out(tag, named, inside))
        self._others.append(self._others[parent] or self._by_tag[-1] or not part and bool(OTHERS.search(named)))
        node = len(self.tags)
        self.tags.append(tag)
        self.parents.append(parent)
        self.hashes.append(xxhash.xxh64(f"<{tag} {named}>", self._seed))
        self.in_article.append(self.in_article[parent] or tag in ("article", "main"))
        self._block += tag not in INLINE
        if tag == "br":
            self.pieces.append((node, self._block, " "))
        if tag in VOID:
            self.hashes[parent].update(self.hashes[node].digest())
        else:
            self._open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        for depth in range(len(self._open) - 1, -1, -1):
            if self.tags[self._open[depth]] == tag:
                break
            if self.tags[self._open[depth]] in ("article", "main", "body") and tag not in ("article", "main", "body", "html", "#page"):
                return
            if tag in INLINE and self.tags[self._open[depth]] not in INLINE:
                return
        else:
            return
        while len(self._open) > depth:
            node = self._open.pop()
            if self._open:
                self.hashes[self._open[-1]].update(self.hashes[node].digest())
        self._block += tag not in INLINE

    def handle_data(self, data):
        self.hashes[self._open[-1]].update(" ".join(data.split()))
        self.pieces.append((self._open[-1], self._block, data))

    def _below(self, marked: list[bool]) -> list[bool]:
        """The marked elements and all inside them."""
        out = [False] * len(marked)
        for node in range(1, len(marked)):
            out[node] = marked[node] or out[self.parents[node]]
        return out

    def _find_left_out(self) -> list[bool]:
        """Elements left out by tag or label; labels do not count on the main article and what it lies in."""
        out = self._below([t or n for t, n in zip(self._by_tag, self._by_label)])
        articles = [n for n, tag in enumerate(self.tags) if tag in ("article", "main") and not self._others[n]]
        if not any(out[n] for n in articles):
            return out
        # Text of each element with all inside it, and text outside articles that stays in any case.
        hidden, size, outside = self._below(self._by_tag), [0] * len(out), 0
        for node, _, text in self.pieces:
            length = len("".join(text.split()))
            size[node] += length * (not hidden[node])
            outside += length * (not out[node] and not self.in_article[node])
        for node in range(len(out) - 1, 0, -1):
            size[self.parents[node]] += size[node]
        # An article as long as the rest is the page's own; a main element is by definition.
        best = max(articles, key=size.__getitem__)
        holds = {n for n in articles if self.tags[n] == "main"} | ({best} if size[best] >= outside else set())
        for node in [*holds]:
            while node:
                holds.add(node)
                node = self.parents[node]
        return self._below([t or n and node not in holds for node, (t, n) in enumerate(zip(self._by_tag, self._by_label))])

    def candidates(self) -> list[bool]:
        """For each element, whether it may be template: not articles, what they lie in or text inside them, nor single words."""
        holds = [False] * len(self.tags)
        for node in range(len(self.tags) - 1, 0, -1):
            holds[node] = holds[node] or self.tags[node] in ("article", "main")
            holds[self.parents[node]] = holds[self.parents[node]] or holds[node]
        head = [False] * len(self.tags)  # holds nothing that a page shows
        for node in range(1, len(self.tags)):
            head[node] = self.tags[node] == "head" or head[self.parents[node]]
        return [False] + [
            not holds[node] and not head[node] and not (self.in_article[node] and self.tags[node] in TEXT)
            and self.tags[node] not in INLINE and self.tags[node] not in ("html", "body")
            for node in range(1, len(self.tags))
        ]


class PageParts(NamedTuple):
    """What is left to do for a page once it is parsed: leave out the parts that lie in template subtrees."""

    article: int  #: hash of all its text
    shown: list[int]  #: hashes of the subtrees around its text, outer ones first
    outer: list[int]  #: for each of them the place of the next one around it in ``shown``, or -1
    hidden: list[int]  #: hashes of its other subtrees
    inside: list[int]  #: for each part of the text the place of its subtree in ``shown``, or -1
    parts: list[str]  #: text of the articles, or of the page if it has none


PARTS_SCHEMA = "struct<article: long, shown: array<long>, outer: array<int>, hidden: array<long>, inside: array<int>, parts: array<string>>"
PARTS_TYPES = [pa.int64(), *map(pa.list_, (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.string()))]


def read_page(html: str, host: str) -> PageParts:
    """Parse a page; neighbouring blocks in the same subtree are one part, since they stay or go together."""
    page = PageTree(html, host)
    candidate = page.candidates()
    around = [0] * len(candidate)  # the nearest candidate at or above each element; 0 if there is none
    for node in range(1, len(candidate)):
        around[node] = node if candidate[node] else around[page.parents[node]]
    article = any(a and not o for a, o in zip(page.in_article, page.left_out))
    blocks: dict[int, tuple[int, list[str]]] = {}  # no block crosses the border of a candidate
    for node, block, text in page.pieces:
        if not page.left_out[node] and (page.in_article[node] or not article):
            blocks.setdefault(block, (around[node], []))[1].append(text)
    runs: list[tuple[int, list[str]]] = []
    for node, texts in blocks.values():
        if text := " ".join("".join(texts).split()):
            if not runs or runs[-1][0] != node:
                runs.append((node, []))
            runs[-1][1].append(text)
    parts = ["\n\n".join(texts) for _, texts in runs]
    used = set()
    for node, _ in runs:
        while node and node not in used:
            used.add(node)
            node = around[page.parents[node]]
    place = {0: -1} | {node: i for i, node in enumerate(sorted(used))}
    key = [h.intdigest() - (1 << 63) if c else 0 for h, c in zip(page.hashes, candidate)]
    return PageParts(
        xxhash.xxh64_intdigest("\n\n".join(parts)) - (1 << 63),
        [key[node] for node in sorted(used)],
        [place[around[page.parents[node]]] for node in sorted(used)],
        [key[node] for node, c in enumerate(candidate) if c and node not in used],
        [place[node] for node, _ in runs],
        parts,
    )


def read_pages(html: pa.Array, hosts: pa.Array) -> pa.Array:
    rows = [read_page(h or "", host) for h, host in zip(html.to_pylist(), hosts.to_pylist())]
    columns = zip(*rows) if rows else [[]] * len(PARTS_TYPES)
    return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, PARTS_TYPES)], [*PageParts._fields])


def join_parts(parts: pa.Array, inside: pa.Array, shown: pa.Array, outer: pa.Array, template: pa.Array) -> pa.Array:
    """The text of each page without the parts that lie in a subtree of ``template``."""
    texts = []
    for text, places, keys, around, recurring in zip(*(c.to_pylist() for c in (parts, inside, shown, outer, template))):
        gone, recurring = [], {*(recurring or ())}
        for key, place in zip(keys, around):
            gone.append(key in recurring or place >= 0 and gone[place])
        texts.append("\n\n".join(t for t, place in zip(text, places) if place < 0 or not gone[place]))
    return pa.array(texts, pa.string())


def extract_text(pages: DataFrame, html_column: str = "html", url_column: str = "url") -> DataFrame:
    """The pages with ``text``, their main text, in place of their HTML: blocks in page order with an empty line between them.

    White space inside a block becomes one space and character references are
    decoded. A null or empty page has an empty text. Pages without a host are
    one site. Repeated pages are one article, so they make nothing a template.
    An input column ``text`` is replaced.
    """
    columns = [c for c in pages.columns if c not in (html_column, "text")]
    html = F.coalesce(F.col(f"`{html_column}`").cast("string"), F.lit(""))
    host = F.lower(F.regexp_extract(F.coalesce(F.col(f"`{url_column}`").cast("string"), F.lit("")), r"://([^/?#]*)", 1))
    executors.ship_package(pages.sparkSession)
    # Each page is parsed once. What follows moves its text and hashes, never its HTML.
    parsed = saved(
        pages.select(
            F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), F.monotonically_increasing_id().alias("page"), F.xxhash64(host).alias("host"),
            column_function(read_pages, PARTS_SCHEMA)(html, host).alias("p"),
        ).select("row", "page", "host", "p.*"),
        "page-parts",
    )
    articles = parsed.select("host", "article").distinct().groupBy("host").agg(F.count("*").alias("articles")).where(f"articles >= {RECURRING}")
    subtrees = parsed.select("host", "article", F.explode(F.concat("shown", "hidden")).alias("subtree"))
    recurring = subtrees.distinct().groupBy("host", "subtree").count().where(f"count >= {RECURRING}")
    # Written out, so that the planner knows its size when it joins.
    template = saved(recurring.join(articles, "host").where(f"count >= {SHARE} * articles").select("subtree"), "site-template")
    deleted = parsed.select("page", F.explode("shown").alias("subtree")).join(template, "subtree", "left_semi")
    deleted = deleted.groupBy("page").agg(F.collect_set("subtree").alias("template"))
    # Text that lies in no such subtree stays whatever is template, so it need not meet the others in a shuffle.
    enclosed = F.size("shown") > 0
    text = column_function(join_parts, "string")("parts", "inside", "shown", "outer", "template")
    cleaned = parsed.where(enclosed).join(deleted, "page", "left").select("row", text.alias("text"))
    whole = parsed.where(~enclosed).select("row", F.array_join("parts", "\n\n").alias("text"))
    return unpack(whole.unionByName(cleaned), columns, text=F.col("text"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
