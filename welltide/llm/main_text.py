"""Extract the article of web pages by removing what belongs to their site's template.

Every element of a page has a hash of its whole subtree.  Spark counts on how
many different pages of a host each subtree occurs; one that recurs on many of
them is part of the template and is deleted with all it holds.  What a site uses
too rarely to be counted goes by what it says it is: a menu, a footer, a form, an
advert.  The text that is left of the article, or of the body of a page without
one, is the result.

Articles repeat too: a licence line stands below many, and the same article may
have several addresses.  So pages with the same article count once, and inside an
article only lists of links can belong to the template.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welltide.session import materialize

# A subtree on so many different pages of a host belongs to its template.
MIN_PAGES = 8
# Template subtrees are copied so often to meet their pages in several tasks; at most MIN_PAGES, so the copies stay fewer than the matches.
SALTS = 8

# Elements that start and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre search section summary table tbody td
    tfoot th thead tr ul""".split())
# Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that are never part of an article.
OTHER = frozenset("""aside button canvas dialog footer form head iframe menu nav noscript object script search select style svg
    template textarea title""".split())
# What class names, ids and roles call such parts.
OTHER_NAMES = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies disqus footer menu nav navbar navigation newsletter notice notices popup promo search sharing sidebar
    social sponsor sponsored subscribe toolbar""".split())
# An element that one of the same kind ends if none of the others was opened in between.
ENDED_BY = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
            "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"})}
PARAGRAPH_LIMITS = {"td", "th", "caption", "button", "object"}


class Page(HTMLParser):
    """The elements of a page, numbered in order, and its pieces of text with the element that holds each."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.names, self.parents = ["#page"], [frozenset()], [0]
        self.pieces: list[tuple[int, str]] = []  # a piece without text ends a block
        self.open, self.counts = [0], {}
        self.feed(html)
        self.close()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip a section like ``<![if ...]>``, whatever it is called; an open one ends with the page."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1

    def _end(self, tags: Collection[str], limits: Collection[str]) -> None:
        """Close the innermost open element of ``tags`` with all inside it, unless one of ``limits`` lies between."""
        if not any(self.counts.get(t) for t in tags):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in tags:
                for own in self.open[depth:]:
                    self.counts[self.tags[own]] -= 1
                del self.open[depth:]
                return
            if tag in limits:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end(("p",), PARAGRAPH_LIMITS)
            self.pieces.append((self.open[-1], ""))
        if tag in ENDED_BY:
            self._end(*ENDED_BY[tag])
        if tag == "br":
            self.pieces.append((self.open[-1], "\n"))
        if tag in VOID:
            return
        said = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower()
        self.tags.append(tag)
        self.names.append(frozenset(said.replace("-", " ").replace("_", " ").split()))
        self.parents.append(self.open[-1])
        self.open.append(len(self.tags) - 1)
        self.counts[tag] = self.counts.get(tag, 0) + 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash does not close an element in HTML

    def handle_endtag(self, tag: str) -> None:
        self._end((tag,), () if tag in BLOCKS else BLOCKS)
        if tag in BLOCKS:
            self.pieces.append((self.open[-1], ""))

    def handle_data(self, data: str) -> None:
        self.pieces.append((self.open[-1], data))

    def _inherited(self, own: list[bool]) -> list[bool]:
        for i in range(1, len(own)):
            own[i] = own[i] or own[self.parents[i]]
        return own

    def regions(self) -> tuple[list[bool], list[bool]]:
        """For each element whether it lies outside the text, and whether in the article; without one the whole page is."""
        other = self._inherited([t in OTHER or not n.isdisjoint(OTHER_NAMES) and t not in ("body", "html", "article", "main")
                                 or t == "article" and not n.isdisjoint(("comment", "comments")) for t, n in zip(self.tags, self.names)])
        for is_main in (lambda t, n: t == "article", lambda t, n: t == "main" or "main" in n and t != "body"):
            main = [is_main(t, n) and not o for t, n, o in zip(self.tags, self.names, other)]
            if any(main):
                return other, self._inherited(main)
        # A header outside an article belongs to the page.
        return self._inherited([o or t == "header" for t, o in zip(self.tags, other)]), [True] * len(self.tags)

    def text(self, deleted: Collection[int] = ()) -> str:
        """The blocks of the article without ``deleted`` elements, joined by an empty line."""
        other, main = self.regions()
        gone = [False] * len(self.tags)
        for i in deleted:
            gone[i] = True
        gone = self._inherited(gone)
        blocks, block = [], []
        for element, piece in [*self.pieces, (0, "")]:
            if not piece:
                if words := "".join(block).split():
                    blocks.append(" ".join(words))
                block = []
            elif main[element] and not other[element] and not gone[element]:
                block.append(piece)
        return "\n\n".join(blocks)

    def subtrees(self) -> list[tuple[int, int]]:
        """Number and hash of each element that may belong to a template: blocks with text, in an article only lists of links."""
        _, main = self.regions()
        has_article = not all(main)
        content: list[list[bytes]] = [[] for _ in self.tags]
        for element, piece in self.pieces:
            if words := piece.split():
                content[element].append(" ".join(words).encode("utf-8", "replace"))
        linked = [t == "a" for t in self.tags]
        filled = [bool(c) for c in content]
        plain = [bool(c) and not link for c, link in zip(content, self._inherited(linked))]
        found = []
        # Children have greater numbers than their parents, so each is complete when its turn comes.
        for i in range(len(self.tags) - 1, 0, -1):
            own = xxhash.xxh64(b"\0".join([self.tags[i].encode("utf-8", "replace"), " ".join(sorted(self.names[i])).encode("utf-8", "replace"), *content[i]]))
            parent = self.parents[i]
            content[parent].append(own.digest())
            filled[parent] = filled[parent] or filled[i]
            plain[parent] = plain[parent] or plain[i]
            in_article = has_article and main[i]
            if self.tags[i] in BLOCKS and filled[i] and self.tags[i] not in ("html", "body", "main", "li") and not (in_article and plain[i]):
                found.append((i, own.intdigest() - (1 << 63)))
        return found


def _parsed(html: pa.Scalar) -> Page:
    return Page(html.as_py() or "")


def template_subtrees(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """The elements to delete from each page: its ``key`` and their numbers. ``pages`` has key, host and html."""
    element = pa.struct([("element", pa.int32()), ("subtree", pa.int64())])

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parsed = [_parsed(h) for h in batch.column(2)]
            articles = [xxhash.xxh64(p.text().encode("utf-8", "replace")).intdigest() - (1 << 63) for p in parsed]
            elements = [[dict(zip(("element", "subtree"), s)) for s in p.subtrees()] for p in parsed]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(articles, pa.int64()), pa.array(elements, pa.list_(element))],
                                             ["key", "host", "article", "elements"])

    found = pages.where("host != ''").select("key", "host", "html").mapInArrow(
        hashes, "key binary, host string, article long, elements array<struct<element: int, subtree: long>>")
    found = materialize(found.select("key", "host", "article", F.inline("elements")), "page-subtrees")
    template = (found.select("host", "subtree", "article").distinct().groupBy("host", "subtree").count().where(F.col("count") >= min_pages)
                .select("host", "subtree", F.explode(F.sequence(F.lit(0), F.lit(min(SALTS, min_pages) - 1))).alias("salt")))
    salted = found.withColumn("salt", F.pmod(F.xxhash64("key"), F.lit(min(SALTS, min_pages))).cast("int"))
    return salted.join(template, ["host", "subtree", "salt"]).groupBy("key").agg(F.collect_set("element").alias("deleted"))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                      min_pages: int = MIN_PAGES) -> DataFrame:
    """One row per input row: the id, the address and ``text``, the article's blocks joined by an empty line.

    White space inside a block becomes one space, and character references are
    decoded.  Null or empty html, and a page without an article's text, give an
    empty text.  A page without an address has no host and loses no template
    elements.  Repeated rows are extracted each for itself; other columns are
    ignored.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[^:/?#]*://([^/?#]*)", 1))
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host.alias("host"))
    # Rows with the same key are equal, so they lose the same elements.
    key = F.unhex(F.sha2(F.to_json(F.struct("id", "url", "html")), 256))
    pages = pages.withColumn("key", key)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_parsed(h).text(d or ()) for h, d in zip(batch.column(2), batch.column(3).to_pylist())]
            texts = pa.array([t.encode("utf-8", "replace").decode() for t in texts], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["id", "url", "text"])

    found = pages.join(template_subtrees(pages, min_pages), "key", "left").select("id", "url", "html", "deleted")
    kind = found.schema["id"].dataType.simpleString()
    return found.mapInArrow(extract, f"id {kind}, url string, text string").withColumnsRenamed({"id": id_col, "url": url_col})


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    found = extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
