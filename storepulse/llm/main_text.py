"""Take the article out of a web page.

The page is read as a stream of parser events and cut into lines at block
elements.  Each line has a ratio of text to tags; smoothed along the page with a
Gaussian, the ratios split into two clusters, and the lines of the upper one
mark the content.  Where the page names its content element, the one that holds
most of that content is kept as a whole; elsewhere the lines from the first to
the last marked one are, with the headings and paragraphs next to them in the
same parent element.  Elements that are never content don't get that far.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storepulse.llm.hashing import text_blocks

#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are never part of an article.
ASIDE = set("head script style noscript template nav header footer aside form button select textarea iframe svg dialog menu".split())
#: Elements that stay within a line of text.
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr img".split())
CONTENT = {"article", "main"}
#: Elements whose text belongs with what stands beside them in their parent.
FLOWING = set("p h1 h2 h3 h4 h5 h6".split())
#: Words in an element's class, id or role that mark it as something else than content.
MARKS = set(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "dialog disqus footer form gdpr header masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promotion "
    "related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Those of them that inside an article name parts of its own, such as its headline.
OWN_PARTS = set("alert banner header masthead notice notices".split())
SMOOTHING = 1.0


def is_marked(tag: str, attrs: list[tuple[str, str | None]], inside: bool) -> bool:
    """Whether an element's class, id or role says that it is no content.

    ``inside`` an article, parts of its own don't count, and a heading or paragraph
    has to bear the word as a whole name: ``ad``, but not ``ad-free-edition``.
    """
    if tag in ("html", "body"):
        return False
    names = [v.lower() for k, v in attrs if k in ("class", "id", "role") and v]
    words = {w for n in names for w in (n.split() if inside and tag in FLOWING else re.split(r"[^a-z]+", n))}
    return bool(words & (MARKS - OWN_PARTS if inside else MARKS))


class PageLines(HTMLParser):
    """Collects (text, tags in it, content element it is in, parent element) for every line outside of what is never content."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, int]] = []
        self.open: list[tuple[str, bool, int, int]] = []  # element, whether it is left out, its content element, the parent of its text
        self.held: Counter[str] = Counter()  # open elements by name
        self.text: list[str] = []
        self.tags = self.elements = self.parents = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((text, self.tags, *(self.open[-1][2:] if self.open else (0, 0))))
            self.tags = 0
        self.text = []

    def handle_starttag(self, tag, attrs):
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
            if tag in ("p", "li", "td", "th", "tr", "dt", "dd", "option"):
                self.close_open(tag, within=True)
            elif tag not in VOID:
                self.close_open("p", within=True)
        if tag in VOID:
            return
        _, out, content, parent = self.open[-1] if self.open else ("", False, 0, 0)
        out = out or tag in ASIDE or is_marked(tag, attrs, content > 0) or any(k == "hidden" for k, _ in attrs)
        if tag in CONTENT and not content:
            self.elements += 1
            content = self.elements
        if tag not in INLINE and tag not in FLOWING:
            self.parents += 1
            parent = self.parents
        self.open.append((tag, out, content, parent))
        self.held[tag] += 1

    def close_open(self, tag: str, within: bool = False) -> None:
        """Close the last open ``tag`` and what is open in it; ``within``: only if no element that can hold it lies between."""
        if not self.held[tag]:
            return
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                self.held.subtract(element[0] for element in self.open[k:])
                del self.open[k:]
                return
            if within and self.open[k][0] not in INLINE:
                return

    def handle_endtag(self, tag):
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
        self.close_open(tag)

    def handle_data(self, data):
        if not (self.open and self.open[-1][1]):
            self.text.append(data)


def content_lines(lengths: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Which lines have much text for their tags, after smoothing along the page."""
    ratio = lengths / np.maximum(tags, 1)
    reach = np.arange(-3, 4)
    kernel = np.exp(-(reach**2) / (2 * SMOOTHING**2))
    smooth = np.convolve(np.pad(ratio, 3, mode="edge"), kernel / kernel.sum(), "valid")
    cut = smooth.mean()
    for _ in range(20):
        upper, lower = smooth[smooth >= cut], smooth[smooth < cut]
        if not len(lower) or (now := (upper.mean() + lower.mean()) / 2) == cut:
            break
        cut = now
    return smooth >= cut


def main_text(html: str | None) -> str:
    """The article of a page: its lines joined by a space; empty if there is none."""
    if not html:
        return ""
    page = PageLines()
    page.feed(html)
    page.close()
    page.end_line()
    if not page.lines:
        return ""
    texts, tags, element, parent = zip(*page.lines, strict=True)
    lengths, element = np.array([len(t) for t in texts], float), np.array(element)
    marked = content_lines(lengths, np.array(tags, float))
    if element.any():
        weight = np.bincount(element, lengths * marked)
        weight[0] = -1
        kept = element == weight.argmax()
    else:
        places = np.flatnonzero(marked)
        first, last, parents = places[0], places[-1], {parent[k] for k in places}
        while first > 0 and parent[first - 1] in parents:
            first -= 1
        while last < len(texts) - 1 and parent[last + 1] in parents:
            last += 1
        kept = (np.arange(len(texts)) >= first) & (np.arange(len(texts)) <= last)
    return " ".join(t for t, k in zip(texts, kept, strict=True) if k)


def _text_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, "html"):
        texts = [main_text(h) for h in block.column("html").to_pylist()]
        at = block.schema.get_field_index("html")
        yield pa.RecordBatch.from_arrays([*(c for k, c in enumerate(block.columns) if k != at), pa.array(texts, pa.string())], names=[*(n for n in block.schema.names if n != "html"), "text"])


def extract_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Replace the page source by ``text``, the article in it.

    All other columns stay, except that an earlier ``text`` is replaced.  A
    null or empty page, or one without an article, gives an empty text; every
    row gives one row, repeated ones too.
    """
    rest = [c for c in pages.columns if c not in (html_column, "text")]
    rows = pages.select(F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in rest]).alias("row"), F.col(html_column).alias("html"))
    texts = rows.mapInArrow(_text_rows, StructType().add(rows.schema["row"]).add("text", "string"))
    return texts.select(*[F.col("row").getField(c).alias(c) for c in rest], "text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page and its length in characters."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))
