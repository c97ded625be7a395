"""Main text of web pages, by deducing the template that a site's pages share.

Pages of one host are filled-in copies of a template. What belongs to the
template occurs in the same pages as the rest of it, so elements and text blocks
are grouped by their occurrence vectors over the host's pages. A text that
shares the vector of an element is part of the template, such as a notice that
comes with every article. All other texts fill its slots, and those that are not
in menus, adverts and the like are the page's text, in page order.

Occurrence vectors are never gathered: the exclusive or of the pages' hashes
stands for each, so a host of any size is aggregated where its pages are read.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html import unescape
from urllib.parse import urlsplit

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasksmith.llm.shared import read

# Quotes count only around the value of an attribute. A tag, comment or quote that never ends lasts to the end of the
# page, and nothing is tried twice, so that broken pages take no longer than others.
VALUE = r"""=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^\s>]*+)"""
REST = rf"(?:[^>=]++|{VALUE})*+"
MARKUP = re.compile(rf"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|title)\b{REST}(?:>|\Z).*?(?:</\1\s*+>|\Z)"
                    rf"|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)({REST})(?:>|\Z)", re.S | re.I)
ATTRIBUTE = re.compile(r"""([^\s"'<>/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|([^\s>]*+)))?""")

# Elements that hold no text of the article, wherever they stand.
LEFT_OUT = frozenset("nav footer aside form button select option iframe object dialog menu head audio video canvas".split())
# Words in a class, id or role that say the same of an element. In an article, where they may well be about its subject,
# only a whole name says so, and a word in one only of texts that many pages have.
LEFT_OUT_NAMES = frozenset("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary
consent contentinfo cookie cookies disqus footer menu nav navbar navigation newsletter notice notices pagination popup promo
promoted related reply replies search share sharing sidebar social sponsor sponsored subscribe widget""".split())
# Left out as well unless inside an article, where they hold its heading.
PAGE_HEADERS = frozenset(["header", "masthead", "topbar"])
MAIN = frozenset(["article", "main"])
BLOCKS = frozenset("""address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
CONTAINERS = frozenset("article body div main section table td tr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An element of these is closed by the next one of its kind.
SELF_CLOSING = {"p": BLOCKS, "li": {"li"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}, "dt": {"dt", "dd"},
                "dd": {"dt", "dd"}, "option": {"option"}}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Pages that a text of the template is on at least: fewer may be versions of one article.
MANY = 6
# A host's pages meet its template in so many groups, so that one host's pages are spread over many tasks.
SPREAD = 64


def left_out(tag: str, named: dict[str, str], in_main: bool) -> tuple[bool, bool]:
    """Whether an element is left out, and whether it is in doubt, by its tag and attributes."""
    if tag in LEFT_OUT or "hidden" in named:
        return True, False
    # Ids of headings and of an article's sections are made from their titles.
    by_title = tag in HEADINGS or (tag == "section" and in_main)
    whole = " ".join(named.get(k, "") for k in ("class", "role", "id") if k != "id" or not by_title).lower().split()
    words = set(re.split(r"[\s_-]+", " ".join(whole)))
    if not in_main and (tag in PAGE_HEADERS or (tag not in MAIN and not words.isdisjoint(PAGE_HEADERS))):
        return True, False
    if tag in MAIN or tag == "body" or words.isdisjoint(LEFT_OUT_NAMES):
        return False, False
    out = not in_main or not LEFT_OUT_NAMES.isdisjoint(whole)
    return out, not out


def token(kind: str, value: str) -> int:
    """A 64-bit hash that stands for an element or a text of a host."""
    return xxhash.xxh64_intdigest(f"{kind} {value}".encode("utf-8", "replace")) - (1 << 63)


@dataclass(slots=True)
class Element:
    """An open element. ``path`` links the containers around its text, each a token with the path that it is in."""

    tag: str
    path: tuple | None
    out: bool
    doubt: bool
    open: bool = True


class OpenElements:
    """The elements that are open at a place of a page.

    Opening and closing one costs the same however many others are open.
    """

    def __init__(self):
        self.nested: list[Element] = []
        self.by_tag: defaultdict[str, list[Element]] = defaultdict(list)
        self.out = self.doubt = self.main = 0

    @property
    def path(self) -> tuple | None:
        return self.nested[-1].path if self.nested else None

    def add(self, tag: str, attributes: str) -> None:
        while self.nested and tag in SELF_CLOSING.get(self.nested[-1].tag, ()):
            self.close(self.nested[-1].tag)
        named = {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(attributes)}
        path = self.path
        if tag in CONTAINERS:
            path = (token("element", " ".join([str(path and path[0]), tag, *named.get("class", "").split()])), path)
        element = Element(tag, path, *left_out(tag, named, self.main > 0))
        self.nested.append(element)
        self.by_tag[tag].append(element)
        self._count(element, 1)

    def close(self, tag: str) -> None:
        """Close the last open element of a tag, if any. A block closes all that it holds."""
        if not self.by_tag[tag]:
            return
        last = self.by_tag[tag][-1]
        while (tag in BLOCKS or tag in LEFT_OUT) and self.nested[-1] is not last:
            self._end(self.nested.pop())
        self._end(last)
        while self.nested and not self.nested[-1].open:
            self.nested.pop()

    def _end(self, element: Element) -> None:
        if element.open:
            element.open = False
            self.by_tag[element.tag].pop()
            self._count(element, -1)

    def _count(self, element: Element, by: int) -> None:
        self.out += by * element.out
        self.doubt += by * element.doubt
        self.main += by * (element.tag in MAIN)


def blocks(html: str) -> Iterator[tuple[tuple | None, str, bool, bool]]:
    """(path of containers, text, whether inside an article, whether in doubt) of every text block that is not left out.

    Elements that are never closed last to the end of the block around them or of the page.
    """
    around = OpenElements()
    pieces: list[str] = []

    def flush() -> Iterator[tuple[tuple | None, str, bool, bool]]:
        text = "" if around.out else " ".join(unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            yield around.path, text, around.main > 0, around.doubt > 0

    at = 0
    for m in MARKUP.finditer(html):
        pieces.append(html[at:m.start()])
        at = m.end()
        if m[3] is None:
            continue
        tag = m[3].lower()
        if tag in BLOCKS or tag in LEFT_OUT:
            yield from flush()
        elif tag == "br":
            pieces.append(" ")
        if m[2]:
            around.close(tag)
        elif tag not in VOID:
            around.add(tag, m[4])
    pieces.append(html[at:])
    yield from flush()


def host(url: str | None) -> str:
    """The host that a URL names, or empty text if it names none."""
    try:
        return (urlsplit(url or "").hostname or "").lower()
    except ValueError:
        return ""


def templates(pages: DataFrame) -> DataFrame:
    """The texts (``fixed``, as tokens) in the template of every ``host`` with enough pages to tell."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: dict[tuple[str, int, str], list[int]] = {}
            for place, (page_id, url, html) in enumerate(zip(batch["page_id"], batch["url"], batch["html"])):
                page, site = token("page", f"{place} {page_id} {url}"), host(url)
                found = {(site, token("element", ""), "element")}
                for path, text, _, doubt in blocks(html or ""):
                    found.add((site, token("text", text), "doubt" if doubt else "text"))
                    while path and (key := (site, path[0], "element")) not in found:
                        found.add(key)
                        path = path[1]
                for key in found:
                    vector = seen.setdefault(key, [0, 0])
                    vector[0] ^= page
                    vector[1] += 1
            yield pd.DataFrame([(*key, *vector) for key, vector in seen.items()], columns=["host", "token", "kind", "vector", "pages"])

    classes = (pages.select("page_id", "url", "html").mapInPandas(count, "host string, token long, kind string, vector long, pages long")
               .groupBy("host", "token", "kind").agg(F.bit_xor("vector").alias("vector"), F.sum("pages").alias("pages"))
               .where(F.col("pages") >= MANY)
               .groupBy("host", "vector", "pages").agg(
                   F.bool_or(F.col("kind") == "element").alias("framed"),
                   F.collect_list(F.when(F.col("kind") == "text", F.col("token"))).alias("texts"),
                   F.collect_list(F.when(F.col("kind") == "doubt", F.col("token"))).alias("doubts")))
    fixed = F.concat("doubts", F.when(F.col("framed"), F.col("texts")).otherwise(F.array().cast("array<long>")))
    return classes.groupBy("host").agg(F.flatten(F.collect_list(fixed)).alias("fixed"))


def main_text(html: str | None, fixed: Iterable[int] | None) -> str:
    """The blocks of a page's article that are not in its host's template, one per line.

    A page without an article counts whole. If all of it is in the template, as
    the host's pages are alike, the template is disregarded.
    """
    found = list(blocks(html or ""))
    known = set() if fixed is None else set(fixed)
    own = [block for block in found if token("text", block[1]) not in known] if known else found
    kept = own or found
    return "\n".join([text for _, text, article, _ in kept if article] or [text for _, text, _, _ in kept])


def extracted(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``.

    Null and empty html give empty text. Pages without a host share one template
    if they have one.
    """
    host_of = F.udf(host, "string", useArrow=True)
    text_of = F.pandas_udf(lambda html, fixed: pd.Series(map(main_text, html, fixed), dtype=object), "string")
    template = templates(pages).select(F.col("host").alias("_host"), F.col("fixed").alias("_fixed"),
                                       F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("_group"))
    return (pages.withColumn("_host", host_of("url"))
            .withColumn("_group", F.pmod(F.xxhash64("page_id", "url"), F.lit(SPREAD)).cast("int"))
            .join(template, ["_host", "_group"], "left")
            .withColumn("text", text_of("html", "_fixed")).drop("_host", "_fixed", "_group"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Per page: its main text and the text's length."""
    return extracted(read(spark, root, "pages").select("page_id", "url", "html")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
