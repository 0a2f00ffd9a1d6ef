"""Main text of web pages: what a host's template leaves open, without menus, adverts and the like.

The pages of a host are filled-in copies of a template. An element and a text that occur on exactly the same pages
have equal occurrence vectors and form a class: the text belongs to the template. Elements that also hold other texts
are slots. The slots nest in one innermost element of the template, and the article is what stands in there. Names of
elements and classes tell menus, adverts and comments apart, which are filled in as well.
"""

from __future__ import annotations

import re
from collections import Counter
from hashlib import blake2b
from html import unescape
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.tables import saved

#: Elements whose text is never shown.
HIDDEN = frozenset("script style template noscript head select textarea iframe svg dialog".split())
#: Elements that are never part of an article.
APART = HIDDEN | frozenset("nav footer aside button menu".split())
#: Words in a class or id that mark menus, page headers and footers, sidebars, notices, adverts, forms and comments.
MARKS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies discussion footer form "
    "header login masthead menu modal nav navbar navigation newsletter notice notification popup promo related replies respond search "
    "share sharing sidebar signup social sponsor sponsored subscribe".split()
)
#: Words that may stand beside them in a name. With any other word, as in "share-price", a name marks nothing.
BESIDE = frozenset(
    "area bar bottom box btn button buttons container global icons inner item items left links list main outer panel posts primary right "
    "secondary section site slot thread top unit widget wrap wrapper".split()
)
#: On how many different pages a template shows.
LEAST_PAGES = 3
#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead title tr ul".split()
)
#: Blocks that hold others and so can hold a slot.
HOLDERS = frozenset("article body center details div fieldset form header html main section".split())
_PIECES = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title)\b([^>]*)>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_WORDS = re.compile(r"[a-z]+")
#: Open elements that the start of another one ends.
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("td", "th", "tr")}
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())


def _marked(names: list[str]) -> bool:
    """Whether one of an element's names says that it is no article."""
    return any(words and not MARKS.isdisjoint(words) and all(w in MARKS or w in BESIDE for w in words) for words in map(_WORDS.findall, names))


class _Element:
    """An open element: its name, its name with its classes, and how it may stand apart from the article."""

    def __init__(self, tag: str, attributes: str, inside: bool) -> None:
        names = " ".join("".join(m) for m in _NAMES.findall(attributes)).lower().split() if attributes else []
        self.tag, self.token = tag, ".".join([tag, *names])
        self.apart = tag in APART
        # these may turn out to hold the article
        self.doubtful = not self.apart and tag not in ("html", "body", "main") and (
            tag == "form" or (tag == "header" and not inside) or _marked(names)
        )
        self.inside, self.holds = inside, False
        self.chars = self.titles = 0


def text_blocks(html: str) -> list[tuple[str, str]]:
    """The blocks of text that may belong to the article: the path of elements that hold each, and the text.

    Forms, page headers and elements with telling names are left out, unless one holds the article, as a form around a
    whole page does: the first ``article`` or ``main`` element, the only main heading, or else more than half of the text.
    """
    blocks: list[list[tuple[list[_Element], str]]] = [[]]  # each one's pieces of text, and the elements around them
    open_elements: list[_Element] = []
    apart, at, titles, known = 0, 0, 0, False

    def read(text: str) -> None:
        if text:
            blocks[-1].append((list(open_elements), text))

    def leave(k: int) -> int:
        """End the open elements from the k-th on; how many of them stood apart."""
        ended = sum(e.apart for e in open_elements[k:])
        del open_elements[k:]
        return ended

    for piece in _PIECES.finditer(html):
        if not apart and piece.start() > at:
            read(html[at : piece.start()])
        at = piece.end()
        tag = (piece.group(4) or "").lower()
        if not tag:
            continue
        if tag in BLOCKS:
            blocks.append([])
        elif tag == "br" and not apart:
            read(" ")
        if tag in _VOID:
            continue
        if piece.group(3):
            k = next((k for k in range(len(open_elements) - 1, -1, -1) if open_elements[k].tag == tag), None)
            if k is not None:
                apart -= leave(k)
            continue
        if tag in BLOCKS:
            k = len(open_elements) - 1
            while k >= 0 and (open_elements[k].tag in ("p", *_ENDS.get(tag, ())) or open_elements[k].tag not in BLOCKS):
                if open_elements[k].tag in BLOCKS:
                    apart -= leave(k)
                k -= 1
        element = _Element(tag, piece.group(5), any(e.tag in ("article", "main") for e in open_elements))
        if tag in BLOCKS or element.apart or element.doubtful or apart:  # other elements count only where they stand apart
            open_elements.append(element)
            apart += element.apart
        if tag in ("article", "main") and not apart and not known:
            known = True
            for e in open_elements:
                e.holds = True
        if tag == "h1" and not apart:
            titles += 1
            for e in open_elements:
                e.titles += 1
    if not apart:
        read(html[at:])
    total = 0
    for elements, text in chain.from_iterable(blocks):
        size = len(text.strip())
        total += size
        for e in elements:
            e.chars += size

    def holds_article(e: _Element) -> bool:
        return e.holds or (titles == 1 and e.titles == 1) or (2 * e.chars > total and (e.inside or not known))

    found = []
    for block in blocks:
        kept = [(elements, text) for elements, text in block if all(not e.doubtful or holds_article(e) for e in elements)]
        text = " ".join(unescape("".join(text for _, text in kept)).split())
        if text:
            found.append(("/".join(e.token for e in kept[0][0] if e.tag in HOLDERS), text))
    return found


def _number(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def slots(pages: DataFrame) -> DataFrame:
    """``host, slot``: the innermost element that holds all slots of each host's template.

    A class is known by the sum of its pages' hashes, which Spark combines before the shuffle, so a host may hold any
    share of the pages, and no page leaves its task. Pages with equal texts count once.
    """

    @F.arrow_udf("array<struct<path:string,text:bigint,page:bigint>>")
    def tokens(column: pa.Array) -> pa.Array:
        found = []
        for html in column.to_pylist():
            blocks = text_blocks(html or "")
            page = _number("\0".join(text for _, text in blocks)) >> 24  # sums of many must not overflow
            texts = Counter((path, _number(text)) for path, text in blocks)
            elements = [(path, None) for path in {path for path, _ in blocks}]
            found.append([{"path": p, "text": t, "page": page * texts.get((p, t), 1)} for p, t in [*elements, *texts]])
        return pa.array(found, pa.list_(pa.struct([("path", pa.string()), ("text", pa.int64()), ("page", pa.int64())])))

    rows = pages.select("host", F.inline(tokens("html")))
    vectors = rows.groupBy("host", "path", "text").agg(
        F.sum("page").alias("vector"), F.when(F.col("text").isNull(), F.approx_count_distinct("page")).alias("pages")
    )
    elements = vectors.groupBy("host", "path").agg((F.min("vector") == F.max("vector")).alias("fixed"), F.max("pages").alias("pages"))
    holders = elements.where(~F.col("fixed") | (F.col("pages") < LEAST_PAGES)).withColumn("path", F.split("path", "/"))
    ends = holders.groupBy("host").agg(F.min("path").alias("a"), F.max("path").alias("b"))  # what these share, all share

    differ = F.array_position(F.zip_with("a", "b", lambda x, y: x.eqNullSafe(y)), False)
    common = ends.select("host", F.when(differ == 0, F.col("a")).otherwise(F.slice("a", 1, F.greatest(differ - 1, F.lit(0)))).alias("path"))
    whole = F.array_position(F.transform("path", lambda token: token.rlike("^(article|main)([.]|$)")), True)  # never a part of an article
    return common.select("host", F.array_join(F.when(whole == 0, F.col("path")).otherwise(F.slice("path", 1, F.greatest(whole, F.lit(1)))), "/").alias("slot"))


def _with_slots(rows: DataFrame, found: DataFrame) -> DataFrame:
    """Add each page's ``slot``. Hosts with more than their share of the pages are joined by broadcast, so they stay spread."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = saved(rows.groupBy("host").agg(F.count("*").alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    large = counts.where(F.col("n") * parts > total).select("host")  # fewer than ``parts`` hosts
    hot = found.join(F.broadcast(large), "host").select("host", F.col("slot").alias("hot"))
    spread = rows.join(F.broadcast(hot), "host", "left")
    key = F.when(F.col("hot").isNull(), F.col("host")).otherwise(F.concat(F.lit("\n"), F.xxhash64("html").cast("string")))
    return spread.withColumn("key", key).join(found.withColumnRenamed("host", "key"), "key", "left").withColumn("slot", F.coalesce("hot", "slot"))


def page_host(url: Column) -> Column:
    """The host of an address in lower case; empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, "^[A-Za-z][^:/?#]*://([^/?#]*)", 1), F.lit("")))


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The article of each page: ``id_col``, ``url_col`` and ``text``.

    Character references are decoded, white space within a block becomes one space, and blocks are joined by
    line breaks in page order. Menus, page headers and footers, sidebars, notices, adverts, forms, scripts,
    styles and reader comments are left out. So is text around the slots of a host's template that all its pages
    have, if there are three different ones at least; what an article shares with others stays.

    Null and empty pages give an empty text; pages without a host share one template. A page with nothing in its host's
    slots keeps all its text. Rows may repeat ids. Other columns are not read.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), page_host(F.col(url_col)).alias("host"))

    @F.arrow_udf("string")
    def extract(html: pa.Array, slot: pa.Array) -> pa.Array:
        texts = []
        for page, within in zip(html.to_pylist(), slot.to_pylist(), strict=True):
            blocks = text_blocks(page or "")
            own = [text for path, text in blocks if not within or f"{path}/".startswith(f"{within}/")]
            texts.append("\n".join(own or [text for _, text in blocks]))
        return pa.array(texts, pa.string())

    return _with_slots(rows, saved(slots(rows))).select(F.col("id").alias(id_col), F.col("url").alias(url_col), extract("html", "slot").alias("text"))
