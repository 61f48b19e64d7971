"""Main text of web pages, by the template that pages of one host share.

Every tag (with its place in the page and its class) and every piece of text at its place is a
token.  Tokens with the same number of occurrences on each page of a host form an equivalence
class.  A class that holds markup and occurs on most of the host's pages belongs to the template,
nested by the places of its tags; text in such a class is fixed text.  What remains are the slots.
Those in menus, adverts, comments and the like, as the template's tags name them, are left out,
and if the page has an article, so is everything outside it.  Fixed text inside the article stays.

Copies of a page count once, since every text of a copied page would look fixed.  An occurrence vector is kept as a sum of hashes over pages, so a host with any number of
pages is aggregated like any other and no page meets another in one task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelane.llm.tables import saved
from scorelane.llm.url_rules import host_and_path
from scorelane.sources.tables import load_table

#: Pages that a host needs before fixed text can be told from chance, and the share of them that a class must cover.
MIN_PAGES, MIN_SHARE = 8, 0.5
#: Pages of one large host that meet its template in one task, about.
PAGES_AT_ONCE = 256
#: Host tokens that a task sums before it hands them on.
HELD_TOKENS = 500_000
#: Characters of a place from which its hash stands for it, so that deep nesting needs little memory.
LONGEST_PLACE = 4000

#: Where a piece stands: outside the page's main part, in it, in an article within something that is left out, or in another article.
PAGE, MAIN, WRAPPED, ARTICLE = range(4)

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|title|textarea|noscript|template|svg|iframe)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"|<[!?][^>]*+>|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:\"[^\"]*+\"|'[^']*+'|[^'\">])*+)>",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_LEFT_OUT_TAGS = frozenset("nav footer aside form button select dialog menu head".split())
_LEFT_OUT_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion sidebar menu nav navbar navigation breadcrumb breadcrumbs footer "
    "cookie cookies consent notice notices popup modal overlay comment comments disqus respond replies related recommended share sharing social newsletter "
    "subscribe subscription signup login search widget toolbar pagination pager contentinfo complementary".split()
)


_PLACES = frozenset(["top", "bottom", "left", "right", ""])


def _telling(name: str) -> bool:
    """Whether a whole class name, id or role says that the element is left out; it may also say where the element stands, as top-ad does."""
    parts = re.split(r"[-_0-9]+", name)
    return not _LEFT_OUT_NAMES.isdisjoint(parts) and all(p in _LEFT_OUT_NAMES or p in _PLACES for p in parts)


def _left_out(tag: str, names: str, in_article: bool) -> bool:
    if tag in _LEFT_OUT_TAGS or (tag == "header" and not in_article):
        return True
    return bool(names) and tag not in ("html", "body", "article", "main") and any(map(_telling, names.split()))


def page_pieces(html: str | None) -> Iterator[tuple[str, str | None, int, bool, int]]:
    """Tags and text in page order: (place, text or None for a tag, block number, left out, area)."""
    html, at, block = html or "", 0, 0
    stack: list[tuple[str, str, bool, int]] = [("", "", False, PAGE)]
    opened: Counter[str] = Counter()
    for m in _MARKUP.finditer(html):
        if m.start() > at:
            yield stack[-1][1], html[at : m.start()], block, *stack[-1][2:]
        at = m.end()
        if m["tag"] is None:
            continue
        tag = m["tag"].lower()
        block += tag not in _INLINE
        if m["end"]:
            while opened[tag]:
                closed = stack.pop()[0]
                opened[closed] -= 1
                if closed == tag:
                    break
            continue
        if tag in ("p", "li", "tr", "td", "th", "dt", "dd", "option") or tag not in _INLINE:
            # A new block ends paragraphs and inline elements that were left open.
            while stack[-1][0] in _INLINE or stack[-1][0] == "p" or stack[-1][0] == tag != "div" and tag in ("li", "tr", "td", "th", "dt", "dd", "option"):
                opened[stack.pop()[0]] -= 1
        _, place, out, area = stack[-1]
        names = " ".join(filter(None, sum(_NAMES.findall(m["attributes"]), ()))).lower() if m["attributes"] else ""
        place = f"{place}/{tag}.{'.'.join(re.findall('[a-z]+', names))}"
        if len(place) > LONGEST_PLACE:
            place = xxhash.xxh3_64_hexdigest(place.encode("utf-8", "surrogatepass"))
        if tag == "article" and area < WRAPPED:
            out, area = False, WRAPPED if out else ARTICLE
        elif tag == "main" and area == PAGE:
            out, area = False, MAIN
        else:
            out = out or _left_out(tag, names, area != PAGE)
        yield place, None, block, out, area
        if tag == "br":
            yield place, "\n", block, out, area
        if tag not in _VOID:
            opened[tag] += 1
            stack.append((tag, place, out, area))
    if at < len(html):
        yield stack[-1][1], html[at:], block, *stack[-1][2:]


def _token(place: str, text: str) -> int:
    return int.from_bytes(xxhash.xxh3_64_digest(f"{place}\0{' '.join(text.split())}".encode("utf-8", "surrogatepass")), "big", signed=True)


def _site_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[tuple[str, int, bool], list[int]] = {}

    def rows() -> pa.RecordBatch:
        columns = list(zip(*((*k, *v) for k, v in held.items()), strict=True)) or [()] * 5
        types = [pa.string(), pa.int64(), pa.bool_(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["host", "token", "markup", "pages", "vector"])

    for batch in batches:
        for content, host, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
            counts: dict[tuple[int, bool], int] = {}
            for place, text, *_ in page_pieces(html.as_py()):
                if text is None or not text.isspace():
                    key = _token(place, text or ""), text is None
                    counts[key] = counts.get(key, 0) + 1
            for (token, markup), n in counts.items():
                own = held.setdefault((host, token, markup), [0, 0])
                own[0] += 1
                own[1] ^= int.from_bytes(xxhash.xxh3_64_digest(f"{content}:{n}".encode()), "big", signed=True)
        if len(held) > HELD_TOKENS:
            yield rows()
            held.clear()
    yield rows()


def _distinct_contents(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each host's distinct pages (content, host, html), and how many each host has (host, of)."""
    pages = pages.select(F.xxhash64("host", "html").alias("content"), "host", "html")
    contents = saved(pages.sparkSession, pages.groupBy("content", "host").agg(F.count("*").alias("copies")), "page-contents")
    copied = contents.where("copies > 1").select("content")
    once = pages.join(copied, "content", "left_anti").unionByName(pages.join(copied, "content", "left_semi").dropDuplicates(["content"]))
    return once, contents.groupBy("host").agg(F.count("*").alias("of"))


def templates(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """(host, fixed): tokens of the text that belongs to each host's template.  ``pages`` has host and html."""
    schema = "host string, token long, markup boolean, pages long, vector long"
    once, sizes = _distinct_contents(pages)
    tokens = once.mapInArrow(_site_tokens, schema)
    tokens = tokens.groupBy("host", "token", "markup").agg(F.sum("pages").alias("pages"), F.bit_xor("vector").alias("vector")).where(F.col("pages") >= min_pages)
    tokens = saved(pages.sparkSession, tokens, "page-tokens")
    classes = tokens.groupBy("host", "vector", "pages").agg(F.bool_or("markup").alias("valid"), F.collect_set(F.when(~F.col("markup"), F.col("token"))).alias("texts"))
    classes = classes.where("valid and size(texts) > 0").join(sizes, "host").where(F.col("pages") >= min_share * F.col("of"))
    return classes.groupBy("host").agg(F.flatten(F.collect_list("texts")).alias("fixed"))


def main_text(html: str | None, fixed: frozenset[int]) -> str:
    """Blocks of the page's article, or of the page if it has none, joined by an empty line.

    An article within something that is left out, such as a reader's comment, counts only if the page has no other.
    A block is fixed text only if all its pieces are; fixed words around a slot stay with it.  In an article nothing is fixed.
    """
    blocks: dict[tuple[int, int], list[str]] = {}
    varied = set()
    for place, text, block, out, area in page_pieces(html):
        if text is not None and not out:
            blocks.setdefault((block, area), []).append(text)
            if not fixed or area >= WRAPPED or (not text.isspace() and _token(place, text) not in fixed):
                varied.add((block, area))
    texts = [(key[1], text) for key, parts in blocks.items() if key in varied and (text := " ".join(unescape("".join(parts)).split()))]
    best = max((area for area, _ in texts), default=PAGE)
    return "\n\n".join(text for area, text in texts if area in (best, min(best, MAIN)))


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py(), frozenset(fixed or ())) for html, fixed in zip(batch.column("html"), batch.column("fixed").to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """One row per page: page_id, url, text, n_chars.

    White space inside a block becomes one space and blocks are joined by an empty line.  A null or empty page gives an
    empty text; a null address counts as one host.  ``pages`` needs a unique page_id, url and html.
    """
    host: Column = host_and_path(F.col("url"))[0]
    pages = pages.select(F.col("page_id").cast("long"), "url", "html", host.alias("host"))
    found = templates(pages, min_pages, min_share)
    # At most a thousand hosts hold a thousandth of all pages each; theirs are cut into parts, and the template goes to each part.
    large = pages.groupBy("host").agg(F.ceil(F.count("*") / PAGES_AT_ONCE).alias("parts"), F.count("*").alias("of")).where(F.col("of") > pages.count() / 1000)
    large = F.broadcast(large.select("host", "parts"))
    found = found.join(large, "host", "left").select("host", "fixed", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1)).alias("part"))
    pages = pages.join(large, "host", "left").withColumn("part", F.coalesce(F.pmod(F.xxhash64("page_id"), "parts"), F.lit(0)))
    return pages.join(found, ["host", "part"], "left").select("page_id", "url", "html", "fixed").mapInArrow(_extracted, "page_id long, url string, text string, n_chars long")


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extract_main_text(load_table(spark, data_dir, "pages"))
