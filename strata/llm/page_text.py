"""Main text of web pages, by deducing the template that pages of a host share.

A page is read as a sequence of containers and text blocks. Tokens that occur
equally often in each page of a host have the same occurrence vector and form an
equivalence class. A class is judged as a whole: it is valid if it fixes part of the page's frame
(containers outside the article), as every layout of a host does, or if it has several
tokens that nearly all pages share. Valid classes that nest in one another are the template. What
it fixes is boilerplate, and the slots between its tokens hold the content. Of
those slots the article's are kept, by the role that HTML gives their containers.

An occurrence vector is never built: its fingerprint is a sum of one random number for each
page and occurrence, which partial aggregation adds up whatever a host's size. Pages
with the same main text count as one page, so an article with many copies is no template.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.workers import ship_by_value
from strata.llm.url_rules import url_host
from strata.sinks.publish import written
from strata.sources.tables import read_source

#: A valid class has this many different pages and this share of the host's, so a template is at most ten pages long.
LEAST_PAGES, LEAST_SHARE = 10, 0.1
#: Classes without a container of the frame need this share and this many tokens: one heading alone is no template.
COMMON_SHARE, LEAST_TOKENS = 0.9, 2
#: An article of which the template would take more than this share is one of many edited copies, and stays whole.
MOST_OF_ARTICLE = 0.5
#: Parts that a host's pages are dealt to when they meet its template, so a large host isn't one task.
HOST_PARTS = 32

#: Quotes hold a value after an equals sign only, and a tag that is cut off reaches to the end. No part is read twice.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"|<(script|style|title|textarea|noscript|template|svg|iframe|select|xmp)\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<(/?+)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z)",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"(class|id|role|hidden|aria-hidden|style)\s*+(?:=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s>]++)))?", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_CONTAINERS = frozenset(
    "html body main article section div nav header footer aside form ul ol dl table menu dialog details figure fieldset button label".split()
)
_BLOCKS = _CONTAINERS | frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd tr td th thead tbody tfoot caption pre blockquote hr address figcaption summary legend option".split()
) - {"button", "label"}
_ASIDE_TAGS = frozenset("nav footer aside form menu dialog button fieldset label".split())
_ASIDE_ROLES = frozenset("navigation banner complementary contentinfo search form dialog alert menu".split())
#: Words in a class or id that mark a container as something else than the article.
_ASIDE_WORDS = frozenset(
    "nav navbar navigation menu sidebar ad ads advert advertisement adverts sponsored sponsor banner promo cookie cookies consent "
    "notice alert popup modal comment comments disqus footer share sharing social related recommended breadcrumb breadcrumbs "
    "newsletter subscribe signup login search widget toolbar".split()
)
_PAGE_HEAD = frozenset("header masthead topbar".split())


@dataclass
class _Container:
    tag: str
    path: str
    aside: bool
    article: bool
    main: bool


@dataclass
class Page:
    """Text blocks in page order, each with its container path and role, and the containers met."""

    blocks: list[tuple[str, str, bool, bool]] = field(default_factory=list)  # path, text, aside, in the article
    paths: list[tuple[str, bool]] = field(default_factory=list)  # path, outside the article


def _opened(tag: str, attributes: str, parent: _Container) -> _Container:
    names: list[str] = []
    aside = tag in _ASIDE_TAGS
    article = parent.article or tag == "article"
    for name, *values in _ATTRIBUTE.findall(attributes) if attributes else ():
        name, value = name.lower(), next(filter(None, values), "")
        if name in ("class", "id"):
            names.append(value)
        aside |= name == "role" and value.lower() in _ASIDE_ROLES
        aside |= name == "hidden" or (name == "aria-hidden" and value.lower() == "true")
        aside |= name == "style" and "display:none" in value.replace(" ", "").lower()
        article |= name == "role" and value.lower() == "article"
    words = {w.lower() for w in _WORDS.findall(" ".join(names))}
    root = tag in ("html", "body", "main", "article")
    aside |= not root and bool(words & _ASIDE_WORDS)
    aside |= not article and (tag == "header" or (not root and bool(words & _PAGE_HEAD)))
    return _Container(tag, f"{parent.path}/{tag}.{' '.join(names)}", parent.aside or aside, article, parent.main or tag == "main")


def read_page(source: str) -> Page:
    """Blocks and containers of one page. Unclosed and stray tags are tolerated, markup is never shown as text."""
    page, stack, parts = Page(), [_Container("", "", False, False, False)], []

    def flush() -> None:
        text = " ".join(html.unescape("".join(parts)).split()) if parts else ""
        parts.clear()
        if text:
            top = stack[-1]
            page.blocks.append((top.path, text, top.aside, top.article or top.main))

    at = 0
    for found in _MARKUP.finditer(source):
        if found.start() > at:
            parts.append(source[at : found.start()])
        at = found.end()
        if not found[3]:
            continue
        tag = found[3].lower()
        if tag == "br":
            parts.append(" ")
        if tag not in _CONTAINERS and tag not in _BLOCKS:
            continue
        if tag in _BLOCKS or tag in ("button", "label"):
            flush()
        if tag not in _CONTAINERS:
            continue
        if not found[2]:
            if not found[4].endswith("/") or tag in ("html", "body"):
                stack.append(_opened(tag, found[4], stack[-1]))
                page.paths.append((stack[-1].path, not (stack[-1].article or stack[-1].main)))
        elif any(x.tag == tag for x in stack):
            while stack.pop().tag != tag:
                pass
    parts.append(source[at:])
    flush()
    return page


def _token(*parts: str) -> int:
    return xxhash.xxh64_intdigest("\0".join(parts)) - (1 << 63)


def _own_blocks(page: Page) -> list[tuple[str, str, bool, bool]]:
    """Blocks of the article or main element, or of the whole page if it has none, without asides."""
    inside = any(article for _, _, _, article in page.blocks)
    return [b for b in page.blocks if not b[2] and (b[3] or not inside)]


def _page_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each page a digest of its main text, one of its source, and its containers and blocks as tokens."""
    for batch in batches:
        contents, sources, tokens = [], [], []
        for source in batch.column(1).to_pylist():
            page = read_page(source or "")
            found = [(path, path.rpartition("/")[0], frame) for path, frame in page.paths]
            found += [(f"{path}\0{text}", path, False) for path, text, _, _ in page.blocks]
            contents.append(_token(*[text for _, text, _, _ in _own_blocks(page)]))
            sources.append(_token(source or ""))
            tokens.append([{"token": _token(t), "within": _token(w), "frame": f, "times": n} for (t, w, f), n in Counter(found).items()])
        kind = pa.list_(pa.struct({"token": pa.int64(), "within": pa.int64(), "frame": pa.bool_(), "times": pa.int64()}))
        arrays = [batch.column(0), pa.array(contents, pa.int64()), pa.array(sources, pa.int64()), pa.array(tokens, kind)]
        yield pa.RecordBatch.from_arrays(arrays, ["host", "content", "source", "tokens"])


def host_templates(pages: DataFrame) -> DataFrame:
    """For each host (columns host, html) the tokens of its template: those of nearly all pages (common) and of single layouts.

    Every class is in a share of the host's different pages, so both lists are bounded by the length of a page.
    """
    schema = "host string, content bigint, source bigint, tokens array<struct<token: bigint, within: bigint, frame: boolean, times: bigint>>"
    read = pages.select("host", "html").mapInArrow(_page_tokens, schema)
    different = written(read.groupBy("host", "content").agg(F.min_by("tokens", "source").alias("tokens")), "page-text")
    tokens = different.select("host", "content", F.explode("tokens").alias("found")).select("host", "content", "found.*")
    mark = (F.shiftrightunsigned("content", 32) * F.col("times")).cast("decimal(38,0)")
    vectors = tokens.groupBy("host", "token", "within", "frame").agg(F.sum(mark).alias("vector"), F.count("*").alias("support"))
    frequent = vectors.where(F.col("support") >= LEAST_PAGES)
    sizes = different.groupBy("host").agg(F.count("*").alias("pages")).where(F.col("pages") >= LEAST_PAGES)
    large = frequent.join(sizes, "host").where(F.col("support") >= F.col("pages") * LEAST_SHARE)
    common = F.col("support") >= F.col("pages") * COMMON_SHARE
    classes = large.groupBy("host", "vector", "support", common.alias("common")).agg(
        F.collect_set("token").alias("tokens"), F.collect_set("within").alias("within"), F.bool_or("frame").alias("frame")
    )
    valid = classes.where(F.col("frame") | (F.col("common") & (F.size("tokens") >= LEAST_TOKENS)))
    hosts = valid.groupBy("host").agg(F.collect_list(F.struct("tokens", "within", "common")).alias("classes"))
    known = hosts.withColumn("known", F.array_append(F.flatten("classes.tokens"), F.lit(_token(""))))
    nested = F.filter("classes", lambda c: F.size(F.array_except(c["within"], "known")) == 0)
    tokens_of = lambda which: F.flatten(F.transform(F.filter("nested", which), lambda c: c["tokens"]))
    return known.withColumn("nested", nested).select(
        "host", tokens_of(lambda c: c["common"]).alias("common"), tokens_of(lambda c: ~c["common"]).alias("layout")
    )


def _slots(blocks: list[tuple[str, str, bool, bool]], template: frozenset[int], article: bool) -> list[tuple[str, str, bool, bool]]:
    """Blocks that the template doesn't fix, or all if it would take most of an article."""
    kept = [b for b in blocks if _token(f"{b[0]}\0{b[1]}") not in template] if template else blocks
    size = lambda some: sum(len(text) for _, text, _, _ in some)
    return blocks if article and size(kept) < (1 - MOST_OF_ARTICLE) * size(blocks) else kept


def main_text(page: Page, common: frozenset[int] = frozenset(), layout: frozenset[int] = frozenset()) -> str:
    """Blocks in the template's slots, one to a line: those of the article or main element, else all but asides."""
    own = _own_blocks(page)
    slots = _slots(_slots(own, common, bool(own) and own[0][3]), layout, True)
    return "\n".join(text for _, text, _, _ in slots)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(*(batch.column(i).to_pylist() for i in (2, 3, 4)))
        texts = [main_text(read_page(source or ""), frozenset(common or ()), frozenset(layout or ())) for source, common, layout in rows]
        sizes = pa.array([len(t) for t in texts], pa.int64())
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string()), sizes], ["page_id", "url", "text", "n_chars"])


def extract_text(pages: DataFrame) -> DataFrame:
    """One row per input row: page_id, url, ``text`` (empty if none) and its length in code points.

    NULL html is an empty page, and pages without a host are templates of one nameless host. Hosts with fewer
    than ``LEAST_PAGES`` different pages have no template; their pages are read by the roles of their containers alone.
    """
    hosted = pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host"))
    templates = host_templates(hosted)
    parts = templates.select("*", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))).alias("part"))
    dealt = hosted.withColumn("part", F.pmod(F.xxhash64("page_id", "html"), F.lit(HOST_PARTS)).cast("int"))
    joined = dealt.join(parts.hint("merge"), ["host", "part"], "left").select("page_id", "url", "html", "common", "layout")
    kind = dict(hosted.dtypes)["page_id"]
    return joined.mapInArrow(_extract, f"page_id {kind}, url string, text string, n_chars bigint")


def page_text_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read_source(spark, base_dir, "pages"))


ship_by_value(__name__)
