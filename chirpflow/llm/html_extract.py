"""Main text of web pages, by deducing each host's page template.

The pages of one host are filled from a template. Its tokens (elements with their place in
the page, and texts at such a place) occur equally often on every page, so tokens are grouped
into equivalence classes by their occurrence vector: how often each occurs on each page.
Classes that cover nearly all pages of the host and have several members are valid. A class of
elements on only a part of the pages is a layout: within its pages, further classes are valid
that cover nearly all of those. Nested like this they form the template. What remains of a page are the template's
slots. Slots in navigation, adverts, forms and the like are dropped, the others are the text.

An occurrence vector is kept as a sum of hashes over pages, so classes are found by grouped
sums and no task needs all pages of a host.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from chirpflow.llm.tables import map_batches, materialize, read_table
from chirpflow.session import ship_package

# A class is valid with this many tokens, on this share of a host's distinct pages, and hosts
# with fewer pages than this are too small to tell template from content.
MIN_CLASS, MIN_SHARE, MIN_PAGES = 3, 0.8, 5
# A layout covers at least this share of the pages around it. Layouts are nested this deep, the
# host itself included.
MIN_LAYOUT, LEVELS = 0.1, 3
# Blocks of this many characters tell articles apart; shorter ones may be dates or captions.
LONG_BLOCK = 80

# Elements whose content is never text of the page, is set apart as a block, or closes itself.
HIDDEN = {"script", "style", "noscript", "template", "svg", "iframe", "object", "head", "title", "textarea",
          "select", "button", "canvas", "math", "audio", "video"}
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "dd", "details", "dialog", "div", "dl",
          "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header",
          "hr", "html", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody",
          "tfoot", "thead", "tr", "ul"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# A start tag of the first kind ends an open element of the second.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "option": {"option"}}

# Elements, roles, and words in class names or ids that mark everything but the article.
ASIDE_ELEMENTS = {"nav", "footer", "aside", "form", "menu", "dialog"}
ASIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert"}
ASIDE_WORDS = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
               "consent", "cookie", "cookies", "disqus", "footer", "form", "gdpr", "header", "login", "masthead",
               "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notification", "pagination",
               "popup", "promo", "promotion", "related", "replies", "respond", "search", "share", "sharing",
               "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
# A class name with one of these is about the article, as in "article-header".
ARTICLE_WORDS = {"article", "content", "entry", "post", "story"}
COMMENT_WORDS = {"comment", "comments", "disqus", "replies", "respond"}

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<svg(?:\s[^>]*)?/>|<(script|style|noscript|template|textarea|svg|iframe)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>|</?[a-zA-Z][^<>]*(?:>|\Z)|<[!?][^>]*(?:>|\Z)""",
    re.S | re.I)
# A whole attribute with its value, so that no name is looked for inside values or other names.
_ATTRIBUTE = re.compile(r"""([^\s/>"'=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
_NAME_WORD = re.compile(r"[a-z]+")


def _set_apart(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    """Whether an element holds something other than the page's main text."""
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".lower()
    words, names = set(_NAME_WORD.findall(names)), names.split()
    if tag in ASIDE_ELEMENTS or (tag == "header" and not in_article) or "hidden" in attributes:
        return True
    if attributes.get("role", "").lower() in ASIDE_ROLES:
        return True
    if "display:none" in attributes.get("style", "").replace(" ", "").lower():
        return True
    if tag in ("html", "body"):
        return False
    if in_article:  # an article may be about any of the words, so only a whole name counts
        return not ASIDE_WORDS.isdisjoint(names)
    return bool(words & COMMENT_WORDS or (words & ASIDE_WORDS and not words & ARTICLE_WORDS))


def read_blocks(page: str | None) -> tuple[list[str], list[tuple[str, str, bool, bool]]]:
    """Elements of a page by their place, and its text blocks in order.

    A place is the chain of enclosing elements with their classes. A block is ``(place, text,
    set apart, inside an article)``; text is everything between two block-level tags, with
    references decoded and white space collapsed. Broken markup is read as far as it goes."""
    elements: list[str] = []
    blocks: list[tuple[str, str, bool, bool]] = []
    # Open elements: (tag, place, set apart, inside an article)
    stack: list[tuple[str, str, bool, bool]] = [("", "", False, False)]
    parts: list[str] = []

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            blocks.append((*stack[-1][1:2], text, *stack[-1][2:]))

    page, done = page or "", 0
    for token in _TOKEN.finditer(page):
        parts.append(page[done:token.start()])
        done = token.end()
        tag = (token[3] or "").lower()
        if not tag or (tag not in BLOCKS and tag not in HIDDEN):
            if tag in ("br", "td", "th", "img"):
                parts.append(" ")
            continue
        end_block()
        if token[2]:
            if any(open_tag == tag for open_tag, *_ in stack):
                while stack.pop()[0] != tag:
                    pass
            continue
        if tag in BLOCKS and stack[-1][0] == "p":
            stack.pop()
        if stack[-1][0] in ENDS.get(tag, ()):
            stack.pop()
        found = {m[1].lower(): (m[2] or "").strip("\"'") for m in _ATTRIBUTE.finditer(token[4] or "")}
        _, place, apart, in_article = stack[-1]
        place = f"{place}>{tag}.{found.get('class', '')}"
        elements.append(place)
        if tag not in VOID:
            stack.append((tag, place, apart or tag in HIDDEN or _set_apart(tag, found, in_article),
                          in_article or tag in ("article", "main")))
    parts.append(page[done:])
    end_block()
    return elements, blocks


def _hash(texts: list[str]) -> np.ndarray:
    """One signed 64-bit hash per text."""
    return np.array([xxh3_64_intdigest(t.encode("utf-8", "replace")) for t in texts], np.uint64).view(np.int64)


def _text_token(place: str, text: str) -> str:
    return f"{place} = {text}"


def _text_blocks(blocks: list[tuple[str, str, bool, bool]]) -> list[tuple[str, str, bool, bool]]:
    """Blocks outside everything set apart; those in articles, if there are any."""
    kept = [b for b in blocks if not b[2]]
    return [b for b in kept if b[3]] or kept


def _article(blocks: list[tuple[str, str, bool, bool]]) -> int | None:
    """Hash of a page's long text blocks, or of all if the long ones are less than half of the
    text; None without text. Copies of an article share it, whatever surrounds them."""
    texts = [text for _, text, *_ in _text_blocks(blocks)]
    long = [t for t in texts if len(t) >= LONG_BLOCK]
    if 2 * sum(map(len, long)) >= sum(map(len, texts)):
        texts = long
    return int(_hash(["\n".join(texts)])[0]) if texts else None


def _page_tokens():
    """How often each template token candidate occurs on each page. Pages with the same article
    get the same number."""
    def work(batch: pa.RecordBatch):
        for host, page_hash, page in zip(*(batch.column(i).to_pylist() for i in range(3))):
            elements, blocks = read_blocks(page)
            counts = Counter(elements)
            n_elements = len(counts)
            counts.update(_text_token(place, text) for place, text, *_ in blocks)
            if counts:
                article = _article(blocks)
                page_hash = page_hash if article is None else article
                yield pa.RecordBatch.from_arrays(
                    [pa.array([host] * len(counts), pa.string()), pa.array([page_hash] * len(counts), pa.int64()),
                     pa.array(_hash(list(counts))), pa.array(list(counts.values()), pa.int64()),
                     pa.array(np.arange(len(counts)) < n_elements)],
                    ["host", "page", "token", "n", "element"])

    def batched(batch: pa.RecordBatch):
        rows = list(work(batch))
        if rows:
            yield pa.Table.from_batches(rows).combine_chunks().to_batches()[0]
    return batched


def host_templates(pages: DataFrame) -> DataFrame:
    """``(host, template)``: hashes of the tokens in each host's template. ``pages`` has the
    columns ``host`` and ``html``; pages with the same article count once, as copies of an
    article would otherwise make it look like a part of the template."""
    tokens = map_batches(pages.withColumn("page", F.xxhash64("html")), ["host", "page", "html"],
                         "host string, page long, token long, n long, element boolean", _page_tokens)
    once = materialize(tokens.groupBy("host", "page", "token").agg(
        F.max("n").alias("n"), F.max("element").alias("element")), "page_tokens")
    inside, valid = once.withColumn("layout", F.lit(0).cast("long")), []
    for level in range(LEVELS):
        classes = _classes(inside)
        valid.append(classes.where(F.col("pages") >= MIN_SHARE * F.col("all_pages")).select("host", "token"))
        if level + 1 < LEVELS:
            layouts = classes.where((F.col("elements") >= MIN_CLASS) & (F.col("pages") >= MIN_PAGES)
                                    & (F.col("pages") >= MIN_LAYOUT * F.col("all_pages"))
                                    & (F.col("pages") < MIN_SHARE * F.col("all_pages")))
            # A page has the layout with the most elements.
            chosen = materialize(
                inside.where("element").join(layouts.select("host", "layout", "token", "elements", "v1"),
                                             ["host", "layout", "token"])
                .groupBy("host", "page").agg(F.max(F.struct("elements", "v1")).alias("l"))
                .select("host", "page", F.col("l.v1").alias("layout")), "page_layouts")
            inside = once.join(chosen, ["host", "page"])
    return reduce(DataFrame.unionByName, valid).groupBy("host").agg(F.collect_set("token").alias("template"))


def _classes(tokens: DataFrame) -> DataFrame:
    """Tokens of the equivalence classes with several members, per host and layout, with the
    number of pages and elements of the class and of all pages there."""
    vectors = materialize(
        tokens.groupBy("host", "layout", "token").agg(
            F.count("*").alias("pages"), F.max("element").alias("element"),
            # Kept below 2**31 per page, so that the sums cannot overflow.
            F.sum(F.xxhash64("page", "n") % (1 << 31)).alias("v1"),
            F.sum(F.xxhash64("n", "page") % (1 << 31)).alias("v2")).where("pages > 1"), "token_vectors")
    # The root class holds the tokens found on the most pages; every page has those.
    sizes = (vectors.groupBy("host", "layout").agg(F.max("pages").alias("all_pages"))
             .where(F.col("all_pages") >= MIN_PAGES))
    classes = (vectors.groupBy("host", "layout", "v1", "v2", "pages")
               .agg(F.count("*").alias("members"), F.count_if("element").alias("elements"))
               .where(F.col("members") >= MIN_CLASS).join(sizes, ["host", "layout"])
               .where(F.col("pages") >= MIN_LAYOUT * F.col("all_pages")))
    return vectors.join(classes, ["host", "layout", "v1", "v2", "pages"])


def main_text(page: str | None, template: set[int]) -> str:
    """Text of the page's slots outside everything set apart; of its articles, if it has any."""
    _, blocks = read_blocks(page)
    kept = _text_blocks(blocks)
    if template and kept:
        tokens = _hash([_text_token(place, text) for place, text, *_ in kept])
        kept = [b for b, token in zip(kept, tokens.tolist()) if token not in template]
    return "\n\n".join(text for _, text, *_ in kept)


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` with a column ``main_text``, empty for null and empty pages.

    Pages without a url belong to no host: they are read without a template, like those of
    hosts with few pages. A template is never larger than a page."""
    ship_package(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.col(url_col), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1))
    templates = materialize(host_templates(
        pages.select(host.alias("host"), F.col(html_col).alias("html")).where("host <> '' and html is not null")),
        "page_templates")

    @F.pandas_udf("string")
    def text(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for page, template in batches:
            yield pd.Series([main_text(p, set() if t is None else set(t.tolist()))
                             for p, t in zip(page, template)], dtype=object)

    rows = pages.select(F.struct("*").alias("row"), host.alias("host"))
    return (rows.join(templates, "host", "left")
            .select("row.*", text(F.col("row").getField(html_col), F.col("template")).alias("main_text")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", F.col("main_text").alias("text"),
                                      F.length("main_text").cast("long").alias("n_chars"))
