"""Main text of web pages by site style trees.

Pages of one host share templates.  Merging their element trees, with siblings
of the same look as one node, shows how much each node varies from page to page.
A node's content importance is 1 less the mean entropy of its text blocks over
the pages: a block on one page only has entropy 0, one on all pages 1.  Its
parent's presentation importance is the entropy of the child sequences seen.
Branches whose mean of both is low are templates and are left out of every page.
Pages of a host that say the same in the same elements are copies and count as one
page, so a text is no template for being copied.

Markup counts as evidence beside the statistics: elements for menus, headers,
footers, sidebars, forms and the like are always left out, and nodes within
``article`` or ``main`` start from full importance, so that few pages on a host do
not lose their text.  Headings, paragraphs and whatever is inside an article are
left out for a class name only if all of it says so: ``comments-list`` does, while
``comment-on-law`` may be what the article is about.

Defined results: null or empty pages have an empty text; pages without a host
are judged by markup alone; repeated pages get equal texts; malformed markup is
read as browsers do in outline (open elements close with their parent, an
unfinished tag ends the page).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkledger.llm.rows import pack, unpack
from linkledger.llm.storage import limit_batches, stored
from linkledger.sources.tables import table_path

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/a-zA-Z][^>]*(?:>|\Z)""",
                   re.S)
LABEL = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Elements whose content is no text of the page, and elements that hold no content.
RAW = frozenset("script style textarea title noscript template iframe".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter q ruby "
                   "s samp small span strike strong sub sup time tt u var wbr".split())
# Elements and class words that mark everything but the article itself.
ASIDE_TAGS = frozenset("head nav footer aside form button select dialog menu svg canvas audio video object".split())
ASIDE_WORDS = frozenset("ad ads advert adverts advertisement advertising sponsored banner cookie cookies consent notice "
                        "sidebar menu nav navbar navigation breadcrumb breadcrumbs footer header masthead comment comments "
                        "promo related share social newsletter subscribe popup modal".split())
# Words that only say that something is a part of the page.
PART_WORDS = frozenset("area bar block body box container content form group inner item items link links list panel posts "
                       "section signup site widget wrap wrapper".split())
TEXT_TAGS = frozenset("h1 h2 h3 h4 h5 h6 p".split())
CLOSES_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header "
                             "hr main nav ol p pre section table ul".split())
SAME_CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
               "th": ("td", "th"), "option": ("option",)}
THRESHOLD = 0.4
ARTICLE_THRESHOLD = 0.02
PRIOR_PAGES = 10


def names_aside(label: str, whole: bool) -> bool:
    """Whether a class name in ``label`` marks something beside the article; with ``whole``, every word of it must agree."""
    for name in label.lower().split():
        words = set(re.findall(r"[a-z]+", name))
        found = words & ASIDE_WORDS
        if found and (not whole or found != {"header"} and words <= ASIDE_WORDS | PART_WORDS):
            return True
    return False


class _Element:
    __slots__ = ("tag", "path", "aside", "article", "children")

    def __init__(self, tag: str, label: str, parent: _Element | None):
        words = re.split(r"[^a-z]+", label.lower()) if label else ()
        self.tag = tag
        self.article = tag in ("article", "main") or bool(parent and parent.article)
        self.aside = (bool(parent and parent.aside) or tag in ASIDE_TAGS or tag == "header" and not self.article
                      or bool(label) and tag not in ("html", "body", "article", "main")
                      and names_aside(label, self.article or tag in TEXT_TAGS))
        look = tag + "".join(f".{word}" for word in words if word)
        self.path = f"{parent.path}/{look}" if parent else look
        self.children: list[str] = []
        if parent:
            parent.children.append(look)


def parse(html: str) -> tuple[list[tuple[_Element, str]], list[_Element]]:
    """The text blocks of a page in order, each with the element that holds it, and all elements."""
    root = _Element("#page", "", None)
    stack, elements, found, pieces = [root], [root], [], []

    def end_block() -> None:
        text = " ".join(unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            found.append((stack[-1], text))

    def close(tags: tuple[str, ...], within: tuple[str, ...] = ()) -> None:
        for at in range(len(stack) - 1, 0, -1):
            if stack[at].tag in tags:
                del stack[at:]
                return
            if stack[at].tag in within:
                return

    at = 0
    while token := TOKEN.search(html, at):
        pieces.append(html[at:token.start()])
        at = token.end()
        if not token[2]:
            continue
        tag = token[2].lower()
        if tag in INLINE:
            if tag == "br":
                pieces.append(" ")
            continue
        end_block()
        if token[1]:
            close((tag,))
            continue
        if tag in RAW:
            shut = re.compile(rf"</{re.escape(tag)}[^>]*(?:>|\Z)", re.I).search(html, at)
            at = shut.end() if shut else len(html)
            continue
        if tag in CLOSES_PARAGRAPH:
            close(("p",), ("td", "th", "li", "button", "table"))
        if tag in SAME_CLOSES:
            close(SAME_CLOSES[tag], ("ul", "ol", "dl", "table", "select"))
        if tag not in VOID:
            label = " ".join(filter(None, (a or b or c for a, b, c in LABEL.findall(token[3])))) if token[3] else ""
            stack.append(_Element(tag, label, stack[-1]))
            elements.append(stack[-1])
    pieces.append(html[at:])
    end_block()
    return found, elements


def _number(text: str) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(text)).astype(np.int64))


def host_of(url: str) -> Column:
    """Host part of a URL column in lower case; null where there is none."""
    host = F.regexp_extract(F.lower(F.trim(url)), r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(host, F.lit(""))


def style_tree(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Merged nodes of each host: ``host``, ``node``, distinct ``pages`` it is on, ``marked`` as article, ``importance``.

    Nodes that markup already names as something beside the article are not listed.
    """
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, looks_of = [], []
            for html in batch.column(1).to_pylist():
                texts, elements = parse(html or "")
                layouts = {}
                for element in elements:
                    if not element.aside:
                        layouts.setdefault(element.path, []).append("+".join(element.children))
                seen = set()
                for holder, text in texts:
                    if not holder.aside:
                        node, above = _number(holder.path), _number(holder.path.rpartition("/")[0])
                        seen.add((node, above, holder.article, 0, 0))
                        seen.add((node, above, holder.article, 1, _number(text)))
                for path, looks in layouts.items():
                    seen.add((_number(path), 0, False, 2, _number("|".join(looks))))
                looks_of.append([dict(zip(names, one, strict=True)) for one in sorted(seen)])
                digests.append(xxhash.xxh3_128_digest(repr(sorted(seen))))
            yield pa.record_batch([batch.column(0), pa.array(digests, pa.binary()), pa.array(looks_of, pa.list_(look))],
                                  ["host", "page", "looks"])

    names = ["node", "above", "marked", "kind", "feature"]
    look = pa.struct(list(zip(names, (pa.int64(), pa.int64(), pa.bool_(), pa.int32(), pa.int64()), strict=True)))
    distinct = (
        pages.select(host_of(url_col).alias("host"), html_col).where("host is not null")
        .mapInArrow(features, "host string, page binary, looks array<struct<node:long,above:long,marked:boolean,kind:int,feature:long>>")
        .groupBy("host", "page").agg(F.first("looks").alias("looks")))
    shared = stored(distinct.select("host", F.inline("looks")).groupBy("host", *names).agg(F.count(F.lit(1)).alias("pages")),
                    "page-features")
    # With p the share of pages of a look and m their number: -sum p log_m p = 1 - sum(n ln n) / (m ln m).
    spread = F.sum(F.col("pages") * F.ln("pages")) / F.sum("pages")
    of = lambda kind, *keys: shared.where(F.col("kind") == kind).groupBy("host", *keys)
    held = of(0, "node", "above", "marked").agg(F.sum("pages").alias("pages"))
    content = of(1, "node", "above", "marked").agg(spread.alias("_content"))
    layout = of(2, "node").agg(spread.alias("_layout"), F.sum("pages").alias("_all")).withColumnRenamed("node", "above")
    entropy = lambda mean, total: F.when(F.col(total) > 1, 1 - F.least(F.col(mean) / F.ln(total), F.lit(1.0))).otherwise(1.0)
    measured = (entropy("_content", "pages") + entropy("_layout", "_all")) / 2
    prior = F.when(F.col("marked"), 1.0).otherwise(0.5)
    return (held.join(content, ["host", "node", "above", "marked"]).join(layout, ["host", "above"])
            .select("host", "node", "pages", "marked",
                    ((measured * F.col("pages") + prior * PRIOR_PAGES) / (F.col("pages") + PRIOR_PAGES)).alias("importance")))


def main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", text_col: str = "text") -> DataFrame:
    """The pages with a column of their main text: blocks in page order, joined by one space."""
    limit_batches(pages.sparkSession)
    least = F.when(F.col("marked"), ARTICLE_THRESHOLD).otherwise(THRESHOLD)
    noise = stored(
        style_tree(pages, url_col, html_col).where(F.col("importance") < least)
        .groupBy(F.col("host").alias("_host")).agg(F.collect_set("node").alias("_noise")), "template-nodes")

    @F.arrow_udf("string")
    def extract(pages: pa.Array, noise: pa.Array) -> pa.Array:
        out = []
        for html, nodes in zip(pages.to_pylist(), noise.to_pylist(), strict=True):
            nodes = set(nodes or ())
            out.append(" ".join(text for holder, text in parse(html or "")[0]
                                if not holder.aside and not (nodes and _number(holder.path) in nodes)))
        return pa.array(out, pa.string())

    found = (pack(pages, url_col, html_col).withColumn("_page_host", host_of(url_col))
             .join(noise, F.col("_page_host") == F.col("_host"), "left").withColumn(text_col, extract(html_col, "_noise")))
    return unpack(found, pages.columns, text_col)


def page_text_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = spark.read.parquet(table_path(sf_dir, "pages"))
    return main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
