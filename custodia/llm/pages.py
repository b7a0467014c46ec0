"""The main text of web pages, without the template of their site.

Pages of a site share menus, notices and footers.  Every element's subtree is hashed, Spark
counts on how many pages of a host each hash occurs, and subtrees that recur on many of them
are deleted.  What is boilerplate by its tag, role or class goes too, even if its text differs
from page to page.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
import xxhash

from custodia.session import run_folder

MIN_PAGES = 10         # a template's subtree occurs on at least so many pages of a host,
MIN_SHARE = 0.05       # and on at least this share of them
MIN_HELD = 0.5         # a subtree with more of a page's text than this is no template
BROADCAST_TEMPLATES = 1_000_000  # up to so many hashes go to every task; for more, pages are joined by host

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|template|iframe|svg|xmp)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-z!?][^>]*+>", re.I | re.S)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr
ul""".split())
SPACED = frozenset("br td th option".split())
CLOSED_BY_SAME = frozenset("li dd dt tr td th option".split())
UNWANTED_TAGS = frozenset("head nav footer aside form button select dialog menu object audio video canvas".split())
UNWANTED_NAMES = frozenset("""ad ads adsbox advert adverts advertisement advertising banner breadcrumb breadcrumbs comment
comments commentlist consent contentinfo complementary cookie cookies disclaimer disqus footer gdpr menu modal nav navbar
navigation newsletter notice notification notifications overlay pagination popup promo promotion related respond replies
search share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())

LAYOUT_WORDS = frozenset("no has with without".split())


@dataclass
class Element:
    tag: str
    parent: int
    start: int
    end: int = -1
    unwanted: bool = False


@dataclass
class Page:
    """The elements of a page, each after its parent, and its text as ``(element, block, text)``."""
    elements: list[Element] = field(default_factory=list)
    texts: list[tuple[int, int, str]] = field(default_factory=list)


def _unwanted(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in UNWANTED_TAGS or (tag == "header" and not in_article):
        return True
    if not attributes or tag in ("html", "body"):
        return False
    for found in NAMED.finditer(attributes):
        for name in (found[1] or found[2] or found[3] or "").lower().split():
            parts = re.split(r"[-_]+", name)
            # ``no-sidebar`` tells of a layout, and ``content-sidebar-wrap`` holds more than a sidebar.
            if parts[0] not in LAYOUT_WORDS and not UNWANTED_NAMES.isdisjoint((name, parts[0], parts[-1])):
                return True
    return False


def parse(text: str) -> Page:
    """Read a page as browsers do where it matters here: unclosed and stray tags are allowed."""
    page, stack, block, at = Page([Element("", -1, 0, len(text))]), [0], 0, 0
    elements, texts = page.elements, page.texts

    def close(depth: int, end: int):
        while len(stack) > depth:
            elements[stack.pop()].end = end

    def innermost(tag: str, until: frozenset) -> int:
        for depth in range(len(stack) - 1, 0, -1):
            name = elements[stack[depth]].tag
            if name == tag:
                return depth
            if name in until:
                break
        return 0

    for token in TOKEN.finditer(text):
        if token.start() > at:
            texts.append((stack[-1], block, text[at:token.start()]))
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS:
            block += 1
        elif tag in SPACED:
            texts.append((stack[-1], block, " "))
        if token[2]:
            if depth := innermost(tag, frozenset()):
                close(depth, at)
            continue
        if tag in BLOCKS and (depth := innermost("p", BLOCKS - {"p"})):
            close(depth, token.start())
        if tag in CLOSED_BY_SAME and (depth := innermost(tag, frozenset(("ul", "ol", "dl", "table", "select")))):
            close(depth, token.start())
        if tag in VOID:
            continue
        in_article = any(elements[i].tag in ("article", "main") for i in stack)
        elements.append(Element(tag, stack[-1], token.start(), -1, _unwanted(tag, token[4] or "", in_article)))
        stack.append(len(elements) - 1)
    if at < len(text):
        texts.append((stack[-1], block, text[at:]))
    close(0, len(text))
    return page


def _inside(page: Page, tags: tuple[str, ...]) -> list[bool]:
    """For each element, whether it is one of ``tags`` or lies in one."""
    out = []
    for e in page.elements:
        out.append(e.tag in tags or (e.parent >= 0 and out[e.parent]))
    return out


def _wanted(page: Page) -> list[bool]:
    out = []
    for e in page.elements:
        out.append(not e.unwanted and (e.parent < 0 or out[e.parent]))
    return out


def _hash(text: str, element: Element) -> int:
    return xxhash.xxh3_64_intdigest(text[element.start:element.end].encode("utf-8", "surrogatepass")) >> 1


def subtrees(text: str, page: Page) -> dict[int, int]:
    """Hashes of the subtrees that may belong to a template, by element.

    Paragraphs and headings of an article are its text, however often they recur.
    """
    wanted, article = _wanted(page), _inside(page, ("article", "main"))
    return {i: _hash(text, e)
            for i, e in enumerate(page.elements)
            if wanted[i] and e.tag in BLOCKS and e.tag not in ("html", "body", "article", "main")
            and not (article[i] and e.tag in ("p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre"))}


def main_text(text: str, templates: set[int]) -> str:
    """The blocks of the article, or of the whole page if none is marked, one per line."""
    page = parse(text)
    if templates:
        size = [0] * len(page.elements)
        for element, _, piece in page.texts:
            size[element] += len(piece.strip())
        for i in range(len(size) - 1, 0, -1):
            size[page.elements[i].parent] += size[i]
        for i, h in subtrees(text, page).items():
            if h in templates and size[i] <= MIN_HELD * size[0]:
                page.elements[i].unwanted = True
    wanted = _wanted(page)
    for tags in (("article",), ("main",), ("",)):
        inside = _inside(page, tags)
        blocks: dict[int, list[str]] = {}
        for element, block, piece in page.texts:
            if wanted[element] and inside[element]:
                blocks.setdefault(block, []).append(piece)
        lines = [" ".join(html.unescape("".join(pieces)).split()) for pieces in blocks.values()]
        if any(lines):
            return "\n".join(filter(None, lines))
    return ""


def _hash_pages(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        hosts, articles, hashes = [], [], []
        for host, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            page = parse(text)
            own = set(subtrees(text, page).values())
            article = next((e for e in page.elements if e.tag in ("article", "main")), page.elements[0])
            hosts += [host] * len(own)
            articles += [_hash(text, article)] * len(own)
            hashes += own
        yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(articles, pa.int64()),
                                          pa.array(hashes, pa.int64())], names=["host", "article", "subtree"])


def _extract(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        texts = [main_text(text or "", set(templates or ()))
                 for text, templates in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                         names=["id", "url", "text"])


def site_templates(pages: DataFrame) -> DataFrame:
    """``host, templates``: the subtrees that recur on many of a host's pages.

    ``pages`` has ``host`` and ``html``.  A page has a limited number of subtrees, and a template
    needs a fixed share of its host's pages, so the list of a host is short however large it is.
    Pages with the same article count once, so an article does not go because it has copies.
    """
    found = pages.where("html IS NOT NULL").select("host", "html").mapInArrow(_hash_pages, "host string, article long, subtree long").distinct()
    sizes = pages.groupBy("host").agg(F.count("*").alias("pages")).where(F.col("pages") >= MIN_PAGES)
    often = found.groupBy("host", "subtree").agg(F.count("*").alias("n")).where(F.col("n") >= MIN_PAGES)
    return often.join(sizes, "host").where(F.col("n") >= MIN_SHARE * F.col("pages")).groupBy("host").agg(
        F.collect_list("subtree").alias("templates"))


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id_col, url_col, text`` of every row of ``pages``.

    Character references are decoded, white space in a block becomes one space, and blocks are
    joined by line feeds.  The text is empty for NULL or empty pages and for those without main
    text.  Pages without a host in their URL are treated as one site.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(f"`{url_col}`"), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    kind = pages.select(F.col(f"`{id_col}`")).dtypes[0][1]
    rows = pages.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{url_col}`").alias("url"), host.alias("host"),
                        F.col(f"`{html_col}`").alias("html"))
    folder = run_folder(pages.sparkSession, "templates")
    site_templates(rows).write.parquet(folder)
    templates = pages.sparkSession.read.parquet(folder)
    count = templates.agg(F.coalesce(F.sum(F.size("templates")), F.lit(0))).first()[0]
    known = F.broadcast(templates) if count <= BROADCAST_TEMPLATES else templates
    return rows.join(known, "host", "left").select("id", "url", "html", "templates").mapInArrow(
        _extract, f"id {kind}, url string, text string").select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), "text")
