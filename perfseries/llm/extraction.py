"""Main text of web pages, told from the wrapper that the pages of a host share.

The pages of a host are aligned into a wrapper of constant texts and slots (see
`wrappers`). The article is chosen from the slots. What lies inside an article
or main element belongs to it in any case, so no text of an article is lost
because other pages have it too.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType

from perfseries.llm.storage import written
from perfseries.llm.wrappers import PARTS, constants, element, leaf, merge
from perfseries.sources.tables import read_table

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-zA-Z][a-zA-Z0-9:-]*)(?P<attrs>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?P<end>>|\Z)"
    r"|<[a-zA-Z/][^>]*(?:>|\Z)",
    re.S | re.I)
_ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Elements that never hold the article, and class names, ids and roles that mostly say the same.
OTHER_TAGS = {"nav", "header", "footer", "aside", "button", "select", "menu", "dialog", "head", "object"}
OTHER_NAMES = set("""
    ad ads advert advertisement advertising adverts ad-banner ad-container ad-slot ad-unit ad-wrapper adsbygoogle banner
    breadcrumb breadcrumbs comment comments comment-body comment-form comment-list comment-respond comments-area commentlist
    consent cookie cookies cookie-banner cookie-bar cookie-consent cookie-notice disclaimer discussion footer site-footer
    page-footer header site-header login login-form menu main-menu nav-menu nav navbar nav-links navigation main-nav
    main-navigation site-navigation post-navigation newsletter newsletter-signup notice notices pagination popup promo related
    related-articles related-posts replies share share-buttons sharing social-share sidebar side-bar widget-area signup social
    social-links sponsor sponsored subscribe toolbar""".split())
INLINE_TAGS = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
               "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}

WRAPPERS = pa.schema([("host", pa.string()), ("part", pa.int32()), ("wrapper", pa.string())])

#: Elements that do not count for the path of a text; their ends are often left out.
LIGHT_TAGS = INLINE_TAGS | {"p", "li", "td", "tr", "dd", "dt", "option", "tbody"}


def tokens(page: str) -> list[tuple[str, str]]:
    """(signature, text) of each tag and text; texts have an empty signature. Comments, scripts and the like are left out."""
    out, at = [], 0
    for m in _TOKEN.finditer(page):
        if page[at:m.start()].strip():
            out.append(("", page[at:m.start()]))
        elif m.start() > at:
            out.append(("", " "))
        at = m.end()
        if m["name"]:
            words = " ".join(x for found in _ATTRIBUTE.findall(m["attrs"]) for x in found if x) if m["attrs"] else ""
            out.append((f"{m['close']}{m['name'].lower()} {words}".rstrip(), ""))
    if page[at:].strip():
        out.append(("", page[at:]))
    return out


@lru_cache(4096)
def _kind(signature: str) -> tuple[bool, str, int, bool]:
    """Whether a tag closes, its name, how surely it starts something other than the article (0 to 2), and whether it starts the article."""
    name, _, words = signature.partition(" ")
    names = set(words.lower().split())
    other = 2 if name in OTHER_TAGS else int(name == "form" or name not in ("html", "body") and bool(names & OTHER_NAMES))
    return name.startswith("/"), name.lstrip("/"), other, name in ("article", "main") or "main" in names


class _Element:
    __slots__ = ("above", "name", "path", "other", "main", "titled", "size", "inside", "left_out")

    def __init__(self, above: _Element | None, name: str, path: int, other: int, main: bool):
        self.above, self.name, self.path, self.other, self.main = above, name, path, other, main
        self.titled, self.size = False, 0


def _settle(elements: list[_Element]) -> None:
    """Whether texts of each element are in an article or main element, and whether they are left out."""
    for x in elements:
        x.inside = x.main or x.above is not None and x.above.inside
        x.left_out = x.other > 0 or x.above is not None and x.above.left_out


def _spare_article(elements: list[_Element]) -> None:
    """A class name does not rule out an element that holds the article.

    Elements with more than half of the page's text are spared from the outermost
    on, until an article is free: a main element with that much text or, without
    one, any title or main element.
    """
    for x in reversed(elements):
        if x.above:
            x.above.size += x.size
    large = {x for x in elements if 2 * x.size > elements[0].size}
    # How many large elements must be spared to free each element; None if that does not free it.
    needed: dict[_Element | None, int | None] = {None: 0}
    for x in elements:
        n = needed[x.above]
        needed[x] = n if n is None or not x.other else n + 1 if x.other == 1 and x in large else None
    articles = [x for x in large if x.main and needed[x] is not None] or [x for x in elements if x.titled or x.main and x.size]
    enough = min((needed[x] for x in articles if needed[x] is not None), default=len(elements))
    for x in large:
        if x.other == 1 and needed[x] is not None and needed[x] <= enough:
            x.other = 0


def page_lines(page: str) -> list[tuple[int, str, bool, _Element]]:
    """`key, text, inside, element` of each block of text outside elements with another purpose.

    References are decoded and white space is joined. `key` stands for the path
    (upper half) and the text (lower half); `inside` tells that the block lies in
    an article or main element.
    """
    here = _Element(None, "", 0, 0, False)
    elements, names, parts = [here], Counter(), []
    for signature, text in tokens(page):
        if not signature:
            here.size += len(text.strip())
            parts.append((here, text))
            continue
        closes, name, other, main = _kind(signature)
        if name not in INLINE_TAGS:
            parts.append((here, None))
        elif name == "br":
            parts.append((here, " "))
        if name == "h1":
            here.titled = True
        if closes:
            while names[name]:
                last, here = here.name, here.above
                names[last] -= 1
                if last == name:
                    break
        elif name not in VOID_TAGS and (other or main or name not in LIGHT_TAGS):
            here = _Element(here, name, here.path if name in LIGHT_TAGS else crc32(name.encode(), here.path) >> 1, other, main)
            elements.append(here)
            names[name] += 1
    if any(x.other == 1 for x in elements):
        _spare_article(elements)
    _settle(elements)
    lines, line = [], []
    for at, text in [*parts, (here, None)]:
        if text is not None:
            if not at.left_out:
                line.append(text)
        elif line:
            joined = " ".join(html.unescape("".join(line)).split())
            if joined:
                lines.append((at.path << 32 | crc32(joined.encode()), joined, at.inside, at))
            line = []
    return lines


def main_text(page: str | None, template: list[int] | None) -> str:
    """The article's text of one page, one line per block, given the keys of its host's constant texts."""
    lines = page_lines(page or "")
    chosen = [text for _, text, inside, _ in lines if inside]
    if not chosen:
        known = set(template or ())
        chosen = [text for key, text, _, _ in lines if key not in known]
    return "\n".join(chosen or [text for _, text, _, _ in lines])


def page_host(url: str = "url") -> Column:
    """The host part of an address in lower case; empty when there is none."""
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^\w+://([^/?#:]*)", 1))


def page_wrapper(page: str) -> list:
    """A page as the wrapper of itself: the elements that hold text, and its texts."""
    root, nodes = element(""), {}
    for key, _, inside, at in page_lines(page):
        above = []
        while at.above and at not in nodes:
            above.append(at)
            at = at.above
        holder = nodes.get(at, root)
        for x in reversed(above):
            nodes[x] = element(x.name)
            holder[PARTS].append(nodes[x])
            holder = nodes[x]
        holder[PARTS].append(leaf(key & 0xFFFFFFFF, None if inside else key))
    return root


def infer_wrappers(pages: DataFrame, groups: int = 200) -> DataFrame:
    """`host, wrapper` of each host, from all its pages (`url, html`).

    Each task aligns its own pages. The wrappers of a host are then merged in
    groups, and those of the groups once more, so a host may have any share of
    the pages.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, seen = {}, set()
        for batch in batches:
            for host, page in zip(batch.column(0).to_pylist(), batch.column(1)):
                fresh = page_wrapper(page.as_py() or "")
                content = hash((host, str(fresh)))
                if content in seen:  # the same page, saved again
                    continue
                seen.add(content)
                if host in found:
                    merge(found[host], fresh)
                else:
                    found[host] = fresh
        part = TaskContext.get().partitionId()
        for host, wrapper in found.items():
            yield pa.RecordBatch.from_pydict({"host": [host], "part": [part], "wrapper": [json.dumps(wrapper)]}, WRAPPERS)

    def combine(frame: pd.DataFrame) -> pd.DataFrame:
        first, *others = map(json.loads, frame.sort_values(["part", "wrapper"]).wrapper)
        for other in others:
            merge(first, other)
        return pd.DataFrame({"host": frame.host.iloc[:1], "part": frame.part.iloc[:1], "wrapper": json.dumps(first)})

    schema = "host string, part int, wrapper string"
    aligned = pages.select(page_host().alias("host"), "html").mapInArrow(align, schema)
    grouped = aligned.groupBy("host", F.pmod("part", F.lit(groups))).applyInPandas(lambda _, frame: combine(frame), schema)
    return grouped.groupBy("host").applyInPandas(combine, schema).select("host", "wrapper")


def learn_templates(pages: DataFrame, least: int = 3) -> DataFrame:
    """`host, template`: keys of the texts that are constant in each host's wrapper, on `least` different pages or more."""
    @F.arrow_udf(ArrayType(LongType()))
    def keys(wrappers: pa.Array) -> pa.Array:
        return pa.array([constants(json.loads(w), least) for w in wrappers.to_pylist()], pa.list_(pa.int64()))
    return infer_wrappers(pages).select("host", keys("wrapper").alias("template"))


@F.arrow_udf(StringType())
def extract_text(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """`main_text` of whole pages, given their html and their host's template."""
    for pages, templates in batches:
        yield pa.array([main_text(page.as_py(), t.as_py()) for page, t in zip(pages, templates)], pa.string())


def page_texts(spark, root: str) -> DataFrame:
    """The article of every page: `page_id, url, text, n_chars`. Null html gives an empty text."""
    return extract_pages(read_table(spark, root, "pages"))


def extract_pages(pages: DataFrame) -> DataFrame:
    """`page_id, url, text, n_chars` of each row of `page_id, url, html`."""
    pages = pages.select("page_id", "url", "html")
    # Read back from files, the templates have a known size: Spark broadcasts them while they
    # are small, which spares the pages a shuffle, and joins by shuffle beyond that.
    templates = written(learn_templates(pages), "templates")
    joined = pages.withColumn("host", page_host()).join(templates, "host", "left")
    return (joined.select("page_id", "url", extract_text("html", "template").alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))
