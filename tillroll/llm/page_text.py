"""Main text of web pages by tag-path ratios.

A page's text falls into blocks, each under a path of tags from the root.
For every path, the text length and the punctuation per block are averaged:
paragraphs of an article share a path with much text and punctuation, menus
and notices have paths with little.  The two ratios, smoothed over
neighbouring blocks and multiplied, pick out the paths that carry content.
The innermost element that holds all of them is the article, which may have
several sections; all its blocks are kept but for parts that are never main
text, such as menus, adverts, forms and comments.

Forms, and names of classes, ids and roles, only suggest such a part: a wrapper
around the whole page may be a form or be called "has-sidebar".  So an element
that holds most of the page's content stays, unless paragraphs stand beside it,
as an article does beside a long thread of comments.

Defined results for odd rows: a null or empty page, or one without text, has
an empty text; unclosed elements and stray end tags are tolerated; a comment,
script, style or tag that never ends reaches to the end of the page.  Repeated
rows are read each; other columns do not matter; an empty table gives an empty
result.  A page is held whole, with a few objects for each of its blocks.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.sources.tables import read_table

INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NEVER_MAIN = frozenset("head nav footer aside button select menu dialog title".split())
HOLDERS = frozenset("html body div section form table tbody tr td center".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Parts of class and id names of elements that are not main text.
SIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent disqus footer masthead menu modal nav "
    "navbar navigation newsletter notice popup promo promotion related reply replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
SIDE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert".split())

#: Comments, elements without text, tags and declarations.  Each match runs to its end or that of the page, so a page is passed over once.
_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|iframe)\b.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)""",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_PUNCTUATION = re.compile(r"[.,;:!?…。，、！？]")
_WORD = re.compile(r"[a-z]+")


@dataclass
class Element:
    """A tag with its place in the page; ``path`` stands for the tags from the root down to it.

    ``side`` elements are never main text.  ``suspect`` is the nearest element,
    from this one upwards, that a name or a form suggests not to be.
    """

    tag: str
    path: int
    side: bool
    parent: Element | None
    suspect: Element | None = None
    cleared: bool = False
    seeds: int = 0
    inner: list[Element] = field(default_factory=list)

    def suspects(self) -> Iterator[Element]:
        at = self.suspect
        while at:
            yield at
            at = at.parent.suspect if at.parent else None

    def left_out(self) -> bool:
        return self.side or not all(s.cleared for s in self.suspects())

    def inside(self, other: Element) -> bool:
        at: Element | None = self
        while at and at is not other:
            at = at.parent
        return at is other

    def within(self, tags: set[str]) -> bool:
        at: Element | None = self
        while at and at.tag not in tags:
            at = at.parent
        return at is not None


@dataclass
class Block:
    holder: Element
    text: str


def _is_side(tag: str, parent: Element) -> bool:
    return parent.side or tag in NEVER_MAIN or tag == "header" and not parent.within({"article", "main"})


def _is_suspect(tag: str, attributes: str) -> bool:
    if tag == "form":
        return True
    for name, *value in _NAMES.findall(attributes):
        words = set(_WORD.findall("".join(value).lower()))
        if words & (SIDE_ROLES if name.lower() == "role" else SIDE_NAMES) and tag not in ("html", "body"):
            return True
    return False


def blocks(html: str) -> tuple[Element, list[Block]]:
    """The root element and the page's blocks of text in order."""
    root = here = Element("", 0, False, None)
    found: list[Block] = []
    parts: list[str] = []

    def close_block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            found.append(Block(here, text))

    last = 0
    for match in _TAG.finditer(html):
        parts.append(html[last : match.start()])
        last = match.end()
        tag = (match[3] or "").lower()
        if not tag or tag in INLINE:
            continue
        close_block()
        if match[2]:
            at = here
            while at.parent and at.tag != tag:
                at = at.parent
            here = at.parent or here
        elif tag not in VOID:
            if here.tag == "p" or here.tag == tag and tag in ("li", "tr", "td", "th", "dt", "dd", "option"):
                here = here.parent or root
            child = Element(tag, hash((here.path, tag)), _is_side(tag, here), here, here.suspect)
            if not child.side and _is_suspect(tag, match[4]):
                child.suspect = child
            here.inner.append(child)
            here = child
    parts.append(html[last:])
    close_block()
    return root, found


def _content_paths(found: list[Block]) -> set[int]:
    """Paths whose smoothed and multiplied ratios reach the page's mean."""
    length, marks, count = defaultdict(int), defaultdict(int), defaultdict(int)
    for block in found:
        path = block.holder.path
        length[path] += len(block.text)
        marks[path] += len(_PUNCTUATION.findall(block.text))
        count[path] += 1
    ratio = np.array([[length[b.holder.path] / count[b.holder.path], 1 + marks[b.holder.path] / count[b.holder.path]] for b in found])
    padded = np.pad(ratio, ((1, 1), (0, 0)), mode="edge")
    score = ((padded[:-2] + 2 * ratio + padded[2:]) / 4).prod(axis=1)
    fused = defaultdict(float)
    for block, value in zip(found, score):
        fused[block.holder.path] = max(fused[block.holder.path], value)
    return {path for path, value in fused.items() if value >= score.mean()}


def _clear_wrappers(found: list[Block]) -> None:
    """Clear suspects that are the article, or hold most of the page's content with no text beside them, from the outermost on."""
    if not any(b.holder.suspect for b in found):
        return
    titles = [b.holder for b in found if b.holder.tag == "h1"]
    for article in titles[0].suspects() if titles else ():
        article.cleared = article.tag in ("article", "main") and all(t.inside(article) for t in titles)
    paths = _content_paths(found)
    content = [b for b in found if b.holder.path in paths and b.holder.tag not in HEADINGS]
    held: dict[int, int] = defaultdict(int)
    for block in content:
        for suspect in block.holder.suspects():
            held[id(suspect)] += len(block.text)
    half = sum(len(b.text) for b in content) / 2
    chains = ([s for s in b.holder.suspects() if held[id(s)] > half] for b in content)
    for wrapper in reversed(max(chains, key=len, default=[])):
        titled = titles and all(t.inside(wrapper) for t in titles)
        if not titled and any(b.holder.tag == "p" and not b.holder.left_out() and not b.holder.inside(wrapper) for b in found):
            break
        wrapper.cleared = True


def main_text(html: str | None) -> str:
    """The article's blocks in page order, joined by one space."""
    root, every = blocks(html or "")
    _clear_wrappers([b for b in every if not b.holder.side])
    found = [b for b in every if not b.holder.left_out()]
    if not found:
        return ""
    content = _content_paths(found)
    headings: set[int] = set()
    for block in found:
        at: Element | None = block.holder
        while at:
            at.seeds += len(block.text) * (block.holder.path in content)
            if block.holder.tag == "h1":
                headings.add(id(at))
            at = at.parent
    article, total = root, root.seeds
    while article.tag in HOLDERS or article is root:
        inner = max(article.inner, key=lambda e: e.seeds, default=None)
        if not inner or inner.seeds < total or inner.tag not in HOLDERS | {"article", "main"} or id(article) in headings and id(inner) not in headings:
            break
        article = inner

    return " ".join(b.text for b in found if b.holder.inside(article))


@F.arrow_udf(T.StringType())
def extract_text(html: pa.Array) -> pa.Array:
    """Column of main texts of a column of pages."""
    return pa.array([main_text(page.as_py()) for page in html], pa.string())


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = read_table(spark, root, "pages").select("page_id", "url", extract_text("html").alias("text"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
