"""The main text of web pages, by what the pages of a host have in common.

The trees of a host's pages are aligned with the host's commonest tree. A text that most
pages have at the same place is part of the template; what varies there is content. Menus,
adverts and footers often vary too, so elements that name themselves as such are left out.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsignal.llm.html_tree import Node, Page, folded, parse
from jobsignal.llm.store import Scratch

#: A text is template if it is on so many pages of its host, and on this share of them.
LEAST_PAGES, SHARE = 5, 0.8
#: Bytes of wrappers that are sent to all tasks; more are joined by a shuffle.
MOST_SENT = 64 << 20

Tree = list | str


def host(url: Column) -> Column:
    """The host of an address in lower case; empty if it has none."""
    return F.coalesce(F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit(""))


def tree_size(tree: Tree) -> int:
    return 1 if tree == "#" else 1 + sum(map(tree_size, tree[1:]))


def matched(a: Tree, b: Tree, i: int = 0, j: int = 0) -> list[tuple[int, int]]:
    """Simple tree matching: the largest set of node pairs with equal labels that keeps
    parents and the order of kids. Nodes are numbered from ``i`` and ``j``, kids after parents."""
    if a == "#" or b == "#" or a[0] != b[0]:
        return [(i, j)] if a == b == "#" else []
    starts = [np.cumsum([at + 1, *map(tree_size, t[1:])]).tolist() for at, t in ((i, a), (j, b))]
    before = [(0, None)] * len(b)
    for x, kid in enumerate(a[1:]):
        now = [(0, None)]
        for y, other in enumerate(b[1:]):
            pairs = matched(kid, other, starts[0][x], starts[1][y])
            both = (before[y][0] + len(pairs), (before[y][1], pairs)) if pairs else (0, None)
            now.append(max(before[y + 1], now[y], both, key=lambda c: c[0]))
        before = now
    out, chain = [(i, j)], before[-1][1]
    while chain:
        chain, pairs = chain
        out += pairs
    return out


@lru_cache(maxsize=4096)
def aligned_places(shape: str, reference: str) -> dict[int, int]:
    """The places of a page's tree that the reference has too."""
    return dict(matched(json.loads(shape), json.loads(reference)))


def text_hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) - (1 << 63)


def content(page: Page, template: set[int]) -> list[str]:
    """Texts outside the template, in page order: no side elements, no lists of links, and if most
    text lies in an article or main element, only what lies there."""
    inside, outside = [], []

    def walk(node: Node, in_main: bool) -> None:
        if node.side and not node.holds_main:
            return
        in_main = in_main or node.main
        own = [k for k in node.kids if isinstance(k, int) and k not in template]
        (inside if in_main else outside).extend(own)
        for kid in node.kids:
            if not isinstance(kid, int) and (in_main or not is_menu(page, kid)):
                walk(kid, in_main)

    walk(page.root, False)
    size = [sum(len(page.texts[k]) for k in part) for part in (inside, outside)]
    return [page.texts[k] for k in (sorted(inside) if size[0] and size[0] >= size[1] else sorted(inside + outside))]


def is_menu(page: Page, node: Node) -> bool:
    """A list or table of which nearly all text is links."""
    if node.tag not in ("ul", "ol", "dl", "table", "menu"):
        return False
    held, stack = [], [node]
    while stack:
        for kid in stack.pop().kids:
            (held if isinstance(kid, int) else stack).append(kid)
    return len(held) > 1 and sum(page.linked[k] for k in held) > 0.8 * sum(len(page.texts[k]) for k in held)


def outlines(pages: DataFrame) -> DataFrame:
    """Of each page of ``pages`` (host, html): host, shape, story (its longest text, hashed) and
    its texts, hashed, with their places."""

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for site, html in zip(b.column(0).to_pylist(), b.column(1), strict=True):
                page = parse(html.as_py())
                shape, places = folded(page.root)
                texts = [text_hash(t) for t in page.texts]
                story = max(range(len(texts)), key=lambda k: len(page.texts[k]), default=None)
                at = [(p, texts[k]) for p, held in enumerate(places) for k in held]
                rows.append((site, shape, None if story is None else texts[story], [p for p, _ in at], [t for _, t in at]))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), OUTLINE.types, strict=True)], schema=OUTLINE)

    return pages.select("host", "html").mapInArrow(outline, "host string, shape string, story long, places array<int>, texts array<long>")


OUTLINE = pa.schema([("host", pa.string()), ("shape", pa.string()), ("story", pa.int64()), ("places", pa.list_(pa.int32())), ("texts", pa.list_(pa.int64()))])


def learn_wrappers(pages: DataFrame, scratch: Scratch) -> DataFrame:
    """One row per host of ``pages`` (host, html) that has a template: host, reference (the commonest
    tree of its pages) and the template's texts, hashed, with their places in it.

    Pages with the same longest text count as one, so copies of a story don't make it a
    template. Every page counts, and no task holds a host's pages at once.
    """
    seen = scratch.write(outlines(pages.where("host <> '' and html is not null")), "outlines")
    shapes = seen.groupBy("host", "shape").count()
    best = shapes.groupBy("host").agg(F.max(F.struct("count", "shape")).alias("best")).select("host", F.col("best.shape").alias("reference"))

    @F.udf("map<int,int>")
    def align(shape: str, reference: str) -> dict[int, int]:
        return aligned_places(shape, reference)

    forms = scratch.write(shapes.join(best, "host").select("host", "shape", "reference", align("shape", "reference").alias("aligned")), "forms")
    texts = seen.join(forms, ["host", "shape"]).select("host", "story", "aligned", F.inline(F.arrays_zip("places", "texts")))
    texts = texts.select("host", "story", F.try_element_at("aligned", "places").alias("place"), F.col("texts").alias("text")).where("place is not null")
    found = texts.groupBy("host", "place", "text").agg(F.countDistinct("story").alias("n")).where(F.col("n") >= LEAST_PAGES)
    stories = seen.groupBy("host").agg(F.countDistinct("story").alias("stories"))
    template = found.join(stories, "host").where(F.col("n") >= SHARE * F.col("stories"))
    return template.groupBy("host").agg(F.collect_list("place").alias("places"), F.collect_list("text").alias("texts")).join(best, "host")


def main_text(pages: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """``pages`` (url, html) with the article of each page in text and its code points in n_chars.

    Character references are decoded, white space inside a block is one space, and blocks
    are lines. A page without content, or whose html is null or empty, has an empty text. Pages without
    a host are read without a template. Repeated rows stay, as do other columns; text and
    n_chars replace columns of these names.
    """
    scratch = scratch or Scratch(pages.sparkSession)
    sites = pages.withColumn("_host", host(F.col("url")))
    wrappers = scratch.write(learn_wrappers(sites.select(F.col("_host").alias("host"), "html"), scratch), "wrappers")
    size = wrappers.agg(F.coalesce(F.sum(F.length("reference") + 12 * F.size("places")), F.lit(0))).first()[0]
    wrappers = wrappers.select(F.col("host").alias("_host"), F.struct("reference", "places", "texts").alias("_wrapper"))

    @F.arrow_udf("string")
    def extract(html: pa.Array, wrapper: pa.Array) -> pa.Array:
        out = []
        for source, own in zip(html, wrapper, strict=True):
            page, template = parse(source.as_py() or ""), set()
            if own.is_valid:
                own = own.as_py()
                known = set(zip(own["places"], own["texts"], strict=True))
                shape, places = folded(page.root)
                to = aligned_places(shape, own["reference"])
                template = {k for p, held in enumerate(places) for k in held if (to.get(p), text_hash(page.texts[k])) in known}
            out.append("\n".join(content(page, template)))
        return pa.array(out, pa.string())

    both = sites.join(F.broadcast(wrappers) if size <= MOST_SENT else wrappers, "_host", "left")
    kept = [c for c in pages.columns if c not in ("text", "n_chars")]
    return both.withColumn("text", extract("html", "_wrapper")).select(*kept, "text", F.length("text").cast("long").alias("n_chars"))
