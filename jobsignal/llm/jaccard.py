"""Link texts whose sets of word shingles overlap, through an R-tree of count vectors.

Every document is a set of hashed shingles. The hash range is cut into ``GROUPS``
groups; a document's point holds how many of its shingles fall into each. Two sets
share at most the sum of their points' coordinate minima, so a box of an R-tree whose
bound is too low for the wanted similarity is skipped whole, and surviving pairs are
compared shingle by shingle.

One tree over a large corpus would compare everything with everything of its size, so
its root is spread over the cluster: the least shingles of a few groups name a cell,
and similar sets share a cell in at least one of ``GROUPS / ROOT`` ways (a pair at 0.75
misses all of them with a chance of about one in 10^8). Small sets take their least
shingles as cells, which misses none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsignal.llm.cells import cell_rows, search_cells, search_groups, shared_cells
from jobsignal.llm.components import components
from jobsignal.llm.filters import BitFilter, without_ids
from jobsignal.llm.store import Scratch
from jobsignal.llm.words import LOWER, MIX, chunks, mixed, split_words

GROUPS, ROOT = 192, 4
#: Sets up to this size are found by their least shingles alone.
SMALL = 8
#: Points that one task holds of a cell, at most twice; larger cells are cut into blocks.
CELL_BLOCK = 2048
LEAF = 32

BOUNDS = np.array([((g << 64) + GROUPS - 1) // GROUPS for g in range(1, GROUPS)], np.uint64)
SIGNATURE = "doc_id long, n_shingles long, digest binary, cells binary, point binary"


def shingle_sets(data: np.ndarray, rows: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each row. A row with fewer words than
    ``width`` is one shingle, a row without words none."""
    words = split_words(LOWER[data], rows)
    h = words.hashes()
    rolled = np.zeros(max(0, len(h) - width + 1), np.uint64)
    for k in range(width):
        rolled = rolled * MIX + h[k : len(h) - width + 1 + k]
    rolled = mixed(rolled)
    for i, j in zip(words.row_start[:-1].tolist(), words.row_start[1:].tolist(), strict=True):
        if j - i >= width:
            yield np.unique(rolled[i : j - width + 1])
        elif j > i:
            yield np.array([xxhash.xxh3_64_intdigest(h[i:j].tobytes())], np.uint64)
        else:
            yield np.zeros(0, np.uint64)


def prefix_size(n: int, percent: int) -> int:
    """Two sets of the wanted similarity share one of their so many least members."""
    return n - -(-n * percent // 100) + 1


def signature(s: np.ndarray, percent: int) -> tuple[bytes, bytes, bytes]:
    """Digest of the set, the cells it lies in, and its point."""
    at = np.concatenate([[0], np.searchsorted(s, BOUNDS), [len(s)]])
    count = np.diff(at)
    cells = []
    if len(s) > SMALL:
        least = np.where(count > 0, s[np.minimum(at[:-1], len(s) - 1)], 0).astype(np.uint64).reshape(-1, ROOT)
        key = np.arange(1, len(least) + 1, dtype=np.uint64)
        for k in range(ROOT):
            key = mixed(key * MIX + least[:, k])
        cells.append(key[least.any(1)])
    if len(s) * percent <= SMALL * 100:
        cells.append(mixed(s[: prefix_size(len(s), percent)] + np.uint64(1)))
    return xxhash.xxh3_128_digest(s.tobytes()), np.concatenate(cells).astype("<u8").tobytes(), count.astype("<u4").tobytes()


def signatures(docs: DataFrame, width: int, percent: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i, j, data, rows in chunks(b.column(1)):
                sets = list(shingle_sets(data, rows, width))
                signed = [signature(s, percent) if len(s) else (None, None, None) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).slice(i, j - i), pa.array([len(s) for s in sets], pa.int64()), *(pa.array(c, pa.binary()) for c in zip(*signed, strict=True))],
                    names=["doc_id", "n_shingles", "digest", "cells", "point"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(sign, SIGNATURE)


def may_match(p: np.ndarray, q: np.ndarray, m: np.ndarray, n: np.ndarray, percent: int) -> np.ndarray:
    """Whether points p and q of sets with m and n members allow the wanted similarity.

    Overlap o and sizes m, n are similar enough if 100 o >= percent (m + n - o).
    """
    return np.minimum(p, q).sum(1, dtype=np.int64) * (100 + percent) >= percent * (m + n)


def highest_similarity(mine: tuple, its: tuple, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The similarity that points or boxes x of one level and y of another allow at most."""
    out = np.zeros(len(x))
    for i in range(0, len(x), 8192):
        a, b = x[i : i + 8192], y[i : i + 8192]
        both = np.minimum(mine[0][a], its[0][b]).sum(1, dtype=np.int64)
        out[i : i + 8192] = both / (mine[1][a] + its[1][b] - both)
    return out


class Tree:
    """R-tree of points, packed bottom-up: each level's boxes hold the coordinate maxima
    and the least set size of ``LEAF`` boxes of the level below."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.levels = [(points, sizes)]
        while len(self.levels[-1][0]) > LEAF:
            p, n = self.levels[-1]
            heads = np.arange(0, len(p), LEAF)
            self.levels.append((np.maximum.reduceat(p, heads), np.minimum.reduceat(n, heads)))

    def pairs(self, other: Tree, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Index pairs of points whose overlap bound allows the wanted similarity."""
        top = max(len(self.levels), len(other.levels))
        mine, its = (t.levels + [t.levels[-1]] * (top - len(t.levels)) for t in (self, other))
        a, b = (x.ravel() for x in np.indices((len(mine[-1][0]), len(its[-1][0]))))
        for level in range(top - 1, -1, -1):
            (p, m), (q, n) = mine[level], its[level]
            keep = np.zeros(len(a), bool)
            for i in range(0, len(a), 8192):
                x, y = a[i : i + 8192], b[i : i + 8192]
                keep[i : i + 8192] = may_match(p[x], q[y], m[x], n[y], percent)
            a, b = a[keep], b[keep]
            if level:
                a, b = self._below(a, b, level, mine, its)
        return a, b

    def nearest_ahead(self, percent: int) -> np.ndarray:
        """For every point the one before it whose bound on the similarity is highest, -1
        if no bound reaches the wanted one. Each point opens the boxes with the highest
        bound first and stops when no other box can hold a better one."""
        points, boxes = self.levels[0], self.levels[1] if len(self.levels) > 1 else None
        count = len(points[0])
        best, at = np.full(count, percent / 100), np.full(count, -1)
        x, box = np.nonzero(np.arange(0, count, LEAF) < np.arange(count)[:, None])
        reach = highest_similarity(points, boxes, x, box) if boxes else np.ones(len(x))
        order = np.lexsort((-reach, x))
        x, box, reach = x[order], box[order], reach[order]
        turn = np.arange(len(x)) - np.searchsorted(x, x)
        for k in range(int(turn.max(initial=-1)) + 1):
            opened = np.flatnonzero(turn == k)
            opened = opened[(reach[opened] > best[x[opened]]) | ((at[x[opened]] < 0) & (reach[opened] >= best[x[opened]]))]
            if not len(opened):
                break
            one = x[opened]
            inside = box[opened, None] * LEAF + np.arange(LEAF)
            row, column = np.nonzero(inside < one[:, None])
            found = np.full(inside.shape, -1.0)
            found[row, column] = highest_similarity(points, points, one[row], inside[row, column])
            top = found.argmax(1)
            value = found[np.arange(len(one)), top]
            better = (value > best[one]) | ((at[one] < 0) & (value >= best[one]))
            best[one[better]], at[one[better]] = value[better], inside[better, top[better]]
        return at

    @staticmethod
    def _below(a: np.ndarray, b: np.ndarray, level: int, mine: list, its: list) -> tuple[np.ndarray, np.ndarray]:
        """Children of the surviving box pairs; a tree that is shallower waits."""
        for side, levels in enumerate((mine, its)):
            if levels[level] is levels[level - 1]:
                continue
            one = b if side else a
            first = one * LEAF
            size = np.minimum(len(levels[level - 1][0]) - first, LEAF)
            ends = np.cumsum(size)
            child = np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(first - (ends - size), size)
            a, b = (np.repeat(a, size), child) if side else (child, np.repeat(b, size))
        return a, b


def first_shared(cells: pa.Array, x: np.ndarray, y: np.ndarray, cell: int) -> np.ndarray:
    """Whether ``cell`` is the least cell that rows x and y share, for each pair."""
    out = np.zeros(len(x), bool)
    own = {i: np.frombuffer(cells[i].as_buffer(), "<i8") for i in np.union1d(x, y).tolist()}
    for k, (i, j) in enumerate(zip(x.tolist(), y.tolist(), strict=True)):
        out[k] = np.intersect1d(own[i], own[j])[0] == cell
    return out


def cell_candidates(members: DataFrame, percent: int) -> DataFrame:
    """Pairs a < b of nodes in one cell and different components that the tree lets
    through, each from the first cell that both lie in. ``members``: cell, in_cell,
    node, component, n_shingles, cells, point."""

    def search(rows: pa.Table, left: int) -> Iterator[pa.RecordBatch]:
        part, node, size = (rows[k].to_numpy() for k in ("component", "node", "n_shingles"))
        if part.min() == part.max():
            return
        point = np.stack([np.frombuffer(x.as_buffer(), "<u4") for x in rows["point"].chunk(0)])
        sides = []
        for at in (np.arange(left), np.arange(left, len(rows)) if left < len(rows) else np.arange(left)):
            at = at[np.lexsort((size[at], part[at]))]  # members of a component fill the same boxes
            sides.append((at, Tree(point[at], size[at])))
        (x, a), (y, b) = sides
        i, j = a.pairs(b, percent)
        x, y = x[i], y[j]
        keep = (part[x] != part[y]) & ((node[x] < node[y]) | (left < len(rows)))
        keep[keep] = first_shared(rows["cells"].chunk(0), x[keep], y[keep], rows["cell"][0].as_py())
        x, y = node[x[keep]], node[y[keep]]
        if len(x):
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y))], names=["a", "b"])

    return search_cells(members, CELL_BLOCK, search, "a long, b long")


def both_sides(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with the other columns of ``rows`` (node, ...) for each side, named
    ..._a and ..._b."""
    for side in ("a", "b"):
        named = [F.col(c).alias(f"{c}_{side}") for c in rows.columns if c != "node"]
        pairs = pairs.join(rows.select(F.col("node").alias(side), *named), side)
    return pairs


def similar(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose shingle sets are similar enough, compared in full.
    ``texts``: node, text."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 256):
                b = batch.slice(k, 256)
                keep = []
                sides = [(s for _, _, data, rows in chunks(b.column(c)) for s in shingle_sets(data, rows, width)) for c in ("text_a", "text_b")]
                for s, t in zip(*sides, strict=True):
                    both = len(np.intersect1d(s, t, assume_unique=True))
                    keep.append(100 * both >= percent * (len(s) + len(t) - both))
                yield b.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both_sides(pairs, texts).select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def neighbourhoods(members: DataFrame) -> DataFrame:
    """Deal the nodes out for their first search: node, centre. The text that a group of
    near copies derives from shares the most cells with them, so every cell puts its most
    shared node forward, and a node joins the one that most of its cells put forward."""
    shared = members.groupBy("node").agg(F.sum("in_cell").alias("shared"))
    ranked = members.join(shared, "node")
    top = ranked.groupBy("cell").agg(F.max(F.struct("shared", "node")).alias("top")).select("cell", F.col("top.node").alias("centre"))
    votes = members.join(top, "cell").where("node <> centre").groupBy("node", "centre").count()
    return votes.groupBy("node").agg(F.expr("max_by(centre, struct(count, -centre))").alias("centre"))


def nearest_neighbours(near: DataFrame, points: DataFrame, percent: int) -> DataFrame:
    """For each node the neighbour that the tree of its neighbourhood finds nearest: a, b.

    ``near``: node, centre; ``points``: node, n_shingles, point. A large neighbourhood is
    cut into blocks that all hold its centre. A node looks only among those listed before
    it, the centre first, so that links lead to the centre and never in a circle.
    """
    blocks = near.groupBy("centre").agg(F.ceil(F.count("*") / CELL_BLOCK).cast("int").alias("blocks"))
    dealt = near.join(blocks, "centre").select("centre", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block"), "node")
    centres = blocks.select("centre", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.col("centre").alias("node"))
    rows = dealt.union(centres).join(points, "node").select("centre", "block", "node", "n_shingles", "point")

    def search(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        node, size = rows["node"].to_numpy(), rows["n_shingles"].to_numpy()
        order = np.lexsort((node, size, node != rows["centre"][0].as_py()))
        point = np.stack([np.frombuffer(x.as_buffer(), "<u4") for x in rows["point"].chunk(0)])
        at = Tree(point[order], size[order]).nearest_ahead(percent)
        a, b = node[order[at >= 0]], node[order[at[at >= 0]]]
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    # a node whose doc_id is repeated has several points
    return search_groups(rows, ["centre", "block"], search, "a long, b long").where("a <> b").distinct()


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 75, scratch: Scratch | None = None) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id.

    Words are runs of non-space characters with A-Z in lower case; a document is the
    set of its ``width``-word shingles. Documents link when their sets overlap by at
    least ``percent`` % of their union; component_id is the smallest doc_id that links
    reach. Null, empty and blank texts link with nothing. Rows with equal doc_id count
    as one document. A row with a null doc_id is returned with a null component_id.

    Equal sets are one node from the start. In the first round, a tree for each
    neighbourhood finds the nearest point of every node, so that a large group of near
    copies is joined by as many comparisons as it has members. In the second, trees find
    all possible pairs in the cells that still hold several components.
    """
    scratch = scratch or Scratch(docs.sparkSession)
    sets = scratch.write(signatures(docs, width, percent), "sets")
    nodes = sets.where("doc_id is not null and n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("node"))
    nodes = scratch.write(nodes, "nodes")
    points = nodes.join(sets.select("digest", F.col("doc_id").alias("node"), "n_shingles", "cells", "point"), ["digest", "node"])
    cells = scratch.write(cell_rows(points), "cells")
    members = scratch.write(cells.join(shared_cells(cells), "cell").drop("least"), "members")
    scratch.drop("cells")

    wanted = BitFilter(members.select(F.xxhash64("node")))
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), F.col("text").cast("string")).where("node is not null").where(wanted.test(F.xxhash64("node")))
    texts = scratch.write(texts, "texts")

    near = scratch.write(neighbourhoods(members), "neighbourhoods")
    first = nearest_neighbours(near, points.select("node", "n_shingles", "point"), percent)
    links = scratch.write(similar(first, texts, width, percent), "links")
    joined = components(links, scratch, "joined")

    placed = members.join(joined.withColumnRenamed("id", "node"), "node", "left").select("cell", "node", "in_cell", F.coalesce("component", "node").alias("component"))
    mixed_cells = placed.groupBy("cell").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y").select("cell")
    open_members = placed.join(mixed_cells, "cell").join(points.select("node", "n_shingles", "cells", "point"), "node")
    more = similar(cell_candidates(open_members, percent), texts, width, percent)
    joined = components(links.union(more), scratch, "components")

    place = nodes.join(joined.withColumnRenamed("id", "node"), "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    return sets.select("doc_id", "n_shingles", "digest").join(place, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 75, scratch: Scratch | None = None) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the least
    doc_id; of rows that repeat a doc_id, one stays. Rows with a null doc_id all stay."""
    scratch = scratch or Scratch(docs.sparkSession)
    found = scratch.write(near_duplicates(docs, width, percent, scratch).where("doc_id is not null"), "groups")
    kept = without_ids(docs, found.where("doc_id <> component_id").select("doc_id").distinct(), "doc_id")
    repeated = scratch.write(found.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])
    return without_ids(kept, repeated, "doc_id").select(docs.columns).union(once)
