"""Documents that contain benchmark items, by greedy string tiling.

A document and an item are compared word by word: the longest runs that both have are
marked as tiles, again and again, none overlapping another. Tiles may lie in any order,
so a passage whose sentences were moved still counts. A document leaks an item when its
tiles cover enough of the item's words.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsignal.llm.filters import BitFilter
from jobsignal.llm.store import Scratch
from jobsignal.llm.words import MIX, chunks, mixed, split_words

#: Punctuation separates words like white space, so it can't hide a passage.
PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 32

#: Items that one copy of a document is compared with.
ITEM_BLOCK = 1000

BACK = np.uint64(pow(int(MIX), -1, 1 << 64))


def text_words(column: pa.Array) -> Iterator[np.ndarray]:
    """Word hashes of each text; the text is in lower case already."""
    for _, _, data, rows in chunks(column):
        words = split_words(PLAIN[data], rows)
        h = words.hashes()
        for i, j in zip(words.row_start[:-1].tolist(), words.row_start[1:].tolist(), strict=True):
            yield h[i:j]


def rolling(words: np.ndarray, size: int) -> np.ndarray:
    """Karp-Rabin hash of every window of ``size`` words: running sums of words times
    rising powers, brought back to the first power."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    up, down = (np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(words) - 1, x)]), dtype=np.uint64) for x in (MIX, BACK))
    total = np.concatenate([[np.uint64(0)], np.cumsum(words * up, dtype=np.uint64)])
    return mixed((total[size:] - total[:-size]) * down[: len(words) - size + 1])


def tiled_words(doc: np.ndarray, item: np.ndarray, least: int) -> int:
    """Words of ``item`` under tiles of at least ``least`` words that ``doc`` has too.

    The longest match is always marked next. Matches are looked up by the hashes of windows that
    halve from round to round; what an earlier tile leaves of a match waits in line by its own length.
    """
    free = [np.ones(len(doc), bool), np.ones(len(item), bool)]
    size = max(least, len(item) // 2)
    while True:
        left, right = (np.flatnonzero(np.convolve(f, np.ones(size, np.int64), "valid") == size) if len(f) >= size else np.zeros(0, np.int64) for f in free)
        a, b = (window_hashes(x, at, size) for x, at in ((doc, left), (item, right)))
        order = np.argsort(b, kind="stable")
        low, high = np.searchsorted(b[order], a, "left"), np.searchsorted(b[order], a, "right")
        found = []
        last, reached = -1, set()
        for k in np.flatnonzero(high > low).tolist():
            i, starts = int(left[k]), right[order[low[k] : high[k]]].tolist()
            for j in starts:
                if last != i - 1 or j - 1 not in reached:
                    n = size
                    while i + n < len(doc) and j + n < len(item) and doc[i + n] == item[j + n] and free[0][i + n] and free[1][j + n]:
                        n += 1
                    found.append((-n, i, j))
            last, reached = i, set(starts)
        heapq.heapify(found)
        while found:
            n, i, j = heapq.heappop(found)
            left_over = free[0][i : i - n] & free[1][j : j - n]
            if left_over.all():
                free[0][i : i - n] = free[1][j : j - n] = False
                continue
            ends = np.flatnonzero(np.diff(np.concatenate([[False], left_over, [False]])))
            for low_k, high_k in ends.reshape(-1, 2).tolist():
                if high_k - low_k >= size:
                    heapq.heappush(found, (low_k - high_k, i + low_k, j + low_k))
        if size == least:
            return int((~free[1]).sum())
        size = max(least, size // 2)


def window_hashes(words: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    return rolling(words, size)[at] if len(at) else np.zeros(0, np.uint64)


def suspects(docs: DataFrame, seeds: BitFilter, least: int) -> DataFrame:
    """Documents with a run of ``least`` words that may be in the benchmark: doc_id, text
    and the hashes of those runs."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = []
            for words in text_words(b.column(1)):
                own = rolling(words, least)
                found.append(np.unique(own[seeds.holds(own)]).view(np.int64))
            keep = [i for i, x in enumerate(found) if len(x)]
            if keep:
                rows = b.take(pa.array(keep))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array([found[i] for i in keep], pa.list_(pa.int64()))], names=["doc_id", "text", "seeds"])

    return docs.mapInArrow(look, "doc_id long, text string, seeds array<long>")


def candidates(held: DataFrame, index: DataFrame, least: int, percent: int) -> DataFrame:
    """Documents and items that may leak: row, item_id. ``held``: row, seed; ``index``:
    item_id, n_words, seed, times.

    Every place of a shared seed in an item covers ``least`` words at most, so a leak takes
    a number of places. Fewer than that can't make one: so many of an item's seeds, those
    in the most documents, are left out, and phrases that everyone uses pair nothing.
    """
    known = index.join(held.groupBy("seed").agg(F.count("*").alias("holders")), "seed")
    commonest = Window.partitionBy("item_id", "n_words").orderBy(F.desc("holders"), "seed").rowsBetween(Window.unboundedPreceding, 0)
    telling = known.withColumn("places", F.sum("times").over(commonest)).where(F.col("places") * least * 100 >= F.col("n_words") * percent)
    return held.join(telling.select("seed", "item_id"), "seed").select("row", "item_id").distinct()


def compare(held: DataFrame, pairs: DataFrame, items: DataFrame, least: int, percent: int) -> DataFrame:
    """Tile each document with its items: doc_id, item_id, coverage. A document travels once
    for every ``ITEM_BLOCK`` items, ahead of them. ``held``: row, doc_id, text; ``pairs``:
    row, item_id; ``items``: item_id, item."""
    blocks = pairs.groupBy("row").agg(F.ceil(F.count("*") / ITEM_BLOCK).cast("int").alias("blocks"))
    heads = held.join(blocks, "row").select("row", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(None).cast("long").alias("item_id"), "doc_id", "text")
    block = F.pmod(F.xxhash64("item_id"), "blocks").cast("int").alias("block")
    asked = pairs.join(blocks, "row").join(items, "item_id").select("row", block, "item_id", F.lit(None).cast("long"), "item")

    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc, doc_id, seeds = np.zeros(0, np.uint64), None, np.zeros(0, np.uint64)
        for b in batches:
            found = []
            for item_id, own_id, words in zip(b.column(2).to_pylist(), b.column(3).to_pylist(), text_words(b.column(4)), strict=True):
                if item_id is None:
                    doc, doc_id, seeds = words.copy(), own_id, np.unique(rolling(words, least))
                elif np.isin(rolling(words, least), seeds).sum() * least * 100 >= len(words) * percent:
                    found.append((doc_id, item_id, tiled_words(doc, words, least) / len(words)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], names=["doc_id", "item_id", "coverage"])

    order = ["row", "block", "item_id"]  # a document has no item_id and comes first
    return heads.union(asked).repartition("row", "block").sortWithinPartitions(*order).mapInArrow(tile, "doc_id long, item_id long, coverage double")


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, least: int = 5, percent: int = 75, scratch: Scratch | None = None) -> DataFrame:
    """Leaked items per document of ``docs`` (doc_id, text): doc_id, item_id (the item of
    ``benchmark`` (item_id, text) with the largest coverage, then the least id), coverage
    and n_items (items leaked). Documents without a leak are left out.

    Tiles have ``least`` words or more and cover at least ``percent`` % of an item's
    words. Letter case and punctuation don't matter. Items with fewer than ``least``
    words, null texts and null ids can't leak. Rows with equal doc_id count together.
    """
    scratch = scratch or Scratch(docs.sparkSession)

    def seed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            words = list(text_words(b.column(1)))
            runs = [np.unique(rolling(w, least), return_counts=True) for w in words]
            seeds, times = (pa.array([r[k].view(np.int64) for r in runs], pa.list_(pa.int64())) for k in (0, 1))
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(map(len, words), pa.int64()), seeds, times], names=["item_id", "item", "n_words", "seeds", "times"])

    texts = docs.select(F.col("doc_id").cast("long"), F.lower("text").alias("text")).where("doc_id is not null and text is not null")
    asked = benchmark.select(F.col("item_id").cast("long"), F.lower("text").alias("item")).where("item_id is not null and item is not null")
    items = scratch.write(asked.mapInArrow(seed, "item_id long, item string, n_words long, seeds array<long>, times array<long>"), "items")
    index = items.select("item_id", "n_words", F.inline(F.arrays_zip(F.col("seeds").alias("seed"), F.col("times").alias("times"))))
    held = scratch.write(suspects(texts, BitFilter(index.select("seed")), least).withColumn("row", F.monotonically_increasing_id()), "suspects")
    pairs = scratch.write(candidates(held.select("row", F.explode("seeds").alias("seed")), index, least, percent), "pairs")
    tiled = compare(held.select("row", "doc_id", "text"), pairs, items.select("item_id", "item"), least, percent)
    best = F.max(F.struct("coverage", (-F.col("item_id")).alias("other"))).alias("best")
    leaked = tiled.where(F.col("coverage") * 100 >= percent).groupBy("doc_id").agg(best, F.countDistinct("item_id").alias("n_items"))
    return leaked.select("doc_id", (-F.col("best.other")).alias("item_id"), "best.coverage", "n_items")
