"""Group the spelling variants of words: each word points to the commoner one next to it.

Two words are near if one letter inserted, deleted or replaced turns one into the other.
Then their letter counts differ by one letter too many, one too few, or both. Words are
points in the space of letter counts; k-d trees cut that space into boxes, and a word is
compared only with those boxes that such a step can reach. The order of letters is checked
last.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsignal.llm.sample import bounded_sample
from jobsignal.llm.store import Scratch
from jobsignal.llm.words import LOWER

LETTERS = r"[A-Za-zÀ-ÿ]"
#: Words in a box that is searched by one task, and in one that is compared word by word.
CELL, LEAF = 20_000, 256
#: Words that the boxes of the tasks are laid out from; all words are then dealt to them.
MOST_SAMPLED = 50_000
#: Pairs whose letters are compared at a time.
BLOCK = 1 << 22

#: Letter counts are kept as bits: 32 fields of four, a count of k as the k lowest bits (at
#: most four). a-z have a field each, accented letters share six. Then the bits that only
#: one of two words has are the letters that the other lacks, ``&`` gives the least and
#: ``|`` the greatest counts of many words, and no bit is off by more than the counts are.
FIELD = np.array([c - 97 if 97 <= c < 123 else 26 + c % 6 for c in range(256)], np.int64)
FULL = np.full(2, ~np.uint64(0))


def letter_codes(words: list[str]) -> np.ndarray:
    """Code points of words of equal length, one row per word."""
    return np.array(words, np.str_).view(np.uint32).reshape(len(words), -1)


def letter_bits(codes: np.ndarray) -> np.ndarray:
    at = np.arange(len(codes))[:, None] * 32 + FIELD[codes % 256]
    counts = np.minimum(np.bincount(at.ravel(), minlength=32 * len(codes)), 4).reshape(-1, 2, 16)
    return (((np.uint64(1) << counts.astype(np.uint64)) - np.uint64(1)) << np.arange(0, 64, 4, dtype=np.uint64)).sum(2, dtype=np.uint64)


def lacking(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Letters of ``a`` that ``b`` lacks."""
    return np.bitwise_count(a[..., 0] & ~b[..., 0]) + np.bitwise_count(a[..., 1] & ~b[..., 1])


def halves(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """The bit that cuts the points most evenly, as a mask, and which points have it; None if all
    points are equal."""
    each = np.uint64(1) << np.arange(64, dtype=np.uint64)
    share = np.stack([(bits[:, k, None] & each > 0).mean(0) for k in (0, 1)])
    k, i = np.unravel_index(np.abs(share - 0.5).argmin(), share.shape)
    if not 0 < share[k, i] < 1:
        return None
    mask = np.zeros(2, np.uint64)
    mask[k] = each[i]
    return mask, (bits & mask).any(1)


@dataclass
class Node:
    """A box of letter counts (``low`` to ``high``) with the points in it, or its two halves."""

    low: np.ndarray
    high: np.ndarray
    points: np.ndarray
    parts: tuple[Node, ...] = ()


def grow(bits: np.ndarray, points: np.ndarray, most: int) -> Node:
    """A k-d tree over ``points`` with leaves of about ``most`` points and boxes drawn tightly around them."""
    own = bits[points]
    node = Node(np.bitwise_and.reduce(own), np.bitwise_or.reduce(own), points)
    if len(points) > most and (cut := halves(own)):
        node.parts = grow(bits, points[~cut[1]], most), grow(bits, points[cut[1]], most)
    return node


def cells(bits: np.ndarray, parts: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """Cut the whole space into about ``parts`` boxes that hold equally many of the sampled points."""
    whole = [(np.zeros(2, np.uint64), FULL, bits, parts)]
    out = []
    while whole:
        low, high, own, parts = whole.pop()
        if parts <= 1 or len(own) < 2 or not (cut := halves(own)):
            out.append((low, high))
            continue
        mask, has = cut
        # a count of k has the k lowest bits of its field: with this bit come those below, without it none above
        k = int(mask.argmax())
        shift = int(mask[k]).bit_length() - 1
        field = np.zeros(2, np.uint64)
        field[k] = np.uint64(15 << (shift - shift % 4))
        below = (mask | (mask - (mask > 0))) & field
        share = has.mean()
        whole += [(low | below, high, own[has], parts * share), (low, high & ~(field & ~below | mask), own[~has], parts * (1 - share))]
    return out


def close_counts(node: Node, bits: np.ndarray, asked: np.ndarray, at: np.ndarray, longer: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (of ``asked[at]``, point) that one step may tie. Points have ``longer`` letters more."""
    own = asked[at]
    at = at[(lacking(node.low, own) <= 1) & (lacking(own, node.high) <= 1 - longer)]
    if not len(at):
        return
    if node.parts:
        for part in node.parts:
            yield from close_counts(part, bits, asked, at, longer)
        return
    for k in range(0, len(at), max(1, BLOCK // len(node.points))):
        some = at[k : k + max(1, BLOCK // len(node.points))]
        a, b = asked[some][:, None], bits[node.points][None]
        i, j = np.nonzero((lacking(b, a) <= 1) & (lacking(a, b) <= 1 - longer))
        yield some[i], node.points[j]


def one_step(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether one letter replaced (equal lengths) or inserted turns each row of ``a`` into that of ``b``."""
    size = a.shape[1]
    differs = a != b[:, :size]
    if size == b.shape[1]:
        return differs.sum(1) == 1
    same_before = np.where(differs.any(1), differs.argmax(1), size)
    shifted = (a != b[:, 1:])[:, ::-1]
    return same_before + np.where(shifted.any(1), shifted.argmax(1), size) >= size


@dataclass
class Words:
    """Words of one length with their counts."""

    text: np.ndarray
    n: np.ndarray

    def __post_init__(self):
        self.codes = letter_codes(self.text.tolist())
        self.bits = letter_bits(self.codes)


def near_words(asked: Words, points: Words, tree: Node, within: bool) -> Iterator[pa.RecordBatch]:
    """What each word learns from its near words, both ways: how many there are, and the
    commonest of them. ``within``: the words asked for are the points themselves."""
    longer = points.codes.shape[1] - asked.codes.shape[1]
    found = []
    for i, j in close_counts(tree, points.bits, asked.bits, np.arange(len(asked.n)), longer):
        if within:
            i, j = i[i < j], j[i < j]
        step = max(1, BLOCK // points.codes.shape[1])
        for k in range(0, len(i), step):
            ok = one_step(asked.codes[i[k : k + step]], points.codes[j[k : k + step]])
            found.append((i[k : k + step][ok], j[k : k + step][ok]))
    if found and sum(len(i) for i, _ in found):
        i, j = (np.concatenate(x) for x in zip(*found, strict=True))
        yield best_of(asked, i, points, j)
        yield best_of(points, j, asked, i)


def best_of(words: Words, i: np.ndarray, others: Words, j: np.ndarray) -> pa.RecordBatch:
    rank = np.empty(len(others.n), np.int64)
    rank[np.argsort(others.text)] = np.arange(len(rank))
    order = np.lexsort((rank[j], -others.n[j], i))
    i, j = i[order], j[order]
    first = np.flatnonzero(np.diff(i, prepend=-1))
    columns = words.text[i[first]], np.diff(first, append=len(i)), others.text[j[first]], others.n[j[first]]
    return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["word", "n_near", "near", "near_n"])


def count_words(docs: DataFrame, least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """Words of the column text of ``docs`` and how often they occur: word, n. A word is a
    longest run of letters up to U+00FF; only A-Z are lower-cased. Null texts have none."""
    run = re.compile(f"{LETTERS}{{{least_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = Counter(m[0] for t in b.column(0) if t.is_valid for m in run.finditer(t.as_buffer().to_pybytes().translate(LOWER.tobytes()).decode()))
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])

    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def search(words: DataFrame) -> DataFrame:
    """Near words of ``words`` (word, n), found cell by cell: word, n_near, near, near_n. A
    word may have several rows: add up n_near and take the commonest near word."""
    sizes = {r[0]: r[1] for r in words.groupBy(F.length("word")).count().collect()}
    drawn = bounded_sample(words.select("word"), MOST_SAMPLED).toPandas()["word"]
    boxes: dict[int, tuple[int, np.ndarray, np.ndarray]] = {}
    number = 0
    for size, n in sorted(sizes.items()):
        own = drawn[drawn.str.len() == size]
        found = cells(letter_bits(letter_codes(own.tolist())) if len(own) else np.zeros((0, 2), np.uint64), n / CELL)
        boxes[size] = number, *map(np.array, zip(*found, strict=True))
        number += len(found)
    sent = words.sparkSession.sparkContext.broadcast(boxes)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each word goes to its own cell as a point, and to the later cells of its length
        and those of the next length that one step reaches."""
        for b in batches:
            text = b.column(0).to_pandas()
            for size, at in text.groupby(text.str.len()).indices.items():
                bits = letter_bits(letter_codes(text.iloc[at].tolist()))
                first, low, high = sent.value[size]
                below, above = lacking(low[None], bits[:, None]), lacking(bits[:, None], high[None])
                home = ((below == 0) & (above == 0)).argmax(1)
                reached = [(first, np.nonzero((below <= 1) & (above <= 1) & (np.arange(len(low)) > home[:, None])), 1)]
                if size + 1 in sent.value:
                    later, low, high = sent.value[size + 1]
                    reached.append((later, np.nonzero((lacking(low[None], bits[:, None]) <= 1) & (lacking(bits[:, None], high[None]) == 0)), 2))
                for start, (i, cell), role in [(first, (np.arange(len(at)), home), 0), *reached]:
                    rows = b.take(pa.array(at[i]))
                    yield pa.RecordBatch.from_arrays([pa.array((start + cell).astype(np.int32)), pa.array(np.full(len(i), role, np.int32)), *rows.columns], names=["cell", "role", "word", "n"])

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come cell by cell, points first; the other words are compared as they come."""
        now, held, tree = None, [], None
        for b in batches:
            keys = b.column(0).to_numpy() * 4 + b.column(1).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
            for i, j in zip(cuts, cuts[1:]):
                if i == j:
                    continue
                cell, role = divmod(int(keys[i]), 4)
                own = b.slice(i, j - i).select(["word", "n"])
                if cell != now:
                    if held and tree is None:
                        yield from planted(held)[2]
                    now, held, tree = cell, [], None
                if role == 0:
                    held.append(own)
                elif held:
                    if tree is None:
                        points, tree, pairs = planted(held)
                        yield from pairs
                    yield from near_words(Words(*columns([own])), points, tree, within=False)
        if held and tree is None:
            yield from planted(held)[2]

    def columns(rows: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
        table = pa.Table.from_batches(rows)
        return table["word"].to_numpy(), table["n"].to_numpy()

    def planted(rows: list[pa.RecordBatch]) -> tuple[Words, Node, Iterator[pa.RecordBatch]]:
        points = Words(*columns(rows))
        tree = grow(points.bits, np.arange(len(points.n)), LEAF)
        return points, tree, near_words(points, points, tree, within=True)

    dealt = words.select("word", "n").mapInArrow(deal, "cell int, role int, word string, n long")
    grouped = dealt.repartitionById(max(1, number), "cell").sortWithinPartitions("cell", "role")
    return grouped.mapInArrow(look, "word string, n_near long, near string, near_n long")


def spelling_variants(words: DataFrame, times: int = 10, scratch: Scratch | None = None) -> DataFrame:
    """One row per row of ``words`` (word, n: distinct words and their counts): word, form,
    root, n, n_near, form_n.

    n_near is the number of near words. ``form`` is the commonest of them (ties: the least
    in code-point order) if it occurs at least ``times`` times as often as the word, else null; form_n is its
    count. ``root`` is where the forms lead in the end, the word itself if it has none.
    Rows with a null or empty word are left out, other columns are ignored.
    """
    if times < 2:
        raise ValueError("a form must be commoner than its word, or forms could lead in circles")
    scratch = scratch or Scratch(words.sparkSession)
    words = scratch.write(words.select(F.col("word").cast("string"), F.col("n").cast("long")).where("word <> ''"), "words")
    near = search(words).groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rest"), "near")).alias("best"))
    found = words.join(near, "word", "left").withColumn("form_n", -F.col("best.rest"))
    common = F.col("form_n") >= times * F.col("n")
    forms = scratch.write(found.select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("form_n")).alias("form_n")), "forms")
    return forms.join(roots(forms, scratch), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def roots(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """Where the forms of each word lead: word, root. Every round doubles the steps taken;
    as counts rise with every step, few rounds are needed."""
    steps = forms.where("form is not null").select("word", F.col("form").alias("root"))
    for k in range(64):
        steps = scratch.write(steps, f"roots-{k}")
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if steps.join(ahead, "root", "left_semi").isEmpty():
            break
        steps = steps.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return steps
