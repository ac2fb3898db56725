"""Line up the tokens of two tokenizers over the same texts.

Tokenizer A is a byte-level one (a ``tokenizers`` file), B a ``sentencepiece`` model. Both
see a space and then the text. Where a token of A and one of B end at the same byte, the
text is cut; the tokens between two cuts form a group. Inside a group, tokens are linked
if their byte ranges overlap.

Both tokenizers always cut before a single space between two words, so every word is
encoded and aligned once by each worker and afterwards looked up.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsignal.llm.store import Scratch
from jobsignal.llm.words import ragged

#: A space that both tokenizers attach to the word after it.
CUT = re.compile(r"(?<=\S) (?=\S)")
#: Characters of a text that are split into words at a time, and of texts that make up a batch of results.
PART = 1 << 20
#: Words that a worker keeps at most; beyond them it starts afresh.
CACHED_WORDS = 1_000_000
#: Pairs of ids whose counts are sent to all tasks (about 20 bytes each); more are joined by a shuffle.
MOST_SENT = 3_000_000

#: Sizes, groups and links of a text without tokens.
NOTHING = np.zeros(4, np.int64), "", np.zeros(0, np.int64), np.zeros(0, np.int64)

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>"
NAMES = [c.split()[0] for c in ALIGNED.split(", ")]


def byte_level_alphabet() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: printable Latin-1
    characters stand for themselves, all other bytes for those from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(plain)))}


def group_tokens(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[list[int], list[int]]:
    """Tokens of A and of B up to each place where both have a token's end."""
    at_a = dict(zip(ends_a.tolist(), range(1, len(ends_a) + 1), strict=True))
    at_b = dict(zip(ends_b.tolist(), range(1, len(ends_b) + 1), strict=True))
    shared = sorted(at_a.keys() & at_b.keys())
    return [at_a[e] for e in shared], [at_b[e] for e in shared]


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of all tokens of A and B whose byte ranges overlap, and where each overlap
    ends. Every end of a token, on either side, ends just one."""
    ends = np.union1d(ends_a, ends_b)
    return np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends), ends


class Aligner:
    """Aligned words of one pair of tokenizers."""

    def __init__(self, tokenizer_a: str, model_b: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(tokenizer_a), SentencePieceProcessor(model_file=model_b)
        self.a.encode_special_tokens = True
        letters = byte_level_alphabet()
        self.bytes_a = {i: bytes(letters[c] for c in t) if set(t) <= letters.keys() else t.encode() for t, i in self.a.get_vocab().items()}
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.length_a, self.length_b = (np.array([len(x[i]) for i in range(len(x))]) for x in (self.bytes_a, self.bytes_b))
        #: A piece that goes on after a space would make words depend on each other.
        self.by_word = not any("▁" in p.lstrip("▁") for p in pieces)
        self.clear()

    def clear(self) -> None:
        self.number: dict[str, int] = {}
        self.groups: list[str] = []
        self.sizes = np.zeros((0, 4), np.int64)
        self.first = np.zeros(0, np.int64)
        self.pairs = np.zeros(0, np.int64)

    def learn(self, words: list[str]) -> None:
        """Encode and align words not seen before. A word that one tokenizer doesn't give
        back byte by byte has no groups."""
        raw = [f" {w}" for w in words]
        tokens_a = [e.ids for e in self.a.encode_batch_fast(raw, add_special_tokens=False)]
        tokens_b = self.b.encode(words, num_threads=1)
        sizes = np.zeros((len(words), 4), np.int64)
        kept, size = [], []
        for k, text in enumerate(raw):
            data = text.encode()
            if b"".join([self.bytes_a[i] for i in tokens_a[k]]) == data == b"".join([self.bytes_b[i] for i in tokens_b[k]]):
                kept.append(k)
                size.append(len(data))
        ids_a, ids_b = ([i for k in kept for i in t[k]] for t in (tokens_a, tokens_b))
        ends_a, ends_b = np.cumsum(self.length_a[ids_a]), np.cumsum(self.length_b[ids_b])
        cut_a, cut_b = group_tokens(ends_a, ends_b)
        text_a, text_b = list(map(str, ids_a)), list(map(str, ids_b))
        groups = [",".join(text_a[i:k]) + "|" + ",".join(text_b[j:m]) for i, k, j, m in zip([0, *cut_a], cut_a, [0, *cut_b], cut_b)]
        at_a, at_b, ends = overlaps(ends_a, ends_b)
        word_ends = np.cumsum(size)
        counts = [np.searchsorted(x, word_ends, "right") for x in (ends_a, ends_b, ends_a[np.array(cut_a, np.int64) - 1], ends)]
        sizes[kept] = np.diff(np.array(counts).T, axis=0, prepend=0)
        texts = [""] * len(words)
        for k, i, j in zip(kept, [0, *counts[2].tolist()], counts[2].tolist()):
            texts[k] = ";".join(groups[i:j])
        self.number |= zip(words, range(len(self.groups), len(self.groups) + len(words)))
        self.groups += texts
        self.first = np.concatenate([self.first, len(self.pairs) + np.cumsum(sizes[:, 3]) - sizes[:, 3]])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.pairs = np.concatenate([self.pairs, np.array(ids_a, np.int64)[at_a] << 32 | np.array(ids_b, np.int64)[at_b]])

    def words(self, text: str) -> Iterator[list[str]]:
        """The words of a text; a long one comes in parts."""
        start = 0
        while self.by_word and len(text) - start > PART and (cut := CUT.search(text, start + PART)):
            yield CUT.split(text[start : cut.start()])
            start = cut.end()
        yield CUT.split(text[start:]) if self.by_word else [text[start:]]

    def parts(self, parts: list[list[str]]) -> list[tuple]:
        """Of each list of words: numbers of tokens of A and B, groups and links (zeros if a
        word has no groups), groups as text, linked ids and how often."""
        new = {w: 0 for words in parts for w in words if w not in self.number}
        if new and len(self.number) + len(new) > CACHED_WORDS:
            self.clear()
            new = dict.fromkeys(w for words in parts for w in words)
        if new:
            self.learn(list(new))
        out = []
        for words in parts:
            at = [self.number[w] for w in words]
            own = self.sizes[at]
            pairs, times = np.unique(self.pairs[ragged(self.first[at], own[:, 3])], return_counts=True)
            out.append((own.sum(0), ";".join([self.groups[k] for k in at]), pairs, times) if own[:, 2].all() else NOTHING)
        return out

    def texts(self, texts: list[str | None]) -> list[tuple]:
        """The same of whole texts."""
        short = [k for k, t in enumerate(texts) if t and len(t) <= PART]
        out = dict(zip(short, self.parts([w for k in short for w in self.words(texts[k])]), strict=True))
        for k, text in enumerate(texts):
            if text and k not in out:
                found = [x for words in self.words(text) for x in self.parts([words])]
                if all(x[0][2] for x in found):
                    sizes, groups, pairs, times = zip(*found, strict=True)
                    pairs, back = np.unique(np.concatenate(pairs), return_inverse=True)
                    out[k] = sum(sizes), ";".join(groups), pairs, np.bincount(back, np.concatenate(times)).astype(np.int64)
        return [out.get(k, NOTHING) for k in range(len(texts))]


@lru_cache(maxsize=2)
def aligner(tokenizer_a: str, model_b: str) -> Aligner:
    """The worker's aligner; it stays for all tasks that the worker runs."""
    return Aligner(tokenizer_a, model_b)


def align_tokenizers(docs: DataFrame, tokenizer_a: str | None = None, model_b: str | None = None) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_a and n_b (tokens of A and B),
    n_groups, n_links, groups (``a1,a2|b1;a3|b2,b3``: ids of A and B group by group), and
    pairs (``a * 2**32 + b``) with times: the linked ids and how many links join them.

    Without special tokens; their strings inside a text are plain text. A text that is null
    or empty, or that either tokenizer doesn't give back byte by byte, has no tokens: counts
    are 0 and groups is empty. Rows with a repeated or null doc_id are aligned each for
    itself. Other columns are ignored. The tokenizers are files that every worker can read.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    files = tokenizer_a or os.path.join(folder, "byte_bpe_50k.json"), model_b or os.path.join(folder, "piece_bpe_32k.model")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(*files)
        for b in batches:
            size = np.cumsum(pc.fill_null(pc.binary_length(b.column(1)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            cuts = np.flatnonzero(np.diff(size // PART, prepend=-1)).tolist()
            for i, j in zip(cuts, [*cuts[1:], len(b)], strict=True):
                sizes, groups, pairs, times = zip(*own.texts(b.column(1).slice(i, j - i).to_pylist()), strict=True)
                ends = np.cumsum([0, *map(len, pairs)]).astype(np.int32)
                links = [pa.ListArray.from_arrays(ends, np.concatenate(x)) for x in (pairs, times)]
                yield pa.RecordBatch.from_arrays([b.column(0).slice(i, j - i), *map(pa.array, np.array(sizes).T), pa.array(groups, pa.string()), *links], names=NAMES)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(align, ALIGNED)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often the whole corpus links two ids: pair, n, best (no other id of A is linked
    with this id of B more often)."""
    counts = aligned.select(F.inline(F.arrays_zip("pairs", "times"))).groupBy(F.col("pairs").alias("pair")).agg(F.sum("times").alias("n"))
    b = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))
    most = counts.groupBy(b.alias("b")).agg(F.max("n").alias("most"))
    return counts.withColumn("b", b).join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def with_link_counts(aligned: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """``aligned`` (as from :func:`align_tokenizers`, without groups if they aren't needed)
    with n_best, the links that are the commonest in the corpus for their id of B, and
    count_sum, the corpus-wide counts of all its links added up.

    The alignment is written once. A document adds one row per pair of ids, whatever its
    length; these meet the counts in a broadcast join if the counts are few (their number
    is limited by the vocabularies), else in a shuffled one, and are summed up before the
    shuffle by document.
    """
    scratch = scratch or Scratch(aligned.sparkSession)
    held = scratch.write(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = scratch.write(link_counts(held), "link-counts")
    if counts.count() <= MOST_SENT:
        counts = F.broadcast(counts)
    links = held.select("row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("times"))))
    sums = links.join(counts, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum"))
    none = F.lit(0).cast("long")
    return held.join(sums, "row", "left").drop("row", "pairs", "times").withColumns({c: F.coalesce(c, none) for c in ("n_best", "count_sum")})
