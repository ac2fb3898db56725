"""Token ids of whole texts, by the tokenizers library with a per-worker word cache.

The vocabulary files meant here split texts at white space, so a text's ids are
its words' ids one after the other. Each Python worker encodes a word once and
afterwards looks its ids up for whole Arrow batches.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa

from jobsignal.llm.words import chunks, ragged, split_words

#: Words that a worker keeps at most; beyond them it starts afresh.
CACHED_WORDS = 3_000_000
#: A run of ASCII letters, then punctuation without apostrophes, is the same for the
#: tokenizer's normaliser and splitter as for this pattern.
PLAIN = re.compile(r"([a-z]+)([.,;:!?]*)")


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordTokenizer:
    """Ids of texts for a vocabulary that drops white space."""

    def __init__(self, vocabulary: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.model = self.tokenizer.model
        self.clear()

    def clear(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.first = np.zeros(0, np.int64)
        self.count = np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def word_ids(self, words: list[bytes]) -> list[list[int]]:
        out: list = [None] * len(words)
        rest = []
        for i, w in enumerate(words):
            text = w.decode("utf-8", "replace")
            if m := PLAIN.fullmatch(text.lower() if text.isascii() else text):
                out[i] = [t.id for part in m.groups() if part for t in self.model.tokenize(part)]
            else:
                rest.append((i, text))
        for (i, _), e in zip(rest, self.tokenizer.encode_batch_fast([t for _, t in rest], add_special_tokens=False), strict=True):
            out[i] = e.ids
        return out

    def encode(self, data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows one after the other, and where each row's ids start."""
        words = split_words(data, rows)
        back, distinct = pd.factorize(words.hashes())
        at = np.searchsorted(self.known, distinct)
        new = np.flatnonzero(np.append(self.known, [0])[at] != distinct if len(self.known) else distinct == distinct)
        new = new[np.argsort(distinct[new])]
        if len(new):
            if len(self.known) + len(new) > CACHED_WORDS:
                self.clear()
                new, at = np.argsort(distinct), np.zeros(len(distinct), np.int64)
            one = np.zeros(len(distinct), np.int64)
            one[back] = np.arange(len(back))
            raw = data.tobytes()
            ids = self.word_ids([raw[words.start[i] : words.end[i]] for i in one[new].tolist()])
            size = np.fromiter(map(len, ids), np.int64, len(ids))
            first = len(self.pool) + np.cumsum(size) - size
            self.pool = np.concatenate([self.pool, np.fromiter((x for w in ids for x in w), np.uint32, int(size.sum()))])
            self.known, self.first, self.count = (np.insert(a, at[new], b) for a, b in ((self.known, distinct[new]), (self.first, first), (self.count, size)))
            at = np.searchsorted(self.known, distinct)
        at = at[back]
        size = self.count[at]
        ends = np.concatenate([[0], np.cumsum(size)])
        return self.pool[ragged(self.first[at], size)], ends[words.row_start]


@lru_cache(maxsize=2)
def tokenizer(vocabulary: str) -> WordTokenizer:
    """The worker's tokenizer; it stays for all tasks that the worker runs."""
    return WordTokenizer(vocabulary)


def encoded(column: pa.Array, vocabulary: str) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per part of a text column: first row, row after the last, ids, row starts."""
    for i, j, data, rows in chunks(column):
        yield i, j, *tokenizer(vocabulary).encode(data, rows)
