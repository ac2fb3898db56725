"""Document quality by attention over passages, learned from document labels alone.

A document is a bag of passages. Each passage is encoded from its words, word pairs and
word beginnings and endings, whose weights are learned, and from its character patterns
and word repetition; a gated attention weighs the passages, and the weighted sum is scored.
The labels never say which passage is good or bad: the attention learns it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsignal.llm.sample import bounded_sample
from jobsignal.llm.words import LOWER, MIX, Words, chunks, mixed, ragged, split_words

#: Words in a passage.
PASSAGE = 64
PATTERNS = 160
#: Rows and columns of the table that hashed terms are looked up in, and terms per word.
TERMS, TERM_WIDTH, PER_WORD = 1 << 14, 8, 4
#: Labelled documents that a model is fitted on at most.
MOST_DOCUMENTS = 3000

#: Letters, digits, spaces and non-ASCII bytes count as one class each, other signs for themselves.
CLASS = np.arange(256, dtype=np.uint64)
CLASS[97:123], CLASS[65:91], CLASS[48:58], CLASS[128:] = 97, 65, 48, 200
PAIR = (mixed((CLASS[:, None] << np.uint64(8) | CLASS[None, :]) * MIX) % np.uint64(PATTERNS)).astype(np.int64).ravel()


@dataclass
class QualityModel:
    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]


@dataclass
class Passages:
    """``signs``: character patterns and repetition of each passage. ``terms``: table rows of
    each passage's terms, ``size`` of them, one passage after the other."""

    signs: np.ndarray
    terms: np.ndarray
    size: np.ndarray

    def of(self, docs: np.ndarray, ends: np.ndarray, parts: np.ndarray) -> Passages:
        """The passages of some documents, given where each document's passages end."""
        own = ragged(ends[docs] - parts[docs], parts[docs])
        until = np.cumsum(self.size)
        return Passages(self.signs[own], self.terms[ragged(until[own] - self.size[own], self.size[own])], self.size[own])


def terms_of(words: Words, h: np.ndarray, passage: np.ndarray) -> np.ndarray:
    """Table rows for each word, the pair it forms with the word before it in its passage,
    and its first and last four bytes."""
    before = np.zeros_like(h)
    before[1:] = np.where(passage[1:] == passage[:-1], h[:-1], 0)
    at = np.arange(4)
    head = words.data[np.minimum(words.start[:, None] + at, words.end[:, None] - 1)].view("<u4")[:, 0].astype(np.uint64)
    tail = words.data[np.maximum(words.end[:, None] - 1 - at, words.start[:, None])].view("<u4")[:, 0].astype(np.uint64)
    keys = np.column_stack([h, h * MIX + before, head | np.uint64(1 << 32), tail | np.uint64(2 << 32)])
    return (mixed(keys * MIX) % np.uint64(TERMS)).astype(np.int32).ravel()


def passages(data: np.ndarray, rows: np.ndarray) -> tuple[Passages, np.ndarray]:
    """Every passage, and how many passages each row has."""
    words = split_words(LOWER[data], rows)
    n = np.diff(words.row_start)
    parts = -(-n // PASSAGE)
    if not parts.sum():
        return Passages(np.zeros((0, PATTERNS + 4), np.float32), np.zeros(0, np.int32), np.zeros(0, np.int64)), parts
    first = np.repeat(words.row_start[:-1], parts) + ragged(np.zeros(len(parts), np.int64), parts) * PASSAGE
    size = np.diff(np.append(first, len(words.start)))
    start = words.start[first]
    long = np.diff(np.append(start, len(data)))
    own = np.repeat(np.arange(len(first)), long)
    pairs = PAIR[data[start[0] : -1].astype(np.int64) << 8 | data[start[0] + 1 :]]
    counts = np.bincount(own[:-1] * PATTERNS + pairs, minlength=len(first) * PATTERNS).reshape(-1, PATTERNS)
    h, word = words.hashes(), np.repeat(np.arange(len(first)), size)
    again = np.zeros(len(h), bool)
    again[1:] = (h[1:] == h[:-1]) & (word[1:] == word[:-1])
    keys = np.sort(h * MIX + word.astype(np.uint64) * np.uint64(0x9E3779B1) << np.uint64(24) | word.astype(np.uint64) & np.uint64(0xFFFFFF))
    fresh = np.append(True, keys[1:] != keys[:-1])
    distinct = np.bincount((keys[fresh] & np.uint64(0xFFFFFF)).astype(np.int64), minlength=len(first))
    letters = words.end - words.start
    rest = [np.bincount(word, again, len(first)) / size, distinct / size, np.bincount(word, letters, len(first)) / size / 8, np.log1p(size)]
    signs = np.column_stack([np.sqrt(counts / long[:, None]), *rest]).astype(np.float32)
    return Passages(signs, terms_of(words, h, word), size * PER_WORD), parts


def with_terms(p: Passages, table: np.ndarray) -> np.ndarray:
    """The signs of each passage beside the sum of its terms' rows, scaled by their number."""
    total = np.add.reduceat(table.take(p.terms, 0), np.cumsum(p.size) - p.size)
    return np.hstack([p.signs, total / np.sqrt(p.size, dtype=table.dtype)[:, None]])


def attend(p: Passages, parts: np.ndarray, w: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Passage inputs and codes, both gate halves, attention weights, document codes and logits."""
    encode, bias, tanh, sigmoid, rank, out, shift, table = w
    x = with_terms(p, table)
    code = np.tanh(x @ encode + bias)
    a, b = np.tanh(code @ tanh), 1 / (1 + np.exp(-(code @ sigmoid)))
    heads = np.cumsum(parts) - parts
    level = (a * b) @ rank
    level = np.exp(level - np.repeat(np.maximum.reduceat(level, heads), parts))
    level /= np.repeat(np.add.reduceat(level, heads), parts)
    doc = np.add.reduceat(code * level[:, None], heads)
    return x, code, a, b, level, doc, doc @ out + shift


def slopes(p: Passages, parts: np.ndarray, label: np.ndarray, w: list[np.ndarray]) -> list[np.ndarray]:
    """Gradient of the mean logistic loss."""
    x, code, a, b, level, doc, logit = attend(p, parts, w)
    off = (1 / (1 + np.exp(-logit)) - label) / len(label)
    heads, each = np.cumsum(parts) - parts, np.repeat(off, parts)
    to_code = each[:, None] * w[5]
    gain = (code * to_code).sum(1)
    to_level = level * (gain - np.repeat(np.add.reduceat(level * gain, heads), parts))
    gate = to_level[:, None] * w[4]
    to_a, to_b = gate * b * (1 - a * a), gate * a * b * (1 - b)
    back = (to_code * level[:, None] + to_a @ w[2].T + to_b @ w[3].T) * (1 - code * code)
    to_terms = back @ w[0][-TERM_WIDTH:].T / np.sqrt(p.size)[:, None]
    table = np.column_stack([np.bincount(p.terms, np.repeat(c, p.size), TERMS) for c in to_terms.T])
    return [x.T @ back, back.sum(0), code.T @ to_a, code.T @ to_b, (a * b).T @ to_level, doc.T @ off, off.sum(), table]


def train_quality_model(labelled: DataFrame, most_documents: int = MOST_DOCUMENTS, steps: int = 600, width: int = 32, seed: int = 0) -> QualityModel:
    """Fit on at most ``most_documents`` random rows of ``labelled`` (text, quality: 0 or 1).
    Rows without a label or without words are left out."""
    rows = bounded_sample(labelled.where("quality is not null and text is not null").select("text", "quality"), most_documents).toPandas()
    held = [passages(data, at) for _, _, data, at in chunks(pa.array(rows.text, pa.string()))]
    signs = np.concatenate([np.zeros((0, PATTERNS + 4), np.float32), *(h[0].signs for h in held)])
    terms = np.concatenate([np.zeros(0, np.int32), *(h[0].terms for h in held)])
    size = np.concatenate([np.zeros(0, np.int64), *(h[0].size for h in held)])
    parts = np.concatenate([np.zeros(0, np.int64), *(h[1] for h in held)])
    label = rows.quality.to_numpy(np.float64)[parts > 0]
    parts = parts[parts > 0]
    r = np.random.default_rng(seed)
    shapes = [(signs.shape[1] + TERM_WIDTH, width), (width,), (width, width // 2), (width, width // 2), (width // 2,), (width,), (), (TERMS, TERM_WIDTH)]
    w = [(r.standard_normal(s) / np.sqrt(s[0]) if s else np.zeros(())).astype(np.float32) for s in shapes]
    w[1] *= 0
    w[7] *= 0  # a term that was never seen says nothing
    if not len(signs):
        return QualityModel(np.zeros(signs.shape[1]), np.ones(signs.shape[1]), w)
    centre, scale = signs.mean(0), signs.std(0) + np.float32(0.01)
    known = Passages((signs - centre) / scale, terms, size)
    ends = np.cumsum(parts)
    mean, square = [np.zeros_like(v) for v in w], [np.zeros_like(v) for v in w]
    for t in range(1, steps + 1):
        docs = r.choice(len(parts), min(len(parts), 128), replace=False)
        for k, g in enumerate(slopes(known.of(docs, ends, parts), parts[docs], label[docs], w)):
            g = g + 1e-4 * w[k]
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g * g
            w[k] = w[k] - 0.01 * (mean[k] / (1 - 0.9**t)) / (np.sqrt(square[k] / (1 - 0.99**t)) + 1e-6)
    return QualityModel(centre, scale, [np.asarray(v, np.float32) for v in w])


def quality_score(spark: SparkSession, model: QualityModel) -> Callable[[Column], Column]:
    """The model as a function of a text column: 0 to 1, higher is better. A text that is
    null or has no words scores 0."""
    sent = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        own, out = sent.value, np.zeros(len(texts))
        for i, _, data, rows in chunks(texts):
            p, parts = passages(data, rows)
            if len(p.size):
                p.signs = (p.signs - own.centre) / own.scale
                logit = attend(p, parts[parts > 0], own.weights)[-1]
                out[i + np.flatnonzero(parts)] = 1 / (1 + np.exp(-logit.astype(np.float64)))
        return pa.array(out)

    return lambda text: score(text.cast("string"))
