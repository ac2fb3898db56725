"""Language of texts that may switch languages, by a conditional random field over words.

Each word has affix, letter n-gram and lexicon features (the word itself); learned
transitions say how rarely a text changes its language. Forward-backward gives every
word its language probabilities; a document's language is the one with the largest sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsignal.llm.crf import Chain, fit, long_marginals
from jobsignal.llm.sample import sample_of_each
from jobsignal.llm.words import MIX, Words, chunks, mixed, ragged, split_words

FEATURES = 1 << 18
#: Words in a row that are learned from together; when texts are labelled, messages pass between such rows.
SEQUENCE = 64
#: Bytes of a word at most, about.
LONGEST = 64


def label_words(data: np.ndarray, rows: np.ndarray) -> Words:
    """The words to label. A longer run, such as a sentence in a script without spaces, is
    cut between characters into several, so that all of it counts and it may switch too."""
    words = split_words(data, rows)
    parts = -(-(words.end - words.start) // LONGEST)
    start = np.repeat(words.start, parts) + ragged(np.zeros(len(parts), np.int64), parts) * LONGEST
    for _ in range(3):  # back to the first byte of a UTF-8 character
        start -= (data[start] & 0xC0) == 0x80
    first = np.concatenate([[0], np.cumsum(parts)])
    end = np.roll(start, -1)
    end[first[1:] - 1] = words.end
    return Words(data, start, end, first[words.row_start])


def word_features(words: Words, at: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of the words ``at``, one word after the other, and where each begins."""
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    at8 = np.ndarray(len(words.data) + 1, "<u8", padded, 0, (1,))
    start, end = words.start[at], words.end[at]
    kinds = [hashes[at]]
    for n in (2, 3, 4):
        size = np.minimum(end - start, n)
        keep = (np.uint64(1) << (size * 8).astype(np.uint64)) - np.uint64(1)
        kinds += [at8[start] & keep, at8[end - size] & keep]
    grams = np.maximum(end - start - 2, 0)
    inner = at8[ragged(start, grams)] & np.uint64(0xFFFFFF)
    count = len(kinds) + grams
    first = np.concatenate([[0], np.cumsum(count)])
    out = np.empty(int(first[-1]), np.uint64)
    for k, x in enumerate(kinds):
        out[first[:-1] + k] = mixed(x * MIX + np.uint64(k))
    out[ragged(first[:-1] + len(kinds), grams)] = mixed(inner * MIX + np.uint64(99))
    return (out % np.uint64(FEATURES)).astype(np.int32), first


def sequences(row_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and size of the word sequences of each row."""
    size = np.diff(row_start)
    parts = -(-size // SEQUENCE)
    start = np.repeat(row_start[:-1], parts) + (ragged(np.zeros(len(parts), np.int64), parts)) * SEQUENCE
    return start, np.minimum(np.repeat(row_start[1:], parts) - start, SEQUENCE)


def train_language_model(labelled: DataFrame, most_documents: int = 1000, epochs: int = 4) -> tuple[Chain, list[str]]:
    """Fit on at most ``most_documents`` random rows of ``labelled`` (text, lang), or one of
    each language if there are more languages. They are drawn per language, so that rare
    ones are learned too. Every word of a document counts as its language. Rows without a text or language are left out;
    without any, the model knows no language."""
    known = labelled.where("text is not null and lang is not null").select(F.lower("text").alias("text"), "lang")
    rows = sample_of_each(known, "lang", most_documents)
    langs = sorted(rows.lang.unique())
    if not langs:
        return Chain(np.zeros((FEATURES, 1), np.float32), np.zeros((1, 1))), []
    parts, labels, starts, sizes, items = [], [], [], [], 0
    label = np.searchsorted(langs, rows.lang.to_numpy(str))
    firsts, shift = [np.zeros(1, np.int64)], 0
    for i, _, data, at in chunks(pa.array(rows.text, pa.string())):
        words = label_words(data, at)
        feats, first = word_features(words, np.arange(len(words.start)), words.hashes())
        start, size = sequences(words.row_start)
        parts.append(feats)
        firsts.append(first[1:] + shift)
        labels.append(label[i + words.row_of()])
        starts.append(start + items)
        sizes.append(size)
        items, shift = items + len(words.start), shift + len(feats)
    model = fit(np.concatenate(parts), np.concatenate(firsts), np.concatenate(labels), np.concatenate(starts), np.concatenate(sizes), FEATURES, len(langs), epochs)
    return Chain(model.weights.astype(np.float32), model.follow), langs


def detect_language(docs: DataFrame, model: Chain, langs: list[str]) -> DataFrame:
    """Label each row of ``docs`` (doc_id, text): doc_id, lang_pred, score.

    score is the mean probability of the predicted language over all words. A null text
    or one without a letter is ``und`` with score 0, and so is every text when the model
    knows no language. Ties go to the language that sorts first.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chain = sent.value
        for b in batches:
            for i, j, data, rows in chunks(b.column(1)):
                words = label_words(data, rows)
                row = words.row_of()
                mean = np.zeros((j - i, len(langs)))
                if len(row):
                    hashes = words.hashes()
                    code, _ = pd.factorize(hashes)
                    one = np.zeros(int(code.max()) + 1, np.int64)
                    one[code] = np.arange(len(code))
                    feats, first = word_features(words, one, hashes)
                    emission = np.add.reduceat(chain.weights[feats], first[:-1])[code]
                    share = long_marginals(emission, chain.follow.astype(np.float32), words.row_start, SEQUENCE)
                    for k in range(len(langs)):
                        mean[:, k] = np.bincount(row, share[:, k], j - i)
                    mean /= np.maximum(np.diff(words.row_start), 1)[:, None]
                best = mean.argmax(1)
                yield pa.RecordBatch.from_arrays([b.column(0).slice(i, j - i), pa.array([langs[k] for k in best]), pa.array(np.minimum(mean.max(1), 1.0))], names=["doc_id", "lang_pred", "score"])

    letters = F.col("text").rlike(r"\p{L}")
    rows = docs.select(F.col("doc_id").cast("long"), F.when(letters, F.lower("text")).alias("text"))
    if not langs:
        return rows.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    found = rows.mapInArrow(label, "doc_id long, lang_pred string, score double")
    return found.select("doc_id", F.when(F.col("score") > 0, F.col("lang_pred")).otherwise("und").alias("lang_pred"), "score")
