"""The quality model's arithmetic against plain versions, and junk that only its words give away."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from jobsignal.llm import quality
from jobsignal.llm.store import BATCH_BYTES, Scratch
from jobsignal.llm.words import text_bytes


@pytest.fixture
def bag(prose):
    """Three documents of one, two and four passages, and weights for them."""
    p, parts = quality.passages(*text_bytes(pa.array([prose(40, 1), prose(100, 2), prose(250, 3)])))
    assert parts.tolist() == [1, 2, 4]
    r = np.random.default_rng(0)
    shapes = [(p.signs.shape[1] + quality.TERM_WIDTH, 6), (6,), (6, 3), (6, 3), (3,), (6,), (), (quality.TERMS, quality.TERM_WIDTH)]
    return p, parts, [r.standard_normal(s) * 0.3 for s in shapes]


def test_attention_equals_its_formula(bag):
    p, parts, w = bag
    encode, bias, tanh, sigmoid, rank, out, shift, table = w
    want, k, at = [], 0, 0
    for n in parts:
        codes, levels = [], []
        for _ in range(n):
            known = sum(table[t] for t in p.terms[at : at + p.size[k]]) / np.sqrt(p.size[k])
            code = np.tanh(np.concatenate([p.signs[k], known]) @ encode + bias)
            levels.append(np.exp((np.tanh(code @ tanh) / (1 + np.exp(-(code @ sigmoid)))) @ rank))
            codes.append(code)
            at, k = at + p.size[k], k + 1
        want.append(sum(a * c for a, c in zip(levels, codes, strict=True)) / sum(levels) @ out + shift)
    assert quality.attend(p, parts, w)[-1] == pytest.approx(want)


def test_slopes_equal_finite_differences(bag):
    p, parts, w = bag
    label = np.array([1, 0, 1])

    def loss():
        logit = quality.attend(p, parts, w)[-1]
        return np.mean(np.log1p(np.exp(logit)) - label * logit)

    r = np.random.default_rng(1)
    for k, slope in enumerate(quality.slopes(p, parts, label, w)):
        for _ in range(8):
            at = (r.choice(p.terms), r.integers(quality.TERM_WIDTH)) if k == 7 else tuple(r.integers(n) for n in w[k].shape)
            before, two = w[k], []
            for step in (1e-5, -1e-5):
                w[k] = np.array(before)
                w[k][at] += step
                two.append(loss())
            w[k] = before
            assert np.asarray(slope)[at] == pytest.approx((two[0] - two[1]) / 2e-5, abs=1e-8, rel=1e-4)


def test_words_tell_junk_with_normal_punctuation(spark, prose):
    """Shuffled words and filled-in templates have the letters, lengths and signs of prose."""
    r = random.Random(0)
    words = sorted(set(prose(80, 1).split()))
    follows = {w: r.sample(words, 3) for w in words}
    template = [r.choice(words) for _ in range(40)]

    def text(kind):
        out = [r.choice(words)]
        while len(out) < 150:
            out.append(r.choice(follows[out[-1]]))
        if kind == "shuffled":
            r.shuffle(out)
        if kind == "template":
            out = [r.choice(words) if k % 5 == 0 else template[k % 40] for k in range(150)]
        return " ".join(w + "." * (k % 12 == 11) for k, w in enumerate(out))

    rows = [(text(kind), kind, int(kind == "prose")) for _ in range(200) for kind in ("prose", "shuffled", "prose", "template")]
    known, unseen = (spark.createDataFrame(x, "text string, kind string, quality int") for x in (rows[:600], rows[600:]))
    score = quality.quality_score(spark, quality.train_quality_model(known))
    right = unseen.groupBy("kind").agg(F.avg(((score(F.col("text")) >= 0.5).cast("int") == F.col("quality")).cast("int")).alias("share"))
    assert min(x.share for x in right.collect()) > 0.9


def test_long_rows_travel_a_few_at_a_time(spark):
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)

    def held(batches):
        for b in batches:
            yield pa.RecordBatch.from_pydict({"bytes": [b.nbytes]})

    rows = spark.range(0, 4000, 1, 1).select(F.repeat(F.lit("word "), 2000).alias("text"))
    sizes = [x.bytes for x in Scratch(spark).write(rows.mapInArrow(held, "bytes long"), "sizes").collect()]
    assert sum(sizes) > 4000 * 10_000 and max(sizes) < 2 * BATCH_BYTES
    assert spark.conf.get(key) == before
