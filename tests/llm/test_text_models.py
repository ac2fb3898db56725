"""Quality, language and personal-data models: held-out accuracy, brute-force decoding."""

import itertools
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from jobsignal.llm import language, pii, quality
from jobsignal.llm.crf import Lanes, long_marginals, marginals, viterbi
from jobsignal.llm.pii_examples import labelled_examples
from jobsignal.llm.words import chunks


def test_chain_decoding_equals_enumeration():
    r = np.random.default_rng(0)
    emission, follow = r.standard_normal((11, 3)), r.standard_normal((3, 3))
    start, size = np.array([0, 2, 7]), np.array([2, 5, 4])
    share, pairs = marginals(emission, follow, Lanes.of(start, size))
    best = viterbi(emission, follow, Lanes.of(start, size))
    want_pairs = np.zeros((3, 3))
    for s, n in zip(start, size, strict=True):
        paths = list(itertools.product(range(3), repeat=int(n)))
        score = np.array([sum(emission[s + t, y] for t, y in enumerate(p)) + sum(follow[a, b] for a, b in itertools.pairwise(p)) for p in paths])
        weight = np.exp(score) / np.exp(score).sum()
        assert tuple(best[s : s + n]) == paths[int(score.argmax())]
        for t in range(n):
            assert share[s + t] == pytest.approx([sum(w for w, p in zip(weight, paths, strict=True) if p[t] == y) for y in range(3)])
        for w, p in zip(weight, paths, strict=True):
            for a, b in itertools.pairwise(p):
                want_pairs[a, b] += w
    assert pairs == pytest.approx(want_pairs)


def test_long_rows_equal_one_pass_over_each():
    r = np.random.default_rng(1)
    rows = np.cumsum([0, 0, 1, 7, 8, 9, 40, 0, 16, 3])
    emission, follow = 3 * r.standard_normal((rows[-1], 3)), 3 * r.standard_normal((3, 3))
    size = np.diff(rows)
    whole, _ = marginals(emission, follow, Lanes.of(rows[:-1][size > 0], size[size > 0]))
    for block in (1, 8, 64):
        assert long_marginals(emission, follow, rows, block) == pytest.approx(whole)


NORTH = ("ka", "lo", "mi", "ter", "an")
SOUTH = ("sou", "bé", "dri", "pol", "éu")


def test_languages_of_unseen_and_mixed_texts(documents, prose):
    known = documents([(k, prose(40, k, (NORTH, SOUTH)[k % 2]), ("north", "south")[k % 2]) for k in range(60)])
    model, langs = language.train_language_model(known)
    assert langs == ["north", "south"]
    texts = [prose(50, 900, NORTH), prose(50, 901, SOUTH), prose(90, 902, NORTH) + " " + prose(40, 903, SOUTH), None, "", " 123 !? ", prose(9000, 904, SOUTH)]
    found = language.detect_language(documents([*enumerate(texts), (0, texts[0]), (None, texts[1])]).withColumn("score", F.lit("clash")), model, langs)
    got = [(r.doc_id, r.lang_pred) for r in found.collect()]
    assert got == [(0, "north"), (1, "south"), (2, "north"), (3, "und"), (4, "und"), (5, "und"), (6, "south"), (0, "north"), (None, "south")]
    scores = [r.score for r in found.collect()]
    assert scores[0] > 0.95 and 0.55 < scores[2] < 0.85 and scores[3] == 0
    nothing, none = language.train_language_model(documents([]))
    assert [r.lang_pred for r in language.detect_language(documents(["abc"]), nothing, none).collect()] == ["und"]
    assert language.detect_language(documents([]), model, langs).count() == 0


def test_all_of_a_text_without_spaces_counts(documents, prose):
    known = documents([(k, prose(40, k, (NORTH, SOUTH)[k % 2]).replace(" ", ""), ("north", "south")[k % 2]) for k in range(60)])
    model, langs = language.train_language_model(known)
    north, south = (prose(300, 910, x).replace(" ", "") for x in (NORTH, SOUTH))
    texts = [north[:100] + south[:900] + north[:10], south[:100] + north[:900] + south[:10]]
    assert [r.lang_pred for r in language.detect_language(documents(texts), model, langs).collect()] == ["south", "north"]


def test_rare_languages_are_learned(documents, prose):
    rare = [f"rare{k}" for k in range(5)]
    known = [(k, prose(20, k, NORTH), "north") for k in range(1000)] + [(1000 + k, f"{x} {x}on {x}um", x) for k, x in enumerate(rare)]
    model, langs = language.train_language_model(documents(known), most_documents=50)
    assert langs == ["north", *rare]


def test_long_runs_are_cut_between_characters():
    text = ["語" * 100 + " ab " + "é" * 33, "", "x" * 64]
    for _, _, data, rows in chunks(pa.array(text)):
        words = language.label_words(data, rows)
    parts = [data[i:j].tobytes().decode() for i, j in zip(words.start, words.end, strict=True)]
    assert "".join(parts) == "".join(text).replace(" ", "") and max(len(p.encode()) for p in parts) < 68
    assert words.row_start.tolist() == [0, len(parts) - 1, len(parts) - 1, len(parts)]


def test_quality_of_unseen_texts(spark, prose):
    r = random.Random(0)

    def junk(seed):
        words = prose(60, seed).split()
        return " ".join(w + r.choice(["###", "%%", "!!"]) for w in words) if seed % 2 else " ".join(w for w in words[:12] for _ in range(5))

    # a bad document has good passages too: the labels only say that one of its parts is junk
    rows = [(prose(150, k) + (" " + junk(k) + " " + junk(k + 1) if k % 3 == 0 else ""), int(k % 3 != 0)) for k in range(240)]
    known = spark.createDataFrame([*rows[:180], (None, 1), ("", 0), ("a b", None)], "text string, quality int")
    score = quality.quality_score(spark, quality.train_quality_model(known))
    tested = spark.createDataFrame(rows[180:], "text string, quality int").select("quality", score(F.col("text")).alias("score")).collect()
    assert np.mean([(x.score >= 0.5) == x.quality for x in tested]) > 0.9
    odd = spark.createDataFrame([(None,), ("",), ("  ",), (prose(20_000, 5),)], "text string").select(score(F.col("text")).alias("s")).collect()
    assert [x.s for x in odd[:3]] == [0, 0, 0] and odd[3].s > 0.5
    blank = quality.train_quality_model(known.where("false"))
    assert 0 <= spark.createDataFrame([("a b c",)], "text string").select(quality.quality_score(spark, blank)(F.col("text"))).first()[0] <= 1


def plain_spans(text):
    """The fixed patterns as they are stated, without regard to time."""
    out = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) < 256]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()][::-1]
        if 14 <= len(digits) <= 19 and sum(x if k % 2 == 0 else sum(divmod(2 * x, 10)) for k, x in enumerate(digits)) % 10 == 0:
            out.append((m.start(), 2, m.end()))
    out += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return ",".join(f"{pii.KINDS[k]}:{a}:{b}" for a, k, b in sorted(out))


def test_patterns_equal_their_statement():
    r = random.Random(0)
    pieces = ["a", "é", "@", ".", "-", "+", " ", "(", ")", "1", "23", "255", "256", "4111111111111111", "b.c", "x@y.zz", "_", "%", "10.0.0.1", "0" * 15]
    for _ in range(20_000):
        text = "".join(r.choices(pieces, k=r.randint(1, 14)))
        assert pii.joined(pii.pattern_spans(text)) == plain_spans(text), text
    long = "a" * 300_000 + " " + "1" * 300_000 + " " + "+1" * 100_000
    assert pii.pattern_spans(long) == []
    zeros = "0" * 5000
    assert pii.joined(pii.pattern_spans(f"{zeros}1.2.3.4 {zeros}256.1.1.1 {zeros}.0.0.0")) == "ip:0:5007,ip:10018:15024"


def test_words_around_signs_are_those_of_the_whole_text():
    r = random.Random(1)
    for _ in range(500):
        words = r.choices(["a", "bc", "1", "x@y"], [30, 30, 1, 1], k=r.randint(0, 90))
        text, near = " ".join(words), set()
        for i, w in enumerate(words):
            near |= set(range(i - pii.AROUND, i + pii.AROUND + 1)) if pii.SIGN.search(w) else set()
        number = {m.start(): i for i, m in enumerate(pii.WORD.finditer(text))}
        found = []
        for own, low, high in pii.sequences(text):
            plain = [w[0] for w in own]
            for k in range(low, high):
                i = number[own[k].start()]
                found.append(i)
                assert pii.word_features(plain, k) == pii.word_features(words, i)
        assert found == sorted(near & set(range(len(words))))


def test_long_texts_take_little_memory(span_model):
    text = "word " * 2_000_000 + "call (212) 555-0134 now " + "word " * 2_000_000  # a made-up number
    tracemalloc.start()
    assert pii.model_spans([text], span_model) == [[(10_000_005, 10_000_019, "phone")]]
    assert tracemalloc.get_traced_memory()[1] < len(text) / 2
    tracemalloc.stop()


@pytest.fixture(scope="module")
def span_model(spark):
    return pii.train_span_model(spark.createDataFrame(labelled_examples(), "text string, spans string"))


def test_model_adds_other_forms_and_little_else(documents, span_model, prose):
    # addresses and numbers are made up for the test
    texts = [
        f"{prose(9, 1)} (212) 555-0134 {prose(9, 2)}",
        f"{prose(9, 3)} kalo [at] terami [dot] com {prose(9, 4)}",
        f"{prose(9, 5)} mika@example.org, {prose(9, 6)}",
        f"{prose(5, 7)} 2024-05-06 {prose(5, 8)} 12:30 {prose(5, 9)} 3.14 {prose(5, 10)} 1200 v2.3.1",
        None, "", prose(20_000, 11),
    ]
    docs = documents([*texts, texts[0]]).withColumn("spans", F.lit("clash"))
    rows = pii.find_personal_data(docs, span_model).collect()
    found = [[texts[r.doc_id % 7][int(a) : int(b)] for _, a, b in (s.split(":") for s in r.spans.split(",") if s)] for r in rows]
    assert found == [["(212) 555-0134"], ["kalo [at] terami [dot] com"], ["mika@example.org"], [], [], [], [], ["(212) 555-0134"]]
    assert [bool(r.base_spans) for r in rows] == [False, False, True, *[False] * 5]
    clean = pii.redact(docs, span_model).collect()
    assert clean[2].text == texts[2].replace("mika@example.org", "<EMAIL>") and clean[2].n_chars == len(clean[2].text)
    assert clean[4].text is None and clean[6].text == texts[6]
    assert pii.find_personal_data(documents([]), span_model).count() == 0


def test_overlapping_spans_are_replaced_once():
    assert pii.redacted("ab 1234 cd", "card:3:6,phone:4:7") == "ab <CARD> cd"
