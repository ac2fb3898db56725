"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random

import pytest

from jobsignal.llm import spelling


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(counts: dict[str, int], times: int = 10) -> set[tuple]:
    forms, rows = {}, {}
    for w, n in counts.items():
        others = [o for o in counts if near(w, o)]
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        forms[w] = best if best and counts[best] >= times * n else None
        rows[w] = n, len(others)
    out = set()
    for w, form in forms.items():
        root = w
        while forms[root]:
            root = forms[root]
        out.add((w, form, root, *rows[w], form and counts[form]))
    return out


def made_up_words(count: int) -> dict[str, int]:
    """Words of few syllables with their misspellings, so that many are near each other."""
    r = random.Random(3)
    words = {}
    while len(words) < count:
        w = "".join(r.choices(["than", "ed", "ble", "on", "ti", "ou", "è", "ç", "en", "ß", "Ü"], k=r.randint(1, 5)))
        words[w] = r.choice([1, 2, 3, 30, 31, 400, 5000])
        k = r.randrange(len(w))
        words[w[:k] + w[k + 1 :] or "x"] = 2
    return words


@pytest.mark.parametrize("cell,leaf", [(20_000, 256), (40, 4)])
def test_equals_the_comparison_of_all_pairs(spark, monkeypatch, cell, leaf):
    monkeypatch.setattr(spelling, "CELL", cell)
    monkeypatch.setattr(spelling, "LEAF", leaf)
    counts = made_up_words(700) | {"a" * 300: 5, "a" * 301: 70, "a" * 302: 900, "🎉🎉": 1, "🎉": 10}
    rows = spark.createDataFrame([(w, n, 0) for w, n in counts.items()] + [(None, 3, 0), ("", 4, 0)], "word string, n long, form int")
    assert {tuple(r) for r in spelling.spelling_variants(rows).collect()} == expected(counts)


def test_words_are_whole_runs_of_letters(spark):
    texts = ["Straßen-STRASSEN straßenx1straßen", "ÜBERGANG übergang Übergang", None, "", "abcdefg " * 5000 + "abcdef"]
    got = spelling.count_words(spark.createDataFrame([(t,) for t in texts], "text string"), least_count=1)
    want = {"straßen": 2, "strassen": 1, "straßenx": 1, "Übergang": 2, "übergang": 1, "abcdefg": 5000}
    assert {r["word"]: r["n"] for r in got.collect()} == want


def test_empty_table_and_circles(spark):
    none = spark.createDataFrame([], "word string, n long")
    assert spelling.spelling_variants(none).count() == 0
    with pytest.raises(ValueError):
        spelling.spelling_variants(none, times=1)
