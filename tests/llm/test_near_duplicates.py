"""Near-duplicate texts, vectors and link components against brute force."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobsignal.llm import jaccard, vector_dups
from jobsignal.llm.components import components
from jobsignal.llm.store import Scratch


def groups(ids, links):
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(least[a], least[b])
            changed |= least[a] != m or least[b] != m
            least[a] = least[b] = m
    return least


def shingles(text):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def similar(a, b):
    return bool(a and b) and 100 * len(a & b) >= 75 * len(a | b)


@pytest.fixture(scope="module")
def texts(prose):
    r = random.Random(3)
    base, passage = prose(300, 1).split(), prose(60, 2)
    out = [None, "", "  ", "a", "A", "a b c d", "a b c d e f g h", "x a b c d e f g h", prose(9000, 4)]
    out += [" ".join(base)] * 3
    for k in range(40):  # copies with a few words changed: some are near one another, some only near the first
        copy = list(base)
        for i in r.sample(range(300), k % 9):
            copy[i] = f"new{k}"
        out.append(" ".join(copy))
    chain = prose(200, 5).split()
    for k in range(6):  # every text is near the next one only
        chain = chain[12:] + prose(12, 50 + k).split()
        out.append(" ".join(chain))
    out += [prose(20, 100 + k) + " " + passage + " " + prose(20, 200 + k) for k in range(25)]
    return out + [prose(n, 300 + n) for n in range(5, 40)] + [prose(n, 300 + n) + " end" for n in range(5, 40)]


@pytest.mark.parametrize("block", [2048, 8])
def test_text_groups_equal_brute_force(documents, texts, monkeypatch, block):
    monkeypatch.setattr(jaccard, "CELL_BLOCK", block)
    sets = [shingles(t) for t in texts]
    links = [(i, j) for i, j in itertools.combinations(range(len(texts)), 2) if similar(sets[i], sets[j])]
    want = groups(range(len(texts)), links)
    docs = documents(texts).withColumn("component", F.lit("clash")).repartition(4)
    got = {r.doc_id: r for r in jaccard.near_duplicates(docs).collect()}
    assert {i: r.component_id for i, r in got.items()} == want
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    kept = jaccard.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_text_groups_of_odd_tables(documents, prose):
    assert jaccard.near_duplicates(documents([])).count() == 0
    rows = documents([(1, prose(30, 1)), (1, prose(30, 1)), (None, prose(30, 1)), (2, None), (2, None)])
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in jaccard.near_duplicates(rows).collect())
    assert got == [(0, 0), (1, 1), (1, 1), (2, 2), (2, 2)]
    assert sorted(r.doc_id or 0 for r in jaccard.drop_near_duplicates(rows).collect()) == [0, 1, 2]


def test_pairs_that_their_counts_rule_out_are_not_compared(documents, prose, monkeypatch):
    compared, similar = [], jaccard.similar
    monkeypatch.setattr(jaccard, "similar", lambda pairs, *rest: compared.append(pairs.count()) or similar(pairs, *rest))
    start = prose(5, 70)
    alike = [prose(100, 71) + end for end in ("", " a", " b")]
    found = jaccard.near_duplicates(documents([start + " " + prose(2, 100 + k) for k in range(60)])).collect()
    assert compared == [0, 0] and all(r.component_id == r.doc_id for r in found)
    assert {r.component_id for r in jaccard.near_duplicates(documents(alike)).collect()} == {0} and compared[2] >= 2


def test_tree_finds_every_pair_within_its_bound():
    r = np.random.default_rng(0)
    point = r.poisson(3, (150, 24)).astype(np.uint32)
    point[75:] = point[:75] + (r.random((75, 24)) < 0.1)
    size = point.sum(1).astype(np.int64)
    tree, part = jaccard.Tree(point, size), jaccard.Tree(point[:20], size[:20])
    for other, n in ((tree, 150), (part, 20)):
        got = set(zip(*(x.tolist() for x in tree.pairs(other, 75)), strict=True))
        bound = np.minimum(point[:, None], point[None, :n]).sum(2)
        assert got == set(zip(*(x.tolist() for x in np.nonzero(bound * 175 >= 75 * (size[:, None] + size[None, :n]))), strict=True))


@pytest.mark.parametrize("count", [1, 2, 31, 32, 33, 150])
def test_tree_finds_the_nearest_point_ahead(count):
    r = np.random.default_rng(count)
    point = r.poisson(3, (count, 24)).astype(np.uint32)
    point[count // 2 :] = point[: count - count // 2] + (r.random((count - count // 2, 24)) < 0.2)
    size = point.sum(1).astype(np.int64)
    both = np.minimum(point[:, None], point[None]).sum(2)
    likeness = np.tril(both / (size[:, None] + size[None] - both), -1)
    for percent in (75, 95):
        best = likeness.max(1)
        at = jaccard.Tree(point, size).nearest_ahead(percent)
        assert ((at >= 0) == (best * 100 >= percent)).all()
        assert (likeness[np.arange(count), at] == best)[at >= 0].all() and (at < np.arange(count)).all()


def test_near_copies_are_joined_through_their_centre(documents, prose, monkeypatch):
    monkeypatch.setattr(jaccard, "CELL_BLOCK", 8)
    compared, similar = [], jaccard.similar
    monkeypatch.setattr(jaccard, "similar", lambda pairs, *rest: compared.append(pairs.count()) or similar(pairs, *rest))
    base = prose(400, 9).split()
    copies = [" ".join([*base[: 9 * k], f"new{k}", *base[9 * k + 1 :]]) for k in range(1, 41)]
    found = jaccard.near_duplicates(documents([" ".join(base), *copies])).collect()
    assert {r.component_id for r in found} == {0}
    assert compared == [40, 0]  # one pair for each copy, and nothing left for the second round


@pytest.mark.parametrize("block", [1024, 4])
def test_vector_links_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vector_dups, "BUCKET_BLOCK", block)
    r = np.random.default_rng(1)
    base = r.standard_normal((12, 32))
    rows = [(i, (base[i % 12] + r.standard_normal(32) * 0.09 * (i % 3)).tolist(), i % 2) for i in range(120)]
    rows += [(200, rows[0][1], 0), (201, (np.array(rows[0][1]) * 5).tolist(), 0), (202, rows[0][1], 1), (203, rows[0][1], None)]
    odd = [None, [], [0.0] * 32, [None, *[1.0] * 31], [float("nan")] * 32, [float("inf"), *[1.0] * 31], [1.0, 2.0]]
    rows += [(300 + k, v, 0) for k, v in enumerate(odd)]
    good = [x for x in rows if x[0] < 300 and x[2] is not None]
    unit = np.array([x[1] for x in good])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & np.equal.outer(*[[x[2] for x in good]] * 2)
    links = [(good[i][0], good[j][0]) for i, j in zip(*np.nonzero(np.triu(near, 1)), strict=True)]
    want = groups([x[0] for x in rows], links)
    got = {x.vec_id: x for x in vector_dups.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert {i: x.component_id for i, x in got.items()} == want
    assert {i: x.n_links for i, x in got.items()} == {x[0]: sum(x[0] in pair for pair in links) for x in rows}
    assert all(x.kept == (x.component_id == i) for i, x in got.items())


def test_no_vectors(spark):
    assert vector_dups.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, 100 + k) for k in range(1, 30)] + [(7, 7), (201, 200), (200, 201), (None, 3)]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long"), Scratch(spark), "links").collect()}
    want = groups({x for p in links for x in p if x is not None}, [p for p in links if None not in p])
    assert got == {i: c for i, c in want.items() if i != c}
