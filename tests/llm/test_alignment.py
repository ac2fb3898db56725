"""Aligned tokenizers against an alignment written out byte by byte."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from jobsignal.llm import alignment

TEXTS = [
    "The quick brown foxes aren't jumping, they're thinking about 12,345 things!", "Über größere Maßstäbe — naïve café", "a  b   c", " x ", "tab\tand\nline \n end",
    "<|endoftext|> <s> <0x41> </s>", "日本語のテキスト and emoji 🎉🎉", "a\x1c b\x00 c d", None, "", " ", "with the lower block ▁ in it", "word " * 3000, "x" * 5000, "The quick brown foxes",
]


def plain(own: alignment.Aligner, text: str | None) -> tuple:
    """Groups and links of a whole text, by the sets of bytes that its tokens cover."""
    raw = f" {text}".encode()
    ids = own.a.encode(f" {text}", add_special_tokens=False).ids if text else [], own.b.encode(text) if text else []
    parts = [own.bytes_a[i] for i in ids[0]], [own.bytes_b[i] for i in ids[1]]
    if not text or any(b"".join(p) != raw for p in parts):
        return [], []
    spans = []
    for p in parts:
        ends = [0]
        for x in p:
            ends.append(ends[-1] + len(x))
        spans.append(list(zip(ends, ends[1:])))
    shared = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
    groups = [tuple([i for i, (_, e) in zip(ids[k], spans[k]) if low < e <= high] for k in (0, 1)) for low, high in zip([0, *shared], shared)]
    links = [(a, b) for a, (s, e) in zip(ids[0], spans[0]) for b, (t, f) in zip(ids[1], spans[1]) if s < f and t < e]
    return groups, links


@pytest.fixture(scope="module")
def own():
    folder = os.environ["TOKENIZER_DIR"]
    return alignment.aligner(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


def test_groups_and_links_equal_the_plain_alignment(spark, documents, own):
    docs = documents([(k, t) for k, t in enumerate(TEXTS)] + [(0, TEXTS[0])]).withColumnsRenamed({"lang": "groups"})
    out = alignment.with_link_counts(alignment.align_tokenizers(docs)).collect()
    want = [plain(own, t) for t in [*TEXTS, TEXTS[0]]]
    count = Counter(pair for _, links in want for pair in links)
    best = {}
    for (_, b), n in count.items():
        best[b] = max(n, best.get(b, 0))
    assert sum(not groups for groups, _ in want) == 3  # null, empty, and the text with the block
    expected = []
    for k, (groups, links) in zip([*range(len(TEXTS)), 0], want):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        expected.append((k, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links), text, sum(count[p] == best[p[1]] for p in links), sum(count[p] for p in links)))
    assert sorted(map(tuple, out)) == sorted(expected)


def test_a_long_text_is_the_sum_of_its_parts(own, monkeypatch):
    text = " ".join(t for t in TEXTS if t and "▁" not in t)
    whole = own.texts([text])[0]
    monkeypatch.setattr(alignment, "PART", 50)
    parts = own.texts([text])[0]
    assert whole[1] == parts[1] and all((a == b).all() for a, b in zip((whole[0], *whole[2:]), (parts[0], *parts[2:])))


def test_a_full_cache_starts_afresh(own, monkeypatch):
    want = [x[1] for x in own.texts(TEXTS)]
    monkeypatch.setattr(alignment, "CACHED_WORDS", 5)
    assert [own.texts([t])[0][1] for t in TEXTS] == want


def test_no_documents(spark, documents):
    assert alignment.with_link_counts(alignment.align_tokenizers(documents([]))).count() == 0
