"""Token ids, packing, length counts and compressed token files against the plain tokenizer."""

import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from jobsignal.llm import huffman, packing, token_counts
from jobsignal.llm.store import Scratch
from jobsignal.llm.tokens import default_vocabulary, encoded

ODD = [None, "", "  \n\t", "It's I'll don't A.B c!?é Ünï", "a", " x y", "x" * 5000 + " b", "é İ ΣΣ", "<|endoftext|> <|ENDOFTEXT|>", "1 22 a5. ...a", "日本語 текст"]


@pytest.fixture(scope="module")
def texts(prose):
    return ODD + [prose(n, n) for n in (1, 5, 700, 9000)] + [prose(5, 5)]


@pytest.fixture(scope="module")
def plain(texts):
    t = Tokenizer.from_file(default_vocabulary())
    return [t.encode(x or "", add_special_tokens=False).ids for x in texts]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_cached_ids_equal_the_library(texts, plain):
    for i, j, ids, at in encoded(pa.array(texts), default_vocabulary()):
        assert [ids[at[k] : at[k + 1]].tolist() for k in range(j - i)] == plain[i:j]


def test_packing_returns_every_id_once(documents, texts, plain):
    rows = packing.pack_documents(documents(texts)).collect()
    by_doc = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        by_doc.setdefault(r.doc_id, []).append(r)
    assert len({r.sequence_id for r in rows}) == len(rows)
    for k, ids in enumerate(plain):
        own, ids = by_doc[k], [*ids, 2]
        assert b"".join(r.ids for r in own) == np.array(ids, "<u4").tobytes()
        assert [r.start for r in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        assert all(r.length & (r.length - 1) == 0 and r.length <= 4096 and r.doc_tokens == len(ids) for r in own)
        assert len({r.length for r in own if r.length < 4096}) == sum(r.length < 4096 for r in own)


def test_packing_odd_tables(spark, documents, tmp_path):
    assert packing.pack_documents(documents([])).count() == 0
    twice = documents([(7, "a b"), (7, "a b"), (None, "c")]).withColumn("length", F.lit("clash")).withColumn("start", F.lit(1))
    packed = packing.pack_documents(twice)
    assert {r.doc_id for r in packed.collect()} == {7, None}
    packing.write_buckets(packed, str(tmp_path / "buckets"))
    back = spark.read.parquet(str(tmp_path / "buckets"))
    assert back.count() == packed.count() and back.where(F.length("ids") != F.col("length") * 4).count() == 0
    with pytest.raises(ValueError):
        packing.pack_documents(twice, longest=1000)


def test_length_histogram(documents, texts, plain):
    sizes = [len(x) for x in plain]
    histogram = token_counts.length_histogram(token_counts.length_counts(documents(texts).withColumn("n_tokens", F.lit(-1))))
    rows = {r.n_tokens: r for r in histogram.collect()}
    assert set(rows) == set(sizes)
    for n, r in rows.items():
        longer = [x for x in sizes if x > n]
        assert (r.documents, r.tokens, r.documents_longer, r.tokens_longer) == (sizes.count(n), n * sizes.count(n), len(longer), sum(longer))
        assert r.tokens_kept == sum(min(x, n) for x in sizes) and r.quantile == pytest.approx(1 - len(longer) / len(sizes))
    for r in token_counts.at_limits(histogram, [1, 500, 10**9]).collect():
        assert (r.documents_cut, r.tokens_kept) == (sum(x > r.context_limit for x in sizes), sum(min(x, r.context_limit) for x in sizes))
    assert token_counts.length_histogram(token_counts.length_counts(documents([]))).count() == 0


def test_code_lengths_are_optimal_within_the_limit():
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21, 34, 0, 55])  # unlimited, the rarest take nine bits
    free = huffman.code_lengths(counts, 16)
    assert free.max() == 9 and sum(2.0 ** -int(x) for x in free if x) == 1
    short = huffman.code_lengths(counts, 5)
    assert short.max() == 5 and sum(2.0 ** -int(x) for x in short if x) <= 1 and short[9] == 0
    used = sorted(counts[counts > 0], reverse=True)
    fits = (x for x in itertools.combinations_with_replacement(range(1, 6), len(used)) if sum(2.0**-n for n in x) <= 1)
    assert (short * counts).sum() == min(sum(n * c for n, c in zip(x, used, strict=True)) for x in fits)
    assert huffman.code_lengths(np.array([0, 7])).tolist() == [0, 1]


def test_bits_round_trip():
    r = random.Random(1)
    ids = np.array([min(int(r.paretovariate(0.3)), 5000) for _ in range(3000)], np.uint32)
    lengths = huffman.code_lengths(np.bincount(ids))
    codes, _ = huffman.canonical_codes(lengths)
    for n in (1, huffman.BLOCK - 1, huffman.BLOCK, huffman.BLOCK + 1, 3000):
        own = ids[:n]
        bits = np.add.reduceat(lengths[own].astype(np.int64), np.arange(0, n, huffman.BLOCK))
        payload = huffman.pack_bits(codes[own], lengths[own])
        assert (huffman.unpack_bits(payload, bits, n, huffman.decoder(lengths)) == own).all()


def test_token_files_round_trip(spark, documents, texts, plain):
    rows = list(enumerate(texts))
    random.Random(0).shuffle(rows)
    scratch = Scratch(spark)
    docs = documents(rows).withColumn("ids", F.lit("clash")).repartition(3)
    files = huffman.write_token_files(docs, scratch.path("files"), scratch=scratch)
    start = 0
    for r, ids in zip(huffman.read_token_files(files).orderBy("doc_id").collect(), plain, strict=True):
        assert (r.start, r.n_tokens, zlib.crc32(r.ids)) == (start, len(ids) + 1, checksum([*ids, 1]))
        start += len(ids) + 1
    empty = huffman.write_token_files(documents([]), Scratch(spark).path("files"))
    assert huffman.read_token_files(empty).count() == 0
    twice = huffman.read_token_files(huffman.write_token_files(documents([(3, "a"), (3, "a"), (None, "b")]), Scratch(spark).path("files")))
    assert sorted((r.doc_id is None, r.start) for r in twice.collect()) == [(False, 2), (False, 4), (True, 0)]
