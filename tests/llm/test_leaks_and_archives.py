"""Benchmark leaks against a plain tiling, WARC archives by a round trip, and the pipeline."""

import base64
import gzip
import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from jobsignal.llm import leaks, warc
from jobsignal.llm.filters import without_ids
from jobsignal.llm.store import Scratch


def plain_tiling(doc, item, least):
    """Marks the longest match again and again; of equal ones the first in the document, then in the item."""
    free_d, free_i = [True] * len(doc), [True] * len(item)
    while True:
        best = (0, 0, 0)
        for i in range(len(doc)):
            for j in range(len(item)):
                n = 0
                while i + n < len(doc) and j + n < len(item) and doc[i + n] == item[j + n] and free_d[i + n] and free_i[j + n]:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < least:
            return free_i.count(False)
        free_d[i : i + n] = [False] * n
        free_i[j : j + n] = [False] * n


def test_tiles_equal_plain_tiling():
    r = random.Random(0)
    for k in range(400):
        item = [r.randrange(2000) for _ in range(r.randint(5, 40))]
        if k % 2:  # an item that repeats a phrase
            at = r.randrange(len(item))
            item += item[at : at + r.randint(3, 9)]
        doc = []
        for _ in range(r.randint(1, 4)):  # parts of the item that overlap, in any order
            i = r.randrange(len(item))
            doc += [r.randrange(2000) for _ in range(r.randint(0, 3))] + item[i : i + r.randint(3, 30)]
        assert leaks.tiled_words(np.array(doc, np.uint64), np.array(item, np.uint64), 5) == plain_tiling(doc, item, 5), (doc, item)


def test_leaks(spark, documents, prose):
    items = [(k, prose(40, 500 + k)) for k in range(6)] + [(6, prose(40, 500)), (7, "too short"), (8, None), (None, prose(40, 501))]
    first, half = items[0][1], items[1][1].split()
    texts = [
        prose(300, 1) + " " + first.upper().replace(" ", ", ") + " " + prose(10, 2),
        prose(30, 3) + " " + " ".join(half[20:]) + " " + prose(5, 4) + " " + " ".join(half[:20]),
        prose(30, 5) + " " + " ".join(half[:20]),  # half of an item is no leak
        None, "", prose(9000, 6), "too short",
        prose(9000, 7) + " " + items[2][1] + " " + items[3][1],
    ]
    docs = documents([*enumerate(texts), (0, texts[0]), (None, texts[0])]).withColumn("seeds", F.lit("clash"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.item_id, r.coverage, r.n_items) for r in leaks.benchmark_leaks(docs, benchmark).collect()}
    assert got == {0: (0, 1.0, 2), 1: (1, 1.0, 1), 7: (2, 1.0, 2)}
    assert leaks.benchmark_leaks(docs, benchmark.where("false")).count() == 0
    assert leaks.benchmark_leaks(documents([]), benchmark).count() == 0
    left = without_ids(docs, spark.createDataFrame([(0,), (7,)], "doc_id long"), "doc_id")
    assert sorted(r.doc_id for r in left.where("doc_id is not null").collect()) == [1, 2, 3, 4, 5, 6] and left.count() == 7


def test_a_document_is_sent_once_for_many_items(spark, documents, prose, monkeypatch):
    monkeypatch.setattr(leaks, "ITEM_BLOCK", 40)
    items = [(k, f"they all start with these words word{k} " + prose(13, 700 + k)) for k in range(100)]
    texts = [" ".join(text for _, text in items), "they all start with these words " + prose(50, 8), items[3][1]]
    sent, tiles = [], leaks.compare

    def watched(held, pairs, *rest):
        sent.append({r.row: r["count"] for r in pairs.groupBy("row").count().collect()})
        return tiles(held, pairs, *rest)

    monkeypatch.setattr(leaks, "compare", watched)
    found = leaks.benchmark_leaks(documents(texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: (r.item_id, r.n_items) for r in found} == {0: (0, 100), 2: (3, 1)}
    assert sorted(sent[0].values()) == [1, 100]  # the common opening pairs nothing


def test_items_that_repeat_a_phrase_leak(spark, documents, prose):
    items = [(0, " ".join([prose(5, 600)] * 8)), (1, " ".join([prose(14, 601)] * 7)), (2, "la " * 40)]
    texts = [prose(100, 10 + k) + " " + item + " " + prose(100, 20 + k) for k, item in items] + [prose(30, 30) + " " + "la " * 20 + prose(30, 31)]
    found = leaks.benchmark_leaks(documents(texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: (r.item_id, r.coverage) for r in found} == {0: (0, 1.0), 1: (1, 1.0), 2: (2, 1.0)}


def test_archive_round_trip(spark, tmp_path):
    r = random.Random(0)
    html = [None, "", "<p>é</p>", "x" * 400_000, "<p>é</p>", "a\r\n\r\nb", *("".join(r.choices("abcdefgh", k=5000)) for _ in range(30))]
    rows = [(k, f"http://example.com/a b\n{k}" if k else None, h) for k, h in enumerate(html)]
    rows += [(50, "u", html[3]), (51, "u", html[3]), (51, "u", html[3])]
    pages = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), "page_id long, url string, html string").withColumn("sha1", F.lit("clash"))
    folders = [str(tmp_path / x) for x in "ab"]
    files = [warc.write_warc(pages.repartition(n), f"file://{f}", shard_bytes=200_000, file_bytes=9000) for n, f in ((1, folders[0]), (5, folders[1]))]
    names = [{x.path.rpartition("/")[2]: x.bytes for x in f.collect()} for f in files]
    assert len(names[0]) > 5 and names[0] == names[1]
    assert all(open(f"{folders[0]}/{n}", "rb").read() == open(f"{folders[1]}/{n}", "rb").read() for n in names[0])
    first = {}
    for k, _, h in sorted(rows, key=lambda x: x[0]):
        first.setdefault(h or "", k)
    got = sorted(warc.read_warc(files[0]).collect(), key=lambda x: x.page_id)
    for (k, _, h), x in zip(sorted(rows, key=lambda x: x[0]), got, strict=True):
        raw, again = (h or "").encode(), first[h or ""] != k
        digest = base64.b32encode(hashlib.sha1(raw).digest()).decode()
        assert (x.page_id, x.payload_bytes, x.payload_digest) == (k, len(raw), digest)
        assert (x.record_type, x.refers_to, x.payload) == (("revisit", first[h or ""], None) if again else ("response", None, raw))
    with gzip.open(f"{folders[0]}/{min(names[0])}") as f:
        assert f.readline() == b"WARC/1.1\r\n"


def test_archive_options(spark, tmp_path):
    rows = [(5, "u", "ab"), (5, "u", "ab"), (6, "u", "ab"), (7, "u", "abcdef"), (8, "u", "abcdef"), (None, None, "q")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    kinds = lambda least, name: sorted((x.page_id or 0, x.record_type) for x in warc.read_warc(warc.write_warc(pages, f"file://{tmp_path}/{name}", revisit_bytes=least)).collect())
    assert kinds(0, "all") == [(0, "response"), (5, "response"), (5, "revisit"), (6, "revisit"), (7, "response"), (8, "revisit")]
    assert [k for _, k in kinds(3, "long")] == [*["response"] * 5, "revisit"]
    assert warc.read_warc(warc.write_warc(pages.where("false"), f"file://{tmp_path}/none")).count() == 0


def test_scratch_drops_its_own_tables_only(spark, tmp_path):
    scratch = Scratch(spark)
    scratch.write(spark.range(3), "a")
    scratch.drop("a", "other")
    assert scratch.write(spark.range(4), "a").count() == 4


def test_files_of_a_large_shard_roll(spark, tmp_path):
    html = "array_join(transform(sequence(1, 1000), k -> sha2(concat(id, '-', k), 256)), '')"  # hardly compresses
    pages = spark.range(0, 1200, 1, 8).selectExpr("id as page_id", "'http://a.b/' as url", f"{html} as html")
    files = warc.write_warc(pages, f"file://{tmp_path}/archive")
    found = files.orderBy("file").collect()
    assert [(f.shard, f.file) for f in found] == [(0, 0), (0, 1)] and found[0].last_page + 1 == found[1].first_page
    assert (30 << 20) < found[0].bytes <= (32 << 20)
    same = warc.read_warc(files).join(pages, "page_id").where("decode(payload, 'utf-8') = html")
    assert same.count() == 1200
