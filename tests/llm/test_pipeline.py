"""The corpus pipeline: every stage's decision takes effect, clean documents get through."""

import random

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, pack, run


def test_stages_drop_and_clean_what_they_should(spark, documents, prose, tmp_path):
    r = random.Random(0)
    good = {k: prose(120, k) for k in range(60)}
    bad = {100 + k: " ".join(w + r.choice(["###", "%%", "!!"]) for w in prose(120, 100 + k).split()) for k in range(30)}
    item = prose(40, 999)
    special = {
        200: good[0],  # a copy
        201: good[1] + " end",  # a near copy
        202: prose(100, 202) + " " + item + " " + prose(100, 203),  # a leak
        203: prose(100, 204) + " kalo.mi@example.org " + prose(100, 205),  # made-up personal data
    }
    folder = str(tmp_path / "tables")
    rows = [*good.items(), *bad.items(), *special.items(), (300, None), (301, "")]
    documents(rows).write.parquet(f"{folder}/documents.parquet")
    labels = [(k, 1, 0) for k in good] + [(k, 0, 0) for k in bad]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, []
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(path := str(tmp_path / f"stage-{k}"))
        docs = spark.read.parquet(path)
        left.append({x.doc_id for x in docs.select("doc_id").collect()})
        assert k == len(STAGES) - 1 or docs.columns == columns
    assert left[0] == {*good, *special}
    assert left[1] == {*good, 202, 203}
    assert left[2] == left[3] == left[4] == {*good, 203}
    cleaned = {x.doc_id: x.text for x in spark.read.parquet(str(tmp_path / "stage-3")).collect()}
    assert cleaned == {**good, 203: special[203].replace("kalo.mi@example.org", "<EMAIL>")}
    assert run(spark, folder).count() == docs.count()


def test_stages_accept_an_empty_table(spark, documents, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    for _, stage in STAGES:
        assert stage(spark, documents([]), folder).count() == 0


def test_sequences_of_equal_length_lie_together(spark, documents, prose):
    packed = pack(spark, documents([prose(50 + k, k) for k in range(40)]), "")
    rows = [(r.part, r.length) for r in packed.select(F.spark_partition_id().alias("part"), "length").collect()]
    assert rows == sorted(rows) and len(set(rows)) > 3
