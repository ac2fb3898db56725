"""The operators over the tables of a source folder: (spark, folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsignal.llm import alignment, huffman, jaccard, language, leaks, packing, pii, quality, token_counts, vector_dups, warc, wrappers
from jobsignal.llm.crf import Chain
from jobsignal.llm.pii_examples import labelled_examples
from jobsignal.llm.sample import bounded_sample
from jobsignal.llm.store import Scratch

#: Score from which a document counts as good.
GOOD = 0.7


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out_fold(column: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold that models never learn from."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % folds == fold, F.lit(False))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document in its training sequence, equal lengths together, with
    a checksum of its ids."""
    packed = packing.pack_documents(table(spark, folder, "documents"))
    # the checksum comes first, so that no ids are shuffled
    return packing.in_buckets(packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"))


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens of every encoded length, and what a context limit there would keep."""
    # written, as the histogram reads the counts twice and encoding is dear
    counts = Scratch(spark).write(token_counts.length_counts(table(spark, folder, "documents")), "length-counts")
    return token_counts.length_histogram(counts)


def compressed_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as compressed token files, read them back, and return each
    document's place, length and checksum."""
    scratch = Scratch(spark)
    files = huffman.write_token_files(table(spark, folder, "documents"), scratch.path("files"), scratch=scratch)
    scratch.drop("token-ids")
    return huffman.read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of texts that share three quarters of their five-word shingles."""
    return jaccard.near_duplicates(table(spark, folder, "documents"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's links and group among the vectors of its label with a cosine of 0.98 or more."""
    return vector_dups.near_duplicate_vectors(table(spark, folder, "embeddings"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and return what each record holds."""
    scratch = Scratch(spark)
    files = warc.write_warc(table(spark, folder, "pages"), scratch.path("warc"), scratch=scratch)
    return warc.read_warc(files).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from four fifths of the documents."""
    docs = table(spark, folder, "documents")
    held_out = held_out_fold("doc_id", 5, 0)
    model, langs = language.train_language_model(docs.where(~held_out))
    return language.detect_language(docs, model, langs).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of e-mail and IP addresses, card and phone numbers in each document."""
    found = pii.find_personal_data(table(spark, folder, "documents").select("doc_id", "text"), span_model(spark))
    counts = [F.regexp_count("base_spans", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def span_model(spark: SparkSession) -> Chain:
    """The personal-data model, trained from the labelled table that comes with the library."""
    return pii.train_span_model(spark.createDataFrame(labelled_examples(), "text string, spans string"))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """Learned from a bounded sample of the labels outside the held-out fold. It is drawn
    before the join, so that no text is shuffled."""
    known = labels.where(~held_out_fold("doc_id", 4, 2)).select("doc_id", "quality")
    known = bounded_sample(known, quality.MOST_DOCUMENTS)
    return quality.train_quality_model(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score, learned from three quarters of the labels."""
    docs = table(spark, folder, "documents")
    score = quality.quality_score(spark, quality_model(docs, table(spark, folder, "labels")))
    return docs.select("doc_id", score(F.col("text")).alias("score")).select("doc_id", held_out_fold("doc_id", 4, 2).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, also with sentences moved."""
    return leaks.benchmark_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, without menus, adverts, footers and comments."""
    return wrappers.main_text(table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document: numbers of tokens, groups and
    links, a checksum of the groups, and how common the document's links are in the corpus."""
    aligned = alignment.align_tokenizers(table(spark, folder, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    counted = alignment.with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
