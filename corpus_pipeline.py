"""From raw documents to training sequences.

Each stage takes (spark, docs, sf_dir), works on all documents that the one before it
kept, and is written before the next one reads it. All but the last return the columns
of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsignal.llm import jaccard, leaks, packing, pii, quality
from jobsignal.llm.filters import without_ids
from jobsignal.llm.queries import GOOD, quality_model, span_model, table
from jobsignal.llm.store import Scratch


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects; it learns from the labels table."""
    score = quality.quality_score(spark, quality_model(docs, table(spark, sf_dir, "labels")))
    return docs.where(score(F.col("text")) >= GOOD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares three quarters of its word shingles."""
    return jaccard.drop_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark table."""
    scratch = Scratch(spark)
    leaked = leaks.benchmark_leaks(docs, table(spark, sf_dir, "benchmark"), scratch=scratch)
    return without_ids(docs, scratch.write(leaked.select("doc_id"), "leaked"), "doc_id").select(docs.columns)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return pii.redact(docs, span_model(spark))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut documents into training sequences of power-of-two lengths, equal lengths together."""
    return packing.in_buckets(packing.pack_documents(docs))


STAGES = [
    ("quality", keep_good),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_leaks),
    ("personal data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    scratch = Scratch(spark)
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.write(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
