"""Reproducible stratified train / test split, and folds for cross-validation.

Within each category of n jobs the test set holds floor(share * n + 0.5) jobs:
those with the smallest H(split salt, job_key), ties by job_key.

H is uniform on 32 bits, so its top bits cut each category into equal hash
buckets. Rows are ranked only inside their (category, bucket); a table of
bucket sizes (at most categories x buckets rows, so bounded by construction
and broadcast) supplies each bucket's offset within its category. No task
holds more than one bucket of one category.

The last job of each category's test set then tells for any row on its own whether
it is a test row, so wide rows are neither sorted nor joined to their flags.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsignal.config import DEFAULT, TriageConfig
from jobsignal.functions import hash32


def category_ranks(rows: DataFrame, salt: str, label: str, bucket_bits: int = 10) -> DataFrame:
    """Each job's place (from 1) in its category, ordered by a salted hash of its key, and
    the category's size: ``label``, job_key, place, size."""
    keys = rows.select("job_key", label).withColumn("_h", hash32(salt, "job_key")) \
               .withColumn("_b", F.shiftright("_h", 32 - bucket_bits))
    sizes = keys.groupBy(label, "_b").agg(F.count("*").alias("_nb"))
    before = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(label, "_b", F.coalesce(F.sum("_nb").over(before), F.lit(0)).alias("_off"),
                           F.sum("_nb").over(Window.partitionBy(label)).alias("size"))
    in_bucket = Window.partitionBy(label, "_b").orderBy("_h", "job_key")
    ranked = keys.withColumn("_r", F.row_number().over(in_bucket))
    return ranked.join(F.broadcast(offsets), [label, "_b"]) \
                 .select(label, "job_key", (F.col("_off") + F.col("_r")).alias("place"), "size")


def _order(cfg: TriageConfig) -> Column:
    return F.struct(hash32(cfg.split_salt, "job_key").alias("h"), F.col("job_key"))


def last_test_jobs(noisy: DataFrame, cfg: TriageConfig = DEFAULT, label: str = "noisy_category") -> DataFrame:
    """The last job of each category's test set (at most one row per category)."""
    test_n = F.floor(F.lit(cfg.test_share) * F.col("size") + F.lit(0.5))
    ranks = category_ranks(noisy, cfg.split_salt, label)
    return ranks.where(F.col("place") == test_n).select(F.col(label).alias("_category"), _order(cfg).alias("_last"))


def with_test_flags(rows: DataFrame, last: DataFrame, cfg: TriageConfig = DEFAULT, label: str = "noisy_category") -> DataFrame:
    """Add ``in_test`` to each row, given ``last_test_jobs``; null without a key."""
    known = F.col("job_key").isNotNull() & F.col(label).isNotNull()
    in_test = F.when(known, F.coalesce(_order(cfg) <= F.col("_last"), F.lit(False)))
    return rows.join(F.broadcast(last), F.col(label) == F.col("_category"), "left") \
               .select(*rows.columns, in_test.alias("in_test"))


def stratified_split(noisy: DataFrame, cfg: TriageConfig = DEFAULT, label: str = "noisy_category") -> DataFrame:
    """Add ``in_test`` to each row of ``noisy`` (job_key and ``label`` needed)."""
    return with_test_flags(noisy, last_test_jobs(noisy, cfg, label), cfg, label)


def with_folds(rows: DataFrame, folds: int, cfg: TriageConfig = DEFAULT, label: str = "noisy_category") -> DataFrame:
    """Add ``fold`` (from 0): every category is dealt evenly over the folds."""
    dealt = category_ranks(rows, cfg.fold_salt, label).select("job_key", (F.col("place") % folds).cast("int").alias("fold"))
    return rows.join(dealt, "job_key")
