"""Exact histogram of encoded document lengths, with totals for every context limit."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsignal.llm.tokens import default_vocabulary, encoded

#: Lengths whose running sums are made in one task.
BLOCK = 4096


def length_counts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Number of documents (text) of each encoded length: n_tokens, documents.

    A null or empty text has length 0. Each task counts its own documents first,
    so at most one row per length and batch is shuffled.
    """
    vocabulary = vocabulary or default_vocabulary()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for _, _, _, at in encoded(b.column(0), vocabulary):
                length, n = np.unique(np.diff(at), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(length), pa.array(n)], names=["n_tokens", "documents"])

    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, "n_tokens long, documents long")
    return counted.groupBy("n_tokens").agg(F.sum("documents").alias("documents"))


def length_histogram(counts: DataFrame) -> DataFrame:
    """One row per length in ``counts`` (n_tokens, documents), read as a context limit.

    documents and tokens: of exactly that length. documents_longer, tokens_longer:
    suffix sums over greater lengths. tokens_kept: corpus tokens when every document
    is cut to that length. quantile: share of documents that are not longer. All
    values are exact; an empty input gives no row.
    """
    rows = counts.select("n_tokens", "documents", (F.col("n_tokens") * F.col("documents")).alias("tokens"), F.expr(f"n_tokens div {BLOCK}").alias("block"))
    later, whole = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    blocks = rows.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("d").over(later), F.lit(0)).alias("d_later"),
        F.coalesce(F.sum("t").over(later), F.lit(0)).alias("t_later"),
        F.sum("d").over(whole).alias("d_all"),
        F.sum("t").over(whole).alias("t_all"),
    )
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.join(blocks, "block").select(
        "n_tokens",
        "documents",
        "tokens",
        (F.coalesce(F.sum("documents").over(longer), F.lit(0)) + F.col("d_later")).alias("documents_longer"),
        (F.coalesce(F.sum("tokens").over(longer), F.lit(0)) + F.col("t_later")).alias("tokens_longer"),
        "d_all",
        "t_all",
    )
    return sums.select(
        "n_tokens",
        "documents",
        "tokens",
        "documents_longer",
        "tokens_longer",
        (F.col("t_all") - F.col("tokens_longer") + F.col("n_tokens") * F.col("documents_longer")).alias("tokens_kept"),
        ((F.col("d_all") - F.col("documents_longer")) / F.col("d_all")).alias("quantile"),
    )


def at_limits(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """Per context limit, also between the histogram's lengths: documents that exceed
    it (documents_cut) and corpus tokens after cutting to it (tokens_kept)."""
    asked = histogram.select("n_tokens", "documents", "tokens", F.explode(F.lit([int(x) for x in limits]).cast("array<long>")).alias("context_limit"))
    over = F.col("n_tokens") > F.col("context_limit")
    return asked.groupBy("context_limit").agg(
        F.sum(F.when(over, F.col("documents")).otherwise(0)).alias("documents_cut"),
        F.sum(F.when(over, F.col("context_limit") * F.col("documents")).otherwise(F.col("tokens"))).alias("tokens_kept"),
    )
