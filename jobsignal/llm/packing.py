"""Pack documents into training sequences of power-of-two lengths.

A document of n tokens is cut into pieces whose lengths are the binary digits of
n, the longest first (and as many full-length pieces as it fills). Every piece is
a sequence of its own: no sequence crosses documents, and none needs padding,
because equal lengths are batched together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsignal.llm.tokens import default_vocabulary, encoded

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long"


def binary_pieces(tokens: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Piece lengths of documents with ``tokens`` tokens each, document after
    document, and the number of pieces of each document."""
    sizes = np.array([longest >> k for k in range(longest.bit_length())])
    digits = np.where(sizes == longest, tokens[:, None] // longest, (tokens[:, None] & sizes) > 0).astype(np.int64)
    return np.repeat(np.tile(sizes, len(tokens)), digits.ravel()), digits.sum(1)


def with_end(ids: np.ndarray, at: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to every row of ids; ``at`` says where rows start."""
    return np.insert(ids, at[1:], end_id), at + np.arange(len(at))


def pack_documents(docs: DataFrame, vocabulary: str | None = None, longest: int = 4096, end_id: int = 2) -> DataFrame:
    """One row per piece of ``docs`` (doc_id, text): doc_id, start (the document's
    tokens before it), length, ids (little-endian unsigned 32-bit), doc_tokens,
    sequence_id and offset (0: the piece starts its sequence).

    ``longest`` is a power of two. Each document's ids end with ``end_id``; a null
    or empty text has that id alone. Rows with a repeated or null doc_id are packed
    each for itself. Other columns are ignored. No shuffle: a piece stays in the
    task that read its document, and sequence ids are unique among all tasks.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    vocabulary = vocabulary or default_vocabulary()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i, j, ids, at in encoded(b.column(1), vocabulary):
                ids, at = with_end(ids, at, end_id)
                tokens = np.diff(at)
                length, pieces = binary_pieces(tokens, longest)
                ends = np.cumsum(length)
                doc = np.repeat(np.arange(i, j), pieces)
                offsets = np.concatenate([[0], ends * 4]).astype(np.int32)
                packed = pa.BinaryArray.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).take(pa.array(doc)), pa.array(ends - length - np.repeat(at[:-1], pieces)), pa.array(length), packed, pa.array(np.repeat(tokens, pieces))],
                    names=["doc_id", "start", "length", "ids", "doc_tokens"],
                )

    cut_up = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)
    return cut_up.select("*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"))


def in_buckets(packed: DataFrame) -> DataFrame:
    """Sequences of equal length next to each other, for batches of equal length. Rows of
    a length are dealt over as many tasks as they fill."""
    return packed.hint("rebalance", "length").sortWithinPartitions("length")


def write_buckets(packed: DataFrame, path: str) -> None:
    """Write sequences as Parquet with one folder per length."""
    in_buckets(packed).write.partitionBy("length").parquet(path)
