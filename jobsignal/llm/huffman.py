"""Token ids in compressed binary files: canonical, length-limited Huffman codes.

One code for the whole corpus comes from global id counts. A file is a row of
frames; a frame holds whole documents, cut into blocks of ``BLOCK`` ids whose bit
offsets are stored, so that all blocks of a frame are decoded side by side.

Frame: b"HTF1", then six little-endian 64-bit numbers (documents, ids, blocks,
payload bytes, bytes of code table, highest id + 1), doc ids (64-bit), ids per
document (64-bit), bits per block (32-bit), the code lengths (deflated bytes) and
the payload. The canonical code follows from its lengths.
"""

from __future__ import annotations

import posixpath
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsignal.llm.packing import with_end
from jobsignal.llm.store import Scratch, one_task_each
from jobsignal.llm.tokens import default_vocabulary, encoded, tokenizer

MAGIC, HEAD = b"HTF1", struct.Struct("<6q")
BLOCK = 256
#: A frame closes once it holds so many ids; a longer document fills one alone.
FRAME_IDS = 1 << 20
FILES = "path string, first_doc long, documents long, ids long"
DOCS = "doc_id long, start long, n_tokens long, ids binary"


def code_lengths(counts: np.ndarray, limit: int = 16) -> np.ndarray:
    """Optimal code lengths of at most ``limit`` bits by package-merge; 0 for ids
    that never occur. Ties go to the smaller id, so the code is the same each time."""
    used = np.flatnonzero(counts)
    out = np.zeros(len(counts), np.uint8)
    if len(used) <= 1:
        out[used] = 1
        return out
    limit = max(limit, int(len(used) - 1).bit_length())
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.float64)
    levels, packages = [], np.zeros(0)
    for _ in range(limit):
        weight = np.concatenate([leaves, packages])
        place = np.argsort(weight, kind="stable")
        levels.append(place < len(leaves))
        weight = weight[place]
        packages = weight[: len(weight) // 2 * 2].reshape(-1, 2).sum(1)
    take = 2 * len(leaves) - 2
    for is_leaf in reversed(levels):
        chosen = int(is_leaf[:take].sum())
        out[order[:chosen]] += 1
        take = 2 * (take - chosen)
    return out


def canonical_codes(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes by (length, id), and the used ids in that order."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    top = int(lengths.max(initial=1))
    span = np.uint64(1) << (top - lengths[order]).astype(np.uint64)
    codes = np.zeros(len(lengths), np.uint64)
    codes[order] = (np.cumsum(span) - span) >> (top - lengths[order]).astype(np.uint64)
    return codes, order


def pack_bits(codes: np.ndarray, lengths: np.ndarray) -> bytes:
    """Write codes one after the other, highest bit first."""
    ends = np.cumsum(lengths.astype(np.int64))
    if not len(ends):
        return b""
    at = ends - lengths
    value = codes << (64 - (at & 31) - lengths).astype(np.uint64)
    word = at >> 5
    heads = np.flatnonzero(np.diff(word, prepend=-1))
    out = np.zeros(int(ends[-1] >> 5) + 2, np.uint64)
    out[word[heads]] = np.add.reduceat(value >> np.uint64(32), heads)
    out[word[heads] + 1] += np.add.reduceat(value & np.uint64(0xFFFFFFFF), heads)
    return out.astype(">u4").tobytes()[: int(ends[-1] + 7) // 8]


def frame(doc_ids: np.ndarray, tokens: np.ndarray, ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray, table: bytes) -> bytes:
    size = lengths[ids]
    bits = np.add.reduceat(size.astype(np.int64), np.arange(0, len(ids), BLOCK)) if len(ids) else np.zeros(0, np.int64)
    payload = pack_bits(codes[ids], size)
    head = HEAD.pack(len(doc_ids), len(ids), len(bits), len(payload), len(table), len(lengths))
    return b"".join([MAGIC, head, doc_ids.astype("<i8").tobytes(), tokens.astype("<i8").tobytes(), bits.astype("<u4").tobytes(), table, payload])


def decoder(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Per possible next ``top`` bits: the id and the length of its code."""
    _, order = canonical_codes(lengths)
    top = int(lengths.max(initial=1))
    repeat = 1 << (top - lengths[order].astype(np.int64))
    ids = np.zeros(1 << top, np.uint32)
    ids[: repeat.sum()] = np.repeat(order, repeat)
    return ids, lengths[ids].astype(np.int64), top


def unpack_bits(payload: bytes, bits: np.ndarray, n: int, table: tuple[np.ndarray, np.ndarray, int]) -> np.ndarray:
    """All blocks together: the k-th id of every block in one step."""
    ids, length, top = table
    raw = np.frombuffer(payload + bytes(8), np.uint8)
    at8 = np.ndarray(len(raw) - 7, ">u8", raw, 0, (1,))
    at = np.cumsum(bits.astype(np.int64)) - bits
    out = np.zeros((len(bits), BLOCK), np.uint32)
    short = n - (len(bits) - 1) * BLOCK
    for k in range(BLOCK if len(bits) > 1 else n):
        if k == short:
            at = at[:-1]
        seen = (at8[at >> 3] << (at & 7).astype(np.uint64)) >> np.uint64(64 - top)
        out[: len(at), k] = ids[seen]
        at = at + length[seen]
    return out.ravel()[:n]


def frames(f) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Doc ids, ids per document and all ids of each frame of an open file."""
    table, made = b"", None
    while (magic := f.read(4)) == MAGIC:
        docs, n, blocks, payload, size, top = HEAD.unpack(f.read(HEAD.size))
        doc_ids, tokens = (np.frombuffer(f.read(8 * docs), "<i8") for _ in range(2))
        bits = np.frombuffer(f.read(4 * blocks), "<u4")
        if (code := f.read(size)) != table:
            table, made = code, decoder(np.frombuffer(zlib.decompress(code), np.uint8, top))
        yield doc_ids, tokens, unpack_bits(f.read(payload), bits, n, made) if n else np.zeros(0, np.uint32)
    if magic:
        raise ValueError("not a token file, or a damaged one")


def tokenized(docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """doc_id and its ids (16-bit where the vocabulary allows, else 32-bit)."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i, j, ids, at in encoded(b.column(1), vocabulary):
                ids, at = with_end(ids, at, end_id)
                raw = ids.astype(kind)
                packed = pa.BinaryArray.from_buffers(pa.binary(), j - i, [None, pa.py_buffer((at * raw.itemsize).astype(np.int32)), pa.py_buffer(raw)])
                yield pa.RecordBatch.from_arrays([b.column(0).slice(i, j - i), packed], names=["doc_id", "ids"])

    kind = id_type(vocabulary)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, "doc_id long, ids binary")


def id_type(vocabulary: str) -> str:
    return "<u2" if tokenizer(vocabulary).tokenizer.get_vocab_size() <= 1 << 16 else "<u4"


def id_counts(ids: DataFrame, kind: str) -> np.ndarray:
    """Occurrences of every id in the corpus: each task counts its own rows, and the
    driver gets one row per id of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for b in batches:
            for x in b.column(0):
                n = np.bincount(np.frombuffer(x.as_buffer(), kind), minlength=len(total))
                n[: len(total)] += total
                total = n
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])

    rows = ids.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(int(rows.id.max()) + 1 if len(rows) else 1, np.int64)
    out[rows.id] = rows.n
    return out


def write_token_files(docs: DataFrame, folder: str, vocabulary: str | None = None, end_id: int = 1, scratch: Scratch | None = None) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into files under ``folder``, in ascending doc_id
    order, and return one row per file: path, first_doc, documents, ids.

    A null or empty text has the end id alone; a null doc_id is written as the least
    64-bit number. Rows with equal doc_id are all kept. A file is written under a
    temporary name and renamed when complete, so a repeated task does no harm; the
    returned table names the files that count.
    """
    vocabulary = vocabulary or default_vocabulary()
    scratch = scratch or Scratch(docs.sparkSession)
    kind = id_type(vocabulary)
    ids = scratch.write(tokenized(docs, vocabulary, end_id), "token-ids")
    lengths = code_lengths(id_counts(ids, kind))
    codes, _ = canonical_codes(lengths)
    table = zlib.compress(lengths.tobytes())
    least = -(1 << 63)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = posixpath.join(root, f"part-{TaskContext.get().partitionId():06d}.htf")
        part = f"{name}.{uuid.uuid4().hex}.tmp"
        docs_held, held, first, documents, total = [], [], None, 0, 0

        def flush(f) -> None:
            own = np.concatenate(held)
            f.write(frame(np.array(docs_held), np.array([len(x) for x in held]), own, lengths, codes, table))
            docs_held.clear()
            held.clear()

        f, n = None, 0
        for b in batches:
            for doc, x in zip(b.column(0).to_pylist(), b.column(1), strict=True):
                f = f or store.open_output_stream(part)
                own = np.frombuffer(x.as_buffer(), kind)
                docs_held.append(least if doc is None else doc)
                held.append(own)
                first = docs_held[-1] if first is None else first
                documents, total, n = documents + 1, total + len(own), n + len(own)
                if n >= FRAME_IDS:
                    flush(f)
                    n = 0
        if f:
            if held:
                flush(f)
            f.close()
            store.move(part, name)
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{posixpath.basename(name)}"]), pa.array([first]), pa.array([documents]), pa.array([total])], names=["path", "first_doc", "documents", "ids"])

    ordered = ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return scratch.write(ordered.mapInArrow(write, FILES), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Decode the files that ``write_token_files`` listed: doc_id, start (ids of all
    documents before it), n_tokens and ids (little-endian unsigned 32-bit)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for path, start in zip(*(c.to_pylist() for c in b.columns), strict=True):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_stream(name) as f:
                    for doc_ids, tokens, ids in frames(f):
                        ends = np.cumsum(tokens)
                        packed = pa.BinaryArray.from_buffers(pa.binary(), len(tokens), [None, pa.py_buffer(np.concatenate([[0], ends * 4]).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
                        yield pa.RecordBatch.from_arrays([pa.array(doc_ids), pa.array(start + ends - tokens), pa.array(tokens), packed], names=["doc_id", "start", "n_tokens", "ids"])
                        start += int(ends[-1])

    before = Window.orderBy("first_doc", "path").rowsBetween(Window.unboundedPreceding, -1)
    at = files.select("path", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))
    return one_task_each(at).mapInArrow(read, DOCS).withColumn("doc_id", F.when(F.col("doc_id") != -(1 << 63), F.col("doc_id")))
