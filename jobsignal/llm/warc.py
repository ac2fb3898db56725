"""WARC archives from a table of pages: sorted, sharded and the same on every run.

Records are ordered by page_id and cut into shards at ids that depend on the table
alone. A shard is written to files that roll at a compressed size. Headers and digests
are made anew; a page whose payload was already archived becomes a revisit record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import posixpath
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsignal.llm.store import Scratch, one_task_each

FILES = "path string, shard long, file int, records long, bytes long, first_page long, last_page long"
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
#: Ids taken, by their hash, to place the shard bounds.
BOUND_SAMPLE = 10_000
#: Response records that the sort carries ready-made.
MEMBERS = "shard int, page_id long, sha1 binary, refers_to long, url string, payload_bytes long, record binary"


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def record(kind: str, page_id: int | None, url: str | None, date: str, payload_sha1: bytes, size: int, payload: bytes = b"", refers_to: int | None = None) -> bytes:
    """One record as a gzip member of its own. A revisit holds the HTTP header alone."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode() + payload
    address = re.sub(r"\s", "%20", url) if url else f"urn:x-page:{page_id}"
    head = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:x-page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": address,
        "WARC-Payload-Digest": f"sha1:{base32(payload_sha1)}",
        "WARC-Block-Digest": f"sha1:{base32(hashlib.sha1(block).digest())}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if kind == "revisit":
        head |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": f"<urn:x-page:{refers_to}>"}
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n"
    return gzip.compress(text.encode() + block + b"\r\n\r\n", mtime=0)


def shard_bounds(pages: DataFrame, shard_bytes: int) -> np.ndarray:
    """Ids at which shards of about ``shard_bytes`` of payload begin. They depend on the
    rows, not on how Spark holds them: the sample is taken by the ids' hash."""
    total = pages.agg(F.count("*"), F.sum("payload_bytes")).first()
    shards = -(-(total[1] or 0) // shard_bytes)
    if shards < 2:
        return np.zeros(0, np.int64)
    every = max(1, total[0] // BOUND_SAMPLE)
    ids = pages.where(F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0).select("page_id").where("page_id is not null").toPandas().page_id.sort_values().to_numpy()
    return np.unique(ids[np.arange(1, shards) * len(ids) // shards]) if len(ids) else np.zeros(0, np.int64)


def write_warc(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z", revisit_bytes: int = 0, shard_bytes: int = 256 << 20, file_bytes: int = 32 << 20, scratch: Scratch | None = None) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) under ``folder``; returns the manifest, one
    row per file: path, shard, file, records, bytes, first_page, last_page.

    A null html is an empty payload. Among equal payloads of at least ``revisit_bytes``
    bytes, the least page_id is a response and the others revisit it; among rows that
    repeat that page_id, one is the response. Shorter payloads are all responses. A null
    page_id sorts first and is named "None". Files are written under temporary names and
    renamed when complete; only files in the manifest count.
    """
    scratch = scratch or Scratch(pages.sparkSession)
    page = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    payload = F.col("html").cast("binary")
    digests = scratch.write(page.select("page_id", F.unhex(F.sha1(payload)).alias("sha1"), F.length(payload).cast("long").alias("payload_bytes")), "digests")
    bounds = shard_bounds(digests, shard_bytes)

    @F.pandas_udf("int")
    def shard(page_id: pd.Series) -> pd.Series:
        return pd.Series(np.where(page_id.isna(), 0, np.searchsorted(bounds, page_id.fillna(0).to_numpy(np.int64), "right")))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(0, len(b), 64):
                part = b.slice(i, 64)
                rows = []
                for at, page_id, url, html in zip(*(c.to_pylist() for c in part.columns), strict=True):
                    raw = html.encode()
                    sha1 = hashlib.sha1(raw).digest()
                    rows.append((at, page_id, sha1, None, url, len(raw), record("response", page_id, url, date, sha1, len(raw), raw)))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int32(), pa.int64(), pa.binary(), pa.int64(), pa.string(), pa.int64(), pa.binary()), strict=True)], names=["shard", "page_id", "sha1", "refers_to", "url", "payload_bytes", "record"])

    first = digests.where(F.col("payload_bytes") >= revisit_bytes).groupBy("sha1").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    again = digests.join(first, "sha1").select(shard("page_id").alias("shard"), "page_id", "sha1", "refers_to").distinct()
    made = page.select(shard("page_id").alias("shard"), "page_id", "url", "html").mapInArrow(build, MEMBERS)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Marks of revisits come right before the rows that they concern."""
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        f, files, at, mark, written = None, 0, None, None, False

        def close() -> pa.RecordBatch:
            f.close()
            store.move(part, name)
            return pa.RecordBatch.from_pylist([{"path": f"{folder}/{posixpath.basename(name)}", "shard": at, "file": files, "records": records, "bytes": size, "first_page": low, "last_page": last}], schema)

        schema = pa.schema([("path", pa.string()), ("shard", pa.int64()), ("file", pa.int32()), ("records", pa.int64()), ("bytes", pa.int64()), ("first_page", pa.int64()), ("last_page", pa.int64())])
        for b in batches:
            for i in range(0, len(b), 256):
                for row in b.slice(i, 256).to_pylist():
                    key = row["page_id"], row["sha1"]
                    if row["record"] is None:
                        mark, refers_to, written = key, row["refers_to"], False
                        continue
                    own = row["record"]
                    if key == mark:
                        if row["page_id"] != refers_to or written:
                            own = record("revisit", row["page_id"], row["url"], date, row["sha1"], row["payload_bytes"], refers_to=refers_to)
                        written = True
                    if f and (row["shard"] != at or size + len(own) > file_bytes):
                        yield close()
                        files, f = (files + 1 if row["shard"] == at else 0), None
                    if not f:
                        at, records, size, low = row["shard"], 0, 0, row["page_id"]
                        name = posixpath.join(root, f"pages-{at:06d}-{files:04d}.warc.gz")
                        part = f"{name}.{uuid.uuid4().hex}.tmp"
                        f = store.open_output_stream(part, compression=None)
                    f.write(own)
                    records, size, last = records + 1, size + len(own), row["page_id"]
        if f:
            yield close()

    marks = again.select("shard", "page_id", "sha1", "refers_to", F.lit(None).cast("string").alias("url"), F.lit(None).cast("long").alias("payload_bytes"), F.lit(None).cast("binary").alias("record"))
    dealt = made.union(marks).repartitionById(len(bounds) + 1, "shard").sortWithinPartitions("shard", "page_id", "sha1", F.col("record").isNotNull())
    return scratch.write(dealt.mapInArrow(write, FILES), "manifest")


def parse(f) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record in an unpacked stream."""
    while line := f.readline():
        if line.strip():
            head = {}
            while (line := f.readline().strip()):
                key, _, value = line.decode().partition(":")
                head[key.lower()] = value.strip()
            yield head, f.read(int(head["content-length"]))


def page_of(record_id: str | None) -> int | None:
    found = re.search(r"urn:x-page:(-?\d+)>", record_id or "")
    return int(found[1]) if found else None


def read_warc(files: DataFrame) -> DataFrame:
    """Records of the files that the manifest lists: page_id, url, payload_bytes and
    payload_digest of the full payload, record_type, refers_to and payload (null for a
    revisit). A response whose payload does not match its digest raises an error."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
        for b in batches:
            for path in b.column(0).to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                rows, held = [], 0
                with store.open_input_stream(name, compression=None) as raw, gzip.open(raw) as f:
                    for head, block in parse(f):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        digest, response = head["warc-payload-digest"].removeprefix("sha1:"), head["warc-type"] == "response"
                        if response and base32(hashlib.sha1(payload).digest()) != digest:
                            raise ValueError(f"{path}: damaged payload of {head['warc-record-id']}")
                        rows.append((page_of(head["warc-record-id"]), head["warc-target-uri"], int(re.search(rb"Content-Length: (\d+)", http)[1]), digest, head["warc-type"], page_of(head.get("warc-refers-to")), payload if response else None))
                        held += len(payload)
                        if held > 8 << 20 or len(rows) > 5000:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    return one_task_each(files.select("path")).mapInArrow(read, RECORDS)
