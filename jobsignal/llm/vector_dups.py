"""Near-duplicate vectors by p-stable hashing, confirmed by exact cosines.

A normalised vector is projected on random Gaussian directions; each projection is
shifted and cut into steps of ``STEP``. ``DIRECTIONS`` steps together name a bucket, once
per table. For unit vectors a cosine of 0.98 is a distance of 0.2; such a pair shares a
bucket of one table with a chance of 0.25 and one of all ``TABLES`` with 0.9999, closer
pairs almost surely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsignal.llm.cells import cell_rows, search_cells, shared_cells
from jobsignal.llm.components import components
from jobsignal.llm.store import Scratch
from jobsignal.llm.words import MIX, mixed

TABLES, DIRECTIONS, STEP, SEED = 32, 8, 1.0, 7
#: Vectors that one task compares with as many others at a time.
BUCKET_BLOCK = 1024
SIGNATURE = "vec_id long, digest binary, cells binary, vector binary"


def buckets(unit: np.ndarray, label: np.ndarray) -> np.ndarray:
    """One bucket per vector and table; vectors of different labels or lengths never share one."""
    r = np.random.default_rng(SEED)
    steps = np.floor((unit @ r.standard_normal((unit.shape[1], TABLES * DIRECTIONS)) + r.random(TABLES * DIRECTIONS) * STEP) / STEP)
    steps = steps.astype(np.int64).astype(np.uint64).reshape(len(unit), TABLES, DIRECTIONS)
    key = mixed(mixed(label.astype(np.int64).astype(np.uint64) + MIX)[:, None] + np.arange(TABLES, dtype=np.uint64) * MIX + np.uint64(unit.shape[1]))
    for k in range(DIRECTIONS):
        key = mixed(key * MIX + steps[:, :, k])
    return key


def unit_vectors(raw: np.ndarray) -> np.ndarray:
    """Scaled to length 1 in double precision; very small and very large values keep their digits."""
    x = raw.astype(np.float64)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def signatures(vectors: DataFrame) -> DataFrame:
    """vec_id, digest of label and vector, buckets and vector (64-bit); nulls for a vector that can't link."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out: list = [(None, None, None)] * len(b)
            label, size = b.column(1).to_pylist(), b.column(2).value_lengths().fill_null(0).to_numpy()
            usable = np.flatnonzero(b.column(3).fill_null(False).to_numpy(zero_copy_only=False))
            for n in np.unique(size[usable]):
                at = usable[size[usable] == n]
                raw = b.column(2).take(pa.array(at)).flatten().to_numpy().reshape(-1, n)
                own = np.array([label[i] for i in at])
                for i, x, cells, y in zip(at, raw, buckets(unit_vectors(raw), own), own, strict=True):
                    out[i] = (xxhash.xxh3_128_digest(x.tobytes() + int(y).to_bytes(8, "little", signed=True)), cells.tobytes(), x.tobytes())
            yield pa.RecordBatch.from_arrays([b.column(0), *(pa.array([x[k] for x in out], pa.binary()) for k in range(3))], names=["vec_id", "digest", "cells", "vector"])

    usable = F.expr("label is not null and embedding is not null and exists(embedding, x -> x <> 0) and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"), usable.alias("usable"))
    return rows.mapInArrow(sign, SIGNATURE)


def local_components(near: np.ndarray) -> np.ndarray:
    """Least index that each row reaches in a symmetric matrix of links."""
    label = np.arange(len(near))
    while True:
        least = np.minimum(label, np.where(near, label, len(near)).min(1))
        least = least[least]
        if (least == label).all():
            return label
        label = least


def bucket_links(members: DataFrame, cosine: float) -> DataFrame:
    """Compare all vectors of a bucket: node, links (vectors linked first here, copies
    included), least (node that these links reach). A pair that shares buckets of several
    tables counts in the first only. ``members``: cell, in_cell, node, copies, cells, vector."""

    def search(rows: pa.Table, left: int) -> Iterator[pa.RecordBatch]:
        node, copies = rows["node"].to_numpy(), rows["copies"].to_numpy()
        cells = np.stack([np.frombuffer(x.as_buffer(), "<u8") for x in rows["cells"].chunk(0)])
        unit = unit_vectors(np.stack([np.frombuffer(x.as_buffer(), "<f8") for x in rows["vector"].chunk(0)]))
        right = left if left < len(rows) else 0
        near = unit[:left] @ unit[right:].T >= cosine
        table = int(np.flatnonzero(cells[0] == np.uint64(rows["cell"][0].as_py() & (1 << 64) - 1))[0])
        for k in range(table):
            near &= cells[:left, k, None] != cells[None, right:, k]
        if right:
            whole = np.zeros((len(rows), len(rows)), bool)
            whole[:left, left:] = near
            near = whole | whole.T
        np.fill_diagonal(near, False)
        links = near @ copies
        some = np.flatnonzero(links)
        if len(some):
            order = np.argsort(node)
            least = np.empty(len(node), np.int64)
            least[order] = node[order][local_components(near[np.ix_(order, order)])]
            yield pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (node, links, least)], names=["node", "links", "least"])

    return search_cells(members, BUCKET_BLOCK, search, "node long, links long, least long")


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.98, scratch: Scratch | None = None) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding, label): vec_id, n_links (other
    vectors of at least that cosine), component_id (least vec_id that links reach), kept
    (vec_id = component_id).

    Only vectors with equal labels link. A vector that is null, empty, zero or holds a
    null or a non-finite number, or has no label, links with nothing. Equal vectors are
    one node, so a mass of copies costs nothing. vec_id is unique; other columns are
    ignored.
    """
    scratch = scratch or Scratch(vectors.sparkSession)
    signed = scratch.write(signatures(vectors), "vectors")
    nodes = scratch.write(signed.where("digest is not null").groupBy("digest").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vector-nodes")
    points = nodes.join(signed.select("digest", F.col("vec_id").alias("node"), "cells", "vector"), ["digest", "node"]).drop("digest")
    cells = scratch.write(cell_rows(points), "buckets")
    members = cells.join(shared_cells(cells), "cell").drop("least").join(points, "node")
    found = scratch.write(bucket_links(members, cosine), "vector-links")
    joined = components(found.select(F.col("node").alias("a"), F.col("least").alias("b")), scratch, "vector-components")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    place = nodes.join(links, "node", "left").join(joined.withColumnRenamed("id", "node"), "node", "left")
    place = place.select("digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component"))
    out = signed.select("vec_id", "digest").join(place, "digest", "left")
    component = F.coalesce("component", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
