"""Search inside cells of candidate rows, whatever their size.

A cell is a group of rows that may match each other. Cells are dealt out as pairs of
blocks of bounded size, so that a cell that holds a third of all rows becomes many
tasks, each with two blocks in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cell_rows(nodes: DataFrame) -> DataFrame:
    """One row per node and cell: cell, node. ``nodes``: node, cells (64-bit numbers)."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if len(b):
                cells = [np.frombuffer(x.as_buffer(), "<i8") for x in b.column(1)]
                node = np.repeat(b.column(0).to_numpy(), [len(x) for x in cells])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(cells)), pa.array(node)], names=["cell", "node"])

    return nodes.select("node", "cells").mapInArrow(deal, "cell long, node long")


def shared_cells(cells: DataFrame) -> DataFrame:
    """Cells with two nodes or more: cell, least (node), in_cell (rows)."""
    found = cells.groupBy("cell").agg(F.min("node").alias("least"), F.max("node").alias("most"), F.count("*").alias("in_cell"))
    return found.where("least < most").drop("most")


def search_groups(rows: DataFrame, by: list[str], search: Callable[[pa.Table], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Call ``search`` for every group of two rows or more with equal numbers in ``by``,
    the first columns of ``rows``. One group at a time is in memory."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, group = [], None
        for b in batches:
            keys = np.stack([b.column(k).to_numpy() for k in range(len(by))], 1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
            for i, j in zip([0, *cuts.tolist()], [*cuts.tolist(), len(keys)], strict=True):
                if i < j:
                    if (now := tuple(keys[i])) != group:
                        yield from found(held)
                        held, group = [], now
                    held.append(b.slice(i, j - i))
        yield from found(held)

    def found(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if sum(map(len, held)) > 1:
            yield from search(pa.Table.from_batches(held).combine_chunks())

    return rows.repartition(*by).sortWithinPartitions(*by).mapInArrow(run, schema)


def search_cells(members: DataFrame, block: int, search: Callable[[pa.Table, int], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Call ``search(rows, left)`` for every pair of blocks of every cell.

    ``members``: cell, node, in_cell and what the search needs. ``rows`` is sorted by
    block; its first ``left`` rows are one block, the others the second, and with
    ``left == len(rows)`` one block is to be searched in itself. Every pair of rows of a
    cell meets in exactly one call. Blocks hold about ``block`` rows.
    """
    blocks = F.ceil(F.col("in_cell") / block).cast("int")
    own = members.withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    dealt = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rest = [c for c in members.columns if c not in ("cell", "in_cell")]
    dealt = dealt.select("cell", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", *rest)

    def both(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        if rows["i"][0] == rows["j"][0]:
            yield from search(rows, len(rows))
            return
        rows = rows.sort_by("own")
        left = int(np.searchsorted(rows["own"].to_numpy(), rows["i"][0].as_py(), "right"))
        if 0 < left < len(rows):
            yield from search(rows, left)

    return search_groups(dealt, ["cell", "i", "j"], both, schema)
