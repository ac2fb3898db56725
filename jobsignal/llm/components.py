"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsignal.llm.store import Scratch


def _stars(both: DataFrame, larger: bool) -> DataFrame:
    """Tie each node's neighbours (the larger ones, or the smaller ones and itself)
    to the least node among it and its neighbours. ``both``: every link both ways."""
    side = both if larger else both.where("b < a")
    least = side.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    tied = side.join(least, "a")
    if larger:
        return tied.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    return tied.where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b"))).distinct()


def components(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """Map every node of ``links`` (a, b: long) but the least of its component to
    that least node: id, component. Links may repeat, in either direction; rows with
    a null or with a = b are ignored.

    Each round is written to the shared folder, so a lost executor costs one round.
    The number of rounds grows with the logarithm of the longest chain.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    mark, k = None, 0
    while True:
        links = scratch.write(links, f"{name}-{k}")
        new = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if k > 1:
            scratch.drop(f"{name}-{k - 2}")
        if new == mark or not new[0]:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        mark, k = new, k + 1
        large = _stars(links.union(links.select("b", "a")), larger=True)
        links = _stars(large, larger=False)
