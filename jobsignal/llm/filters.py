"""A set test of fixed size, sent to all tasks to spare rows a shuffle."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 24


class BitFilter:
    """True for every 64-bit value in the first column of ``values`` and for few others.
    It takes two megabytes however many values there are; when full, it lets all pass,
    so an exact join has to follow."""

    def __init__(self, values: DataFrame):
        bit = F.pmod(F.col(values.columns[0]), F.lit(BITS))
        rows = values.select(bit.alias("bit")).groupBy(F.expr("bit div 64").alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))").alias("bits")).toPandas()
        words = np.zeros(BITS // 64, np.int64)
        words[rows["word"].to_numpy(np.int64)] = rows["bits"]
        self.sent = values.sparkSession.sparkContext.broadcast(words.view(np.uint64))

    def __getstate__(self):
        return self.sent

    def __setstate__(self, sent):
        self.sent = sent

    def holds(self, values: np.ndarray) -> np.ndarray:
        bit = values.view(np.int64) % BITS
        return (self.sent.value[bit // 64] >> (bit % 64).astype(np.uint64)) & np.uint64(1) == 1

    def test(self, column: Column) -> Column:
        @F.pandas_udf("boolean")
        def maybe(values: pd.Series) -> pd.Series:
            return pd.Series(self.holds(values.to_numpy(np.int64)))

        return maybe(column)


def without_ids(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """``rows`` but those whose ``column`` is in ``ids`` (one column of that name). Only rows
    that the bit filter can't clear are joined; a null stays."""
    key = F.xxhash64(column)
    listed = BitFilter(ids.select(key)).test(key)
    return rows.where(~listed).union(rows.where(listed).join(ids, column, "left_anti"))
