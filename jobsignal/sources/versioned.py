"""A current-state table kept as one Parquet part per batch of changes.

Writing a batch costs as much as the batch holds, however large the table is.
Readers take the latest row per key over all parts, so a batch that is written
again, or in another order, changes nothing. ``compact`` folds all parts into a
new base; parts from before it are no longer read and can be removed by the
folder's own retention.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class LatestTable:
    """``key`` names an entity, ``order`` says which of its rows is the latest."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, key: Sequence[str],
                 order: str = "entity_revision"):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.key, self.order = key, order

    def parts(self) -> tuple[int, list[str]]:
        """The newest generation and the complete parts that it consists of.

        Spark puts a ``_SUCCESS`` file into a folder once all of it is written,
        so a stop during a write leaves the table as it was.
        """
        jvm = self.spark._jvm
        where = jvm.org.apache.hadoop.fs.Path(f"{self.root}/*/_SUCCESS")
        found = where.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(where) or []
        names = [f.getPath().getParent().getName() for f in found]
        generation = max([int(m[1]) for n in names if (m := re.match(r"base-(\d+)-", n))], default=0)
        return generation, [n for n in names if int(n.split("-")[1]) >= generation]

    def rows(self) -> DataFrame:
        """All stored rows, also those that later ones replace."""
        _, parts = self.parts()
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.root}/{p}" for p in parts])

    def read(self) -> DataFrame:
        return keep_latest(self.rows(), self.key, self.order)

    def add(self, changes: DataFrame) -> None:
        generation, _ = self.parts()
        changes.write.parquet(f"{self.root}/part-{generation}-{uuid.uuid4().hex}")

    def compact(self) -> None:
        """Start a new generation from the latest rows. No batch may be added meanwhile."""
        generation, _ = self.parts()
        self.read().write.parquet(f"{self.root}/base-{generation + 1}-{uuid.uuid4().hex}")


def keep_latest(df: DataFrame, key: Sequence[str], order: str = "entity_revision") -> DataFrame:
    """The row with the highest ``order`` per key (equal orders are copies)."""
    w = Window.partitionBy(*key).orderBy(F.col(order).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
