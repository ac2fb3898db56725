"""Intermediate tables in the folder that the cluster shares for checkpoints."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """A new path under ``spark.checkpoint.dir``, with the file system's scheme.

    Only a local session may leave the setting out; it then gets a scratch
    folder. A cluster without a shared folder is refused.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="jobsignal-llm-")
        spark.sparkContext.setCheckpointDir(root)
    if "://" not in root and not root.startswith("file:"):
        root = f"file://{root}" if root.startswith("/") else root
    return f"{root.rstrip('/')}/llm-{uuid.uuid4().hex}"


#: Bytes of one Arrow batch between Spark and a Python worker. Both hold several at a time.
BATCH_BYTES = 8 << 20


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Let long rows, such as pairs of whole texts, travel a few at a time. Spark counts the
    rows of a batch and allows it 64 MB, which takes several times that in memory."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(key, before)


class Scratch:
    """Tables that one run writes, rereads and drops when they are used up."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = shared_folder(spark)
        self.made: set[str] = set()

    def path(self, name: str) -> str:
        self.made.add(p := f"{self.root}/{name}")
        return p

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write once and read back: later steps neither recompute ``df`` nor
        depend on the executors that made it."""
        with small_batches(self.spark):
            df.write.parquet(p := self.path(name))
        return self.spark.read.schema(df.schema).parquet(p)

    def drop(self, *names: str) -> None:
        """Delete tables that this object wrote; no DataFrame may still read them."""
        for name in names:
            if (p := f"{self.root}/{name}") in self.made:
                self.made.discard(p)
                where = self.spark._jvm.org.apache.hadoop.fs.Path(p)
                where.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(where, True)


def one_task_each(files: DataFrame) -> DataFrame:
    """Deal a manifest out so that every file is read by a task of its own. Without a
    fixed number of partitions, Spark would join such small rows into one task."""
    numbered = files.withColumn("_n", F.row_number().over(Window.orderBy("path")) - 1)
    return numbered.repartitionById(max(1, files.count()), "_n").drop("_n")
