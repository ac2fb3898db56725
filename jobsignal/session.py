"""Spark session defaults and the shared folder jobs write to.

Jobs that write tables (curated sources, stage outputs, streaming state) put
them under the folder the cluster names in ``spark.checkpoint.dir``. When it is
unset and Spark runs in local mode, a fresh scratch folder is taken and set as
the checkpoint folder; on a cluster an unset folder is an error, because a
machine-local folder does not survive the loss of that machine.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Callable, Sequence
from multiprocessing.pool import ThreadPool
from typing import TypeVar

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

import jobsignal

T, R = TypeVar("T"), TypeVar("R")

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}

# The triage plans carry wide CASE projections and many aliases; inferring
# filters from their constraints grows combinatorially while adding nothing
# (every filter the jobs need is written explicitly), so it is switched off.
# Requiring all keys makes every aggregate and window shuffle on its full key:
# after the cohort join Spark would otherwise keep the partitioning by account,
# which leaves all rows of a large account in one task.
# Keys and flags take ten times the room in memory that they take in a shuffle, so
# Spark's usual 64 MB of shuffled rows a task would need gigabytes to sort.
PLAN_CONF = {
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.requireAllClusterKeysForDistribution": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


def prepare(spark: SparkSession) -> SparkSession:
    """A session with the planner settings the triage plans rely on.

    It shares the context of ``spark`` and copies its settings; the caller's own
    session, and so the plans of its other queries, stay as they are.
    """
    if all(spark.conf.get(k, None) == v for k, v in PLAN_CONF.items()):
        return spark
    own = spark.newSession()
    for k, v in {**spark.conf.getAll, **PLAN_CONF}.items():
        if spark.conf.isModifiable(k):
            own.conf.set(k, v)
    return own


def build_session(master: str | None = None, app_name: str = "jobsignal", **conf) -> SparkSession:
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**DEFAULT_CONF, **PLAN_CONF, **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    d = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        if d.startswith("file:"):
            d = d[len("file:"):]
        return d.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    d = tempfile.mkdtemp(prefix="jobsignal-ckpt-")
    sc.setCheckpointDir(d)
    return d


def workspace(spark: SparkSession, job: str, *parts: str) -> str:
    """A folder for ``job``'s tables, stable for the same inputs and version.

    The same inputs map to the same folder, so a stopped job resumes where it
    stopped; a new library version gets a new folder.
    """
    tag = hashlib.sha1("|".join((jobsignal.__version__, *parts)).encode()).hexdigest()[:12]
    path = os.path.join(checkpoint_root(spark), "jobsignal", job, tag)
    os.makedirs(path, exist_ok=True) if "://" not in path else None
    return path


def source_stamp(spark: SparkSession, folder: str) -> str:
    """Changes whenever files in ``folder`` are added, replaced or removed: bytes, number
    of files and time of change of every table in it."""
    where = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = where.getFileSystem(spark._jsc.hadoopConfiguration())
    seen = []
    for f in fs.listStatus(where):
        size = fs.getContentSummary(f.getPath())
        seen.append((f.getPath().getName(), size.getLength(), size.getFileCount(), f.getModificationTime()))
    return repr(sorted(seen))


def materialize(df, label: str = "table"):
    """Write ``df`` once as Parquet under the checkpoint folder and read it back.

    This cuts the lineage in one pass (a reliable RDD checkpoint would compute
    the plan twice), and the columnar copy keeps column pruning for readers.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_root(spark), "jobsignal", "materialized", f"{label}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.parquet(path)


def report_path(spark: SparkSession, sf_dir: str, name: str) -> str:
    """Where the summary ``name`` of a job over ``sf_dir`` is kept, as long as its sources stay as they are."""
    return os.path.join(workspace(spark, "reports", os.path.abspath(sf_dir), source_stamp(spark, sf_dir)), name)


def side_by_side(spark: SparkSession, work: Callable[[T], R], items: Sequence[T], at_once: int = 4) -> list[R]:
    """``work`` of every item, in order. It starts Spark jobs of its own; several run at a
    time, so that one's waits leave no executor idle."""
    with ThreadPool(at_once) as pool:
        return pool.map(inheritable_thread_target(spark)(work), items, chunksize=1)
