"""Resumable stage runner.

A stage writes all of its tables under the run folder, then a completion
marker (a one-row JSON table written by Spark, so it appears whole or not at
all on any file system Spark writes to). A rerun skips every stage whose
marker exists and reads its tables back, so stopping after any stage and
starting again gives the same tables as one uninterrupted run, and a finished
stage is never recomputed. Reading written tables back also cuts the lineage
between stages.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from jobsignal.sources.writers import write_table


def read_marker(spark: SparkSession, path: str) -> dict | None:
    try:
        rows = spark.read.schema("info string").json(path).collect()
    except AnalysisException:
        return None
    return json.loads(rows[0]["info"]) if rows else None


def write_marker(spark: SparkSession, path: str, info: dict) -> None:
    spark.createDataFrame([(json.dumps(info, sort_keys=True),)], "info string") \
         .coalesce(1).write.mode("overwrite").json(path)


class StageRunner:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.ran: list[str] = []       # stages computed in this run
        self.skipped: list[str] = []   # stages found complete

    def marker_path(self, stage: str) -> str:
        return os.path.join(self.root, "_stages", stage)

    def done(self, stage: str) -> bool:
        return read_marker(self.spark, self.marker_path(stage)) is not None

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.root, name))

    def run(self, stage: str, build: Callable[[], dict[str, DataFrame]]) -> dict[str, DataFrame]:
        """Compute ``stage`` unless complete; return its tables as read back."""
        info = read_marker(self.spark, self.marker_path(stage))
        if info is not None:
            self.skipped.append(stage)
            return {n: self.table(n) for n in info["tables"]}
        tables = build()
        counts = {n: write_table(df, os.path.join(self.root, n)) for n, df in tables.items()}
        write_marker(self.spark, self.marker_path(stage), {"tables": list(tables), "rows": counts})
        self.ran.append(stage)
        return {n: self.table(n) for n in tables}
