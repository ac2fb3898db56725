"""Incremental upsert of job change rows into a current-state table.

A run reduces the change log to its current rows and adds those that the table lacks or
holds in a lower revision only. When a row was loaded doesn't matter: one of an earlier
day that shows up late is still taken. Per (account_id, job_id) the row with the highest
revision wins, whatever the order of the batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsignal.sources.current import current_jobs
from jobsignal.sources.versioned import LatestTable

KEY = ("account_id", "job_id")


def job_state_table(spark: SparkSession, root: str) -> LatestTable:
    from jobsignal.sources.schemas import JOB_CHANGES
    return LatestTable(spark, root, current_jobs(spark.createDataFrame([], JOB_CHANGES)).schema, KEY)


def merge_job_batch(table: LatestTable, rows: DataFrame) -> None:
    """Upsert raw job change ``rows`` into ``table``."""
    table.add(current_jobs(rows))


def merge_new_days(spark: SparkSession, job_changes: DataFrame, root: str) -> DataFrame:
    """Merge the jobs and revisions of ``job_changes`` that the table at ``root`` lacks."""
    table = job_state_table(spark, root)
    new, old = F.col("new.entity_revision"), F.col("old.entity_revision")
    held = [*(F.col(f"new.{k}").eqNullSafe(F.col(f"old.{k}")) for k in KEY), new.isNull() | (old >= new)]
    table.add(current_jobs(job_changes).alias("new").join(table.rows().alias("old"), held, "left_anti"))
    return table.read()


def incremental_current_state_merge(spark, sf_dir):
    from jobsignal.session import workspace
    from jobsignal.sources.readers import read_source
    root = workspace(spark, "incremental_jobs", os.path.abspath(sf_dir))
    return merge_new_days(spark, read_source(spark, sf_dir, "job_changes"), root)
