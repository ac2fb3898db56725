"""Correct stored decisions after change-log rows arrived weeks late.

Only the jobs that a late row can touch are triaged again: its own job, and every job that
its quote, invoice, appointment or estimate ever named. All others keep their stored rows.
"""

from __future__ import annotations

import os
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsignal.functions.dates import MICROS_PER_DAY
from jobsignal.operators import actions as A
from jobsignal.operators import metrics as M
from jobsignal.operators.history import EVENT_TIME
from jobsignal.queries import Triage
from jobsignal.session import materialize, source_stamp, workspace
from jobsignal.sources.current import job_key
from jobsignal.sources.readers import Sources
from jobsignal.sources.schemas import ENTITY_ID
from jobsignal.sources.versioned import LatestTable

KEY = ["account_id", "job_id"]
DECISION = "account_id string, job_id long, category string, action_type string, run long"


def is_late(log: str, days: int) -> Column:
    """Whether a row of ``log`` was loaded ``days`` or more after its event; false without an event time."""
    lag = F.unix_micros("loaded_at") - F.unix_micros(EVENT_TIME[log])
    return F.coalesce(lag >= days * MICROS_PER_DAY, F.lit(False))


def without_late_rows(src: Sources, days: int) -> Sources:
    return replace(src, **{log: src.get(log).where(~is_late(log, days)) for log in EVENT_TIME})


def touched_jobs(src: Sources, days: int) -> DataFrame:
    """Keys of the jobs whose state a late row may change."""
    found = []
    for log, own in ((n, ["account_id", ENTITY_ID[n]]) for n in EVENT_TIME):
        late = src.get(log).where(is_late(log, days)).select(*own).distinct()
        found.append(late if own == KEY else src.get(log).join(late, own, "left_semi").select(*KEY))
    return reduce(DataFrame.union, found).where("job_id is not null").distinct()


def of_jobs(src: Sources, jobs: DataFrame) -> Sources:
    """The logs of ``jobs`` and of all entities that ever named one of them, whole histories
    included, so that their current state comes out the same."""
    logs = {}
    for log in EVENT_TIME:
        rows, own = src.get(log), ["account_id", ENTITY_ID[log]]
        entities = jobs if own == KEY else rows.join(jobs, KEY, "left_semi").select(*own).distinct()
        logs[log] = rows.join(entities, own, "left_semi")
    return replace(src, **logs)


def decisions(t: Triage) -> DataFrame:
    """Rule-based category and next action of each cohort job. Actions follow the stand-in
    scores, which depend on a job alone, so a part of the jobs gets the same ones as all."""
    t = t.written()
    scores = M.fixture_scores(t.noisy.withColumn("in_test", F.lit(False)))
    actions = A.recommend_next_action(scores, t.st).select(*KEY, F.col("next_action_type").alias("action_type"))
    return t.labels.select(*KEY, F.col("v1_category").alias("category")).join(actions, KEY)


def replay_late_rows(table: LatestTable, t: Triage, days: int) -> None:
    """Put the decisions that late rows of ``t`` change in place of the stored ones. Only rows
    that differ are written; a second replay writes nothing."""
    jobs = materialize(touched_jobs(t.src, days), "touched_jobs")
    new = materialize(decisions(Triage(t.spark, of_jobs(t.src, jobs), t.cfg)), "corrected_decisions")
    same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in new.columns]
    changed = new.alias("new").join(table.read().alias("old"), same, "left_anti")
    if not changed.isEmpty():
        run = table.rows().agg(F.coalesce(F.max("run"), F.lit(0))).first()[0] + 1
        table.add(changed.withColumn("run", F.lit(run).cast("long")))


def corrections(table: LatestTable) -> DataFrame:
    """Jobs whose stored decision differs from that of the first run."""
    first = table.rows().where("run = 0").select(*KEY, F.col("category").alias("old_category"), F.col("action_type").alias("old_action_type"), F.lit(True).alias("known"))
    both = table.read().where("run > 0").join(first, KEY, "left")
    same = F.col("category").eqNullSafe(F.col("old_category")) & F.col("action_type").eqNullSafe(F.col("old_action_type"))
    return both.where(F.col("known").isNull() | ~same).select(
        job_key().alias("job_key"), "account_id", "old_category", F.col("category").alias("new_category"), "old_action_type", F.col("action_type").alias("new_action_type"))


def late_load_backfill(spark: SparkSession, sf_dir: str, days: int = 14) -> DataFrame:
    """Store the decisions as they were without the rows that came ``days`` days late or later,
    correct them by replaying these rows, and list what changed."""
    t = Triage.from_dir(spark, sf_dir)
    root = workspace(spark, "decisions", os.path.abspath(sf_dir), source_stamp(spark, sf_dir), str(days))
    table = LatestTable(t.spark, root, t.spark.createDataFrame([], DECISION).schema, KEY, "run")
    if not table.parts()[1]:
        before = decisions(Triage(t.spark, without_late_rows(t.src, days), t.cfg))
        table.add(before.withColumn("run", F.lit(0).cast("long")))
    replay_late_rows(table, t, days)
    return corrections(table)
