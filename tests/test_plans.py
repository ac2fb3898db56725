"""Plan checks: the jobs run inside the JVM (no Python UDFs) and never pair
rows without a key (no cartesian product, no nested-loop join)."""

from __future__ import annotations

import pytest

from jobsignal.catalog import JOBS
from jobsignal.session import prepare

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
             "CartesianProduct", "BroadcastNestedLoopJoin")

JOB_NAMES = ["job_state", "triage_labels", "label_noise", "stratified_split", "fixture_scores", "roc_auc",
             "roc_curve", "amount_quantiles", "job_time_gaps", "account_activity_distribution",
             "frontend_engagement_features", "lead_source_indicators", "final_output", "account_summary",
             "urgent_worklist", "collection_priority_by_account", "imputed_recency_features", "orphan_children"]


@pytest.mark.parametrize("name", JOB_NAMES)
def test_plan_has_no_udf_or_cross_pairing(spark, sf001, name):
    plan = JOBS[name](spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans a {node}"


def test_tasks_take_small_parts_of_a_shuffle(spark):
    """Whatever the caller's session says: rows of keys and flags unpack to ten times their size."""
    other = spark.newSession()
    other.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m")
    assert prepare(other).conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "16m"
    assert other.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "64m"
