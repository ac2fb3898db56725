"""Resumable stages, model laws and the end-to-end deliverable."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobsignal.plans.pipeline import TriageRun
from jobsignal.queries import Triage


def _rows(df, key="job_key"):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: str(r))


def test_stopping_after_a_stage_resumes_with_same_tables(spark, sf001):
    a = TriageRun(spark, sf001, root=tempfile.mkdtemp(prefix="run-a-"))
    full = a.features()["feature_matrix"]
    b_root = tempfile.mkdtemp(prefix="run-b-")
    first = TriageRun(spark, sf001, root=b_root)
    first.labels()  # stop after the labelling stage
    again = TriageRun(spark, sf001, root=b_root)
    resumed = again.features()["feature_matrix"]
    assert "extract" in again.runner.skipped and "labels" in again.runner.skipped
    assert "features" in again.runner.ran
    assert _rows(resumed) == _rows(full)


def test_extract_report_counts(spark, sf001):
    run = TriageRun(spark, sf001, root=tempfile.mkdtemp(prefix="run-x-"))
    rep = {r["source"]: r for r in run.extract_report().collect()}
    t = Triage.from_dir(spark, sf001)
    assert rep["jobs"]["current_rows"] == t.cur.jobs.count()
    assert rep["fe_actions"]["current_rows"] == t.cur.fe_actions.count()
    q = run.runner.table("quarantine")
    assert q.count() == sum(r["rows_quarantined"] for r in rep.values())


@pytest.fixture(scope="module")
def trained(spark, sf001):
    t = Triage.from_dir(spark, sf001)
    return t, t.scored


def test_probabilities_sum_to_one(trained):
    _, scored = trained
    s = scored.select((F.col("prob_null") + F.col("prob_cold") + F.col("prob_followup") + F.col("prob_urgent")).alias("s"),
                      "confidence", F.greatest("prob_null", "prob_cold", "prob_followup", "prob_urgent").alias("m"))
    for r in s.collect():
        assert abs(r["s"] - 1) < 1e-9 and r["confidence"] == r["m"]


def test_accuracy_beats_majority_class(trained):
    _, scored = trained
    test = scored.where("in_test").toPandas()
    acc = (test.predicted_category == test.v1_category).mean()
    majority = test.v1_category.value_counts(normalize=True).max()
    assert acc > majority


def test_fit_is_the_penalised_optimum(spark, trained):
    """Gradient of C * sum(w * loss) + |W|^2 / 2 vanishes at the fitted weights."""
    t, _ = trained
    m = t.model
    cols = m.features
    tm = t.training_matrix().where(~F.col("in_test")).toPandas()
    X = tm[cols].fillna({c: (-1.0 if "days_since" in c else 0.0) for c in cols}).to_numpy(float)
    X = (X - np.array([m.means[c] for c in cols])) / np.array([m.scales[c] for c in cols])
    names = ["NoAction", "Cold", "Require Follow Up", "Urgent"]
    y = tm.noisy_category.map({n: i for i, n in enumerate(names)}).to_numpy()
    counts = np.bincount(y, minlength=4)
    present = counts > 0
    w = len(y) / (present.sum() * counts[y])
    W = m.lr.coefficientMatrix.toArray()
    b = m.lr.interceptVector.toArray()
    z = X @ W.T + b
    z -= z.max(axis=1, keepdims=True)
    p = np.exp(z) / np.exp(z).sum(axis=1, keepdims=True)
    Y = np.eye(4)[y]
    grad = m.C * ((p - Y) * w[:, None]).T @ X + W
    assert np.abs(grad).max() / len(y) < 1e-3


def test_frozen_state_scores_new_jobs_the_same_way(spark, trained):
    t, scored = trained
    mat = t.training_matrix()
    again = t.model.score(mat).select("job_key", "prob_urgent")
    a = {r["job_key"]: r["prob_urgent"] for r in again.collect()}
    b = {r["job_key"]: r["prob_urgent"] for r in scored.select("job_key", "prob_urgent").collect()}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-12 for k in a)


def test_end_to_end_deliverable(spark, sf001):
    run = TriageRun(spark, sf001, root=tempfile.mkdtemp(prefix="run-e-"))
    out = run.end_to_end()
    t = Triage.from_dir(spark, sf001)
    assert out.count() == t.cur.jobs.count()
    assert out.select("job_key").distinct().count() == out.count()
    bad = out.where((F.col("predicted_category") == "NoAction") != F.col("next_action_type").isNull())
    assert bad.count() == 0
    summary = run.runner.table("recommendation_account_summary")
    tot = summary.agg(F.sum("total_jobs")).first()[0]
    assert tot == out.count()
    money_jobs = out.agg(F.sum("money_at_risk")).first()[0] or 0.0
    money_acc = summary.agg(F.sum("total_money_at_risk")).first()[0] or 0.0
    assert abs(money_jobs - money_acc) < 1e-6
    rerun = TriageRun(spark, sf001, root=run.root)
    rerun.end_to_end()
    assert rerun.runner.ran == []


def test_job_state_is_built_once_for_all_stages(spark, sf001, tmp_path):
    run = TriageRun(spark, sf001, root=str(tmp_path / "run"))
    run.features()
    run.recommendation(run.fixture(), "actions")
    assert run.runner.ran.count("job_state") == 1
    assert not {"job_title", "job_description", "job_text"} & set(run.runner.table("job_state").columns)


def test_labels_reach_the_matrix_without_a_join(spark, sf001):
    t = Triage.from_dir(spark, sf001).written()
    plan = t.matrix._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == Triage.from_dir(spark, sf001).fe_account._jdf.queryExecution().optimizedPlan().toString().count("Join ") + 1
    want = {r["job_key"]: (r["noisy_category"], r["target"], float(r["v1_money_at_risk"])) for r in t.noisy.collect()}
    assert {r["job_key"]: (r["v1_category"], r["target"], r["v1_money_at_risk"]) for r in t.matrix.collect()} == want
