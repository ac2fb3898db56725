"""Small cases with answers worked out by hand: rules, actions, metrics, engagement."""

from __future__ import annotations

import os
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from jobsignal.operators import actions as A
from jobsignal.operators import metrics as M
from jobsignal.operators.features import FeatureState
from jobsignal.plans.pipeline import TriageRun
from jobsignal.queries import Triage, cohort_jobs, cohort_ui_actions
from jobsignal.session import PLAN_CONF, prepare
from tests.rows import action, ago, appointment, bundle, estimate, invoice, job, quote


def test_rules_with_one_job_each(spark):
    fresh = dict(last_job_event_ts=ago(5))
    jobs = [
        job(job_id=4, status="Work Completed", **fresh), job(job_id=5, status="Work Completed", **fresh),
        job(job_id=8, status="Quoted", **fresh), job(job_id=9, status="Scheduled", last_job_event_ts=ago(20)),
        job(job_id=10, status="New", **fresh), job(job_id=12, status="Confirmed", **fresh),
        job(job_id=13, status="Scheduled", **fresh), job(job_id=15, status="New", **fresh),
    ]
    old = dict(last_invoice_event_ts=ago(20), issued_timestamp=ago(20))
    t = Triage(spark, bundle(
        spark, jobs=jobs,
        quotes=[quote(job_id=8, quote_id=8, quote_status="Approved", is_approved=True),
                quote(job_id=10, quote_id=10, quote_status="Draft", issued_timestamp=None)],
        invoices=[invoice(job_id=4, invoice_id=4, invoice_status="Overdue", is_overdue=True),
                  invoice(job_id=9, invoice_id=9, invoice_status="Overdue", is_overdue=True, **old),
                  invoice(job_id=13, invoice_id=13, invoice_status="Draft", issued_timestamp=None)],
        estimates=[estimate(job_id=15, estimate_updated_ts=ago(5), last_estimate_event_ts=ago(5))]))
    got = {r["job_id"]: (r["v1_rule"], r["v1_category"]) for r in t.labels.collect()}
    urgent, follow = "Urgent", "Require Follow Up"
    assert got == {4: (4, urgent), 5: (5, urgent), 8: (8, urgent), 9: (9, follow), 10: (10, follow),
                   12: (12, follow), 13: (13, follow), 15: (15, follow)}


def test_actions_with_one_job_each(spark):
    jobs = [job(job_id=k, status="Confirmed" if k == 8 else "Work Completed" if k == 3 else "Scheduled") for k in range(1, 12)]
    t = Triage(spark, bundle(
        spark, jobs=jobs,
        quotes=[quote(job_id=5, quote_id=5, quote_status="Approved", is_approved=True),
                quote(job_id=6, quote_id=6, quote_status="Draft", issued_timestamp=None), quote(job_id=9, quote_id=9)],
        invoices=[invoice(job_id=2, invoice_id=2, invoice_status="Overdue", is_overdue=True),
                  invoice(job_id=4, invoice_id=4, invoice_status="Draft", issued_timestamp=None)],
        appointments=[appointment(job_id=9, appointment_id=9)], estimates=[estimate(job_id=7)]))
    scores = t.st.select("job_key", "account_id", "job_id", F.when(F.col("job_id") == 1, "NoAction").when(
        F.col("job_id") == 11, "Cold").otherwise("Urgent").alias("predicted_category"))
    got = {r["job_id"]: (r["next_action_type"], r["next_action_entity"]) for r in A.recommend_next_action(scores, t.st).collect()}
    assert got == {1: (None, None), 2: ("ChasePayment", "Invoice"), 3: ("CreateInvoice", "Invoice"),
                   4: ("SendInvoice", "Invoice"), 5: ("BookAppointment", "Appointment"), 6: ("SendQuote", "Quote"),
                   7: ("CreateQuote", "Quote"), 8: ("BookAppointment", "Appointment"), 9: ("FollowUpQuote", "Quote"),
                   10: ("CreateQuote", "Quote"), 11: ("ReviewJob", "Job")}


def test_metrics_of_five_scores(spark):
    """Urgent scores 0.9 and 0.4 against 0.5 and 0.1: three of four pairs are in order."""
    rows = [("Urgent", "Urgent", 0.1, 0.9, True), ("Urgent", "Cold", 0.6, 0.4, True), ("Cold", "Urgent", 0.5, 0.5, True),
            ("Cold", "Cold", 0.9, 0.1, True), ("Cold", "Urgent", 0.0, 1.0, False)]
    df = spark.createDataFrame(rows, "v1_category string, predicted_category string, prob_cold double, prob_urgent double, in_test boolean")
    df = df.withColumns({"prob_null": F.lit(0.0), "prob_followup": F.lit(0.0), "confidence": F.greatest("prob_cold", "prob_urgent")})
    auc = {r["class"]: r["auc"] for r in M.roc_auc(df).collect()}
    assert auc["Urgent"] == pytest.approx(0.75) and auc["Cold"] == pytest.approx(0.75) and auc["NoAction"] is None
    curve = sorted((r["threshold"], r["fpr"], r["tpr"]) for r in M.roc_curve(df).where("class = 'Urgent'").collect())
    assert curve == [(0.1, 1.0, 1.0), (0.4, 0.5, 1.0), (0.5, 0.5, 0.5), (0.9, 0.0, 0.5)]
    report = {r["label"]: r for r in M.classification_report(df).collect()}
    assert (report["Urgent"]["precision"], report["Urgent"]["recall"], report["accuracy"]["f1"], report["accuracy"]["support"]) == (0.5, 0.5, 0.5, 4)


def test_account_without_a_dated_action_has_no_velocity(spark):
    undated = dict(action_date=None, action_timestamp=None)
    t = Triage(spark, bundle(spark, jobs=[job()], actions=[
        action(**undated), action(category="Note Added", **undated),
        action("ACC2", date(2026, 3, 20)), action("ACC2", date(2026, 3, 21), "Note Added"), action("ACC2", date(2026, 3, 23))]))
    got = {r["account_id"]: (r["fe_total_action_count"], r["fe_days_since_last_action"], r["fe_action_velocity"]) for r in t.fe_account.collect()}
    assert got == {"ACC1": (2, 0.0, 0.0), "ACC2": (3, 0.0, 0.75)}


def test_similar_lead_sources_get_columns_of_their_own():
    assert FeatureState(["on line", "web", "on-line"]).lead_columns == ["lead_source_on_line", "lead_source_web", "lead_source_on_line_3"]


def test_the_callers_session_keeps_its_settings(spark):
    own = spark.newSession()
    for k in PLAN_CONF:
        own.conf.unset(k)
    before = {k: own.conf.get(k, None) for k in PLAN_CONF}
    assert all(prepare(own).conf.get(k) == v for k, v in PLAN_CONF.items())
    assert {k: own.conf.get(k, None) for k in PLAN_CONF} == before or not any(before.values())


def test_large_accounts_are_split_without_a_broadcast(spark, sf001):
    """After the cohort join each job and action is shuffled by its full key."""
    own = prepare(spark).newSession()
    for k, v in {**PLAN_CONF, "spark.sql.autoBroadcastJoinThreshold": "-1"}.items():
        own.conf.set(k, v)
    for build, key in ((cohort_jobs, "job_id"), (cohort_ui_actions, "action_timestamp")):
        plan = build(own, sf001)._jdf.queryExecution().executedPlan().toString()
        dealt = re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
        assert any("account_id" in keys and key in keys for keys in dealt), build.__name__


def test_changed_sources_are_read_again(spark, sf001, tmp_path):
    for name in os.listdir(sf001):
        os.symlink(os.path.join(sf001, name), tmp_path / name)
    first = {r["source"]: r["rows_read"] for r in TriageRun(spark, str(tmp_path)).extract_report().collect()}
    again = TriageRun(spark, str(tmp_path))
    again.extract_report()
    assert again.runner.ran == []
    jobs = spark.read.parquet(os.path.join(sf001, "job_changes.parquet"))
    os.unlink(tmp_path / "job_changes.parquet")
    jobs.union(jobs).write.parquet(str(tmp_path / "job_changes.parquet"))
    changed = {r["source"]: r["rows_read"] for r in TriageRun(spark, str(tmp_path)).extract_report().collect()}
    assert changed == {**first, "jobs": 2 * first["jobs"]}
