"""Earlier runs redone, against runs over hand-cut sources and small known cases."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from jobsignal import queries as Q
from jobsignal.operators import history as H
from tests.rows import AS_OF, ago, appointment, bundle, invoice, job, quote


def test_monthly_history_never_loses_jobs(spark, sf001):
    rows = Q.triage_history(spark, sf001).collect()
    assert len(rows) == 48 and len({r["run_date"] for r in rows}) == 12
    totals = [sum(r["job_count"] for r in rows if r["run_date"] == d) for d in sorted({r["run_date"] for r in rows})]
    assert totals == sorted(totals) and totals[-1] > 0
    assert all(r["money_at_risk"] == 0 for r in rows if r["category"] == "NoAction")
    at = datetime(2026, 3, 1, tzinfo=timezone.utc)
    t = Q.as_of(Q.Triage.from_dir(spark, sf001), at)
    assert totals[-1] == t.cur.jobs.count()


def test_outcomes_compare_the_same_child(spark):
    """Quote 1 was sent before the first run, quote 2 after it; visit 3 is new, invoice 4 got paid."""
    late = dict(loaded_at=ago(2))
    src = bundle(
        spark, jobs=[job(job_id=k, loaded_at=ago(50)) for k in (1, 2, 3, 4)],
        quotes=[quote(job_id=1, quote_id=1, loaded_at=ago(50)),
                quote(job_id=2, quote_id=2, quote_status="Draft", loaded_at=ago(50)), quote(job_id=2, quote_id=2, rev=2, **late)],
        appointments=[appointment(job_id=3, appointment_id=3, **late)],
        invoices=[invoice(job_id=4, invoice_id=4, loaded_at=ago(50)), invoice(job_id=4, invoice_id=4, rev=2, invoice_status="Paid", **late)])
    new = Q.Triage(spark, src)
    old = Q.as_of(new, ago(7))
    names = ["FollowUpQuote", "SendQuote", "BookAppointment", "ChasePayment"]
    before = spark.createDataFrame([(f"ACC1|{k}", "ACC1", k, n) for k, n in enumerate(names, 1)], "job_key string, account_id string, job_id long, next_action_type string")
    got = {r["job_key"][-1]: r for r in H.action_outcomes(before, before, old.cur, new.cur).collect()}
    flags = {k: {n for n in H.OUTCOME.values() if r[n]} for k, r in got.items()}
    assert flags == {"1": set(), "2": {"quote_sent"}, "3": {"appointment_booked"}, "4": {"invoice_paid"}}
    assert {k: r["action_done"] for k, r in got.items()} == {"1": False, "2": True, "3": True, "4": True}


def test_drift_of_a_shifted_mix(spark):
    schema = "account_id string, predicted_category string, prob_null double, prob_cold double, prob_followup double, prob_urgent double"
    row = lambda a, c: (a, c, 0.1, 0.2, 0.3, 0.4)
    train = spark.createDataFrame([row("A", "Cold"), row("A", "Urgent")], schema)
    new = spark.createDataFrame([row("A", "Urgent"), row("A", "Urgent"), row("B", "Cold")], schema)
    cohort = spark.createDataFrame([("A", "x"), ("B", "y")], "account_id string, cohort_name string")
    got = {(r["cohort_name"], r["category"]): r for r in H.model_drift_report(train, new, cohort).collect()}
    assert len(got) == 8
    r = got["x", "Urgent"]
    assert (r["train_jobs"], r["new_jobs"], r["share_change"], r["mix_shift"], r["prob_change"]) == (1, 2, 0.5, 0.5, pytest.approx(0))
    assert (got["y", "Cold"]["train_jobs"], got["y", "Cold"]["train_share"], got["y", "Cold"]["mix_shift"]) == (0, None, None)


def test_whole_jobs_run(spark, sf001):
    out = Q.action_outcomes(spark, sf001)
    old = Q.as_of(Q.Triage.from_dir(spark, sf001), ago(7))
    assert AS_OF == old.cfg.as_of + (AS_OF - ago(7))
    assert out.count() == Q.A.recommend_next_action(old.fixture, old.st).where("next_action_type is not null").count()
    shares = Q.model_drift_report(spark, sf001).groupBy("cohort_name").agg({"new_share": "sum"}).collect()
    assert shares and all(r[1] == pytest.approx(1) for r in shares)
