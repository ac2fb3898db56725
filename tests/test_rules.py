"""Hand-written cases for the state, the 19 triage rules and their edges."""

from __future__ import annotations

from decimal import Decimal

from jobsignal.queries import Triage
from tests.rows import action, ago, appointment, bundle, estimate, invoice, job, quote


def labels(spark, **kw):
    t = Triage(spark, bundle(spark, **kw))
    return {r["job_id"]: r for r in t.labels.collect()}


def rule(spark, **kw):
    return {k: v["v1_rule"] for k, v in labels(spark, **kw).items()}


def test_demo_and_cancelled(spark):
    got = rule(spark, jobs=[job(job_id=1, job_title="Demolition"), job(job_id=2, status=" CANCELLED "),
                            job(job_id=3, job_description="the latest"), job(job_id=4)],
               quotes=[quote(job_id=4, job_is_demo=True)])
    assert got == {1: 1, 2: 2, 3: 1, 4: 1}


def test_fully_paid_needs_no_sent_or_overdue(spark):
    got = rule(spark, jobs=[job(job_id=1), job(job_id=2)],
               invoices=[invoice(job_id=1, invoice_id=1, invoice_status="Paid", paid_timestamp=ago(2)),
                         invoice(job_id=1, invoice_id=2, invoice_status="Draft"),
                         invoice(job_id=2, invoice_id=3, invoice_status="Paid", paid_timestamp=ago(2)),
                         invoice(job_id=2, invoice_id=4, invoice_status="Sent")])
    assert got[1] == 3 and got[2] != 3


def test_open_quote_bands(spark):
    ages = {1: 2, 2: 3, 3: 14, 4: 15, 5: 60, 6: 61}
    jobs = [job(job_id=j, status="Quoted", last_job_event_ts=ago(a)) for j, a in ages.items()]
    quotes = [quote(job_id=j, quote_id=j, issued_timestamp=ago(a, 1), last_quote_event_ts=ago(a, 1)) for j, a in ages.items()]
    got = rule(spark, jobs=jobs, quotes=quotes)
    assert got[2] == 7 and got[3] == 7 and got[4] == 11 and got[5] == 11
    assert got[1] not in (7, 11) and got[6] not in (7, 11)


def test_quote_without_issue_date_ages_from_last_event(spark):
    got = labels(spark, jobs=[job(job_id=1, status="Quoted", last_job_event_ts=ago(5))],
                 quotes=[quote(job_id=1, issued_timestamp=None, last_quote_event_ts=ago(5))])
    assert got[1]["v1_rule"] == 7 and got[1]["v1_reasoning"] == "Quote sent 5d ago, warm lead"


def test_quiet_engaged_job_band(spark):
    idle = {1: 13, 2: 14, 3: 60, 4: 61}
    jobs = [job(job_id=j, status="Scheduled", last_job_event_ts=ago(d)) for j, d in idle.items()]
    appts = [appointment(job_id=j, appointment_id=j, start_date=ago(d), last_appt_event_ts=ago(d)) for j, d in idle.items()]
    got = labels(spark, jobs=jobs, appointments=appts)
    assert [got[j]["v1_rule"] for j in (1, 2, 3, 4)] == [19, 14, 14, 16]
    assert got[2]["v1_reasoning"] == "Active job quiet 14d" and got[4]["v1_reasoning"] == "Inactive 61d"


def test_emergency_language_age_edge(spark):
    got = rule(spark, jobs=[job(job_id=1, job_description="burst pipe", job_created_timestamp=ago(13), last_job_event_ts=ago(1)),
                            job(job_id=2, job_description="burst pipe", job_created_timestamp=ago(14), last_job_event_ts=ago(1))])
    assert got[1] == 6 and got[2] != 6


def test_ghost_lead_age_edge(spark):
    got = labels(spark, jobs=[job(job_id=1, job_created_timestamp=ago(29), last_job_event_ts=ago(5)),
                              job(job_id=2, job_created_timestamp=ago(30), last_job_event_ts=ago(5))])
    assert got[1]["v1_rule"] == 19 and got[2]["v1_rule"] == 17
    assert got[2]["v1_reasoning"] == "Ghost lead, 30d old"


def test_children_never_cross_accounts(spark):
    got = Triage(spark, bundle(spark, jobs=[job(account="ACC1", job_id=1), job(account="ACC2", job_id=1)],
                               quotes=[quote(account="ACC2", job_id=1)])).st
    rows = {r["account_id"]: r["quote_count"] for r in got.collect()}
    assert rows == {"ACC1": 0, "ACC2": 1}


def test_sums_not_multiplied_by_joins(spark):
    t = Triage(spark, bundle(spark, jobs=[job()],
                             quotes=[quote(quote_id=1), quote(quote_id=2)],
                             invoices=[invoice(invoice_id=1), invoice(invoice_id=2)]))
    r = t.st.collect()[0]
    assert (r["quote_count"], r["invoice_count"]) == (2, 2)
    assert r["money_at_risk"] == Decimal("600.00")


def test_latest_revision_wins_even_when_late(spark):
    t = Triage(spark, bundle(spark, jobs=[job(rev=2, status="Confirmed", loaded_at=ago(50)),
                                          job(rev=1, status="New", loaded_at=ago(1)),
                                          job(rev=2, status="Confirmed", loaded_at=ago(50))]))
    rows = t.cur.jobs.collect()
    assert len(rows) == 1 and rows[0]["status"] == "Confirmed"


def test_idle_falls_back_to_age_then_999(spark):
    t = Triage(spark, bundle(spark, jobs=[job(job_id=1, last_job_event_ts=None, job_created_timestamp=ago(40)),
                                          job(job_id=2, last_job_event_ts=None, job_created_timestamp=None)]))
    got = {r["job_id"]: r["idle_days"] for r in t.st.collect()}
    assert got == {1: 40, 2: 999}


def test_days_are_floored(spark):
    t = Triage(spark, bundle(spark, jobs=[job(job_id=1, job_created_timestamp=ago(0, 15)),
                                          job(job_id=2, job_created_timestamp=ago(-1))]))
    got = {r["job_id"]: r["days_since_created"] for r in t.st.collect()}
    assert got == {1: 0, 2: -1}


def test_noaction_money_is_zero(spark):
    got = labels(spark, jobs=[job(job_id=1, status="Paid")], quotes=[quote(job_id=1, issued_timestamp=ago(100),
                                                                             last_quote_event_ts=ago(100))])
    assert got[1]["v1_rule"] == 18 and got[1]["v1_reasoning"] == "Job complete"
    assert got[1]["v1_category"] == "NoAction" and got[1]["v1_money_at_risk"] == Decimal("0.00")


def test_empty_children_keep_schema(spark):
    t = Triage(spark, bundle(spark, jobs=[job()], actions=[action()]))
    assert t.labels.count() == 1
    assert t.st.collect()[0]["is_engaged"] is False
