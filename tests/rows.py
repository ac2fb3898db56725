"""Build small source bundles from Python rows for hand-written cases.

All rows built here are made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from jobsignal.sources.readers import Sources
from jobsignal.sources.schemas import SCHEMAS

AS_OF = datetime(2026, 3, 23, tzinfo=timezone.utc)


def ago(days: float, hours: float = 0) -> datetime:
    return AS_OF - timedelta(days=days, hours=hours)


def _rows(name, rows):
    fields = SCHEMAS[name].fieldNames()
    out = []
    for r in rows:
        unknown = set(r) - set(fields)
        assert not unknown, unknown
        out.append(tuple(r.get(f) for f in fields))
    return out


def job(account="ACC1", job_id=1, rev=1, **kw):
    base = dict(entity_id=job_id, account_id=account, job_id=job_id, job_title="Job", job_description="fence repair",
                job_created_timestamp=ago(100), lead_source="direct", lead_id=1, status="New", customer_id=7,
                customer_source="web", last_job_event_ts=ago(100), last_job_event_type="Created",
                entity_revision=rev, is_last_entity_revision=True, loaded_at=ago(1))
    base.update(kw)
    return base


def quote(account="ACC1", job_id=1, quote_id=10, rev=1, **kw):
    base = dict(quote_id=quote_id, account_id=account, job_id=job_id, issued_timestamp=ago(5), valid_until_timestamp=None,
                is_approved=False, is_deleted=False, total=Decimal("100.00"), quote_status="Sent", is_finalized=True,
                job_is_demo=False, last_quote_event_ts=ago(5), entity_revision=rev, is_last_entity_revision=True,
                loaded_at=ago(1))
    base.update(kw)
    return base


def invoice(account="ACC1", job_id=1, invoice_id=20, rev=1, **kw):
    base = dict(invoice_id=invoice_id, account_id=account, job_id=job_id, issued_timestamp=ago(5), paid_timestamp=None,
                due_timestamp=None, total=Decimal("200.00"), invoice_status="Sent", is_finalized=True, is_overdue=False,
                invoice_type="invoice", last_invoice_event_ts=ago(5), entity_revision=rev,
                is_last_entity_revision=True, loaded_at=ago(1))
    base.update(kw)
    return base


def appointment(account="ACC1", job_id=1, appointment_id=30, rev=1, **kw):
    base = dict(appointment_id=appointment_id, account_id=account, job_id=job_id, start_date=ago(3), end_date=None,
                created_date=ago(10), job_is_demo=False, last_appt_event_ts=ago(3), last_appt_event_type="Scheduled",
                entity_revision=rev, is_last_entity_revision=True, loaded_at=ago(1))
    base.update(kw)
    return base


def estimate(account="ACC1", job_id=1, estimate_id=40, rev=1, **kw):
    base = dict(estimate_id=estimate_id, account_id=account, job_id=job_id, estimate_job_description="x",
                cost=Decimal("50.00"), duration=2, estimate_created_ts=ago(20), estimate_updated_ts=ago(20),
                job_is_demo=False, last_estimate_event_ts=ago(20), last_estimate_event_type="Created",
                entity_revision=rev, is_last_entity_revision=True, loaded_at=ago(1))
    base.update(kw)
    return base


def action(account="ACC1", day=date(2026, 3, 20), category="Quote Sent", **kw):
    base = dict(account_id=account, action_timestamp=datetime(day.year, day.month, day.day, 9, tzinfo=timezone.utc),
                action_date=day, event_name="quote_sent", action_category=category, ingested_at=ago(1))
    base.update(kw)
    return base


def bundle(spark, jobs=(), quotes=(), invoices=(), appointments=(), estimates=(), actions=(),
           accounts=("ACC1", "ACC2")) -> Sources:
    def df(name, rows):
        return spark.createDataFrame(_rows(name, rows), SCHEMAS[name])
    cohort = [dict(account_id=a, cohort_name="pilot_a", added_at=ago(200), trade="plumber") for a in accounts]
    return Sources(job_changes=df("job_changes", jobs), quote_changes=df("quote_changes", quotes),
                   invoice_changes=df("invoice_changes", invoices),
                   appointment_changes=df("appointment_changes", appointments),
                   estimate_changes=df("estimate_changes", estimates), ui_actions=df("ui_actions", actions),
                   cohort_members=df("cohort_members", cohort))
