"""Appointments, payments, sittings, calibration and written reports, on rows whose results are
worked out by hand or by comparing all pairs. All rows are made up for the tests."""

from __future__ import annotations

import random
import re
from datetime import datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from jobsignal import queries as Q
from jobsignal.operators import calibration as CAL
from jobsignal.operators import history as H
from jobsignal.operators import payments as PAY
from jobsignal.operators import schedule
from jobsignal.operators.resubmitted import similar_texts
from jobsignal.operators.rollup import money_rollup
from jobsignal.operators.sittings import before_quotes, sittings
from jobsignal.session import prepare, report_path
from tests.rows import action, ago, appointment, bundle, invoice, job, quote


def triage(spark, **rows) -> Q.Triage:
    return Q.Triage(prepare(spark), bundle(spark, **rows))


def test_clashes_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(schedule, "BLOCK", 4)
    r, rows = random.Random(0), []
    for k in range(120):
        start = ago(r.randint(0, 40), r.randint(0, 3))
        end = start + timedelta(hours=r.choice([0, 1, 2, 5, 30, 500]))
        rows.append(dict(account=r.choice(["ACC1", "ACC1", "ACC2"]), appointment_id=k, start_date=r.choice([start] * 9 + [None]), end_date=end,
                         last_appt_event_type=r.choice(["Scheduled", None, " CANCELED "])))
    live = [a for a in rows if a["start_date"] and a["start_date"] < a["end_date"] and "CANCELED" not in (a["last_appt_event_type"] or "")]
    want = {}
    for a in live:
        own = [b for b in live if b["account"] == a["account"] and b["start_date"] < a["end_date"] and a["start_date"] < b["end_date"]]
        instants = [max(a["start_date"], b["start_date"]) for b in own]
        if len(own) > 1:
            want[a["appointment_id"]] = len(own) - 1, max(sum(b["start_date"] <= t < b["end_date"] for b in own) for t in instants)
    got = Q._clashes(triage(spark, appointments=[appointment(**a) for a in rows] * 2).cur.appointments).collect()
    assert {r["appointment_id"]: (r["clash_count"], r["most_at_once"]) for r in got} == want and len(got) == len(want) > 20


def test_repeated_requests_equal_a_comparison_of_all_pairs(spark):
    r, jobs = random.Random(5), []
    texts = [" ".join(r.sample(["roof", "Fence", "kitchen", "tap", "drain", "wall", "paint", "door", "ÉTAGE"], r.randint(1, 7))) for _ in range(12)]
    for k in range(150):  # few texts and days, so that requests repeat each other in long chains
        jobs.append(dict(account=r.choice(["ACC1", "ACC1", "ACC2"]), job_id=k, job_title=r.choice([*texts, None, "!?"]), job_description=r.choice([None, "", "roof. ROOF"]),
                         job_created_timestamp=r.choice([ago(r.randint(0, 60)), ago(r.random() * 60), None]), customer_id=r.choice([None, 1, 2])))
    words = [set(re.findall(r"[^\W_]+", f"{j['job_title'] or ''} {j['job_description'] or ''}".lower())) for j in jobs]
    want = {}
    for b, own in zip(jobs, words):
        met = []
        for a, other in zip(jobs, words):
            if a["account"] == b["account"] and a["job_created_timestamp"] and b["job_created_timestamp"] and own and other:
                lag = b["job_created_timestamp"] - a["job_created_timestamp"]
                first = lag > timedelta(0) or lag == timedelta(0) and a["job_id"] < b["job_id"]
                same = a["customer_id"] is None or b["customer_id"] is None or a["customer_id"] == b["customer_id"]
                if first and lag <= timedelta(days=14) and same and len(own & other) * 10 >= len(own | other) * 7:
                    met.append((a["job_created_timestamp"], a["job_id"], lag.total_seconds() / 3600, len(own & other) / len(own | other)))
        if met:
            want[f"{b['account']}|{b['job_id']}"] = min(met)[1:]
    got = Q._resubmitted(triage(spark, jobs=[job(**j) for j in jobs]).cur.jobs).collect()
    assert len(got) == len(want) > 30
    for row in got:
        first, hours, similarity = want[row["job_key"]]
        assert row["first_job_key"] == f"{row['account_id']}|{first}" and abs(row["hours_apart"] - hours) < 1e-6 and row["similarity"] == similarity


def test_similar_texts_are_the_different_ones_that_share_enough_words(spark):
    """Texts of 1 to 90 words, some of them longer than the bitmap, against a comparison of all pairs."""
    r = random.Random(8)
    texts = [[f"w{k}" for k in r.sample(range(100), r.choice([1, 3, 10, 90]))] for _ in range(20)]
    texts += [[w for w in words if r.random() < 0.9] + [f"x{r.randint(0, 9)}" for _ in range(len(words) // 10)] for words in texts for _ in range(3)]
    texts = [sorted(set(words)) for words in texts if words]
    df = spark.createDataFrame([("A", 0, k, words) for k, words in enumerate(texts)], "account_id string, span long, text int, words array<string>")
    pairs = similar_texts(df, 7)
    want = {(a, b) for a, x in enumerate(texts) for b, y in enumerate(texts) if a != b and len(set(x) & set(y)) * 10 >= len(set(x) | set(y)) * 7}
    assert {(p["text"], p["other"]) for p in pairs.collect()} == want and len(want) > 50


def test_open_invoices_count_as_long_as_they_are_open(spark):
    """Paid after 2, 2 and 10 days; open for 5 and 30 days; the others have no known wait."""
    sent = lambda n, days, paid=None, **kw: invoice(invoice_id=n, issued_timestamp=ago(days), paid_timestamp=paid, **kw)
    rows = [sent(1, 9, ago(7)), sent(2, 9, ago(6.5)), sent(3, 30, ago(20)), sent(4, 5), sent(5, 30.5, ago(-1)),
            sent(6, 9, invoice_status=" PAID"), sent(7, -2), invoice(invoice_id=8, issued_timestamp=None),
            invoice(invoice_id=1, rev=2, issued_timestamp=ago(1), paid_timestamp=ago(7))]
    t = triage(spark, invoices=rows)
    curve = PAY.time_to_payment(PAY.invoice_waits(t.src.invoice_changes, t.cur.invoices), t.cur.cohort_members)
    assert [(r["days"], r["at_risk"], r["paid"], round(r["unpaid_share"], 12)) for r in curve.orderBy("days").collect()] == [(2, 5, 2, 0.6), (10, 2, 1, 0.3)]
    assert [tuple(r) for r in PAY.median_days(curve, t.cur.cohort_members).collect()] == [("plumber", 10)]
    assert [tuple(r) for r in PAY.median_days(curve.where("days < 3"), t.cur.cohort_members).collect()] == [("plumber", None)]


def test_sittings_end_with_a_pause_of_half_an_hour(spark):
    at = lambda h, m, s=0: datetime(2026, 3, 1, h, m, s, tzinfo=timezone.utc)
    times = [(at(9, 0), "Note Added"), (at(9, 29, 59), "New Job Created"), (at(9, 59, 58), "Quote Sent"), (at(9, 59, 58), None), (at(10, 10), "Invoice Sent"), (at(10, 11), "Quote Sent"),
             (at(10, 41), "Note Added"), (at(23, 50), "Note Added"), (at(23, 50) + timedelta(minutes=20), "Quote Sent"), (None, "Note Added")]
    rows = [action(category=c, action_timestamp=t, event_name=str(k)) for k, (t, c) in enumerate(times)]
    found = sittings(triage(spark, actions=rows * 2).cur.fe_actions)
    got = [(r["started_at"].hour, r["action_count"], r["quotes_sent"], r["actions_before_quote"], r["seconds_to_quote"]) for r in found.orderBy("started_at").collect()]
    assert got == [(9, 6, 2, 2, 3598.0), (10, 1, 0, None, None), (23, 2, 1, 1, 1200.0)]
    assert {r["action_category"]: r["share"] for r in before_quotes(found).collect()} == {"Note Added": 1.0, "New Job Created": 0.5}


def isotonic(rows: list[tuple[float, float]]) -> dict[float, float]:
    """Least squares by merging neighbours that are out of order, one by one."""
    by = {}
    for x, y in rows:
        by.setdefault(x, []).append(y)
    blocks = [[[x], sum(y), len(y)] for x, y in sorted(by.items())]
    k = 0
    while k + 1 < len(blocks):
        (xs, s, n), (ys, t, m) = blocks[k : k + 2]
        if s / n > t / m:
            blocks[k : k + 2] = [[xs + ys, s + t, n + m]]
            k = max(0, k - 1)
        else:
            k += 1
    return {x: s / n for xs, s, n in blocks for x in xs}


def test_calibration_is_the_closest_rising_function(spark):
    r = random.Random(2)
    rows = [(round(r.random(), 2), r.random()) for _ in range(300)]
    rows = [(x, "Cold", "Cold" if y < x * x else "Urgent", k % 3 > 0) for k, (x, y) in enumerate(rows)] + [(0.0, "Cold", None, False), (1.0, "Cold", "Cold", False)]
    scores = spark.createDataFrame(rows, "confidence double, predicted_category string, v1_category string, in_test boolean")
    want = isotonic([(x, float(p == a)) for x, p, a, test in rows if test])
    got = CAL.calibrate(scores, CAL.fit_calibration(scores)).collect()
    for row in got:
        if row["confidence"] in want:
            assert abs(row["calibrated_confidence"] - want[row["confidence"]]) < 1e-9
    ordered = [r["calibrated_confidence"] for r in sorted(got, key=lambda r: r["confidence"])]
    assert ordered == sorted(ordered) and 0 <= ordered[0] <= ordered[-1] <= 1
    untested = scores.withColumn("in_test", F.lit(False))
    assert CAL.fit_calibration(untested) is None and CAL.calibrate(untested, None).where("calibrated_confidence is not null").count() == 0


def test_rollup_adds_up_and_has_a_total_without_jobs(spark):
    t = triage(spark, jobs=[job(), job("ACC2", 2)], quotes=[quote(), quote("ACC2", 2, 11, total=Decimal("-40.00"))])
    rows = {r["level"]: r for r in money_rollup(Q.S.money_at_risk(t.st), t.cur.cohort_members).where("account_id is null or account_id = 'ACC2'").collect()}
    assert {k: (r["job_count"], r["money_at_risk"]) for k, r in rows.items()} == {k: (2, Decimal("60.00")) for k in ("total", "trade", "cohort", "trade_cohort")} | {"account": (1, Decimal("-40.00"))}
    none = triage(spark)
    assert [(r["level"], r["job_count"], r["share_of_total"]) for r in money_rollup(Q.S.money_at_risk(none.st), none.cur.cohort_members).collect()] == [("total", 0, None)]


def test_summaries_are_written(spark, sf001):
    times = Q.lifecycle_stage_times(spark, sf001).toPandas()
    written = spark.read.parquet(report_path(spark, sf001, "stage_summary")).toPandas().set_index("stage_order")
    by = times.groupby("stage_order")["days_since_created"]
    assert written["jobs"].to_dict() == times.groupby("stage_order").size().to_dict()
    assert all(abs(written["median_days"][k] - v) < 1e-9 for k, v in by.median().items())
    outcomes = spark.createDataFrame([("a", "SendQuote", True), ("a", "SendQuote", False), ("a", "ReviewJob", None), (None, "SendQuote", True)], "cohort_name string, next_action_type string, action_done boolean")
    assert {tuple(r) for r in H.outcome_summary(outcomes).collect()} == {("a", "SendQuote", 2, 0.5), ("a", "ReviewJob", 1, 0.0), (None, "SendQuote", 1, 1.0)}
