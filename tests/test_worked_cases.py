"""Every feature, profile count and summary of four made-up jobs, worked out by hand.

1: a leak with a sent quote (100.00, five days old), a draft quote (300.00) and an estimate.
2: done work with an approved quote (1000.00), an overdue invoice (200.00), a draft one (50.00)
   and a visit two days ahead. No customer, no lead source.
3: cancelled, nothing attached. 4: confirmed, with a paid invoice (80.00).
"""

from __future__ import annotations

import hashlib
import math
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.ml.linalg import DenseMatrix
from pyspark.sql import functions as F

from jobsignal.operators import actions as A
from jobsignal.operators import features as FE
from jobsignal.operators import metrics as M
from jobsignal.operators import profile as P
from jobsignal.operators.model import TriageModel, class_weights
from jobsignal.operators.rules import label_noise
from jobsignal.queries import Triage
from jobsignal.session import prepare
from tests.rows import action, ago, appointment, bundle, estimate, invoice, job, quote


@pytest.fixture(scope="module")
def t(spark):
    own = Triage(prepare(spark), bundle(
        spark,
        jobs=[job("ACC1", 1, job_title="Water leak", status=" New ", lead_source="Direct"),
              job("ACC1", 2, status="Work Completed", job_created_timestamp=ago(400), last_job_event_ts=ago(40), customer_id=None, lead_source=None),
              job("ACC2", 3, status="Cancelled", job_created_timestamp=ago(31.5), last_job_event_ts=ago(2)),
              job("ACC2", 4, status="Confirmed", job_created_timestamp=ago(3), last_job_event_ts=ago(0.5), lead_source="repeat")],
        quotes=[quote("ACC1", 1, 10), quote("ACC1", 1, 11, quote_status="Draft", issued_timestamp=None, last_quote_event_ts=ago(6), total=Decimal(300)),
                quote("ACC1", 2, 12, quote_status="Approved", is_approved=True, issued_timestamp=ago(60), last_quote_event_ts=ago(50), total=Decimal(1000))],
        invoices=[invoice("ACC1", 2, 20, invoice_status="Overdue", is_overdue=True, last_invoice_event_ts=ago(10)),
                  invoice("ACC1", 2, 21, invoice_status="Draft", total=Decimal(50), last_invoice_event_ts=ago(12)),
                  invoice("ACC2", 4, 22, invoice_status="Paid", paid_timestamp=ago(1), total=Decimal(80), last_invoice_event_ts=ago(1))],
        appointments=[appointment("ACC1", 2, 30, start_date=ago(-2), last_appt_event_ts=ago(45))],
        estimates=[estimate("ACC1", 1, 40)],
        actions=[action(event_name="a"), action(event_name="b"), action(category="Note Added"), action("ACC2", category=None)]))
    return own.written()


@pytest.fixture(scope="module")
def scores(t):
    rows = [("ACC1", 1, "Urgent", "Urgent", 0.9, True, 0.1, 0.9), ("ACC1", 2, "Cold", "Urgent", 0.7, True, 0.05, 0.7),
            ("ACC2", 3, "NoAction", "NoAction", 0.6, False, 0.0, 0.0), ("ACC2", 4, "Cold", "Cold", 0.5, True, 0.5, 0.5)]
    df = t.spark.createDataFrame(rows, "account_id string, job_id long, v1_category string, predicted_category string, confidence double, in_test boolean, prob_cold double, prob_urgent double")
    return df.selectExpr("concat(account_id, '|', job_id) job_key", "*", "0D prob_null", "0D prob_followup")


def by_job(df) -> dict[int, tuple]:
    return {int(r["job_key"].split("|")[1]): tuple(r)[1:] for r in df.collect()}


def test_features(t):
    ln = lambda *x: tuple(math.log(1 + v) for v in x)
    assert by_job(FE.recency_features(t.st)) == {1: (100, 100, 5, 5, 2), 2: (400, 40, 10, 60, 3), 3: (31, 2, 2, None, 1), 4: (3, 0, 0, None, 1)}
    assert by_job(FE.frequency_features(t.st)) == {1: (2, 0, 0, 1, 3), 2: (1, 2, 1, 0, 4), 3: (0, 0, 0, 0, 0), 4: (0, 1, 0, 0, 1)}
    # largest and summed quotes, approved; largest and summed invoices, paid, overdue, overdue and unpaid amount; open quotes; at risk
    assert by_job(FE.financial_features(t.st)) == {
        1: (300, 400, 0, 0, 0, 0, 0, 0, 0, 100, 100), 2: (1000, 1000, 1, 200, 250, 0, 1, 200, 200, 0, 200), 3: (0,) * 11, 4: (0, 0, 0, 80, 80, 1, 0, 0, 0, 0, 0)}
    want = {1: ln(300, 400, 0, 0, 100, 0), 2: ln(1000, 1000, 200, 250, 200, 200), 3: ln(*[0] * 6), 4: ln(0, 0, 80, 80, 0, 0)}
    assert {k: pytest.approx(v) for k, v in by_job(FE.log_amount_features(t.st)).items()} == want
    # quote, invoice, appointment, estimate, any; completeness, stage; draft and sent quote, draft and sent invoice
    assert by_job(FE.lifecycle_features(t.st)) == {1: (1, 0, 0, 1, 1, 3, 2, 1, 1, 0, 0), 2: (1, 1, 1, 0, 1, 5, 5, 0, 0, 1, 1), 3: (0,) * 11, 4: (0, 1, 0, 0, 1, 2, 6, 0, 0, 0, 0)}
    # emergency, done, cancelled, new, quoted, confirmed, mismatch, future visit, then five stalled steps
    assert by_job(FE.behavioural_features(t.st)) == {
        1: (1, 0, 0, 1, 0, 0, 1, 0, 0, 0, 0, 0, 0), 2: (0, 1, 0, 0, 0, 0, 0, 1, 0, 0, 0, 0, 0), 3: (0, 0, 1) + (0,) * 10, 4: (0, 0, 0, 0, 0, 1) + (0,) * 7}
    assert by_job(FE.backend_engagement_features(t.st)) == {1: (1, 1, 0), 2: (0, 0, 1), 3: (1, 0, 0), 4: (1, 0, 0)}
    assert [tuple(r)[:3] for r in FE.top_lead_sources(t.st).orderBy("rank").collect()] == [(1, "direct", 2), (2, "repeat", 1), (3, "unknown", 1)]
    assert {(r["status"], r["lifecycle_stage"], r["job_count"]) for r in FE.status_lifecycle_crosstab(t.st).collect()} == {("new", 2, 1), ("work completed", 5, 1), ("cancelled", 0, 1), ("confirmed", 6, 1)}


def test_profiles(t):
    assert {r["source"]: r["row_count"] for r in P.source_counts(t.cur).collect()} == {"jobs": 4, "quotes": 3, "invoices": 3, "appointments": 1, "estimates": 1, "fe_actions": 4}
    assert {r["entity"]: (r["jobs_with"], r["share"]) for r in P.entity_coverage(t.st).collect()} == {"quote": (2, 0.5), "invoice": (2, 0.5), "appointment": (1, 0.25), "estimate": (1, 0.25)}
    assert [tuple(r) for r in P.ghost_leads(t.st).collect()] == [(4, 1, 0.25)]
    assert {r["bucket"]: r["job_count"] for r in P.staleness_histogram(t.st).collect() if r["job_count"]} == {"0-3d": 2, "31-60d": 1, "91-180d": 1}
    assert [r["job_count"] for r in P.conversion_funnel(t.st).orderBy("stage_order").collect()] == [4, 2, 2, 1, 1, 2, 1]
    assert [tuple(r) for r in P.action_category_counts(t.cur.fe_actions).collect()] == [("Quote Sent", 2, 0.5), ("Note Added", 1, 0.25), (None, 1, 0.25)]
    bins = P.account_activity_distribution(t.cur.fe_actions).collect()
    assert {r["bin"]: (r["account_count"], r["median_actions"]) for r in bins if r["account_count"]} == {1: (1, 2.0), 25: (1, 2.0)} and len(bins) == 25
    counts = {r["account_id"]: (r["fe_quote_sent_count"], r["fe_note_added_count"], r["fe_invoice_sent_count"]) for r in FE.fe_category_counts(t.cur.fe_actions, t.cur.cohort_members).collect()}
    assert counts == {"ACC1": (2, 1, 0), "ACC2": (0, 0, 0)}
    assert [r["job_id"] for r in A.ghost_lead_nudges(t.st).collect()] == [3]


def test_labels_and_noise(t):
    names = ["NoAction", "Cold", "Require Follow Up", "Urgent"]
    want = {1: ("Urgent", "Quote sent 5d ago, warm lead", Decimal(100)), 2: ("Urgent", "Overdue invoice, work completed", Decimal(200)), 3: ("NoAction", "Job cancelled", 0), 4: ("NoAction", "Fully paid", 0)}
    assert {r["job_id"]: (r["v1_category"], r["v1_reasoning"], r["v1_money_at_risk"]) for r in t.labels.collect()} == want

    def h(salt: str, key: str) -> int:
        return int(hashlib.md5(f"{salt}|{key}".encode()).hexdigest()[:8], 16)

    keys = [f"ACC{k % 7}|{k}" for k in range(500)]
    labels = t.spark.createDataFrame([(k, names[i % 4]) for i, k in enumerate(keys)], "job_key string, v1_category string")
    moved = {k: (1 if h("step0", k) % 2 else -1) if h("noise0", k) % 100 < 12 else 0 for k in keys}
    got = P.label_balance(label_noise(labels)).collect()
    targets = [min(3, max(0, i % 4 + moved[k])) for i, k in enumerate(keys)]
    assert {r["category"]: r["job_count"] for r in got} == {n: targets.count(i) for i, n in enumerate(names)} and any(moved.values())


def test_recommendations(t, scores):
    actions = A.recommend_next_action(scores, t.st)
    assert by_job(actions.select("job_key", "next_action_type")) == {1: ("FollowUpQuote",), 2: ("ChasePayment",), 3: (None,), 4: ("BookAppointment",)}
    assert {tuple(r) for r in A.action_distribution(actions).collect()} == {("FollowUpQuote", 1), ("ChasePayment", 1), (None, 1), ("BookAppointment", 1)}
    assert [tuple(r) for r in A.category_distribution(scores).orderBy("display_order").collect()] == [(1, "Urgent", 2, 0.5), (2, "Require Follow Up", 0, 0.0), (3, "Cold", 1, 0.25), (4, "NoAction", 1, 0.25)]
    assert {r["category"]: (r["v1_count"], r["v2_count"]) for r in A.rule_vs_model_counts(scores).collect()} == {"NoAction": (1, 1), "Cold": (2, 1), "Require Follow Up": (0, 0), "Urgent": (1, 2)}
    assert {r["category"]: (r["job_count"], r["total_money_at_risk"]) for r in A.money_by_category(scores, t.st).collect()} == {"NoAction": (1, 0), "Cold": (1, 0), "Require Follow Up": (0, 0), "Urgent": (2, 300)}
    assert [tuple(r) for r in A.actionable_money(scores, t.st).collect()] == [(2, 300.0)]
    assert [tuple(r)[:6] for r in A.account_summary(scores, t.st).collect()] == [("ACC1", 2, 2, 0, 0, 300.0), ("ACC2", 2, 0, 0, 1, 0.0)]
    final = A.final_output(scores, t.st, t.fe_account, {})
    row = final.where("job_id = 2").first()
    assert final.columns == list(A.FINAL_COLUMNS) and (row["next_action_entity"], row["money_at_risk"], row["total_entity_count"], row["lifecycle_stage"], row["fe_total_action_count"]) == ("Invoice", 200, 4, 5, 3)
    assert [(r["rank"], r["job_key"], r["money_at_risk"]) for r in A.urgent_worklist(final).orderBy("rank").collect()] == [(1, "ACC1|2", 200), (2, "ACC1|1", 100)]


def test_reports_on_scores(scores):
    assert {(r["actual"], r["predicted"]): (r["job_count"], r["row_share"]) for r in M.confusion_matrix(scores).collect() if r["job_count"]} == {("Urgent", "Urgent"): (1, 1.0), ("Cold", "Urgent"): (1, 0.5), ("Cold", "Cold"): (1, 0.5)}
    assert [tuple(r) for r in M.rule_model_agreement(scores).collect()] == [(4, 3, 0.75)]
    assert [r["job_id"] for r in M.rule_model_disagreements(scores).collect()] == [2]
    weights = class_weights(scores.withColumn("noisy_category", F.col("v1_category")))
    assert {r["category"]: (r["train_count"], r["weight"]) for r in weights.collect()} == {"Urgent": (1, pytest.approx(4 / 3)), "Cold": (2, pytest.approx(2 / 3)), "NoAction": (1, pytest.approx(4 / 3))}
    # Urgent is ranked right throughout, one of two pairs of Cold is not
    assert [tuple(r) for r in M.model_metadata(scores, 63, 2.0).collect()] == [("LogisticRegression", "balanced", 2.0, 63, 1, 3, pytest.approx(2 / 3), pytest.approx(0.75))]


def test_coefficients_come_by_their_largest_weight(spark):
    matrix = DenseMatrix(4, 3, [0.1, -0.2, 0.0, 0.1, 0.0, 0.0, -3.0, 1.0, 2.0, 0.5, 0.0, 0.0])  # column by column
    model = TriageModel(SimpleNamespace(feature_names=["a", "b", "c"]), {}, {}, SimpleNamespace(coefficientMatrix=matrix), 1.0)
    assert [tuple(r) for r in model.coefficients().collect()] == [("b", 0.0, 0.0, -3.0, 1.0), ("c", 2.0, 0.5, 0.0, 0.0), ("a", 0.1, -0.2, 0.0, 0.1)]
