"""Next best action per job and the deliverables built on it.

The action is the first of 11 ordered rules over the predicted category and
the job's state flags, one CASE chain yielding a struct. Scores and flags are
joined on (account_id, job_id), the key both sides are already partitioned by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsignal import config as C
from jobsignal.operators.features import base_columns, frontend_columns, impute, with_fe

CONTEXT_FLAGS = ("has_overdue_invoice", "work_done_no_invoice", "draft_invoice_unsent",
                 "approved_no_next_step", "draft_quote_unsent", "estimate_no_quote",
                 "status_is_confirmed", "has_appointment", "has_sent_quote", "has_approved_quote",
                 "has_quote")


def action_context(st: DataFrame) -> DataFrame:
    cols = base_columns(st)
    return st.select("account_id", "job_id", *[cols[c].alias(c) for c in CONTEXT_FLAGS])


def _action(t: str | None, e: str | None, reason: str) -> Column:
    return F.struct(F.lit(t).cast("string").alias("next_action_type"),
                    F.lit(e).cast("string").alias("next_action_entity"),
                    F.lit(reason).alias("next_action_reason"))


def _on(flag: str) -> Column:
    return F.col(flag) == 1


def action_rule() -> Column:
    on = _on
    cat = F.col("predicted_category")
    return (F.when(cat == "NoAction", _action(None, None, "No action needed"))
            .when(on("has_overdue_invoice"), _action("ChasePayment", "Invoice", "Overdue invoice needs payment follow-up"))
            .when(on("work_done_no_invoice"), _action("CreateInvoice", "Invoice", "Work completed but no invoice created"))
            .when(on("draft_invoice_unsent"), _action("SendInvoice", "Invoice", "Draft invoice exists but not sent"))
            .when(on("approved_no_next_step"), _action("BookAppointment", "Appointment", "Quote approved but no appointment booked"))
            .when(on("draft_quote_unsent"), _action("SendQuote", "Quote", "Draft quote exists but not sent"))
            .when(on("estimate_no_quote"), _action("CreateQuote", "Quote", "Estimate sent but no quote created"))
            .when(on("status_is_confirmed") & (F.col("has_appointment") == 0),
                  _action("BookAppointment", "Appointment", "Job confirmed but no appointment booked"))
            .when(on("has_sent_quote") & (F.col("has_approved_quote") == 0),
                  _action("FollowUpQuote", "Quote", "Quote sent but no response yet"))
            .when((F.col("has_quote") == 0) & cat.isin("Urgent", "Require Follow Up"),
                  _action("CreateQuote", "Quote", "No quote exists — create one to progress the job"))
            .otherwise(_action("ReviewJob", "Job", "General review recommended")))


def next_best_action(scores: DataFrame, st: DataFrame) -> DataFrame:
    """Scores with the three next_action columns added."""
    j = scores.join(action_context(st), ["account_id", "job_id"], "left")
    return j.withColumn("_a", action_rule()).select(*scores.columns, "_a.*")


def recommend_next_action(scores: DataFrame, st: DataFrame) -> DataFrame:
    return next_best_action(scores, st).select(
        "job_key", "account_id", "job_id", "predicted_category", "next_action_type",
        "next_action_entity", "next_action_reason")


def action_distribution(actions: DataFrame) -> DataFrame:
    return actions.groupBy("next_action_type").agg(F.count("*").alias("job_count"))


def category_distribution(scores: DataFrame) -> DataFrame:
    agg = scores.agg(F.count("*").alias("_total"), *[
        F.count_if(F.col("predicted_category") == c).alias(f"n{i}") for i, c in enumerate(C.DISPLAY_ORDER)])
    rows = F.array(*[F.struct(F.lit(i + 1).alias("display_order"), F.lit(c).alias("category"),
                              F.col(f"n{i}").alias("job_count")) for i, c in enumerate(C.DISPLAY_ORDER)])
    r = agg.select("_total", F.explode(rows).alias("r"))
    return r.select("r.display_order", "r.category", "r.job_count",
                    F.try_divide(F.col("r.job_count").cast("double"), F.col("_total")).alias("share"))


def rule_vs_model_counts(scores: DataFrame) -> DataFrame:
    agg = scores.agg(*[F.count_if(F.col("v1_category") == c).alias(f"v1_{i}") for i, c in enumerate(C.CATEGORIES)],
                     *[F.count_if(F.col("predicted_category") == c).alias(f"v2_{i}") for i, c in enumerate(C.CATEGORIES)])
    rows = F.array(*[F.struct(F.lit(c).alias("category"), F.col(f"v1_{i}").alias("v1_count"),
                              F.col(f"v2_{i}").alias("v2_count")) for i, c in enumerate(C.CATEGORIES)])
    return agg.select(F.explode(rows).alias("r")).select("r.*")


def with_money(scores: DataFrame, st: DataFrame) -> DataFrame:
    """Scores with the exact (decimal) feature money_at_risk of each job."""
    return scores.join(st.select("account_id", "job_id", F.col("money_at_risk").alias("_money")),
                       ["account_id", "job_id"], "left")


def money_by_category(scores: DataFrame, st: DataFrame) -> DataFrame:
    m = with_money(scores, st)
    agg = m.agg(*[F.count_if(F.col("predicted_category") == c).alias(f"n{i}") for i, c in enumerate(C.CATEGORIES)],
                *[F.sum(F.when(F.col("predicted_category") == c, F.col("_money"))).alias(f"m{i}")
                  for i, c in enumerate(C.CATEGORIES)])
    rows = F.array(*[F.struct(F.lit(c).alias("category"), F.col(f"n{i}").alias("job_count"),
                              F.coalesce(F.col(f"m{i}"), F.lit(0)).cast("double").alias("total_money_at_risk"))
                     for i, c in enumerate(C.CATEGORIES)])
    return agg.select(F.explode(rows).alias("r")).select("r.*")


def actionable_money(scores: DataFrame, st: DataFrame) -> DataFrame:
    m = with_money(scores, st).where(F.col("predicted_category").isin("Urgent", "Require Follow Up"))
    return m.agg(F.count("*").alias("actionable_jobs"),
                 F.coalesce(F.sum("_money"), F.lit(0)).cast("double").alias("actionable_money_at_risk"))


def account_summary(scores: DataFrame, st: DataFrame) -> DataFrame:
    """Per account: job count, urgent / follow-up / cold counts, money, mean confidence.

    Grouped by account with map-side partial aggregation, so an account with
    a large share of all jobs is combined before the shuffle.
    """
    m = with_money(scores, st)
    p = F.col("predicted_category")
    return m.groupBy("account_id").agg(
        F.count("*").alias("total_jobs"), F.count_if(p == "Urgent").alias("urgent_count"),
        F.count_if(p == "Require Follow Up").alias("followup_count"), F.count_if(p == "Cold").alias("cold_count"),
        F.coalesce(F.sum("_money"), F.lit(0)).cast("double").alias("total_money_at_risk"),
        F.avg("confidence").alias("avg_confidence"),
    ).orderBy(F.col("total_money_at_risk").desc(), F.col("account_id").asc())


FINAL_COLUMNS = ("job_key", "account_id", "job_id", "status", "predicted_category", "confidence",
                 "prob_null", "prob_cold", "prob_followup", "prob_urgent", "next_action_type",
                 "next_action_entity", "next_action_reason", "money_at_risk", "days_since_created",
                 "days_since_last_activity", "total_entity_count", "completeness_score",
                 "lifecycle_stage", "has_emergency_language", "has_overdue_invoice",
                 "fe_total_action_count", "v1_category")


def final_output(scores: DataFrame, st: DataFrame, fe_account: DataFrame, medians: dict) -> DataFrame:
    """The 23-column per-job deliverable."""
    j = with_fe(st, fe_account)
    cols = base_columns(j)
    cols.update(frontend_columns())
    ctx_names = ("money_at_risk", "days_since_created", "days_since_last_activity", "total_entity_count",
                 "completeness_score", "lifecycle_stage", "has_emergency_language", "has_overdue_invoice",
                 "fe_total_action_count")
    ctx = j.select("account_id", "job_id", "status", *[cols[c].alias(c) for c in CONTEXT_FLAGS],
                   *[cols[c].alias(c) for c in ctx_names if c not in CONTEXT_FLAGS])
    ctx = impute(ctx, {k: v for k, v in medians.items() if k in ("days_since_created", "days_since_last_activity")})
    s = scores.select("account_id", "job_id", "job_key", "predicted_category", "confidence", "prob_null",
                      "prob_cold", "prob_followup", "prob_urgent", "v1_category")
    out = s.join(ctx, ["account_id", "job_id"], "left").withColumn("_a", action_rule())
    return out.select(*[F.col(f"_a.{c}").alias(c) if c.startswith("next_action") else F.col(c)
                        for c in FINAL_COLUMNS])


def urgent_worklist(final: DataFrame) -> DataFrame:
    """Every job predicted Urgent, ranked by money at risk (ties by job_key).

    A global ranking: Spark sorts it with a range-partitioned shuffle; the rank
    column is the running count of a distributed window-free sort.
    """
    from jobsignal.operators.stats import running_totals
    u = final.where(F.col("predicted_category") == "Urgent").select(
        "job_key", "account_id", "money_at_risk", "next_action_type", F.lit(1).alias("_one"))
    u = u.withColumn("_neg", -F.col("money_at_risk"))
    ranked = running_totals(u, [], ["_neg", "job_key"], ["_one"])
    return ranked.select(F.col("_one_cum").cast("long").alias("rank"), "job_key", "account_id",
                         "money_at_risk", "next_action_type")


def ghost_lead_nudges(st: DataFrame, min_age: int = 30) -> DataFrame:
    g = st.where(~F.col("is_engaged") & F.col("days_since_created").isNotNull()
                 & (F.col("days_since_created") >= min_age))
    return g.select("job_key", "account_id", "job_id", F.col("days_since_created").cast("int"),
                    F.lit("CreateQuote").alias("nudge_action"), F.lit("Quote").alias("nudge_entity"))


MONEY_ACTIONS = ("ChasePayment", "SendInvoice", "CreateInvoice", "FollowUpQuote")


def collection_priority(actions: DataFrame, st: DataFrame) -> DataFrame:
    """Accounts ranked by money at risk on jobs whose next action moves money.

    Counts jobs per money-moving action per account; accounts with none are
    left out. Ranked 1..n by money descending, ties by account_id, with a
    distributed running count (no single-task sort of all accounts).
    """
    from jobsignal.operators.stats import running_totals
    m = with_money(actions.where(F.col("next_action_type").isin(*MONEY_ACTIONS)), st)
    per = m.groupBy("account_id").agg(
        F.count("*").alias("jobs"),
        *[F.count_if(F.col("next_action_type") == a).alias(name) for a, name in zip(MONEY_ACTIONS, (
            "chase_payment_jobs", "send_invoice_jobs", "create_invoice_jobs", "follow_up_quote_jobs"))],
        F.coalesce(F.sum("_money"), F.lit(0)).cast("double").alias("money_at_risk"))
    ranked = running_totals(per.withColumns({"_one": F.lit(1), "_neg": -F.col("money_at_risk")}),
                            [], ["_neg", "account_id"], ["_one"])
    return ranked.select(F.col("_one_cum").cast("long").alias("rank"), "account_id", "jobs", "chase_payment_jobs",
                         "send_invoice_jobs", "create_invoice_jobs", "follow_up_quote_jobs", "money_at_risk")
