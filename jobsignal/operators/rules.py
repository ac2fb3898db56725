"""Rule-based triage ("v1") and seeded label noise.

Each job gets the category of the first of 19 ordered rules that matches, a
reason text and the money at risk (zero for NoAction). The rules are one CASE
chain per output over the job state, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsignal import config as C
from jobsignal.config import DEFAULT, TriageConfig
from jobsignal.functions import hash32


def _rules(cfg: TriageConfig) -> list[tuple[Column, str, Column]]:
    s = F.col("status_norm")
    idle = F.col("idle_days")
    age = F.col("days_since_created")
    no_invoice = F.col("invoice_count") == 0
    no_appt = F.col("appointment_count") == 0
    wd = F.col("work_done")
    qlo, qhi = cfg.quiet_days
    closed = list(C.CLOSED_STATUSES)
    lit = F.lit
    return [
        (F.col("is_demo"), "NoAction", lit("Demo or test job")),
        (s.isin(*C.CANCELLED_STATUSES), "NoAction", lit("Job cancelled")),
        (F.col("has_settled_invoice") & ~F.col("has_overdue_invoice") & ~F.col("has_sent_invoice"),
         "NoAction", lit("Fully paid")),
        (F.col("has_overdue_invoice") & (wd == "yes"), "Urgent", lit("Overdue invoice, work completed")),
        ((wd == "yes") & no_invoice, "Urgent", lit("Work done, no invoice")),
        (F.col("has_emergency_language") & age.isNotNull() & (age < cfg.emergency_max_age)
         & ~s.isin(*closed, "invoiced"), "Urgent", lit("Emergency language, recent job")),
        (F.col("warm_quote_age").isNotNull(), "Urgent",
         F.format_string("Quote sent %dd ago, warm lead", F.col("warm_quote_age"))),
        (F.col("has_approved_quote") & no_appt & no_invoice, "Urgent",
         lit("Approved quote, no appointment/invoice")),
        (F.col("has_overdue_invoice") & (wd != "yes") & idle.between(qlo, qhi),
         "Require Follow Up", lit("Overdue invoice, work status unclear")),
        (F.col("has_draft_quote") & ~F.col("has_sent_quote"), "Require Follow Up",
         lit("Draft quote never sent")),
        (F.col("stale_quote_age").isNotNull(), "Require Follow Up",
         F.format_string("Quote sent %dd ago, no response", F.col("stale_quote_age"))),
        ((s == "confirmed") & no_appt, "Require Follow Up", lit("Confirmed, no appointment")),
        (F.col("has_draft_invoice") & ~F.col("has_sent_invoice"), "Require Follow Up",
         lit("Draft invoice not sent")),
        (F.col("is_engaged") & idle.between(qlo, qhi) & ~s.isin(*closed, "invoiced", "paid"),
         "Require Follow Up", F.format_string("Active job quiet %dd", idle)),
        ((F.col("estimate_count") > 0) & (F.col("quote_count") == 0), "Require Follow Up",
         lit("Estimate exists, no quote created")),
        ((idle >= cfg.cold_idle_days) & ~s.isin(*closed, "paid"), "Cold",
         F.format_string("Inactive %dd", idle)),
        (~F.col("is_engaged") & age.isNotNull() & (age >= cfg.ghost_age_days) & ~s.isin(*closed),
         "Cold", F.format_string("Ghost lead, %dd old", age)),
        (s.isin("done", "completed", "invoiced", "paid"), "NoAction", lit("Job complete")),
    ]


def triage_labels(st: DataFrame, cfg: TriageConfig = DEFAULT, keep: Sequence[str] = ()) -> DataFrame:
    """First matching rule per job: category, reason, money, demo and engagement flags.

    Returns account_id, job_id, job_key, v1_category, v1_reasoning, v1_rule,
    v1_money_at_risk (decimal, 0 for NoAction), v1_is_demo, v1_has_engagement, and the
    columns of the state named in ``keep``.
    The rules form one CASE expression yielding a struct, so each condition is
    written (and evaluated) once.
    """
    rules = _rules(cfg)

    def outcome(i, cat, reason):
        return F.struct(F.lit(i).alias("rule"), F.lit(cat).alias("category"), reason.alias("reason"))

    chain = None
    for i, (cond, cat, reason) in enumerate(rules, start=1):
        chain = F.when(cond, outcome(i, cat, reason)) if chain is None else chain.when(cond, outcome(i, cat, reason))
    chain = chain.otherwise(outcome(len(rules) + 1, "NoAction", F.lit("Insufficient data")))
    used = ("account_id", "job_id", "job_key", "money_at_risk", "is_demo", "is_engaged")
    out = st.select(*used, *[c for c in keep if c not in used], chain.alias("_r"))
    money = F.when(F.col("_r.category") == "NoAction", F.lit(0).cast("decimal(18,2)")) \
             .otherwise(F.col("money_at_risk")).cast("decimal(18,2)")
    return out.select(
        "account_id", "job_id", "job_key", F.col("_r.category").alias("v1_category"),
        F.col("_r.reason").alias("v1_reasoning"), F.col("_r.rule").cast("int").alias("v1_rule"),
        money.alias("v1_money_at_risk"), F.col("is_demo").alias("v1_is_demo"),
        F.col("is_engaged").alias("v1_has_engagement"), *keep)


def category_code(col: Column) -> Column:
    """Ordinal code of a category name: NoAction 0 .. Urgent 3 (null otherwise)."""
    pairs = []
    for i, name in enumerate(C.CATEGORIES):
        pairs += [F.lit(name), F.lit(i)]
    return F.try_element_at(F.create_map(*pairs), col).cast("int")


def category_name(code: Column) -> Column:
    """Category name of an ordinal code (null outside 0..3)."""
    pairs = []
    for i, name in enumerate(C.CATEGORIES):
        pairs += [F.lit(i), F.lit(name)]
    return F.try_element_at(F.create_map(*pairs), code.cast("int"))


def label_noise(labels: DataFrame, cfg: TriageConfig = DEFAULT) -> DataFrame:
    """Move a seeded share of labels one ordinal step up or down, clamped.

    A job is chosen when H(noise salt, job_key) % 100 < rate; it moves up when
    H(step salt, job_key) is odd, else down. Keys, not row order, drive the
    draw, so the result does not depend on partitioning.
    """
    code = category_code(F.col("v1_category"))
    chosen = (hash32(cfg.noise_salt, "job_key") % 100) < cfg.noise_rate_pct
    step = F.when((hash32(cfg.noise_step_salt, "job_key") % 2) == 1, 1).otherwise(-1)
    delta = F.when(F.col("is_chosen"), step).otherwise(0)
    target = F.least(F.lit(3), F.greatest(F.lit(0), code + delta)).cast("int")
    return labels.withColumn("is_chosen", chosen).withColumn("target", target) \
                 .withColumn("noisy_category", category_name(F.col("target")))


def with_labels(st: DataFrame, cfg: TriageConfig = DEFAULT) -> DataFrame:
    """The job state with noisy_category, target and v1_money_at_risk of each job that has a key.

    Both depend on the job's own row only, so wide rows need not be joined to their labels.
    """
    rest = [c for c in st.columns if c not in ("account_id", "job_id", "job_key")]
    labels = ("noisy_category", "target", "v1_money_at_risk")
    both = label_noise(triage_labels(st, cfg, keep=rest), cfg)
    return both.select("account_id", "job_id", "job_key", *rest, *[F.when(F.col("job_key").isNotNull(), F.col(c)).alias(c) for c in labels])
