"""Job state: each cohort job with the facts its attached children show.

Children are aggregated per (account_id, job_id) *before* they meet the jobs,
in one aggregate over all four child types, so two quotes and two invoices on
one job never multiply each other. The aggregate and the current jobs are both
hash-partitioned on the job key, so the left join reuses that partitioning.
Flags and counts are coalesced right after the join, so "no invoice" is false
rather than null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsignal import config as C
from jobsignal.config import DEFAULT, TriageConfig
from jobsignal.functions import as_of_lit, contains_any, days_since, job_text, keyword_count, norm_status
from jobsignal.sources.cohort import Curated

KEY = ["account_id", "job_id"]


def _true(col: str) -> Column:
    return F.coalesce(F.col(col), F.lit(False))


def _money(col: Column) -> Column:
    return F.coalesce(col, F.lit(0).cast("decimal(18,2)"))


def _quote_rows(quotes: DataFrame, cfg: TriageConfig) -> DataFrame:
    s = norm_status("quote_status")
    return quotes.select(
        *KEY, F.lit(1).alias("is_quote"), F.col("quote_id"),
        s.alias("q_status"), _true("is_approved").alias("q_approved"), _true("is_deleted").alias("q_deleted"),
        F.col("total").alias("q_total"), F.col("issued_timestamp").alias("q_issued"),
        F.col("last_quote_event_ts").alias("q_last"), _true("job_is_demo").alias("q_demo"),
        days_since(F.coalesce(F.col("issued_timestamp"), F.col("last_quote_event_ts")), cfg.as_of).alias("q_age"))


def _invoice_rows(invoices: DataFrame) -> DataFrame:
    return invoices.select(
        *KEY, F.lit(1).alias("is_invoice"), norm_status("invoice_status").alias("i_status"),
        F.col("paid_timestamp").alias("i_paid_ts"), _true("is_overdue").alias("i_overdue"),
        F.col("total").alias("i_total"), F.col("last_invoice_event_ts").alias("i_last"))


def _appointment_rows(appointments: DataFrame, cfg: TriageConfig) -> DataFrame:
    return appointments.select(
        *KEY, F.lit(1).alias("is_appointment"),
        F.contains(F.lower(F.coalesce(F.col("last_appt_event_type"), F.lit(""))), F.lit("completed")).alias("a_completed"),
        F.coalesce(F.col("start_date") > as_of_lit(cfg.as_of), F.lit(False)).alias("a_future"),
        _true("job_is_demo").alias("a_demo"), F.col("last_appt_event_ts").alias("a_last"))


def _estimate_rows(estimates: DataFrame) -> DataFrame:
    return estimates.select(*KEY, F.lit(1).alias("is_estimate"), _true("job_is_demo").alias("e_demo"),
                            F.col("last_estimate_event_ts").alias("e_last"))


def child_facts(cur: Curated, cfg: TriageConfig = DEFAULT) -> DataFrame:
    """Per (account_id, job_id): counts, flags, amounts and latest events of
    its current children, from one aggregate over all four child types.

    Each type contributes its own columns (the others are null there), so
    every aggregate sees only its type's rows; one shuffle carries the partial
    aggregates of all children.
    """
    rows = (_quote_rows(cur.quotes, cfg)
            .unionByName(_invoice_rows(cur.invoices), allowMissingColumns=True)
            .unionByName(_appointment_rows(cur.appointments, cfg), allowMissingColumns=True)
            .unionByName(_estimate_rows(cur.estimates), allowMissingColumns=True)
            .where(F.col("job_id").isNotNull()))
    q_sent = F.col("q_status").isin(*C.QUOTE_SENT)
    q_ever = F.col("q_status").isin(*C.QUOTE_EVER_SENT)
    open_q = q_sent & ~F.col("q_approved") & ~F.col("q_deleted")
    lo, hi = cfg.warm_quote_days
    slo, shi = cfg.stale_quote_days
    warm = open_q & F.col("q_age").between(lo, hi)
    stale = open_q & F.col("q_age").between(slo, shi)
    i_sent = F.col("i_status").isin(*C.INVOICE_SENT)
    i_paid = F.col("i_paid_ts").isNotNull() & F.col("is_invoice").isNotNull()
    return rows.groupBy(*KEY).agg(
        F.count("is_quote").alias("quote_count"),
        F.bool_or(q_sent).alias("has_sent_quote"),
        F.bool_or(F.col("q_status").isin(*C.QUOTE_DRAFT)).alias("has_draft_quote"),
        F.bool_or("q_approved").alias("has_approved_quote"),
        F.bool_or(q_ever).alias("has_ever_sent_quote"),
        F.max("q_total").alias("max_quote_total"),
        F.sum("q_total").alias("sum_quote_total"),
        F.sum(F.when(q_sent & ~F.col("q_approved"), _money(F.col("q_total")))).alias("sent_quote_amount"),
        F.max("q_last").alias("last_quote_event_ts"),
        F.max(F.when(q_ever, F.col("q_issued"))).alias("last_quote_sent_ts"),
        F.count_if(open_q).alias("open_quote_count"),
        F.min(F.when(warm, F.struct(F.col("quote_id"), F.col("q_age").alias("age")))).alias("_warm"),
        F.min(F.when(stale, F.struct(F.col("quote_id"), F.col("q_age").alias("age")))).alias("_stale"),
        F.bool_or("q_demo").alias("quote_is_demo"),
        F.count("is_invoice").alias("invoice_count"),
        F.bool_or(i_sent).alias("has_sent_invoice"),
        F.bool_or(F.col("i_status").isin(*C.INVOICE_DRAFT)).alias("has_draft_invoice"),
        F.bool_or((F.col("i_status") == "paid") | i_paid).alias("has_settled_invoice"),
        F.bool_or(i_paid).alias("has_paid_invoice"),
        F.bool_or("i_overdue").alias("has_overdue_invoice"),
        F.max("i_total").alias("max_invoice_total"),
        F.sum("i_total").alias("sum_invoice_total"),
        F.sum(F.when(F.col("i_overdue"), F.col("i_total"))).alias("overdue_amount"),
        F.sum(F.when(i_sent & F.col("i_paid_ts").isNull(), _money(F.col("i_total")))).alias("unpaid_invoice_amount"),
        F.max("i_last").alias("last_invoice_event_ts"),
        F.count("is_appointment").alias("appointment_count"),
        F.bool_or("a_completed").alias("has_completed_appointment"),
        F.bool_or("a_future").alias("has_future_appointment"),
        F.bool_or("a_demo").alias("appointment_is_demo"),
        F.max("a_last").alias("last_appt_event_ts"),
        F.count("is_estimate").alias("estimate_count"),
        F.bool_or("e_demo").alias("estimate_is_demo"),
        F.max("e_last").alias("last_estimate_event_ts"),
    ).withColumn("warm_quote_age", F.col("_warm.age")) \
     .withColumn("stale_quote_age", F.col("_stale.age")).drop("_warm", "_stale")


_COUNTS = ("quote_count", "invoice_count", "appointment_count", "estimate_count", "open_quote_count")
_FLAGS = ("has_sent_quote", "has_draft_quote", "has_approved_quote", "has_ever_sent_quote",
          "has_sent_invoice", "has_draft_invoice", "has_settled_invoice", "has_paid_invoice",
          "has_overdue_invoice", "has_completed_appointment", "has_future_appointment",
          "quote_is_demo", "appointment_is_demo", "estimate_is_demo")
_AMOUNTS = ("max_quote_total", "sum_quote_total", "sent_quote_amount", "max_invoice_total",
            "sum_invoice_total", "overdue_amount", "unpaid_invoice_amount")


def job_state(cur: Curated, cfg: TriageConfig = DEFAULT) -> DataFrame:
    """One row per cohort job with counts, flags, amounts, ages and activity.

    Column pruning removes every aggregate a caller does not select, so the
    single wide definition costs only what each query reads.
    """
    st = cur.jobs.join(child_facts(cur, cfg), KEY, "left")
    fills = {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in _COUNTS}
    fills.update({c: F.coalesce(F.col(c), F.lit(False)) for c in _FLAGS})
    fills.update({c: _money(F.col(c)).cast("decimal(18,2)") for c in _AMOUNTS})
    st = st.withColumns(fills)

    status = norm_status("status")
    text = job_text()
    last_activity = F.greatest(  # greatest skips nulls; null only if all are null
        F.col("last_job_event_ts"), F.col("last_quote_event_ts"), F.col("last_invoice_event_ts"),
        F.col("last_appt_event_ts"), F.col("last_estimate_event_ts"))
    engaged = (F.col("quote_count") + F.col("invoice_count") + F.col("appointment_count")
               + F.col("estimate_count")) > 0
    st = st.withColumns({
        "status_norm": status,
        "job_text": text,
        "has_emergency_language": contains_any(text, cfg.keywords),
        "matched_keyword_count": keyword_count(text, cfg.keywords),
        "days_since_created": days_since("job_created_timestamp", cfg.as_of),
        "days_since_last_job_event": days_since("last_job_event_ts", cfg.as_of),
        "last_activity_ts": last_activity,
        "is_engaged": engaged,
    })
    st = st.withColumns({
        "days_since_last_activity": days_since("last_activity_ts", cfg.as_of),
        "idle_days": F.coalesce(days_since("last_activity_ts", cfg.as_of),
                                F.col("days_since_created"), F.lit(cfg.idle_fallback_days)),
        "days_since_quote_sent": days_since("last_quote_sent_ts", cfg.as_of),
        "money_at_risk": (F.col("unpaid_invoice_amount") + F.col("sent_quote_amount")).cast("decimal(18,2)"),
        "is_demo": (F.col("quote_is_demo") | F.col("appointment_is_demo") | F.col("estimate_is_demo")
                    | contains_any(text, cfg.demo_markers)),
        "work_done": (F.when(status.isin(*C.DONE_STATUSES) | F.col("has_completed_appointment"), "yes")
                      .when((F.col("appointment_count") == 0) & status.isin(*C.NOT_STARTED_STATUSES), "no")
                      .otherwise("unclear")),
    })
    return st


def without_text(st: DataFrame) -> DataFrame:
    """The state without the jobs' texts, which nothing reads once their flags are set. They
    are most of its bytes, so a state that is written goes without them."""
    return st.drop("job_title", "job_description", "job_text")


# ---- Narrow projections, one per published table -------------------------------

def job_state_table(st: DataFrame) -> DataFrame:
    return st.select(
        "job_key", "account_id", "job_id", "quote_count", "invoice_count", "appointment_count",
        "estimate_count", "has_sent_quote", "has_draft_quote", "has_approved_quote",
        "has_sent_invoice", "has_draft_invoice",
        F.col("has_settled_invoice").alias("has_paid_invoice"), "has_overdue_invoice",
        "is_engaged")


def job_ages(st: DataFrame) -> DataFrame:
    return st.select("job_key", "account_id", "job_id", "days_since_created",
                     "days_since_last_job_event")


def emergency_language_jobs(st: DataFrame) -> DataFrame:
    return st.select("job_key", "account_id", "job_id", "has_emergency_language",
                     "matched_keyword_count")


def work_done_status(st: DataFrame) -> DataFrame:
    return st.select("job_key", "account_id", "job_id", "work_done")


def demo_jobs(st: DataFrame) -> DataFrame:
    return st.select("job_key", "account_id", "job_id", "is_demo")


def last_activity(st: DataFrame) -> DataFrame:
    return st.select("job_key", "account_id", "job_id", "last_activity_ts",
                     F.col("idle_days").cast("int").alias("idle_days"))


def money_at_risk(st: DataFrame) -> DataFrame:
    return st.select("job_key", "account_id", "job_id", "unpaid_invoice_amount",
                     "sent_quote_amount", "money_at_risk")


def open_quote_age(st: DataFrame) -> DataFrame:
    return st.select("job_key", "account_id", "job_id", "open_quote_count",
                     F.col("warm_quote_age").cast("int"), F.col("stale_quote_age").cast("int"))
