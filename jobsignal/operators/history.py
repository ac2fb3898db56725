"""Looking back: the change logs' own health, stage times, and earlier runs redone.

``sources_before`` gives the logs as they stood at an instant, so any job can be
run as of that instant: rows loaded later never change its result.
"""

from __future__ import annotations

from dataclasses import fields, replace
from datetime import date, datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsignal import config as C
from jobsignal.functions import norm_status
from jobsignal.operators.metrics import PROB_COLUMNS, quality_by
from jobsignal.operators.stats import exact_quantiles
from jobsignal.sources.cohort import Curated
from jobsignal.sources.current import job_key
from jobsignal.sources.readers import Sources
from jobsignal.sources.schemas import ENTITY_ID

EVENT_TIME = {"job_changes": "last_job_event_ts", "quote_changes": "last_quote_event_ts",
              "invoice_changes": "last_invoice_event_ts", "appointment_changes": "last_appt_event_ts",
              "estimate_changes": "last_estimate_event_ts"}


def sources_before(src: Sources, cutoff: datetime) -> Sources:
    """The sources with the log rows that had arrived before ``cutoff``; the cohort is whole."""
    tables = {f.name: getattr(src, f.name) for f in fields(src)}
    arrival = {n: next((c for c in ("loaded_at", "ingested_at") if c in df.columns), None) for n, df in tables.items()}
    return replace(src, **{n: df.where(F.col(arrival[n]) < F.lit(cutoff)) for n, df in tables.items() if arrival[n]})


def month_starts(last: datetime, count: int) -> list[datetime]:
    """The first instants of ``count`` months up to that of ``last``, the oldest first."""
    months = [last.year * 12 + last.month - 1 - k for k in reversed(range(count))]
    return [datetime(m // 12, m % 12 + 1, 1, tzinfo=timezone.utc) for m in months]


def change_log_audit(src: Sources) -> DataFrame:
    """Per change log: repeated rows, lost revisions, untrustworthy flags, late revisions."""
    out = []
    for name, event in EVENT_TIME.items():
        key = ["account_id", ENTITY_ID[name]]
        lag = (F.unix_micros("loaded_at") - F.unix_micros(event)) / 86_400_000_000
        revisions = getattr(src, name).groupBy(*key, "entity_revision").agg(
            F.count("*").alias("n"), F.max("loaded_at").alias("loaded"), F.max(lag).alias("lag"),
            F.max(F.coalesce("is_last_entity_revision", F.lit(False))).alias("flag"))
        higher = Window.partitionBy(*key).orderBy(F.desc("entity_revision")).rowsBetween(Window.unboundedPreceding, -1)
        revisions = revisions.withColumn("next", F.min("loaded").over(higher)).withColumn("top", F.count("*").over(higher) == 0)
        top = F.col("top")
        out.append(revisions.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows_read"),
            F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("repeated_rows"),
            F.count_if(top).alias("entities"),
            (F.coalesce(F.sum(F.when(top, F.col("entity_revision"))), F.lit(0)) - F.count_if(F.col("entity_revision") >= 1)).alias("missing_revisions"),
            F.count_if(top & ~F.col("flag")).alias("unflagged_entities"),
            F.count_if(~top & F.col("flag")).alias("stale_flags"),
            F.count_if(F.col("loaded") > F.col("next")).alias("overtaken_revisions"),
            F.max("lag").alias("max_load_lag_days")).select(F.lit(name).alias("source"), "*"))
    return reduce(DataFrame.unionByName, out)


def lifecycle_stage_times(src: Sources, jobs: DataFrame) -> DataFrame:
    """When each cohort job first reached each stage, over all revisions of its children."""
    quote, invoice = norm_status("quote_status"), norm_status("invoice_status")
    stages = {
        "quote_changes": [(2, "Quote created", F.lit(True)), (3, "Quote sent", quote.isin(*C.QUOTE_EVER_SENT)),
                          (4, "Quote approved", F.col("is_approved"))],
        "appointment_changes": [(5, "Appointment", F.lit(True))],
        "invoice_changes": [(6, "Invoice", F.lit(True)),
                            (7, "Invoice paid", F.coalesce(invoice == "paid", F.lit(False)) | F.col("paid_timestamp").isNotNull())],
    }
    reached = []
    for name, own in stages.items():
        met = F.array(*[F.when(cond, F.struct(F.lit(i).alias("stage_order"), F.lit(stage).alias("stage"))) for i, stage, cond in own])
        rows = getattr(src, name).where(F.col(EVENT_TIME[name]).isNotNull() & F.col("job_id").isNotNull())
        reached.append(rows.select("account_id", "job_id", F.col(EVENT_TIME[name]).alias("at"), F.explode(F.array_compact(met)).alias("s")))
    first = reduce(DataFrame.unionByName, reached).groupBy("account_id", "job_id", "s").agg(F.min("at").alias("reached_at"))
    days = (F.unix_micros("reached_at") - F.unix_micros("job_created_timestamp")) / 86_400_000_000
    return jobs.select("account_id", "job_id", "job_created_timestamp").join(first, ["account_id", "job_id"]).select(
        job_key().alias("job_key"), "s.stage_order", "s.stage", "reached_at", days.alias("days_since_created"))


def stage_summary(times: DataFrame) -> DataFrame:
    """Jobs per stage, and the median of their days since creation."""
    jobs = times.groupBy("stage_order", "stage").agg(F.count("*").alias("jobs"))
    median = exact_quantiles(times, "stage_order", "days_since_created", [0.5]).select("stage_order", F.col("value").alias("median_days"))
    return jobs.join(median, "stage_order", "left")


def monthly_summary(labels: DataFrame, months: list[datetime]) -> DataFrame:
    """Jobs and money per run_date and category of ``labels`` (run_date, v1_category,
    v1_money_at_risk), with a row for every month and category."""
    grid = labels.sparkSession.createDataFrame([(m.date(), c) for m in months for c in C.CATEGORIES], "run_date date, category string")
    found = labels.groupBy("run_date", F.col("v1_category").alias("category")).agg(
        F.count("*").alias("job_count"), F.sum("v1_money_at_risk").alias("money_at_risk"))
    return grid.join(found, ["run_date", "category"], "left").select(
        "run_date", "category", F.coalesce("job_count", F.lit(0)).alias("job_count"),
        F.coalesce("money_at_risk", F.lit(0)).cast("decimal(18,2)").alias("money_at_risk"))


#: What each recommended action should bring about.
OUTCOME = {"CreateQuote": "quote_created", "SendQuote": "quote_sent", "FollowUpQuote": "quote_approved",
           "BookAppointment": "appointment_booked", "CreateInvoice": "invoice_created",
           "SendInvoice": "invoice_sent", "ChasePayment": "invoice_paid"}


def _outcomes() -> dict[str, tuple[str, Column]]:
    quote, invoice = norm_status("quote_status"), norm_status("invoice_status")
    paid = (invoice == "paid") | F.col("paid_timestamp").isNotNull()
    return {"quote_created": ("quotes", F.lit(True)), "quote_sent": ("quotes", quote.isin(*C.QUOTE_EVER_SENT)),
            "quote_approved": ("quotes", F.col("is_approved")), "appointment_booked": ("appointments", F.lit(True)),
            "invoice_created": ("invoices", F.lit(True)),
            "invoice_sent": ("invoices", invoice.isin(*C.INVOICE_SENT, "paid")), "invoice_paid": ("invoices", paid)}


def action_outcomes(before: DataFrame, now: DataFrame, old: Curated, new: Curated) -> DataFrame:
    """What changed for every job that had an action in an earlier run.

    ``before`` and ``now`` are the runs' actions, ``old`` and ``new`` the entities that
    they were made from. A flag is true if a child of the job is in the flag's state
    and was not in it, or did not exist, in the earlier run.
    """
    out = before.where("next_action_type is not null").select("job_key", "account_id", "job_id", "next_action_type")
    out = out.join(now.select("job_key", F.col("next_action_type").alias("new_action_type")), "job_key", "left")
    for table, child in (("quotes", "quote_id"), ("appointments", "appointment_id"), ("invoices", "invoice_id")):
        flags = {n: F.coalesce(cond, F.lit(False)) for n, (t, cond) in _outcomes().items() if t == table}
        was = old.get(table).select("account_id", child, *[c.alias(f"{n}_was") for n, c in flags.items()])
        is_now = new.get(table).where("job_id is not null").select("account_id", child, "job_id", *[c.alias(n) for n, c in flags.items()])
        changed = is_now.join(was, ["account_id", child], "left").groupBy("account_id", "job_id").agg(
            *[F.bool_or(F.col(n) & ~F.coalesce(f"{n}_was", F.lit(False))).alias(n) for n in flags])
        out = out.join(changed, ["account_id", "job_id"], "left")
    out = out.withColumns({n: F.coalesce(n, F.lit(False)) for n in OUTCOME.values()})
    done = reduce(lambda c, x: c.when(F.col("next_action_type") == x[0], F.col(x[1])), OUTCOME.items(), F.when(F.lit(False), F.lit(False)))
    cohort = new.cohort_members.select("account_id", "cohort_name")
    return out.join(cohort, "account_id", "left").select(
        "job_key", "account_id", "cohort_name", "next_action_type", "new_action_type", *_outcomes(), done.alias("action_done"))


def outcome_summary(outcomes: DataFrame) -> DataFrame:
    """Jobs per cohort and recommended action, and the share for which the action was done."""
    return outcomes.groupBy("cohort_name", "next_action_type").agg(
        F.count("*").alias("jobs"), F.avg(F.coalesce("action_done", F.lit(False)).cast("double")).alias("share_done"))


def model_drift_report(train: DataFrame, new: DataFrame, cohort_members: DataFrame) -> DataFrame:
    """Category mix and mean probabilities of two scoring runs, per cohort and category."""

    def run(scores: DataFrame, name: str) -> DataFrame:
        own = scores.join(cohort_members.select("account_id", "cohort_name"), "account_id").groupBy("cohort_name").agg(
            F.count("*").alias("all"), *[F.count_if(F.col("predicted_category") == c).alias(f"n{i}") for i, c in enumerate(C.CATEGORIES)],
            *[F.avg(p).alias(f"p{i}") for i, p in enumerate(PROB_COLUMNS)])
        per = F.explode(F.array(*[F.struct(F.lit(c).alias("category"), F.col(f"n{i}").alias("jobs"), (F.col(f"n{i}") / F.col("all")).alias("share"),
                                           F.col(f"p{i}").alias("mean_prob")) for i, c in enumerate(C.CATEGORIES)]))
        return own.select("cohort_name", per.alias("r")).select(
            "cohort_name", "r.category", *[F.col(f"r.{c}").alias(f"{name}_{c}") for c in ("jobs", "share", "mean_prob")])

    both = run(new, "new").join(run(train, "train"), ["cohort_name", "category"], "left")
    change = F.col("new_share") - F.col("train_share")
    whole = F.sum(F.abs(change)).over(Window.partitionBy("cohort_name")) / 2
    return both.select("cohort_name", "category", F.coalesce("train_jobs", F.lit(0)).alias("train_jobs"), "new_jobs", "train_share", "new_share",
                       change.alias("share_change"), "train_mean_prob", "new_mean_prob",
                       (F.col("new_mean_prob") - F.col("train_mean_prob")).alias("prob_change"), whole.alias("mix_shift"))


def seen_before(scores: DataFrame, known: DataFrame) -> DataFrame:
    """Scores with job_group: 'seen' for jobs of ``known``, 'new' for the others."""
    seen = known.select("job_key", F.lit("seen").alias("_seen"))
    return scores.join(seen, "job_key", "left").select(
        "job_key", F.coalesce("_seen", F.lit("new")).alias("job_group"), "v1_category", "predicted_category", *PROB_COLUMNS)


def backtest_report(spark: SparkSession, scored: list[DataFrame], trained: dict[date, int]) -> DataFrame:
    """How well each month's model did on the next run, for seen and new jobs.

    ``scored`` has one table per tested run (tested_at, job_group, labels and scores),
    ``trained`` the number of training jobs per tested run. A run without training jobs
    has no table; its groups are empty.
    """
    rows = [(at, group, n) for at, n in trained.items() for group in ("seen", "new")]
    grid = spark.createDataFrame(rows, "tested_at date, job_group string, n_train long")
    if not scored:
        return grid.selectExpr("*", "0L n_test", *[f"double(null) {c}" for c in ("commonest_share", "accuracy", "macro_auc")])
    found = quality_by(reduce(DataFrame.unionByName, scored), ["tested_at", "job_group"])
    return grid.join(found, ["tested_at", "job_group"], "left").select(
        "tested_at", "job_group", "n_train", F.coalesce("n_rows", F.lit(0)).alias("n_test"), "commonest_share", "accuracy", "macro_auc")
