"""Profiling: coverage, ghost leads, staleness, funnel, engagement, balance,
and per-source data profiles.

Each report is an aggregate over the job state or the cohort actions, turned
into rows with a literal array and ``explode`` (no joins). Shares divide by
totals computed in the same aggregate pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsignal import config as C
from jobsignal.operators.features import staleness_bucket
from jobsignal.operators.stats import approx_quantiles, exact_quantiles
from jobsignal.sources.readers import Sources


def _rows(agg: DataFrame, items: list[tuple], names: list[str], types: list[str]) -> DataFrame:
    """Explode literal rows whose last field is a column of ``agg``."""
    structs = []
    for it in items:
        *lits, col = it
        fields = [F.lit(v).cast(t).alias(n) for v, n, t in zip(lits, names, types)]
        structs.append(F.struct(*fields, F.col(col).alias("_value")))
    return agg.select("*", F.explode(F.array(*structs)).alias("_r"))


def entity_coverage(st: DataFrame) -> DataFrame:
    agg = st.agg(
        F.count("*").alias("total_jobs"),
        F.count_if(F.col("quote_count") > 0).alias("quote"),
        F.count_if(F.col("invoice_count") > 0).alias("invoice"),
        F.count_if(F.col("appointment_count") > 0).alias("appointment"),
        F.count_if(F.col("estimate_count") > 0).alias("estimate"))
    r = _rows(agg, [(e, e) for e in ("quote", "invoice", "appointment", "estimate")], ["entity"], ["string"])
    return r.select(F.col("_r.entity").alias("entity"), F.col("_r._value").alias("jobs_with"),
                    "total_jobs", F.try_divide(F.col("_r._value").cast("double"), F.col("total_jobs")).alias("share"))


def ghost_leads(st: DataFrame) -> DataFrame:
    agg = st.agg(F.count("*").alias("total_jobs"), F.count_if(~F.col("is_engaged")).alias("ghost_jobs"))
    return agg.select("total_jobs", "ghost_jobs",
                      F.try_divide(F.col("ghost_jobs").cast("double"), F.col("total_jobs")).alias("ghost_share"))


def staleness_histogram(st: DataFrame) -> DataFrame:
    """Jobs per bucket of days since the job's own last event; empty buckets kept."""
    b = staleness_bucket(F.col("days_since_last_job_event"))
    n = len(C.STALENESS_BUCKETS)
    agg = st.agg(*[F.count_if(b == i).alias(f"b{i}") for i in range(1, n + 1)])
    items = [(i, label, f"b{i}") for i, (label, _) in enumerate(C.STALENESS_BUCKETS, start=1)]
    r = _rows(agg, items, ["bucket_order", "bucket"], ["int", "string"])
    return r.select(F.col("_r.bucket_order").alias("bucket_order"), F.col("_r.bucket").alias("bucket"),
                    F.col("_r._value").cast("long").alias("job_count"))


def funnel_stages() -> list[tuple[str, Column]]:
    """Stage name and membership test, in funnel order (not nested)."""
    return [
    ("All jobs", F.lit(True)),
    ("Quote created", F.col("quote_count") > 0),
    ("Quote sent", F.col("has_ever_sent_quote")),
    ("Quote approved", F.col("has_approved_quote")),
    ("Appointment", F.col("appointment_count") > 0),
    ("Invoice", F.col("invoice_count") > 0),
    ("Invoice paid", F.col("has_settled_invoice")),
    ]


def conversion_funnel(st: DataFrame) -> DataFrame:
    """Jobs reaching each stage, counted independently (not nested)."""
    stages = funnel_stages()
    agg = st.agg(F.count("*").alias("_total"),
                 *[F.count_if(cond).alias(f"s{i}") for i, (_, cond) in enumerate(stages, start=1)])
    items = [(i, name, f"s{i}") for i, (name, _) in enumerate(stages, start=1)]
    r = _rows(agg, items, ["stage_order", "stage"], ["int", "string"])
    return r.select(F.col("_r.stage_order").alias("stage_order"), F.col("_r.stage").alias("stage"),
                    F.col("_r._value").alias("job_count"),
                    F.try_divide(F.col("_r._value").cast("double"), F.col("_total")).alias("share"))


def action_category_counts(fe_actions: DataFrame) -> DataFrame:
    """Actions per category (null is its own row), with their share.

    The window spans the aggregated rows only: one per distinct category.
    """
    counts = fe_actions.groupBy("action_category").agg(F.count("*").alias("action_count"))
    total = F.sum("action_count").over(Window.partitionBy())
    return counts.select("action_category", "action_count",
                         (F.col("action_count") / total).alias("share")) \
                 .orderBy(F.col("action_count").desc(), F.col("action_category").asc_nulls_last())


def actions_per_account(fe_actions: DataFrame) -> DataFrame:
    return fe_actions.groupBy("account_id").agg(F.count("*").alias("n"))


def account_activity_distribution(fe_actions: DataFrame, bins: int = 25) -> DataFrame:
    """Equal-width histogram of actions per active account, with the median.

    Bin numbers use integer arithmetic, bins * (n - lo) div (hi - lo), so edge
    values land exactly; when every account has the same count the range
    becomes lo - 0.5 .. lo + 0.5 and all accounts fall in the middle bin.
    """
    spark = fe_actions.sparkSession
    per = actions_per_account(fe_actions)
    stats = per.agg(F.min("n").alias("lo"), F.max("n").alias("hi"))
    # One-row aggregates enter as scalar subqueries: evaluated once, no join.
    lo_n, hi_n = stats.select("lo").scalar(), stats.select("hi").scalar()
    med = exact_quantiles(per.withColumn("_g", F.lit(1)), "_g", "n", [0.5]).select("value").scalar()
    flat = hi_n == lo_n
    b = per.select(
        F.when(flat, F.lit((bins + 1) // 2))
         .otherwise(F.least(F.lit(bins), F.floor((F.col("n") - lo_n) * bins / (hi_n - lo_n)).cast("int") + 1))
         .alias("bin"))
    counts = b.groupBy("bin").agg(F.count("*").alias("account_count"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    lo = F.when(flat, lo_n - 0.5).otherwise(lo_n.cast("double"))
    w = F.when(flat, F.lit(1.0 / bins)).otherwise((hi_n - lo_n) / F.lit(float(bins)))
    return grid.join(counts, "bin", "left").select(
        "bin", (lo + (F.col("bin") - 1) * w).alias("bin_start"), (lo + F.col("bin") * w).alias("bin_end"),
        F.coalesce(F.col("account_count"), F.lit(0)).cast("long").alias("account_count"),
        med.cast("double").alias("median_actions")).orderBy("bin")


def approx_account_activity_quantiles(fe_actions: DataFrame, probs=(0.25, 0.5, 0.75)) -> DataFrame:
    per = actions_per_account(fe_actions).withColumn("_g", F.lit(1))
    q = approx_quantiles(per, "_g", "n", list(probs), groups=[1])
    return q.select("quantile", F.col("n_values").alias("active_accounts"), "value")


def label_balance(noisy: DataFrame) -> DataFrame:
    agg = noisy.agg(F.count("*").alias("_total"),
                    *[F.count_if(F.col("noisy_category") == c).alias(f"c{i}") for i, c in enumerate(C.CATEGORIES)])
    items = [(c, i, f"c{i}") for i, c in enumerate(C.CATEGORIES)]
    r = _rows(agg, items, ["category", "code"], ["string", "int"])
    return r.select(F.col("_r.category").alias("category"), F.col("_r.code").alias("code"),
                    F.col("_r._value").alias("job_count"),
                    F.try_divide(F.col("_r._value").cast("double"), F.col("_total")).alias("share"))


def table_profile(src: Sources) -> DataFrame:
    """Per raw table and column: type, row count, null count and rate.

    One aggregate pass per table (count plus one null count per column).
    """
    parts = []
    for name in ("job_changes", "quote_changes", "invoice_changes", "appointment_changes",
                 "estimate_changes", "ui_actions", "cohort_members"):
        df = src.get(name)
        agg = df.agg(F.count("*").alias("_rows"),
                     *[F.count_if(F.col(f.name).isNull()).alias(f"n{i}") for i, f in enumerate(df.schema.fields)])
        items = [(f.name, f.dataType.simpleString(), f"n{i}") for i, f in enumerate(df.schema.fields)]
        r = _rows(agg, items, ["column_name", "data_type"], ["string", "string"])
        parts.append(r.select(F.lit(name).alias("table_name"), F.col("_r.column_name").alias("column_name"),
                              F.col("_r.data_type").alias("data_type"), F.col("_rows").alias("row_count"),
                              F.col("_r._value").alias("null_count"),
                              F.coalesce(F.try_divide(F.col("_r._value").cast("double"), F.col("_rows")),
                                         F.lit(0.0)).alias("null_rate")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def amounts(cur) -> DataFrame:
    """(entity, total) of every current cohort quote and invoice, orphans included."""
    return cur.quotes.select(F.lit("quote").alias("entity"), "total").unionByName(
        cur.invoices.select(F.lit("invoice").alias("entity"), "total"))


AMOUNT_LEVELS = (0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99, 1.0)


def amount_quantiles(cur, exact: bool = True) -> DataFrame:
    fn = exact_quantiles if exact else approx_quantiles
    return fn(amounts(cur), "entity", "total", AMOUNT_LEVELS, groups=["quote", "invoice"])


def job_time_gaps(cur, st: DataFrame) -> DataFrame:
    """Per job: age, number of events and the mean / max gap between them."""
    from jobsignal.operators.stats import consecutive_gaps
    key = ["account_id", "job_id"]
    jobs = cur.jobs
    ev = jobs.select(*key, F.col("job_created_timestamp").alias("ts")).unionByName(
        jobs.select(*key, F.col("last_job_event_ts").alias("ts")))
    for df, col in ((cur.quotes, "last_quote_event_ts"), (cur.invoices, "last_invoice_event_ts"),
                    (cur.appointments, "last_appt_event_ts"), (cur.estimates, "last_estimate_event_ts")):
        attached = df.where(F.col("job_id").isNotNull()).join(jobs.select(*key), key, "left_semi")
        ev = ev.unionByName(attached.select(*key, F.col(col).alias("ts")))
    gaps = consecutive_gaps(ev, key, "ts")
    out = st.select("job_key", *key, "days_since_created").join(gaps, key, "left")
    return out.select("job_key", *key, "days_since_created",
                      F.coalesce(F.col("n_events"), F.lit(0)).cast("int").alias("n_events"),
                      "mean_gap_days", "max_gap_days")


def orphan_children(cur) -> DataFrame:
    """Current cohort children with a null job_id or no matching current job."""
    key = ["account_id", "job_id"]
    parts = []
    for entity, df, id_col in (("quote", cur.quotes, "quote_id"), ("invoice", cur.invoices, "invoice_id"),
                               ("appointment", cur.appointments, "appointment_id"),
                               ("estimate", cur.estimates, "estimate_id")):
        missing = df.join(cur.jobs.select(*key), key, "left_anti")  # null job_id never matches
        parts.append(missing.select(F.lit(entity).alias("entity"), "account_id",
                                    F.col(id_col).alias("child_id"), "job_id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_counts(cur) -> DataFrame:
    parts = [cur.get(n).agg(F.count("*").alias("row_count")).select(F.lit(n).alias("source"), "row_count")
             for n in ("jobs", "quotes", "invoices", "appointments", "estimates", "fe_actions")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
