"""Per-job feature matrix: recency, frequency, money, lifecycle, behaviour,
back-end and front-end engagement.

Every group is a projection of the job state, so the whole matrix is one
``select`` over one plan. The only fitted values are the top lead sources and
the recency medians; they live in :class:`FeatureState` so that jobs scored
later reuse exactly the columns and fills the model was fitted with.
"""

from __future__ import annotations

import json
import re
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsignal import config as C
from jobsignal.config import DEFAULT, TriageConfig
from jobsignal.functions import calendar_days_to
from jobsignal.operators.stats import approx_quantiles, exact_quantiles

RECENCY = ("days_since_created", "days_since_last_job_event", "days_since_last_activity",
           "days_since_quote_sent", "staleness_bucket")
FREQUENCY = ("quote_count", "invoice_count", "appointment_count", "estimate_count",
             "total_entity_count")
FINANCIAL = ("max_quote_total", "sum_quote_total", "has_approved_quote", "max_invoice_total",
             "sum_invoice_total", "has_paid_invoice", "has_overdue_invoice", "overdue_amount",
             "unpaid_invoice_amount", "money_at_risk")
LOG_SOURCES = ("max_quote_total", "sum_quote_total", "max_invoice_total", "sum_invoice_total",
               "money_at_risk", "overdue_amount")
LOGS = tuple(f"log_{c}" for c in LOG_SOURCES)
LIFECYCLE = ("has_quote", "has_invoice", "has_appointment", "has_estimate", "has_any_entity",
             "completeness_score", "lifecycle_stage", "has_draft_quote", "has_sent_quote",
             "has_draft_invoice", "has_sent_invoice")
BEHAVIOURAL = ("has_emergency_language", "status_indicates_done", "status_is_cancelled",
               "status_is_new", "status_is_quoted", "status_is_confirmed", "status_mismatch",
               "has_future_appointment", "work_done_no_invoice", "approved_no_next_step",
               "estimate_no_quote", "draft_quote_unsent", "draft_invoice_unsent")
BACKEND = ("has_customer", "estimate_to_quote", "quote_to_invoice")
FRONTEND = ("fe_total_action_count", "fe_distinct_action_categories", "fe_days_since_last_action",
            "fe_action_velocity", "fe_has_any_action")


def _i(c: Column) -> Column:
    return c.cast("int")


def _d(name: str) -> Column:
    return F.col(name).cast("double")


def staleness_bucket(d: Column) -> Column:
    """1 for 0..3 days, right-closed edges 7, 14, 30, 60, 90, 180, 365 for 2..8,
    9 beyond 365; null for null or negative days."""
    out = F.lit(len(C.STALENESS_BUCKETS))
    for i in range(len(C.STALENESS_BUCKETS) - 1, 0, -1):
        out = F.when(d <= C.STALENESS_BUCKETS[i - 1][1], F.lit(i)).otherwise(out)
    return F.when(d.isNull() | (d < 0), F.lit(None)).otherwise(out).cast("int")


def base_columns(st: DataFrame) -> dict[str, Column]:
    """Every fixed feature as an expression over the job state."""
    has_q = F.col("quote_count") > 0
    has_i = F.col("invoice_count") > 0
    has_a = F.col("appointment_count") > 0
    has_e = F.col("estimate_count") > 0
    total = F.col("quote_count") + F.col("invoice_count") + F.col("appointment_count") + F.col("estimate_count")
    s = F.col("status_norm")
    paid = F.col("has_paid_invoice")
    stage = (F.when(paid, 6).when(has_i, 5).when(has_a, 4).when(F.col("has_approved_quote"), 3)
              .when(has_q, 2).when(has_e, 1).otherwise(0))
    completeness = (_i(has_e) + _i(has_q) + _i(F.col("days_since_quote_sent").isNotNull())
                    + _i(F.col("has_approved_quote")) + _i(has_a) + _i(has_i) + _i(paid))
    done = s.isin(*C.DONE_STATUSES)
    cols: dict[str, Column] = {
        "days_since_created": _d("days_since_created"),
        "days_since_last_job_event": _d("days_since_last_job_event"),
        "days_since_last_activity": _d("days_since_last_activity"),
        "days_since_quote_sent": _d("days_since_quote_sent"),
        "staleness_bucket": staleness_bucket(F.col("days_since_last_activity")).cast("double"),
        "quote_count": F.col("quote_count"),
        "invoice_count": F.col("invoice_count"),
        "appointment_count": F.col("appointment_count"),
        "estimate_count": F.col("estimate_count"),
        "total_entity_count": total.cast("long"),
        "max_quote_total": _d("max_quote_total"),
        "sum_quote_total": _d("sum_quote_total"),
        "has_approved_quote": _i(F.col("has_approved_quote")),
        "max_invoice_total": _d("max_invoice_total"),
        "sum_invoice_total": _d("sum_invoice_total"),
        "has_paid_invoice": _i(paid),
        "has_overdue_invoice": _i(F.col("has_overdue_invoice")),
        "overdue_amount": _d("overdue_amount"),
        "unpaid_invoice_amount": _d("unpaid_invoice_amount"),
        "sent_quote_amount": _d("sent_quote_amount"),
        "money_at_risk": _d("money_at_risk"),
        "has_quote": _i(has_q), "has_invoice": _i(has_i), "has_appointment": _i(has_a),
        "has_estimate": _i(has_e), "has_any_entity": _i(total > 0),
        "completeness_score": completeness.cast("int"),
        "lifecycle_stage": stage.cast("int"),
        "has_draft_quote": _i(F.col("has_draft_quote")),
        "has_sent_quote": _i(F.col("has_sent_quote")),
        "has_draft_invoice": _i(F.col("has_draft_invoice")),
        "has_sent_invoice": _i(F.col("has_sent_invoice")),
        "has_emergency_language": _i(F.col("has_emergency_language")),
        "status_indicates_done": _i(done),
        "status_is_cancelled": _i(s.isin(*C.CANCELLED_STATUSES)),
        "status_is_new": _i(s == "new"),
        "status_is_quoted": _i(s == "quoted"),
        "status_is_confirmed": _i(s == "confirmed"),
        "status_mismatch": _i((s == "new") & (total > 0)),
        "has_future_appointment": _i(F.col("has_future_appointment")),
        "work_done_no_invoice": _i(done & ~has_i),
        "approved_no_next_step": _i(F.col("has_approved_quote") & ~has_a & ~has_i),
        "estimate_no_quote": _i(has_e & ~has_q),
        "draft_quote_unsent": _i(F.col("has_draft_quote") & ~F.col("has_sent_quote")),
        "draft_invoice_unsent": _i(F.col("has_draft_invoice") & ~F.col("has_sent_invoice")),
        "has_customer": _i(F.col("customer_id").isNotNull()),
        "estimate_to_quote": _i(has_e & has_q),
        "quote_to_invoice": _i(has_q & has_i),
    }
    for src in LOG_SOURCES:
        cols[f"log_{src}"] = F.log1p(F.greatest(cols[src], F.lit(0.0)))
    return cols


def _project(st: DataFrame, names, extra=("job_key",)) -> DataFrame:
    cols = base_columns(st)
    return st.select(*extra, *[cols[n].alias(n) for n in names])


def recency_features(st: DataFrame) -> DataFrame:
    return _project(st, RECENCY)


def frequency_features(st: DataFrame) -> DataFrame:
    return _project(st, FREQUENCY)


def financial_features(st: DataFrame) -> DataFrame:
    names = [c for c in FINANCIAL if c != "money_at_risk"] + ["sent_quote_amount", "money_at_risk"]
    return _project(st, names)


def log_amount_features(st: DataFrame) -> DataFrame:
    return _project(st, LOGS)


def lifecycle_features(st: DataFrame) -> DataFrame:
    return _project(st, LIFECYCLE)


def behavioural_features(st: DataFrame) -> DataFrame:
    return _project(st, BEHAVIOURAL)


def backend_engagement_features(st: DataFrame) -> DataFrame:
    return _project(st, BACKEND)


def status_lifecycle_crosstab(st: DataFrame) -> DataFrame:
    stage = base_columns(st)["lifecycle_stage"]
    return st.groupBy(F.col("status_norm").alias("status"), stage.alias("lifecycle_stage")) \
             .agg(F.count("*").alias("job_count"))


# ---- Lead sources ---------------------------------------------------------------

def lead_source_value(col: str = "lead_source") -> Column:
    """Trimmed, lower-cased lead source; null becomes 'unknown'."""
    return F.coalesce(F.lower(F.trim(F.col(col))), F.lit("unknown"))


def top_lead_sources(st: DataFrame, k: int = 5) -> DataFrame:
    """The k commonest normalised lead sources, ties by name; rank 1..k.

    The ranking window runs over the k rows left by the limit, so its single
    partition is tiny.
    """
    counts = st.groupBy(lead_source_value().alias("lead_source")).agg(F.count("*").alias("job_count"))
    order = (F.col("job_count").desc(), F.col("lead_source").asc())
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "lead_source", "job_count",
        F.concat(F.lit("lead_source_"), F.col("lead_source")).alias("column_name"))


def lead_source_indicators(st: DataFrame, lead_sources: list[str]) -> DataFrame:
    """Long form: one row per job and top lead source, indicator 0/1.

    ``lead_sources`` is the fitted top-k list (at most k values), exploded per
    job as a literal array, so no join is needed.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(v).alias("lead_source"), F.lit(f"lead_source_{v}").alias("column_name"))
        for v in lead_sources])) if lead_sources else None
    if pairs is None:
        return st.sparkSession.createDataFrame([], "job_key string, column_name string, indicator int")
    v = st.select("job_key", lead_source_value().alias("_v"), pairs.alias("_p"))
    return v.select("job_key", F.col("_p.column_name").alias("column_name"),
                    (F.col("_v") == F.col("_p.lead_source")).cast("int").alias("indicator"))


# ---- Front-end engagement -------------------------------------------------------

def fe_account_features(fe_actions: DataFrame, cfg: TriageConfig = DEFAULT) -> DataFrame:
    """Per account: action count, distinct categories, first and last dated action.

    Two-level aggregation: first by (account, category), then by account. Both
    levels combine map-side, so an account holding a large share of all
    actions is reduced before any shuffle.
    """
    by_cat = fe_actions.groupBy("account_id", "action_category").agg(
        F.count("*").alias("_n"), F.min("action_date").alias("_first"),
        F.max("action_date").alias("_last"))
    acc = by_cat.groupBy("account_id").agg(
        F.sum("_n").alias("fe_total_action_count"),
        F.count("action_category").alias("fe_distinct_action_categories"),
        F.min("_first").alias("first_action_date"), F.max("_last").alias("last_action_date"))
    span = F.datediff(F.col("last_action_date"), F.col("first_action_date")) + 1
    return acc.select(
        "account_id", "fe_total_action_count", "fe_distinct_action_categories",
        "first_action_date", "last_action_date",
        F.coalesce(calendar_days_to("last_action_date", cfg.as_of).cast("double"), F.lit(0.0))
         .alias("fe_days_since_last_action"),
        F.when(span.isNotNull(), F.col("fe_total_action_count") / F.greatest(F.lit(1), span)).otherwise(0.0)
         .alias("fe_action_velocity"))


def frontend_columns() -> dict[str, Column]:
    n = F.coalesce(F.col("fe_total_action_count"), F.lit(0))
    return {
        "fe_total_action_count": n.cast("double"),
        "fe_distinct_action_categories": F.coalesce(F.col("fe_distinct_action_categories"), F.lit(0)).cast("double"),
        "fe_days_since_last_action": F.coalesce(F.col("fe_days_since_last_action"), F.lit(0.0)),
        "fe_action_velocity": F.coalesce(F.col("fe_action_velocity"), F.lit(0.0)),
        "fe_has_any_action": (n > 0).cast("int"),
    }


def with_fe(st: DataFrame, fe_account: DataFrame) -> DataFrame:
    """Copy each account's engagement figures to its jobs (left join on account)."""
    return st.join(fe_account.drop("first_action_date", "last_action_date"), "account_id", "left")


def frontend_engagement_features(st: DataFrame, fe_account: DataFrame) -> DataFrame:
    j = with_fe(st.select("job_key", "account_id"), fe_account)
    cols = frontend_columns()
    return j.select("job_key", "account_id", *[cols[n].alias(n) for n in FRONTEND])


def fe_category_counts(fe_actions: DataFrame, cohort_members: DataFrame) -> DataFrame:
    """Per cohort account, the count of actions in each of the eight categories."""
    names = {c: "fe_" + c.lower().replace(" ", "_") + "_count" for c in C.FE_CATEGORIES}
    counts = fe_actions.groupBy("account_id").agg(*[
        F.count_if(F.col("action_category") == c).alias(n) for c, n in names.items()])
    out = cohort_members.select("account_id").join(counts, "account_id", "left")
    return out.select("account_id", *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n)
                                      for n in names.values()])


# ---- Imputation and the matrix --------------------------------------------------

@dataclass
class FeatureState:
    """Values fitted on the training population, reused when scoring later."""

    lead_sources: list[str] = field(default_factory=list)
    medians: dict[str, float | None] = field(default_factory=dict)
    #: Further columns for the model, which the caller joins to the matrix.
    extra: list[str] = field(default_factory=list)

    @property
    def lead_columns(self) -> list[str]:
        """Matrix column per fitted lead source; characters other than letters,
        digits and '_' become '_' so the name is a plain identifier. A name that is
        taken gets the source's position at its end."""
        names: list[str] = []
        for i, v in enumerate(self.lead_sources, 1):
            name = "lead_source_" + re.sub(r"[^0-9a-zA-Z_]", "_", v)
            names.append(f"{name}_{i}" if name in names else name)
        return names

    @property
    def feature_names(self) -> list[str]:
        return [*RECENCY, *FREQUENCY, *FINANCIAL, *LOGS, *LIFECYCLE, *BEHAVIOURAL, *BACKEND,
                *self.lead_columns, *FRONTEND, *self.extra]

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "FeatureState":
        return cls(**json.loads(text))


def recency_medians(st: DataFrame, exact: bool = True) -> dict[str, float | None]:
    """Median of each recency column over its non-null values (fitted, 5 numbers)."""
    rec = recency_features(st)
    long = rec.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in RECENCY])).alias("r")) \
        .select("r.column", "r.value")
    fn = exact_quantiles if exact else approx_quantiles
    q = fn(long, "column", "value", [0.5], groups=list(RECENCY))
    return {r["column"]: r["value"] for r in q.collect()}


def fit_feature_state(st: DataFrame, cfg: TriageConfig = DEFAULT, exact_medians: bool = True) -> FeatureState:
    top = [r["lead_source"] for r in top_lead_sources(st, cfg.top_lead_sources).orderBy("rank").collect()]
    return FeatureState(lead_sources=top, medians=recency_medians(st, exact_medians))


def impute(df: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    """Fill nulls with the fitted medians; a column without a median stays null."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(m).cast("double"))
                           for c, m in medians.items() if m is not None and c in df.columns})


def feature_matrix(st: DataFrame, fe_account: DataFrame, state: FeatureState) -> DataFrame:
    """One row per job: keys, status, the model features in state order, helpers.

    A state with labels (``rules.with_labels``) adds v1_category, v1_money_at_risk and target.
    Recency columns are imputed with the frozen medians; all features are
    doubles, so the matrix feeds the model directly.
    """
    j = with_fe(st, fe_account)
    cols = base_columns(j)
    cols.update(frontend_columns())
    lv = lead_source_value()
    for v, name in zip(state.lead_sources, state.lead_columns):
        cols[name] = (lv == F.lit(v)).cast("int")
    names = state.feature_names
    labels = [F.col("noisy_category").alias("v1_category"), F.col("v1_money_at_risk").cast("double").alias("v1_money_at_risk"),
              "target"] if "noisy_category" in st.columns else []
    out = j.select("job_key", "account_id", "job_id", "status",
                   *[cols[n].cast("double").alias(n) for n in names],
                   F.col("sent_quote_amount").cast("double").alias("sent_quote_amount"), *labels)
    return impute(out, state.medians)
