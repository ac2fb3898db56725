"""Named jobs over a folder of source tables.

Every function takes a SparkSession and the folder holding the seven source
tables (``<name>.parquet``) and returns a DataFrame; nothing runs until the
caller acts on it, except the small fitted values some jobs need (top lead
sources, medians, moments, model weights).
"""

from __future__ import annotations

import os
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsignal.config import DEFAULT, TriageConfig
from jobsignal.operators import actions as A
from jobsignal.operators import calibration as CAL
from jobsignal.operators import features as FE
from jobsignal.operators import history as H
from jobsignal.operators import metrics as M
from jobsignal.operators import payments as PAY
from jobsignal.operators import profile as P
from jobsignal.operators import sittings as SIT
from jobsignal.operators import state as S
from jobsignal.operators.model import TriageModel, class_weights as _class_weights, fit_scaler, \
    sentinel_fill, standardize, train_classifier as _train
from jobsignal.operators.resubmitted import resubmitted_leads as _resubmitted
from jobsignal.operators.rollup import money_rollup as _rollup
from jobsignal.operators.rules import label_noise as _noise, triage_labels as _labels, with_labels
from jobsignal.operators.schedule import appointment_clashes as _clashes
from jobsignal.operators.split import last_test_jobs, stratified_split as _split, with_folds as _with_folds, with_test_flags
from jobsignal.operators.stats import pearson
from jobsignal.sources import current as CUR
from jobsignal.sources.cohort import Curated, cohort_filter, curate
from jobsignal.plans.stages import read_marker, write_marker
from jobsignal.session import materialize, prepare, report_path, side_by_side, source_stamp, workspace
from jobsignal.sources.readers import Sources, load_sources
from jobsignal.sources.writers import write_table


@dataclass
class Triage:
    """Lazily built plans shared by the jobs over one set of sources."""

    spark: SparkSession
    src: Sources | None
    cfg: TriageConfig = DEFAULT

    @classmethod
    def from_dir(cls, spark: SparkSession, sf_dir: str, cfg: TriageConfig = DEFAULT) -> "Triage":
        spark = prepare(spark)
        return cls(spark, load_sources(spark, sf_dir), cfg)

    @classmethod
    def from_curated(cls, spark: SparkSession, cur: Curated, cfg: TriageConfig = DEFAULT) -> "Triage":
        t = cls(prepare(spark), None, cfg)
        t.__dict__["cur"] = cur  # the curated tables stand in for the raw sources
        return t

    @cached_property
    def cur(self) -> Curated:
        return curate(self.src)

    @cached_property
    def st(self) -> DataFrame:
        return S.job_state(self.cur, self.cfg)

    @cached_property
    def st_fixed(self) -> DataFrame:
        """The job state written once to the checkpoint folder, for consumers
        that pass over it several times (fitted values, the matrix, the model)."""
        return materialize(S.without_text(self.st), "job_state")

    def written(self) -> "Triage":
        """The same jobs with all plans starting at the written job state, for jobs that
        reach it on several ways (scores joined back to the state they came from)."""
        t = Triage(self.spark, self.src, self.cfg)
        t.__dict__.update(cur=self.cur, st=self.st_fixed, st_fixed=self.st_fixed)
        return t

    @cached_property
    def labels(self) -> DataFrame:
        return _labels(self.st, self.cfg)

    @cached_property
    def noisy(self) -> DataFrame:
        return _noise(self.labels, self.cfg)

    @cached_property
    def split(self) -> DataFrame:
        return _split(self.noisy, self.cfg)

    @cached_property
    def fe_account(self) -> DataFrame:
        return FE.fe_account_features(self.cur.fe_actions, self.cfg)

    @cached_property
    def state(self) -> FE.FeatureState:
        return FE.fit_feature_state(self.st_fixed, self.cfg)

    @cached_property
    def matrix(self) -> DataFrame:
        return FE.feature_matrix(with_labels(self.st_fixed, self.cfg), self.fe_account, self.state)

    @cached_property
    def matrix_fixed(self) -> DataFrame:
        """The feature matrix written once, for consumers that pass over it
        several times (pairwise correlations after ranking, training)."""
        return materialize(self.matrix, "feature_matrix")

    @cached_property
    def fixture(self) -> DataFrame:
        return M.fixture_scores(self.split)

    @cached_property
    def fixture_fixed(self) -> DataFrame:
        """Stand-in scores written once, for reports that reach them through
        several branches of one plan (ROC curves and areas)."""
        return materialize(self.fixture, "fixture_scores")

    @cached_property
    def last_test_jobs(self) -> DataFrame:
        return materialize(last_test_jobs(self.noisy, self.cfg), "last_test_jobs")

    def training_matrix(self) -> DataFrame:
        """The matrix rows of jobs that have a key, with the noisy label and split flag."""
        rows = self.matrix_fixed.where(F.col("job_key").isNotNull()).withColumn("noisy_category", F.col("v1_category"))
        return with_test_flags(rows, self.last_test_jobs, self.cfg)

    @cached_property
    def model(self) -> TriageModel:
        tm = self.training_matrix()
        return _train(tm.where(~F.col("in_test")), self.state)

    @cached_property
    def scored(self) -> DataFrame:
        """Model scores of every cohort job, with the noisy label and split flag."""
        tm = self.training_matrix()
        return self.model.score(tm).select(
            "job_key", "account_id", "job_id", "v1_category", "target", "in_test",
            "predicted_category", *M.PROB_COLUMNS, "confidence")


def _t(spark: SparkSession, sf_dir: str) -> Triage:
    return Triage.from_dir(spark, sf_dir)


# ---- Current state and cohort ---------------------------------------------------

def current_jobs(spark, sf_dir):
    return CUR.current_jobs(_t(spark, sf_dir).src.job_changes)


def current_quotes(spark, sf_dir):
    return CUR.current_quotes(_t(spark, sf_dir).src.quote_changes)


def current_invoices(spark, sf_dir):
    return CUR.current_invoices(_t(spark, sf_dir).src.invoice_changes)


def current_appointments(spark, sf_dir):
    return CUR.current_appointments(_t(spark, sf_dir).src.appointment_changes)


def current_estimates(spark, sf_dir):
    return CUR.current_estimates(_t(spark, sf_dir).src.estimate_changes)


def cohort_jobs(spark, sf_dir):
    return _t(spark, sf_dir).cur.jobs


def cohort_ui_actions(spark, sf_dir):
    return _t(spark, sf_dir).cur.fe_actions


def orphan_children(spark, sf_dir):
    return P.orphan_children(_t(spark, sf_dir).cur)


def source_counts(spark, sf_dir):
    return P.source_counts(_t(spark, sf_dir).cur)


def table_profile(spark, sf_dir):
    return P.table_profile(_t(spark, sf_dir).src)


# ---- Job state and rules ---------------------------------------------------------

def job_state(spark, sf_dir):
    return S.job_state_table(_t(spark, sf_dir).st)


def job_ages(spark, sf_dir):
    return S.job_ages(_t(spark, sf_dir).st)


def emergency_language_jobs(spark, sf_dir):
    return S.emergency_language_jobs(_t(spark, sf_dir).st)


def work_done_status(spark, sf_dir):
    return S.work_done_status(_t(spark, sf_dir).st)


def demo_jobs(spark, sf_dir):
    return S.demo_jobs(_t(spark, sf_dir).st)


def last_activity(spark, sf_dir):
    return S.last_activity(_t(spark, sf_dir).st)


def money_at_risk(spark, sf_dir):
    return S.money_at_risk(_t(spark, sf_dir).st)


def open_quote_age(spark, sf_dir):
    return S.open_quote_age(_t(spark, sf_dir).st)


def triage_labels(spark, sf_dir):
    return _t(spark, sf_dir).labels


def label_noise(spark, sf_dir):
    return _t(spark, sf_dir).noisy.select("job_key", "account_id", "job_id", "v1_category",
                                          "noisy_category", "target", "is_chosen")


def label_balance(spark, sf_dir):
    return P.label_balance(_t(spark, sf_dir).noisy)


# ---- Profiling -------------------------------------------------------------------

def entity_coverage(spark, sf_dir):
    return P.entity_coverage(_t(spark, sf_dir).st)


def ghost_leads(spark, sf_dir):
    return P.ghost_leads(_t(spark, sf_dir).st)


def staleness_histogram(spark, sf_dir):
    return P.staleness_histogram(_t(spark, sf_dir).st)


def conversion_funnel(spark, sf_dir):
    return P.conversion_funnel(_t(spark, sf_dir).st)


def action_category_counts(spark, sf_dir):
    return P.action_category_counts(_t(spark, sf_dir).cur.fe_actions)


def account_activity_distribution(spark, sf_dir):
    return P.account_activity_distribution(_t(spark, sf_dir).cur.fe_actions)


def approx_account_activity_quantiles(spark, sf_dir):
    return P.approx_account_activity_quantiles(_t(spark, sf_dir).cur.fe_actions)


def status_lifecycle_crosstab(spark, sf_dir):
    return FE.status_lifecycle_crosstab(_t(spark, sf_dir).st)


def amount_quantiles(spark, sf_dir):
    return P.amount_quantiles(_t(spark, sf_dir).cur)


def approx_amount_quantiles(spark, sf_dir):
    return P.amount_quantiles(_t(spark, sf_dir).cur, exact=False)


def job_time_gaps(spark, sf_dir):
    t = _t(spark, sf_dir)
    return P.job_time_gaps(t.cur, t.st)


# ---- Features --------------------------------------------------------------------

def recency_features(spark, sf_dir):
    return FE.recency_features(_t(spark, sf_dir).st)


def frequency_features(spark, sf_dir):
    return FE.frequency_features(_t(spark, sf_dir).st)


def financial_features(spark, sf_dir):
    return FE.financial_features(_t(spark, sf_dir).st)


def log_amount_features(spark, sf_dir):
    return FE.log_amount_features(_t(spark, sf_dir).st)


def lifecycle_features(spark, sf_dir):
    return FE.lifecycle_features(_t(spark, sf_dir).st)


def behavioural_features(spark, sf_dir):
    return FE.behavioural_features(_t(spark, sf_dir).st)


def backend_engagement_features(spark, sf_dir):
    return FE.backend_engagement_features(_t(spark, sf_dir).st)


def top_lead_sources(spark, sf_dir):
    return FE.top_lead_sources(_t(spark, sf_dir).st)


def lead_source_indicators(spark, sf_dir):
    t = _t(spark, sf_dir)
    top = [r["lead_source"] for r in FE.top_lead_sources(t.st).orderBy("rank").collect()]
    return FE.lead_source_indicators(t.st, top)


def frontend_engagement_features(spark, sf_dir):
    t = _t(spark, sf_dir)
    return FE.frontend_engagement_features(t.st, t.fe_account)


def fe_category_counts(spark, sf_dir):
    t = _t(spark, sf_dir)
    return FE.fe_category_counts(t.cur.fe_actions, t.cur.cohort_members)


def imputed_recency_features(spark, sf_dir):
    t = _t(spark, sf_dir)
    return FE.impute(FE.recency_features(t.st), FE.recency_medians(t.st, exact=True))


def approx_median_impute(spark, sf_dir):
    t = _t(spark, sf_dir)
    return FE.impute(FE.recency_features(t.st), FE.recency_medians(t.st, exact=False))


def feature_matrix(spark, sf_dir):
    return _t(spark, sf_dir).matrix


def feature_list(spark, sf_dir):
    """The names need the commonest lead sources only, so no job state is built."""
    top = FE.top_lead_sources(_t(spark, sf_dir).cur.jobs).orderBy("rank").collect()
    names = FE.FeatureState(lead_sources=[r["lead_source"] for r in top]).feature_names
    return spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)], "position int, feature_name string")


def _correlations(matrix: DataFrame, names: list[str]) -> DataFrame:
    agg = matrix.agg(*[pearson(n, "target").alias(f"c{i}") for i, n in enumerate(names)])
    rows = F.array(*[F.struct(F.lit(n).alias("feature"), F.col(f"c{i}").alias("correlation"))
                     for i, n in enumerate(names)])
    return agg.select(F.explode(rows).alias("r")).select("r.*")


def target_correlation_table(matrix: DataFrame, names: list[str], k: int = 20) -> DataFrame:
    """Pearson r of each feature with the target; the k strongest, null last."""
    c = _correlations(matrix, names)
    top = c.orderBy(F.abs("correlation").desc_nulls_last(), F.col("feature").asc()).limit(k)
    from pyspark.sql import Window
    w = Window.orderBy(F.abs("correlation").desc_nulls_last(), F.col("feature").asc())  # over k rows
    return top.select(F.row_number().over(w).alias("rank"), "feature", "correlation",
                      F.abs("correlation").alias("abs_correlation"))


def target_correlation(spark, sf_dir):
    t = _t(spark, sf_dir)
    return target_correlation_table(t.matrix, t.state.feature_names)


def correlation_matrix_table(matrix: DataFrame, names: list[str], k: int = 15) -> DataFrame:
    """Pairwise r among the k features most correlated with the target, and the
    target, in long form (one aggregate pass over the matrix)."""
    top = [r["feature"] for r in target_correlation_table(matrix, names, k).orderBy("rank").collect()]
    cols = top + ["target"]
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    agg = matrix.agg(*[(F.lit(1.0) if a == b else pearson(a, b)).alias(f"p{i}") for i, (a, b) in enumerate(pairs)])
    rows = []
    for i, (a, b) in enumerate(pairs):
        rows.append(F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), F.col(f"p{i}").alias("correlation")))
        if a != b:
            rows.append(F.struct(F.lit(b).alias("feature_a"), F.lit(a).alias("feature_b"), F.col(f"p{i}").alias("correlation")))
    return agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def correlation_matrix(spark, sf_dir):
    t = _t(spark, sf_dir)
    return correlation_matrix_table(t.matrix_fixed, t.state.feature_names)


def features_by_label_table(matrix: DataFrame, names: list[str]) -> DataFrame:
    means = matrix.groupBy("v1_category").agg(*[F.avg(n).alias(f"m{i}") for i, n in enumerate(names)])
    rows = F.array(*[F.struct(F.lit(n).alias("feature"), F.col(f"m{i}").alias("mean")) for i, n in enumerate(names)])
    return means.select(F.col("v1_category").alias("category"), F.explode(rows).alias("r")) \
                .select("category", "r.feature", "r.mean")


def features_by_label(spark, sf_dir):
    t = _t(spark, sf_dir).written()
    return features_by_label_table(t.matrix, t.state.feature_names)


# ---- Split, scaling and the model -------------------------------------------------

def stratified_split(spark, sf_dir):
    return _t(spark, sf_dir).split.select("job_key", "account_id", "job_id", "noisy_category", "target", "in_test")


def class_weights(spark, sf_dir):
    return _class_weights(_t(spark, sf_dir).split.where(~F.col("in_test")))


def standardize_features(spark, sf_dir):
    t = _t(spark, sf_dir).written()
    cols = t.state.feature_names
    tm = sentinel_fill(t.training_matrix(), cols)
    means, scales = fit_scaler(tm.where(~F.col("in_test")), cols)
    return standardize(tm, cols, means, scales).select("job_key", "in_test", *cols)


def train_classifier(spark, sf_dir):
    """Fitted intercepts and coefficients in long form (class, term, value)."""
    m = _t(spark, sf_dir).written().model
    coef = m.lr.coefficientMatrix.toArray()
    icpt = m.lr.interceptVector.toArray()
    names = ["NoAction", "Cold", "Require Follow Up", "Urgent"]
    rows = [(names[k], "intercept", float(icpt[k])) for k in range(len(icpt))]
    rows += [(names[k], f, float(coef[k][j])) for k in range(coef.shape[0]) for j, f in enumerate(m.features)]
    return spark.createDataFrame(rows, "class string, term string, value double")


def model_coefficients(spark, sf_dir):
    return _t(spark, sf_dir).written().model.coefficients()


def score_jobs(spark, sf_dir):
    return _t(spark, sf_dir).written().scored.select(
        "job_key", "account_id", "job_id", "v1_category", "target", "predicted_category",
        *M.PROB_COLUMNS, "confidence")


def model_before(spark: SparkSession, sf_dir: str, cutoff: datetime) -> TriageModel:
    """The model trained on what was loaded before ``cutoff``: loaded if it was saved by an
    earlier call over the same sources, else fitted and saved."""
    path = workspace(spark, "model_before", os.path.abspath(sf_dir), source_stamp(spark, sf_dir), cutoff.isoformat())
    if read_marker(spark, f"{path}/done") is None:
        t = _t(spark, sf_dir)
        Triage(t.spark, H.sources_before(t.src, cutoff), t.cfg).written().model.save(f"{path}/model")
        write_marker(spark, f"{path}/done", {})
    return TriageModel.load(spark, f"{path}/model")


def new_job_scores(t: Triage, model: TriageModel, cutoff: datetime) -> DataFrame:
    """Score the cohort jobs whose first revision was loaded at or after ``cutoff``. The
    fitted lead sources, medians, moments and weights come from ``model``; nothing is fitted."""
    first = t.src.job_changes.groupBy("account_id", "job_id").agg(F.min("loaded_at").alias("_first"))
    new = t.st.join(first.where(F.col("_first") >= F.lit(cutoff)), ["account_id", "job_id"], "left_semi")
    return model.score(FE.feature_matrix(new, t.fe_account, model.state)).select(
        "job_key", "account_id", "job_id", "predicted_category", *M.PROB_COLUMNS, "confidence")


def score_new_jobs(spark, sf_dir, days: int = 30):
    """Jobs of the last ``days`` days, scored with the model trained before them."""
    cutoff = DEFAULT.as_of - timedelta(days=days)
    return new_job_scores(_t(spark, sf_dir), model_before(spark, sf_dir, cutoff), cutoff)


# ---- Evaluation on stand-in scores --------------------------------------------------

def fixture_scores(spark, sf_dir):
    return _t(spark, sf_dir).fixture


def confusion_matrix(spark, sf_dir):
    return M.confusion_matrix(_t(spark, sf_dir).fixture)


def classification_report(spark, sf_dir):
    return M.classification_report(_t(spark, sf_dir).fixture)


def roc_curve(spark, sf_dir):
    return M.roc_curve(_t(spark, sf_dir).fixture_fixed)


def roc_auc(spark, sf_dir):
    return M.roc_auc(_t(spark, sf_dir).fixture_fixed)


def rule_model_agreement(spark, sf_dir):
    return M.rule_model_agreement(_t(spark, sf_dir).fixture)


def rule_model_disagreements(spark, sf_dir):
    return M.rule_model_disagreements(_t(spark, sf_dir).fixture)


# ---- Recommendations on stand-in scores ---------------------------------------------

def recommend_next_action(spark, sf_dir):
    t = _t(spark, sf_dir).written()
    return A.recommend_next_action(t.fixture, t.st)


def action_distribution(spark, sf_dir):
    t = _t(spark, sf_dir).written()
    return A.action_distribution(A.recommend_next_action(t.fixture, t.st))


def category_distribution(spark, sf_dir):
    return A.category_distribution(_t(spark, sf_dir).fixture)


def rule_vs_model_counts(spark, sf_dir):
    return A.rule_vs_model_counts(_t(spark, sf_dir).fixture)


def money_by_category(spark, sf_dir):
    t = _t(spark, sf_dir).written()
    return A.money_by_category(t.fixture, t.st)


def actionable_money(spark, sf_dir):
    t = _t(spark, sf_dir).written()
    return A.actionable_money(t.fixture, t.st)


def account_summary(spark, sf_dir):
    t = _t(spark, sf_dir).written()
    return A.account_summary(t.fixture, t.st)


def final_output(spark, sf_dir):
    t = _t(spark, sf_dir).written()
    return A.final_output(t.fixture, t.st, t.fe_account, t.state.medians)


def urgent_worklist(spark, sf_dir):
    return A.urgent_worklist(final_output(spark, sf_dir))


def ghost_lead_nudges(spark, sf_dir):
    return A.ghost_lead_nudges(_t(spark, sf_dir).st)


def collection_priority_by_account(spark, sf_dir):
    """Accounts ranked by the money at risk on jobs whose next action moves
    money (chase a payment, send or create an invoice, follow up a quote).

    Runs on the stand-in scores like the other recommendation jobs; a
    production run passes the model's scores to ``actions.collection_priority``.
    """
    t = _t(spark, sf_dir).written()
    return A.collection_priority(A.next_best_action(t.fixture, t.st), t.st)


def money_rollup(spark, sf_dir):
    """Money at risk in total and by trade, cohort, both, and account."""
    t = _t(spark, sf_dir)
    return _rollup(S.money_at_risk(t.st), t.cur.cohort_members)


def calibrated_confidence(spark, sf_dir):
    """What the stand-in scores' confidence is worth, learned from the test rows. The fitted
    function is saved for later scoring; the report ``reliability`` compares both by tenths of confidence."""
    t = _t(spark, sf_dir).written()
    model = CAL.fit_calibration(t.fixture_fixed)
    if model is not None:
        model.write().overwrite().save(report_path(t.spark, sf_dir, "calibration_model"))
    scores = CAL.calibrate(t.fixture_fixed, model)
    write_table(CAL.reliability(scores), report_path(t.spark, sf_dir, "reliability"))
    return scores.select("job_key", "predicted_category", "confidence", "calibrated_confidence")


# ---- Appointments, payments and use of the front end -----------------------------------

def appointment_clashes(spark, sf_dir):
    """Appointments that overlap, and how many people it would take to keep them all."""
    return _clashes(_t(spark, sf_dir).cur.appointments)


def resubmitted_leads(spark, sf_dir):
    """Jobs that repeat a request of the two weeks before, so that nobody quotes it twice."""
    return _resubmitted(_t(spark, sf_dir).cur.jobs)


def time_to_payment(spark, sf_dir):
    """Share of sent invoices still unpaid after so many days, per trade. Also writes the days
    at which half are paid as the report ``median_days_to_payment``."""
    t = _t(spark, sf_dir)
    waits = PAY.invoice_waits(cohort_filter(t.src.invoice_changes, t.cur.cohort_members), t.cur.invoices, t.cfg)
    curve = materialize(PAY.time_to_payment(waits, t.cur.cohort_members), "time_to_payment")
    write_table(PAY.median_days(curve, t.cur.cohort_members), report_path(t.spark, sf_dir, "median_days_to_payment"))
    return curve


def ui_sessions(spark, sf_dir):
    """What users do in one sitting before they send a quote. Also writes, per action category,
    the share of quote-sending sittings that have it before their first quote, as the report ``before_quotes``."""
    t = _t(spark, sf_dir)
    found = materialize(SIT.sittings(t.cur.fe_actions), "sittings")
    write_table(SIT.before_quotes(found), report_path(t.spark, sf_dir, "before_quotes"))
    return found.drop("categories_before")


# ---- History ------------------------------------------------------------------------

def as_of(t: Triage, at: datetime) -> Triage:
    """The same jobs as they would have come out at ``at``: rows loaded before it only,
    ages measured against it."""
    return Triage(t.spark, H.sources_before(t.src, at), replace(t.cfg, as_of=at))


def change_log_audit(spark, sf_dir):
    return H.change_log_audit(_t(spark, sf_dir).src)


def lifecycle_stage_times(spark, sf_dir):
    """Also writes jobs and median days per stage as the report ``stage_summary``."""
    t = _t(spark, sf_dir)
    times = materialize(H.lifecycle_stage_times(t.src, t.cur.jobs), "stage_times")
    write_table(H.stage_summary(times), report_path(t.spark, sf_dir, "stage_summary"))
    return times


def triage_history(spark, sf_dir):
    """Each month's labels are written on their own, then summed up."""
    t, months = _t(spark, sf_dir), H.month_starts(DEFAULT.as_of, 12)

    def label(m: datetime) -> DataFrame:
        rows = as_of(t, m).labels.select(F.lit(m.date()).alias("run_date"), "job_key", "v1_category", "v1_money_at_risk")
        return materialize(rows, f"labels-{m:%Y-%m}")

    labels = side_by_side(t.spark, label, months)
    return H.monthly_summary(reduce(DataFrame.unionByName, labels), months)


def action_outcomes(spark, sf_dir, days: int = 7):
    """Compares the recommendations of ``days`` days ago with today's. Also writes jobs and
    share done per cohort and action as the report ``outcome_summary``."""
    new = _t(spark, sf_dir)
    old = as_of(new, new.cfg.as_of - timedelta(days=days)).written()
    now = new.written()
    before, after = (A.recommend_next_action(t.fixture, t.st) for t in (old, now))
    outcomes = materialize(H.action_outcomes(before, after, old.cur, now.cur), "outcomes")
    write_table(H.outcome_summary(outcomes), report_path(new.spark, sf_dir, "outcome_summary"))
    return outcomes


def model_drift_report(spark, sf_dir, days: int = 7):
    """Compares today's scores with those of ``days`` days ago."""
    new = _t(spark, sf_dir)
    old = as_of(new, new.cfg.as_of - timedelta(days=days))
    return H.model_drift_report(old.fixture, new.fixture, new.src.cohort_members)


def backtest_model(spark, sf_dir, months: int = 3):
    """Trains on each month's run and scores the next month's with the fitted state unchanged."""
    t = _t(spark, sf_dir)
    starts = H.month_starts(t.cfg.as_of, months + 1)

    def run(at: datetime) -> tuple[Triage, int]:
        own = as_of(t, at).written()
        own.fe_account = materialize(own.fe_account, "fe_account")  # for training and for being tested on
        return own, own.matrix_fixed.count() if at < starts[-1] else 0  # nothing is trained on the last

    def test(k: int) -> DataFrame:
        (before, _), (now, _) = runs[k - 1 : k + 1]
        known = before.matrix_fixed
        model = _train(known.withColumnRenamed("v1_category", "noisy_category"), before.state)
        scores = model.score(FE.feature_matrix(with_labels(now.st, now.cfg), now.fe_account, model.state))
        return materialize(H.seen_before(scores, known).withColumn("tested_at", F.lit(starts[k].date())), "backtest")

    runs = side_by_side(t.spark, run, starts)
    trained = {starts[k].date(): runs[k - 1][1] for k in range(1, months + 1)}
    scored = side_by_side(t.spark, test, [k for k in range(1, months + 1) if runs[k - 1][1]])
    return H.backtest_report(t.spark, scored, trained)
