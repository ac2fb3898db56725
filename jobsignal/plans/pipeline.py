"""The triage pipeline as resumable stages.

extract -> labels -> profiling / features -> modelling -> recommendation.
Each stage writes its tables under one run folder through
:class:`~jobsignal.plans.stages.StageRunner`; later stages read those tables
back, so a rerun resumes at the first unfinished stage and the lineage of
every stage starts at the previous stage's files.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsignal.config import DEFAULT, TriageConfig
from jobsignal.operators import actions as A
from jobsignal.operators import features as FE
from jobsignal.operators import metrics as M
from jobsignal.operators import profile as P
from jobsignal.operators.model import TriageModel, train_classifier
from jobsignal.operators.rules import label_noise, triage_labels, with_labels
from jobsignal.operators.split import last_test_jobs, stratified_split, with_test_flags
from jobsignal.operators.state import without_text
from jobsignal.plans.stages import StageRunner
from jobsignal.queries import Triage, correlation_matrix_table, target_correlation_table
from jobsignal.session import materialize, prepare, source_stamp, workspace
from jobsignal.sources.cohort import Curated, curate
from jobsignal.sources.readers import invalid_condition, read_source
from jobsignal.sources.schemas import CURATED_NAME, SCHEMAS

RAW_SOURCES = tuple(CURATED_NAME)  # the six change / action logs


def validation_counts(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, dict]:
    """Per raw source: rows read, valid and quarantined; the quarantine rows;
    and the valid rows of each source. Each is a plan of its own over the source."""
    counts, quarantine, valid = [], None, {}
    for name in RAW_SOURCES:
        df = read_source(spark, base_dir, name)
        bad = invalid_condition(name)
        counts.append(df.agg(F.count("*").alias("rows_read"), F.count_if(bad).alias("rows_quarantined"))
                        .select(F.lit(name).alias("source"), "rows_read",
                                (F.col("rows_read") - F.col("rows_quarantined")).alias("rows_valid"),
                                "rows_quarantined"))
        q = df.where(bad).select(F.lit(name).alias("source"), F.to_json(F.struct(*df.columns)).alias("row_json"))
        quarantine = q if quarantine is None else quarantine.unionByName(q)
        valid[name] = df.where(~bad)
    report = counts[0]
    for c in counts[1:]:
        report = report.unionByName(c)
    return report, quarantine, valid


class TriageRun:
    """One run folder and the stages that fill it."""

    def __init__(self, spark: SparkSession, sf_dir: str, root: str | None = None,
                 cfg: TriageConfig = DEFAULT):
        self.spark, self.sf_dir, self.cfg = prepare(spark), sf_dir, cfg
        # Changed sources get a new folder: only a run over the same files resumes.
        self.root = root or workspace(spark, "pipeline", os.path.abspath(sf_dir), source_stamp(spark, sf_dir))
        self.runner = StageRunner(spark, self.root)

    # -- stage 1: sources ---------------------------------------------------------
    def validate(self) -> dict[str, DataFrame]:
        """Counts per source and the quarantined rows (with their source name)."""
        def build():
            report, quarantine, _ = validation_counts(self.spark, self.sf_dir)
            return {"validation_report": report, "quarantine": quarantine}
        return self.runner.run("validate", build)

    def valid_rows(self) -> dict[str, DataFrame]:
        """A copy of each source's valid rows, for consumers that want them split."""
        def build():
            _, _, valid = validation_counts(self.spark, self.sf_dir)
            return {f"valid_{n}": df for n, df in valid.items()}
        self.validate()
        return self.runner.run("valid_rows", build)

    def extract(self) -> dict[str, DataFrame]:
        def build():
            from jobsignal.sources.readers import load_sources
            cur = curate(load_sources(self.spark, self.sf_dir))
            return {n: cur.get(n) for n in ("jobs", "quotes", "invoices", "appointments", "estimates",
                                            "fe_actions", "cohort_members")}
        self.validate()
        return self.runner.run("extract", build)

    def curated(self) -> Curated:
        t = self.extract()
        return Curated(**{n: t[n] for n in ("jobs", "quotes", "invoices", "appointments", "estimates",
                                            "fe_actions", "cohort_members")})

    def extract_report(self) -> DataFrame:
        self.extract()
        rep = self.runner.table("validation_report")
        rows = read_stage_rows(self.spark, self.runner, "extract")
        name_map = self.spark.createDataFrame(
            [(raw, cur, int(rows.get(cur, 0))) for raw, cur in CURATED_NAME.items()],
            "raw string, source string, current_rows long")
        return name_map.join(rep.withColumnRenamed("source", "raw"), "raw") \
                       .select("source", "rows_read", "rows_quarantined", "current_rows")

    def triage(self) -> Triage:
        """The curated tables with the job state, which is built once for all later stages."""
        t = Triage.from_curated(self.spark, self.curated(), self.cfg)
        st = self.runner.run("job_state", lambda: {"job_state": without_text(t.st)})["job_state"]
        t.__dict__.update(st=st, st_fixed=st)
        return t

    # -- stage 2: labels ------------------------------------------------------------
    def labels(self) -> DataFrame:
        def build():
            t = self.triage()
            return {"v1_labels": label_noise(triage_labels(t.st, self.cfg), self.cfg)}
        return self.runner.run("labels", build)["v1_labels"]

    # -- stage 3: profiling ---------------------------------------------------------
    def profiling(self) -> dict[str, DataFrame]:
        def build():
            t = self.triage()
            fe, st = t.cur.fe_actions, t.st_fixed
            return {"entity_coverage": P.entity_coverage(st), "ghost_leads": P.ghost_leads(st),
                    "staleness_histogram": P.staleness_histogram(st),
                    "conversion_funnel": P.conversion_funnel(st),
                    "action_category_counts": P.action_category_counts(fe),
                    "account_activity_distribution": P.account_activity_distribution(fe),
                    "label_balance": P.label_balance(labels)}
        labels = self.labels()
        return self.runner.run("profiling", build)

    # -- stage 4: features ----------------------------------------------------------
    def features(self) -> dict[str, DataFrame]:
        def build():
            t = self.triage()
            state = t.state
            matrix = FE.feature_matrix(with_labels(t.st_fixed, self.cfg), t.fe_account, state)
            names = state.feature_names
            return {"feature_matrix": matrix,
                    "feature_list": self.spark.createDataFrame(
                        [(i + 1, n) for i, n in enumerate(names)], "position int, feature_name string"),
                    "feature_state": self.spark.createDataFrame([(state.to_json(),)], "state string")}
        self.labels()
        return self.runner.run("features", build)

    def feature_ranking(self) -> dict[str, DataFrame]:
        """Correlations with the target, from the written matrix."""
        def build():
            names = self.feature_state().feature_names
            return {"target_correlation": target_correlation_table(self.features()["feature_matrix"], names)}
        return self.runner.run("feature_ranking", build)

    def feature_state(self) -> FE.FeatureState:
        return FE.FeatureState.from_json(self.features()["feature_state"].first()["state"])

    # -- stage 5: modelling ---------------------------------------------------------
    def model_path(self) -> str:
        return os.path.join(self.root, "model")

    def modelling(self) -> dict[str, DataFrame]:
        def build():
            f = self.features()
            state = self.feature_state()
            last = materialize(last_test_jobs(labels, self.cfg), "last_test_jobs")
            rows = f["feature_matrix"].where(F.col("job_key").isNotNull()).withColumnRenamed("v1_category", "noisy_category")
            tm = with_test_flags(rows, last, self.cfg)
            model = train_classifier(tm.where(~F.col("in_test")), state)
            model.save(self.model_path())
            scored = model.score(tm).select(
                "job_key", "account_id", "job_id", "status", F.col("noisy_category").alias("v1_category"),
                "target", "in_test", "predicted_category", *M.PROB_COLUMNS, "confidence")
            return {"scored_jobs": scored, "model_coefficients": model.coefficients()}
        labels = self.labels()
        return self.runner.run("modelling", build)

    def model_metadata(self) -> DataFrame:
        """The one-row model description, measured on the written scores."""
        def build():
            scored = self.modelling()["scored_jobs"]
            return {"model_metadata": M.model_metadata(scored, len(self.feature_state().feature_names))}
        return self.runner.run("model_metadata", build)["model_metadata"]

    def model(self) -> TriageModel:
        self.modelling()
        return TriageModel.load(self.spark, self.model_path())

    # -- evaluation of any scores table ------------------------------------------------
    def evaluation(self, scores: DataFrame, stage: str, n_features: int) -> dict[str, DataFrame]:
        def build():
            return {f"{stage}_classification_report": M.classification_report(scores),
                    f"{stage}_confusion_matrix": M.confusion_matrix(scores),
                    f"{stage}_roc_curve": M.roc_curve(scores), f"{stage}_roc_auc": M.roc_auc(scores),
                    f"{stage}_agreement": M.rule_model_agreement(scores),
                    f"{stage}_metadata": M.model_metadata(scores, n_features)}
        return self.runner.run(stage, build)

    # -- stage 6: recommendations ------------------------------------------------------
    def recommendation(self, scores: DataFrame, stage: str) -> dict[str, DataFrame]:
        def build():
            t = self.triage()
            st = t.st_fixed
            medians = self.feature_state().medians
            final = A.final_output(scores, st, t.fe_account, medians)
            actions = A.next_best_action(scores, st)
            return {f"{stage}_final_output": final,
                    f"{stage}_account_summary": A.account_summary(scores, st),
                    f"{stage}_action_distribution": A.action_distribution(actions),
                    f"{stage}_category_distribution": A.category_distribution(scores),
                    f"{stage}_rule_vs_model_counts": A.rule_vs_model_counts(scores),
                    f"{stage}_money_by_category": A.money_by_category(scores, st),
                    f"{stage}_actionable_money": A.actionable_money(scores, st)}
        return self.runner.run(stage, build)

    def fixture(self) -> DataFrame:
        def build():
            return {"fixture_scores": M.fixture_scores(stratified_split(labels, self.cfg))}
        labels = self.labels()
        return self.runner.run("fixture", build)["fixture_scores"]

    def end_to_end(self) -> DataFrame:
        self.profiling()
        self.feature_ranking()
        self.model_metadata()
        scored = self.modelling()["scored_jobs"]
        n = len(self.feature_state().feature_names)
        self.evaluation(scored, "evaluation", n)
        return self.recommendation(scored, "recommendation")["recommendation_final_output"]


def read_stage_rows(spark: SparkSession, runner: StageRunner, stage: str) -> dict:
    from jobsignal.plans.stages import read_marker
    info = read_marker(spark, runner.marker_path(stage)) or {}
    return info.get("rows", {})


# ---- Named jobs ---------------------------------------------------------------------

def read_sources_validated(spark, sf_dir):
    run = TriageRun(spark, sf_dir)
    run.valid_rows()
    return run.runner.table("validation_report")


def extract_current_sources(spark, sf_dir):
    return TriageRun(spark, sf_dir).extract_report()


def triage_labels_job(spark, sf_dir):
    return TriageRun(spark, sf_dir).labels()


def profiling_report_job(spark, sf_dir):
    run = TriageRun(spark, sf_dir)
    tables = run.profiling()
    rows = read_stage_rows(spark, run.runner, "profiling")
    return spark.createDataFrame([(n, int(rows.get(n, 0))) for n in tables], "report string, row_count long")


def feature_build_job(spark, sf_dir):
    run = TriageRun(spark, sf_dir)
    run.feature_ranking()
    return run.features()["feature_matrix"]


def model_training_job(spark, sf_dir):
    return TriageRun(spark, sf_dir).model_metadata()


def model_evaluation_job(spark, sf_dir):
    run = TriageRun(spark, sf_dir)
    n = len(run.feature_state().feature_names)
    return run.evaluation(run.fixture(), "fixture_evaluation", n)["fixture_evaluation_metadata"]


def recommendation_job(spark, sf_dir):
    run = TriageRun(spark, sf_dir)
    run.features()
    return run.recommendation(run.fixture(), "fixture_recommendation")["fixture_recommendation_final_output"]


def end_to_end_triage_run(spark, sf_dir):
    return TriageRun(spark, sf_dir).end_to_end()
