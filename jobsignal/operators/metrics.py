"""Evaluation of category scores: stand-in scores, confusion matrix, report,
ROC curves and areas, and rule-model agreement.

Scores tables have job_key, v1_category (the actual, noisy label),
predicted_category, in_test and prob_null, prob_cold, prob_followup,
prob_urgent. Reports are single aggregate passes exploded into rows; the ROC
work runs on per-(class, score) counts with distributed running sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsignal import config as C
from jobsignal.operators.rules import category_name
from jobsignal.operators.stats import running_totals

PROB_COLUMNS = ("prob_null", "prob_cold", "prob_followup", "prob_urgent")  # codes 0..3


def fixture_scores(split: DataFrame) -> DataFrame:
    """Deterministic stand-in scores (never a model result).

    Class c gets weight 4 * (1 + H('score' c, job_key) % 100) + c, plus 200 for
    the job's target class; probabilities are weights over their sum. The
    weights are one array built by a single lambda, so every later use refers
    to it rather than repeating the per-class expressions.
    """
    def weight(c):
        h = F.conv(F.substring(F.md5(F.concat(F.lit("score"), c.cast("string"), F.lit("|"), F.col("job_key"))), 1, 8), 16, 10)
        return (F.lit(4) * (F.lit(1) + h.cast("long") % 100) + c
                + F.when(c == F.col("target"), F.lit(200)).otherwise(F.lit(0))).cast("double")

    w = split.withColumn("_w", F.transform(F.array(*[F.lit(c) for c in range(4)]), weight))
    total = F.aggregate("_w", F.lit(0.0), lambda acc, x: acc + x)
    p = w.withColumn("_p", F.transform("_w", lambda x: x / total))
    best = F.array_max("_p")
    code = F.array_position("_p", best) - 1  # weights never tie
    return p.select("job_key", "account_id", "job_id", F.col("noisy_category").alias("v1_category"),
                    "target", "in_test", category_name(code).alias("predicted_category"),
                    *[F.col("_p")[i].alias(n) for i, n in enumerate(PROB_COLUMNS)], best.alias("confidence"))


def test_rows(scores: DataFrame) -> DataFrame:
    return scores.where(F.col("in_test"))


def confusion_matrix(scores: DataFrame) -> DataFrame:
    t = test_rows(scores)
    cats = C.CATEGORIES
    agg = t.agg(*[F.count_if((F.col("v1_category") == a) & (F.col("predicted_category") == p)).alias(f"c{i}{j}")
                  for i, a in enumerate(cats) for j, p in enumerate(cats)],
                *[F.count_if(F.col("v1_category") == a).alias(f"a{i}") for i, a in enumerate(cats)])
    items = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"),
                               F.col(f"c{i}{j}").alias("n"), F.col(f"a{i}").alias("row_total"))
                      for i, a in enumerate(cats) for j, p in enumerate(cats)])
    r = agg.select(F.explode(items).alias("r"))
    return r.select("r.actual", "r.predicted", F.col("r.n").alias("job_count"),
                    F.try_divide(F.col("r.n").cast("double"), F.col("r.row_total")).alias("row_share"))


def classification_report(scores: DataFrame) -> DataFrame:
    t = test_rows(scores)
    cats = C.CATEGORIES
    a, p = F.col("v1_category"), F.col("predicted_category")
    agg = t.agg(F.count("*").alias("_n"), F.count_if(a == p).alias("_right"),
                *[F.count_if((a == c) & (p == c)).alias(f"tp{i}") for i, c in enumerate(cats)],
                *[F.count_if(p == c).alias(f"pr{i}") for i, c in enumerate(cats)],
                *[F.count_if(a == c).alias(f"ac{i}") for i, c in enumerate(cats)])

    def z(x):
        return F.coalesce(x, F.lit(0.0))

    cols = {}
    for i in range(4):
        prec = z(F.try_divide(F.col(f"tp{i}").cast("double"), F.col(f"pr{i}")))
        rec = z(F.try_divide(F.col(f"tp{i}").cast("double"), F.col(f"ac{i}")))
        cols[f"p{i}"], cols[f"r{i}"] = prec, rec
    agg = agg.withColumns(cols)
    agg = agg.withColumns({f"f{i}": z(F.try_divide(2 * F.col(f"p{i}") * F.col(f"r{i}"),
                                                   F.col(f"p{i}") + F.col(f"r{i}"))) for i in range(4)})
    rows = [F.struct(F.lit(c).alias("label"), F.col(f"p{i}").alias("precision"), F.col(f"r{i}").alias("recall"),
                     F.col(f"f{i}").alias("f1"), F.col(f"ac{i}").cast("long").alias("support"))
            for i, c in enumerate(cats)]
    rows.append(F.struct(F.lit("accuracy").alias("label"), F.lit(None).cast("double").alias("precision"),
                         F.lit(None).cast("double").alias("recall"),
                         z(F.try_divide(F.col("_right").cast("double"), F.col("_n"))).alias("f1"),
                         F.col("_n").cast("long").alias("support")))

    def mean(k):
        return sum(F.col(f"{k}{i}") for i in range(4)) / 4.0

    def wmean(k):
        return z(F.try_divide(sum(F.col(f"{k}{i}") * F.col(f"ac{i}") for i in range(4)), F.col("_n")))

    rows.append(F.struct(F.lit("macro avg").alias("label"), mean("p").alias("precision"),
                         mean("r").alias("recall"), mean("f").alias("f1"), F.col("_n").cast("long").alias("support")))
    rows.append(F.struct(F.lit("weighted avg").alias("label"), wmean("p").alias("precision"),
                         wmean("r").alias("recall"), wmean("f").alias("f1"), F.col("_n").cast("long").alias("support")))
    return agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _score_counts(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(class, score, pos, neg) for every class and distinct score, per group of ``by``."""
    per_class = F.explode(F.array(*[
        F.struct(F.lit(c).alias("class"), F.col(PROB_COLUMNS[i]).alias("score"),
                 (F.col("v1_category") == c).cast("long").alias("pos"))
        for i, c in enumerate(C.CATEGORIES)]))
    long = rows.select(*by, per_class.alias("r")).select(*by, "r.*")
    return long.groupBy(*by, "class", "score").agg(F.sum("pos").alias("pos"),
                                                   F.sum(1 - F.col("pos")).alias("neg"))


def _class_totals(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return counts.groupBy(*by, "class").agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))


def roc_curve(scores: DataFrame) -> DataFrame:
    """One point per class and distinct test score: fpr and tpr at score >= s."""
    counts = _score_counts(test_rows(scores))
    cum = running_totals(counts, ["class"], "score", ["pos", "neg"], descending=True)
    out = cum.join(F.broadcast(_class_totals(counts)), "class")  # four rows
    return out.select("class", F.col("score").alias("threshold"),
                      F.try_divide(F.col("neg_cum").cast("double"), F.col("_N")).alias("fpr"),
                      F.try_divide(F.col("pos_cum").cast("double"), F.col("_P")).alias("tpr"))


def class_areas(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per group of ``by`` and class: share of (positive, negative) pairs ranked right,
    ties half; null where one side is missing.

    Summed over distinct scores s: pos(s) * (negatives below s + neg(s) / 2).
    """
    groups = [*by, "class"]
    counts = _score_counts(rows, by)
    cum = running_totals(counts, groups, "score", ["neg"], descending=True)
    j = cum.join(_class_totals(counts, by), groups)
    below = F.col("_N") - F.col("neg_cum")
    per = j.groupBy(*groups).agg(
        F.sum(F.col("pos") * (below + 0.5 * F.col("neg"))).alias("_s"),
        F.first("_P").alias("_P"), F.first("_N").alias("_N"))
    return per.select(*groups, F.when((F.col("_P") > 0) & (F.col("_N") > 0),
                                      F.col("_s") / (F.col("_P") * F.col("_N"))).alias("auc"))


def roc_auc(scores: DataFrame) -> DataFrame:
    """Area under each class's ROC curve on the test rows, and their plain mean."""
    grid = scores.sparkSession.createDataFrame([(c,) for c in C.CATEGORIES], "class string")
    classes = grid.join(class_areas(test_rows(scores)), "class", "left")
    macro = classes.agg(F.avg("auc").alias("auc")).select(F.lit("macro").alias("class"), "auc")
    return classes.unionByName(macro)


def quality_by(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group of ``by``, over all of its rows: n_rows, commonest_share (of its commonest
    label), accuracy and macro_auc."""
    actual = F.col("v1_category")
    most = F.greatest(*[F.count_if(actual == c) for c in C.CATEGORIES])
    counts = rows.groupBy(*by).agg(F.count("*").alias("n_rows"), (most / F.count("*")).alias("commonest_share"),
                                   F.avg((actual == F.col("predicted_category")).cast("double")).alias("accuracy"))
    return counts.join(class_areas(rows, by).groupBy(*by).agg(F.avg("auc").alias("macro_auc")), [*by])


def rule_model_agreement(scores: DataFrame) -> DataFrame:
    agg = scores.agg(F.count("*").alias("n_jobs"),
                     F.count_if(F.col("predicted_category") == F.col("v1_category")).alias("n_agree"))
    return agg.select("n_jobs", "n_agree",
                      F.try_divide(F.col("n_agree").cast("double"), F.col("n_jobs")).alias("agreement"))


def rule_model_disagreements(scores: DataFrame) -> DataFrame:
    return scores.where(F.col("predicted_category") != F.col("v1_category")).select(
        "job_key", "account_id", "job_id", "v1_category", "predicted_category", "confidence", "in_test")


def model_metadata(scores: DataFrame, n_features: int, C_value: float = 1.0) -> DataFrame:
    """One row: model description, split sizes, test accuracy and macro AUC."""
    counts = scores.agg(F.count_if(~F.col("in_test")).alias("n_train"),
                        F.count_if(F.col("in_test")).alias("n_test"))
    acc = classification_report(scores).where(F.col("label") == "accuracy").select(F.col("f1").alias("accuracy"))
    auc = roc_auc(scores).where(F.col("class") == "macro").select(F.col("auc").alias("macro_auc"))
    k = F.lit(1)
    out = counts.withColumn("_k", k).join(acc.withColumn("_k", k), "_k").join(auc.withColumn("_k", k), "_k")
    return out.select(F.lit("LogisticRegression").alias("model_type"), F.lit("balanced").alias("class_weight"),
                      F.lit(float(C_value)).alias("C"), F.lit(int(n_features)).alias("n_features"),
                      "n_train", "n_test", "accuracy", "macro_auc")
